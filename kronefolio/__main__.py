"""Entry point for ``python -m kronefolio`` and spark-submit."""

import sys

from kronefolio.cli import main

if __name__ == "__main__":
    sys.exit(main())
