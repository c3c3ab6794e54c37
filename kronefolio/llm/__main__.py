"""Run a corpus operator on a directory of Parquet tables and write the result to a new Parquet directory."""

import argparse
import inspect
from collections.abc import Sequence

from kronefolio.llm import queries
from kronefolio.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the functions in :mod:`kronefolio.llm.queries`."""
    parser = argparse.ArgumentParser(
        prog="python -m kronefolio.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.set_defaults(query=query)
            subparser.add_argument("data_dir", metavar="DATA_DIR")
            subparser.add_argument("out", metavar="OUT")
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
