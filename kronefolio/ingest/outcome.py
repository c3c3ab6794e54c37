"""Report load results and quarantine rejected input."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kronefolio.sinks.table import StoredTable

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOutcome:
    """The result of a load: the staged row count and the rejected records, each with a ``reason``."""

    staged_rows: int
    rejected: DataFrame

    def report(self, quarantine_table: StoredTable) -> None:
        """Log the row counts and write the rejected records to ``quarantine_table``."""
        _log.info("%d rows staged", self.staged_rows)
        quarantine_rejected(self.rejected, quarantine_table)


def quarantine_rejected(rejected: DataFrame, quarantine_table: StoredTable) -> None:
    """Overwrite the quarantine table with a job's rejected records and log their count and location."""
    quarantined = quarantine_table.overwrite(rejected)
    if _log.isEnabledFor(logging.INFO):
        _log.info("%d set aside in %s", quarantined.count(), quarantine_table.path)
