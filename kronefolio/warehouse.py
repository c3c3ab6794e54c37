"""The warehouse tables for a single deployment."""

from typing import Self

from pyspark.sql import SparkSession

from kronefolio.ingest.assets import INVALID_RECORDS_SCHEMA, asset_table
from kronefolio.ingest.ledger import ledger_table
from kronefolio.ingest.position_refresh import PositionTable
from kronefolio.ingest.rates import REJECTED_DOCUMENTS_SCHEMA, rate_table
from kronefolio.ingest.records import REJECTED_LOADS_SCHEMA, staging_table
from kronefolio.ingest.trade_sync import REJECTED_EXPORTS_SCHEMA
from kronefolio.models.portfolio import Portfolio
from kronefolio.models.positions import FCT_STATUS
from kronefolio.quality.repair import repaired_table
from kronefolio.quality.report import QUALITY_REPORT
from kronefolio.schemas import SOURCES, STRATEGIES
from kronefolio.sinks.scratch import scratch_folder
from kronefolio.sinks.table import StoredTable
from kronefolio.sources.tables import source_path


class Warehouse:
    """The tables stored under ``path``.

    Until its first write, each source table reads from ``seed_dir``, a read-only directory of Parquet tables. Without
    ``seed_dir``, source tables start empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed_dir: str | None = None,
        is_trial: bool = False,
    ) -> None:
        def get_table_paths(name: str) -> dict[str, str | None]:
            return {
                "path": f"{path}/{name}",
                "seed": seed_dir and source_path(seed_dir, name),
            }

        self.spark = spark
        self.path = path
        self.is_trial = is_trial
        self.ledger = ledger_table(spark, **get_table_paths("trades"))
        self.assets = asset_table(spark, **get_table_paths("assets"))
        self.strategies = StoredTable(
            spark, schema=STRATEGIES, **get_table_paths("strategies")
        )
        self.rates = rate_table(spark, **get_table_paths("fx_rates"))
        self.facts = StoredTable(spark, f"{path}/fct_status", FCT_STATUS)
        self.positions = PositionTable(spark, f"{path}/positions")
        self.repaired_ledger = repaired_table(spark, f"{path}/repaired_trades")
        self.staged_records = staging_table(spark, f"{path}/staged_records")
        self.refused_loads = StoredTable(
            spark, f"{path}/reports/refused_loads", REJECTED_LOADS_SCHEMA
        )
        self.invalid_assets = StoredTable(
            spark, f"{path}/reports/invalid_assets", INVALID_RECORDS_SCHEMA
        )
        self.refused_sheets = StoredTable(
            spark, f"{path}/reports/refused_sheets", REJECTED_EXPORTS_SCHEMA
        )
        self.rejected_documents = StoredTable(
            spark, f"{path}/reports/rejected_documents", REJECTED_DOCUMENTS_SCHEMA
        )
        self.quality = StoredTable(spark, f"{path}/reports/quality", QUALITY_REPORT)
        self.sources = {
            "trades": self.ledger,
            "assets": self.assets,
            "strategies": self.strategies,
            "fx_rates": self.rates,
        }

    @classmethod
    def trial(cls, spark: SparkSession, seed_dir: str | None = None) -> Self:
        """Create a warehouse in the scratch directory to dry-run a job without making permanent changes."""
        return cls(spark, scratch_folder(spark, "warehouse"), seed_dir, is_trial=True)

    def update_catalog(self) -> None:
        """Sync the catalog with the stored tables, in case a job was interrupted between writing and publishing."""
        for table in (*self.sources.values(), self.facts):
            table.update_catalog()

    def portfolio(self) -> Portfolio:
        """Return the portfolio models built on the current source tables."""
        return Portfolio(
            lambda name: self.sources[name].read().selectExpr(*SOURCES[name].names)
        )
