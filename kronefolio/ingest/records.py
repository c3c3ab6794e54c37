"""Load batches of JSON trade records into the ledger through a staging table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kronefolio.ingest.outcome import LoadOutcome
from kronefolio.operators.joins import sparse_join
from kronefolio.operators.merge import (
    differs_in,
    matching_rows,
    new_rows,
    latest_per_key,
    replace_matches,
)
from kronefolio.operators.sizing import ensure_parallelism
from kronefolio.schemas import TRADE_KEY, TRADE_RECORDS, TRADES
from kronefolio.sinks.scratch import materialize
from kronefolio.sinks.table import StoredTable
from kronefolio.sources.records import parse_records

STAGED_RECORDS_SCHEMA = StructType(
    [TRADE_RECORDS["record_id"], TRADE_RECORDS["load_id"], *TRADES]
)

REJECTED_LOADS_SCHEMA = (
    StructType()
    .add("load_id", "long")
    .add("invalid_records", "long")
    .add("record_id", "long")
    .add("reason", "string")
)


def staging_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the staging table that holds accepted records until they are merged."""
    return StoredTable(spark, path, STAGED_RECORDS_SCHEMA)


def load_records(records: DataFrame, staging: StoredTable) -> LoadOutcome:
    """Overwrite the staging table with all valid loads. A load with any invalid record is rejected in full."""
    parsed = materialize(_parsed(records), "parsed-records")
    rejected = materialize(_summarize_rejected_loads(parsed), "refused-loads")
    accepted = sparse_join(parsed, rejected, ["load_id"], "anti").selectExpr(
        *STAGED_RECORDS_SCHEMA.names
    )
    return LoadOutcome(staging.overwrite(accepted).count(), rejected)


def refused_loads(records: DataFrame) -> DataFrame:
    """Return each rejected load with its invalid record count and the first invalid record's ID and reason."""
    return _summarize_rejected_loads(_parsed(records))


def merge_records(staged: DataFrame, ledger: StoredTable) -> DataFrame:
    """Upsert the latest staged record for each trade into the ledger, updating only where the version differs.

    New trades are appended, and only month partitions with an updated trade are rewritten. Returns the ledger with
    the ``action`` taken on each row. The merge is idempotent.
    """
    version = ledger.version
    latest = materialize(
        latest_per_key(staged, TRADE_KEY, ["record_id"]).selectExpr(*TRADES.names),
        "newest-records",
    )
    apply_updates = partial(
        replace_matches, source=latest, keys=TRADE_KEY, only_if=differs_in("version")
    )
    matches = matching_rows(
        ledger.read_around(latest).select(*TRADE_KEY, "version"), latest, TRADE_KEY
    )
    updates = apply_updates(matches).filter("action = 'updated'")
    merged = ledger.merge(
        updates, apply_updates, new_rows(matches, latest, TRADE_KEY), based_on=version
    )
    return merged.fillna({"action": "kept"})


def _summarize_rejected_loads(parsed: DataFrame) -> DataFrame:
    return (
        parsed.filter("problem IS NOT NULL")
        .groupBy("load_id")
        .agg(
            F.count("*").alias("invalid_records"),
            F.min(F.struct("record_id", "problem")).alias("example"),
        )
        .selectExpr(
            "load_id",
            "invalid_records",
            "example.record_id",
            "example.problem AS reason",
        )
    )


def _parsed(records: DataFrame) -> DataFrame:
    return parse_records(ensure_parallelism(records, "record_id"), TRADES)
