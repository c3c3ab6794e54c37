"""Rebuild change history from successive exports, since the live sheets and the ledger hold only current state."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kronefolio.ingest.assets import parse_assets
from kronefolio.ingest.trade_sheets import materialize_parsed_cells
from kronefolio.operators.joins import skewed_join
from kronefolio.schemas import EXPORT_KEY, TRADE_KEY
from kronefolio.sinks.scratch import materialize_unless_small

_CLASSIFICATION_COLUMNS = ("main_group", "sub_group", "sector", "region")


def asset_class_history(files: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each asset's classification. The current row has a null ``valid_to``."""
    snapshots = (
        parse_assets(files)
        .filter("bad_column IS NULL")
        .groupBy("asset_name", "exported_at")
        .agg(
            F.max_by(
                F.struct(*_CLASSIFICATION_COLUMNS), F.struct("file_id", "row_no")
            ).alias("class")
        )
    )
    # Exports per asset are unbounded, so drop unchanged rows within each hour first to shrink the per-asset window.
    hour = F.expr("struct(CAST(exported_at AS DATE), hour(exported_at))")
    hourly_window = Window.partitionBy("asset_name", hour).orderBy("exported_at")
    asset_window = Window.partitionBy("asset_name").orderBy("exported_at")
    for window in (hourly_window, asset_window):
        snapshots = snapshots.withColumn("before", F.lag("class").over(window)).filter(
            "NOT class <=> before"
        )
    return snapshots.withColumn(
        "valid_to", F.lead("exported_at").over(asset_window)
    ).selectExpr("asset_name", "exported_at AS valid_from", "valid_to", "class.*")


def trade_version_history(sheets: DataFrame) -> DataFrame:
    """Return the validity intervals of each trade version across a sheet's consecutive valid exports.

    ``ended_by`` is ``version`` if the next export changed the version, or ``removed`` if it omitted the trade.
    """
    parsed = materialize_parsed_cells(sheets)
    valid_exports = (
        parsed.groupBy(*EXPORT_KEY)
        .agg(F.count("bad_column").alias("invalid_rows"))
        .filter("invalid_rows = 0")
        .select(
            *EXPORT_KEY,
            F.lead("exported_on")
            .over(_export_date_window("sheet_id"))
            .alias("next_export")
        )
    )
    snapshots = (
        skewed_join(
            parsed,
            materialize_unless_small(valid_exports, "valid-exports"),
            EXPORT_KEY,
            "inner",
        )
        .groupBy(*EXPORT_KEY, "next_export", *TRADE_KEY)
        .agg(F.max_by("version", "row_no").alias("version"))
    )
    trade_window = _export_date_window("sheet_id", *TRADE_KEY)
    end_reason = (
        F.when(F.isnull("next_export"), None)
        .when(
            ~F.lead("exported_on").over(trade_window).eqNullSafe(F.col("next_export")),
            "removed",
        )
        .when(
            ~F.lead("version").over(trade_window).eqNullSafe(F.col("version")),
            "version",
        )
        .otherwise("continued")
    )
    interval_start = F.when(
        ~F.lag("ended_by").over(trade_window).eqNullSafe("continued"),
        F.col("exported_on"),
    )
    return (
        snapshots.withColumn("ended_by", end_reason)
        .withColumn("valid_from", F.max(interval_start).over(trade_window))
        .filter("NOT ended_by <=> 'continued'")
        .selectExpr(
            "sheet_id",
            *TRADE_KEY,
            "valid_from",
            "next_export AS valid_to",
            "version",
            "ended_by"
        )
    )


def _export_date_window(*partition_columns: str) -> WindowSpec:
    return Window.partitionBy(*partition_columns).orderBy("exported_on")
