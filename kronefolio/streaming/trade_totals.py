"""Running totals over a trade stream. Every trade is counted exactly once, even if backdated or late-arriving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kronefolio.functions.aggregates import flow_totals
from kronefolio.functions.money import LUMP_SUM_SENTINEL, market_value
from kronefolio.ingest.position_refresh import POSITIONS_SCHEMA
from kronefolio.models.staging import stg_transactions
from kronefolio.operators.totals import sum_measures
from kronefolio.schemas import POSITION_KEY
from kronefolio.sinks.table import AccumulatingTable
from kronefolio.streaming.batches import BatchProgress, add_batch, for_each_batch

# ``is_lump`` distinguishes a real lump sum from ordinary trades whose running total happens to equal the sentinel.
LIVE_POSITIONS = (
    StructType([*POSITIONS_SCHEMA])
    .add("trade_count", "long")
    .add("last_trade_date", "date")
    .add("is_lump", "boolean")
)

WEEKLY_TURNOVER = (
    StructType()
    .add("week_start", "date")
    .add("strategy_name", "string")
    .add("currency", "string")
    .add("trade_count", "long")
    .add("unpriced_count", "long")
    .add("bought", "double")
    .add("sold", "double")
)

_WEEK_KEY = ("week_start", "strategy_name", "currency")


def live_position_table(spark: SparkSession, path: str) -> AccumulatingTable:
    """Return the target table for :func:`stream_positions`. Each batch writes only its partial aggregates."""
    return AccumulatingTable(spark, path, LIVE_POSITIONS, _aggregate_positions)


def turnover_table(spark: SparkSession, path: str) -> AccumulatingTable:
    """Return the target table for :func:`stream_weekly_turnover`. Each batch writes only its partial aggregates."""
    measures = [name for name in WEEKLY_TURNOVER.names if name not in _WEEK_KEY]
    return AccumulatingTable(
        spark, path, WEEKLY_TURNOVER, lambda df: sum_measures(df, _WEEK_KEY, measures)
    )


def stream_positions(
    trades: DataFrame,
    calendar: DataFrame,
    positions: AccumulatingTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each position's net quantity and NOK cost."""

    def process_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        add_batch(
            _trades_to_positions(stg_transactions(batch_df, calendar)),
            positions,
            progress,
        )

    return for_each_batch(trades, checkpoint, process_batch, interval)


def stream_weekly_turnover(
    trades: DataFrame,
    calendar: DataFrame,
    turnover: AccumulatingTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain NOK bought and sold per week, strategy and currency. A backdated trade updates the week of its date."""

    def process_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        add_batch(
            weekly_turnover(stg_transactions(batch_df, calendar)), turnover, progress
        )

    return for_each_batch(trades, checkpoint, process_batch, interval)


def weekly_turnover(priced_df: DataFrame) -> DataFrame:
    """Aggregate NOK bought and sold by strategy, original currency and week (Monday to Sunday)."""
    keyed_df = priced_df.withColumn(
        "week_start", F.trunc("date", "week")
    ).withColumnRenamed("original_currency", "currency")
    return keyed_df.groupBy(*_WEEK_KEY).agg(
        *flow_totals(market_value("amounts", "price"), "bought", "sold")
    )


def _trades_to_positions(priced_df: DataFrame) -> DataFrame:
    return priced_df.withColumn(
        "purchase_sum", market_value("amounts", "price")
    ).selectExpr(
        *POSITION_KEY,
        "amounts AS purchase_amounts",
        "purchase_sum",
        "1L AS trade_count",
        "date AS last_trade_date",
        f"amounts = {LUMP_SUM_SENTINEL} AS is_lump",
    )


def _aggregate_positions(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*POSITION_KEY).agg(
        F.expr(
            f"IF(bool_or(is_lump), {LUMP_SUM_SENTINEL}, sum(purchase_amounts)) AS purchase_amounts"
        ),
        F.expr("sum(purchase_sum) AS purchase_sum"),
        F.expr("sum(trade_count) AS trade_count"),
        F.expr("max(last_trade_date) AS last_trade_date"),
        F.expr("bool_or(is_lump) AS is_lump"),
    )
