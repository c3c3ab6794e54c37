"""A live snapshot of each symbol's latest closing price."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kronefolio.market.closes import filter_valid_bars, select_daily_bars
from kronefolio.sinks.table import AccumulatingTable
from kronefolio.streaming.batches import BatchProgress, add_batch, for_each_batch

# Both bar timestamps are stored because an earlier bar for either day may arrive late.
LATEST_PRICES = (
    StructType()
    .add("symbol", "string")
    .add("date", "date")
    .add("close", "double")
    .add("previous_date", "date")
    .add("previous_close", "double")
    .add("change_percentage", "double")
    .add("ts", "timestamp_ntz")
    .add("previous_ts", "timestamp_ntz")
)


def latest_price_table(spark: SparkSession, path: str) -> AccumulatingTable:
    """Return the target table for :func:`stream_latest_prices`. The bars stored by each batch are merged on read."""
    bar_exprs = (
        "symbol",
        "stack(2, ts, close, previous_ts, previous_close) AS (ts, close)",
    )
    return AccumulatingTable(
        spark, path, LATEST_PRICES, lambda df: latest_prices(df.selectExpr(*bar_exprs))
    )


def stream_latest_prices(
    bars: DataFrame,
    prices: AccumulatingTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each symbol's two latest daily closes and the change between them, regardless of arrival order."""

    def process_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        add_batch(latest_prices(batch_df), prices, progress)

    return for_each_batch(bars, checkpoint, process_batch, interval)


def latest_prices(bars: DataFrame) -> DataFrame:
    """Return the latest and previous daily close for each symbol."""
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    lag_cols = {
        f"previous_{name}": F.lag(name).over(symbol_window)
        for name in ("date", "ts", "close")
    }
    return (
        select_daily_bars(filter_valid_bars(bars))
        .withColumns({**lag_cols, "next_date": F.lead("date").over(symbol_window)})
        .filter("next_date IS NULL")
        .withColumn(
            "change_percentage",
            F.expr("100 * (close - previous_close) / previous_close"),
        )
        .selectExpr(*LATEST_PRICES.names)
    )
