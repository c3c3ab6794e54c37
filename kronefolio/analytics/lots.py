"""Cost basis accounting using the FIFO and moving average methods.

Both methods are normally a loop over a holding's trades, but a skewed holding may account for much of the ledger.
Trades are therefore pre-aggregated into *blocks* by date, side (buy or sell) and narrow price band. A holding has
few blocks regardless of its trade count, and running totals over the blocks replace the loop.

Each method then selects *slices*: ``take`` units of a block, after skipping the cheapest ``skip`` units. A slice
that covers a whole block, or comes from a single-price block, is valued from the block's aggregates. Only a *cut*
(a partial slice of a mixed-price block) requires re-reading that block's trades and aggregating them by price.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.functions.aggregates import sum_or_zero
from kronefolio.functions.money import LUMP_SUM_SENTINEL
from kronefolio.operators.joins import lookup, skewed_join, sparse_join
from kronefolio.operators.timeseries import cumulative_window
from kronefolio.operators.totals import sum_measures
from kronefolio.schemas import HOLDING_KEY
from kronefolio.sinks.scratch import materialize, materialize_unless_small

# Windows sort by holding, which is much faster with the higher-cardinality column first.
_SORT_KEY = ("asset_name", "strategy_name")

_BLOCK_KEY = ("date", "is_sale", "band")

# Price bands are 0.1% wide and monotonic in price, including across zero.
_SCALED_LOG_PRICE_SQL = "signum(price) * log1p(abs(price)) * 1000"

# A band contains up to 2^42 distinct doubles. Two 2^14-way splits leave at most 2^14 values per sub-band.
_SUB_BAND_SCALES = {"fine_band": 1 << 14, "finest_band": 1 << 28}


def fifo_realized_gains(stg_transactions: DataFrame) -> DataFrame:
    """Compute FIFO realized gains per holding and sale year, matching the nth unit sold to the nth unit bought.

    Units are ordered by date, then price. Units sold in excess of total purchases are ``unmatched_units``.
    """
    lots = _lots(stg_transactions)
    fifo_window = Window.partitionBy(*_SORT_KEY).orderBy("is_sale", "date", "band")
    is_last_sale_of_year = F.col("is_sale") & ~F.lead(F.year("date")).over(
        fifo_window
    ).eqNullSafe(F.year("date"))
    # Each sale year covers a range of unit numbers. Match it to every block that overlaps that range.
    blocks_by_year = (
        _build_block_ranges(lots)
        .withColumn(
            "year_end",
            F.when(is_last_sale_of_year, F.expr("struct(year(date) AS year, unit_to)")),
        )
        .withColumn(
            "year_ends",
            F.sort_array(
                F.collect_list("year_end").over(Window.partitionBy(*_SORT_KEY))
            ),
        )
        .selectExpr("*", "posexplode(year_ends) AS (nth, sales)")
        .selectExpr(
            "*",
            "sales.year AS sale_year",
            "coalesce(get(year_ends, nth - 1).unit_to, 0) AS year_from",
        )
        .filter("unit_from < sales.unit_to AND unit_to > year_from")
    )
    slices = _clip_unit_ranges(
        blocks_by_year, F.col("year_from"), F.least("sales.unit_to", "bought")
    )
    is_sale = F.col("is_sale")
    return (
        _value_slices(slices, lots, ["sale_year", "is_sale"], ["units", "take"])
        .groupBy(*HOLDING_KEY, "sale_year")
        .agg(
            F.sum(F.when(is_sale, F.col("units"))).alias("sold_units"),
            F.sum(F.when(is_sale, F.expr("units - take"))).alias("unmatched_units"),
            sum_or_zero(F.when(is_sale, F.col("worth"))).alias("proceeds"),
            sum_or_zero(F.when(~is_sale, F.col("worth"))).alias("cost"),
        )
        .withColumn("realized_gain", F.expr("proceeds - cost"))
    )


def fifo_open_lots(stg_transactions: DataFrame, current_assets: DataFrame) -> DataFrame:
    """Return the units left open after FIFO matching and their unrealized gain, per holding and purchase date."""
    lots = _lots(stg_transactions)
    slices = _clip_unit_ranges(
        _build_block_ranges(lots).filter("NOT is_sale AND unit_to > sold"),
        F.col("sold"),
        F.col("bought"),
    )
    open_lots = (
        _value_slices(slices, lots, ["date"], ["take"])
        .groupBy(*HOLDING_KEY, F.col("date").alias("bought_on"))
        .agg(F.sum("take").alias("open_units"), F.sum("worth").alias("cost"))
    )
    return (
        lookup(
            open_lots, current_assets.select("asset_name", "price_nok"), ["asset_name"]
        )
        .selectExpr(*open_lots.columns, "open_units * price_nok AS balance")
        .withColumn("unrealized_gain", F.expr("balance - cost"))
    )


def moving_average_cost(stg_transactions: DataFrame) -> DataFrame:
    """Compute each holding's moving average unit cost and realized gain. Sales do not change the average cost.

    Purchases are applied before same-day sales, and units sold in excess of the position are ``uncovered_units``.
    The position is the running net quantity minus its running minimum (at most zero). A sale reduces all earlier
    purchases pro rata, so the remaining fraction of a purchase's cost is the product of the fractions retained
    by all later sales.
    """
    lots = _lots(stg_transactions)
    running_window = cumulative_window(_SORT_KEY, *_BLOCK_KEY)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = cumulative_window(_SORT_KEY, *map(F.desc, _BLOCK_KEY))
    slices = (
        _blocks(lots)
        .withColumn("change", F.expr("IF(is_sale, -units, units)"))
        .withColumn("net", F.sum("change").over(running_window))
        .withColumn(
            "held_before",
            F.expr("net - change")
            - F.least(F.lit(0), F.min("net").over(preceding_window)),
        )
        .selectExpr(
            "*", "0L AS skip", "IF(is_sale, least(units, held_before), 0) AS take"
        )
        .withColumn(
            "kept",
            F.product(
                F.expr("IF(take > 0, (held_before - take) / held_before, 1)")
            ).over(reverse_window),
        )
        .selectExpr(
            "*",
            "IF(is_sale, -take, units) AS held_units",
            "IF(is_sale, units - take, 0) AS uncovered_units",
            "IF(is_sale, 0, value * kept) AS held_cost",
            "IF(is_sale, 0, value * (1 - kept)) AS sold_cost",
        )
    )
    measures = ["held_units", "uncovered_units", "held_cost", "sold_cost"]
    return sum_measures(
        _value_slices(slices, lots, [], measures), HOLDING_KEY, [*measures, "worth"]
    ).selectExpr(
        *HOLDING_KEY,
        "held_units",
        "try_divide(held_cost, held_units) AS average_cost",
        "worth - sold_cost AS realized_gain",
        "uncovered_units",
    )


def _lots(stg_transactions: DataFrame) -> DataFrame:
    predicate = f"asset_name IS NOT NULL AND price IS NOT NULL AND amounts NOT IN (0, {LUMP_SUM_SENTINEL})"
    return stg_transactions.filter(predicate).selectExpr(
        *HOLDING_KEY,
        "date",
        "amounts < 0 AS is_sale",
        f"floor({_SCALED_LOG_PRICE_SQL}) AS band",
        "price",
        "abs(amounts) AS units",
    )


def _blocks(lots: DataFrame) -> DataFrame:
    return lots.groupBy(*HOLDING_KEY, *_BLOCK_KEY).agg(
        F.expr("sum(units) AS units"),
        F.expr("sum(units * price) AS value"),
        F.expr("IF(min(price) = max(price), min(price), NULL) AS only_price"),
    )


def _build_block_ranges(lots: DataFrame) -> DataFrame:
    """Assign each block a range of unit numbers, and add the holding's ``bought`` and ``sold`` totals.

    Purchases and sales are numbered separately from 1. A block covers the range ``(unit_from, unit_to]``.
    """
    fifo_window = cumulative_window(_SORT_KEY, "is_sale", "date", "band")
    holding_window = fifo_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bought = F.expr("IF(is_sale, 0, units)")
    sold = F.expr("IF(is_sale, units, 0)")
    range_cols = {
        "bought": F.sum(bought).over(holding_window),
        "sold": F.sum(sold).over(holding_window),
        "unit_to": F.when(F.col("is_sale"), F.sum(sold).over(fifo_window)).otherwise(
            F.sum(bought).over(fifo_window)
        ),
    }
    return (
        _blocks(lots)
        .withColumns(range_cols)
        .withColumn("unit_from", F.expr("unit_to - units"))
    )


def _clip_unit_ranges(
    ranges: DataFrame, lower_bound: Column, upper_bound: Column
) -> DataFrame:
    """Intersect each row's unit range with ``(lower_bound, upper_bound]``, adding ``skip`` and ``take`` columns."""
    start = F.greatest("unit_from", lower_bound)
    overlap = F.greatest(F.lit(0), F.least("unit_to", upper_bound) - start)
    return ranges.withColumns({"skip": start - F.col("unit_from"), "take": overlap})


def _value_slices(
    slices: DataFrame,
    lots: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Value the slices, returning partial sums of ``worth`` and ``measures`` per holding and ``group_cols``."""
    grain = [*HOLDING_KEY, *group_cols]
    valued = slices.withColumn(
        "worth",
        F.expr(
            "CASE WHEN take = units THEN value WHEN take = 0 THEN 0 ELSE take * only_price END"
        ),
    )
    partial_slice = F.when(
        F.isnull("worth"), F.struct(*_BLOCK_KEY, "skip", "take")
    ).alias("cut")
    totals = materialize(
        sum_measures(valued, [*grain, partial_slice], [*measures, "worth"]), "slices"
    )

    passthrough_cols = [name for name in grain if name not in _BLOCK_KEY]
    partial_slices = materialize_unless_small(
        totals.filter("cut IS NOT NULL").selectExpr(*passthrough_cols, "cut.*"), "cuts"
    )
    matched_lots = sparse_join(
        lots, partial_slices, [*HOLDING_KEY, *_BLOCK_KEY], "inner"
    )
    prices = materialize(
        sum_measures(matched_lots, [*partial_slices.columns, "price"], ["units"]),
        "cut-prices",
    )
    clipped = _clip_unit_ranges(
        _number_units_by_price(prices, partial_slices.columns),
        F.col("skip"),
        F.expr("skip + take"),
    )
    return totals.unionByName(
        clipped.selectExpr(*grain, "take * price AS worth"), allowMissingColumns=True
    )


def _number_units_by_price(prices: DataFrame, slice_key: Sequence[str]) -> DataFrame:
    """Assign unit ranges within each slice by ascending price, using nested sub-bands to bound window partitions."""
    banded = prices.withColumns(
        {
            name: F.floor(F.expr(_SCALED_LOG_PRICE_SQL) * scale)
            for name, scale in _SUB_BAND_SCALES.items()
        }
    )
    with_offsets = banded.withColumn("before", F.lit(0))
    partition_cols = list(slice_key)
    for band in _SUB_BAND_SCALES:
        band_offset = (
            F.sum("units").over(cumulative_window(partition_cols, band))
            - F.col("units")
        ).alias("cheaper")
        partition_cols = [*partition_cols, band]
        offsets = sum_measures(banded, partition_cols, ["units"]).select(
            *partition_cols, band_offset
        )
        with_offsets = skewed_join(
            with_offsets, offsets, partition_cols, "inner", keys_from=banded
        )
        with_offsets = with_offsets.withColumn(
            "before", F.expr("before + cheaper")
        ).drop("cheaper")
    unit_to = F.col("before") + F.sum("units").over(
        cumulative_window(partition_cols, "price")
    )
    return with_offsets.withColumn("unit_to", unit_to).withColumn(
        "unit_from", F.expr("unit_to - units")
    )
