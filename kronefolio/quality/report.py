"""Combine the portfolio's sixteen data quality checks into one report."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kronefolio.models.portfolio import Portfolio
from kronefolio.operators.merge import union_all
from kronefolio.operators.totals import sum_measures
from kronefolio.quality import checks
from kronefolio.quality.links import link_values, links
from kronefolio.schemas import FX_RATES, TRADE_KEY
from kronefolio.sinks.scratch import materialize

QUALITY_REPORT = (
    StructType()
    .add("check_name", "string")
    .add("relation", "string")
    .add("column_name", "string")
    .add("failures", "long")
)


class Check(NamedTuple):
    """A data quality check and its failing rows. ``weight`` is a SQL expression for the failure count of each row."""

    name: str
    relation: str
    column: str
    offenders: DataFrame
    weight: str = "1"


def materialize_facts(portfolio: Portfolio) -> Portfolio:
    """Materialize the portfolio's ``fct_status`` so it is computed once for all the checks that read it."""
    portfolio.fct_status = materialize(portfolio.fct_status, "facts")
    return portfolio


def portfolio_checks(portfolio: Portfolio) -> list[Check]:
    """Build the checks for the sources, the FX rate calendar, the positions and the reports."""
    facts = portfolio.fct_status
    suite = []
    for relation, rates in (
        ("fx_rates", portfolio.fx_rates),
        ("stg_fx", portfolio.stg_fx),
    ):
        suite += [
            Check("not_null", relation, name, checks.check_not_null(rates, name))
            for name in FX_RATES.names
        ]
        suite.append(
            Check("unique", relation, "date", checks.check_unique(rates, "date"))
        )
    suite.append(
        Check(
            "unique",
            "strategies",
            "name",
            checks.check_unique(portfolio.strategies, "name"),
        )
    )
    fk_counts = materialize(
        link_values(portfolio.trades).groupBy("link", "value").count(), "link-values"
    )
    for fk in links(portfolio.assets, portfolio.strategies):
        value_counts = fk_counts.filter(F.col("link") == fk.column).withColumnRenamed(
            "value", fk.column
        )
        orphans = checks.check_relationship(value_counts.drop("link"), *fk)
        suite.append(
            Check("relationship", "trades", fk.column, orphans, weight="count")
        )
    duplicates = checks.check_unique_combination(portfolio.trades, TRADE_KEY)
    suite.append(Check("unique_combination", "trades", "trade_key", duplicates))
    for name in ("purchase_amounts", "balance"):
        suite.append(
            Check(
                "non_negative",
                "fct_status",
                name,
                checks.check_expression(facts, F.col(name) >= 0),
            )
        )
    suite.append(Check("reconcile", "reports", "balance", reconcile_reports(portfolio)))
    return suite


def reconcile_reports(portfolio: Portfolio) -> DataFrame:
    """Return one row if the three status reports disagree on the portfolio's value."""
    return checks.reconcile_balances(
        portfolio.status_by_assets,
        portfolio.status_by_asset_groups,
        portfolio.status_by_strategies,
    )


def quality_report(portfolio: Portfolio) -> DataFrame:
    """Return the failure count for every check, including those with no failures.

    All checks run in a single query plan. Several read ``fct_status``, so it should be materialized first.
    """
    suite = portfolio_checks(portfolio)
    failures = (
        check.offenders.selectExpr(f"{check_id} AS id", f"{check.weight} AS failures")
        for check_id, check in enumerate(suite)
    )
    zero_counts = portfolio.trades.sparkSession.range(
        0, len(suite), numPartitions=1
    ).selectExpr("id", "0L AS failures")
    labels = ", ".join(
        f"struct('{check.name}' AS check_name, '{check.relation}' AS relation, '{check.column}' AS column_name)"
        for check in suite
    )
    totals = sum_measures(union_all([zero_counts, *failures]), ["id"], ["failures"])
    return totals.selectExpr(f"array({labels})[id] AS label", "failures").selectExpr(
        "label.*", "failures"
    )


def all_checks_passed(report: DataFrame) -> bool:
    """Return whether every check in a quality report has zero failures."""
    return report.filter("failures > 0").isEmpty()
