"""End-to-end refresh from raw sheets and rate documents to published reports and data quality results."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from kronefolio.ingest.outcome import quarantine_rejected
from kronefolio.ingest.rates import plan_all_rates
from kronefolio.ingest.trade_sync import plan_sync
from kronefolio.plans.build import BuildResult, build_models
from kronefolio.quality.report import quality_report
from kronefolio.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """Refresh output: the published models, rejected inputs and data quality results."""

    build: BuildResult
    refused_sheets: DataFrame
    rejected_documents: DataFrame
    quality: DataFrame


def refresh_portfolio(
    sheets: DataFrame,
    documents: DataFrame,
    warehouse: Warehouse,
    run_id: str,
    namespaces: Mapping[str, str] | None = None,
) -> RefreshResult:
    """Load rates and trades, then build and test the models. Invalid input and failed checks are reported, not raised.

    Each load commits ``run_id`` atomically with its rows. Retrying an interrupted run with the same ID skips
    the completed loads and produces the same result as an uninterrupted run.
    """
    with_session_context = inheritable_thread_target(warehouse.spark)
    # Run the loads concurrently: they share no tables, and the small rate load alone would underutilize the cluster.
    with ThreadPoolExecutor(max_workers=1) as pool:
        rates_future = pool.submit(
            with_session_context(_load_rates), documents, warehouse, run_id
        )
        _load_trades(sheets, warehouse, run_id)
        rates_future.result()
    build_result = build_models(warehouse, namespaces)
    quality = warehouse.quality.overwrite(quality_report(build_result.portfolio))
    return RefreshResult(
        build_result,
        warehouse.refused_sheets.read(),
        warehouse.rejected_documents.read(),
        quality,
    )


def _load_rates(documents: DataFrame, warehouse: Warehouse, run_id: str) -> None:
    if warehouse.rates.mark("refresh") != run_id:
        plan = plan_all_rates(documents)
        quarantine_rejected(plan.rejected, warehouse.rejected_documents)
        plan.commit(warehouse.rates, {"refresh": run_id})


def _load_trades(sheets: DataFrame, warehouse: Warehouse, run_id: str) -> None:
    if warehouse.ledger.mark("refresh") != run_id:
        plan = plan_sync(sheets, warehouse.ledger)
        quarantine_rejected(plan.refused, warehouse.refused_sheets)
        plan.commit(warehouse.ledger, {"refresh": run_id})
