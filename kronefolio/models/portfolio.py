"""Dependency graph linking the portfolio models to their source tables."""

from collections.abc import Callable
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from kronefolio.models import positions, reports, staging
from kronefolio.sources.tables import read_source


class Portfolio:
    """The four source tables and their downstream models, exposed as lazy DataFrames.

    Each source is read only when a model needs it. To override a model, for example with a stored
    ``fct_status``, assign to it before accessing any of its downstream models.
    """

    def __init__(self, source: Callable[[str], DataFrame]) -> None:
        self._source = source

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a portfolio from a directory of Parquet tables."""
        return cls(partial(read_source, spark, data_dir))

    @classmethod
    def of(cls, **sources: DataFrame) -> Self:
        """Create a portfolio from ``trades``, ``assets``, ``strategies`` and ``fx_rates`` DataFrames."""
        return cls(sources.__getitem__)

    @cached_property
    def trades(self) -> DataFrame:
        return self._source("trades")

    @cached_property
    def assets(self) -> DataFrame:
        return self._source("assets")

    @cached_property
    def strategies(self) -> DataFrame:
        return self._source("strategies")

    @cached_property
    def fx_rates(self) -> DataFrame:
        return self._source("fx_rates")

    @cached_property
    def stg_fx(self) -> DataFrame:
        return staging.stg_fx(self.fx_rates)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.trades, self.stg_fx)

    @cached_property
    def stg_assets(self) -> DataFrame:
        return staging.stg_assets(self.assets, self.fx_rates)

    @cached_property
    def current_assets(self) -> DataFrame:
        return staging.current_assets(self.assets, self.fx_rates)

    @cached_property
    def int_purchase(self) -> DataFrame:
        return positions.int_purchase(self.stg_transactions, self.stg_assets)

    @cached_property
    def fct_status(self) -> DataFrame:
        return positions.fct_status(self.int_purchase, self.stg_assets)

    @cached_property
    def status_by_assets(self) -> DataFrame:
        return reports.status_by_assets(self.fct_status, self.stg_assets)

    @cached_property
    def status_by_asset_groups(self) -> DataFrame:
        return reports.status_by_asset_groups(self.status_by_assets)

    @cached_property
    def status_by_strategies(self) -> DataFrame:
        return reports.status_by_strategies(self.fct_status)
