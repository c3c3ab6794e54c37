"""Build the models and publish them to the catalog.

``fct_status`` is materialized, so balances reflect the last build. The other models are views, which reflect
subsequent loads immediately. The catalog can only persist views as SQL, so their definitions live in the ``views``
directory, and tests verify that each one matches its DataFrame model.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kronefolio.functions.money import LUMP_SUM_SENTINEL, MIN_AMOUNT
from kronefolio.models.portfolio import Portfolio
from kronefolio.operators.merge import union_all
from kronefolio.plans.descriptions import MODEL_DESCRIPTIONS, column_descriptions
from kronefolio.schemas import SOURCES, required_columns
from kronefolio.sinks.catalog import (
    Relation,
    create_namespace,
    is_permanent,
    publish_view,
    qualified,
)
from kronefolio.warehouse import Warehouse

SOURCE_LAYER = "sources"
FACT_TABLE = "fct_status"

# Maps each model to its layer, in dependency order. The layer name is also the default namespace.
MODEL_LAYERS = {
    "base_assets": "stg_googlesheets",
    "base_transactions": "stg_googlesheets",
    "stg_strategies": "stg_googlesheets",
    "stg_fx": "stg_external",
    "stg_assets": "stg_googlesheets",
    "stg_transactions": "stg_googlesheets",
    "int_purchase": "int",
    "fct_status": "marts_facts",
    "status_by_assets": "marts_aggregates",
    "status_by_asset_groups": "marts_aggregates",
    "status_by_strategies": "marts_aggregates",
}

# The (grouping column, measure column) pair used to summarize each model with monetary values.
_HEADLINE_COLUMNS = {
    "stg_assets": ("main_group", "price"),
    "stg_transactions": ("strategy_name", "price"),
    "int_purchase": ("strategy_name", "purchase_sum"),
    "fct_status": ("strategy_name", "balance"),
    "status_by_assets": ("main_group", "balance"),
    "status_by_asset_groups": ("asset_main_group", "balance"),
    "status_by_strategies": ("strategy_name", "balance"),
}

_DATA_DICTIONARY_SCHEMA = (
    "namespace string, model string, column_name string, position int, data_type string, "
    "model_description string, column_description string"
)


@dataclass(frozen=True)
class BuildResult:
    """Build output: the ``portfolio`` backed by the stored fact table, and each published relation's namespace."""

    spark: SparkSession
    portfolio: Portfolio
    namespaces: Mapping[str, str]

    def published(self, model: str) -> DataFrame:
        """Read a published model from the catalog."""
        return self.spark.table(qualified(self.namespaces[model], model))

    def inventory(self) -> DataFrame:
        """List each published model with its namespace, kind, row count and column names."""
        return union_all(self._describe(model) for model in MODEL_LAYERS)

    def dictionary(self) -> DataFrame:
        """Return the data dictionary: one row per model column, with its data type and catalog descriptions."""
        rows = []
        for model in MODEL_LAYERS:
            namespace = self.namespaces[model]
            model_description = self.spark.catalog.getTable(
                qualified(namespace, model)
            ).description
            for position, field in enumerate(self.published(model).schema, start=1):
                data_type = field.dataType.simpleString()
                column_description = field.metadata.get("comment")
                rows.append(
                    (
                        namespace,
                        model,
                        field.name,
                        position,
                        data_type,
                        model_description,
                        column_description,
                    )
                )
        return self.spark.createDataFrame(rows, _DATA_DICTIONARY_SCHEMA)

    def headlines(self) -> DataFrame:
        """Return the current ``row_count`` and monetary ``total`` of the published models, by group or strategy."""
        return union_all(
            self.published(model)
            .groupBy(F.lit(model).alias("model"), F.col(group_column).alias("label"))
            .agg(F.count("*").alias("row_count"), F.sum(measure_column).alias("total"))
            for model, (group_column, measure_column) in _HEADLINE_COLUMNS.items()
        )

    def _describe(self, model: str) -> DataFrame:
        df = self.published(model)
        return df.agg(
            F.lit(self.namespaces[model]).alias("namespace"),
            F.lit(model).alias("model"),
            F.lit("table" if model == FACT_TABLE else "view").alias("kind"),
            F.count("*").alias("row_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )


def build_models(
    warehouse: Warehouse, namespaces: Mapping[str, str] | None = None
) -> BuildResult:
    """Materialize ``fct_status``, then publish the warehouse's sources and all models with their descriptions.

    ``namespaces`` overrides the namespace of a layer or a single model. The catalog is updated only after the new fact
    table is fully written, so a failed or interrupted build leaves the previous version readable. A trial warehouse
    lasts only until the application exits and may only replace relations published by other trials.
    """
    spark = warehouse.spark
    overrides = namespaces or {}
    layers = {**dict.fromkeys(warehouse.sources, SOURCE_LAYER), **MODEL_LAYERS}
    resolved_namespaces = {
        name: overrides.get(name, overrides.get(layer, layer))
        for name, layer in layers.items()
    }
    qualified_names = {
        name: qualified(namespace, name)
        for name, namespace in resolved_namespaces.items()
    }
    if warehouse.is_trial and (
        conflicts := [
            name for name in qualified_names.values() if is_permanent(spark, name)
        ]
    ):
        raise PermissionError(f"a trial run may not replace {', '.join(conflicts)}")

    portfolio = warehouse.portfolio()
    _validate_required_columns(
        {name: getattr(portfolio, name) for name in warehouse.sources}
    )
    portfolio.fct_status = warehouse.facts.overwrite(portfolio.fct_status)

    for namespace in set(resolved_namespaces.values()):
        create_namespace(spark, namespace, f"{warehouse.path}/namespaces/{namespace}")
    for name in layers:
        relation = Relation(
            qualified_names[name],
            MODEL_DESCRIPTIONS[name],
            column_descriptions(name),
            warehouse.is_trial,
        )
        if name in warehouse.sources:
            warehouse.sources[name].publish(relation, SOURCES[name])
        elif name == FACT_TABLE:
            warehouse.facts.publish(relation)
        else:
            publish_view(
                spark,
                relation,
                _read_view_sql(name).format(
                    **qualified_names, lump=LUMP_SUM_SENTINEL, smallest_sum=MIN_AMOUNT
                ),
            )
    return BuildResult(spark, portfolio, resolved_namespaces)


def _read_view_sql(model: str) -> str:
    return (
        files(__package__).joinpath("views", f"{model}.sql").read_text(encoding="utf-8")
    )


def _validate_required_columns(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if a required column contains nulls.

    The filters are pushed down to Parquet's null-count statistics, so valid sources pass without a row scan.
    """
    violations = []
    for name, table in tables.items():
        if required := required_columns(SOURCES[name]):
            when_clauses = " ".join(
                f"WHEN {column} IS NULL THEN '{name}.{column}'" for column in required
            )
            invalid_rows = table.filter(
                " OR ".join(f"{column} IS NULL" for column in required)
            )
            violations.append(
                invalid_rows.selectExpr(f"CASE {when_clauses} END AS column")
            )
    if null_columns := sorted(
        column for (column,) in union_all(violations).distinct().collect()
    ):
        raise ValueError(f"null in required columns: {', '.join(null_columns)}")
