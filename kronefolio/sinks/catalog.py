"""Publish tables and views to the session catalog for SQL users and dashboards."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from os.path import commonprefix

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from kronefolio.sinks.files import Folder

_IS_TRIAL = "kronefolio.trial"
_ORIGIN = "kronefolio.origin"


@dataclass(frozen=True)
class Relation:
    """Catalog metadata for a table or view: its quoted name, description, column comments and trial run flag."""

    name: str
    description: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)
    is_trial: bool = False


def qualified(namespace: str, name: str) -> str:
    """Return the quoted, namespace-qualified SQL name of a relation."""
    return f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    location = _quote_literal(Folder(spark, location).uri)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {location}"
    )


def publish_table(
    spark: SparkSession,
    relation: Relation,
    schema: StructType,
    paths: Sequence[str],
    origin: str = "",
) -> None:
    """Register a table over Parquet directories. An existing table is repointed atomically; no files are modified."""
    properties = _format_properties(
        {_IS_TRIAL: str(relation.is_trial), _ORIGIN: origin}
    )
    if spark.catalog.tableExists(relation.name):
        spark.sql(f"ALTER TABLE {relation.name} SET {properties}")
        set_table_location(spark, relation.name, paths)
    else:
        ddl = _relation_ddl(
            relation, {column.name: column.dataType.simpleString() for column in schema}
        )
        location = _quote_literal(_build_glob(spark, paths))
        comment = _quote_literal(relation.description)
        spark.sql(
            f"CREATE TABLE {ddl} USING parquet COMMENT {comment} LOCATION {location} {properties}"
        )


def publish_view(spark: SparkSession, relation: Relation, query: str) -> None:
    """Create or replace a catalog view."""
    ddl = _relation_ddl(relation, dict.fromkeys(spark.sql(query).columns, ""))
    properties = _format_properties({_IS_TRIAL: str(relation.is_trial)})
    spark.sql(
        f"CREATE OR REPLACE VIEW {ddl} COMMENT {_quote_literal(relation.description)} {properties} AS {query}"
    )


def set_table_location(spark: SparkSession, name: str, paths: Sequence[str]) -> None:
    """Atomically repoint a published table to the given directories."""
    spark.sql(
        f"ALTER TABLE {name} SET LOCATION {_quote_literal(_build_glob(spark, paths))}"
    )


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return a published table's location: a single path or a glob matching several."""
    return {
        label: value
        for label, value, _ in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }["Location"]


def origin(spark: SparkSession, name: str) -> str | None:
    """Return the origin recorded by :func:`publish_table` for the table currently under this name, if any."""
    return (
        _get_table_properties(spark, name).get(_ORIGIN)
        if spark.catalog.tableExists(name)
        else None
    )


def is_permanent(spark: SparkSession, name: str) -> bool:
    """Return whether the relation exists and does not belong to a trial run."""
    return spark.catalog.tableExists(name) and _get_table_properties(spark, name).get(
        _IS_TRIAL
    ) != str(True)


def _relation_ddl(relation: Relation, types: Mapping[str, str]) -> str:
    comments = {name: _quote_literal(relation.columns.get(name, "")) for name in types}
    columns = ", ".join(
        f"{_quote_identifier(name)} {dtype} COMMENT {comments[name]}"
        for name, dtype in types.items()
    )
    return f"{relation.name} ({columns})"


def _format_properties(properties: Mapping[str, str]) -> str:
    pairs = (
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _build_glob(spark: SparkSession, paths: Sequence[str]) -> str:
    """Build a single glob pattern that matches all the given directories."""
    uris = [Folder(spark, path).uri for path in paths]
    if len(uris) == 1:
        return uris[0]
    parent = commonprefix(uris).rpartition("/")[0]
    return f"{parent}/{{{','.join(uri[len(parent) + 1 :] for uri in uris)}}}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
