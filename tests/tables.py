"""Helpers for building small test tables and reading tables without Spark."""

import datetime
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kronefolio.schemas import SOURCES
from kronefolio.sources.tables import source_path
from kronefolio.statements import build_statement

Rows = Iterable[tuple | Mapping]

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def day(iso_date: str) -> datetime.date:
    return datetime.date.fromisoformat(iso_date)


def june(day_of_month: int) -> datetime.date:
    return datetime.date(2025, 6, day_of_month)


def at(iso_timestamp: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(iso_timestamp)


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    schema = to_arrow_schema(SOURCES[table_name].toNullable())
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_source_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the given source table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SOURCES[table_name].toNullable()
    )


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all source tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SOURCES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            source_path(str(data_dir), table_name),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(source_path(data_dir, table_name)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_reference_sql(query: str, data_dir: str, **overrides: Rows) -> pa.Table:
    """Run a query's SQL in DuckDB against the tables in `data_dir`, replacing any given in `overrides`."""
    with duckdb.connect() as conn:
        for table_name in SOURCES:
            if table_name in overrides:
                conn.register(
                    table_name, make_arrow_table(table_name, overrides[table_name])
                )
            else:
                conn.read_parquet(source_path(data_dir, table_name)).create_view(
                    table_name
                )
        return conn.sql(build_statement(query)).to_arrow_table()
