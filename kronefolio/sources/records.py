"""Parse JSON records and validate them against a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from kronefolio.functions.text import parse_date
from kronefolio.operators.columns import evaluate_once
from kronefolio.schemas import required_columns

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files. Any job that reads an invalid record fails with the file path and the reason."""
    lines_df = (
        spark.read.text(path)
        .filter("trim(value) <> ''")
        .selectExpr("value AS body", "_metadata.file_path AS file")
    )
    valid_df = parse_records(lines_df, schema).filter(
        "IF(problem IS NULL, true, raise_error(concat(file, ': ', problem)))"
    )
    return valid_df.selectExpr(*schema.names)


def parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace each ``body`` with the columns of ``schema`` and a ``problem`` column that is null for valid records.

    A valid body is exactly one JSON object with fields of the declared types, dates in YYYY-MM-DD format, and
    no null or missing required fields. Unknown fields are ignored.
    """
    date_cols = [field.name for field in schema if field.dataType == DateType()]
    raw_schema = StructType(
        [
            StructField(
                field.name, StringType() if field.name in date_cols else field.dataType
            )
            for field in schema
        ]
    )
    # The parser stops after one value, so wrap the body in an array between two sentinels to force a full parse.
    # The body cannot close that array or open another undetected, as it would have to contain its own hash.
    items_type = ArrayType(raw_schema.add("_seal", "long"))
    envelope_schema = (
        StructType().add("items", items_type).add("_corrupt_record", "string")
    )
    sentinel = F.concat(
        F.lit('{"_seal":'), F.xxhash64("body").cast("string"), F.lit("}")
    )
    wrapped_json = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        "body",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed_df = evaluate_once(
        records_df,
        "_json",
        F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS),
    )

    item = F.get("_json.items", 1)
    values = {
        name: (
            parse_date(item[name], "-", padded=True)
            if name in date_cols
            else item[name]
        )
        for name in schema.names
    }
    sentinels_match = " AND ".join(
        f"get(_json.items, {index})._seal = xxhash64(body)" for index in (0, 2)
    )
    is_well_formed = F.expr(
        f"_json._corrupt_record IS NULL AND size(_json.items) = 3 AND {sentinels_match}"
    )
    error_reason = F.when(
        ~is_well_formed.eqNullSafe(True), "not one JSON object of the declared types"
    )
    for name in date_cols:
        error_reason = error_reason.when(
            item[name].isNotNull() & values[name].isNull(), f"unreadable {name}"
        )
    for name in required_columns(schema):
        error_reason = error_reason.when(item[name].isNull(), f"missing {name}")
    metadata_cols = [name for name in records_df.columns if name != "body"]
    return parsed_df.withColumns({**values, "problem": error_reason}).select(
        *metadata_cols, *values, "problem"
    )
