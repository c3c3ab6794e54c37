"""WARC payload deduplication: each payload is stored once, and its other captures become revisit records.

Headers are shuffled by payload digest. Payloads are not shuffled, except for one copy per task of each duplicated
payload.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.llm.warc import FIELDS, RESPONSE, REVISIT, sha1_base32
from kronefolio.operators.joins import skewed_join, sparse_join
from kronefolio.operators.screen import split_by_bloom_filter
from kronefolio.sinks.scratch import materialize

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ORIGINAL_COLUMNS = ("original_id", "original_url", "original_date")


def build_response_records(
    pages: DataFrame, fetched_at: str = UNKNOWN_DATE
) -> DataFrame:
    """Build a response record from each row of ``page_id``, ``url`` and ``html``. Null HTML gives an empty payload."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    response_columns = {
        "record_type": F.lit(RESPONSE),
        "record_id": _record_id(F.lit(fetched_at), F.col("page_id"), F.col("url")),
        "date": F.lit(fetched_at),
        "url": F.col("url").cast("string"),
        "page_id": F.col("page_id").cast("long"),
        "payload_digest": sha1_base32(payload),
        "http_headers": F.format_string(_HTTP_HEADERS, F.length(payload)).cast(
            "binary"
        ),
        "payload": payload,
    }
    return pages.select(
        *(
            value.alias(name)
            for name, value in (_null_columns(*FIELDS) | response_columns).items()
        )
    )


def deduplicate(records: DataFrame) -> DataFrame:
    """Deduplicate payloads, keeping the response with the smallest ``page_id``, and regenerate all record headers.

    Other responses and existing revisits of the same payload become revisits of the retained response. A revisit with
    no matching response keeps its existing reference. Among duplicate rows, exactly one remains a response. Null ids
    sort last.
    """
    headers = materialize(
        records.drop("payload").withColumn("row_no", F.monotonically_increasing_id()),
        "headers",
    )
    is_response = F.col("record_type") == RESPONSE
    sort_keys = [F.isnull("page_id").alias("is_unnamed"), "page_id", "date", "url"]
    first_response = F.min(F.when(is_response, F.struct(*sort_keys, "row_no"))).alias(
        "first"
    )
    digests = headers.groupBy("payload_digest").agg(
        first_response, F.count("*").alias("captures")
    )
    revisit_digests = materialize(
        digests.filter("captures > 1 OR first IS NULL").drop("captures"),
        "shared-payloads",
    )

    duplicate_candidates, unique_responses = split_by_bloom_filter(
        records.filter(is_response), revisit_digests, ["payload_digest"]
    )
    originals = duplicate_candidates.groupBy("payload_digest").agg(
        F.min_by(F.struct("*"), F.struct(*sort_keys)).alias("kept")
    )
    new_record_id = _record_id(F.col("payload_digest"), F.col("date"), F.col("url"))
    responses = unique_responses.unionByName(originals.select("kept.*"))
    responses = responses.withColumns(
        {"record_id": new_record_id} | _null_columns(*_ORIGINAL_COLUMNS)
    )

    revisit_candidates = sparse_join(
        headers, revisit_digests, ["payload_digest"], "inner", null_safe=True
    )
    original_id = _record_id(
        F.col("payload_digest"), F.col("first.date"), F.col("first.url")
    )
    original_fields = zip(
        _ORIGINAL_COLUMNS, (original_id, F.col("first.url"), F.col("first.date"))
    )
    revisits = revisit_candidates.filter("NOT row_no <=> first.row_no").withColumns(
        {
            name: F.when(F.isnull("first"), F.col(name)).otherwise(value)
            for name, value in original_fields
        }
        | {
            "record_type": F.lit(REVISIT),
            "record_id": _record_id(new_record_id, F.col("row_no")),
        }
    )
    return responses.unionByName(
        revisits.drop("first", "row_no"), allowMissingColumns=True
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return payload metadata for each record, joining revisits to their original response on payload digest.

    The result has ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the smallest
    ``page_id`` among matching responses) and ``url``. Unmatched revisits have null ``payload_bytes`` and ``refers_to``.
    """
    metadata = records.selectExpr(
        "page_id",
        "bigint(length(payload)) AS bytes",
        "payload_digest",
        "record_type",
        "url",
    )
    headers = materialize(metadata, "stored-headers")
    is_response = F.col("record_type") == RESPONSE
    first_response = F.min(F.struct(F.isnull("page_id"), "page_id", "bytes")).alias(
        "original"
    )
    originals = (
        headers.filter(is_response).groupBy("payload_digest").agg(first_response)
    )
    resolved = skewed_join(headers.filter(~is_response), originals, ["payload_digest"])
    return resolved.unionByName(
        headers.filter(is_response), allowMissingColumns=True
    ).select(
        "page_id",
        F.when(is_response, F.col("bytes"))
        .otherwise(F.col("original.bytes"))
        .alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "url",
    )


def _null_columns(*names: str) -> dict[str, Column]:
    return dict.fromkeys(names, F.lit(None).cast("string"))


def _record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ids."""
    digest = F.sha1(F.concat_ws("\n", *parts))
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )
