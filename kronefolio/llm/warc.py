"""Read and write web archives: WARC 1.1 files with one gzip member per record.

Reads and writes use Spark's built-in data sources, so they work on any file system Spark supports, retried tasks do not
leave duplicate files, and an archive is never loaded fully into memory.
"""

import gzip
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kronefolio.llm.texts import iter_text_bytes, chunk_by_size
from kronefolio.sinks.files import Folder

RESPONSE, REVISIT = "response", "revisit"
SUFFIX = ".warc.gz"

# Maps a record's string columns to their WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "X-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PARSED_SCHEMA = pa.schema(
    dict.fromkeys(FIELDS, pa.string())
    | {"http_headers": pa.binary(), "payload": pa.binary()}
)
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 1 << 23
_GZIP_LEVEL = 3


def sha1_base32(content: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC headers. Ten hex digits map to eight Base32 digits."""
    digest = F.sha1(content)
    groups = (
        F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records with the ``FIELDS`` columns, ``http_headers`` and ``payload`` to WARC files in a new directory.

    Null fields are omitted, except for the URL, which defaults to ``about:blank``. Line breaks in fields are escaped.
    """

    @F.arrow_udf("binary")
    def compress(serialised: pa.Array) -> pa.Array:
        return pa.array(
            map(_member_without_last_byte, iter_text_bytes(serialised)), pa.binary()
        )

    gzip_members = records.select(compress(_serialise_record()).cast("string"))
    gzip_members.write.text(path, compression="none", lineSep="\0")
    folder = Folder(records.sparkSession, path)
    for name in folder.names():
        folder.rename(name, name.removesuffix(".txt") + SUFFIX)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from a directory of WARC files. Malformed or truncated files raise an error.

    ``payload_digest`` is computed from the payload for responses and taken from the header for revisits.
    """
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter=f"*{SUFFIX}").select(
        F.col("value").cast("binary")
    )
    header_digest = F.upper(F.substring_index("payload_digest", ":", -1))
    digest = F.when(
        F.col("record_type") == RESPONSE, sha1_base32(F.col("payload"))
    ).otherwise(header_digest)
    parsed = lines.mapInArrow(_parse_batches, from_arrow_schema(_PARSED_SCHEMA))
    return parsed.withColumns(
        {"page_id": F.col("page_id").cast("long"), "payload_digest": digest}
    )


def _serialise_record() -> Column:
    block = F.concat(
        *(F.coalesce(name, F.lit(b"")) for name in ("http_headers", "payload"))
    )
    fields = {field: F.col(column) for column, field in FIELDS.items()} | {
        FIELDS["url"]: F.coalesce("url", F.lit("about:blank")),
        FIELDS["payload_digest"]: F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Profile": F.when(F.col("record_type") == REVISIT, _REVISIT_PROFILE),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), sha1_base32(block)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), _escape_newlines(value.cast("string")))
        for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE))


def _escape_newlines(value: Column) -> Column:
    return F.replace(
        F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _member_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer restores as the line separator.

    A gzip member always ends in a zero byte for records under 16 MiB. For larger ones, an empty member is appended.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in iter_text_bytes(batch.column(0)))
    for records in chunk_by_size(
        _iter_records(lines),
        _BATCH_BYTES,
        lambda record: sum(map(len, record.values())),
    ):
        yield pa.RecordBatch.from_pylist(records, _PARSED_SCHEMA)


def _iter_records(lines: Iterator[bytes]) -> Iterator[dict]:
    for first_line in lines:
        if not first_line.strip():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {first_line[:40]!r}")
        pairs = (
            line.decode(errors="replace").partition(":")
            for line in takewhile(bytes.strip, lines)
        )
        header = {name.lower(): value.strip(" \t\r") for name, _, value in pairs}
        http_headers, blank_line, payload = _read_block(
            lines, int(header["content-length"])
        ).partition(_BLANK_LINE)
        if header["warc-type"] in (RESPONSE, REVISIT):
            record = {
                column: header[field.lower()]
                for column, field in FIELDS.items()
                if field.lower() in header
            }
            yield record | {
                "http_headers": http_headers + blank_line,
                "payload": payload,
            }


def _read_block(lines: Iterator[bytes], size: int) -> bytes:
    block = bytearray()
    while len(block) < size:
        if (line := next(lines, None)) is None:
            raise ValueError("an archive ends inside a record")
        block += line + b"\n"
    return bytes(block[:size])
