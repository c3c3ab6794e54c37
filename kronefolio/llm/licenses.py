"""License detection by exact hash matching on normalized text.

Normalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, list numbers and copyright
lines, and standardizes equivalent spellings. Each document is hashed in full, and also by paragraph and by line to
detect headers and notices. The digests are hash-joined to a license catalogue. Matching is therefore exact: a single
extra word prevents a match.

All logic uses DataFrame expressions, and only digests are shuffled.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kronefolio.llm.arrays import let
from kronefolio.llm.known_licenses import known_license_texts
from kronefolio.llm.rows import valid_text
from kronefolio.operators.joins import skewed_join
from kronefolio.operators.screen import split_by_bloom_filter
from kronefolio.sinks.scratch import materialize

# Maps each spelling variant to the canonical form used for license matching.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorise": "authorize",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "licence": "license",
    "owner": "holder",
    "programme": "program",
    "recognise": "recognize",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?m)^[^\p{L}\p{N}\n©]*+"
# Wrapped license text can start a line with "copyright notice" or similar. Such lines must not be stripped.
_COPYRIGHT_PROSE_SUFFIX = r"\W*+(?:notice|holder|owner|law|interest|licen|and\b)"
_COPYRIGHT_LINE = rf"(?:copyright\b(?!{_COPYRIGHT_PROSE_SUFFIX})|©|c\) *\d{{4}}|all rights reserved[. ]*$).*"
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)][ \t]"
# Preserve periods between digits so that versions 1.1 and 11 remain distinct.
_PUNCTUATION = r"[^\p{L}\p{N} \n](?<!\d\.(?=\d))"


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect license texts and notices in each document. ``catalogue`` has ``license_id`` and ``text`` columns.

    Returns ``doc_id``, ``licenses`` (sorted and distinct) and ``is_license_text`` (the full text matched) for every
    input row. Rows with the same id, including null, share their results. Text that is null or empty after
    normalization matches nothing.
    """
    catalogue = (
        built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    hashed_catalogue = catalogue.select(
        "license_id", _digest(canonical_lines(valid_text())).alias("digest")
    )
    license_digests = materialize(
        hashed_catalogue.dropna().distinct(), "license-digests"
    )
    segments = docs.select(
        "doc_id",
        F.posexplode(let(canonical_lines(valid_text()), _candidate_segments)).alias(
            "place", "unit"
        ),
    )
    candidates, _ = split_by_bloom_filter(
        segments.select("doc_id", "place", _digest(F.col("unit")).alias("digest")),
        license_digests,
        ["digest"],
    )
    matches = skewed_join(
        materialize(candidates, "license-candidates"),
        license_digests,
        ["digest"],
        "inner",
    )
    doc_licenses = matches.groupBy("doc_id").agg(
        F.collect_set("license_id").alias("licenses"), F.min("place").alias("place")
    )
    return skewed_join(
        docs.select("doc_id"), doc_licenses, ["doc_id"], null_safe=True
    ).selectExpr(
        "doc_id",
        "sort_array(coalesce(licenses, array())) AS licenses",
        "place <=> 0 AS is_license_text",
    )


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return the catalogue from :mod:`kronefolio.llm.known_licenses`. Union it with your own, such as the SPDX list."""
    license_texts = F.from_json(
        F.lit(json.dumps(list(known_license_texts()))), "array<array<string>>"
    )
    pairs = spark.range(0, 1, numPartitions=1).select(
        F.explode(license_texts).alias("pair")
    )
    return pairs.selectExpr("pair[0] AS license_id", "pair[1] AS text")


def canonical_lines(text: Column) -> Column:
    """Normalize text for license matching, preserving line breaks."""
    normalized = F.regexp_replace(
        F.lower(text), f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
    )
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(standard))
    return F.replace(F.regexp_replace(normalized, _PUNCTUATION, ""), F.lit(" "))


def _candidate_segments(lines: Column) -> Column:
    """Return an array of the full text, followed by its paragraphs and lines when there is more than one."""
    segments = (
        F.when(lines.contains(separator), F.split(lines, separator)).otherwise(
            F.array()
        )
        for separator in ("\n\n", "\n")
    )
    return F.concat(F.array(lines), *segments)


def _digest(lines: Column) -> Column:
    return F.sha2(F.nullif(F.replace(lines, F.lit("\n")), F.lit("")), 256)
