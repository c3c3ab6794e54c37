"""Tests for PII detection and redaction. All addresses and numbers are fictitious."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from kronefolio.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from kronefolio.llm.queries import personal_data_spans
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.tables import read_rows, collect_rows
from tests.work import measure

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_reference_spans(text):
    patterns = {
        kind: pattern
        for kind, pattern in REFERENCE_PATTERNS.items()
        if text and (kind != "email" or "@" in text)
    }
    matches = (
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def mask_reference_spans(text):
    segments, masked_end = [], 0
    for kind, start, end in sorted(
        find_reference_spans(text), key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= masked_end:
            segments += [text[masked_end:start], f"[{kind.upper()}]"]
        masked_end = max(masked_end, end)
    return text and "".join([*segments, text[masked_end:]])


@pytest.fixture(scope="module")
def tangled():
    rng = random.Random(3)
    fragments = [*"aZ@@...++- ()_%é😀\n0123", "255", "256", "0007", "1.2.3.4", "a@b.cc"]
    fragments += ["4111 1111-11111111", "+47 22 33 44 55", " 4111111111111111 1.2.3.4 "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    return [
        *enumerate(
            [
                *texts,
                "1 " * 100_000,
                "é a@b.cc 1.1.1.1" * 5000,
                "a-" * 50_000,
                "+1" * 9000,
            ]
        ),
        *make_edge_case_rows(),
    ]


def test_fixed_format_spans_match_reference_patterns(spark, no_broadcast, tangled):
    results = find_personal_data(documents(spark, tangled)).collect()
    actual = [
        (doc_id, [tuple(span) for span in spans if span.kind != "identifier"])
        for doc_id, spans in results
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_reference_spans(text)) for doc_id, text in tangled
    )


def test_redaction_merges_overlapping_spans_and_preserves_rows_and_schema(
    spark, no_broadcast, tangled
):
    docs_df = documents(spark, tangled).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    redacted_df = redact_personal_data(docs_df, rules=BootstrapConfig(turns=0))
    assert redacted_df.dtypes == docs_df.dtypes
    expected = (
        (doc_id, mask_reference_spans(mask_reference_spans(text)))
        for doc_id, text in tangled
    )
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == sort_rows(expected)
    assert redacted_df.where(
        "NOT n_chars <=> length(text) OR spans <> 'spans'"
    ).isEmpty()


def test_query_hashes_and_counts_spans_without_python_udfs(spark, data_root):
    with measure(spark) as metrics:
        rows_by_id = {
            row["doc_id"]: row
            for row in collect_rows(personal_data_spans(spark, f"{data_root}/sf0.01"))
        }
    assert not re.search("Python|Pandas|InArrow|ExistingRDD", metrics.plans)
    for doc in read_rows(f"{data_root}/sf0.01", "documents"):
        spans, row = find_reference_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )


NAMES = ["ada", "bo", "cy", "dee", "eli", "flo", "gus", "hal"]
OBFUSCATED_EMAILS = [f"{name}(at)example(dot)org" for name in NAMES[:5]]
NOTES = [
    *(f"Please contact {name}@example.com today" for name in NAMES),
    *(f"please CONTACT: {address}, today" for address in OBFUSCATED_EMAILS),
    *(f"Signed {address}" for address in OBFUSCATED_EMAILS),
    "Signed user_4711.",
    "😀 nobody knows user_4711",
    *(f"see the 10.0.0.{octet} router" for octet in range(5)),
    *(f"see the {name} router" for name in NAMES),
    "see the RT-5000 router",
    *["Only copies say a@b.cc"] * 50,
    "Only copies say ISO-8601",
]


def get_discovered_identifiers(spark, **options):
    results = find_personal_data(
        documents(spark, enumerate(NOTES)), **options
    ).collect()
    matches = (
        (kind, NOTES[doc_id][start:end])
        for doc_id, spans in results
        for kind, start, end in spans
    )
    return sorted(value for kind, value in matches if kind == "identifier")


@pytest.mark.parametrize("turns, further", [(1, []), (4, ["user_4711"] * 2)])
def test_bootstrap_expands_one_hop_per_iteration_and_ignores_generic_patterns(
    spark, no_broadcast, turns, further
):
    assert get_discovered_identifiers(
        spark, rules=BootstrapConfig(turns=turns)
    ) == sorted(OBFUSCATED_EMAILS * 2 + further)


def test_known_identifiers_seed_bootstrap_and_are_reported(spark):
    known_df = spark.createDataFrame(
        [(value,) for value in [*OBFUSCATED_EMAILS, "RT-5000", None]], "value string"
    )
    expected = sorted([*OBFUSCATED_EMAILS * 2, "RT-5000", "user_4711", "user_4711"])
    assert (
        get_discovered_identifiers(
            spark, known=known_df, rules=BootstrapConfig(turns=1)
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(documents(spark, [])).isEmpty()
