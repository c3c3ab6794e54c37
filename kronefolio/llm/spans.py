"""Regex-based PII detection and masking of arbitrary text spans.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and ``end`` is exclusive.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from kronefolio.llm.arrays import blocks, let, prefix_scan

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# One regex per kind of PII. The lookbehinds and possessive quantifiers do not change the matches, but prevent
# quadratic backtracking and stack overflows on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_regex_spans(text: Column) -> Column:
    """Find each pattern's leftmost non-overlapping matches and return the valid ones, ordered by kind, then start.

    IP octets must be at most 255. Card numbers need 16 to 19 digits that pass the Luhn check, and phone numbers need
    8 to 15 digits.
    """
    no_spans = F.array().cast(SPANS_SCHEMA)

    def find_spans(kind: str, is_valid: Callable[[Column], Column]) -> Column:
        def to_valid_spans(matches: Column) -> Column:
            valid = F.filter(
                locate_matches(matches, F.split(text, PII_PATTERNS[kind])),
                lambda match: is_valid(match["value"]),
            )
            spans = F.transform(
                valid, lambda match: span(kind, match["start"], match["end"])
            )
            return F.when(F.exists(matches, is_valid), spans).otherwise(no_spans)

        return let(
            F.regexp_extract_all(text, F.lit(PII_PATTERNS[kind]), 0), to_valid_spans
        )

    numeric = F.concat(
        find_spans("ip", _is_ip_address),
        find_spans("card", _is_card),
        find_spans("phone", _is_phone),
    )
    return F.concat(
        F.when(
            text.contains("@"), find_spans("email", lambda _: F.lit(True))
        ).otherwise(no_spans),
        F.when(text.rlike("[0-9]"), numeric).otherwise(no_spans),
    )


def span(kind: str, start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def locate_matches(matches: Column, gaps: Column) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each regex match, given the unmatched text around the matches."""
    lengths = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )
    ends = F.slice(prefix_scan(lengths, add), 2, F.size(matches))

    def with_offsets(value: Column, end: Column) -> Column:
        return F.struct(
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
        )

    return F.zip_with(matches, ends, with_offsets)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged and take the first one's kind."""

    def to_sort_key(s: Column) -> Column:
        return F.struct(
            s["start"].alias("start"),
            -s["end"],
            s["end"].alias("end"),
            s["kind"].alias("kind"),
        )

    def apply_masks(sorted_spans: Column, max_ends: Column) -> Column:
        annotated_spans = F.transform(
            sorted_spans, lambda s, i: s.withField("covered", F.get(max_ends, i))
        )
        masked_blocks = F.transform(
            let(annotated_spans, blocks), lambda block: _masked_block(text, block)
        )
        return F.concat(
            F.array_join(masked_blocks, ""),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    return let(
        F.sort_array(F.transform(spans, to_sort_key)),
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest),
            lambda max_ends: apply_masks(ordered, max_ends),
        ),
    )


def _masked_block(text: Column, spans: Column) -> Column:
    """Concatenate each span's preceding text and label, skipping spans that start in already ``covered`` text."""
    offset = F.get(spans, 0)["covered"]

    def mask_segment(segment: Column) -> Column:
        def mask_span(s: Column) -> Column:
            prefix = F.substr(
                segment, s["covered"] - offset + 1, s["start"] - s["covered"]
            )
            label = F.format_string("[%s]", F.upper(s["kind"]))
            return F.when(s["start"] >= s["covered"], F.concat(prefix, label))

        return F.array_join(F.transform(spans, mask_span), "")

    return let(
        F.substr(text, offset + 1, F.array_max(spans["start"]) - offset), mask_segment
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _is_card(value: Column) -> Column:
    reversed_digits = F.reverse(F.split(_extract_digits(value), "").cast("array<int>"))
    doubled = F.transform(reversed_digits, lambda digit, i: digit * (i % 2 + 1))
    checksum = F.aggregate(
        doubled, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
    )
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)
