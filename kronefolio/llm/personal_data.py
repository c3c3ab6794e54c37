"""PII detection by bootstrapping context patterns (Brin, 1998; Agichtein and Gravano, 2000).

Email addresses, IP addresses, card numbers and phone numbers are matched by regex and used as seeds. An *instance* is
any token of five or more characters that contains a digit or internal punctuation and so is not a plain word. A
*pattern* is the preceding word, the two preceding words, or the words on both sides. Patterns and instances form a
bipartite graph that is scored iteratively:

- A pattern's confidence is the total trust score of its distinct instances divided by all evidence for and against it.
  Each plain word in its slot anywhere in the corpus counts as one negative, each untrusted instance as a fraction of
  one, and a pseudocount of one accounts for unseen data. As a result, "write to _" can score highly but "the _" cannot.
- An instance's trust score is the probability that at least one of its high-confidence patterns is correct.

Trusted instances seed the next iteration. Finally, all their mentions, in any context, become spans of kind
``identifier``. All logic uses DataFrame expressions, and text is searched without being shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.llm.arrays import let
from kronefolio.llm.rows import DOCUMENT_KEY, document_key, valid_text, join_findings
from kronefolio.llm.spans import (
    PII_PATTERNS,
    SPANS_SCHEMA,
    find_regex_spans,
    locate_matches,
    mask_spans,
    span,
)
from kronefolio.operators.joins import skewed_join, sparse_join
from kronefolio.operators.screen import split_by_bloom_filter
from kronefolio.sinks.scratch import materialize

DISCOVERED_KIND = "identifier"
KINDS = (*PII_PATTERNS, DISCOVERED_KIND)
PATTERN_COLUMNS = ("second_before", "before", "after")

_MIN_CHARACTERS = 5
_WORD = r"[\p{L}\p{M}]++(?:-[\p{L}\p{M}]++)*+"
_ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]"
_CONNECTOR = r"[._%+@()\[\]/-]"
# Matches alphanumeric runs joined by punctuation or by spaces between digits, excluding plain words.
_INSTANCE = (
    rf"(?<!{_ALPHANUMERIC})(?<![\p{{L}}\p{{M}}]-)(?!{_WORD}(?!{_CONNECTOR}{{0,2}}{_ALPHANUMERIC}))"
    rf"(?:[+(](?=\d))?{_ALPHANUMERIC}++(?:(?:{_CONNECTOR}{{1,2}}|(?<=\d)[ ().-]{{1,2}}(?=\d)){_ALPHANUMERIC}++)*+"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for pattern bootstrapping.

    A pattern must have ``min_support`` distinct trusted instances and reach ``min_confidence``. ``unknown_weight`` is
    the penalty per untrusted instance. ``turns`` caps the number of iterations to limit semantic drift.
    """

    min_support: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.1
    turns: int = 4


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    rules: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row, including duplicates. Spans are sorted by ``KINDS``, then start.

    ``known`` can supply additional seeds, such as customer numbers, in its ``value`` column. Null or empty text has no
    spans. Regex matches are always included, regardless of the learned patterns.
    """
    return _find_spans(docs, known, rules).select("doc_id", "spans")


def redact_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    rules: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Mask the spans found by :func:`find_personal_data` and update ``n_chars`` on masked rows if the column exists.

    No rows are dropped, and rows without PII are unchanged. Masking can expose an adjacent number, such as a card
    number directly before an IP address, so modified text gets a second regex pass.
    """
    findings = _find_spans(docs, known, rules).filter("size(spans) > 0").distinct()
    joined = join_findings(docs, materialize(findings, "personal-data"))
    first_pass = mask_spans(F.make_valid_utf8("document.text"), F.col("spans"))
    second_pass = let(
        first_pass,
        lambda text: let(
            find_regex_spans(text),
            lambda exposed_spans: mask_spans(text, exposed_spans),
        ),
    )
    masked = joined.withColumn("masked", F.when(F.isnotnull("spans"), second_pass))
    redacted_doc = F.col("document").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", F.length("masked").cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.isnull("spans"), F.col("document")).otherwise(redacted_doc)
    return masked.select(F.inline(F.array(document)))


def discover_identifiers(
    graph: DataFrame,
    seeds: DataFrame,
    plain_word_counts: DataFrame,
    rules: BootstrapConfig,
) -> DataFrame:
    """Propagate trust scores from ``seeds`` over the distinct (pattern, ``value``) edges of ``graph``.

    ``plain_word_counts`` holds the ``count`` of plain words in each pattern's slot. Returns ``value`` and ``trust``
    for each non-seed instance that occurs in a high-confidence pattern.
    """
    seeds = seeds.select("value", F.lit(1.0).alias("trust"))
    discovered, previous_count = seeds.limit(0), 0
    for _ in range(rules.turns):
        patterns = materialize(
            _confident_patterns(
                graph, seeds.unionByName(discovered), plain_word_counts, rules
            ),
            "patterns",
        )
        if patterns.isEmpty():
            break
        error_probability = F.exp(F.sum(F.log1p(-F.col("confidence"))))
        scored = (
            skewed_join(graph, patterns, PATTERN_COLUMNS, "inner")
            .groupBy("value")
            .agg((1 - error_probability).alias("trust"))
        )
        discovered = materialize(scored.join(seeds, "value", "anti"), "instances")
        if previous_count == (previous_count := discovered.count()):
            break
    return discovered


def _confident_patterns(
    graph: DataFrame,
    trusted: DataFrame,
    plain_word_counts: DataFrame,
    rules: BootstrapConfig,
) -> DataFrame:
    aggregations = (
        F.count("trust").alias("support"),
        F.sum("trust").alias("trust"),
        F.count("*").alias("instances"),
    )
    patterns = (
        skewed_join(graph, trusted, ["value"])
        .groupBy(*PATTERN_COLUMNS)
        .agg(*aggregations)
    )
    candidates = patterns.filter(F.col("support") >= rules.min_support).join(
        plain_word_counts, list(PATTERN_COLUMNS), "left"
    )
    negative_evidence = (
        F.zeroifnull("count")
        + rules.unknown_weight * (F.col("instances") - F.col("trust"))
        + 1
    )
    scored = candidates.select(
        *PATTERN_COLUMNS,
        (F.col("trust") / (F.col("trust") + negative_evidence)).alias("confidence"),
    )
    return scored.filter(F.col("confidence") >= rules.min_confidence)


def _find_spans(
    docs: DataFrame, known: DataFrame | None, rules: BootstrapConfig
) -> DataFrame:
    """Return the document key and PII ``spans`` for each row."""
    texts = docs.select(*document_key(), valid_text().alias("text"))
    scanned = texts.select(
        *DOCUMENT_KEY,
        find_regex_spans(F.col("text")).alias("spans"),
        _extract_mentions(F.col("text")).alias("mentions"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    scanned = materialize(scanned, "mentions")
    mentions = scanned.select("row_no", F.inline("mentions"))

    graph = materialize(
        _explode_patterns(mentions, "value").distinct(), "pattern-graph"
    )
    seeds = (
        graph.select("value")
        .distinct()
        .filter(F.size(find_regex_spans(F.col("value"))) > 0)
    )
    extra_seeds = (
        seeds.limit(0) if known is None else known.select("value").subtract(seeds)
    )
    seeds = materialize(seeds.unionByName(extra_seeds), "seeds")
    identifiers = (
        discover_identifiers(
            graph, seeds, _count_plain_fillers(texts, graph, rules), rules
        )
        .select("value")
        .unionByName(extra_seeds)
    )

    sorted_spans = F.sort_array(
        F.collect_list(span(DISCOVERED_KIND, F.col("start"), F.col("end")))
    )
    identifier_spans = (
        sparse_join(mentions, identifiers, ["value"], "semi")
        .groupBy("row_no")
        .agg(sorted_spans.alias("added"))
    )
    spans = F.concat("spans", F.coalesce("added", F.array().cast(SPANS_SCHEMA)))
    return scanned.join(identifier_spans, "row_no", "left").select(
        *DOCUMENT_KEY, spans.alias("spans")
    )


def _words(stretch: Column) -> Column:
    return F.regexp_extract_all(F.lower(stretch), F.lit(_WORD), 0)


def _context_columns(
    words_before: Column, position: Column, next_word: Column
) -> list[Column]:
    context_words = (
        F.get(words_before, position - 2),
        F.get(words_before, position - 1),
        next_word,
    )
    return [word.alias(name) for word, name in zip(context_words, PATTERN_COLUMNS)]


def _extract_mentions(text: Column) -> Column:
    """Extract each instance with its offsets and context words. Context stops at the adjacent ``_INSTANCE`` match."""

    def build_mentions(values: Column, gaps: Column) -> Column:
        def attach_context(gap_words: Column) -> Column:
            def build_mention(match: Column, index: Column) -> Column:
                left = F.get(gap_words, index)
                right = F.get(gap_words, index + 1)
                fields = (match[name].alias(name) for name in ("value", "start", "end"))
                return F.struct(
                    *fields, *_context_columns(left, F.size(left), F.get(right, 0))
                )

            return F.transform(locate_matches(values, gaps), build_mention)

        mentions = let(F.transform(gaps, _words), attach_context)
        return F.filter(
            mentions, lambda mention: F.length(mention["value"]) >= _MIN_CHARACTERS
        )

    return let(
        F.regexp_extract_all(text, F.lit(_INSTANCE), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, _INSTANCE), lambda gaps: build_mentions(values, gaps)),
        ),
    )


def _explode_patterns(contexts: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each context into one row per pattern, with empty strings in the columns a pattern does not use."""
    templates = (("before",), ("second_before", "before"), ("before", "after"))
    empty_columns = {name: F.lit("").alias(name) for name in PATTERN_COLUMNS}
    patterns = (
        F.struct(
            *(
                name if name in template else empty_columns[name]
                for name in PATTERN_COLUMNS
            )
        )
        for template in templates
    )
    return contexts.select(*extra_columns, F.inline(F.array(*patterns))).dropna(
        subset=list(PATTERN_COLUMNS)
    )


def _count_plain_fillers(
    texts: DataFrame, graph: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Count plain words across the corpus that fill the slot of each pattern that could reach ``min_support``."""

    def build_contexts(words: Column) -> Column:
        return F.transform(
            words,
            lambda _, position: F.struct(
                *_context_columns(words, position, F.get(words, position + 1))
            ),
        )

    eligible = materialize(
        graph.groupBy(*PATTERN_COLUMNS)
        .count()
        .filter(F.col("count") >= rules.min_support),
        "eligible",
    )
    gaps = texts.select(F.explode(F.split("text", _INSTANCE)).alias("gap"))
    occurrences, _ = split_by_bloom_filter(
        _explode_patterns(
            gaps.select(F.inline(let(_words(F.col("gap")), build_contexts)))
        ),
        eligible,
        PATTERN_COLUMNS,
    )
    return materialize(occurrences.groupBy(*PATTERN_COLUMNS).count(), "plain-fillers")
