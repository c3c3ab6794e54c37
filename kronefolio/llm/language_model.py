"""A Kneser-Ney trigram model stored as a sharded count table, and the join that scores documents against it.

Trigrams are partitioned by middle word, so one shard serves both the bigram and the trigram lookup. A word that is too
frequent for one shard (a hot key) is salted by the next word, and its context statistics are aggregated across shards.
Only a bounded list of the most frequent words, with a few values for each, is broadcast to every task. The rest of the
vocabulary stays in a table, which is joined to the distinct non-broadcast tokens of each block of texts.

A hot word has many contexts and many shards, so a context's aggregated statistics are sent back only to the shards that
hold some of its trigrams. The other shards are missing only its backoff weight. That weight is applied one token
earlier, by the single shard that serves trigrams ending in the context's two words. As a result, shard size does not
grow with a word's total number of contexts.

During scoring, a block of texts sends each shard one compressed lookup request of under five bytes per trigram. The
shard returns one compressed response, with a partial sum for each text that had trigrams in the request.

Tokens are alphanumeric or punctuation sequences, lowercased and with every digit normalized to 0.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kronefolio.llm import kneser_ney as kn
from kronefolio.llm.rows import valid_text
from kronefolio.llm.texts import (
    iter_text_bytes,
    in_slices,
    translate_words,
    unpack_uint32,
)
from kronefolio.session import settings
from kronefolio.sinks.scratch import materialize, scratch_folder, scratch_scope

BROADCAST_WORDS = 250_000
SHARD_TOKENS = 1_000_000
PASSES = 3

_BLOCK_BYTES = 1 << 23
# Costs are summed as fixed-point integers in units of this many nats, so that the sum is order-independent.
_COST_UNIT = 1e-7
_CONTEXT_STAT_COLUMNS = ("total", "once", "twice", "more")
_HASHES_TYPE = pa.list_(pa.int64())
_BLOCKS_SCHEMA = pa.schema(
    {
        "codes": "binary",
        "lengths": "binary",
        "hashes": _HASHES_TYPE,
        "others": pa.list_(pa.string()),
    }
)
_LOOKUP_REQUESTS_SCHEMA = pa.schema(
    {
        "task": "int32",
        "block": "int64",
        "shard": "int64",
        "question": "binary",
        "followed": "binary",
        "hashes": _HASHES_TYPE,
    }
)
# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Vocabulary:
    """A model's ``size`` word ids, each mapped to the range of shards that hold the trigrams with it as middle word.

    ``words`` lists the broadcast words in id order. All higher ids share the last entry of ``first_shard`` and
    ``spread``.
    """

    words: pa.Array
    size: int
    rare_words: int
    shards: int
    first_shard: np.ndarray
    spread: np.ndarray

    @property
    def shipped(self) -> int:
        """The first id that is not broadcast and must be looked up with a join."""
        return kn.FIRST_WORD + len(self.words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return a code for each token, the token count of each text, and the distinct non-broadcast tokens.

        A broadcast word's code is its id. Other tokens get consecutive codes starting at :attr:`shipped`.
        """
        other_tokens = []

        def encode_tokens(tokens: pa.Array) -> pa.Array:
            codes = (
                pc.index_in(tokens, value_set=self.words).fill_null(-1).to_numpy()
                + kn.FIRST_WORD
            )
            is_word = pc.binary_length(tokens).to_numpy() > 0
            needs_lookup = is_word & (codes < kn.FIRST_WORD)
            codes[needs_lookup] = self.shipped + np.arange(needs_lookup.sum())
            other_tokens.append(tokens.filter(needs_lookup))
            buffers = 4 * np.cumulative_sum(
                is_word, dtype=np.int64, include_initial=True
            ), codes[is_word].astype("<u4")
            return pa.Array.from_buffers(
                pa.large_binary(), len(tokens), [None, *map(pa.py_buffer, buffers)]
            )

        words = pc.ascii_split_whitespace(texts)
        codes, offsets = unpack_uint32(
            translate_words(
                words, lambda batch: translate_words(_tokenize(batch), encode_tokens)
            )
        )
        return codes, np.diff(offsets), pa.concat_arrays(other_tokens)

    def routes(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's first shard and the number of shards it spans."""
        middle = contexts >> kn.ID_BITS
        route_index = middle.clip(max=self.shipped)
        return (
            self.first_shard[route_index] + middle - route_index
        ) % self.shards, self.spread[route_index]

    def shard_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each trigram's shard, which does not depend on its first word."""
        first_shard, span = self.routes(contexts)
        return (first_shard + words % span) % self.shards

    def is_prepaid(self, words: np.ndarray) -> np.ndarray:
        """Return whether contexts ending in each word have their backoff weight applied at that word, not the next."""
        return (self.spread.take(words, mode="clip") > 1) & (words != kn.BOUNDARY)

    def readers(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of shards that need each cross-shard context even if they hold none of its n-grams.

        The result has the same format as :meth:`routes`.
        """
        (first_shard, span), (middle, first) = self.routes(
            contexts
        ), kn.unpack_id_pairs(contexts)
        has_early_backoff = self.is_prepaid(middle) & (first != kn.WILDCARD_ID)
        backoff_shard = self.shard_of(kn.pack_id_pairs(first, kn.WILDCARD_ID), middle)
        return np.where(has_early_backoff, backoff_shard, first_shard), np.where(
            has_early_backoff, 1, span
        )

    def deal(
        self, block: pa.StructScalar
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Partition a block's :func:`kneser_ney.trigrams` by shard. Its tokens must already have been looked up."""
        [codes], [lengths] = (
            kn.decompress(block[name].as_py(), 1) for name in ("codes", "lengths")
        )
        ids = np.arange(codes.max(initial=0) + 1, dtype=np.int32)
        ids[self.shipped :] = kn.UNKNOWN
        ids[self.shipped + _get_lookup_field(block, "place")] = _get_lookup_field(
            block, "word"
        )
        contexts, words, text_indices = kn.trigrams(
            ids[codes], lengths.astype(np.int64)
        )
        shard_ids = self.shard_of(contexts, words)
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        for shard, indices in enumerate(
            np.split(order, np.cumsum(np.bincount(shard_ids)))
        ):
            if len(indices):
                yield shard, contexts[indices], words[indices], text_indices[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A trained, sharded trigram model.

    For each ``shard``, ``shards`` has one row of packed ``counts`` and at most one row of packed cross-shard context
    statistics (``spread``). ``followed`` holds the continuation count of each broadcast id. ``other_words`` holds the
    rest of the vocabulary: each ``token`` with its id (``word``) and continuation count (``followed``).
    """

    vocabulary: Vocabulary
    other_words: DataFrame
    shards: DataFrame
    followed: np.ndarray
    unigrams: kn.Unigrams
    discounts: list[np.ndarray]


def train_language_model(
    trusted_docs: DataFrame,
    broadcast_words: int = BROADCAST_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Train a model on every trigram in the ``text`` column, partitioned into shards of about ``shard_tokens`` tokens.

    The vocabulary is every token seen at least twice. The ``broadcast_words`` most frequent are sent to every task and
    the rest are joined, which does not affect probabilities. Singletons and unseen tokens map to one unknown word and
    share its probability equally. An empty corpus gives a uniform model. Raises ``ValueError`` if the word ids do not
    fit in 31 bits.
    """
    spark = trusted_docs.sparkSession
    texts = _texts(trusted_docs)
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        vocabulary, other_words = _build_vocabulary(
            texts.select("text"), broadcast_words, shard_tokens
        )
        counts_df = _materialize_step(
            spark,
            partial(_count_trigrams, texts, vocabulary, other_words),
            "trigram-counts",
        )
        cross_shard_stats = materialize(
            _aggregate_cross_shard_contexts(counts_df, vocabulary.shards),
            "spread-contexts",
        )
        by_word = counts_df.select(F.inline("followers")).groupBy("word")
        unigram_counts = materialize(
            by_word.agg(F.sum("count").alias("followed")), "continuation-counts"
        )
        other_words = materialize(
            other_words.join(unigram_counts, "word"), "other-words"
        )
    broadcast_rows = unigram_counts.where(F.col("word") < vocabulary.shipped).toArrow()
    broadcast_counts = np.zeros(vocabulary.shipped, np.int64)
    broadcast_counts[broadcast_rows["word"].to_numpy()] = broadcast_rows[
        "followed"
    ].to_numpy()
    buckets = (F.count_if(F.col("followed") == count) for count in range(1, 5))
    num_seen, total, *histogram = unigram_counts.agg(
        F.count("*"), F.zeroifnull(F.sum("followed")), *buckets
    ).first()
    unigrams = kn.Unigrams(vocabulary.size, num_seen, total, np.array(histogram))
    histograms = counts_df.agg(
        *(F.zeroifnull(F.sum(F.col("counts_of_counts")[index])) for index in range(8))
    ).first()
    shards = counts_df.select("shard", "counts").unionByName(
        cross_shard_stats, allowMissingColumns=True
    )
    discounts_by_order = [
        kn.discounts(order_histogram)
        for order_histogram in np.split(np.array(histograms), 2)
    ]
    return LanguageModel(
        vocabulary, other_words, shards, broadcast_counts, unigrams, discounts_by_order
    )


def cross_entropies(
    docs: DataFrame, model: LanguageModel, passes: int = PASSES
) -> DataFrame:
    """Return the ``cross_entropy`` for each ``text_hash`` in nats per token, including the end-of-text marker.

    Texts without tokens are omitted. Documents are joined to the model in ``passes`` equal hash buckets, so that only
    one bucket uses shuffle space at a time.
    """
    spark, texts = docs.sparkSession, _texts(docs)
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        buckets = (
            texts.where(F.pmod("text_hash", F.lit(passes)) == index)
            for index in range(passes)
        )
        scored = [
            _materialize_step(spark, partial(_score, bucket, model), "cross-entropies")
            for bucket in buckets
        ]
    return reduce(DataFrame.unionByName, scored)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        valid_text().alias("text"), F.xxhash64("text").alias("text_hash")
    )


def _materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``step`` and clean up its intermediate scratch tables."""
    path = f"{scratch_folder(spark, label)}/rows"
    with scratch_scope():
        result = step()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        texts for batch in batches for texts in in_slices(batch["text"], _BLOCK_BYTES)
    )


def _tokenize(words: pa.Array) -> pa.ListArray:
    """Split each word into normalized tokens. The result may include leading and trailing empty tokens."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), "[1-9]", "0")
    return pc.utf8_split_whitespace(
        pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", r" \0 ")
    )


def _build_vocabulary(
    texts: DataFrame, broadcast_words: int, shard_tokens: int
) -> tuple[Vocabulary, DataFrame]:
    """Build the broadcast vocabulary and a table mapping each remaining ``token`` to its id (``word``)."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count tokens per chunk. The empty token holds the number of texts, which approximates the boundary count."""
        for chunk in _iter_text_chunks(batches):
            words, word_counts = pc.value_counts(
                pc.ascii_split_whitespace(chunk).flatten()
            ).flatten()
            tokens = _tokenize(words)
            token_table = pa.table(
                {
                    "token": tokens.flatten(),
                    "count": word_counts.take(tokens.value_parent_indices()),
                }
            )
            grouped = token_table.filter(pc.field("token") != "").group_by(
                "token", use_threads=False
            )
            yield from grouped.aggregate([("count", "sum")]).rename_columns(
                token_table.column_names
            ).to_batches()
            yield pa.record_batch([[""], [len(chunk)]], schema=token_table.schema)

    by_token = texts.mapInArrow(count_tokens, "token string, count long").groupBy(
        "token"
    )
    token_counts = materialize(
        by_token.agg(F.sum("count").alias("count")), "token-counts"
    )
    is_word = F.col("token") != ""
    sums = (
        F.zeroifnull(F.sum(F.when(condition, F.col("count"))))
        for condition in (is_word, ~is_word)
    )
    num_distinct, num_tokens, num_boundaries = token_counts.agg(
        F.count_if(is_word), *sums
    ).first()
    repeated_words = token_counts.where(is_word & (F.col("count") > 1))
    top_words = (
        repeated_words.orderBy(F.desc("count"), "token")
        .limit(broadcast_words)
        .toArrow()
    )
    tail_words = repeated_words
    if len(top_words):
        token, count = (column[-1].as_py() for column in top_words.columns)
        tail_words = repeated_words.where(
            (F.col("count") < count)
            | (F.col("count") == count) & (F.col("token") > token)
        )
    other_words, size = _assign_word_ids(
        tail_words.select("token"), kn.FIRST_WORD + len(top_words)
    )
    num_singletons = num_distinct - (size - kn.FIRST_WORD)
    max_tail_count = tail_words.agg(F.zeroifnull(F.max("count"))).first()[0]
    counts = np.concatenate(
        [
            [num_singletons, num_boundaries],
            top_words["count"].to_numpy(),
            [max_tail_count],
        ]
    )
    num_shards = max(math.ceil((num_tokens + num_boundaries) / shard_tokens), 1)
    span = np.ceil(4 * counts / shard_tokens).clip(1, num_shards).astype(np.int32)
    # Assign words round-robin in descending frequency order to keep the shards balanced.
    first_shard = ((np.cumsum(span) - span) % num_shards).astype(np.int32)
    return (
        Vocabulary(
            top_words["token"].combine_chunks(),
            size,
            num_singletons,
            num_shards,
            first_shard,
            span,
        ),
        other_words,
    )


def _assign_word_ids(tokens: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """Assign consecutive ids from ``first_id``, one contiguous range per partition. Also return the next unused id."""
    indexed = materialize(
        tokens.withColumn("mark", F.monotonically_increasing_id()), "numbered-words"
    )
    partition = F.shiftright("mark", _ROW_BITS).cast("int")
    row = F.col("mark") % (1 << _ROW_BITS)
    sizes = dict(indexed.groupBy(partition).count().collect())
    offsets = np.cumsum(
        [first_id, *(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))]
    )
    if offsets[-1] > kn.WILDCARD_ID:
        raise ValueError(
            f"a vocabulary has at most {kn.WILDCARD_ID - kn.FIRST_WORD} words"
        )
    return indexed.select(
        "token", (F.get(F.lit(offsets), partition) + row).alias("word")
    ), int(offsets[-1])


def _blocks(
    texts: DataFrame, vocabulary: Vocabulary, other_words: DataFrame
) -> DataFrame:
    """Encode texts as one row per ``block``, materialized so that a retried task sees the same blocks.

    Each row has the packed ``codes`` and ``lengths`` from :meth:`Vocabulary.encode` and the ``hashes`` of its texts.
    ``found`` lists the block's matches in ``other_words``, sorted by id, each with its index (``place``) among the
    block's non-broadcast tokens.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining_hashes = batch["text_hash"].to_numpy()
            for chunk in in_slices(batch["text"], _BLOCK_BYTES):
                hashes = remaining_hashes[: len(chunk)]
                remaining_hashes = remaining_hashes[len(chunk) :]
                codes, lengths, other_tokens = vocabulary.encode(chunk)
                token_list = pa.ListArray.from_arrays(
                    [0, len(other_tokens)], other_tokens.cast(pa.string())
                )
                yield pa.record_batch(
                    [
                        [kn.compress(codes)],
                        [kn.compress(lengths)],
                        [hashes],
                        token_list,
                    ],
                    schema=_BLOCKS_SCHEMA,
                )

    def look_up_tokens() -> DataFrame:
        id_columns = {
            "task": F.spark_partition_id(),
            "block": F.monotonically_increasing_id(),
        }
        blocks = materialize(
            texts.mapInArrow(
                encode_blocks, from_arrow_schema(_BLOCKS_SCHEMA)
            ).withColumns(id_columns),
            "coded-blocks",
        )
        matched = blocks.select(
            "block", F.posexplode("others").alias("place", "token")
        ).join(other_words, "token")
        entry = F.struct("word", *matched.drop("word", "block", "token").columns)
        lookups = matched.groupBy("block").agg(
            F.sort_array(F.collect_list(entry)).alias("found")
        )
        return (
            blocks.drop("others")
            .join(lookups, "block", "left")
            .withColumn("found", F.coalesce("found", F.array()))
        )

    return _materialize_step(texts.sparkSession, look_up_tokens, "text-blocks")


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (block for batch in batches for block in batch.to_struct_array())


def _get_lookup_field(block: pa.StructScalar, field: str) -> np.ndarray:
    return block["found"].values.field(field).to_numpy()


def _count_trigrams(
    texts: DataFrame, vocabulary: Vocabulary, other_words: DataFrame
) -> DataFrame:
    """Return each shard's packed trigram counts and the partial aggregates to be summed across shards."""

    def count_block_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            for shard, contexts, words, _ in vocabulary.deal(block):
                trigrams = kn.count_ngrams(contexts, words, np.ones_like(words))
                yield pa.record_batch(
                    {"shard": [shard], "counts": [_pack_counts(trigrams)]}
                )

    def merge_counts(key: tuple, blocks: pa.Table) -> pa.Table:
        trigrams = kn.count_ngrams(
            *map(
                np.concatenate, zip(*map(_unpack_counts, blocks["counts"].to_pylist()))
            )
        )
        bigrams = kn.continuation_bigrams(trigrams)
        contexts, stats = map(
            np.concatenate, zip(kn.context_stats(bigrams), kn.context_stats(trigrams))
        )
        is_cross_shard = vocabulary.routes(contexts)[1] > 1
        first_shard, num_readers = vocabulary.readers(contexts[is_cross_shard])
        routes = {
            "context": contexts[is_cross_shard],
            "first": first_shard.astype(np.int32),
            "shards": num_readers,
        }
        partial_stats = pa.table(
            routes | dict(zip(_CONTEXT_STAT_COLUMNS, stats[is_cross_shard].T))
        )
        row = {
            "shard": [key[0]],
            "counts": [_pack_counts(trigrams)],
            "counts_of_counts": [
                np.concatenate(
                    [
                        kn.counts_of_counts(ngrams.counts)
                        for ngrams in (bigrams, trigrams)
                    ]
                )
            ],
            "followers": _to_list_array(
                pa.table(list(np.unique_counts(bigrams.words)), ["word", "count"])
            ),
            "parts": _to_list_array(partial_stats),
        }
        return pa.table(row)

    schema = (
        "shard long, counts binary, counts_of_counts array<long>, followers array<struct<word: long, count: long>>, "
        "parts array<struct<context: long, first: int, shards: int, total: long, once: long, twice: long, more: long>>"
    )
    blocks = _blocks(texts, vocabulary, other_words).mapInArrow(
        count_block_trigrams, "shard long, counts binary"
    )
    return (
        blocks.repartition(vocabulary.shards, "shard")
        .groupBy("shard")
        .applyInArrow(merge_counts, schema)
    )


def _aggregate_cross_shard_contexts(counts_df: DataFrame, num_shards: int) -> DataFrame:
    """Sum the statistics of each cross-shard context and route them to the shards that hold its n-grams or read it."""

    def pack_stats(key: tuple, rows: pa.Table) -> pa.Table:
        contexts, *stats = (
            column.to_numpy()
            for column in rows.drop_columns("shard").sort_by("context").columns
        )
        return pa.table(
            {"shard": [key[0]], "spread": [_pack_context_stats(contexts, stats)]}
        )

    by_context = counts_df.select("shard", F.inline("parts")).groupBy(
        "context", "first", "shards"
    )
    totals = by_context.agg(
        F.collect_list("shard").alias("holders"),
        *(F.sum(name).alias(name) for name in _CONTEXT_STAT_COLUMNS),
    )
    readers = f"transform(sequence(bigint(first), first + shards - 1), turn -> turn % {num_shards})"
    routed = totals.selectExpr(
        "context",
        *_CONTEXT_STAT_COLUMNS,
        f"explode(array_union(holders, {readers})) AS shard",
    )
    return routed.groupBy("shard").applyInArrow(pack_stats, "shard long, spread binary")


def _score(texts: DataFrame, model: LanguageModel) -> DataFrame:
    def aggregate_responses(responses: pa.Table) -> pa.Table:
        hashes = pc.list_flatten(responses["hashes"])
        token_counts, costs = np.zeros((2, len(hashes)), np.int64)
        for response in responses["answer"].to_pylist():
            index_deltas, partial_counts, high, low = kn.decompress(response, 4).astype(
                np.int64
            )
            token_counts[index_deltas.cumsum()] += partial_counts
            costs[index_deltas.cumsum()] += high << 32 | low
        scored = pa.table(
            {
                "text_hash": hashes,
                "cross_entropy": costs * _COST_UNIT / token_counts.clip(min=1),
            }
        )
        return scored.filter(token_counts > 0)

    blocks = _blocks(texts, model.vocabulary, model.other_words)
    by_block = _resolve_lookup_requests(
        _build_lookup_requests(blocks, model.vocabulary), model
    ).groupBy("task", "block")
    return by_block.applyInArrow(
        aggregate_responses, "text_hash long, cross_entropy double"
    ).dropDuplicates(["text_hash"])


def _build_lookup_requests(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build one lookup request per block and shard. Only one row per block carries the ``hashes`` of its texts.

    ``followed`` holds the unigram continuation counts for the non-broadcast last words of the request's trigrams.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            task_id = block["task"].as_py()
            block_id = block["block"].as_py()
            hashes = block["hashes"].values.to_numpy()
            other_ids = _get_lookup_field(block, "word")
            counts = _get_lookup_field(block, "followed")
            for shard, contexts, words, text_indices in vocabulary.deal(block):
                request = kn.compress(
                    *kn.unpack_id_pairs(contexts),
                    words,
                    np.diff(text_indices, prepend=0),
                )
                other_counts = kn.compress(
                    counts[
                        np.searchsorted(other_ids, words[words >= vocabulary.shipped])
                    ]
                )
                yield pa.record_batch(
                    [
                        [task_id],
                        [block_id],
                        [shard],
                        [request],
                        [other_counts],
                        [hashes],
                    ],
                    schema=_LOOKUP_REQUESTS_SCHEMA,
                )
                hashes = None

    return blocks.mapInArrow(build_requests, from_arrow_schema(_LOOKUP_REQUESTS_SCHEMA))


def _resolve_lookup_requests(requests: DataFrame, model: LanguageModel) -> DataFrame:
    """Join lookup requests to their shards. Each task loads one shard's rows first, then streams its requests."""
    unigrams = model.unigrams
    discounts = model.discounts
    num_shards = model.vocabulary.shards
    broadcast_counts = model.followed
    unknown_cost = math.log(model.vocabulary.rare_words + 1)
    has_early_backoff = model.vocabulary.is_prepaid(
        np.arange(model.vocabulary.shipped + 1)
    )

    def score_request(shard: kn.Shard, request: bytes, other_counts: bytes) -> bytes:
        middle, first, words, index_deltas = kn.decompress(request, 4)
        unigram_counts = broadcast_counts.take(words, mode="clip")
        unigram_counts[words >= len(broadcast_counts)] = kn.decompress(other_counts, 1)[
            0
        ]
        weights, residuals = shard.factors(
            kn.pack_id_pairs(middle, first),
            words,
            unigrams.probabilities(unigram_counts),
        )
        weights[has_early_backoff.take(middle, mode="clip")] = 1
        costs = _to_fixed_point(
            unknown_cost * (words == kn.UNKNOWN) - np.log(residuals)
        ) - _to_fixed_point(np.log(weights))
        early_indices = np.flatnonzero(has_early_backoff.take(words, mode="clip"))
        costs[early_indices] -= _to_fixed_point(
            np.log(
                shard.weights(
                    kn.pack_id_pairs(words[early_indices], middle[early_indices])
                )
            )
        )
        text_indices = index_deltas.cumsum(dtype=np.int64)
        unique_indices, costs = kn.sum_by(text_indices, costs)
        return kn.compress(
            np.diff(unique_indices, prepend=0),
            np.bincount(text_indices)[unique_indices],
            *np.divmod(costs, 1 << 32),
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, cross_shard_stats, shard = (
            kn.Ngrams(*np.zeros((3, 0), np.int64)),
            np.zeros((0, 5), np.int64),
            None,
        )
        for batch in batches:
            for packed in batch["counts"].drop_null():
                counts = _unpack_counts(packed.as_py())
            for packed in batch["spread"].drop_null():
                cross_shard_stats = _unpack_context_stats(packed.as_py())
            if request_rows := batch.filter(batch["question"].is_valid()):
                shard = shard or kn.Shard(counts, cross_shard_stats, *discounts)
                payloads = zip(
                    iter_text_bytes(request_rows["question"]),
                    iter_text_bytes(request_rows["followed"]),
                )
                responses = pa.array(
                    score_request(shard, *payload) for payload in payloads
                )
                yield request_rows.select(["task", "block", "hashes"]).append_column(
                    "answer", responses
                )

    # Replicate the model when it has fewer shards than the cluster has cores, so that all cores can serve requests.
    num_replicas = max(
        requests.sparkSession.sparkContext.defaultParallelism // num_shards, 1
    )
    rows = model.shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    ).unionByName(
        requests.withColumn("copy", F.col("task") % num_replicas),
        allowMissingColumns=True,
    )
    partitioned = rows.repartitionById(
        num_shards * num_replicas,
        (F.col("shard") * num_replicas + F.col("copy")).cast("int"),
    )
    model_first = partitioned.sortWithinPartitions(F.isnotnull("question"))
    return model_first.mapInArrow(
        score_partition, "task int, block long, hashes array<long>, answer binary"
    )


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats / _COST_UNIT).astype(np.int64)


def _delta_encode(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Delta-encode sorted contexts as high and low bit fields. The deltas are small, so they compress well."""
    return kn.unpack_id_pairs(np.diff(contexts, prepend=0))


def _pack_counts(trigrams: kn.Ngrams) -> bytes:
    return kn.compress(
        *_delta_encode(trigrams.contexts),
        trigrams.words,
        *np.divmod(trigrams.counts, 1 << 32),
    )


def _unpack_counts(block: bytes) -> kn.Ngrams:
    delta_high, delta_low, words, count_high, count_low = kn.decompress(block, 5)
    return kn.Ngrams(
        kn.pack_id_pairs(delta_high, delta_low).cumsum(),
        words,
        count_high.astype(np.int64) << 32 | count_low,
    )


def _pack_context_stats(contexts: np.ndarray, stats: list[np.ndarray]) -> bytes:
    return kn.compress(
        *_delta_encode(contexts), *np.concatenate(np.divmod(stats, 1 << 32))
    )


def _unpack_context_stats(block: bytes) -> np.ndarray:
    """Unpack a block into one row per context, holding the context followed by its statistics."""
    fields = kn.decompress(block, 2 + 2 * len(_CONTEXT_STAT_COLUMNS))
    high, low = np.split(fields[2:].astype(np.int64), 2)
    return np.column_stack(
        [kn.pack_id_pairs(*fields[:2]).cumsum(), *(high << 32 | low)]
    )


def _to_list_array(table: pa.Table) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        [0, len(table)], table.to_struct_array().combine_chunks()
    )
