"""Sequence packing for training data. Documents are split only when they exceed the sequence length.

Only piece lengths are shuffled. Pieces are hash-partitioned into groups of bounded size, regardless of their source,
and each group is bin-packed by :mod:`kronefolio.llm.bins`. The pieces from each group's least-filled sequence are then
repacked together, so using many groups wastes very little capacity.
"""

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kronefolio.llm.bins import pack
from kronefolio.llm.rows import materialize_findings, valid_text
from kronefolio.llm.tokenizing import build_text_encoder
from kronefolio.sinks.scratch import materialize

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 65_536

_PLACEMENT_SCHEMA = (
    "piece_no long, length long, sequence_id long, offset long, is_leftover boolean"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    group_pieces: int = GROUP_PIECES,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    ``eos_token_id`` is appended to each document, so null or empty text yields just that token. Documents longer than
    ``capacity`` are split into full-length pieces and a remainder. Rows with null or duplicate ids are also packed.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``ids_crc32``, ``ids`` (if ``with_ids`` is set), ``sequence_id`` and ``offset`` (in the sequence, without gaps).
    """
    split_docs = _split_documents(
        docs,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        capacity,
        eos_token_id,
        with_ids,
    )
    pieces = materialize_findings(
        split_docs.withColumn("piece_no", F.monotonically_increasing_id()), "pieces"
    )
    placements = assign_sequence_offsets(
        pieces.select("piece_no", "length"), capacity, group_pieces
    )
    return pieces.join(placements, "piece_no").drop("piece_no")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Assemble pieces packed using ``with_ids=True`` into rows of ``sequence_id``, ``ids`` and ``piece_offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS piece_offsets"
    )


def assign_sequence_offsets(
    pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece.

    ``piece_no`` must be unique and ``length`` must be between 1 and ``capacity``. Each sequence's id is the
    ``piece_no`` of its first piece.
    """
    is_full = F.col("length") == capacity
    full_sequences = pieces.where(is_full).selectExpr(
        "piece_no", "piece_no AS sequence_id", "0L AS offset"
    )
    placements = materialize(
        _pack_groups(pieces.where(~is_full), capacity, group_pieces), "places"
    )
    repacked = _pack_groups(
        placements.where("is_leftover").select("piece_no", "length"),
        capacity,
        group_pieces,
    )
    return full_sequences.unionByName(
        placements.where("NOT is_leftover")
        .unionByName(repacked)
        .select(full_sequences.columns)
    )


def _split_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int,
    eos_token_id: int,
    with_ids: bool,
) -> DataFrame:
    fields = {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }
    pieces_type = pa.list_(
        pa.struct(fields | ({"ids": pa.list_(pa.int32())} if with_ids else {}))
    )

    def iter_pieces(token_ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(token_ids, eos_token_id).astype("<i4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            metadata = (piece_index, start, len(piece_tokens), zlib.crc32(piece_tokens))
            yield (*metadata, piece_tokens) if with_ids else metadata

    @F.arrow_udf(from_arrow_type(pieces_type))
    def tokenize_and_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = build_text_encoder(tokenizer_json)
        for texts in batches:
            yield pa.array(
                [list(iter_pieces(ids)) for ids in encode(texts)], pieces_type
            )

    return docs.select("doc_id", F.inline(tokenize_and_split(valid_text())))


def _pack_groups(pieces: DataFrame, capacity: int, group_pieces: int) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        # Sort so that the result is deterministic across task retries.
        group = group.sort_by("piece_no")
        piece_numbers = group["piece_no"].to_pylist()
        lengths = group["length"].to_pylist()
        bins = pack(lengths, capacity)
        rows = [
            (
                piece_numbers[item],
                lengths[item],
                piece_numbers[items[0]],
                offset,
                items is bins[-1],
            )
            for items in bins
            for item, offset in zip(
                items, accumulate((lengths[item] for item in items), initial=0)
            )
        ]
        return pa.table(
            list(map(pa.array, zip(*rows))),
            ["piece_no", "length", "sequence_id", "offset", "is_leftover"],
        )

    num_groups = max(math.ceil(pieces.count() / group_pieces), 1)
    grouped = pieces.withColumn(
        "group", F.pmod(F.xxhash64("piece_no"), F.lit(num_groups))
    ).groupBy("group")
    return grouped.applyInArrow(pack_group, _PLACEMENT_SCHEMA)
