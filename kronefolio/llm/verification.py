"""Verify groups of near-duplicate candidates without materialising all candidate pairs.

Each group member carries its current connected ``component``, and some are flagged ``is_probe``. Every probe is
compared with every member in a different component. Large groups are split into blocks of bounded size, and each task
processes one tile (a pair of blocks). The first pass uses only signatures and keeps the members that still have a
candidate match after the sequential test. The second pass joins in the text of only those members, compares full
shingle sets and returns a spanning forest of the verified pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.llm.crowds import prune_candidates
from kronefolio.llm.minhash import SequentialTest, shingle_set
from kronefolio.llm.texts import iter_text_bytes
from kronefolio.operators.joins import skewed_join
from kronefolio.sinks.scratch import materialize

# Target number of shingles per block. Each member counts as at least MIN_SHINGLES.
BLOCK_SHINGLES = 500_000
MIN_SHINGLES = 1000

_TILE_KEY = ("group", "low_block", "high_block")


class Verifier:
    """Verifies candidates among ``nodes``, a table of ``node``, ``n_shingles``, ``signature`` and ``text``."""

    def __init__(
        self,
        nodes: DataFrame,
        threshold: Fraction,
        test: SequentialTest,
        block_shingles: int,
    ) -> None:
        self._nodes = nodes
        self._threshold = threshold
        self._test = test
        self._block_shingles = block_shingles

    @property
    def block_members(self) -> int:
        """Approximate maximum number of members per block. Groups with at most this many probes take linear time."""
        return self._block_shingles // MIN_SHINGLES

    def thinned(self, members: DataFrame) -> DataFrame:
        """Prune members and probes without changing which components :meth:`links` connects."""
        return prune_candidates(
            materialize(members, "crowd-members"), self._nodes, self._threshold
        )

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges (``src``, ``dst``) between components connected by a verified pair in any group.

        ``members`` has ``group``, ``node``, ``n_shingles``, ``component``, ``is_probe`` and ``band``. Pairs that also
        collide in an earlier band are skipped, since that band's group handles them.
        """
        threshold, test = self._threshold, self._test
        tiles = materialize(self._tiles(materialize(members, "members")), "tiles")
        columns = tiles.columns

        def prune_tile(tile: pa.Table) -> pa.Table:
            has_candidate = np.zeros(len(tile), bool)
            for probe, candidates in _filter_candidate_pairs(
                tile, tile["component"].to_numpy(), threshold, test
            ):
                has_candidate[probe] = has_candidate[candidates] = True
            return tile.select(columns).filter(has_candidate)

        def verify_tile(tile: pa.Table) -> pa.Table:
            edges = np.array(
                list(_spanning_edges(tile.sort_by("node"), threshold, test)), np.int64
            ).reshape(-1, 2)
            return pa.table({"src": edges[:, 0], "dst": edges[:, 1]})

        with_signatures = skewed_join(
            tiles, self._nodes.select("node", "signature"), ["node"], "inner"
        )
        filtered = materialize(
            with_signatures.groupBy(*_TILE_KEY).applyInArrow(prune_tile, tiles.schema),
            "survivors",
        )
        with_texts = skewed_join(
            filtered, self._nodes.select("node", "signature", "text"), ["node"], "inner"
        )
        return with_texts.groupBy(*_TILE_KEY).applyInArrow(
            verify_tile, "src long, dst long"
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles. Probes go in a group's first blocks, and every tile includes one of those blocks."""
        weight = F.greatest("n_shingles", F.lit(MIN_SHINGLES)) / self._block_shingles
        sizes = members.groupBy("group").agg(
            F.ceil(F.sum(weight)).alias("blocks"),
            F.ceil(F.sum(F.when(F.col("is_probe"), weight))).alias("probe_blocks"),
        )
        with_sizes = skewed_join(
            members, materialize(sizes.filter("blocks > 1"), "large-groups"), ["group"]
        )
        replicated = with_sizes.fillna(1, ["blocks", "probe_blocks"]).select(
            *members.columns,
            F.expr("pmod(xxhash64(node), IF(is_probe, probe_blocks, blocks)) AS block"),
            F.expr(
                "explode(sequence(0, IF(is_probe, blocks, probe_blocks) - 1)) AS other_block"
            ),
        )
        tile_columns = {
            "low_block": F.least("block", "other_block"),
            "high_block": F.greatest("block", "other_block"),
        }
        return replicated.withColumns(tile_columns).drop("other_block")


def _filter_candidate_pairs(
    tile: pa.Table, components: np.ndarray, threshold: Fraction, test: SequentialTest
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the rows that pass the test against it. Callers may merge ``components`` between yields."""
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    sizes = tile["n_shingles"].to_numpy()
    blocks = tile["block"].to_numpy()
    band = tile["band"][0].as_py()
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    is_pending = np.ones(len(tile), bool)
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_pending[probe] = False
        is_eligible = (
            is_pending
            & (components != components[probe])
            & (is_diagonal or blocks != blocks[probe])
        )
        candidates = np.flatnonzero(
            is_eligible
            & (sizes >= min_match_sizes[probe])
            & (min_match_sizes <= sizes[probe])
        )
        candidates = test.survivors(signatures, probe, candidates)
        candidates = candidates[
            (signatures[candidates, :band] != signatures[probe, :band]).all(axis=1)
        ]
        if len(candidates):
            yield probe, candidates


def _spanning_edges(
    tile: pa.Table, threshold: Fraction, test: SequentialTest
) -> Iterator[tuple[int, int]]:
    sets = [
        shingle_set(text) for text in iter_text_bytes(tile["text"].combine_chunks())
    ]
    shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(
        shingle_ids, np.cumsum([len(doc_shingles) for doc_shingles in sets])
    )
    last_probe = np.full(len(shingles), -1, np.int32)
    components = tile["component"].to_numpy().copy()
    for probe, candidates in _filter_candidate_pairs(tile, components, threshold, test):
        last_probe[sets[probe]] = probe
        for other in candidates.tolist():
            if components[other] == components[probe]:
                continue
            overlap = np.count_nonzero(last_probe.take(sets[other]) == probe)
            if (
                overlap * threshold.denominator
                >= (len(sets[probe]) + len(sets[other]) - overlap) * threshold.numerator
            ):
                yield components[probe], components[other]
                components[components == components[other]] = components[probe]
