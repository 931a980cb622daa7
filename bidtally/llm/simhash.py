"""Near-duplicate detection with SimHash, using vantage-point trees for exact range search over the fingerprints.

Fingerprints are deduplicated first, so a group of exact copies becomes one point. A small tree partitions the points
into shards by Hamming distance. Each point is assigned to one home shard and replicated as a query (a "visitor") to
other shards that its search radius overlaps. Each shard builds a tree over its local points and queries it with both
the local points and the visitors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtally.llm.arrays import (
    Batches,
    counts_to_offsets,
    concat_ranges,
    find_run_boundaries,
)
from bidtally.operators.components import find_connected_components
from bidtally.session import checkpointed

HASH_SEED = 42
LEAF_SIZE = 16
QUERY_BATCH_SIZE = 512
SAMPLE_PER_SHARD = 32
NUM_SALTS = 63
ALL_BITS = -1

_ROUTED_SCHEMA = (
    "node long, fingerprint long, shard long, free long, is_visitor boolean"
)


class LeafProbes(NamedTuple):
    """Parallel arrays with one entry per probe: query index, leaf index and mask of the bits a match may differ in."""

    queries: np.ndarray
    leaves: np.ndarray
    free: np.ndarray


class VantagePointTree:
    """A complete binary tree over 64-bit points. Each node splits at the median distance to its vantage point."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        rng = np.random.default_rng(0)
        nodes = np.zeros(len(points), np.int64)
        width = 1
        while width * leaf_size < len(points):
            vantage_points = np.zeros(width, np.int64)
            permutation = rng.permutation(len(points))
            vantage_points[nodes[permutation]] = points[permutation]
            distances = _bit_count(points ^ vantage_points[nodes])
            cumulative_counts = (
                np.bincount(nodes * 65 + distances, minlength=width * 65)
                .reshape(width, 65)
                .cumsum(axis=1)
            )
            radii = np.abs(2 * cumulative_counts - cumulative_counts[:, -1:]).argmin(
                axis=1
            )
            self.levels.append((vantage_points, radii))
            nodes = 2 * nodes + (distances > radii[nodes])
            width = 2 * width
        self.points = points
        self.by_leaf = np.argsort(nodes)
        self.leaf_starts = counts_to_offsets(np.bincount(nodes, minlength=width))

    def leaves(
        self, queries: np.ndarray, reach: int, free: np.ndarray | int = ALL_BITS
    ) -> LeafProbes:
        """Find the leaves that may contain a point differing from a query in at most ``reach`` of its ``free`` bits.

        By the triangle inequality, such a point's distance to a vantage point is within ``reach`` of the query's. Each
        differing bit moves that distance by one, either towards the node's boundary or away from it. When ``reach``
        leaves no slack for a move away, only the bits that move towards the boundary stay free on the other side. This
        halves the free bits, so a probe ends after a few boundary crossings regardless of tree depth.
        """
        query_indices = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        free = np.broadcast_to(free, len(queries))
        for vantage_points, radii in self.levels:
            diff_bits = queries[query_indices] ^ vantage_points[nodes]
            margin = _bit_count(diff_bits) - radii[nodes]
            is_outer = margin > 0
            flips_needed = np.where(is_outer, margin, 1 - margin)
            crossing_bits = free & np.where(is_outer, diff_bits, ~diff_bits)
            crossing = np.flatnonzero(
                (flips_needed <= reach) & (flips_needed <= _bit_count(crossing_bits))
            )
            children = 2 * nodes + is_outer
            query_indices = np.concatenate([query_indices, query_indices[crossing]])
            nodes = np.concatenate([children, children[crossing] ^ 1])
            free = np.concatenate(
                [
                    free,
                    np.where(flips_needed + 2 > reach, crossing_bits, free)[crossing],
                ]
            )
        return LeafProbes(query_indices, nodes, free)

    def pairs(
        self, queries: np.ndarray, reach: int, free: np.ndarray | int = ALL_BITS
    ) -> Iterator[np.ndarray]:
        """Yield batches of pairs within Hamming distance ``reach``, as 2 x n arrays of query and point indices.

        Every such pair that differs only in the query's ``free`` bits is guaranteed to be found.
        """
        free = np.broadcast_to(free, len(queries))
        for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + QUERY_BATCH_SIZE)
            query_indices, leaves, _ = self.leaves(
                queries[batch_slice], reach, free[batch_slice]
            )
            sizes = self.leaf_starts[leaves + 1] - self.leaf_starts[leaves]
            query_indices = np.repeat(batch_start + query_indices, sizes)
            point_indices = self.by_leaf[concat_ranges(self.leaf_starts[leaves], sizes)]
            is_match = (
                _bit_count(queries[query_indices] ^ self.points[point_indices]) <= reach
            )
            yield np.stack([query_indices[is_match], point_indices[is_match]])


def label_connected_components(
    num_points: int, pair_batches: Iterable[np.ndarray]
) -> np.ndarray:
    """Label each point with the minimum index in its connected component, using ``pair_batches`` as the edges.

    A point in a dense group of near duplicates has hundreds of neighbours, so buffered pairs are merged as soon as
    they outnumber the points. This keeps memory proportional to the number of points.
    """
    roots = np.arange(num_points)
    pending = []
    n_pending = 0
    for pairs in pair_batches:
        pending.append(roots[pairs])
        n_pending += pairs.shape[1]
        if n_pending > num_points:
            roots = _merge_components(roots, pending)
            pending = []
            n_pending = 0
    return _merge_components(roots, pending)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each text, as a signed long.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the XXH64 hash of
    more than half of the shingles, counting duplicates. A text with fewer than ``shingle`` words forms a single
    shingle. A null text or one with no words gets fingerprint 0.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        partial(_fingerprint_batches, shingle=shingle), "doc_id long, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Two fingerprints are connected if they differ in at most ``max_distance`` bits. Texts with no words are duplicates
    of each other. Duplicate input rows produce duplicate output rows. A row with a null id adds no edges and gets a
    null ``component_id``. Other input columns are ignored.
    """
    salted = checkpointed(fingerprints(docs, shingle)).withColumn(
        "salt", F.pmod(F.hash("doc_id"), F.lit(NUM_SALTS))
    )
    by_fingerprint = salted.dropna(subset="doc_id").groupBy("fingerprint")
    points = checkpointed(
        by_fingerprint.agg(
            F.min("doc_id").alias("node"),
            F.expr("bit_or(shiftleft(1L, salt)) AS salts"),
        )
    )
    components = points.join(
        find_connected_components(_build_similarity_edges(points, max_distance)),
        "node",
        "left",
    ).selectExpr(
        "fingerprint",
        "coalesce(root, node) AS root",
        f"explode(filter(sequence(0, {NUM_SALTS - 1}), salt -> bit_get(salts, salt) = 1)) AS salt",
    )
    members = salted.join(components, ["fingerprint", "salt"], "left")
    return members.selectExpr(
        "doc_id", "fingerprint", "nvl2(doc_id, root, NULL) AS component_id"
    )


def _build_similarity_edges(points: DataFrame, max_distance: int) -> DataFrame:
    """Build an edge list with the same connected components as the graph of all pairs within ``max_distance``.

    Each level of the partitioning tree replicates more points, so shard size grows with the corpus: n points give
    shards of 16 * sqrt(n), or a few million points for tens of billions of documents. The tree is fitted on a sample
    of 2 * sqrt(n) points, which affects only how balanced the shards are.
    """
    sample_modulus = max(1, 16 * math.isqrt(points.count()) // SAMPLE_PER_SHARD)
    sample = (
        points.filter(f"pmod(xxhash64(fingerprint), {sample_modulus}) = 0")
        .select("fingerprint")
        .toArrow()
    )
    tree = VantagePointTree(np.sort(sample[0].to_numpy()), SAMPLE_PER_SHARD)
    routed = points.select("node", "fingerprint").mapInArrow(
        partial(_route_to_shards, tree=tree, reach=max_distance), _ROUTED_SCHEMA
    )
    shards = routed.repartition("shard").sortWithinPartitions(
        "shard", "is_visitor", "node"
    )
    return shards.mapInArrow(
        partial(_link_within_shards, reach=max_distance), "one long, other long"
    )


def _bit_count(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits.view(np.uint64)).view(np.int8)


def _compute_simhash(text: bytes, shingle: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _fingerprint_batches(batches: Batches, shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = b"".join(
            _compute_simhash(text.as_py(), shingle) for text in batch["text"]
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": np.frombuffer(packed, np.int64)}
        )


def _route_to_shards(
    batches: Batches, tree: VantagePointTree, reach: int
) -> Iterator[pa.RecordBatch]:
    """Route each point to its home shard and to the shards that its search radius overlaps.

    For any pair of shards, points are replicated in one direction only.
    """
    for batch in batches:
        points = batch["fingerprint"].to_numpy()
        home_shards = np.zeros(len(batch), np.int64)
        rows, shards, _ = tree.leaves(points, 0)
        home_shards[rows] = shards
        rows, shards, free = tree.leaves(points, reach)
        source_shards = home_shards[rows]
        routed = (
            batch.take(rows)
            .append_column("shard", pa.array(shards))
            .append_column("free", pa.array(free))
        )
        should_route = (source_shards < shards) == ((source_shards + shards) % 2 == 1)
        yield routed.append_column(
            "is_visitor", pa.array(shards != source_shards)
        ).filter(should_route)


def _link_within_shards(batches: Batches, reach: int) -> Iterator[pa.RecordBatch]:
    """Emit edges from each point to its component's root within a shard, to avoid emitting all pairs of a dense group.

    Only the shard's local points are held in memory; visitors from other shards are streamed.
    """
    indexed_shard = None
    for (shard, is_visitor), slices in groupby(
        _iter_shard_slices(batches), itemgetter(0)
    ):
        if not is_visitor:
            local_points = pa.concat_batches([rows for _, rows in slices])
            indexed_shard = shard
            nodes = local_points["node"].to_numpy()
            tree = VantagePointTree(local_points["fingerprint"].to_numpy(), LEAF_SIZE)
            roots = nodes[
                label_connected_components(len(nodes), tree.pairs(tree.points, reach))
            ]
            yield pa.record_batch({"one": nodes, "other": roots}).filter(nodes != roots)
        elif shard == indexed_shard:
            for _, visitors in slices:
                for query_indices, point_indices in tree.pairs(
                    visitors["fingerprint"].to_numpy(),
                    reach,
                    visitors["free"].to_numpy(),
                ):
                    src, dst = np.unique(
                        [
                            visitors["node"].to_numpy()[query_indices],
                            roots[point_indices],
                        ],
                        axis=1,
                    )
                    yield pa.record_batch({"one": src, "other": dst})


def _iter_shard_slices(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["is_visitor"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(find_run_boundaries(keys)):
            yield divmod(keys[start], 2), batch[start:end]


def _merge_components(roots: np.ndarray, pair_batches: list[np.ndarray]) -> np.ndarray:
    """Union the components connected by the given pairs of roots and return each point's updated root."""
    pairs = np.hstack([np.empty((2, 0), np.int64), *pair_batches])
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
    return roots
