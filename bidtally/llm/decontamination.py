"""Benchmark decontamination by winnowing: find the spans of training documents that match a benchmark item.

Both sides keep the minimum k-gram hash of every window. A shared window produces the same fingerprint on both sides,
so joining on fingerprints has no false negatives. Each hit is then extended to the windows that selected its
fingerprint, and those that match an item exactly are merged into spans. The extended windows are used as join keys, so
a phrase common to many documents and items never causes a cross product of them all. Full documents are not shuffled,
and the benchmark can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtally.llm.arrays import (
    Batches,
    iter_chunks,
    counts_to_offsets,
    find_run_boundaries,
)
from bidtally.llm.columns import bind_once
from bidtally.llm.words import split_alphanumeric_words, winnow
from bidtally.session import checkpointed

# The Bloom filter uses four 64-bit cells per benchmark fingerprint, capped at 32 MB.
CELLS_PER_FINGERPRINT = 4
MAX_CELLS = 1 << 22

_SEEDS_SCHEMA = "n_words long, seeds array<struct<window:int, fingerprint:long, start:long, words:string>>"


class FingerprintBloomFilter:
    """A size-bounded Bloom filter that drops nearly all non-matching training fingerprints before the join.

    A fingerprint's four lowest 6-bit groups each select a bit, and its remaining bits select the cell that holds them.
    """

    BIT_SHIFTS, CELL_SHIFT = (0, 6, 12, 18), 24

    def __init__(self, fingerprints_df: DataFrame):
        self.cells = np.zeros(
            min(CELLS_PER_FINGERPRINT * fingerprints_df.count() + 1, MAX_CELLS),
            np.int64,
        )
        cell = F.expr(
            f"pmod(shiftright(fingerprint, {self.CELL_SHIFT}), {len(self.cells)}) AS cell"
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in self.BIT_SHIFTS
        )
        cell_masks = (
            fingerprints_df.groupBy(cell)
            .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
            .toArrow()
        )
        self.cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        """Test each fingerprint for membership, with few false positives and no false negatives."""
        cells = self.cells[(fingerprints >> self.CELL_SHIFT) % len(self.cells)]
        return np.all(
            [cells >> (fingerprints >> shift & 63) & 1 for shift in self.BIT_SHIFTS],
            axis=0,
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    gram: int = 8,
    max_words_per_hit: int = 20,
) -> DataFrame:
    """Find the words of each document that are part of a run of ``window`` words shared with a benchmark item.

    Shorter items must match in full. Words are alphanumeric, with ASCII letters lowercased. Returns ``doc_id``,
    ``n_words``, ``n_hit``, the sorted ``item_ids``, the maximal ``spans`` of matched words (0-based, end-exclusive),
    and ``contaminated``, which is true if at least one in ``max_words_per_hit`` words matched. ``gram`` does not affect
    the result.

    Null text has no words, on either side. Every document row gets its own result, even if its id is null or
    duplicated. An item with a null id still matches but is omitted from ``item_ids``. Other columns are ignored.
    """
    items_df = _compute_fingerprints(
        benchmark_df.select("item_id", "text"), range(1, window + 1), gram
    )
    item_windows_df = checkpointed(
        _extend_seeds(items_df.select("item_id", F.inline("seeds")))
        .drop("start")
        .distinct()
    )
    item_fingerprints_df = checkpointed(
        item_windows_df.select("window", "fingerprint").distinct()
    )
    windows = sorted(
        row.window for row in item_fingerprints_df.select("window").distinct().collect()
    ) or [window]

    texts_df = docs_df.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    winnowed_df = checkpointed(
        _compute_fingerprints(
            texts_df, windows, gram, FingerprintBloomFilter(item_fingerprints_df)
        )
    )
    keyed_df = winnowed_df.withColumn("row", F.struct("doc_id", "digest"))

    # The benchmark sides are checkpointed so Spark can broadcast based on actual size, or else split skewed partitions.
    hits_df = keyed_df.select("row", F.inline("seeds")).join(
        item_fingerprints_df, ["window", "fingerprint"], "left_semi"
    )
    matches_df = _extend_seeds(hits_df).join(
        item_windows_df, ["window", "fingerprint", "words"]
    )
    doc_matches_df = matches_df.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        _merge_match_spans(F.collect_set(F.struct("start", "window"))).alias("spans"),
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")
    )
    joined_df = keyed_df.join(doc_matches_df, "row", "left").select(
        "doc_id", "n_words", *array_cols
    )
    n_hit_sql = (
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit"
    )
    result_df = joined_df.selectExpr(
        "doc_id", "n_words", n_hit_sql, "item_ids", "spans"
    )
    return result_df.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND {max_words_per_hit} * n_hit >= n_words")
    )


def _compute_fingerprints(
    texts_df: DataFrame,
    windows: Sequence[int],
    gram: int,
    known: FingerprintBloomFilter | None = None,
) -> DataFrame:
    """Replace ``text`` with its word count and its fingerprints, each with the words of its windows."""
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts_df.drop("text").dtypes
    )
    return texts_df.mapInArrow(
        partial(_winnow_batches, windows=windows, gram=gram, known=known),
        f"{key_schema}, {_SEEDS_SCHEMA}",
    )


def _winnow_batches(
    batches: Batches,
    windows: Sequence[int],
    gram: int,
    known: FingerprintBloomFilter | None,
) -> Iterator[pa.RecordBatch]:
    """Winnow documents at every window length the benchmark uses, and each benchmark item only at its own length."""
    for chunk in iter_chunks(batches, "text"):
        words = split_alphanumeric_words(chunk["text"])
        row_id_arrays = []
        seeds = []
        for window in windows:
            starts, anchors, fingerprints = winnow(words, window, min(gram, window))
            run_bounds = find_run_boundaries(anchors)
            if known is None:
                keep_mask = (
                    np.minimum(words.counts, windows[-1])[
                        words.text_of(starts[run_bounds[:-1]])
                    ]
                    == window
                )
            else:
                keep_mask = known.may_hold(fingerprints[run_bounds[:-1]])
            first = run_bounds[:-1][keep_mask]
            last = run_bounds[1:][keep_mask] - 1
            row_id_arrays.append(words.text_of(starts[first]))
            fields = {
                "window": np.full(len(first), window, np.int32),
                "fingerprint": fingerprints[first],
                "start": starts[first] - words.offsets[row_id_arrays[-1]],
                "words": words.passages(starts[first], starts[last] + window),
            }
            seeds.append(pa.record_batch(fields).to_struct_array())
        row_ids = np.concatenate(row_id_arrays)
        sorted_seeds = pa.concat_arrays(seeds).take(np.argsort(row_ids, kind="stable"))
        seed_lists = pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(row_ids, minlength=len(chunk))), sorted_seeds
        )
        yield chunk.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        ).append_column("seeds", seed_lists)


def _extend_seeds(seeds_df: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window that selected it, with that window's ``start`` and ``words``."""
    tokenized_df = seeds_df.withColumn("words", F.split("words", " "))
    exploded_df = tokenized_df.withColumn(
        "shift", F.expr("explode(sequence(0, size(words) - window))")
    )
    words = F.expr("array_join(slice(words, shift + 1, window), ' ')")
    return exploded_df.withColumns(
        {"start": F.expr("start + shift"), "words": words}
    ).drop("shift")


def _merge_match_spans(matches: Column) -> Column:
    """Merge overlapping or adjacent ``(start, window)`` structs into sorted, maximal spans."""

    def to_spans(positions: Column) -> Column:
        run_starts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        run_ends = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            run_starts,
            run_ends,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    covered = F.flatten(
        F.transform(
            matches,
            lambda match: F.sequence(match.start, match.start + match.window - 1),
        )
    )
    return bind_once(F.sort_array(F.array_distinct(covered)), to_spans)
