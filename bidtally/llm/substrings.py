"""Substring deduplication: remove every long word sequence that occurs earlier in the corpus.

Searching every shard for every document would take quadratic time, so the data is partitioned by content:

1. Each word window is anchored at its minimum-hash k-gram (its minimizer). Consecutive windows with the same anchor
   form a passage. Identical windows have identical anchors, so a passage whose anchor occurs once can be skipped.
2. The remaining passages are partitioned into shards by anchor. Each shard builds an FM-index and queries it with its
   passages in corpus order. Matches at least one window long, found by matching statistics, are the spans to remove.
3. To limit skew, a frequent anchor is split across several shards. Windows with no earlier match in their shard are
   repartitioned by their own hash for a second search. An anchor with n passages thus puts about sqrt(n) in one shard.

Hashes are used only for partitioning. Every removal is based on an exact comparison of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtally.llm.arrays import (
    Batches,
    build_interval_mask,
    iter_chunks,
    iter_chunks_by_key,
    counts_to_offsets,
    concat_ranges,
    find_run_boundaries,
)
from bidtally.llm.suffixes import FmIndex
from bidtally.llm.words import TokenizedTexts, split_on_whitespace, winnow
from bidtally.session import (
    checkpointed,
    releasing_shuffles,
    get_scratch_folder,
    scratch_space,
)

# Cap the number of windows per passage, since a text that repeats one word has the same anchor throughout.
WINDOWS_PER_PASSAGE = 60
NUM_SALTS = 63

# Rows with non-null ``words`` are passages to search; rows with null ``words`` are spans to remove.
_PASSAGES_SCHEMA = (
    "shard long, doc_id long, start int, length int, is_split boolean, words string"
)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 20, gram: int = 6, split_threshold: int = 1024
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and then by position, and are matched against the original input. Words are
    split on ASCII whitespace. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined
    by spaces). ``gram`` is the anchor length and ``split_threshold`` is the passage count above which an anchor is
    split across shards; neither affects the result.

    Null text has no words. A row with a null id keeps all its words and causes no removals in other rows. Rows that
    share an id are treated as one document: each produces an output row, and none counts as earlier than another.
    Other input columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    spark = docs.sparkSession
    outer_scratch_folder = get_scratch_folder(spark)
    with scratch_space(spark), releasing_shuffles(spark):
        candidates = checkpointed(
            _find_candidate_passages(texts, window, min(gram, window), split_threshold),
            outer_scratch_folder,
        )
    passages = _with_spans(texts, candidates).mapInArrow(
        _extract_passages, _PASSAGES_SCHEMA
    )
    for _ in range(2):
        shards = passages.repartition("shard").sortWithinPartitions("shard")
        passages = shards.mapInArrow(
            partial(_search_shards, window=window), _PASSAGES_SCHEMA
        )
    texts_with_spans = _with_spans(texts, passages.select("doc_id", "start", "length"))
    return texts_with_spans.mapInArrow(
        _remove_spans, "doc_id long, n_words long, n_removed long, text string"
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, gram: int, split_threshold: int
) -> DataFrame:
    """Return the position and shard of each passage whose anchor occurs more than once, without shuffling any text."""
    passages = texts.dropna(subset="doc_id").mapInArrow(
        partial(_locate_passages, window=window, gram=gram),
        "anchor long, doc_id long, start int, length int, uses int",
    )
    salted = checkpointed(passages).withColumn(
        "salt", F.pmod(F.hash("doc_id", "start"), F.lit(NUM_SALTS))
    )
    anchor_counts = salted.groupBy("anchor").agg(
        F.sum("uses").alias("total"), F.expr("bit_or(shiftleft(1L, salt)) AS salts")
    )
    repeated_anchors = anchor_counts.filter("total > 1").selectExpr(
        "anchor",
        f"ceil(least(total / {split_threshold}, sqrt(total))) AS parts",
        f"explode(filter(sequence(0, {NUM_SALTS - 1}), salt -> bit_get(salts, salt) = 1)) AS salt",
    )
    return salted.join(repeated_anchors, ["anchor", "salt"]).selectExpr(
        "doc_id",
        "start",
        "length",
        "xxhash64(anchor, pmod(xxhash64(doc_id, start), parts)) AS shard",
        "parts > 1 AS is_split",
    )


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each text to its list of spans. Both calls shuffle the texts identically, so Spark reuses the exchange."""
    span = F.struct(*(name for name in spans.columns if name != "doc_id"))
    return texts.join(
        spans.groupBy("doc_id").agg(F.collect_list(span).alias("spans")),
        "doc_id",
        "left",
    )


def _locate_passages(
    batches: Batches, window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        words = split_on_whitespace(chunk["text"])
        windows = winnow(words, window, gram)
        text_indices = words.text_of(windows.starts)
        run_bounds = np.union1d(
            find_run_boundaries(windows.fingerprints), find_run_boundaries(text_indices)
        )
        first_windows = np.flatnonzero(
            concat_ranges(0, np.diff(run_bounds)) % WINDOWS_PER_PASSAGE == 0
        )
        window_counts = np.diff(first_windows, append=len(text_indices))
        yield pa.record_batch(
            {
                "anchor": windows.fingerprints[first_windows],
                "doc_id": chunk["doc_id"].take(text_indices[first_windows]),
                "start": (
                    windows.starts[first_windows]
                    - words.offsets[text_indices[first_windows]]
                ).astype(np.int32),
                "length": (window_counts + window - 1).astype(np.int32),
                # Count a passage twice if its anchor occurs at two positions, since it may contain its own duplicate.
                "uses": 1
                + (
                    windows.anchors[first_windows]
                    != windows.anchors[first_windows + window_counts - 1]
                ).astype(np.int32),
            }
        )


def _get_span_bounds(
    words: TokenizedTexts, span_lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and its start and end offsets in the flattened word array."""
    spans = span_lists.flatten()
    text_indices = span_lists.value_parent_indices().to_numpy()
    starts = np.minimum(
        words.offsets[text_indices] + spans.field("start").to_numpy(),
        words.offsets[text_indices + 1],
    )
    return (
        text_indices,
        starts,
        np.minimum(
            starts + spans.field("length").to_numpy(), words.offsets[text_indices + 1]
        ),
    )


def _build_passage_batch(
    shards, doc_ids, starts, lengths, is_split=None, words=None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": shards,
            "doc_id": doc_ids,
            "start": np.asarray(starts, np.int32),
            "length": np.asarray(lengths, np.int32),
            "is_split": np.zeros(len(shards), bool) if is_split is None else is_split,
            "words": pa.nulls(len(shards), pa.string()) if words is None else words,
        }
    )


def _extract_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        chunk = chunk.filter(chunk["spans"].is_valid())
        words = split_on_whitespace(chunk["text"])
        spans = chunk["spans"].flatten()
        text_indices, starts, ends = _get_span_bounds(words, chunk["spans"])
        shards, doc_positions, is_split = map(
            spans.field, ("shard", "start", "is_split")
        )
        doc_ids = chunk["doc_id"].take(text_indices)
        yield _build_passage_batch(
            shards,
            doc_ids,
            doc_positions,
            ends - starts,
            is_split,
            words.passages(starts, ends),
        )


def _search_shards(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for rows in iter_chunks_by_key(batches, "shard", "words"):
        yield rows.filter(rows["words"].is_null())
        passages = rows.drop_null().sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        run_bounds = np.union1d(
            find_run_boundaries(passages["doc_id"].to_numpy()),
            find_run_boundaries(passages["start"].to_numpy()),
        )
        if len(passages):
            yield from _find_repeats_in_shard(passages.take(run_bounds[:-1]), window)


def _find_repeats_in_shard(
    passages: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans that repeat earlier text in this shard, then unmatched windows that may match in another."""
    words = split_on_whitespace(passages["words"])
    doc_ids = passages["doc_id"].to_numpy()
    doc_offsets = passages["start"].to_numpy() - words.offsets[:-1]
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))
    passage_indices = words.text_of(starts)
    is_repeat = _flag_repeated_windows(
        words, starts + passage_indices, passage_indices, window
    )

    repeat_starts = starts[is_repeat]
    run_bounds = find_run_boundaries(
        repeat_starts + passage_indices[is_repeat] - np.arange(len(repeat_starts))
    )
    span_starts = repeat_starts[run_bounds[:-1]]
    source_rows = passage_indices[is_repeat][run_bounds[:-1]]
    yield _build_passage_batch(
        doc_ids[source_rows],
        doc_ids[source_rows],
        doc_offsets[source_rows] + span_starts,
        np.diff(run_bounds) + window - 1,
    )

    needs_recheck = (
        ~is_repeat
        & passages["is_split"].to_numpy(zero_copy_only=False)[passage_indices]
    )
    if needs_recheck.any():
        window_texts = words.passages(
            starts[needs_recheck], starts[needs_recheck] + window
        )
        source_rows = passage_indices[needs_recheck]
        shards = (
            split_on_whitespace(window_texts)
            .gram_hashes(window)[::window]
            .view(np.int64)
        )
        doc_positions = doc_offsets[source_rows] + starts[needs_recheck]
        lengths = np.full(len(source_rows), window)
        yield _build_passage_batch(
            shards, doc_ids[source_rows], doc_positions, lengths, words=window_texts
        )


def _flag_repeated_windows(
    words: TokenizedTexts, starts: np.ndarray, passage_indices: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows at ``starts`` that also occur earlier in the shard's symbol stream.

    One matching statistic resolves many windows: those inside the match are repeats, and those that contain both the
    match and the preceding word are not. Probing each passage's last and first unresolved windows leaves few for the
    final pass.
    """
    stream = words.symbols()
    index = FmIndex(stream, int(words.counts.max()) + 1)
    is_repeat = np.zeros(len(starts), bool)
    unresolved = np.arange(len(starts))
    for probe_strategy in ("last", "first", "all"):
        bounds = find_run_boundaries(passage_indices[unresolved])
        probes = {
            "last": unresolved[bounds[1:] - 1],
            "first": unresolved[bounds[:-1]],
            "all": unresolved,
        }[probe_strategy]
        ends = starts[probes] + window
        match_starts = ends - index.matching_statistics(stream, ends)
        is_repeat |= build_interval_mask(len(stream), match_starts, ends - window + 1)[
            starts
        ]
        is_first_occurrence = build_interval_mask(
            len(stream), ends - window, match_starts
        )[starts]
        unresolved = unresolved[~(is_repeat | is_first_occurrence)[unresolved]]
    return is_repeat


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        words = split_on_whitespace(chunk["text"])
        _, starts, ends = _get_span_bounds(words, chunk["spans"])
        keep_mask = ~build_interval_mask(len(words.values), starts, ends)
        kept_counts = np.diff(counts_to_offsets(keep_mask)[words.offsets])
        text = words.joined(np.flatnonzero(keep_mask), kept_counts)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - kept_counts,
                "text": text,
            }
        )
