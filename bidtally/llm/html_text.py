"""Main-text extraction from web pages, using suffix arrays to detect text repeated across a host's pages.

Pages are parsed map-side, and only their visible text is shuffled, once. Each host's pages are hash-partitioned into
shards of bounded size. Each shard builds a suffix array over its concatenated token streams to count the distinct pages
containing every long substring. The counts are summed per host; substrings that appear on enough pages are boilerplate,
and the blocks they do not cover are kept.

Most substrings are rare, and shuffling their hashes would cost more than the text itself. Counts are therefore first
aggregated into cells, each covering many hashes. A cell's count is an upper bound for its substrings, so only the
substrings in frequent cells need exact counts.

Repetition alone misses ads that change on every page, and would remove an article that a site publishes several times.
Explicit markup therefore takes precedence.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidtally.llm.arrays import (
    Batches,
    build_interval_mask,
    iter_chunks,
    counts_to_offsets,
    find_run_boundaries,
)
from bidtally.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    PLAIN,
    extract_visible_blocks,
)
from bidtally.llm.suffixes import build_suffix_array
from bidtally.llm.words import TokenizedTexts, split_on_whitespace
from bidtally.session import checkpointed

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)

# A substring is boilerplate if it appears on at least this number and this fraction of a host's distinct pages.
MIN_PAGES = 3
MIN_PAGE_SHARE = 0.2
# At this many pages it is boilerplate regardless of the fraction, e.g. the footer of one section of a large site.
MAX_PAGE_THRESHOLD = 1000

CELLS_PER_BUCKET = 4096

_SHARD_KEY = ["host", "shard"]


def extract_main_text(
    pages: DataFrame, min_tokens: int = 6, pages_per_shard: int = 64
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page: its retained blocks in order, one per line.

    A block is repeated if most of its words are in substrings of at least ``min_tokens`` tokens that are boilerplate on
    its host; the end of a block also counts as a token. A page with article markup keeps the article, minus any
    ``FURNITURE`` blocks (menus, ads and the like). Other pages keep the blocks that are neither repeated nor
    ``FURNITURE``, within the main region if there is one, and fall back to repeated blocks if nothing else remains.
    ``n_blocks`` and ``n_repeated_blocks`` are counted over all visible blocks. ``pages_per_shard`` bounds the size of
    the suffix arrays and does not affect the result.

    A null or empty page yields empty text, and pages without a host are grouped as one host. Every row gets its own
    result regardless of its id, and duplicate pages count as one page. Other columns are ignored.
    """
    host = F.lower(
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_PATTERN, 1)
    ).alias("host")
    with_host_df = pages.select(F.col("page_id").cast("long"), "url", host, "html")
    shard_counts_df = with_host_df.groupBy("host").agg(
        F.ceil(F.count("*") / pages_per_shard).alias("n_shards")
    )
    # Checkpoint so Spark can broadcast the large hosts based on their actual size, or else split the skewed join.
    large_hosts_df = checkpointed(shard_counts_df.filter("n_shards > 1"))

    parsed_df = with_host_df.mapInArrow(
        _parse_pages,
        "page_id long, url string, host string, kinds string, lines string",
    )
    shard_id = F.expr("pmod(xxhash64(page_id, url, lines), nvl(n_shards, 1))")
    with_shard_df = parsed_df.join(large_hosts_df, "host", "left").withColumns(
        {"shard": shard_id, "digest": F.xxhash64("lines")}
    )
    # Every pass sends all of these columns to Python, so the passes reuse one shuffle and pages are parsed only once.
    shards_df = with_shard_df.drop("n_shards").repartition(*_SHARD_KEY)

    def apply_per_shard(
        func: Callable[[pa.Table, pa.Table, int], pa.Table],
        side_df: DataFrame,
        schema: str,
    ) -> DataFrame:
        cogrouped = shards_df.groupBy(*_SHARD_KEY).cogroup(side_df.groupBy(*_SHARD_KEY))
        return cogrouped.applyInArrow(
            lambda shard, side_table: func(shard, side_table, min_tokens), schema
        )

    tasks_df = _plan_shard_tasks(shards_df)
    cell_counts_df = apply_per_shard(
        _count_cells,
        tasks_df,
        "host string, shard long, min_pages long, bucket long, counts binary",
    )
    frequent_cells_df = cell_counts_df.groupBy("host", "bucket").applyInArrow(
        _find_frequent_cells, "host string, shard long, cell long"
    )
    cell_tasks_df = tasks_df.join(
        frequent_cells_df.groupBy(*_SHARD_KEY).agg(
            F.collect_list("cell").alias("cells")
        ),
        _SHARD_KEY,
    )
    counts_df = apply_per_shard(
        _count_substrings,
        cell_tasks_df,
        "host string, shard long, min_pages long, hash long, n_pages long",
    )
    totals_df = counts_df.withColumn(
        "total", F.sum("n_pages").over(Window.partitionBy("host", "hash"))
    )
    boilerplate_df = (
        totals_df.filter("total >= min_pages")
        .groupBy(*_SHARD_KEY)
        .agg(F.collect_list("hash").alias("hashes"))
    )
    schema = (
        "page_id long, url string, text string, n_blocks long, n_repeated_blocks long"
    )
    return apply_per_shard(_extract_shard, boilerplate_df, schema)


def _parse_pages(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Replace ``html`` with ``lines`` (one line of text per block) and ``kinds`` (one character per block)."""
    for chunk in iter_chunks(batches, "html"):
        pages = [
            extract_visible_blocks(html or "") for html in chunk["html"].to_pylist()
        ]
        kinds = pa.array(
            ["".join(kind for kind, _ in blocks) for blocks in pages], pa.string()
        )
        lines = pa.array(
            ["\n".join(text for _, text in blocks) or None for blocks in pages],
            pa.string(),
        )
        yield chunk.drop_columns("html").append_column("kinds", kinds).append_column(
            "lines", lines
        )


def _plan_shard_tasks(shards_df: DataFrame) -> DataFrame:
    """Return one task per shard: the ``digests`` of the pages to count, and its host's ``min_pages`` and ``n_cells``.

    Duplicate pages are spread across shards like any other pages, so only the lowest-numbered shard counts them.
    """
    page_sizes_df = shards_df.mapInArrow(
        _compute_page_sizes, "host string, shard long, digest long, size long"
    )
    deduped_df = page_sizes_df.groupBy("host", "digest").agg(
        F.min("shard").alias("shard"), F.max("size").alias("size")
    )
    shard_digests_df = deduped_df.groupBy(*_SHARD_KEY).agg(
        F.collect_list("digest").alias("digests")
    )
    min_pages_sql = f"bigint(greatest({MIN_PAGES}, least({MAX_PAGE_THRESHOLD}, ceil({MIN_PAGE_SHARE} * count(*)))))"
    # A token takes several bytes, so the average cell count stays well below the threshold.
    n_cells_sql = f"ceil(sum(size) / {min_pages_sql})"
    hosts_df = deduped_df.groupBy("host").agg(
        F.expr(min_pages_sql).alias("min_pages"), F.expr(n_cells_sql).alias("n_cells")
    )
    return (
        page_sizes_df.select(*_SHARD_KEY)
        .distinct()
        .join(hosts_df, "host")
        .join(shard_digests_df, _SHARD_KEY, "left")
    )


def _compute_page_sizes(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compute each page's text ``size`` in bytes, dropping pages with no text."""
    for batch in batches:
        sizes = pc.binary_length(batch["lines"]).cast(pa.int64())
        yield batch.select([*_SHARD_KEY, "digest"]).append_column("size", sizes).filter(
            sizes.is_valid()
        )


def _count_cells(shard: pa.Table, duty: pa.Table, min_tokens: int) -> pa.Table:
    """Sum the shard's page counts by cell and compress them into one row per bucket of cells."""
    buckets, packed = [], []
    if len(duty):
        hashes, n_pages = _compute_substring_frequencies(shard, duty, min_tokens)
        cells, cell_indices = np.unique(
            hashes % duty["n_cells"][0].as_py(), return_inverse=True
        )
        counts = np.bincount(cell_indices, n_pages)
        for start, end in pairwise(find_run_boundaries(cells // CELLS_PER_BUCKET)):
            buckets.append(cells[start] // CELLS_PER_BUCKET)
            packed.append(
                _compress_counts(cells[start:end] % CELLS_PER_BUCKET, counts[start:end])
            )
    return _with_shard_metadata(
        duty, bucket=pa.array(buckets, pa.int64()), counts=pa.array(packed, pa.binary())
    )


def _compress_counts(slots: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode slots and compress them with counts. Byte-shuffled, these small values take a few bits each."""
    values = np.concatenate([np.diff(slots, prepend=0), counts]).astype("<u4")
    return zlib.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress_counts(packed: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8).reshape(
        4, -1
    )
    deltas, counts = byte_planes.T.copy().view("<u4").reshape(2, -1)
    return np.cumsum(deltas, dtype=np.int64), counts


def _find_frequent_cells(bucket: pa.Table) -> pa.Table:
    """Return the bucket's cells that reach the host's threshold, with one row per shard that contains the cell."""
    totals = np.zeros(CELLS_PER_BUCKET, np.int64)
    for slots, counts in map(_decompress_counts, bucket["counts"]):
        totals[slots] += counts
    is_frequent = totals >= bucket["min_pages"][0].as_py()
    frequent_slots = [
        slots[is_frequent[slots]]
        for slots, _ in map(_decompress_counts, bucket["counts"])
    ]
    shard_keys = bucket.select(_SHARD_KEY).take(
        np.repeat(np.arange(len(frequent_slots)), list(map(len, frequent_slots)))
    )
    return shard_keys.append_column(
        "cell",
        pa.array(
            bucket["bucket"][0].as_py() * CELLS_PER_BUCKET
            + np.concatenate(frequent_slots)
        ),
    )


def _count_substrings(shard: pa.Table, duty: pa.Table, min_tokens: int) -> pa.Table:
    """Return the shard's page count for each substring that hashes to one of the ``cells`` in the task row ``duty``."""
    hashes = n_pages = np.zeros(0, np.int64)
    if len(duty):
        hashes, n_pages = _compute_substring_frequencies(shard, duty, min_tokens)
        in_frequent_cell = np.isin(
            hashes % duty["n_cells"][0].as_py(), _flatten_to_numpy(duty["cells"])
        )
        hashes = hashes[in_frequent_cell]
        n_pages = n_pages[in_frequent_cell]
    return _with_shard_metadata(duty, hash=pa.array(hashes), n_pages=pa.array(n_pages))


def _with_shard_metadata(duty: pa.Table, **columns: pa.Array) -> pa.Table:
    """Build a table from ``columns``, adding the task's host, shard and threshold to every row."""
    metadata = duty.select([*_SHARD_KEY, "min_pages"]).take(
        np.zeros(len(pa.table(columns)), np.int64)
    )
    return pa.table(dict(zip(metadata.column_names, metadata.columns)) | columns)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _compute_substring_frequencies(
    shard: pa.Table, duty: pa.Table, min_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct substring's hash and how many of the shard's assigned pages contain it (possibly zero)."""
    blocks, page_indices = _flatten_blocks(shard)
    words = split_on_whitespace(blocks)
    digests, digest_indices = np.unique(shard["digest"].to_numpy(), return_inverse=True)
    starts, groups = build_suffix_array(words.symbols(), min_tokens)

    token_pages = np.pad(
        np.repeat(page_indices, words.counts + 1), (0, min_tokens), constant_values=-1
    )
    is_within_page = token_pages[starts] == token_pages[starts + min_tokens - 1]
    starts = starts[is_within_page]
    groups = groups[is_within_page]
    suffix_digest_indices = digest_indices[token_pages[starts]]
    is_assigned = np.isin(digests, _flatten_to_numpy(duty["digests"]))[
        suffix_digest_indices
    ]
    occurrences = np.sort((groups * len(digests) + suffix_digest_indices)[is_assigned])
    page_counts = np.bincount(
        occurrences[np.diff(occurrences, prepend=-1) != 0] // len(digests),
        minlength=len(token_pages),
    )
    group_starts = find_run_boundaries(groups)[:-1]
    return (
        _hash_substrings(words, min_tokens)[starts[group_starts]],
        page_counts[groups[group_starts]],
    )


def _flatten_blocks(shard: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return all blocks in a shard and the row index of each block's page."""
    block_lists = pc.split_pattern(shard["lines"].combine_chunks(), "\n")
    return block_lists.flatten(), block_lists.value_parent_indices().to_numpy()


def _hash_substrings(words: TokenizedTexts, min_tokens: int) -> np.ndarray:
    """Hash the substring starting at each token, consistently across shards. An empty token marks a block's end."""
    with_sentinel = pa.concat_arrays([words.values, pa.array([b""])])
    tokens = with_sentinel.take(
        np.insert(np.arange(len(words.values)), words.offsets[1:], len(words.values))
    )
    return (
        TokenizedTexts(tokens, counts_to_offsets(words.counts + 1))
        .gram_hashes(min_tokens)
        .view(np.int64)
    )


def _extract_shard(shard: pa.Table, boilerplate: pa.Table, min_tokens: int) -> pa.Table:
    blocks, page_indices = _flatten_blocks(shard)
    kinds = np.array(list("".join(shard["kinds"].to_pylist())), str)
    is_repeated = _flag_repeated_blocks(blocks, page_indices, boilerplate, min_tokens)

    def count_per_page(mask: np.ndarray) -> np.ndarray:
        return np.bincount(page_indices[mask], minlength=len(shard))

    # Each page uses the first of these masks that selects any text.
    keep_mask = kinds == ARTICLE
    for fallback_mask in (
        (kinds == MAIN) & ~is_repeated,
        (kinds == PLAIN) & ~is_repeated,
        kinds != FURNITURE,
    ):
        keep_mask |= fallback_mask & (count_per_page(keep_mask) == 0)[page_indices]
    content_blocks = pa.ListArray.from_arrays(
        counts_to_offsets(count_per_page(keep_mask)), blocks.filter(keep_mask)
    )
    return pa.table(
        {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": pc.binary_join(content_blocks, pa.scalar("\n", blocks.type)),
            "n_blocks": np.bincount(page_indices, minlength=len(shard)),
            "n_repeated_blocks": count_per_page(is_repeated),
        }
    )


def _flag_repeated_blocks(
    blocks: pa.Array, pages: np.ndarray, boilerplate: pa.Table, min_tokens: int
) -> np.ndarray:
    """Flag the blocks mostly covered by the boilerplate ``hashes``. ``pages`` holds each block's page index."""
    if not len(boilerplate):
        return np.zeros(len(blocks), bool)
    words = split_on_whitespace(blocks)
    token_blocks = np.repeat(np.arange(len(blocks)), words.counts + 1)
    match_starts = np.flatnonzero(
        np.isin(
            _hash_substrings(words, min_tokens),
            _flatten_to_numpy(boilerplate["hashes"]),
        )
    )
    match_starts = match_starts[
        pages[token_blocks[match_starts]]
        == pages[token_blocks[match_starts + min_tokens - 1]]
    ]

    is_word = np.diff(token_blocks, append=len(blocks)) == 0
    is_covered = (
        build_interval_mask(len(token_blocks), match_starts, match_starts + min_tokens)
        & is_word
    )
    return (
        2 * np.bincount(token_blocks[is_covered], minlength=len(blocks)) > words.counts
    )
