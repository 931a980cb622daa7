"""Quality filtering with heuristic text metrics and a likelihood ratio of trusted text to the raw corpus.

Both distributions are multinomials over hashed unigrams and bigrams, as in Xie et al., "Data Selection for Language
Models via Importance Resampling" (2023). One scan counts the n-grams and a second scores each document within its
partition, so only the counts are shuffled and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtally.llm.columns import (
    bind_once,
    count_covered_positions,
    find_all_matches,
    stable_sample,
)
from bidtally.llm.words import WHITESPACE_SEPARATED_PATTERN

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
MAX_REPEATS_FOR_PREFILTER = 32
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Words and runs of punctuation are separate tokens. Case is preserved because all-caps text signals low quality.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"

# Minimum weight of the raw corpus when smoothing the target distribution. This bounds the penalty for any one n-gram.
MIN_RAW_SHARE = 0.01


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    num_buckets: int = 1 << 14,
    max_trusted: int = 50_000,
) -> list[float]:
    """Return the log ratio of each hash bucket's probability in the trusted documents to that in all documents.

    ``trusted_ids`` holds ids from ``docs``. The target distribution is fitted on a deterministic sample of at most
    ``max_trusted`` of them. The raw counts include every row, even duplicates. The log ratios shrink towards 0 as the
    amount of trusted text decreases, and are all 0 if there is none.
    """
    target_ids = stable_sample(
        trusted_ids.select("doc_id").distinct(), "doc_id", max_trusted
    ).withColumn("trust", F.lit(1))
    flagged_docs = docs.select("doc_id", "text").join(
        F.broadcast(target_ids), "doc_id", "left"
    )
    ngrams = flagged_docs.select(
        "trust",
        F.explode(_hash_ngrams_to_buckets(F.col("text"), num_buckets)).alias("bucket"),
    )
    counts = ngrams.groupBy("bucket").agg(
        F.count("*").alias("raw"), F.count("trust").alias("target")
    )

    raw_total, target_total = (
        F.sum(name).over(Window.partitionBy(F.lit(0))) for name in ("raw", "target")
    )
    raw_share = F.greatest(
        F.lit(MIN_RAW_SHARE), num_buckets / (target_total + num_buckets)
    )
    ratio = (F.col("target") / F.greatest(target_total, F.lit(1))) / (
        F.col("raw") / raw_total
    )
    log_ratios = dict(
        counts.select("bucket", F.log(raw_share + (1 - raw_share) * ratio)).collect()
    )
    return [round(log_ratios.get(bucket, 0.0), 4) for bucket in range(num_buckets)]


def compute_quality_metrics(
    text: Column, log_ratios: Sequence[float], min_score: float = -0.5
) -> Column:
    """Return a struct of quality metrics and filter flags for a text. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: the text has fewer than 50 words, or repeated trigrams cover more than half of them;
    - ``kept``: the text passes those rules and its ``score`` (mean n-gram log ratio) is at least ``min_score``.

    Null or empty text gets 0 for every metric and for the score, and fails the filter.
    """
    text = F.coalesce(text, F.lit(""))

    def build_metrics_struct(
        words: Column, n_repeat_words: Column, score: Column
    ) -> Column:
        n_words = F.size(words).cast("long")
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
        )
        return F.struct(
            n_words.alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).alias("n_dup_lines"),
            n_repeat_words.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (score >= min_score)).alias("kept"),
            score.alias("score"),
        )

    def compute_metrics(words: Column) -> Column:
        expensive_metrics = F.struct(
            _count_repeated_words(words).alias("repeats"),
            _mean_log_ratio(text, log_ratios).alias("score"),
        )
        return bind_once(
            expensive_metrics,
            lambda metrics: build_metrics_struct(words, metrics.repeats, metrics.score),
        )

    return bind_once(
        find_all_matches(text, WHITESPACE_SEPARATED_PATTERN), compute_metrics
    )


def assess_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``compute_quality_metrics`` fields for every row, regardless of its id.

    Other input columns are ignored.
    """
    metrics = compute_quality_metrics(F.col("text"), fit_log_ratios(docs, trusted_ids))
    return docs.select("doc_id", F.inline(F.array(metrics)))


def filter_quality_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the rows that ``assess_quality`` flags as ``kept``, with all their original columns."""
    return docs.filter(
        compute_quality_metrics(F.col("text"), fit_log_ratios(docs, trusted_ids)).kept
    )


def _hash_ngrams_to_buckets(text: Column, num_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram (a token paired with the previous token)."""

    def to_buckets(hashes: Column) -> Column:
        bigram_buckets = F.transform(
            hashes,
            lambda token_hash, i: F.pmod(
                F.hash(F.get(hashes, i - 1), token_hash), F.lit(num_buckets)
            ),
        )
        return F.concat(
            F.transform(
                hashes, lambda token_hash: F.pmod(token_hash, F.lit(num_buckets))
            ),
            bigram_buckets,
        )

    return bind_once(
        F.transform(find_all_matches(text, TOKEN_PATTERN), lambda token: F.hash(token)),
        to_buckets,
    )


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    # Spark constant-folds this into a single array; one literal per bucket would be slow to build and to plan.
    log_ratio_array = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast(
        "array<double>"
    )

    def compute_mean(lookup: Column, buckets: Column) -> Column:
        total = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + lookup[bucket]
        )
        return total / F.greatest(F.size(buckets), F.lit(1))

    return bind_once(
        log_ratio_array,
        lambda lookup: bind_once(
            _hash_ngrams_to_buckets(text, len(log_ratios)),
            partial(compute_mean, lookup),
        ),
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_SEPARATED_PATTERN)
    )
    return bind_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once in the text.

    Sorting the windows by their 64-bit hash makes duplicates adjacent, which takes O(n log n) for any text.
    """

    def hash_window(word: Column, i: Column) -> Column:
        return F.xxhash64(
            word, *(words[i + offset] for offset in range(1, REPEAT_WINDOW))
        )

    def count_words_in_duplicates(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.key == F.get(windows, i - 1).key) | (
                window.key == F.get(windows, i + 1).key
            )

        starts = F.sort_array(F.filter(windows, is_duplicate).start)
        spans = F.transform(
            starts,
            lambda start: F.struct(
                start.alias("start"), (start + REPEAT_WINDOW).alias("end")
            ),
        )
        return count_covered_positions(spans)

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return bind_once(
        F.sort_array(
            bind_once(F.transform(start_words, hash_window), _find_duplicate_candidates)
        ),
        count_words_in_duplicates,
    )


def _find_duplicate_candidates(keys: Column) -> Column:
    """Return ``key`` and ``start`` for a superset of the windows that have a duplicate key.

    Primitive values sort much faster than structs, and most texts have so few duplicate keys that it is cheaper to
    prefilter the windows against them.
    """

    def find_duplicate_keys(sorted_keys: Column) -> Column:
        return F.array_distinct(
            F.filter(sorted_keys, lambda key, i: key == F.get(sorted_keys, i - 1))
        )

    def select_candidates(duplicate_keys: Column) -> Column:
        def to_candidate(key: Column, i: Column) -> Column:
            is_candidate = (
                F.size(duplicate_keys) > MAX_REPEATS_FOR_PREFILTER
            ) | F.array_contains(duplicate_keys, key)
            return F.when(is_candidate, F.struct(key.alias("key"), i.alias("start")))

        return F.array_compact(F.transform(keys, to_candidate))

    return bind_once(
        bind_once(F.sort_array(keys), find_duplicate_keys), select_candidates
    )
