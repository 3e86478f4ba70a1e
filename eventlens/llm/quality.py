"""Score document quality using heuristic rules and similarity to a trusted corpus.

The score is the importance weight of Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023), normalized by document length and compared with a fixed threshold.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import (
    HASH_MULTIPLIER,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    run_offsets,
)
from eventlens.llm.texts import (
    LINES,
    WORDS,
    TextBatch,
    split_batches,
    ngram_hashes,
    with_computed_columns,
)

SYMBOLS = b"#*$%&|<>"

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3
# Tokenize punctuation runs separately so that markup is recognized regardless of adjacent words.
_WORDS_AND_PUNCTUATION = bytes(
    2 if chr(byte) in string.punctuation else byte_class
    for byte, byte_class in enumerate(WORDS)
)
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " log_ratio double"
)


def fit_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, num_buckets: int = 2**18
) -> np.ndarray:
    """Return log(trusted probability / raw probability) per hash bucket of unigrams and bigrams.

    Both multinomials are fitted on the full `text` column of their DataFrame. Add-one smoothing is
    applied to the trusted count and to the count expected under the raw distribution, so sparse
    buckets stay near 0. If either corpus is empty, all log ratios are 0.
    """
    trusted_counts = _bucket_counts(trusted_docs, num_buckets)
    raw_counts = _bucket_counts(raw_docs, num_buckets)
    if not raw_counts.any():
        return np.zeros(num_buckets)
    return np.log1p(trusted_counts) - np.log1p(
        raw_counts * (trusted_counts.sum() / raw_counts.sum())
    )


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.75,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add or replace the following quality columns. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`)
    - `n_dup_lines`: non-blank lines that duplicate an earlier line of the text
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text
    - `log_ratio`: the mean of `log_ratios` over the text's unigrams and bigrams
    - `base_failed`: under `min_words` words, or over `max_repeat_percent` in repeated trigrams
    - `kept`: not `base_failed`, and a `log_ratio` of at least `min_log_ratio`

    Each row is scored on its text alone, so duplicate rows and null IDs need no special handling.
    All metrics are 0 for null or blank text.
    """
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(column: pa.Array) -> dict:
        texts = TextBatch(column)
        buckets, text_indices = _extract_hashed_features(
            texts, len(log_ratios_bc.value)
        )
        sums = np.bincount(text_indices, log_ratios_bc.value[buckets], len(column))
        log_ratio = sums / np.maximum(
            np.bincount(text_indices, minlength=len(column)), 1
        )
        return _compute_base_metrics(texts) | {"log_ratio": log_ratio}

    num_words = F.col("n_words")
    num_repeat_words = F.col("n_repeat_words")
    base_failed = (num_words < min_words) | (
        100 * num_repeat_words > max_repeat_percent * num_words
    )
    return with_computed_columns(
        docs, F.col("text"), compute_metrics, _METRICS_SCHEMA
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )


def _extract_hashed_features(
    texts: TextBatch, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    tokens = texts.tokens(_WORDS_AND_PUNCTUATION)
    unigram_hashes = texts.hashes(tokens)
    bigram_hashes, _, bigram_text_indices = ngram_hashes(
        unigram_hashes, tokens.offsets, 2
    )
    high_bits = (np.concatenate((unigram_hashes, bigram_hashes)) >> np.uint64(32)).view(
        np.int64
    )
    return high_bits * num_buckets >> 32, np.concatenate(
        (offsets_to_group_ids(tokens.offsets), bigram_text_indices)
    )


def _bucket_counts(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for chunk in split_batches(batches):
            counts += np.bincount(
                _extract_hashed_features(TextBatch(chunk["text"]), num_buckets)[0],
                minlength=num_buckets,
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_features, "bucket long, count long"
    )
    merged_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(num_buckets)
    totals[merged_counts["bucket"].to_numpy()] = merged_counts["count"].to_numpy()
    return totals


def _compute_base_metrics(texts: TextBatch) -> dict[str, np.ndarray]:
    num_texts = len(texts.offsets) - 1
    words = texts.tokens(WORDS)
    lines = texts.tokens(LINES)
    word_bytes = np.diff(counts_to_offsets(words.ends - words.starts)[words.offsets])

    has_word = (
        np.diff(np.searchsorted(words.starts, (lines.starts, lines.ends)), axis=0)[0]
        > 0
    )
    line_text_indices = offsets_to_group_ids(lines.offsets)[has_word]
    order, group_offsets = _group_hashes_by_text(
        texts.hashes(lines)[has_word], line_text_indices
    )
    dup_line_counts = np.bincount(
        line_text_indices[np.delete(order, group_offsets[:-1])], minlength=num_texts
    )

    ngrams, ngram_starts, ngram_text_indices = ngram_hashes(
        texts.hashes(words), words.offsets, _REPEAT_NGRAM_SIZE
    )
    order, group_offsets = _group_hashes_by_text(ngrams, ngram_text_indices)
    dup_groups = np.flatnonzero(np.diff(group_offsets) > 1)
    ngram_starts = ngram_starts[
        order[
            concat_ranges(group_offsets[dup_groups], np.diff(group_offsets)[dup_groups])
        ]
    ]
    in_repeated_ngram = np.zeros(len(words.starts), bool)
    in_repeated_ngram[ngram_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True

    return {
        "n_words": np.diff(words.offsets),
        "word_chars": word_bytes - texts.count(_CONTINUATION_BYTES),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": dup_line_counts,
        "n_repeat_words": np.diff(
            np.searchsorted(np.flatnonzero(in_repeated_ngram), words.offsets)
        ),
    }


def _group_hashes_by_text(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group by (text, hash) and return the sort order and the group offsets."""
    keys = hashes + text_indices.view(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    return order, run_offsets(keys[order])
