"""Remove passages that also occur in an earlier document, using one suffix array per shard.

Identical text windows must be co-located, so text is sharded by content:

1. A window's minimizer (anchor) is the minimum hash of its substrings of about two thirds its
   length. Identical windows share a minimizer, and adjacent windows usually do.
2. A minimizer found in several documents is assigned a bucket (`home`) by its first occurrence.
   Adjacent windows in one bucket form a span, so a duplicated passage is shuffled as a unit.
3. All spans of a bucket go to one shard, where a suffix array of distinct spans finds matches.
4. A skewed bucket is salted across several shards. Each shard emits only its first occurrences
   for comparison with those of the other shards.

Hashes are used only for partitioning. Every removal is based on an exact byte match.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import (
    HASH_MULTIPLIER,
    counts_to_offsets,
    offsets_to_group_ids,
    run_offsets,
    mix64,
)
from eventlens.llm.frames import (
    deduplicate_by_id,
    shard_count,
    shard_items,
    repartition_by_keys,
    stored,
    total,
)
from eventlens.llm.postings import ColumnArrays, Postings, Shard
from eventlens.llm.suffix_array import permuted_common_prefixes, suffix_array
from eventlens.llm.texts import TextBatch, sliding_uint64_view
from eventlens.operators.bloom import sparse_join
from eventlens.operators.joins import lookup

_ANCHOR_BUCKET_BYTES = 2**11
_SPAN_BYTES = 2**15


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every window of `min_bytes` bytes that also occurs in a document with a lower ID.

    Texts are compared as UTF-8 bytes against the original input, and matches never cross document
    boundaries. Duplicates within a document are kept. Returns one row per document with `doc_id`,
    `n_bytes`, the merged `removed` ranges as `start` and `end` offsets, and the `kept` bytes.
    A range boundary may fall inside a multi-byte character, so `kept` is binary.

    Null text is treated as empty. Rows with a null `doc_id` are dropped, and for duplicate IDs
    the greatest text is used. Other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("passages must have at least 8 bytes")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), content))

    def find_duplicates(shard: pa.Table) -> pa.Table:
        is_duplicate = _is_duplicate_span(shard)
        duplicates = shard.filter(is_duplicate)
        ends = pc.add(duplicates["start"], pc.binary_length(duplicates["text"])).cast(
            pa.int32()
        )
        full_matches = duplicates.select(["doc_id", "start"]).append_column("end", ends)
        partial_matches = _find_duplicates_in_shard(
            shard.filter(~is_duplicate), min_bytes
        )
        return pa.concat_tables(
            [partial_matches, full_matches], promote_options="default"
        )

    spans = stored(_find_candidate_spans(texts, min_bytes), "shared-spans")
    shards = repartition_by_keys(_assign_span_shards(texts, spans), "shard").groupBy(
        "shard"
    )
    matches = shards.applyInArrow(
        find_duplicates, "doc_id long, start int, end int, contested binary"
    )
    matches = stored(matches, "repeats")

    candidates = matches.filter("contested IS NOT NULL")
    doc_id_bounds = candidates.groupBy("contested").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    doc_id_bounds = stored(doc_id_bounds.filter("first < last"), "contested-windows")
    cross_shard_matches = lookup(
        candidates, doc_id_bounds, ["contested"], "inner"
    ).filter("doc_id > first")
    removals = matches.filter("contested IS NULL").unionByName(
        cross_shard_matches.select(*matches.columns)
    )

    removed = F.coalesce("removed", F.array())
    return sparse_join(
        texts, stored(_merged(removals), "cuts"), ["doc_id"], "left"
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        _remove_ranges(F.col("text"), removed).alias("kept"),
    )


def _find_candidate_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return spans covering all potentially duplicated windows, each with its `home` bucket."""

    def build_postings(batch: pa.RecordBatch) -> ColumnArrays:
        content = TextBatch(batch["text"])
        minimizers = _compute_minimizers(content.raw, window_size)
        stops = np.maximum(content.offsets[1:] - window_size + 1, content.offsets[:-1])
        is_boundary = np.zeros(len(content.raw) + 1, bool)
        is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
        is_boundary[content.offsets] = is_boundary[stops] = is_boundary[
            ::_SPAN_BYTES
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = offsets_to_group_ids(np.searchsorted(boundaries, content.offsets))
        valid_runs = np.flatnonzero(boundaries[:-1] < stops[rows])
        starts = boundaries[valid_runs]
        rows = rows[valid_runs]
        return {
            "key": mix64(minimizers[starts]),
            "doc_id": batch["doc_id"].to_numpy()[rows],
            "start": (starts - content.offsets[rows]).astype(np.int32),
            "windows": (boundaries[valid_runs + 1] - starts).astype(np.uint16),
        }

    def assign_buckets(shard: Shard) -> ColumnArrays:
        doc_ids, starts = shard["doc_id"], shard["start"]
        runs = {"doc_id": doc_ids, "start": starts, "windows": shard["windows"]}
        if shard.is_hot:
            return runs | {"home": shard["key"]}
        min_doc_ids = shard.per_key(np.minimum, doc_ids)
        first_offsets = shard.per_key(
            np.minimum, np.where(doc_ids == min_doc_ids, starts, starts.max())
        )
        runs["home"] = min_doc_ids << 20 | first_offsets // _ANCHOR_BUCKET_BYTES
        is_shared = min_doc_ids < shard.per_key(np.maximum, doc_ids)
        return {name: values[is_shared] for name, values in runs.items()}

    def merge_runs(runs: ColumnArrays) -> pa.Table:
        order = np.lexsort((runs["start"], runs["home"], runs["doc_id"]))
        doc_ids, buckets, starts = (
            runs[name][order] for name in ("doc_id", "home", "start")
        )
        ends = starts + runs["windows"][order] + (window_size - 1)
        interval_ids = counts_to_offsets(starts[1:] > ends[:-1])
        boundaries = run_offsets(doc_ids, buckets, interval_ids, starts // _SPAN_BYTES)
        first_runs = boundaries[:-1]
        last_runs = boundaries[1:] - 1
        spans = {
            "doc_id": doc_ids[first_runs],
            "home": buckets[first_runs],
            "start": starts[first_runs],
        }
        return pa.table(spans | {"length": ends[last_runs] - starts[first_runs]})

    dtypes = {"start": np.int32, "windows": np.uint16}
    return Postings(texts, build_postings, dtypes).by_key_then_document(
        assign_buckets,
        dtypes | {"home": np.int64},
        merge_runs,
        "doc_id long, home long, start int, length int",
    )


def _compute_minimizers(text: bytes, window_size: int) -> np.ndarray:
    """Return the minimum substring hash of each full sliding window."""
    if len(text) < window_size:
        return np.zeros(0, np.uint64)
    ngram_size = 8 * max(1, window_size // 12)
    chunks = sliding_uint64_view(text).copy()
    count = len(text) - ngram_size + 1
    hashes = chunks[:count] * HASH_MULTIPLIER
    for offset in range(8, ngram_size, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += chunks[offset : offset + count]
        hashes *= HASH_MULTIPLIER
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while step := min(covered, ngrams_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _assign_span_shards(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each span's `text` and `shard`, with `is_split` set if its bucket is salted."""
    spark = texts.sparkSession
    # Buckets are hash-partitioned, so target half the shard size to leave room for collisions.
    num_splits = F.ceil(2 * F.sum("length") / shard_items(spark)).alias("parts")
    num_shards = shard_count(spark, 2 * total(spans, "length"))
    skewed_buckets = stored(
        spans.groupBy("home").agg(num_splits).filter("parts > 1"), "crowded-homes"
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("parts"))
    shard = F.pmod(F.xxhash64("home", salt), num_shards)
    span = F.struct(
        "start", "length", shard.alias("shard"), F.isnotnull("parts").alias("is_split")
    )
    with_splits = lookup(spans, skewed_buckets, ["home"])
    spans_by_doc = stored(
        with_splits.groupBy("doc_id").agg(F.collect_list(span).alias("spans")), "spans"
    )

    # Slice before exploding to avoid copying the full text for every span.
    def slice_spans(text: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: span.withField(
                "text", text.substr(span.start + 1, span.length)
            ),
        )

    joined = sparse_join(texts, spans_by_doc, ["doc_id"], "inner")
    return joined.select(
        "doc_id", F.inline(F.transform(F.array("text"), slice_spans)[0])
    ).drop("length")


def _is_duplicate_span(spans: pa.Table) -> np.ndarray:
    """Flag spans identical to one in an earlier document; all their windows are duplicates."""
    doc_ids = spans["doc_id"].to_numpy()
    texts = spans["text"].combine_chunks().dictionary_encode()
    codes = texts.indices.to_numpy()
    min_doc_ids = np.full(len(texts.dictionary), doc_ids.max())
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _find_duplicates_in_shard(spans: pa.Table, window_size: int) -> pa.Table:
    """Return ranges seen in an earlier document, plus first occurrences to check across shards."""
    content = TextBatch(spans["text"].combine_chunks())
    doc_ids = spans["doc_id"].to_numpy()
    shifts = spans["start"].to_numpy() - content.offsets[:-1]
    span_ids = offsets_to_group_ids(content.offsets)

    suffixes = suffix_array(content.raw)
    groups = np.cumsum(
        permuted_common_prefixes(content.raw, suffixes)[suffixes] < window_size
    )
    is_full_window = suffixes + window_size <= content.offsets[span_ids[suffixes] + 1]
    suffixes = suffixes[is_full_window]
    boundaries = run_offsets(groups[is_full_window])
    suffix_docs = doc_ids[span_ids[suffixes]]
    is_duplicate = suffix_docs > np.repeat(
        np.minimum.reduceat(suffix_docs, boundaries[:-1]), np.diff(boundaries)
    )

    duplicate_starts = np.sort(suffixes[is_duplicate])
    runs = run_offsets(duplicate_starts - np.arange(len(duplicate_starts)))
    candidate_starts = np.sort(
        suffixes[~is_duplicate & spans["is_split"].to_numpy()[span_ids[suffixes]]]
    )
    starts = np.concatenate((duplicate_starts[runs[:-1]], candidate_starts))
    ends = (
        np.concatenate((duplicate_starts[runs[1:] - 1], candidate_starts)) + window_size
    )
    windows = [
        content.raw[start : start + window_size] for start in candidate_starts.tolist()
    ]
    rows = span_ids[starts]
    return pa.table(
        {
            "doc_id": doc_ids[rows],
            "start": (starts + shifts[rows]).astype(np.int32),
            "end": (ends + shifts[rows]).astype(np.int32),
            "contested": pa.array([None] * (len(runs) - 1) + windows, "binary"),
        }
    )


def _merged(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a `removed` array."""
    sorted_bounds = [
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    ]
    starts = F.col("starts")
    ends = F.col("ends")
    true_lit = F.lit(True)
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), true_lit)
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, true_lit)
    )
    removed = F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return (
        ranges.groupBy("doc_id")
        .agg(*sorted_bounds)
        .select("doc_id", removed.alias("removed"))
    )


def _remove_ranges(text: Column, ranges: Column) -> Column:
    def concat_remaining(content: Column) -> Column:
        starts = F.array_prepend(ranges["end"], 0)
        ends = F.array_append(ranges["start"], F.length(content))
        slices = F.zip_with(
            starts, ends, lambda start, end: content.substr(start + 1, end - start)
        )
        return F.array_join(slices.cast("array<string>"), "").cast("binary")

    return F.transform(F.array(text), concat_remaining)[0]
