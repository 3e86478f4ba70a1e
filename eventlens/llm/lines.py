"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

Exact duplicates are removed first. The distinct lines then go through a segment-based edit distance
join (see `segment_index`). They are materialized once as strips: size-bounded partitions of lines
with similar lengths. Each task indexes one strip and probes it with a few candidate strips, so text
is not replicated per task, and shuffle size and disk usage grow linearly with the corpus.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.edit_distance import Threshold
from eventlens.llm.frames import (
    deduplicate_by_id,
    shard_count,
    shard_items,
    stored,
    unique_column_name,
)
from eventlens.llm.memory import releasing_memory
from eventlens.llm.segment_index import Lines, SegmentIndex
from eventlens.operators.bloom import BloomFilter, sparse_join
from eventlens.session import use_compression_codec, overridden
from eventlens.workspace import noting_folders

HAS_WORD = r"[^\x20\x09-\x0D]"

_LINE_KEY = ["doc_id", "line"]
_LENGTH_CLASSES_PER_DOUBLING = 128
_INDEXED_CHARS_PER_ITEM = 24
_STRIPS_PER_CORE = 2
_PROBING_STRIPS_PER_TILE = 4
_TILES_PER_CORE_AND_JOB = 16
_MAX_BAND_LENGTH_RATIO = 1.5
# Spark would otherwise run a union of single-partition DataFrames as one task.
_TASK_PER_TILE_CONF = {"spark.sql.unionOutputPartitioning": "false"}
# Intermediate tables are short-lived and high-cardinality, so heavier compression is not worth it.
_FAST_WRITE_OPTIONS = {
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


class _LengthRange(NamedTuple):
    """A range of line lengths and the total character count of its lines."""

    shortest: int
    longest: int
    chars: int


class _Strip(NamedTuple):
    """Metadata for a partition of lines: its ID, line count and inclusive length bounds."""

    number: int
    lines: int
    shortest: int
    longest: int


def dedupe_lines(
    docs: DataFrame,
    min_edits: int = 2,
    min_fuzzy_chars: int = 30,
    chars_per_edit: int = 10,
) -> DataFrame:
    """Remove lines that duplicate an earlier line and add their count as `n_removed_lines`.

    Texts are split on line feeds, and lines are ordered by `doc_id` and position. Two lines are
    duplicates if they are equal, or if both have at least `min_fuzzy_chars` code points and their
    Levenshtein distance is at most `max(min_edits, length // chars_per_edit)`, where `length` is
    that of the shorter line. Short lines must match exactly because any two are only a few edits
    apart. The earlier line counts even if it is itself a duplicate. Blank lines are never removed.

    The remaining lines keep their order; if all are removed, the text is empty. Null text stays
    null. Rows with a null `doc_id` are dropped, and for duplicate IDs the row with the greatest
    text is kept. Other columns pass through.
    """
    if not 0 <= 2 * min_edits < min_fuzzy_chars:
        raise ValueError(
            "min_fuzzy_chars must exceed twice min_edits, which cannot be negative"
        )
    if chars_per_edit < 2:
        raise ValueError("chars_per_edit must be at least 2")
    docs = deduplicate_by_id(docs)
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with noting_folders() as temp_dirs, use_compression_codec(spark), overridden(
        spark, _FAST_WRITE_OPTIONS
    ):
        duplicates = _find_duplicate_lines(
            texts, Threshold(min_edits, chars_per_edit), min_fuzzy_chars
        )
    removed_col = unique_column_name(docs, "removed")
    removals = stored(
        duplicates.groupBy("doc_id").agg(F.collect_list("line").alias(removed_col)),
        "cuts",
    )
    for temp_dir in temp_dirs:
        temp_dir.discard()

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_col)
        return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")

    # The one-element array binds the lines to a lambda variable, so the text is split only once.
    deduped_text = F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]
    output_cols = {
        "text": F.when(F.isnull(removed_col), F.col("text")).otherwise(deduped_text),
        "n_removed_lines": F.coalesce(F.array_size(removed_col), F.lit(0)).cast("long"),
    }
    return (
        sparse_join(docs, removals, ["doc_id"], "left")
        .withColumns(output_cols)
        .drop(removed_col)
    )


def _find_duplicate_lines(
    texts: DataFrame, threshold: Threshold, min_chars: int
) -> DataFrame:
    """Return the `doc_id` and `line` number of each line that duplicates an earlier one."""
    lines = _split_lines(texts)
    line_hash = F.xxhash64("text")
    counts = lines.groupBy(
        line_hash.alias("hash"), F.length("text").alias("length")
    ).count()
    counts = stored(counts, "line-counts")
    bloom = BloomFilter(counts.filter("count > 1"), F.col("hash"))
    candidates = stored(bloom.maybe(lines, line_hash), "suspect-lines")
    first_seen = candidates.groupBy("text").agg(
        F.min(F.struct(*_LINE_KEY)).alias("place")
    )
    first_seen = stored(first_seen.select("place.*", "text"), "first-lines")
    exact_duplicates = candidates.select(*_LINE_KEY).join(
        first_seen, _LINE_KEY, "left_anti"
    )

    distinct = bloom.surely_not(lines, line_hash).unionByName(first_seen)
    is_long = F.substring("text", min_chars, 1) != ""
    lengths = counts.filter(F.col("length") >= min_chars)
    return exact_duplicates.union(
        _find_near_duplicate_lines(distinct.filter(is_long), lengths, threshold)
    )


def _split_lines(texts: DataFrame) -> DataFrame:
    exploded = F.posexplode(F.split("text", "\n")).alias("line", "text")
    return texts.select("doc_id", exploded).filter(
        F.ltrim("text", F.lit(" \t\v\f\r")) != ""
    )


def _find_near_duplicate_lines(
    lines: DataFrame, lengths: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the keys of the distinct `lines` within the edit `threshold` of an earlier line."""
    spark = lines.sparkSession
    lines, strips = _materialize_strips(lines, lengths)
    tiles_per_job = _TILES_PER_CORE_AND_JOB * spark.sparkContext.defaultParallelism
    duplicates = lines.select(*_LINE_KEY).limit(0)
    with overridden(spark, _TASK_PER_TILE_CONF):
        for tile_results in batched(
            _find_duplicates_by_tile(lines, strips, threshold), tiles_per_job
        ):
            duplicates = duplicates.union(
                stored(reduce(DataFrame.union, tile_results), "similar-lines")
            )
    return duplicates.distinct()


def _materialize_strips(
    lines: DataFrame, lengths: DataFrame | None = None
) -> tuple[DataFrame, list[_Strip]]:
    """Materialize lines with their `length`, partitioned by `strip` (one per band if it fits).

    Passing precomputed `lengths` avoids an extra scan of the text.
    """
    length_class = F.floor(F.log2("length") * _LENGTH_CLASSES_PER_DOUBLING)
    lines = lines.withColumn("length", F.length("text")).withColumn(
        "class", length_class
    )
    by_class = (lines if lengths is None else lengths).groupBy(length_class)
    class_stats = by_class.agg(F.min("length"), F.max("length"), F.sum("length"))
    classes = {
        class_id: _LengthRange(*stats)
        for class_id, *stats in sorted(class_stats.collect())
    }

    # Each line probes every strip with a compatible length, so fewer, larger strips are cheaper.
    spark = lines.sparkSession
    min_strips = max(
        shard_count(spark) // 2,
        _STRIPS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    avg_chars = math.ceil(sum(stats.chars for stats in classes.values()) / min_strips)
    items_per_shard = shard_items(spark)
    target_chars = min(
        max(avg_chars, items_per_shard), _INDEXED_CHARS_PER_ITEM * items_per_shard
    )
    strip_lookup, bounds = [], []
    for band in _merge_into_bands(classes.values(), target_chars):
        class_ids = [
            i
            for i, stats in classes.items()
            if band.shortest <= stats.longest <= band.longest
        ]
        count = math.ceil(band.chars / target_chars)
        strip_lookup += [(class_id, len(bounds), count) for class_id in class_ids]
        bounds += [(band.shortest, band.longest)] * count
    strip_lookup = spark.createDataFrame(
        strip_lookup, "class long, first int, count int"
    )

    strip = (F.col("first") + F.pmod(F.hash(*_LINE_KEY), F.col("count"))).alias("strip")
    # Every class has a match. An inner join's not-null filter would compute each text length twice.
    joined = lines.join(F.broadcast(strip_lookup), "class", "left")
    partitioned = joined.select(*_LINE_KEY, "text", "length", strip)
    partitioned = stored(
        partitioned.repartitionById(max(len(bounds), 1), "strip"), "strips", ["strip"]
    )
    counts = sorted(partitioned.groupBy("strip").count().collect())
    return partitioned, [
        _Strip(strip_id, count, *bounds[strip_id]) for strip_id, count in counts
    ]


def _find_duplicates_by_tile(
    lines: DataFrame, strips: list[_Strip], threshold: Threshold
) -> Iterator[DataFrame]:
    """Yield the duplicates in each tile, which pairs one indexed strip with a few probe strips."""
    # Schedule the longest lines first because they are the slowest to compare.
    for strip in reversed(strips):
        max_length = strip.longest + int(threshold.edits(strip.longest))
        candidate_ids = [
            other.number
            for other in strips
            if strip.shortest <= other.shortest <= max_length
        ]
        is_indexed = F.col("strip") == strip.number
        index_df = lines.filter(is_indexed)
        probe_df = lines.filter(~is_indexed & (F.col("length") <= max_length))
        for probe_ids in batched(candidate_ids, _PROBING_STRIPS_PER_TILE):
            tile = index_df.union(probe_df.filter(F.col("strip").isin(*probe_ids)))
            yield _find_duplicates_in_tile(
                tile, strip, strip.number in probe_ids, threshold
            )


def _find_duplicates_in_tile(
    tile: DataFrame, strip: _Strip, self_join: bool, threshold: Threshold
) -> DataFrame:
    """Index `strip` in a single task and probe the index by streaming the rest of `tile`."""

    @releasing_memory
    def build_and_probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        index_batches = []
        probe_batches = []
        while sum(map(len, index_batches)) < strip.lines:
            batch = next(batches)
            is_indexed = pc.equal(batch["strip"], strip.number)
            index_batches.append(batch.filter(is_indexed))
            if len(index_batches[-1]) < len(batch):
                probe_batches.append(batch.filter(pc.invert(is_indexed)))
        indexed_lines = Lines(pa.concat_batches(index_batches))
        index_batches.clear()
        pa.default_memory_pool().release_unused()
        index = SegmentIndex(indexed_lines, threshold)
        if self_join:
            index.probe(indexed_lines)
        for probe_lines in map(Lines, chain(probe_batches, batches)):
            index.probe(probe_lines)
            yield probe_lines.repeats()
        yield indexed_lines.repeats()

    return tile.coalesce(1).mapInArrow(build_and_probe, "doc_id long, line int")


def _merge_into_bands(
    classes: Iterable[_LengthRange], max_chars: int
) -> list[_LengthRange]:
    """Merge adjacent length classes while their lengths are similar and they fit in `max_chars`."""
    bands = []
    for stats in classes:
        fits = bands and bands[-1].chars + stats.chars <= max_chars
        if fits and stats.longest <= _MAX_BAND_LENGTH_RATIO * bands[-1].shortest:
            bands[-1] = _LengthRange(
                bands[-1].shortest, stats.longest, bands[-1].chars + stats.chars
            )
        else:
            bands.append(stats)
    return bands
