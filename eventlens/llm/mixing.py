"""Resample the sources of a corpus so that their word counts match target weights.

A source with a sampling rate of 1.6 contributes one full copy of each document. The remainder uses
Pareto order sampling (Rosén, "On sampling with probability proportional to size", 1997): documents
are ranked by random odds divided by their inclusion odds, and selected in that order until the
sample reaches its target word count. The cutoff rank is found from histograms, which avoids
sorting. Per-source state is kept in DataFrames, so any number of sources is supported.
Text is shuffled only if there are too many sources to broadcast.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.frames import shard_count, stored, total, unique_column_name
from eventlens.llm.texts import WORDS, TextBatch, with_computed_columns

Source = str | None

_MAX_BROADCAST_SOURCES = 10_000
_RANK_BITS = 48
_DIGIT_BITS = 12
_SIZE_CLASSES_PER_DOUBLING = 4
# Just below 1, so that documents with near-certain inclusion can still be ranked.
_MAX_PROBABILITY = 1 - 1e-6


def cycled_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern` in code point order, nulls last."""
    spark = docs.sparkSession
    order = F.asc_nulls_last("source")
    partitioned = (
        docs.select("source").distinct().repartitionByRange(shard_count(spark), order)
    )
    sources = stored(
        partitioned.withColumn("part", F.spark_partition_id()), "mix-sources"
    )
    counts = dict(sorted(sources.groupBy("part").count().collect()))
    offsets = list(zip(counts, accumulate(counts.values(), initial=0)))
    offsets_df = F.broadcast(spark.createDataFrame(offsets, "part int, start long"))
    index = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.lit(list(map(float, pattern)))[index % len(pattern)]
    return sources.join(offsets_df, "part").select("source", weight.alias("weight"))


def source_targets(
    sources: DataFrame, total_words: float, max_copies: int
) -> DataFrame:
    """Add each source's `target` word count, allocating `total_words` in proportion to `weight`.

    Targets are capped at `max_copies * size`, and the excess is redistributed to other sources.
    """
    weight = F.col("weight")
    cap = max_copies * F.col("size")
    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        num_capped, capped_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        remaining_words = float(total_words - (capped_words or 0))
        if num_capped == prev_num_capped or not remaining_weight:
            share = F.least(remaining_words * weight / (remaining_weight or 1), cap)
            return sources.withColumn("target", F.when(is_capped, cap).otherwise(share))
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[Source, float],
    volume: float = 1.0,
    max_copies: int = 2,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size` and `target`, and its `copies`.

    `weights` is a mapping, or a DataFrame with one `weight` per `source`.

    The mix has `volume` times the word count of `docs`, allocated by `source_targets`. A document's
    probability of being sampled for the fractional copy is proportional to `size ** length_bias`.
    Each source is within half a document of its target, and the result is deterministic.

    Null is treated as a regular source. Sources missing from `weights` get zero copies and null
    totals. Documents without words also get zero copies. Rows with the same `doc_id` and text get
    the same random draw and count as one document in the bound above. Other columns pass through
    unless their names collide with the four added columns.
    """
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    weights = stored(
        weights.select("source", F.col("weight").cast("double")), "mix-weights"
    )
    weight_stats = weights.groupBy("source").agg(
        F.count("*").alias("n"), F.min("weight").alias("weight")
    )
    if weight_stats.filter(
        "n > 1 OR weight IS NULL OR isnan(weight) OR weight < 0"
    ).count():
        raise ValueError(
            "a mix needs one weight for each listed source, none of them negative"
        )
    docs_with_size = with_computed_columns(
        docs, F.col("text"), _count_words, "size long"
    )
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    doc_draws = stored(
        docs_with_size.select("source", "size", draw.alias("draw")), "mix-tickets"
    )

    histograms = stored(_size_histograms(doc_draws), "mix-histograms")
    sizes = histograms.groupBy("source").agg(F.sum("words").alias("size"))
    sources = stored(_join_on_source(sizes, weights), "mix-sizes")
    targets = source_targets(sources, volume * total(histograms, "words"), max_copies)
    target = F.col("target")
    size = F.greatest("size", F.lit(1))
    remainder = target % size
    quota_cols = {
        "rest": remainder,
        "whole": F.round((target - remainder) / size).cast("long"),
    }
    targets = targets.withColumns(quota_cols)
    scales = _probability_scales(_join_on_source(histograms, targets), length_bias)
    plans = stored(
        _join_on_source(targets, scales, "left").fillna(0.0, ["scale"]), "mix-scales"
    )

    def compute_rank(draw: Column, plan: Column) -> Column:
        prob = F.least(
            plan["scale"] * F.pow("size", length_bias), F.lit(_MAX_PROBABILITY)
        )
        # Map the odds ratio r to r / (1 + r), which preserves order, and quantize it to an integer.
        ratio = draw * (1 - prob) / (draw * (1 - prob) + prob * (1 - draw))
        return F.floor(ratio * (2**_RANK_BITS - 1))

    ranked = _with_source_values(doc_draws.filter("size > 0"), plans, "plan").select(
        "source", "size", compute_rank(F.col("draw"), F.col("plan")).alias("rank")
    )
    cutoffs = _cutoff_ranks(ranked, plans)
    plans = stored(
        _join_on_source(plans, cutoffs, "left").fillna(0, ["stop"]), "mix-plans"
    )

    plan_col = unique_column_name(docs_with_size, "plan")
    plan = F.col(plan_col)
    copies = plan["whole"] + (compute_rank(draw, plan) < plan["stop"]).cast("long")
    output_cols = {
        "source_size": plan["size"],
        "target": plan["target"],
        "copies": F.when(plan.isNotNull() & (F.col("size") > 0), copies).otherwise(0),
    }
    planned = _with_source_values(docs_with_size, plans, plan_col)
    return planned.withColumns(output_cols).drop(plan_col)


def replicate_rows(planned: DataFrame) -> DataFrame:
    """Repeat each row of a `plan_mix` result `copies` times, adding a 1-based `copy` index."""
    sampled = planned.filter("copies > 0")
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _count_words(column: pa.Array) -> dict:
    return {"size": np.diff(TextBatch(column).tokens(WORDS).offsets)}


def _join_on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    join_key = unique_column_name(left, "listed_source")
    condition = F.col("source").eqNullSafe(F.col(join_key))
    return left.join(right.withColumnRenamed("source", join_key), condition, how).drop(
        join_key
    )


def _with_source_values(df: DataFrame, values: DataFrame, col_name: str) -> DataFrame:
    """Add each source's materialized `values` as the struct column `col_name`, null if unmatched.

    A small lookup table is inlined in the query plan and broadcast; larger ones use a regular join.
    """
    lookup_df = values.select(
        "source", F.struct(*values.drop("source").columns).alias(col_name)
    )
    if values.count() <= _MAX_BROADCAST_SOURCES:
        lookup_df = F.broadcast(
            df.sparkSession.createDataFrame(lookup_df.toArrow(), lookup_df.schema)
        )
    return _join_on_source(df, lookup_df, "left")


def _size_histograms(docs: DataFrame) -> DataFrame:
    """Return the total `words` and `mean` document size per source and log-scale size bucket."""
    size_bucket = F.floor(F.log2(F.col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING)
    by_bucket = docs.groupBy("source", size_bucket.alias("class"))
    return by_bucket.agg(F.sum("size").alias("words"), F.avg("size").alias("mean"))


def _probability_scales(histograms: DataFrame, length_bias: float) -> DataFrame:
    """Find the `scale` at which probabilities `min(1, scale * size ** length_bias)` yield `rest` words."""
    size_weight = F.pow("mean", length_bias)
    words = F.col("words")
    cumulative = Window.partitionBy("source").orderBy(size_weight, "class")
    capped_words = F.sum(words).over(Window.partitionBy("source")) - F.sum(words).over(
        cumulative
    )
    scale = (F.col("rest") - capped_words) / F.sum(size_weight * words).over(cumulative)
    # Capping too many or too few buckets overestimates the yield and lowers the scale, so take the max.
    candidates = histograms.filter(words > 0).withColumn("scale", scale)
    return candidates.groupBy("source").agg(F.max("scale").alias("scale"))


def _cutoff_ranks(ranked: DataFrame, plans: DataFrame) -> DataFrame:
    """For each source with `rest` > 0, find the exclusive cutoff `stop` closest to that word count.

    Uses radix selection: each pass resolves one rank digit of the document that crosses the target.
    """
    pending = plans.filter("rest > 0").selectExpr(
        "source", "0L AS prefix", "rest AS wanted"
    )
    aggs = (
        F.sum("size").alias("words"),
        F.min("rank").alias("low"),
        F.max("rank").alias("high"),
    )
    running_total = F.sum("words").over(Window.partitionBy("source").orderBy("prefix"))
    cutoff = F.expr("low + CAST(2 * lacking >= words AS long) AS stop")
    cutoffs, shift = [], _RANK_BITS
    while True:
        shift -= _DIGIT_BITS
        buckets = (
            _with_source_values(ranked, pending, "search")
            .filter(F.shiftright("rank", shift + _DIGIT_BITS) == F.col("search.prefix"))
            .groupBy(
                "source", "search.wanted", F.shiftright("rank", shift).alias("prefix")
            )
            .agg(*aggs)
            .withColumn("lacking", F.col("wanted") - (running_total - F.col("words")))
        )
        cutoff_buckets = stored(
            buckets.filter("0 < lacking AND lacking <= words"), "mix-crossings"
        )
        cutoffs.append(cutoff_buckets.filter("low = high").select("source", cutoff))
        pending = cutoff_buckets.filter("low < high").selectExpr(
            "source", "prefix", "lacking AS wanted"
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, cutoffs)
