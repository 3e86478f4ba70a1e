"""Approximate aggregations that use bounded-size sketches to avoid large shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.rules import PURCHASE, event_date, is_type, all_not_null
from eventlens.functions.sketch import distinct_sketch
from eventlens.functions.time import week_start

# Approximate quantiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def daily_category_visitors(events: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HLL sketch of `visitors` per category and date."""
    return (
        events.filter(all_not_null("user_id", "category"))
        .groupBy("category", event_date())
        .agg(F.count("*").alias("events"), distinct_sketch("user_id").alias("visitors"))
    )


def category_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each category's distinct users by day, week and overall."""
    sketches_by_grain = daily_sketches.withColumn(
        "monday", week_start("event_date")
    ).selectExpr(
        "*",
        "stack(3, 'day', event_date, 'week', monday, 'all', NULL) AS (grain, period)",
    )
    return (
        sketches_by_grain.groupBy("category", "grain", "period")
        .agg(
            F.coalesce("period", F.min("event_date")).alias("period_start"),
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("users"),
        )
        .drop("period")
    )


def daily_purchase_quantiles(events: DataFrame) -> DataFrame:
    """Compute the daily minimum, maximum and approximate p50, p90 and p99 purchase amounts."""
    quantiles = F.percentile_approx("total_price", [0.5, 0.9, 0.99], _RANK_ACCURACY)
    return (
        events.filter(is_type(PURCHASE) & all_not_null("total_price"))
        .groupBy(event_date())
        .agg(
            F.count("*").alias("purchases"),
            F.min("total_price").alias("min_amount"),
            F.max("total_price").alias("max_amount"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ],
        )
    )


def heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "session_id", "product_id"),
    one_in: int = 100,
) -> DataFrame:
    """Find values that account for at least `1 / one_in` of a column's non-null rows.

    A frequent-items sketch yields a few hundred candidates with no false negatives, and a second
    scan counts only those. Neither pass shuffles the distinct ids.
    """
    ids = events.select(*columns)
    num_tasks = events.sparkSession.sparkContext.defaultParallelism
    candidates = (
        ids.coalesce(4 * num_tasks)
        .freqItems(list(columns), support=0.5 / one_in)
        .first()
    )
    id_structs = [
        F.struct(
            F.lit(name).alias("id_kind"),
            F.when(F.col(name).isin(candidate_values), F.col(name)).alias("id_value"),
            all_not_null(name).alias("filled"),
        )
        for name, candidate_values in zip(columns, candidates)
    ]
    counts = (
        ids.select(F.inline(F.array(*id_structs)))
        .filter("filled")
        .groupBy("id_kind", "id_value")
        .agg(F.count("*").alias("estimated_events"))
        .withColumn(
            "total_events", F.expr("sum(estimated_events) OVER (PARTITION BY id_kind)")
        )
    )
    is_heavy_hitter = F.col("estimated_events") * one_in >= F.col("total_events")
    return counts.filter(all_not_null("id_value") & is_heavy_hitter)
