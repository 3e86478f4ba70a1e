"""Exact quantiles of groups too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.joins import null_safe_lookup
from eventlens.operators.ordered import KeyedOrder
from eventlens.workspace import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    slice_width: Column | float,
) -> DataFrame:
    """Compute the `count`, `mean` and each of `percentiles` over the non-null values per key.

    A percentile is the smallest value with at least that percentage of the values at or below it.
    Values are reduced to a histogram whose counts are accumulated in slices of `slice_width`, so
    choose a width that spans a few thousand distinct values.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    histogram_df = materialize(counts_df, "histogram")
    totals_df = histogram_df.groupBy(*keys).agg(F.sum("count").alias("_total"))
    joined_df = null_safe_lookup(histogram_df, totals_df, keys).withColumn(
        "_reached", F.col("count")
    )
    cumulative_df = KeyedOrder(keys, F.col(value_col), slice_width).accumulate(
        joined_df, F.sum, "_reached"
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("_reached") * 100 >= F.col("_total") * percent, F.col(value_col)
            )
        )

    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        (
            F.sum(F.col(value_col).cast("double") * F.col("count")) / F.sum("count")
        ).alias("mean"),
        *[
            compute_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        ],
    )
