"""Per-group ranking, top-N selection and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.keys import sort_prefix
from eventlens.workspace import materialize


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    for_join: bool = False,
) -> DataFrame:
    """Deduplicate on `keys`, keeping the `columns` (default: all) of the latest row by `order_by`.

    Nulls rank lowest, and null keys are grouped like any other. Partial aggregation leaves one row
    per key in each task before the shuffle, so a key with many versions does not cause skew.
    With `for_join`, the result is partitioned and sorted by the keys alone, ready to join on them.
    """
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("_winner")
    prefix_cols = [] if for_join else [sort_prefix(*keys)]
    return df.groupBy(*prefix_cols, *keys).agg(latest_row).select(*keys, "_winner.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, numbered from 1 in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as `place`. Requires non-null keys and no ordering ties.

    Large groups are range-partitioned across tasks, each offset by the row count of earlier ranges.
    """
    ranges_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are sampled, so materialize to ensure both uses see the same partitions.
    ranges_df = materialize(ranges_df, "ranges")
    range_keys = [*keys, "_range"]
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range")) - F.col(
        "count"
    )
    offsets_df = (
        ranges_df.groupBy(*range_keys)
        .count()
        .select(*range_keys, offset.alias("_start"))
    )
    row_number = F.col("_start") + F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(*order_by)
    )
    return ranges_df.join(offsets_df, range_keys).select(
        *df.columns, row_number.alias("place")
    )


def share_of_group(value_col: str, keys: Sequence[str]) -> Column:
    """Return `value_col` as a fraction of its group total. Intended for pre-aggregated rows."""
    return F.col(value_col) / F.sum(value_col).over(Window.partitionBy(*keys))
