"""Lookup joins that handle data skew caused by hot or null keys."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import needs_sort_prefix, sort_prefix
from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.sizing import estimated_bytes, is_broadcastable
from eventlens.schemas import TIME
from eventlens.workspace import cached

_IN_MEMORY_PARTITION_BYTES = 64 * 2**20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a `table` that has at most one row per key.

    A table within the session's broadcast threshold is broadcast; a larger one uses
    `salted_join`. `how` is `left`, `inner`, `left_semi` or `left_anti`.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, hot or HotKeys(rows, keys))


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, hot: HotKeys
) -> DataFrame:
    """Shuffle-join with hot keys salted, replicating their `table` rows for each salt value.

    Spark's adaptive skew join optimization is not reliable here: it does not apply when the
    other side comes directly from an aggregation, as most lookup tables do.
    """
    if set(hot.keys) != set(keys):
        # With a subset of the join keys, one hot value could replicate any number of table rows.
        raise ValueError(
            f"a join on {list(keys)} cannot use the hot values of {hot.keys}"
        )
    extra_keys = []
    if needs_sort_prefix(rows.schema[keys[0]]):
        rows, table = (
            side.withColumn("_lead", sort_prefix(keys[0])) for side in (rows, table)
        )
        extra_keys.append("_lead")
    if hot.pieces is not None:
        # Hashing the input partition ID distributes even exact duplicates. Unlike a random number
        # or a row counter, it is deterministic across task retries.
        time_cols = [field.name for field in rows.schema if field.dataType == TIME]
        rows = rows.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id(), *time_cols), hot.pieces)
        )
        table = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), hot.pieces - 1))
        )
        extra_keys.append("_salt")
    return rows.join(table, [*extra_keys, *keys], how).drop(*extra_keys)


@contextmanager
def repeated_lookups(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that left-joins materialized `rows` to a table, like `lookup`.

    A large input is partitioned, sorted and cached once, so each join shuffles only the table.
    """
    hot = HotKeys(rows, keys)
    if is_broadcastable(rows):
        yield lambda table: lookup(rows, table, keys, hot=hot)
        return
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(estimated_bytes(rows) / _IN_MEMORY_PARTITION_BYTES)
    )
    if hot.pieces is not None:
        rows, keys = rows.withColumn("_salt", F.pmod(F.hash("*"), hot.pieces)), [
            *keys,
            "_salt",
        ]

    def join_table(table: DataFrame) -> DataFrame:
        if hot.pieces is not None:
            table = table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), hot.pieces - 1))
            )
        partitioned_df = table.repartition(num_partitions, *keys).hint("merge")
        return cached_df.join(partitioned_df, list(keys), "left").drop("_salt")

    with cached(
        rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    ) as cached_df:
        # Spark only knows a cached DataFrame's partitioning once the cache is populated.
        cached_df.count()
        yield join_table


def null_safe_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    unique: bool = False,
) -> DataFrame:
    """Run a `lookup` in which null keys match each other.

    Set `unique` if `rows` also has one row per key: no key can be hot, so sampling is skipped.
    """
    # Equal structs produce the same hash only if their fields have the same types.
    join_key = F.struct(*keys).cast(table.select(*keys).schema.toNullable())
    keyed_rows = rows.withColumn("_key", join_key)
    keyed_table = table.withColumn("_key", join_key)
    hot = HotKeys(keyed_rows.limit(0) if unique else keyed_rows, ["_key"])
    return lookup(keyed_rows, keyed_table.drop(*keys), ["_key"], how, hot).drop("_key")


def require_unique(table: DataFrame, key: str) -> None:
    """Raise ValueError if `key` has duplicate non-null values, which would fan out a join."""
    duplicate = table.groupBy(key).count().filter(F.col("count") > 1).dropna().first()
    if duplicate:
        raise ValueError(f"{key} {duplicate[key]!r} occurs {duplicate['count']} times")
