"""Join to several large lookup tables, shuffling the input once before any join widens it.

The input is partitioned into balanced blocks of at most about `spark.eventlens.blockRows` rows.
Lookup rows are replicated to the blocks that need them, so a hot key costs at most a copy per block.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.hot_keys import HotKeys, GroupStats, collect_group_stats
from eventlens.operators.sizing import estimated_bytes
from eventlens.schemas import LONG, build_schema

BLOCK_ROWS_SETTING = "spark.eventlens.blockRows"
DEFAULT_BLOCK_ROWS = 500_000

# Once decompressed, this much stored data roughly fits the memory page any hash join allocates.
_LIGHT_BYTES_PER_BLOCK = 2 * 2**20


class Blocks:
    """Partition `rows` into blocks that co-locate equal values of `order[0]`, except hot keys.

    `period_col` is a low-cardinality column, such as a date, used to cluster the rows for writing:
    small periods share a block and large ones are split. `rows` is scanned several times, so it
    should be materialized. Passing `tallies`, the per-period `GroupStats` of `order[0]`, saves one
    of those scans.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        period_col: str | None = None,
        tallies: Mapping[object, GroupStats] | None = None,
    ):
        spark = rows.sparkSession
        self._order = [period_col, *order] if period_col else list(order)
        self._placing_keys = None if period_col else [order[0]]
        if tallies is None:
            tallies = dict(
                collect_group_stats(
                    rows, order[:1], F.col(period_col) if period_col else F.lit(True)
                )
            )
        row_counts = {period: stats.rows for period, stats in tallies.items()}
        self._total = total_rows = sum(row_counts.values())

        hot_keys = HotKeys.tallied(rows, order[:1], tallies.values())
        self._is_hot = F.lit(False) if hot_keys.pieces is None else hot_keys.pieces > 1
        key_hash = F.when(self._is_hot, F.xxhash64(*order)).otherwise(
            F.xxhash64(order[0])
        )
        if period_col:
            assigned_df = _assign_blocks_by_period(
                rows, key_hash, period_col, row_counts
            )
        else:
            assigned_df = _assign_blocks(rows, key_hash, total_rows)

        max_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
        self._count = max(
            math.ceil(total_rows / max_rows), spark.sparkContext.defaultParallelism
        )
        self._block = F.expr(
            f"int(coalesce(_block div {total_rows // self._count + 1}, 0))"
        )
        self._rows = assigned_df.withColumn("_block", self._block)

    def wanted(self, keys: Sequence[str], *aggregates: Column) -> DataFrame:
        """Return the distinct `keys`, with the IDs of their blocks and any `aggregates`."""
        return self._rows.groupBy(*keys).agg(
            F.collect_set("_block").alias("_block"), *aggregates
        )

    def addressed(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Tag rows of `lookup_df` with the IDs of the blocks that may need them to join on `keys`.

        If the key alone determines the block, a small table is hashed the same way as the input,
        which avoids scanning the input for its keys. Hot keys are then assigned to every block.
        """
        key = keys[0]
        # Equal keys produce the same hash only if they have the same type.
        key_types_match = (
            lookup_df.schema[key].dataType == self._rows.schema[key].dataType
        )
        is_small = estimated_bytes(lookup_df) <= _LIGHT_BYTES_PER_BLOCK * self._count
        if not (list(keys) == self._placing_keys and key_types_match and is_small):
            return self.wanted(keys).join(lookup_df, list(keys))
        all_block_ids = F.sequence(F.lit(0), F.lit(self._count - 1))
        block_ids = F.when(self._is_hot, all_block_ids).otherwise(F.array(self._block))
        return _assign_blocks(lookup_df, F.xxhash64(key), self._total).withColumn(
            "_block", block_ids
        )

    def joined(self, lookups: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
        """Left-join the input to each DataFrame built from `wanted` or `addressed`, on its keys."""
        # Sorted rows compress far better, and hash joins preserve the order.
        joined_df = self._dealt(self._rows).sortWithinPartitions(*self._order)
        for lookup_df, keys in lookups:
            replicated_df = self._dealt(
                lookup_df.withColumn("_block", F.explode("_block"))
            )
            joined_df = joined_df.join(
                replicated_df.hint("shuffle_hash"), ["_block", *keys], "left"
            )
        return joined_df.drop("_block")

    def _dealt(self, rows: DataFrame) -> DataFrame:
        # Unlike hash partitioning, partitioning by ID lets a join on more keys skip the shuffle.
        return rows.repartitionById(self._count, "_block")


def _assign_blocks(rows: DataFrame, key_hash: Column, total_rows: int) -> DataFrame:
    """Add `_block`, a position in `[0, total_rows)` from which the block ID is derived."""
    return rows.withColumn("_block", F.pmod(key_hash, max(total_rows, 1)))


def _assign_blocks_by_period(
    rows: DataFrame, key_hash: Column, period_col: str, row_counts: Mapping[object, int]
) -> DataFrame:
    """Assign positions like `_assign_blocks`, giving each period its own contiguous range."""
    offsets_df = rows.sparkSession.createDataFrame(
        list(
            zip(
                row_counts,
                row_counts.values(),
                accumulate(row_counts.values(), initial=0),
            )
        ),
        build_schema(
            _period=rows.schema[period_col].dataType, _count=LONG, _start=LONG
        ),
    )
    joined_df = rows.join(
        F.broadcast(offsets_df), F.col(period_col).eqNullSafe(F.col("_period")), "left"
    )
    position = F.col("_start") + F.pmod(key_hash, F.col("_count"))
    return joined_df.withColumn("_block", position).drop(*offsets_df.columns)
