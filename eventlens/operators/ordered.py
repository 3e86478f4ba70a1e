"""Ordered per-key window functions that avoid processing a hot key in a single task.

The rows of a hot key are split into slices by sort position, and each slice is its own window
partition. State needed from other slices (the adjacent row or the running total) is computed from
one summary row per slice and added as a temporary boundary row. Other keys are not split.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from eventlens.functions.keys import sort_prefix
from eventlens.functions.rules import all_not_null
from eventlens.functions.time import HOUR, WEEK, epoch_micros, to_micros
from eventlens.operators.hot_keys import HotKeys

TIME_SLICE = HOUR


class KeyedOrder:
    """A skew-aware window partitioned by `keys` and ordered by a non-null numeric `position`.

    If `hot` is given, only hot keys are sliced; otherwise all are, which suits a few large groups.
    """

    def __init__(
        self,
        keys: Sequence[str],
        position: Column,
        slice_width: Column | float,
        hot: HotKeys | None = None,
    ):
        self._keys = list(keys)
        self._position = position
        self._slice_width = slice_width
        if hot is None:
            self._is_sliced = F.lit(True)
        else:
            self._is_sliced = None if hot.pieces is None else hot.pieces > 1

    @classmethod
    def by_time(cls, hot: HotKeys, time_col: str) -> "KeyedOrder":
        """Create a window partitioned by `hot.keys` and ordered by a timestamp column."""
        return cls(hot.keys, epoch_micros(time_col), _time_slice_width(hot), hot)

    def with_neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the `columns` of the adjacent rows as the structs `previous` and `next`.

        Rows are ordered by `columns`, the first of which must correspond to `position`.
        """
        row = F.struct(*columns)

        def build_boundary_rows(
            slices: GroupedData, slice_window: WindowSpec
        ) -> DataFrame:
            adjacent = F.array(
                F.lag("_last").over(slice_window), F.lead("_first").over(slice_window)
            )
            return (
                slices.agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
                .withColumn("_adjacent", adjacent)
                .select(*self._keys, "_slice", F.inline(F.array_compact("_adjacent")))
            )

        window = self._partitions().orderBy(*columns)
        neighbours = {
            "previous": F.lag(row).over(window),
            "next": F.lead(row).over(window),
        }
        return self._evaluate(df, neighbours, build_boundary_rows)

    def accumulate(
        self, df: DataFrame, agg_func: Callable[[str], Column], *columns: str
    ) -> DataFrame:
        """Replace `columns` with their running `F.sum`, `F.min` or `F.max`, including ties."""

        def build_boundary_rows(
            slices: GroupedData, slice_window: WindowSpec
        ) -> DataFrame:
            preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
            totals_df = slices.agg(*[agg_func(name).alias(name) for name in columns])
            return totals_df.withColumns(
                {name: agg_func(name).over(preceding) for name in columns}
            )

        # A boundary row has a null position, so it sorts before the slice's own rows.
        window = self._partitions().orderBy(F.asc_nulls_first("_position"))
        running_aggs = {name: agg_func(name).over(window) for name in columns}
        positioned_df = df.withColumn("_position", self._position)
        return self._evaluate(positioned_df, running_aggs, build_boundary_rows).drop(
            "_position"
        )

    def _partitions(self) -> WindowSpec:
        partition_cols = (
            self._keys if self._is_sliced is None else [*self._keys, "_slice"]
        )
        return Window.partitionBy(sort_prefix(*partition_cols), *partition_cols)

    def _evaluate(
        self,
        df: DataFrame,
        window_exprs: dict[str, Column],
        build_boundary_rows: Callable[[GroupedData, WindowSpec], DataFrame],
    ) -> DataFrame:
        if self._is_sliced is None:
            # Partition by the keys alone, so a later groupBy on them needs no second shuffle.
            return df.repartition(*self._keys).withColumns(window_exprs)
        slice_id = F.floor(self._position / self._slice_width)
        sliced_df = df.withColumns(
            {"_slice": F.when(self._is_sliced, slice_id), "_own": F.lit(True)}
        )
        boundary_df = build_boundary_rows(
            sliced_df.filter(self._is_sliced).groupBy(*self._keys, "_slice"),
            Window.partitionBy(*self._keys).orderBy("_slice"),
        )
        combined_df = sliced_df.unionByName(boundary_df, allowMissingColumns=True)
        return (
            combined_df.withColumns(window_exprs).filter("_own").drop("_slice", "_own")
        )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    hot: HotKeys,
    left_time_col: Column | str,
    right_time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each `left` row to the latest `right` row for its key at or before its timestamp.

    With `forward`, match the earliest row at or after it instead. The join keys are `hot.keys`;
    null keys never match. `right` must be unique by key and timestamp. Both sides are unioned and
    processed in one ordered pass, which avoids a per-key cross product.
    """
    direction = -1 if forward else 1
    value_cols = [name for name in right.columns if name not in hot.keys]
    right_position = (epoch_micros(right_time_col) * direction).alias("_at")
    positioned_right = right.filter(all_not_null(*hot.keys, right_time_col)).select(
        *hot.keys, right_position, F.struct(right_position, *value_cols).alias("_mark")
    )
    positioned_left = left.withColumns(
        {"_at": epoch_micros(left_time_col) * direction, "_row": F.lit(True)}
    )
    combined_df = positioned_left.unionByName(
        positioned_right, allowMissingColumns=True
    )
    order = KeyedOrder(hot.keys, F.col("_at"), _time_slice_width(hot), hot)
    matched_df = order.accumulate(combined_df, F.max, "_mark").filter("_row")
    return matched_df.select(*left.columns, *[f"_mark.{name}" for name in value_cols])


def _time_slice_width(hot: HotKeys) -> Column:
    """Return `TIME_SLICE` in microseconds, reduced for keys that need more slices per week."""
    max_width = F.lit(to_micros(TIME_SLICE))
    return (
        max_width
        if hot.pieces is None
        else F.least(max_width, to_micros(WEEK) / hot.pieces)
    )
