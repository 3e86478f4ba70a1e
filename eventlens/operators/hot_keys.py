"""Detect skewed keys with too many rows for one task, such as a guest account or a kiosk.

A key is hot if it would fill over a quarter of a shuffle partition and has more rows than
`spark.eventlens.hotKeyRows`. This caps hot keys at four per partition, regardless of data size.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.keys import hash_keys
from eventlens.operators.sizing import is_broadcastable

HOT_KEY_ROWS_SETTING = "spark.eventlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

_SAMPLED_ROWS_PER_HOT_KEY = 50
_SPLITS_PER_PARTITION = 4
# A key can be hot in total across many groups, so track keys above this fraction of the threshold.
_FREQUENT_KEY_FRACTION = 0.1


class GroupStats(NamedTuple):
    """A group's exact row count (`rows`) and the estimated counts of its `frequent` key hashes."""

    rows: int
    frequent: dict[int, float]


class HotKeys:
    """The hot values of `keys` in `rows`, estimated lazily from a sample.

    The estimate only affects how work is partitioned, never the results. Build it from the source
    DataFrame and pass it to downstream operators, so that sampling does not recompute the
    intermediate joins and aggregations.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], sample: "_Sample | None" = None
    ):
        self.keys = list(keys)
        self._sample = sample or _Sample(rows, [keys])

    @classmethod
    def for_each(
        cls, rows: DataFrame, key_sets: Sequence[Sequence[str]]
    ) -> list["HotKeys"]:
        """Create one `HotKeys` per key set, all sharing a single scan."""
        sample = _Sample(rows, key_sets)
        return [cls(rows, keys, sample) for keys in key_sets]

    @classmethod
    def tallied(
        cls, rows: DataFrame, keys: Sequence[str], tallies: Collection[GroupStats]
    ) -> "HotKeys":
        """Create `HotKeys` from the precomputed stats of all groups in `rows`, without a scan."""
        return cls(rows, keys, _GroupStatsSample(rows, keys, tallies))

    @cached_property
    def pieces(self) -> Column | None:
        """The number of splits for each row's key (1 unless hot), or None if no key is hot."""
        hashes_by_splits = self._sample.hot_fingerprints.get(tuple(self.keys))
        if not hashes_by_splits:
            return None
        key_hash = hash_keys(*self.keys)
        cases = [
            F.when(key_hash.isin(hashes), splits)
            for splits, hashes in hashes_by_splits.items()
        ]
        return F.coalesce(*cases, F.lit(1))


class _Sample:
    def __init__(self, rows: DataFrame, key_sets: Sequence[Sequence[str]]):
        self._rows = rows
        self._key_sets = list(map(tuple, key_sets))

    @cached_property
    def hot_fingerprints(self) -> dict[tuple[str, ...], dict[int, list[int]]]:
        """The hot key hashes of each key set, grouped by number of splits."""
        if self._rows.isStreaming or is_broadcastable(self._rows):
            return {}
        conf = self._rows.sparkSession.conf
        hot_key_threshold = int(
            conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
        max_splits = _SPLITS_PER_PARTITION * int(
            conf.get("spark.sql.shuffle.partitions")
        )

        # Count a constant along with the keys, so that the maximum count is the sample size.
        key_hashes = F.array(*[hash_keys(*keys) for keys in self._key_sets], F.lit(0))
        counts_df = (
            self._rows.sample(fraction, seed=0)
            .select(F.posexplode(key_hashes).alias("key_set", "value"))
            .groupBy("key_set", "value")
            .count()
        )
        cutoff = F.greatest(
            counts_df.agg(F.max("count")).scalar() / max_splits,
            F.lit(hot_key_threshold * fraction),
        )
        skew_df = counts_df.select(
            "key_set", "value", (F.col("count") / cutoff).alias("excess")
        )

        hot_hashes = {keys: defaultdict(list) for keys in self._key_sets}
        for key_set_index, key_hash, skew_ratio in skew_df.filter(
            "excess > 1"
        ).collect():
            if key_set_index < len(self._key_sets):
                # Round up to a power of four to keep the number of CASE expressions small.
                splits = min(4 ** math.ceil(math.log(skew_ratio, 4)), max_splits)
                hot_hashes[self._key_sets[key_set_index]][splits].append(key_hash)
        return hot_hashes


class _GroupStatsSample(_Sample):
    def __init__(
        self, rows: DataFrame, keys: Sequence[str], tallies: Collection[GroupStats]
    ):
        super().__init__(rows, [keys])
        self._tallies = tallies

    @cached_property
    def hot_fingerprints(self) -> dict[tuple[str, ...], dict[int, list[int]]]:
        max_splits = _get_max_splits(self._rows)
        key_counts = Counter()
        for stats in self._tallies:
            key_counts.update(stats.frequent)
        cutoff = max(
            sum(stats.rows for stats in self._tallies) / max_splits,
            _get_hot_key_threshold(self._rows),
        )
        hot_hashes = [
            key_hash for key_hash, count in key_counts.items() if count > cutoff
        ]
        return {self._key_sets[0]: {max_splits: hot_hashes}} if hot_hashes else {}


def collect_group_stats(
    rows: DataFrame, keys: Sequence[str], group_col: Column, *aggregates: Column
) -> list[tuple]:
    """Collect each `group_col` value, its `GroupStats` for `keys` and any `aggregates` in one scan.

    `group_col` must have low cardinality. As with hot keys, a group has at most four frequent keys
    per shuffle partition.
    """
    hot_key_threshold = _get_hot_key_threshold(rows)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)

    # Count every row under null for the group total, and sampled rows under their key hash as well.
    sampled_hashes = F.when(
        F.rand(0) < fraction, F.array(F.lit(None), hash_keys(*keys))
    )
    is_total = F.col("_value").isNull()
    counts_df = (
        rows.withColumn("_value", sampled_hashes)
        .withColumn("_value", F.explode_outer("_value"))
        .groupBy(group_col.alias("_group"), "_value")
        .agg(F.count("*").alias("count"), *aggregates)
        .filter(
            is_total
            | (F.col("count") > _FREQUENT_KEY_FRACTION * hot_key_threshold * fraction)
        )
    )
    cutoff = (
        F.max("count").over(Window.partitionBy("_group"))
        * fraction
        / _get_max_splits(rows)
    )
    stats_df = counts_df.withColumn("_limit", cutoff).filter(
        is_total | F.expr("count > _limit")
    )

    totals, frequent = [], defaultdict(dict)
    for group, key_hash, count, *metrics in stats_df.drop("_limit").collect():
        if key_hash is None:
            totals.append((group, count, metrics))
        else:
            frequent[group][key_hash] = count / fraction
    return [
        (group, GroupStats(count, frequent[group]), *metrics)
        for group, count, metrics in totals
    ]


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _get_max_splits(rows: DataFrame) -> int:
    return _SPLITS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
