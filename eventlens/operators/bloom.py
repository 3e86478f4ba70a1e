"""Selective joins that use a Bloom filter to avoid shuffling non-matching rows.

The join keys are summarized in a blocked Bloom filter of at most `spark.eventlens.bloomBlocks`
64-bit words, and only the filter is broadcast. An exact join follows, so results do not depend on
the filter: having far more than eight keys per word only raises the false positive rate.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOOM_BLOCKS_SETTING = "spark.eventlens.bloomBlocks"
DEFAULT_BLOOM_BLOCKS = 2**20

_BITS_PER_KEY = 4


class BloomFilter:
    """A blocked Bloom filter built from the 64-bit `key_hash` values of `keys_df`."""

    def __init__(self, keys_df: DataFrame, key_hash: Column):
        conf = keys_df.sparkSession.conf
        self._blocks = int(conf.get(BLOOM_BLOCKS_SETTING, str(DEFAULT_BLOOM_BLOCKS)))
        self._words = keys_df.groupBy(
            F.pmod(key_hash, self._blocks).alias("_bloom_block")
        ).agg(F.bit_or(_bit_mask(key_hash)).alias("_bloom_bits"))

    def maybe(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return every row whose hash is in the filter, plus any false positives."""
        return self._probe(rows, key_hash, "left_semi")

    def surely_not(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows that are definitely not in the filter (the complement of `maybe`)."""
        return self._probe(rows, key_hash, "left_anti")

    def _probe(self, rows: DataFrame, key_hash: Column, how: str) -> DataFrame:
        filter_df, mask = self._words, _bit_mask(key_hash)
        same_block = filter_df["_bloom_block"] == F.pmod(key_hash, self._blocks)
        all_bits_set = filter_df["_bloom_bits"].bitwiseAND(mask) == mask
        return rows.join(F.broadcast(filter_df), same_block & all_bits_set, how)


def sparse_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join wide `rows` to a narrow `table` that matches few of them.

    `how` is `inner`, `left_semi`, `left` or `left_anti`. The last two scan `rows` twice, and all
    scan `table` twice, so both should be cheap to compute. The plan does not depend on input size.
    """
    # Equal keys produce the same hash only if they have the same type.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    bloom = BloomFilter(table, key_hash)
    joined_df = bloom.maybe(rows, key_hash).join(
        table.hint("shuffle_hash"), list(keys), how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        bloom.surely_not(rows, key_hash), allowMissingColumns=True
    )


def _bit_mask(key_hash: Column) -> Column:
    """Build a key's 64-bit mask from the high bits of its hash, which the block index ignores."""
    bit_positions = (
        F.shiftright(key_hash, 58 - 6 * k).bitwiseAND(63) for k in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (
            F.call_function("shiftleft", one, position.cast("int"))
            for position in bit_positions
        ),
    )
