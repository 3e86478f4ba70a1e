"""Find item pairs that co-occur in at least two baskets, without fully self-joining huge baskets.

If two items share two baskets, at least one of those is not the largest basket of either item. Each
item is therefore excluded from its largest basket before pairing (the prefix filter of
set-similarity joins), and the one co-occurrence this can miss is looked up afterwards. A huge basket
thus pairs only items also found in a larger one, and those pairs are in the result. Counts are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.joins import lookup
from eventlens.workspace import materialize

_ITEMS_PER_BLOCK = 256


def find_frequent_pairs(basket_items_df: DataFrame) -> DataFrame:
    """Find the item pairs that share two or more baskets, given distinct (`basket`, `item`) rows.

    Returns `item_a` < `item_b`, `baskets_both`, `baskets_a` and `baskets_b`. `basket_items_df` is
    scanned several times, so it should be materialized.
    """
    filtered_df = materialize(_exclude_largest_basket(basket_items_df), "basket-items")
    pair_counts_df = (
        _basket_pairs(filtered_df).groupBy("a", "b").agg(F.count("*").alias("shared"))
    )
    candidates_df = materialize(pair_counts_df, "item-pairs")

    # Only the smaller of the items' largest baskets can contain both; probe it for the other item.
    a_is_smaller = F.col("a.largest") <= F.col("b.largest")
    probes_df = candidates_df.withColumns(
        {
            "basket": F.least("a.largest", "b.largest")["basket"],
            "item": F.when(a_is_smaller, F.col("b.item")).otherwise(F.col("a.item")),
        }
    )
    joined_df = lookup(
        probes_df, basket_items_df.withColumn("hidden", F.lit(1)), ["basket", "item"]
    )
    return joined_df.selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "shared + coalesce(hidden, 0) AS baskets_both",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
    ).filter("baskets_both >= 2")


def _exclude_largest_basket(basket_items_df: DataFrame) -> DataFrame:
    """Return the rows eligible for pairing, with each item's basket count and largest basket."""
    basket_sizes_df = basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
    with_size_df = lookup(basket_items_df, basket_sizes_df, ["basket"])
    item_stats_df = with_size_df.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.max(F.struct("size", "basket")).alias("largest"),
    )
    enriched_df = lookup(
        with_size_df, item_stats_df, ["item"], hot=HotKeys(basket_items_df, ["item"])
    )
    return enriched_df.filter("size > 1 AND basket <> largest.basket")


def _basket_pairs(basket_items_df: DataFrame) -> DataFrame:
    """Generate the item pairs in each basket. Large baskets are self-joined block by block."""
    item_struct = F.struct("item", "baskets", "largest")
    num_blocks = F.ceil(F.col("size") / _ITEMS_PER_BLOCK)
    block_id = F.pmod(F.xxhash64("item"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    left = basket_items_df.select(
        "basket", block_id.alias("block"), item_struct.alias("a")
    )
    right = basket_items_df.select(
        "basket", all_block_ids.alias("block"), item_struct.alias("b")
    )
    # Spark would otherwise size the stage by its small input and generate all pairs in one task.
    num_partitions = int(
        basket_items_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left, right = (
        side.repartition(num_partitions, "basket", "block") for side in (left, right)
    )
    return left.join(right, ["basket", "block"]).filter("a.item < b.item")
