"""DataFrame utilities shared by the corpus operators."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.arrays import union_components
from eventlens.operators.bloom import sparse_join
from eventlens.operators.components import component_leaders
from eventlens.session import overridden
from eventlens.workspace import materialize

SHARD_ITEMS_SETTING = "spark.eventlens.shardItems"
DEFAULT_SHARD_ITEMS = 2**20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shard_items(spark: SparkSession) -> int:
    """Return how many postings, links or suffixes (150 bytes each) a Python worker may hold."""
    return int(spark.conf.get(SHARD_ITEMS_SETTING, str(DEFAULT_SHARD_ITEMS)))


def shard_count(spark: SparkSession, num_items: float = 0) -> int:
    """Return the number of shards needed for `num_items`, at least one per shuffle partition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, math.ceil(num_items / shard_items(spark)))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, preventing AQE from coalescing small but compute-heavy partitions."""
    return df.repartition(shard_count(df.sparkSession), *keys)


def stored(df: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `df` to shared storage, clean up its shuffle files and read it back."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose, partition_by)


def total(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def transform_preserving_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a `transform` that reads and may modify only `input_cols`; return the columns of `df`.

    The other columns are temporarily renamed to avoid collisions with columns the transform adds.
    """
    names = [
        name if name in input_cols else f"_other_{n}"
        for n, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*names)).select(*names).toDF(*df.columns)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `order_by` value for each id.

    Only ids are shuffled to detect duplicates; full rows are shuffled only for duplicate ids.
    """
    valid_rows = df.filter(F.col(key).isNotNull())
    duplicate_ids = valid_rows.groupBy(key).count().filter("count > 1").select(key)
    if not duplicate_ids.count():
        return valid_rows
    duplicate_ids = stored(duplicate_ids, "repeated-ids")
    duplicates = sparse_join(valid_rows, duplicate_ids, [key], "left_semi")
    deduped = duplicates.groupBy(key).agg(
        F.max_by(F.struct("*"), F.struct(order_by)).alias("row")
    )
    unique_rows = sparse_join(valid_rows, duplicate_ids, [key], "left_anti")
    return unique_rows.unionByName(stored(deduped.select("row.*"), "chosen-rows"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to its `leader`, the minimum node in its connected component.

    `links` is a materialized edge list with two long columns. Leaders get no row of their own. Each
    shard first contracts its links into star graphs, so connecting the shards takes few join
    iterations.
    """
    num_shards = 1 + links.count() // shard_items(links.sparkSession)
    edges = links.toDF("node", "leader")
    sharded = edges.withColumn(
        "shard", F.pmod(F.xxhash64("node", "leader"), num_shards)
    )
    return component_leaders(
        sharded.groupBy("shard").applyInArrow(
            _local_components, "node long, leader long"
        )
    )


def _local_components(links: pa.Table) -> pa.Table:
    endpoints = np.stack((links["node"].to_numpy(), links["leader"].to_numpy()))
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, *node_indices.reshape(2, -1))
    return pa.table({"node": nodes, "leader": nodes[roots]})
