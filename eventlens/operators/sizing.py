"""Size estimates for choosing join and partitioning strategies without running a Spark job."""

from pyspark.sql import DataFrame

_UNKNOWN_SIZE_THRESHOLD_BYTES = 2**55


def estimated_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame that is no larger than its combined inputs.

    Without column statistics Spark estimates a join as the product of its sides, which greatly
    overestimates key lookups, so the estimate is capped at the total input size.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return min(plan.stats().sizeInBytes(), input_bytes)


def has_known_size(df: DataFrame) -> bool:
    """Return False for sources without statistics, such as a topic, which Spark assumes are huge."""
    return estimated_bytes(df) < _UNKNOWN_SIZE_THRESHOLD_BYTES


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the frame is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def split_count(df: DataFrame) -> int:
    """Return the number of input partitions in a scan, with a minimum of one."""
    return max(1, df._jdf.queryExecution().toRdd().getNumPartitions())


def ensure_parallelism(df: DataFrame, by: str) -> DataFrame:
    """Repartition a scan with few input splits on column `by`, before expensive per-row work.

    A scan that already uses most cores is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, by) if 2 * split_count(df) <= parallelism else df
