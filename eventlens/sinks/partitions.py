"""Read and write plain partitioned Parquet directories that other tools can consume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlens import files


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, codec: str | None = None
) -> None:
    """Overwrite the partitions present in `df`, leaving all others unchanged."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path, compression=codec)


def rebalance_by(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance for even file sizes by coalescing small partitions and splitting large ones."""
    return df.hint("rebalance", partition_col)


def read_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `path` in `schema` column order, or return an empty DataFrame if it has no data yet."""
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)
