"""Readers for the shop's tables, using declared schemas."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventlens import files
from eventlens.functions.time import as_utc
from eventlens.operators.calendar import TimeRange
from eventlens.schemas import (
    EVENT_FACTS_SCHEMA,
    STORED_EVENT_SCHEMA,
    TABLE_SCHEMAS,
    require_columns,
)
from eventlens.sources.warehouse import lowercase_column_names

_BATCH_BYTES_PER_CORE = 128 * 2**20
# Roughly the widest range supported by stores with 64-bit nanosecond timestamps.
_ALL_TIME = (datetime(1678, 1, 1), datetime(2262, 1, 1))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the table `name` from a file or folder, raising if a declared column is missing.

    Columns use the lowercase names from the declared schema.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    if first_file := files.first_input_file(df):
        actual_columns = [
            *files.parquet_columns(spark, first_file),
            *re.findall(r"/([^/=]+)=", first_file),
        ]
        require_columns(actual_columns, TABLE_SCHEMAS[name].names, path)
    return df


def load_events(
    spark: SparkSession, options: Mapping[str, str], time_range: TimeRange | None = None
) -> DataFrame:
    """Read events from any data source, given its `format` and reader options in `options`.

    The placeholders `{first}` and `{last}` in an option, such as a query, are replaced with the UTC
    bounds of `time_range` to push the filter down to the source. `category` and `ingested_at` are
    optional; `ingested_at` defaults to the event timestamp.
    """
    bounds = (f"{as_utc(bound).isoformat()}Z" for bound in time_range or _ALL_TIME)
    for placeholder, bound in zip(("{first}", "{last}"), bounds):
        options = {
            name: value.replace(placeholder, bound) for name, value in options.items()
        }
    events = lowercase_column_names(spark.read.load(**options))
    require_columns(events.columns, EVENT_FACTS_SCHEMA.names, "the event source")
    if "ingested_at" not in events.columns:
        events = events.withColumn("ingested_at", events["event_timestamp"])
    return events.to(STORED_EVENT_SCHEMA)


def batch_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return file source options that limit batches to a size the cluster can cache and commit."""
    return {
        "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def stream_table(spark: SparkSession, path: str, name: str, **options) -> DataFrame:
    """Read the table `name` as a stream: existing files first, then new files as they arrive.

    If given, `options` are passed to Spark's file source instead of `batch_limit_options`.
    """
    # Validate the columns with a batch read.
    read_table(spark, path, name)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express the single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **options or batch_limit_options(spark)
    )
    return reader.parquet(path).select(*TABLE_SCHEMAS[name].names)


@dataclass(frozen=True)
class Shop:
    """The shop's tables, each stored in `folder` as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def stream(self, name: str, **options) -> DataFrame:
        return stream_table(self.spark, self.path(name), name, **options)

    @property
    def events(self) -> DataFrame:
        return self.read("customer_events")

    @property
    def topic_log(self) -> DataFrame:
        return self.read("topic_log")

    @property
    def topic_stream(self) -> DataFrame:
        return self.stream("topic_log")

    @property
    def user_versions(self) -> DataFrame:
        return self.read("dim_user")

    @property
    def product_versions(self) -> DataFrame:
        return self.read("dim_product")

    @property
    def session_versions(self) -> DataFrame:
        return self.read("dim_session")

    @property
    def categories(self) -> DataFrame:
        return self.read("dim_category")

    @property
    def regions(self) -> DataFrame:
        return self.read("dim_region")
