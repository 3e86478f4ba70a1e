"""Stage the daily job's inputs, pushing the time filter and deduplication down to the sources."""

import logging
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import files
from eventlens.functions.time import DAY, as_utc
from eventlens.schemas import EVENT_FACTS_SCHEMA, TABLE_SCHEMAS, require_columns
from eventlens.sinks.progress import ProgressCheckpoint
from eventlens.sources.warehouse import (
    TableName,
    Warehouse,
    newest_query,
    build_time_range_query,
)

log = logging.getLogger(__name__)

EVENTS = "customer_events"
DIMENSION_KEYS = {
    "dim_user": "user_id",
    "dim_product": "product_id",
    "dim_session": "session_id",
}
REQUIRED_COLUMNS = {
    EVENTS: EVENT_FACTS_SCHEMA.names,
    **{
        table: TABLE_SCHEMAS[table].names
        for table in (*DIMENSION_KEYS, "dim_category", "dim_region")
    },
}


class Source(NamedTuple):
    """A database schema in a SQL data store, with that store's connection settings."""

    store: Warehouse
    database: str
    schema: str

    def name_of(self, table: str) -> TableName:
        return TableName(self.database, self.schema, table)


class DailyExtract:
    """The six table extracts for one `as_of`, stored as Parquet under `<folder>/as_of=<time>`.

    Each attempt to extract a table writes a new folder, which is committed by recording it in the
    checkpoint. A rerun fetches only the tables that are still missing.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime):
        self.spark = spark
        self.as_of = as_utc(as_of)
        self.path = f"{folder}/as_of={self.as_of.isoformat().replace(':', '')}"
        self._progress = ProgressCheckpoint(spark, f"{self.path}/_progress")

    def run(self, event_source: Source, dimension_source: Source) -> DataFrame:
        """Stage the 24 hours of events up to `as_of` and the current dimensions.

        Returns the manifest. Nothing is written if a source is missing a required column.
        """
        pending_sources = {
            table: event_source if table == EVENTS else dimension_source
            for table in REQUIRED_COLUMNS
            if not self._progress.get(table)
        }
        for table, source in pending_sources.items():
            qualified_name = source.name_of(table)
            actual_columns = source.store.read_table(*qualified_name).columns
            require_columns(
                actual_columns, REQUIRED_COLUMNS[table], ".".join(qualified_name)
            )
        for table, source in pending_sources.items():
            staging = files.StagingFolder(self.spark, self.path, f"{table}.")
            self._fetch(source, table).write.mode("append").parquet(staging.path)
            self._progress.save(**{table: staging.name})
            log.info("staged %s as of %s", table, self.as_of)
        if not self.is_complete():
            files.create_text_atomically(self.spark, f"{self.path}/_SUCCESS", "")
        return self.manifest()

    def is_complete(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self, table: str) -> DataFrame:
        """Read one staged table. Raises `FileNotFoundError` until all six are staged."""
        if not self.is_complete():
            raise FileNotFoundError(f"the extracts in {self.path} are not complete")
        return self.spark.read.parquet(f"{self.path}/{self._progress.get(table)}")

    def manifest(self) -> DataFrame:
        """Return the row count, null count and exact distinct count for each staged column."""
        profiles = [_profile(self.read(table), table) for table in REQUIRED_COLUMNS]
        return reduce(DataFrame.union, profiles)

    def _fetch(self, source: Source, table: str) -> DataFrame:
        qualified_name = source.name_of(table)
        if table == EVENTS:
            events_query = build_time_range_query(
                qualified_name,
                EVENT_FACTS_SCHEMA.names,
                "event_timestamp",
                self.as_of - DAY,
                self.as_of,
            )
            return source.store.read_query(events_query, table)
        if table in DIMENSION_KEYS:
            dedup_query = newest_query(
                qualified_name, DIMENSION_KEYS[table], ["updated_at", "version_id"]
            )
            df = source.store.read_query(dedup_query, table)
        else:
            df = source.store.read_table(*qualified_name)
        return df.select(*REQUIRED_COLUMNS[table]).drop("version_id")


def _profile(df: DataFrame, table: str) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table).alias("source_table"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("staged_rows"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            F.count_distinct(name).alias("distinct_values"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
