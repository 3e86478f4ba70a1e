"""Streaming enrichment of events with dimension attributes."""

import math
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.analytics.dimensions import current
from eventlens.analytics.enrichment import (
    BUCKET_BYTES,
    Dimension,
    Dimensions,
    enrich_events,
)
from eventlens.files import StagingFolder
from eventlens.operators.sizing import estimated_bytes
from eventlens.schemas import ENRICHED_EVENT_SCHEMA, EVENT_FACTS_SCHEMA
from eventlens.session import use_compression_codec
from eventlens.sinks.tables import BatchTable
from eventlens.streaming.job import TableJob
from eventlens.workspace import noting_folders


class LiveEnrichment(TableJob):
    """Appends events enriched with user, session and product attributes and derived columns.

    If `dimensions` is a callable, it is called for every batch, so new versions are picked up
    without a restart. Previously written events keep the attributes they had on arrival.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimensions: Dimensions | Callable[[], Dimensions],
    ):
        super().__init__(spark, folder)
        self.table = BatchTable(
            spark, f"{self.folder}/enriched_events", ENRICHED_EVENT_SCHEMA
        )
        self._dimensions = dimensions
        self._batches_written = 0

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*EVENT_FACTS_SCHEMA.names)

    def write(self, batch: DataFrame, label: str) -> None:
        enriched = enrich_events(batch, self._current_dimensions().used_by(batch))
        with use_compression_codec(batch.sparkSession):
            self.table.append(enriched, label)
        self._batches_written += 1

    def _current_dimensions(self) -> Dimensions:
        if callable(self._dimensions):
            return self._dimensions()
        if self._batches_written == 1:
            # Materializing the latest rows is only worthwhile when there is more than one batch.
            self._dimensions = self._dimensions.stored()
        return self._dimensions


class _Snapshot(NamedTuple):
    """The latest dimension rows, with their source files' paths, size and last modified time."""

    latest: Dimension
    files: set[str]
    size: int
    modified_micros: int
    folders: list[StagingFolder]


class LandingDimensionLoader:
    """Incrementally loads versioned dimension tables for `LiveEnrichment`.

    `load` must read the tables directly from files. The latest versions seen so far are kept in a
    snapshot bucketed by key, so a batch reads only the buckets it needs plus any new files. New
    files are compacted into the snapshot once they cost more to read than a few buckets.
    """

    def __init__(
        self, load: Callable[[], Dimensions], bucket_bytes: int = BUCKET_BYTES
    ):
        self._load = load
        self._bucket_bytes = bucket_bytes
        self._snapshots: dict[str, _Snapshot] = {}

    def __call__(self) -> Dimensions:
        return self._load().each(self._condensed)

    def _condensed(self, source: Dimension) -> Dimension:
        files = set(source.rows.inputFiles())
        total_bytes = estimated_bytes(source.rows)
        mtime = F.unix_micros("_metadata.file_modification_time")
        snapshot = self._snapshots.get(source.key)
        seen_bytes = 0
        versions = source
        snapshot_bytes = 0
        if snapshot and snapshot.files <= files:
            new_files = [path.rpartition("/")[2] for path in files - snapshot.files]
            is_new = F.col("_metadata.file_name").isin(new_files) | (
                mtime > snapshot.modified_micros
            )
            seen_bytes = snapshot.size
            versions = snapshot.latest.with_rows(source.rows.filter(is_new))
            snapshot_bytes = estimated_bytes(snapshot.latest.rows)
        if total_bytes - seen_bytes > max(
            self._bucket_bytes, math.isqrt(seen_bytes * self._bucket_bytes)
        ):
            latest = replace(
                versions, reduce=lambda df: current(df.drop("bucket"), source.key)
            )
            with noting_folders() as folders:
                versions = latest.stored(
                    self._bucket_bytes, snapshot_bytes + total_bytes - seen_bytes
                )
            max_mtime = source.rows.agg(F.max(mtime)).first()[0]
            self._snapshots[source.key] = _Snapshot(
                versions, files, total_bytes, max_mtime or 0, folders
            )
            for folder in snapshot.folders if snapshot else ():
                folder.discard()
        return replace(versions, reduce=source.reduce)
