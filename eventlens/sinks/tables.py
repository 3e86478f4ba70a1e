"""Parquet tables with exactly-once batch writes.

Plain Parquet has neither transactions nor MERGE, so each batch is an ordinary Spark write to a new
folder, committed by Spark's `_SUCCESS` marker. Nothing is overwritten, an interrupted write cannot
corrupt the table, and a batch whose label is already committed is skipped.

A folder named `<first>.<last>.<label>.<attempt>` contains batches `first` through `last`. A table
supports a single writer (`compact` counts as a writer) and any number of concurrent readers.

Tiered compaction keeps the number of folders per read logarithmic in the number of batches. In a
dated table, each folder has a manifest of its dates, which reads use to prune folders.
"""

import json
import re
import time
import uuid
from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens import files
from eventlens.functions.time import date_of
from eventlens.operators.calendar import (
    TimeRange,
    get_daily_time_ranges,
    filter_time_ranges,
)
from eventlens.operators.joins import null_safe_lookup
from eventlens.operators.ranking import latest_by_key
from eventlens.operators.sizing import estimated_bytes, is_broadcastable
from eventlens.schemas import BOOLEAN, DATE, LONG, build_schema
from eventlens.sinks.partitions import rebalance_by

# Number of same-tier folders that are compacted into one folder of the next tier.
COMPACTION_BATCHES_SETTING = "spark.eventlens.foldBatches"
DEFAULT_COMPACTION_BATCHES = 16
# How long folders stay available to readers after a stream has compacted them.
COMPACTED_RETENTION_SETTING = "spark.eventlens.keepFoldedSeconds"
DEFAULT_COMPACTED_RETENTION_SECONDS = 3 * 3600

# Larger compactions would stall a stream, and at this size per-folder overhead is negligible.
_COMPACTION_BYTES_PER_CORE = 2**30

_TABLE_METADATA_FILE = "_table.json"
_MANIFEST_FILE = "_contents.json"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_LABEL_PATTERN = r"[A-Za-z0-9_-]+"
_FOLDER_NAME_PATTERN = re.compile(rf"(\d+)\.(\d+)\.({_LABEL_PATTERN})\.\w+")


class _BatchFolder(NamedTuple):
    first: int
    last: int
    label: str
    path: str


class _Manifest(NamedTuple):
    """Folder metadata for a dated table: the last batch number per date and the max timestamp."""

    dates: dict[str, int]
    newest: str | None


class BatchTable:
    """An append-only table.

    Setting `dated_by` to a non-null timestamp column makes it a dated table: the column's date is
    stored as `event_date`, which time range reads use for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.dated_by = dated_by
        self._stored_schema = (
            build_schema(schema, event_date=DATE) if dated_by else schema
        )
        self._known_contents: dict[_BatchFolder, _Manifest] = {}
        self._written: dict[_BatchFolder, files.StagingFolder] = {}
        self._folded: list[tuple[float, files.StagingFolder]] = []

    def read(self) -> DataFrame:
        return self._rows(self._current()).select(*self.schema.names)

    def read_dated(self) -> DataFrame:
        """Read a dated table, including its `event_date` column."""
        return self._rows(self._current()).select(*self.schema.names, "event_date")

    def read_since(self, start: datetime) -> DataFrame:
        """Read the rows of a dated table with a timestamp at or after `start`."""
        return self.read_within([(start, datetime.max)])

    def read_within(self, time_ranges: list[TimeRange]) -> DataFrame:
        """Read the rows of a dated table that fall within any of the time ranges."""
        return self._merged(*self._scan_spans(time_ranges)).select(*self.schema.names)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching `keys`, which must be distinct, using a null-safe semi join.

        For a dated table, `keys` must include the timestamp column, and only its dates are read.
        """
        time_ranges = (
            get_daily_time_ranges(keys, self.dated_by) if self.dated_by else None
        )
        df, folders = self._scan_spans(time_ranges)
        matched_df = null_safe_lookup(df, keys, keys.columns, "left_semi", unique=True)
        return self._merged(matched_df, folders).select(*self.schema.names)

    def newest_time(self) -> datetime | None:
        """Return the max timestamp ever written to a dated table, using its manifests."""
        max_timestamp = self._contents(self._current()).newest
        return datetime.fromisoformat(max_timestamp) if max_timestamp else None

    def last_batches(self) -> dict[date, int]:
        """Map each date of a dated table to the number of the last batch that wrote to it."""
        dates = self._contents(self._current()).dates
        return {
            date.fromisoformat(day): batch_number for day, batch_number in dates.items()
        }

    def holds(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return self._has_label(self._folders(), label)

    def last_label(self) -> str | None:
        """Return the label of the latest committed batch, or None if there is none."""
        active = self._current()
        return active[-1].label if active else None

    def append(self, rows: DataFrame, label: str) -> None:
        """Append the rows, unless a batch with this label is already committed."""
        # List once, then check the label last: an abandoned attempt that commits concurrently is
        # either detected or gets the same batch number as this write.
        folders = self._folders()
        active = self._current(folders)
        if self._has_label(folders, label):
            return
        active.append(
            self._add(
                rows, _next_batch_number(active), _next_batch_number(active), label
            )
        )
        threshold = int(
            self.spark.conf.get(
                COMPACTION_BATCHES_SETTING, str(DEFAULT_COMPACTION_BATCHES)
            )
        )
        while len(active) >= threshold > 1 and self._is_worth_folding(
            active[-threshold:]
        ):
            active[-threshold:] = [self._fold(active[-threshold:])]

    def append_unseen(self, rows: DataFrame, label: str, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not yet in the table, using a null-safe anti join.

        `rows` must be unique by key. In a dated table, a key must always have the same timestamp,
        because only the batch's time ranges are searched.
        """
        if self.last_label():
            time_ranges = (
                get_daily_time_ranges(rows, self.dated_by) if self.dated_by else None
            )
            existing_df = self._merged(*self._scan_spans(time_ranges)).select(*keys)
            if is_broadcastable(rows) and not is_broadcastable(existing_df):
                # Broadcast the keys of a small batch to avoid shuffling the stored rows.
                existing_df = null_safe_lookup(
                    existing_df, rows.select(*keys), keys, "left_semi", unique=True
                )
            rows = null_safe_lookup(rows, existing_df, keys, "left_anti", unique=True)
        self.append(rows, label)

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the table's contents with `rows`."""
        self._add(rows, 0, _next_batch_number(self._current()), new_batch_label())

    def compact(self) -> None:
        """Compact all batches into one folder."""
        active = self._current()
        if len(active) > 1:
            self._fold(active)

    def discard_folded(self) -> None:
        """Delete expired folders that this instance wrote and compacted, dropping their labels."""
        retention_seconds = float(
            self.spark.conf.get(
                COMPACTED_RETENTION_SETTING, str(DEFAULT_COMPACTED_RETENTION_SECONDS)
            )
        )
        while (
            self._folded and self._folded[0][0] + retention_seconds <= time.monotonic()
        ):
            self._folded.pop(0)[1].discard()

    def superseded_folders(self) -> list[str]:
        """List the folders that reads no longer use. Deleting them is up to the table's owner."""
        active = self._current()
        candidates = [
            folder
            for folder in self._folders()
            if folder.last < _next_batch_number(active)
        ]
        return sorted(folder.path for folder in candidates if folder not in active)

    def _is_worth_folding(self, folders: list[_BatchFolder]) -> bool:
        """Return whether the folders are in the same tier and fit the compaction size limit."""
        batch_counts = [folder.last - folder.first + 1 for folder in folders]
        if max(batch_counts) >= len(folders) * min(batch_counts):
            return False
        max_bytes = (
            _COMPACTION_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return estimated_bytes(self._scan(folders)) <= max_bytes

    def _fold(self, folders: list[_BatchFolder]) -> _BatchFolder:
        """Compact adjacent folders into one, clustering a dated table's rows by date."""
        df = self._rows(folders, keep_removals=folders[0].first > 0)
        if self.dated_by:
            df = rebalance_by(df, "event_date").sortWithinPartitions("event_date")
        compacted = self._write(
            df, folders[0].first, folders[-1].last, folders[-1].label
        )
        if self.dated_by:
            self._note_contents(compacted, self._contents(folders))
        for folder in folders:
            self._known_contents.pop(folder, None)
            if folder in self._written:
                self._folded.append((time.monotonic(), self._written.pop(folder)))
        return compacted

    def _add(
        self, rows: DataFrame, first_batch: int, batch_number: int, label: str
    ) -> _BatchFolder:
        rows = self._as_stored(rows, batch_number)
        if not self.dated_by:
            return self._write(rows, first_batch, batch_number, label)
        observation = Observation()
        folder = self._write(
            rows.observe(observation, *self._summary()),
            first_batch,
            batch_number,
            label,
        )
        self._note_contents(folder, _build_manifest(batch_number, **observation.get))
        return folder

    def _write(
        self, rows: DataFrame, first_batch: int, last_batch: int, label: str
    ) -> _BatchFolder:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label takes only letters, digits, '_' and '-', not {label!r}"
            )
        metadata_path = f"{self.path}/{_TABLE_METADATA_FILE}"
        if not files.exists(self.spark, metadata_path):
            files.create_text_atomically(
                self.spark, metadata_path, json.dumps(self._describe())
            )
        staging = files.StagingFolder(
            self.spark, self.path, f"{first_batch:010d}.{last_batch:010d}.{label}."
        )
        rows.write.mode("append").option(_SUCCESS_MARKER_SETTING, "true").parquet(
            staging.path
        )
        folder = _BatchFolder(first_batch, last_batch, label, staging.path)
        self._written[folder] = staging
        return folder

    def _summary(self) -> list[Column]:
        dates = F.array_join(F.collect_set("event_date").cast("array<string>"), " ")
        return [
            dates.alias("dates"),
            F.max(self.dated_by).cast("string").alias("newest"),
        ]

    def _note_contents(self, folder: _BatchFolder, manifest: _Manifest) -> None:
        files.create_text_atomically(
            self.spark, f"{folder.path}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        self._known_contents[folder] = manifest

    def _contents(self, folders: list[_BatchFolder]) -> _Manifest:
        """Merge the manifests of `folders`, which must be ordered oldest first."""
        for folder in set(folders) - self._known_contents.keys():
            manifest_path = f"{folder.path}/{_MANIFEST_FILE}"
            if files.exists(self.spark, manifest_path):
                manifest = _Manifest(
                    *json.loads(files.read_text(self.spark, manifest_path))
                )
            else:
                # The writer stopped after committing the data but before writing the manifest.
                summary = self._scan([folder]).agg(*self._summary()).first()
                manifest = _build_manifest(folder.last, *summary)
            self._known_contents[folder] = manifest
        manifests = [self._known_contents[folder] for folder in folders]
        max_timestamp = max((m.newest for m in manifests if m.newest), default=None)
        return _Manifest(
            {day: n for m in manifests for day, n in m.dates.items()}, max_timestamp
        )

    def _folders(self) -> list[_BatchFolder]:
        matches = filter(
            None,
            map(_FOLDER_NAME_PATTERN.fullmatch, files.names(self.spark, self.path)),
        )
        return [
            _BatchFolder(
                int(match[1]), int(match[2]), match[3], f"{self.path}/{match[0]}"
            )
            for match in matches
        ]

    def _is_finished(self, folder: _BatchFolder) -> bool:
        return files.exists(self.spark, f"{folder.path}/_SUCCESS")

    def _has_label(self, folders: list[_BatchFolder], label: str) -> bool:
        return any(
            self._is_finished(folder) for folder in folders if folder.label == label
        )

    def _current(self, folders: list[_BatchFolder] | None = None) -> list[_BatchFolder]:
        """Return the fewest committed folders that cover each batch exactly once, oldest first."""
        active = []
        folders = self._folders() if folders is None else folders
        for folder in sorted(folders, key=lambda folder: (-folder.last, folder.first)):
            if (not active or folder.last == active[0].first - 1) and self._is_finished(
                folder
            ):
                active.insert(0, folder)
        if active and active[0].first > 0:
            raise FileNotFoundError(
                f"batch {active[0].first - 1} of {self.path} is missing"
            )
        return active

    def _scan(self, folders: list[_BatchFolder]) -> DataFrame:
        paths = [folder.path for folder in folders]
        df = self.spark.read.schema(self._stored_schema).parquet(*paths)
        # limit(0) lets the optimizer eliminate joins against an empty table.
        return df if folders else df.limit(0)

    def _scan_spans(
        self, time_ranges: list[TimeRange] | None
    ) -> tuple[DataFrame, list[_BatchFolder]]:
        """Return the stored rows in the time ranges (all rows if None) and the folders scanned."""
        folders = self._current()
        if time_ranges is None:
            return self._scan(folders), folders
        date_ranges = [
            (start.date().isoformat(), end.date().isoformat())
            for start, end in time_ranges
        ]
        stored_dates = self._contents(folders).dates
        matching_dates = {
            day
            for day in stored_dates
            if any(start <= day <= end for start, end in date_ranges)
        }
        folders = [
            folder
            for folder in folders
            if matching_dates & self._contents([folder]).dates.keys()
        ]
        return (
            filter_time_ranges(self._scan(folders), self.dated_by, time_ranges),
            folders,
        )

    def _rows(
        self, folders: list[_BatchFolder], keep_removals: bool = False
    ) -> DataFrame:
        return self._merged(self._scan(folders), folders, keep_removals)

    def _merged(
        self, rows: DataFrame, folders: list, keep_removals: bool = False
    ) -> DataFrame:
        return rows

    def _as_stored(self, rows: DataFrame, batch_number: int) -> DataFrame:
        if self.dated_by:
            rows = rows.withColumn("event_date", date_of(self.dated_by))
        return rows.to(self._stored_schema)

    def _describe(self) -> dict:
        return {"schema": self.schema.jsonValue(), "dated_by": self.dated_by}


class KeyedTable(BatchTable):
    """A table with one row per key, upserted by merge-on-read.

    An upsert writes only the changed rows, regardless of table size. Reads keep the latest version
    of each key by `order`, with ties going to the last write. `dated_by` may name a key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        super().__init__(spark, path, schema, dated_by)
        self.keys = list(keys)
        self.order = list(order)
        self._stored_schema = build_schema(
            self._stored_schema, _batch=LONG, _live=BOOLEAN
        )

    def upsert(
        self, rows: DataFrame, label: str, remove: DataFrame | None = None
    ) -> None:
        """Upsert `rows`, which must be unique by key, and delete any other keys in `remove`."""
        if remove is not None:
            tombstones = remove.select(
                *self.keys, *self.order, F.lit(False).alias("_live")
            )
            rows = rows.withColumn("_live", F.lit(True))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self.append(rows, label)

    def _merged(
        self, rows: DataFrame, folders: list, keep_removals: bool = False
    ) -> DataFrame:
        if len(folders) > 1:
            # Only filters on grouping keys are pushed down to the scan, so include `event_date`.
            keys = [*self.keys, "event_date"] if self.dated_by else self.keys
            rows = latest_by_key(rows, keys, [*self.order, "_batch", "_live"])
        return rows if keep_removals else rows.filter("_live")

    def _as_stored(self, rows: DataFrame, batch_number: int) -> DataFrame:
        is_live = F.col("_live") if "_live" in rows.columns else F.lit(True)
        versioned_df = rows.withColumns(
            {"_batch": F.lit(batch_number), "_live": is_live}
        )
        return super()._as_stored(versioned_df, batch_number)

    def _describe(self) -> dict:
        return {**super()._describe(), "keys": self.keys, "order": self.order}


def open_table(spark: SparkSession, path: str) -> BatchTable:
    """Open an existing table from its stored metadata."""
    metadata = json.loads(
        files.read_text(spark, f"{path.rstrip('/')}/{_TABLE_METADATA_FILE}")
    )
    schema = StructType.fromJson(metadata.pop("schema"))
    table_class = KeyedTable if "keys" in metadata else BatchTable
    return table_class(spark, path, schema, **metadata)


def new_batch_label() -> str:
    """Generate a unique label for a batch that is never redelivered."""
    return uuid.uuid4().hex


def _build_manifest(batch_number: int, dates: str, newest: str | None) -> _Manifest:
    return _Manifest(dict.fromkeys(dates.split(), batch_number), newest)


def _next_batch_number(active_folders: list[_BatchFolder]) -> int:
    return active_folders[-1].last + 1 if active_folders else 0
