"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from eventlens.files import StagingFolder
from eventlens.operators.sizing import is_broadcastable

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_pending_cleanup: ContextVar[list[StagingFolder] | None] = ContextVar(
    "to_discard", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory; only local sessions fall back to a temporary one if unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique staging path under the shared root."""
    parent = f"{shared_root(spark)}/eventlens"
    tracked_folders = _pending_cleanup.get()
    if tracked_folders is None:
        return f"{parent}/{purpose}-{uuid.uuid4().hex}"
    tracked_folders.append(StagingFolder(spark, parent))
    return f"{tracked_folders[-1].path}/{purpose}"


@contextmanager
def noting_folders() -> Iterator[list[StagingFolder]]:
    """Track staging folders created in the `with` block. The caller is responsible for cleanup."""
    tracked_folders = []
    token = _pending_cleanup.set(tracked_folders)
    try:
        yield tracked_folders
    finally:
        _pending_cleanup.reset(token)


@contextmanager
def tidying_up() -> Iterator[None]:
    """Delete staging folders created in the `with` block on exit. Write results before exiting."""
    with noting_folders() as tracked_folders:
        try:
            yield
        finally:
            for folder in tracked_folders:
                folder.discard()


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read the result back.

    Unlike caching, this truncates the lineage, survives executor loss and gives the optimizer
    accurate size statistics.
    """
    path = new_staging_path(rows.sparkSession, purpose)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_if_large(rows: DataFrame, source: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` for reuse, unless `source` is small enough that recomputing is faster."""
    return rows if is_broadcastable(source) else materialize(rows, purpose)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within the `with` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationState:
    """Materialized state of an iterative algorithm. Only the latest iteration is retained."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._parent = new_staging_path(spark, purpose)
        self._latest: StagingFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous, self._latest = self._latest, StagingFolder(
            rows.sparkSession, self._parent
        )
        rows.write.mode("append").parquet(self._latest.path)
        if previous:
            previous.discard()
        return rows.sparkSession.read.schema(rows.schema).parquet(self._latest.path)
