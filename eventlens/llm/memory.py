"""Limit the memory usage of Python workers during and between tasks.

Spark reuses its workers, and their allocators retain freed memory. Without an explicit release,
each idle worker would stay at its peak memory usage for the lifetime of the executor.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 8_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already configured.

    The executor and its Python worker each hold several copies of a batch, all off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))


def release_memory() -> None:
    """Return unused memory to the OS. Arrow's system pool shares its heap with NumPy."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(
    task: Callable[[Iterable], Iterator],
) -> Callable[[Iterable], Iterator]:
    """Decorate a batch iterator function to call `release_memory` after its last batch."""

    @wraps(task)
    def wrapper(batches: Iterable) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper
