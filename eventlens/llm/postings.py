"""Group the many small records derived from texts, such as one per shingle, by a hashed key.

As individual Spark rows, these postings would be several times larger than the texts. Instead, each
task serializes its buffered postings into one row per shard, and Spark shuffles those rows.

Keys are truncated to a shard ID plus 32 bits. Postings with equal keys are always grouped together,
but about one in 4,000 also collides with a different key, so use the groups to generate candidates
and verify them afterwards.

Hot keys that would skew a shard are detected by sampling, which only affects partitioning. Their
postings are spread across dedicated shards, where exact key counts are unavailable.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import offsets_to_group_ids, run_offsets, mix64
from eventlens.llm.frames import shard_count, shard_items
from eventlens.llm.memory import release_memory, releasing_memory
from eventlens.llm.texts import split_batches

ColumnArrays = dict[str, np.ndarray]
ColumnTypes = Mapping[str, type]

MAX_HOT_KEYS = 2**18
HOT_COUNT = 2**31 - 1

_SAMPLES_PER_SHARD = 2000
_HOT_SHARE_OF_SHARD = 0.25
_PACKED_SCHEMA = "shard long, postings binary"


class Shard:
    """A partition of postings. Unless `is_hot`, it contains every posting for each of its keys."""

    def __init__(self, shard_id: int, columns: ColumnArrays):
        self.is_hot = shard_id < 0
        self._columns = columns
        order = np.argsort(columns["key"])
        self._groups = np.empty(len(order), np.int64)
        self._groups[order] = offsets_to_group_ids(run_offsets(columns["key"][order]))
        columns["key"] = columns["key"].astype(np.int64) | max(shard_id, -1) << 32

    def __getitem__(self, name: str) -> np.ndarray:
        return self._columns[name]

    def counts(self) -> np.ndarray:
        """Return the frequency of each posting's key, or `HOT_COUNT` for hot keys."""
        if self.is_hot:
            return np.full(len(self._groups), HOT_COUNT)
        return np.bincount(self._groups)[self._groups]

    def per_key(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """For each posting, return the `np.minimum` or `np.maximum` of `values` for its key."""
        aggregated = np.empty_like(values)
        aggregated[self._groups] = values
        reducer.at(aggregated, self._groups, values)
        return aggregated[self._groups]


class Postings:
    """Sharded postings built by applying `extract_postings` to batches of `texts`.

    Each posting has a uniformly distributed 64-bit `key`, a `doc_id` and the columns in `dtypes`.
    """

    def __init__(
        self,
        texts: DataFrame,
        extract_postings: Callable[[pa.RecordBatch], ColumnArrays],
        dtypes: ColumnTypes,
    ):
        spark = texts.sparkSession
        shard_size = shard_items(spark)
        estimated_count, hot_keys = _sample(texts, extract_postings, shard_size)
        num_shards = self._shards = shard_count(spark, estimated_count)
        dtypes = self._layout = {"key": np.uint32, "doc_id": np.int64, **dtypes}
        hot_keys_bc = spark.sparkContext.broadcast(hot_keys)

        @releasing_memory
        def partition_by_key(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in _coalesce_batches(
                map(extract_postings, split_batches(batches)), shard_size
            ):
                shard_ids, columns["key"] = _assign_shards(
                    columns, num_shards, hot_keys_bc.value
                )
                yield from _pack(shard_ids, columns, dtypes).to_batches()

        self._packed = texts.mapInArrow(partition_by_key, _PACKED_SCHEMA)

    def by_key(self, shard_fn: Callable[[Shard], pa.Table], schema: str) -> DataFrame:
        """Apply `shard_fn` to each shard and return the resulting rows."""
        dtypes = self._layout

        def process_shard(packed: pa.Table) -> pa.Table:
            result = shard_fn(
                Shard(packed["shard"][0].as_py(), _unpack(packed, dtypes))
            )
            release_memory()
            return result

        return self._packed.groupBy("shard").applyInArrow(process_shard, schema)

    def by_key_then_document(
        self,
        shard_fn: Callable[[Shard], ColumnArrays],
        dtypes: ColumnTypes,
        documents_fn: Callable[[ColumnArrays], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `shard_fn` per shard, shuffle by `doc_id` and apply `documents_fn` per partition."""
        num_shards, dtypes = self._shards, {"doc_id": np.int64, **dtypes}

        def partition_by_document(shard: Shard) -> pa.Table:
            columns = shard_fn(shard)
            return _pack(
                _hash_to_shard(mix64(columns["doc_id"]), num_shards), columns, dtypes
            )

        def process_documents(packed: pa.Table) -> pa.Table:
            result = documents_fn(_unpack(packed, dtypes))
            release_memory()
            return result

        return (
            self.by_key(partition_by_document, _PACKED_SCHEMA)
            .groupBy("shard")
            .applyInArrow(process_documents, schema)
        )


def _sample(
    texts: DataFrame, extract_postings: Callable, shard_size: int
) -> tuple[float, np.ndarray]:
    """Sample `texts` and return the estimated posting count and the sorted hot keys."""
    fraction = min(1.0, _SAMPLES_PER_SHARD / shard_size)

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield pa.record_batch(
                {"key": extract_postings(chunk)["key"].view(np.int64)}
            )

    counts_df = (
        texts.sample(fraction, seed=0)
        .mapInArrow(extract_keys, "key long")
        .rollup("key")
        .count()
    )
    hot_keys_df = counts_df.filter(
        F.col("count") > math.ceil(fraction * shard_size * _HOT_SHARE_OF_SHARD)
    )
    key_counts = dict(
        hot_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    sample_size = key_counts.pop(None, 0)
    return sample_size / fraction, np.sort(
        np.array(list(key_counts), np.int64).view(np.uint64)
    )


def _coalesce_batches(
    batches: Iterable[ColumnArrays], target_rows: int
) -> Iterator[ColumnArrays]:
    def concat_buffer() -> ColumnArrays:
        return {
            name: np.concatenate([batch.pop(name) for batch in buffer])
            for name in list(buffer[0])
        }

    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch["key"])
        if num_rows >= target_rows:
            yield concat_buffer()
            buffer, num_rows = [], 0
    if num_rows:
        yield concat_buffer()


def _hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64) * num_shards >> 32


def _assign_shards(
    columns: ColumnArrays, num_shards: int, hot_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each posting's shard ID (negative for hot keys) and its shard-local key."""
    keys = columns["key"]
    shard_ids = _hash_to_shard(keys, num_shards)
    local_keys = keys.astype(np.uint32)
    if len(hot_keys):
        ranks = np.searchsorted(hot_keys[:-1], keys)
        is_hot = hot_keys[ranks] == keys
        shard_ids[is_hot] = -1 - _hash_to_shard(
            mix64(columns["doc_id"][is_hot]), num_shards
        )
        local_keys[is_hot] = ranks[is_hot]
    return shard_ids, local_keys


def _pack(
    shard_ids: np.ndarray, columns: ColumnArrays, dtypes: ColumnTypes
) -> pa.Table:
    """Serialize postings into one row per shard, split into byte planes for better compression."""
    shifted_ids = shard_ids - shard_ids.min(initial=0)
    order = np.argsort(
        shifted_ids.astype(np.min_scalar_type(shifted_ids.max(initial=0))),
        kind="stable",
    )
    offsets = run_offsets(shard_ids[order])
    planes = np.empty((_row_width(dtypes), len(order)), np.uint8)
    for name, plane_slice in _iter_byte_planes(dtypes):
        values = columns[name].astype(dtypes[name], copy=False)[order]
        planes[plane_slice] = values[:, None].view(np.uint8).T
    packed = [
        planes[:, start:end].tobytes() for start, end in zip(offsets, offsets[1:])
    ]
    return pa.table(
        {
            "shard": shard_ids[order[offsets[:-1]]],
            "postings": pa.array(packed, "binary"),
        }
    )


def _unpack(packed: pa.Table, dtypes: ColumnTypes) -> ColumnArrays:
    width = _row_width(dtypes)
    blocks = (
        np.frombuffer(block.as_buffer(), np.uint8) for block in packed["postings"]
    )
    planes = np.hstack([block.reshape(width, -1) for block in blocks])
    return {
        name: planes[plane_slice].T.copy().view(dtypes[name]).ravel()
        for name, plane_slice in _iter_byte_planes(dtypes)
    }


def _row_width(dtypes: ColumnTypes) -> int:
    return sum(np.dtype(dtype).itemsize for dtype in dtypes.values())


def _iter_byte_planes(dtypes: ColumnTypes) -> Iterator[tuple[str, slice]]:
    start = 0
    for name, dtype in dtypes.items():
        end = start + np.dtype(dtype).itemsize
        yield name, slice(start, end)
        start = end
