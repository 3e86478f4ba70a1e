"""Text batches stored as contiguous byte arrays for vectorized tokenization and hashing."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.llm.arrays import (
    HASH_MULTIPLIER,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    mix64,
    split_by_weight,
)
from eventlens.llm.frames import unique_column_name
from eventlens.llm.memory import limit_arrow_batch_size, releasing_memory

WHITE_SPACE = b" \t\n\v\f\r"

# Lookup tables for `TextBatch.tokens` that map each byte to its class.
WORDS = bytes(byte not in WHITE_SPACE for byte in range(256))
LINES = bytes(byte != ord("\n") for byte in range(256))

CHUNK_BYTES = 2**19

_ROW_BYTES = 64
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenSpans:
    """Token byte ranges in a batch; the tokens of text `i` are at `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """The bytes of a string or binary column; text `i` is `raw[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.offsets = offsets - offsets[0]
        self.raw = (
            data.slice(offsets[0], self.offsets[-1]).to_pybytes() if data else b""
        )

    def tokens(self, class_table: bytes) -> TokenSpans:
        """Split each text into maximal runs of one byte class, dropping delimiters (class 0)."""
        byte_classes = np.frombuffer(self.raw.translate(class_table), np.uint8)
        is_boundary = np.empty(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[token_runs]
        return TokenSpans(
            starts, boundaries[token_runs + 1], np.searchsorted(starts, self.offsets)
        )

    def count(self, target_bytes: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `target_bytes`."""
        mask = self.raw.translate(bytes(byte in target_bytes for byte in range(256)))
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), self.offsets)
        )

    def strings(self, tokens: TokenSpans) -> pa.Array:
        """Return the tokens as an Arrow string array."""
        boundaries = np.append(
            np.column_stack((tokens.starts, tokens.ends)), len(self.raw)
        )
        tokens_and_gaps = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.raw)
        )
        return tokens_and_gaps.take(np.arange(0, len(tokens_and_gaps), 2)).cast(
            pa.string()
        )

    def hashes(self, tokens: TokenSpans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each token."""
        uint64_view = sliding_uint64_view(self.raw)
        lengths = tokens.ends - tokens.starts
        hashes = mix64(uint64_view[tokens.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * HASH_MULTIPLIER
        long_tokens = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_tokens] - 1) // 8
        token_indices = np.repeat(long_tokens, block_counts)
        block_offsets = 8 * concat_ranges(1, block_counts)
        blocks = uint64_view[tokens.starts[token_indices] + block_offsets]
        blocks &= _LOW_BYTES[np.minimum(lengths[token_indices] - block_offsets, 8)]
        blocks = mix64(blocks ^ (block_offsets.view(np.uint64) * HASH_MULTIPLIER))
        hashes[long_tokens] += np.add.reduceat(
            blocks, counts_to_offsets(block_counts)[:-1]
        )
        return hashes


def sliding_uint64_view(raw: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, first token index and text index of every n-gram within each text."""
    counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    combined = hashes.copy()
    for step in range(1, ngram_size):
        combined *= HASH_MULTIPLIER
        combined[:-step] += hashes[step:]
    return (
        mix64(combined[starts]),
        starts,
        offsets_to_group_ids(counts_to_offsets(counts)),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `chunk_bytes` of `text`; a single text is never split."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in _slice_by_bytes(batch["text"], chunk_bytes)
        )


def sanitize_text(column_name: str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column_name), F.lit(""))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], dict],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `compute_fn` to chunks of `input_col`, adding or replacing the `schema_ddl` columns.

    Only `input_col` is serialized to the Python workers.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names

    @F.arrow_udf(schema)
    @releasing_memory
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _slice_by_bytes(batch, chunk_bytes):
                result = compute_fn(batch[row_slice])
                yield pa.StructArray.from_arrays(
                    [result[name] for name in names], names
                )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    temp_col = unique_column_name(df, "computed")
    compute_udf = compute_columns.asNondeterministic()
    computed_df = df.withColumn(temp_col, compute_udf(input_col))
    return computed_df.withColumns(
        {name: F.col(temp_col)[name] for name in names}
    ).drop(temp_col)


def _slice_by_bytes(column: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return split_by_weight(
        length_fn(column).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
    )
