"""Hashes of grouping and join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def sort_prefix(*keys: Column | str) -> Column:
    """Return a hash to use as the leading sort key when Spark sorts only to group equal keys.

    Spark sorts on an eight-byte prefix and compares full keys only on ties. All session ids share
    their first eight bytes, so without the hash every comparison falls back to the full key.
    """
    return F.xxhash64(*keys)


def needs_sort_prefix(first_key: StructField) -> bool:
    """Return True for session ids, and for structs, for which Spark computes no sort prefix."""
    return first_key.name == "session_id" or isinstance(first_key.dataType, StructType)


def hash_keys(*keys: str) -> Column:
    """Hash keys as strings, so hashes match across tables that use different integer widths."""
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])
