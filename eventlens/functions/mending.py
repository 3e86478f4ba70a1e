"""Repairs for otherwise valid messages with an unexpected envelope or timestamp format.

No values are inferred: truncated messages, missing fields and invalid dates are not repaired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import from_instant

# Envelopes added by producers: a server-sent event prefix, and a single-message array.
_EVENT_PREFIX = r"\Adata: ?"
_ARRAY = r"(?s)\A\[(.*)\]\z"

# Producer timestamp formats: epoch seconds, and ISO 8601 with optional fraction and offset.
_EPOCH_SECONDS = r"\A\d{10}\z"
_ISO_TIME = r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d)?\z"


def repair_messages(df: DataFrame, column: str) -> DataFrame:
    """Replace `column` (text or UTF-8 bytes) with unwrapped text, normalizing its timestamp."""
    unwrapped_df = df.withColumn(
        column, _unwrap_message(F.trim(F.col(column).cast("string")))
    )
    parsed_df = unwrapped_df.withColumn(
        "_sent", F.from_json(column, "timestamp string")["timestamp"]
    )
    normalized_df = parsed_df.withColumn("_time", _normalize_timestamp(F.col("_sent")))
    # The last duplicate JSON key takes precedence, so appending a timestamp overrides the original.
    unclosed_json = F.regexp_replace(column, r"\}\s*\z", "")
    repaired_json = F.concat(
        unclosed_json, F.lit(',"timestamp":"'), "_time", F.lit('"}')
    )
    return normalized_df.withColumn(column, F.coalesce(repaired_json, column)).drop(
        "_sent", "_time"
    )


def _unwrap_message(text: Column) -> Column:
    decoded = F.try_parse_json(text).cast("string")
    unwrapped = F.regexp_replace(
        F.regexp_replace(text, _EVENT_PREFIX, ""), _ARRAY, "$1"
    )
    return F.when(text.startswith('"'), decoded).otherwise(unwrapped)


def _normalize_timestamp(raw_time: Column) -> Column:
    """Format a timestamp as UTC in whole seconds, or null if invalid. No offset means UTC."""
    local_time, offset = (
        F.regexp_extract(raw_time, _ISO_TIME, group) for group in (1, 2)
    )
    zoned_time = F.concat(local_time, F.when(offset == "", "Z").otherwise(offset))
    instant = F.when(
        raw_time.rlike(_EPOCH_SECONDS), F.timestamp_seconds(raw_time.try_cast("long"))
    ).when(local_time != "", zoned_time.try_cast("timestamp"))
    return F.concat(
        F.translate(from_instant(instant).cast("string"), " ", "T"), F.lit("Z")
    )
