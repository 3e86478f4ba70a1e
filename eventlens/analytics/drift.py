"""Schema drift detection for topic messages, to catch producer changes the consumer misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.messages import MESSAGE, message_members
from eventlens.functions.time import date_of
from eventlens.operators.joins import lookup
from eventlens.operators.sizing import ensure_parallelism
from eventlens.schemas import TEXT
from eventlens.workspace import materialize

# The JSON types and member names that the consumer expects.
EXPECTED_MEMBERS = (
    *[
        f"{'string' if field.dataType == TEXT else 'number'} {field.name}"
        for field in MESSAGE
    ],
    "null campaign_code",
)


def schema_drift(records: DataFrame) -> DataFrame:
    """Return daily message counts and the first-seen date for each member name and JSON type.

    Any record that is exactly one JSON object is counted, even if it is not a valid event. `share`
    is relative to that date's object count. Records are scanned once and counted before the shuffle.
    """
    objects = message_members(
        ensure_parallelism(records, "record_offset"), "record_value"
    )
    # Append a null sentinel member to each object so the same aggregation also counts objects.
    members = F.inline(F.array_append("members", F.lit(None)))
    exploded = objects.select(date_of("appended_at").alias("append_date"), members)
    counts = materialize(
        exploded.groupBy(*exploded.columns).agg(F.count("*").alias("records")), "drift"
    )

    is_total = F.isnull("member_name")
    totals = counts.filter(is_total).select(
        "append_date", F.col("records").alias("objects")
    )
    member_window = Window.partitionBy("member_name", "json_type")
    return lookup(counts.filter(~is_total), totals, ["append_date"]).select(
        *counts.columns,
        (F.col("records") / F.col("objects")).alias("share"),
        F.min("append_date").over(member_window).alias("first_seen_date"),
        F.concat_ws(" ", "json_type", "member_name")
        .isin(*EXPECTED_MEMBERS)
        .alias("is_expected"),
    )
