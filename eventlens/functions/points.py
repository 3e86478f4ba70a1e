"""Conversions between events, time-series points and line protocol."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.messages import PURCHASE_MEMBERS
from eventlens.functions.rules import PURCHASE, is_type
from eventlens.functions.time import epoch_micros, from_epoch_micros
from eventlens.schemas import DOUBLE, EVENT_SCHEMA, INT, TEXT, TIME, build_schema

# The measurement that stores events. Tags and timestamp identify a point; fields hold its values.
MEASUREMENT = "ecommerce_transactions"
TAGS = build_schema(
    user_id=TEXT,
    campaign_code=TEXT,
    action_type=TEXT,
    category=TEXT,
    payment_method_id=TEXT,
)
FIELDS = build_schema(
    session_id=TEXT, product_id=TEXT, quantity=INT, total_price=DOUBLE
)

POINT_KEY = build_schema(TAGS, point_time=TIME)
POINT = build_schema(build_schema(measurement=TEXT), POINT_KEY, FIELDS)

_POINT_NAMES = {"event_type": "action_type", "event_timestamp": "point_time"}


def point_columns() -> list[Column]:
    """Map an event row to the `POINT` columns. Purchase fields are null for other event types."""
    columns = {_POINT_NAMES.get(name, name): F.col(name) for name in EVENT_SCHEMA.names}
    columns.update(
        {name: F.when(is_type(PURCHASE), columns[name]) for name in PURCHASE_MEMBERS}
    )
    columns["measurement"] = F.lit(MEASUREMENT)
    return [columns[name].alias(name) for name in POINT.names]


def event_columns() -> list[Column]:
    """Map a point row to the `EVENT_SCHEMA` columns."""
    return [
        F.col(_POINT_NAMES.get(name, name)).alias(name) for name in EVENT_SCHEMA.names
    ]


def protocol_line() -> Column:
    """Format a point as line protocol: measurement, sorted tags, sorted fields, epoch nanoseconds.

    Null or empty tags and null fields are omitted. See `has_fields` for rows with no valid line.
    """
    tags = F.concat_ws(",", F.lit(MEASUREMENT), *map(_format_tag, sorted(TAGS.names)))
    fields = F.concat_ws(",", *map(_format_field, sorted(FIELDS.names)))
    # Append zeros as text because epoch nanoseconds overflow a 64-bit integer after the year 2262.
    micros = epoch_micros("point_time").cast("string")
    nanos = F.coalesce(F.concat(F.nullif(micros, F.lit("0")), F.lit("000")), F.lit("0"))
    return F.concat_ws(" ", tags, fields, nanos).alias("line")


def has_fields() -> Column:
    """Return true if the point has at least one non-null field, as line protocol requires."""
    return F.expr(" OR ".join(f"{name} IS NOT NULL" for name in FIELDS.names))


def line_time(line_column: str) -> Column:
    """Parse the trailing timestamp of a line-protocol record."""
    nanos = F.substring_index(line_column, " ", -1)
    micros = F.left(nanos, F.octet_length(nanos) - 3).try_cast("long")
    return from_epoch_micros(F.coalesce(micros, F.lit(0)))


def _escape_column(name: str, characters: str) -> Column:
    escapes = {character: "\\" + character for character in characters} | {"\n": "\\n"}
    value = F.col(name)
    for character, escape in escapes.items():
        value = F.replace(value, F.lit(character), F.lit(escape))
    return value


def _format_tag(name: str) -> Column:
    return F.when(
        F.col(name) != "", F.concat(F.lit(f"{name}="), _escape_column(name, ", ="))
    )


def _format_field(name: str) -> Column:
    value = F.col(name)
    data_type = FIELDS[name].dataType
    if data_type == INT:
        parts = [value.cast("string"), F.lit("i")]
    elif data_type == DOUBLE:
        # Fall back to the slower formatter for amounts that overflow the decimal type.
        fallback = F.when(value.isNotNull(), F.format_string("%.2f", value))
        parts = [F.coalesce(value.try_cast("decimal(38,2)").cast("string"), fallback)]
    else:
        parts = [F.lit('"'), _escape_column(name, '\\"'), F.lit('"')]
    return F.concat(F.lit(f"{name}="), *parts)
