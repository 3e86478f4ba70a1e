"""Schemas for the shop's tables. Timestamps are timezone-naive and represent UTC."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BYTES = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ValueError if a required column is missing, ignoring the case of `columns`.

    Spark would otherwise silently fill the missing column with nulls.
    """
    present = {name.lower() for name in columns}
    if missing := [name for name in required if name not in present]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


EVENT_FACTS_SCHEMA = build_schema(
    user_id=TEXT,
    session_id=TEXT,
    product_id=TEXT,
    event_type=TEXT,
    event_timestamp=TIME,
    campaign_code=TEXT,
    payment_method_id=TEXT,
    quantity=INT,
    total_price=DOUBLE,
)
EVENT_SCHEMA = build_schema(EVENT_FACTS_SCHEMA, category=TEXT)
STORED_EVENT_SCHEMA = build_schema(EVENT_SCHEMA, ingested_at=TIME)

ENRICHED_EVENT_SCHEMA = build_schema(
    EVENT_FACTS_SCHEMA,
    user_name=TEXT,
    email=TEXT,
    region_id=LONG,
    start_time=TIME,
    device_type=TEXT,
    product_name=TEXT,
    price=DOUBLE,
    brand=TEXT,
    category_name=TEXT,
    parent_category_name=TEXT,
    discounted_price=DOUBLE,
    engagement_score=INT,
    payment_method=TEXT,
)
SESSION_TOTALS_SCHEMA = build_schema(total_session_value=DOUBLE, total_cart_items=LONG)
FLAT_EVENT_SCHEMA = build_schema(ENRICHED_EVENT_SCHEMA, SESSION_TOTALS_SCHEMA)

RECORD_POSITION_SCHEMA = build_schema(partition_id=LONG, record_offset=LONG)
TOPIC_RECORD_SCHEMA = build_schema(
    RECORD_POSITION_SCHEMA, appended_at=TIME, record_key=BYTES, record_value=BYTES
)
# Sort key that orders topic records from earliest to latest.
RECORD_ORDER_SCHEMA = build_schema(
    appended_at=TIME, partition_id=LONG, record_offset=LONG
)

TABLE_SCHEMAS = {
    "customer_events": STORED_EVENT_SCHEMA,
    "topic_log": TOPIC_RECORD_SCHEMA,
    "event_feed": build_schema(line_id=LONG, received_at=TIME, line_text=TEXT),
    "dim_user": build_schema(
        version_id=LONG,
        user_id=TEXT,
        user_name=TEXT,
        email=TEXT,
        region_id=LONG,
        updated_at=TIME,
    ),
    "dim_product": build_schema(
        version_id=LONG,
        product_id=TEXT,
        product_name=TEXT,
        category_id=LONG,
        price=DOUBLE,
        brand=TEXT,
        updated_at=TIME,
    ),
    "dim_session": build_schema(
        version_id=LONG,
        session_id=TEXT,
        user_id=TEXT,
        start_time=TIME,
        device_type=TEXT,
        updated_at=TIME,
    ),
    "dim_category": build_schema(
        category_id=LONG, category_name=TEXT, parent_category_id=LONG
    ),
    "dim_region": build_schema(
        region_id=LONG, country=TEXT, state=TEXT, city=TEXT, postal_code=TEXT
    ),
}
