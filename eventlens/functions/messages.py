"""Encoding, decoding and validation of the shop's JSON event messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.rules import PURCHASE, is_type
from eventlens.schemas import DOUBLE, INT, TEXT, build_schema

# Message fields, in serialization order.
MESSAGE = build_schema(
    user_id=TEXT,
    session_id=TEXT,
    campaign_code=TEXT,
    action_type=TEXT,
    product_id=TEXT,
    category=TEXT,
    quantity=INT,
    total_price=DOUBLE,
    payment_method_id=TEXT,
    timestamp=TEXT,
)
PURCHASE_MEMBERS = ("quantity", "total_price", "payment_method_id")

# The only accepted timestamp format, e.g. 2025-01-31T23:59:59Z.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
TIME_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\z"

BLANK = "blank"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Variants preserve each field's JSON type; a typed schema would silently coerce numbers to strings.
_VARIANT_MEMBERS = ", ".join(f"{name} variant" for name in MESSAGE.names)
_SENTINEL_SCHEMA = f"array<struct<{_VARIANT_MEMBERS}, seal string>>"

# The closing quote is optional so that a truncated string is scanned only once.
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_TYPES_BY_INITIAL = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def encode_message() -> Column:
    """Serialize an event as JSON with explicit nulls. Only purchases include purchase fields."""
    source_columns = {"action_type": "event_type", "timestamp": "event_timestamp"}
    options = {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT}

    def serialize_fields(names: list[str]) -> Column:
        fields = [F.col(source_columns.get(name, name)).alias(name) for name in names]
        return F.to_json(F.struct(*fields), options)

    common_fields = [name for name in MESSAGE.names if name not in PURCHASE_MEMBERS]
    return F.when(is_type(PURCHASE), serialize_fields(MESSAGE.names)).otherwise(
        serialize_fields(common_fields)
    )


def decode_messages(df: DataFrame, column: str) -> DataFrame:
    """Parse `column` (text or UTF-8 bytes), adding the event columns and a rejection `reason`.

    `reason` is null for a valid message, otherwise the first of these that applies:

    - `blank`: null, empty or only spaces
    - `bad_encoding`: not UTF-8
    - `bad_json`: not exactly one JSON object
    - `bad_field`: an id, the action, the category or a provided campaign code is not a string
    - `bad_timestamp`: the timestamp is invalid or not in the accepted format
    - `bad_purchase`: a purchase lacks an integer quantity, a finite amount or a payment method
    """
    text = F.col(column).cast("string")
    # Spark stops parsing after the first JSON value. To detect trailing content, parse the text
    # inside an array, followed by a sentinel that the message cannot forge.
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    parsed_df = _with_column_evaluated_once(
        df, "_values", F.from_json(wrapped_json, _SENTINEL_SCHEMA, _STRICT_JSON)
    )
    has_sentinel = F.get("_values", 1)["seal"] == sentinel
    objects_df = parsed_df.withColumn(
        "_object", F.when(has_sentinel, F.get("_values", 0))
    )
    typed_df = _with_column_evaluated_once(objects_df, "_message", _typed_members())

    is_purchase = F.col("_message.action_type") == PURCHASE
    # A variant cannot hold an object with duplicate keys, so such a field appears to be missing.
    campaign = F.col("_object.campaign_code")
    has_campaign = F.when(
        campaign.isNull(), F.array_contains(F.json_object_keys(text), "campaign_code")
    ).otherwise(~F.is_variant_null(campaign))
    bad_campaign = F.isnull("_message.campaign_code") & has_campaign
    bad_field = _any_member_null(
        "user_id", "session_id", "action_type", "product_id", "category"
    )
    reason = (
        F.when(text.isNull() | (F.trim(text) == ""), BLANK)
        .when(~F.is_valid_utf8(text), "bad_encoding")
        .when(F.isnull("_object"), "bad_json")
        .when(bad_field | bad_campaign, "bad_field")
        .when(_any_member_null("timestamp"), "bad_timestamp")
        .when(is_purchase & _any_member_null(*PURCHASE_MEMBERS), "bad_purchase")
    )
    return typed_df.select(
        *df.columns,
        reason.alias("reason"),
        "_message.user_id",
        "_message.session_id",
        "_message.product_id",
        F.col("_message.action_type").alias("event_type"),
        F.col("_message.timestamp").alias("event_timestamp"),
        "_message.campaign_code",
        *[
            F.when(is_purchase, F.col(f"_message.{name}")).alias(name)
            for name in PURCHASE_MEMBERS
        ],
        "_message.category",
    )


def message_members(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose `column` is exactly one UTF-8 JSON object, and add its top-level `members`.

    Each member has a `member_name` and a `json_type`. For duplicate keys, the last one is kept.
    """
    text = F.try_validate_utf8(F.col(column).cast("string"))
    # Variants reject nested objects with duplicate keys, so values are parsed as strings. Prefixing
    # every JSON string with `s` lets a value's first character identify its type, and prevents the
    # input from forging the `end` sentinel used to detect trailing content.
    prefixed_json = F.regexp_replace(text, _JSON_STRING, '"s$1')
    wrapped_json = F.concat(F.lit("["), prefixed_json, F.lit(',{"end":0}]'))
    values = F.from_json(wrapped_json, "array<map<string, string>>", _STRICT_JSON)
    payload = F.get("_values", 0)
    sentinel = F.get("_values", 1)["end"]
    objects_df = _with_column_evaluated_once(df, "_values", values).filter(
        payload.isNotNull() & sentinel.isNotNull()
    )

    keys = F.map_keys(payload)
    entries = F.map_entries(payload)
    count = F.size(payload)
    deduplicated_entries = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, count), entry.key
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < count
    members = F.transform(
        F.when(has_duplicates, deduplicated_entries).otherwise(entries),
        _describe_member,
    )
    return objects_df.select(*df.columns, members.alias("members"))


def is_accepted() -> Column:
    return F.isnull("reason")


def is_rejected() -> Column:
    """Return true for messages to quarantine. Blank keep-alive messages are skipped instead."""
    return F.col("reason") != BLANK


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so Spark cannot inline it into later filters."""
    return df.withColumn(name, F.explode(F.array(value)))


def _describe_member(entry: Column) -> Column:
    type_map = F.create_map(
        *[F.lit(part) for pair in _TYPES_BY_INITIAL.items() for part in pair]
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.substring(entry.value, 1, 1)), F.lit("number")
    )
    return F.struct(
        F.substr(entry.key, F.lit(2)).alias("member_name"),
        F.when(entry.value.isNull(), "null").otherwise(json_type).alias("json_type"),
    )


def _typed_members() -> Column:
    """Cast each field of `_object` to its declared type, or to null on a JSON type mismatch."""
    variants = {name: F.col(f"_object.{name}") for name in MESSAGE.names}
    # Any variant can be cast to string, but only a string variant can be cast to binary.
    fields = {
        name: value.try_cast("binary").cast("string")
        for name, value in variants.items()
    }
    is_integer = F.schema_of_variant(variants["quantity"]) == "BIGINT"
    fields["quantity"] = F.when(is_integer, variants["quantity"].try_cast("int"))
    # Once serialized as JSON, only a finite number can be cast to double.
    fields["total_price"] = F.to_json(variants["total_price"]).try_cast("double")
    timestamp_text = F.regexp_extract(fields["timestamp"], TIME_PATTERN, 1)
    fields["timestamp"] = timestamp_text.try_cast("timestamp_ntz")
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _any_member_null(*names: str) -> Column:
    return F.expr(" OR ".join(f"_message.{name} IS NULL" for name in names))
