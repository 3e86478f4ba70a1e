"""Tests for decoding, encoding and repairing event messages. The malformed payloads are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventlens.functions.mending import repair_messages
from eventlens.functions.messages import (
    MESSAGE,
    PURCHASE_MEMBERS,
    decode_messages,
    encode_message,
)
from eventlens.plans import ingest
from eventlens.schemas import EVENT_SCHEMA
from tests.comparison import assert_same_rows
from tests.made_up_shop import (
    START,
    make_event,
    create_df,
    make_message,
    generate_edge_case_rows,
    write_shop,
)

VALIDATION_CASES = {
    "purchase": (make_message(), None),
    "view": (make_message(action_type="view", quantity=..., total_price=...), None),
    "no campaign member": (make_message(campaign_code=...), None),
    "whole amount": (make_message(total_price=30), None),
    "greatest quantity": (make_message(quantity=2**31 - 1), None),
    "ids that look like JSON": (
        make_message(user_id="7", product_id="{}", category="true"),
        None,
    ),
    "empty id": (make_message(user_id=""), None),
    "spaced out": (f"\t {json.dumps(json.loads(make_message()), indent=2)}\r\n", None),
    "long extra member": (
        make_message(notes={"user_id": 7, "text": "x" * 20_000}),
        None,
    ),
    "last repeat is sound": ('{"user_id": 7, ' + make_message()[1:], None),
    "mistyped field on a view": (
        make_message(action_type="view", quantity="two"),
        None,
    ),
    "null": (None, "blank"),
    "empty": ("", "blank"),
    "spaces": ("   ", "blank"),
    "latin-1": (
        make_message(category="x").encode().replace(b'"x"', b'"\xe9"'),
        "bad_encoding",
    ),
    "tab": ("\t", "bad_json"),
    "cut off": (make_message()[:-1], "bad_json"),
    "trailing text": (make_message() + " x", "bad_json"),
    "two objects": (f"{make_message()},{make_message()}", "bad_json"),
    "closes an array": (make_message() + "]", "bad_json"),
    "array": (f"[{make_message()}]", "bad_json"),
    "json null": ("null", "bad_json"),
    "encoded twice": (json.dumps(make_message()), "bad_json"),
    "single quotes": (make_message().replace('"', "'"), "bad_json"),
    "not a number": (make_message(total_price=float("nan")), "bad_json"),
    "empty object": ("{}", "bad_field"),
    "numeric id": (make_message(user_id=1), "bad_field"),
    "negative id": (make_message(user_id=-1.5), "bad_field"),
    "endless id": (make_message(user_id="x").replace('"x"', "1e999"), "bad_field"),
    "id as truth value": (make_message(session_id=False), "bad_field"),
    "list of actions": (make_message(action_type=["view"]), "bad_field"),
    "null category": (make_message(category=None), "bad_field"),
    "nested id": (make_message(product_id={"id": "p1"}), "bad_field"),
    "campaign object that repeats a key": (
        make_message(campaign_code="?").replace('"?"', '{"a":1,"a":2}'),
        "bad_field",
    ),
    "numeric campaign": (make_message(campaign_code=5), "bad_field"),
    "upper-case member": (make_message(user_id=..., USER_ID="u000001"), "bad_field"),
    "last repeat is mistyped": (make_message()[:-1] + ', "user_id": 7}', "bad_field"),
    "no time": (make_message(timestamp=...), "bad_timestamp"),
    "impossible date": (
        make_message(timestamp="2025-02-29T00:00:00Z"),
        "bad_timestamp",
    ),
    "hour 24": (make_message(timestamp="2025-03-03T24:00:00Z"), "bad_timestamp"),
    "fraction": (make_message(timestamp="2025-03-03T00:00:00.5Z"), "bad_timestamp"),
    "line feed after time": (
        make_message(timestamp="2025-03-03T00:00:00Z\n"),
        "bad_timestamp",
    ),
    "quantity as text": (make_message(quantity="2"), "bad_purchase"),
    "fractional quantity": (make_message(quantity=2.0), "bad_purchase"),
    "outsize quantity": (make_message(quantity=2**31), "bad_purchase"),
    "amount as text": (make_message(total_price="30.5"), "bad_purchase"),
    "amount as truth value": (make_message(total_price=True), "bad_purchase"),
    "numeric payment method": (make_message(payment_method_id=1), "bad_purchase"),
}

REPAIRABLE_MESSAGES = {
    "prefixed": f"data: {make_message()}",
    "in an array": f"[{make_message()}]",
    "encoded twice": json.dumps(make_message()),
    "space in time": make_message(timestamp="2025-03-03 00:00:00"),
    "offset": make_message(timestamp="2025-03-03T02:00:00+02:00"),
    "fraction": make_message(timestamp="2025-03-03T00:00:00.999Z"),
    "epoch seconds": make_message(timestamp=1_740_960_000),
    "prefixed with epoch seconds": f"data:{make_message(timestamp=1_740_960_000)} ",
}
UNREPAIRABLE_MESSAGES = {
    "cut off": make_message()[:-1],
    "two in an array": f"[{make_message()},{make_message()}]",
    "impossible date": make_message(timestamp="2025-02-30 00:00:00"),
    "date alone": make_message(timestamp="2025-03-03"),
    "no time": make_message(timestamp=...),
}


def _create_messages_df(spark, payloads_by_name: dict):
    values = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads_by_name.values()
    ]
    return create_df(
        spark, list(zip(payloads_by_name, values)), "name string, value binary"
    )


@pytest.fixture(scope="module")
def decoded(large_spark):
    messages_df = _create_messages_df(
        large_spark, {name: value for name, (value, _) in VALIDATION_CASES.items()}
    )
    return {row.name: row for row in decode_messages(messages_df, "value").collect()}


@pytest.fixture(scope="module")
def mended(large_spark):
    repaired_df = repair_messages(
        _create_messages_df(large_spark, REPAIRABLE_MESSAGES | UNREPAIRABLE_MESSAGES),
        "value",
    )
    return {row.name: row for row in decode_messages(repaired_df, "value").collect()}


@pytest.mark.parametrize("name", VALIDATION_CASES)
def test_rejection_reason(decoded, name):
    assert decoded[name].reason == VALIDATION_CASES[name][1]


def test_json_fields_decode_to_typed_columns(decoded):
    expected = [
        "u000001",
        "session_000001_1000",
        "p1",
        "purchase",
        START,
        None,
        "1",
        2,
        30.5,
    ]
    assert [decoded["purchase"][name] for name in EVENT_SCHEMA.names] == [
        *expected,
        "Books",
    ]


def test_purchase_fields_are_null_for_non_purchase_events(decoded):
    view = decoded["mistyped field on a view"]
    assert (view.quantity, view.total_price, view.payment_method_id) == (
        None,
        None,
        None,
    )


@pytest.mark.parametrize("name", REPAIRABLE_MESSAGES)
def test_repair_recovers_original_event(decoded, mended, name):
    columns = ["reason", *EVENT_SCHEMA.names]
    assert [mended[name][column] for column in columns] == [
        decoded["purchase"][column] for column in columns
    ]


@pytest.mark.parametrize("name", UNREPAIRABLE_MESSAGES)
def test_unrepairable_messages_remain_invalid(mended, name):
    assert mended[name].reason is not None


def test_encode_decode_round_trip(large_spark):
    purchase_fields = {"quantity": -3, "total_price": 1e-7, "payment_method_id": "01"}
    rows = [
        make_event(category='a "b" \\ \n 😀', campaign_code=""),
        make_event("purchase", **purchase_fields),
        # This timestamp falls in a DST gap in the session time zone.
        make_event(event_timestamp=datetime(2025, 3, 9, 2, 30)),
    ]
    events_df = create_df(large_spark, rows, EVENT_SCHEMA)
    decoded_df = decode_messages(
        events_df.select(encode_message().alias("text")), "text"
    )
    assert_same_rows(
        decoded_df.filter(F.isnull("reason")).select(*EVENT_SCHEMA.names), events_df
    )


def test_published_records_match_stored_events(large_spark, odd_tables):
    def to_record(row: dict) -> tuple:
        timestamp = f"{row['event_timestamp']:%Y-%m-%dT%H:%M:%SZ}"
        values = row | {"action_type": row["event_type"], "timestamp": timestamp}
        excluded_fields = () if row["event_type"] == "purchase" else PURCHASE_MEMBERS
        payload = {
            name: values[name] for name in MESSAGE.names if name not in excluded_fields
        }
        return row["session_id"], payload

    records = ingest.publish_records(large_spark, odd_tables).collect()
    published = [
        (record.record_key, json.loads(record.record_value)) for record in records
    ]
    assert_same_rows(
        published, map(to_record, generate_edge_case_rows()["customer_events"])
    )
    for record, (_, payload) in zip(records, published):
        columns = record.asDict().keys() & MESSAGE.names
        assert all(record[name] == payload.get(name) for name in columns)
        assert record.member_names == ",".join(payload)
        assert record.timestamp_text == payload["timestamp"]


def test_quarantine_recovery_restores_all_prefixed_records(
    large_spark, odd_tables, tmp_path
):
    valid_rows = (
        ingest.ingest_decode(large_spark, odd_tables).drop("appended_at").collect()
    )
    valid_offsets = {row.record_offset for row in valid_rows}
    prefixed_records = [
        record | {"record_value": b"data: " + record["record_value"]}
        for record in generate_edge_case_rows()["topic_log"]
        if record["record_offset"] in valid_offsets
    ]
    recovered_df = ingest.quarantine_recovery(
        large_spark, write_shop(tmp_path, topic_log=prefixed_records)
    )
    assert_same_rows(recovered_df, [(*row, "bad_json") for row in valid_rows])
