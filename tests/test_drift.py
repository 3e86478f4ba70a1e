"""Tests for JSON field type detection and schema drift. The malformed messages are synthetic."""

import json

from eventlens.analytics.drift import schema_drift
from eventlens.functions.messages import message_members
from tests.comparison import assert_same_rows
from tests.made_up_shop import at, create_df, make_record

JSON_OBJECT_CASES = {
    "{}": {},
    ' {\n"a" : "12",\t"b": 12, "c": -1e999 } ': {
        "a": "string",
        "b": "number",
        "c": "number",
    },
    '{"a":"true","b":true,"c":false}': {"a": "string", "b": "boolean", "c": "boolean"},
    '{"a":"null","b":null,"":""}': {"a": "string", "b": "null", "": "string"},
    '{"a":"{}","b":{"x":1,"x":2},"c":[{"y":1}]}': {
        "a": "string",
        "b": "object",
        "c": "array",
    },
    r'{"a":1,"A":2,"\u0061":"last"}': {"a": "string", "A": "number"},
    r'{"q\"\\":"\\","é":"\"","end":0}': {
        'q"\\': "string",
        "é": "string",
        "end": "number",
    },
    json.dumps({"long": '\\"x' * 100_000}): {"long": "string"},
}
INVALID_JSON_OBJECTS = [
    *(None, "", " ", "null", "1", '"{}"', "[{}]", b'{"a":"\xff"}', "\ufeff{}"),
    *("{} x", "{}{}", "{},{}", '{},{"end":0}]', "{}]", '{"a":1', '{"a":"b', '{"a":1,}'),
    *("{'a':1}", '{"a":NaN}', '{"a":01}', r'{"a":"\q"}', r'{"a":["\q"]}', '{"a":"\t"}'),
    *('{"a":{"b":"\t"}}', '{"a":{"b"}}', '{"a":[1,]}', '{"a":"' + r"\"" * 100_000),
]


def test_extracts_fields_only_from_valid_json_objects(spark):
    payloads = [*JSON_OBJECT_CASES, *INVALID_JSON_OBJECTS]
    records_df = create_df(
        spark,
        [make_record(n, payload) for n, payload in enumerate(payloads)],
        "topic_log",
    )
    rows = message_members(records_df, "record_value").collect()
    actual = {
        payloads[row.record_offset]: sorted(map(tuple, row.members)) for row in rows
    }
    assert actual == {
        payload: sorted(fields.items()) for payload, fields in JSON_OBJECT_CASES.items()
    }


def test_reports_type_change_with_share_and_first_seen_date(any_spark):
    daily_payloads = [
        ['{"quantity":1}', '{"quantity":1}', "{}", '{"campaign_code":null}', "junk"],
        ['{"quantity":"1"}', '{"quantity":2.5}'],
    ]
    records = [
        make_record(10 * day + n, payload, appended_at=at(days=day))
        for day, payloads in enumerate(daily_payloads)
        for n, payload in enumerate(payloads)
    ]
    first_day = at().date()
    second_day = at(days=1).date()
    expected = [
        (first_day, "quantity", "number", 2, 0.5, first_day, True),
        (first_day, "campaign_code", "null", 1, 0.25, first_day, True),
        (second_day, "quantity", "number", 1, 0.5, first_day, True),
        (second_day, "quantity", "string", 1, 0.5, second_day, False),
    ]
    assert_same_rows(schema_drift(create_df(any_spark, records, "topic_log")), expected)
