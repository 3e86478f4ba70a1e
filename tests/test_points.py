"""Tests for line protocol encoding and the time-series sink. The URL and token are fake."""

import gzip
import io
import uuid
from datetime import datetime
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from eventlens.functions.points import (
    has_fields,
    line_time,
    point_columns,
    protocol_line,
)
from eventlens.sinks.time_series import WriteEndpoint
from eventlens.sources.tables import Shop
from eventlens.streaming.ingest import PointIngest
from tests.made_up_shop import (
    append_table_file,
    make_event,
    create_df,
    make_message,
    make_record,
)

URL = "http://store.invalid/write"
HEADERS = {"Authorization": "Token made-up"}
START_NANOS = 1_740_960_000_000_000_000


def _create_points_df(spark, rows):
    return create_df(spark, rows, "customer_events").select(*point_columns())


def _make_fake_urlopen(requests_dir: Path, *error_statuses: int):
    """Return a fake `urlopen` that fails with each of `error_statuses`, then saves request bodies to files."""
    pending_statuses = list(error_statuses)

    def fake_urlopen(request, timeout):
        assert (request.full_url, request.get_header("Authorization")) == (
            URL,
            "Token made-up",
        )
        if pending_statuses:
            raise HTTPError(URL, pending_statuses.pop(0), "made-up failure", {}, None)
        (requests_dir / f"{uuid.uuid4().hex}.lines").write_bytes(
            gzip.decompress(request.data)
        )
        return io.BytesIO()

    return fake_urlopen


def _read_requests(requests_dir: Path) -> list[list[str]]:
    return [file.read_text().split("\n") for file in requests_dir.glob("*.lines")]


def test_line_protocol_encoding(spark):
    rows = [
        make_event(
            "purchase",
            quantity=2,
            total_price=0.125,
            payment_method_id="1",
            campaign_code="X",
        ),
        make_event(category="a, b=c\n", product_id='p"\\', user_id="", quantity=5),
        make_event(session_id=None, product_id=None),
    ]
    lines = (
        _create_points_df(spark, rows)
        .filter(has_fields())
        .select(protocol_line())
        .collect()
    )
    assert [line for (line,) in lines] == [
        "ecommerce_transactions,action_type=purchase,campaign_code=X,category=Books,"
        'payment_method_id=1,user_id=u000001 product_id="p1",quantity=2i,'
        f'session_id="session_000001_1000",total_price=0.13 {START_NANOS}',
        r"ecommerce_transactions,action_type=view,category=a\,\ b\=c\n "
        rf'product_id="p\"\\",session_id="session_000001_1000" {START_NANOS}',
    ]


def test_line_timestamps_are_exact_at_boundary_values(spark):
    expected_nanos = {
        datetime(1970, 1, 1): "0",
        datetime(1969, 12, 31, 23, 59, 59, 999_999): "-1000",
        datetime.max: "253402300799999999000",
    }
    lines_df = _create_points_df(
        spark, [make_event(event_timestamp=ts) for ts in expected_nanos]
    ).select(protocol_line())
    actual = lines_df.select(line_time("line"), "line").collect()
    assert {ts: line.split()[-1] for ts, line in actual} == expected_nanos


def test_write_retries_transient_errors_and_sends_each_point_once(spark, tmp_path):
    points_df = _create_points_df(
        spark, [make_event(minutes=minute) for minute in range(25)]
    )
    endpoint = WriteEndpoint(
        URL, HEADERS, 10, (0, 0), _make_fake_urlopen(tmp_path, 429, 503)
    )
    assert endpoint.write(points_df) == 25
    requests = _read_requests(tmp_path)
    assert max(map(len, requests)) == 10
    expected = [line for (line,) in points_df.select(protocol_line()).collect()]
    assert sorted(line for lines in requests for line in lines) == sorted(expected)


def test_write_fails_on_non_retryable_error(spark, tmp_path):
    endpoint = WriteEndpoint(URL, HEADERS, open_url=_make_fake_urlopen(tmp_path, 401))
    with pytest.raises(PythonException, match="401"):
        endpoint.write(_create_points_df(spark, [make_event()]))


def test_endpoint_repr_omits_token():
    assert "made-up" not in repr(WriteEndpoint(URL, HEADERS))


def test_ingest_forwards_latest_record_per_point(spark, tmp_path):
    append_table_file(
        tmp_path,
        "topic_log",
        [make_record(0, make_message()), make_record(1, make_message(product_id="p2"))],
    )
    endpoint = WriteEndpoint(URL, HEADERS, open_url=_make_fake_urlopen(tmp_path))
    PointIngest(spark, f"{tmp_path}/job", endpoint).drain(
        Shop(spark, tmp_path).stream("topic_log")
    )
    [[line]] = _read_requests(tmp_path)
    assert 'product_id="p2"' in line


def test_stale_record_from_lagging_partition_is_not_forwarded(spark, tmp_path):
    endpoint = WriteEndpoint(URL, HEADERS, open_url=_make_fake_urlopen(tmp_path))
    job = PointIngest(spark, f"{tmp_path}/job", endpoint)
    for partition, (offset, amount) in enumerate([(9, 2.0), (0, 1.0)]):
        record = make_record(
            offset, make_message(total_price=amount), partition_id=partition
        )
        append_table_file(tmp_path, "topic_log", [record])
        job.drain(Shop(spark, tmp_path).topic_stream)
    assert (
        _read_requests(tmp_path)
        == [list(job.read().select(protocol_line()).first())] * 2
    )
    assert job.read().first().total_price == 2.0
