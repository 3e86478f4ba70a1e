"""Tests for staging daily inputs from connectors, simulated with in-process DuckDB."""

from unittest.mock import patch

import pytest

from eventlens.jobs.daily_extract import DailyExtract, Source
from eventlens.sources.warehouse import ConnectorWarehouse
from tests.comparison import assert_same_rows, connect
from tests.made_up_shop import at, make_event, write_shop

AS_OF = at(days=1)
TABLES = {
    "customer_events": [
        make_event(minutes=minutes) for minutes in (0, 1, 1, 1_440, 1_441)
    ],
    "dim_product": [
        {"version_id": 1, "product_id": "p1", "price": 1.0, "updated_at": at(days=9)},
        {
            "version_id": 2,
            "product_id": "p1",
            "price": 0.0,
            "updated_at": at(days=9),
            "brand": "",
        },
        {"version_id": 3, "product_id": "p1", "price": 3.0},
        {"version_id": 4, "price": 4.0},
        {"version_id": 5, "price": -0.0},
    ],
}


class FakeConnector:
    """Fake SparkSession whose `read` queries DuckDB and records each request."""

    def __init__(self, spark, connection, folder):
        self.spark = spark
        self.connection = connection
        self.folder = folder
        self.requests = []

    @property
    def read(self):
        self.requests.append({})
        return self

    def format(self, name):
        return self.options(format=name)

    def options(self, **options):
        self.requests[-1].update(options)
        return self

    def load(self):
        request = self.requests[-1]
        path = f"{self.folder}/answer-{len(self.requests)}.parquet"
        result = self.connection.sql(
            request.get("query") or f"FROM {request['dbtable']}"
        )
        request["rows_sent"] = len(result)
        result.write_parquet(path)
        return self.spark.read.parquet(path).toDF(*map(str.upper, result.columns))


@pytest.fixture
def connector(large_spark, tmp_path):
    with connect(write_shop(tmp_path / "shop", **TABLES)) as connection:
        yield FakeConnector(large_spark, connection, tmp_path)


@pytest.fixture
def sources(connector):
    partition_options = {"dim_product:partitionColumn": "version_id"}
    warehouses = (
        ConnectorWarehouse(connector, "series", {"url": "events.invalid"}),
        ConnectorWarehouse(
            connector, "jdbc", {"url": "warehouse.invalid", **partition_options}
        ),
    )
    return [Source(warehouse, "memory", "main") for warehouse in warehouses]


@pytest.fixture
def extract(large_spark, tmp_path):
    return DailyExtract(large_spark, f"{tmp_path}/staged", AS_OF)


def test_pushes_down_time_range_and_latest_version_filters(extract, sources, connector):
    manifest = {row[:2]: row[2:] for row in extract.run(*sources).collect()}
    assert len(manifest) == 33
    assert manifest["customer_events", "event_timestamp"] == (3, 0, 2)
    assert manifest["dim_product", "price"] == (2, 0, 1)
    assert manifest["dim_product", "brand"] == (2, 1, 1)
    assert manifest["dim_region", "city"] == (0, 0, 0)
    timestamps_df = extract.read("customer_events").select("event_timestamp")
    assert_same_rows(timestamps_df, [(at(1),), (at(1),), (AS_OF,)])

    [event_req] = [
        req for req in connector.requests if "customer_events" in req.get("query", "")
    ]
    assert (event_req["format"], event_req["url"], event_req["rows_sent"]) == (
        "series",
        "events.invalid",
        3,
    )
    product_req = [req for req in connector.requests if "partitionColumn" in req][-1]
    assert (product_req["url"], product_req["rows_sent"]) == ("warehouse.invalid", 2)


def test_reports_missing_columns_before_writing(extract, sources, connector):
    connector.connection.sql(
        "CREATE OR REPLACE VIEW dim_category AS SELECT 1 AS category_id"
    )
    with pytest.raises(
        ValueError, match="dim_category lacks the columns category_name, parent"
    ):
        extract.run(*sources)
    assert not (connector.folder / "staged").exists()


def test_interrupted_run_is_incomplete_until_rerun_stages_remaining_tables(
    extract, sources, connector
):
    with patch(
        "eventlens.jobs.daily_extract.newest_query", side_effect=InterruptedError
    ):
        with pytest.raises(InterruptedError):
            extract.run(*sources)
    with pytest.raises(FileNotFoundError, match="not complete"):
        extract.read("customer_events")

    prior_request_count = len(connector.requests)
    assert_same_rows(extract.run(*sources), extract.run(*sources))
    assert extract.read("customer_events").count() == 3
    assert {req["format"] for req in connector.requests[prior_request_count:]} == {
        "jdbc"
    }
