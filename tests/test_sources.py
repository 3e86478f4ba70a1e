"""Test topic and warehouse sources. Hosts and credentials are fake; no connections are made."""

import os
import uuid
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from eventlens.analytics.enrichment import Dimensions, enrich_events
from eventlens.schemas import EVENT_FACTS_SCHEMA
from eventlens.sources.tables import load_events, read_table, stream_table
from eventlens.sources.text import read_lines, write_lines
from eventlens.sources.topics import FolderTopic, from_kafka, open_topic, to_kafka
from eventlens.sources.warehouse import (
    SESSION_CATALOG,
    CatalogWarehouse,
    ConnectorWarehouse,
    TableName,
    lowercase_column_names,
)
from tests.comparison import assert_same_rows
from tests.made_up_shop import START, at, make_event, create_df

CREDENTIALS = {"password": "made-up"}


@pytest.fixture
def name():
    return TableName(SESSION_CATALOG, f"shop_{uuid.uuid4().hex}", "sales")


def test_read_table_returns_declared_columns_in_lowercase(spark, tmp_path):
    file_schema = (
        "PARENT_CATEGORY_ID long, CATEGORY_ID long, CATEGORY_NAME string, EXTRA int"
    )
    create_df(spark, [(None, 1, "Books", 0)], file_schema).write.parquet(
        f"{tmp_path}/table"
    )
    [row] = read_table(spark, f"{tmp_path}/table", "dim_category").collect()
    assert row.asDict() == {
        "category_id": 1,
        "category_name": "Books",
        "parent_category_id": None,
    }


def test_read_lines_splits_only_on_line_feed(spark, tmp_path):
    lines = create_df(spark, [("a\rb",), ("",), ("c\u2028d ",)], "line_text string")
    write_lines(lines, f"{tmp_path}/lines")
    assert_same_rows(read_lines(spark, f"{tmp_path}/lines"), lines)


def test_kafka_topic_reads_from_earliest_offset(spark):
    topic = open_topic("kafka://one.invalid:9092,two.invalid:9092/shop", CREDENTIALS)
    expected = {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "shop",
        "startingOffsets": "earliest",
        **CREDENTIALS,
    }
    assert expected.items() <= topic.reader_options(spark).items()
    assert topic.writer_options()["topic"] == "shop"
    assert "made-up" not in repr(topic)


def test_open_topic_parses_and_validates_uris():
    assert open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")
    with pytest.raises(ValueError, match="SERVERS/NAME"):
        open_topic("kafka://one.invalid:9092")


def test_records_round_trip_through_kafka_schema(large_spark):
    schema = "record_key binary, record_value binary, headers map<string, string>"
    produced_df = to_kafka(
        create_df(large_spark, [(None, b"\xff", {"line_id": "7"})], schema)
    )
    consumed_df = produced_df.withColumns(
        {
            "partition": F.lit(2),
            "offset": F.lit(5_000_000_000),
            "timestamp": F.expr("TIMESTAMP '2025-03-03 00:00:00Z'"),
            "headers": F.concat("headers", "headers"),
        }
    )
    expected = (2, 5_000_000_000, START, None, b"\xff", {"line_id": "7"})
    assert tuple(from_kafka(consumed_df).first()) == expected


def test_rejects_column_names_differing_only_in_case(spark):
    with pytest.raises(ValueError, match="differ only in case"):
        lowercase_column_names(spark.sql("SELECT 1 AS a, 2 AS A"))


def test_catalog_reads_return_lowercase_column_names(spark, tmp_path, name):
    warehouse = CatalogWarehouse(spark, str(tmp_path))
    warehouse.create_schema(name.database, name.schema)
    create_df(spark, [(" Zoë",)], "USER_NAME string").write.saveAsTable(".".join(name))
    query = f"SELECT USER_NAME FROM {'.'.join(name)};"
    for df in (warehouse.read_table(*name), warehouse.read_query(query)):
        assert df.first().asDict() == {"user_name": " Zoë"}


def test_catalog_append_is_idempotent_and_keeps_loads_after_drop_table(
    spark, tmp_path, name
):
    warehouse = CatalogWarehouse(spark, str(tmp_path))
    df = create_df(spark, [(1,), (1,)], "n int")
    warehouse.append_once(df, name, "load", "first")
    spark.sql(f"DROP TABLE {'.'.join(name)}")
    for _ in range(2):
        warehouse.append_once(df, name, "load", "second")
    assert_same_rows(warehouse.read_table(*name), [(1, "first"), (1, "second")] * 2)


def test_relative_location_resolves_against_working_directory(spark, tmp_path, name):
    warehouse = CatalogWarehouse(spark, os.path.relpath(tmp_path))
    warehouse.append_once(create_df(spark, [(1,)], "n int"), name, "load", "x")
    assert (tmp_path / name.schema / name.table / "load=x").is_dir()


def test_connector_resumes_partial_load(spark, tmp_path, name):
    # Use Parquet to simulate a connector that only supports reads and appends.
    warehouse = ConnectorWarehouse(spark, "parquet", {"path": str(tmp_path)})
    df = create_df(spark, [(1,), (1,), (None,)], "n int")
    for attempt_df in (df.limit(1), df, df):
        warehouse.append_once(attempt_df, name, "load", "x")
    assert_same_rows(warehouse.read_table(*name), [(1, "x"), (1, "x"), (None, "x")])
    with pytest.raises(ValueError, match="other rows"):
        warehouse.append_once(create_df(spark, [(2,)], "n int"), name, "load", "x")


def test_connector_passes_options_and_table_or_query_to_reader():
    mock_spark = MagicMock()
    reader = mock_spark.read.format.return_value
    reader.options.return_value = reader
    warehouse = ConnectorWarehouse(mock_spark, "jdbc", CREDENTIALS)
    warehouse.read_table("SHOP", "PUBLIC", '"Dim User"')
    warehouse.read_query("SELECT 1;\n")
    assert [call.kwargs for call in reader.options.call_args_list] == [
        CREDENTIALS,
        {"dbtable": 'SHOP.PUBLIC."Dim User"'},
        CREDENTIALS,
        {"query": "SELECT 1"},
    ]
    assert "made-up" not in repr(warehouse)
    with pytest.raises(ValueError, match="not an identifier"):
        warehouse.read_table("SHOP", "PUBLIC", "USERS WHERE 1 = 1")


def test_rejects_table_with_missing_column(spark, tmp_path):
    path = f"{tmp_path}/shop events"
    events = create_df(spark, [make_event()], "customer_events")
    events.withColumnRenamed("event_timestamp", "time").write.partitionBy(
        "category"
    ).parquet(path)
    for read_fn in (read_table, stream_table):
        with pytest.raises(ValueError, match="lacks the columns event_timestamp$"):
            read_fn(spark, path, "customer_events")
    with pytest.raises(ValueError, match="lacks the columns event_timestamp$"):
        load_events(spark, {"format": "parquet", "path": path})


def test_load_events_substitutes_time_bounds_into_query(spark):
    mock_spark = MagicMock(
        **{
            "read.load.return_value": create_df(
                spark, [make_event()], EVENT_FACTS_SCHEMA
            )
        }
    )
    options = {
        "format": "store",
        "query": "WHERE time > '{first}' AND time <= '{last}'",
    }
    events = load_events(mock_spark, options, (START, at(days=1)))
    assert mock_spark.read.load.call_args.kwargs["query"] == (
        "WHERE time > '2025-03-03T00:00:00Z' AND time <= '2025-03-04T00:00:00Z'"
    )
    assert events.first().ingested_at == START


WAREHOUSE_TABLES = {
    "dim_user": """SELECT 'u000001' user_id, 'Zoë' user_name, '' email, * FROM
        VALUES (6BD, NULL), (7BD, DATE '2025-01-02'), (8BD, DATE '2025-01-01')
        t(region_id, updated_at)""",
    "dim_session": """SELECT 'session_000001_1000' session_id, '' user_id, now() start_time,
        now() updated_at, * FROM VALUES (2, 'mobile'), (1, 'tv') t(version_id, device_type)""",
    "dim_product": """SELECT 'p1' product_id, '' product_name, 2 category_id, 19.99BD price,
        '' brand, now() updated_at""",
    "dim_category": "SELECT 2BD category_id, 'Lights' category_name, 2 parent_category_id",
}


def _make_fake_connector(
    spark, tables: dict[str, str], options: dict, read_calls: list
) -> ConnectorWarehouse:
    """Return a fake connector that runs its queries on Spark and records each read's options."""

    class FakeReader(dict):
        def options(self, **kwargs):
            return FakeReader(self | kwargs)

        def load(self):
            read_calls.append(self)
            query = self.get("query") or f"SELECT * FROM {self['dbtable']}"
            for table, table_sql in tables.items():
                query = query.replace(f"shop.public.{table}", f"({table_sql})")
            return spark.sql(query)

    return ConnectorWarehouse(
        MagicMock(**{"read.format.return_value": FakeReader()}), "jdbc", options
    )


def test_warehouse_pushes_down_deduplication_and_supports_partitioned_reads(spark):
    options = {"numPartitions": "1", "DIM_USER:numPartitions": "9", **CREDENTIALS}
    read_calls = []
    options["dim_user:partitionColumn"] = "region_id"
    warehouse = _make_fake_connector(spark, WAREHOUSE_TABLES, options, read_calls)
    dimensions = Dimensions.from_warehouse(warehouse, "shop", "public")
    assert dimensions.users.rows.count() == dimensions.sessions.rows.count() == 1
    enriched_df = enrich_events(
        create_df(spark, [make_event()], "customer_events"), dimensions
    )
    actual = enriched_df.select(
        "region_id", "device_type", "price", "parent_category_name"
    )
    assert_same_rows(actual, [(7, "mobile", 19.99, "Lights")])

    user_options, session_options, _ = (
        call for call in read_calls if "ROW_NUMBER" in str(call)
    )
    assert user_options.keys() == {
        "dbtable",
        "partitionColumn",
        "numPartitions",
        "password",
    }
    assert session_options.keys() == {"query", "numPartitions", "password"}
    assert (user_options["numPartitions"], session_options["numPartitions"]) == (
        "9",
        "1",
    )


def test_rejects_dimension_without_updated_at_column(spark):
    tables = {
        name: sql.replace("updated_at", "changed")
        for name, sql in WAREHOUSE_TABLES.items()
    }
    with pytest.raises(ValueError, match="dim_user lacks the columns updated_at"):
        Dimensions.from_warehouse(
            _make_fake_connector(spark, tables, {}, []), "shop", "public"
        )
