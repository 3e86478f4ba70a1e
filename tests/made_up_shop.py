"""Test data builders. All users, addresses and corrupted messages are synthetic."""

import json
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 3)
GUEST = "u000000"
KIOSK = "session_000000_1000"
BEST_SELLER = "p1"


def at(minutes: float = 0, **offset: float) -> datetime:
    return START + timedelta(minutes=minutes, **offset)


def make_event(
    event_type: str | None = "view", minutes: float = 0, **overrides
) -> dict:
    """Build an event row that is ingested one minute after its event time."""
    return {
        "user_id": "u000001",
        "session_id": "session_000001_1000",
        "product_id": "p1",
        "event_type": event_type,
        "event_timestamp": at(minutes),
        "category": "Books",
        "ingested_at": at(minutes + 1),
        **overrides,
    }


def make_message(**overrides) -> str:
    """Build a valid JSON purchase message and apply `overrides`, omitting fields set to `...`."""
    fields = {
        "user_id": "u000001",
        "session_id": "session_000001_1000",
        "campaign_code": None,
        "action_type": "purchase",
        "product_id": "p1",
        "category": "Books",
        "quantity": 2,
        "total_price": 30.5,
        "payment_method_id": "1",
        "timestamp": "2025-03-03T00:00:00Z",
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ...}
    )


def make_record(offset: int, value: str | bytes | None, **overrides) -> dict:
    return {
        "partition_id": 0,
        "record_offset": offset,
        "appended_at": at(offset),
        "record_key": b"data",
        "record_value": value.encode() if isinstance(value, str) else value,
        **overrides,
    }


def create_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_shop(base_dir: Path, **rows: list[dict]) -> str:
    """Write all shop tables as Parquet. Tables missing from `rows` are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_table_file(base_dir, table_name, rows.get(table_name, []))
    return str(base_dir)


def append_table_file(base_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table. Increasing mtimes make streams read files in order."""
    table_dir = Path(base_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_file = table_dir / ".draft"
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table_name]), temp_file)
    os.utime(temp_file, (START.timestamp() + file_index,) * 2)
    temp_file.rename(table_dir / f"{file_index}.parquet")


def _to_arrow_table(rows: list, schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate 16 days of data with nulls, ties, duplicates, late rows, cycles and key skew."""
    rng = random.Random(seed)
    events = _generate_edge_case_events(rng)
    lines = [
        _generate_edge_case_message(rng, row) for row in events[-400:] + events[-60:]
    ]
    values = [line.encode() for line in lines] + [None, b"\xff\xfe{}"]
    session_ids = sorted({row["session_id"] for row in events} - {None})
    parent_ids = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 6, 7: 8, 8: 7, 9: 8, 10: 3}
    parent_ids |= {category_id: category_id - 1 for category_id in range(11, 40)}
    return {
        "customer_events": events,
        "topic_log": [
            make_record(
                offset, value, partition_id=offset % 7 // 3, appended_at=at(offset // 5)
            )
            for offset, value in enumerate(values)
        ],
        "event_feed": [
            {"line_id": line_id, "received_at": at(line_id), "line_text": line}
            for line_id, line in enumerate(lines)
        ],
        "dim_user": _generate_edge_case_versions(
            rng,
            120,
            user_id=[GUEST] * 20 + [None] + [f"u{n:06d}" for n in range(1, 36)],
            user_name=['A "B"\nC', "Zoë", "", None],
            email=[None, " "] * 60
            + [" A1@X.test "]
            + [f"a{n}@x.test" for n in range(50)],
            region_id=[1, 2, 3, 4, 99, None],
        ),
        "dim_product": _generate_edge_case_versions(
            rng,
            120,
            product_id=[BEST_SELLER] * 6 + [None] + [f"p{n}" for n in range(2, 11)],
            product_name=["Lamp", "Kettle", None],
            category_id=[1, 3, 5, 6, 9, 39, 99, None],
            price=[0.0, 12.5, 12.5, 99.99, None],
            brand=["Acme", "acme", "Ärm", "Zed", "", None],
        ),
        "dim_session": _generate_edge_case_versions(
            rng,
            400,
            session_id=[KIOSK] * 80 + [None] + session_ids,
            user_id=[GUEST, "u000001", None],
            start_time=[START, at(days=2), None],
            device_type=["mobile", "desktop", " Mobile", "", None],
        ),
        "dim_category": [
            (category_id, rng.choice([f"c{category_id}", "a,b=c", None]), parent_id)
            for category_id, parent_id in parent_ids.items()
        ],
        "dim_region": [
            (1, "X", "North", "Port", "01"),
            (2, "X", "South", "Port", "A2"),
            (3, "X", None, "Port", None),
            (4, None, None, None, None),
        ],
    }


def _generate_edge_case_events(rng: random.Random) -> list[dict]:
    def maybe_replace(value, *edge_cases):
        return value if rng.random() < 0.92 else rng.choice(edge_cases)

    # Event gaps and ingestion delays (seconds) fall on or next to the business rule thresholds.
    gaps = [0, 0, 0.5, 59, 60, 120, 360, 600, 601, 900, 1799.5, 1800, 3600, 3601]
    delays = [7200, 86_400, 86_400.5, 400_000, -86_400, -86_400.5]
    visits = [(GUEST, KIOSK, 15)] * 30 + [
        (f"u{n:06d}", f"session_{n:06d}_{rng.randrange(1000, 1020)}", event_count)
        for n in range(45)
        for event_count in rng.choices(range(1, 9), k=rng.randint(1, 6))
    ]
    rows = []
    for user_id, session_id, event_count in visits:
        event_time = at(hours=rng.randrange(16 * 24))
        campaign = rng.choice([None] * 8 + ["SPRING", "spring", "", "É 森"])
        product_ids = [
            BEST_SELLER,
            f"p{rng.randrange(2, 13)}",
            f"p{rng.randrange(2, 13)}",
        ]
        for _ in range(event_count):
            event_time += timedelta(seconds=rng.choice(gaps))
            event_type = rng.choice(
                ["view", "view", "view", "add_to_cart", "add_to_cart", "purchase"]
            )
            is_purchase = event_type == "purchase"
            amount = rng.randrange(500, 120_000) / 100
            row = {
                "user_id": maybe_replace(user_id, None, "", "u12", GUEST),
                "session_id": maybe_replace(session_id, None, "", session_id + "\n"),
                "product_id": maybe_replace(rng.choice(product_ids), None, ' p"1\\'),
                "event_type": maybe_replace(event_type, None, "View", "purchase "),
                "event_timestamp": event_time,
                "campaign_code": maybe_replace(campaign, None, "FALL"),
                "payment_method_id": maybe_replace(
                    rng.choice("1234") if is_purchase else None, "01", ""
                ),
                "quantity": maybe_replace(
                    rng.randint(1, 5) if is_purchase else None, None, 0, -1, 3, 40
                ),
                "total_price": maybe_replace(
                    amount if is_purchase else None, None, 0.0, -20.25, 50.0
                ),
                "category": maybe_replace(
                    rng.choice(["Books", "Toys"]), None, "", "a, b=c\n", "😀"
                ),
                "ingested_at": event_time
                + timedelta(seconds=maybe_replace(60, *delays)),
            }
            replayed_row = {
                **row,
                "ingested_at": row["ingested_at"] + timedelta(days=6),
            }
            rows += maybe_replace([row], [row, row], [row, replayed_row])
    rows += [rows[0]] * 100
    return sorted(rows, key=lambda row: row["ingested_at"])


def _generate_edge_case_message(rng: random.Random, row: dict) -> str:
    fields = {
        name: value for name, value in row.items() if not isinstance(value, datetime)
    }
    fields["action_type"] = fields.pop("event_type")
    fields["timestamp"] = f"{row['event_timestamp']:%Y-%m-%dT%H:%M:%SZ}"
    message = make_message(**fields)
    edge_cases = [
        "",
        "  ",
        message[:40],
        message + "}",
        json.dumps(message),
        make_message(**fields | {"product_id": "corrected"}),
        make_message(**fields | {"timestamp": "2025-02-30T00:00:00Z"}),
        make_message(**fields | {"quantity": "2"}),
    ]
    return message if rng.random() < 0.75 else rng.choice(edge_cases)


def _generate_edge_case_versions(
    rng: random.Random, count: int, **choices: list
) -> list[dict]:
    choices["updated_at"] = [None] * 3 + [at(hours=12 * step) for step in range(32)]
    rows = [
        {
            "version_id": version_id,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for version_id in range(count)
    ]
    return rows + rng.sample(rows, 10)
