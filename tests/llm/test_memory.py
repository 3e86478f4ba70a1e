import pyarrow as pa

from eventlens.llm import memory
from eventlens.llm.texts import sanitize_text, with_computed_columns


def _measure_max_batch_bytes(session) -> int:
    """Send 30 MB of text to a Python worker and return the largest Arrow batch size in bytes."""

    def measure_batch(batch: pa.Array) -> dict:
        return {"held": [batch.get_total_buffer_size()] * len(batch)}

    docs_df = session.range(0, 3_000, 1, 1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    return (
        with_computed_columns(docs_df, sanitize_text(), measure_batch, "held long")
        .agg({"held": "max"})
        .first()[0]
    )


def test_arrow_batch_size_is_limited_by_default(spark):
    assert _measure_max_batch_bytes(spark.newSession()) < 9_000_000


def test_session_config_overrides_default_batch_size(spark):
    session = spark.newSession()
    session.conf.set(memory.BATCH_BYTES_SETTING, "20000000")
    assert _measure_max_batch_bytes(session) > 19_000_000


def test_memory_is_released_after_last_batch_of_task(monkeypatch):
    events = []
    monkeypatch.setattr(memory, "release_memory", lambda: events.append("released"))
    for batch in memory.releasing_memory(iter)(["first", "last"]):
        events.append(batch)
    assert events == ["first", "last", "released"]
