"""Test table sinks and progress checkpoints: idempotency, recovery, compaction and reopening."""

import shutil
from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventlens import files
from eventlens.schemas import INT, TEXT, TIME, build_schema
from eventlens.sinks.progress import ProgressCheckpoint
from eventlens.sinks.tables import (
    COMPACTION_BATCHES_SETTING,
    COMPACTED_RETENTION_SETTING,
    BatchTable,
    KeyedTable,
    open_table,
)
from eventlens.workspace import (
    CHECKPOINT_DIR_SETTING,
    IterationState,
    materialize,
    shared_root,
    tidying_up,
)
from tests.comparison import assert_same_rows
from tests.made_up_shop import at, create_df

ENTRY_SCHEMA = build_schema(key=TEXT, value=INT)


@pytest.fixture
def entries(spark):
    return lambda *rows: create_df(spark, list(rows), ENTRY_SCHEMA)


def test_table_is_empty_before_first_batch(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/new", ENTRY_SCHEMA, ["key"])
    assert (table.read().collect(), table.last_label()) == ([], None)


def test_append_is_idempotent_per_batch_label(spark, tmp_path, entries):
    table = BatchTable(spark, str(tmp_path), ENTRY_SCHEMA)
    for label in ("first", "second", "second", "first"):
        table.append(entries((label, 1)), label)
    assert_same_rows(table.read(), [("first", 1), ("second", 1)])
    assert table.last_label() == "second"


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path, entries):
    table = BatchTable(spark, str(tmp_path), ENTRY_SCHEMA)
    df = entries(("a", 1), ("b", 0))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.append(
            df.repartition(2).withColumn("value", F.expr("int(1 div value)")), "load"
        )
    assert table.read().isEmpty()
    table.append(df, "load")
    assert_same_rows(table.read(), df)


def test_append_rejects_path_traversal_in_label(spark, tmp_path, entries):
    with pytest.raises(ValueError, match="label"):
        BatchTable(spark, str(tmp_path), ENTRY_SCHEMA).append(entries(), "../elsewhere")


def test_append_unseen_deduplicates_null_keys_and_out_of_order_rows(spark, tmp_path):
    schema = build_schema(key=TEXT, time=TIME)
    table = BatchTable(spark, str(tmp_path), schema, dated_by="time")
    batches = [[(None, at(0)), ("a", at(9))], [], [(None, at(0)), ("b", at(0))]]
    for batch_id, rows in enumerate(batches):
        table.append_unseen(create_df(spark, rows, schema), str(batch_id), schema.names)
    assert_same_rows(table.read(), [(None, at(0)), ("a", at(9)), ("b", at(0))])


def test_replace_supersedes_all_earlier_batches(spark, tmp_path, entries):
    table = BatchTable(spark, str(tmp_path), ENTRY_SCHEMA)
    table.append(entries(("old", 1)), "first")
    table.replace(entries(("new", 2)))
    table.append(entries(("newer", 3)), "second")
    assert_same_rows(table.read(), [("new", 2), ("newer", 3)])


def test_upsert_keeps_highest_ranked_row_regardless_of_arrival_order(
    spark, tmp_path, entries
):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"], order=["value"])
    table.upsert(entries(("a", 5), (None, 1)), "first")
    table.upsert(entries(("a", None), (None, 2)), "second")
    assert_same_rows(open_table(spark, str(tmp_path)).read(), [("a", 5), (None, 2)])


def test_deletes_persist_through_tiered_and_full_compaction(spark, tmp_path, entries):
    session = spark.newSession()
    session.conf.set(COMPACTION_BATCHES_SETTING, "2")
    table = KeyedTable(session, str(tmp_path), ENTRY_SCHEMA, ["key"])
    table.upsert(entries(("a", 1), ("b", 1)), "0")
    table.upsert(entries(("c", 1)), "1")
    table.upsert(entries(("b", 2)), "2", remove=entries(("a", 1), ("b", 1)))
    table.upsert(entries(("c", 2)), "3")
    assert len(table.superseded_folders()) == 6
    assert_same_rows(table.read(), [("b", 2), ("c", 2)])

    table.compact()
    for batch_dir in table.superseded_folders():
        shutil.rmtree(batch_dir)
    table.upsert(entries(("c", 9)), "3")
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert_same_rows(table.read(), [("b", 2), ("c", 2)])


def test_compaction_is_tiered_and_writer_deletes_only_its_own_directories(
    spark, tmp_path, entries
):
    session = spark.newSession()
    session.conf.set(COMPACTION_BATCHES_SETTING, "2")
    BatchTable(session, str(tmp_path), ENTRY_SCHEMA).append(
        entries(("a", 0)), "foreign"
    )
    table = BatchTable(session, str(tmp_path), ENTRY_SCHEMA)
    dir_counts = []
    for batch_id in range(1, 8):
        session.conf.set(COMPACTED_RETENTION_SETTING, "3600" if batch_id == 1 else "0")
        table.append(entries(("a", batch_id)), str(batch_id))
        table.discard_folded()
        dir_counts.append(len(list(tmp_path.glob("0*"))))
    assert dir_counts == [3, 3, 2, 3, 3, 4, 2]
    assert table.holds("foreign")
    assert_same_rows(table.read(), [("a", batch_id) for batch_id in range(8)])


def test_dated_table_reads_dates_from_metadata_without_scanning(spark, tmp_path):
    schema = build_schema(time=TIME)
    table = BatchTable(spark, str(tmp_path), schema, dated_by="time")
    for batch_id, timestamps in enumerate(
        [[at(0), at(days=1, seconds=0.5)], [], [at(5)]]
    ):
        table.append(
            create_df(spark, [(ts,) for ts in timestamps], schema), str(batch_id)
        )
    expected = at(days=1, seconds=0.5), {at(0).date(): 2, at(days=1).date(): 0}

    with patch.object(BatchTable, "_scan", side_effect=AssertionError):
        reopened = open_table(spark, str(tmp_path))
        assert (reopened.newest_time(), reopened.last_batches()) == expected
    next(tmp_path.glob("0000000000.*/_contents.json")).unlink()
    reopened = open_table(spark, str(tmp_path))
    assert (reopened.newest_time(), reopened.last_batches()) == expected


def test_iteration_state_retains_only_latest_checkpoint(spark, entries):
    state = IterationState(spark, "example")
    first_df = state.store(entries(("a", 1)))
    [first_file] = first_df.inputFiles()
    assert_same_rows(
        state.store(first_df.withColumn("value", F.col("value") + 1)), [("a", 2)]
    )
    assert not files.exists(spark, first_file)


def test_read_raises_on_missing_batch(spark, tmp_path, entries):
    table = BatchTable(spark, str(tmp_path), ENTRY_SCHEMA)
    for label in ("first", "second"):
        table.append(entries((label, 1)), label)
    shutil.rmtree(next(tmp_path.glob("*.first.*")))
    with pytest.raises(FileNotFoundError, match="batch 0"):
        table.read()


def test_progress_checkpoint_save_preserves_other_keys(spark, tmp_path):
    ProgressCheckpoint(spark, str(tmp_path)).save(done=["a"], clock=1)
    ProgressCheckpoint(spark, str(tmp_path)).save(clock=2)
    checkpoint = ProgressCheckpoint(spark, str(tmp_path))
    assert [checkpoint.get(key, "unset") for key in ("done", "clock", "x")] == [
        ["a"],
        2,
        "unset",
    ]


def test_create_text_atomically_never_overwrites(spark, tmp_path):
    files.create_text_atomically(spark, f"{tmp_path}/note", "première")
    with pytest.raises(FileExistsError):
        files.create_text_atomically(spark, f"{tmp_path}/note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "première"


def test_materialize_writes_to_checkpoint_dir(spark, entries):
    materialized_df = materialize(entries(("a", 1)), "example")
    assert spark.conf.get(CHECKPOINT_DIR_SETTING) in materialized_df.inputFiles()[0]


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = MagicMock(**{"conf.get.return_value": None})
    mock_spark.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        shared_root(mock_spark)


def test_cleanup_deletes_only_files_created_inside_context(spark, entries):
    [retained_file] = materialize(entries(("a", 1)), "example").inputFiles()
    with tidying_up():
        [deleted_file] = materialize(entries(("b", 2)), "example").inputFiles()
    assert (files.exists(spark, retained_file), files.exists(spark, deleted_file)) == (
        True,
        False,
    )
