"""Test the store's guarantees: atomic commits, first-write-wins semantics and no deletion of data files."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from forgelens.errors import (
    ConcurrentWriteError,
    JobError,
    NotStoredError,
    NullKeyError,
)
from forgelens.operators.frames import create_small_df
from forgelens.session import (
    CHECKPOINT_DIR,
    materialize,
    new_scratch_path,
    sql_settings,
)
from forgelens.sources.publishing import publish_table
from forgelens.sources.store import Table, filter_new_rows
from tests.support import tuples

ITEMS_TABLE = Table("items", "id int, name string", key=("id",))
OTHERS_TABLE = Table("others", ITEMS_TABLE.schema, ITEMS_TABLE.key)
DAYS_TABLE = Table("days", "day date, n int", partition_by="day")


@pytest.fixture
def items(spark):
    return lambda *rows: create_small_df(spark, rows, ITEMS_TABLE.schema)


def test_transaction_is_atomic(store, items):
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.append(ITEMS_TABLE, items((1, "a")))
        txn.set_note("done", True)
        assert tuples(txn.read(ITEMS_TABLE)) == [(1, "a")]
        assert tuples(store.read(ITEMS_TABLE)) == []
        raise InterruptedError
    assert (store.table_names(), store.note("done"), len(store.unused_folders())) == (
        [],
        None,
        1,
    )
    with pytest.raises(NotStoredError):
        store.read("items")


def test_insert_new_skips_existing_keys_and_rejects_null_keys(store, items):
    with store.transaction() as txn:
        txn.insert_new(ITEMS_TABLE, items((1, "a")))
        assert tuples(
            txn.insert_new(ITEMS_TABLE, items((1, "b"), (2, "b"))).read()
        ) == [(2, "b")]
    with pytest.raises(NullKeyError), store.transaction() as txn:
        txn.insert_new(ITEMS_TABLE, items((3, "c"), (None, "c")))
    assert tuples(store.read(ITEMS_TABLE)) == [(1, "a"), (2, "b")]


def test_snapshot_remains_readable_after_replace(store, items):
    with store.transaction() as txn:
        txn.replace(ITEMS_TABLE, items((1, "a")))
    snapshot_df = store.read(ITEMS_TABLE)
    with store.transaction() as txn:
        txn.replace(ITEMS_TABLE, snapshot_df.selectExpr("id + 1 AS id", "name"))
    assert (tuples(snapshot_df), tuples(store.read(ITEMS_TABLE))) == (
        [(1, "a")],
        [(2, "a")],
    )
    assert [Path(folder).parent.name for folder in store.unused_folders()] == ["items"]


@pytest.mark.parametrize("compacted", [False, True])
def test_upserts_and_deletes(store, items, compacted):
    with store.transaction() as txn:
        txn.upsert(ITEMS_TABLE, items((1, "a"), (2, "a"), (3, "a"), (4, "a")))
        txn.upsert(
            ITEMS_TABLE,
            items((1, None), (2, "b")),
            removed=items((2, None), (3, None), (4, None)),
        )
        if compacted:
            txn.compact(ITEMS_TABLE.name)
        txn.upsert(ITEMS_TABLE, items((4, "a")))
    assert tuples(store.read(ITEMS_TABLE)) == [(1, None), (2, "b"), (4, "a")]
    assert tuples(
        store.read(ITEMS_TABLE, among=items((2, ""), (2, ""), (3, "")).select("id"))
    ) == [(2, "b")]
    assert tuples(store.read(ITEMS_TABLE, among=items((0, "a")).select("name"))) == [
        (4, "a")
    ]


def test_deleted_key_can_be_reinserted(store, items):
    with store.transaction() as txn:
        txn.upsert(ITEMS_TABLE, items((1, "a")))
        txn.upsert(ITEMS_TABLE, items(), removed=items((1, None)))
        txn.insert_new(ITEMS_TABLE, items((1, "b")))
    assert tuples(store.read(ITEMS_TABLE)) == [(1, "b")]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, store):
    day1, day2 = date(2024, 3, 1), date(2024, 3, 2)
    with store.transaction() as txn:
        txn.append(
            DAYS_TABLE,
            create_small_df(spark, [(day1, 1), (day2, 1)], DAYS_TABLE.schema),
        )
        txn.append(DAYS_TABLE, create_small_df(spark, [(day2, 2)], DAYS_TABLE.schema))
        files_before = set(txn.read(DAYS_TABLE).inputFiles())
        txn.replace_partitions(
            DAYS_TABLE, create_small_df(spark, [(day2, 3)], DAYS_TABLE.schema)
        )
    assert tuples(store.read(DAYS_TABLE)) == [(day1, 1), (day2, 3)]
    assert [
        Path(file).parent.name
        for file in files_before & set(store.read(DAYS_TABLE).inputFiles())
    ] == [f"day={day1}"]


def test_small_batch_does_not_shuffle_stored_keys(spark, store, capsys):
    log_table = Table(
        "log", "stored_id bigint, at timestamp_ntz", key=("stored_id", "at")
    )
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, id) AS at"
    df = spark.range(200_010).selectExpr("xxhash64(id) AS stored_id", timestamp_expr)
    with store.transaction() as txn:
        txn.append(log_table, df.limit(200_000))
    with sql_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "64k",
            "spark.sql.maxMetadataStringLength": 999,
        },
    ):
        new_rows_df = filter_new_rows(
            log_table, df.offset(199_995), store.read(log_table)
        )
        assert len(new_rows_df.collect()) == 10
        new_rows_df.explain()
    plan_lines = capsys.readouterr().out.partition("Initial Plan")[0].splitlines()
    (scan_index,) = (
        index for index, line in enumerate(plan_lines) if "/log/write=" in line
    )
    operator_above_scan = [
        line for line in plan_lines[:scan_index] if "Join" in line or "Exchange" in line
    ][-1]
    assert (
        "BroadcastHashJoin" in operator_above_scan and "LeftSemi" in operator_above_scan
    )
    assert "GreaterThanOrEqual(at,2024-05-18T21:15)" in plan_lines[scan_index]


@pytest.mark.parametrize("large_batch", [False, True])
def test_filter_new_rows_keeps_null_and_duplicate_keys(items, large_batch):
    rows = [(None, "a"), (1, "b"), (2, None), (2, None)]
    for stored, expected in [
        ([], rows),
        ([(1, "x"), (1, "y"), (None, "z")], [(None, "a"), (2, None), (2, None)]),
    ]:
        assert (
            tuples(
                filter_new_rows(
                    ITEMS_TABLE, items(*rows), items(*stored), large_batch=large_batch
                )
            )
            == expected
        )
        assert (
            tuples(
                filter_new_rows(
                    ITEMS_TABLE, items(), items(*stored), large_batch=large_batch
                )
            )
            == []
        )


def test_row_count_is_correct_after_each_write_operation(spark, store, items):
    assert store.count(ITEMS_TABLE) == 0
    with pytest.raises(NotStoredError):
        store.count(Table("items"))
    days_df = create_small_df(
        spark,
        [(date(2024, 3, 1), 1), (date(2024, 3, 2), 1), (date(2024, 3, 2), 2)],
        DAYS_TABLE.schema,
    )
    writes = [
        (
            ITEMS_TABLE,
            2,
            lambda txn: txn.append(ITEMS_TABLE, items((1, "a"), (2, None))),
        ),
        (ITEMS_TABLE, 2, lambda txn: txn.append(ITEMS_TABLE, items())),
        (
            ITEMS_TABLE,
            3,
            lambda txn: txn.insert_new(ITEMS_TABLE, items((2, "b"), (3, "b"))),
        ),
        (
            ITEMS_TABLE,
            2,
            lambda txn: txn.upsert(
                ITEMS_TABLE, items((1, "c")), removed=items((2, None))
            ),
        ),
        (ITEMS_TABLE, 2, lambda txn: txn.compact(ITEMS_TABLE.name)),
        (ITEMS_TABLE, 1, lambda txn: txn.replace(ITEMS_TABLE, items((4, "d")))),
        (ITEMS_TABLE, 0, lambda txn: txn.create(ITEMS_TABLE)),
        (DAYS_TABLE, 3, lambda txn: txn.append(DAYS_TABLE, days_df)),
        (
            DAYS_TABLE,
            2,
            lambda txn: txn.replace_partitions(DAYS_TABLE, days_df.filter("n = 2")),
        ),
    ]
    for table, expected, write in writes:
        with store.transaction() as txn:
            write(txn)
        assert store.count(table) == store.read(table).count() == expected


def test_count_includes_writes_without_row_count_metadata(store, items):
    with store.transaction() as txn:
        txn.append(ITEMS_TABLE, items((1, "a"), (2, "a")))
    manifest = json.loads(Path(store.root, "_versions/000000001.json").read_text())
    del manifest["tables"][ITEMS_TABLE.name]["rows"]
    Path(store.root, "_versions/000000002.json").write_text(
        json.dumps({**manifest, "version": 2})
    )
    assert store.count(ITEMS_TABLE) == 2
    with store.transaction() as txn:
        txn.append(ITEMS_TABLE, items((3, "a")))
    assert store.count(ITEMS_TABLE) == 3


def test_publish_table_overwrites_previous_output(spark, store, items, tmp_path):
    for rows in ([(1, "a"), (2, "b")], [(3, "c")], []):
        with store.transaction() as txn:
            txn.replace(ITEMS_TABLE, items(*rows))
        publish_table(store, ITEMS_TABLE.name, str(tmp_path / "out" / "items"))
        assert tuples(spark.read.parquet(str(tmp_path / "out" / "items"))) == rows
    with pytest.raises(JobError, match="other files"):
        publish_table(store, ITEMS_TABLE.name, store.root)


def test_concurrent_writes_conflict_only_on_same_table(store, items):
    with store.transaction() as slow_txn:
        slow_txn.append(ITEMS_TABLE, items((1, "slow")))
        with store.transaction() as fast_txn:
            fast_txn.append(OTHERS_TABLE, items((1, "fast")))
    with pytest.raises(ConcurrentWriteError), store.transaction() as slow_txn:
        slow_txn.insert_new(ITEMS_TABLE, items((2, "slow")))
        with store.transaction() as fast_txn:
            fast_txn.insert_new(ITEMS_TABLE, items((2, "fast")))
    assert tuples(store.read(ITEMS_TABLE)) == [(1, "slow"), (2, "fast")]
    assert tuples(store.read(OTHERS_TABLE)) == [(1, "fast")]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match=CHECKPOINT_DIR):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "step")


def test_sql_settings_are_restored_on_error(spark):
    conf_keys = ["spark.sql.shuffle.partitions", "spark.sql.caseSensitive"]
    original_values = [spark.conf.get(key, None) for key in conf_keys]
    with pytest.raises(InterruptedError), sql_settings(
        spark, dict(zip(conf_keys, [77, "true"], strict=True))
    ):
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in conf_keys] == original_values
