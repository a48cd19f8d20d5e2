"""Tests for the result store and database export."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from marketframe.sources.landed import SchemaMismatchError
from marketframe.sources.store import DuplicateKeyError, Store, Table
from marketframe.workspace import stage_bucketed
from tests.builders import day, timestamp_at, collect_sorted_rows

SCHEMA = "id bigint, value string, revision int"
ITEMS_TABLE = Table("items", SCHEMA, ("id",), version=("revision",))
OTHERS_TABLE = Table("others", SCHEMA, ("id",), file_format="json")
SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


def inject_row_failure(df, failing_id: int):
    """Return a DataFrame that raises an error when the row with ``failing_id`` is evaluated."""
    id_or_error = when(col("id") == failing_id, raise_error("interrupted")).otherwise(
        col("id")
    )
    return df.repartition(2).withColumn("id", id_or_error)


def test_upsert_keeps_highest_version_and_prefers_incoming_row_on_tie(
    spark, frame, store
):
    store.upsert(
        ITEMS_TABLE,
        frame(SCHEMA, [(1, "a", 5), (2, "b", 5), (3, "c", 5), (4, "d", None)]),
    )
    batch_df = frame(
        SCHEMA, [(1, "late", 4), (2, None, 5), (4, "x", 1), (4, "y", 2), (5, "e", 1)]
    )
    for _ in range(2):
        store.upsert(ITEMS_TABLE, batch_df)
        stored_rows = collect_sorted_rows(
            Store(spark, store.root).read(ITEMS_TABLE), "id", "value"
        )
        assert stored_rows == [(1, "a"), (2, None), (3, "c"), (4, "y"), (5, "e")]


def test_unversioned_upsert_shuffles_once(frame, store, settings, monkeypatch, capsys):
    settings({"spark.sql.adaptive.enabled": "false"})
    unversioned_table = Table("plain", SCHEMA, ("id",))
    original_write = Store._write
    store.create_from(unversioned_table, frame(SCHEMA, [(1, "old", 9), (2, "kept", 1)]))

    def explain_and_write(self, table, df):
        df.orderBy(*table.key).explain()
        original_write(self, table, df)

    monkeypatch.setattr(Store, "_write", explain_and_write)
    store.upsert(
        unversioned_table, frame(SCHEMA, [(1, None, 1), (3, "new", 1), (3, "new", 1)])
    )
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_rows(store.read(unversioned_table)) == [
        (1, None, 1),
        (2, "kept", 1),
        (3, "new", 1),
    ]


def test_replace_rewrites_only_affected_files(frame, store, scattered):
    store.create_from(ITEMS_TABLE, frame(SCHEMA, [(n, "old", 1) for n in range(50)]))
    original_files = set(store.current_files())
    snapshot_df = store.read(ITEMS_TABLE)
    store.replace(
        ITEMS_TABLE, frame("id bigint", [(7,), (7,)]), frame(SCHEMA, [(70, "new", 1)])
    )
    assert (
        len(original_files) > 3
        and len(original_files - set(store.current_files())) == 1
    )
    assert collect_sorted_rows(store.read(ITEMS_TABLE), "id") == [
        (n,) for n in [*range(50), 70] if n != 7
    ]
    assert collect_sorted_rows(snapshot_df, "id") == [(n,) for n in range(50)]


def test_small_files_are_compacted(frame, store, monkeypatch):
    monkeypatch.setattr("marketframe.sources.store.MAX_SMALL_WRITES", 2)
    file_counts = []
    for item_id in range(4):
        store.upsert(ITEMS_TABLE, frame(SCHEMA, [(item_id, "a", 1)]))
        file_counts.append(len(store.current_files()))
    assert file_counts == [1, 2, 3, 1]
    assert collect_sorted_rows(store.read(ITEMS_TABLE), "id") == list(zip(range(4)))


def test_key_range_filters_are_pushed_down(frame, store, capsys):
    schema = "symbol string, day date, at timestamp"
    ticks_table = Table("ticks", schema, ("symbol", "day", "at"))
    rows = [("Aé"[n % 2], day(n), timestamp_at(n + 1e-9)) for n in range(6)]
    store.create_from(ticks_table, frame(schema, rows))
    matched_df = store.matching(ticks_table, frame(schema, [rows[1], rows[4], rows[4]]))
    assert collect_sorted_rows(matched_df) == [rows[4], rows[1]]
    assert store.matching(ticks_table, frame(schema, [])).isEmpty()
    matched_df.explain("formatted")
    assert f"GreaterThanOrEqual(day,{day(1)})" in capsys.readouterr().out


def test_failed_transaction_rolls_back_all_tables(spark, frame, store):
    store.create(OTHERS_TABLE)
    store.create_from(ITEMS_TABLE, frame(SCHEMA, [(1, "kept", 1)]))
    batch_df = frame(SCHEMA, [(1, "lost", 2), (2, "lost", 2)])
    with pytest.raises(SPARK_JOB_ERRORS), store.transaction():
        store.upsert(ITEMS_TABLE, batch_df)
        store.set_note("progress", 1)
        assert (
            store.read(ITEMS_TABLE).count() == 2
            and Store(spark, store.root).read(ITEMS_TABLE).count() == 1
        )
        store.append(OTHERS_TABLE, inject_row_failure(batch_df, 2))
    assert collect_sorted_rows(store.read(ITEMS_TABLE)) == [(1, "kept", 1)]
    assert store.read(OTHERS_TABLE).isEmpty() and store.note("progress") is None


def test_append_with_duplicate_key_fails_and_leaves_table_unchanged(frame, store):
    store.append(OTHERS_TABLE, frame(SCHEMA, [(1, "a", 1)]))
    with pytest.raises(DuplicateKeyError):
        store.append(OTHERS_TABLE, frame(SCHEMA, [(2, "b", 1), (1, "again", 1)]))
    store.append(OTHERS_TABLE, frame(SCHEMA, [(3, "c", 1)]))
    assert collect_sorted_rows(store.read(OTHERS_TABLE)) == [(1, "a", 1), (3, "c", 1)]


def test_create_is_idempotent_and_schemas_are_enforced(frame, store):
    store.create_from(ITEMS_TABLE, frame(SCHEMA, [(1, "a", 1)]))
    store.create_from(ITEMS_TABLE, frame(SCHEMA, [(2, "b", 1)]))
    store.create(ITEMS_TABLE)
    assert collect_sorted_rows(store.read(ITEMS_TABLE)) == [(1, "a", 1)]
    with pytest.raises(SchemaMismatchError):
        store.create(Table("items", "id int", ("id",)))
    with pytest.raises(SchemaMismatchError):
        store.upsert(ITEMS_TABLE, frame("id bigint, value double, revision int", []))


def test_second_commit_fails_on_write_conflict(spark, store):
    with pytest.raises(FileExistsError), store.transaction():
        store.set_note("owner", "slow")
        Store(spark, store.root).set_note("owner", "fast")
    assert store.note("owner") == "fast"


def test_transactions_on_shared_store_are_serialized_across_threads(store):
    def increment_counter(_) -> None:
        with store.transaction():
            store.set_note("count", store.note("count", 0) + 1)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(increment_counter, range(12)))
    assert Store(store.spark, store.root).note("count") == 12
