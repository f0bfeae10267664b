"""Test that commits are atomic, upserts replace rows by key and files are never deleted."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rxledger import Store
from rxledger.sources import store as store_module
from rxledger.sources.store import require_row_count
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def frame(spark):
    def build_df(values: str):
        return spark.sql(
            f"SELECT INT(col1) AS key, BIGINT(col2) AS value FROM VALUES {values}"
        )

    return build_df


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.folder.root)


def test_commit_publishes_tables_and_progress_atomically(store, frame):
    with store.commit(step=1) as commit:
        commit.replace("left", frame("(1, 10)"))
        commit.append("right", frame("(2, 20)"))
        assert "left" not in reopen_store(store)
    assert reopen_store(store).progress == {"step": 1}
    assert collect_rows(
        reopen_store(store).read("left").union(store.read("right"))
    ) == [(1, 10), (2, 20)]


def test_failed_commit_preserves_previous_state(store, frame):
    store.publish("table", frame("(1, 10)"))
    with pytest.raises(RuntimeError, match="wrote 1 rows"), store.commit(
        step=2
    ) as commit:
        require_row_count("table", commit.replace("table", frame("(2, 20)")), 2)
    for reader in (store, reopen_store(store)):
        assert (reader.progress, collect_rows(reader.read("table"))) == ({}, [(1, 10)])


def test_upsert_updates_inserts_and_deletes_by_key(store, frame):
    store.publish(
        "table", frame("(1, 10), (1, 11), (2, 20), (2, 20), (3, 30), (NULL, 40)")
    )
    for values in [
        "(1, 12), (3, 0), (NULL, 41), (5, 50)",
        "(5, 0), (3, 31), (1, NULL)",
    ]:
        with store.commit() as commit:
            commit.upsert(
                "table", frame(values), ["key"], keep=~F.col("value").eqNullSafe(0)
            )
    expected = [(1, None), (2, 20), (2, 20), (3, 31), (None, 41)]
    assert_same_rows(collect_rows(reopen_store(store).read("table")), expected)


def test_sums_accumulate_across_compaction(store, frame, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    batches = [
        "(1, 1), (2, NULL), (3, NULL)",
        "(1, 2), (2, 5)",
        "(1, NULL)",
        "(1, 4), (3, NULL)",
    ]
    for values in batches:
        with store.commit() as commit:
            commit.accumulate("sums", frame(values), ["key"])
    assert_same_rows(collect_rows(store.read("sums")), [(1, 7), (2, 5), (3, None)])
    assert len(store.obsolete_folders()) == 3


def test_small_upserts_are_compacted_without_rewriting_large_base_table(
    store, frame, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 3)
    store.publish(
        "table", store.spark.range(50_000).selectExpr("INT(id) AS key", "id AS value")
    )
    base_location = store.location("table")
    for step in range(1, 8):
        with store.commit() as commit:
            commit.upsert(
                "table", frame(f"(0, {step}), ({step}, 0)"), ["key"], F.col("value") > 0
            )
    assert base_location not in store.obsolete_folders()
    assert_same_rows(
        collect_rows(store.read("table").filter("key < 9")), [(0, 7), (8, 8)]
    )


def test_table_locations_contain_exactly_the_current_rows(store, frame, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 3)
    for step in range(4):
        with store.commit() as commit:
            commit.append("log", frame(f"({step}, 0)"))
    assert len(store.locations("log")) == 2
    parquet_df = store.spark.read.parquet(*store.locations("log"))
    assert sorted(row.key for row in parquet_df.collect()) == [0, 1, 2, 3]
    with pytest.raises(LookupError, match="several folders"):
        store.location("log")
    with store.commit() as commit:
        commit.upsert("log", frame("(0, 1)"), ["key"])
    with pytest.raises(LookupError, match="replaced rows"):
        store.locations("log")


def test_replaced_files_are_listed_as_obsolete_but_stay_readable(store, frame):
    original_df = store.publish("table", frame("(1, 10)"))
    original_location = store.location("table")
    store.publish("table", frame("(2, 20)"))
    assert store.obsolete_folders() == [original_location]
    assert Path(original_location).exists() and collect_rows(original_df) == [(1, 10)]


def test_commit_from_stale_writer_is_rejected(store):
    stale_store = reopen_store(store)
    with store.commit(step=1):
        pass
    with pytest.raises(FileExistsError), stale_store.commit(step=2):
        pass
    assert reopen_store(store).progress == {"step": 1}


def test_reopened_store_loads_latest_commit(store):
    for step in range(1, 20):
        with store.commit(step=step):
            pass
        assert (reopen_store(store).version, reopen_store(store).progress) == (
            step,
            {"step": step},
        )


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table ledger"):
        store.read("ledger")
