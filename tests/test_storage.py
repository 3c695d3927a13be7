import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterwell.session import checkpoint_dataframe, get_checkpoint_dir
from meterwell.sources.keyed_table import KeyedTable
from meterwell.sources.store import Store
from tests.rows import values

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (24, 25, 26))


@pytest.fixture
def store(spark, store_dir) -> Store:
    return Store(spark, store_dir)


@pytest.fixture
def dated(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "day date, key string")


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


def test_default_store_and_checkpoints_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Store(spark).root.startswith(checkpoint_dir)
    checkpointed_df = checkpoint_dataframe(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*")) and checkpointed_df.count() == 3


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_append_new_skips_existing_keys(store, dated):
    store.append_new("t", dated((MONDAY, "a"), (None, None)), ["key"], day="day")
    overlapping_df = dated((MONDAY, "a"), (None, None), (MONDAY, "b"), (TUESDAY, "c"))
    assert values(store.append_new("t", overlapping_df, ["key"], day="day")) == values(
        overlapping_df
    )
    assert values(store.append_new("t", dated(), ["key"], day="day")) == values(
        overlapping_df
    )


def test_append_new_ignores_uncommitted_output(store, dated):
    df = dated((MONDAY, "a"))
    df.write.parquet(store.path("t/_temporary/0/task_202501010000_0000_m_000000"))
    assert values(store.append_new("t", df, ["key"])) == [(MONDAY, "a")]


def test_replace_days_preserves_other_partitions_and_clears_stale_ones(store, dated):
    initial_df = dated((MONDAY, "a"), (TUESDAY, "b"), (WEDNESDAY, "c"))
    store.replace_days("t", initial_df, "day", F.lit(True))
    result_df = store.replace_days(
        "t", dated((TUESDAY, "new")), "day", F.col("day") >= TUESDAY
    )
    assert values(result_df) == [(MONDAY, "a"), (TUESDAY, "new")]


def test_replace_days_can_retain_selected_rows(store, dated):
    store.replace_days("t", dated((None, "mine"), (None, "theirs")), "day", F.lit(True))
    result_df = store.replace_days(
        "t",
        dated((None, "new")),
        "day",
        F.lit(True),
        lambda df: df.filter("key = 'theirs'"),
    )
    assert values(result_df) == [(None, "new"), (None, "theirs")]


def test_upsert_inserts_updates_and_deletes(store, pairs):
    table = KeyedTable(store, "t", pairs().schema, ["key"])
    assert values(table.read()) == []
    table.upsert(0, pairs(("a", 1), ("b", 1), (None, 1)))
    table.upsert(5, pairs(("b", 0), (None, 2), ("c", 2)), remove=F.col("value") == 0)
    assert values(table.read()) == [(None, 2), ("a", 1), ("c", 2)]
    assert values(table.read(before=5)) == [(None, 1), ("a", 1), ("b", 1)]
    assert values(table.matching(pairs((None, 9), ("b", 9)))) == [(None, 2)]
    assert values(table.changes(5)) == [(None, 2), ("c", 2)]


def test_batch_is_applied_once_and_visible_only_after_commit(store, pairs):
    table = KeyedTable(store, "t", pairs().schema, ["key"])
    table.upsert(0, pairs(("a", 1)))
    table.upsert(0, pairs(("a", 7)))
    table.upsert(1, pairs(("a", 2)))
    Path(table.path, "changes_1", "_SUCCESS").unlink()
    assert values(table.read()) == [("a", 1)]
    table.upsert(1, pairs(("a", 3)))
    assert values(table.read()) == [("a", 3)]


def test_upsert_best_writes_only_rows_that_sort_before_existing_ones(store, pairs):
    table = KeyedTable(store, "t", pairs().schema, ["key"])
    table.upsert_best(0, pairs(("a", 5), ("a", 6), ("b", 5), ("c", 5)), least=["value"])
    table.upsert_best(1, pairs(("a", 4), ("b", 5), ("c", 6)), least=["value"])
    assert values(table.changes(1)) == [("a", 4)]
    assert values(table.read()) == [("a", 4), ("b", 5), ("c", 5)]


def test_compaction_supersedes_earlier_change_dirs(store, pairs):
    table = KeyedTable(store, "t", pairs().schema, ["key"], compact_after=2)
    for batch_id in range(4):
        table.upsert(batch_id, pairs(("always", batch_id), (f"k{batch_id}", batch_id)))
    for superseded_dir in ("changes_0", "changes_1", "changes_2"):
        shutil.rmtree(Path(table.path, superseded_dir))
    assert values(table.read()) == [
        ("always", 3),
        ("k0", 0),
        ("k1", 1),
        ("k2", 2),
        ("k3", 3),
    ]


def test_compaction_skips_compacted_dirs_and_preserves_tombstones(store, pairs):
    table = KeyedTable(store, "t", pairs().schema, ["key"], compact_after=1)
    for batch_id in range(5):
        table.upsert(batch_id, pairs((f"k{batch_id}", batch_id)))
    table.upsert(5, pairs(("k0", 0)), remove=F.lit(True))
    assert values(store.read("t/merged1_4_5"), "key", "_removed") == [
        ("k0", True),
        ("k4", False),
    ]
    assert values(KeyedTable.open(store, "t").read()) == [
        (f"k{n}", n) for n in range(1, 5)
    ]
    assert values(table.read(before=3), "key") == [("k0",), ("k1",), ("k2",)]
