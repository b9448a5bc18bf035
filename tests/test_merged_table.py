"""Merged tables: replays, order of batches, compaction, and merges that read only their own parts."""

import datetime as dt
import os
import tempfile

import pytest

from fleetpulse.sinks.merged import MergedTable, greatest, insert_absent, last_version, newest, summed

D1, D2, D3 = (dt.date(2023, 1, d) for d in (1, 2, 3))
SCHEMA = "k STRING, n BIGINT, day DATE"


def table_of(fold=None, part="day"):
    return MergedTable(tempfile.mkdtemp(prefix="merged-") + "/t", SCHEMA, part, fold)


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def content(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("fold, expected", [
    (newest(["k"]), [("a", 1, D1), ("b", 7, D2), ("c", 3, D3)]),
    (newest(["k"], ["n"]), [("a", 5, D1), ("b", 7, D2), ("c", 3, D3)]),
    (summed(["k", "day"], "n"), [("a", 6, D1), ("b", 9, D2), ("c", 3, D3)]),
    (greatest(["k", "day"], "n"), [("a", 5, D1), ("b", 7, D2), ("c", 3, D3)]),
    (last_version("day"), [("a", 1, D1), ("b", 7, D2), ("c", 3, D3)]),
])
def test_folds_survive_replays_and_compaction(spark, fold, expected):
    table = table_of(fold)
    table.add(rows(spark, ("a", 5, D1), ("b", 2, D2)), 0)
    table.add(rows(spark, ("c", 99, D1)), 1)            # half a batch, as a failure leaves it
    table.add(rows(spark, ("a", 1, D1)), 1)
    table.compact(spark, before=2)
    table.add(rows(spark, ("b", 7, D2)), 2)
    assert content(table.read(spark, before=2)) == sorted([expected[0], ("b", 2, D2)])
    table.compact(spark, before=3)                      # folds the second day alone
    assert os.listdir(f"{table.path}/upto=2") and not os.path.exists(f"{table.path}/upto=2/day=2023-01-01")
    table.add(rows(spark, ("c", 3, D3)), 3)
    assert content(table.read(spark)) == expected
    assert content(table.read(spark, [D1])) == expected[:1]
    # A batch replayed after a compaction sees the state before it.
    assert content(table.read(spark, before=1)) == [("a", 5, D1), ("b", 2, D2)]


def test_compaction_waits_for_enough_batches(spark):
    table = table_of(summed(["k", "day"], "n"))
    for i in range(3):
        table.add(rows(spark, ("a", 1, D1)), i)
        table.compact(spark, before=i, every=3)
    assert not os.path.exists(f"{table.path}/upto=1")
    table.compact(spark, before=3, every=3)
    assert os.path.exists(f"{table.path}/upto=2") and content(table.read(spark)) == [("a", 3, D1)]


def test_keys_are_inserted_once_and_only_their_day_is_read(spark):
    table = table_of()
    assert content(insert_absent(table, rows(spark, ("a", 1, D1), ("b", 2, D2), ("b", 2, D2)), ["k"], 0)) == [("a", 1, D1), ("b", 2, D2)]
    for _ in range(2):
        assert content(insert_absent(table, rows(spark, ("b", 2, D2), ("c", 3, D2)), ["k"], 1)) == [("c", 3, D2)]
    assert insert_absent(table, rows(spark, ("a", 1, D1)), ["k"], 2).count() == 0
    assert content(table.read(spark)) == [("a", 1, D1), ("b", 2, D2), ("c", 3, D2)]
    # The day is a filter on folders: files of other days are not opened.
    plan = table.read(spark, [D2])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2023-01-02" in plan.split("PartitionFilters: [")[1].split("]")[0]
