"""Keyed tables kept by runs: what a run writes, merges, repeats and goes on from."""

from __future__ import annotations

from pyspark.sql import functions as F

from perkflow.plans import billing, incremental, lookups
from perkflow.plans.incremental import RunStore
from perkflow.plans.state import KeyedTable
from perkflow.session import list_dir

from .feedkit import payment, user, write_feeds


def _table(spark, root, **kw) -> KeyedTable:
    return KeyedTable(RunStore(spark, str(root)), "t", "k string, n bigint, v string", ("k",), "n", **kw)


def _run(table, run, rows) -> None:
    table.write(table.store.spark.createDataFrame(rows, table.ddl), run)
    table.store.commit(run)


def test_a_run_writes_only_the_buckets_it_touches(spark, tmp_path):
    t = _table(spark, tmp_path)
    _run(t, 0, [(f"k{i}", 1, "old") for i in range(500)])
    before = t.folders(0)
    assert len(before) == t.buckets
    _run(t, 1, [("k7", 2, "new"), (None, 1, "no key")])
    after = t.folders(1)
    changed = [b for b in after if after[b] != before[b]]
    assert len(changed) == len([n for n in list_dir(spark, t.store.path("t", 1)) if n.startswith("_bucket=")]) <= 2
    assert t.store.spark.read.parquet(t.store.path("t", 1)).count() == 2
    rows = {r.k: r.v for r in t.read(1).collect()}
    assert len(rows) == 501 and rows["k7"] == "new" and rows["k8"] == "old" and rows[None] == "no key"
    some = t.read(1, spark.createDataFrame([("k7",)], "k string"))
    assert some.where("k = 'k7'").first().v == "new" and some.count() < 80


def test_folders_are_merged_in_steps_and_stay_few(spark, tmp_path):
    t = _table(spark, tmp_path, buckets=2, together=2)
    for run in range(9):
        _run(t, run, [("same", run, str(run)), (f"k{run}", 0, "once")])
    assert max(map(len, t.folders(8).values())) <= 5
    assert {r.k: r.v for r in t.read(8).collect()} == {"same": "8"} | {f"k{i}": "once" for i in range(9)}
    assert {r.k for r in t.read(3).collect()} == {"same", "k0", "k1", "k2", "k3"}  # earlier states stay readable


def test_an_unfinished_run_counts_for_nothing_and_can_be_repeated(spark, tmp_path):
    t = _table(spark, tmp_path)
    assert t.read(None).count() == 0
    _run(t, 0, [("a", 1, "x")])
    t.write(spark.createDataFrame([("a", 2, "lost")], t.ddl), 1)  # stops before its commit
    again = _table(spark, tmp_path)
    assert [tuple(r) for r in again.read(again.store.last).collect()] == [("a", 1, "x")]
    _run(again, 1, [("a", 2, "y")])
    _run(again, 1, [("a", 2, "y")])
    assert [tuple(r) for r in again.read(1).collect()] == [("a", 2, "y")]


def test_upserts_go_on_where_an_earlier_call_ended(spark, tmp_path):
    base = write_feeds(spark, {"user_feed": [user(1, "1", 5, "a@x"), user(2, "2", 5, "b@x")],
                               "payment_feed": [payment(3, 7, 1, True), payment(4, 8, 2, True)]})
    users, bills = f"{tmp_path}/users", f"{tmp_path}/bills"
    assert incremental.upsert_users_table(spark, base, root=users).count() == 2
    assert incremental.upsert_bills_table(spark, base, root=bills).count() == 2
    runs = RunStore(spark, bills).last
    write_feeds(spark, {"user_feed": [user(5, "1", 4, "stale@x"), user(6, "2", 6, "c@x")],
                        "payment_feed": [payment(7, 7, 1, False, status="done")]}, base)
    for _ in range(2):  # the second call finds nothing new
        got = incremental.upsert_users_table(spark, base, runs=1, root=users)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, lookups.latest_users(spark, base).select(got.columns).collect()))
        table = incremental.upsert_bills_table(spark, base, runs=1, root=bills)
        want = billing.bills(spark, base).select(table.columns)
        assert sorted(table.collect(), key=str) == sorted(want.collect(), key=str)
    store = RunStore(spark, bills)
    assert store.last == runs + 1
    state = incremental.stored_bills(store)
    assert sum(state.folders(runs)[b] == held for b, held in state.folders(runs + 1).items()) == 1  # bill 8 stays where it was
    incremental.merge_bills(store, runs + 1, base, 5, 8)  # the same range once more
    assert sorted(incremental.bills_table(store, store.last).collect(), key=str) == sorted(want.collect(), key=str)


def test_upserts_of_empty_feeds(spark):
    base = write_feeds(spark, {})
    assert incremental.upsert_campaigns_table(spark, base).count() == 0
    assert incremental.upsert_bills_table(spark, base).count() == 0
    assert incremental.rewards_incremental(spark, base).where(F.col("seq") > 0).count() == 0


def test_a_first_run_continues_from_nothing(spark, tmp_path):
    """Scans then needn't look for a stored value of every key."""
    t = _table(spark, tmp_path)
    assert t.carried(None) is None
    _run(t, 0, [("k", 1, "v")])
    assert [tuple(r) for r in t.carried(0).collect()] == [("k", 1, "v")]
