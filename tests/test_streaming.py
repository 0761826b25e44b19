"""Streaming and incremental runs give the batch results, across stops and reruns."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.functions import decode as D
from perkflow.plans import billing, incremental, lookups, rewarding
from perkflow.plans.engine import REWARD_COLS, EngineOptions
from perkflow.sources.feeds import read_feed
from perkflow.streaming import jobs

from .feedkit import payment, write_feeds

HIST = ["seq", "pos", "bill_key", "actor_key", "initiator_id", "type", "state", "payment_id", "payment_amount"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _split_copy(spark, base: str, root: str, lo_half: bool) -> None:
    """Append one half (by one global seq cut) of every feed of ``base`` into feed folders under ``root``."""
    mid = read_feed(spark, base, "payment_feed").agg(F.percentile_approx("seq", 0.5)).first()[0]
    for name in S.ALL_FEEDS:
        raw = read_feed(spark, base, name)
        part = raw.where(F.col("seq") <= mid) if lo_half else raw.where(F.col("seq") > mid)
        part.write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


def test_rewards_stream_survives_a_stop(spark, data_root):
    base = f"{data_root}/sf0.01"
    feeds = tempfile.mkdtemp(prefix="perkflow-stream-feeds-")  # scratch copy of the feeds, in two halves
    state = tempfile.mkdtemp(prefix="perkflow-stream-state-")
    _split_copy(spark, base, feeds, lo_half=True)
    first = jobs.rewards_stream(spark, feeds, root=state).count()
    _split_copy(spark, base, feeds, lo_half=False)
    got = jobs.rewards_stream(spark, feeds, root=state)
    want = rewarding.rewards_batch(spark, base)
    assert 0 < first < want.count()
    assert _rows(got, REWARD_COLS) == _rows(want, REWARD_COLS)
    counts = {r["stage"]: r["rows"] for r in jobs.stream_stage_counts(spark, feeds, root=state).collect()}
    batch_counts = {r["stage"]: r["rows"] for r in rewarding.stage_counts(spark, base).collect()}
    assert counts == batch_counts


def test_stream_bills_and_users_equal_batch(spark, data_root):
    base = f"{data_root}/sf0.001"
    assert _rows(jobs.stream_bills(spark, base), HIST) == _rows(billing.bill_history(spark, base), HIST)
    snap_cols = ["bill_key", "pos", "initiator_id", "type", "state", "payment_id"]
    assert _rows(jobs.stream_bill_snapshots(spark, base), snap_cols) == _rows(billing.bills(spark, base), snap_cols)
    u = jobs.stream_latest_users(spark, base).select("seq", "winner_seq", "mail")
    assert _rows(u, ["seq", "winner_seq", "mail"]) == _rows(lookups.user_history(spark, base), ["seq", "winner_seq", "mail"])


def test_stream_sources_equal_batch_decoders(spark, data_root):
    from perkflow.plans import feeds as P

    base = f"{data_root}/sf0.001"
    cols = ["feed", "seq", "after_id", "after_amount", "before_status"]
    assert _rows(jobs.source_payments(spark, base), cols) == _rows(P.decode_payment_changes(spark, base), cols)
    assert _rows(jobs.stream_rejects(spark, base), ["feed", "seq", "value"]) == _rows(
        P.reject_malformed(spark, base), ["feed", "seq", "value"])
    kt = ["feed", "key", "seq", "value"]
    assert _rows(jobs.stream_to_table(spark, base), kt) == _rows(lookups.stream_to_table_batch(spark, base), kt)


def test_incremental_runs_equal_batch_and_rerun_is_harmless(spark, data_root):
    base = f"{data_root}/sf0.01"
    store = incremental.run_all(spark, base, runs=4)
    want = _rows(rewarding.rewards_batch(spark, base), REWARD_COLS)
    assert _rows(store.appended("rewards", 3, incremental.REWARD_DDL), REWARD_COLS) == want
    before = _rows(incremental.bills_table(store, 3), ["bill_key", "pos", "initiator_id", "payment_id"])
    # Rerun the second range as after a failure: its output is replaced, nothing else changes.
    opts = EngineOptions()
    feeds = (*opts.payment_feeds, S.USER_FEED, S.CAMPAIGN_FEED)
    lo, hi = incremental.seq_ranges(spark, base, feeds, 4)[1]
    incremental.run_step(store, 1, incremental.run_inputs(store, 1, base, lo, hi, opts), opts)
    assert _rows(store.appended("rewards", 3, incremental.REWARD_DDL), REWARD_COLS) == want
    assert _rows(incremental.bills_table(store, 3), ["bill_key", "pos", "initiator_id", "payment_id"]) == before
    snap = ["bill_key", "pos", "initiator_id", "type", "state", "payment_id"]
    assert before == _rows(billing.bills(spark, base), ["bill_key", "pos", "initiator_id", "payment_id"])
    assert _rows(incremental.bills_table(store, 3), snap) == _rows(billing.bills(spark, base), snap)


def test_upsert_tables_equal_latest(spark, data_root):
    base = f"{data_root}/sf0.01"
    cols = ["user_key", "winner_seq", "inserted", "is_special", "mail"]
    assert _rows(incremental.upsert_users_table(spark, base, runs=5), cols) == _rows(
        lookups.latest_users(spark, base), cols)
    ccols = ["type_key", "winner_seq", "campaign_id", "version"]
    assert _rows(incremental.upsert_campaigns_table(spark, base, runs=5), ccols) == _rows(
        lookups.latest_campaigns(spark, base), ccols)


def test_incremental_runs_with_many_chunks(spark, data_root):
    """Runs whose scans are split into many seq chunks continue the stored state the same way."""
    base = f"{data_root}/sf0.01"
    store = incremental.run_all(spark, base, runs=3, options=EngineOptions(chunk_rows=500))
    want = _rows(rewarding.rewards_batch(spark, base), REWARD_COLS)
    assert _rows(store.appended("rewards", 2, incremental.REWARD_DDL), REWARD_COLS) == want
    snap = ["bill_key", "pos", "initiator_id", "type", "state", "payment_id"]
    assert _rows(incremental.bills_table(store, 2), snap) == _rows(billing.bills(spark, base), snap)


def test_rewards_do_not_depend_on_the_size_of_micro_batches(spark, data_root):
    """Feeds come in files of unequal size, one per trigger; most messages are weeks older than the newest seen."""
    base = f"{data_root}/sf0.001"
    feeds = tempfile.mkdtemp(prefix="perkflow-uneven-feeds-")  # scratch copy of the feeds
    for name in S.ALL_FEEDS:
        raw = read_feed(spark, base, name)
        parts = {"payment_feed": 3, S.USER_FEED: 2}.get(name, 1)
        cuts = raw.agg(F.percentile_approx("seq", [i / parts for i in range(1, parts)] or [1.0])).first()[0]
        bounds = [-1, *(cuts if parts > 1 else []), 1 << 62]
        for low, high in zip(bounds, bounds[1:]):
            raw.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.mode("append").parquet(os.path.join(feeds, f"{name}.parquet"))
    got = jobs.rewards_stream(spark, feeds, max_files_per_trigger=1)
    assert _rows(got, REWARD_COLS) == _rows(rewarding.rewards_batch(spark, base), REWARD_COLS)


def test_rewards_leave_with_the_run_that_can_first_know_them(spark, data_root):
    """Payments come in three files; the other feeds are read at once and then stay idle, the legacy one early on."""
    base, root = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="perkflow-idle-state-")
    feeds = tempfile.mkdtemp(prefix="perkflow-idle-feeds-")  # scratch copy of the feeds
    cuts = read_feed(spark, base, "payment_feed").agg(F.percentile_approx("seq", [0.3, 0.6])).first()[0]
    for name in S.ALL_FEEDS:
        raw = read_feed(spark, base, name)
        raw = raw.where(F.col("seq") <= cuts[0]) if name == "legacy_payment_feed" else raw
        bounds = [-1, *(cuts if name == "payment_feed" else []), 1 << 62]
        for low, high in zip(bounds, bounds[1:]):
            raw.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.mode("append").parquet(os.path.join(feeds, f"{name}.parquet"))
    got = jobs.rewards_stream(spark, feeds, root=root, max_files_per_trigger=1)
    want = _rows(rewarding.rewards_batch(spark, feeds), REWARD_COLS)
    assert _rows(got, REWARD_COLS) == want
    for run, (low, high) in enumerate(zip([-1, *cuts], [*cuts, 1 << 62])):
        sent = spark.read.parquet(f"{root}/rewards/run={run:08d}")
        assert _rows(sent, REWARD_COLS) == [r for r in want if low < r[0] <= high] != []


def test_stream_of_a_long_bill_writes_each_payment_once(spark, tmp_path):
    n = 60
    base = write_feeds(spark, {"payment_feed": [payment(i, 1, 7, i == 1) for i in range(1, n + 1)]})
    got = jobs.stream_bills(spark, base, root=str(tmp_path))
    assert _rows(got, ["seq", "pos"]) == [(seq, pos) for seq in range(1, n + 1) for pos in range(1, seq + 1)]
    written = {p.name: spark.read.parquet(str(p)).count() for p in tmp_path.iterdir() if any(p.glob("run=*/**/*.parquet"))}
    assert written["folded"] == n == max(written.values())


def test_streamed_messages_are_decoded_once(spark, monkeypatch):
    base = write_feeds(spark, {"payment_feed": [payment(1, 1, 7, True)]})
    decode, shapes = D.decode_frame, []
    monkeypatch.setattr(D, "decode_frame", lambda df, shape, *a: shapes.append(shape) or decode(df, shape, *a))
    assert _rows(jobs.source_payments(spark, base), ["seq", "after_id"]) == [(1, 1)]
    assert len(shapes) == len(S.PAYMENT_FEEDS)
