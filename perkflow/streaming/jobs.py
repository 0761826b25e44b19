"""Structured Streaming forms of the engine.

Every job is one streaming query over the feed folders:

    readStream (file source, fixed schema)
      -> tag with the feed name
      -> drop landing copies (equal seq), however late they come
      -> foreachBatch: the batch engine step on the micro-batch

Stateful steps keep their state in keyed tables under the job folder
(:mod:`perkflow.plans.state`), to which every micro-batch adds the keys it
changed.  Spark's checkpoint replays an unfinished batch with the same input after
a restart, and a replayed batch overwrites only its own output and state
version, so a stop at any point neither loses nor repeats rows.

Each ``(spark, base)`` job runs its query until the available input is
consumed (``availableNow``) and returns the final table it maintains.
Passing the same ``root`` again resumes the job where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.functions import decode as D
from perkflow.functions.encode import reward_messages
from perkflow.operators import bills as B
from perkflow.operators import changes as C
from perkflow.operators import versions as V
from perkflow.operators.chunks import SeqChunks
from perkflow.plans import incremental as I
from perkflow.plans.engine import EngineOptions
from perkflow.plans.feeds import PAYMENT_CHANGE_COLS
from perkflow.plans.lookups import CAMPAIGN_OUT
from perkflow.plans.state import KeyedTable
from perkflow.schemas import FEED_DDL
from perkflow.session import job_dir, path_exists, read_text, write_text
from perkflow.sources.feeds import read_feed, stream_feed, tag_feed
from perkflow.sources.outbox import Topic, deliver


def feed_stream(spark: SparkSession, base: str, names, max_files_per_trigger: int | None = None) -> DataFrame:
    """The named feeds as one tagged stream, landing copies dropped.

    Every position seen so far is kept in the query's state, so that neither a
    late message is lost nor a late copy let through.
    """
    out = None
    for n in names:
        s = tag_feed(stream_feed(spark, base, n, max_files_per_trigger), n)
        out = s if out is None else out.unionByName(s)
    return out.dropDuplicates(["feed", "seq"])


def run_stream(stream: DataFrame, root: str, fn: Callable[[DataFrame, int], None]) -> None:
    """Run ``fn`` on every micro-batch until the available input is consumed."""
    q = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _stage_batch(store: I.RunStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """Write the micro-batch once and read it back: later steps reuse it without recomputing."""
    return store.write(batch, "input", batch_id)


# ---------------------------------------------------------------------------
# Decoding streams with quarantine


def _decode_job(spark: SparkSession, base: str, names, root: str | None, select) -> I.RunStore:
    store = I.RunStore(spark, root or job_dir(spark, "decode_stream"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        staged = _stage_batch(store, batch, batch_id)
        for n in names:
            d = store.write(C.decoded(staged.where(F.col("feed") == n), C.SHAPE_OF_FEED[n]), f"outcomes/{n}", batch_id)
            store.write(select(n, d.where(F.col("outcome") != F.lit(D.REJECTED))), f"decoded/{n}", batch_id)
            store.write(
                d.where(F.col("outcome") == F.lit(D.REJECTED)).select("feed", "seq", "value", "reason"),
                f"quarantine/{n}", batch_id,
            )
        store.commit(batch_id)

    run_stream(feed_stream(spark, base, names), store.root, batch_fn)
    return store


def _all_batches(store: I.RunStore, part: str) -> DataFrame:
    runs = store.committed()
    paths = [store.path(part, r) for r in runs]
    return store.spark.read.parquet(*paths)


def _payment_select(name: str, d: DataFrame) -> DataFrame:
    return C.payment_changes(d, dedupe=False).select(*PAYMENT_CHANGE_COLS)


def source_payments(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Both payment feeds read as one stream of typed changes; rejects quarantined."""
    store = _decode_job(spark, base, S.PAYMENT_FEEDS, root, _payment_select)
    out = None
    for n in S.PAYMENT_FEEDS:
        r = _all_batches(store, f"decoded/{n}")
        out = r if out is None else out.unionByName(r)
    return out


def source_users(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The user feed read as a stream of typed user changes; rejects quarantined."""

    def sel(name, d):
        return C.user_changes(d, dedupe=False).select(
            "seq", "table_name", "operation_type", "before", "after"
        )

    store = _decode_job(spark, base, (S.USER_FEED,), root, sel)
    return _all_batches(store, f"decoded/{S.USER_FEED}")


def source_campaigns(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The campaign feed read as a stream of typed campaigns; rejects quarantined."""

    def sel(name, d):
        return C.campaign_records(d, dedupe=False).select("seq", "campaign")

    store = _decode_job(spark, base, (S.CAMPAIGN_FEED,), root, sel)
    return _all_batches(store, f"decoded/{S.CAMPAIGN_FEED}")


def stream_rejects(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """All five feeds streamed; undecodable messages quarantined continuously."""

    def sel(name, d):
        return d.select("feed", "seq")

    store = _decode_job(spark, base, S.ALL_FEEDS, root, sel)
    out = None
    for n in S.ALL_FEEDS:
        r = _all_batches(store, f"quarantine/{n}")
        out = r if out is None else out.unionByName(r)
    return out


# ---------------------------------------------------------------------------
# The stateful engine on micro-batches

WAITING_DDL = FEED_DDL + ", feed string"


def _unread(spark: SparkSession, base: str, reached: dict[str, int]) -> set[str]:
    """Feeds that hold messages after the positions reached; files of older ones are skipped by their statistics."""
    newer = [read_feed(spark, base, n).where(F.col("seq") > seq).select(F.lit(n).alias("feed")).limit(1) for n, seq in reached.items()]
    return {r.feed for r in reduce(DataFrame.unionByName, newer).collect()}


def _ready(store: I.RunStore, base: str, new: DataFrame, run: int, names) -> DataFrame:
    """Messages that nothing unread can precede; later ones wait for the next run.

    Feeds arrive at different speeds, and a bill update must see exactly the
    users and campaigns that came before it.  A feed that has unread messages
    holds the others back to the position it has reached; an idle one doesn't.
    A run that is repeated after a stop takes the same messages again.
    """
    waiting = store.read("waiting", store.previous(run), WAITING_DDL)
    messages = new if waiting is None else new.unionByName(waiting.select(new.columns))
    reached = store.read("reached", store.previous(run), "feed string, seq bigint")
    seen = new.select("feed", "seq") if reached is None else new.select("feed", "seq").unionByName(reached)
    store.write(seen.groupBy("feed").agg(F.max("seq").alias("seq")), "reached", run)
    ends = dict.fromkeys(names, -1) | {r.feed: r.seq for r in store.read("reached", run, "feed string, seq bigint").collect()}
    decided = f"{store.root}/horizon/{run}"
    if not path_exists(store.spark, decided):
        write_text(store.spark, decided, str(min((ends[n] for n in _unread(store.spark, base, ends)), default=max(ends.values()))))
    horizon = int(read_text(store.spark, decided))
    store.write(messages.where(F.col("seq") > horizon), "waiting", run)
    return messages.where(F.col("seq") <= horizon)  # from tables that are written already


def _payments_step(store: I.RunStore, ready: DataFrame, run: int, options: EngineOptions) -> tuple[DataFrame, DataFrame]:
    """A run's decoded payment messages, written once, and their changes; sets aside those that no bill can take."""
    table = I.written_payments(store, run, ready.where(F.col("feed").isin(*options.payment_feeds)))
    changes = C.payment_changes(table, dedupe=False)
    store.write(C.fold_rejects(changes), "unfoldable", run)
    return table, changes


def _bills_job(spark: SparkSession, base: str, root: str | None, options: EngineOptions = EngineOptions()) -> I.RunStore:
    """Fold the payment streams into bills; no other feed is read or waited for."""
    store = I.RunStore(spark, root or job_dir(spark, "bills_stream"))

    def step(batch: DataFrame, run: int) -> None:
        ready = _ready(store, base, _stage_batch(store, batch, run), run, options.payment_feeds)
        table, changes = _payments_step(store, ready, run, options)
        store.write(C.quarantine([table], dedupe=False), "quarantine", run)
        chunks = SeqChunks.plan([ready], target_rows=options.chunk_rows, split=options.split)
        I.fold_step(store, run, changes, chunks, options)
        store.commit(run)

    run_stream(feed_stream(spark, base, options.payment_feeds), store.root, step)
    return store


def _engine_job(
    spark: SparkSession, base: str, root: str | None,
    options: EngineOptions = EngineOptions(), max_files_per_trigger: int | None = None, messages: bool = False, topic: Topic | None = None,
) -> I.RunStore:
    """Run the engine on the streams; each run also sets aside what it cannot decode or fold.

    With ``messages`` every run writes its rewards as JSON messages too, and sends them to ``topic``.
    """
    store = I.RunStore(spark, root or job_dir(spark, "engine_stream"))
    names = (*options.payment_feeds, S.USER_FEED, S.CAMPAIGN_FEED)

    def step(batch: DataFrame, run: int) -> None:
        ready = _ready(store, base, _stage_batch(store, batch, run), run, names)
        pay, changes = _payments_step(store, ready, run, options)
        users, camps = (store.write(C.decoded(ready.where(F.col("feed") == n), C.SHAPE_OF_FEED[n]), f"decoded-{n}", run) for n in (S.USER_FEED, S.CAMPAIGN_FEED))
        store.write(C.quarantine([pay, users, camps], dedupe=False), "quarantine", run)
        chunks = SeqChunks.plan([ready], target_rows=options.chunk_rows, split=options.split)
        inputs = I.RunInputs(changes, C.user_changes(users, dedupe=False), C.campaign_records(camps, dedupe=False), chunks)

        def send(rewards: DataFrame) -> None:
            written = store.write(reward_messages(rewards), "messages", run)
            if topic is not None:
                deliver(written, topic, f"{store.root}/sending/{run}")

        I.run_step(store, run, inputs, options, send=send if messages else None)

    run_stream(feed_stream(spark, base, names, max_files_per_trigger), store.root, step)
    return store


def stream_bills(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Streaming fold of payment changes into bills; every bill update, keyed by initiator.

    Micro-batches write each update with the payment it appends.  The whole bills
    after every change, which grow with the square of a bill's length, are made on reading.
    """
    updates = _all_batches(_bills_job(spark, base, root), "folded")
    return B.bill_history(*B.split_lines(updates))


def stream_bill_snapshots(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """A continuously updated table of current bills from the payment streams."""
    store = _bills_job(spark, base, root)
    return I.bills_table(store, store.last)


def rewards_stream(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole engine as one restartable stream over the four feeds; the same rewards for micro-batches of any size."""
    store = _engine_job(spark, base, root, max_files_per_trigger=max_files_per_trigger)
    return _all_batches(store, "rewards")


def stream_reward_messages(
    spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger: int | None = None, topic: Topic | None = None
) -> DataFrame:
    """Rewards sent as JSON messages with every micro-batch; returns all messages sent so far.

    A micro-batch that is replayed after a stop replaces its own messages in
    the job's folder, and sends ``topic`` only those that hadn't got there.
    """
    store = _engine_job(spark, base, root, max_files_per_trigger=max_files_per_trigger, messages=True, topic=topic)
    return _all_batches(store, "messages")


def stream_stage_counts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Running row counts per stage of the streaming engine, totalled over micro-batches."""
    store = _engine_job(spark, base, root)
    return _all_batches(store, "counts").groupBy("stage").agg(F.sum("rows").cast("bigint").alias("rows"))


def _versions_job(spark: SparkSession, base: str, feed: str, root: str | None, build) -> I.RunStore:
    store = I.RunStore(spark, root or job_dir(spark, f"{feed}_stream"))
    stored = I.stored_winners(store, feed)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        v = build(_stage_batch(store, batch, batch_id))
        v = V.Versioned(store.write(v.rows, "changes", batch_id), v.payload)
        h = V.history(v, seed=stored.read(store.previous(batch_id), v.rows))
        store.write(V.history_table(v, h), "history", batch_id)
        stored.write(V.winner_state(v), batch_id)
        store.commit(batch_id)

    run_stream(feed_stream(spark, base, (feed,)), store.root, batch_fn)
    return store


def stream_latest_users(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Streaming user job: the winning version of a user after every user change."""
    store = _versions_job(spark, base, S.USER_FEED, root,
                          lambda b: V.user_versions(C.user_changes(b, dedupe=False)))
    h = _all_batches(store, "history")
    # The user id as text, "null" for a change without id, as in the batch history.
    return h.select("seq", F.col("key").alias("user_id"), "inserted", "is_special", "mail", "winner_seq")


def stream_latest_campaigns(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Streaming campaign job: the winning campaign of a type after every campaign record."""
    store = _versions_job(spark, base, S.CAMPAIGN_FEED, root,
                          lambda b: V.campaign_versions(C.campaign_records(b, dedupe=False)))
    h = _all_batches(store, "history")
    return h.select("seq", F.col("key").alias("type"), *CAMPAIGN_OUT, "winner_seq")


TABLE_DDL = "feed string, key string, seq bigint, value string"


def stream_to_table(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Keyed feeds compacted continuously: last message per key wins, a tombstone deletes."""
    names = ("payment_feed", S.USER_FEED, S.CAMPAIGN_FEED)
    store = I.RunStore(spark, root or job_dir(spark, "stream_to_table"))
    table = KeyedTable(store, "table", TABLE_DDL, ("feed", "key"), "seq")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        # Tombstones stay in the stored table so that they keep deleting.
        last = batch.where(F.col("key").isNotNull()).groupBy("feed", "key").agg(F.max_by(F.struct("seq", "value"), "seq").alias("m"))
        table.write(last.select("feed", "key", "m.*"), batch_id)
        store.commit(batch_id)

    run_stream(feed_stream(spark, base, names), store.root, batch_fn)
    return table.read(store.last).where(F.col("value").isNotNull())
