"""Incremental runs of the engine with state carried between runs.

A run takes the messages of one seq range, continues the bill fold from the
stored bill state, looks users and campaigns up as-of with the stored winners
as a starting point, appends its rewards and writes the new state.

Storage layout under a state folder (one folder per run id, written with
``overwrite`` and committed by a marker file once complete):

    <root>/bills/run=N        state of the bills that run N changed
    <root>/payments/run=N     payment lines appended by run N (bill_key, pos, ...)
    <root>/users/run=N        winners among run N's changes of each user id
    <root>/campaigns/run=N    winners among run N's records of each campaign type
    <root>/rewards/run=N      rewards emitted by run N
    <root>/folded/run=N       bill updates of run N by initiator, each with the payment it appends
    <root>/_commits/N         marker: run N is complete; notes where the state lies

The first four are keyed tables (:mod:`perkflow.plans.state`): a run writes the
keys it changed and reads the buckets of the keys it needs.  A run starts from
the latest committed run before it, so rerunning a failed (or finished) run
replaces its own output and nothing else.  The same step drives the streaming
engine's micro-batches (:mod:`perkflow.streaming`).

Every job takes a ``root``.  With the root of an earlier call it goes on after
the last message taken then; without one it starts anew.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.operators import bills as B
from perkflow.operators import changes as C
from perkflow.operators import versions as V
from perkflow.operators.asof import asof_join
from perkflow.operators.chunks import SeqChunks
from perkflow.operators.rewards import apply_rule
from perkflow.plans.engine import REWARD_COLS, EngineOptions, Inputs
from perkflow.functions.decode import PAYMENT_ENVELOPE
from perkflow.plans.state import KeyedTable
from perkflow.sources.feeds import read_feed
from perkflow.session import job_dir, list_dir, path_exists, read_text, write_text


class RunStore:
    """Versioned state and outputs of a sequence of runs under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._noted: dict[int, dict] = {}

    def path(self, part: str, run: int) -> str:
        return f"{self.root}/{part}/run={run:08d}"

    def committed(self) -> list[int]:
        return sorted(int(n) for n in list_dir(self.spark, f"{self.root}/_commits") if n.isdigit())

    def previous(self, run: int) -> int | None:
        before = [r for r in self.committed() if r < run]
        return before[-1] if before else None

    def read(self, part: str, run: int | None, ddl: str) -> DataFrame | None:
        if run is None or not path_exists(self.spark, self.path(part, run)):
            return None
        return self.spark.read.schema(ddl).parquet(self.path(part, run))

    def write(self, df: DataFrame, part: str, run: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(part, run))
        return self.spark.read.schema(df.schema).parquet(self.path(part, run))

    def note(self, run: int, name: str, value) -> None:
        """Keep a small value (anything JSON can hold) with the run's commit."""
        self._noted.setdefault(run, {})[name] = value

    def notes(self, run: int | None) -> dict:
        """What had been noted when ``run`` was committed, by it or by earlier runs."""
        return {} if run is None else json.loads(read_text(self.spark, f"{self.root}/_commits/{run}"))

    def commit(self, run: int) -> None:
        notes = self.notes(self.previous(run)) | self._noted.pop(run, {})
        write_text(self.spark, f"{self.root}/_commits/{run}", json.dumps(notes))

    @property
    def last(self) -> int | None:
        """The latest committed run."""
        return max(self.committed(), default=None)

    def appended(self, part: str, upto: int, ddl: str) -> DataFrame | None:
        """Union of an append-only part over committed runs up to ``upto`` (inclusive)."""
        runs = [r for r in self.committed() if r <= upto]
        paths = [self.path(part, r) for r in runs if path_exists(self.spark, self.path(part, r))]
        if not paths:
            return None
        return self.spark.read.schema(ddl).parquet(*paths)


WIN_DDL_USER = "key string, win " + (
    "struct<rank: struct<has_version: boolean, version: bigint, seq: bigint>, "
    + ", ".join(f"{c}: {t}" for _, c, t in S.USER_FIELDS)
    + ">"
)
WIN_DDL_CAMPAIGN = "key string, win " + (
    "struct<rank: struct<has_version: boolean, version: bigint, seq: bigint>, "
    + ", ".join(f"{c}: {t}" for _, c, t in S.CAMPAIGN_FIELDS)
    + ">"
)
PAYMENT_DDL = "bill_key string, pos bigint, " + ", ".join(
    f"payment_{c} {t}" for _, c, t in S.PAYMENT_FIELDS
)
REWARD_DDL = (
    "seq bigint, bill_key string, actor_key string, user_id string, campaign_id bigint, "
    "reward_user_id string, reward_email string, currency string, amount double"
)


def stored_bills(store: RunStore) -> KeyedTable:
    # Every change of a bill raises its count; a late message's seq may be an old one.
    return KeyedTable(store, "bills", B.STATE_DDL, ("bill_key",), "cnt")


def stored_payments(store: RunStore) -> KeyedTable:
    return KeyedTable(store, "payments", PAYMENT_DDL, ("bill_key",))


def stored_winners(store: RunStore, feed: str) -> KeyedTable:
    part, ddl = ("users", WIN_DDL_USER) if feed == S.USER_FEED else ("campaigns", WIN_DDL_CAMPAIGN)
    return KeyedTable(store, part, ddl, ("key",), "win")


@dataclass
class RunInputs:
    """Decoded messages of one run (any of them may be empty)."""

    payments: DataFrame  # payment_changes layout, landing copies allowed
    users: DataFrame  # user_changes layout
    campaigns: DataFrame  # campaign_records layout
    chunks: SeqChunks | None = None  # seq chunks of the run, planned from the raw messages


def fold_step(
    store: RunStore, run: int, changes: DataFrame, chunks: SeqChunks,
    options: EngineOptions = EngineOptions(),
) -> DataFrame:
    """Continue the bill fold from the stored bills with a run's payment changes; returns the bill updates.

    ``changes`` are read twice and should come from a written table.  Writes
    the bill updates, the state of the bills they change and the payment lines
    they append.  The caller commits.
    """
    prev, bills, payments = store.previous(run), stored_bills(store), stored_payments(store)
    rows = B.fold_input(changes, options.null_before)
    folded, _ = B.fold_lines(rows, chunks, state=bills.carried(prev, rows))
    headers, lines = B.split_lines(store.write(folded, "folded", run))
    payments.write(lines, run)
    bills.write(B.end_state(headers, None), run)
    return headers


def run_step(
    store: RunStore,
    run: int,
    inputs: RunInputs,
    options: EngineOptions = EngineOptions(),
    chunks: SeqChunks | None = None,
    send: Callable[[DataFrame], None] | None = None,
) -> dict[str, int]:
    """Process one run: fold, join, reward; write outputs and new state; commit.

    ``send`` gets the run's rewards before the commit; a run that is repeated
    after a failure sends them again and should replace what it sent.
    Returns row counts per stage of this run.
    """
    spark = store.spark
    prev = store.previous(run)
    stored_users, stored_camps = stored_winners(store, S.USER_FEED), stored_winners(store, S.CAMPAIGN_FEED)
    chunks = chunks or inputs.chunks
    if chunks is None:
        chunks = SeqChunks.plan(
            [inputs.payments.select("seq"), inputs.users.select("seq"), inputs.campaigns.select("seq")],
            target_rows=options.chunk_rows, split=options.split,
        )

    headers = fold_step(store, run, inputs.payments, chunks, options)

    # Lookup tables: as-of joins start from the stored winners.
    users = V.user_versions(inputs.users)
    c_in = inputs.campaigns.where(F.col("campaign").isNotNull())
    camps = V.campaign_versions(c_in.where(F.col("campaign.type").isNotNull()), key=F.col("campaign.type"))
    stored_users.write(V.winner_state(users), run)
    stored_camps.write(V.winner_state(camps), run)
    user_state = stored_users.carried(prev, headers.select(F.col("actor_key").alias("key")))
    camp_state = stored_camps.carried(prev)

    key = F.col("type") if options.campaign_key == "type" else F.col("actor_key")
    ju = asof_join(headers, F.col("actor_key"), users.rows, "user", chunks, seed=user_state)
    if options.campaign_key == "type":
        ju = ju.where(F.col("type").isNotNull())
    jc = asof_join(ju, key, camps.rows, "campaign", chunks, seed=camp_state)
    j = jc.select(
        "seq", "bill_key", "actor_key",
        F.col("user.user_id").alias("user_id"), F.col("campaign.campaign_id").alias("campaign_id"),
        "user", "campaign", "type", "state", "initiator_id",
    )
    rewards = store.write(apply_rule(j, options.rule).select(*REWARD_COLS), "rewards", run)
    if send is not None:
        send(rewards)
    counts = {
        "bill_updates": headers.count(),
        "user_changes": users.rows.count(),
        "campaign_records": c_in.count(),
        "rewards": rewards.count(),
    }
    store.write(
        spark.createDataFrame(sorted(counts.items()), "stage string, rows bigint"), "counts", run
    )
    store.commit(run)
    return counts


def seq_ranges(spark: SparkSession, base: str, feeds, n: int, after: int | None = None) -> list[tuple[int, int]]:
    """``n`` consecutive half-open seq ranges covering every message of ``feeds``, or those from ``after`` on."""
    raw = reduce(DataFrame.unionByName, [read_feed(spark, base, name).select("seq") for name in feeds])
    if after is not None:
        raw = raw.where(F.col("seq") >= after)
    row = raw.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if row["lo"] is None:
        return []
    lo, hi = int(row["lo"]), int(row["hi"]) + 1
    step = max(1, math.ceil((hi - lo) / n))
    return [(lo + i * step, min(hi, lo + (i + 1) * step)) for i in range(n) if lo + i * step < hi]


def new_runs(store: RunStore, base: str, feeds, n: int) -> Iterator[tuple[int, int, int]]:
    """``n`` runs over the messages that no run of the store has taken: run id and seq range, each to be committed."""
    first = -1 if store.last is None else store.last
    for i, (lo, hi) in enumerate(seq_ranges(store.spark, base, feeds, n, store.notes(store.last).get("upto")), first + 1):
        store.note(i, "upto", hi)
        yield i, lo, hi


def between(df: DataFrame, lo: int, hi: int) -> DataFrame:
    return df.where((F.col("seq") >= F.lit(lo)) & (F.col("seq") < F.lit(hi)))


def written_payments(store: RunStore, run: int, raw: DataFrame) -> DataFrame:
    """A run's payment messages, decoded once and written (:func:`perkflow.operators.changes.decoded`)."""
    return store.write(C.decoded(raw, PAYMENT_ENVELOPE), "decoded-payments", run)


def run_inputs(store: RunStore, run: int, base: str, lo: int, hi: int, options: EngineOptions) -> RunInputs:
    """Decoded messages with ``lo <= seq < hi``."""
    inp = Inputs(store.spark, base)
    feeds = (*options.payment_feeds, S.USER_FEED, S.CAMPAIGN_FEED)
    seqs = [between(read_feed(store.spark, base, n).select("seq"), lo, hi) for n in feeds]
    return RunInputs(
        payments=C.payment_changes(written_payments(store, run, between(inp.raws(options.payment_feeds), lo, hi)), dedupe=False),
        users=C.user_changes(between(inp.raw(S.USER_FEED), lo, hi)),
        campaigns=C.campaign_records(between(inp.raw(S.CAMPAIGN_FEED), lo, hi)),
        chunks=SeqChunks.plan(seqs, target_rows=options.chunk_rows, split=options.split),
    )


def run_all(
    spark: SparkSession, base: str, runs: int = 3, root: str | None = None,
    options: EngineOptions = EngineOptions(),
) -> RunStore:
    """Run the new messages of the feeds of ``base`` as ``runs`` consecutive daily-style runs."""
    store = RunStore(spark, root or job_dir(spark, "incremental"))
    for run, lo, hi in new_runs(store, base, (*options.payment_feeds, S.USER_FEED, S.CAMPAIGN_FEED), runs):
        run_step(store, run, run_inputs(store, run, base, lo, hi, options), options)
    return store


def rewards_incremental(spark: SparkSession, base: str, runs: int = 3, root: str | None = None) -> DataFrame:
    """The engine as consecutive incremental runs; the union of their rewards."""
    store = run_all(spark, base, runs, root)
    rewards = None if store.last is None else store.appended("rewards", store.last, REWARD_DDL)
    return spark.createDataFrame([], REWARD_DDL) if rewards is None else rewards


def bills_table(store: RunStore, upto: int | None) -> DataFrame:
    """The bills table after run ``upto``: bill state joined to its payment lines."""
    return stored_payments(store).read(upto).join(stored_bills(store).read(upto), "bill_key").select(
        "bill_key",
        F.col("pos").cast("int").alias("pos"),
        F.col("initiator").alias("initiator_id"),
        F.col("last_first.type").alias("type"),
        F.coalesce(F.col("last_first.state"), F.lit(S.STATE_NONE)).alias("state"),
        *B.PAYMENT_COLS,
    )


def merge_bills(store: RunStore, run: int, base: str, lo: int, hi: int, options: EngineOptions = EngineOptions()) -> None:
    """Fold the payment changes with ``lo <= seq < hi`` into the stored bills; repeating a run changes nothing."""
    raw = between(Inputs(store.spark, base).raws(options.payment_feeds), lo, hi)
    chunks = SeqChunks.plan([raw], target_rows=options.chunk_rows, split=options.split)
    fold_step(store, run, C.payment_changes(written_payments(store, run, raw), dedupe=False), chunks, options)
    store.commit(run)


def merge_versions(store: RunStore, run: int, base: str, feed: str, lo: int, hi: int) -> None:
    """Merge the user changes or campaign records with ``lo <= seq < hi``; repeating a run changes nothing."""
    raw = between(Inputs(store.spark, base).raw(feed), lo, hi)
    v = V.user_versions(C.user_changes(raw)) if feed == S.USER_FEED else V.campaign_versions(C.campaign_records(raw))
    stored_winners(store, feed).write(V.winner_state(v), run)
    store.commit(run)


def upsert_bills_table(spark: SparkSession, base: str, runs: int = 3, root: str | None = None) -> DataFrame:
    """A bills table maintained by folding each run's payment changes into the stored bills."""
    store = RunStore(spark, root or job_dir(spark, "upsert_bills"))
    for run, lo, hi in new_runs(store, base, S.PAYMENT_FEEDS, runs):
        merge_bills(store, run, base, lo, hi)
    return bills_table(store, store.last)


def _upsert_versions(spark: SparkSession, base: str, feed: str, runs: int, root: str | None) -> DataFrame:
    store = RunStore(spark, root or job_dir(spark, f"upsert_{feed}"))
    for run, lo, hi in new_runs(store, base, (feed,), runs):
        merge_versions(store, run, base, feed, lo, hi)
    return stored_winners(store, feed).read(store.last)


def upsert_users_table(spark: SparkSession, base: str, runs: int = 3, root: str | None = None) -> DataFrame:
    """A users table kept by merging each run's user changes: a key changes only to a winning version."""
    t = _upsert_versions(spark, base, S.USER_FEED, runs, root)
    return t.select(F.col("key").alias("user_key"), F.col("win.rank.seq").alias("winner_seq"),
                    F.col("win.inserted").alias("inserted"), F.col("win.is_special").alias("is_special"),
                    F.col("win.mail").alias("mail"))


def upsert_campaigns_table(spark: SparkSession, base: str, runs: int = 3, root: str | None = None) -> DataFrame:
    """The current campaign per type, kept by merging each run's campaign records."""
    t = _upsert_versions(spark, base, S.CAMPAIGN_FEED, runs, root)
    return t.select(F.col("key").alias("type_key"), F.col("win.rank.seq").alias("winner_seq"),
                    F.col("win.campaign_id").alias("campaign_id"), F.col("win.version").alias("version"))
