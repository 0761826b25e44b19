"""The rewards engine in batch: feeds in, one reward per joined bill update out.

Dataflow (each arrow a DataFrame transformation; Catalyst plans the shuffles):

    payment feeds -> decode -> drop deletes, set aside unfoldable changes
                  -> fold into bills (headers per change, payments per position)
    user feed     -> decode -> after images -> versioned by (inserted, seq)
    campaign feed -> decode -> versioned by (lastChangeTimeInstance, seq)

    bill headers --as-of on actor key--> user in force
                 --as-of on bill type--> campaign in force --rule--> rewards

Both joins are as-of joins on arrival order (``seq``): a bill update sees the
user and the campaign as they stood when it arrived.  ``EngineOptions`` selects
the producer's literal behaviour where it differs from the evident intent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.operators import bills as B
from perkflow.operators import changes as C
from perkflow.operators import versions as V
from perkflow.operators.asof import asof_join
from perkflow.operators.chunks import TASK_ROWS, SeqChunks
from perkflow.operators.rewards import RewardRule, apply_rule, constant_rule
from perkflow.session import job_dir
from perkflow.sources.feeds import read_feed, spread, tag_feed, union_feeds

REWARD_COLS = ["seq", "bill_key", "actor_key", "user_id", "campaign_id", "reward_user_id", "reward_email", "currency", "amount"]


@dataclass(frozen=True)
class EngineOptions:
    """How the engine runs.

    * ``campaign_key``: ``"type"`` matches a campaign to the bill type;
      ``"actor"`` is the producer's literal join, where a campaign matches
      when its type text equals the bill's actor key.
    * ``null_before``: ``"keep"`` appends the after image of an insert;
      ``"blank"`` appends an all-null payment, as the producer does.
    * ``payment_feeds``: every input of the action role, merged.  The
      producer only ever read the first one.
    * ``chunk_rows``: rows per seq chunk of the per-key scans (see
      :mod:`perkflow.operators.chunks`).
    * ``split``: ``"hot"`` splits only keys larger than a chunk (found from a
      sample); ``"all"`` splits every key.
    * ``rule``: the reward rule.
    """

    campaign_key: str = "type"
    null_before: str = "keep"
    payment_feeds: tuple[str, ...] = S.PAYMENT_FEEDS
    chunk_rows: int = 4_000_000
    split: str = "hot"
    rule: RewardRule = field(default=constant_rule, compare=False)

    def __post_init__(self):
        if self.campaign_key not in ("type", "actor"):
            raise ValueError("campaign_key must be 'type' or 'actor'")
        if self.null_before not in ("keep", "blank"):
            raise ValueError("null_before must be 'keep' or 'blank'")
        if not self.payment_feeds:
            raise ValueError("the action role needs at least one input feed")


LITERAL = EngineOptions(campaign_key="actor", null_before="blank", payment_feeds=("payment_feed",))


class Inputs:
    """Raw feeds of one folder, tagged with their names."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def raw(self, name: str) -> DataFrame:
        return tag_feed(spread(read_feed(self.spark, self.base, name)), name)

    def by_seq(self, name: str) -> DataFrame:
        """A feed as :meth:`raw`, with the copies of a message in one task and more tasks for more messages."""
        feed = read_feed(self.spark, self.base, name)
        tasks = max(self.spark.sparkContext.defaultParallelism, math.ceil(feed.count() / TASK_ROWS))
        return tag_feed(feed.repartition(tasks, "seq"), name)

    def raws(self, names) -> DataFrame:
        return union_feeds(self.raw(n) for n in names)

    def chunks(self, names, target_rows: int = EngineOptions.chunk_rows, split: str = "hot") -> SeqChunks:
        """Seq chunks sized from the raw ``seq`` columns of the named feeds (nothing decoded)."""
        return SeqChunks.plan(
            [read_feed(self.spark, self.base, n) for n in names], target_rows=target_rows, split=split
        )


class Engine:
    """Lazily built DataFrames of one batch run over decoded inputs.

    ``payments``, ``users`` and ``campaigns`` are decoded change tables
    (:mod:`perkflow.operators.changes`).  Payments may still hold landing
    copies: the fold drops them inside its own shuffle.
    """

    def __init__(
        self,
        payments: DataFrame,
        users: DataFrame,
        campaigns: DataFrame,
        options: EngineOptions = EngineOptions(),
        chunks: SeqChunks | None = None,
    ):
        self.payments_in, self.users_in, self.campaigns_in = payments, users, campaigns
        self.options = options
        self._chunks = chunks

    @classmethod
    def from_inputs(
        cls,
        actions: list[DataFrame],
        actors: list[DataFrame],
        campaigns: list[DataFrame],
        options: EngineOptions = EngineOptions(),
    ) -> "Engine":
        """An engine over lists of decoded inputs per role, each merged (duplicates kept).

        Every role needs at least one input.
        """
        for role, dfs in (("action", actions), ("actor", actors), ("campaign", campaigns)):
            if not dfs:
                raise ValueError(f"the {role} role needs at least one input")
        return cls(union_feeds(actions), union_feeds(actors), union_feeds(campaigns), options)

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str, options: EngineOptions = EngineOptions()) -> "Engine":
        inp = Inputs(spark, base)
        pay = C.payment_changes(inp.raws(options.payment_feeds), dedupe=False)
        users = C.user_changes(inp.raw(S.USER_FEED))
        camps = C.campaign_records(inp.raw(S.CAMPAIGN_FEED))
        chunks = inp.chunks((*options.payment_feeds, S.USER_FEED, S.CAMPAIGN_FEED), options.chunk_rows, options.split)
        return cls(pay, users, camps, options, chunks)

    @property
    def chunks(self) -> SeqChunks:
        if self._chunks is None:
            frames = [self.payments_in, self.users_in, self.campaigns_in]
            self._chunks = SeqChunks.plan(frames, target_rows=self.options.chunk_rows, split=self.options.split)
        return self._chunks

    def tap(self, stage: str, df: DataFrame) -> DataFrame:
        """Hook to observe the rows flowing through a stage; identity by default."""
        return df

    # -- bills -------------------------------------------------------------
    @property
    def fold_rows(self) -> DataFrame:
        """The payment changes that the bill fold takes; landing copies may be among them."""
        return B.fold_input(self.payments_in, self.options.null_before)

    def bill_lines(self) -> DataFrame:
        """Every bill update with the payment it appends, one row per change."""
        return B.fold_lines(self.fold_rows, self.chunks)[0]

    @cached_property
    def written_fold(self) -> tuple[DataFrame, DataFrame]:
        """Headers and payment lines for jobs that need both: folded and written once."""
        spark = self.payments_in.sparkSession
        path = job_dir(spark, "folded")
        self.bill_lines().write.parquet(path)
        return B.split_lines(spark.read.parquet(path))

    @cached_property
    def headers(self) -> DataFrame:
        return self.tap("bill_updates", B.fold_headers(self.fold_rows, self.chunks))

    @cached_property
    def bill_payments(self) -> DataFrame:
        return B.fold(self.fold_rows, self.chunks)[1]

    def bill_history(self) -> DataFrame:
        return B.bill_history(*self.written_fold)

    def bills(self) -> DataFrame:
        return B.bills(*self.written_fold)

    # -- lookup tables -----------------------------------------------------
    @cached_property
    def user_table(self) -> V.Versioned:
        v = V.user_versions(self.users_in)
        return V.Versioned(self.tap("user_changes", v.rows), v.payload)

    @cached_property
    def campaign_join_table(self) -> V.Versioned:
        """Campaigns by exact type; a campaign without a type matches nothing."""
        c = self.tap("campaign_records", self.campaigns_in.where(F.col("campaign").isNotNull()))
        return V.campaign_versions(c.where(F.col("campaign.type").isNotNull()), key=F.col("campaign.type"))

    # -- joins -------------------------------------------------------------
    def join_users(self, how: str = "inner") -> DataFrame:
        """Bill updates with the user in force (``user``)."""
        return asof_join(self.headers, F.col("actor_key"), self.user_table.rows, "user", self.chunks, how=how)

    def campaign_action_key(self):
        return F.col("type") if self.options.campaign_key == "type" else F.col("actor_key")

    def join_campaigns(self, how: str = "inner") -> DataFrame:
        """Personalised bill updates with the campaign in force (``campaign``)."""
        acts = self.join_users()
        if self.options.campaign_key == "type":
            acts = acts.where(F.col("type").isNotNull())
        return asof_join(acts, self.campaign_action_key(), self.campaign_join_table.rows, "campaign", self.chunks, how=how)

    def rewards(self) -> DataFrame:
        """One row per reward: ``REWARD_COLS``."""
        j = self.join_campaigns().select(
            "seq",
            "bill_key",
            "actor_key",
            F.col("user.user_id").alias("user_id"),
            F.col("campaign.campaign_id").alias("campaign_id"),
            "user",
            "campaign",
            "type",
            "state",
            "initiator_id",
        )
        return apply_rule(j, self.options.rule).select(*REWARD_COLS)
