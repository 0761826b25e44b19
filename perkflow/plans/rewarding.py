"""Jobs around the joins and the rewards: the batch engine run and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.functions.encode import reward_messages
from perkflow.operators import changes as C
from perkflow.operators.asof import asof_join
from perkflow.operators.bills import fold_input, fold_lines
from perkflow.operators.chunks import materialize_once
from perkflow.operators.replay import numbered
from perkflow.operators.rewards import apply_rule, campaign_terms_rule, constant_rule
from perkflow.plans.engine import LITERAL, REWARD_COLS, Engine, EngineOptions, Inputs
from perkflow.plans.billing import BILL_HEADERS_SQL
from perkflow.plans.feeds import DECODE_PAYMENT_CHANGES_SQL, composite_records
from perkflow.plans.lookups import CAMPAIGN_HISTORY_SQL, USER_HISTORY_SQL
from perkflow.session import job_dir
from perkflow.sources.feeds import write_messages
from perkflow.sources.outbox import Topic, deliver

STAGES = ("bill_updates", "user_changes", "campaign_records", "rewards")


def join_actors(spark: SparkSession, base: str) -> DataFrame:
    """Every bill update with the user version in force when it arrived."""
    j = Engine.from_folder(spark, base).join_users()
    return j.select(
        "seq", "bill_key", "actor_key", "type",
        F.col("user.rank.seq").alias("user_winner_seq"),
        F.col("user.inserted").alias("inserted"),
        F.col("user.is_special").alias("is_special"),
        F.col("user.mail").alias("mail"),
    )


def _campaign_cols(j: DataFrame) -> DataFrame:
    return j.select(
        "seq", "actor_key", "type",
        F.col("campaign.rank.seq").alias("campaign_winner_seq"),
        F.col("campaign.campaign_id").alias("campaign_id"),
        F.col("campaign.version").alias("version"),
    )


def join_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Personalised bill updates with the campaign in force for their bill type."""
    return _campaign_cols(Engine.from_folder(spark, base).join_campaigns())


def join_campaigns_literal(spark: SparkSession, base: str) -> DataFrame:
    """The producer's literal campaign join: campaign type equal to the actor key."""
    return _campaign_cols(Engine.from_folder(spark, base, EngineOptions(campaign_key="actor")).join_campaigns())


def unjoined_bill_updates(spark: SparkSession, base: str) -> DataFrame:
    """Bill updates dropped because no version of their user had arrived yet.

    ``later_user_seq`` is the first user change of that key, all of which
    arrive after the update (a plain per-key minimum, joined back).
    """
    e = Engine.from_folder(spark, base)
    updates = e.headers.select("seq", "bill_key", "actor_key")
    missed = asof_join(updates, F.col("actor_key"), e.user_table.rows, "user", e.chunks, how="anti").drop("user")
    first = e.user_table.rows.groupBy("key").agg(F.min("seq").alias("later_user_seq"))
    return missed.join(first, missed["actor_key"] == first["key"], "left").select(
        "seq", "bill_key", "actor_key", "later_user_seq"
    )


def unmatched_campaign_actions(spark: SparkSession, base: str) -> DataFrame:
    """Personalised bill updates that earn nothing: no campaign of their type in force."""
    e = Engine.from_folder(spark, base)
    ju = e.join_users()
    no_type = ju.where(F.col("type").isNull()).select("seq", "actor_key", "type")
    missed = asof_join(
        ju.where(F.col("type").isNotNull()).select("seq", "actor_key", "type"),
        F.col("type"), e.campaign_join_table.rows, "campaign", e.chunks, how="anti",
    ).select("seq", "actor_key", "type")
    return no_type.unionByName(missed)


def run_rewards(
    spark: SparkSession, base: str, options: EngineOptions = EngineOptions(), target: str | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Run the engine once, write the rewards table and count rows per stage.

    Every message is decoded once, into a table that rewards and rejects are
    taken from.  The counts are Spark observations on the same run (no second pass), in
    place of a log line per row.  Messages that cannot be decoded are written
    with their reason to the folder ``<target>-rejected``.  Returns the written
    table and the counts.
    """
    target = target or job_dir(spark, "rewards")
    folder, raw = job_dir(spark, "decoded"), Inputs(spark, base)

    def decoded(name: str, feeds: tuple[str, ...]) -> DataFrame:
        C.decoded(raw.raws(feeds), C.SHAPE_OF_FEED[feeds[0]]).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    pay, users, camps = tables = (decoded("payments", options.payment_feeds), decoded("users", (S.USER_FEED,)), decoded("campaigns", (S.CAMPAIGN_FEED,)))
    chunks = raw.chunks((*options.payment_feeds, S.USER_FEED, S.CAMPAIGN_FEED), options.chunk_rows, options.split)
    e = Engine(C.payment_changes(pay, dedupe=False), C.user_changes(users), C.campaign_records(camps), options, chunks)
    taps = {s: Observation(s) for s in STAGES}
    one = F.count(F.lit(1)).alias("rows")
    e.tap = lambda stage, df: df.observe(taps[stage], one)
    e.rewards().observe(taps["rewards"], one).write.mode("overwrite").parquet(target)
    counts = {s: int(taps[s].get.get("rows", 0)) for s in STAGES}
    C.quarantine(tables).write.mode("overwrite").parquet(f"{target.rstrip('/')}-rejected")
    return spark.read.parquet(target), counts


def rewards_batch(spark: SparkSession, base: str) -> DataFrame:
    """Whole engine in batch: one reward per bill update that finds a current user and campaign."""
    table, _ = run_rewards(spark, base)
    return table.select(*REWARD_COLS)


def rewards_literal(spark: SparkSession, base: str) -> DataFrame:
    """The engine with the producer's literal behaviour (first payment feed, actor-key campaign join)."""
    return Engine.from_folder(spark, base, LITERAL).rewards()


def stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows through each stage of a batch engine run, recorded alongside the rewards."""
    _, counts = run_rewards(spark, base)
    return spark.createDataFrame([(s, counts[s]) for s in STAGES], "stage string, rows bigint")


def sink_rewards(spark: SparkSession, base: str, target: str | None = None, topic: Topic | None = None) -> DataFrame:
    """Rewards as JSON messages under the actor key, written to a folder (a rerun replaces it).

    With ``topic`` they are sent there too; a rerun with the same ``target``
    sends only those that the topic doesn't hold yet.
    """
    target = (target or job_dir(spark, "sink_rewards")).rstrip("/")
    r = Engine.from_folder(spark, base).rewards()
    write_messages(reward_messages(r), target)
    sent = spark.read.schema("seq bigint, key string, value string").json(target)
    if topic is not None:
        deliver(sent, topic, f"{target}-sending")
    return sent


def rewards_per_campaign(spark: SparkSession, base: str) -> DataFrame:
    """Rewards per campaign and currency: count, total amount and distinct actors."""
    r = Engine.from_folder(spark, base).rewards()
    return r.groupBy("campaign_id", "currency").agg(
        F.count(F.lit(1)).alias("rewards"),
        F.sum("amount").alias("amount_total"),
        F.count_distinct("actor_key").alias("actors"),
    )


def generate_rewards(spark: SparkSession, base: str, rule=constant_rule) -> DataFrame:
    """The reward rule applied to decoded reward-ready records, keeping each record's key."""
    recs = composite_records(spark, base).select("seq", "key", "rec")
    return apply_rule(recs, rule).select("seq", "key", "reward_user_id", "reward_email", "currency", "amount")


def payment_rewards(spark: SparkSession, base: str) -> DataFrame:
    """The engine with single payments as actions: each payment change that finds its payer and a campaign."""
    e = Engine.from_folder(spark, base)
    acts = (
        C.drop_deletes(e.payments_in)
        .select("seq", C.patched("id").alias("payment_id"), C.patched("user_id").alias("_u"),
                C.patched("type").alias("type"))
        .dropDuplicates(["seq"])
        .where(F.col("_u").isNotNull())
        .select("seq", "payment_id", F.col("_u").cast("string").alias("actor_key"), "type")
    )
    ju = asof_join(acts, F.col("actor_key"), e.user_table.rows, "user", e.chunks)
    jc = asof_join(ju.where(F.col("type").isNotNull()), F.col("type"), e.campaign_join_table.rows, "campaign", e.chunks)
    j = jc.select(
        "seq", "payment_id", "actor_key",
        F.col("user.user_id").alias("user_id"), F.col("campaign.campaign_id").alias("campaign_id"),
    )
    return apply_rule(j, constant_rule)


def settle_missed_rewards(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Rewards for bill updates that came before their user or campaign was known.

    The engine drops such updates for good.  Each is joined again at
    ``known_seq``, the position from which both are known; updates whose user
    or campaign never arrives stay out.  The result is written to ``target``.
    """
    target = target or job_dir(spark, "settled_rewards")
    e = Engine.from_folder(spark, base)
    first = lambda table, key, name: table.rows.groupBy(F.col("key").alias(key)).agg(F.min("seq").alias(name))
    known = F.greatest("_user_seq", "_campaign_seq")
    missed = (
        e.headers.select(F.col("seq").alias("update_seq"), "bill_key", "actor_key", "type")
        .join(first(e.user_table, "actor_key", "_user_seq"), "actor_key")
        .join(first(e.campaign_join_table, "type", "_campaign_seq"), "type")
        .where(known > F.col("update_seq"))
        # The as-of joins see what came before ``seq``.
        .select("update_seq", "bill_key", "actor_key", "type", known.alias("known_seq"), (known + 1).alias("seq"))
    )
    ju = asof_join(missed, F.col("actor_key"), e.user_table.rows, "user", e.chunks)
    jc = asof_join(ju, F.col("type"), e.campaign_join_table.rows, "campaign", e.chunks)
    j = jc.select(
        F.col("update_seq").alias("seq"), "bill_key", "actor_key",
        F.col("user.user_id").alias("user_id"), F.col("campaign.campaign_id").alias("campaign_id"), "known_seq",
    )
    apply_rule(j, constant_rule).select(*REWARD_COLS, "known_seq").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def completed_bills(folded: DataFrame) -> DataFrame:
    """Each completed bill at the first change that left it completed.

    ``folded`` has one row per change (:func:`perkflow.operators.bills.fold_lines`).
    ``amount_total`` counts every payment listed by then once, with its latest
    entry; ``bill_currency`` is that of the completing change.
    """
    done = folded.where(F.col("state") == S.STATE_COMPLETED).groupBy("bill_key").agg(
        F.min(F.struct("seq", "pos", "msg_ts", "actor_key", "type", "state",
                       F.col("payment_amount_currency").alias("bill_currency"))).alias("done"))
    entries = folded.select("bill_key", "pos", "payment_id", "payment_amount").join(
        done.select("bill_key", F.col("done.pos").alias("_last")), "bill_key").where(F.col("pos") <= F.col("_last"))
    payment = ["bill_key", "payment_id", F.when(F.col("payment_id").isNull(), F.col("pos")).alias("_unnamed")]
    totals = (entries.groupBy(*payment).agg(F.max(F.struct("pos", "payment_amount")).alias("e"))
              .groupBy("bill_key").agg(F.coalesce(F.sum("e.payment_amount"), F.lit(0.0)).alias("amount_total")))
    return done.select("bill_key", "done.*").join(totals, "bill_key")


def campaign_reward_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rewards computed from the campaign's own terms instead of the fixed reward.

    See :func:`perkflow.operators.rewards.campaign_terms_rule`: a bill that is
    completed inside the campaign's validity window earns once, a percentage
    of its total or a fixed amount, doubled for special users, paid to the actor.
    """
    e = Engine.from_folder(spark, base)
    folded, _ = fold_lines(fold_input(e.payments_in), e.chunks)
    done = completed_bills(materialize_once(folded))
    ju = asof_join(done, F.col("actor_key"), e.user_table.rows, "user", e.chunks)
    j = asof_join(ju.where(F.col("type").isNotNull()), F.col("type"), e.campaign_join_table.rows, "campaign", e.chunks)
    return apply_rule(j, campaign_terms_rule).select(
        "seq", "bill_key", "actor_key", F.col("user.user_id").alias("user_id"),
        F.col("campaign.campaign_id").alias("campaign_id"),
        F.col("campaign.calculation_type").alias("calculation_type"),
        "amount_total", "reward_user_id", "reward_email", "currency", "amount",
    )


def rewards_by_arrival_window(spark: SparkSession, base: str, messages: int = 1000) -> DataFrame:
    """Rewards with update caching: of the updates of a bill within one window, only the last emits.

    A window is ``messages`` messages of all the engine's feeds in arrival
    order, the way a record cache that is flushed at intervals merges updates
    of one key.  ``window_start`` numbers a window's first message, from 1.
    """
    e = Engine.from_folder(spark, base)
    feeds = (*e.options.payment_feeds, S.USER_FEED, S.CAMPAIGN_FEED)
    arrived = numbered(Inputs(spark, base).raws(feeds).select("seq").distinct(), ["seq"])
    start = F.col("position") - F.pmod(F.col("position") - 1, F.lit(messages))
    h = e.headers.select("seq", "bill_key", "actor_key", "type").join(arrived, "seq").withColumn("window_start", start)
    last = h.groupBy("bill_key", "window_start").agg(F.max(F.struct("seq", "actor_key", "type")).alias("h"))
    acts = last.select("bill_key", "window_start", "h.*")
    ju = asof_join(acts, F.col("actor_key"), e.user_table.rows, "user", e.chunks)
    jc = asof_join(ju.where(F.col("type").isNotNull()), F.col("type"), e.campaign_join_table.rows, "campaign", e.chunks)
    j = jc.select(
        "seq", "bill_key", "actor_key", "window_start",
        F.col("user.user_id").alias("user_id"), F.col("campaign.campaign_id").alias("campaign_id"),
    )
    return apply_rule(j, constant_rule)


# Reference SQL (DuckDB): bill headers as-of joined to the user and campaign
# histories (the winner right after each change) on arrival order.
JOIN_ACTORS_SQL = f"""
WITH h AS ({BILL_HEADERS_SQL}), uh AS ({USER_HISTORY_SQL})
SELECT h.seq, h.bill_key, h.actor_key, h.type, uh.winner_seq AS user_winner_seq,
       uh.inserted, uh.is_special, uh.mail
FROM h ASOF JOIN uh ON uh.user_key = h.actor_key AND h.seq > uh.seq
"""

REWARDS_BATCH_SQL = f"""
WITH ja AS ({JOIN_ACTORS_SQL}),
ch AS (SELECT * FROM ({CAMPAIGN_HISTORY_SQL}) c WHERE type_key <> 'null')
SELECT ja.seq, ja.bill_key, ja.actor_key, ja.actor_key AS user_id, ch.campaign_id,
       '123' AS reward_user_id, 'ya@ya.ya' AS reward_email, 'USD' AS currency, 10.0 AS amount
FROM ja ASOF JOIN ch ON ch.type_key = ja.type AND ja.seq > ch.seq
"""

JOIN_CAMPAIGNS_SQL = f"""
WITH ja AS ({JOIN_ACTORS_SQL}),
ch AS (SELECT * FROM ({CAMPAIGN_HISTORY_SQL}) c WHERE type_key <> 'null')
SELECT ja.seq, ja.actor_key, ja.type, ch.winner_seq AS campaign_winner_seq, ch.campaign_id, ch.version
FROM ja ASOF JOIN ch ON ch.type_key = ja.type AND ja.seq > ch.seq
"""

JOIN_CAMPAIGNS_LITERAL_SQL = f"""
WITH ja AS ({JOIN_ACTORS_SQL}),
ch AS (SELECT * FROM ({CAMPAIGN_HISTORY_SQL}) c WHERE type_key <> 'null')
SELECT ja.seq, ja.actor_key, ja.type, ch.winner_seq AS campaign_winner_seq, ch.campaign_id, ch.version
FROM ja ASOF JOIN ch ON ch.type_key = ja.actor_key AND ja.seq > ch.seq
"""

UNJOINED_BILL_UPDATES_SQL = f"""
WITH h AS ({BILL_HEADERS_SQL}), uh AS ({USER_HISTORY_SQL}),
firsts AS (SELECT user_key, min(seq) AS first_seq FROM uh GROUP BY user_key),
m AS (
    SELECT h.seq, h.bill_key, h.actor_key, uh.seq AS matched
    FROM h ASOF LEFT JOIN uh ON uh.user_key = h.actor_key AND h.seq > uh.seq
)
SELECT m.seq, m.bill_key, m.actor_key, firsts.first_seq AS later_user_seq
FROM m LEFT JOIN firsts ON firsts.user_key = m.actor_key
WHERE m.matched IS NULL
"""

UNMATCHED_CAMPAIGN_ACTIONS_SQL = f"""
WITH ja AS ({JOIN_ACTORS_SQL}),
ch AS (SELECT * FROM ({CAMPAIGN_HISTORY_SQL}) c WHERE type_key <> 'null'),
m AS (
    SELECT ja.seq, ja.actor_key, ja.type, ch.seq AS matched
    FROM ja ASOF LEFT JOIN ch ON ch.type_key = ja.type AND ja.seq > ch.seq
)
SELECT seq, actor_key, type FROM m WHERE type IS NULL OR matched IS NULL
"""

REWARDS_PER_CAMPAIGN_SQL = f"""
SELECT campaign_id, currency, count(*) AS rewards, sum(amount) AS amount_total,
       count(DISTINCT actor_key) AS actors
FROM ({REWARDS_BATCH_SQL}) r GROUP BY campaign_id, currency
"""

STAGE_COUNTS_SQL = f"""
SELECT 'bill_updates' AS stage, (SELECT count(*) FROM ({BILL_HEADERS_SQL}) h) AS rows
UNION ALL SELECT 'user_changes', (SELECT count(*) FROM ({USER_HISTORY_SQL}) u)
UNION ALL SELECT 'campaign_records', (SELECT count(*) FROM ({CAMPAIGN_HISTORY_SQL}) c)
UNION ALL SELECT 'rewards', (SELECT count(*) FROM ({REWARDS_BATCH_SQL}) r)
"""

PAYMENT_REWARDS_SQL = f"""
WITH d AS ({DECODE_PAYMENT_CHANGES_SQL}),
a AS (
    SELECT seq, coalesce(after_id, before_id) AS payment_id,
           CAST(coalesce(after_user_id, before_user_id) AS VARCHAR) AS actor_key,
           coalesce(after_type, before_type) AS type
    FROM d WHERE has_after AND coalesce(after_user_id, before_user_id) IS NOT NULL
),
uh AS ({USER_HISTORY_SQL}),
ch AS (SELECT * FROM ({CAMPAIGN_HISTORY_SQL}) c WHERE type_key <> 'null'),
ju AS (SELECT a.* FROM a ASOF JOIN uh ON uh.user_key = a.actor_key AND a.seq > uh.seq)
SELECT ju.seq, ju.payment_id, ju.actor_key, ju.actor_key AS user_id, ch.campaign_id,
       '123' AS reward_user_id, 'ya@ya.ya' AS reward_email, 'USD' AS currency, 10.0 AS amount
FROM ju ASOF JOIN ch ON ch.type_key = ju.type AND ju.seq > ch.seq
"""
