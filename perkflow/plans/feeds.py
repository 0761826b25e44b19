"""Jobs at the JSON edge: decode, quarantine, land, encode and audit raw feeds.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the feed
tables, and returns a DataFrame.  Jobs that must persist output (landing,
de-duplication) write under the session's shared folder and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.functions import decode as D
from perkflow.functions import encode as E
from perkflow.operators import changes as C
from perkflow.operators.chunks import running_max
from perkflow.operators.replay import replay_order as in_replay_order
from perkflow.plans.engine import Inputs
from perkflow.session import job_dir

PAYMENT_CHANGE_COLS = (
    ["feed", "seq", "table_name", "operation_type", "has_before", "has_after"]
    + [f"before_{c}" for c in C.PAYMENT_IMAGE_COLS]
    + [f"after_{c}" for c in C.PAYMENT_IMAGE_COLS]
)


def payment_change_table(spark: SparkSession, base: str, feeds=S.PAYMENT_FEEDS) -> DataFrame:
    return C.payment_changes(Inputs(spark, base).raws(feeds))


def decode_payment_changes(spark: SparkSession, base: str) -> DataFrame:
    """Both payment feeds decoded into typed before/after images; rejects left out."""
    return payment_change_table(spark, base).select(*PAYMENT_CHANGE_COLS)


def decode_user_changes(spark: SparkSession, base: str) -> DataFrame:
    """The user feed decoded into typed before/after user images; rejects left out."""
    return C.user_changes(Inputs(spark, base).raw(S.USER_FEED)).select(
        "seq", "table_name", "operation_type", "before", "after"
    )


def decode_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """The campaign feed decoded into typed campaigns; null messages kept as null."""
    return C.campaign_records(Inputs(spark, base).raw(S.CAMPAIGN_FEED)).select("seq", "campaign")


def composite_records(spark: SparkSession, base: str) -> DataFrame:
    """Decoded reward-ready records, one row per message: seq, key, rec (null for a null message)."""
    raw = Inputs(spark, base).raw(S.REWARDABLE_FEED)
    d = D.decode_frame(raw, D.REWARDABLE).where(F.col("outcome") != F.lit(D.REJECTED))
    return C.distinct_messages(d.select("feed", "seq", "key", "rec"))


def decode_composite(spark: SparkSession, base: str) -> DataFrame:
    """Joined reward-ready records as typed rows, one per message and payment position."""
    recs = composite_records(spark, base)
    bill = F.col("rec.action.action")
    flat = recs.select(
        "seq",
        "key",
        bill.getField("state").alias("state"),
        bill.getField("initiatorId").alias("initiator_id"),
        bill.getField("type").alias("bill_type"),
        F.size(bill.getField("payments")).alias("_n"),
        F.col("rec.action.actor").alias("actor"),
        F.col("rec.campaign").alias("campaign"),
        bill.getField("payments").alias("_payments"),
    )
    exploded = flat.select("*", F.posexplode_outer("_payments").alias("_pos", "_p"))
    return exploded.select(
        "seq",
        F.coalesce(F.col("_pos") + 1, F.lit(0)).cast("int").alias("pos"),
        "key",
        "state",
        "initiator_id",
        "bill_type",
        F.when(F.col("_payments").isNotNull(), F.col("_n")).cast("int").alias("payment_count"),
        "actor",
        "campaign",
        *[F.col("_p").getField(j).alias(f"payment_{c}") for j, c, _ in S.PAYMENT_FIELDS],
    )


def reject_malformed(spark: SparkSession, base: str) -> DataFrame:
    """Every undecodable message of the five feeds with its raw value and a reason."""
    inp = Inputs(spark, base)
    out = None
    for name in S.ALL_FEEDS:
        r = C.rejects(inp.raw(name), C.SHAPE_OF_FEED[name], dedupe=False)
        out = r if out is None else out.unionByName(r)
    return C.distinct_messages(out)


def land_outcomes(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    out = None
    for name in S.ALL_FEEDS:
        r = C.outcomes(inp.raw(name), C.SHAPE_OF_FEED[name], dedupe=False)
        out = r if out is None else out.unionByName(r)
    return C.distinct_messages(out)


def land_feeds(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Ingest the raw feeds: typed tables, a quarantine and one outcome per message.

    Each feed is decoded once with its fixed schema.  Decoded messages go to
    ``<target>/typed/<feed>``, rejects with raw value and reason to
    ``<target>/quarantine``, and every message's outcome to
    ``<target>/outcomes``.  Writes overwrite, so a rerun of the same input
    leaves the tables unchanged.  Returns the outcomes table.
    """
    target = target or job_dir(spark, "land_feeds")
    inp = Inputs(spark, base)
    for name in S.ALL_FEEDS:
        # Copies are dropped before they are decoded, in tasks that don't grow with the feed.
        raw = C.distinct_messages(inp.by_seq(name))
        # One decode per message: persist the decoded batch for the three writes.
        d = D.decode_frame(raw, C.SHAPE_OF_FEED[name]).select(
            "feed", "seq", "key", "value", "msg_ts", "outcome", "reason", "rec"
        )
        d.write.mode("overwrite").parquet(f"{target}/staged/{name}")
        staged = spark.read.parquet(f"{target}/staged/{name}")
        staged.where(F.col("outcome") == F.lit(D.DECODED)).select("seq", "key", "msg_ts", "rec").write.mode(
            "overwrite"
        ).parquet(f"{target}/typed/{name}")
        staged.select("seq", "outcome", "reason").write.mode("overwrite").parquet(
            f"{target}/outcomes/feed={name}"
        )
        staged.where(F.col("outcome") == F.lit(D.REJECTED)).select("seq", "value", "reason").write.mode(
            "overwrite"
        ).parquet(f"{target}/quarantine/feed={name}")
    return spark.read.parquet(f"{target}/outcomes").select("feed", "seq", "outcome", "reason")


def dedupe_landing_copies(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Each feed with landing copies removed (one row per seq) and a copy count.

    Writes the deduplicated feeds to ``<target>/<feed>`` and returns them.
    """
    target = target or job_dir(spark, "dedupe_landing_copies")
    inp = Inputs(spark, base)
    cols = ["key", "value", "topic_partition", "topic_offset", "msg_ts"]
    for name in S.ALL_FEEDS:
        d = inp.raw(name).groupBy("feed", "seq").agg(
            *[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")
        )
        d.write.mode("overwrite").parquet(f"{target}/{name}")
    out = None
    for name in S.ALL_FEEDS:
        r = spark.read.parquet(f"{target}/{name}")
        out = r if out is None else out.unionByName(r)
    return out.select("feed", "seq", *cols, "copies")


def redelivered_messages(spark: SparkSession, base: str) -> DataFrame:
    """Message bodies delivered under two or more arrival positions, per feed."""
    raw = Inputs(spark, base).raws(S.ALL_FEEDS).where(F.col("value").isNotNull())
    # Landing copies share seq: count distinct positions, not rows.
    return (
        raw.groupBy("feed", "value")
        .agg(F.count_distinct("seq").alias("deliveries"), F.min("seq").alias("first_seq"),
             F.max("seq").alias("last_seq"))
        .where(F.col("deliveries") >= 2)
    )


def late_messages(spark: SparkSession, base: str, threshold_s: int = 3600, chunk_rows: int = 4_000_000) -> DataFrame:
    """Messages whose producer timestamp lags more than ``threshold_s`` behind earlier ones of the feed.

    A running max of ``msg_ts`` per feed in arrival order.  A feed is one hot
    key, so the scan runs over seq chunks in parallel.
    """
    inp = Inputs(spark, base)
    raw = inp.raws(S.ALL_FEEDS).select("feed", "seq", F.unix_micros("msg_ts").alias("ts"))
    raw = raw.dropDuplicates(["feed", "seq"])
    chunks = inp.chunks(S.ALL_FEEDS, chunk_rows)
    r = running_max(raw, "feed", "ts", "prev_max", chunks, strict=True)
    lag = F.col("prev_max") - F.col("ts")
    return r.where(lag > F.lit(threshold_s * 1_000_000)).select(
        "feed", "seq", F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_s")
    )


def replay_order(spark: SparkSession, base: str) -> DataFrame:
    """One processing order of all change messages, from log positions and producer times alone.

    The next message always comes from the partition whose next one is the
    earliest, so a replay into an empty system needs no arrival numbers.
    """
    raw = Inputs(spark, base).raws((*S.PAYMENT_FEEDS, S.USER_FEED, S.CAMPAIGN_FEED))
    messages = raw.select("feed", "seq", "topic_partition", "topic_offset", "msg_ts").dropDuplicates(["feed", "seq"])
    return in_replay_order(messages, tie="seq").select("feed", "seq", "position")


def encode_users(spark: SparkSession, base: str) -> DataFrame:
    """User after images as JSON messages keyed by user id, with the derived mapping key."""
    img = C.after_image(C.user_changes(Inputs(spark, base).raw(S.USER_FEED)))
    return img.select("seq", F.col("user_id").alias("key"), E.user_json(F.col("user_id"), F.col("inserted"),
                                                                      F.col("is_special"), F.col("mail")).alias("value"))


def encode_payment_changes(spark: SparkSession, base: str) -> DataFrame:
    """Typed payment change envelopes back to JSON, with derived fields and explicit nulls."""
    ch = payment_change_table(spark, base).where(~F.col("null_message"))
    return ch.select("feed", "seq", E.payment_change_json().alias("value"))


def encode_composite(spark: SparkSession, base: str) -> DataFrame:
    """Joined records back to nested JSON, with derived bill and user fields and no type tags."""
    recs = composite_records(spark, base)
    return recs.select("seq", "key", E.composite_json(F.col("rec")).alias("value"))



# Reference SQL (DuckDB, feeds registered as views under their names) for the
# jobs above that work on raw messages; tests compare the jobs with it.

ALL_MESSAGES_SQL = """
    SELECT 'payment_feed' AS feed, * FROM payment_feed
    UNION ALL SELECT 'legacy_payment_feed', * FROM legacy_payment_feed
    UNION ALL SELECT 'user_feed', * FROM user_feed
    UNION ALL SELECT 'campaign_feed', * FROM campaign_feed
    UNION ALL SELECT 'rewardable_feed', * FROM rewardable_feed
"""

REDELIVERED_MESSAGES_SQL = f"""
SELECT feed, value, count(DISTINCT seq) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq
FROM ({ALL_MESSAGES_SQL}) m
WHERE value IS NOT NULL
GROUP BY feed, value
HAVING count(DISTINCT seq) >= 2
"""

DEDUPE_LANDING_COPIES_SQL = f"""
SELECT feed, seq, any_value(key) AS key, any_value(value) AS value,
       any_value(topic_partition) AS topic_partition, any_value(topic_offset) AS topic_offset,
       any_value(msg_ts) AS msg_ts, count(*) AS copies
FROM ({ALL_MESSAGES_SQL}) m
GROUP BY feed, seq
"""

REPLAY_ORDER_SQL = f"""
WITH m AS (SELECT feed, seq, any_value(topic_partition) AS p, any_value(topic_offset) AS o, any_value(msg_ts) AS ts
           FROM ({ALL_MESSAGES_SQL}) a WHERE feed <> 'rewardable_feed' GROUP BY feed, seq),
d AS (SELECT *, max(ts) OVER (PARTITION BY feed, p ORDER BY o, seq ROWS UNBOUNDED PRECEDING) AS due FROM m)
SELECT feed, seq, row_number() OVER (ORDER BY due, feed, p, o, seq) AS position FROM d
"""

LATE_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT feed, seq, epoch_us(msg_ts) AS ts FROM ({ALL_MESSAGES_SQL}) a),
l AS (
    SELECT feed, seq, ts,
           max(ts) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM m
)
SELECT feed, seq, CAST(floor((prev - ts) / 1000000) AS BIGINT) AS lag_s
FROM l
WHERE prev - ts > CAST(3600000000 AS BIGINT)
"""


def _payment_field_sql(img: str, json_name: str, kind: str) -> tuple[str, str]:
    """DuckDB (check, value) expressions for one payment field of one image."""
    path = f"'$.{img}.{json_name}'"
    t = f"coalesce(json_type(value, {path}), 'NULL')"
    s = f"json_extract_string(value, {path})"
    if kind == S.LONG:
        ok = (f"({t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT', 'VARCHAR') "
              f"AND regexp_full_match({s}, '-?[0-9]+') AND TRY_CAST({s} AS BIGINT) IS NOT NULL))")
        return ok, f"CAST({s} AS BIGINT)"
    if kind == S.DOUBLE:
        ok = (f"({t} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR ({t} = 'VARCHAR' AND "
              f"regexp_full_match({s}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')))")
        return ok, f"CAST({s} AS DOUBLE)"
    if kind == S.BOOLEAN:
        return f"({t} IN ('NULL', 'BOOLEAN') OR ({t} = 'VARCHAR' AND {s} IN ('true', 'false')))", f"({s} = 'true')"
    return f"({t} NOT IN ('OBJECT', 'ARRAY'))", s


def _payment_changes_sql() -> str:
    checks, cols = [], []
    for img in ("before", "after"):
        checks.append(f"coalesce(json_type(value, '$.{img}'), 'NULL') IN ('NULL', 'OBJECT')")
        for j, c, kind in S.PAYMENT_FIELDS:
            ok, val = _payment_field_sql(img, j, kind)
            checks.append(ok)
            cols.append(f"CASE WHEN json_type(value, '$.{img}') = 'OBJECT' THEN {val} END AS {img}_{c}")
    for j in ("tableName", "operationType"):
        checks.append(f"coalesce(json_type(value, '$.{j}'), 'NULL') NOT IN ('OBJECT', 'ARRAY')")
    return f"""
WITH msgs AS (
    SELECT 'payment_feed' AS feed, seq, any_value(value) AS value FROM payment_feed GROUP BY seq
    UNION ALL
    SELECT 'legacy_payment_feed', seq, any_value(value) FROM legacy_payment_feed GROUP BY seq
),
kinds AS (
    SELECT feed, seq, CASE WHEN json_valid(raw) THEN raw END AS value,
        CASE WHEN raw IS NULL OR trim(raw, ' \t\n\r') = 'null' THEN 'null'
             WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN 'object'
             ELSE 'rejected' END AS kind
    FROM (SELECT feed, seq, value AS raw FROM msgs) m
)
SELECT feed, seq,
    CASE WHEN kind = 'object' THEN json_extract_string(value, '$.tableName') END AS table_name,
    CASE WHEN kind = 'object' THEN json_extract_string(value, '$.operationType') END AS operation_type,
    coalesce(kind = 'object' AND json_type(value, '$.before') = 'OBJECT', false) AS has_before,
    coalesce(kind = 'object' AND json_type(value, '$.after') = 'OBJECT', false) AS has_after,
    {", ".join(cols)}
FROM kinds
WHERE kind = 'null' OR (kind = 'object' AND {" AND ".join(checks)})
"""


# Decoded payment changes of both payment feeds (DuckDB), one row per message.
DECODE_PAYMENT_CHANGES_SQL = _payment_changes_sql()
