"""Jobs on payment changes and bills: per-change operators, the fold and bill audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.functions.decode import REJECTED
from perkflow.functions.keys import key_text
from perkflow.operators import changes as C
from perkflow.operators.chunks import running_max
from perkflow.plans.engine import Engine, EngineOptions, Inputs
from perkflow.plans.feeds import DECODE_PAYMENT_CHANGES_SQL, payment_change_table
from perkflow.session import job_dir


def drop_deletes(spark: SparkSession, base: str) -> DataFrame:
    """Payment and user changes that carry an after image: feed, seq, operation_type."""
    pay = C.drop_deletes(payment_change_table(spark, base)).select("feed", "seq", "operation_type")
    users = C.drop_deletes(C.user_changes(Inputs(spark, base).raw(S.USER_FEED))).select(
        "feed", "seq", "operation_type"
    )
    return pay.unionByName(users)


def patch_images(spark: SparkSession, base: str) -> DataFrame:
    """Partial updates repaired: each null after field filled from the before image."""
    return C.patch_images(payment_change_table(spark, base))


def bill_status(spark: SparkSession, base: str) -> DataFrame:
    """State and completed flag of every opening payment change."""
    return C.bill_status(payment_change_table(spark, base))


def rejected_fold_rows(spark: SparkSession, base: str) -> DataFrame:
    """Payment changes the fold sets aside: no opening flag, or an opening change without payer."""
    return C.fold_rejects(payment_change_table(spark, base))


def merge_sources(spark: SparkSession, base: str) -> DataFrame:
    """All inputs of the action role as one stream of payment changes, duplicates kept."""
    return C.drop_deletes(payment_change_table(spark, base)).select(
        "feed", "seq", key_text(F.col("after_bill_id")).alias("bill_key")
    )


def bill_history(spark: SparkSession, base: str) -> DataFrame:
    """The whole bill after every payment change, one row per change and payment position."""
    return Engine.from_folder(spark, base).bill_history()


def bills(spark: SparkSession, base: str) -> DataFrame:
    """Current bills with their full payment lists, change counts and last change."""
    return Engine.from_folder(spark, base).bills()


def rekey_by_actor(spark: SparkSession, base: str) -> DataFrame:
    """Every bill update keyed by its actor: the initiator id as text."""
    return Engine.from_folder(spark, base).headers.select("seq", "bill_key", "actor_key")


def null_bill_key_changes(spark: SparkSession, base: str) -> DataFrame:
    """Payment changes that pile into the shared ``"null"`` bill (no bill id in the raw after image)."""
    return Engine.from_folder(spark, base).bill_lines().where(F.col("bill_key") == F.lit("null")).select(
        "seq", F.col("payment_id"), F.col("payment_user_id").alias("user_id")
    )


def _top20(counts: DataFrame, key: str, n: str) -> DataFrame:
    top = counts.orderBy(F.col(n).desc(), F.col(key).asc()).limit(20)
    w = Window.orderBy(F.col(n).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, n)


def hot_bill_keys(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 bill keys by number of changes: where the fold's skew is."""
    h = Engine.from_folder(spark, base).fold_rows.select("bill_key", "seq").distinct()
    return _top20(h.groupBy("bill_key").agg(F.count(F.lit(1)).alias("changes")), "bill_key", "changes")


def hot_actor_keys(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 actor keys by number of bill updates: where the user join's skew is."""
    h = Engine.from_folder(spark, base).headers
    return _top20(h.groupBy("actor_key").agg(F.count(F.lit(1)).alias("updates")), "actor_key", "updates")


def reopened_bills(spark: SparkSession, base: str) -> DataFrame:
    """Bills completed and later reopened by another opening change."""
    h = Engine.from_folder(spark, base).headers
    first_done = h.where(F.col("state") == 3).groupBy("bill_key").agg(F.min("seq").alias("completed_seq"))
    reopened = (
        h.where(F.col("state") == 2)
        .select("bill_key", "seq")
        .join(first_done, "bill_key")
        .where(F.col("seq") > F.col("completed_seq"))
        .groupBy("bill_key", "completed_seq")
        .agg(F.min("seq").alias("reopened_seq"))
    )
    return reopened.select("bill_key", "completed_seq", "reopened_seq")


def duplicate_payment_entries(spark: SparkSession, base: str) -> DataFrame:
    """Payments listed more than once in a bill (updates and redeliveries append)."""
    p = Engine.from_folder(spark, base).bill_payments
    return (
        p.where(F.col("payment_id").isNotNull())
        .groupBy("bill_key", "payment_id")
        .agg(F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") >= 2)
    )


def _bill_sizes(spark: SparkSession, base: str) -> DataFrame:
    e = Engine.from_folder(spark, base)
    return e.headers.groupBy("bill_key").agg(
        F.max("pos").alias("n"), F.max_by(F.struct("initiator_id", "type"), "seq").alias("h")
    )


def decoded_texts(raw: DataFrame) -> DataFrame:
    """Decoded payment messages with a hash of their text, by which redeliveries are known."""
    return C.decoded(raw.withColumn("text_hash", F.sha2("value", 256)), C.SHAPE_OF_FEED[S.PAYMENT_FEEDS[0]])


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Good messages without redeliveries, which have the text of an earlier message of their feed.

    ``messages`` are raw, or decoded by :func:`decoded_texts`.
    """
    decoded = messages if "text_hash" in messages.columns else decoded_texts(messages)
    good = decoded.where(F.col("text_hash").isNotNull() & (F.col("outcome") != F.lit(REJECTED)))
    return good.groupBy("feed", "text_hash").agg(
        F.min_by(F.struct("seq", "key", "msg_ts", "outcome", "rec"), "seq").alias("m")).select("feed", "m.*")


def current_payments(decoded: DataFrame) -> DataFrame:
    """The payments table behind a change feed: partial updates merged, deletes applied.

    Redeliveries are ignored, so that they cannot bring back an old state.
    Each field has the last value that is not null, of the changes after the
    payment's last deletion.
    """
    changes = C.payment_changes(first_deliveries(decoded), dedupe=False)
    deleted = changes.where("has_before and not has_after").groupBy("feed", F.col("before_id").alias("id")).agg(
        F.max("seq").alias("_deleted"))
    written = C.drop_deletes(changes).select("feed", "seq", *[C.patched(c).alias(c) for c in C.PAYMENT_IMAGE_COLS])
    fields = [c for c in C.PAYMENT_IMAGE_COLS if c != "id"]
    return (
        written.where(F.col("id").isNotNull()).join(deleted, ["feed", "id"], "left")
        .where(F.col("_deleted").isNull() | (F.col("seq") > F.col("_deleted")))
        .groupBy("feed", "id")
        .agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in fields], F.max("seq").alias("last_seq"))
    )


def replicate_payments(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the current payments of both feeds, and beside them the messages that cannot be decoded."""
    target = target or job_dir(spark, "payments")
    folder = job_dir(spark, "decoded")
    decoded_texts(Inputs(spark, base).raws(S.PAYMENT_FEEDS)).write.parquet(folder)
    table = spark.read.parquet(folder)
    current_payments(table).write.mode("overwrite").parquet(f"{target}/current")
    C.quarantine([table]).write.mode("overwrite").parquet(f"{target}/rejected")
    return spark.read.parquet(f"{target}/current")


def bill_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distribution of payments per bill (median, 90th, 99th percentile, max)."""
    sizes = _bill_sizes(spark, base)
    qs = [0.5, 0.9, 0.99]
    agg = sizes.agg(F.percentile_approx("n", qs, 10000).alias("p"), F.max("n").alias("mx"))
    rows = F.array(
        *[F.struct(F.lit(q).alias("q"), F.col("p")[i].alias("size")) for i, q in enumerate(qs)],
        F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("size")),
    )
    return agg.select(F.inline(rows)).select(F.col("q").cast("double"), F.col("size").cast("bigint"))


def approx_distinct_payers_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct initiating payers per bill type (HyperLogLog, about 1% error)."""
    sizes = _bill_sizes(spark, base).where(F.col("h.type").isNotNull())
    return sizes.groupBy(F.col("h.type").alias("type")).agg(
        F.approx_count_distinct("h.initiator_id", 0.01).cast("double").alias("payers_est"),
        F.count(F.lit(1)).alias("bills"),
    )


def late_payment_events(
    spark: SparkSession, base: str, threshold_s: int = 3600, options: EngineOptions = EngineOptions()
) -> DataFrame:
    """Payment changes whose event time lags far behind event times already seen in their feed."""
    ch = C.drop_deletes(payment_change_table(spark, base)).select(
        "feed", "seq", C.patched("insertion_time").alias("insertion_time")
    )
    chunks = Inputs(spark, base).chunks(S.PAYMENT_FEEDS, options.chunk_rows)
    r = running_max(ch, "feed", "insertion_time", "prev_max", chunks, strict=True)
    late = F.col("prev_max") - F.col("insertion_time")
    return r.where(F.col("insertion_time").isNotNull() & (late > F.lit(threshold_s))).select(
        "feed", "seq", "insertion_time", late.alias("lateness_s")
    )



# Reference SQL (DuckDB) for the per-change jobs above, over the decoded changes.
PATCH_IMAGES_SQL = f"""
WITH d AS ({DECODE_PAYMENT_CHANGES_SQL})
SELECT feed, seq, {", ".join(f"coalesce(after_{c}, before_{c}) AS {c}" for c in C.PAYMENT_IMAGE_COLS)}
FROM d WHERE has_after
"""

BILL_STATUS_SQL = f"""
WITH d AS ({DECODE_PAYMENT_CHANGES_SQL})
SELECT feed, seq, after_status AS status,
       CASE WHEN after_status = 'completed' THEN 3 ELSE 2 END AS state,
       coalesce(after_status = 'completed', false) AS completed
FROM d WHERE has_after AND after_is_first
"""

REJECTED_FOLD_ROWS_SQL = f"""
WITH d AS ({DECODE_PAYMENT_CHANGES_SQL})
SELECT feed, seq, coalesce(CAST(after_bill_id AS VARCHAR), 'null') AS bill_key,
       CASE WHEN after_is_first IS NULL THEN 'missing_is_first' ELSE 'first_without_user' END AS reason
FROM d
WHERE has_after AND (after_is_first IS NULL OR (after_is_first AND after_user_id IS NULL))
"""

MERGE_SOURCES_SQL = f"""
WITH d AS ({DECODE_PAYMENT_CHANGES_SQL})
SELECT feed, seq, coalesce(CAST(after_bill_id AS VARCHAR), 'null') AS bill_key FROM d WHERE has_after
"""

# Bill headers after every foldable change (DuckDB): the epoch is the number
# of opening changes so far; type and state come from the epoch's opening
# change, the initiator is the epoch's first non-zero payer.
BILL_HEADERS_SQL = f"""
WITH d AS ({DECODE_PAYMENT_CHANGES_SQL}),
f AS (
    SELECT seq, coalesce(CAST(after_bill_id AS VARCHAR), 'null') AS bill_key, after_is_first AS f,
           after_user_id AS u, after_type AS t, CASE WHEN after_status = 'completed' THEN 3 ELSE 2 END AS st
    FROM d
    WHERE has_after AND after_is_first IS NOT NULL AND NOT (after_is_first AND after_user_id IS NULL)
),
e AS (
    SELECT *, sum(CASE WHEN f THEN 1 ELSE 0 END) OVER (PARTITION BY bill_key ORDER BY seq
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS epoch,
              row_number() OVER (PARTITION BY bill_key ORDER BY seq) AS pos
    FROM f
)
SELECT seq, bill_key, pos,
    coalesce(first(CASE WHEN u <> 0 THEN u END IGNORE NULLS) OVER w, 0) AS initiator_id,
    CAST(coalesce(first(CASE WHEN u <> 0 THEN u END IGNORE NULLS) OVER w, 0) AS VARCHAR) AS actor_key,
    CASE WHEN epoch > 0 THEN first(t) OVER w END AS type,
    CASE WHEN epoch > 0 THEN first(st) OVER w ELSE 0 END AS state
FROM e
WINDOW w AS (PARTITION BY bill_key, epoch ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

REKEY_BY_ACTOR_SQL = f"SELECT seq, bill_key, actor_key FROM ({BILL_HEADERS_SQL}) h"

# Payment lines (DuckDB): the patched payment of every foldable change, at its
# position in the bill.
BILL_LINES_SQL = f"""
WITH d AS ({DECODE_PAYMENT_CHANGES_SQL})
SELECT seq, coalesce(CAST(after_bill_id AS VARCHAR), 'null') AS bill_key,
       row_number() OVER (PARTITION BY coalesce(CAST(after_bill_id AS VARCHAR), 'null') ORDER BY seq) AS pos,
       {", ".join(f"coalesce(after_{c}, before_{c}) AS payment_{c}" for c in C.PAYMENT_IMAGE_COLS)}
FROM d
WHERE has_after AND after_is_first IS NOT NULL AND NOT (after_is_first AND after_user_id IS NULL)
"""

BILL_HISTORY_SQL = f"""
WITH h AS ({BILL_HEADERS_SQL}), l AS ({BILL_LINES_SQL})
SELECT h.seq, CAST(l.pos AS INTEGER) AS pos, h.bill_key, h.actor_key, h.initiator_id, h.type, h.state,
       {", ".join(f"l.payment_{c}" for c in C.PAYMENT_IMAGE_COLS)}
FROM h JOIN l ON l.bill_key = h.bill_key AND l.pos <= h.pos
"""

BILLS_SQL = f"""
WITH h AS ({BILL_HEADERS_SQL}), l AS ({BILL_LINES_SQL}),
last AS (
    SELECT bill_key, max(seq) AS last_seq, count(*) AS changes FROM h GROUP BY bill_key
)
SELECT l.bill_key, CAST(l.pos AS INTEGER) AS pos, h.initiator_id, h.type, h.state,
       {", ".join(f"l.payment_{c}" for c in C.PAYMENT_IMAGE_COLS)}, last.changes, last.last_seq
FROM last JOIN h ON h.seq = last.last_seq JOIN l ON l.bill_key = last.bill_key
"""

HOT_BILL_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY changes DESC, bill_key) AS INTEGER) AS rank, bill_key, changes
FROM (SELECT bill_key, count(*) AS changes FROM ({BILL_HEADERS_SQL}) h GROUP BY bill_key) c
ORDER BY changes DESC, bill_key LIMIT 20
"""

HOT_ACTOR_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY updates DESC, actor_key) AS INTEGER) AS rank, actor_key, updates
FROM (SELECT actor_key, count(*) AS updates FROM ({BILL_HEADERS_SQL}) h GROUP BY actor_key) c
ORDER BY updates DESC, actor_key LIMIT 20
"""

REOPENED_BILLS_SQL = f"""
WITH h AS ({BILL_HEADERS_SQL}),
done AS (SELECT bill_key, min(seq) AS completed_seq FROM h WHERE state = 3 GROUP BY bill_key)
SELECT done.bill_key, done.completed_seq, min(h.seq) AS reopened_seq
FROM done JOIN h ON h.bill_key = done.bill_key AND h.state = 2 AND h.seq > done.completed_seq
GROUP BY done.bill_key, done.completed_seq
"""

DUPLICATE_PAYMENT_ENTRIES_SQL = f"""
SELECT bill_key, payment_id, count(*) AS entries FROM ({BILL_LINES_SQL}) l
WHERE payment_id IS NOT NULL GROUP BY bill_key, payment_id HAVING count(*) >= 2
"""

NULL_BILL_KEY_CHANGES_SQL = f"""
SELECT seq, payment_id, payment_user_id AS user_id FROM ({BILL_LINES_SQL}) l WHERE bill_key = 'null'
"""

LATE_PAYMENT_EVENTS_SQL = f"""
WITH d AS ({DECODE_PAYMENT_CHANGES_SQL}),
t AS (
    SELECT feed, seq, coalesce(after_insertion_time, before_insertion_time) AS insertion_time
    FROM d WHERE has_after
),
r AS (
    SELECT *, max(insertion_time) OVER (PARTITION BY feed ORDER BY seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM t
)
SELECT feed, seq, insertion_time, prev_max - insertion_time AS lateness_s
FROM r WHERE insertion_time IS NOT NULL AND prev_max - insertion_time > 3600
"""
