"""Jobs on the versioned lookup tables: users per id and campaigns per type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.operators import changes as C
from perkflow.operators import versions as V
from perkflow.operators.components import components
from perkflow.functions.keys import key_text
from perkflow.operators.chunks import SeqChunks
from perkflow.plans.engine import Inputs
from perkflow.plans.feeds import DECODE_PAYMENT_CHANGES_SQL

CHUNK_ROWS = 4_000_000


def _users(spark: SparkSession, base: str) -> tuple[V.Versioned, SeqChunks]:
    inp = Inputs(spark, base)
    v = V.user_versions(C.user_changes(inp.raw(S.USER_FEED)))
    return v, inp.chunks((S.USER_FEED,), CHUNK_ROWS)


def _campaigns(spark: SparkSession, base: str) -> tuple[V.Versioned, SeqChunks]:
    inp = Inputs(spark, base)
    v = V.campaign_versions(C.campaign_records(inp.raw(S.CAMPAIGN_FEED)))
    return v, inp.chunks((S.CAMPAIGN_FEED,), CHUNK_ROWS)


def after_image(spark: SparkSession, base: str) -> DataFrame:
    """Surviving user changes as flat user columns."""
    return C.after_image(C.user_changes(Inputs(spark, base).raw(S.USER_FEED)))


def key_by(spark: SparkSession, base: str) -> DataFrame:
    """Grouping key as text of every surviving change of the payment, user and campaign feeds."""
    inp = Inputs(spark, base)
    return C.key_by(
        C.payment_changes(inp.raws(S.PAYMENT_FEEDS)),
        C.user_changes(inp.raw(S.USER_FEED)),
        C.campaign_records(inp.raw(S.CAMPAIGN_FEED)),
    )


def latest_users(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of every user."""
    v, _ = _users(spark, base)
    return V.latest(v).select(
        F.col("key").alias("user_key"), "winner_seq", "inserted", "is_special", "mail"
    )


CAMPAIGN_OUT = ["campaign_id", "version", "from_ts", "to_ts", "calculation_base", "calculation_type"]


def latest_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Latest campaign of every campaign type."""
    v, _ = _campaigns(spark, base)
    return V.latest(v).select(F.col("key").alias("type_key"), "winner_seq", *CAMPAIGN_OUT)


def user_history(spark: SparkSession, base: str) -> DataFrame:
    """The winning version of a user right after each of its changes."""
    v, chunks = _users(spark, base)
    h = V.history_table(v, V.history(v, chunks))
    return h.select("seq", F.col("key").alias("user_key"), "winner_seq", "inserted", "is_special", "mail")


def campaign_history(spark: SparkSession, base: str) -> DataFrame:
    """The winning campaign of a type right after each campaign record."""
    v, chunks = _campaigns(spark, base)
    h = V.history_table(v, V.history(v, chunks))
    return h.select("seq", F.col("key").alias("type_key"), "winner_seq", *CAMPAIGN_OUT)


def user_validity(spark: SparkSession, base: str) -> DataFrame:
    """Which version of each user was in force between which arrival positions."""
    v, chunks = _users(spark, base)
    r = V.validity(v, V.history(v, chunks), chunks)
    return r.select(F.col("key").alias("user_key"), "valid_from_seq", "valid_to_seq", "winner_seq",
                    "inserted", "is_special", "mail")


def campaign_validity(spark: SparkSession, base: str) -> DataFrame:
    """Which campaign was in force for each type between which arrival positions."""
    v, chunks = _campaigns(spark, base)
    r = V.validity(v, V.history(v, chunks), chunks)
    return r.select(F.col("key").alias("type_key"), "valid_from_seq", "valid_to_seq", "winner_seq",
                    "campaign_id", "version")


def stale_changes(spark: SparkSession, base: str) -> DataFrame:
    """User changes and campaign records that arrived late with an older version."""
    out = []
    for feed, (v, chunks) in ((S.USER_FEED, _users(spark, base)), (S.CAMPAIGN_FEED, _campaigns(spark, base))):
        out.append(V.stale(V.history(v, chunks)).select(F.lit(feed).alias("feed"), "seq", "key", "version",
                                                         "winner_version"))
    return out[0].unionByName(out[1])


def version_ties(spark: SparkSession, base: str) -> DataFrame:
    """Changes that replace an equal-version winner only by arriving later."""
    out = []
    for feed, (v, chunks) in ((S.USER_FEED, _users(spark, base)), (S.CAMPAIGN_FEED, _campaigns(spark, base))):
        out.append(V.ties(V.history(v, chunks)).select(F.lit(feed).alias("feed"), "seq", "key", "version",
                                                        "replaced_seq"))
    return out[0].unionByName(out[1])


def stream_to_table_batch(spark: SparkSession, base: str) -> DataFrame:
    """Keyed feeds compacted to tables: per key the last message wins, a tombstone deletes."""
    inp = Inputs(spark, base)
    out = None
    for name in ("payment_feed", S.USER_FEED, S.CAMPAIGN_FEED):
        r = compact_keyed(inp.raw(name))
        out = r if out is None else out.unionByName(r)
    return out


def compact_keyed(raw: DataFrame) -> DataFrame:
    """Last message per non-null key (max seq); keys whose last message is a tombstone drop out."""
    last = raw.where(F.col("key").isNotNull()).groupBy("feed", "key").agg(
        F.max_by(F.struct("seq", "value"), "seq").alias("m")
    )
    return last.where(F.col("m.value").isNotNull()).select("feed", "key", F.col("m.seq").alias("seq"),
                                                           F.col("m.value").alias("value"))


def mail_identity(mail):
    """Mail text for matching accounts: outer white space trimmed, Unicode case folded.

    Upper case and back brings together what case folding does, but for three
    letters: sharp s and final sigma remain, and the dotless i, which folding
    keeps apart from i, is set aside as a character that no text holds.  (Without
    a step in between, the optimizer would leave out the upper case.)
    """
    t = F.translate(F.regexp_replace(mail, r"(?U)^\s+|\s+$", ""), "ı", "\uffff")
    return F.regexp_replace(F.regexp_replace(F.lower(F.translate(F.upper(t), "\uffff", "ı")), "ß", "ss"), "ς", "σ")


def shared_mail_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts linked by a shared mail address, directly or through a chain.

    One row per user key in a group of two or more; ``group`` is the group's
    smallest key and ``size`` its number of keys.
    """
    img = C.after_image(C.user_changes(Inputs(spark, base).raw(S.USER_FEED)))
    edges = img.select(key_text(F.col("user_id")).alias("node"), mail_identity(F.col("mail")).alias("via"))
    labels = components(edges)
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    return labels.join(sized, "label").select(
        F.col("node").alias("user_key"), F.col("label").alias("group"), "size"
    )


# Reference SQL (DuckDB, feeds registered as views under their names); tests
# compare the jobs above with it.

STREAM_TO_TABLE_SQL = """
WITH m AS (
    SELECT DISTINCT 'payment_feed' AS feed, seq, key, value FROM payment_feed
    UNION ALL SELECT DISTINCT 'user_feed', seq, key, value FROM user_feed
    UNION ALL SELECT DISTINCT 'campaign_feed', seq, key, value FROM campaign_feed
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, key ORDER BY seq DESC) AS rn
    FROM m WHERE key IS NOT NULL
)
SELECT feed, key, seq, value FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""

# Decoded user after images: messages that are JSON objects whose images are
# objects or null and whose four known fields hold acceptable values.
USER_IMAGES_SQL = """
WITH msgs AS (
    SELECT seq, CASE WHEN json_valid(v) THEN v END AS value
    FROM (SELECT seq, any_value(value) AS v FROM user_feed GROUP BY seq) m
),
typed AS (
    SELECT seq, value,
        json_type(value, '$.before') AS tb, json_type(value, '$.after') AS ta,
        json_type(value, '$.before.id') AS b_id, json_type(value, '$.after.id') AS a_id,
        json_type(value, '$.before.inserted') AS b_ins, json_type(value, '$.after.inserted') AS a_ins,
        json_extract_string(value, '$.before.inserted') AS b_ins_s,
        json_extract_string(value, '$.after.inserted') AS a_ins_s,
        json_type(value, '$.before.isSpecial') AS b_sp, json_type(value, '$.after.isSpecial') AS a_sp,
        json_extract_string(value, '$.before.isSpecial') AS b_sp_s,
        json_extract_string(value, '$.after.isSpecial') AS a_sp_s,
        json_type(value, '$.before.mail') AS b_mail, json_type(value, '$.after.mail') AS a_mail,
        json_type(value, '$.tableName') AS t_tn, json_type(value, '$.operationType') AS t_op
    FROM msgs
    WHERE value IS NOT NULL AND trim(value, ' \t\n\r') <> 'null'
      AND json_valid(value) AND json_type(value) = 'OBJECT'
),
ok AS (
    SELECT * FROM typed
    WHERE coalesce(tb, 'NULL') IN ('NULL', 'OBJECT') AND coalesce(ta, 'NULL') IN ('NULL', 'OBJECT')
      AND coalesce(t_tn, 'NULL') NOT IN ('OBJECT', 'ARRAY') AND coalesce(t_op, 'NULL') NOT IN ('OBJECT', 'ARRAY')
      AND coalesce(b_id, 'NULL') NOT IN ('OBJECT', 'ARRAY') AND coalesce(a_id, 'NULL') NOT IN ('OBJECT', 'ARRAY')
      AND coalesce(b_mail, 'NULL') NOT IN ('OBJECT', 'ARRAY') AND coalesce(a_mail, 'NULL') NOT IN ('OBJECT', 'ARRAY')
      AND (coalesce(b_ins, 'NULL') = 'NULL'
           OR (b_ins IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(b_ins_s, '-?[0-9]+')
               AND TRY_CAST(b_ins_s AS BIGINT) IS NOT NULL))
      AND (coalesce(a_ins, 'NULL') = 'NULL'
           OR (a_ins IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(a_ins_s, '-?[0-9]+')
               AND TRY_CAST(a_ins_s AS BIGINT) IS NOT NULL))
      AND (coalesce(b_sp, 'NULL') IN ('NULL', 'BOOLEAN') OR (b_sp = 'VARCHAR' AND b_sp_s IN ('true', 'false')))
      AND (coalesce(a_sp, 'NULL') IN ('NULL', 'BOOLEAN') OR (a_sp = 'VARCHAR' AND a_sp_s IN ('true', 'false')))
)
SELECT seq,
    json_extract_string(value, '$.after.id') AS user_id,
    coalesce(CAST(a_ins_s AS BIGINT), 0) AS inserted,
    coalesce(a_sp_s = 'true', false) AS is_special,
    json_extract_string(value, '$.after.mail') AS mail
FROM ok
WHERE ta = 'OBJECT'
"""

LATEST_USERS_SQL = f"""
WITH img AS ({USER_IMAGES_SQL}),
k AS (SELECT *, coalesce(user_id, 'null') AS user_key FROM img),
w AS (SELECT user_key, max((inserted, seq)) AS win FROM k GROUP BY user_key)
SELECT w.user_key, k.seq AS winner_seq, k.inserted, k.is_special, k.mail
FROM w JOIN k ON k.seq = w.win[2]
"""

USER_HISTORY_SQL = f"""
WITH img AS ({USER_IMAGES_SQL}),
k AS (SELECT *, coalesce(user_id, 'null') AS user_key FROM img),
w AS (
    SELECT seq, user_key,
           max((inserted, seq)) OVER (PARTITION BY user_key ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS win
    FROM k
)
SELECT w.seq, w.user_key, k.seq AS winner_seq, k.inserted, k.is_special, k.mail
FROM w JOIN k ON k.seq = w.win[2]
"""

# Decoded campaign records: JSON objects whose seven known fields hold
# acceptable values (integers or integer text; any scalar for text fields).
CAMPAIGN_RECORDS_SQL = """
WITH msgs AS (
    SELECT seq, CASE WHEN json_valid(v) THEN v END AS value
    FROM (SELECT seq, any_value(value) AS v FROM campaign_feed GROUP BY seq) m
),
typed AS (
    SELECT seq, value,
        json_type(value, '$.id') AS t_id, json_extract_string(value, '$.id') AS s_id,
        json_type(value, '$.lastChangeTimeInstance') AS t_v,
        json_extract_string(value, '$.lastChangeTimeInstance') AS s_v,
        json_type(value, '$.from') AS t_from, json_extract_string(value, '$.from') AS s_from,
        json_type(value, '$.to') AS t_to, json_extract_string(value, '$.to') AS s_to,
        json_type(value, '$.type') AS t_type, json_type(value, '$.calculationBase') AS t_base,
        json_type(value, '$.calculationType') AS t_ctype
    FROM msgs
    WHERE value IS NOT NULL AND trim(value, ' \t\n\r') <> 'null'
      AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT seq,
    CAST(s_id AS BIGINT) AS campaign_id,
    CAST(s_v AS BIGINT) AS version,
    CAST(s_from AS BIGINT) AS from_ts,
    CAST(s_to AS BIGINT) AS to_ts,
    json_extract_string(value, '$.type') AS type,
    json_extract_string(value, '$.calculationBase') AS calculation_base,
    json_extract_string(value, '$.calculationType') AS calculation_type
FROM typed
WHERE (coalesce(t_id, 'NULL') = 'NULL' OR (t_id IN ('BIGINT', 'UBIGINT', 'VARCHAR')
        AND regexp_full_match(s_id, '-?[0-9]+') AND TRY_CAST(s_id AS BIGINT) IS NOT NULL))
  AND (coalesce(t_v, 'NULL') = 'NULL' OR (t_v IN ('BIGINT', 'UBIGINT', 'VARCHAR')
        AND regexp_full_match(s_v, '-?[0-9]+') AND TRY_CAST(s_v AS BIGINT) IS NOT NULL))
  AND (coalesce(t_from, 'NULL') = 'NULL' OR (t_from IN ('BIGINT', 'UBIGINT', 'VARCHAR')
        AND regexp_full_match(s_from, '-?[0-9]+') AND TRY_CAST(s_from AS BIGINT) IS NOT NULL))
  AND (coalesce(t_to, 'NULL') = 'NULL' OR (t_to IN ('BIGINT', 'UBIGINT', 'VARCHAR')
        AND regexp_full_match(s_to, '-?[0-9]+') AND TRY_CAST(s_to AS BIGINT) IS NOT NULL))
  AND coalesce(t_type, 'NULL') NOT IN ('OBJECT', 'ARRAY')
  AND coalesce(t_base, 'NULL') NOT IN ('OBJECT', 'ARRAY')
  AND coalesce(t_ctype, 'NULL') NOT IN ('OBJECT', 'ARRAY')
"""

# Winner order of a campaign: has a version, the version, then arrival.
LATEST_CAMPAIGNS_SQL = f"""
WITH c AS ({CAMPAIGN_RECORDS_SQL}),
k AS (SELECT *, coalesce(type, 'null') AS type_key,
             (version IS NOT NULL, coalesce(version, 0), seq) AS rank FROM c),
w AS (SELECT type_key, max(rank) AS win FROM k GROUP BY type_key)
SELECT w.type_key, k.seq AS winner_seq, k.campaign_id, k.version, k.from_ts, k.to_ts,
       k.calculation_base, k.calculation_type
FROM w JOIN k ON k.seq = w.win[3]
"""

CAMPAIGN_HISTORY_SQL = f"""
WITH c AS ({CAMPAIGN_RECORDS_SQL}),
k AS (SELECT *, coalesce(type, 'null') AS type_key,
             (version IS NOT NULL, coalesce(version, 0), seq) AS rank FROM c),
w AS (
    SELECT seq, type_key,
           max(rank) OVER (PARTITION BY type_key ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS win
    FROM k
)
SELECT w.seq, w.type_key, k.seq AS winner_seq, k.campaign_id, k.version, k.from_ts, k.to_ts,
       k.calculation_base, k.calculation_type
FROM w JOIN k ON k.seq = w.win[3]
"""

CAMPAIGN_VALIDITY_SQL = f"""
WITH h AS ({CAMPAIGN_HISTORY_SQL}),
starts AS (SELECT * FROM h WHERE winner_seq = seq)
SELECT type_key, seq AS valid_from_seq,
       lead(seq) OVER (PARTITION BY type_key ORDER BY seq) AS valid_to_seq,
       winner_seq, campaign_id, version
FROM starts
"""

AFTER_IMAGE_SQL = f"SELECT seq, user_id, inserted, is_special, mail FROM ({USER_IMAGES_SQL}) i"

USER_VALIDITY_SQL = f"""
WITH h AS ({USER_HISTORY_SQL}),
starts AS (SELECT * FROM h WHERE winner_seq = seq)
SELECT user_key, seq AS valid_from_seq,
       lead(seq) OVER (PARTITION BY user_key ORDER BY seq) AS valid_to_seq,
       winner_seq, inserted, is_special, mail
FROM starts
"""

# Each change with the winner before it (prev) and after it (win), per key.
VERSION_STEPS_SQL = f"""
WITH u AS (
    SELECT 'user_feed' AS feed, seq, coalesce(user_id, 'null') AS key, inserted AS version,
           (true, inserted, seq) AS rank
    FROM ({USER_IMAGES_SQL}) i
    UNION ALL
    SELECT 'campaign_feed', seq, coalesce(type, 'null'), version,
           (version IS NOT NULL, coalesce(version, 0), seq)
    FROM ({CAMPAIGN_RECORDS_SQL}) c
),
s AS (
    SELECT *, max(rank) OVER (PARTITION BY feed, key ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM u
)
SELECT feed, seq, key, version, prev,
       CASE WHEN prev IS NULL OR rank > prev THEN rank ELSE prev END AS win
FROM s
"""

STALE_CHANGES_SQL = f"""
SELECT feed, seq, key, version, CASE WHEN win[1] THEN win[2] END AS winner_version
FROM ({VERSION_STEPS_SQL}) v WHERE win[3] <> seq
"""

VERSION_TIES_SQL = f"""
SELECT feed, seq, key, version, prev[3] AS replaced_seq
FROM ({VERSION_STEPS_SQL}) v
WHERE prev IS NOT NULL AND version IS NOT DISTINCT FROM (CASE WHEN prev[1] THEN prev[2] END)
"""

KEY_BY_SQL = f"""
SELECT feed, seq, coalesce(CAST(after_bill_id AS VARCHAR), 'null') AS key
FROM ({DECODE_PAYMENT_CHANGES_SQL}) d WHERE has_after
UNION ALL SELECT 'user_feed', seq, coalesce(user_id, 'null') FROM ({USER_IMAGES_SQL}) u
UNION ALL SELECT 'campaign_feed', seq, coalesce(type, 'null') FROM ({CAMPAIGN_RECORDS_SQL}) c
"""
