"""Decoded change tables and the per-row operators on them.

Turns raw feeds into typed change tables (payments, users, campaigns and
reward-ready records) and provides the stateless steps of the engine:
dropping deletes, projecting the after image, repairing partial updates,
keying, deriving the bill state and setting aside changes the bill fold cannot
take.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.functions import decode as D
from perkflow.functions.keys import bill_state, key_text

# ---------------------------------------------------------------------------
# Decoding


def decode_messages(raw: DataFrame, shape: D.Obj | None) -> DataFrame:
    """Attach ``outcome``, ``reason`` and the typed record ``rec`` to raw messages; decoded ones stay as they are."""
    return raw if "outcome" in raw.columns else D.decode_frame(raw, shape)


def decoded(raw: DataFrame, shape: D.Obj) -> DataFrame:
    """Decoded messages to be written once and read for changes and rejects alike; only rejects keep their text."""
    return D.decode_frame(raw, shape).withColumn("value", F.when(F.col("outcome") == F.lit(D.REJECTED), F.col("value")))


def distinct_messages(df: DataFrame, keys: Iterable[str] = ("feed", "seq")) -> DataFrame:
    """One row per message: landing copies share ``seq`` and are identical."""
    return df.dropDuplicates(list(keys))


def _flat_image(img: Column, prefix: str, fields) -> list[Column]:
    return [img.getField(j).alias(f"{prefix}{c}") for j, c, _ in fields]


PAYMENT_IMAGE_COLS = [c for _, c, _ in S.PAYMENT_FIELDS]


def payment_changes(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded payment change envelopes, one flat row per message.

    ``raw`` is one or more payment feeds with a ``feed`` column.  Rejected
    messages are left out; null messages stay, with null images.
    Columns: feed, seq, key, table_name, operation_type, has_before,
    has_after, before_<field>..., after_<field>...
    """
    d = decode_messages(raw, D.PAYMENT_ENVELOPE).where(F.col("outcome") != F.lit(D.REJECTED))
    before, after = F.col("rec.before"), F.col("rec.after")
    out = d.select(
        "feed",
        "seq",
        "key",
        "msg_ts",
        (F.col("outcome") == F.lit(D.NULL_MESSAGE)).alias("null_message"),
        F.col("rec.tableName").alias("table_name"),
        F.col("rec.operationType").alias("operation_type"),
        before.isNotNull().alias("has_before"),
        after.isNotNull().alias("has_after"),
        *_flat_image(before, "before_", S.PAYMENT_FIELDS),
        *_flat_image(after, "after_", S.PAYMENT_FIELDS),
    )
    return distinct_messages(out) if dedupe else out


def user_changes(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded user change envelopes: seq, key, table_name, operation_type, before, after."""
    d = decode_messages(raw, D.USER_ENVELOPE).where(F.col("outcome") != F.lit(D.REJECTED))
    out = d.select(
        "feed",
        "seq",
        "key",
        F.col("rec.tableName").alias("table_name"),
        F.col("rec.operationType").alias("operation_type"),
        F.col("rec.before").alias("before"),
        F.col("rec.after").alias("after"),
    )
    return distinct_messages(out) if dedupe else out


def campaign_records(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded campaign records: seq, key, campaign (null for a null message)."""
    d = decode_messages(raw, D.CAMPAIGN).where(F.col("outcome") != F.lit(D.REJECTED))
    out = d.select("feed", "seq", "key", F.col("rec").alias("campaign"))
    return distinct_messages(out) if dedupe else out


def rejects(raw: DataFrame, shape: D.Obj | None, dedupe: bool = True) -> DataFrame:
    """Messages that cannot be decoded: feed, seq, value, reason."""
    d = decode_messages(raw, shape).where(F.col("outcome") == F.lit(D.REJECTED))
    out = d.select("feed", "seq", "value", "reason")
    return distinct_messages(out) if dedupe else out


def outcomes(raw: DataFrame, shape: D.Obj, dedupe: bool = True) -> DataFrame:
    """Outcome of every message: feed, seq, outcome, reason."""
    out = decode_messages(raw, shape).select("feed", "seq", "outcome", "reason")
    return distinct_messages(out) if dedupe else out


SHAPE_OF_FEED = {
    "payment_feed": D.PAYMENT_ENVELOPE,
    "legacy_payment_feed": D.PAYMENT_ENVELOPE,
    "user_feed": D.USER_ENVELOPE,
    "campaign_feed": D.CAMPAIGN,
    "rewardable_feed": D.REWARDABLE,
}


def quarantine(tables: Iterable[DataFrame], dedupe: bool = True) -> DataFrame:
    """Undecodable messages of tables made by :func:`decoded`."""
    return reduce(DataFrame.unionByName, [rejects(t, None, dedupe) for t in tables])


# ---------------------------------------------------------------------------
# Stateless operators on payment changes


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Keep changes that carry an after image; ``operationType`` is not consulted."""
    return changes.where(F.col("has_after") if "has_after" in changes.columns else F.col("after").isNotNull())


def patched(field: str, null_before: str = "keep") -> Column:
    """Patched payment field: the after value, else the before value.

    ``null_before="blank"`` reproduces the producer's literal behaviour where
    a change without a before image appends a payment with every field null.
    """
    v = F.coalesce(F.col(f"after_{field}"), F.col(f"before_{field}"))
    if null_before == "blank":
        return F.when(F.col("has_before"), v)
    if null_before != "keep":
        raise ValueError(f"null_before must be 'keep' or 'blank', not {null_before!r}")
    return v


def patch_images(changes: DataFrame, null_before: str = "keep") -> DataFrame:
    """Repair partial updates: feed, seq and the twelve patched payment fields."""
    return drop_deletes(changes).select(
        "feed", "seq", *[patched(c, null_before).alias(c) for c in PAYMENT_IMAGE_COLS]
    )


def fold_reject_reason() -> Column:
    """Why the bill fold cannot take a change, or null when it can."""
    return F.when(F.col("after_is_first").isNull(), F.lit("missing_is_first")).when(
        F.col("after_is_first") & F.col("after_user_id").isNull(), F.lit("first_without_user")
    )


def fold_rejects(changes: DataFrame) -> DataFrame:
    """Payment changes the bill fold sets aside: feed, seq, bill_key, reason."""
    return (
        drop_deletes(changes)
        .withColumn("reason", fold_reject_reason())
        .where(F.col("reason").isNotNull())
        .select("feed", "seq", key_text(F.col("after_bill_id")).alias("bill_key"), "reason")
    )


def bill_status(changes: DataFrame) -> DataFrame:
    """Bill state and completed flag of every opening payment change."""
    st = bill_state(F.col("after_status"))
    return (
        drop_deletes(changes)
        .where(F.col("after_is_first"))
        .select("feed", "seq", F.col("after_status").alias("status"), st.alias("state"),
                (st == F.lit(S.STATE_COMPLETED)).alias("completed"))
    )


def after_image(users: DataFrame) -> DataFrame:
    """Flat after images of user changes: seq, user_id, inserted, is_special, mail."""
    return drop_deletes(users).select(
        "seq", *[F.col("after").getField(j).alias(c) for j, c, _ in S.USER_FIELDS]
    )


def key_by(payments: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Grouping key as text of every surviving change: bill id, user id or campaign type."""
    p = drop_deletes(payments).select("feed", "seq", key_text(F.col("after_bill_id")).alias("key"))
    u = drop_deletes(users).select("feed", "seq", key_text(F.col("after.id")).alias("key"))
    c = campaigns.where(F.col("campaign").isNotNull()).select(
        "feed", "seq", key_text(F.col("campaign.type")).alias("key")
    )
    return p.unionByName(u).unionByName(c)
