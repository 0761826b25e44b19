"""JSON encoders for outgoing messages, as Spark column expressions.

Every field is written, nulls included, and derived fields are added the way
the consumers of these topics expect them: a payment's and a bill's
``actorMappingKey`` (the payer or initiator id as text) and a user's
``actionMappingKey`` (its id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow import schemas as S

JSON_OUT = {"ignoreNullFields": "false"}


def to_json(c: Column) -> Column:
    return F.to_json(c, JSON_OUT)


def _null_safe(src: Column, built: Column) -> Column:
    return F.when(src.isNull(), F.lit(None)).otherwise(built)


def payment_struct(get) -> Column:
    """A payment with its twelve fields and ``actorMappingKey``; ``get(json_name)`` reads a field."""
    fields = [get(j).alias(j) for j, _, _ in S.PAYMENT_FIELDS]
    mapping = F.coalesce(get("userId").cast("string"), F.lit("null")).alias("actorMappingKey")
    return F.struct(*fields, mapping)


def user_struct(uid: Column, inserted: Column, special: Column, mail: Column) -> Column:
    return F.struct(
        uid.alias("id"), inserted.alias("inserted"), special.alias("isSpecial"), mail.alias("mail"),
        uid.alias("actionMappingKey"),
    )


def user_json(uid: Column, inserted: Column, special: Column, mail: Column) -> Column:
    return to_json(user_struct(uid, inserted, special, mail))


def payment_change_json() -> Column:
    """A change envelope from the flat ``before_*`` / ``after_*`` columns of a payment change."""

    def image(prefix: str, present: str) -> Column:
        cols = {j: F.col(f"{prefix}{c}") for j, c, _ in S.PAYMENT_FIELDS}
        return F.when(F.col(present), payment_struct(lambda j: cols[j]))

    return to_json(
        F.struct(
            F.col("table_name").alias("tableName"),
            F.col("operation_type").alias("operationType"),
            image("before_", "has_before").alias("before"),
            image("after_", "has_after").alias("after"),
        )
    )


def bill_struct(b: Column) -> Column:
    """A bill with its payments and the derived ``completed`` and ``actorMappingKey`` fields."""
    payments = F.transform(
        b.getField("payments"), lambda p: _null_safe(p, payment_struct(lambda j: p.getField(j)))
    )
    built = F.struct(
        b.getField("state").alias("state"),
        b.getField("initiatorId").alias("initiatorId"),
        b.getField("type").alias("type"),
        payments.alias("payments"),
        (b.getField("state") == F.lit(S.STATE_COMPLETED)).alias("completed"),
        b.getField("initiatorId").cast("string").alias("actorMappingKey"),
    )
    return _null_safe(b, built)


def composite_json(rec: Column) -> Column:
    """``{"action": {"action": BILL, "actor": USER}, "campaign": CAMPAIGN}`` without type tags."""
    actor = rec.getField("action").getField("actor")
    user = _null_safe(
        actor,
        user_struct(actor.getField("id"), actor.getField("inserted"), actor.getField("isSpecial"), actor.getField("mail")),
    )
    action = rec.getField("action")
    built = F.struct(
        _null_safe(action, F.struct(bill_struct(action.getField("action")).alias("action"), user.alias("actor"))).alias("action"),
        rec.getField("campaign").alias("campaign"),
    )
    return F.when(rec.isNull(), F.lit(None).cast("string")).otherwise(to_json(built))


def reward_json(user_id: Column, email: Column, currency: Column, amount: Column) -> Column:
    """A cash reward message: userId, userEmail, currency and amount."""
    return to_json(
        F.struct(user_id.alias("userId"), email.alias("userEmail"), currency.alias("currency"), amount.alias("amount"))
    )


def reward_messages(rewards: DataFrame) -> DataFrame:
    """Rewards as messages ``seq, key, value``: JSON text under the actor key."""
    value = reward_json(F.col("reward_user_id"), F.col("reward_email"), F.col("currency"), F.col("amount"))
    return rewards.select("seq", F.col("actor_key").alias("key"), value.alias("value"))
