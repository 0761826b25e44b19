"""Reward rules: turn each joined, reward-ready row into zero or more rewards.

A rule is a function from the joined row's columns to a ``Column`` of
``array<reward>``; the engine explodes it, keeping the row's key.  Rules are
plain column expressions, so they run inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow import schemas as S

RewardRule = Callable[[], Column]

REWARD_STRUCT = "struct<" + ", ".join(f"{j}: {t}" for j, _, t in S.REWARD_FIELDS) + ">"

# The producer's fixed cash reward: user id, e-mail address, currency, amount.
DEFAULT_REWARD = ("123", "ya@ya.ya", "USD", 10.0)


def reward(user_id: Column, email: Column, currency: Column, amount: Column) -> Column:
    """One reward struct."""
    return F.struct(
        user_id.cast("string").alias("userId"),
        email.cast("string").alias("userEmail"),
        currency.cast("string").alias("currency"),
        amount.cast("double").alias("amount"),
    )


def constant_rule() -> Column:
    """Every joined row earns the same fixed cash reward."""
    u, e, c, a = DEFAULT_REWARD
    return F.array(reward(F.lit(u), F.lit(e), F.lit(c), F.lit(a)))


def no_rewards_rule() -> Column:
    """A rule that never rewards."""
    return F.array().cast(f"array<{REWARD_STRUCT}>")


def apply_rule(df: DataFrame, rule: RewardRule = constant_rule) -> DataFrame:
    """Explode the rule's rewards: one row per reward with the reward columns."""
    r = F.explode(rule().cast(f"array<{REWARD_STRUCT}>")).alias("_r")
    return df.select("*", r).select(
        *[c for c in df.columns], *[F.col(f"_r.{j}").alias(c) for j, c, _ in S.REWARD_FIELDS]
    )


def campaign_terms_rule() -> Column:
    """Reward from the campaign's terms, for a joined bill update.

    Reads ``state``, ``msg_ts``, ``amount_total``, ``bill_currency`` and the
    ``user`` and ``campaign`` structs.  A completed bill (state 3) whose update
    falls inside the campaign's ``[from, to]`` window (epoch seconds; a
    missing end is open) earns:

    * ``percent`` / ``cashback``: ``calculationBase`` percent of the bill total;
    * ``fixed`` / ``fee``: ``calculationBase`` itself;

    doubled for special users, rounded to cents and paid to the actor at the
    actor's mail address in the bill's currency.  Other updates earn nothing.
    """
    camp, user = F.col("campaign"), F.col("user")
    base = camp.getField("calculation_base").try_cast("double")
    kind = F.lower(F.trim(camp.getField("calculation_type")))
    t = F.unix_seconds(F.col("msg_ts"))
    in_window = (t >= F.coalesce(camp.getField("from_ts"), F.lit(0))) & (
        camp.getField("to_ts").isNull() | (t <= camp.getField("to_ts"))
    )
    amount = (
        F.when(kind.isin("percent", "cashback"), F.col("amount_total") * base / F.lit(100.0))
        .when(kind.isin("fixed", "fee"), base)
    )
    amount = F.round(amount * F.when(user.getField("is_special"), F.lit(2.0)).otherwise(F.lit(1.0)), 2)
    eligible = (F.col("state") == F.lit(S.STATE_COMPLETED)) & in_window & amount.isNotNull() & (amount > 0)
    r = reward(user.getField("user_id"), user.getField("mail"), F.coalesce(F.col("bill_currency"), F.lit("USD")), amount)
    return F.when(eligible, F.array(r)).otherwise(F.array().cast(f"array<{REWARD_STRUCT}>"))
