"""Reward rules, merged inputs per role, deletes and id text matching."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from perkflow.operators import changes as C
from perkflow.operators.rewards import apply_rule, no_rewards_rule, reward
from perkflow.plans.engine import Engine, EngineOptions, Inputs

from .feedkit import campaign, msg, payment, user, write_feeds


def _two_rewards():
    r = reward(F.col("actor_key"), F.lit("x@y"), F.lit("EUR"), F.lit(1.5))
    return F.array(r, r)


def _engine(spark, feeds, **opts):
    return Engine.from_folder(spark, write_feeds(spark, feeds), EngineOptions(**opts))


def test_rules_with_zero_and_two_rewards(spark):
    feeds = {"payment_feed": [payment(3, 1, 7, True, type_="t")], "user_feed": [user(1, "7", 1)],
             "campaign_feed": [campaign(2, 1, 1, "t")]}
    assert _engine(spark, feeds).rewards().count() == 1
    assert _engine(spark, feeds, rule=no_rewards_rule).rewards().count() == 0
    two = _engine(spark, feeds, rule=_two_rewards).rewards().collect()
    assert [(r["seq"], r["reward_user_id"], r["amount"]) for r in two] == [(3, "7", 1.5), (3, "7", 1.5)]
    df = spark.createDataFrame([(1, "k")], "seq bigint, key string")
    assert apply_rule(df, no_rewards_rule).count() == 0


def test_deleted_user_still_joins_and_id_text_is_exact(spark):
    delete = msg(2, {"tableName": "user", "operationType": "d", "before": {"id": "7", "inserted": 1}, "after": None})
    feeds = {
        "payment_feed": [payment(4, 1, 7, True, type_="t"), payment(5, 2, 8, True, type_="t")],
        "user_feed": [user(1, "7", 1), delete, user(3, "008", 1)],
        "campaign_feed": [campaign(0, 1, 1, "t")],
    }
    got = [(r["seq"], r["user_id"]) for r in _engine(spark, feeds).rewards().collect()]
    assert got == [(4, "7")]


def test_as_of_sees_only_earlier_versions(spark):
    feeds = {
        "payment_feed": [payment(2, 1, 7, True, type_="t"), payment(4, 1, 7, False), payment(6, 1, 7, False)],
        "user_feed": [user(3, "7", 1, "v1"), user(5, "7", 2, "v2")],
        "campaign_feed": [campaign(1, 1, 1, "t")],
    }
    ju = _engine(spark, feeds).join_users().orderBy("seq").collect()
    assert [(r["seq"], r["user"]["mail"]) for r in ju] == [(4, "v1"), (6, "v2")]


def test_inputs_per_role_are_merged(spark):
    base = write_feeds(spark, {
        "payment_feed": [payment(3, 1, 7, True, type_="t")],
        "legacy_payment_feed": [payment(4, 2, 7, True, type_="t")],
        "user_feed": [user(1, "7", 1)], "campaign_feed": [campaign(2, 1, 1, "t")],
    })
    inp = Inputs(spark, base)
    pays = [C.payment_changes(inp.raw(n), dedupe=False) for n in ("payment_feed", "legacy_payment_feed")]
    users = [C.user_changes(inp.raw("user_feed"))]
    camps = [C.campaign_records(inp.raw("campaign_feed"))]
    e = Engine.from_inputs(pays, users, camps)
    assert sorted(r["seq"] for r in e.rewards().collect()) == [3, 4]
    with pytest.raises(ValueError):
        Engine.from_inputs([], users, camps)
    with pytest.raises(ValueError):
        EngineOptions(payment_feeds=())
