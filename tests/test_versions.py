"""Latest versions, histories, validity ranges, stale changes and ties."""

from __future__ import annotations

from perkflow import schemas as S
from perkflow.plans import lookups

from . import model as M
from .conftest import raw_rows
from .feedkit import campaign, user, write_feeds


def test_user_history_example(spark):
    base = write_feeds(spark, {"user_feed": [user(1, "u", 5, "a"), user(2, "u", 5, "b"), user(3, "u", 3, "c")]})
    hist = [r["mail"] for r in lookups.user_history(spark, base).orderBy("seq").collect()]
    assert hist == ["a", "b", "b"]
    assert [r["mail"] for r in lookups.latest_users(spark, base).collect()] == ["b"]
    assert [(r["seq"], r["replaced_seq"]) for r in lookups.version_ties(spark, base).collect()] == [(2, 1)]
    stale = lookups.stale_changes(spark, base).collect()
    assert [(r["seq"], r["version"], r["winner_version"]) for r in stale] == [(3, 3, 5)]
    v = lookups.user_validity(spark, base).orderBy("valid_from_seq").collect()
    assert [(r["valid_from_seq"], r["valid_to_seq"], r["mail"]) for r in v] == [(1, 2, "a"), (2, None, "b")]


def test_campaign_per_type_not_id(spark):
    base = write_feeds(spark, {"campaign_feed": [campaign(1, 1, 9, "t"), campaign(2, 2, 4, "t"),
                                                 campaign(3, 3, None, "u"), campaign(4, 4, None, "u")]})
    got = {r["type_key"]: r["campaign_id"] for r in lookups.latest_campaigns(spark, base).collect()}
    assert got == {"t": 1, "u": 4}


def test_user_history_matches_model(spark, data_root):
    for base in (f"{data_root}/sf0.01", f"{data_root}/sf0.001"):
        users = M.user_changes(raw_rows(base, S.USER_FEED))
        want = sorted(
            (r["seq"], M.key_text(r["after"]["id"]), w["seq"], w["after"]["mail"])
            for r, _, w in M.history(users, lambda u: M.key_text(u["after"]["id"]), M.user_rank)
        )
        got = sorted(tuple(r) for r in lookups.user_history(spark, base).select(
            "seq", "user_key", "winner_seq", "mail").collect())
        assert got == want


def test_campaign_history_matches_model(spark, data_root):
    base = f"{data_root}/sf0.1"
    camps = M.campaign_records(raw_rows(base, S.CAMPAIGN_FEED))
    want = sorted(
        (r["seq"], M.key_text(r["campaign"]["type"]), w["seq"])
        for r, _, w in M.history(camps, lambda c: M.key_text(c["campaign"]["type"]), M.campaign_rank)
    )
    got = sorted(tuple(r) for r in lookups.campaign_history(spark, base).select(
        "seq", "type_key", "winner_seq").collect())
    assert got == want
