"""Audit and join reports against the row-by-row model."""

from __future__ import annotations

from collections import Counter

import pytest

from perkflow import schemas as S
from perkflow.plans import billing, rewarding

from . import model as M
from .conftest import raw_rows


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def world(base):
    pay = {n: raw_rows(base, n) for n in S.PAYMENT_FEEDS}
    changes = M.payment_changes(pay)
    heads = M.fold_bills(changes)
    users = M.user_changes(raw_rows(base, S.USER_FEED))
    camps = [c for c in M.campaign_records(raw_rows(base, S.CAMPAIGN_FEED)) if c["campaign"]["type"] is not None]
    ju = M.asof(heads, lambda h: h["actor_key"], users, lambda u: M.key_text(u["after"]["id"]), M.user_rank)
    return {"changes": changes, "heads": heads, "users": users, "camps": camps, "ju": ju}


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_join_actors_and_unjoined(spark, base, world):
    want = sorted((h["seq"], h["actor_key"], u["seq"], u["after"]["mail"]) for h, u in world["ju"] if u)
    assert _rows(rewarding.join_actors(spark, base), ["seq", "actor_key", "user_winner_seq", "mail"]) == want
    first = {}
    for u in world["users"]:
        k = M.key_text(u["after"]["id"])
        first[k] = min(first.get(k, u["seq"]), u["seq"])
    want_un = sorted((h["seq"], h["actor_key"], first.get(h["actor_key"])) for h, u in world["ju"] if not u)
    assert _rows(rewarding.unjoined_bill_updates(spark, base), ["seq", "actor_key", "later_user_seq"]) == want_un


def test_unmatched_campaign_actions(spark, base, world):
    acts = [h for h, u in world["ju"] if u]
    typed = [a for a in acts if a["type"] is not None]
    jc = M.asof(typed, lambda a: a["type"], world["camps"], lambda c: c["campaign"]["type"], M.campaign_rank)
    want = sorted([(a["seq"], a["actor_key"], a["type"]) for a in acts if a["type"] is None]
                  + [(a["seq"], a["actor_key"], a["type"]) for a, c in jc if c is None], key=str)
    got = sorted(_rows(rewarding.unmatched_campaign_actions(spark, base), ["seq", "actor_key", "type"]), key=str)
    assert got == want


def test_reopened_and_duplicates(spark, base, world):
    by_bill = {}
    for h in world["heads"]:
        by_bill.setdefault(h["bill_key"], []).append(h)
    want = []
    for k, hs in by_bill.items():
        done = next((h["seq"] for h in hs if h["state"] == 3), None)
        if done is None:
            continue
        again = next((h["seq"] for h in hs if h["state"] == 2 and h["seq"] > done), None)
        if again is not None:
            want.append((k, done, again))
    assert _rows(billing.reopened_bills(spark, base), ["bill_key", "completed_seq", "reopened_seq"]) == sorted(want)
    dups = []
    for k, hs in by_bill.items():
        ids = Counter(p["id"] for p in hs[-1]["payments"] if p["id"] is not None)
        dups += [(k, i, n) for i, n in ids.items() if n >= 2]
    assert _rows(billing.duplicate_payment_entries(spark, base), ["bill_key", "payment_id", "entries"]) == sorted(dups)


def test_hot_keys(spark, base, world):
    for job, field, col in ((billing.hot_bill_keys, "bill_key", "changes"),
                            (billing.hot_actor_keys, "actor_key", "updates")):
        counts = Counter(h[field] for h in world["heads"])
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
        want = [(i + 1, k, n) for i, (k, n) in enumerate(top)]
        got = [tuple(r) for r in job(spark, base).orderBy("rank").select("rank", field, col).collect()]
        assert got == want


def test_late_payment_events(spark, base, world):
    want = []
    for feed in S.PAYMENT_FEEDS:
        best = None
        for c in world["changes"]:
            if c["feed"] != feed:
                continue
            t = M.patch(c["before"], c["after"])["insertionTime"]
            if t is not None and best is not None and best - t > 3600:
                want.append((feed, c["seq"], t, best - t))
            if t is not None:
                best = t if best is None else max(best, t)
    got = _rows(billing.late_payment_events(spark, base), ["feed", "seq", "insertion_time", "lateness_s"])
    assert got == sorted(want)


def test_payment_rewards(spark, base, world):
    acts = []
    for c in world["changes"]:
        p = M.patch(c["before"], c["after"])
        if p["userId"] is not None:
            acts.append({"seq": c["seq"], "payment_id": p["id"], "actor_key": str(p["userId"]), "type": p["type"]})
    ju = M.asof(acts, lambda a: a["actor_key"], world["users"], lambda u: M.key_text(u["after"]["id"]), M.user_rank)
    ok = [dict(a, _u=u) for a, u in ju if u and a["type"] is not None]
    jc = M.asof(ok, lambda a: a["type"], world["camps"], lambda c: c["campaign"]["type"], M.campaign_rank)
    want = sorted((a["seq"], a["payment_id"], a["actor_key"], a["_u"]["after"]["id"], c["campaign"]["id"])
                  for a, c in jc if c)
    got = _rows(rewarding.payment_rewards(spark, base), ["seq", "payment_id", "actor_key", "user_id", "campaign_id"])
    assert got == want
