"""Jobs around the engine on a few made-up messages: replicas, missed rewards, campaign terms, messages, rejects."""

from __future__ import annotations

import json

import pytest

from perkflow import schemas as S
from perkflow.functions import decode as D
from perkflow.plans import billing, rewarding
from perkflow.plans.incremental import RunStore
from perkflow.streaming import jobs

from .feedkit import campaign, msg, payment, user, write_feeds


def terms(seq: int, cid: int, type_: str, kind: str, base: str, end: int | None = None) -> tuple:
    """A made-up campaign that is open from the start."""
    return msg(seq, {"id": cid, "lastChangeTimeInstance": 1, "from": 0, "to": end, "type": type_, "calculationBase": base, "calculationType": kind})


def msg_at(seq: int, message: tuple) -> tuple:
    """The same message at another position."""
    return (seq, *message[1:])


@pytest.mark.parametrize(("text", "outcome"), [
    ('{"after": {"id": 1}} \n', "decoded"), ('{"after": {"id": 1}}{"after": {"id": 2}}', "rejected"),
    ('{"after": {"id": 1}},{"after": {"id": 2}}', "rejected"), ('{"after": {"id": 1}} xx }', "rejected"), ('{"after": {"id": 1}}}', "rejected"),
    ('{"after": {"id": 1}]}', "rejected"),
])
def test_text_after_the_object(spark, text, outcome):
    assert D.decode_frame(spark.createDataFrame([(text,)], "value string"), D.PAYMENT_ENVELOPE).first().outcome == outcome


def test_replica_merges_updates_and_ignores_redeliveries(spark):
    first = payment(1, 5, 9, True, "pending", pid=70, amount=2.0)
    gone = {"id": 71, "billId": 5, "type": "card"}
    base = write_feeds(spark, {"payment_feed": [
        first, payment(2, None, None, None, "completed", None, pid=70, amount=None),
        (3, *first[1:]),  # redelivered: the old status must not come back
        payment(4, 5, 9, False, pid=71), msg(5, {"before": gone, "after": None}),
        payment(6, 6, 9, True, pid=72, type_="wallet"), msg(7, {"before": {"id": 72}, "after": None}), payment(8, 6, None, None, None, None, pid=72),
        msg(9, "{broken"),
    ]})
    rows = {r.id: r for r in billing.replicate_payments(spark, base).collect()}
    assert sorted(rows) == [70, 72]
    assert (rows[70].bill_id, rows[70].status, rows[70].amount, rows[70].last_seq) == (5, "completed", 2.0, 2)
    assert (rows[72].bill_id, rows[72].type, rows[72].user_id, rows[72].last_seq) == (6, None, None, 8)


def test_missed_rewards_are_settled_once_both_sides_are_known(spark):
    base = write_feeds(spark, {
        "payment_feed": [payment(1, 5, 9, True), payment(7, 5, 9, False), payment(2, 6, 8, True), payment(3, 7, 9, True, type_="cash")],
        "campaign_feed": [campaign(4, 40, 1, "card"), campaign(6, 41, 2, "card")],
        "user_feed": [user(5, "9", 5)],
    })
    rows = rewarding.settle_missed_rewards(spark, base).collect()
    assert [(r.seq, r.bill_key, r.user_id, r.campaign_id, r.known_seq) for r in rows] == [(1, "5", "9", 40, 5)]
    assert [r.seq for r in rewarding.rewards_batch(spark, base).collect()] == [7]


def test_a_completed_bill_earns_once_on_each_payment_once(spark):
    base = write_feeds(spark, {
        "user_feed": [user(1, "9", 5, special=True)], "campaign_feed": [terms(2, 40, "card", "percent", "10"), terms(3, 41, "cash", "percent", "10", end=5)],
        "payment_feed": [payment(4, 5, 9, False, pid=70, amount=10.0), payment(5, 5, 9, False, pid=70, amount=20.0), payment(6, 5, 9, False, pid=71, amount=30.0),
                         payment(7, 5, 9, True, "completed", pid=70, amount=40.0), payment(8, 5, 9, True, "completed", pid=72, amount=50.0),
                         payment(9, 6, 9, True, "completed", "cash", amount=50.0)],
    })
    rows = rewarding.campaign_reward_rules(spark, base).collect()
    assert [(r.seq, r.amount_total, r.amount) for r in rows] == [(7, 70.0, 14.0)]


def test_updates_of_one_arrival_window_earn_once(spark):
    far = 10**14  # positions have gaps, so windows count messages
    base = write_feeds(spark, {"user_feed": [msg_at(far, user(1, "9", 5))], "campaign_feed": [msg_at(2 * far, campaign(2, 40, 1, "card"))],
                               "payment_feed": [msg_at(far * n, payment(n, bill, 9, first)) for n, bill, first in
                                                ((3, 5, True), (4, 5, False), (4, 5, False), (11, 5, False), (12, 6, True), (13, 5, False), (14, 5, False), (15, 5, False))]})
    rows = rewarding.rewards_by_arrival_window(spark, base, messages=4).collect()
    assert sorted((r.window_start, r.bill_key, r.seq // far) for r in rows) == [(1, "5", 4), (5, "5", 14), (5, "6", 12), (9, "5", 15)]


def test_messages_and_rejects_of_streamed_and_batch_runs(spark, tmp_path):
    feeds = {"user_feed": [user(1, "9", 5), msg(2, "{broken")], "campaign_feed": [campaign(3, 40, 1, "card"), msg(4, [1])],
             "payment_feed": [payment(5, 5, 9, True), payment(6, 5, 9, None), msg(7, "{}{}")]}
    base = write_feeds(spark, feeds)
    write_feeds(spark, {"payment_feed": [payment(8, 5, 9, False), msg(9, "none")]}, base)
    sent = jobs.stream_reward_messages(spark, base, f"{tmp_path}/stream", max_files_per_trigger=1).collect()
    assert sorted((r.seq, r.key) for r in sent) == [(5, "9"), (8, "9")]
    assert sent[0].value == '{"userId":"123","userEmail":"ya@ya.ya","currency":"USD","amount":10.0}'
    store = RunStore(spark, f"{tmp_path}/stream")
    assert sorted(r.seq for run in store.committed() for r in spark.read.parquet(store.path("quarantine", run)).collect()) == [2, 4, 7, 9]
    assert [r.seq for run in store.committed() for r in spark.read.parquet(store.path("unfoldable", run)).collect()] == [6]
    table, _ = rewarding.run_rewards(spark, base, target=f"{tmp_path}/rewards")
    assert sorted(r.seq for r in table.collect()) == [5, 8]
    rejected = spark.read.parquet(f"{tmp_path}/rewards-rejected").collect()
    assert sorted((r.feed, r.seq, r.value) for r in rejected) == [
        ("campaign_feed", 4, json.dumps([1])), ("payment_feed", 7, "{}{}"), ("payment_feed", 9, "none"), (S.USER_FEED, 2, "{broken")]
