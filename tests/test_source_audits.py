"""Fields that no schema knows, and changes that must have been lost."""

from __future__ import annotations

import json
from collections import defaultdict

from perkflow import schemas as S
from perkflow.operators import changes as C
from perkflow.operators.chunks import SeqChunks
from perkflow.plans import feeds, source_audits
from perkflow.plans.billing import first_deliveries
from perkflow.plans.engine import Inputs

from .conftest import raw_rows
from .feedkit import campaign, msg, payment, write_feeds


def test_unknown_fields_of_every_place(spark):
    first = msg(1, {"tableName": "payments", "Source": None, "before": {"id": 1, "Amount": 2}, "after": {"id": 1, "note": {"a": [1]}, "fee": None}})
    again = (5, *first[1:])
    base = write_feeds(spark, {"payment_feed": [first, first, again, msg(2, None), msg(3, "{broken"), msg(4, {"after": {"id": [1], "lost": 1}}),
                                                msg(6, {"before": None, "after": {"fee": 0, "id": 7}})],
                               "campaign_feed": [campaign(7, 1, 1, "t"), msg(8, {"id": 1, "before": {"x": 1}})]})
    rows = {(r.feed, r.place, r.field): tuple(r)[3:] for r in source_audits.unknown_fields(spark, base).collect()}
    assert rows == {
        ("payment_feed", "top", "Source"): (2, 0, 1, 5), ("payment_feed", "before", "Amount"): (2, 2, 1, 5),
        ("payment_feed", "after", "note"): (2, 2, 1, 5), ("payment_feed", "after", "fee"): (3, 1, 1, 6),
        ("campaign_feed", "top", "before"): (1, 1, 8, 8),
    }


def test_unknown_fields_equal_a_count_by_hand(spark, sf0001):
    decoded = {(r.feed, r.seq) for r in feeds.land_outcomes(spark, sf0001).where("outcome = 'decoded'").collect()}
    expected = defaultdict(lambda: [set(), set()])
    for feed in source_audits.READ_FEEDS:
        shape = dict(C.SHAPE_OF_FEED[feed].fields)
        images = () if feed == S.CAMPAIGN_FEED else ("before", "after")
        for row in raw_rows(sf0001, feed):
            if (feed, row["seq"]) in decoded:
                top = json.loads(row["value"])
                for place, held, known in [("top", top, shape), *((i, top.get(i) or {}, dict(shape[i].fields)) for i in images)]:
                    for name in held.keys() - known.keys():
                        expected[feed, place, name][0].add(row["seq"])
                        if held[name] is not None:
                            expected[feed, place, name][1].add(row["seq"])
    rows = {(r.feed, r.place, r.field): tuple(r)[3:] for r in source_audits.unknown_fields(spark, sf0001).collect()}
    assert rows == {k: (len(seqs), len(filled), min(seqs), max(seqs)) for k, (seqs, filled) in expected.items()}


def test_before_images_that_contradict_earlier_changes(spark):
    image = {"id": 70, "billId": 5, "status": "pending", "amount": 1.0, "type": "card"}
    opened = payment(1, 5, 9, True, pid=70)
    base = write_feeds(spark, {"payment_feed": [
        opened,
        payment(2, 5, 9, True, "paid", pid=70, before=image),  # agrees
        payment(3, 5, 9, True, "failed", pid=70, before=image | {"amount": 2}),  # the status and a price are out of date
        (4, *opened[1:]),  # redelivered, so nothing changes
        msg(5, {"before": {"id": 70, "status": "failed"}, "after": None}),  # partial, agrees
        msg(6, {"before": {"id": 70}, "after": {"status": "new"}}),  # deleted before
        msg(7, {"before": {"id": 70, "amount": 1.0, "status": "new"}, "after": None}),  # nothing is kept from the first life
        msg(8, {"before": {"status": "new"}, "after": None}),
    ], "legacy_payment_feed": [msg(9, {"before": {"id": 70, "status": "new"}, "after": None})]})
    rows = sorted((r.seq, r.feed, r.payment_id, r.known, r.fields, r.stored_seq) for r in source_audits.lost_changes(spark, base).collect())
    assert rows == [(3, "payment_feed", 70, True, "amount,status", 2), (6, "payment_feed", 70, False, None, None),
                    (7, "payment_feed", 70, True, "amount", 6), (9, "legacy_payment_feed", 70, False, None, None)]


def test_a_payment_spread_over_chunks(spark, sf0001):
    raw = Inputs(spark, sf0001).raws(S.PAYMENT_FEEDS)
    changes = C.payment_changes(first_deliveries(raw), dedupe=False)
    whole, *cut = (sorted(map(str, source_audits.contradicted_images(changes, chunks).collect()))
                   for chunks in (SeqChunks(), *(SeqChunks.plan([raw], 50, split=split) for split in ("all", "hot"))))
    assert whole and cut == [whole, whole]
