"""The bill fold on hand-made histories, and bill tables against the model."""

from __future__ import annotations

from perkflow.operators import bills as B
from perkflow.plans import billing, engine
from perkflow.plans.engine import Engine, EngineOptions

from . import model as M
from .conftest import raw_rows
from .feedkit import payment, write_feeds


def _headers(spark, rows, **opts):
    base = write_feeds(spark, {"payment_feed": rows})
    e = Engine.from_folder(spark, base, EngineOptions(**opts))
    return [tuple(r) for r in e.headers.orderBy("seq").select("initiator_id", "state", "type", "pos").collect()]


def test_last_opening_change_wins_and_reopens(spark):
    rows = [
        payment(1, 1, 7, False),
        payment(2, 1, 8, True, status="completed", type_="a"),
        payment(3, 1, 9, False),
        payment(4, 1, 6, True, status="Completed", type_="b"),
    ]
    assert _headers(spark, rows) == [(7, 0, None, 1), (8, 3, "a", 2), (8, 3, "a", 3), (6, 2, "b", 4)]


def test_guest_opening_leaves_initiator_unset(spark):
    rows = [payment(1, 1, 5, False), payment(2, 1, 0, True), payment(3, 1, 4, False), payment(4, 1, 3, False)]
    assert [h[0] for h in _headers(spark, rows)] == [5, 0, 4, 4]


def test_fold_is_the_same_in_many_chunks(spark):
    rows = [payment(i, i % 3, (i * 7) % 5, i % 4 == 0, status="completed" if i % 6 == 0 else "x")
            for i in range(1, 200)]
    assert _headers(spark, rows) == _headers(spark, rows, chunk_rows=7)


def test_patch_and_blank_payments(spark):
    before = {"id": 1, "billId": 1, "userId": 2, "amount": 5.5, "type": "x", "isFirst": True}
    rows = [payment(1, 1, 2, True, before=before, amount=None, type_=None), payment(2, 1, 2, False)]
    base = write_feeds(spark, {"payment_feed": rows})
    keep = Engine.from_folder(spark, base).bill_history().orderBy("seq", "pos").collect()
    assert keep[0]["payment_amount"] == 5.5 and keep[0]["type"] is None and keep[0]["payment_type"] == "x"
    blank = Engine.from_folder(spark, base, EngineOptions(null_before="blank")).bill_payments.orderBy("pos").collect()
    assert blank[0]["payment_amount"] == 5.5
    assert all(blank[1][c] is None for c in blank[1].asDict() if c.startswith("payment_"))


def test_history_and_bills_match_model(spark, data_root):
    base = f"{data_root}/sf0.01"
    pay = {n: raw_rows(base, n) for n in ("payment_feed", "legacy_payment_feed")}
    heads = M.fold_bills(M.payment_changes(pay))
    want = sorted(
        (h["seq"], i + 1, h["bill_key"], h["initiator_id"], p["id"], p["amount"])
        for h in heads for i, p in enumerate(h["payments"])
    )
    hist = billing.bill_history(spark, base)
    got = sorted(tuple(r) for r in hist.select("seq", "pos", "bill_key", "initiator_id", "payment_id",
                                                "payment_amount").collect())
    assert got == want
    last = {}
    for h in heads:
        last[h["bill_key"]] = h
    counts = {}
    for h in heads:
        counts[h["bill_key"]] = counts.get(h["bill_key"], 0) + 1
    want_b = sorted((k, i + 1, h["initiator_id"], p["id"], counts[k]) for k, h in last.items()
                    for i, p in enumerate(h["payments"]))
    got_b = sorted(tuple(r) for r in billing.bills(spark, base).select(
        "bill_key", "pos", "initiator_id", "payment_id", "changes").collect())
    assert got_b == want_b


def test_changes_of_a_long_bill_meet_blocks_not_single_payments(spark):
    base = write_feeds(spark, {"payment_feed": [payment(i, 1, 7, i == 1) for i in range(1, 301)]})
    e = Engine.from_folder(spark, base)
    assert B.bill_blocks(e.headers).count() <= 300 * (300 // B.BLOCK + 1)
    got = sorted(tuple(r) for r in e.bill_history().select("seq", "pos").collect())
    assert got == [(seq, pos) for seq in range(1, 301) for pos in range(1, seq + 1)]


def test_copies_are_dropped_without_an_aggregation(spark):
    rows = [payment(1, 1, 7, True), payment(2, 1, 8, False), payment(2, 1, 8, False), payment(3, 2, 8, False), payment(3, 2, 8, False)]
    e = Engine.from_folder(spark, write_feeds(spark, {"payment_feed": rows}))
    lines = e.bill_lines()
    assert sorted((r.seq, r.bill_key, r.pos) for r in lines.collect()) == [(1, "1", 1), (2, "1", 2), (3, "2", 1)]
    assert "Aggregate" not in lines._jdf.queryExecution().optimizedPlan().toString()


def test_current_payments_are_taken_from_decoded_messages(spark):
    first = payment(1, 1, 7, True, pid=5, amount=1.0)
    rows = [first, payment(2, 1, 7, True, pid=5, amount=2.0), (3, *first[1:]), (4, None, "{", 0, 4, first[-1])]
    raw = engine.Inputs(spark, write_feeds(spark, {"payment_feed": rows})).raw("payment_feed")
    got = billing.current_payments(billing.decoded_texts(raw)).select("id", "amount", "last_seq").collect()
    assert [tuple(r) for r in got] == [(5, 2.0, 2)]


def test_headers_leave_out_the_payments_they_do_not_need(spark, monkeypatch):
    written = []
    keep = B.materialize_once
    monkeypatch.setattr(B, "materialize_once", lambda df: written.append(df.columns) or keep(df))
    rows = [payment(i, i % 3, 5, i < 3) for i in range(1, 41)]
    assert _headers(spark, rows, chunk_rows=7) == _headers(spark, rows)
    assert len(written) == 1 and [c for c in written[0] if c.startswith("payment_")] == ["payment_amount"]
