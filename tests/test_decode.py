"""Decoders against the plain-Python model and on hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.functions import decode as D
from perkflow.operators import changes as C
from perkflow.plans import feeds as P

from . import model as M
from .conftest import dataset_dirs, raw_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    match = [d for d in dataset_dirs(data_root) if d.endswith(request.param)]
    if not match:
        pytest.skip(f"{request.param} not present")
    return match[0]


def test_payment_changes_match_model(spark, base):
    got = {(r["feed"], r["seq"]): r.asDict() for r in P.decode_payment_changes(spark, base).collect()}
    want = M.decode_changes_rows({n: raw_rows(base, n) for n in S.PAYMENT_FEEDS})
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert {c: g[c] for c in w} == w, k


def test_user_changes_match_model(spark, base):
    got = {r["seq"]: r for r in P.decode_user_changes(spark, base).collect()}
    want = {}
    for r in M.distinct(raw_rows(base, S.USER_FEED)):
        st, env = M.decode_envelope(r["value"], S.USER_FIELDS, S.USER_DEFAULTS)
        if st != "rejected":
            want[r["seq"]] = env
    assert got.keys() == want.keys()
    for seq, env in want.items():
        g = got[seq]
        for img in ("before", "after"):
            gi = g[img].asDict() if g[img] is not None else None
            wi = env[img] if env else None
            assert gi == wi, (seq, img)


def test_campaigns_match_model(spark, base):
    got = {r["seq"]: (r["campaign"].asDict() if r["campaign"] else None)
           for r in P.decode_campaigns(spark, base).collect()}
    want = {}
    for r in M.distinct(raw_rows(base, S.CAMPAIGN_FEED)):
        st, c = M.decode_campaign(r["value"])
        if st != "rejected":
            want[r["seq"]] = c
    assert got == want


def test_rejects_match_model(spark, base):
    decoders = {
        "payment_feed": lambda v: M.decode_envelope(v, S.PAYMENT_FIELDS),
        "legacy_payment_feed": lambda v: M.decode_envelope(v, S.PAYMENT_FIELDS),
        "user_feed": lambda v: M.decode_envelope(v, S.USER_FIELDS, S.USER_DEFAULTS),
        "campaign_feed": M.decode_campaign,
        "rewardable_feed": M.decode_composite,
    }
    want = M.rejected_keys({n: (raw_rows(base, n), decoders[n]) for n in S.ALL_FEEDS})
    got = P.reject_malformed(spark, base).collect()
    assert {(r["feed"], r["seq"]) for r in got} == want
    assert all(r["reason"] for r in got)
    outcomes = P.land_outcomes(spark, base)
    total = sum(len(M.distinct(raw_rows(base, n))) for n in S.ALL_FEEDS)
    assert outcomes.count() == total


def test_composite_matches_model(spark, base):
    got = {(r["seq"], r["pos"]): r for r in P.decode_composite(spark, base).collect()}
    want = {}
    for r in M.distinct(raw_rows(base, S.REWARDABLE_FEED)):
        st, rec = M.decode_composite(r["value"])
        if st == "rejected":
            continue
        if rec is None:
            want[(r["seq"], 0)] = (None, None, None)
            continue
        bill = rec["bill"]
        ps = bill["payments"] if bill else None
        hdr = (bill["state"], bill["initiatorId"], len(ps) if ps is not None else None) if bill else (None, None, None)
        if not ps:
            want[(r["seq"], 0)] = hdr
        for i, p in enumerate(ps or []):
            want[(r["seq"], i + 1)] = hdr + ((p or {}).get("id"), (p or {}).get("amount"))
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g["state"], g["initiator_id"], g["payment_count"]) == w[:3], k
        if len(w) > 3:
            assert (g["payment_id"], g["payment_amount"]) == w[3:], k


# Made-up messages covering each decoding rule.
EDGE = [
    (1, None, "null"),
    (2, "null", "null"),
    (3, "  null ", "null"),
    (4, "", "rejected"),
    (5, "   ", "rejected"),
    (6, "﻿{}", "rejected"),
    (7, "[1, 2]", "rejected"),
    (8, '{"after": 5}', "rejected"),
    (9, '{"after": {"amount": "abc"}}', "rejected"),
    (10, '{"after": {"amount": "12,50"}}', "rejected"),
    (11, '{"after": {"amount": "12.50", "userId": "1004229", "isFirst": "true"}}', "decoded"),
    (12, '{"after": {"type": 3, "status": true}}', "decoded"),
    (13, '{"after": {"type": {"a": 1}}}', "rejected"),
    (14, '{"after": {"id": 1.5}}', "rejected"),
    (15, '{"after": {"isFirst": 1}}', "rejected"),
    (16, '{"tableName": "payments", "after": {"id": 1}', "rejected"),
    (17, '{"after": {"id": 1}, "meta": {"x": [1, 2]}, "note": "free text"}', "decoded"),
    (18, '{"after": {"id": 99999999999999999999}}', "rejected"),
]


def test_edge_messages(spark):
    df = spark.createDataFrame([(s, v) for s, v, _ in EDGE], "seq bigint, value string")
    got = {r["seq"]: r for r in D.decode_frame(df, D.PAYMENT_ENVELOPE).collect()}
    for seq, _, outcome in EDGE:
        assert got[seq]["outcome"] == outcome, seq
    a11 = got[11]["rec"]["after"]
    assert (a11["amount"], a11["userId"], a11["isFirst"]) == (12.5, 1004229, True)
    a12 = got[12]["rec"]["after"]
    assert (a12["type"], a12["status"]) == ("3", "true")


def test_user_defaults_and_id_text(spark):
    msgs = [
        (1, '{"after": {"id": 123, "inserted": "124", "isSpecial": "false"}}'),
        (2, '{"after": {"id": "00123"}}'),
    ]
    df = spark.createDataFrame(msgs, "seq bigint, value string")
    got = {r["seq"]: r["rec"]["after"] for r in D.decode_frame(df, D.USER_ENVELOPE).collect()}
    assert (got[1]["id"], got[1]["inserted"], got[1]["isSpecial"]) == ("123", 124, False)
    assert (got[2]["id"], got[2]["inserted"], got[2]["isSpecial"], got[2]["mail"]) == ("00123", 0, False, None)


def test_encode_round_trips(spark, data_root):
    base = f"{data_root}/sf0.01"
    enc = P.encode_payment_changes(spark, base)
    redecoded = C.payment_changes(enc.withColumn("key", enc["seq"].cast("string")).withColumn(
        "msg_ts", enc["seq"].cast("timestamp")))
    cols = [c for c in P.PAYMENT_CHANGE_COLS]
    a = sorted(tuple(r) for r in redecoded.select(*cols).collect())
    b = sorted(tuple(r) for r in P.decode_payment_changes(spark, base).where("table_name is not null or has_after or has_before").select(*cols).collect())
    assert a == b
    comp = P.encode_composite(spark, base)
    back = D.decode_frame(comp.withColumnRenamed("value", "value"), D.REWARDABLE)
    assert back.where("outcome = 'rejected'").count() == 0
    orig = {r["seq"]: r["rec"] for r in P.composite_records(spark, base).collect()}
    for r in back.select("seq", "rec").collect():
        assert r["rec"] == orig[r["seq"]], r["seq"]


# Made-up values of a string field, as written in JSON, and the text they stand for (None: refused).
EXACT_TEXTS = [
    ("10.10", "10.10"), ("1e3", "1e3"), ("-0.50E+2", "-0.50E+2"), ("7", "7"), ("12345678901234567890123", "12345678901234567890123"),
    ("true", "true"), ('"[1]"', "[1]"), (r'"{\"a\":1}"', '{"a":1}'), ('"{promo}"', "{promo}"), (r'"\u005b1]"', "[1]"), ('" [1]"', " [1]"),
    (r'"\"type\": 1.50"', '"type": 1.50'), ("[1]", None), ('{"a": 1}', None), ("[]", None), ("1.", None), ("01.5", None), ("1.5.2", None),
]


def test_string_fields_keep_their_exact_text(spark):
    rows = [(i, f'{{"note": "type: 2.50", "after": {{"type" : {v}, "amount": 2.50}}}}') for i, (v, _) in enumerate(EXACT_TEXTS)]
    got = {r.seq: r for r in D.decode_frame(spark.createDataFrame(rows, "seq bigint, value string"), D.PAYMENT_ENVELOPE).collect()}
    assert [got[i].rec and (got[i].rec.after.type, got[i].rec.after.amount) for i, _ in rows] == [t and (t, 2.5) for _, t in EXACT_TEXTS]


def test_a_message_is_one_object(spark):
    one = '{"after": {"id": 1, "type": "card"}}'
    joined = [one + s + one for s in ("", ",", " ", '], "x": [', '], "end": ".", "x": [', ', "x": ', "]} {")]
    whole = '{"meta": [{"a": [{"b": 1}], "c": 2}], "after": {"id": 1}}'
    rows = list(enumerate([*joined, one + "]", whole]))
    got = {r.seq: r.outcome for r in D.decode_frame(spark.createDataFrame(rows, "seq bigint, value string"), D.PAYMENT_ENVELOPE).collect()}
    assert [got[i] for i, _ in rows] == ["rejected"] * 8 + ["decoded"]


def test_plain_messages_skip_the_checks_of_single_fields(spark):
    """Values are made up for the test."""
    values = {
        '7, "amount": 2.5, "type": "x"': (True, "decoded", 7),
        '"7", "amount": 1e3': (True, "decoded", 7),
        '-9223372036854775808': (False, "decoded", -(2**63)),
        '9223372036854775808': (False, "rejected", None),
        '1, "type": "[a]"': (False, "decoded", 1),
        '1, "type": "a\\u001fb"': (False, "decoded", 1),
        '"\\u0000"': (False, "rejected", None),
        '"1\\u001f2"': (False, "rejected", None),
        '1.5': (False, "rejected", None),
        'null, "isFirst": "yes"': (False, "rejected", None),
    }
    df = spark.createDataFrame([(i, '{"id": ' + v + "}") for i, v in enumerate(values)], "i int, value string")
    parsed = df.withColumn("p", F.from_json(D.explicit(F.col("value"), D.PAYMENT), D.text_ddl(D.PAYMENT), D.JSON_OPTIONS))
    plain = [r[0] for r in parsed.orderBy("i").select(D.plain(D.PAYMENT, F.col("value"), F.col("p"))).collect()]
    got = D.decode_frame(df, D.PAYMENT).orderBy("i").select("outcome", "rec.id").collect()
    assert [(bool(p), *r) for p, r in zip(plain, got)] == list(values.values())


def test_values_of_the_right_type_are_parsed_once(spark):
    """Only messages whose typed values may differ from what was sent are read as text.  Values are made up for the test."""
    values = {
        '7, "amount": 2.5, "type": "x"': (True, 7, "x"),
        '7, "type": 12': (True, 7, "12"),
        '7, "type": 1.50': (False, 7, "1.50"),
        '7, "type": "[a]"': (False, 7, "[a]"),
        '"7", "type": "x"': (False, 7, "x"),
        '7, "amount": "NaN"': (False, None, None),
        '7, "type": {"a": 1}': (False, None, None),
    }
    df = spark.createDataFrame([(i, '{"id": ' + v + "}") for i, v in enumerate(values)], "i int, value string")
    w, first = F.col("w"), F.get(F.col("w.m"), F.lit(0))
    parsed = D.materialize(df, D.wrapped(F.col("value"), D.typed_ddl(D.PAYMENT)), "w").orderBy("i")
    direct = [r[0] for r in parsed.select(D.whole(w) & D.certain(D.PAYMENT, first)).collect()]
    got = D.decode_frame(df, D.PAYMENT).orderBy("i").select("rec.id", "rec.type").collect()
    assert [(d, *r) for d, r in zip(direct, got)] == list(values.values())


def test_quoted_numbers_and_booleans_are_read_with_their_types(spark):
    """Such messages needn't be checked field by field, and give what that check gives.  Values are made up for the test."""
    values = {
        '"7"': True,
        '"-7", "amount" : "12.50", "isFirst":"false"': True,
        '7, "amount": "-0.0", "taxAmount": "3"': True,
        '"7", "other": {"amount": "1.5"}, "type": "x \\"id\\": \\"8\\""': True,
        '"7", "type": 1.50': False,
        '"007"': False,
        '7, "amount": "1e3"': False,
        '7, "amount": "-0"': False,
        '"7.0"': False,
        '"7"8': False,
        '7, "isFirst": "True"': False,
        '"123456789012345678901"': False,
    }
    df = spark.createDataFrame([(i, '{"id": ' + v + "}") for i, v in enumerate(values)], "i int, value string")
    v, w = F.col("value"), F.col("w")
    parsed = D.materialize(df, D.read_typed(v, D.PAYMENT), "w").orderBy("i")
    direct = [r[0] for r in parsed.select(D.whole(w) & D.certain(D.PAYMENT, F.get(F.col("w.m"), F.lit(0)))).collect()]
    assert direct == list(values.values())
    checked = D.materialize(df, D.checked(D.PAYMENT, v, F.lit(True)), "d").orderBy("i").select("d.*").collect()
    got = D.decode_frame(df, D.PAYMENT).orderBy("i").select("outcome", "reason", "rec").collect()
    assert list(map(str, got)) == list(map(str, checked))
