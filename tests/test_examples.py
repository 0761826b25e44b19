"""Whole-engine cases on a few hand-written messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.functions import decode as D
from perkflow.plans.engine import LITERAL, Engine

from .feedkit import campaign, msg, payment, user, write_feeds


def test_payment_without_bill_earns_by_type(spark):
    base = write_feeds(spark, {"user_feed": [user(1, "9", 5)], "campaign_feed": [campaign(2, 40, 1, "wallet")],
                               "payment_feed": [payment(3, None, 9, True, "pending", "wallet")]})
    engine = Engine.from_folder(spark, base)
    assert [(h.bill_key, h.state, h.type, h.initiator_id) for h in engine.headers.collect()] == [("null", 2, "wallet", 9)]
    assert [(r.user_id, r.campaign_id) for r in engine.rewards().collect()] == [("9", 40)]
    assert Engine.from_folder(spark, base, LITERAL).rewards().count() == 0  # no campaign is of type "9"


@pytest.mark.parametrize(("field", "text", "outcome"), [
    ("type", "{promo}", "decoded"), ("type", "[card]", "decoded"), ("type", {"a": 1}, "rejected"), ("type", [1], "rejected"),
    ("amount", "NaN", "rejected"), ("amount", "-Infinity", "rejected"), ("amount", "1e3", "decoded"),
])
def test_fields_that_look_like_something_else(spark, field, text, outcome):
    message = msg(1, {"tableName": "payments", "operationType": "c", "before": None, "after": {"id": 1, field: text}})
    row = D.decode_frame(spark.createDataFrame([message], S.FEED_DDL), D.PAYMENT_ENVELOPE).select("outcome", F.col(f"rec.after.{field}").alias("got")).first()
    assert row.outcome == outcome
    if outcome == "decoded" and field == "type":
        assert row.got == text
