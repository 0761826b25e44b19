"""The batch engine against the row-by-row model, on the given tables."""

from __future__ import annotations

import pytest

from perkflow import schemas as S
from perkflow.plans.engine import LITERAL, Engine, EngineOptions

from . import model as M
from .conftest import dataset_dirs, raw_rows


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    dirs = dataset_dirs(data_root)
    match = [d for d in dirs if d.endswith(request.param)]
    if not match:
        pytest.skip(f"{request.param} not present")
    return match[0]


def _model_inputs(base, feeds=S.PAYMENT_FEEDS):
    pay = {n: raw_rows(base, n) for n in feeds}
    return pay, raw_rows(base, S.USER_FEED), raw_rows(base, S.CAMPAIGN_FEED)


COLS = ["seq", "bill_key", "actor_key", "user_id", "campaign_id", "reward_user_id", "reward_email", "currency", "amount"]


def test_rewards_match_model(spark, base):
    got = _rows(Engine.from_folder(spark, base).rewards(), COLS)
    want = sorted(M.rewards(*_model_inputs(base)))
    assert got == want
    assert len(got) > 0


def test_literal_rewards_match_model(spark, base):
    got = _rows(Engine.from_folder(spark, base, LITERAL).rewards(), COLS)
    want = sorted(M.rewards(*_model_inputs(base, ("payment_feed",)), campaign_key="actor", null_before="blank"))
    assert got == want


def test_bill_headers_match_model(spark, base):
    e = Engine.from_folder(spark, base)
    got = _rows(e.headers, ["seq", "bill_key", "pos", "initiator_id", "type", "state", "actor_key"])
    pay, _, _ = _model_inputs(base)
    want = sorted(
        (h["seq"], h["bill_key"], h["pos"], h["initiator_id"], h["type"], h["state"], h["actor_key"])
        for h in M.fold_bills(M.payment_changes(pay))
    )
    assert got == want


@pytest.mark.parametrize("split", ["hot", "all"])
def test_chunked_scans_equal_single_chunk(spark, data_root, split):
    """Splitting keys (hot ones or all) into many seq chunks must not change any result."""
    base = f"{data_root}/sf0.01"
    one = Engine.from_folder(spark, base)
    many = Engine.from_folder(spark, base, EngineOptions(chunk_rows=200, split=split))
    assert many.chunks.n > 10
    if split == "hot":
        hot = many.chunks.hot_keys(many.headers, "actor_key")
        assert hot and len(hot) < 50
    hcols = ["seq", "bill_key", "pos", "initiator_id", "type", "state"]
    assert _rows(one.headers, hcols) == _rows(many.headers, hcols)
    assert _rows(one.rewards(), COLS) == _rows(many.rewards(), COLS)
    pcols = ["bill_key", "pos", "payment_id", "payment_amount"]
    assert _rows(one.bill_payments, pcols) == _rows(many.bill_payments, pcols)
