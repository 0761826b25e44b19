"""Builds small feed folders from hand-written messages, for tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import SparkSession

from perkflow import schemas as S

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def msg(seq: int, value, key: str | None = None) -> tuple:
    v = value if (value is None or isinstance(value, str)) else json.dumps(value)
    return (seq, key, v, 0, seq, T0 + dt.timedelta(seconds=seq))


def payment(seq, bill, user, first, status="pending", type_="card", pid=None, before=None, amount=1.0, **kw):
    after = {"id": pid or seq, "billId": bill, "userId": user, "isFirst": first, "status": status,
             "type": type_, "amount": amount, **kw}
    return msg(seq, {"tableName": "payments", "operationType": "u" if before else "c", "before": before,
                     "after": after})


def user(seq, uid, inserted, mail="m@x", special=False):
    return msg(seq, {"tableName": "user", "operationType": "u", "before": None,
                     "after": {"id": uid, "inserted": inserted, "isSpecial": special, "mail": mail}})


def campaign(seq, cid, version, type_):
    return msg(seq, {"id": cid, "lastChangeTimeInstance": version, "from": 0, "to": 10, "type": type_,
                     "calculationBase": "5.0", "calculationType": "fixed"})


def write_feeds(spark: SparkSession, feeds: dict[str, list[tuple]], root: str | None = None) -> str:
    """Write every feed (missing ones empty) as ``<root>/<feed>.parquet``; returns root."""
    # A fresh scratch folder for this test's made-up feeds.
    root = root or tempfile.mkdtemp(prefix="perkflow-feeds-")
    for name in S.ALL_FEEDS:
        rows = feeds.get(name, [])
        spark.createDataFrame(rows, S.FEED_DDL).coalesce(1).write.mode("append").parquet(
            os.path.join(root, f"{name}.parquet")
        )
    return root
