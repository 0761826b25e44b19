"""Landing feeds: how messages are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from perkflow.plans import engine
from perkflow.plans.feeds import land_feeds
from tests.feedkit import payment, write_feeds


def test_landing_takes_more_tasks_for_more_messages(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(engine, "TASK_ROWS", 20)
    # Made-up payments, each of them landed twice.
    messages = [payment(i, i % 7, 5, True) for i in range(200)]
    base = write_feeds(spark, {"payment_feed": messages + messages})
    landed = land_feeds(spark, base, str(tmp_path / "landed"))
    assert [tuple(r) for r in landed.groupBy("feed", "outcome").count().collect()] == [("payment_feed", "decoded", 200)]
    files = spark.read.parquet(str(tmp_path / "landed/staged/payment_feed")).groupBy(F.input_file_name()).count()
    assert files.count() > 15
