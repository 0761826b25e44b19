"""Log topics get one arrival order as they land."""

from __future__ import annotations

import datetime as dt
import tempfile

from perkflow.sources.feeds import log_messages, read_feed
from perkflow.streaming.landing import land_topics

RECORDS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def record(topic, partition, offset, second):
    """A made-up Kafka record."""
    at = dt.datetime(2025, 3, 1, 12, 0, second, tzinfo=dt.timezone.utc)
    return b"k", f"{topic}-{partition}-{offset}".encode(), topic, partition, offset, at


def landed(spark, base):
    rows = [r for feed in ("payment_feed", "user_feed") for r in read_feed(spark, base, feed).select("seq", "value").collect()]
    return [r.value for r in sorted(rows)], [r.seq for r in sorted(rows)]


def test_messages_land_in_one_order_without_shared_numbers(spark):
    source, base, root = (tempfile.mkdtemp(prefix="perkflow-landing-") for _ in range(3))
    add = lambda *records: spark.createDataFrame(list(records), RECORDS).coalesce(1).write.mode("append").parquet(source)
    land = lambda: land_topics(spark, log_messages(spark.readStream.schema(RECORDS).parquet(source)), base,
                               {"pay": "payment_feed", "usr": "user_feed"}, root)
    # The same time, partitions ten apart and offsets a hundred apart; a clock that goes back; a topic nobody asked for.
    add(record("pay", 1, 5, 9), record("pay", 11, 5, 9), record("pay", 1, 105, 9), record("usr", 0, 1, 8), record("usr", 0, 2, 3),
        record("other", 0, 0, 1), record("pay", 2, 7, 4))
    land()
    first = ["pay-2-7", "usr-0-1", "usr-0-2", "pay-1-5", "pay-1-105", "pay-11-5"]
    assert landed(spark, base) == (first, [1, 2, 3, 4, 5, 6])
    add(record("usr", 0, 3, 1), record("pay", 1, 106, 2))
    land()
    land()
    assert landed(spark, base) == ([*first, "usr-0-3", "pay-1-106"], list(range(1, 9)))
