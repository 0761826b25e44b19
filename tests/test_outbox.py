"""Messages reach a topic once, whatever stops a run."""

from __future__ import annotations

from dataclasses import dataclass, field

import pytest
from pyspark.sql import functions as F

from perkflow.plans import rewarding
from perkflow.sources.outbox import KafkaTopic, deliver, ids_of
from perkflow.streaming import jobs

from .feedkit import campaign, payment, user, write_feeds


@dataclass
class Failing:
    """A made-up topic kept as a table; each of ``stops`` is how many messages get through before an attempt fails."""

    path: str
    stops: list[int] = field(default_factory=list)
    asked: list[int] = field(default_factory=list)

    def send(self, messages):
        if self.stops:
            messages.orderBy("id").limit(self.stops.pop(0)).write.mode("append").parquet(self.path)
            raise ConnectionError("made-up failure after sending")
        messages.write.mode("append").parquet(self.path)

    def received(self, spark, since):
        self.asked.append(since)
        return spark.read.schema("id string, key string, value string").parquet(self.path).select("id")


@pytest.fixture
def base(spark):
    return write_feeds(spark, {"user_feed": [user(1, "9", 5)], "campaign_feed": [campaign(2, 40, 1, "card")],
                               "payment_feed": [payment(n, 5, 9, n == 3) for n in range(3, 9)]})


def ids(spark, topic):
    return sorted(r.id for r in spark.read.parquet(topic.path).collect())


def test_a_stopped_stream_repeats_no_message(spark, tmp_path, base):
    topic = Failing(f"{tmp_path}/topic", [2, 4])  # the second attempt sends all that is left, and stops before its commit
    for _ in range(2):
        with pytest.raises(Exception, match="made-up failure"):
            jobs.stream_reward_messages(spark, base, f"{tmp_path}/job", topic=topic)
    jobs.stream_reward_messages(spark, base, f"{tmp_path}/job", topic=topic)
    assert ids(spark, topic) == [f"{n}-1" for n in range(3, 9)]
    write_feeds(spark, {"payment_feed": [payment(9, 5, 9, False)]}, base)
    jobs.stream_reward_messages(spark, base, f"{tmp_path}/job", topic=topic)
    assert ids(spark, topic) == [f"{n}-1" for n in range(3, 10)]
    assert len(topic.asked) == 2


def test_a_repeated_batch_run_sends_what_is_new(spark, tmp_path, base):
    topic = Failing(f"{tmp_path}/topic")
    for n in (9, 10):
        rewarding.sink_rewards(spark, base, f"{tmp_path}/out", topic)
        write_feeds(spark, {"payment_feed": [payment(n, 5, 9, False)]}, base)
    assert ids(spark, topic) == sorted(f"{n}-1" for n in range(3, 10))


def test_equal_messages_of_one_update_are_told_apart(spark, tmp_path):
    topic = Failing(f"{tmp_path}/topic", [1])
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, None, "x")], "seq long, key string, value string")
    with pytest.raises(ConnectionError):
        deliver(rows, topic, f"{tmp_path}/note")
    deliver(rows, topic, f"{tmp_path}/note")
    deliver(rows.limit(0), topic, f"{tmp_path}/note")
    assert ids(spark, topic) == ["1-1", "1-2", "1-3"]


def test_kafka_records_carry_ids(spark):
    records = KafkaTopic("rewards").records(spark.createDataFrame([("3-1", "9", "{}")], "id string, key string, value string"))
    assert records.dtypes[2] == ("headers", "array<struct<key:string,value:binary>>")
    plain = records.withColumn("headers", F.lit(None).cast(records.schema["headers"].dataType))
    assert [r.id for r in ids_of(records.unionByName(plain)).collect()] == ["3-1"]
