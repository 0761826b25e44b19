"""Send messages to a topic once, also when a run is repeated after a stop.

A topic cannot take part in a run's commit: a run that stops after sending and
before its commit is repeated, and would send everything again.  So a run notes
when it starts to send.  A repeated run finds that note, looks up which messages
the topic has received since, and sends the others.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkflow.session import path_exists, read_text, write_text

#: Name of the header that carries a message's id.
ID_HEADER = "message-id"


class Topic(Protocol):
    """Where messages (``id, key, value``) go, and where their ids can be read again."""

    def send(self, messages: DataFrame) -> None: ...

    def received(self, spark: SparkSession, since: int) -> DataFrame:
        """Column ``id`` of the messages received since a time in milliseconds; earlier ones may be among them."""
        ...


def deliver(messages: DataFrame, topic: Topic, note: str) -> None:
    """Send ``messages`` (``seq, key, value``), but for those that an earlier attempt has sent.

    ``note`` is a file of this run alone, which keeps the time of its first
    attempt.  ``messages`` should be written rows.  A message's id is its
    ``seq`` and its place among the messages of that ``seq``, so a repeated run
    gives it the same one.  An earlier attempt must have ended.
    """
    spark = messages.sparkSession
    place = F.row_number().over(Window.partitionBy("seq").orderBy("key", "value"))
    messages = messages.select(F.concat_ws("-", "seq", place).alias("id"), "key", "value")
    if path_exists(spark, note):
        messages = messages.join(topic.received(spark, int(read_text(spark, note))), "id", "left_anti")
    else:
        write_text(spark, note, str(int(time.time() * 1000)))
    topic.send(messages)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic (needs the Spark Kafka connector); message ids travel in a header.

    ``options`` are client settings such as ``bootstrap.servers``.  ``skew_ms``
    is how far clocks of brokers and of this program may differ.  Spark sends
    the rows of a failed task again when it retries the task within a run;
    readers can tell such repeats by the header.
    """

    name: str
    options: dict[str, str] = field(default_factory=dict)
    skew_ms: int = 600_000

    def _settings(self) -> dict[str, str]:
        return {k if k.startswith("kafka.") else f"kafka.{k}": v for k, v in self.options.items()}

    def records(self, messages: DataFrame) -> DataFrame:
        """Messages as the connector takes them."""
        header = F.struct(F.lit(ID_HEADER).alias("key"), F.encode("id", "UTF-8").alias("value"))
        return messages.select(F.col("key").cast("string"), F.col("value").cast("string"), F.array(header).alias("headers"))

    def send(self, messages: DataFrame) -> None:
        self.records(messages).write.format("kafka").options(**self._settings()).option("topic", self.name).save()

    def received(self, spark: SparkSession, since: int) -> DataFrame:
        records = (spark.read.format("kafka").options(**self._settings()).option("subscribe", self.name)
                   .option("includeHeaders", "true").option("startingTimestamp", str(since - self.skew_ms))
                   .option("startingOffsetsByTimestampStrategy", "latest").load())
        return ids_of(records)


def ids_of(records: DataFrame) -> DataFrame:
    """The message ids in the headers of Kafka records; records without one are left out."""
    return records.select(F.explode("headers").alias("h")).where(F.col("h.key") == ID_HEADER).select(F.decode("h.value", "UTF-8").alias("id"))
