"""Raw message feeds: read them as batch or streaming DataFrames.

A feed is a table of delivered messages with the layout of a message log:
``seq`` (arrival order, comparable across feeds), ``key``, ``value`` (JSON
text, null for a tombstone), ``topic_partition``, ``topic_offset`` and
``msg_ts``.  Feeds land as parquet folders; a Kafka topic with the same
columns can be read with ``read_kafka``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow.schemas import FEED_DDL


def feed_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one feed with its fixed schema (no inference)."""
    return spark.read.schema(FEED_DDL).parquet(feed_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than the cluster has cores over all cores.

    A feed stored as one large row group is read by one task, and the JSON
    decode after it would run on a single core.  Inputs that already have as
    many splits as cores (any large feed) are returned unchanged, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def stream_feed(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one feed; new files are picked up as they land.

    The path is a glob, so a feed stored as one parquet file and a feed
    folder that keeps receiving files are read alike.
    """
    r = spark.readStream.schema(FEED_DDL)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(feed_path(base, name) + "*")


def read_kafka(
    spark: SparkSession, topics: Iterable[str], options: dict[str, str], streaming: bool = False
) -> DataFrame:
    """Read Kafka topics as log messages: the feed layout without ``seq``, tagged with the topic.

    ``options`` are passed through as ``kafka.*`` client settings (broker
    address, SSL and so on).  Kafka has no arrival order over partitions and
    topics: :func:`perkflow.streaming.landing.land_topics` gives the messages
    one and lands them as feeds.  Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    r = reader.format("kafka").option("subscribe", ",".join(topics))
    for k, v in options.items():
        r = r.option(k if k.startswith("kafka.") or k in ("startingOffsets", "endingOffsets") else f"kafka.{k}", v)
    return log_messages(r.load())


def log_messages(records: DataFrame) -> DataFrame:
    """Kafka records as messages: ``feed, key, value, topic_partition, topic_offset, msg_ts``."""
    return records.select(
        F.col("topic").alias("feed"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("msg_ts"),
    )


def tag_feed(df: DataFrame, name: str) -> DataFrame:
    """Add the feed name as a ``feed`` column."""
    return df.withColumn("feed", F.lit(name))


def union_feeds(dfs: Iterable[DataFrame]) -> DataFrame:
    dfs = list(dfs)
    if not dfs:
        raise ValueError("at least one feed is needed")
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def write_messages(df: DataFrame, path: str) -> None:
    """Write ``(seq, key, value)`` messages as JSON lines; a rerun replaces the folder."""
    df.select("seq", "key", "value").write.mode("overwrite").json(path)
