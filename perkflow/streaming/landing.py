"""Land log topics as feeds.

Kafka numbers messages within a partition only, while every order-dependent
step of the engine needs one arrival order over all feeds.  Messages get it as
they land: each micro-batch is put into replay order and numbered on from the
last one.  Different messages never share a number, and a partition's messages
keep their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow.operators.replay import replay_order
from perkflow.plans.incremental import RunStore
from perkflow.session import job_dir
from perkflow.sources.feeds import feed_path
from perkflow.streaming.jobs import run_stream

FEED_COLUMNS = ["seq", "key", "value", "topic_partition", "topic_offset", "msg_ts"]


def land_topics(spark: SparkSession, messages: DataFrame, base: str, feeds: dict[str, str], root: str | None = None) -> None:
    """Land a stream of log messages in the feed folders of ``base``, until the available ones are consumed.

    ``messages`` comes from :func:`perkflow.sources.feeds.read_kafka`;
    ``feeds`` names the feed of every topic, and other topics are left out.
    With the same ``root`` a later call goes on where the last one ended.  A
    micro-batch that is repeated after a stop gives its messages the same
    numbers; what it lands twice are landing copies, which every reader drops.
    """
    store = RunStore(spark, root or job_dir(spark, "land_topics"))
    name = F.create_map(*[F.lit(x) for pair in feeds.items() for x in pair])

    def land(batch: DataFrame, run: int) -> None:
        last = store.read("last", store.previous(run), "seq bigint")
        after = (last.first().seq if last is not None else 0) or 0
        known = batch.withColumn("feed", name[F.col("feed")]).where("feed is not null")
        landed = store.write(replay_order(store.write(known, "messages", run), name="seq", after=after), "landed", run)
        store.write(landed.agg(F.coalesce(F.max("seq"), F.lit(after)).cast("bigint").alias("seq")), "last", run)
        for feed in sorted(set(feeds.values())):
            landed.where(F.col("feed") == feed).select(*FEED_COLUMNS).write.mode("append").parquet(feed_path(base, feed))
        store.commit(run)

    run_stream(messages, store.root, land)
