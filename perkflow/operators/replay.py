"""One processing order for messages of several logs.

A log orders the messages of each of its partitions, but has no number that all
partitions share.  Reading whichever partition has the earliest next message
gives one order over all.  That merge needs no merging: a message can't be taken
before those ahead of it in its partition, so it goes where the latest
timestamp up to it belongs.  A running maximum per partition and one sort over
the cluster do the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkflow.operators.chunks import SeqChunks, running_max
from perkflow.session import job_dir

ROW_BITS = 33  # of monotonically_increasing_id, below the number of the partition


def numbered(rows: DataFrame, order: list[str], name: str = "position", after: int = 0) -> DataFrame:
    """Number all rows in ``order`` without gaps, from ``after + 1``.

    Rows are sorted over the cluster and written once; only the number of rows
    in each part is gathered.  ``order`` must tell rows apart that differ.
    """
    spark, path = rows.sparkSession, job_dir(rows.sparkSession, "numbered")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_row", ROW_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(F.count("*").alias("_rows")).select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + F.lit(after + 1)
    # One row for each part of the sort: never more than Spark has tasks in a stage.
    return rows.join(F.broadcast(parts), "_part").withColumn(name, number.cast("bigint")).drop("_row", "_part", "_before")


def replay_order(messages: DataFrame, tie: str | None = None, name: str = "position", after: int = 0, chunk_rows: int = 4_000_000) -> DataFrame:
    """Add ``name``: each message's place in one order over all feeds and partitions.

    ``messages`` has ``feed, topic_partition, topic_offset, msg_ts``.  Within a
    partition places follow the offset, also where ``msg_ts`` goes back.  No two
    messages share a place.  ``tie`` orders messages with equal offsets.
    """
    key = F.concat_ws("/", "feed", F.col("topic_partition").cast("string"))
    chunks = SeqChunks.plan([messages], target_rows=chunk_rows, seq="topic_offset")
    due = running_max(messages.withColumn("_log", key), "_log", "msg_ts", "_due", chunks, order="topic_offset", tiebreak=F.col(tie) if tie else None)
    order = ["_due", "feed", "topic_partition", "topic_offset", *([tie] if tie else [])]
    return numbered(due.drop("_log"), order, name, after).drop("_due")
