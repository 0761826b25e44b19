"""Helpers shared by the corpus operators: written tables, running totals, words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkflow.session import job_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder under the shared one and read them back.

    Later steps then start from files that every executor can read, whatever
    happened to the executor that computed them.
    """
    path = job_dir(rows.sparkSession, f"llm/{name}")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_of(name: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def running_total(rows: DataFrame, value: str | Column, key: Sequence[str], within: Sequence[str] = (),
                  name: str = "before", parts: int = 512) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same group.

    Rows of a group are ordered by a hash of the first column of ``key``, then
    by all of ``key``.  Each group is cut into
    ``parts`` by that hash; parts are summed first and then scanned side by
    side, so that no task has to hold a large group.  ``rows`` is read twice:
    pass a written table.  Columns in ``within`` must not be null.
    """
    value = F.col(value) if isinstance(value, str) else value
    rows = rows.withColumns({"_value": value.cast("long"), "_hash": F.xxhash64(key[0])})
    rows = rows.withColumn("_part", F.pmod("_hash", F.lit(parts)))
    group = [*within, "_part"]
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts_before = rows.groupBy(*group).agg(F.sum("_value").alias("_sum")).select(
        *group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_parts_before"))
    scan = Window.partitionBy(*group).orderBy("_hash", *key).rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_rows_before", F.coalesce(F.sum("_value").over(scan), F.lit(0)))
    return (scanned.join(parts_before, group)
            .withColumn(name, F.col("_parts_before") + F.col("_rows_before"))
            .drop("_value", "_hash", "_part", "_parts_before", "_rows_before"))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of anything but ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def text_runs(batches: Iterator[pa.RecordBatch], key: str = "doc_id", text: str = "text",
              chars: int = 1 << 20) -> Iterator[tuple[list, list[str]]]:
    """Keys and texts of Arrow batches in runs of about ``chars`` characters, to bound a worker's memory."""
    for batch in batches:
        keys, texts, size = [], [], 0
        for k, t in zip(batch.column(key), batch.column(text), strict=True):
            keys.append(k.as_py())
            texts.append(t.as_py() or "")
            size += len(texts[-1])
            if size >= chars:
                yield keys, texts
                keys, texts, size = [], [], 0
        if keys:
            yield keys, texts
