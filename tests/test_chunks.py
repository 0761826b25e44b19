"""Per-key scans: how rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from perkflow.operators import chunks
from perkflow.operators.chunks import SeqChunks, running_max


def test_a_large_key_is_cut_into_pieces_of_one_task(spark, monkeypatch):
    monkeypatch.setattr(chunks, "TASK_ROWS", 50)
    rows = spark.range(1000).selectExpr("id AS seq", "if(id % 10 = 0, concat('small', id), 'large') AS key", "id * 37 % 997 AS v")
    plan = SeqChunks.plan([rows], target_rows=500)
    chunk = plan.chunk_of(F.col("key"), F.col("seq"), plan.hot_keys(rows, "key"))
    assert rows.groupBy("key", chunk).count().agg(F.max("count")).first()[0] <= 50
    cut, whole = (running_max(rows, "key", "v", "m", c) for c in (plan, SeqChunks()))
    assert sorted(cut.select("seq", "m").collect()) == sorted(whole.select("seq", "m").collect())


def test_more_rows_are_shuffled_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(chunks, "TASK_ROWS", 50)
    rows = spark.range(1000).withColumnRenamed("id", "seq")
    assert SeqChunks.plan([rows], target_rows=500).by_key(rows, "seq").rdd.getNumPartitions() == 20
