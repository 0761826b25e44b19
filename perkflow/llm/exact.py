"""Exact duplicates: frequent texts are settled on the map side, the others by a shuffle.

A text shared by a large part of the corpus would send all its rows to one
task.  Frequent-items sketches (``approx_top_k``, a Misra-Gries summary) name
the digests that may be that frequent; an exact count verifies them.  The
verified ones are few, so their outcome is broadcast and their rows never
move.  All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.llm.common import text_of, written


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 sketches: int = 64, frequent: int = 32, tracked: int = 512) -> DataFrame:
    """For every document, the one that stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are
    equal when all their characters are; null counts as the empty text.  The
    largest ``doc_id`` stays.  A null ``doc_id`` stays only if no other row
    has its text.  Repeated rows of one document share its outcome and count
    in ``group_size``.  An empty table gives an empty result.

    Digests are dealt to ``sketches`` sketches, each tracking ``tracked`` of
    them and naming at most ``frequent``: at most ``sketches * frequent`` rows
    are broadcast, whatever the size of the corpus.
    """
    digests = written(docs.select(F.col(key).alias("doc_id"), F.sha2(text_of(text), 256).alias("text_sha256")),
                      "exact-digests")
    outcome = (F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    candidates = (digests.groupBy(F.pmod(F.xxhash64("text_sha256"), F.lit(sketches)).alias("sketch"))
                  .agg(F.expr(f"approx_top_k(text_sha256, {frequent}, {tracked})").alias("top"))
                  .select(F.explode("top.item").alias("text_sha256")))
    least = max(2, digests.count() // (sketches * tracked))
    winners = written(digests.join(F.broadcast(candidates), "text_sha256").groupBy("text_sha256").agg(*outcome)
                      .where(F.col("group_size") >= least), "exact-frequent")

    split = digests.join(F.broadcast(winners), "text_sha256", "left")
    settled = split.where(F.col("group_size").isNotNull())
    others = split.where(F.col("group_size").isNull()).select("doc_id", "text_sha256")
    grouped = others.join(others.groupBy("text_sha256").agg(*outcome), "text_sha256")
    return settled.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
