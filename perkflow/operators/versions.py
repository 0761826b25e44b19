"""Versioned lookup tables: latest user per id and latest campaign per type.

A changelog of versioned rows is reduced per key: the row with the greatest
version wins, a null version counts lowest and the later arrival wins a tie.
The same rule gives

* the snapshot (``latest``), an aggregation with map-side partial results;
* the history (``history``): the winner right after every change, where a
  stale change re-emits the stored winner;
* validity ranges, stale changes and version ties, derived from the history.

Rows are described by a :class:`Versioned` table: ``key``, ``seq`` and a
``win`` struct ordered by (has version, version, seq) followed by the payload.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.functions.keys import key_text, version_order
from perkflow.operators.changes import after_image
from perkflow.operators.chunks import SINGLE, SeqChunks, running_max


@dataclass(frozen=True)
class Versioned:
    """A versioned changelog: columns ``key``, ``seq``, ``version`` and ``win``.

    ``win`` is ``struct(rank, payload...)``; comparing two ``win`` values
    compares versions first, then arrival.
    """

    rows: DataFrame
    payload: tuple[str, ...]


def _versioned(df: DataFrame, key: Column, version: Column, payload: list[Column]) -> DataFrame:
    return df.select(
        key.alias("key"),
        F.col("seq"),
        version.alias("version"),
        F.struct(version_order(version, F.col("seq")).alias("rank"), *payload).alias("win"),
    )


def user_versions(users: DataFrame) -> Versioned:
    """Users keyed by id text; version ``inserted``."""
    img = after_image(users)
    payload = [F.col(c) for _, c, _ in S.USER_FIELDS]
    rows = _versioned(img, key_text(F.col("user_id")), F.col("inserted"), payload)
    return Versioned(rows, tuple(c for _, c, _ in S.USER_FIELDS))


def campaign_versions(campaigns: DataFrame, key: Column | None = None) -> Versioned:
    """Campaigns keyed by type text; version ``lastChangeTimeInstance`` (null lowest)."""
    c = campaigns.where(F.col("campaign").isNotNull())
    payload = [F.col("campaign").getField(j).alias(col) for j, col, _ in S.CAMPAIGN_FIELDS]
    k = key if key is not None else key_text(F.col("campaign.type"))
    rows = _versioned(c, k, F.col("campaign.lastChangeTimeInstance"), payload)
    return Versioned(rows, tuple(col for _, col, _ in S.CAMPAIGN_FIELDS))


def latest(v: Versioned) -> DataFrame:
    """The winner per key: key, winner_seq and the payload columns."""
    agg = v.rows.groupBy("key").agg(F.max("win").alias("w"))
    return agg.select("key", F.col("w.rank.seq").alias("winner_seq"), *[F.col(f"w.{p}").alias(p) for p in v.payload])


def history(v: Versioned, chunks: SeqChunks = SINGLE, seed: DataFrame | None = None) -> DataFrame:
    """The winner right after every change.

    Columns: seq, key, version (the row's own), prev (winner before the row,
    a ``win`` struct or null), w (winner after it).
    """
    h = running_max(v.rows, "key", "win", "prev", chunks, strict=True, seed=seed)
    return h.withColumn("w", F.greatest(F.col("prev"), F.col("win")))


def history_table(v: Versioned, h: DataFrame) -> DataFrame:
    """Flat history: seq, key, winner_seq and the winner's payload."""
    return h.select("seq", "key", F.col("w.rank.seq").alias("winner_seq"), *[F.col(f"w.{p}").alias(p) for p in v.payload])


def validity(v: Versioned, h: DataFrame, chunks: SeqChunks = SINGLE) -> DataFrame:
    """Validity ranges: which winner was in force between which arrival positions.

    A range starts at each change that became the winner (its own seq) and
    ends at the next such change of the key (null for the last one).
    """
    starts = h.where(F.col("w.rank.seq") == F.col("seq")).select("key", "seq", "w")
    nxt = running_max(
        starts.withColumn("_neg", -F.col("seq")), "key", "_neg", "_next", chunks, strict=True, descending=True
    )
    return nxt.select(
        "key",
        F.col("seq").alias("valid_from_seq"),
        (-F.col("_next")).alias("valid_to_seq"),
        F.col("seq").alias("winner_seq"),
        *[F.col(f"w.{p}").alias(p) for p in v.payload],
    )


def stale(h: DataFrame) -> DataFrame:
    """Changes that lost to a stored winner: seq, key, version, winner_version."""
    return h.where(F.col("w.rank.seq") != F.col("seq")).select(
        "seq", "key", "version", F.col("w.rank.version").alias("winner_version_raw"),
        F.col("w.rank.has_version").alias("_wh"),
    ).select("seq", "key", "version", F.when(F.col("_wh"), F.col("winner_version_raw")).alias("winner_version"))


def ties(h: DataFrame) -> DataFrame:
    """Changes that replace an equal-version winner by arriving later.

    Columns: seq, key, version, replaced_seq.  Two null versions count as equal.
    """
    prev_version = F.when(F.col("prev.rank.has_version"), F.col("prev.rank.version"))
    return h.where(F.col("prev").isNotNull() & F.col("version").eqNullSafe(prev_version)).select(
        "seq", "key", "version", F.col("prev.rank.seq").alias("replaced_seq")
    )


def winner_state(v: Versioned, seed: DataFrame | None = None) -> DataFrame:
    """Per key winner as a ``win`` struct, merged with an optional stored state."""
    cur = v.rows.groupBy("key").agg(F.max("win").alias("win"))
    if seed is None:
        return cur
    return cur.unionByName(seed.select("key", "win")).groupBy("key").agg(F.max("win").alias("win"))

