"""Per-key running computations that stay parallel for hot keys.

Most of the engine is order-dependent per key: the winner of a user so far,
the bill after each payment change, the campaign in force at an arrival
position.  A window partitioned by the key alone would put a hot key (a
corporate payer, the shared ``"null"`` bill, one of a handful of campaign
types) into a single task.

Instead the arrival order ``seq`` is cut into contiguous chunks, and every
scan runs in two levels, as a parallel prefix scan:

1. a local running window per ``(key, chunk)``, plus one summary row per
   ``(key, chunk)``;
2. a window over the summaries per key (at most ``n_chunks`` rows per key)
   gives each chunk the value carried in from the chunks before it, which is
   joined back on ``(key, chunk)`` and combined with the local value.

The rows are shuffled once, on ``(key, chunk)``; only the small summaries
move again.  The number of tasks grows with the rows, and large keys are cut
into pieces of one task each, so that a task's memory doesn't grow with the input.  A stored state can seed the scan as chunk ``-1``: incremental
runs and micro-batches use that to continue where the previous run stopped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkflow.session import shared_dir

CHUNK = "_chunk"
SEED_CHUNK = -1
TASK_ROWS = 100_000  # rows that a task should sort at once


@dataclass(frozen=True)
class SeqChunks:
    """Cuts ``seq`` into ``n`` contiguous ranges of equal width."""

    lo: float = 0.0
    width: float = math.inf
    n: int = 1
    target: int = 4_000_000  # rows per chunk
    split: str = "hot"  # "hot": split only keys larger than a chunk; "all": every key

    @property
    def single(self) -> bool:
        return self.n <= 1

    @property
    def pieces(self) -> int:
        """Pieces of a chunk for keys that are split because of their size."""
        return max(1, math.ceil(self.target / TASK_ROWS))

    def by_key(self, df: DataFrame, *keys: str) -> DataFrame:
        """``df`` shuffled on ``keys``, with more tasks for more rows."""
        if self.single:
            return df.repartition(*keys)
        usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(max(usual, math.ceil(self.n * self.target / TASK_ROWS)), *keys)

    def hot_keys(self, df: DataFrame, key: str) -> list | None:
        """Keys with more rows than one piece of a chunk holds, estimated from a sample of ``df``.

        ``None`` means every key is split.  A key missed here is scanned whole
        in one task (still correct).  No more than about ``2 n`` times
        ``pieces`` keys can be that large.
        """
        if self.split == "all":
            return None
        size = self.target / self.pieces
        frac = min(1.0, 400.0 / max(1, size))
        cutoff = max(1, int(0.5 * size * frac))
        sample = df if frac >= 1.0 else df.sample(fraction=frac, seed=17)
        rows = (
            sample.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= cutoff)
            .collect()
        )
        return [r[0] for r in rows]

    def chunk_of(self, key: Column, seq: Column, hot: list | None) -> Column:
        """Chunk of a row: its seq range for a split key, 0 for a key scanned whole.

        Where only large keys are split, their ranges are pieces of chunks.
        """
        if hot is None:
            return self.chunk(seq)
        return F.when(key.isin(hot), self.chunk(seq, self.pieces)).otherwise(F.lit(0).cast("bigint"))

    def chunk(self, seq: Column, pieces: int = 1) -> Column:
        if self.single:
            return F.lit(0).cast("bigint")
        # Monotone in seq, so every chunk is a contiguous range of arrival order.
        c = F.floor((seq.cast("double") - F.lit(self.lo)) / F.lit(self.width / pieces)).cast("bigint")
        return F.least(F.greatest(c, F.lit(0).cast("bigint")), F.lit(self.n * pieces - 1).cast("bigint"))

    @classmethod
    def plan(
        cls,
        frames: list[DataFrame],
        target_rows: int = 4_000_000,
        seq: str = "seq",
        split: str = "hot",
    ) -> "SeqChunks":
        """Size chunks from the row count and seq range of ``frames``.

        Runs one small aggregation over the ``seq`` column only (the parquet
        scan reads that column alone).  Each chunk then holds about
        ``target_rows`` rows of all keys together, so no key contributes more
        than that to one task.
        """
        u = None
        for f in frames:
            s = f.select(F.col(seq).alias("s"))
            u = s if u is None else u.unionByName(s)
        row = u.agg(F.min("s").alias("lo"), F.max("s").alias("hi"), F.count("s").alias("n")).first()
        if row is None or row["n"] == 0 or row["lo"] is None:
            return cls()
        n = max(1, math.ceil(row["n"] / max(1, target_rows)))
        if n <= 1 or row["hi"] == row["lo"]:
            return cls()
        lo, hi = float(row["lo"]), float(row["hi"])
        return cls(lo=lo, width=(hi - lo) / n * (1 + 1e-12) or 1.0, n=n, target=target_rows, split=split)


SINGLE = SeqChunks()


def materialize_once(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from there.

    Used where one intermediate result feeds two branches of a plan: without
    it, each branch would recompute it from the source.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def running_max(
    rows: DataFrame,
    key: str,
    value: str,
    out: str,
    chunks: SeqChunks = SINGLE,
    strict: bool = False,
    descending: bool = False,
    seed: DataFrame | None = None,
    order: str = "seq",
    tiebreak: Column | None = None,
) -> DataFrame:
    """Add ``out``: the max of ``value`` over earlier rows of the same ``key``.

    Rows are ordered by ``order`` (descending if asked); ``strict`` leaves the
    row itself out.  Rows whose ``value`` is null take part only as positions.
    ``seed`` (``key``, ``value``) is a value carried in from before the first
    row, e.g. a stored winner.  ``tiebreak`` orders rows with equal ``order``.

    With several chunks (or a seed) the input is written once, chunk maxima
    come from a partial aggregation of it, and the rows are shuffled once, on
    ``(key, chunk)``, joined to the value carried into their chunk and scanned.
    """
    o = F.col(order).desc() if descending else F.col(order).asc()
    orders = [o] + ([tiebreak] if tiebreak is not None else [])
    end = -1 if strict else Window.currentRow
    if chunks.single and seed is None:
        w = Window.partitionBy(key).orderBy(*orders).rowsBetween(Window.unboundedPreceding, end)
        return rows.repartition(key).withColumn(out, F.max(value).over(w))
    if chunks.single:
        # One chunk: the seed enters as a row in front of each key's rows.
        seeded = rows.withColumn("_seed", F.lit(False)).unionByName(
            seed.select(F.col(key), F.col(value), F.lit(True).alias("_seed")), allowMissingColumns=True
        )
        w = Window.partitionBy(key).orderBy(F.col("_seed").desc(), *orders).rowsBetween(Window.unboundedPreceding, end)
        return (
            seeded.repartition(key).withColumn(out, F.max(value).over(w)).where(~F.col("_seed")).drop("_seed")
        )

    base = materialize_once(rows)
    hot = chunks.hot_keys(base, key) if seed is None else None
    if hot is not None and not hot:
        # No key is larger than a chunk: one plain scan per key.
        w = Window.partitionBy(key).orderBy(*orders).rowsBetween(Window.unboundedPreceding, end)
        return chunks.by_key(base, key).withColumn(out, F.max(value).over(w))
    r = base.withColumn(CHUNK, chunks.chunk_of(F.col(key), F.col(order), hot))
    summ = (r if hot is None else r.where(F.col(key).isin(hot))).groupBy(key, CHUNK).agg(F.max(value).alias("_v"))
    if seed is not None:
        s = seed.select(F.col(key), F.lit(SEED_CHUNK).cast("bigint").alias(CHUNK), F.col(value).alias("_v"))
        summ = summ.unionByName(s)
    corder = F.col(CHUNK).desc() if descending else F.col(CHUNK).asc()
    if descending and seed is not None:
        # A seed precedes every chunk, whatever the direction.
        corder = F.when(F.col(CHUNK) == SEED_CHUNK, F.lit(None)).otherwise(F.col(CHUNK)).desc_nulls_first()
    ws = Window.partitionBy(key).orderBy(corder).rowsBetween(Window.unboundedPreceding, -1)
    carried = summ.withColumn("_carry", F.max("_v").over(ws)).where(F.col(CHUNK) != SEED_CHUNK).select(
        key, CHUNK, "_carry"
    )
    w = Window.partitionBy(key, CHUNK).orderBy(*orders).rowsBetween(Window.unboundedPreceding, end)
    return (
        chunks.by_key(r, key, CHUNK)
        .join(carried, [key, CHUNK], "left")
        .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(w)))
        .drop("_carry", CHUNK)
    )


def running_latest(rows: DataFrame, key: str, values: list[str], chunks: SeqChunks = SINGLE, order: str = "seq") -> DataFrame:
    """Replace each of ``values`` by its latest value that is not null in earlier rows of the same ``key``.

    Each result is a struct ``(at, value)`` with the position the value had, or
    null.  The row itself doesn't count.  ``order`` is unique per key.  Keys
    larger than a chunk are split, as in :func:`running_max`, for all values at once.
    """
    placed = {v: F.when(F.col(v).isNotNull(), F.struct(F.col(order).alias("at"), F.col(v).alias("value"))) for v in values}
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    if chunks.single:
        return rows.withColumns({v: F.max(p).over(w) for v, p in placed.items()})
    base = materialize_once(rows)
    hot = chunks.hot_keys(base, key)
    if hot is not None and not hot:
        return base.withColumns({v: F.max(p).over(w) for v, p in placed.items()})
    r = base.withColumn(CHUNK, chunks.chunk_of(F.col(key), F.col(order), hot))
    ends = (r if hot is None else r.where(F.col(key).isin(hot))).groupBy(key, CHUNK).agg(*[F.max(p).alias(f"_{v}") for v, p in placed.items()])
    earlier = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumns({f"_{v}": F.max(f"_{v}").over(earlier) for v in values})
    w = Window.partitionBy(key, CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # What the chunk itself has seen is later than anything carried in.
    return (r.join(carried, [key, CHUNK], "left")
            .withColumns({v: F.coalesce(F.max(p).over(w), F.col(f"_{v}")) for v, p in placed.items()})
            .drop(CHUNK, *[f"_{v}" for v in values]))
