"""As-of join on arrival order.

A stream of actions looks up a versioned table as it stood when each action
arrived: the winner among the table's rows with the same key and a smaller
``seq``.  Actions without such a row are dropped (inner join).

This is a union of both inputs followed by a running max of the versioned
``win`` struct per key (:func:`perkflow.operators.chunks.running_max`), so it
costs one shuffle on ``(key, seq chunk)`` and never pairs rows: no range join,
no per-key quadratic work, and a hot key is spread over its seq chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow.operators.chunks import SINGLE, SeqChunks, running_max


def asof_join(
    actions: DataFrame,
    action_key: Column,
    table: DataFrame,
    out: str,
    chunks: SeqChunks = SINGLE,
    seed: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Attach to every action the ``win`` struct of ``table`` in force before it.

    ``actions`` needs ``seq``; ``table`` has ``key``, ``seq`` and ``win``.
    ``seed`` (``key``, ``win``) is a stored winner that precedes every row.
    Returns the action columns plus ``out`` (the matched ``win`` struct).
    ``how="left"`` keeps unmatched actions with a null ``out``;
    ``how="anti"`` returns only those.
    """
    cols = actions.columns
    a = actions.select(action_key.alias("_k"), F.col("seq").alias("_s"), F.struct(*cols).alias("_a"))
    d = table.select(F.col("key").alias("_k"), F.col("seq").alias("_s"), "win")
    if seed is not None:
        seed = seed.select(F.col("key").alias("_k"), "win")
    u = a.unionByName(d, allowMissingColumns=True)
    # On equal seq an action sorts before a table row, so it sees only earlier rows.
    scanned = running_max(
        u, "_k", "win", "_m", chunks, strict=False, seed=seed, order="_s", tiebreak=F.col("_a").isNull().asc()
    ).where(F.col("_a").isNotNull())
    if how == "inner":
        scanned = scanned.where(F.col("_m").isNotNull())
    elif how == "anti":
        scanned = scanned.where(F.col("_m").isNull())
    elif how != "left":
        raise ValueError(f"unsupported join type {how!r}")
    return scanned.select(*[F.col(f"_a.{c}").alias(c) for c in cols], F.col("_m").alias(out))
