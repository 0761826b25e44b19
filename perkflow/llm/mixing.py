"""Mixing sources to target weights by a minimum-cost flow.

Documents are summed up by membership pattern: the set of sources that hold
them.  Each source sends its quota of words to the patterns that contain it.
A pattern takes its own size once for free; every further pass over the same
documents costs one more, so nothing is repeated while something fresh is
left.  The flow is solved on the pattern table, one row per distinct set of
sources, and documents are then picked in a seeded order until each pattern's
share is filled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.llm.common import written

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one pattern that are picked from together.
PICKED_TOGETHER = 4096


def quotas(sizes: dict[str | None, int], weights: Sequence[float], most: int, total: int | None = None) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``total`` words, or the sum of all sizes.  No source gives more than ``most`` times its
    size; what it can't give is shared again by weight.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values()) if total is None else total), set(names)
    while open_:
        per = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if per * weight[s] >= most * sizes[s]}
        if not full:
            return out | {s: per * weight[s] for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def flow(supply: dict[str | None, int], patterns: dict[tuple, int], most: int) -> dict[tuple, int]:
    """Words that each pattern gives, at the least total cost of repetition.

    Successive shortest paths: a source's words go to the pattern whose next
    pass is cheapest, also by way of other sources that can move theirs.
    """
    sent: dict[tuple, dict] = {p: defaultdict(int) for p in patterns}
    members = defaultdict(list)
    for p in patterns:
        for s in p:
            members[s].append(p)
    taken = dict.fromkeys(patterns, 0)

    def cheapest(start: str | None) -> list | None:
        """The way from a source to the pattern with the lowest next cost: source, pattern, source, pattern..."""
        ways, queue, best = {start: [start]}, [start], None
        for s in queue:
            for p in members[s]:
                if patterns[p] and taken[p] < most * patterns[p] and (best is None or taken[p] // patterns[p] < best[0]):
                    best = (taken[p] // patterns[p], [*ways[s], p])
                for other in p:
                    if other not in ways and sent[p][other] > 0:
                        ways[other] = [*ways[s], p, other]
                        queue.append(other)
        return best and best[1]

    for s, left in supply.items():
        while left > 0 and (way := cheapest(s)):
            last = way[-1]
            step = min(left, patterns[last] - taken[last] % patterns[last])
            for i in range(1, len(way) - 1, 2):
                step = min(step, sent[way[i]][way[i + 1]])
            for i in range(1, len(way), 2):
                sent[way[i]][way[i - 1]] += step
                if i + 1 < len(way):
                    sent[way[i]][way[i + 1]] -= step
            taken[last] += step
            left -= step
    return taken


def mix(docs: DataFrame, sources: str = "source", key: str = "doc_id", text: str = "text",
        weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 17) -> DataFrame:
    """How many words of every document the mix takes.

    ``sources`` is a text column or, for documents that lie in several
    sources, an array of texts.  Returns ``doc_id, sources`` (an array),
    ``size`` (words), ``source_size`` and ``target`` (both of the document's
    first source; the targets of all sources add up to the words of all
    documents, each counted once), and ``taken``: ``size`` times the number of copies in the
    mix, at most ``most``.

    A null source is a source of its own.  Texts without words, and null, have
    size 0 and are never taken.  Rows that repeat a document are counted and
    taken as often as they occur.  The same input and seed give the same mix.
    The table of distinct source sets is brought to the driver.
    """
    spark = docs.sparkSession
    many = docs.schema[sources].dataType.typeName() == "array"
    own = F.array_sort(F.array_distinct(sources)) if many else F.array(F.col(sources).cast("string"))
    sized = written(docs.select(
        F.col(key).alias("doc_id"),
        F.when(F.size(own) > 0, own).otherwise(F.array(F.lit(None).cast("string"))).alias("sources"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    table = sized.groupBy("sources").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    patterns = {tuple(r.sources): r.size for r in table}
    sizes: dict[str | None, int] = defaultdict(int)
    for p, n in patterns.items():
        for s in p:
            sizes[s] += n
    wanted = quotas(sizes, weights, most, sum(patterns.values()))  # words in several sources count once
    taken = flow({s: round(t) for s, t in wanted.items()}, patterns, most)

    rows = [(list(p), max(1, r.n // PICKED_TOGETHER), taken[p] // max(n, 1), taken[p] % max(n, 1), sizes[p[0]], wanted[p[0]])
            for r in table for p, n in [(tuple(r.sources), r.size)]]
    plan = spark.createDataFrame(rows, "sources array<string>, parts long, passes long, rest long, source_size long, target double")
    plan = plan.withColumn("pattern", F.to_json(F.struct("sources"), {"ignoreNullFields": "false"})).drop("sources")
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    planned = (sized.withColumn("pattern", F.to_json(F.struct("sources"), {"ignoreNullFields": "false"}))
               .join(plan, "pattern").withColumn("order", order).withColumn("part", F.pmod("order", "parts")))
    planned = planned.select("doc_id", "sources", "size", "source_size", "target", "pattern", "passes", "rest", "order", "part")
    return pick(planned)


def pick(planned: DataFrame) -> DataFrame:
    """Pick documents for each pattern's unfinished pass: whole parts first, then what fits of one part."""
    parts = planned.groupBy("pattern", "part", "rest").agg(F.sum("size").alias("part_size"))
    before = F.expr("coalesce(sum(part_size) over (partition by pattern order by part "
                    "rows between unbounded preceding and 1 preceding), 0)")
    parts = parts.withColumn("room", F.col("rest") - before).select(
        "pattern", "part", "room", (F.col("room") >= F.col("part_size")).alias("whole"))
    split = planned.join(parts, ["pattern", "part"])
    result = ["doc_id", "sources", "size", "source_size", "target"]
    settled = split.where(F.col("whole") | (F.col("room") <= 0)).select(
        *result, (F.col("size") * (F.col("passes") + F.col("whole").cast("long"))).alias("taken"))
    last = split.where(~F.col("whole") & (F.col("room") > 0))
    fitted = last.groupBy("pattern", "part").applyInPandas(
        fit, "doc_id long, sources array<string>, size long, source_size long, target double, taken long")
    return settled.unionByName(fitted)


def fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Take documents in seeded order, each that still fits in the room left."""
    rows = rows.sort_values(["order", "doc_id"])
    copies = rows["passes"] + taken_of(rows["size"], int(rows["room"].iloc[0]))
    return rows.assign(taken=rows["size"] * copies)[["doc_id", "sources", "size", "source_size", "target", "taken"]]


def taken_of(sizes: Iterable[int], room: int) -> list[int]:
    out = []
    for size in sizes:
        out.append(int(size <= room))
        room -= size * out[-1]
    return out
