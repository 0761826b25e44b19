"""Shards of equal size that keep linked documents together, by balanced label propagation.

A link is a group of equal texts.  Documents start on shards by their hash.  In
every round each link votes for the shard that holds most of it, of those with
room for all of it, and moves there as a whole as far as the room goes.  Links
of at least a hundredth of a shard move first, the largest of a shard's voters
before the others.

Only links larger than a shard cannot move: they are placed before all others,
each filling one shard after the other, emptiest first.  So are large links
that found no room for all of them.  Smaller ones, and documents without links,
then level the shards: they are dealt out by size class, largest first, each to
the emptiest shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from heapq import heapify, heapreplace
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkflow.llm.common import running_total, written

#: Bytes that a document takes besides its text.
OVERHEAD = 16


#: Links of at least a shard's capacity divided by this move first.
LARGE = 100


def fitted(links: Iterable[tuple[str, int, int]], loads: dict[int, int], shards: int, capacity: int) -> tuple[dict[str, list[tuple[int, int]]], dict[int, int]]:
    """Place links (name, documents, size of each) beside ``loads``: shards with their number of documents by link, and the new loads."""
    rooms, homes = sorted((capacity - loads.get(s, 0), s) for s in range(shards)), defaultdict(list)
    for link, n, each in sorted(links, key=lambda x: (-x[1] * x[2], x[0])):
        while n:
            at = bisect_left(rooms, (n * each, -1))
            whole = at < shards
            room, s = rooms.pop(at if whole else -1)
            here = n if whole else min(n, max(1, room // each))
            homes[link].append((s, here))
            insort(rooms, (room - here * each, s))
            n -= here
    return homes, {s: capacity - room for room, s in rooms}


def propagated(linked: DataFrame, loads: dict[int, int], shards: int, capacity: int, few: bool = False) -> tuple[DataFrame, DataFrame]:
    """Move links (of ``row, doc_id, size, link``) to the shards that hold most of them, and update ``loads``.

    Returns the links that found room (``link, shard``) and the others
    (``row, doc_id, size, link``, one row each).  Rounds end when less than a
    hundredth of the links still waiting finds room.  If there are only a ``few``
    thousand, a shard takes the largest first.
    """
    spark = linked.sparkSession
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")
    held = linked.groupBy("link", start).agg(F.sum("size").alias("held"), F.min("doc_id").alias("doc_id"), F.min("row").alias("row"))
    waiting = written(held.groupBy("link").agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id"), F.sum("held").alias("size"),
                                               F.collect_list(F.struct("held", "shard")).alias("held")), "shard-links")
    left, moved = waiting.count(), []
    while left:
        rooms = F.broadcast(spark.createDataFrame([([capacity - loads.get(s, 0) for s in range(shards)],)], "rooms array<long>"))
        best = F.array_max(F.filter("held", lambda h: F.get("rooms", h["shard"]) >= F.col("size")))
        votes = written(waiting.crossJoin(rooms).withColumn("to", best["shard"]).where("to is not null")
                        .select("link", "size", "to", F.get("rooms", F.col("to")).alias("room")), "shard-votes")
        largest = Window.partitionBy("to").orderBy(F.desc("size"), "link").rowsBetween(Window.unboundedPreceding, -1)
        queued = votes.withColumn("before", F.coalesce(F.sum("size").over(largest), F.lit(0))) if few else running_total(votes, "size", ["link"], ["to"])
        moves = written(queued.where("before + size <= room").select("link", "size", F.col("to").alias("shard")), "shard-moves")
        found = 0
        for r in moves.groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
            loads[r.shard] = loads.get(r.shard, 0) + r["size"]
            found += r.n
        moved.append(moves.select("link", "shard"))
        waiting = written(waiting.join(moves.select("link"), "link", "left_anti"), "shard-waiting")
        if 100 * found < left:
            break
        left -= found
    return reduce(DataFrame.unionByName, moved, spark.createDataFrame([], "link string, shard int")), waiting.select("row", "doc_id", "size", "link")


def levelled(free: DataFrame, loads: dict[int, int], shards: int) -> DataFrame:
    """Deal documents, or whole links, to the emptiest shards, largest size class first."""
    digits = F.greatest(F.lit(0), F.length(F.conv(F.col("size").cast("string"), 10, 2)) - 8)  # sizes of over 8 bits keep 8 of them
    classed = written(free.withColumn("class", F.struct(digits.alias("d"), F.floor(F.col("size") / F.pow(F.lit(2), digits)).alias("s")))
                      .select("row", "doc_id", "size", "link", (F.col("class.d") * 256 + F.col("class.s")).cast("long").alias("class")), "shard-free")
    classes = classed.groupBy("class").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()
    emptiest = [(loads.get(s, 0), s) for s in range(shards)]
    heapify(emptiest)
    rows = []
    for c in sorted(classes, key=lambda c: -c["class"]):
        each, dealt, left = c["size"] / c.n, defaultdict(int), c.n
        if left > 64 * shards:  # level in bulk as far as whole shares go, then one by one
            target = (sum(load for load, _ in emptiest) + c["size"]) / shards
            for load, s in emptiest:
                dealt[s] = min(left, max(0, int((target - load) / each) - 1))
                left -= dealt[s]
            emptiest = [(load + dealt[s] * each, s) for load, s in emptiest]
            heapify(emptiest)
        for _ in range(left):
            load, s = emptiest[0]
            dealt[s] += 1
            heapreplace(emptiest, (load + each, s))
        ends, first = [], 0
        for s in range(shards):
            first += dealt[s]
            ends.append(first)
        rows.append((c["class"], ends))
    plan = free.sparkSession.createDataFrame(rows, "class long, ends array<long>")
    ranked = running_total(classed, F.lit(1), ["doc_id", "row"], ["class"], "rank", 64)
    return ranked.join(F.broadcast(plan), "class").select(
        "row", "doc_id", "size", "link", F.size(F.filter("ends", lambda e: e <= F.col("rank"))).alias("shard"))


def shard(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put documents into shards of nearly equal bytes; equal texts are links to keep together.

    Returns ``doc_id, size`` (UTF-8 bytes and 16 more), ``text_crc32``,
    ``shard`` (0 to ``shards - 1``) and ``slot``, gapless from 0 in each shard.
    A null text has no bytes and, like the empty text, no links.  Rows that
    repeat a document get a slot each.  The same input gives the same shards.
    At most one row per shard and size class, and ``LARGE`` links per shard,
    reach the driver.
    """
    body = F.col(text).cast("string")
    sized = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("doc_id"),
                                (F.coalesce(F.octet_length(body), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
                                F.crc32(F.coalesce(body, F.lit(""))).alias("text_crc32"), F.md5(body).alias("link")), "shard-sizes")
    narrow = sized.select("row", "doc_id", "size", F.when(F.col("size") > OVERHEAD, F.col("link")).alias("link"))
    capacity = -(-(sized.agg(F.sum("size")).first()[0] or 0) // shards)
    all_of_it = F.col("n") * F.col("each")
    shared = written(narrow.where("link is not null").groupBy("link").agg(F.count("*").alias("n"), F.max("size").alias("each")).where("n > 1")
                     .withColumn("kind", F.when(all_of_it > capacity, "huge").when(all_of_it * LARGE >= capacity, "large").otherwise("small")), "shard-shared")
    linked = written(narrow.join(shared.select("link", "kind"), "link", "left"), "shard-linked")
    of = {kind: linked.where(F.col("kind") == kind).select("row", "doc_id", "size", "link") for kind in ("huge", "large", "small")}

    huge, loads = fitted(map(tuple, shared.where("kind = 'huge'").select("link", "n", "each").collect()), {}, shards, capacity)
    moved_first, stuck = propagated(of["large"], loads, shards, capacity, few=True)
    cut, loads = fitted(map(tuple, shared.join(stuck.select("link"), "link").select("link", "n", "each").collect()), loads, shards, capacity)
    ends = [(link, [s for s, _ in own], list(accumulate(n for _, n in own))) for link, own in (huge | cut).items()]
    plan = docs.sparkSession.createDataFrame(ends, "link string, shards array<int>, ends array<long>")
    ranked = running_total(of["huge"].unionByName(of["large"]), F.lit(1), ["doc_id", "row"], ["link"], "rank")
    large = ranked.join(F.broadcast(plan), "link").select(
        "row", "doc_id", "size", F.get("shards", F.size(F.filter("ends", lambda e: e <= F.col("rank")))).alias("shard"))

    moved, waiting = propagated(of["small"], loads, shards, capacity)
    single = linked.where("kind is null").select("row", "doc_id", "size", F.lit(None).cast("string").alias("link"))
    dealt = written(levelled(single.unionByName(waiting), loads, shards), "shard-dealt")
    whole = of["large"].unionByName(of["small"]).join(moved_first.unionByName(moved).unionByName(dealt.where("link is not null").select("link", "shard")), "link").drop("link")
    placed = written(large.unionByName(whole).unionByName(dealt.where("link is null").drop("link")), "shard-placed")
    slots = running_total(placed, F.lit(1), ["doc_id", "row"], ["shard"], "slot")
    return slots.join(sized.select("row", "text_crc32"), "row").select("doc_id", "size", "text_crc32", "shard", "slot")
