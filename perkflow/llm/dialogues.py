"""Repair of chat conversations by lightest deductions.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or it is empty.  A repair keeps, changes the role of, deletes
and inserts turns; the cheapest one is wanted, and of equally cheap ones the
one whose edits, written as letters, sort first.

The repairs form a weighted hypergraph.  An item ``(i, state)`` says that the
first ``i`` turns can be repaired to a beginning that ends in ``state``; a
deduction takes an item and one edit to the next item, and its weight is the
pair (cost, letters).  Weights never fall along a deduction, and of two repairs
of the same turns the better one stays better whatever follows.  So Knuth's
generalisation of Dijkstra's algorithm applies: an agenda pops items by weight,
and an item is final once popped.

A conversation of any length is spread over tasks.  Turns are sorted over the
cluster and cut into segments; each segment finds its lightest repairs from
every state it may begin in, and deductions with two premises (what precedes,
and a segment) then join them in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perkflow.llm.common import written

#: Turns, and characters, after which a segment is closed.
SEGMENT_TURNS, SEGMENT_CHARS = 256, 1 << 20

# What a repaired beginning ends with.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
SOUND_PAIRS = ("su", "ua", "au")

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs; the last is added to a truncated turn that stays

TURN = "struct<turn: long, role: string, text: string, copies: long, fault: string>"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
SEGMENTS = (f"conv_id long, part int, segment int, turns array<{TURN}>, ways array<struct<entry: int, exit: int, cost: long, edits: string>>, "
            "initials string, lowest long, highest long, numbers long, blank long, duplicate long, truncated long, illegal long")
CHAINED = ("conv_id long, part int, segment int, entry int, before long, edits string, report struct<"
           + ", ".join(f"{c}: long" for c in (*COUNTS, "cost")) + ", audit: string>")
REPAIRED = "conv_id long, position long, role string, text string"


def next_role(state: int) -> str:
    """The only role that an inserted turn or one of changed role can have after ``state``."""
    return "assistant" if state == USER else "user"


def lightest(turns: list[dict], entry: int, whole: bool) -> dict[int, tuple[int, str]]:
    """The lightest repair ``(cost, letters)`` of ``turns`` for every state it can end in.

    With ``whole``, only the lightest one that completes the conversation.
    """
    agenda, final = [(0, "", 0, entry)], {}
    while agenda:
        cost, edits, i, state = heappop(agenda)
        if (i, state) in final:
            continue
        final[i, state] = cost, edits
        if i == len(turns) and whole and state in COMPLETE:
            return {state: (cost, edits)}
        after = FOLLOWS[state, next_role(state)[0]]
        heappush(agenda, (cost + INSERT, edits + "I", i, after))
        if i == len(turns):
            continue
        turn, extra = turns[i], turns[i]["copies"] - 1  # further copies of a turn can only go
        repeats, more = "D" * extra, cost + DELETE * extra
        heappush(agenda, (more + DELETE, edits + "D" + repeats, i + 1, state))
        if turn["fault"] not in ("blank", "duplicate"):
            more += TRUNCATED if turn["fault"] == "truncated" else 0
            heappush(agenda, (more + REROLE, edits + "R" + repeats, i + 1, after))
            kept = FOLLOWS.get((state, turn["role"][:1]))
            if kept is not None:
                heappush(agenda, (more + KEEP, edits + "K" + repeats, i + 1, kept))
    return {state: weight for (i, state), weight in final.items() if i == len(turns)}


@dataclass
class Segment:
    """Neighbouring turns of one conversation, with its number in this part of the rows."""

    conv_id: int | None
    number: int
    chars: int = 0
    turns: list[dict] = field(default_factory=list)

    def row(self, part: int, opens: bool, closes: bool) -> dict:
        """The segment with its repairs; ``opens`` and ``closes`` if it surely is the first or last of its conversation."""
        ways = [{"entry": entry, "exit": end, "cost": cost, "edits": edits} for entry in ([START] if opens else range(4))
                for end, (cost, edits) in lightest(self.turns, entry, opens and closes).items()]
        counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        before = None
        for t in self.turns:
            own = t["role"][:1]
            if t["fault"]:
                counts[t["fault"]] += 1
            counts["blank" if t["fault"] == "blank" else "duplicate"] += t["copies"] - 1
            counts["illegal"] += t["copies"] - 1 + (before is not None and before + own not in SOUND_PAIRS)
            before = own
        numbers = [t["turn"] for t in self.turns if t["turn"] is not None]
        return {"conv_id": self.conv_id, "part": part, "segment": self.number, "turns": self.turns, "ways": ways,
                "initials": f"{self.turns[0]['role'][:1]:1}{before:1}", "lowest": numbers[0] if numbers else None,
                "highest": numbers[-1] if numbers else None, "numbers": len(set(numbers)), **counts}


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            yield from batch.slice(i, 256).to_pylist()


def batches_of(rows: Iterator[dict], schema: pa.Schema, size: int = 64) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def segments_of(rows: Iterator[dict], part: int) -> Iterator[dict]:
    """Cut sorted turns into segments; only the first and last conversation of a part may go on in another."""
    held, first_conversation, opens = None, True, False
    for row in rows:
        conv_id = row.pop("conv_id")
        if held is None:
            held = Segment(conv_id, 0)
        elif held.conv_id != conv_id:
            yield held.row(part, opens, True)
            held, opens = Segment(conv_id, 0), True
        elif len(held.turns) >= SEGMENT_TURNS or held.chars >= SEGMENT_CHARS:
            yield held.row(part, opens, False)
            held, opens = Segment(conv_id, held.number + 1), False
        held.turns.append(row)
        held.chars += len(row["text"])
    if held is not None:
        yield held.row(part, opens, False)


def chained(segments: list[dict]) -> Iterator[dict]:
    """Join the segments of one conversation: the edits of each, and with the last one the conversation's report."""
    reached, back = {START: (0, "")}, []
    for s in segments:
        ways: dict[int, tuple[int, str, int, str]] = {}
        for w in s["ways"]:
            if w["entry"] in reached:
                cost, edits = reached[w["entry"]]
                way = cost + w["cost"], edits + w["edits"], w["entry"], w["edits"]
                ways[w["exit"]] = min(way, ways.get(w["exit"], way))
        reached = {end: way[:2] for end, way in ways.items()}
        back.append({end: way[2:] for end, way in ways.items()})
    state = min((e for e in COMPLETE if e in reached), key=reached.__getitem__)
    cost, audit = reached[state]
    chosen = []
    for ways in reversed(back):
        state, edits = ways[state]
        chosen.append((state, edits))
    counts, highest, lowest, numbers, initial = dict.fromkeys(COUNTS, 0), None, None, 0, None
    before = 0
    for s, (entry, edits) in zip(segments, reversed(chosen), strict=True):
        for c in COUNTS[1:]:
            counts[c] += s[c]
        counts["illegal"] += initial is not None and initial + s["initials"][0] not in SOUND_PAIRS
        initial = s["initials"][1]
        if s["numbers"]:
            numbers += s["numbers"] - (s["lowest"] == highest)
            lowest, highest = s["lowest"] if lowest is None else lowest, s["highest"]
        last = s is segments[-1]
        counts["gaps"] = highest - lowest + 1 - numbers if numbers else 0
        yield {"conv_id": s["conv_id"], "part": s["part"], "segment": s["segment"], "entry": entry, "before": before, "edits": edits,
               "report": {**counts, "cost": cost, "audit": audit} if last else None}
        before += len(edits) - edits.count("D")


def edited(segment: dict) -> Iterator[dict]:
    """The turns that a segment's edits leave."""
    state, at, turns, skip = segment["entry"], segment["before"], iter(segment["turns"]), 0
    for letter in segment["edits"]:
        if skip:
            skip -= 1
            continue
        role, text = next_role(state), ""
        if letter != "I":
            turn = next(turns)
            skip, text = turn["copies"] - 1, turn["text"]
            role = turn["role"] if letter == "K" else role
        if letter != "D":
            yield {"conv_id": segment["conv_id"], "position": at, "role": role, "text": text}
            state, at = FOLLOWS[state, role[0]], at + 1


def joined(rows: DataFrame, more: DataFrame, key: list[str], how: str = "inner") -> DataFrame:
    """An equi-join on ``key`` in which nulls match."""
    other = more.withColumnsRenamed({c: f"_{c}" for c in key})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return rows.join(other, reduce(Column.__and__, same), how).drop(*[f"_{c}" for c in key])


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Different turns with their number of copies and first fault, in order over all partitions."""
    text, key = F.coalesce(F.col("text").cast("string"), F.lit(" ")), ["conv_id", "role", "digest"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), text.alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("digest", F.sha2("text", 256))
    rank = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    seen = rows.groupBy(*key).agg(F.min(rank).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    ended = r"[.!?][\x20\x09-\x0D]*\z"
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(~F.col("first").eqNullSafe(rank) & F.col("first").isNotNull(), "duplicate")
             .when(~F.col("text").rlike(ended), "truncated"))
    rows = joined(rows, seen, key, "left").select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))
    order = ["conv_id", "turn", "role", F.substring("text", 1, 64)]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as rows ``conv_id, turn, role, text``.

    Turns are taken by ``turn`` (nulls first), then role, then text.  Roles
    count by their first letter.  A turn's first fault counts: ``blank`` (no
    text but white space), ``duplicate`` (role and text came before) or
    ``truncated`` (the text doesn't end in ``.``, ``!`` or ``?``).  Costs: keep
    0, change the role 2, delete 3 (a must for blank and duplicate turns),
    insert an empty turn 2; a truncated turn that stays adds 1.

    Returns two tables.  The report has one row per conversation: ``conv_id``,
    ``gaps`` (missing turn numbers), the number of faults of each kind,
    ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and
    ``audit``, the edits as letters K, R, D and I.  The other has the repaired
    turns: ``conv_id, position, role, text``.

    Null roles and texts count as one space, so a null text is blank.  Turns
    with a null ``conv_id`` are one conversation.  Repeated rows are
    duplicates.  Other columns are ignored; an empty table gives empty tables.
    """
    segment_schema, chain_schema, turn_schema = (to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (SEGMENTS, CHAINED, REPAIRED))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(segments_of(rows_of(batches), TaskContext.get().partitionId()), segment_schema)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            held: list[dict] = []
            for row in rows_of(batches):
                if held and held[0]["conv_id"] != row["conv_id"]:
                    yield from chained(held)
                    held = []
                held.append(row)
            if held:
                yield from chained(held)

        yield from batches_of(conversations(), chain_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of((turn for s in rows_of(batches) for turn in edited(s)), turn_schema, 1024)

    key = ["conv_id", "part", "segment"]
    segments = written(sorted_turns(turns).mapInArrow(cut, SEGMENTS), "dialogue-segments")
    chains = written(segments.drop("turns").repartition("conv_id").sortWithinPartitions(*key).mapInArrow(chain, CHAINED), "dialogue-chains")
    edits = joined(segments.select(*key, "turns"), chains.select(*key, "entry", "before", "edits"), key)
    return chains.where("report is not null").select("conv_id", "report.*"), edits.mapInArrow(apply, REPAIRED)
