"""Packing documents into training sequences by shortest-pack-first on the length histogram.

Documents are encoded and cut into pieces of at most one sequence.  The
packing itself sees only how many pieces of each length there are: lengths
are placed from the longest to the shortest, each into the emptiest packs
that have room, so that whole packing patterns are counted instead of pieces.
Pieces then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.llm.common import running_total, text_runs, written
from perkflow.llm.tokens import encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def encoded_pieces(docs: DataFrame, tokenizer: str, end_id: int, most: int = 2048,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode documents, append ``end_id`` and cut them into pieces of at most ``most`` ids.

    Returns ``doc_id, start, length, doc_tokens`` and ``ids``, the piece's
    little-endian unsigned 32-bit ids.  Null and empty texts give one piece
    that holds the end id alone.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_runs(batches):
            rows = []
            for doc, ids in zip(keys, encoder(tokenizer).encode(texts), strict=True):
                ids += end
                n = len(ids) // 4
                rows += [(doc, at, min(most, n - at), n, ids[4 * at:4 * (at + most)]) for at in range(0, n, most)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 4 else pa.int64()) for i, c in enumerate(zip(*rows, strict=True))],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(encode, PIECES)


def patterns_of(histogram: dict[int, int], most: int) -> list[tuple[int, list[int]]]:
    """Packing patterns, each with the number of sequences that follow it.

    ``histogram`` has the number of pieces by length.  Packs with the same
    room are kept together; the emptiest take the next length first.
    """
    packs: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, p in packs.items() if p), default=0)
            if room < length:
                packs[most - length].append((left, [length]))
                break
            count, pattern = packs[room].pop()
            fits = min(count, left)
            packs[room - length].append((fits, [*pattern, length]))
            if count > fits:
                packs[room].append((count - fits, pattern))
            left -= fits
    return [p for room in sorted(packs) for p in packs[room]]


def packed(pieces: DataFrame, most: int = 2048) -> DataFrame:
    """Give every piece its sequence and its offset there.

    ``pieces`` has ``length`` (1 to ``most``) and any other columns, which are
    kept; pass a written table, it is read several times.  Adds
    ``sequence_id`` and ``offset``.  The histogram, at most ``most`` rows, is
    all that reaches the driver.  Equal input gives equal sequences.
    """
    spark = pieces.sparkSession
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    first = 0
    placed: dict[int, int] = defaultdict(int)
    slots = defaultdict(list)
    for count, pattern in patterns_of(histogram, most):
        offset = 0
        for length in pattern:
            slots[length].append((placed[length], first, offset))
            placed[length] += count
            offset += length
        first += count
    places = spark.createDataFrame([(n, s) for n, s in slots.items()],
                                   "length long, slots array<struct<rank:long,sequence:long,offset:long>>")
    names = [c for c in pieces.columns if c != "length"]
    ranked = running_total(pieces, F.lit(1), [c for c in ("doc_id", "start", "piece_id") if c in names], ["length"], "_rank", 64)
    slot = F.element_at("slots", F.size(F.filter("slots", lambda s: s["rank"] <= F.col("_rank"))))
    return (ranked.join(F.broadcast(places), "length").withColumn("_slot", slot)
            .select(*pieces.columns, (F.col("_slot.sequence") + F.col("_rank") - F.col("_slot.rank")).alias("sequence_id"),
                    F.col("_slot.offset").alias("offset")))


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int, most: int = 2048) -> DataFrame:
    """Encode and pack documents; returns the pieces with their ids, sequence and offset.

    Rows that repeat a document are packed as often as they occur.
    """
    pieces = written(encoded_pieces(docs, tokenizer, end_id, most)
                     .withColumn("piece_id", F.monotonically_increasing_id()), "pack-pieces")
    places = packed(pieces.select("piece_id", "length"), most).drop("length")
    return pieces.join(places, "piece_id").drop("piece_id")
