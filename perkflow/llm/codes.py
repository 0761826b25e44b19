"""Token ids in directly addressable codes: any token can be read without decoding a block.

An id is split into chunks of eight bits.  The first level holds the lowest
chunk of every id, the next level one more chunk for those ids that have one,
and so on.  A bitmap beside each level tells which ids go on, and a directory
with the number of set bits before every 512th bit finds their place in the
next level.  Most ids of a byte-level vocabulary take one or two bytes.

The files are Parquet with one row per segment of whole documents, in
ascending order of ``doc_id``; see ``SEGMENTS`` for the layout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkflow.llm.common import text_runs, written
from perkflow.llm.tokens import encoder

#: Parts hold ascending ranges of documents, and segments ascend in each; before: ids of the part's earlier segments; ends: of each document,
#: in tokens; by level: chunks, bitmap of ids that go on, bits set before every 512th bit.
SEGMENTS = ("part long, segment long, before long, n_tokens long, doc_ids array<long>, ends array<long>, "
            "chunks array<binary>, more array<binary>, ranks array<binary>")
KINDS = [*[pa.int64()] * 4, *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.binary())] * 3]
NAMES = ["part", "segment", "before", "n_tokens", "doc_ids", "ends", "chunks", "more", "ranks"]
STEP = 512
#: Ranges and segments meet in stretches of two to this power of ids.
STRETCH = 18


def encode_ids(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, bitmaps and rank directories of all levels."""
    levels: tuple[list[bytes], list[bytes], list[bytes]] = ([], [], [])
    ids = ids.astype(np.uint32)
    while len(ids):
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), STEP), dtype=np.uint64)
        for level, part in zip(levels, (ids.astype(np.uint8), bits, np.cumsum(counts) - counts), strict=True):
            level.append(part.tobytes())
        ids = ids[more] >> 8
    return levels


def decode_ids(chunks: list[bytes], more: list[bytes], ranks: list[bytes], start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to ``stop``; reads nothing of the others but up to 512 bits a level."""
    out = np.zeros(stop - start, np.uint32)
    where = np.arange(stop - start)
    for level in range(len(chunks)):
        if start == stop:
            break
        out[where] |= np.frombuffer(chunks[level], np.uint8, stop - start, start).astype(np.uint32) << np.uint32(8 * level)
        block = start // STEP
        bits = np.unpackbits(np.frombuffer(more[level], np.uint8, -(-stop // 8) - block * STEP // 8, block * STEP // 8),
                             bitorder="little")[:stop - block * STEP].astype(bool)
        skipped = start - block * STEP
        start = int(np.frombuffer(ranks[level], np.uint64, 1, 8 * block)[0]) + int(bits[:skipped].sum())
        where = where[bits[skipped:]]
        stop = start + len(where)
    return out


def write_codes(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                segment_tokens: int = 1 << 18) -> None:
    """Encode all documents, each followed by ``end_id``, and write them to a new folder.

    Null and empty texts hold the end id alone.  A null ``doc_id`` comes
    first; repeated ones keep all their rows.  A segment is closed once it has
    ``segment_tokens`` ids; a longer document gets a segment of its own size.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, before = TaskContext.get().partitionId(), 0, 0
        keys, codes, size = [], [], 0

        def close() -> pa.RecordBatch:
            levels = encode_ids(np.frombuffer(b"".join(codes), "<u4"))
            row = [part, segment, before, size, keys, np.cumsum([len(c) // 4 for c in codes]).tolist(), *levels]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, KINDS, strict=True)], NAMES)

        for docs_, texts in text_runs(batches):
            for doc, ids in zip(docs_, encoder(tokenizer).encode(texts), strict=True):
                keys.append(doc)
                codes.append(ids + end)
                size += len(codes[-1]) // 4
                if size >= segment_tokens:
                    yield close()
                    segment, before = segment + 1, before + size
                    keys, codes, size = [], [], 0
        if keys:
            yield close()

    (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SEGMENTS).write.parquet(path))


def placed_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a folder with ``first``, the number of ids in all segments before each."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(  # a row for each task that wrote
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_first"))
    return segments.join(F.broadcast(parts), "part").withColumn("first", F.col("part_first") + F.col("before"))


def read_tokens(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """Ids at any places of the whole corpus, found by the directories of the codes.

    ``ranges`` has ``start`` and ``stop`` (not included), counted over all
    documents in order; it may hold many ranges, which may overlap.  Returns
    ``start, stop, at, ids``: a range's ids (little-endian unsigned 32-bit) from
    place ``at`` on, in one row for each segment that it touches.  What lies
    beyond the ids there are is left out, and so are empty and null ranges.
    Segments without a range are dropped before their codes are read by a task;
    in the others only the ids of the ranges are decoded.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, size, wanted, *levels = (batch.column(c)[row].as_py() for c in ("first", "n_tokens", "wanted", "chunks", "more", "ranks"))
                for r in wanted:
                    a, b = max(r["start"], first), min(r["stop"], first + size)
                    yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (r["start"], r["stop"], a)]
                                                     + [pa.array([decode_ids(*levels, a - first, b - first).tobytes()], pa.binary())], ["start", "stop", "at", "ids"])

    segments = placed_segments(spark, path)
    # Both sides are dealt by stretches of the corpus, so that a range meets only the segments near it.
    stretch = lambda a, b: F.explode(F.sequence(F.shiftright(a, STRETCH), F.shiftright(b - 1, STRETCH))).alias("stretch")
    spans = segments.select("part", "segment", "first", (F.col("first") + F.col("n_tokens")).alias("last"))
    end = spans.agg(F.coalesce(F.max("last"), F.lit(0))).first()[0]
    asked = ranges.where("start is not null").select(F.greatest(F.col("start").cast("long"), F.lit(0)).alias("start"), F.col("stop").cast("long").alias("stop")).where(
        (F.col("start") < F.col("stop")) & (F.col("start") < end)).distinct()
    met = written(asked.select("start", "stop", stretch(F.col("start"), F.least("stop", F.lit(end))))
                  .join(spans.select("*", stretch(F.col("first"), F.col("last"))), "stretch").where("start < last and first < stop")
                  .select("part", "segment", "start", "stop").distinct(), "code-ranges")
    # A segment that many ranges touch is read once for every thousand of them.
    shares = met.groupBy("part", "segment").agg(F.ceil(F.count("*") / 1000).alias("shares"))
    wanted = (met.join(shares, ["part", "segment"]).groupBy("part", "segment", F.pmod(F.xxhash64("start", "stop"), "shares").alias("share"))
              .agg(F.collect_list(F.struct("start", "stop")).alias("wanted")))
    return segments.join(wanted, ["part", "segment"]).select("first", "n_tokens", "wanted", "chunks", "more", "ranks").mapInArrow(
        decode, "start long, stop long, at long, ids binary")


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read every document back: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``, little-endian unsigned 32-bit."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, keys, ends, *levels = (batch.column(c)[row].as_py() for c in ("first", "doc_ids", "ends", "chunks", "more", "ranks"))
                starts = [0, *ends[:-1]]
                for at in range(0, len(keys), 256):  # a few documents at a time, to bound memory
                    some = slice(at, at + 256)
                    ids = [decode_ids(*levels, a, b).tobytes() for a, b in zip(starts[some], ends[some], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[some], pa.int64()), pa.array([first + a for a in starts[some]], pa.int64()), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "ids"])

    return placed_segments(spark, path).mapInArrow(decode, "doc_id long, start long, ids binary")
