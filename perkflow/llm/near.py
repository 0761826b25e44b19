"""Near duplicates by bottom-k sketches of word shingles, confirmed on full sets.

Every shingle gets one hash value.  The smallest ``KEPT`` values of a document
are its sketch: a sample of its shingles that falls on the same shingles in
every other document.  Documents with equal sets are one class from the start;
only the class's first document goes on.

Two similar documents share most of their sketches.  So values that no other
document keeps tell nothing, and a document left with too few others has no
near copy: most documents end here.  Inverted lists of the rarest values left
give the candidates.  First, each document is compared with the most typical
one of each list, the one whose values most others share: overlaps of the merged
sketches drop most chance matches, and exact set sizes decide.  A large group of
copies is mostly linked by then.  Where a list still holds documents apart from
its main component, they are compared as pairs if the list is short.  If it is long,
they are compared with all its documents inside tasks, block by block, so that
pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow.llm.common import text_runs, words_of, written
from perkflow.operators.components import connected

#: Values in a sketch, and those that two similar documents share at least:
#: 51 of 64 are expected at a similarity of 0.8, and 38 is four deviations below.
KEPT, SHARED = 64, 38
#: Cells in which wanted document ids are noted; a table of this size is broadcast.
CELLS = 1 << 20
#: Similar documents meet in one list, and in so many if they have more than ``SMALL`` shingles.
SMALL, MEETINGS = 20, 4
#: Documents of a list whose pairs may become rows, and those of a group that are held together.
SHORT = 64
BLOCK = 500
SETS = "doc_id long, n_shingles long, set_id binary, sketch array<long>, shingles array<long>"


class WordHashes(dict):
    """64-bit hashes of words, kept for words that come again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = out = xxhash.xxh3_64_intdigest(word)
        return out


HASHES = WordHashes()


def shingles_of(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``length`` words; a shorter text is one run."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    length = min(length, len(words))
    out = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        out = (out ^ hashes[i:len(words) - length + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out.view(np.int64))


def shingle_sets(docs: DataFrame, length: int, full: bool) -> DataFrame:
    """Each document's set size, its sketch, and its whole set if ``full``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_runs(batches):
            found = [shingles_of(t, length) for t in texts]
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, pa.int64()), pa.array([len(s) for s in found], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found], pa.binary()),
                pa.array([s[:0 if full else KEPT] for s in found], pa.list_(pa.int64())),
                pa.array([s if full else s[:0] for s in found], pa.list_(pa.int64()))], [c.split()[0] for c in SETS.split(", ")])

    return docs.mapInArrow(sets, SETS)


def needed(n: Column) -> Column:
    """Retained values that a document of ``n`` shingles shares with any similar one."""
    return F.when(n <= KEPT * 4 // 5, F.ceil(n * 4 / 5)).otherwise(SHARED).cast("int")


def with_enough(values: DataFrame) -> DataFrame:
    """Documents with as many ``held`` values, rarest first, as similar ones share."""
    held = F.array_sort(F.collect_list(F.struct("docs", "value")))  # no more than a sketch
    return values.groupBy("doc_id", "n").agg(held.alias("held")).where(F.size("held") >= needed(F.col("n")))


def inverted_lists(sketches: DataFrame) -> DataFrame:
    """Inverted-list entries ``value, doc_id, n, typical``: the rarest shared values of each sketch.

    Only values that other documents retain count; then, among the documents
    left, only those that one of similar size retains.  Of ``r`` such values a
    similar document has ``s`` or more, so it has ``m`` or more of the rarest
    ``r - s + m``; ``m`` is ``MEETINGS``, or 1 for small sets.
    ``typical`` is higher the more documents share the sketch's values.
    """
    values = sketches.select("doc_id", F.col("n_shingles").alias("n"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    first = written(with_enough(values.join(common, "value")), "near-shared")
    band = F.floor(F.log("n") / F.log(F.lit(1.25)) + 1e-9)  # similar sizes lie in neighbouring bands
    values = first.select("doc_id", "n", band.alias("band"), F.inline("held"))
    around = F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)])).alias("band")
    common = (values.groupBy("value", "band").agg(F.count("*").alias("n")).select("value", "n", around)
              .groupBy("value", "band").agg(F.sum("n").alias("near")).where("near > 1").drop("near"))
    held = with_enough(values.join(common, ["value", "band"]))
    typical = F.aggregate("held", F.lit(0.0), lambda total, v: total + F.log(v.docs)) / F.size("held")
    rarest = F.slice("held", F.lit(1), F.size("held") - needed(F.col("n")) + F.when(F.col("n") <= SMALL, 1).otherwise(MEETINGS))
    return held.select("doc_id", "n", typical.alias("typical"), F.explode(rarest.value).alias("value"))


def similar_size(n: str, m: str) -> Column:
    return (F.col(n) * 5 >= F.col(m) * 4) & (F.col(m) * 5 >= F.col(n) * 4)


def met_enough(pairs: DataFrame, a: str, b: str, n: Column) -> DataFrame:
    """Pairs ``a, b`` that meet in as many lists as similar documents of ``n`` shingles do."""
    return (pairs.groupBy(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).agg(F.count("*").alias("lists"), F.min(n).alias("n"))
            .where(F.col("lists") >= F.when(F.col("n") <= SMALL, 1).otherwise(MEETINGS)).select("a", "b"))


def close_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose merged sketches don't rule out the wanted similarity (four deviations below it)."""
    union = F.slice(F.array_sort(F.array_union("s", "t")), 1, KEPT)
    estimate = F.size(F.array_intersect(F.array_intersect("s", "t"), union)) / F.size(union)
    return written(pairs.join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("s")), "a")
                   .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("t")), "b")
                   .where(estimate >= percent / 100 - 0.2).select("a", "b"), "near-close")


def full_sets(docs: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """Whole shingle sets, ``doc_id, shingles``, of the documents in ``ids``."""
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).alias("cell")
    some = docs.withColumn("cell", cell).join(F.broadcast(ids.select(cell).distinct()), "cell", "left_semi")  # most others stay behind
    return written(shingle_sets(some.select("doc_id", "text"), length, True).dropDuplicates(["doc_id"]).join(ids.distinct(), "doc_id", "left_semi")
                   .select("doc_id", "shingles"), "near-sets")


def confirmed(close: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose whole sets have the wanted similarity."""
    both = (close.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("s")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("t")), "b"))
    common = F.size(F.array_intersect("s", "t"))
    return both.where(common * 100 >= (F.size("s") + F.size("t") - common) * percent).select("a", "b")


def links_in_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each group; ``members`` has ``doc_id, group, component``.

    Documents outside a group's largest component are compared with the whole
    group, block against block.  A task returns only links that join components
    which its earlier ones have not joined.
    """
    sizes = members.groupBy("group", "component").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.ceil(F.sum("n") / BLOCK).alias("blocks"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).alias("parts")).where("parts > 0")
    rows = written(members.join(sizes, "group").join(sets, "doc_id"), "near-groups")
    among = lambda n: F.pmod(F.xxhash64("doc_id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["group", "component", "doc_id", "shingles"]
    apart = rows.where("component <> main").select(*columns, among("parts").alias("part"), every("blocks").alias("block"))
    held = rows.select(*columns, among("blocks").alias("block"), every("parts").alias("part"))

    def compare(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if not len(one) or not len(other):
            return pd.DataFrame({"a": [], "b": []})
        lengths = other["shingles"].map(len).to_numpy()
        values, owner = np.concatenate(other["shingles"].to_numpy()), np.repeat(np.arange(len(other)), lengths)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        ids, components, out, joined = other["doc_id"].to_numpy(), other["component"].to_numpy(copy=True), [], {}
        for doc, component, own in zip(one["doc_id"], one["component"], one["shingles"], strict=True):
            while component in joined:
                component = joined[component]
            first, last = np.searchsorted(values, own), np.searchsorted(values, own, "right")
            n = last - first
            at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            common = np.bincount(owner[at], minlength=len(other))
            match = np.flatnonzero((common * 100 >= (len(own) + lengths - common) * percent) & (components != component))
            met, some = np.unique(components[match], return_index=True)
            out += [(doc, b) for b in ids[match[some]]]
            joined.update(dict.fromkeys(met.tolist(), component))
            components[np.isin(components, met)] = component
        return pd.DataFrame(out, columns=["a", "b"])

    key = ["group", "block", "part"]
    return apart.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent`` (80 or more), directly or through others.

    Returns ``doc_id, n_shingles`` (size of the set of ``length``-word
    shingles), ``component_id`` (smallest reachable ``doc_id``) and ``kept``
    (``doc_id = component_id``).  A-Z count as a-z.  A text with fewer words
    has them all as its one shingle; null, empty and blank texts have none
    and are linked with nothing.  A null ``doc_id`` is linked with nothing.
    Rows that repeat a document are returned as often as they occur.
    """
    if percent < 80:
        raise ValueError("sketches are sized for a similarity of 80 % or more")
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sets = written(shingle_sets(docs, length, False).drop("shingles"), "near-sketches")
    classes = written(sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first")), "near-classes")
    sketches = written(sets.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near-firsts")
    lists = written(inverted_lists(sketches), "near-lists")
    shared = lists.groupBy("value").agg(F.max_by(F.struct("doc_id", "n"), F.struct("typical", -F.col("doc_id"))).alias("head"), F.count("*").alias("members")).where("members > 1")
    lists = written(lists.drop("typical").join(shared, "value").drop("members"), "near-shared-lists")
    whole = full_sets(docs, lists.select("doc_id"), length)
    heads = lists.where((F.col("doc_id") != F.col("head.doc_id")) & similar_size("n", "head.n"))
    met = written(met_enough(heads, "head.doc_id", "doc_id", F.least("n", "head.n")), "near-met")
    links = written(confirmed(close_pairs(met, sketches, percent), whole, percent), "near-links")

    placed = written(lists.drop("head").join(connected(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
                     .select("value", "doc_id", "n", F.coalesce("label", "doc_id").alias("component")), "near-placed")
    mixed = (placed.groupBy("value", "component").agg(F.count("*").alias("members")).groupBy("value")
             .agg(F.max_by("component", F.struct("members", "component")).alias("group"), F.count("*").alias("components"), F.sum("members").alias("members"))
             .where("components > 1"))
    apart = written(placed.join(mixed, "value").drop("components"), "near-apart")
    short = apart.where(F.col("members") <= SHORT)
    others = short.where("component <> group").select("value", F.col("doc_id").alias("x"), F.col("n").alias("m"), F.col("component").alias("own"))
    pairs = others.join(short, "value").where((F.col("own") != F.col("component")) & similar_size("n", "m")
                                              & ((F.col("component") == F.col("group")) | (F.col("x") < F.col("doc_id"))))
    far = close_pairs(met_enough(pairs, "x", "doc_id", F.least("n", "m")), sketches, percent)
    members = written(apart.where(F.col("members") > SHORT).select("doc_id", "group", "component").distinct(), "near-members")
    more = written(confirmed(far, whole, percent).union(links_in_groups(members, whole, percent)), "near-more-links")

    labels = connected(links.union(more)).select(F.col("node").alias("first"), "label")
    labelled = classes.join(labels, "first", "left").select("set_id", F.coalesce("label", "first").alias("group"))
    own = F.when(F.col("n_shingles") > 0, F.col("group"))
    return (sets.drop("sketch").join(labelled, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
