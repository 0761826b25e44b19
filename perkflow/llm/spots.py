"""Document fingerprints from the words that follow common ones.

Common words (articles, prepositions, auxiliaries) are frequent in running text
and rare in menus, tables and other surroundings.  Each one is an anchor, and the
next content words after it, its chain, make one signature.  A document's
fingerprint is its set of signatures; texts are alike as far as their sets
overlap (Jaccard).

Sets of very different length can't be alike, so a search for similar documents
is partitioned by set length and looks only at neighbouring partitions.  In one
of them, two similar sets share a value among the first few of each, which
finds the candidates; whole sets decide.
"""

from __future__ import annotations

import base64
import math
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow.llm.common import written

# Common words of English, French, German and Spanish.
ANCHORS = frozenset("""
    a an and are as at be by for from in is it of on that the this to was were which with
    au avec dans de des du elle en est et il la le les ne par pas pour que qui se sur un une
    als auf aus das dem den der des die ein eine er für im ist mit nicht sich sie und von war wird zu
    al como con del el es las lo los no o para por su una y
""".split())

#: Content words in a chain, and those after which a stretch without anchors gets one.
CHAIN, STRETCH = 2, 4
WORD = re.compile(r"\w+")


def signatures(text: str, anchors: frozenset[str] = ANCHORS, chain: int = CHAIN) -> np.ndarray:
    """Sorted 32-bit hashes of a text's different signatures.

    The start of a text is an anchor too, and so is every ``STRETCH``-th
    content word after an anchor, so that any text with a word has signatures.
    """
    content, found, since = [], [(0, "")], 0
    for word in WORD.findall(text.lower()):
        if word in anchors:
            found.append((len(content), word))
            since = 0
            continue
        if since == STRETCH:
            found.append((len(content), ""))
            since = 0
        content.append(word)
        since += 1
    if not content and len(found) == 1:
        return np.empty(0, ">u4")
    hashes = {xxhash.xxh32_intdigest(" ".join((anchor, *content[i:i + chain])).encode("utf-8", "replace")) for i, anchor in found}
    return np.sort(np.fromiter(hashes, ">u4", len(hashes)))


def fingerprint(text: str | Column = "text", anchors: frozenset[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """A text's signature set as base64 of sorted 32-bit values; empty for null and wordless texts.

    Equal texts have equal fingerprints, in any run and corpus with the same
    ``anchors`` and ``chain``.
    """

    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: base64.b64encode(signatures(t or "", anchors, chain).tobytes()).decode("ascii"))

    return prints(text)


def values(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u4")


def jaccard(a: str, b: str, least: float = 0.0) -> float:
    """Likeness of two fingerprints; 0 without a comparison if their lengths rule out ``least``."""
    if a == b:
        return 1.0
    if min(len(a), len(b)) == 0:
        return 0.0
    x, y = values(a), values(b)
    if min(len(x), len(y)) < least * max(len(x), len(y)):
        return 0.0
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common / (len(x) + len(y) - common)


def likeness(a: str | Column, b: str | Column, least: float = 0.0) -> Column:
    """Shared part of two fingerprints' signatures, 0 to 1; null if one is null."""

    @F.pandas_udf("double")
    def compared(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else jaccard(x, y, least) for x, y in zip(one, other, strict=True)], dtype="float64")

    return compared(a, b)


def similar_documents(prints: DataFrame, queries: DataFrame, percent: int = 80) -> DataFrame:
    """Documents whose fingerprints are alike by ``percent`` or more, for each query.

    Both tables have ``doc_id, fingerprint``.  Returns ``query_id, doc_id,
    likeness``: ``doc_id`` is the smallest id with its fingerprint, so that
    copies don't multiply the result.  A query's own fingerprint counts.
    Empty and null fingerprints are like nothing; rows that repeat count once.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent lies between 50 and 100")
    least = percent / 100

    @F.pandas_udf("array<long>")
    def first_values(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: (v := values(t))[:len(v) - math.ceil(len(v) * least - 1e-9) + 1].astype(np.int64))

    size = F.floor(F.length(F.rtrim("fingerprint", F.lit("="))) * 6 / 32)
    band = (F.lit(0) if percent == 100 else F.floor(F.log(size) / -math.log(least) + 1e-9)).cast("long")
    filled = lambda rows: rows.where("fingerprint <> ''")
    kinds = written(filled(prints).groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "spot-prints")
    asked = written(filled(queries).select(F.col("doc_id").alias("query_id"), F.col("fingerprint").alias("own")).distinct(), "spot-queries")
    held = kinds.select("doc_id", band.alias("band"), F.explode(first_values("fingerprint")).alias("value"))
    wanted = asked.withColumn("fingerprint", F.col("own")).select("query_id", band.alias("b"), F.explode(first_values("own")).alias("value"))
    near = F.explode(F.array(*[F.col("b") + i for i in (-1, 0, 1)])).alias("band")
    pairs = wanted.select("query_id", "value", near).join(held, ["band", "value"]).select("query_id", "doc_id").distinct()
    compared = pairs.join(asked, "query_id").join(kinds, "doc_id").withColumn("likeness", likeness("own", "fingerprint", least))
    return compared.where(F.col("likeness") >= least - 1e-12).groupBy("query_id", "doc_id").agg(F.max("likeness").alias("likeness"))
