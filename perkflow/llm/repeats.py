"""Runs of repeated words: stretches of a text that say the same words over and over.

A run of period ``q`` matches itself when moved by ``q`` words, and does so for
at least ``overlap(q)`` words.  So some k-gram of that length occurs twice, ``q``
words apart.  Periods are taken in bands ``a..overlap(a)``, each with the k-gram
length its shortest run guarantees.  As the k-gram is at least as long as any
period of its band, the next place where it occurs lies exactly one smallest
period on: one pair of neighbouring occurrences for each position is enough,
however often a word comes again.  Every pair is a seed on the diagonal of its
lag and is extended both ways; a table of the furthest word covered on each
lag skips the seeds of a stretch that is known already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow.llm.common import text_runs

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def shortest(period: int, least: int, times: int) -> int:
    """Words that a run of ``period`` has at least."""
    return max(least, times * period)


def overlap(period: int, least: int, times: int) -> int:
    """Words in which any run of ``period`` or more matches itself when moved by its period."""
    return min(shortest(q, least, times) - q for q in range(period, max(period, least) + 1))


def grams(ids: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit value for the ``length`` ids from every position on."""

    def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = (a ^ (b >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
        return (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    values, size = mixed(ids.view(np.uint64), ids.view(np.uint64)), 1
    while size < length:
        step = min(size, length - size)
        values, size = mixed(values[:len(values) - step], values[step:]), size + step
    return values


def matching(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal values at the start of two arrays of one length."""
    at, step = 0, 64
    while at < len(a):
        differ = np.flatnonzero(a[at:at + step] != b[at:at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return len(a)


def runs_of(ids: np.ndarray, lengths: np.ndarray, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """All runs ``start, length, period`` in texts laid end to end.

    ``lengths`` counts each text's ids, with one at its end that occurs nowhere
    else, so that no run leaves its text.
    """
    out, period = [], 1
    while len(lengths) and shortest(period, least, times) < lengths.max():
        size = overlap(period, least, times)
        values = grams(ids, size)
        at = np.flatnonzero(np.repeat(lengths > shortest(period, least, times), lengths)[:len(values)])
        at = at[np.argsort(values[at], kind="stable")]
        lag = np.diff(at)
        seed = np.flatnonzero((values[at[1:]] == values[at[:-1]]) & (lag >= period) & (lag <= size))
        at, lag = at[seed], lag[seed]
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        new = np.ones(len(at), bool)  # neighbours on one diagonal are one seed
        new[1:] = (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + 1)
        covered: dict[int, int] = {}
        for i, q in zip(at[new].tolist(), lag[new].tolist(), strict=True):
            if i < covered.get(q, 0):
                continue
            first = i - matching(ids[:i][::-1], ids[q:i + q][::-1])
            covered[q] = i + matching(ids[i:len(ids) - q], ids[i + q:])
            if covered[q] - first + q >= shortest(q, least, times):
                out.append((first, covered[q] - first + q, q))
        period = size + 1
    return out


def repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """Every run of repeated words in each text, and the text without the repeats.

    A run is a longest stretch of words in which words ``period`` apart are
    the same; it has at least ``least`` words and ``times`` (3 or more) whole
    periods.  Returns one row per row of ``docs``: ``doc_id, n_words``,
    ``runs`` (``start`` in words from 0, ``length, period``; by start, then
    period) and ``collapsed``: the words, with one space between them, that no
    run holds after its first period.  Words are separated by ASCII white
    space.  Null and blank texts have no words and collapse to the empty text.
    Repeated rows and null keys are returned as they come; other columns of
    ``docs`` are ignored.
    """
    if times < 3 or least < 2:
        raise ValueError("a run has at least two words and three periods")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_runs(batches):
            words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
            number: dict[bytes, int] = {}
            ids = [x for i, ws in enumerate(words, 1) for x in (*[number.setdefault(w, len(number)) for w in ws], -i)]
            lengths = np.array([len(ws) + 1 for ws in words], np.int64)
            ends = np.cumsum(lengths)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in words]
            for start, length, period in sorted(runs_of(np.array(ids, np.int64), lengths, least, times), key=lambda r: (r[0], r[2])):
                doc = int(np.searchsorted(ends, start, "right"))
                runs[doc].append((start - int(ends[doc] - lengths[doc]), length, period))
            for ws, own in zip(words, runs, strict=True):
                for start, length, period in own:
                    ws[start + period:start + length] = [None] * (length - period)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, pa.int64()), pa.array(lengths - 1),
                pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs], pa.list_(RUN)),
                pa.array([b" ".join([w for w in ws if w is not None]).decode("utf-8", "replace") for ws in words], pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(found, FOUND)


def strongest(runs: str | Column = "runs") -> Column:
    """The run with the most periods, parts of one included; of equal ones the first, then the shortest period. Null without runs."""
    ahead = lambda a, b: (F.when(a.length * b.period != b.length * a.period, F.signum(b.length * a.period - a.length * b.period))
                          .when(a.start != b.start, F.signum(a.start - b.start)).otherwise(F.signum(a.period - b.period)).cast("int"))
    return F.get(F.array_sort(runs, ahead), F.lit(0))
