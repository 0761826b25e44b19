"""Log-probabilities of texts from a log-bilinear neural model over words.

Words are outputs of their own if they are frequent enough, which more of them
are in a larger corpus; all others share outputs by their last letters, and a
word's share within its output follows from its count.  Outputs are grouped in
classes, and the model gives the class, and then the output within the class:
in both steps a bias and the products of a vector with those of the two tokens
before, normalised exactly in batched matrix products.  It is trained in numpy
with noise-contrastive estimation, a copy on each core's part of the corpus,
and the copies are averaged.

Counts cover every training document.  Words with more than a millionth of all
tokens (so at most a million) or with an output of their own are looked up on the map side; the rest are
joined with the count table.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow.llm.common import text_runs, words_of, written

#: Outputs shared by other words of the same ending, which come first, and the width of vectors.
ENDINGS, WIDTH = 112, 24
#: A word has an output of its own if its count is at least the root of all tokens, divided by this.
OWN = 50
#: The token after a text's last word; no word is empty.
END = b""
#: Words with at least this share of all tokens are looked up on the map side.
LOOKED_UP = 1e-6


def hash_of(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def ending_of(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


class WordTable(dict):
    """Word to its row in the table of frequent words, or to -1 less its output if it isn't there."""

    def __init__(self, hashes: np.ndarray):
        super().__init__()
        self.rows = dict(zip(hashes.tolist(), range(len(hashes)), strict=True))

    def __missing__(self, word: bytes) -> int:
        row = self.rows.get(hash_of(word))
        if row is None:  # rare, so not worth keeping
            return -1 - ending_of(word)
        self[word] = row
        return row


@dataclass
class Vocabulary:
    """Counts of the training tokens: of the words looked up on the map side (``least`` times or more), sorted by hash, and of all outputs."""

    tokens: int
    distinct: int
    least: float
    hashes: np.ndarray
    counts: np.ndarray
    outputs: np.ndarray
    masses: np.ndarray
    kinds: np.ndarray

    def ids(self, words: list[bytes], table: WordTable) -> tuple[np.ndarray, np.ndarray]:
        """Table rows (negative for others) and outputs of words."""
        rows = np.fromiter(map(table.__getitem__, words), np.int64, len(words))
        return rows, np.where(rows >= 0, self.outputs[np.maximum(rows, 0)] if len(self.outputs) else 0, -1 - rows)


def count_words(docs: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Count every token of ``doc_id, text``; returns the table of all words, too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(map(hash_of, found), pa.int64()), pa.array(map(ending_of, found), pa.int32()), pa.array(found.values(), pa.int64())],
                                              ["word", "output", "n"])

        found: Counter = Counter()
        for _, texts in text_runs(batches):
            for text in texts:
                found.update(words_of(text))
            found[END] += len(texts)
            if len(found) > 300_000:
                yield out()
                found.clear()
        yield out()

    table = written(docs.mapInArrow(count, "word long, output int, n long").groupBy("word").agg(F.max("output").alias("output"), F.sum("n").alias("n")), "score-words")
    tokens, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    own = tokens ** 0.5 / OWN
    least = min(tokens * LOOKED_UP, own)
    frequent = np.array(sorted(map(tuple, table.where(F.col("n") >= least).select("word", "n", "output").collect())), np.int64).reshape(-1, 3)
    hashes, counts, outputs = frequent.T.copy()
    top = np.lexsort((hashes, -counts))[:(counts >= own).sum()]
    masses, kinds = np.zeros((2, ENDINGS + len(top)))
    for r in table.groupBy("output").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        masses[r.output], kinds[r.output] = r.n, r.kinds
    np.subtract.at(masses, outputs[top], counts[top])
    np.subtract.at(kinds, outputs[top], 1)
    outputs[top] = np.arange(ENDINGS, len(masses))
    masses[ENDINGS:], kinds[ENDINGS:] = counts[top], 1
    return table, Vocabulary(tokens, distinct, least, hashes, counts, outputs, masses, kinds)


def context_of(outputs: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens one and two places before; the first follows two ends."""
    return np.r_[end, outputs[:-1]], np.r_[end, end, outputs[:-2]][:len(outputs)]


class LogBilinear:
    """Rows of output vectors, context vectors for both places, and class vectors; the last column is the bias."""

    def __init__(self, masses: np.ndarray, seed: int = 3):
        n = len(masses)
        # classes by frequency, of about equal sums of roots, keep the products small
        self.order = np.argsort(-masses, kind="stable")
        roots = np.sqrt(masses[self.order] + 1)
        steps = (np.cumsum(roots) - roots / 2) / roots.sum() * np.ceil(np.sqrt(n))
        found, at = np.unique(steps.astype(np.int64), return_inverse=True)
        self.classes = np.empty(n, np.int64)
        self.classes[self.order] = at
        self.bounds = np.searchsorted(at, np.arange(len(found) + 1))
        self.starts = np.array([0, n, 2 * n, 3 * n])
        noise = (masses + 1) / (masses + 1).sum()
        self.noise = noise, np.bincount(self.classes, noise)
        self.rows = np.random.default_rng(seed).normal(0, 0.1, (3 * n + len(found), WIDTH + 1)).astype(np.float32)
        self.rows[:, -1] = 0
        self.rows[:n, -1], self.rows[3 * n:, -1] = map(np.log, self.noise)

    def tables(self) -> list[np.ndarray]:
        return np.split(self.rows, self.starts[1:])

    def train(self, seen: np.ndarray, random: np.random.Generator, slopes: np.ndarray, noise: int = 64, rate: float = 0.15) -> None:
        """One step on rows of (output, one before, two before), against noise shared by the batch."""
        out, one, two, classes = self.tables()
        context = one[seen[:, 1]] + two[seen[:, 2]]
        context[:, -1] = 1
        toward, rows, changes = np.zeros_like(context), [], []
        for table, ids, share, start in ((out, seen[:, 0], self.noise[0], 0), (classes, self.classes[seen[:, 0]], self.noise[1], self.starts[3])):
            fake = np.searchsorted(np.cumsum(share), random.random(noise)).clip(0, len(share) - 1)
            known, wrong = table[ids], table[fake]
            # noise counts per token as ``noise`` tries each
            true = np.einsum("ij,ij->i", context, known) - np.log(noise * share[ids])
            false = context @ wrong.T - np.log(noise * share[fake]).astype(np.float32)
            pull = (1 / (1 + np.exp(np.clip(true, -30, 30)))).astype(np.float32)[:, None]
            push = 1 / (1 + np.exp(np.clip(-false, -30, 30)))
            toward += pull * known - push @ wrong
            rows += [start + ids, start + fake]
            changes += [pull * context, -push.T @ context]
        toward[:, -1] = 0
        rows = np.concatenate([*rows, self.starts[1] + seen[:, 1], self.starts[2] + seen[:, 2]])
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        change = np.add.reduceat(np.concatenate([*changes, toward, toward])[order], first) / len(seen)
        rows = rows[first]
        slopes[rows] += change ** 2
        self.rows[rows] += rate * change / np.sqrt(slopes[rows] + 1e-8)

    def log_shares(self, outputs: np.ndarray, a: np.ndarray, b: np.ndarray, block: int = 4096) -> np.ndarray:
        """Log-probability of outputs after the tokens ``a`` (one before) and ``b`` (two before)."""
        out, one, two, classes = self.tables()
        context = one[a] + two[b]
        context[:, -1] = 1
        own = self.classes[outputs]
        logs = np.einsum("ij,ij->i", context, out[outputs] + classes[own])
        for at in range(0, len(logs), block):
            logs[at:at + block] -= np.log(np.exp(context[at:at + block] @ classes.T).sum(1))
        order = np.argsort(own, kind="stable")
        ends = np.searchsorted(own[order], np.arange(len(classes) + 1))
        for k in np.flatnonzero(np.diff(ends)):
            members = out[self.order[self.bounds[k]:self.bounds[k + 1]]].T
            for at in range(ends[k], ends[k + 1], block):
                some = order[at:min(at + block, ends[k + 1])]
                logs[some] -= np.log(np.exp(context[some] @ members).sum(1))
        return logs


def train_model(docs: DataFrame, words: Vocabulary, batch: int = 4096, least: int = 400) -> LogBilinear:
    """Train a copy on every core's part of ``doc_id, text`` and average them by their number of tokens.

    A vector is averaged over the copies that met it.  Every token is seen
    once; parts with fewer than ``least`` batches go
    over theirs again until they have taken as many steps.
    """
    model = LogBilinear(words.masses)
    end = int(words.ids([END], WordTable(words.hashes))[1][0])
    columns = [f"v{i}" for i in range(WIDTH + 1)]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, random = WordTable(words.hashes), np.random.default_rng(11)
        own = LogBilinear(words.masses)
        slopes, tokens, steps, again = np.zeros_like(own.rows), 0, 0, []
        for _, texts in text_runs(batches):
            _, outputs = words.ids([w for t in texts for w in (*words_of(t), END)], table)
            seen = random.permutation(np.column_stack([outputs, *context_of(outputs, end)]))
            tokens += len(seen)
            for at in range(0, len(seen), batch):
                own.train(seen[at:at + batch], random, slopes)
                steps += 1
            if steps < least:
                again.append(seen.astype(np.int32))
        while tokens and steps < least:
            for seen in again:
                for at in range(0, len(seen), batch):
                    own.train(seen[at:at + batch].astype(np.int64), random, slopes)
                    steps += 1
        if tokens:
            met = np.flatnonzero(slopes.any(1))
            for at in range(0, len(met), 10_000):
                some = met[at:at + 10_000]
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(np.full(len(some), tokens)), *map(pa.array, own.rows[some].T.copy())], ["row", "tokens", *columns])

    parts = docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)  # so that the copies don't outgrow the corpus
    means = (parts.mapInArrow(train, ", ".join(["row long, tokens long", *[f"{c} float" for c in columns]]))
             .groupBy("row").agg(*[(F.sum(F.col(c) * F.col("tokens")) / F.sum("tokens")).cast("float").alias(c) for c in columns]).toArrow())
    model.rows[means["row"].to_numpy()] = np.column_stack([means[c].to_numpy() for c in columns])
    return model


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a model of those for which ``training`` holds.

    Returns ``doc_id, n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts) and ``score`` (by the model).  Null and empty texts
    are an end alone.  Rows that repeat a document are scored as often.
    Without training texts all tokens are new and equally likely.
    """
    body = [F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")]
    training_docs = docs.where(training).select(*body)
    counted, words = count_words(training_docs)
    model = train_model(training_docs, words)
    end = int(words.ids([END], WordTable(words.hashes))[1][0])
    logs = np.log10(words.counts + 0.5)
    single = np.arange(len(words.masses)) >= ENDINGS
    shares = np.where(single, 0, np.log10(words.masses + 0.5 * (words.kinds + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(words.hashes)
        for keys, texts in text_runs(batches):
            found = [[*words_of(t), END] for t in texts]
            lengths = np.array([len(f) for f in found])
            starts = np.cumsum(lengths) - lengths
            found = [w for f in found for w in f]
            at, outputs = words.ids(found, table)
            a, b = context_of(outputs, end)  # each text but the first follows an end
            a[starts], b[starts] = end, end
            b[(starts + 1)[lengths > 1]] = end
            known = at >= 0
            common = np.where(known, logs[np.maximum(at, 0)], 0) if len(logs) else np.zeros(len(at))
            by_model = model.log_shares(outputs, a, b).astype(np.float64) / np.log(10) - shares[outputs] + np.where(single[outputs], 0, common)
            rare = np.flatnonzero(~known)
            hashes = pa.array([hash_of(found[i]) for i in rare], pa.int64())
            ends = np.searchsorted(rare, [*starts, len(found)])
            rows = [lengths, *(np.add.reduceat(x, starts) for x in (known.astype(np.int64), common, by_model))]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *map(pa.array, rows), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), hashes)],
                                             ["doc_id", "n_tokens", "n_known", "base", "score", "rare"])

    scored = written(docs.select(*body).mapInArrow(score, "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>")
                     .withColumn("row", F.monotonically_increasing_id()), "score-texts")
    seen = F.coalesce("n", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counted.where(F.col("n") < words.least).select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(seen + 0.5)).alias("rare_log"), F.sum((seen > 0).cast("long")).alias("rare_known")))
    rest, more = F.coalesce("rare_log", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    all_tokens = float(np.log10(words.tokens + 0.5 * (words.distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rest - F.col("n_tokens") * all_tokens).alias("base_score"), (F.col("score") + rest).alias("score"))
