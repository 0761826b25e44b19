"""Text quality by a sparse ensemble of rules over text statistics.

Small trees are grown on labelled documents; every path in them is a rule, a
conjunction of thresholds.  A logistic model with an absolute-value penalty
gives most rules no weight.  The rest become one Spark column expression over
the statistics, so scoring needs no model file and no Python.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from perkflow.llm.common import words_of

#: What the rules look at: number of words; shares of all bytes (capitals: of ASCII letters);
#: share of different words, and of words that repeat the one before; letters per word; words per line.
STATISTICS = ["words", "letters", "capitals", "digits", "symbols", "different", "repeated", "word_length", "line_words"]
LETTER, CAPITAL, DIGIT, SYMBOL = (np.array([test(b) for b in range(256)]) for test in (
    lambda b: b > 127 or chr(b).isalpha(), lambda b: 65 <= b <= 90, lambda b: 48 <= b <= 57,
    lambda b: 32 < b < 127 and not chr(b).isalnum() and chr(b) not in ".,'-"))
Rule = tuple[tuple[int, bool, float], ...]


def statistics_of(text: str) -> list[float]:
    data = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = words_of(text)
    n, letters = max(1, len(words)), int(counts[LETTER].sum())
    return [float(len(words)), letters / max(1, len(data)), counts[CAPITAL].sum() / max(1, letters), counts[DIGIT].sum() / max(1, len(data)),
            counts[SYMBOL].sum() / max(1, len(data)), len(set(words)) / n, sum(map(eq, words, words[1:])) / n, letters / n, n / (1 + int(counts[10]))]


@F.arrow_udf(StructType([StructField(s, DoubleType()) for s in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The ``STATISTICS`` of whole texts; a null text counts as empty."""
    columns = zip(*(statistics_of(t.as_py() or "") for t in texts), strict=True) if len(texts) else [()] * len(STATISTICS)
    return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], STATISTICS)


def grow(x: np.ndarray, pull: np.ndarray, cuts: list[np.ndarray], depth: int, least: int, path: Rule = ()) -> list[Rule]:
    """Rules of all nodes of a regression tree on ``pull``."""
    best, total = None, pull.sum()
    for f, points in enumerate(cuts if depth and len(x) >= 2 * least else []):
        bins = np.searchsorted(points, x[:, f])
        n = np.cumsum(np.bincount(bins, minlength=len(points) + 1))[:-1]
        s = np.cumsum(np.bincount(bins, pull, len(points) + 1))[:-1]
        fine = (n >= least) & (len(x) - n >= least)
        gain = np.where(fine, s ** 2 / np.maximum(n, 1) + (total - s) ** 2 / np.maximum(len(x) - n, 1), -1)
        if len(gain) and gain.max() > (best[0] if best else total ** 2 / len(x) + 1e-9):
            best = (gain.max(), f, float(points[gain.argmax()]))
    if not best:
        return [path] if path else []
    low = x[:, best[1]] <= best[2]
    return ([path] if path else []) + [r for side in (True, False) for r in grow(
        x[low == side], pull[low == side], cuts, depth - 1, least, (*path, (best[1], side, best[2])))]


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(and_, ((x[:, f] <= t) == low for f, low, t in rule))


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 3, penalty: float = 0.002, seed: int = 5) -> tuple[float, list[tuple[float, Rule]]]:
    """Bias and weighted rules.  Each tree is grown on the errors left by the ones before."""
    if not len(y) or y.min() == y.max():  # nothing to tell apart
        return (float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))) if len(y) else 0.0), []
    random, cuts = np.random.default_rng(seed), [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 33))) for c in x.T]
    rules: dict[Rule, None] = {}
    margin = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for _ in range(trees):
        some = random.random(len(y)) < 0.6
        error = y - 1 / (1 + np.exp(-margin))
        found = grow(x[some], error[some], cuts, depth, max(2, len(y) // 500))
        for rule in found:
            inside = holds(rule, x)
            margin += 0.5 * error[inside].sum() / (inside.sum() + 5) * inside
        rules |= dict.fromkeys(found)
    z = np.column_stack([np.ones(len(y)), *[holds(r, x) for r in rules]]).astype(np.float32)
    w = last = np.zeros(z.shape[1])
    step = 4 * len(y) / np.linalg.norm(z, 2) ** 2
    for i in range(500):  # proximal gradient steps; the bias isn't penalised
        at = w + i / (i + 3) * (w - last)
        moved = at - step * (z.T @ (1 / (1 + np.exp(-(z @ at))) - y)) / len(y)
        last, w = w, np.r_[moved[0], np.sign(moved[1:]) * np.maximum(0, np.abs(moved[1:]) - step * penalty)]
    return float(w[0]), [(float(v), r) for v, r in zip(w[1:], rules, strict=True) if v]


def score_of(bias: float, rules: list[tuple[float, Rule]], statistics: str) -> Column:
    """The ensemble as an expression over a column of statistics: the probability of label 1."""
    total = F.lit(bias)
    for weight, rule in rules:
        values = [(F.col(f"{statistics}.{STATISTICS[f]}"), low, t) for f, low, t in rule]
        total = total + F.when(reduce(and_, (v <= t if low else v > t for v, low, t in values)), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
                  sample: int = 8000) -> tuple[float, list[tuple[float, Rule]]]:
    """Fit bias and rules on about ``sample`` labelled texts, chosen by a hash of their key; null labels are left out.

    ``labels`` has the key and 0 or 1.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
    part = sample / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), "_key"), F.lit(1 << 30)) / (1 << 30) < part)
    body = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    rows = body.join(F.broadcast(chosen), "_key").select(text_statistics("_text").alias("s"), "_label").select("s.*", "_label").collect()
    table = np.array(sorted(map(tuple, rows)), float).reshape(-1, len(STATISTICS) + 1)
    return fit_rules(table[:, :-1], table[:, -1])


def with_quality(docs: DataFrame, model: tuple[float, list[tuple[float, Rule]]], text: str = "text", name: str = "score") -> DataFrame:
    """Add every whole text's score: 0 to 1, higher if label 1 is likelier.

    Null and empty texts are scored by their statistics, which are all 0 but
    for ``line_words``.  A model without labels of both kinds gives all texts
    the same score.
    """
    measured = "_statistics_of_text"
    return docs.withColumn(measured, text_statistics(F.col(text).cast("string"))).withColumn(name, score_of(*model, measured)).drop(measured)
