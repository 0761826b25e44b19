"""Language identification in two steps: the family first, then pairs of close languages.

Texts become counts of letter trigrams, hashed to a fixed number of cells.
Linear support vector machines, one for each pair of families and one for each
pair of languages of the same family, vote on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow.llm.common import text_runs

#: Language families by language code; a language that isn't listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "sk": "slavic", "bg": "slavic",
}
UNKNOWN = "und"
CELLS = 2048
#: Bytes of texts in lower case as letters: everything in ASCII but a-z separates words.
LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def features(text: str) -> np.ndarray | None:
    """Unit vector of letter trigrams over the whole text; none without a letter."""
    if not any(map(str.isalpha, text)):
        return None
    b = LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)]
    cells = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(21)
    counts = np.sqrt(np.bincount(cells, minlength=CELLS))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def margin_model(x: np.ndarray, y: np.ndarray, steps: int = 150, reach: float = 0.01) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge loss) for labels -1 and 1."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    w = last = np.zeros(x.shape[1], x.dtype)
    for i in range(steps):  # accelerated gradient steps
        at = w + i / (i + 3) * (w - last)
        slope = reach * at - 2 * x.T @ (share * y * np.maximum(0, 1 - y * (x @ at)))
        last, w = w, at - slope / (4 + reach)
    return w


class LanguageModel:
    """Votes of family pairs, then of language pairs within the winning family."""

    def __init__(self, x: np.ndarray, langs: list[str], families: dict[str, str]):
        self.families = {lang: families.get(lang, lang) for lang in sorted(set(langs))}
        groups = np.array([self.families[lang] for lang in langs])
        self.steps = {None: self.pairs(x, groups)}
        for family in sorted(set(groups)):
            own = groups == family
            self.steps[family] = self.pairs(x[own], np.array(langs)[own])

    @staticmethod
    def pairs(x: np.ndarray, names: np.ndarray) -> tuple[list[str], list[tuple[int, int, np.ndarray]]]:
        kinds = sorted(set(names.tolist()))
        models = []
        for (i, a), (j, b) in combinations(enumerate(kinds), 2):
            own = (names == a) | (names == b)
            models.append((i, j, margin_model(x[own], np.where(names[own] == a, 1, -1).astype(x.dtype))))
        return kinds, models

    def choose(self, step: str | None, x: np.ndarray) -> tuple[str, float]:
        """The name with the most pair votes, and its confidence in its closest pair."""
        kinds, models = self.steps[step]
        sure = np.ones((len(kinds), len(kinds)))
        for i, j, w in models:
            sure[i, j] = 1 / (1 + np.exp(-4 * float(x @ w[:-1] + w[-1])))
            sure[j, i] = 1 - sure[i, j]
        best = max(range(len(kinds)), key=lambda i: ((sure[i] >= 0.5).sum(), sure[i].min()))
        return kinds[best], float(sure[best].min())

    def predict(self, text: str) -> tuple[str, float]:
        x = features(text) if self.families else None
        if x is None:
            return UNKNOWN, 0.0
        family, a = self.choose(None, x)
        lang, b = self.choose(family, x)
        return lang, a * b


def learn_languages(docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
                    sample: int = 400, families: dict[str, str] = FAMILIES) -> LanguageModel:
    """Fit on about ``sample`` texts of each language, chosen by a hash of their key; rows without a language are left out."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"), F.xxhash64(F.lit("sample"), key).alias("hash"))
    counts = known.groupBy("lang").count().withColumn("most", F.lit(sample) / F.col("count"))
    share = (F.pmod("hash", F.lit(1 << 30)) / (1 << 30)).alias("share")
    chosen = known.join(F.broadcast(counts), "lang").where(share < F.col("most")).select("lang", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in text_runs(batches, "lang"):
            rows = [(a, x.tobytes()) for a, t in zip(langs, texts, strict=True) if (x := features(t)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["lang", "x"])

    rows = sorted(chosen.mapInArrow(vectors, "lang string, x binary").collect())
    x = np.frombuffer(b"".join(bytes(r.x) for r in rows), np.float32).reshape(len(rows), CELLS)
    return LanguageModel(x, [r.lang for r in rows], families)


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """Predict every whole text's language: ``doc_id, lang_pred, score`` (0 to 1) and the columns ``keep``, of ``doc_id``.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything if nothing could be learned.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_runs(batches):
            langs, scores = zip(*map(model.predict, texts), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    out = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return out.mapInArrow(predict, "doc_id long, lang_pred string, score double").withColumns(keep or {})
