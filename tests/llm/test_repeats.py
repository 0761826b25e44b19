import random

from pyspark.sql import functions as F

from perkflow.llm.repeats import repeated_words, strongest


def runs_by_hand(words, least=6, times=4):
    """Every lag tried at every word."""
    out, n = {}, len(words)
    for q in range(1, n // times + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, times * q):
                out.setdefault((i, j - i + q), q)  # a smaller period came first
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in out.items()), key=lambda r: (r[0], r[2]))


def collapsed_by_hand(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(5)
    for size in (1, 2, 3):  # few different words: many runs inside and beside each other
        for n in (0, 1, 5, 6, 7, 30, 120):
            for _ in range(6):
                yield [rng.choice("abc"[:size]) for _ in range(n)]
    for period in (1, 2, 5, 6, 18, 19, 57, 58, 180):  # ends of the bands of periods
        part = [f"w{rng.randrange(4 * period)}" for _ in range(period)]
        yield ["x", *(part * 5)[:4 * period], "y"]
        yield ["x", *(part * 5)[:4 * period - 1], "y"]
    block = list("aaaaaab" "aaaaaaab")  # short repeats inside a long one
    yield block * 6


def test_all_runs_and_texts_without_repeats(spark):
    rows = [(i, "\t ".join(ws)) for i, ws in enumerate(texts())]
    found = {r.doc_id: r for r in repeated_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, words in enumerate(texts()):
        runs = runs_by_hand(words)
        assert [tuple(r) for r in found[i].runs] == runs, words
        assert found[i].collapsed == collapsed_by_hand(words, runs)
        assert found[i].n_words == len(words)


def test_odd_rows(spark):
    long = "la " * 50_000
    rows = [(1, None, 0.5), (1, " \n\t", None), (None, "é é é é é é", 1.0), (2, long, None), (2, long, None), (3, "No no no no no no", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs double")
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_words(docs).collect()))
    assert found == [(0, 6, [(0, 6, 1)], "é"), (1, 0, [], ""), (1, 0, [], ""), (2, 50_000, [(0, 50_000, 1)], "la"),
                     (2, 50_000, [(0, 50_000, 1)], "la"), (3, 6, [], "No no no no no no")]
    assert repeated_words(docs.limit(0)).count() == 0


def test_strongest_run_compares_exact_shares(spark):
    runs = [[(9, 13, 3), (2, 9, 2), (1, 9, 2)], [(0, 12, 3), (0, 8, 2)], []]
    df = spark.createDataFrame([(r,) for r in runs], "runs array<struct<start: long, length: long, period: long>>")
    assert [r[0] and tuple(r[0]) for r in df.select(strongest()).collect()] == [(1, 9, 2), (0, 8, 2), None]
    assert df.select(F.size("runs")).count() == 3
