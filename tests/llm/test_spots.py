import random

from perkflow.llm.spots import fingerprint, likeness, signatures, similar_documents


def text(rng, words):
    return " ".join(rng.choice(["the", "of", "der", "la", *(f"w{rng.randrange(500)}" for _ in range(8))]) for _ in range(words))


def made_up():
    """Made-up texts, some with a part of another one, and their near and exact copies."""
    rng = random.Random(3)
    for _ in range(40):
        base = text(rng, rng.choice([3, 20, 200])).split()
        for share in (0, 0, 0.02, 0.1, 0.3, 0.7):
            cut = int(len(base) * share)
            yield " ".join([*base[cut:], *text(rng, cut).split()])


def test_anchors_start_chains():
    same = {tuple(signatures(t)) for t in ("The big dog!", "the  BIG\tdog", "the big, dog")}
    assert len(same) == 1 and len(signatures("The big dog!")) == 2  # the start of the text, and "the"
    assert len(signatures("")) == 0 and len(signatures(" ?! ")) == 0 and len(signatures("the")) > 0
    assert len(signatures("one two three four five six seven")) == 2


def test_likeness_and_search_agree_with_all_pairs(spark):
    texts = list(made_up())
    sets = [set(signatures(t).tolist()) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", fingerprint("text"))
    prints = {r.doc_id: r.fingerprint for r in docs.collect()}
    assert all((prints[i] == prints[j]) == (sets[i] == sets[j]) for i in prints for j in prints)
    first = {i: min(j for j in prints if prints[j] == prints[i]) for i in prints}
    found = {(r.query_id, r.doc_id): r.likeness for r in similar_documents(docs, docs.where("doc_id % 5 = 0"), 60).collect()}
    wanted = {(i, first[j]): len(a & b) / len(a | b) for i, a in enumerate(sets) for j, b in enumerate(sets) if i % 5 == 0 and a and b}
    assert found == {pair: x for pair, x in wanted.items() if x >= 0.6}
    assert sum(x < 1 for x in found.values()) > 20


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "?"), (None, "The dog."), (4, "The dog."), (4, "The dog."), (5, "the " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", fingerprint("text"))
    prints = [r.fingerprint for r in docs.collect()]
    assert prints[:3] == ["", "", ""] and prints[3] == prints[4] == prints[5] != ""
    assert [(r.query_id, r.doc_id, r.likeness) for r in similar_documents(docs, docs.where("doc_id < 5")).collect()] == [(4, 4, 1.0)]
    assert similar_documents(docs.limit(0), docs).count() == 0
    pairs = spark.createDataFrame([("", ""), ("", prints[3]), (None, ""), (prints[3], prints[3])], "a string, b string")
    assert [r[0] for r in pairs.select(likeness("a", "b")).collect()] == [1.0, 0.0, None, 1.0]
