"""Near copies among documents that share one common passage."""

import random

from perkflow.llm.near import near_copies, shingles_of


def made_up(rng, count):
    """Made-up texts: a passage that all share, own words around it, and copies with some words changed."""
    passage = [f"common{i}" for i in range(60)]
    for _ in range(count):
        own = [f"w{rng.randrange(10_000)}" for _ in range(rng.choice([0, 5, 15, 40, 120]))]
        base = own[:len(own) // 2] + passage + own[len(own) // 2:]
        for _ in range(rng.choice([1, 1, 6])):
            share = rng.choice([0, 0.03, 0.06, 0.1])
            yield " ".join(w if rng.random() >= share else f"x{rng.randrange(10_000)}" for w in base)


def test_groups_around_a_common_passage(spark):
    texts = list(made_up(random.Random(11), 250))
    sets = [set(shingles_of(t, 2).tolist()) for t in texts]
    label = list(range(len(texts)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if 5 * common >= 4 * (len(a) + len(sets[j]) - common):
                x, y = sorted((root(i), root(j)))
                label[y] = x
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copies(docs, length=2).collect()}
    assert found == {i: root(i) for i in range(len(texts))}
    assert 20 < len(set(found.values())) < len(texts) - 100
