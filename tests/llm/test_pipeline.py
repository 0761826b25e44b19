"""The stages of the corpus pipeline on made-up documents with missing and repeated ids."""

from collections import Counter

import corpus_pipeline as pipeline

A, B = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, *rows):
    return spark.createDataFrame([(i, t, "en", s, None) for i, t, s in rows], DOCS)


def texts(rows):
    return Counter(r.text for r in rows.collect())


def test_copies_are_dropped_by_row(spark):
    docs = documents(spark, (5, A, "x"), (5, A, "x"), (9, A, "x"), (5, B, "x"), (None, A, "x"), (None, None, "x"), (1, "", "x"))
    assert sum(texts(pipeline.different_documents(spark, docs, "")).values()) == 3
    near = documents(spark, (5, A, "x"), (5, A + " more", "x"), (None, A, "x"), (5, B, "x"), (7, None, "x"))
    left = texts(pipeline.dissimilar_documents(spark, near, ""))
    assert left[B] == 1 and left[None] == 1 and sum(left.values()) == 3


def test_mix_counts_rows_with_one_id_apart(spark):
    docs = documents(spark, *[(i % 3 or None, f"{A} {i}", s) for i, s in enumerate(["x", "y", None] * 20)])
    mixed = pipeline.mixed_documents(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = Counter(r.source for r in mixed.collect())
    # Targets are 37.5, 15 and 7.5 documents.
    assert 37 <= taken["x"] <= 38 and taken["y"] == 15 and 7 <= taken[None] <= 8


def test_empty_tables(spark):
    empty = documents(spark, (1, A, "x")).limit(0)
    for stage in (pipeline.different_documents, pipeline.dissimilar_documents, pipeline.mixed_documents):
        assert stage(spark, empty, "").count() == 0
