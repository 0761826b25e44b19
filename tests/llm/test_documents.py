"""Corpus operators on small tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from perkflow.llm.codes import decode_ids, encode_ids, read_codes, read_tokens, write_codes
from perkflow.llm.exact import exact_copies
from perkflow.llm.language import identify, learn_languages
from perkflow.llm.mixing import flow, mix, quotas
from perkflow.llm.near import near_copies
from perkflow.llm.packing import packed_sequences, patterns_of
from perkflow.llm.quality import learn_quality, with_quality
from perkflow.llm.scoring import score_texts
from perkflow.llm import sharding
from perkflow.llm.sharding import fitted, shard
from perkflow.llm.tokens import TextEncoder, tokenizer_file
from perkflow.session import job_dir
from pyspark.sql import functions as F

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "su", "ven", "dra", "po") for b in ("n", "rith", "sol", "ma", "que", "t")]


def made_up(n: int = 120) -> list[tuple]:
    """Invented texts: copies, small edits, one very long text, and odd rows; the last columns clash with the operators' own."""
    r = random.Random(4)
    texts = [" ".join(r.choices(WORDS, k=r.randint(1, 90))) for _ in range(n)]
    texts += [texts[0]] * 9 + [" ".join([*t.split()[:-1], f"edit{i}"]) for i, t in enumerate(texts[:20])]
    texts += [None, None, "", " \t\n", "one", "One", "a  b\n\nc", "Ünï ß x \x1c!", "!?", " ".join(r.choices(WORDS, k=30_000))]
    return [(i, t, ("s0", "s1", None)[i % 5 % 3], i % 2 == 0, 7) for i, t in enumerate(texts)]


ROWS = made_up()
SCHEMA = "doc_id long, text string, source string, kept boolean, size int"
TEXTS = {r[0]: r[1] or "" for r in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for i, t in TEXTS.items():
        groups[t].append(i)
    want = {(i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in TEXTS.items()}
    assert set(map(tuple, exact_copies(docs).collect())) == want
    assert exact_copies(empty).count() == 0


def test_exact_copies_of_repeated_and_null_keys(spark):
    rows = [(1, "x"), (1, "x"), (None, "x"), (None, "y")]
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {(1, 1, 3, True): 2, (None, 1, 3, False): 1, (None, None, 1, True): 1}


@pytest.mark.parametrize("length", [2, 5])
def test_near_copies(docs, length):
    sets = {i: {tuple(w[j:j + length]) for j in range(max(1, len(w) - length + 1))} if (w := words(t)) else set() for i, t in TEXTS.items()}
    label = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs, length=length).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_quotas_and_flow():
    assert quotas({"a": 100, "b": 100, None: 800}, (5, 2, 1), 3) == pytest.approx({"a": 300, "b": 300, None: 400})
    # the second source has only what it shares with the first, which must move to its own documents
    assert flow({"a": 100, "b": 100}, {("a",): 100, ("a", "b"): 100}, 3) == {("a",): 100, ("a", "b"): 100}


def test_mix(docs, empty):
    rows = mix(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(words(TEXTS[r.doc_id])) and r.taken in {0, r.size, 2 * r.size, 3 * r.size}
        sizes[r.sources[0]] += r.size
        taken[r.sources[0]] += r.taken
        targets[r.sources[0]] = r.target
    assert len(rows) == len(ROWS) and sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix(docs).collect()), key=str)
    small = max(s for s in (len(words(t)) for t in TEXTS.values()) if s < 1000)
    assert all(abs(taken[s] - t) <= small or s == [x[2] for x in ROWS][-1] for s, t in targets.items())
    assert mix(empty).count() == 0


def test_mix_of_overlapping_sources_is_as_large_as_the_documents(spark):
    """Made-up documents of ten words: in both sources, or half of them in one alone."""
    for alone in (0, 25):
        rows = [(i, ["a"] if i < alone else ["a", "b"], " ".join(["word"] * 10)) for i in range(50)]
        got = mix(spark.createDataFrame(rows, "doc_id long, source array<string>, text string")).collect()
        assert [r.taken for r in got] == [10] * 50
        assert {r.source_size for r in got} == {500}


def test_encoder_equals_whole_texts():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder, plain = TextEncoder(tokenizer_file(name), cached=50), Tokenizer.from_file(tokenizer_file(name))
        texts = [*TEXTS.values(), "it's 'sure' \n", "a\0b", "x\x01 y", "<|endoftext|> end", "an  <|endoftext|>end<|startoftext|>", "<|ENDOFTEXT|> <|endoftext"]
        for _ in range(2):
            for text, ids in zip(texts, encoder.encode(texts), strict=True):
                assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    ids = {i: np.frombuffer(e, "<u4").tolist() + [1] for i, e in zip(TEXTS, TextEncoder(path).encode(list(TEXTS.values())), strict=True)}
    pieces = packed_sequences(docs, path, 1, 256).collect()
    back, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        back[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    assert {i: [x for at in sorted(b) for x in b[at]] for i, b in back.items()} == ids
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(map(len, ids.values())) > 0.95 * 256 * len(sequences)
    assert packed_sequences(empty, path, 1).count() == 0


def test_patterns_place_every_piece():
    histogram = {1: 1000, 5: 3, 60: 77, 64: 2, 100: 9}
    placed = Counter()
    for count, pattern in patterns_of(histogram, 100):
        assert sum(pattern) <= 100
        for length in pattern:
            placed[length] += count
    assert placed == histogram


def test_codes_read_any_range():
    ids = np.random.default_rng(1).integers(0, 70_000, 3000).astype(np.uint32)
    ids[::3] %= 200
    levels = encode_ids(ids)
    for a, b in [(0, 3000), (511, 513), (512, 512), (1, 2), (2999, 3000), (700, 2100)]:
        assert decode_ids(*levels, a, b).tolist() == ids[a:b].tolist()


def test_codes_round_trip(spark, docs):
    path, name = job_dir(spark, "codes-test"), tokenizer_file("byte_bpe_50k.json")
    write_codes(docs, path, name, 2, segment_tokens=500)
    at, encoder = 0, TextEncoder(name)
    for r in sorted(read_codes(spark, path).collect()):
        ids = encoder.encode([TEXTS[r.doc_id]])[0] + (2).to_bytes(4, "little")
        assert (r.start, bytes(r.ids)) == (at, ids)
        at += len(ids) // 4


def test_token_ranges_from_files(spark, docs, empty):
    path, name = job_dir(spark, "codes-test"), tokenizer_file("byte_bpe_50k.json")
    write_codes(docs, path, name, 2, segment_tokens=500)
    whole = b"".join(bytes(r.ids) for r in sorted(read_codes(spark, path).collect()))
    n = len(whole) // 4
    some = random.Random(6)
    ranges = [(0, n), (0, 1), (n - 1, n + 50), (n, n + 9), (7, 7), (9, 3), (-5, 2), (None, 4), (4, None), (499, 502), (499, 502)]
    ranges += [(a, a + 1 + i % 40) for i in range(1500) for a in [some.randrange(600)]]  # more than one share of a segment
    found = defaultdict(dict)
    for r in read_tokens(spark, path, spark.createDataFrame(ranges, "start long, stop long")).collect():
        assert r.at not in found[r.start, r.stop]
        found[r.start, r.stop][r.at] = bytes(r.ids)
    expected = {(max(a, 0), b): whole[4 * max(a, 0):4 * b] for a, b in ranges if None not in (a, b) and max(a, 0) < min(b, n)}
    assert {k: b"".join(v[at] for at in sorted(v)) for k, v in found.items()} == expected
    write_codes(empty, f"{path}-empty", name, 2)
    assert read_tokens(spark, f"{path}-empty", spark.createDataFrame([(0, 5)], "start long, stop long")).count() == 0


def test_shards(docs, empty):
    rows = shard(docs, 4).collect()
    assert len(rows) == len(ROWS)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        text = TEXTS[r.doc_id]
        assert (r.size, r.text_crc32) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for t, h in homes.items() if t)
    assert shard(empty, 4).count() == 0


def test_shards_keep_groups_whole(spark):
    """Groups of a third of all bytes, of most of a shard, and of few copies, beside little else."""
    counts = [4000, 280, *[2 + i % 4 for i in range(1800)]]
    texts = [f"{i:06} made up text" for i, n in enumerate(counts) for _ in range(n)] + [f"{i:06} single, made up" for i in range(1500)]
    random.Random(5).shuffle(texts)
    rows = shard(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 40).collect()
    loads, homes = Counter(), defaultdict(set)
    for r in rows:
        loads[r.shard] += r.size
        homes[texts[r.doc_id]].add(r.shard)
    mean = sum(loads.values()) / 40
    most = {t: -(-n * (len(t) + 16) // mean) + 1 if n * (len(t) + 16) > mean else 1 for t, n in Counter(texts).items()}
    assert len(rows) == len(texts) and all(len(h) <= most[t] for t, h in homes.items())
    assert max(loads.values()) < 1.02 * mean and min(loads.values()) > 0.98 * mean


def test_links_move_by_votes(spark, monkeypatch):
    """On a small table every link is large, and all of them find a shard by votes."""
    left = []
    monkeypatch.setattr(sharding, "fitted", lambda links, *rest: fitted(left.append(own := list(links)) or own, *rest))
    texts = [f"{i % 60:03} made up text" for i in range(400)]
    rows = shard(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    assert len({(texts[r.doc_id], r.shard) for r in rows}) <= 60 + sum(map(len, left)) * 7 and sum(map(len, left)) <= 8


def test_languages(spark, docs, empty):
    # invented words in two made-up languages
    r = random.Random(2)
    rows = [(i, " ".join(r.choices(("thon", "wher", "eshing") if i % 2 else ("queza", "ñado", "ción"), k=20)), "en" if i % 2 else "es") for i in range(80)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(known.where("doc_id < 60"))
    got = {x.doc_id: (x.lang_pred, x.score) for x in identify(known.where("doc_id >= 60"), model).collect()}
    assert {i: lang for i, (lang, _) in got.items()} == {i: lang for i, _, lang in rows[60:]}
    odd = {x.doc_id: x.lang_pred for x in identify(docs, model).collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {i for i, t in TEXTS.items() if not any(map(str.isalpha, t))}
    assert identify(empty, model).count() == 0
    assert {x.lang_pred for x in identify(known, learn_languages(known.where("false"))).collect()} == {"und"}


def test_quality(spark, docs):
    r = random.Random(3)
    rows = [(i, " ".join(w.upper() + "!!" if i % 3 == 0 else w for w in r.choices(WORDS, k=40)), int(i % 3 > 0)) for i in range(300)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = learn_quality(made.drop("quality"), made.where("doc_id < 200").select("doc_id", "quality"))
    assert all((x.score >= 0.5) == (x.quality == 1) for x in with_quality(made.where("doc_id >= 200"), model).collect())
    assert all(0 <= x.score <= 1 for x in with_quality(docs, model).collect())


def test_scores(docs, empty):
    rows = score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    counts = Counter(w for i, t in TEXTS.items() if i % 5 != 1 for w in [*words(t), b""])
    total, kinds = sum(counts.values()), len(counts)
    for r in rows:
        own = [*words(TEXTS[r.doc_id]), b""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own))
        assert r.score < 0
    assert score_texts(empty, F.lit(True)).count() == 0


def test_scores_know_the_order_of_many_words(spark):
    """Made-up pairs of equally frequent words with the same ending: a word is likelier after its partner."""
    pairs = [(f"a{i}xyz", f"b{i}xyz") for i in range(600)]
    r = random.Random(6)
    texts = [" ".join(w for p in r.choices(pairs, k=100) for w in p) for _ in range(600)]
    asked = [" ".join((a, pairs[(i + shift) % 600][1])) for shift in (0, 7) for i, (a, _) in enumerate(pairs)]
    docs = spark.createDataFrame(list(enumerate(asked + texts)), "doc_id long, text string")
    scores = {x.doc_id: x.score for x in score_texts(docs, F.col("doc_id") >= 1200).where("doc_id < 1200").collect()}
    assert sum(scores[i] > scores[600 + i] + 0.3 for i in range(600)) > 540


def test_scores_beat_counts_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = score_texts(docs, F.col("doc_id") % 5 != 1).where("doc_id % 5 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.97 * held[1]
