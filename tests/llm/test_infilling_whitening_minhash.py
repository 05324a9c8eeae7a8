"""Fill-in-the-middle, whitening and MinHash groups against plain versions of the same rules."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotcube.llm import infilling, minhash, whitening
from hotcube.llm.hashed_words import word_hashes

TOKENS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "x", " x", "x ", "a b é", "x" * 300_000 + " y", "w " * 50_000, "a <P> b", "<", "<S", "S> <M"]


def made_up_texts(seed, size):
    rng = random.Random(seed)
    return [*ODD_TEXTS, *("".join(rng.choice(["a", "Bc", "ñandú", " ", "  ", "\n", "<", "𝄞", "lang" * 30]) for _ in range(rng.randrange(400))) for _ in range(size))]


def test_infilled_texts_follow_the_plain_rules(spark):
    texts = made_up_texts(1, 300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("example", infilling.infilled(F.col("text"), infilling.random_draws(F.col("doc_id"))))
    rows = docs.select("doc_id", "example.*", infilling.restored(F.col("example.output"), F.col("example.form")).alias("restored")).collect()
    forms = set()
    for r in rows:
        text = texts[r.doc_id] or ""
        tokens = TOKENS.findall(text)
        digest = hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 80:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) == (len(tokens), *want, text)
        forms.add(r.form)
    assert forms == {"plain", "spm", "psm"} and docs.limit(0).count() == 0


def test_rank_index_is_exact_and_small():
    rng = np.random.default_rng(2)
    for steps in (rng.integers(1, 9, 20_000), rng.pareto(0.8, 3000).astype(int) + 1, np.ones(1, int), np.zeros(0, int)):
        offsets = np.cumsum(np.append(0, steps))
        index = infilling.fit_index(offsets, 20)
        assert [index.offset(i) for i in range(0, len(offsets), 7)] == offsets[::7].tolist()
        assert np.abs(index.residual.astype(int)).max() <= 21
    assert len(infilling.fit_index(np.arange(0, 90_000, 6)).first) == 1


def test_words_hash_alike_wherever_they_stand():
    texts = [*made_up_texts(3, 60), "A1 a1 " + "q" * 3_000_000 + " a1"]
    hashes, starts = word_hashes(texts)
    lower = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in WORDS.findall(t or "")] for t in texts]
    assert np.diff(starts).tolist() == [len(w) for w in lower]
    words = [w for ws in lower for w in ws]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


@pytest.mark.parametrize("dimensions,rows", [(48, 700), (5, 300), (3, 2), (2, 1)])
def test_whitened_components_are_exact(spark, dimensions, rows):
    rng = np.random.default_rng(4)
    x = rng.integers(-90, 90, (rows, dimensions)) * np.linspace(2, 1, dimensions).round(1)
    data = [(i, v) for i, v in enumerate(x.astype(int).tolist())]
    df = spark.createDataFrame([*data, *((1000 + i, v) for i, v in data[: rows // 3]), (9999, None)], "vec_id long, x array<long>").repartition(3)
    model = whitening.fit(df)
    distinct = np.unique(x.astype(int), axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    varied = values > 1e-9
    values, vectors = values[varied], vectors[:, varied]
    assert model.n == len(distinct) and model.identity_error < 1e-9 and np.allclose(model.eigenvalues, values)
    assert np.isclose(model.total_variance, distinct.var(0).sum())
    known = df.where("x is not null")
    found = known.select("vec_id", "x", whitening.whitened(model, F.col("x")).alias("w"), whitening.deviation(model, F.col("x")).alias("d")).collect()
    for r in found:
        want = (np.array(r.x) - distinct.mean(0)) @ vectors / np.sqrt(values)
        assert np.allclose(np.abs(r.w), np.abs(want), atol=1e-8)
        assert r.d == sum((model.n * v - s) ** 2 for v, s in zip(r.x, distinct.sum(0).tolist()))
    assert whitening.fit(df.where("x is null")) is None


@pytest.mark.parametrize("square,most", [(512, 1), (0, 10_000)])
def test_only_wide_vectors_are_passed_over_again(spark, monkeypatch, square, most):
    x = np.random.default_rng(6).integers(-90, 90, (400, 40))
    df = spark.createDataFrame([(v,) for v in x.tolist()], "x array<long>")
    passes, run = [], type(df).mapInArrow
    monkeypatch.setattr(type(df), "mapInArrow", lambda *args, **kwargs: passes.append(1) or run(*args, **kwargs))
    monkeypatch.setattr(whitening, "SQUARE", square, raising=False)
    model = whitening.fit(df)
    assert np.allclose(model.eigenvalues, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:4])
    assert len(passes) <= most


def test_similar_documents_share_a_group(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [*ODD_TEXTS, "Ja", "ja ", "x"]
    for _ in range(25):  # made-up texts and copies with some words replaced, so that similarities lie around the limit
        base = rng.choices(vocabulary, k=rng.randrange(2, 160))
        texts += [" ".join(w if rng.random() > rate else rng.choice(vocabulary) for w in base) for rate in (0, 0, 0.02, 0.04, 0.06, 0.08)]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in zip(ids, texts)], "doc_id long, text string, node string, n int").repartition(4)
    sets = {}
    for i, t in zip(ids, texts):
        words = (t or "").encode().lower().split()
        sets[i] = set(zip(words, words[1:])) or set(words[:1])
    group = {i: i for i in ids}
    linked = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while True:
        changed = [(a, b) for a, b in linked if group[a] != group[b]]
        if not changed:
            break
        for a, b in changed:
            group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in minhash.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == group and {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_blocks_of_a_family_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCS", 5)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(w if j != i % 100 else f"x{i}" for j, w in enumerate(base))) for i in rng.sample(range(500), 60)]
    docs = spark.createDataFrame([*rows, (600, None), (600, rows[0][1]), (None, rows[1][1])], "doc_id long, text string")
    found = minhash.near_duplicates(docs).groupBy("component_id").count().collect()
    assert sorted(map(tuple, found)) == [(min(i for i, _ in rows), 62), (600, 1)]
