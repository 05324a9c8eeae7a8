"""Scores by held-out accuracy, statistics by brute force, mixing and packing by their sums."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hotcube.llm import mixing, packing, passage_quality, queries, rule_forest, toxicity

ODD_TEXTS = [None, "", " \n\t", "x" * 300_000, "a\u00a0b", "eins zwei"]


@pytest.fixture(scope="module")
def scored(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return {n: f(spark, folder).join(labels, "doc_id").toPandas() for n, f in {"quality": queries.document_quality, "toxic": queries.document_toxicity, "rules": queries.rule_verdicts}.items()}


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_held_out_documents_are_told_apart(scored, name):
    held = scored[name][scored[name].held_out]
    right = [(held[held[name] == c].predicted == c).mean() for c in (0, 1)]
    assert len(held) > 50 and sum(right) / 2 > 0.8


def test_quality_rules_keep_good_documents(scored):
    passed = scored["rules"][~scored["rules"].base_failed]
    assert passed[passed.quality == 1].kept.mean() > 0.95 and passed[passed.quality == 0].kept.mean() < 0.5


def test_odd_texts_have_scores(spark):
    rng = random.Random(8)
    words = ["wetter", "regen", "sonne", "garten", "haus", "baum", "wiese", "bach", "weg", "stein", "himmel", "wolke"]
    model = toxicity.train([(" ".join([*rng.choices(words, k=5), *["schuft"] * (i % 2), *rng.choices(words, k=5)]), i % 2) for i in range(200)])
    good = passage_quality.train([("NUR LÄRM!! " * 9 if i % 2 else "ein ruhiger satz. " * 9, 1 - i % 2) for i in range(60)])
    df = spark.createDataFrame([(t,) for t in [*ODD_TEXTS, "so ein schuft"]], "text string")
    rows = df.select(toxicity.toxicity_score(model, F.col("text")).alias("t"), passage_quality.quality_score(good, F.col("text")).alias("q")).collect()
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 for r in rows)
    assert rows[-1].t >= toxicity.CUT > rows[0].t == rows[1].t
    assert toxicity.train([]) is None and passage_quality.train([("a", 1)]) is None


def test_long_documents_take_part_in_calibration(spark):
    rng = random.Random(9)
    words = ["wetter", "regen", "sonne", "garten", "haus", "baum", "wiese", "bach", "weg", "stein", "himmel", "wolke"]
    rows = []
    for i in range(600):  # made-up texts; the long harmless ones hold a word that resembles the toxic one
        kind = i % 3
        rows.append((i, " ".join([*rng.choices(words, k=5), *([], ["schuft"], ["schuf"])[kind], *rng.choices(words, k=5 if kind < 2 else 60)]), int(kind == 1)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_score(toxicity.fit(df, df.select("doc_id", "toxic"), max_chars=150), F.col("text"))
    assert df.where((scored >= toxicity.CUT) != (F.col("toxic") == 1)).count() == 0


def test_rule_statistics_equal_brute_force():
    rng = random.Random(4)
    for text in [*ODD_TEXTS, *(" ".join(rng.choices(["a", "b", "c#", "é|", "\n", "d\n"], k=rng.randrange(60))) for _ in range(200))]:
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 100 else set()
        lines = [x for x in (text or "").split("\n") if x.encode().strip()]
        want = (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))
        assert rule_forest.text_statistics(text) == want


def test_repeated_lines_are_judged_below_the_fixed_limit(spark):
    rng = random.Random(10)
    rows = []
    for i in range(400):  # made-up texts: every tenth has the same short line between others
        lines = [" ".join(str(rng.randrange(10_000, 99_999)) for _ in range(8)) for _ in range(12)]
        rows.append((i, ("\n12345\n" if i % 10 == 0 else "\n").join(lines), int(i % 10 > 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = rule_forest.judge_documents(df, df.select("doc_id", "quality"))
    assert judged.where("base_failed").count() == 0 and judged.where("kept <> (row.quality = 1)").count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", "d", None, ""]), "w " * rng.randrange(1, 90), i) for i in range(600)]
    rows += [(1000, "none", None, 0), (1001, "a", "", 0), (1, "a", "w w", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    mixed = mixing.mix(docs).select("row.source", "size", "target", F.expr("epochs * size + extra").alias("taken")).toPandas()
    assert len(mixed) == len(rows) and (mixed.taken <= 3 * mixed["size"]).all()
    per = mixed.fillna({"source": "~null"}).groupby("source").agg(target=("target", "first"), size=("size", "sum"), taken=("taken", "sum"))
    assert abs(per.target.sum() - per["size"].sum()) < 1e-6 * per["size"].sum()
    assert (per.taken - per.target).abs().max() <= 2 and (per.target <= 3 * per["size"] + 1e-9).all()
    level = (per.target / [5, 2, 1, 5, 2, 1, 5][: len(per)])[per.target < 3 * per["size"] - 1e-9]
    assert np.allclose(level, level.iloc[0])
    given = mixing.mixed_documents(docs)
    assert given.columns == docs.columns and given.subtract(docs).isEmpty()  # whole texts, and the documents' own columns
    words = given.fillna({"source": "~null"}).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("words")).toPandas().set_index("source").words
    assert ((per.taken - words.reindex(per.index).fillna(0)).abs() <= 45).all()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_words_give_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "PIECE_BYTES", 3000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    plain, rng = Tokenizer.from_file(path), random.Random(7)
    marks = [" ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u2003", "\u3000", "\x85", "\x1c", "a", "b.", "é", "à", "'s", "12", "…", "中文", "!", "<|endoftext|>", "\0"]
    texts = [None, "", "a \u00a0 \u00a0 b", "x" * 20_000, *("".join(rng.choices(marks, k=rng.randrange(40))) for _ in range(4000))]
    found = packing.WordTokenizer(path).ids(pa.array(texts))
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("prompted", [False, True])
def test_packed_sequences_hold_every_id_once(spark, prompted):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = ["", None, "a  b \n c", " x", "it's 'so'. a².", *(" ".join(rng.choices(["Haus", "tree,", "1.5", "ñandú", "\n"], k=rng.randrange(900))) for _ in range(80))]
    rows = [(i, t, "frage " * (i % 40), 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, prompt string, length int").repartition(3)
    limits = (256, 6, 200)
    pieces = packing.pack_documents(docs if prompted else docs.drop("prompt"), path, *limits).toPandas()
    ids = {i: (plain.encode(p, add_special_tokens=False).ids if prompted else []) + plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t, p, _ in rows}
    answers = {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t, _, _ in rows}
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids[i] and set(own.doc_tokens) == {len(ids[i])}
    assert set(pieces.doc_id) == set(ids)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        bearing = sum(max(0, r.start + r.length - max(r.start, r.doc_tokens - answers[r.doc_id])) for r in own.itertuples())
        assert own.length.sum() <= limits[0] and len(own) <= limits[1] and bearing <= limits[2]


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    clashes = ["rules", "kept", "base_failed", "row", "size", "extra", "target", "epochs", "source_size", "fingerprint", "label"]
    docs = before = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.lit(f"own {c}") for c in clashes})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == before.columns and docs.count() > 0, name
        assert docs.subtract(before).isEmpty(), name
    assert stage is corpus_pipeline.mix_sources
    assert corpus_pipeline.pack_sequences(spark, docs, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_empty_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_stopped_run_goes_on_after_its_last_stage(spark, monkeypatch, scratch_dir, data_root):
    calls = []

    def stage(name, fails=False):
        def applied(spark, docs, sf_dir):
            calls.append(name)
            if fails:
                raise RuntimeError("stopped")
            return docs.select("doc_id").where("doc_id % 2 = 0")

        return name, applied

    folder = f"{data_root}/sf0.001"
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, scratch_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second")])
    assert corpus_pipeline.run(spark, folder, scratch_dir).count() > 0
    assert calls == ["first", "second", "second"]
