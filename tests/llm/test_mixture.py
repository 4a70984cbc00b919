"""Toxicity, mixing and sharding: held-out accuracy and the laws of their results."""

import os
import zlib
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from segmint.llm import mixing, sharding, toxicity
from tests.conftest import scale_dir


def test_toxicity_of_held_out_documents(spark):
    data_dir = scale_dir("sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(os.path.join(data_dir, "labels.parquet")).collect()}
    rows = toxicity.document_toxicity(spark, data_dir).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    kept = [(r["predicted"], labels[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    counts = Counter(kept)
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts[0, 1])
    assert counts[1, 0] <= 0.02 * (counts[1, 0] + counts[0, 0])


def test_misspelled_terms_and_citations():
    trie = toxicity.LexiconTrie([("moron", False, 5.0), ("clown", False, 5.0), ("veju", True, 5.0)], frozenset({"crown"}))
    score = lambda text: toxicity.text_score(text, trie, {})
    assert score("You MORON, vejuton") > 0.9 > score("moroon cloun") > 0.7 > score("a moron") > score("a moton") > 0
    assert score("xmoron") == score("moro") == score("morn") > score("mrn")
    assert score("the crown") == score(None) == score("") == score("more on") == 0
    assert score('he said "you moron, you clown" to them') < 0.1


def test_only_words_near_a_term_walk_the_trie(monkeypatch):
    trie = toxicity.LexiconTrie([("moron", False, 5.0), ("clowns", False, 5.0)])
    walk, walked = trie.within_one_edit, []
    monkeypatch.setattr(trie, "within_one_edit", lambda word: walked.append(word) or walk(word))
    near = ["moro", "mooron", "moton", "xmoron", "clown", "clawns", "clownss"]
    assert all(trie.weight(word) == 4.0 for word in near)
    assert not any(trie.weight(word) for word in ["motor", "mostly", "button", "clothes", "towns", "more"])
    assert walked == near


def test_apostrophes_are_no_quotation_marks():
    trie = toxicity.LexiconTrie([("moron", False, 5.0), ("clown", False, 5.0)])
    # Made-up abuse for the test.
    meant = [
        "you're a moron, a clown, and you don't deserve respect",
        "l'autre moron, c'est le clown d'ici",
        "tell 'em, moron, you fuckin' clown",
        '"hello" moron clown "goodbye"',
        "« a » moron clown « b »",
        "“a” moron clown “b”",
    ]
    assert min(toxicity.text_score(text, trie, {}) for text in meant) > 0.9
    cited = ['"moron, clown"', "'you're a moron, clown'", "‘you’re a moron, clown’", "« moron clown »", "„moron clown“", "»moron clown«"]
    assert max(toxicity.text_score(text, trie, {}) for text in cited) < 0.1


def test_one_well_proven_term_decides(spark):
    # Made-up documents for the test: "pathetic" is in every toxic one, "dolt" in a few of them.
    rows = [(i, f"a{i} pathetic b{i}" + f" c{i} dolt" * (i < 40), 1) for i in range(300)] + [(i, f"a{i} fine b{i}", 0) for i in range(300, 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    trie = toxicity.learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    score = lambda text: toxicity.text_score(text, trie, {})
    assert score("how pathetic") >= toxicity.TOXIC_FROM
    assert trie.weight("pathetic") > trie.weight("dolt") > 0
    assert score("the path") == score("fine") == 0


def test_uses_of_terms_are_handed_on_in_small_parts(monkeypatch):
    # Made-up texts for the test, all in one batch.
    texts = pd.DataFrame({"text": [f"word{i} other{i} third{i}" for i in range(200)], "toxic": 0})
    whole = pd.concat(toxicity._uses(iter([texts])))
    monkeypatch.setattr(toxicity, "USES_AT_ONCE", 50)
    parts = list(toxicity._uses(iter([texts])))
    assert max(map(len, parts)) < 80
    assert set(pd.concat(parts).itertuples(index=False, name=None)) == set(whole.itertuples(index=False, name=None))


def test_odd_rows_get_a_toxicity(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (None, "", None), (2, "moron " * 50_000, 1.0)], "doc_id long, text string, toxicity double")
    scores = [r["toxicity"] for r in toxicity.with_toxicity(docs, toxicity.LexiconTrie([("moron", False, 5.0)])).collect()]
    assert scores == [0, 0, 1]
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1), (None, 1)], "doc_id long, toxic int")
    assert toxicity.learn_lexicon(docs, labels).weight("a") == 0
    assert toxicity.learn_lexicon(docs.limit(0), labels.limit(0)).weight("a") == 0


def test_copies_take_one_place_in_the_sample(spark):
    rows = [(i, "copy") for i in range(500)] + [(500 + i, f"text {i}") for i in range(40)] + [(500, "text 0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i == 0 or i % 2)) for i in range(540)], "doc_id long, toxic int")
    assert toxicity.labelled_sample(docs, labels, size=30).count() == 30
    everything = {tuple(r) for r in toxicity.labelled_sample(docs, labels).collect()}
    assert everything == {("copy", 1)} | {(f"text {i}", i % 2) for i in range(40)}


def test_poisson_steps(spark):
    from math import exp, factorial

    got = spark.range(1).select(*(mixing.poisson_steps(F.lit(r)) for r in (0.3, 4.0, 900.0))).first()
    for steps, rate in zip(got[:2], (0.3, 4.0)):
        for k in range(10):
            assert steps[k] == pytest.approx(sum(exp(-rate) * rate**i / factorial(i) for i in range(k + 1)))
    assert got[2][900] == pytest.approx(0.5089, abs=1e-3)


def test_mixture_meets_its_weights(spark):
    rows = [(i, "x" * 9, "big" if i % 10 else "small", 7) for i in range(20_000)] + [(None, None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    out = mixing.poisson_mixture(docs, {"big": 0.5, "small": 0.5}).collect()
    counts = Counter(r["source"] for r in out)
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts["small"] == pytest.approx(10_000, rel=0.05)
    assert set(counts) == {"big", "small"}
    copies = Counter(r["doc_id"] for r in out if r["source"] == "small")
    assert {(r["doc_id"], r["copy"]) for r in out if r["source"] == "small"} == {(d, c) for d, n in copies.items() for c in range(n)}
    assert Counter(copies.values())[5] == pytest.approx(2000 * 0.1755, rel=0.2)
    assert mixing.poisson_mixture(docs.limit(0)).collect() == []
    assert mixing.poisson_mixture(docs, {}).collect() == []


def test_documents_without_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"text {i}", "s") for i in range(1000)], "doc_id long, text string, source string")
    copies = Counter(r["text"] for r in mixing.poisson_mixture(docs).collect())
    assert len(copies) == pytest.approx(632, abs=60)  # one copy each on average leaves out 1 in e
    assert len(set(copies.values())) > 2


@pytest.mark.parametrize("rows", [0, 1, 5, 8, 12_003])
def test_shards_hold_the_mixture(spark, rows):
    data = [(i, None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 5}", "old") for i in range(rows)]
    data[1:3] = data[:1] * len(data[1:3])  # repeated rows
    docs = spark.createDataFrame(data, "doc_id long, source string, shard string")
    out = sharding.interleaved_shards(docs, shards=8).collect()
    sizes = Counter(r["shard"] for r in out)
    assert sum(sizes.values()) == rows
    assert not rows or max(sizes[s] for s in range(8)) - min(sizes[s] for s in range(8)) <= 1
    for s in range(8):
        assert sorted(r["slot"] for r in out if r["shard"] == s) == list(range(sizes[s]))
    sources = {r["source"] for r in out}
    for source in sources:
        own = Counter(r["shard"] for r in out if r["source"] == source)
        assert max(own[s] for s in range(8)) - min(own[s] for s in range(8)) <= len(sources)


def test_document_shards(spark):
    data_dir = scale_dir("sf0.01")
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).collect()}
    rows = sharding.document_shards(spark, data_dir).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}


def test_pipeline_stages_keep_clean_documents(spark):
    data_dir = scale_dir("sf0.001")
    columns = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).columns
    out = corpus_pipeline.run(spark, data_dir)
    assert out.columns == [*columns, "shard", "slot"]
    assert out.count() > 100


def test_stages_take_odd_documents(spark):
    data_dir = scale_dir("sf0.001")
    schema = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).schema
    odd = [(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0), (2, "word " * 60_000, None, "s", 1), (3, "fine text of a few words here", "en", "s", 2)]
    for rows in (odd, []):
        for _, stage in corpus_pipeline.STAGES:
            assert bool(stage(spark, spark.createDataFrame(rows, schema), data_dir).count()) == bool(rows)
    for _, stage in corpus_pipeline.STAGES[:3]:
        assert {r["doc_id"] for r in stage(spark, spark.createDataFrame(odd, schema), data_dir).collect()} == {None, 1, 2, 3}
