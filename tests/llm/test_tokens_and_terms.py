"""Token files, token alignment and the source audit against plain versions of themselves.

All texts are made up for the tests.
"""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from segmint.llm import source_audit, token_alignment, token_files
from segmint.sources.workspace import new_folder

WORDS = "the tide Was low, harbour's naïve café 3rd 2024 don't — über\tNICHT\n x='y' re-do <|endoftext|> ▁odd ok".split(" ")


def texts(count: int) -> list[str]:
    """Texts with runs of white space, contractions, accents, control strings and junk."""
    rng = np.random.default_rng(5)
    gaps = [" "] * 12 + ["  ", "\n", " \n", "\n  ", " ", "　", "   "]
    made = []
    for _ in range(count):
        parts = []
        for _ in range(rng.integers(1, 40)):
            parts += [WORDS[rng.integers(len(WORDS))], gaps[rng.integers(len(gaps))]]
        made.append("".join(parts[rng.integers(2) :]))
    return made


ODD = ["", None, " ", "   ", "\n", " lead", "trail ", "a" * 5_000, "word " * 60_000, "日本語 の 文 🙂 \x1c \x00 end", "same text", "same text"]


@pytest.fixture(scope="module")
def model():
    with open(token_files.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def pieces():
    with open(token_files.tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def documents(spark, rows):
    """Documents with further columns, named like those that the operators add themselves."""
    rows = [(i, text, "x", 1, "y") for i, text in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, shard int, term string").repartition(5)


def test_token_files_hold_the_ids_of_whole_texts_in_order(spark, model):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    rows = list(enumerate(ODD + texts(300), start=-3)) + [(None, "without id"), (7, "repeated id")]
    path = new_folder(spark)
    token_files.write_token_files(documents(spark, rows), path, model)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])

    ids = [r["doc_id"] for r in found]
    assert ids == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    wanted = defaultdict(list)
    for i, text in rows:
        wanted[i].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    start = 0
    for r in found:
        own = np.frombuffer(r["ids"], "<u4").tolist()
        wanted[r["doc_id"]].remove(own)
        assert (r["start"], r["n_tokens"]) == (start, len(own))
        start += len(own)

    flat = [r["ids"] for r in token_files.token_shards(spark, path).orderBy("shard").collect()]
    mapped = np.concatenate([np.memmap(name.removeprefix("file:"), "<u2", "r") for name in flat])
    assert mapped.tolist() == [i for r in found for i in np.frombuffer(r["ids"], "<u4").tolist()]


def test_token_files_of_an_empty_table(spark, model):
    path = new_folder(spark)
    token_files.write_token_files(documents(spark, []), path, model)
    assert token_files.read_token_files(spark, path).count() == 0


def aligned_by_hand(tokenizer, piece_model, text):
    """Groups of A and B tokens, or none where a side does not give the text back."""
    if not text:
        return []
    a = tokenizer.encode(" " + text, add_special_tokens=False)
    a_sizes = [len(token) for token in a.tokens]  # one character per byte
    b = piece_model.encode(text)
    names = [piece_model.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(n[3:5], 16)]) if piece_model.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
    if b"".join(b_bytes) != (" " + text).encode():
        return []
    a_ends, b_ends = np.cumsum(a_sizes).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
    groups, low = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append(tuple([i for i, e in zip(ids, ends) if low < e <= end] for ids, ends in ((a.ids, a_ends), (b, b_ends))))
        low = end
    return groups


def test_alignment_equals_a_plain_version(spark, model, pieces, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 500)  # many blocks, and so many runs to merge
    tokenizer, piece_model = Tokenizer.from_str(model), SentencePieceProcessor(model_proto=pieces)
    tokenizer.encode_special_tokens = True
    odd = [text if text is None else text[:3_000] for text in ODD]
    rows = list(enumerate(odd + texts(200))) + [(None, "the tide"), (5, "the tide")]
    aligned = token_alignment.aligned_documents(documents(spark, rows), model, pieces)
    found = token_alignment.with_link_counts(aligned).collect()

    by_hand = [(i, aligned_by_hand(tokenizer, piece_model, text)) for i, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in by_hand for a, b in groups)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    wanted = []
    for i, groups in by_hand:
        own = [counts[a[-1], b[-1]] for a, b in groups]
        best = sum(counts[a[-1], b[-1]] == highest[b[-1]] for a, b in groups)
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        wanted.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), written, best, sum(own), len(groups)))
    key = lambda row: tuple((x is not None, x) for x in row)
    columns = ("doc_id", "n_a", "n_b", "n_groups", "groups", "n_best", "count_sum", "n_links")
    assert sorted((tuple(r[c] for c in columns) for r in found), key=key) == sorted(wanted, key=key)


def test_alignment_of_an_empty_table(spark, model, pieces):
    aligned = token_alignment.aligned_documents(documents(spark, []), model, pieces)
    assert token_alignment.with_link_counts(aligned).count() == 0


def test_source_audit_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "PORTION_BYTES", 2_000)
    monkeypatch.setattr(source_audit, "HELD_COUNTS", 200)
    monkeypatch.setattr(source_audit, "SHARD_TERMS", 7)
    rng = np.random.default_rng(3)
    rows = [(rng.choice(["en", "fr"]), rng.choice(["web", "books", "Ünion"]), text, "x") for text in texts(150)]
    rows = [(str(lang), str(source), text, x) for lang, source, text, x in rows]
    rows += [(None, None, "the tide the tide", "x"), ("en", "silent", None, "x"), ("xx", "a", "", "x"), ("xx", "b", "seldom", "x"), ("en", "web", "tide " * 20_000, "x")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, term string")
    found = source_audit.source_divergence(docs, top_terms=5).collect()

    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    used, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text, _ in rows:
        terms = Counter(re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(lower)))
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        used[lang, source].update(terms)
        used[lang].update(terms)
        held[lang].update(terms.keys())

    def shares(counts, kept):
        total = sum(counts[t] for t in kept) + len(kept)
        return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

    def ranked(values, *key):
        order = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))
        return [(*key, item, value, i + 1) for i, (item, value) in enumerate(order)]

    wanted = []
    for lang, source in groups:
        kept = [t for t, n in held[lang].items() if n >= 3]
        p, q = shares(used[lang, source], kept), shares(used[lang], kept)
        others = {s: shares(used[lang, s], kept) for x, s in groups if x == lang and s != source}
        wanted += ranked({s: sum((p[t] - o[t]) ** 2 // o[t] for t in kept) for s, o in others.items()}, lang, source, "pair")
        wanted += ranked({t: (p[t] - q[t]) ** 2 // q[t] for t in kept if used[lang, source][t] and p[t] > q[t]}, lang, source, "term")[:5]
    columns = ("lang", "source", "part", "item", "value", "rank")
    assert sorted(tuple(r[c] for c in columns) for r in found) == sorted(wanted)


def test_source_audit_of_an_empty_table(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_registered_jobs_describe_every_document(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = token_files.tokenized_documents(spark, folder).collect()
    assert {r["doc_id"] for r in found} == {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert sum(r["n_tokens"] for r in found) == max(r["start"] + r["n_tokens"] for r in found)
    found = token_alignment.document_alignments(spark, folder).collect()
    assert len(found) == docs.count() and all(re.fullmatch("[0-9a-f]{64}", r["groups_sha256"]) or not r["n_a"] for r in found)
    assert hashlib.sha256(b"").hexdigest() not in {r["groups_sha256"] for r in found}
    assert source_audit.document_source_audit(spark, folder).where("part = 'pair'").count() > 0
