"""Near-duplicate groups, repeated passages and benchmark leaks against brute-force versions."""

import os
import random
import re

import pytest

from segmint.llm import decontamination, ngram_join, substring_dedup
from segmint.llm.components import connected_components
from tests.conftest import scale_dir

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def shingle_set(text, words):
    found = WORD.findall(re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def expected_groups(rows, words, percent):
    sets = {i: shingle_set(t, words) for i, t in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    holders = {}
    for i in ids:
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    for i in ids:
        for j in {j for s in sets[i] for j in holders[s] if j < i}:
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_groups_of_edited_copies_match_brute_force(spark, words, percent):
    rng = random.Random(words)
    rows = []
    for size in (3, 7, 12, 30, 80, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        rows += [edited(rng, base, rng.randrange(1 + size // 12)) for _ in range(12)] + [" ".join(base)] * 3
    rows += [None, "", "  \n\t", "a", "A", "a a a a a a a", "a a a a a a", "é É", "x y z"]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.ngram_components(docs, words=words, percent=percent).collect()}
    assert got == expected_groups(rows, words, percent)


def test_groups_of_the_corpus_match_brute_force(spark):
    data_dir = scale_dir("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text").collect()]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicate_groups(spark, data_dir).collect()}
    assert got == expected_groups(rows, 4, 85)


def test_groups_of_odd_rows(spark):
    schema = "doc_id long, text string, id string, component long"
    assert ngram_join.ngram_components(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "one two three four five six", "x", 1), (1, "one two three four five six", "y", 2), (1, "one two three four five six", "y", 2), (2, "One two three four five six", None, None)]
    got = ngram_join.ngram_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in got) == [("1", 2, 1), ("1", 2, 1), ("2", 2, 1), ("None", 2, None)]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def passage(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_passages_that_repeat_are_found_and_others_left_alone(spark):
    rng = random.Random(3)
    shared = [passage(rng, 55) for _ in range(20)]
    rows = [(i, " ".join((passage(rng, rng.randint(0, 90)), shared[i % 20], passage(rng, 30)))) for i in range(60)]
    clean = [(100 + i, passage(rng, 200)) for i in range(40)] + [(200, None), (201, ""), (202, "é" * 3000), (203, "short"), (204, "short")]
    docs = spark.createDataFrame(rows + clean, "doc_id long, text string").repartition(4)
    found = substring_dedup.repeated_passages(docs).collect()
    assert {r["doc_id"] for r in found} == set(range(60))
    texts = dict(rows)
    for r in found:
        # A letter or two beside the passage can be the same in two documents by chance.
        assert texts[r["doc_id"]][r["start"] + 3 : r["end"] - 3] in shared[r["doc_id"] % 20]
        assert r["first_id"] == r["doc_id"] % 20
    cut = {r["doc_id"]: r["text"] for r in substring_dedup.without_repeats(docs, substring_dedup.repeated_passages(docs)).collect()}
    for i, text in rows + clean:
        spans = [(r["start"], r["end"]) for r in found if r["doc_id"] == i and r["first_id"] < i]
        assert cut[i] == (text[: spans[0][0]] + text[spans[0][1] :] if spans else text)


def test_no_passages_in_odd_tables(spark):
    schema = "doc_id long, text string, start int, digest string"
    assert substring_dedup.repeated_passages(spark.createDataFrame([], schema)).collect() == []
    text = passage(random.Random(1), 80)
    rows = [(None, text, 1, "a"), (5, text, 1, "a"), (5, text, 1, "a")]
    assert substring_dedup.repeated_passages(spark.createDataFrame(rows, schema)).collect() == []


def test_leaks_whole_reordered_and_partial(spark):
    rng = random.Random(5)
    items = [(i, passage(rng, 40)) for i in range(12)] + [(50, None), (51, ""), (52, "two words")]
    rows = []
    for i, text in items[:12]:
        words = text.split()
        rows.append((i, passage(rng, 50) + " " + text.upper() + ". " + passage(rng, 20)))
        rows.append((100 + i, " ".join((passage(rng, 9), *words[20:], passage(rng, 9), *words[:20]))))  # halves swapped
        rows.append((200 + i, " ".join((passage(rng, 60), *words[:12]))))  # under half of the item
    rows += [(300, None), (301, ""), (302, "two words"), (303, items[0][1] * 3)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert set(found) == {(d + i, i) for i in range(12) for d in (0, 100)} | {(303, 0)}
    assert all(found[i, i] == 1 for i in range(12))
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).collect() == []
    assert decontamination.benchmark_leaks(docs.limit(0), benchmark).collect() == []


def test_leaks_in_capitals_with_accents(spark):
    item = "Où l'été s'achève, größere Straßen führen über Äcker; el niño soñó"
    docs = spark.createDataFrame([(1, item.upper()), (2, item.lower()), (3, item)], "doc_id long, text string")
    for text in (item, item.upper()):
        benchmark = spark.createDataFrame([(7, text)], "item_id long, text string")
        found = decontamination.benchmark_leaks(docs, benchmark).collect()
        assert sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in found) == [(1, 7, 1.0), (2, 7, 1.0), (3, 7, 1.0)]


def test_tiling_marks_the_longest_match_first():
    # Runs of two words: places 0-4 match as one run of six, places 3-4 also elsewhere.
    import numpy as np

    text, item = np.array([0, 1, 2, 3, 4, 10, 11]), np.array([0, 1, 2, 3, 4, 3, 4])
    assert decontamination.tiled_words(text, item, 2) == 6


@pytest.mark.parametrize("size", [60, 240])
def test_near_copies_give_fewer_links_than_members(size):
    import numpy as np

    rng = np.random.default_rng(size)
    base = rng.integers(0, 1 << 62, 100).astype(np.uint64)
    sets = []
    for _ in range(size):  # about as many pairs above as below the threshold
        own = base.copy()
        own[rng.choice(100, 6, replace=False)] = rng.integers(0, 1 << 62, 6).astype(np.uint64)
        sets.append(np.unique(own))
    sizes, labels, tiles = np.array([len(s) for s in sets]), np.arange(size), np.zeros(size, np.int64)

    def joined(pairs):
        group = list(range(size))
        for i, k in pairs:
            group = [group[i] if g == group[k] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == own) for own in group}

    both = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    close = [(i, k) for i in range(size) for k in range(i) if 100 * both[i][k] >= 80 * (sizes[i] + sizes[k] - both[i][k])]
    found = list(ngram_join._surely_close(80)(labels.copy(), tiles, sizes, sets))
    assert len(close) > 5 * size > 5 * len(found)
    assert joined(found) == joined(close)
    maybe = list(ngram_join._maybe_close(80)(labels.copy(), tiles, sizes, [ngram_join.parity_sketch(s) for s in sets]))
    assert len(maybe) < size and all(any(own <= wide for wide in joined(maybe)) for own in joined(close))
