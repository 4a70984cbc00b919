"""Find documents that hold passages of a benchmark, also reordered or broken up.

Greedy string tiling: runs of words that a document and a benchmark item share
are found by running Karp-Rabin hashes, the longest run is marked first, and
further runs may only use words that are not yet marked.  The share of an
item's words that ends up marked tells whether the document leaks it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.textscan import WordHasher, punctuation_table, shingles, text_slices

#: Benchmark characters that are sent to all tasks at once; a larger benchmark takes several passes.
BLOCK_CHARS = 20_000_000


class SeedIndex:
    """Positions of all runs of ``match`` words of the benchmark items."""

    def __init__(self, items: list[tuple[int, str]], match: int):
        hasher = WordHasher(punctuation_table())
        hashes, owners, places, self.lengths = [], [], [], []
        for begin, end, data, offsets in text_slices(pa.array([text for _, text in items], pa.large_string())):
            words = hasher.words(data, offsets)
            runs, first = shingles(words, match)
            counts = np.diff(words.first)
            self.lengths.extend(counts)
            for i in range(end - begin):
                if counts[i] >= match:
                    own = runs[first[i] : first[i + 1]]
                    hashes.append(own)
                    owners.append(np.full(len(own), begin + i))
                    places.append(np.arange(len(own)))
        self.ids = [item for item, _ in items]
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes = self.hashes[order]
        self.owners = np.concatenate(owners)[order] if hashes else np.zeros(0, np.int64)
        self.places = np.concatenate(places)[order] if hashes else np.zeros(0, np.int64)

    def seeds(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``runs``, item, place in the item) of every shared run."""
        low = np.searchsorted(self.hashes, runs, "left")
        hit = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == runs)
        low = low[hit]
        counts = np.searchsorted(self.hashes, runs[hit], "right") - low
        at = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        return np.repeat(hit, counts), self.owners[at], self.places[at]


def tiled_words(text_places: np.ndarray, item_places: np.ndarray, match: int) -> int:
    """Words of an item that greedy tiling marks, given the places of the shared runs of ``match`` words."""
    order = np.lexsort((text_places, text_places - item_places))
    text_places, item_places = text_places[order], item_places[order]
    breaks = np.flatnonzero((np.diff(text_places) != 1) | (np.diff(item_places) != 1)) + 1
    begins, ends = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(order)]))
    heap = [(-(e - b + match - 1), int(text_places[b]), int(item_places[b])) for b, e in zip(begins, ends)]
    heapq.heapify(heap)
    in_text: set[int] = set()
    in_item: set[int] = set()
    while heap:
        length, t, i = heapq.heappop(heap)
        free = [t + k not in in_text and i + k not in in_item for k in range(-length)]
        if all(free):
            in_text.update(range(t, t - length))
            in_item.update(range(i, i - length))
            continue
        start = None
        for k, ok in enumerate([*free, False]):  # what is still free of the match goes back in line
            if ok and start is None:
                start = k
            elif not ok and start is not None:
                if k - start >= match:
                    heapq.heappush(heap, (start - k, t + start, i + start))
                start = None
    return len(in_item)


def folded(text: Column) -> Column:
    """``text`` in lower case, in any alphabet; ß becomes ss, as capitals write it."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    match: int = 5,
    coverage: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``coverage``.

    Words are runs of letters and digits; case does not matter, also of accented
    letters.  A shared run counts from ``match`` words on, so items with fewer
    words are not looked for.
    Returns the document's id, the item's id, ``matched_words``, ``item_words``
    and ``coverage``.  Null and empty texts on either side leak nothing; repeated
    rows give repeated pairs.

    The benchmark goes to every task in blocks of bounded size, and the documents
    are scanned once per block without a shuffle.
    """
    docs = docs.select(F.col(id_column).alias("id"), folded(F.col(text_column)).alias("text"))
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), folded(F.col("text")).alias("text")).where("text is not null")
    blocks = (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    schema = f"`{id_column}` {docs.schema['id'].dataType.simpleString()}, `{item_column}` long, matched_words int, item_words int, coverage double"
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(SeedIndex([(r["item"], r["text"]) for r in own], match))
        leaks = docs.mapInArrow(_tiling(index, match, coverage, id_column, item_column), schema)
        found = leaks if found is None else found.union(leaks)
    return found


def _tiling(index, match: int, coverage: float, id_column: str, item_column: str):
    def scan(batches):
        seeds, hasher = index.value, WordHasher(punctuation_table())
        for batch in batches:
            rows, items, matched = [], [], []
            for begin, _, data, offsets in text_slices(batch.column(1)):
                if not len(seeds.hashes):
                    break
                runs, first = shingles(hasher.words(data, offsets), match)
                at, owner, place = seeds.seeds(runs)
                row = np.searchsorted(first, at, "right") - 1
                order = np.lexsort((owner, row))
                at, owner, place, row = at[order], owner[order], place[order], row[order]
                cuts = np.flatnonzero((np.diff(row) != 0) | (np.diff(owner) != 0)) + 1
                for part in np.split(np.arange(len(order)), cuts) if len(order) else []:
                    words = tiled_words(at[part] - first[row[part[0]]], place[part], match)
                    if words >= coverage * seeds.lengths[owner[part[0]]]:
                        rows.append(begin + row[part[0]])
                        items.append(owner[part[0]])
                        matched.append(words)
            lengths = np.array([seeds.lengths[i] for i in items], dtype=np.int32)
            matched = np.array(matched, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array([seeds.ids[i] for i in items], pa.int64()),
                    pa.array(matched),
                    pa.array(lengths),
                    pa.array(matched / np.maximum(lengths, 1)),
                ],
                names=[id_column, item_column, "matched_words", "item_words", "coverage"],
            )

    return scan


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds at least half of a benchmark item, with the item."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
