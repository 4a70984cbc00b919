"""How two tokenizers cut the same texts, and which of their tokens belong together.

Each text is encoded by both; where a token of either side ends at the same byte,
the texts fall into groups, and the two tokens that end there are linked.  Over the
whole corpus, links are counted with sorted runs on shared storage: every block of
documents leaves its (pair, document) records there, dealt by ranges of the second
side's ids and packed with zstd.  A task merges the runs of its blocks through a
heap and counts each pair; Spark adds up the tasks' counts.  As pairs are ordered
by the second side first, its tokens' highest counts come from one pass, and the runs are
then streamed once more to hand every document its share.

Tokens that end together are suffixes of one another, so there are never more
pairs than bytes in all tokens of both vocabularies - about half a million.
Only that table of counts is sent to every task, however large the corpus is.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.token_files import ByteLevelEncoder, portions, tokenizer_file
from segmint.sources.workspace import written_copy

#: Ranges of second-side ids that runs are dealt into; a task unpacks one range at a time.
RANGES = 16
#: Links held before a block of documents is written out.
BLOCK_LINKS = 1_000_000
#: Words remembered at most before the memory starts anew.
KNOWN_WORDS = 400_000

#: Neither side joins a space to a letter before it, so texts can be cut here.  Runs of spaces stay whole.
_WORD_START = re.compile(" (?<=[^ ▁] )(?=[^\\s▁])")


class PairAligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a piece model (B), word by word.

    Words met before are remembered with their groups and links.
    """

    def __init__(self, byte_model: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a = ByteLevelEncoder(byte_model, plain_specials=True)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        count = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(count)]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the piece model joins words, so texts cannot be aligned word by word")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_lengths = np.array([len(b) for b in self.b_bytes])
        # Ids as written inside a group and at its end.
        self.a_names, self.b_names = (
            [np.array([f"{i}{mark}" for i in range(n)], dtype=object) for mark in marks]
            for n, marks in ((len(self.a.bytes_of), ",|"), (count, ",;"))
        )
        self._forget()

    def _forget(self) -> None:
        # Word 0 stands for all that one of the sides does not give back byte by byte.
        self.known: dict[str, int] = {}
        self.texts, self.sizes, self.links = [""], np.zeros((1, 4), np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each after a space, on both sides."""
        b_ids = self.b.encode(words, num_threads=1)
        whole = [b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + w.encode() for w, ids in zip(words, b_ids)]
        self.known.update((w, 0) for w, ok in zip(words, whole) if not ok)
        words, b_ids = [w for w, ok in zip(words, whole) if ok], [ids for ids, ok in zip(b_ids, whole) if ok]
        if not words:
            return
        a = np.frombuffer(b"".join([self.a.ids(" " + w) for w in words]), f"<u{self.a.width}")
        b = np.fromiter(chain.from_iterable(b_ids), np.int64)
        a_ends, b_ends = np.cumsum(self.a.bytes_of[a]), np.cumsum(self.b_lengths[b])
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        shared, last_a, last_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)

        # Written order: the A tokens of a group, then its B tokens.
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        written = np.empty(len(a) + len(b), dtype=object)
        a_names, b_names = self.a_names[0][a], self.b_names[0][b]
        a_names[last_a], b_names[last_b] = self.a_names[1][a[last_a]], self.b_names[1][b[last_b]]
        written[np.arange(len(a)) + np.searchsorted(b_group, a_group, "left")] = a_names
        written[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = b_names
        written = written.tolist()

        upto = np.stack([np.searchsorted(ends, word_ends, "right") for ends in (a_ends, b_ends, shared)], axis=1)
        cuts = [0, *(upto[:, 0] + upto[:, 1]).tolist()]
        self.known.update(zip(words, range(len(self.texts), len(self.texts) + len(words))))
        self.texts += ["".join(written[i:j]) for i, j in zip(cuts, cuts[1:])]
        counts = np.diff(upto, axis=0, prepend=0)
        first_link = len(self.links) + upto[:, 2:] - counts[:, 2:]
        self.sizes = np.concatenate((self.sizes, np.hstack((counts, first_link))))
        self.links = np.concatenate((self.links, (b[last_b] << 32) | a[last_a].astype(np.int64)))

    def align(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """(groups, sizes, links, owners) of whole texts.

        ``sizes`` counts A tokens, B tokens and groups per text; ``links`` holds
        B id << 32 | A id per link and ``owners`` the number of the text it is in.
        """
        self.a.forget(KNOWN_WORDS)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        cut = [_WORD_START.split(text) if text else [] for text in texts]
        new = [w for w in set(chain.from_iterable(cut)) if w not in self.known]
        self._learn(new)
        counts = np.array([len(words) for words in cut])
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, counts.sum())
        owner = np.repeat(np.arange(len(texts)), counts)
        broken = np.unique(owner[numbers == 0])
        ends = np.cumsum(counts).tolist()
        groups = ["".join(map(self.texts.__getitem__, numbers[end - n : end].tolist()))[:-1] for n, end in zip(counts.tolist(), ends)]
        for text in broken.tolist():
            groups[text] = ""
        keep = ~np.isin(owner, broken)
        numbers, owner = numbers[keep], owner[keep]
        sizes = np.zeros((len(texts), 3), np.int64)
        np.add.at(sizes, owner, self.sizes[numbers, :3])
        n_links, first = self.sizes[numbers, 2], self.sizes[numbers, 3]
        places = np.repeat(first - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())
        return groups, sizes, self.links[places], np.repeat(owner, n_links)


def _packed(links: np.ndarray, owners: np.ndarray, side: int) -> list[bytes]:
    """Records (B id, A id, document, times) of a block in that order, as one zstd run per range of B ids."""
    order = np.argsort(links, kind="stable")  # owners ascend already
    links, owners = links[order], owners[order]
    first = np.flatnonzero(np.concatenate(([True], (links[1:] != links[:-1]) | (owners[1:] != owners[:-1])))[: len(links)])
    times = np.diff(first, append=len(links))
    links, owners = links[first], owners[first]
    columns = np.stack((links >> 32, links & 0xFFFFFFFF, owners, times)).astype("<u4")
    cuts = np.searchsorted(columns[0], np.arange(RANGES + 1) * side / RANGES)
    return [zstandard.compress(np.ascontiguousarray(columns[:, i:j]).tobytes(), 3) for i, j in zip(cuts, cuts[1:])]


def _unpacked(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pairs, documents, times) of a run."""
    columns = np.frombuffer(zstandard.decompress(run), "<u4").reshape(4, -1).astype(np.int64)
    return (columns[0] << 32) | columns[1], columns[2], columns[3]


def aligned_documents(docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """Align every text of ``docs`` (doc_id, text); one row per document, and one per block of them.

    A document's row has ``row`` (unique), ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b`` and of groups, and ``groups`` in the form ``a1,a2|b1;a3|b2,b3``.
    Texts that are null, empty, or not given back byte by byte by both sides have
    no tokens.  A block's row has ``members`` and ``runs`` for :func:`with_link_counts`.
    """

    def scan(batches):
        aligner = PairAligner(byte_model, piece_model)
        members, links, owners, count = [], [], [], 0
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, texts in portions(batch.column(2)):
                groups, sizes, found, owner = aligner.align(texts)
                part = rows[first : first + len(texts)]
                yield _documents(part, batch.column(1).slice(first, len(texts)), sizes, groups)
                links.append(found)
                owners.append(owner + count)
                members.append(part)
                count += len(part)
                if sum(map(len, links)) > BLOCK_LINKS:
                    yield _block(members, links, owners, len(aligner.b_bytes))
                    members, links, owners, count = [], [], [], 0
        if members:
            yield _block(members, links, owners, len(aligner.b_bytes))

    fields = [("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64())]
    fields += [("groups", pa.string()), ("members", pa.binary()), ("runs", pa.list_(pa.binary()))]
    schema = pa.schema(fields)

    def _documents(rows, ids, sizes, groups):
        n = len(rows)
        columns = [pa.array(rows), ids, *map(pa.array, sizes.T), pa.array(groups), pa.nulls(n, pa.binary()), pa.nulls(n, schema.types[-1])]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def _block(members, links, owners, side):
        runs = _packed(np.concatenate(links), np.concatenate(owners), side)
        row = {"members": np.concatenate(members).astype("<i8").tobytes(), "runs": runs}
        return pa.RecordBatch.from_pylist([row], schema=schema)

    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(scan, "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, members binary, runs array<binary>")


def link_counts(blocks: DataFrame) -> DataFrame:
    """How many links each pair of tokens has in all blocks: pair (B id << 32 | A id), links."""

    def pairs(run: bytes) -> Iterator[tuple[int, int]]:
        pair, _, times = _unpacked(run)
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        return zip(pair[first].tolist(), np.add.reduceat(times, first).tolist() if len(first) else ())

    def merge(batches):
        runs = [runs for batch in batches for runs in batch.column(0).to_pylist()]
        for parts in zip(*runs):
            merged = groupby(heapq.merge(*map(pairs, parts)), key=itemgetter(0))
            counted = [(pair, sum(n for _, n in same)) for pair, same in merged]
            if counted:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*counted)], names=["pair", "links"])

    return blocks.select("runs").mapInArrow(merge, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Documents of :func:`aligned_documents` with ``n_links``, ``n_best`` and ``count_sum``.

    A link's count is the number of links of its pair in the whole corpus.
    ``n_best`` counts links that no other partner of their B token beats, ties
    included; ``count_sum`` adds up the counts of all links of a document.
    """
    aligned = written_copy(aligned)
    blocks = aligned.where("runs is not null")
    table = link_counts(blocks).orderBy("pair").toArrow()
    known, counts = (table.column(i).to_numpy() for i in range(2))
    starts = np.flatnonzero(np.diff(known >> 32, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(known))) if len(known) else counts
    shared = aligned.sparkSession.sparkContext.broadcast((known, counts, counts == highest))

    def hand_back(batches):
        known, counts, best = shared.value
        for batch in batches:
            for members, runs in zip(*(c.to_pylist() for c in batch.columns)):
                members = np.frombuffer(members, "<i8")
                totals = np.zeros((2, len(members)), np.int64)
                for run in runs:
                    pair, owner, times = _unpacked(run)
                    at = np.searchsorted(known, pair)
                    np.add.at(totals[0], owner, times * best[at])
                    np.add.at(totals[1], owner, times * counts[at])
                yield pa.RecordBatch.from_arrays([pa.array(members), *map(pa.array, totals)], names=["row", "n_best", "count_sum"])

    shares = blocks.select("members", "runs").mapInArrow(hand_back, "row long, n_best long, count_sum long")
    documents = aligned.where("runs is null").drop("members", "runs")
    return documents.join(shares, "row").drop("row").withColumn("n_links", F.col("n_groups"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all documents between two public tokenizers; groups are given as their SHA-256."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_model = file.read()
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        piece_model = file.read()
    aligned = aligned_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), byte_model, piece_model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = with_link_counts(aligned.withColumn("groups", digest)).withColumnRenamed("groups", "groups_sha256")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
