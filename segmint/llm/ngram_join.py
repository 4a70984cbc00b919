"""Documents linked by the Jaccard similarity of their word n-grams, found exactly.

The candidates come from PartEnum signatures.  Two sets whose similarity
reaches the threshold differ in at most ``k`` shingles, where ``k`` follows
from the sizes of their size band.  The shingle domain is cut into more than
``k`` parts, so similar sets agree in whole parts; the content of a part
(of pairs of parts, for small sets) is a signature, and similar sets share one.

Large groups of copies never become all pairs.  Sets that share a signature
are first compared with the smallest member only.  What is then still apart is
told apart by parity sketches, a lower bound on the difference of two sets.
Components that sketches cannot tell apart are compared shingle by shingle, and
every comparison gives out only as many links as it takes to connect its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.components import connected_components
from segmint.llm.idlists import short
from segmint.llm.textscan import WordHasher, mix, shingles, text_slices, whitespace_table
from segmint.sources.workspace import written_copy

#: Up to this many differing shingles, signatures cover pairs of parts.
PAIRED_DIFFERENCES = 12
#: Members of one signature, and elements of all sets of one cluster, compared in one go; more are dealt out as tiles.
TILE = 20_000
TILE_ELEMENTS = 4_000_000


class SizeBands:
    """Size bands and the number of domain parts for a similarity of ``percent`` hundredths."""

    def __init__(self, percent: int):
        self.percent = percent
        tops = [1]
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, (tops[-1] + 1) * 100 // percent))
        self.tops = np.array(tops)

    def of(self, size: int) -> int:
        return int(np.searchsorted(self.tops, size))

    def differences(self, total: int) -> int:
        """Most shingles in which two linked sets of ``total`` shingles together can differ."""
        return (100 - self.percent) * total // (100 + self.percent)

    def parts(self, band: int) -> tuple[int, int, int]:
        """(most differences, number of parts, spare parts) within a band.

        Spare parts make up for parts without shingles: similar sets agree in
        more parts than there are spares, so unless a set has more empty parts
        than that, it agrees in one that holds shingles.
        """
        top = int(self.tops[band])
        k = self.differences(2 * top)
        if k <= PAIRED_DIFFERENCES:
            return k, k + 2, 0
        least = top * self.percent * self.percent // 10_000
        parts = k + 1
        for _ in range(50):
            empty = parts * np.exp(-least / parts)
            wanted = min(k + 2 + int(empty + 4 * np.sqrt(empty)), (k + 1) * 3 // 2)
            if wanted <= parts:
                break
            parts = wanted
        return k, parts, parts - k - 1


def signatures(elements: np.ndarray, bands: SizeBands) -> np.ndarray:
    """PartEnum signatures of a sorted set of hashes, for its own size band and the next."""
    out = []
    own = bands.of(len(elements))
    for band in (own, own + 1):
        k, parts, spare = bands.parts(band)
        if not k:  # linked sets of this size are equal, which the set digest shows
            continue
        part = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        content = np.add.reduceat(mix(elements + np.uint64(band)), starts)
        seed = np.uint64(band * 1_000_003)
        if k <= PAIRED_DIFFERENCES:
            whole = np.zeros(parts, dtype=np.uint64)
            whole[part[starts].astype(np.int64)] = content
            first, second = np.array(list(combinations(range(parts), 2)), dtype=np.uint64).T
            pair = whole[first.astype(np.int64)] + mix(whole[second.astype(np.int64)] + np.uint64(1))
            out.append(mix(pair + first * np.uint64(7919) + second * np.uint64(104_729) + seed))
        else:
            out.append(mix(content + part[starts] * np.uint64(7919) + seed))
            if parts - len(starts) > spare:
                out.append(mix(np.array([seed], dtype=np.uint64)))
    if not out:
        return np.zeros(0, dtype=np.int64)
    # 44 bits keep the shuffled rows small; a chance meeting only costs a comparison.
    return (np.concatenate(out) >> np.uint64(20)).astype(np.int64)


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """Parity of the number of elements per slot, about two slots an element, as 64-bit words.

    The slots in which two sketches differ are at most the elements in which
    the sets differ.  A sketch folds to half its length by XOR of its halves.
    """
    bits = max(64, 1 << int(2 * len(elements) * 0.7).bit_length())
    slots = mix(elements + np.uint64(5)) & np.uint64(bits - 1)
    odd = np.bincount(slots.astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def fold(sketch: np.ndarray, words: int) -> np.ndarray:
    while len(sketch) > words:
        half = len(sketch) // 2
        sketch = sketch[:half] ^ sketch[half:]
    return sketch


def _sets(batch: pa.RecordBatch, words: int, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every row; column 1 holds the text."""
    for begin, end, data, offsets in text_slices(batch.column(1)):
        runs, first = shingles(hasher.words(data, offsets), words)
        for i in range(end - begin):
            yield begin + i, np.unique(runs[first[i] : first[i + 1]])


def _profiled(docs: DataFrame, words: int) -> DataFrame:
    """Set size and digest of every document: id, n_shingles, digest."""

    def scan(batches):
        hasher = WordHasher(whitespace_table())
        for batch in batches:
            sizes, digests = np.zeros(batch.num_rows, np.int64), np.zeros((2, batch.num_rows), np.uint64)
            for row, elements in _sets(batch, words, hasher):
                sizes[row] = len(elements)
                digests[0, row] = elements.sum(dtype=np.uint64)
                digests[1, row] = mix(elements).sum(dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests)],
                names=["id", "n_shingles", "digest", "digest2"],
            )

    return docs.mapInArrow(scan, "id long, n_shingles long, digest long, digest2 long")


def _signed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def scan(batches):
        hasher, bands = WordHasher(whitespace_table()), SizeBands(percent)
        for batch in batches:
            ids = np.asarray(batch.column(0))
            found, rows, held = [], [], 0
            for row, elements in _sets(batch, words, hasher):
                if len(elements):
                    found.append(signatures(elements, bands))
                    rows.append(np.full(len(found[-1]), ids[row]))
                    held += len(found[-1])
                if held > 200_000:
                    yield pa.RecordBatch.from_arrays([np.concatenate(found), np.concatenate(rows)], names=["sig", "id"])
                    found, rows, held = [], [], 0
            if held:
                yield pa.RecordBatch.from_arrays([np.concatenate(found), np.concatenate(rows)], names=["sig", "id"])

    return docs.mapInArrow(scan, "sig long, id long")


def _shared(signed: DataFrame) -> DataFrame:
    """Rows whose signature another set has too, with the smallest id that has it: sig, id, hub.

    Streams over the sorted rows and holds no group, however large.
    """

    def scan(batches):
        last_sig, hub, told = None, 0, False
        for batch in batches:
            sig, ids = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            if not len(sig):
                continue
            begins = np.concatenate(([last_sig is None or sig[0] != last_sig], sig[1:] != sig[:-1]))
            run = np.cumsum(begins)
            hubs = np.concatenate(([hub], ids[begins]))[run]
            told_before = told
            rest = np.flatnonzero(ids != hubs)
            first = np.concatenate(([True], np.diff(run[rest]) > 0)) if len(rest) else np.zeros(0, bool)
            if len(rest) and run[rest[0]] == 0 and told_before:
                first[0] = False
            heads = rest[first]
            last_sig, hub = sig[-1], hubs[-1]
            told = bool(len(rest) and run[rest[-1]] == run[-1]) or (run[-1] == 0 and told_before)
            if len(rest):
                yield pa.RecordBatch.from_arrays(
                    [np.concatenate((sig[rest], sig[heads])), np.concatenate((ids[rest], hubs[heads])), np.concatenate((hubs[rest], hubs[heads]))],
                    names=["sig", "id", "hub"],
                )

    return signed.repartition("sig").sortWithinPartitions("sig", "id").mapInArrow(scan, "sig long, id long, hub long")


def _with_sets(docs: DataFrame, words: int) -> DataFrame:
    """Hash sets and sketches: id, n, sketch, hashes."""

    def scan(batches):
        hasher = WordHasher(whitespace_table())
        for batch in batches:
            ids, rows = np.asarray(batch.column(0)), []
            for row, elements in _sets(batch, words, hasher):
                rows.append((int(ids[row]), len(elements), parity_sketch(elements).tobytes(), elements.tobytes()))
                if len(rows) == 500:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    def _batch(rows):
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["id", "n", "sketch", "hashes"])

    return docs.mapInArrow(scan, "id long, n long, sketch binary, hashes binary")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity, as edges: src, dst."""

    def plausible(batches):
        bands = SizeBands(percent)
        for batch in batches:
            a, b, na, nb, sa, sb = (batch.column(i) for i in range(6))
            keep = np.zeros(batch.num_rows, bool)
            for i, (n, m, x, y) in enumerate(zip(na.to_pylist(), nb.to_pylist(), sa.to_pylist(), sb.to_pylist())):
                if 100 * min(n, m) >= percent * max(n, m):
                    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                    w = min(len(x), len(y))
                    keep[i] = np.bitwise_count(fold(x, w) ^ fold(y, w)).sum() <= bands.differences(n + m)
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(keep))

    def exact(batches):
        for batch in batches:
            a, b = batch.column(0), batch.column(1)
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = (np.frombuffer(batch.column(c)[i].as_buffer(), np.uint64) for c in (2, 3))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays([a, b], names=["src", "dst"]).filter(pa.array(keep))

    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), *(F.col(c).alias(c + "_" + name) for c in columns))

    sketched = pairs.join(side("a", "n", "sketch"), "a").join(side("b", "n", "sketch"), "b")
    close = sketched.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(plausible, "a long, b long")
    close = written_copy(close)
    full = close.join(side("a", "hashes"), "a").join(side("b", "hashes"), "b")
    return full.select("a", "b", "hashes_a", "hashes_b").mapInArrow(exact, "src long, dst long")


def _merging(labels: np.ndarray, i: int, near: np.ndarray) -> np.ndarray:
    """One of the members ``near`` per label other than that of ``i``; their groups take the label of ``i``."""
    near = near[labels[near] != labels[i]]
    others, first = np.unique(labels[near], return_index=True)
    labels[np.isin(labels, others)] = labels[i]
    return near[first]


def _maybe_close(percent: int):
    """Compare the sketches of a group's members: pairs that may be similar, as few as connect them."""

    def compare(labels, tiles, sizes, sketches):
        width = min(map(len, sketches))
        sketches = np.stack([fold(sketch, width) for sketch in sketches])
        for i in range(len(labels) - 1):
            j = np.flatnonzero(labels[i + 1 :] != labels[i]) + i + 1
            j = j[(tiles[j] != tiles[i]) | (tiles[0] == tiles[-1])]
            j = j[np.minimum(sizes[j], sizes[i]) * 100 >= percent * np.maximum(sizes[j], sizes[i])]
            apart = np.bitwise_count(sketches[j] ^ sketches[i]).sum(axis=1)
            for k in _merging(labels, i, j[apart <= (100 - percent) * (sizes[j] + sizes[i]) // (100 + percent)]):
                yield i, k

    return compare


def _surely_close(percent: int):
    """Compare the whole sets of a group's members: similar pairs, as few as connect them."""

    def compare(labels, tiles, sizes, sets):
        element = np.unique(np.concatenate(sets), return_inverse=True)[1]
        holder = np.repeat(np.arange(len(sets)), sizes)[np.argsort(element, kind="stable")]
        first = np.concatenate(([0], np.cumsum(np.bincount(element))))
        ends = np.cumsum(sizes)
        # Every pair across groups has a member outside the largest group.
        largest = labels == np.argmax(np.bincount(labels))
        for i in np.flatnonzero(~largest):
            if (labels == labels[i]).all():
                break
            own = element[ends[i] - sizes[i] : ends[i]]
            counts = first[own + 1] - first[own]
            places = np.repeat(first[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            both = np.bincount(holder[places], minlength=len(sets))
            for k in _merging(labels, i, np.flatnonzero(100 * both >= percent * (sizes + sizes[i] - both))):
                yield i, k

    return compare


def _across(rows: DataFrame, compare, column: str) -> DataFrame:
    """Pairs of a group's members in different components, found by ``compare``.

    ``rows`` has group, tiles, id, component, n and data.  A group of several
    tiles is compared tile by tile, so that no task holds more than two of them.
    A task gives out fewer pairs than there are members, however many are close.
    Returns ``column`` (id or component) of both members as src and dst.
    """
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    rows = rows.select("group", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "id", "component", "n", "data")
    rows = rows.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "tile")

    def pairs(members):
        tiles, ids, components, sizes = (np.array([m[i] for m in members], dtype=np.int64) for i in range(4))
        labels = np.unique(components, return_inverse=True)[1]
        if labels.any():  # more than one component
            named = ids if column == "id" else components
            for i, k in compare(labels, tiles, sizes, [np.frombuffer(m[4], np.uint64) for m in members]):
                yield int(named[i]), int(named[k])

    def scan(batches):
        key, members, out = None, [], set()
        for batch in batches:
            for group, low, high, *member in zip(*(c.to_pylist() for c in batch.columns)):
                if (group, low, high) != key:
                    out.update(pairs(members) if len(members) > 1 else ())
                    key, members = (group, low, high), []
                members.append(member)
            if len(out) > 100_000:
                yield _pairs(out)
                out = set()
        out.update(pairs(members) if len(members) > 1 else ())
        if out:
            yield _pairs(out)

    def _pairs(out):
        a, b = np.array(sorted(out), dtype=np.int64).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["src", "dst"])

    return rows.mapInArrow(scan, "src long, dst long").distinct()


def _late_links(shared: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share a signature and are not connected yet, as edges: src, dst.

    Sketches first tell which components may belong together at all.  Only the
    sets of those are then compared in full, each component with the others of its cluster.
    """
    members = written_copy(sets.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))
    placed = written_copy(shared.select(F.col("sig").alias("group"), "id").join(members.select("id", "component"), "id"))
    mixed = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = placed.join(mixed.where("low <> high").select("group", "tiles"), "group")
    placed = placed.join(members.select("id", "n", F.col("sketch").alias("data")), "id")
    clusters = connected_components(_across(placed, _maybe_close(percent), "component"))

    clusters = written_copy(clusters.select(F.col("id").alias("component"), F.col("component").alias("group")))
    close = members.join(short(clusters), "component").select("group", "id", "component", "n", F.col("hashes").alias("data"))
    tiles = close.groupBy("group").agg(F.ceil(F.sum("n") / TILE_ELEMENTS).cast("int").alias("tiles"))
    return _across(close.join(tiles, "group"), _surely_close(percent), "id")


def ngram_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their ``words``-word shingles.

    Words are runs of bytes other than white space, A-Z in lower case.  Two
    documents link when 100 * intersection >= ``percent`` * union of their
    shingle sets; a document with fewer words has all of them as its one shingle.

    Returns one row per input row: the id, ``n_shingles`` (set size) and
    ``component_id``, the smallest id reachable by links.  Null or empty texts
    have no shingles and are linked with nothing.  Rows that repeat an id count
    as one document, linked if any of its texts is; rows with a null id get a
    null component.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profile = written_copy(_profiled(docs, words))
    known = profile.where("n_shingles > 0 and id is not null")
    alike = known.groupBy("n_shingles", "digest", "digest2").agg(F.min("id").alias("dst"), F.count("*").alias("copies")).where("copies > 1")
    copies = written_copy(
        known.join(alike, ["n_shingles", "digest", "digest2"]).where("id <> dst").select(F.col("id").alias("src"), "dst")
    )
    single = docs.where("id is not null").join(short(copies.select(F.col("src").alias("id")).distinct()), "id", "left_anti")
    shared = written_copy(_shared(_signed(single, words, percent)))
    sets = written_copy(_with_sets(docs.join(short(shared.select("id").distinct()), "id", "left_semi"), words))

    stars = shared.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = written_copy(_linked(stars, sets, percent))
    late = _late_links(shared, connected_components(links), sets, percent)
    groups = connected_components(copies.union(links).union(late))
    return (
        profile.join(groups, "id", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group at 85% shared four-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return ngram_components(docs, words=4, percent=85)
