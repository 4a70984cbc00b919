"""Exact top-k search by inner product.

Vectors are grouped into buckets of similar length.  With the k-th best score
found so far, each bucket gives a query a local threshold on the cosine: a
bucket whose threshold is above one is skipped, a high threshold leaves only
vectors whose main coordinate lies in a narrow range, and a low one only drops
vectors that are too short.  What is left is verified by its whole-number product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of one length bucket.
BUCKET = 1_024
#: Queries sent to every task at once; more queries take more passes over the vectors.
QUERY_BLOCK = 20_000
#: From this cosine threshold on, a range on one coordinate leaves few vectors.
COORDINATE_COSINE = 0.6


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components turned into floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """True for vectors without a null, infinite or NaN component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


class BestScores:
    """The k best (score, id) per query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in candidates, longest first, one length bucket at a time."""
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        for begin in range(0, len(order), BUCKET):
            own = order[begin : begin + BUCKET]
            self._bucket(ids[own], vectors[own], lengths[own])

    def _bucket(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        longest = lengths[0]
        # Bounds get a little slack, so rounding never drops a vector that ties.
        reach = self.lengths * longest * (1 + 1e-9) + 1e-6
        for q in np.flatnonzero(reach >= self.least):
            query, length, least = self.vectors[q], self.lengths[q], self.least[q]
            near = slice(None)
            if least > 0 and length > 0:
                cosine = least / reach[q]
                enough = int(np.searchsorted(-lengths, -(least / length) * (1 - 1e-9) + 1e-6, side="right"))
                near = slice(0, enough)
                if cosine >= COORDINATE_COSINE:
                    main = int(np.argmax(np.abs(query)))
                    part = query[main] / length
                    width = np.sqrt(max(0.0, (1 - cosine**2) * (1 - part**2))) + 1e-6
                    share = vectors[:enough, main] / np.maximum(lengths[:enough], 1e-300)
                    middle = part * cosine
                    # Above the threshold the range only narrows towards the query's own share.
                    low = -1.0 if part <= -cosine else middle - width
                    high = 1.0 if part >= cosine else middle + width
                    near = np.flatnonzero((share >= low) & (share <= high))
            scores = vectors[near] @ query
            good = np.flatnonzero((scores >= least) & (ids[near] != self.ids[q]))
            if len(good):
                best, names = self.found[q]
                best, names = np.concatenate((best, scores[good])), np.concatenate((names, ids[near][good]))
                top = np.lexsort((names, -best))[: self.k]
                self.found[q] = best[top], names[top]
                if len(top) == self.k:
                    self.least[q] = best[top[-1]]


def _searching(queries, k: int):
    """Best candidates of a partition for every query; vectors meet queries with as many components."""

    def scan(batches):
        best = {size: BestScores(ids, vectors, k) for size, (ids, vectors) in queries.value.items()}
        for batch in batches:
            ids, column = np.asarray(batch.column(0)), batch.column(1)
            sizes, values = np.asarray(column.value_lengths()), np.asarray(column.flatten())
            starts = np.cumsum(sizes) - sizes
            for size, scores in best.items():
                rows = np.flatnonzero(sizes == size)
                if len(rows):
                    scores.add(ids[rows], values[starts[rows][:, None] + np.arange(size)])
        for scores in best.values():
            counts = [len(s) for s, _ in scores.found]
            if sum(counts):
                yield pa.RecordBatch.from_arrays(
                    [np.repeat(scores.ids, counts), np.concatenate([n for _, n in scores.found]), np.concatenate([s for s, _ in scores.found])],
                    names=["query_id", "vec_id", "score"],
                )

    return scan


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have ``id`` (long) and ``vector`` (array of long).  A row is no
    candidate for the query with its own id.  Returns query_id, rank (from 1),
    vec_id and score, fewer than ``k`` rows where there are fewer candidates;
    ties go to the smaller id.  Null ids and vectors take no part.
    """
    vectors, queries = (t.select("id", "vector").where("id is not null and vector is not null") for t in (vectors, queries))
    blocks = queries.count() // QUERY_BLOCK + 1
    found = None
    for block in range(blocks):
        by_size: dict[int, list] = {}
        for row in queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            by_size.setdefault(len(row["vector"]), []).append((row["id"], row["vector"]))
        packed = {size: (np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.int64).reshape(len(rows), size)) for size, rows in by_size.items()}
        shared = vectors.sparkSession.sparkContext.broadcast(packed)
        part = vectors.mapInArrow(_searching(shared, k), "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    vectors = table.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    return top_products(vectors, vectors.where("id % 50 = 0"))
