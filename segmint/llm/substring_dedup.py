"""Find and cut passages that repeat across documents.

Texts are cut into chunks where a gear rolling hash of the last bytes has a
given pattern.  The cuts depend on the content alone, so text inserted before a
passage moves its chunks but does not change them.  Chunks are compared by
digest; neighbouring chunks that other documents hold too make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.llm.textscan import WordHasher, mix, text_slices, whitespace_table
from segmint.sources.workspace import written_copy

#: A cut needs this many bytes without another candidate before it.
LEAST_BYTES = 8
#: One byte in this many is a candidate for a cut.
CUT_EVERY = 16
#: Longer chunks are cut at every multiple of this length.
MOST_BYTES = 256


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """End positions of the chunks of a run of texts; every text's end is one of them."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    gear = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)[data]
    for width in (1, 2, 4, 8):  # after these steps a hash covers the last 16 bytes
        older = np.concatenate((np.zeros(width, np.uint32), gear[:-width] << np.uint32(width)))[: len(gear)]
        gear = gear + older
    candidates = np.flatnonzero((gear >> np.uint32(11)) % np.uint32(CUT_EVERY) == 0) + 1
    candidates = candidates[np.diff(candidates, prepend=-LEAST_BYTES) >= LEAST_BYTES]
    ends = np.union1d(candidates, offsets[1:][np.diff(offsets) > 0])
    begins = np.concatenate(([0], ends[:-1]))
    more = (ends - begins - 1) // MOST_BYTES
    extra = np.repeat(begins, more) + MOST_BYTES * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1)
    return np.union1d(ends, extra)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bytes_of = WordHasher(np.zeros(256, dtype=bool))
    bytes_of.values = mix(np.arange(1, 257, dtype=np.uint64))
    hasher = WordHasher(whitespace_table())
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for begin, _, data, offsets in text_slices(batch.column(1)):
            ends = chunk_ends(data, offsets)
            if not len(ends):
                continue
            begins = np.concatenate(([0], ends[:-1]))
            digests = bytes_of.digests(data, begins)
            row = np.searchsorted(offsets, begins, "right") - 1
            letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))  # code points before each byte
            words = hasher.words(data, offsets).starts
            base = letters[offsets[row]]
            counts = np.searchsorted(words, ends) - np.searchsorted(words, begins)
            # Start, length and number of words share one number (both under 512), which keeps the shuffled rows small.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(digests.view(np.int64)),
                    pa.array(ids[begin + row]),
                    pa.array(((letters[begins] - base) << 18) + ((letters[ends] - letters[begins]) << 9) + counts),
                ],
                names=["digest", "id", "place"],
            )


def repeated_passages(docs: DataFrame, least_words: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of at least ``least_words`` words that other documents hold too.

    Returns the id, ``start`` and ``end`` (code points, end exclusive), ``words``
    and ``first_id``, the smallest id that holds part of the passage.  A passage
    is reported without the part of a chunk at either end, about four words each
    and rarely more than fifteen, so the default finds passages of 50 words.
    Every holder is reported, the first one too.  Null and empty texts and rows
    with a null id hold no passages; rows that share an id count as one document
    and do not repeat each other.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null and text <> ''")
    chunks = written_copy(docs.mapInArrow(_chunks, "digest long, id long, place long"))
    spread = chunks.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    repeated = chunks.join(spread.where("first_id <> last_id").select("digest", "first_id"), "digest")
    start = F.shiftright("place", 18)
    length, words = F.shiftright("place", 9).bitwiseAND(511), F.col("place").bitwiseAND(511)
    repeated = repeated.select("id", "first_id", start.cast("int").alias("start"), (start + length).cast("int").alias("end"), words.alias("words"))
    in_order = Window.partitionBy("id").orderBy("start", "end")
    gap = F.coalesce(F.col("start") != F.lag("end").over(in_order), F.lit(True)).cast("int")
    runs = repeated.withColumn("gap", gap).withColumn("run", F.sum("gap").over(in_order)).groupBy("id", "run")
    passages = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.min("first_id").alias("first_id"))
    return passages.where(F.col("words") >= least_words).select(F.col("id").alias(id_column), "start", "end", "words", "first_id")


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the given sorted spans."""
    first = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    kept = F.aggregate(
        spans,
        first,
        lambda s, span: F.struct(F.concat(s["kept"], F.substring(text, s["at"] + 1, span["start"] - s["at"])).alias("kept"), span["end"].alias("at")),
    )
    return F.concat(kept["kept"], F.substring(text, kept["at"] + 1, F.char_length(text)))


def without_repeats(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with each passage of :func:`repeated_passages` cut from all documents but its first."""
    later = passages.where(F.col("first_id") < F.col(id_column)).groupBy(id_column).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    cut = docs.join(later, id_column, "left")
    text = F.when(F.col("_cuts").isNull(), F.col(text_column)).otherwise(_without(F.col(text_column), F.col("_cuts")))
    return cut.withColumn(text_column, text).select(docs.columns)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that repeats across documents, with the document that holds it."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
