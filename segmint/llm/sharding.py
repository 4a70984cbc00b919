"""Shards that all hold the sources in the same proportions.

Proportional stratified interleaving: the rows of each source are shuffled by a
seeded hash and ranked; sorting all rows by their fractional rank within the
source interleaves the sources evenly, and cutting that order into equal runs
gives every shard the mixture of the whole.

A source can hold most of the rows, so no source is ranked in one task.  Rows
are dealt to small slots of the hash range, counted per slot, and ranked within
their slot; the counts of earlier slots give the rest of the rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.llm.idlists import short

#: Rows ranked together in one window group, on average.
SLOT_ROWS = 5_000
_SLOTS = 1 << 20


def _position(rows: DataFrame, group: list[str], place: str, order: list[str], into: str, of: str) -> DataFrame:
    """Add ``into``, the rank of each row from 0 within ``group``, and ``of``, the group's size.

    Rows are ordered by (place, order); ``place`` is a whole number that names
    their slot.  Only counts per slot are added up across slots; rows are ranked
    within their slot.
    """
    slot = [*group, place]
    counts = rows.groupBy(*slot).agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *(F.col(c).alias(f"_slot_{i}") for i, c in enumerate(slot)),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias(of),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_slot_{i}")) for i, c in enumerate(slot)]
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*slot).orderBy(*order)) - 1)
    ranked = ranked.join(short(counts), on=same).withColumn(into, F.col("_rank") + F.col("_before"))
    return ranked.drop("_rank", "_before", *(f"_slot_{i}" for i in range(len(slot))))


def interleaved_shards(
    docs: DataFrame, shards: int, source_column: str = "source", id_column: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps) to every row of ``docs``.

    Shard sizes differ by one row at most, and each shard holds each source in
    proportion.  Null sources form a source of their own, null ids and repeated
    rows are dealt out like any other row, and columns of ``docs`` that are
    called shard or slot are replaced.  An empty table gives an empty table.
    """
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    total = docs.count()
    pieces = max(1, total // SLOT_ROWS)
    rows = docs.select(F.struct(*names).alias("row"), F.col(source_column).alias("source"), F.col(id_column).alias("id"))
    rows = rows.withColumn("shuffled", F.xxhash64(F.lit(seed), "id", "source"))
    rows = rows.withColumn("place", F.floor(F.pmod("shuffled", F.lit(_SLOTS)) * pieces / _SLOTS))
    rows = _position(rows, ["source"], "place", ["shuffled", "id"], "rank", "of")
    rows = rows.withColumn("share", (F.col("rank") + 0.5) / F.col("of")).drop("of")
    rows = rows.withColumn("place", F.floor(F.col("share") * pieces)).withColumn("all", F.lit(0))
    rows = _position(rows, ["all"], "place", ["share", "shuffled", "id"], "position", "of")

    shard = F.floor(F.col("position") * shards / F.lit(max(total, 1)))
    begin = F.ceil(shard * F.lit(total) / shards)
    return rows.select("row.*", shard.cast("int").alias("shard"), (F.col("position") - begin).cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards of the corpus mixture.

    One row per document with its size (UTF-8 bytes plus one), the CRC-32 of its
    text and its place.  The law is ``rows``: shards differ by one row at most.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleaved_shards(slim, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
