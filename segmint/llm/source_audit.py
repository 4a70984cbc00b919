"""How far the wording of each source departs from the rest of its language.

Terms are counted with Arrow's own functions inside the tasks that read the
documents, so no text becomes a Python string.  The partial counts are added up
by Spark; every shard of terms then compares all sources of a language at once,
as columns, and the shards' sums make up the divergences.

The measure is a chi-square distance in whole numbers.  Each group's share of a
term, one occurrence added to all of them, is p = 1 + floor(SCALE * share);
a group with p departs from one with q by floor((p - q)^2 / q).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.llm.idlists import short
from segmint.sources.workspace import written_copy

#: Shares are whole multiples of one part in SCALE.
SCALE = 1_000_000_000
#: What stands between terms: all ASCII characters that are no letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Texts are split in portions of about this many bytes, which bounds the memory of a task.
PORTION_BYTES = 8 << 20
#: Partial counts that a task holds before it gives them out.
HELD_COUNTS = 1_000_000
#: Terms compared in one go.
SHARD_TERMS = 2_000


def _counted(lang: pa.Array, source: pa.Array, text: pa.Array) -> pa.Table:
    """Occurrences (``times``) and ``documents`` of every (lang, source, term) among the given documents."""
    words = pc.split_pattern_regex(pc.ascii_lower(text.cast(pa.large_string())), BETWEEN_TERMS)
    table = pa.table({"document": pc.list_parent_indices(words), "term": pc.list_flatten(words).dictionary_encode()})
    table = table.group_by(["document", "term"], use_threads=False).aggregate([([], "count_all")])
    places = table["document"].combine_chunks()
    columns = [lang.take(places), source.take(places), table["term"].cast(pa.string()), table["count_all"], pa.repeat(1, len(table))]
    table = pa.table(columns, names=["lang", "source", "term", "times", "documents"])
    return _merged([table.filter(pc.not_equal(table["term"], ""))])


def _merged(tables: list[pa.Table]) -> pa.Table:
    """Partial counts added up."""
    groups = pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False)
    merged = groups.aggregate([("times", "sum"), ("documents", "sum")])
    return merged.rename_columns(["lang", "source", "term", "times", "documents"])


def kept_terms(docs: DataFrame, least_documents: int = 3) -> DataFrame:
    """The terms that at least so many documents of a language hold, A-Z in lower case.

    Returns lang, term, ``times`` (occurrences in the language) and ``used``,
    an array of (source, times) for the sources that use the term.
    """

    def count(batches):
        held: list[pa.Table] = []
        for batch in batches:
            lang, source, text = (batch.column(i) for i in range(3))
            sizes = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(text):  # as many documents as fit, one at least
                limit = (sizes[first - 1] if first else 0) + PORTION_BYTES
                last = max(first + 1, int(np.searchsorted(sizes, limit, side="right")))
                rows = pa.array(range(first, last))  # a copy: ascii_lower misreads slices of an array
                held.append(_counted(*(c.take(rows) for c in (lang, source, text))))
                first = last
                if sum(map(len, held)) > HELD_COUNTS:
                    held = [_merged(held)]
                    if len(held[0]) > HELD_COUNTS // 2:
                        yield from held.pop().combine_chunks().to_batches()
        if held:
            yield from _merged(held).combine_chunks().to_batches()

    columns = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    partial = docs.select(*columns).mapInArrow(count, "lang string, source string, term string, times long, documents long")
    # Dealt by term, so that the counts per source and per language need one shuffle together.
    counts = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
    used = F.collect_list(F.struct("source", "times")).alias("used")
    terms = counts.groupBy("lang", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"), used)
    return terms.where(F.col("documents") >= least_documents).drop("documents")


def _share(times: str | Column, total: str | Column) -> Column:
    """1 + floor(SCALE * times / total), exact at any size."""
    times, total = (F.col(c) if isinstance(c, str) else c for c in (times, total))
    scaled = times.cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", scaled, total.cast("decimal(20,0)"))


def _departure(p: str, q: str) -> Column:
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language by their terms.

    ``docs`` has lang, source and text; nulls count as empty.  A language keeps
    the terms that at least ``least_documents`` of its documents hold.  For each
    (lang, source) the result has, ranked by ``value`` and then by ``item``,

    * part ``pair``: every other source of the language and the distance to it;
    * part ``term``: the ``top_terms`` terms that the source uses more than its
      language as a whole, with their share of the distance.

    Sources without any term are compared as well; an empty table gives no rows.
    """
    sources = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    kept = written_copy(kept_terms(docs, least_documents))
    used = kept.select("lang", "term", F.col("times").alias("lang_times"), F.inline("used"))

    sizes = used.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("times").alias("lang_total"))
    groups = sources.join(sizes, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0)
    groups = groups.select("lang", "source", (F.col("total") + F.col("terms")).alias("total"), (F.col("lang_total") + F.col("terms")).alias("lang_total"))
    groups = short(groups)

    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("times") + 1, "total").alias("p"), _share(F.col("lang_times") + 1, "lang_total").alias("q")
    )
    found = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _departure("p", "q").alias("value"))
    ranked = _ranked(found).where(F.col("rank") <= top_terms)
    return ranked.unionByName(_ranked(_distances(kept, groups)))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of every source from every other one of its language, over all kept terms."""
    # The sources of each language in one order, with the denominators of their shares.
    listed = F.sort_array(F.collect_list(F.struct("source", "total")))
    lists = short(groups.groupBy("lang").agg(listed.alias("listed")))
    rows = kept.select("lang", "used").join(lists, "lang")

    def compare(batches):
        sums, sources = {}, {}
        for batch in batches:
            for begin in range(0, batch.num_rows, SHARD_TERMS):
                shard = batch.slice(begin, SHARD_TERMS)
                for lang in shard.column(0).unique():
                    add(shard.filter(pc.equal(shard.column(0), lang)), lang.as_py(), sums, sources)
        for lang, total in sums.items():
            a, b = np.nonzero(~np.eye(len(total), dtype=bool))
            names = pa.array(sources[lang], pa.string())
            columns = [pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(total[a, b])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "item", "value"])

    def add(shard, lang, sums, sources):
        """Add the departures of one shard of terms, a column per source."""
        listed = shard.column(2)[0].as_py()
        sources[lang] = [entry["source"] for entry in listed]
        totals = np.array([entry["total"] for entry in listed], dtype=object)
        used = pc.list_flatten(shard.column(1))
        term = pc.list_parent_indices(shard.column(1)).to_numpy()
        source = pc.index_in(used.field("source"), pa.array(sources[lang], pa.string())).to_numpy()
        times = used.field("times").to_numpy().astype(object)  # Python numbers, as products can pass 64 bits
        p = np.tile((1 + SCALE // totals).astype(np.int64), (len(shard), 1))
        p[term, source] = 1 + SCALE * (times + 1) // totals[source]
        total = sums.setdefault(lang, np.zeros((len(listed), len(listed)), np.int64))
        for i, own in enumerate(p.T):
            total[i] += ((own[:, None] - p) ** 2 // p).sum(axis=0)

    partial = rows.mapInArrow(compare, "lang string, source string, item string, value long")
    # Languages without kept terms have distances of 0.
    others = groups.select("lang", F.col("source").alias("item"))
    every = groups.select("lang", "source", F.lit(0).cast("long").alias("value")).join(others, "lang").where("source <> item")
    total = partial.unionByName(every).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return total.withColumn("part", F.lit("pair"))


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source of the documents compared with the others of its language, and its most telling terms."""
    found = source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("lang", "source", "part", "item", "value", "rank")
