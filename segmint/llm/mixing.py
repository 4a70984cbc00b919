"""Bring the sources of a corpus to target weights by repeating or thinning documents.

Poisson replication: every document gets a number of copies from a Poisson
distribution whose mean is the repetition rate its source needs.  The number
comes from inverting the distribution at a uniform value hashed from the
document, so a rerun or a retried task repeats it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.idlists import short


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities P(X <= 0), P(X <= 1), ... as an array.

    It ends where the remaining tail is far below the resolution of a hash.
    Terms are built from logarithms, so large rates do not underflow.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    first = F.struct((-rate).alias("log"), F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("steps"))

    def step(state: Column, k: Column) -> Column:
        log = F.when(k == 0, -rate).otherwise(state["log"] + F.log(rate) - F.log(k.cast("double")))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(0), last), first, step, lambda state: state["steps"])


def source_rates(docs: DataFrame, source_column: str, text_column: str, weights: dict[str, float] | None, flatten: float) -> DataFrame:
    """Mean number of copies per source: source, rate.

    Sizes are characters plus one per document.  The corpus keeps its size; each
    source's share of it becomes its weight, or without weights its present share
    to the power ``flatten``, which lifts small sources.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(
        F.sum(F.char_length(F.coalesce(text_column, F.lit(""))) + 1).cast("double").alias("size")
    )
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.create_map().cast("map<string,double>")
        sizes = sizes.withColumn("weight", F.coalesce(given[F.col("source").cast("string")].cast("double"), F.lit(0.0)))
    totals = sizes.agg(F.sum("size").alias("all_sizes"), F.sum("weight").alias("all_weights"))
    # One row of totals: the join only adds two numbers to each source.
    return sizes.join(F.broadcast(totals)).select(
        "source", F.coalesce(F.try_divide(F.col("weight") * F.col("all_sizes"), F.col("all_weights") * F.col("size")), F.lit(0.0)).alias("rate")
    )


def poisson_mixture(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    flatten: float = 0.5,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Repeat each document by a Poisson number of copies and shuffle all rows.

    Returns the columns of ``docs`` and ``copy``, the number of the copy from 0
    (a column of that name is replaced).  ``weights`` maps sources to shares of
    the result and leaves out sources that it does not name.  Null sources form
    a source of their own, which only ``flatten`` can weigh.  Null or empty texts
    count one character.  Repeated rows (same id, source and text) get the same
    number of copies each.  An empty table gives an empty table.
    """
    names = [c for c in docs.columns if c.lower() != "copy"]
    steps = source_rates(docs, source_column, text_column, weights, flatten).select(
        F.col("source").alias("_source"), F.when(F.col("rate") > 0, poisson_steps(F.col("rate"))).alias("_steps")
    )
    chance = F.pmod(F.xxhash64(F.lit(seed), id_column, source_column, text_column), F.lit(1 << 53)) / F.lit(float(1 << 53))
    rows = docs.select(F.struct(*names).alias("row"), F.col(source_column).alias("_of"), chance.alias("_chance"), F.xxhash64(id_column, text_column).alias("_key"))
    rows = rows.join(short(steps), F.col("_of").eqNullSafe(F.col("_source")))
    copies = F.coalesce(F.size(F.filter("_steps", lambda p: p <= F.col("_chance"))), F.lit(0))
    rows = rows.withColumn("_copies", copies).where("_copies > 0")
    rows = rows.select("row", "_key", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("copy"))
    # Hashed keys deal every copy to a random task and a random place there: a global shuffle without a sort of the whole.
    rows = rows.withColumn("_key", F.xxhash64(F.lit(seed + 1), "_key", "copy"))
    return rows.repartition("_key").sortWithinPartitions("_key").select("row.*", "copy")


def flattened_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that a source's share follows the square root of its size."""
    return poisson_mixture(spark.read.parquet(f"{data_dir}/documents.parquet"))
