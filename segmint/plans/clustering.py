"""Segmentation jobs: k-means fits, runs, centres, refits, projections, medoids, hierarchy.

Inputs are the standardized features (thirteen z columns per customer) and,
for jobs about an existing segmentation, the labels of a published run
(default: the run with the latest ``assigned_at``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators import hierarchy as hier
from segmint.operators import kmeans as km
from segmint.operators import pca as pca_ops
from segmint.operators.medoids import sample_medoids
from segmint.operators.seeding import nearly_converged
from segmint.plans.enrich import labels_for
from segmint.plans.features import features_table
from segmint.schema import Z_COLUMNS
from segmint.sources.runs import publish_run

Z = Z_COLUMNS


def _points(features: DataFrame) -> DataFrame:
    spark = features.sparkSession
    parts = max(features.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    return features.select("customer_id", *Z).repartition(parts).cache()


def _check_k(points: DataFrame, z_cols, k: int) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")
    if km.count_distinct_points(points, z_cols, k) < k:
        raise ValueError(f"k = {k} is above the number of distinct points")


def fit_multistart(points: DataFrame, k: int, starts: int, seed: int, z_cols=Z, mask=None):
    """Best of ``starts`` random starts; returns the centres.

    All starts advance together, first on a summary of the points, then on the
    points until their centres stop moving; the one with the lowest WSS wins.
    No segment is empty.
    """
    _check_k(points, z_cols, k)
    pool = km.candidate_pool(points, z_cols, seed, max(km.LEAST_POOL, starts * k))
    runs = km.random_starts(pool, k, starts, seed, mask)
    best = km.best_run(km.converge(points, z_cols, nearly_converged(points, z_cols, runs, seed)))
    return km.without_empty_segments(points, z_cols, best).centres


def number_by_size(labelled: DataFrame) -> DataFrame:
    """Renumber segments 1..k by descending size, ties by smallest member customer_id."""
    rows = (
        labelled.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("first"))
        .collect()
    )
    order = sorted(rows, key=lambda r: (-r["n"], r["first"]))
    mapping = F.create_map(*[x for i, r in enumerate(order) for x in (F.lit(r["segment"]), F.lit(i + 1))])
    return labelled.withColumn("segment", mapping[F.col("segment")].cast("int"))


def kmeans_labels(spark, data_dir, k=5, starts=1000, seed=1234) -> DataFrame:
    """(customer_id, segment 1..k, distance) of the best multistart fit."""
    points = _points(features_table(spark, data_dir))
    centres = fit_multistart(points, k, starts, seed)
    return number_by_size(km.label(points, Z, centres, range(k)))


def kmeans_multistart(spark: SparkSession, data_dir: str, k: int = 5, starts: int = 1000, seed: int = 1234):
    """Best of many random k-means starts: per segment its size, WSS and centre."""
    points = _points(features_table(spark, data_dir))
    centres = fit_multistart(points, k, starts, seed)
    labelled = number_by_size(km.label(points, Z, centres, range(k), keep=("customer_id", *Z)))
    return (
        labelled.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(F.col("distance") * F.col("distance")).alias("wss"),
            *[F.avg(c).alias(c) for c in Z],
        )
        .select("segment", "customers", "wss", *Z)
    )


def kmeans_segment_run(spark: SparkSession, data_dir: str, k: int = 5, starts: int = 1000, seed: int = 1234):
    """Fit k-means and publish the labels as a new run (fresh run id and timestamp)."""
    labels = kmeans_labels(spark, data_dir, k, starts, seed).select("customer_id", "segment")
    run_id = publish_run(labels, data_dir)
    return labels_for(spark, data_dir, run_id)


def wss_curve(spark: SparkSession, data_dir: str, k_max: int = 10, starts: int = 25, seed: int = 1234):
    """Lowest total WSS found for each k = 1..k_max (all runs advance together).

    Where no start for k beats the best fit for k - 1, that fit with the farthest
    point as a further centre is converged instead, so WSS never rises with k.
    """
    points = _points(features_table(spark, data_dir))
    distinct = km.count_distinct_points(points, Z, k_max)
    pool = km.candidate_pool(points, Z, seed, max(km.LEAST_POOL, starts * k_max))
    runs = []
    for k in range(1, min(k_max, distinct) + 1):
        runs += km.random_starts(pool, k, starts, seed + k, first_run=len(runs))
    km.converge(points, Z, runs)
    rows = []
    ks = sorted({r.k for r in runs})
    bests: list[km.Run] = []
    for k in ks:
        best = km.best_run([r for r in runs if r.k == k])
        if bests and best.wss > bests[-1].wss:
            centres = np.vstack([bests[-1].centres, km.farthest_point(points, Z, bests[-1].centres)])
            best = km.converge(points, Z, [km.Run(run=0, k=k, mask=best.mask, centres=centres)])[0]
        bests.append(best)
    for k, best in zip(ks, bests):
        centres = best.centres
        d2 = F.least(*[km.squared_distance(Z, c) for c in centres]) if k > 1 else km.squared_distance(Z, centres[0])
        rows.append((k, float(points.agg(F.sum(d2)).first()[0])))
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("wss", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def _labelled_features(spark, data_dir, run_id=None) -> DataFrame:
    return features_table(spark, data_dir).join(labels_for(spark, data_dir, run_id), "customer_id")


def centres_of(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in Z]
    ).select("segment", "customers", *Z)


def _centre_arrays(centres: DataFrame):
    rows = sorted(centres.collect(), key=lambda r: r["segment"])
    ids = [r["segment"] for r in rows]
    return ids, np.array([[r[c] for c in Z] for r in rows], dtype=np.float64)


def segment_centres(spark: SparkSession, data_dir: str, run_id=None) -> DataFrame:
    """Mean z-scores of each segment's members in a published run."""
    return centres_of(_labelled_features(spark, data_dir, run_id))


def assign_segments(spark: SparkSession, data_dir: str, run_id=None) -> DataFrame:
    """Nearest segment centre of a run for every customer, and whether the label changes."""
    feats = features_table(spark, data_dir)
    labels = labels_for(spark, data_dir, run_id)
    ids, centres = _centre_arrays(centres_of(feats.join(labels, "customer_id")))
    scored = km.label(feats, Z, centres, ids)
    old = labels.withColumnRenamed("segment", "_run_segment")
    return scored.join(old, "customer_id", "left").select(
        "customer_id",
        "segment",
        "distance",
        F.when(F.col("_run_segment").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("_run_segment") != F.col("segment"))
        .alias("changed"),
    )


def segment_wss(spark: SparkSession, data_dir: str, run_id=None) -> DataFrame:
    """Within-segment sum of squares of a run, per segment and in total (segment NULL)."""
    labelled = _labelled_features(spark, data_dir, run_id)
    ids, centres = _centre_arrays(centres_of(labelled))
    centre_of = {s: c for s, c in zip(ids, centres)}
    d2 = F.coalesce(
        *[F.when(F.col("segment") == s, km.squared_distance(Z, centre_of[s])) for s in ids]
    )
    per = labelled.withColumn("_d2", d2).rollup("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_d2").alias("wss")
    )
    return per.select(F.col("segment").cast("int"), "customers", "wss")


def kmeans_warm_refit(spark: SparkSession, data_dir: str, run_id=None, max_rounds: int = 100):
    """Refit k-means from a run's segment centres; segments keep the run's numbers."""
    feats = features_table(spark, data_dir)
    labels = labels_for(spark, data_dir, run_id)
    ids, centres = _centre_arrays(centres_of(feats.join(labels, "customer_id")))
    points = _points(feats)
    final, _ = km.refine(points, Z, centres, ids, max_rounds)
    return km.label(points, Z, final, ids).select("customer_id", "segment", "distance")


def pca_scores(features: DataFrame):
    mean, cov = pca_ops.covariance(features, Z)
    axes, explained = pca_ops.principal_axes(cov, 2)
    scores = pca_ops.project(features, Z, mean, axes)
    return scores, explained


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on the first two principal components, with the variance each explains."""
    scores, explained = pca_scores(features_table(spark, data_dir))
    return scores.select(
        "customer_id",
        "pc1",
        "pc2",
        F.lit(explained[0]).alias("var1_pct"),
        F.lit(explained[1]).alias("var2_pct"),
    )


def segment_map(spark: SparkSession, data_dir: str, run_id=None, radius: float = 0.9):
    """Each segment's centre in the principal-component plane, with a drawing circle."""
    scores, _ = pca_scores(features_table(spark, data_dir))
    labelled = scores.join(labels_for(spark, data_dir, run_id), "customer_id")
    return labelled.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("pc1").alias("x"),
        F.avg("pc2").alias("y"),
    ).select("segment", "customers", "x", "y", F.lit(float(radius)).alias("radius"))


def clara_fit(points: DataFrame, k: int, samples: int, seed: int):
    """(medoid ids, medoid vectors, mean distance) of the best sampled medoid set."""
    _check_k(points, Z, k)
    found = sample_medoids(points, Z, k, samples, seed).collect()
    sets = {}
    for r in found:
        sets.setdefault(r["sample"], []).append(r)
    cols = []
    for s in sorted(sets):
        meds = sorted(sets[s], key=lambda r: r["slot"])
        dists = [F.sqrt(km.squared_distance(Z, [m[c] for c in Z])) for m in meds]
        cols.append(F.avg(F.least(*dists) if len(dists) > 1 else dists[0]).alias(f"set{s}"))
    scores = points.agg(*cols).first()
    best = min(sorted(sets), key=lambda s: (scores[f"set{s}"], s))
    meds = sorted(sets[best], key=lambda r: r["customer_id"])
    return [m["customer_id"] for m in meds], np.array([[m[c] for c in Z] for m in meds]), scores[f"set{best}"]


def clara_segments(spark: SparkSession, data_dir: str, k: int = 5, samples: int = 5, seed: int = 1234):
    """k-medoids on samples: per segment its medoid customer, size and the mean distance."""
    points = _points(features_table(spark, data_dir))
    ids, vecs, mean_distance = clara_fit(points, k, samples, seed)
    labelled = km.label(points, Z, vecs, range(k))
    sizes = {r["segment"]: r["n"] for r in labelled.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = sorted(range(k), key=lambda j: (-sizes.get(j, 0), ids[j]))
    rows = [(i + 1, ids[j], int(sizes.get(j, 0)), float(mean_distance)) for i, j in enumerate(order)]
    schema = T.StructType(
        [
            T.StructField("segment", T.IntegerType()),
            T.StructField("medoid_id", T.StringType()),
            T.StructField("customers", T.LongType()),
            T.StructField("mean_distance", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def hierarchical_fit(points: DataFrame, k: int, micro: int = 200, seed: int = 1234):
    """(micro-centres, micro-labels -> group) of average linkage over k-means micro-clusters."""
    _check_k(points, Z, k)
    m = km.count_distinct_points(points, Z, micro)
    pool = km.candidate_pool(points, Z, seed, max(km.LEAST_POOL, m))
    runs = km.random_starts(pool, m, 1, seed)
    km.converge(points, Z, nearly_converged(points, Z, runs, seed))
    centres, sizes = runs[0].centres, runs[0].sizes
    keep = sizes > 0
    centres, sizes = centres[keep], sizes[keep]
    merges = hier.average_linkage(centres, sizes)
    return centres, hier.cut(len(centres), merges, k), merges


def hierarchical_segments(spark: SparkSession, data_dir: str, k: int = 5, micro: int = 200, seed: int = 1234):
    """Average-linkage grouping cut at k segments, built on micro-clusters; per-customer labels."""
    points = _points(features_table(spark, data_dir))
    centres, groups, _ = hierarchical_fit(points, k, micro, seed)
    # Each micro-cluster centre carries the id of its group, so labelling by
    # nearest micro-centre gives the group directly.
    labelled = km.label_many(points, Z, centres, groups)
    return number_by_size(labelled.select("customer_id", "segment")).select("customer_id", "segment")
