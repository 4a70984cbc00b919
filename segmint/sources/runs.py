"""Segmentation runs that jobs publish, kept beside the delivered ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.sources.workspace import table_location


def _run_folder(spark: SparkSession, data_dir: str, run_id: int) -> str:
    return f"{table_location(spark, data_dir, 'segment_runs')}/run_id={run_id}"


def publish_run(labels: DataFrame, data_dir: str) -> int:
    """Write ``labels`` (customer_id, segment) as a new run; returns its fresh id.

    Every run has a folder of its own, so earlier runs stay as they are and jobs
    that publish at the same time don't meet.
    """
    run_id = uuid.uuid4().int & ((1 << 62) - 1)
    assigned_at = F.date_trunc("second", F.current_timestamp()).alias("assigned_at")
    rows = labels.select("customer_id", F.col("segment").cast("int").alias("segment"), assigned_at)
    rows.write.parquet(_run_folder(labels.sparkSession, data_dir, run_id))
    return run_id


def published_run(spark: SparkSession, data_dir: str, run_id: int) -> DataFrame | None:
    """The published run ``run_id`` with the columns of segment_assignments; None if no job published it."""
    folder = _run_folder(spark, data_dir, run_id)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.parquet(folder).select(F.lit(run_id).cast("bigint").alias("run_id"), "customer_id", "segment", "assigned_at")
