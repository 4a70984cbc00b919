"""Where jobs publish tables and cut lineage.

Published tables live under the shared folder the session names in
``spark.checkpoint.dir``, so that every executor of a cluster sees them and a
later session with the same setting finds them again.  Without that setting, a
session that runs on this machine alone gets a scratch folder; a cluster must
name one.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    # The context's own checkpoint directory is a new subfolder per session, so the setting comes first.
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("no shared folder configured: set spark.checkpoint.dir to a location every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never collide.

    Only local paths depend on the working directory; locations like ``s3://...`` stand as they are.
    """
    location = data_dir.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:", data_dir) else os.path.abspath(data_dir)
    return hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]


def table_location(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{shared_root(spark)}/segmint/{dataset_tag(data_dir)}/{table}"


def materialize(df: DataFrame, spark: SparkSession, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the table read back.

    Reading the written table back cuts the lineage, so downstream stages and
    retries after a lost executor restart from durable files.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def new_version(df: DataFrame, data_dir: str, table: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a version of its own of a published ``table`` and return it read back.

    Results that still read an earlier version stay valid.
    """
    spark = df.sparkSession
    return materialize(df, spark, f"{table_location(spark, data_dir, table)}/{uuid.uuid4().hex}", partition_by)


def new_folder(spark: SparkSession) -> str:
    """A path under the shared folder that no other job uses."""
    return f"{shared_root(spark)}/segmint/intermediate/{uuid.uuid4().hex}"


def written_copy(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    For intermediate tables read by several passes of one job: the input is
    computed once, and a lost executor recovers from the files.  Each call
    writes a new folder, so concurrent jobs never share one.
    """
    spark = df.sparkSession
    return materialize(df, spark, new_folder(spark))
