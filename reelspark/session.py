"""Session-level helpers: where durable output and checkpoints live.

Jobs never pick a machine-local scratch folder.  Durable locations come from
the session: ``spark.checkpoint.dir`` for lineage cuts and stream
checkpoints, and ``reelspark.output.dir`` (or, when unset, the SQL warehouse
folder) for tables that jobs write.  Both are shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "reelspark.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that checkpoint"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the session's checkpoint folder with the SparkContext."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given."""
    root = _conf(spark, OUTPUT_DIR_KEY)
    if not root:
        warehouse = _conf(spark, "spark.sql.warehouse.dir")
        if not warehouse:
            raise RuntimeError(f"set {OUTPUT_DIR_KEY} or spark.sql.warehouse.dir to shared storage before running jobs that write tables")
        root = posixpath.join(warehouse, "reelspark")
    return root.rstrip("/")


def input_key(*paths: str) -> str:
    """A short stable key naming output derived from the given inputs."""
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its plan.

    Used where a later step must see exactly the same rows as an earlier one
    (for example numbering rows after a sort) even if executors are lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over the session's shuffle partitions before CPU-heavy per-row work.

    Log days differ in size and often come as one file that can't be split, so
    the scan's own tasks are uneven.  Streams are spread by their caller.
    """
    if df.isStreaming:
        return df
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
