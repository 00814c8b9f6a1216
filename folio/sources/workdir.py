"""Where jobs put the folders they write.

On a cluster every executor must see the same folder, so jobs work under
the shared directory named by ``spark.checkpoint.dir``.  Only a local
session without that setting falls back to a fresh local temporary folder
(and records it as its checkpoint directory).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, as a URI or path."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="folio-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one run of ``job`` under the shared
    directory; Spark makes the folder when it first writes there."""
    return f"{shared_dir(spark)}/folio/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back, which cuts
    its lineage and lets the planner see its true size."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
