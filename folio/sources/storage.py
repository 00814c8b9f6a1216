"""Table layout jobs: month partitioning and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.sources.warehouse import Warehouse

MB = 1 << 20


def write_by_month(df: DataFrame, path: str, ts: str = "record_create_timestamp", column: str = "year_month") -> None:
    """Write ``df`` partitioned by ``yyyy-MM`` of ``ts`` (NULL times go to
    the NULL partition), one folder per month.

    The rebalance hint lets adaptive execution gather each month's rows
    into few tasks (splitting a month that is too large for one), so each
    folder gets a few well-sized files instead of one file per input task.
    """
    out = df.withColumn(column, F.date_format(ts, "yyyy-MM")).hint("rebalance", column)
    out.write.mode("overwrite").partitionBy(column).parquet(path)


def read_by_month(spark: SparkSession, path: str, schema: T.StructType, column: str = "year_month") -> DataFrame:
    """Read a month-partitioned table; the month is a string column, and a
    filter on it reads only the matching folders."""
    full = T.StructType(schema.fields + [T.StructField(column, T.StringType(), True)])
    return spark.read.schema(full).parquet(path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return int(p.getFileSystem(conf).getContentSummary(p).getLength())


def compact_table(warehouse: Warehouse, table: str, target_bytes: int = 128 * MB) -> str:
    """Rewrite the current version of ``table`` into files of about
    ``target_bytes`` and publish it as the next version.

    The file count is the stored size divided by the target (at least
    one), and rows are dealt evenly, so that no file stays small.  The new
    version only becomes current once fully written, so readers never see a
    partial table; rows, columns and types are unchanged.
    """
    spark = warehouse.spark
    src = warehouse.current_path(table)
    if src is None:
        raise KeyError(f"{table!r} has no stored version to compact")
    n = max(1, folder_bytes(spark, src) // target_bytes)
    df = warehouse.read(table).repartition(int(n))
    return warehouse.write({table: df})[table]
