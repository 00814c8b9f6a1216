"""Data-quality operators: row counts, NULL keys, duplicate keys, column
profiles, and the gate that stops a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class QualityCheckFailed(RuntimeError):
    """Raised by :func:`require` when a gate fails; names the failed tables."""

    def __init__(self, gate: str, failed: list[str]):
        super().__init__(f"{gate} failed for: {', '.join(failed)}")
        self.gate = gate
        self.failed = failed


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count``, ``passed`` =
    row_count > 0.  Each count is a global aggregate (partial counts per
    task, one row per task shuffled)."""
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed")
            )
            for name, df in tables.items()
        ]
    )


def require(report: DataFrame, gate: str, name_col: str = "table_name") -> DataFrame:
    """Stop the run when any row of a check report has ``passed`` false.
    The report has one row per table; it is collected once and returned."""
    rows = report.collect()
    failed = [r[name_col] for r in rows if not r["passed"]]
    if failed:
        raise QualityCheckFailed(gate, failed)
    return report.sparkSession.createDataFrame(rows, report.schema)


def comparable_values(df: DataFrame) -> Column:
    """A row's values as an array of texts that are equal where the values
    are: digests for text, and one zero for doubles."""

    def comparable(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.sha2(c, 256)
        return (c + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else c).cast("string")

    return F.array(*[comparable(f) for f in df.schema.fields])


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row: ``id``, ``row_count``, and
    ``identical`` = all of the key's rows are equal in every column (NULLs
    equal).  One aggregate per key: rows are equal when the least and the
    greatest digest of a row are."""
    digest = F.sha2(F.array_join(comparable_values(df), ",", "NULL"), 256)
    return (
        df.where(F.col(key).isNotNull())
        .select(F.col(key).cast("bigint").alias("id"), digest.alias("_digest"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("row_count"), (F.min("_digest") == F.max("_digest")).alias("identical"))
        .where(F.col("row_count") > 1)
    )


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """NULL, NaN and empty-string counts for every column, in one pass over
    the table: one aggregate row, then unpivoted to one row per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == "").alias(f"e_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e_{f.name}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n_{f.name}").cast("bigint").alias("null_count"),
            F.col(f"x_{f.name}").cast("bigint").alias("nan_count"),
            F.col(f"e_{f.name}").cast("bigint").alias("empty_count"),
        )
        for f in df.schema.fields
    ]
    return wide.select(F.col("_rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table).alias("table_name"),
        F.col("e.column_name"),
        F.col("_rows").cast("bigint").alias("row_count"),
        F.col("e.null_count"),
        F.col("e.nan_count"),
        F.col("e.empty_count"),
    )
