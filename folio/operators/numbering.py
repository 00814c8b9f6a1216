"""Numbering the rows of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, groups: list[str], order: list[str | Column], bucket: Column, name: str) -> DataFrame:
    """Number the rows of every group from 1 in ``order``, as ``name``.

    A plain ``row_number`` sorts each group in a single task.  Here a group is
    cut into buckets that are numbered apart, each from where the ones before
    it end, so ``bucket`` must never fall along ``order`` and should take a
    bounded number of values.  NULL is a group like any other.
    """
    cut = rows.withColumn("_bucket", bucket)
    sizes = cut.groupBy(*[F.col(g).alias(f"_of_{g}") for g in groups], F.col("_bucket").alias("_at")).count()
    earlier = Window.partitionBy(*[f"_of_{g}" for g in groups]).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups] + [F.col("_bucket") == F.col("_at")]
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    number = F.col("_before") + F.row_number().over(within)
    return cut.join(starts, same).select(*rows.columns, number.alias(name))


def hash_bucket(hashed: str, bits: int = 12) -> Column:
    """Bucket of a 64-bit hash by its highest bits, in the order of the hash."""
    return F.shiftright(hashed, 64 - bits)
