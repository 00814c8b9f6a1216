"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

All use Spark's built-in sketch aggregates, whose buffers grow with the number
of distinct values only up to a fixed bound, so a very large group costs no
more memory than the bound while small groups stay small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.numbering import hash_bucket, numbered


def approx_distinct(df: DataFrame, group: str, value: str, lg_k: int = 12, alias: str = "approx_distinct") -> DataFrame:
    """Estimated distinct non-NULL ``value`` per non-NULL ``group`` from an
    HLL sketch with 2**lg_k buckets (relative standard error about
    1.04 / 2**(lg_k / 2), exact for small counts)."""
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias(alias))
    )


def approx_quantiles(
    df: DataFrame, group: str, value: str, quantiles: dict[str, float], k: int = 200
) -> DataFrame:
    """Per non-NULL ``group`` with at least one non-NULL ``value``: the exact
    count of values and approximate quantiles from a KLL sketch (``k``
    controls accuracy: rank error about 1.65 / k of the count)."""
    sketches = (
        df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(value).alias("_n"), F.kll_sketch_agg_double(F.col(value).cast("double"), k).alias("_s"))
    )
    cols: list[Column] = [F.col(group), F.col("_n")]
    for name, q in quantiles.items():
        cols.append(F.kll_sketch_get_quantile_double("_s", F.lit(q)).alias(name))
    return sketches.select(*cols)


def heavy_hitters(df: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Items of non-NULL ``column`` holding at least ``share`` of the rows, from
    one aggregate that also counts the rows.

    The frequent-items sketch overcounts an item by at most 3.5 rows in as many
    as it has slots, so every true heavy hitter is reported, none with less than
    ``share - error`` of the rows, and ``approx_count`` is within ``error`` of
    them.
    """
    tracked = math.ceil(3.5 / error)
    top = F.expr(f"approx_top_k({column}, {math.ceil(1 / (share - error))}, {tracked})")
    found = df.where(F.col(column).isNotNull()).agg(top.alias("_top"), F.count("*").alias("_n"))
    items = found.select("_n", F.explode("_top").alias("_i")).where(F.col("_i.count") >= share * F.col("_n"))
    return items.select(F.col("_i.item").alias(column), F.col("_i.count").alias("approx_count"))


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """Keep ``fraction`` of the rows of every ``stratum`` (NULL is one), give or
    take less than one row.

    Rows are put in the order of a seeded hash and taken at even steps from a
    start drawn per stratum, so every row has the same chance.  The same seed
    gives the same sample whatever the partitioning.
    """
    hashed = df.withColumn("_hash", F.xxhash64(F.lit(seed), *df.columns))
    rows = numbered(hashed, [stratum], ["_hash"], hash_bucket("_hash"), "_n")
    start = F.pmod(F.xxhash64(F.lit(seed), F.col(stratum)), F.lit(1 << 20)) / float(1 << 20)
    taken = F.floor(F.col("_n") * fraction + start) > F.floor((F.col("_n") - 1) * fraction + start)
    return rows.where(taken).select(df.columns)
