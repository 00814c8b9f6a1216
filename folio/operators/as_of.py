"""Values as they stood at the time of a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, time: str, since: str, values: list[str]) -> DataFrame:
    """``rows`` with the ``values`` and the time ``since`` of the last version of
    their ``key`` that began at or before their ``time``; all are NULL if there is
    none.  Of versions that begin together, the first by ``values`` counts, NULL
    last.  Every row is kept once, with all its columns.

    Each version is given the time at which the next one begins, so that at most
    one of them fits a row.  The join is on the key, and adaptive execution can
    cut up the rows of a frequent one.
    """
    known = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull())
    first = F.min(F.struct(*[x for v in values for x in (F.col(v).isNull().alias(f"_no_{v}"), F.col(v))])).alias("_first")
    known = known.groupBy(key, since).agg(first).withColumn("_next", F.lead(since).over(Window.partitionBy(key).orderBy(since)))
    known = known.select(F.col(key).alias("_key"), F.col(since).alias("_since"), "_next", "_first")
    at = F.col(time)
    fits = (F.col(key) == F.col("_key")) & (at >= F.col("_since")) & (F.col("_next").isNull() | (at < F.col("_next")))
    return rows.join(known, fits, "left").select(*rows.columns, *[F.col(f"_first.{v}").alias(v) for v in values], F.col("_since").alias(since))
