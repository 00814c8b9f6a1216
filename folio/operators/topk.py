"""Leaderboards: global and per-group top-k."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``metric`` (NULL last), ties broken by
    ascending ``key`` (NULL last).  Spark runs this as a per-partition top-k
    merged on one node (``TakeOrderedAndProject``), so at most k rows per
    partition move."""
    return df.orderBy(F.col(metric).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def in_period(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows with ``start < ts < end``: both bounds and NULL times excluded.
    Typed literals let the bounds reach the Parquet scan as pushed filters."""
    return df.where((F.col(ts) > _ts_lit(start)) & (F.col(ts) < _ts_lit(end)))


def _ts_lit(v) -> Column:
    if isinstance(v, str):
        v = dt.datetime.fromisoformat(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    return F.lit(v).cast("timestamp_ntz")


def leaderboard(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    metric: str,
    measure: Column,
    attrs: list[str],
    start,
    end,
    k: int = 10,
    ts: str = "record_create_timestamp",
) -> DataFrame:
    """Top-k of a per-key measure over the open period, then enriched.

    The facts are filtered to the period, grouped by ``key`` (NULL is a
    group) and reduced to ``measure``; the k best groups are kept and only
    then joined to ``dim``.  A NULL or unknown key therefore takes a slot
    and vanishes in the join, and a repeated dimension key adds rows.  The
    top-k side is at most k rows, so broadcasting it is safe at any scale;
    the dimension is streamed past it without a shuffle.
    """
    scores = in_period(facts, ts, start, end).groupBy(key).agg(measure.alias(metric))
    best = top_k(scores, metric, key, k)
    return F.broadcast(best).join(dim.select(key, *attrs), on=key, how="inner").select(key, metric, *attrs)


def overlap(by_rating: DataFrame, by_count: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Inner join of two leaderboards on ``key``: attributes come from the
    rating side, the count from the count side; every matching pair of rows
    gives one row.  Both sides are small (k groups, times any repeated
    dimension rows); adaptive execution picks the join strategy from their
    measured size."""
    rc = by_count.select(key, "review_count")
    return by_rating.join(rc, on=key, how="inner").select(*columns)


def top_k_per_group(
    counts: DataFrame, group: str, key: str, metric: str, k: int, position: str = "position"
) -> DataFrame:
    """The k best keys of every group (largest ``metric``, ties by ascending
    key), numbered 1..k in ``position``.

    ``counts`` should already be aggregated per (group, key).  The filter on
    ``row_number`` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so each task ships at most k rows per group and no group's
    full key list has to meet in one task.
    """
    w = Window.partitionBy(group).orderBy(F.col(metric).desc(), F.col(key).asc_nulls_last())
    return counts.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
