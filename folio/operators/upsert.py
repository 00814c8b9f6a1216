"""Type-1 upsert of a batch into a current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, key: str, columns: list[str] | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Replace every target row whose ``key`` occurs in ``batch`` by the
    batch rows of that key.

    Result = target rows whose key is in no batch row (left-anti join)
    plus every batch row, repeats included.  A batch row wins even when its
    version is older, and replaces the stored row whole, NULLs included.
    Columns are matched by name and returned in ``columns`` order (the
    target's by default).  Applying the same batch twice gives the same
    result.  ``ids`` may give the batch's keys from a cheaper source than
    ``batch``, so that a long plan isn't run twice.
    """
    columns = columns or target.columns
    kept = target.join((batch if ids is None else ids).select(key).where(F.col(key).isNotNull()), on=key, how="left_anti")
    return kept.select(*columns).unionByName(batch.select(*columns))


def newer_only(target: DataFrame, batch: DataFrame, key: str, version: str) -> DataFrame:
    """The rows of ``batch`` (whose rows of one key share one version, its
    latest) without those keys of which ``target`` holds a newer version."""
    incoming = batch.groupBy(key).agg(F.max(version).alias("_in_v")).where(F.col(key).isNotNull())
    stored = target.groupBy(key).agg(F.max(version).alias("_st_v"))
    stored_wins = incoming.join(stored, on=key, how="inner").where(F.col("_in_v") < F.col("_st_v")).select(key)
    return batch.join(stored_wins, on=key, how="left_anti")


def upsert_newer_only(
    target: DataFrame, batch: DataFrame, key: str, version: str, columns: list[str] | None = None
) -> DataFrame:
    """Upsert that never lets an older incoming version replace a newer stored
    one: such keys keep their stored rows.  Keys on one side only behave as in
    :func:`upsert`.
    """
    return upsert(target, newer_only(target, batch, key, version), key, columns or target.columns)
