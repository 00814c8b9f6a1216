"""Latest version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: str, ties: str = "all") -> DataFrame:
    """Keep, for each ``key``, the rows whose ``version`` equals the key's
    greatest version.  Rows with a NULL key or version are dropped.

    ``ties='all'`` keeps every row tied at the maximum, exact repeats
    included.  It is written as a partially aggregated maximum followed by
    a left-semi join on (key, version): the aggregate combines map-side, so
    a key holding a large share of the rows costs no more than any other,
    and the join is split by adaptive execution if one (key, version) pair
    is hot.  Column order is preserved.

    ``ties='one'`` keeps exactly one whole row per key: the greatest
    (version, remaining columns...) tuple, as a two-phase maximum over a
    struct, so a hot key is combined map-side like any other.
    """
    if ties not in ("all", "one"):
        raise ValueError("ties must be 'all' or 'one'")
    live = df.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    if ties == "all":
        newest = live.groupBy(key).agg(F.max(version).alias(version))
        return live.join(newest, on=[key, version], how="left_semi")
    rest = [c for c in df.columns if c not in (key, version)]
    best = live.groupBy(key).agg(F.max(F.struct(version, *rest)).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])
