"""Pairs of similar sets."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.sources.workdir import stored


def _similar_in(least: float):
    """Pairs of a set (i, j, key, items) of the left part and one of the right
    part that share at least the part ``least`` of their union."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b, similarity = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        left, right = left.sort_by("key"), right.sort_by("key")
        if len(left) and len(right):
            same = left["i"][0] == left["j"][0]
            lists = [t["items"].combine_chunks() for t in (left, right)]
            left_size, right_size = (x.value_lengths().to_numpy() for x in lists)
            items = pa.concat_arrays([x.flatten() for x in lists]).dictionary_encode().indices.to_numpy()
            own, other = np.split(items, [left_size.sum()])
            # the sets of the right part that hold an item lie from one start to the next
            holders = np.repeat(np.arange(len(right)), right_size)[np.argsort(other, kind="stable")]
            starts = np.concatenate([[0], np.cumsum(np.bincount(other, minlength=items.max() + 1))])
            for x, held in enumerate(np.split(own, np.cumsum(left_size)[:-1])):
                shared = np.bincount(np.concatenate([holders[starts[t] : starts[t + 1]] for t in held]), minlength=len(right))
                y = np.flatnonzero(shared >= max(1, left_size[x] * least - 1e-9))
                y = y[y > x] if same else y
                part = shared[y] / (left_size[x] + right_size[y] - shared[y])
                y, part = y[part >= least], part[part >= least]
                a.append(np.full(len(y), x))
                b.append(y)
                similarity.append(part)
        a, b, similarity = map(np.concatenate, (a, b, similarity))
        return pa.table({"a": left["key"].take(a), "b": right["key"].take(b), "similarity": similarity})

    return compare


def similar_sets(sets: DataFrame, key: str, items: str, least: float, work: str) -> DataFrame:
    """Pairs (``a`` < ``b``, ``similarity``) of keys whose sets ``items`` share at
    least the part ``least`` of their union.  Keys must be distinct.

    Sets are dealt into parts, and every two parts are compared in one task: for
    each set, the items it shares with all sets of the other part are counted at
    once from lists of the sets that hold an item.  Empty and NULL sets are in no
    pair.  ``work`` is a new folder for the sets to compare.
    """
    rows = sets.select(F.col(key).alias("key"), F.array_compact(F.array_distinct(items)).alias("items")).where(F.size("items") > 0)
    rows = stored(rows, work)
    parts = max(8, math.ceil(rows.count() / 50_000))
    part = F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")
    left = rows.withColumn("i", part).withColumn("j", F.explode(F.sequence("i", F.lit(parts - 1))))
    right = sets.sparkSession.read.schema(rows.schema).parquet(work)  # columns of its own, to be told from the left ones
    right = right.withColumn("j", part).withColumn("i", F.explode(F.sequence(F.lit(0), "j")))
    kind = rows.schema["key"].dataType
    pairs = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(
        _similar_in(least), T.StructType().add("a", kind).add("b", kind).add("similarity", "double")
    )
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity")
