"""Passages that several documents share, by sparse suffix arrays.

A full suffix array has one suffix per word.  Here only suffixes at minimiser
positions are kept, which the content itself selects, so that two copies of a
passage keep the same ones.  Sorting by their first words puts equal suffixes
next to each other; each is compared with the first of its block, matches on
one diagonal join up, and their ends are extended left and right as far as any
other document has the same words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.texts import map_texts
from folio.sources.tables import read_table
from folio.sources.workdir import run_dir, stored

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class WordHashes:
    """Hashes of all runs of a text's words, from sums of powers modulo 2**64."""

    def __init__(self, text: bytes):
        words = np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64)
        self.n = len(words)
        powers = np.full(self.n + 1, _BASE, np.uint64)
        self.undo = np.full(self.n + 1, _INVERSE, np.uint64)
        powers[0] = self.undo[0] = 1
        self.undo = np.cumprod(self.undo, dtype=np.uint64)
        self.sums = np.r_[np.uint64(0), np.cumsum(words * np.cumprod(powers, dtype=np.uint64)[: self.n], dtype=np.uint64)]

    def runs(self, width: int, starts: np.ndarray | None = None) -> np.ndarray:
        """The hash of the ``width`` words from each start (all by default)."""
        starts = np.arange(max(self.n - width + 1, 0)) if starts is None else starts
        h = (self.sums[starts + width] - self.sums[starts]) * self.undo[starts]
        h ^= h >> np.uint64(32)
        return (h * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def minimisers(values: np.ndarray, window: int) -> np.ndarray:
    """Positions of ``values`` that are the least of some ``window``
    neighbouring ones (of all, if there are fewer)."""
    window = min(window, len(values))
    if not window:
        return np.zeros(0, int)
    least = np.lib.stride_tricks.sliding_window_view(values, window).min(1)
    around = np.r_[np.full(window - 1, least[0]), least, np.full(window - 1, least[-1])]
    return np.flatnonzero(values == np.lib.stride_tricks.sliding_window_view(around, window).max(1)[: len(values)])


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts), kind))


def _blocks(rows: DataFrame, path: str) -> DataFrame:
    """The values of ``rows`` (id, at, value) that several ids have, each with
    its ``first`` (id, at)."""
    first = rows.groupBy("value").agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("_last"))
    return stored(first.where(F.col("first.id") != F.col("_last")).drop("_last"), path)


def _shared(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` (id, at, value) that have a value of ``blocks``, each with the
    first (id, at) of it; the first id's own rows are left out."""
    return rows.join(blocks, "value").where(F.col("id") != F.col("first.id")).select(
        "id", "at", F.col("first.id").alias("first_id"), (F.col("at") - F.col("first.at")).alias("shift")
    )


def _joined(pieces: DataFrame) -> DataFrame:
    """Pieces (id, first_id, shift, at, end) joined where they touch."""
    line = Window.partitionBy("id", "first_id", "shift").orderBy("at", "end")
    reach = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    numbered = pieces.withColumn("_new", F.when(F.col("at") <= reach, 0).otherwise(1))
    numbered = numbered.withColumn("_run", F.sum("_new").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id", "first_id", "shift", "_run").agg(
        F.min("at").alias("at"), F.max("end").alias("end"), F.max("at").alias("last")
    )


def repeated_passages(
    df: DataFrame, work: str, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with one
    of a smaller id: ``id_col``, ``start`` and ``end`` (word positions, end
    exclusive) and ``first_id``, the document that keeps the passage.  Passages
    from one document that overlap or touch are one row.

    Words are what white space separates.  The document with the smallest id
    keeps a passage and has no row for it, so deleting the spans leaves one copy
    of everything; nor do documents without shared passages have rows.  Ids must
    be integers; rows that share an id count as one document's versions, and
    rows without an id, NULL or empty texts and empty tables give no rows.
    ``work`` is a new folder for the tables between.
    """
    window = min_words // 2
    width = min_words - window + 1  # every passage holds this run at one of its first minimisers
    texts = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def suffixes():
        def select(texts: list[bytes]) -> list:
            hashes = [WordHashes(t).runs(width) for t in texts]
            chosen = [minimisers(h, window) for h in hashes]
            return [_lists(chosen, pa.int32()), _lists([h[c] for h, c in zip(hashes, chosen)], pa.int64())]

        return select

    kept = map_texts(texts, "text", ["id"], "at array<int>, value array<bigint>", suffixes)
    kept = stored(kept.select("id", F.explode(F.arrays_zip("at", "value")).alias("s")).select("id", "s.*"), work + "/suffixes")
    blocks = _blocks(kept, work + "/blocks")
    matched = _shared(kept, blocks).withColumn("end", F.col("at") + width)
    runs = stored(_joined(matched), work + "/runs")

    # the first and last suffix of a run see all that may lie beyond it; short runs have no others
    ends = runs.select("id", F.explode(F.array("at", "last")).alias("at"))
    firsts = runs.select(F.col("first_id").alias("id"), F.explode(F.array(F.col("at") - F.col("shift"), F.col("last") - F.col("shift"))).alias("at"))
    # runs lead to the first place of a value only, but the passage may stand at a later one of the same document
    places = blocks.select("value", F.col("first.id").alias("id"), F.col("first.at").alias("_first"))
    later = kept.join(places, ["id", "value"]).where(F.col("at") != F.col("_first")).select("id", "at")
    asked = ends.unionByName(firsts).unionByName(later).distinct().groupBy("id").agg(F.array_join(F.collect_list("at"), " ").alias("asked"))

    def around():
        def hashes(texts: list[bytes]) -> list:
            starts, values = [], []
            for text in texts:
                wanted, _, text = text.partition(b"\n")
                words = WordHashes(text)
                near = np.unique(np.array(wanted.split(), int)[:, None] - np.arange(window))
                starts.append(near[(near >= 0) & (near + min_words <= words.n)])
                values.append(words.runs(min_words, starts[-1]))
            return [_lists(starts, pa.int32()), _lists(values, pa.int64())]

        return hashes

    both = texts.join(stored(asked, work + "/asked"), "id").select("id", F.concat_ws("\n", "asked", "text").alias("text"))
    beyond = map_texts(both, "text", ["id"], "at array<int>, value array<bigint>", around)
    beyond = stored(beyond.select("id", F.explode(F.arrays_zip("at", "value")).alias("s")).select("id", "s.*"), work + "/ends")
    extended = _shared(beyond, _blocks(beyond, work + "/end_blocks")).withColumn("end", F.col("at") + min_words)
    pieces = runs.where(F.col("end") - F.col("at") >= min_words).select(extended.columns).unionByName(extended)
    merged = _joined(pieces.withColumn("shift", F.lit(0)))
    return merged.select(F.col("id").alias(id_col), F.col("at").alias("start"), "end", "first_id")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 or more words that documents share, to train on each of
    them once."""
    return repeated_passages(read_table(spark, tables_dir, "documents"), run_dir(spark, "repeated_passages"))
