"""Phrases that belong together, by mining parts of the corpus on their own.

A phrase that is frequent in the whole corpus is frequent, by its share, in at
least one of a few parts.  So every part is mined completely with the support
lowered in proportion, the phrases found in any part are put together, and a last
pass counts exactly these over the whole corpus.  Parts are mined by 64-bit
hashes, and longer phrases only where all pairs of neighbouring words in them are
frequent in some part.  Candidates reach the tasks as a bit set of fixed size; it
may let a few others through, which the exact counts then remove.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from folio.sources.tables import read_table
from folio.sources.workdir import run_dir, stored

#: Texts that are unpacked and bytes that are worked on at once, and binary digits of a place in the bit set.
ROWS, CHUNK, PLACES = 1024, 1 << 20, 27

_LOWER = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c for c in range(256))
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Chunk:
    """Words of one group's text, which ends with a line end.  Upper-case letters
    A-Z are lower, and every mark that ends a piece is a line end."""

    def __init__(self, group: int, text: bytes):
        self.text = text
        raw = np.frombuffer(text, np.uint8)
        edges = np.flatnonzero(np.diff((raw != 10) & (raw != 32), prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(raw == 10, dtype=np.int32)[self.starts]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTES[raw] * powers(_BASE, len(raw)), out=sums[1:])
        self.words = mixed((sums[self.ends] - sums[self.starts]) * powers(pow(_BASE, -1, 1 << 64), len(raw))[self.starts])
        self.group = np.uint64(group)

    def keys(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length up to ``longest``: the hash of the phrase from every
        word on, and whether it lies within one piece."""
        found = mixed(self.words ^ self.group)
        yield 1, found, np.ones(len(found), bool)
        for n in range(2, longest + 1):
            found = mixed(found[:-1] * np.uint64(_BASE) + self.words[n - 1 :])
            yield n, found, self.piece[: len(found)] == self.piece[n - 1 :]


class Places:
    """A set of hashes by their highest binary digits."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, keys: DataFrame) -> Places:
        """The distinct places of column ``key``, gathered as pieces of the bit set."""
        place = F.shiftrightunsigned("key", 64 - PLACES)

        def piece(frame: pd.DataFrame) -> pd.DataFrame:
            bits = np.zeros(1 << 16, bool)
            bits[frame["place"] & 0xFFFF] = True
            return pd.DataFrame({"part": [frame["place"].iloc[0] >> 16], "bits": [np.packbits(bits).tobytes()]})

        parts = keys.select(place.alias("place")).distinct().groupBy(F.shiftright("place", 16)).applyInPandas(piece, "part long, bits binary")
        bits = np.zeros((1 << PLACES - 16, 1 << 13), np.uint8)
        for part, held in parts.toLocalIterator():
            bits[part] = np.frombuffer(held, np.uint8)
        return cls(bits.ravel())

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - PLACES)
        return (self.bits[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The texts of each group in ``batch`` (group, text), cut where pieces end."""
    groups: dict[str, list[bytes]] = defaultdict(list)
    for group, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist()):
        groups[group].append(text)
    for group, texts in groups.items():
        texts.append(b"")
        text = b"\n".join(texts).translate(_LOWER)
        at = 0
        while at < len(text):
            end = text.rfind(b"\n", at, at + CHUNK) + 1 or text.index(b"\n", at) + 1
            yield group, text[at:end]
            at = end


def each_chunk(rows: DataFrame, schema: str, count: Callable[[str, Chunk], Iterator[dict]]) -> DataFrame:
    """What ``count`` gives for every chunk of ``rows`` (group, text)."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))
        for part in slices:
            for group, text in chunks(part):
                for columns in count(group, Chunk(xxhash.xxh64_intdigest(group), text)):
                    yield pa.RecordBatch.from_pydict(columns, types)

    return rows.mapInArrow(run, schema)


def locally_frequent(rows: DataFrame, support: int, shards: int, lengths: tuple[int, ...], pairs: Places | None = None) -> DataFrame:
    """Hashes (``key``) of the phrases of some ``lengths`` that one of ``shards``
    parts of ``rows`` holds often enough to make ``support`` in all.  With
    ``pairs``, all neighbouring words in a phrase must be among them."""
    context = rows.sparkSession.sparkContext
    known = context.broadcast(pairs.bits) if pairs else None

    def count(_: str, chunk: Chunk) -> Iterator[dict]:
        linked = None
        for n, keys, whole in chunk.keys(max(lengths)):
            if known and n == 2:
                linked = whole & Places(known.value).has(keys)
            if n in lengths:
                if linked is not None:
                    whole = whole & np.logical_and.reduce([linked[i : i + len(whole)] for i in range(n - 1)])
                found, counts = np.unique(keys[whole], return_counts=True)
                yield {"key": found.view(np.int64), "count": counts}

    counted = each_chunk(rows, "key long, count long", count).withColumn("shard", F.spark_partition_id() % shards)
    often = counted.groupBy("key", "shard").agg(F.sum("count").alias("count")).where(F.col("count") >= -(-support // shards))
    return often.select("key").distinct()


def frequent_phrases(
    df: DataFrame, work: str, text_col: str = "text", group_col: str = "lang", support: int = 30, longest: int = 4, shards: int = 4
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that a group holds at least
    ``support`` times, as (group, phrase, count), and the number of words of each
    group, as (group, n).

    Words are lower-cased in A-Z and separated by blanks and tabs; phrases don't
    reach over line ends or any of ``.,;:!?``.  Rows with a NULL group are the
    group ``und``; NULL and empty texts have no words.
    """
    rows = df.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"), F.coalesce(text_col, F.lit("")).alias("text"))
    short = stored(locally_frequent(rows, support, shards, (1, 2)), work + "/short")
    found = short
    if longest > 2:
        found = short.union(stored(locally_frequent(rows, support, shards, tuple(range(3, longest + 1)), Places.of(short)), work + "/long"))
    candidates = df.sparkSession.sparkContext.broadcast(Places.of(found).bits)

    def count(group: str, chunk: Chunk) -> Iterator[dict]:
        yield {"group": [group], "phrase": [""], "count": [len(chunk.words)]}
        for n, keys, whole in chunk.keys(longest):
            at = np.flatnonzero(whole)
            at = at[Places(candidates.value).has(keys[at])]
            _, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
            first = at[first]
            spans = zip(chunk.starts[first].tolist(), chunk.ends[first + n - 1].tolist())
            phrases = [b" ".join(filter(None, chunk.text[a:b].split(b" "))).decode() for a, b in spans]
            yield {"group": [group] * len(phrases), "phrase": phrases, "count": counts}

    counted = each_chunk(rows, "group string, phrase string, count long", count)
    counted = stored(counted.groupBy("group", "phrase").agg(F.sum("count").alias("count")), work + "/counted")
    totals = counted.where("phrase = ''").select("group", F.col("count").alias("n"))
    return counted.where((F.col("phrase") != "") & (F.col("count") >= support)), totals


def collocations(df: DataFrame, work: str, group_col: str = "lang", most: int = 2000, covered: int = 80, **options) -> DataFrame:
    """The ``most`` best phrases of every group: ``group_col``, ``rank`` (from 1),
    ``phrase``, ``a`` (its count), ``l`` and ``r`` (the counts of the two parts at
    its weakest cut), ``n`` (all words of the group) and ``score``, millionths of
    2a / (l + r), rounded down.

    A phrase has two or more words.  It is left out if a longer frequent phrase
    holds it and makes up at least ``covered`` per cent of its count.  Ties go to
    the greater count, then to the first phrase by its bytes.  Texts and NULL
    groups are taken as in :func:`frequent_phrases`, which has the other
    ``options``; repeated rows count each time; a table without frequent phrases
    gives no rows.  ``work`` is a new folder for the tables between.
    """
    phrases, totals = frequent_phrases(df, work, group_col=group_col, **options)
    words = F.split("phrase", " ")
    longer = phrases.withColumns({"words": words, "size": F.size(words)}).where("size > 1")
    cuts = longer.select("group", "phrase", "count", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select(
        "group", "phrase", "count", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size")), " ").alias("tail"),
    )
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(phrases.select("group", F.col("phrase").alias(part), F.col("count").alias(name)), ["group", part])
    # decimals, as these products can pass 64 bits
    score = F.expr("cast(count as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)")
    weakest = cuts.groupBy("group", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("w"), F.first("count").alias("a"))

    inner = F.flatten(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda at: F.transform(
        F.sequence(F.lit(2), F.least(F.col("size") - 1, F.col("size") - at + 1)), lambda n: F.array_join(F.slice("words", at, n), " "))))
    holders = longer.where("size > 2").select("group", F.explode(inner).alias("phrase"), "count")
    holders = holders.groupBy("group", "phrase").agg(F.max("count").alias("held"))
    kept = weakest.join(holders, ["group", "phrase"], "left").where(
        F.expr(f"held is null or 100 * cast(held as decimal(20)) < {covered} * cast(a as decimal(20))")
    )
    best = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("group", "phrase", "a", "w.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "group").select(
        F.col("group").alias(group_col), F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables_dir, "documents"), run_dir(spark, "collocations"))
