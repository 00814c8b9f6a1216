"""Near-duplicate documents by SimHash fingerprints and a binary trie.

Every text gets a 64-bit fingerprint of its word shingles.  Distinct
fingerprints form binary tries, which are joined with themselves: pairs of
nodes are walked down together, the bits in which they differ add up, and a
pair is dropped once they exceed the allowed distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.texts import map_texts
from folio.operators.graph import connected_components
from folio.sources.tables import read_table
from folio.sources.workdir import run_dir, stored

BITS = 64
#: Node pairs walked at once; more are put aside and walked later.
FRONTIER = 1_000_000

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def simhash(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of the ``shingle``-word runs of ``text``, lower-cased in
    A-Z, repeats included: a bit is 1 if more than half of their hashes have
    it.  A shorter text is one run; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(_hash, map(b" ".join, runs)), np.dtype(">u8"))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, text_col: str, keep: list[str], shingle: int = 3) -> DataFrame:
    """Columns ``keep`` with ``fingerprint`` (long) of every whole text; NULL
    counts as an empty text."""

    def start():
        return lambda texts: [[simhash(t, shingle) for t in texts]]

    return map_texts(df, text_col, keep, "fingerprint long", start)


def trie_pairs(group: np.ndarray, bits: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct ``bits`` (uint64) within ``distance`` of each
    other and of one ``group``; both arrays are sorted by group, then bits.

    A node of a trie is a range of the sorted array whose members share their
    first bits.  The walk starts with every group's root paired with itself.
    """
    edge = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True]) if len(group) else np.zeros(1, int)
    lo, hi = edge[:-1], edge[1:]
    todo = [(BITS, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    while todo:
        depth, alo, ahi, blo, bhi, differ = todo.pop()
        if depth == 0:
            yield alo, blo
            continue
        if len(alo) > FRONTIER:
            half = len(alo) // 2
            todo += [(depth, *(x[s] for x in (alo, ahi, blo, bhi, differ))) for s in (slice(half), slice(half, None))]
            continue
        bit = (bits >> np.uint64(depth - 1)) & np.uint64(1)
        ones = np.r_[0, np.cumsum(bit.astype(np.int64))]
        amid, bmid = ahi - (ones[ahi] - ones[alo]), bhi - (ones[bhi] - ones[blo])
        own = alo == blo  # a node paired with itself has one cross pair, not two
        nodes = {(0, "a"): (alo, amid), (1, "a"): (amid, ahi), (0, "b"): (blo, bmid), (1, "b"): (bmid, bhi)}
        found = []
        for i, j in ((0, 0), (1, 1), (0, 1), (1, 0)):
            (al, ah), (bl, bh) = nodes[i, "a"], nodes[j, "b"]
            errors = differ + np.int8(i != j)
            live = (ah > al) & (bh > bl) & (errors <= distance)
            live &= ~own | (ah - al > 1) if i == j else ~own | (i < j)
            found.append([x[live] for x in (al, ah, bl, bh, errors)])
        nxt = [np.concatenate(x) for x in zip(*found)]
        if len(nxt[0]):
            todo.append((depth - 1, *nxt))


def forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` items the least item that ``pairs`` connect it with."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root != root[root]).any():
                root = root[root]
    return root


def _thirds(mask: int) -> list[int]:
    """``mask`` with another third of its free bits added, for each third."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    cut = [len(free) * i // 3 for i in range(4)]
    return [mask | sum(1 << b for b in free[i:j]) for i, j in zip(cut, cut[1:])]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def near_links(prints: DataFrame, work: str, distance: int = 2, most: int = 10_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints of column
    ``fingerprint`` within ``distance`` bits of each other, at most 2, directly
    or over others that are as near.

    Two fingerprints that differ in two bits agree on at least one third of
    any set of bits.  So there is one trie per third and per value of its
    bits, and tasks share out the tries.  A trie of more than ``most``
    fingerprints is cut again by thirds of its free bits, as often as needed.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2: thirds only cover two differing bits")
    schema = "a long, b long"

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"mask": [], "fingerprint": []}, dtype="int64"), *frames])
        mask, bits = (rows[c].to_numpy(np.int64).view(np.uint64) for c in ("mask", "fingerprint"))
        order = np.lexsort((bits, bits & mask, mask))
        mask, bits = mask[order], bits[order]
        key = bits & mask
        group = np.cumsum(np.r_[0, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])]) if len(bits) else key
        root = forest(len(bits), trie_pairs(group, bits, distance))
        linked = np.flatnonzero(root != np.arange(len(bits)))
        yield pd.DataFrame({"a": bits[linked].view(np.int64), "b": bits[root[linked]].view(np.int64)})

    masks, links, cut = [0], None, 0
    rows = prints.where("fingerprint IS NOT NULL").select("fingerprint").distinct().withColumn("mask", F.lit(0))
    key: Column = F.col("fingerprint").bitwiseAND(F.col("mask"))
    while masks:
        thirds = F.create_map(*[F.lit(x) for m in masks for x in (_signed(m), [_signed(t) for t in _thirds(m)])])
        rows = stored(
            rows.select("fingerprint", F.explode(thirds[F.col("mask")]).alias("mask")).withColumn("key", key),
            f"{work}/tries_{cut}",
        )
        large = stored(rows.groupBy("mask", "key").count().where(F.col("count") > most), f"{work}/large_{cut}")
        small = rows.join(large, ["mask", "key"], "left_anti").repartition("mask", "key")
        found = small.select("mask", "fingerprint").mapInPandas(join, schema)
        links = found if links is None else links.unionByName(found)
        rows = rows.join(large, ["mask", "key"], "left_semi").select("fingerprint", "mask")
        masks = [t for m in masks for t in _thirds(m)] if not large.isEmpty() else []
        cut += 1
    return links


def near_duplicates(
    df: DataFrame, work: str, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Per row: ``id_col``, ``fingerprint`` (long) and ``component_id``, the
    least id whose fingerprint is reachable over steps of at most ``distance``
    differing bits (itself included).

    Equal texts share a fingerprint, so copies cost one comparison.  NULL and
    wordless texts have fingerprint 0 and are linked like any other.  Rows
    with a NULL id are kept and named by the least id of their component, if
    any has one.  An empty table gives an empty result.  ``work`` is a new
    folder for the tables between.
    """
    rows = stored(fingerprints(df, text_col, [id_col], shingle), work + "/fingerprints")
    links = near_links(rows, work, distance)
    parts = connected_components(links, "a", "b", work + "/graph")
    first = rows.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
    first = first.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    first = stored(first.withColumn("component", F.coalesce("component", "fingerprint")), work + "/first")
    least = first.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = stored(first.join(least, "component").select("fingerprint", "component_id"), work + "/named")
    return rows.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, so that one of each group
    can be kept."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), run_dir(spark, "near_duplicates"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
