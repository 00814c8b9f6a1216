"""Near-duplicate embeddings by tiled comparison in principal component order.

All vectors are turned so that their leading numbers carry most of their length,
sorted by the first of them and cut into tiles.  Two tiles are only compared if
that first number lets any of their vectors be near enough.  A comparison adds up
products from the leading numbers on; what the rest can still add is bounded by
the lengths of the rests, and pairs that can't reach the threshold stop there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.simhash import forest
from folio.operators.graph import connected_components
from folio.operators.numbering import numbered
from folio.sources.tables import read_table
from folio.sources.workdir import run_dir, stored

#: Numbers added up before a bound is taken, and vectors compared at once.
LEADING, SQUARE = 16, 512
#: What the first bound may lose, as it is taken in single precision.
ROUNDING = 1e-5
#: Cosines this close to the threshold are taken again from the given vectors.
MARGIN = 1e-9


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1.  They are first scaled by their greatest number, so
    that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_pairs(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places i and j with a product of at least ``least`` between rows of ``a``
    and ``b``, and these products, square by square; all rows have length 1.

    The length of what follows the leading numbers is one more number of both
    rows, so that a single product gives the bound for a whole square."""
    tops = [np.c_[x[:, :LEADING], np.linalg.norm(x[:, LEADING:], axis=1)].astype(np.float32) for x in (a, b)]
    steps = range(LEADING, a.shape[1], LEADING)
    rests = [[np.linalg.norm(x[:, at + LEADING :], axis=1) for at in steps] for x in (a, b)]
    for top in range(0, len(a), SQUARE):
        for side in range(0, len(b), SQUARE):
            bound = tops[0][top : top + SQUARE] @ tops[1][side : side + SQUARE].T
            live = np.flatnonzero(bound >= least - ROUNDING)
            i, j = np.divmod(live, bound.shape[1])
            i, j = i + top, j + side
            if len(live) * 8 > bound.size:  # most are near: all products at once cost less
                total = (a[top : top + SQUARE] @ b[side : side + SQUARE].T).ravel()[live]
            else:
                total = np.einsum("ij,ij->i", a[i, :LEADING], b[j, :LEADING])
                for n, at in enumerate(steps):
                    part = slice(at, at + LEADING)
                    total = total + np.einsum("ij,ij->i", a[i, part], b[j, part])
                    live = total + rests[0][n][i] * rests[1][n][j] >= least
                    i, j, total = i[live], j[live], total[live]
            near = total >= least
            yield i[near], j[near], total[near]


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of ``vector`` (of at most ``size`` numbers), the strongest first,
    from products summed within each partition and then over all."""

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((size, size))
        for frame in frames:
            x = padded(frame["vector"], size)
            sums += x.T @ x
        yield pd.DataFrame({"line": range(size), "terms": list(sums)})

    lines = vectors.select("vector").mapInPandas(products, "line int, terms array<double>")
    summed = lines.groupBy("line").agg(Summarizer.sum(array_to_vector("terms")).alias("terms")).collect()
    matrix = np.zeros((size, size))
    for line, terms in summed:
        matrix[line] = terms.toArray()
    return np.linalg.eigh(matrix)[1][:, ::-1]


def padded(vectors: pd.Series, size: int) -> np.ndarray:
    """Unit rows of ``size`` numbers, shorter vectors filled up with zeros."""
    rows = np.zeros((len(vectors), size))
    for row, v in zip(rows, vectors):
        row[: len(v)] = v
    return unit_rows(rows) if len(rows) else rows


def near_duplicate_vectors(
    df: DataFrame, work: str, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9, tile: int = 8192
) -> DataFrame:
    """Per row: ``id_col``, ``n_links`` (other rows whose cosine with it is at
    least ``least``, a positive number) and ``component_id``, the least id
    reachable by such links, itself included.

    Equal vectors are compared once, as one; each copy still counts.  Vectors
    that are NULL, empty or zero, or hold NULL or non-finite numbers, link with
    nothing, nor do vectors of different lengths with each other.  Rows with a
    NULL id are kept, and named by the least id of their component, if any has
    one; rows that share an id are compared like others.  An empty table gives an
    empty result.  ``work`` is a new folder for the tables between; ``tile`` is
    the number of vectors in a tile, two of which a task holds at a time.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    v = F.col("vector")
    plain = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.when(plain, v))
    distinct = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("least_id"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), work + "/distinct")
    size = distinct.agg(F.max(F.size("vector"))).first()[0] or 0
    nobody = "node long, links long, root long"
    if size:
        axes = principal_axes(distinct, size)

        def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield frame.assign(first=padded(frame["vector"], size) @ axes[:, 0])

        placed = distinct.select("node", "copies", "vector").mapInPandas(place, "node long, copies long, vector array<double>, first double")
        placed = stored(placed, work + "/placed")
        # the first numbers lie between -1 and 1; buckets only share out the sorting
        order = numbered(placed, [], ["first", "node"], F.floor(F.col("first") * 65536), "_number")
        tiles = stored(order.withColumn("tile", F.floor((F.col("_number") - 1) / tile).cast("int")).drop("_number"), work + "/tiles")
        ends = np.array(tiles.groupBy("tile").agg(F.min("first"), F.max("first")).orderBy("tile").collect())
        # unit vectors with this cosine are at most so far apart, along any axis
        reach = np.sqrt(2 - 2 * least) + MARGIN
        last = np.searchsorted(ends[:, 1], ends[:, 2] + reach, "right") - 1
        first = np.searchsorted(last, np.arange(len(last)))
        spans = tiles.sparkSession.createDataFrame(
            [(t, int(a), int(b)) for t, (a, b) in enumerate(zip(first, last))], "tile int, _from int, _to int"
        )
        pairs = tiles.join(F.broadcast(spans), "tile").withColumn("other", F.explode(F.sequence("_from", "_to")))
        pairs = pairs.withColumns({"a": F.least("tile", "other"), "b": F.greatest("tile", "other")})

        def compare(frame: pd.DataFrame) -> pd.DataFrame:
            own = frame["tile"].to_numpy() == frame["a"].iloc[0]
            same = frame["a"].iloc[0] == frame["b"].iloc[0]
            given, width = padded(frame["vector"], size), frame["vector"].map(len).to_numpy()
            turned, copies = given @ axes, frame["copies"].to_numpy()
            left, right = np.flatnonzero(own), np.flatnonzero(own if same else ~own)
            links = np.zeros(len(frame), np.int64)

            def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for i, j, cosine in near_pairs(turned[left], turned[right], least - MARGIN):
                    i, j = left[i], right[j]
                    keep = (width[i] == width[j]) & (i < j if same else True)
                    close = np.flatnonzero(keep & (cosine < least + MARGIN))
                    keep[close] = np.einsum("ij,ij->i", given[i[close]], given[j[close]]) >= least
                    i, j = i[keep], j[keep]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    yield i, j

            root = forest(len(frame), found())
            node = frame["node"].to_numpy()
            seen = links > 0
            return pd.DataFrame({"node": node[seen], "links": links[seen], "root": node[root[seen]]})

        linked = stored(pairs.select("a", "b", "tile", "node", "copies", "vector").groupBy("a", "b").applyInPandas(compare, nobody), work + "/linked")
    else:
        linked = df.sparkSession.createDataFrame([], nobody)
    parts = connected_components(linked, "node", "root", work + "/graph").withColumnRenamed("component", "part")
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "node", "left").join(parts, "node", "left")
    known = stored(known.withColumn("part", F.coalesce("part", "node")), work + "/known")
    named = known.join(known.groupBy("part").agg(F.min("least_id").alias("component")), "part")
    named = named.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    return rows.join(named, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(v.isNull(), F.col("id")).otherwise(F.col("component")).alias("component_id"),
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near duplicates each embedding has, which group it belongs to,
    and whether it is the one of its group to keep."""
    found = near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), run_dir(spark, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
