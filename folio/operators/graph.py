"""Connected components and co-occurring pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.sources.workdir import stored


def connected_components(edges: DataFrame, a: str, b: str, work: str) -> DataFrame:
    """Connected components of the undirected graph of ``edges`` (``a``,
    ``b``): one row per node with ``component``, a node that stands for all
    of its component.

    Each round gives every node a random rank, lets it follow the least
    ranked among itself and its neighbours, and shrinks the graph to the
    nodes that were followed.  The graph loses a constant share of its nodes
    per round, whatever its shape, so rounds grow with the logarithm of its
    size.  At the end the choices are traced back.  Each round's tables are
    written to the folder ``work``, so that a hub's join is split by its
    measured size and a lost executor costs no more than its own tasks.

    Rows with a NULL end are left out; a node linked only to itself, and so
    an empty table, gives no rows.
    """
    ends = [F.least("_u", "_v").alias("u"), F.greatest("_u", "_v").alias("v")]

    def links(df: DataFrame, u: str, v: str) -> DataFrame:
        return df.select(F.col(u).alias("_u"), F.col(v).alias("_v")).where("_u != _v").select(*ends).distinct()

    kind = edges.schema[a].dataType
    chosen: list[DataFrame] = []
    left = stored(links(edges, a, b), f"{work}/links_0")
    while not left.isEmpty():
        n = len(chosen)
        # an edge offers both of its ends the lesser ranked of the two
        ranked = F.least(*[F.struct(F.xxhash64(c, F.lit(n)).alias("rank"), F.col(c).alias("node")) for c in ("u", "v")])
        offers = left.select(F.explode(F.array("u", "v")).alias("node"), ranked.alias("least"))
        follow = stored(
            offers.groupBy("node").agg(F.min("least").alias("least")).select(
                "node", F.col("least.node").alias("component")
            ),
            f"{work}/follow_{n}",
        )
        to_u = follow.select(F.col("node").alias("u"), F.col("component").alias("cu"))
        to_v = follow.select(F.col("node").alias("v"), F.col("component").alias("cv"))
        chosen.append(follow)
        left = stored(links(left.join(to_u, "u").join(to_v, "v"), "cu", "cv"), f"{work}/links_{n + 1}")
    if not chosen:
        none = T.StructType([T.StructField("node", kind), T.StructField("component", kind)])
        return edges.sparkSession.createDataFrame([], none)
    found = chosen.pop()
    for follow in reversed(chosen):
        later = found.select(F.col("node").alias("component"), F.col("component").alias("_last"))
        last = F.coalesce("_last", "component").alias("component")
        found = follow.join(later, "component", "left").select("node", last)
    return found


def bipartite_components(edges: DataFrame, left: str, right: str, work: str) -> DataFrame:
    """Connected components of a bipartite graph given as (``left``,
    ``right``) links.  Returns one row per ``right`` node with ``component_id``
    = the smallest ``right`` id of its component.

    Linking the neighbours of each left node to the smallest of them keeps the
    components, so left nodes need no place in the graph."""
    links = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(left, right).distinct()
    links = stored(links, work + "/links")
    hubs = links.join(links.groupBy(left).agg(F.min(right).alias("hub")), left).select(F.col(right).alias("node"), "hub")
    found = connected_components(hubs, "node", "hub", work + "/graph")
    nodes = links.select(F.col(right).alias("node")).distinct().join(found, "node", "left")
    nodes = stored(nodes.select("node", F.coalesce("component", "node").alias("component")), work + "/nodes")
    least = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    return nodes.join(least, "component").select(F.col("node").alias(right), "component_id")


def co_occurring_pairs(links: DataFrame, group: str, item: str, max_items: int, min_common: int) -> DataFrame:
    """Pairs of items (``item_a`` < ``item_b``) linked to at least
    ``min_common`` common groups, counting only groups with at most
    ``max_items`` distinct items.

    Groups over the limit are left out before any pairing, so no group
    yields more than max_items * (max_items - 1) / 2 pairs; items linked to
    fewer than ``min_common`` eligible groups cannot reach the threshold
    and are dropped first as well.  Pair counts are aggregated in two
    phases, combining within each task before the shuffle.
    """
    distinct = links.where(F.col(group).isNotNull() & F.col(item).isNotNull()).select(group, item).distinct()
    eligible = distinct.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= max_items)
    kept = distinct.join(eligible.select(group), on=group, how="left_semi")
    popular = kept.groupBy(item).agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") >= min_common)
    kept = kept.join(popular.select(item), on=item, how="left_semi")
    a = kept.select(group, F.col(item).alias("item_a"))
    b = kept.select(group, F.col(item).alias("item_b"))
    return (
        a.join(b, on=group, how="inner")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("common"))
        .where(F.col("common") >= min_common)
    )
