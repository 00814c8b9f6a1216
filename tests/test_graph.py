"""Graph jobs against brute force: union-find for components, the
reference SQL for co-reviewed pairs."""

from folio.operators.graph import bipartite_components, co_occurring_pairs
from folio.plans import graph, warehouse
from folio.schemas import REVIEWS
from folio.sources.workdir import run_dir
from tests.compare import assert_same, duck


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, b in links:
        ru, rb = find(("u", u)), find(("b", b))
        if ru != rb:
            parent[ru] = rb
    groups = {}
    for u, b in links:
        groups.setdefault(find(("b", b)), set()).add(b)
    out = {}
    for books in groups.values():
        for b in books:
            out[b] = (min(books), len(books))
    return out


def test_components_on_built_chain(spark):
    # a long chain u1-b1-u2-b2-... plus a separate pair and a repeated link
    links = [(i, i) for i in range(1, 1001)] + [(i + 1, i) for i in range(1, 1000)] + [(2000, 5000), (2000, 5000)]
    df = spark.createDataFrame(links, "user_id bigint, book_id bigint")
    got = {r.book_id: r.component_id for r in bipartite_components(df, "user_id", "book_id", run_dir(spark, "chain")).collect()}
    assert got == {**{i: 1 for i in range(1, 1001)}, 5000: 5000}


def test_components_of_no_links(spark):
    df = spark.createDataFrame([(1, None), (None, 2)], "user_id bigint, book_id bigint")
    assert bipartite_components(df, "user_id", "book_id", run_dir(spark, "none")).collect() == []


def test_components_match_union_find(spark, sf001):
    r = warehouse.upserted(spark, sf001, REVIEWS)
    links = [(x.user_id, x.book_id) for x in graph.reader_links(r).collect()]
    want = union_find(links)
    got = {x.book_id: (x.component_id, x.component_books) for x in graph.reader_book_components(spark, sf001).collect()}
    assert got == want


def test_pairs_match_reference_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same(graph.co_reviewed_book_pairs(spark, tables), duck(tables), graph.CO_REVIEWED_BOOK_PAIRS_SQL)


def test_pairs_skip_heavy_groups(spark):
    links = [(1, b) for b in range(10)] + [(u, b) for u in range(2, 8) for b in (1, 2)]
    df = spark.createDataFrame(links, "user_id bigint, book_id bigint")
    got = [tuple(r) for r in co_occurring_pairs(df, "user_id", "book_id", max_items=5, min_common=5).collect()]
    assert got == [(1, 2, 6)]
