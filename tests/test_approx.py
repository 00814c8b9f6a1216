"""Approximate queries against exact brute force on the sf0.01 tables, and
the sketches on small built rows."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from folio.operators.sketches import heavy_hitters, stratified_sample
from folio.plans import approx, warehouse
from folio.schemas import REVIEWS


def test_distinct_reviewers_within_bounds(spark, sf001):
    got = {r.book_id: r.approx_users for r in approx.approx_distinct_reviewers_per_book(spark, sf001).collect()}
    r = warehouse.upserted(spark, sf001, REVIEWS).where("book_id IS NOT NULL")
    exact = {x.book_id: x.n for x in r.groupBy("book_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[b] - exact[b]) <= max(2, 0.05 * exact[b]) for b in exact)
    assert close >= 0.99 * len(exact)
    assert all(abs(got[b] - exact[b]) <= 0.15 * exact[b] for b in exact)


def test_rating_quantiles_within_rank_tolerance(spark, sf001):
    rows = approx.approx_rating_quantiles_by_author(spark, sf001).collect()
    r = warehouse.upserted(spark, sf001, REVIEWS).where("author_id IS NOT NULL AND review_rating IS NOT NULL")
    ratings = defaultdict(list)
    for x in r.select("author_id", "review_rating").collect():
        ratings[x.author_id].append(x.review_rating)
    assert {x.author_id for x in rows} == set(ratings)
    for x in rows:
        vals = sorted(ratings[x.author_id])
        n = len(vals)
        assert x.rated_count == n
        for q, v in ((0.5, x.median_rating), (0.9, x.p90_rating)):
            ranks = [i + 1 for i, y in enumerate(vals) if y == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_on_built_rows(spark):
    # one item holds a third of the rows, one holds 2%, the rest are spread thin
    items = [1] * 3000 + [2] * 200 + list(range(100, 6900))
    df = spark.createDataFrame([(i,) for i in items], "book_id bigint").repartition(7)
    got = {r.book_id: r.approx_count for r in heavy_hitters(df, "book_id", 0.01, 0.0005).collect()}
    n = len(items)
    assert set(got) == {1, 2}
    exact = Counter(items)
    assert all(abs(got[b] - exact[b]) <= 0.001 * n for b in got)


def test_heavy_hitter_books_match_exact(spark, sf001):
    got = {r.book_id: r.approx_count for r in approx.approx_heavy_hitter_books(spark, sf001).collect()}
    r = warehouse.upserted(spark, sf001, REVIEWS).where("book_id IS NOT NULL")
    exact = {x.book_id: x["count"] for x in r.groupBy("book_id").count().collect()}
    n = sum(exact.values())
    assert {b for b, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[b] >= 0.005 * n and abs(got[b] - exact[b]) <= 0.001 * n for b in got)


def test_sample_is_stratified_and_reproducible(spark):
    # one stratum holds most rows, one is NULL, many have few rows; some rows are repeated
    rows = [(i // 2, 0) for i in range(20000)] + [(i, None) for i in range(950)] + [(i, 1 + i % 50) for i in range(4550)]
    df = spark.createDataFrame(rows, "review_id bigint, author_id bigint")
    first = sorted(map(str, stratified_sample(df, "author_id", 0.01, 11).collect()))
    assert first == sorted(map(str, stratified_sample(df.repartition(5), "author_id", 0.01, 11).collect()))
    assert first != sorted(map(str, stratified_sample(df, "author_id", 0.01, 12).collect()))
    kept = Counter(r.author_id for r in stratified_sample(df, "author_id", 0.01, 11).collect())
    assert all(abs(kept[a] - n * 0.01) < 1 for a, n in Counter(a for _, a in rows).items())


def test_sample_query_keeps_a_hundredth_of_every_author(spark, sf001):
    s = approx.sample_reviews_by_author(spark, sf001).cache()
    r = warehouse.upserted(spark, sf001, REVIEWS).select(*approx.SAMPLE_COLUMNS)
    assert s.exceptAll(r).count() == 0
    kept = {x.author_id: x["count"] for x in s.groupBy("author_id").count().collect()}
    sizes = {x.author_id: x["count"] for x in r.groupBy("author_id").count().collect()}
    assert all(abs(kept.get(a, 0) - n * 0.01) < 1 for a, n in sizes.items())
