"""End-to-end behaviour of whole jobs on the sf0.01 and odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio.operators.quality import QualityCheckFailed
from folio.plans import clean, marts, refresh, warehouse
from folio.plans.warehouse import open_warehouse, refresh_warehouse
from folio.schemas import ENTITIES, REVIEWS
from folio.sources.tables import read_table
from folio.sources.warehouse import Warehouse
from folio.sources.workdir import run_dir


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_one_row_per_review(spark, request, tables):
    d = request.getfixturevalue(tables)
    one = clean.latest_reviews_one_per_id(spark, d)
    full = clean.clean_reviews(spark, d)
    assert one.count() == full.select("review_id").distinct().count()
    assert one.select("review_id").distinct().count() == one.count()
    assert one.exceptAll(full).count() == 0


def test_refresh_counts_and_rerun(spark, sf001):
    wh = open_warehouse(spark, sf001, run_dir(spark, "test_refresh") + "/warehouse")
    feeds = {n: read_table(spark, sf001, e.feed_table) for n, e in ENTITIES.items()}
    first = {r[0]: r for r in refresh_warehouse(spark, feeds, wh)}
    for name, e in ENTITIES.items():
        expected = warehouse.upserted(spark, sf001, e)
        stored = wh.read(name)
        assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
        _, b, k, n, nulls = first[name]
        assert n == b + k == stored.count() and nulls == 0
        assert b == warehouse.cleaned(spark, sf001, e).count()
    second = {r[0]: r[3] for r in refresh_warehouse(spark, feeds, wh)}
    assert second == {name: first[name][3] for name in first}
    for name in ENTITIES:
        assert wh.versions(name) == [1]  # the second run replaced buckets in place
        assert wh.read(name).exceptAll(warehouse.upserted(spark, sf001, ENTITIES[name])).count() == 0


def test_feed_without_allowed_file_keeps_table(spark, sf001):
    wh = open_warehouse(spark, sf001, run_dir(spark, "test_no_feed") + "/warehouse")
    feeds = {n: read_table(spark, sf001, e.feed_table) for n, e in ENTITIES.items()}
    feeds["users"] = feeds["users"].where(F.lit(False))
    report = {r[0]: r for r in refresh_warehouse(spark, feeds, wh)}
    assert report["users"][1] == 0
    assert report["users"][3] == read_table(spark, sf001, "user_store").count()


def test_marts_gate_stops_before_writing(spark, sf001):
    state = warehouse.warehouse_state(spark, sf001)
    state["users"] = state["users"].where(F.lit(False))
    store = Warehouse(spark, run_dir(spark, "test_gate") + "/marts")
    with pytest.raises(QualityCheckFailed) as err:
        refresh.refresh_marts(state, store)
    assert err.value.failed == ["users"]
    assert all(store.versions(m) == [] for m in marts.MART_NAMES)


def test_empty_period_fails_leaderboard_gate(spark, sf001):
    state = warehouse.warehouse_state(spark, sf001)
    store = Warehouse(spark, run_dir(spark, "test_empty_period") + "/marts")
    with pytest.raises(QualityCheckFailed) as err:
        refresh.refresh_marts(state, store, start=dt.datetime(1990, 1, 1), end=dt.datetime(1990, 1, 2))
    assert sorted(err.value.failed) == sorted(marts.LEADERBOARDS)


def test_marts_refresh_rerun_replaces(spark, sf001):
    state = warehouse.warehouse_state(spark, sf001)
    store = Warehouse(spark, run_dir(spark, "test_rerun") + "/marts")
    first = refresh.refresh_marts(state, store)
    second = refresh.refresh_marts(state, store)
    assert first == second
    assert first["popular_authors_review_count"] == marts.popular_authors_review_count(spark, sf001).count()
    assert store.read("best_books").count() == marts.best_books(spark, sf001).count()


def test_best_is_subset_of_both_boards(spark, sf001):
    r, a, b = marts._state(spark, sf001)
    boards = marts.build_marts(r, a, b, dt.datetime(2019, 11, 1), dt.datetime(2019, 12, 28))
    for best, x, y, key in (
        ("best_authors", "popular_authors_review_count", "popular_authors_average_rating", "author_id"),
        ("best_books", "popular_books_review_count", "popular_books_average_rating", "book_id"),
    ):
        ids = boards[best].select(key)
        assert ids.join(boards[x], key, "left_anti").count() == 0
        assert ids.join(boards[y], key, "left_anti").count() == 0


def test_reviews_as_of_late_equals_upsert(spark, sf001):
    from folio.operators import upsert
    from folio.plans.clean import clean_feed
    from folio.sources.tables import read_feed, read_store

    feed = read_feed(spark, sf001, REVIEWS).where(F.col("record_create_timestamp") <= F.lit(dt.datetime(2030, 1, 1)))
    late = upsert(read_store(spark, sf001, REVIEWS), clean_feed(feed, REVIEWS), "review_id", REVIEWS.columns)
    full = warehouse.upserted(spark, sf001, REVIEWS)
    assert late.exceptAll(full).count() == 0 and full.exceptAll(late).count() == 0
