"""Review queries over small table folders, with rows made up for the tests."""

import datetime as dt

import pytest

from folio.plans import analytics, feeds
from folio.schemas import BOOKS, LANDING_COL, REVIEWS


def table(spark, schema, rows, path):
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(str(path))


@pytest.fixture
def folder(spark, tmp_path):
    """Writes the reviews and books tables: stored rows and feed rows."""

    def write(reviews=(), books=(), review_feed=()):
        table(spark, REVIEWS.schema, reviews, tmp_path / "review_store.parquet")
        table(spark, REVIEWS.raw, review_feed, tmp_path / "review_feed.parquet")
        table(spark, BOOKS.schema, books, tmp_path / "book_store.parquet")
        table(spark, BOOKS.raw, [], tmp_path / "book_feed.parquet")
        return str(tmp_path)

    return write


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_counts_per_book(spark, folder):
    rated = [(1, 7, 5.0, True), (2, 7, 0.0, None), (3, 7, None, False), (3, 7, None, False), (4, 8, 3.5, True), (5, None, 1.0, True)]
    names = "review_id", "book_id", "review_rating", "spoiler_flag"
    tables = folder([dict(zip(names, r)) for r in rated])
    assert rows(analytics.spoiler_share_by_book(spark, tables)) == [(7, 4, 1, 0.25), (8, 1, 1, 1.0)]
    assert rows(analytics.book_rating_histogram(spark, tables)) == [(7, 1, 0, 0, 0, 0, 1, 2), (8, 0, 0, 0, 0, 0, 0, 0)]


def test_reviews_naming_another_author(spark, folder):
    names = "review_id", "book_id", "author_id"
    reviews = [(1, 7, 1), (2, 7, 3), (2, 7, 3), (3, 7, None), (4, 8, 1), (5, 9, 1), (6, None, 1)]
    # book 7 is stored twice with different authors, book 8 has none and book 9 is unknown
    books = [{"book_id": 7, "authors": 2}, {"book_id": 7, "authors": 1}, {"book_id": 8}]
    found = analytics.author_book_mismatch(spark, folder([dict(zip(names, r)) for r in reviews], books))
    assert rows(found) == [(2, 7, 3, [1, 2]), (2, 7, 3, [1, 2])]


def test_rows_landing_after_a_newer_version(spark, folder):
    def sent(review, day, drop, file="reviews.csv"):
        time = dt.datetime(2020, 1, day) if day else None
        return {"review_id": review, "record_create_timestamp": time, LANDING_COL: f"landing/{drop}/{file}"}

    feed = [
        sent(1, 5, "b"), sent(1, 6, "c"), sent(1, 4, "d"), sent(1, 4, "d"),  # late twice, first passed in b
        sent(2, 5, "b"), sent(2, 4, "b"), sent(2, 5, "c"),  # same drop, same time: not late
        sent(3, 9, "a", "Reviews.csv"), sent(3, 1, "b"),  # the newer one isn't in an accepted file
        sent(None, 9, "a"), sent(None, 1, "b"), sent(4, None, "c"),
    ]
    late = (1, dt.datetime(2020, 1, 4), "landing/d/reviews.csv", "b")
    assert rows(feeds.late_feed_rows(spark, folder(review_feed=feed))) == [late, late]
