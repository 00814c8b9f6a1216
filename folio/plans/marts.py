"""Analytics marts: period leaderboards of authors and books.

Four leaderboards rank authors and books by review count and by mean
review rating over an open period of record time; two overlap marts hold
the ids on both leaderboards.  Ranking happens before enrichment, so a
review whose author or book is unknown still takes a slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.operators import leaderboard, overlap
from folio.plans.warehouse import as_table, upserted
from folio.schemas import AUTHORS, BOOKS, REVIEWS, Entity

DEFAULT_START = dt.datetime(2020, 2, 1)
DEFAULT_END = dt.datetime(2020, 2, 28)
DEFAULT_K = 10

AUTHOR_ATTRS = AUTHORS.columns[1:]
# book marts leave out the publication date columns
BOOK_ATTRS = [
    c
    for c in BOOKS.columns[1:]
    if c not in ("publication_day", "publication_year", "publication_month", "published")
]

MART_NAMES = (
    "popular_authors_review_count",
    "popular_authors_average_rating",
    "best_authors",
    "popular_books_review_count",
    "popular_books_average_rating",
    "best_books",
)


def _mart_schema(entity: Entity, metrics: list[str], attributes: list[str]) -> T.StructType:
    measured = [T.StructField(m, T.LongType() if m == "review_count" else T.DoubleType()) for m in metrics]
    return T.StructType([entity.schema[entity.key], *measured, *[entity.schema[a] for a in attributes]])


MART_SCHEMAS = {
    "popular_authors_review_count": _mart_schema(AUTHORS, ["review_count"], AUTHOR_ATTRS),
    "popular_authors_average_rating": _mart_schema(AUTHORS, ["average_review_rating"], AUTHOR_ATTRS),
    "best_authors": _mart_schema(AUTHORS, ["review_count", "average_review_rating"], AUTHOR_ATTRS),
    "popular_books_review_count": _mart_schema(BOOKS, ["review_count"], BOOK_ATTRS),
    "popular_books_average_rating": _mart_schema(BOOKS, ["average_reviews_rating"], BOOK_ATTRS),
    "best_books": _mart_schema(BOOKS, ["average_reviews_rating", "review_count"], BOOK_ATTRS),
}
LEADERBOARDS = MART_NAMES[0], MART_NAMES[1], MART_NAMES[3], MART_NAMES[4]


def authors_by_count(reviews: DataFrame, authors: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k=DEFAULT_K) -> DataFrame:
    return leaderboard(reviews, authors, "author_id", "review_count", F.count("review_id"), AUTHOR_ATTRS, start, end, k)


def authors_by_rating(reviews: DataFrame, authors: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k=DEFAULT_K) -> DataFrame:
    return leaderboard(
        reviews, authors, "author_id", "average_review_rating", F.avg("review_rating"), AUTHOR_ATTRS, start, end, k
    )


def books_by_count(reviews: DataFrame, books: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k=DEFAULT_K) -> DataFrame:
    return leaderboard(reviews, books, "book_id", "review_count", F.count("review_id"), BOOK_ATTRS, start, end, k)


def books_by_rating(reviews: DataFrame, books: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k=DEFAULT_K) -> DataFrame:
    return leaderboard(
        reviews, books, "book_id", "average_reviews_rating", F.avg("review_rating"), BOOK_ATTRS, start, end, k
    )


def best_of(by_rating: DataFrame, by_count: DataFrame, entity: str) -> DataFrame:
    """Ids on both leaderboards, in the overlap mart's column order."""
    if entity == "authors":
        cols = ["author_id", "review_count", "average_review_rating", *AUTHOR_ATTRS]
        return overlap(by_rating, by_count, "author_id", cols)
    cols = ["book_id", "average_reviews_rating", "review_count", *BOOK_ATTRS]
    return overlap(by_rating, by_count, "book_id", cols)


def build_marts(
    reviews: DataFrame,
    authors: DataFrame,
    books: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    k: int = DEFAULT_K,
) -> dict[str, DataFrame]:
    """All six marts for one period, the overlaps derived from this run's
    leaderboards."""
    ac = authors_by_count(reviews, authors, start, end, k)
    ar = authors_by_rating(reviews, authors, start, end, k)
    bc = books_by_count(reviews, books, start, end, k)
    br = books_by_rating(reviews, books, start, end, k)
    return {
        "popular_authors_review_count": ac,
        "popular_authors_average_rating": ar,
        "best_authors": best_of(ar, ac, "authors"),
        "popular_books_review_count": bc,
        "popular_books_average_rating": br,
        "best_books": best_of(br, bc, "books"),
    }


# -- named queries -----------------------------------------------------------


def _state(spark: SparkSession, tables_dir: str):
    return (
        upserted(spark, tables_dir, REVIEWS),
        upserted(spark, tables_dir, AUTHORS),
        upserted(spark, tables_dir, BOOKS),
    )


def popular_authors_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most reviewed authors of the default period, with their attributes."""
    r, a, _ = _state(spark, tables_dir)
    return as_table(spark, "popular_authors_review_count", authors_by_count(r, a))


def popular_authors_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best rated authors of the default period by mean review rating."""
    r, a, _ = _state(spark, tables_dir)
    return as_table(spark, "popular_authors_average_rating", authors_by_rating(r, a))


def best_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors on both author leaderboards of the default period."""
    r, a, _ = _state(spark, tables_dir)
    return as_table(spark, "best_authors", best_of(authors_by_rating(r, a), authors_by_count(r, a), "authors"))


def popular_books_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most reviewed books of the default period, with their attributes."""
    r, _, b = _state(spark, tables_dir)
    return as_table(spark, "popular_books_review_count", books_by_count(r, b))


def popular_books_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best rated books of the default period by mean review rating."""
    r, _, b = _state(spark, tables_dir)
    return as_table(spark, "popular_books_average_rating", books_by_rating(r, b))


def best_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books on both book leaderboards of the default period."""
    r, _, b = _state(spark, tables_dir)
    return as_table(spark, "best_books", best_of(books_by_rating(r, b), books_by_count(r, b), "books"))


# -- reference SQL (DuckDB) stating what each mart returns ---------------------


def _mart_sql(entity: str, metric: str) -> str:
    from folio.plans import sqltext as _sql
    from folio.schemas import REVIEWS

    if entity == "authors":
        key, dim, attrs = "author_id", _sql.upsert(AUTHORS), AUTHOR_ATTRS
    else:
        key, dim, attrs = "book_id", _sql.upsert(BOOKS), BOOK_ATTRS
    measure = {
        "review_count": "count(review_id)",
        "average_review_rating": "avg(review_rating)",
        "average_reviews_rating": "avg(review_rating)",
    }[metric]
    return f"""
WITH r AS ({_sql.upsert(REVIEWS)}), d AS ({dim}),
top AS (
  SELECT {key}, {measure} AS {metric} FROM r
  WHERE record_create_timestamp > TIMESTAMP '{DEFAULT_START:%Y-%m-%d %H:%M:%S}'
    AND record_create_timestamp < TIMESTAMP '{DEFAULT_END:%Y-%m-%d %H:%M:%S}'
  GROUP BY {key} ORDER BY {metric} DESC NULLS LAST, {key} ASC NULLS LAST LIMIT {DEFAULT_K})
SELECT top.{key}, top.{metric}, {", ".join("d." + a for a in attrs)} FROM top JOIN d ON top.{key} = d.{key}
"""


POPULAR_AUTHORS_REVIEW_COUNT_SQL = _mart_sql("authors", "review_count")
POPULAR_AUTHORS_AVERAGE_RATING_SQL = _mart_sql("authors", "average_review_rating")
POPULAR_BOOKS_REVIEW_COUNT_SQL = _mart_sql("books", "review_count")
POPULAR_BOOKS_AVERAGE_RATING_SQL = _mart_sql("books", "average_reviews_rating")

BEST_AUTHORS_SQL = f"""
WITH rc AS ({POPULAR_AUTHORS_REVIEW_COUNT_SQL}), ar AS ({POPULAR_AUTHORS_AVERAGE_RATING_SQL})
SELECT ar.author_id, rc.review_count, ar.average_review_rating, {", ".join("ar." + a for a in AUTHOR_ATTRS)}
FROM ar JOIN rc ON ar.author_id = rc.author_id
"""

BEST_BOOKS_SQL = f"""
WITH rc AS ({POPULAR_BOOKS_REVIEW_COUNT_SQL}), ar AS ({POPULAR_BOOKS_AVERAGE_RATING_SQL})
SELECT ar.book_id, ar.average_reviews_rating, rc.review_count, {", ".join("ar." + a for a in BOOK_ATTRS)}
FROM ar JOIN rc ON ar.book_id = rc.book_id
"""
