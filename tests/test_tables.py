"""Table jobs and reviewing habits on small rows made up for the tests."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from folio.plans.backfill import append_months, monthly_marts
from folio.plans.marts import MART_SCHEMAS
from folio.plans.reviewing import edit_lag, keywords, retention, spread_words
from folio.plans.tables import changes, create_tables, current_attributes, widened
from folio.schemas import AUTHORS, BOOKS, REVIEWS, USERS
from folio.sources.warehouse import Warehouse


def day(month, d, hour=0, micro=0):
    return dt.datetime(2020, month, d, hour, 0, 0, micro)


def rows_of(spark, entity, rows):
    """Rows of an entity's table from dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in entity.columns) for r in rows], entity.schema)


def reviews_of(spark, *rows):
    names = "review_id", "user_id", "book_id", "author_id", "review_rating", "record_create_timestamp", "review_text"
    return rows_of(spark, REVIEWS, [dict(zip(names, r)) for r in rows])


def test_retention(spark):
    rows = reviews_of(
        spark,
        (1, 1, 1, 1, None, day(1, 5)),
        (1, 1, 1, 1, None, day(1, 5)),
        (2, 1, 1, 1, None, day(3, 1)),
        (3, 2, 1, 1, None, day(1, 31)),
        (4, 3, 1, 1, None, day(3, 1)),
        (5, None, 1, 1, None, day(1, 1)),
        (6, 2, 1, 1, None, None),
    )
    assert sorted(map(tuple, retention(rows).collect())) == [
        ("2020-01", 0, 2, 2, 1.0),
        ("2020-01", 2, 2, 1, 0.5),
        ("2020-03", 0, 1, 1, 1.0),
    ]


def test_edit_lag(spark):
    nan = float("nan")
    rows = reviews_of(
        spark,
        (1, 1, 1, 1, 3.0, day(3, 8)),
        (1, 1, 1, 1, 4.0, day(3, 9, 1, 500000)),
        (2, 1, 1, 1, 3.0, day(3, 1)),
        (2, 1, 1, 1, nan, day(3, 1, 1)),
        (3, 1, 1, 1, 1.0, day(3, 1)),
        (3, 1, 1, 1, 2.0, day(3, 1)),
        (4, 1, 1, 1, 1.0, day(4, 1)),
        (None, 1, 1, 1, 1.0, day(4, 1)),
        (5, 1, 1, 1, 1.0, None),
    )
    assert sorted(map(tuple, edit_lag(rows).collect())) == [
        ("2020-03", 3, 2, 1, (90000.5 + 3600) / 2, 90000.5),
        ("2020-04", 1, 0, 0, None, None),
    ]


def test_keywords(spark, tmp_path):
    texts = [(7, "Dragon dragon the"), (7, "the DRAGON"), (8, "the"), (8, "the end"), (None, "end"), (8, None)]
    rows = reviews_of(spark, *[(i, 1, book, 1, None, None, text) for i, (book, text) in enumerate(texts)])
    got = sorted(map(tuple, keywords(rows, str(tmp_path / "words"), k=1, min_reviews=2).collect()))
    assert got == [(7, 1, "dragon", 2, 2.5), (8, 1, "the", 2, pytest.approx(1 / (4 / 5)))]


def test_current_attributes_and_widened(spark):
    users = rows_of(
        spark,
        USERS,
        [
            {"user_id": 1, "user_display_name": "b", "location": "x", "record_create_timestamp": day(1, 2)},
            {"user_id": 1, "user_display_name": "a", "location": None, "record_create_timestamp": day(1, 2)},
            {"user_id": 1, "user_display_name": "0", "location": "y", "record_create_timestamp": None},
            {"user_id": None, "user_display_name": "nobody", "record_create_timestamp": day(1, 2)},
        ],
    )
    assert list(map(tuple, current_attributes(users, "user_id", ["user_display_name", "location"]).collect())) == [(1, "a", None)]
    reviews = reviews_of(spark, (1, 1, 5, 6), (1, 1, 5, 6), (2, None, None, None))
    books = rows_of(spark, BOOKS, [{"book_id": 5, "title": " t ", "publication_year": 1999}])
    out = widened(reviews, users, books, rows_of(spark, AUTHORS, []))
    got = sorted((r.review_id, r.user_display_name, r.title, r.publication_year, r.author_name) for r in out.collect())
    assert got == [(1, "a", " t ", 1999, None)] * 2 + [(2, None, None, None, None)]


def test_changes(spark, tmp_path):
    columns = "id bigint, a string, b double"
    nan = float("nan")
    before = [(1, "x", nan), (2, "x", 1.0), (3, "x", 0.0), (3, "y", 1.0), (4, None, 1.0), (9, "kept", 1.0), (None, "x", 1.0)]
    batch = [(1, "x", nan), (2, "X", 1.0), (3, "x", 1.0), (3, "y", -0.0), (4, None, 1.0), (4, None, 1.0), (5, "new", None)]
    found = changes(spark.createDataFrame(before, columns), spark.createDataFrame(batch, columns), "id", str(tmp_path / "rows"))
    assert sorted(map(tuple, found.collect())) == [
        (2, "updated", 1, 1, ["a"]),
        (3, "updated", 2, 2, []),
        (4, "updated", 1, 2, []),
        (5, "inserted", 0, 1, None),
    ]


def test_create_missing_leaves_rows_alone(spark, tmp_path):
    seed = rows_of(spark, USERS, [{"user_id": 1}, {"user_id": 1}])
    tables = Warehouse(spark, str(tmp_path / "tables"), seeds={"users": seed})
    schemas = {"users": USERS.schema, "books": BOOKS.schema}
    assert tables.create_missing(schemas) == ["books"]
    assert tables.create_missing(schemas) == []
    assert tables.read("users").count() == 2
    assert tables.read("books").count() == 0 and tables.read("books").schema == BOOKS.schema


def test_create_tables(spark, odd):
    rows = create_tables(spark, odd).collect()
    assert len({(r.layer, r.table_name) for r in rows}) == 14
    assert all((r.row_count > 0) == (r.layer == "warehouse") for r in rows)
    authors = [(r.column_name, r.column_type, r.required) for r in rows if r[:2] == ("warehouse", "authors")]
    assert authors[0] == ("author_id", "bigint", True) and authors[-1] == ("record_create_timestamp", "timestamp_ntz", False)


def test_backfill_adds_every_month_once(spark, tmp_path):
    nan = float("nan")
    reviews = reviews_of(
        spark,
        (1, 1, 5, 6, 4.0, day(1, 1)),
        (2, 1, 5, 6, nan, day(1, 31, 23)),
        (3, 1, 8, 7, 5.0, day(1, 5)),
        (4, 1, 8, 7, 2.0, day(2, 1)),
        (5, 1, 8, 7, 2.0, None),
    )
    authors = rows_of(spark, AUTHORS, [{"author_id": 6}, {"author_id": 7}])
    books = rows_of(spark, BOOKS, [{"book_id": 5}])
    tables = Warehouse(spark, str(tmp_path / "marts"))
    for run in "first", "second":
        months = monthly_marts(reviews, authors, books, k=1)
        got = sorted((r[:5] for r in append_months(months, tables, str(tmp_path / run)).collect()), key=str)
    assert got == sorted(
        [
            ("2020-01", "popular_authors_review_count", 6, 2, None),
            ("2020-01", "popular_authors_average_rating", 7, None, 5.0),
            ("2020-01", "popular_books_review_count", 5, 2, None),
            ("2020-02", "popular_authors_review_count", 7, 1, None),
            ("2020-02", "popular_authors_average_rating", 7, None, 2.0),
            ("2020-02", "best_authors", 7, 1, 2.0),
        ],
        key=str,
    )
    assert tables.read("popular_authors_review_count").count() == 2  # the second run replaced the first one's months
    assert tables.read("best_books").schema == MART_SCHEMAS["best_books"]


def test_wide_rows_are_shuffled_once(spark, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large tables
    try:
        wide = widened(*(rows_of(spark, e, [{e.key: 1}]) for e in (REVIEWS, USERS, BOOKS, AUTHORS)))
        wide.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("review_text" in s for s in shuffles) == 1
    assert wide.count() == 1


def test_no_task_counts_many_more_words_than_its_share(spark):
    rows = spark.range(0, 2000, 1, 1).selectExpr("id % 50 AS book_id", "transform(sequence(1, 10), n -> 'w' || (id * n)) AS words")
    spread = spread_words(rows, 20000, per_task=2000)
    words = [r[0] for r in spread.groupBy(F.spark_partition_id().alias("task")).agg(F.sum(F.size("words")).alias("n")).select("n").collect()]
    assert sum(words) == 20000 and max(words) < 3 * 2000
