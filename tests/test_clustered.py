"""Files that one book or one day skips."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from folio.plans.storage import cluster_reviews
from folio.plans.warehouse import upserted
from folio.schemas import REVIEWS
from folio.sources.clustered import file_ranges, write_clustered


def test_few_files_hold_a_book_or_a_day(spark, sf001):
    reviews = upserted(spark, sf001, REVIEWS).select("book_id", F.to_date("record_create_timestamp")).collect()
    files = cluster_reviews(spark, sf001).collect()
    assert len(files) == 64 and sum(f.row_count for f in files) == len(reviews)
    assert max(f.row_count for f in files) <= math.ceil(len(reviews) / 64) + 1
    books, days = {r[0] for r in reviews} - {None}, {r[1] for r in reviews} - {None}

    def for_book(b):
        return {f.file_name for f in files if f.min_book_id is not None and f.min_book_id <= b <= f.max_book_id}

    def for_day(d):
        return {f.file_name for f in files if f.first_time is not None and f.first_time.date() <= d <= f.last_time.date()}

    by_book, by_day = {b: for_book(b) for b in books}, {d: for_day(d) for d in days}
    assert sum(map(len, by_book.values())) <= 12 * len(books)
    assert sum(map(len, by_day.values())) <= 16 * len(days)
    both = [len(by_book[b] & by_day[d]) for b, d in reviews if b is not None and d is not None]
    assert sum(both) <= 3 * len(both)


@pytest.mark.parametrize("rows", [0, 1, 5, 700])
def test_rows_of_one_value_are_spread_and_all_come_back(spark, tmp_path, rows):
    day = dt.datetime(2020, 1, 1)
    data = [(7 if i % 3 else None, day if i % 5 else None, "same") for i in range(rows)]
    df = spark.createDataFrame(data, "book long, at timestamp_ntz, text string").repartition(3)
    path = str(tmp_path / "table")
    write_clustered(df, path, "book", "at", str(tmp_path / "work"), files=10)
    assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, df.collect()))
    sizes = [f.row_count for f in file_ranges(spark, path, {"book": ("least", "most")}).collect()]
    assert sum(sizes) == rows and max(sizes, default=0) <= 2 * math.ceil(rows / 10)
    assert len(sizes) == min(rows, 10)
