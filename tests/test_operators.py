"""Edge cases of the generic operators on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions import parse_feed_date, squeeze_spaces, truncate_to_millis
from folio.operators import latest_per_key, leaderboard, overlap, top_k, upsert, upsert_newer_only
from folio.operators.quality import QualityCheckFailed, duplicate_keys, require, row_counts

BASE = dt.datetime(2020, 2, 10)


def at(seconds):
    return None if seconds is None else BASE + dt.timedelta(seconds=seconds)


KV = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("v", T.StringType()),
    ]
)


def test_latest_keeps_ties_and_drops_nulls(spark):
    rows = [
        (1, at(1), "a"),
        (1, at(2), "b"),
        (2, at(5), "c"),
        (2, at(5), "d"),
        (2, at(5), "d"),
        (3, None, "e"),
        (None, at(1), "f"),
        (4, None, "g"),
        (4, at(1), "h"),
        (5, at(1.0001), "i"),
        (5, at(1.0009), "j"),
    ]
    df = spark.createDataFrame(rows, KV)
    out = latest_per_key(df, "id", "ts").withColumn("ts", truncate_to_millis("ts"))
    got = sorted((r.id, r.v, r.ts) for r in out.collect())
    assert [(i, v) for i, v, _ in got] == [(1, "b"), (2, "c"), (2, "d"), (2, "d"), (4, "h"), (5, "j")]
    assert got[-1][2] == at(1.0)
    assert out.columns == ["id", "ts", "v"]


def test_latest_one_row_per_key(spark):
    rows = [(2, at(5), "c"), (2, at(5), "d"), (2, at(4), "z"), (7, at(1), None), (7, at(1), "x")]
    out = latest_per_key(spark.createDataFrame(rows, KV), "id", "ts", ties="one").collect()
    assert sorted(r.id for r in out) == [2, 7]
    by_id = {r.id: r.v for r in out}
    assert by_id[2] in ("c", "d") and by_id[7] in (None, "x")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("  Ada   Quill ", "Ada Quill"),
        ("Ada\t\nQuill", "Ada Quill"),
        ("\xa0Ada \x1fQuill", "Ada Quill"),
        ("Ada​Quill", "Ada​Quill"),
        ("   ", ""),
        (None, None),
        ("　Ada \x85Quill\r", "Ada Quill"),
        ("ÁDA  quill", "ÁDA quill"),
    ],
)
def test_squeeze_spaces(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(squeeze_spaces("t")).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Tue Feb 11 18:04:33 -0800 2020", dt.datetime(2020, 2, 11, 18, 4, 33)),
        ("Sat Feb  1 1:2:3 +0530 2020", dt.datetime(2020, 2, 1, 1, 2, 3)),
        ("xxx feb 29 23:59:59 PST 2020 tail", dt.datetime(2020, 2, 29, 23, 59, 59)),
        ("Sun Mar 08 02:30:00 -0800 2020", dt.datetime(2020, 3, 8, 2, 30)),
        ("  Tue FEB\t11 18:04:33 -0800 2020 ", dt.datetime(2020, 2, 11, 18, 4, 33)),
        ("Sun Feb 30 00:00:00 +0000 2020", None),
        ("Tue February 11 18:04:33 -0800 2020", None),
        ("2020-02-11", None),
        ("", None),
        ("unknown", None),
        ("Tue Feb 11 24:00:00 -0800 2020", None),
        ("Tue Feb 11 23:59:60 -0800 2020", None),
        ("Tue Feb 11 18:04 -0800 2020", None),
        ("Tue Feb 0 18:04:33 -0800 2020", None),
        ("Fri Feb 29 10:00:00 +0000 2019", None),
        (None, None),
    ],
)
def test_parse_feed_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_feed_date("t")).first()[0] == expected


def test_truncate_to_millis(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 1, 1, 2, 3, 123999),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(truncate_to_millis("t")).collect()] == [dt.datetime(2020, 2, 1, 1, 2, 3, 123000), None]


UP = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("ver", T.LongType()), T.StructField("val", T.StringType())]
)


def test_upsert_replaces_whole_ids(spark):
    target = spark.createDataFrame([(1, 5, "a"), (2, 5, "b"), (3, 5, "c"), (4, 5, "d"), (4, 5, "e")], UP)
    batch = spark.createDataFrame([(2, 6, None), (3, 1, "old"), (4, 6, "f"), (5, 1, "g"), (5, 1, "h")], UP)
    out = upsert(target, batch, "id")
    want = [(1, 5, "a"), (2, 6, None), (3, 1, "old"), (4, 6, "f"), (5, 1, "g"), (5, 1, "h")]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(want, key=str)
    again = upsert(out, batch, "id")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(want, key=str)


def test_upsert_newer_only_keeps_newer_stored(spark):
    target = spark.createDataFrame([(1, 5, "a"), (3, 5, "c"), (4, 5, "d")], UP)
    batch = spark.createDataFrame([(3, 1, "old"), (4, 6, "f"), (4, 6, "g"), (9, 1, "new")], UP)
    out = upsert_newer_only(target, batch, "id", "ver")
    want = [(1, 5, "a"), (3, 5, "c"), (4, 6, "f"), (4, 6, "g"), (9, 1, "new")]
    assert sorted(map(tuple, out.collect())) == sorted(want)


FACT = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("key", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("record_create_timestamp", T.TimestampNTZType()),
    ]
)


@pytest.fixture
def facts(spark):
    d = dt.datetime
    rows = [
        (1, 1, 5.0, d(2020, 2, 10)),
        (2, 1, 4.0, d(2020, 2, 11)),
        (3, 1, None, d(2020, 2, 12)),
        (4, 2, 2.0, d(2020, 2, 10)),
        (5, 2, 3.0, d(2020, 2, 27, 23, 59, 59, 999000)),
        (6, 3, 5.0, d(2020, 2, 1, 0, 0, 0, 1000)),
        (7, 3, 1.0, d(2020, 2, 1)),
        (8, 3, 1.0, d(2020, 2, 28)),
        (9, 9, 1.0, d(2020, 2, 10)),
        (10, 9, 1.0, d(2020, 2, 11)),
        (11, None, 3.0, d(2020, 2, 10)),
        (12, 4, None, d(2020, 2, 10)),
    ]
    return spark.createDataFrame(rows, FACT)


@pytest.fixture
def dim(spark):
    return spark.createDataFrame([(i, f"n{i}") for i in range(1, 5)], "key bigint, name string")


def _board(facts, dim, metric, measure, k):
    return leaderboard(facts, dim, "key", metric, measure, ["name"], "2020-02-01", "2020-02-28", k)


def test_leaderboard_count_loses_orphan_slot(facts, dim):
    out = _board(facts, dim, "review_count", F.count("review_id"), 3)
    assert sorted((r.key, r.review_count) for r in out.collect()) == [(1, 3), (2, 2)]
    out2 = _board(facts, dim, "review_count", F.count("review_id"), 2)
    assert sorted((r.key, r.review_count) for r in out2.collect()) == [(1, 3), (2, 2)]


def test_leaderboard_rating_and_overlap(facts, dim):
    by_rating = _board(facts, dim, "average_review_rating", F.avg("rating"), 3)
    assert sorted((r.key, r.average_review_rating) for r in by_rating.collect()) == [(1, 4.5), (3, 5.0)]
    by_count = _board(facts, dim, "review_count", F.count("review_id"), 3)
    best = overlap(by_rating, by_count, "key", ["key", "review_count", "average_review_rating", "name"])
    assert [tuple(r) for r in best.collect()] == [(1, 3, 4.5, "n1")]


def test_top_k_ties_by_key(spark):
    df = spark.createDataFrame([(None, 5), (3, 5), (1, 5), (2, 7)], "k bigint, m bigint")
    assert [r.k for r in top_k(df, "m", "k", 3).collect()] == [2, 1, 3]


def test_gates(spark):
    full = spark.createDataFrame([(1,)], "id bigint")
    empty = spark.createDataFrame([], "id bigint")
    require(row_counts({"authors": full, "books": full}), "quality_warehouse")
    with pytest.raises(QualityCheckFailed) as err:
        require(row_counts({"authors": full, "users": empty}), "quality_warehouse")
    assert err.value.failed == ["users"] and "users" in str(err.value)


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "b"), (3, "c")], "id bigint, v string")
    got = sorted(tuple(r) for r in duplicate_keys(df, "id").collect())
    assert got == [(1, 2, True), (2, 2, False)]
