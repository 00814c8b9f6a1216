"""Results for whole days against the reviews themselves, and rows joined with
what held at their time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio.operators.as_of import join_as_of
from folio.operators.similar import similar_sets
from folio.plans import periods
from folio.plans.warehouse import upserted
from folio.schemas import REVIEWS
from tests.compare import duck, rows_of_sql


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_trailing_leaderboards_equal_a_count_of_every_period(spark, request, tables):
    d = request.getfixturevalue(tables)
    found = {tuple(r[:7]): r[7] for r in periods.trailing_leaderboards(spark, d).collect()}
    exact = {tuple(r[:7]): r[7] for r in rows_of_sql(duck(d), periods.TRAILING_LEADERBOARDS_SQL)}
    assert {(*k[:6], k[6] and round(k[6], 9)) for k in found} == set(exact)
    readers = {k[:5]: n for k, n in exact.items()}
    off = [abs(n - readers[k[:5]]) / max(2, 0.05 * readers[k[:5]]) for k, n in found.items()]
    assert max(off) <= 3 and sum(x > 1 for x in off) <= 0.01 * len(off)


def test_any_period_is_answered_by_daily_results(spark, sf001):
    reviews = upserted(spark, sf001, REVIEWS)
    first, last = dt.date(2019, 11, 3), dt.date(2020, 1, 17)
    within = reviews.where(F.to_date("record_create_timestamp").between(first, last) & F.col("book_id").isNotNull())
    direct = within.groupBy("book_id").agg(F.count("*"), F.expr("avg(if(isnan(review_rating), null, review_rating))"))
    found = periods.period_results(periods.daily_results(reviews), first, last).where("entity = 'book'")
    assert sorted(map(str, found.select("id", "review_count", "average_review_rating").collect())) == sorted(
        str(r) for r in direct.toDF("id", "review_count", "average_review_rating").collect()
    )


def test_fewer_leaders_than_places(spark):
    day = dt.date(2020, 1, 1)
    rows = [("all", None, day, 1, 1, 1.0), ("all", None, day + dt.timedelta(9), 3, 0, None), ("book", 5, day, 1, 1, 1.0),
            ("book", 6, day + dt.timedelta(9), 2, 0, None), ("book", 5, day + dt.timedelta(9), 1, 0, None)]
    daily = spark.createDataFrame(rows, "entity string, id long, day date, reviews long, rated long, rating_sum double")
    top = periods.trailing_top(daily, (7, 28), 2).collect()
    assert sorted((r.last_day.day, r.days, r.position, r.id) for r in top) == [
        (1, 7, 1, 5), (1, 28, 1, 5), (10, 7, 1, 6), (10, 7, 2, 5), (10, 28, 1, 5), (10, 28, 2, 6)]


def test_rows_meet_the_version_of_their_time(spark):
    rows = [(1, 7, 5), (1, 7, 5), (2, 7, 4), (3, 7, 9), (4, 7, None), (5, None, 9), (6, 8, 9)]
    versions = [(7, 5, None, "b"), (7, 5, "x", "z"), (7, 5, "x", "y"), (7, 9, "new", None), (7, None, "never", ""), (None, 1, "nobody", "")]
    found = join_as_of(
        spark.createDataFrame(rows, "id long, user long, at long"),
        spark.createDataFrame(versions, "user long, since long, place string, name string"),
        "user", "at", "since", ["place", "name"],
    )
    assert sorted(tuple(r)[:1] + tuple(r)[3:] for r in found.collect()) == [
        (1, "x", "y", 5), (1, "x", "y", 5), (2, None, None, None), (3, "new", None, 9), (4, None, None, None), (5, None, None, None), (6, None, None, None)]


def test_similar_sets_miss_no_pair(spark, tmp_path):
    sets = {i: {j for j in range(12) if (i * 2654435761 >> j + 5) % 3 == 0} for i in range(60)} | {99: set()}
    df = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "id long, items array<long>")
    for least in (0.5, 0.7):
        want = {(a, b) for a in sets for b in sets if a < b and sets[a] | sets[b] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])}
        found = similar_sets(df, "id", "items", least, str(tmp_path / str(least)))
        assert want and {(r.a, r.b) for r in found.collect()} == want


def test_similar_sets_are_compared_part_by_part(spark, tmp_path, capsys):
    sets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b"])], "id long, items array<string>")
    similar_sets(sets, "id", "items", 0.5, str(tmp_path / "a")).explain()
    assert "Join" not in capsys.readouterr().out  # no row for every two sets that share an item


def test_trailing_counts_are_sorted_in_parts_that_stay_apart(spark, capsys):
    daily = spark.createDataFrame([], "entity string, id bigint, day date, reviews bigint")
    periods.trailing_top(daily).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
