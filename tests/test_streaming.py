"""Stream jobs on a few hand-built landing drops."""

import csv
import datetime as dt
import os
import tempfile

import pytest

from folio.schemas import LANDING_COL, REVIEWS
from folio.streaming.jobs import DAILY_SCHEMA, key_counts, stream_daily_counts, stream_latest, stream_upsert
from folio.streaming.state import EpochTable, MergedTable

COLUMNS = [f.name for f in REVIEWS.raw.fields if f.name != LANDING_COL]


def review(rid, ts):
    # made-up review row for the test
    row = dict.fromkeys(COLUMNS, "")
    row.update(review_id=rid, user_id=1, book_id=2, author_id=3, review_text="fine", review_rating="4.0",
               spoiler_flag="false", record_create_timestamp=ts)
    return row


def write_drop(root, drop, rank, rows, name="reviews.csv"):
    folder = os.path.join(root, drop)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.DictWriter(fh, fieldnames=COLUMNS)
        w.writeheader()
        w.writerows(rows)
    os.utime(path, (1_500_000_000 + rank, 1_500_000_000 + rank))


def test_daily_counts_drop_rows_past_the_watermark(spark):
    run = tempfile.mkdtemp(prefix="folio-stream-")
    land = os.path.join(run, "landing")
    write_drop(land, "2020-01-10T00-00-00", 0, [review(1, "2020-01-10 12:00:00.000000"), review(2, "2020-01-09 08:00:00.000000")])
    # watermark for this drop: 2020-01-10 12:00 minus 3 days = 2020-01-07 12:00
    write_drop(
        land,
        "2020-01-11T00-00-00",
        1,
        [review(3, "2020-01-07 12:00:00.000000"), review(4, "2020-01-07 12:00:00.000001"), review(5, "")],
    )
    write_drop(land, "2020-01-11T00-00-00", 1, [review(9, "2020-01-11 00:00:00.000000")], name="notes.csv")
    counts, clock = stream_daily_counts(spark, land, REVIEWS, os.path.join(run, "state"), os.path.join(run, "ck"))
    got = sorted((r.day, r.review_rows) for r in counts.current().collect())
    assert got == [(dt.date(2020, 1, 7), 1), (dt.date(2020, 1, 9), 1), (dt.date(2020, 1, 10), 1)]
    c = clock.current().first()
    assert c.late_rows == 1 and c.max_event_time == dt.datetime(2020, 1, 10, 12)


def test_epoch_replay_rewrites_same_version(spark):
    root = tempfile.mkdtemp(prefix="folio-epochs-")
    table = EpochTable(spark, root, spark.createDataFrame([(0,)], "n bigint"))
    assert table.before(0).count() == 1
    table.write(0, spark.createDataFrame([(1,), (2,)], "n bigint"))
    table.write(0, spark.createDataFrame([(1,), (2,)], "n bigint"))
    assert table.complete() == [0]
    assert sorted(r.n for r in table.before(1).collect()) == [1, 2]
    table.write(1, table.before(1).where("n > 1"))
    assert [r.n for r in table.current().collect()] == [2]


def test_upsert_takes_late_drops_whatever_their_file_time(spark):
    run = tempfile.mkdtemp(prefix="folio-stream-")
    land, state, ck = (os.path.join(run, x) for x in ("landing", "state", "ck"))
    day = 24 * 3600
    write_drop(land, "2020-01-10T00-00-00", 60 * day, [review(1, "2020-01-10 12:00:00.5"), review(2, "2020-01-09 08:00:00.0")])
    none = spark.createDataFrame([], REVIEWS.schema)
    stream_upsert(spark, land, REVIEWS, none, state, ck)
    # file times a month older: one drop after the first by name, one before it
    write_drop(land, "2020-01-11T00-00-00", 30 * day, [review(2, "2020-01-08 08:00:00.0"), review(3, "2020-01-07 12:00:00.0")])
    write_drop(land, "2020-01-09T00-00-00", 29 * day, [review(1, "2020-01-20 12:00:00.0"), review(4, "2020-01-07 12:00:00.0")])
    table = stream_upsert(spark, land, REVIEWS, none, state, ck)
    assert len(table.complete()) == 3
    got = {r.review_id: r.record_create_timestamp.day for r in table.current().collect()}
    assert got == {1: 10, 2: 8, 3: 7, 4: 7}


def test_upsert_takes_the_longer_of_two_drop_names_as_the_later(spark):
    run = tempfile.mkdtemp(prefix="folio-stream-")
    land = os.path.join(run, "landing")
    write_drop(land, "2020-01-10-b", 0, [review(1, "2020-01-02 00:00:00.0")])
    write_drop(land, "2020-01-10", 1, [review(1, "2020-01-09 00:00:00.0"), review(1, "2020-01-08 00:00:00.0")])
    none = spark.createDataFrame([], REVIEWS.schema)
    table = stream_upsert(spark, land, REVIEWS, none, os.path.join(run, "state"), os.path.join(run, "ck"))
    assert [r.record_create_timestamp.day for r in table.current().collect()] == [2]


def test_daily_counts_refuse_a_drop_out_of_order(spark):
    run = tempfile.mkdtemp(prefix="folio-stream-")
    land = os.path.join(run, "landing")
    write_drop(land, "2020-01-11", 0, [review(1, "2020-01-10 12:00:00.0")])
    write_drop(land, "2020-01-10", 1, [review(2, "2020-01-09 12:00:00.0")])
    with pytest.raises(Exception, match="drop 2020-01-10 came after 2020-01-11"):
        stream_daily_counts(spark, land, REVIEWS, os.path.join(run, "state"), os.path.join(run, "ck"))
    counts = EpochTable(spark, os.path.join(run, "state", "daily"), spark.createDataFrame([], DAILY_SCHEMA))
    assert [r.review_rows for r in counts.current().collect()] == [1]


def test_merged_table_gives_the_same_rows_however_often_it_merges(spark):
    none = spark.createDataFrame([], "id bigint, v bigint, o bigint")
    for every in (1, 2, 64):
        table = MergedTable(spark, tempfile.mkdtemp(prefix="folio-merged-"), "id", "o", none, every)
        for n, rows in enumerate([[(1, 10, 1), (2, 20, 1)], [(1, 11, 2)], [(1, 12, 2), (2, 21, 0)], []]):
            table.write(n, spark.createDataFrame(rows, none.schema))
            table.write(n, spark.createDataFrame(rows, none.schema))  # a replay
        assert sorted(map(tuple, table.current().collect())) == [(1, 11), (1, 12), (2, 20)]


def test_a_drop_adds_one_file_of_daily_counts(spark):
    run = tempfile.mkdtemp(prefix="folio-stream-")
    land = os.path.join(run, "landing")
    write_drop(land, "2020-01-20", 0, [review(n, f"2020-01-{n:02} 12:00:00.0") for n in range(10, 20)])
    write_drop(land, "2020-01-21", 1, [review(n, f"2020-01-{n:02} 12:00:00.0") for n in range(10, 21)])
    counts, _ = stream_daily_counts(spark, land, REVIEWS, os.path.join(run, "state"), os.path.join(run, "ck"))
    assert {r.day.day: r.review_rows for r in counts.current().collect()} == dict.fromkeys(range(10, 17), 1) | {17: 2, 18: 2, 19: 2, 20: 1}
    folder = os.path.join(run, "state", "daily", "e000000001")
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1


def test_merges_follow_the_doubling_of_the_log(spark):
    none = spark.createDataFrame([], "id bigint, o bigint")
    table = MergedTable(spark, tempfile.mkdtemp(prefix="folio-merged-"), "id", "o", none, 1)
    for n in range(6):
        table.write(n, spark.createDataFrame([(n % 4, n)], none.schema))
    assert table.merged.complete() == [0, 1, 3]
    assert sorted(r.id for r in table.current().collect()) == [0, 1, 2, 3]


def test_counts_follow_reviews_in_a_table_of_their_columns(spark):
    run = tempfile.mkdtemp(prefix="folio-stream-")
    land, state, ck = (os.path.join(run, x) for x in ("landing", "state", "ck"))
    write_drop(land, "2020-01-10", 0, [review(1, "2020-01-09 12:00:00.0"), review(2, "2020-01-09 08:00:00.0")])
    write_drop(land, "2020-01-11", 1, [review(1, "2020-01-10 12:00:00.0") | {"author_id": 4}, review(2, "2020-01-08 08:00:00.0") | {"author_id": 5}])
    latest = stream_latest(spark, land, REVIEWS, state, ck, columns=("author_id",))
    assert latest.current().columns == ["review_id", "author_id"]
    assert sorted(map(tuple, key_counts(latest, "author_id").collect())) == [(3, 1), (4, 1)]


def test_a_header_is_checked_in_columns_that_are_not_kept(spark):
    run = tempfile.mkdtemp(prefix="folio-stream-")
    land = os.path.join(run, "landing")
    write_drop(land, "2020-01-10", 0, [review(1, "2020-01-09 12:00:00.0")])
    path = os.path.join(land, "2020-01-10", "reviews.csv")
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text.replace("review_text", "other_text", 1))
    with pytest.raises(Exception, match="(?i)header"):
        stream_latest(spark, land, REVIEWS, os.path.join(run, "state"), os.path.join(run, "ck"), columns=("author_id",))
