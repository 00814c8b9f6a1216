"""Diagnostics of the landing feeds: which files arrived, which rows
cleaning leaves out and why, dates that do not parse, how records changed
across versions, and rows that arrived late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.dates import parse_feed_dates
from folio.operators.quality import union_all
from folio.operators.upsert import upsert
from folio.plans import sqltext as _sql
from folio.plans.clean import clean_feed, latest_feed_rows
from folio.schemas import ENTITIES, LANDING_COL, REVIEWS, VERSION_COL, Entity
from folio.sources.tables import allowed, drop_name, file_name, read_feed, read_store, read_table
from folio.sources.workdir import run_dir


def manifest(feed: DataFrame, entity: Entity) -> DataFrame:
    """One row per landing file of a feed with its drop, file name,
    acceptance and row count."""
    return (
        feed.groupBy("landing_file")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(entity.feed_table).alias("table_name"),
            "landing_file",
            drop_name().alias("drop_name"),
            file_name().alias("file_name"),
            (file_name() == entity.file_name).alias("accepted"),
            "row_count",
        )
    )


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing file found in the four feeds, with drop, entity, acceptance and row count."""
    return union_all(
        [manifest(read_table(spark, tables_dir, e.feed_table), e) for e in ENTITIES.values()]
    )


def content_digest(feed: DataFrame) -> DataFrame:
    """``row_count`` of every landing file and the ``digest`` of its rows, which
    depends on their values and repeats but neither on their order nor on the
    file.  Rows are hashed twice to 64 bits, and the halves of both hashes summed,
    so files of any size are told apart without gathering their rows."""
    columns = [x for c in feed.columns if c != LANDING_COL for x in (F.col(c), F.col(c).isNull())]
    halves = []
    for seed in range(2):
        h = F.xxhash64(F.lit(seed), *columns)
        halves += [F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(h, 32))]
    return feed.groupBy(LANDING_COL).agg(F.count("*").alias("row_count"), F.array(*halves).alias("digest"))


def resent_files(feed: DataFrame, table: str) -> DataFrame:
    """Landing files of ``feed`` that hold the same rows as an earlier one, with
    the earliest such file.  Drops come before one another by name, and files of
    a drop by theirs."""
    arrival = F.struct(drop_name().alias("drop"), file_name().alias("file"), LANDING_COL)
    same = Window.partitionBy("row_count", "digest")  # a row per file
    files = content_digest(feed).withColumn("same_as", F.min(arrival).over(same)[LANDING_COL])
    return files.where(F.col("same_as") != F.col(LANDING_COL)).select(
        F.lit(table).alias("table_name"), LANDING_COL, "same_as", "row_count"
    )


def reject_reasons(feed: DataFrame, entity: Entity) -> DataFrame:
    """Every feed row with the first reason cleaning leaves it out
    (``reason`` is NULL for kept rows): file_not_allowed, null_key,
    null_timestamp, superseded."""
    ok = allowed(entity)
    k, v = entity.key, VERSION_COL
    newest = (
        feed.where(ok & F.col(k).isNotNull() & F.col(v).isNotNull())
        .groupBy(k)
        .agg(F.max(v).alias("_newest"))
    )
    tagged = feed.join(newest, on=k, how="left")
    reason = (
        F.when(~ok, "file_not_allowed")
        .when(F.col(k).isNull(), "null_key")
        .when(F.col(v).isNull(), "null_timestamp")
        .when(F.col(v) < F.col("_newest"), "superseded")
    )
    return tagged.select(*feed.columns, reason.alias("reason"))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of feed rows that cleaning leaves out, by feed and reason.

    The rejected rows themselves are saved with their reason as a
    quarantine table (one folder per feed under a fresh run folder), and
    the counts are taken from that table.
    """
    root = run_dir(spark, "feed_rejects")
    counts = []
    for e in ENTITIES.values():
        rejected = reject_reasons(read_table(spark, tables_dir, e.feed_table), e).where(F.col("reason").isNotNull())
        path = f"{root}/quarantine/{e.feed_table}"
        rejected.write.mode("overwrite").parquet(path)
        counts.append(
            spark.read.parquet(path)
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(e.feed_table).alias("table_name"), "reason", "row_count")
        )
    return union_all(counts)


def unparsed_dates(kept_raw: DataFrame) -> DataFrame:
    """Review date texts of kept rows that are set but give no date."""
    # unpivot first, so the date parser appears once in the generated code
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in REVIEWS.feed_dates])
    return (
        kept_raw.select("review_id", "landing_file", F.explode(entries).alias("d"))
        .select("review_id", "landing_file", "d.column_name", "d.raw_text")
        .transform(lambda df: parse_feed_dates(df, ["raw_text"], suffix="_parsed"))
        .where(F.col("raw_text").isNotNull() & F.col("raw_text_parsed").isNull())
        .select("review_id", "column_name", "raw_text", "landing_file")
    )


def unparseable_review_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review date texts that survive deduplication but cannot be parsed."""
    return unparsed_dates(latest_feed_rows(read_feed(spark, tables_dir, REVIEWS), REVIEWS))


def version_history(feed: DataFrame, entity: Entity) -> DataFrame:
    """Per id of the allow-listed, non-NULL rows: rows, distinct versions,
    first and last version time, distinct ratings, distinct drops."""
    k, v = entity.key, VERSION_COL
    live = feed.where(F.col(k).isNotNull() & F.col(v).isNotNull())
    rating = F.when(~F.isnan("review_rating"), F.col("review_rating"))
    return live.groupBy(k).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(v).alias("version_count"),
        F.min(v).alias("first_version_at"),
        F.max(v).alias("last_version_at"),
        F.count_distinct(rating).alias("rating_values"),
        F.count_distinct(drop_name()).alias("drop_count"),
    )


def review_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each review changed across the versions the feed sent."""
    return version_history(read_feed(spark, tables_dir, REVIEWS), REVIEWS)


def late_rows(feed: DataFrame, entity: Entity) -> DataFrame:
    """Rows that arrived after a newer version of the same id had landed:
    some row of the same id sits in a strictly earlier drop with a strictly
    greater time.  ``newer_drop`` is the earliest such drop.

    Rows are reduced to one summary per (id, drop) holding the drop's
    greatest time and the running maximum over drops in arrival order.  A
    row is late when the running maximum of the drops before its own
    exceeds its time.  Because the running maximum never decreases, the
    earliest newer drop is the drop with the smallest running maximum above
    the row's time; sorting summaries and late (id, time) probes together
    by value finds it with one window, with no pairing of rows and drops.
    """
    k, v = entity.key, VERSION_COL
    live = feed.where(F.col(k).isNotNull() & F.col(v).isNotNull()).withColumn("_drop", drop_name())
    per_drop = live.groupBy(k, "_drop").agg(F.max(v).alias("_dmax"))
    upto = Window.partitionBy(k).orderBy("_drop").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(k).orderBy("_drop").rowsBetween(Window.unboundedPreceding, -1)
    drops = per_drop.select(
        k, "_drop", F.max("_dmax").over(upto).alias("_run"), F.max("_dmax").over(before).alias("_seen")
    )
    probes = (
        live.select(k, v, "_drop")
        .distinct()
        .join(drops.select(k, "_drop", "_seen"), on=[k, "_drop"], how="inner")
        .where(F.col(v) < F.col("_seen"))
    )
    merged = drops.select(
        k, F.col("_run").alias("_val"), F.lit(0).alias("_kind"), F.col("_drop").alias("_cand"), F.lit(None).cast("string").alias("_pdrop")
    ).unionByName(
        probes.select(k, F.col(v).alias("_val"), F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_cand"), F.col("_drop").alias("_pdrop"))
    )
    ahead = Window.partitionBy(k).orderBy("_val", "_kind", "_cand").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    found = (
        merged.withColumn("newer_drop", F.first("_cand", ignorenulls=True).over(ahead))
        .where(F.col("_kind") == 1)
        .select(k, F.col("_val").alias(v), F.col("_pdrop").alias("_drop"), "newer_drop")
    )
    return live.join(found, on=[k, v, "_drop"], how="inner").select(k, v, "landing_file", "newer_drop")


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows that arrived after a newer version of the same review had already landed."""
    return late_rows(read_feed(spark, tables_dir, REVIEWS), REVIEWS)


def reviews_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2020, 1, 1)) -> DataFrame:
    """The reviews warehouse as it would have stood at ``as_of``: reviews
    cleaned from feed rows recorded at or before that moment, upserted into
    the stored table."""
    feed = read_feed(spark, tables_dir, REVIEWS).where(F.col(VERSION_COL) <= F.lit(as_of).cast("timestamp_ntz"))
    return upsert(read_store(spark, tables_dir, REVIEWS), clean_feed(feed, REVIEWS), REVIEWS.key, REVIEWS.columns)


# -- reference SQL (DuckDB) stating what each diagnostic returns ---------------

_DROP = "regexp_extract(landing_file, 'landing/(.*)/[^/]*$', 1)"
_FILE = "regexp_extract(landing_file, '([^/]*)$', 1)"

LANDING_MANIFEST_SQL = " UNION ALL ".join(
    f"SELECT '{e.feed_table}' AS table_name, landing_file, {_DROP} AS drop_name, {_FILE} AS file_name, "
    f"{_FILE} = '{e.file_name}' AS accepted, count(*) AS row_count FROM {e.feed_table} GROUP BY landing_file"
    for e in ENTITIES.values()
)

FEED_REJECTS_SQL = " UNION ALL ".join(
    f"""SELECT '{e.feed_table}' AS table_name, reason, count(*) AS row_count FROM (
  SELECT CASE WHEN {_FILE} <> '{e.file_name}' THEN 'file_not_allowed'
              WHEN f.{e.key} IS NULL THEN 'null_key'
              WHEN f.record_create_timestamp IS NULL THEN 'null_timestamp'
              WHEN f.record_create_timestamp < m._m THEN 'superseded' END AS reason
  FROM {e.feed_table} f LEFT JOIN (
    SELECT {e.key}, max(record_create_timestamp) AS _m FROM {e.feed_table}
    WHERE {_FILE} = '{e.file_name}' AND {e.key} IS NOT NULL AND record_create_timestamp IS NOT NULL GROUP BY {e.key}
  ) m ON f.{e.key} = m.{e.key}) t
WHERE reason IS NOT NULL GROUP BY reason"""
    for e in ENTITIES.values()
)

UNPARSEABLE_REVIEW_DATES_SQL = f"""
WITH k AS ({_sql.latest(REVIEWS)})
SELECT review_id, 'review_added_date' AS column_name, review_added_date AS raw_text, landing_file FROM k
WHERE review_added_date IS NOT NULL AND {_sql.feed_date('review_added_date')} IS NULL
UNION ALL
SELECT review_id, 'review_updated_date', review_updated_date, landing_file FROM k
WHERE review_updated_date IS NOT NULL AND {_sql.feed_date('review_updated_date')} IS NULL
"""

_LIVE_REVIEWS = (
    "SELECT * FROM review_feed WHERE suffix(landing_file, '/reviews.csv') "
    "AND review_id IS NOT NULL AND record_create_timestamp IS NOT NULL"
)

REVIEW_VERSION_HISTORY_SQL = f"""
SELECT review_id, count(*) AS row_count, count(DISTINCT record_create_timestamp) AS version_count,
       min(record_create_timestamp) AS first_version_at, max(record_create_timestamp) AS last_version_at,
       count(DISTINCT CASE WHEN isnan(review_rating) THEN NULL ELSE review_rating END) AS rating_values,
       count(DISTINCT {_DROP}) AS drop_count
FROM ({_LIVE_REVIEWS}) f GROUP BY review_id
"""

LATE_FEED_ROWS_SQL = f"""
WITH l AS (SELECT *, {_DROP} AS d FROM ({_LIVE_REVIEWS}) f)
SELECT r.review_id, r.record_create_timestamp, r.landing_file, min(s.d) AS newer_drop
FROM (SELECT *, row_number() OVER () AS rn FROM l) r
JOIN l s ON s.review_id = r.review_id AND s.d < r.d AND s.record_create_timestamp > r.record_create_timestamp
GROUP BY r.rn, r.review_id, r.record_create_timestamp, r.landing_file
"""

REVIEWS_AS_OF_SQL = _sql.upsert(REVIEWS, _sql.clean(REVIEWS, extra_where="record_create_timestamp <= TIMESTAMP '2020-01-01 00:00:00'"))
