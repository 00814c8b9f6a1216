"""How reviewing develops: trends per author, returning readers, edited
reviews, the words that set a book's reviews apart, and ratings that allow for
strict and generous readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.text import words
from folio.operators.offsets import fitted_offsets
from folio.plans import sqltext as _sql
from folio.plans.analytics import trend_7d
from folio.plans.warehouse import upserted
from folio.schemas import REVIEWS, VERSION_COL
from folio.sources.tables import read_feed
from folio.sources.workdir import run_dir, stored


def author_trend_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author and day, reviews that day and over the trailing seven days."""
    return trend_7d(upserted(spark, tables_dir, REVIEWS), "author_id")


def retention(reviews: DataFrame) -> DataFrame:
    """Per month of first review (cohort) and later month: how many of the
    cohort's readers review again.  Rows are reduced to one per reader and
    month first, so that a busy reader weighs no more than any other."""
    month = F.trunc(F.to_date(VERSION_COL), "month")
    active = (
        reviews.where(F.col("user_id").isNotNull() & F.col(VERSION_COL).isNotNull())
        .select("user_id", month.alias("_month"))
        .distinct()
        .withColumn("_first", F.min("_month").over(Window.partitionBy("user_id")))
    )
    later = (F.year("_month") - F.year("_first")) * 12 + F.month("_month") - F.month("_first")
    counts = active.groupBy("_first", later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("active_users"))
    # everyone in a cohort is active in its first month
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("_first"))
    return counts.withColumn("cohort_users", size).select(
        F.date_format("_first", "yyyy-MM").alias("cohort_month"),
        "months_later",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention_share"),
    )


def reader_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers grouped by the month of their first review, and how many of
    each group review again in every later month."""
    return retention(upserted(spark, tables_dir, REVIEWS))


def _micros(interval: Column) -> Column:
    """A day-time interval in whole microseconds.  Differences of zone-less times are
    taken as intervals, so that the session's time zone has no say."""
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    seconds = sum((F.extract(F.lit(p), interval) * n for p, n in parts.items()), F.lit(0))
    return (seconds * 1000000).cast("bigint")


def edit_lag(feed: DataFrame) -> DataFrame:
    """Per month of the first version: reviews, how many were edited, how
    many of those changed their rating, and the time from first to last
    version.  ``feed`` holds all versions; rows without id or time are left
    out, NaN ratings count as no rating."""
    rating = F.when(~F.isnan("review_rating"), F.col("review_rating"))
    per_review = (
        feed.where(F.col("review_id").isNotNull() & F.col(VERSION_COL).isNotNull())
        .groupBy("review_id")
        .agg(
            F.min(VERSION_COL).alias("_first"),
            F.max(VERSION_COL).alias("_last"),
            (F.min(rating) != F.max(rating)).alias("_rerated"),
        )
        .withColumn("_edited", F.col("_first") != F.col("_last"))
        .withColumn("_lag", F.when(F.col("_edited"), _micros(F.col("_last") - F.col("_first"))))
    )
    return per_review.groupBy(F.date_format("_first", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if("_edited").alias("edited_count"),
        F.count_if(F.col("_edited") & F.col("_rerated")).alias("rating_changed_count"),
        (F.try_divide(F.sum("_lag"), F.count("_lag")) / 1e6).alias("average_lag_seconds"),
        (F.max("_lag") / 1e6).alias("max_lag_seconds"),
    )


def review_edit_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how long reviews take from their first to their last feed
    version, and how many change their rating."""
    return edit_lag(read_feed(spark, tables_dir, REVIEWS))


def spread_words(rows: DataFrame, total: int, per_task: int = 2_000_000) -> DataFrame:
    """Deal ``rows`` (``book_id`` and the array ``words``) over tasks of about
    ``per_task`` of their ``total`` words, so that a task's counts per book and
    word fit its memory whatever the number of reviews.  A book's reviews stay
    in at most eight tasks, where their common words are counted together."""
    return rows.repartition(total // per_task + 1, "book_id", F.pmod(F.hash("words"), F.lit(8)))


def keywords(reviews: DataFrame, work: str, k: int = 10, min_reviews: int = 5) -> DataFrame:
    """The ``k`` words of every book whose reviews are most often this
    book's: greatest share of the word's reviews, then more reviews, then
    the word.  A word counts once per review and must occur in at least
    ``min_reviews`` of the book's.  ``lift`` says how many times likelier
    the word is in the book's reviews than in all.  The words of each review
    and their counts per book are written under ``work`` once and read from there."""
    texts = reviews.where(F.col("review_text").isNotNull())
    rows = stored(texts.select("book_id", F.array_distinct(words("review_text")).alias("words")), f"{work}/words")
    total, n_words = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    per_book = rows.groupBy("book_id").agg(F.count(F.lit(1)).alias("_n"))
    each = spread_words(rows, n_words).select("book_id", F.explode("words").alias("word"))
    pairs = stored(each.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("review_count")), f"{work}/pairs")
    overall = pairs.groupBy("word").agg(F.sum("review_count").alias("_c"))
    frequent = pairs.where(F.col("book_id").isNotNull() & (F.col("review_count") >= min_reviews))
    order = [F.desc(F.col("review_count") / F.col("_c")), F.desc("review_count"), F.asc("word")]
    top = (
        frequent.join(overall, "word")
        .withColumn("position", F.row_number().over(Window.partitionBy("book_id").orderBy(*order)))
        .where(F.col("position") <= k)
    )
    lift = (F.col("review_count") / F.col("_n")) / (F.col("_c") / F.lit(total))
    return top.join(per_book, "book_id").select("book_id", "position", "word", "review_count", lift.alias("lift"))


def book_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every book the ten words that set its reviews apart from all
    others, for tags and catalogue pages."""
    return keywords(upserted(spark, tables_dir, REVIEWS), run_dir(spark, "book_keywords"))


def adjusted_book_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated book with its plain mean rating and the one it would have if
    all its readers were equally generous."""
    ratings = upserted(spark, tables_dir, REVIEWS).where("user_id IS NOT NULL AND book_id IS NOT NULL AND review_rating BETWEEN 0 AND 5")
    found = fitted_offsets(ratings, "user_id", "book_id", "review_rating", run_dir(spark, "adjusted_book_ratings"))
    return found.select(
        "book_id", F.col("n").alias("rated_count"), F.col("mean").alias("average_review_rating"), F.col("level").alias("adjusted_rating")
    )


# -- reference SQL (DuckDB) stating what each query returns --------------------

_R = f"({_sql.upsert(REVIEWS)})"

AUTHOR_TREND_7D_SQL = f"""
WITH d AS (SELECT author_id, CAST(record_create_timestamp AS DATE) AS day, count(*) AS reviews_day FROM {_R} r
           WHERE author_id IS NOT NULL AND record_create_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT a.author_id, a.day, a.reviews_day, sum(b.reviews_day) AS reviews_7d
FROM d a JOIN d b ON a.author_id = b.author_id AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.author_id, a.day, a.reviews_day
"""

READER_RETENTION_SQL = f"""
WITH r AS (SELECT user_id, date_trunc('month', record_create_timestamp) AS m FROM {_R} r
           WHERE user_id IS NOT NULL AND record_create_timestamp IS NOT NULL),
c AS (SELECT user_id, min(m) AS first FROM r GROUP BY user_id),
s AS (SELECT first, count(*) AS cohort_users FROM c GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(datediff('month', first, m) AS INTEGER) AS months_later, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention_share
FROM r JOIN c USING (user_id) JOIN s USING (first) GROUP BY first, m, cohort_users
"""

REVIEW_EDIT_LAG_SQL = """
WITH v AS (SELECT review_id, min(record_create_timestamp) AS a, max(record_create_timestamp) AS z,
                  count(DISTINCT review_rating) FILTER (WHERE NOT isnan(review_rating)) AS ratings
           FROM review_feed WHERE suffix(landing_file, '/reviews.csv') AND review_id IS NOT NULL
             AND record_create_timestamp IS NOT NULL GROUP BY review_id)
SELECT strftime(a, '%Y-%m') AS month, count(*) AS review_count, count(*) FILTER (WHERE a <> z) AS edited_count,
       count(*) FILTER (WHERE a <> z AND ratings >= 2) AS rating_changed_count,
       sum(datediff('microsecond', a, z)) / nullif(count(*) FILTER (WHERE a <> z), 0) / 1e6 AS average_lag_seconds,
       max(datediff('microsecond', a, z) / 1e6) FILTER (WHERE a <> z) AS max_lag_seconds
FROM v GROUP BY 1
"""

BOOK_KEYWORDS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS row_id, book_id, review_text FROM {_R} r WHERE review_text IS NOT NULL),
w AS (SELECT DISTINCT row_id, book_id, lower(unnest(regexp_extract_all(review_text, '[\\p{{L}}\\p{{M}}]+'))) AS word FROM r),
c AS (SELECT word, count(*) AS c FROM w GROUP BY word),
n AS (SELECT book_id, count(*) AS n FROM r GROUP BY book_id),
b AS (SELECT book_id, word, count(*) AS b FROM w WHERE book_id IS NOT NULL GROUP BY book_id, word HAVING count(*) >= 5)
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY b / c DESC, b DESC, word) AS INTEGER) AS position,
       word, b AS review_count, (b / n) / (c / (SELECT count(*) FROM r)) AS lift
FROM b JOIN c USING (word) JOIN n USING (book_id) QUALIFY position <= 10
"""
