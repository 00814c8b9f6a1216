"""Analytics over the warehouse: per-author, per-book, per-user and
per-day statistics, monthly leaderboards, trends, words, consistency
checks between tables, duplicates and profile history.

Every job reads the warehouse as it stands after this run's upserts.
Aggregations run in two phases (partial per task, final per key), so a key
holding a large share of the reviews costs no more than any other; joins
to dimensions are made after aggregation wherever the result allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.text import name_key, squeeze_spaces, words
from folio.operators.topk import in_period, top_k_per_group
from folio.plans.marts import DEFAULT_END, DEFAULT_START
from folio.plans import sqltext as _sql
from folio.plans.warehouse import known_ids, upserted
from folio.schemas import AUTHORS, BOOKS, REVIEWS, USERS, VERSION_COL
from folio.sources.tables import read_feed, read_store
from folio.sources.workdir import run_dir, stored

TS = VERSION_COL


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upserted(spark, tables_dir, REVIEWS)


def _rating_stats(prefix: str = "") -> list:
    r = F.col("review_rating")
    return [
        F.count(r).alias(f"{prefix}rated_count"),
        F.avg(r).alias(f"{prefix}average_review_rating"),
    ]


# -- per-entity statistics ----------------------------------------------------


def author_stats(reviews: DataFrame) -> DataFrame:
    """Per author (NULL is a group): rows, ratings, mean rating, first and last review time."""
    return reviews.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        *_rating_stats(),
        F.min(TS).alias("first_review_at"),
        F.max(TS).alias("last_review_at"),
    )


def author_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count, rating and activity span for every author over the whole reviews warehouse."""
    return author_stats(_reviews(spark, tables_dir))


def book_stats(reviews: DataFrame) -> DataFrame:
    """Per book (NULL is a group): rows, distinct reviewers, ratings, mean, span."""
    return reviews.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("user_id").alias("distinct_users"),
        *_rating_stats(),
        F.min(TS).alias("first_review_at"),
        F.max(TS).alias("last_review_at"),
    )


def book_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count, distinct reviewers, rating and activity span for every book."""
    return book_stats(_reviews(spark, tables_dir))


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per non-NULL book: rows per star value 0..5 and unrated rows."""
    r = F.col("review_rating")
    return (
        reviews.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(*[F.count_if(r == s).alias(f"rating_{s}") for s in range(6)], F.count_if(r.isNull()).alias("unrated"))
    )


def book_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of star ratings per book."""
    return rating_histogram(_reviews(spark, tables_dir))


def user_stats(reviews: DataFrame) -> DataFrame:
    """Per non-NULL user: volume, distinct books, mean rating, spoilers, active span."""
    return (
        reviews.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count_distinct("book_id").alias("distinct_books"),
            F.avg("review_rating").alias("average_review_rating"),
            F.count_if(F.col("spoiler_flag")).alias("spoiler_reviews"),
            F.min(TS).alias("first_review_at"),
            F.max(TS).alias("last_review_at"),
        )
    )


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewing activity per user: volume, breadth, rating habit, spoilers and active span."""
    return user_stats(_reviews(spark, tables_dir))


def spoiler_share(reviews: DataFrame) -> DataFrame:
    """Per non-NULL book: rows, spoiler rows (NULL flag is not a spoiler) and their share."""
    return (
        reviews.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.count_if(F.col("spoiler_flag")).alias("spoiler_count"))
        .withColumn("spoiler_share", F.col("spoiler_count") / F.col("review_count"))
    )


def spoiler_share_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each book's reviews flagged as spoilers."""
    return spoiler_share(_reviews(spark, tables_dir))


# -- time series and leaderboards -------------------------------------------------


def monthly_top(reviews: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k most reviewed non-NULL keys of every calendar month (ties by
    ascending key), numbered 1..k.  Counts are aggregated per (month, key)
    first; the per-month ranking then ships at most k rows per month from
    each task."""
    counts = (
        reviews.where(F.col(TS).isNotNull() & F.col(key).isNotNull())
        .groupBy(F.date_format(TS, "yyyy-MM").alias("month"), key)
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    ranked = top_k_per_group(counts, "month", key, "review_count", k)
    return ranked.select("month", F.col("position").cast("int"), key, "review_count")


def monthly_top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most reviewed authors in every calendar month."""
    return monthly_top(_reviews(spark, tables_dir), "author_id")


def monthly_top_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most reviewed books in every calendar month."""
    return monthly_top(_reviews(spark, tables_dir), "book_id")


def best_rated(reviews: DataFrame, min_rated: int = 20, k: int = 10) -> DataFrame:
    """The k best rated books among those with at least ``min_rated``
    ratings; ties by rating count descending, then book id."""
    stats = (
        reviews.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(*_rating_stats())
        .where(F.col("rated_count") >= min_rated)
    )
    order = [F.col("average_review_rating").desc(), F.col("rated_count").desc(), F.col("book_id").asc()]
    top = stats.orderBy(*order).limit(k)
    # numbering k rows needs no partitioning: the limit already bounds them
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "book_id", "average_review_rating", "rated_count"
    )


def top_rated_books_min_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best rated books among those with at least 20 ratings, over all time."""
    return best_rated(_reviews(spark, tables_dir))


def publisher_board(reviews: DataFrame, books: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k: int = 10) -> DataFrame:
    """Publishers whose books drew the most reviews in the open period.

    Reviews are counted per book first; each book's count is then credited
    once to each distinct publisher the books table gives it, so the join
    runs on one row per book rather than one per review."""
    per_book = (
        in_period(reviews, TS, start, end)
        .where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    publishers = books.where(F.col("publisher").isNotNull()).select("book_id", "publisher").distinct()
    totals = (
        per_book.join(publishers, on="book_id", how="inner")
        .groupBy("publisher")
        .agg(F.sum("_n").alias("review_count"), F.count(F.lit(1)).alias("book_count"))
    )
    order = [F.col("review_count").desc(), F.col("publisher").asc()]
    top = totals.orderBy(*order).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "publisher",
        F.col("review_count").cast("bigint"),
        F.col("book_count").cast("bigint"),
    )


def publisher_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishers whose books drew the most reviews in the default period."""
    return publisher_board(_reviews(spark, tables_dir), upserted(spark, tables_dir, BOOKS))


def daily(reviews: DataFrame) -> DataFrame:
    """Per calendar day of record time: rows, ratings and mean rating."""
    return (
        reviews.where(F.col(TS).isNotNull())
        .groupBy(F.to_date(TS).alias("day"))
        .agg(F.count(F.lit(1)).alias("review_count"), *_rating_stats())
    )


def reviews_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily review volume and mean rating over the reviews warehouse."""
    return daily(_reviews(spark, tables_dir))


def trend_7d(reviews: DataFrame, key: str = "book_id") -> DataFrame:
    """Per ``key`` and day with reviews: rows that day and over the trailing
    seven days.  Rows are counted per key and day first, so the window
    works on at most one row per key and day."""
    per_day = (
        reviews.where(F.col(key).isNotNull() & F.col(TS).isNotNull())
        .groupBy(key, F.to_date(TS).alias("day"))
        .agg(F.count(F.lit(1)).alias("reviews_day"))
    )
    w = Window.partitionBy(key).orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return per_day.withColumn("reviews_7d", F.sum("reviews_day").over(w))


def book_trend_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book and day, reviews that day and over the trailing seven days."""
    return trend_7d(_reviews(spark, tables_dir))


def top_words(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent lower-cased words (runs of Unicode letters and
    marks) over all review texts; ties by code-point order."""
    counts = (
        reviews.where(F.col("review_text").isNotNull())
        .select(F.explode(words("review_text")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), "word", "occurrences")


def review_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent words across all review texts."""
    return top_words(_reviews(spark, tables_dir))


# -- books and authors -----------------------------------------------------------


def catalog(books: DataFrame) -> DataFrame:
    """Per non-NULL author of the books table: distinct books, publication
    span, and ratings summed over distinct books (largest value per book,
    NULL as 0)."""
    per_book = (
        books.where(F.col("authors").isNotNull())
        .groupBy("authors", "book_id")
        .agg(
            F.max("ratings_count").alias("_rc"),
            F.min("publication_year").alias("_y0"),
            F.max("publication_year").alias("_y1"),
        )
    )
    return per_book.groupBy(F.col("authors").alias("author_id")).agg(
        F.count("book_id").alias("book_count"),
        F.min("_y0").alias("first_publication_year"),
        F.max("_y1").alias("last_publication_year"),
        F.sum(F.when(F.col("book_id").isNotNull(), F.coalesce("_rc", F.lit(0)))).cast("bigint").alias("total_ratings_count"),
    ).withColumn("total_ratings_count", F.coalesce("total_ratings_count", F.lit(0).cast("bigint")))


def author_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books per author and their publication span, from the books warehouse."""
    return catalog(upserted(spark, tables_dir, BOOKS))


# " (<series>, #<n>)" at the very end of a title
SERIES_SUFFIX = r"^ \(([^)]+), #([0-9]+)\)\z"


def series(books: DataFrame) -> DataFrame:
    """Series name and number of every book whose title is its title
    without series followed by " (<series>, #<n>)"."""
    t, base = F.col("title"), F.col("title_without_series")
    rest = F.substring(t, F.length(base) + 1, 1 << 30)
    matched = books.where(t.startswith(base) & rest.rlike(SERIES_SUFFIX))
    return matched.select(
        "book_id",
        F.regexp_extract(rest, SERIES_SUFFIX, 1).alias("series_name"),
        F.regexp_extract(rest, SERIES_SUFFIX, 2).try_cast("bigint").alias("series_number"),
    )


def book_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series name and number extracted from book titles."""
    return series(upserted(spark, tables_dir, BOOKS))


def rating_gap(dim: DataFrame, reviews: DataFrame, key: str) -> DataFrame:
    """Stored average rating of each dimension row against the mean of the
    reviews with its key.  Reviews are reduced to one row per key before
    the join, so the join is one-to-one per dimension row."""
    computed = reviews.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.avg("review_rating").alias("computed_average_rating"), F.count("review_rating").alias("rated_count")
    )
    return (
        dim.where(F.col(key).isNotNull())
        .select(key, F.col("average_rating").alias("stored_average_rating"))
        .join(computed, on=key, how="left")
        .select(
            key,
            "stored_average_rating",
            "computed_average_rating",
            F.coalesce("rated_count", F.lit(0)).cast("bigint").alias("rated_count"),
            (F.col("stored_average_rating") - F.col("computed_average_rating")).alias("gap"),
        )
    )


def author_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's stored average rating against the mean computed from the reviews warehouse."""
    return rating_gap(upserted(spark, tables_dir, AUTHORS), _reviews(spark, tables_dir), "author_id")


def book_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book's stored average rating against the mean computed from the reviews warehouse."""
    return rating_gap(upserted(spark, tables_dir, BOOKS), _reviews(spark, tables_dir), "book_id")


# -- consistency between tables ----------------------------------------------------


def _missing_flag(reviews: DataFrame, known: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: the review's ``key`` is NULL or not among the distinct
    ids ``known``.  Adaptive execution broadcasts the ids when they are few
    and splits a hot id's partition otherwise."""
    marked = reviews.join(known.withColumn("_known", F.lit(True)), on=key, how="left")
    return marked.withColumn(flag, F.col("_known").isNull()).drop("_known")


def orphans(reviews: DataFrame, users: DataFrame, books: DataFrame, authors: DataFrame) -> DataFrame:
    """Reviews whose user, book or author is NULL or not among the distinct
    ids of the warehouse."""
    r = reviews.select("review_id", "user_id", "book_id", "author_id")
    r = _missing_flag(r, users, "user_id", "missing_user")
    r = _missing_flag(r, books, "book_id", "missing_book")
    r = _missing_flag(r, authors, "author_id", "missing_author")
    return r.where(F.col("missing_user") | F.col("missing_book") | F.col("missing_author")).select(
        "review_id", "user_id", "book_id", "author_id", "missing_user", "missing_book", "missing_author"
    )


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose user, book or author is missing from the warehouse."""
    return orphans(
        _reviews(spark, tables_dir),
        known_ids(spark, tables_dir, USERS),
        known_ids(spark, tables_dir, BOOKS),
        known_ids(spark, tables_dir, AUTHORS),
    )


def mismatched_authors(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Reviews naming an author other than every author their book records.

    Book authors are reduced to one sorted set per book first (a book has
    few distinct authors), then joined to the reviews by book."""
    book_authors = (
        books.where(F.col("authors").isNotNull() & F.col("book_id").isNotNull())
        .select("book_id", "authors")
        .distinct()
        .groupBy("book_id")
        .agg(F.sort_array(F.collect_list("authors")).alias("book_authors"))
    )
    r = reviews.where(F.col("author_id").isNotNull()).select("review_id", "book_id", "author_id")
    return r.join(book_authors, on="book_id", how="inner").where(
        ~F.array_contains("book_authors", F.col("author_id"))
    ).select("review_id", "book_id", "author_id", "book_authors")


def author_book_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews that name a different author from the one their book records."""
    return mismatched_authors(_reviews(spark, tables_dir), upserted(spark, tables_dir, BOOKS))


# -- duplicates --------------------------------------------------------------------


def same_names(authors: DataFrame) -> DataFrame:
    """Name keys (case and spacing ignored) shared by at least two distinct author ids."""
    pairs = (
        authors.where(F.col("author_id").isNotNull() & F.col("name").isNotNull())
        .select(name_key("name").alias("name_key"), "author_id")
        .distinct()
    )
    return (
        pairs.groupBy("name_key")
        .agg(F.sort_array(F.collect_list("author_id")).alias("author_ids"), F.count(F.lit(1)).alias("author_count"))
        .where(F.col("author_count") >= 2)
    )


def duplicate_author_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct author ids that carry the same name once case and spacing are ignored."""
    return same_names(upserted(spark, tables_dir, AUTHORS))


def repeated_texts(reviews: DataFrame, work: str, min_rows: int = 3, min_users: int = 2) -> DataFrame:
    """Review texts (squeezed; case matters) held by at least ``min_rows``
    rows and ``min_users`` distinct users.

    Texts are grouped by their SHA-256 digest so that only 32 bytes per row
    cross the shuffle.  The few digests that qualify are written to ``work``
    and read back, so that the planner sees their size when it fetches their
    texts."""
    keyed = (
        reviews.select(squeeze_spaces("review_text").alias("_text"), "user_id")
        .where(F.col("_text").isNotNull() & (F.col("_text") != ""))
        .withColumn("_digest", F.sha2("_text", 256))
    )
    per_user = keyed.groupBy("_digest", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = per_user.groupBy("_digest").agg(F.sum("_n").alias("review_count"), F.count("user_id").alias("user_count"))
    qualifying = stored(counts.where((F.col("review_count") >= min_rows) & (F.col("user_count") >= min_users)), work)
    texts = keyed.join(qualifying.select("_digest"), on="_digest", how="left_semi").groupBy("_digest").agg(
        F.any_value("_text").alias("review_text")
    )
    return texts.join(qualifying, on="_digest", how="inner").select(
        "review_text", F.col("review_count").cast("bigint"), F.col("user_count").cast("bigint")
    )


def duplicate_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review texts posted repeatedly by several users, such as spam."""
    return repeated_texts(_reviews(spark, tables_dir), run_dir(spark, "duplicate_review_texts"))


def location_counts(users: DataFrame) -> DataFrame:
    """Distinct users per stated location (squeezed; case matters; NULL and empty left out)."""
    return (
        users.where(F.col("user_id").isNotNull())
        .select(squeeze_spaces("location").alias("location"), "user_id")
        .where(F.col("location").isNotNull() & (F.col("location") != ""))
        .groupBy("location")
        .agg(F.count_distinct("user_id").alias("user_count"))
    )


def user_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users per stated location in the users warehouse."""
    return location_counts(upserted(spark, tables_dir, USERS))


def profile_history(store: DataFrame, feed: DataFrame) -> DataFrame:
    """Type-2 history: every known profile version with its validity
    interval.  Versions are the stored rows plus the feed's allow-listed
    rows with id and time, exact repeats kept once.  ``valid_to`` is the
    user's next greater version time, found with a window over the
    distinct (user, time) pairs rather than over whole rows."""
    cols = USERS.columns
    versions = (
        store.select(*cols)
        .unionByName(feed.where(F.col("user_id").isNotNull() & F.col(TS).isNotNull()).select(*cols))
        .distinct()
    )
    times = versions.select("user_id", TS).distinct()
    w = Window.partitionBy("user_id").orderBy(F.col(TS).asc_nulls_first())
    # a version without a time has no successor
    nxt = times.select(
        F.col("user_id").alias("_u"),
        F.col(TS).alias("_t"),
        F.when(F.col(TS).isNotNull(), F.lead(TS).over(w)).alias("valid_to"),
    )
    cond = (versions["user_id"] == nxt["_u"]) & versions[TS].eqNullSafe(nxt["_t"])
    return versions.join(nxt, on=cond, how="inner").select(
        "user_id",
        "location",
        "user_display_name",
        F.col(TS).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def user_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of user profiles: every known version with its validity interval."""
    return profile_history(read_store(spark, tables_dir, USERS), read_feed(spark, tables_dir, USERS))


# -- reference SQL (DuckDB) stating what each analytics query returns ----------

_R = f"({_sql.upsert(REVIEWS)})"
_B = f"({_sql.upsert(BOOKS)})"
_A = f"({_sql.upsert(AUTHORS)})"
_U = f"({_sql.upsert(USERS)})"
_PERIOD = (
    f"record_create_timestamp > TIMESTAMP '{DEFAULT_START:%Y-%m-%d %H:%M:%S}' "
    f"AND record_create_timestamp < TIMESTAMP '{DEFAULT_END:%Y-%m-%d %H:%M:%S}'"
)

AUTHOR_REVIEW_STATS_SQL = f"""
SELECT author_id, count(*) AS review_count, count(review_rating) AS rated_count,
       avg(review_rating) AS average_review_rating, min(record_create_timestamp) AS first_review_at,
       max(record_create_timestamp) AS last_review_at
FROM {_R} r GROUP BY author_id
"""

BOOK_REVIEW_STATS_SQL = f"""
SELECT book_id, count(*) AS review_count, count(DISTINCT user_id) AS distinct_users, count(review_rating) AS rated_count,
       avg(review_rating) AS average_review_rating, min(record_create_timestamp) AS first_review_at,
       max(record_create_timestamp) AS last_review_at
FROM {_R} r GROUP BY book_id
"""

BOOK_RATING_HISTOGRAM_SQL = f"""
SELECT book_id, {", ".join(f"count(*) FILTER (WHERE review_rating = {s}) AS rating_{s}" for s in range(6))},
       count(*) FILTER (WHERE review_rating IS NULL) AS unrated
FROM {_R} r WHERE book_id IS NOT NULL GROUP BY book_id
"""


def _monthly_sql(key: str) -> str:
    return f"""
SELECT month, position, {key}, review_count FROM (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY review_count DESC, {key} ASC) AS INTEGER) AS position,
         {key}, review_count
  FROM (SELECT strftime(record_create_timestamp, '%Y-%m') AS month, {key}, count(*) AS review_count FROM {_R} r
        WHERE record_create_timestamp IS NOT NULL AND {key} IS NOT NULL GROUP BY 1, 2) c) t
WHERE position <= 10
"""


MONTHLY_TOP_AUTHORS_SQL = _monthly_sql("author_id")
MONTHLY_TOP_BOOKS_SQL = _monthly_sql("book_id")

TOP_RATED_BOOKS_MIN_REVIEWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY average_review_rating DESC, rated_count DESC, book_id) AS INTEGER) AS position,
       book_id, average_review_rating, rated_count
FROM (SELECT book_id, avg(review_rating) AS average_review_rating, count(review_rating) AS rated_count
      FROM {_R} r WHERE book_id IS NOT NULL GROUP BY book_id HAVING count(review_rating) >= 20) s
ORDER BY average_review_rating DESC, rated_count DESC, book_id LIMIT 10
"""

PUBLISHER_LEADERBOARD_SQL = f"""
WITH p AS (SELECT DISTINCT book_id, publisher FROM {_B} b WHERE publisher IS NOT NULL),
c AS (SELECT p.publisher, count(*) AS review_count, count(DISTINCT r.book_id) AS book_count
      FROM {_R} r JOIN p ON r.book_id = p.book_id WHERE {_PERIOD} GROUP BY p.publisher)
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, publisher) AS INTEGER) AS position, publisher, review_count, book_count
FROM c ORDER BY review_count DESC, publisher LIMIT 10
"""

REVIEWS_PER_DAY_SQL = f"""
SELECT CAST(record_create_timestamp AS DATE) AS day, count(*) AS review_count, count(review_rating) AS rated_count,
       avg(review_rating) AS average_review_rating
FROM {_R} r WHERE record_create_timestamp IS NOT NULL GROUP BY 1
"""

BOOK_TREND_7D_SQL = f"""
WITH d AS (SELECT book_id, CAST(record_create_timestamp AS DATE) AS day, count(*) AS reviews_day FROM {_R} r
           WHERE book_id IS NOT NULL AND record_create_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT a.book_id, a.day, a.reviews_day, sum(b.reviews_day) AS reviews_7d
FROM d a JOIN d b ON a.book_id = b.book_id AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.book_id, a.day, a.reviews_day
"""

USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS review_count, count(DISTINCT book_id) AS distinct_books, avg(review_rating) AS average_review_rating,
       count(*) FILTER (WHERE spoiler_flag) AS spoiler_reviews, min(record_create_timestamp) AS first_review_at,
       max(record_create_timestamp) AS last_review_at
FROM {_R} r WHERE user_id IS NOT NULL GROUP BY user_id
"""

SPOILER_SHARE_BY_BOOK_SQL = f"""
SELECT book_id, count(*) AS review_count, count(*) FILTER (WHERE spoiler_flag) AS spoiler_count,
       (count(*) FILTER (WHERE spoiler_flag)) / count(*) AS spoiler_share
FROM {_R} r WHERE book_id IS NOT NULL GROUP BY book_id
"""

AUTHOR_CATALOG_SQL = f"""
WITH pb AS (SELECT authors, book_id, max(ratings_count) AS rc FROM {_B} b WHERE authors IS NOT NULL GROUP BY 1, 2)
SELECT b.authors AS author_id, count(DISTINCT b.book_id) AS book_count, min(b.publication_year) AS first_publication_year,
       max(b.publication_year) AS last_publication_year,
       (SELECT coalesce(sum(coalesce(rc, 0)), 0) FROM pb WHERE pb.authors = b.authors AND pb.book_id IS NOT NULL) AS total_ratings_count
FROM {_B} b WHERE b.authors IS NOT NULL GROUP BY b.authors
"""

BOOK_SERIES_SQL = f"""
SELECT book_id, regexp_extract(rest, '{SERIES_SUFFIX}', 1) AS series_name,
       CAST(regexp_extract(rest, '{SERIES_SUFFIX}', 2) AS BIGINT) AS series_number
FROM (SELECT *, substr(title, length(title_without_series) + 1) AS rest FROM {_B} b
      WHERE starts_with(title, title_without_series)) t
WHERE regexp_matches(rest, '{SERIES_SUFFIX}')
"""


def _gap_sql(dim: str, key: str) -> str:
    return f"""
SELECT d.{key}, d.average_rating AS stored_average_rating, c.computed_average_rating,
       coalesce(c.rated_count, 0) AS rated_count, d.average_rating - c.computed_average_rating AS gap
FROM {dim} d LEFT JOIN (SELECT {key}, avg(review_rating) AS computed_average_rating, count(review_rating) AS rated_count
                        FROM {_R} r WHERE {key} IS NOT NULL GROUP BY {key}) c ON d.{key} = c.{key}
WHERE d.{key} IS NOT NULL
"""


AUTHOR_RATING_GAP_SQL = _gap_sql(_A, "author_id")
BOOK_RATING_GAP_SQL = _gap_sql(_B, "book_id")

ORPHAN_REVIEWS_SQL = f"""
SELECT * FROM (
  SELECT review_id, user_id, book_id, author_id,
         user_id IS NULL OR user_id NOT IN (SELECT user_id FROM {_U} u WHERE user_id IS NOT NULL) AS missing_user,
         book_id IS NULL OR book_id NOT IN (SELECT book_id FROM {_B} b WHERE book_id IS NOT NULL) AS missing_book,
         author_id IS NULL OR author_id NOT IN (SELECT author_id FROM {_A} a WHERE author_id IS NOT NULL) AS missing_author
  FROM {_R} r) t
WHERE missing_user OR missing_book OR missing_author
"""

AUTHOR_BOOK_MISMATCH_SQL = f"""
WITH ba AS (SELECT book_id, list_sort(list(DISTINCT authors)) AS book_authors FROM {_B} b
            WHERE authors IS NOT NULL GROUP BY book_id)
SELECT r.review_id, r.book_id, r.author_id, ba.book_authors
FROM {_R} r JOIN ba ON r.book_id = ba.book_id
WHERE r.author_id IS NOT NULL AND NOT list_contains(ba.book_authors, r.author_id)
"""

DUPLICATE_AUTHOR_NAMES_SQL = f"""
SELECT name_key, list_sort(list(DISTINCT author_id)) AS author_ids, count(DISTINCT author_id) AS author_count
FROM (SELECT lower({_sql.squeeze("name")}) AS name_key, author_id FROM {_A} a
      WHERE author_id IS NOT NULL AND name IS NOT NULL) t
GROUP BY name_key HAVING count(DISTINCT author_id) >= 2
"""

DUPLICATE_REVIEW_TEXTS_SQL = f"""
SELECT k AS review_text, count(*) AS review_count, count(DISTINCT user_id) AS user_count
FROM (SELECT {_sql.squeeze("review_text")} AS k, user_id FROM {_R} r) t
WHERE k IS NOT NULL AND k <> '' GROUP BY k HAVING count(*) >= 3 AND count(DISTINCT user_id) >= 2
"""

USER_LOCATION_COUNTS_SQL = f"""
SELECT k AS location, count(DISTINCT user_id) AS user_count
FROM (SELECT {_sql.squeeze("location")} AS k, user_id FROM {_U} u WHERE user_id IS NOT NULL) t
WHERE k IS NOT NULL AND k <> '' GROUP BY k
"""

USER_PROFILE_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT * FROM (
    SELECT {", ".join(USERS.columns)} FROM user_store
    UNION ALL
    SELECT {", ".join(USERS.columns)} FROM user_feed
    WHERE suffix(landing_file, '/user.csv') AND user_id IS NOT NULL AND record_create_timestamp IS NOT NULL) a)
SELECT v.user_id, v.location, v.user_display_name, v.record_create_timestamp AS valid_from,
       (SELECT min(w.record_create_timestamp) FROM v w
        WHERE w.user_id = v.user_id AND w.record_create_timestamp > v.record_create_timestamp) AS valid_to,
       (SELECT min(w.record_create_timestamp) FROM v w
        WHERE w.user_id = v.user_id AND w.record_create_timestamp > v.record_create_timestamp) IS NULL AS is_current
FROM v
"""

REVIEW_TOP_WORDS_SQL = f"""
WITH w AS (SELECT lower(unnest(regexp_extract_all(review_text, '[\\p{{L}}\\p{{M}}]+'))) AS word FROM {_R} r
           WHERE review_text IS NOT NULL),
c AS (SELECT word, count(*) AS occurrences FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS position, word, occurrences
FROM c ORDER BY occurrences DESC, word LIMIT 100
"""
