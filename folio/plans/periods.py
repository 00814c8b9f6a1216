"""Results per day that answer any period of whole days without the reviews,
and what can be read from them: trailing leaderboards and shifts in ratings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.plans import sqltext as _sql
from folio.plans.warehouse import upserted
from folio.schemas import REVIEWS, VERSION_COL
from folio.sources.workdir import run_dir, stored

LENGTHS = (7, 28, 91, 364)
#: Days that are ranked together when keys without a chance are left out.
BLOCK = 28


def daily_results(reviews: DataFrame) -> DataFrame:
    """Per ``entity`` ('author', 'book', or 'all' with a NULL id), ``id`` and
    ``day``: ``reviews``, ``rated`` and ``rating_sum`` (ratings that are neither
    NULL nor NaN), and ``readers``, a sketch of the distinct readers.  All four
    add up over days."""
    keys = [F.struct(F.lit(e).alias("entity"), F.col(c).alias("id")) for e, c in (("author", "author_id"), ("book", "book_id"))]
    keys.append(F.struct(F.lit("all").alias("entity"), F.lit(None).cast("bigint").alias("id")))
    rating = F.when(~F.isnan("review_rating"), F.col("review_rating"))
    rows = reviews.where(F.col(VERSION_COL).isNotNull()).select(
        F.to_date(VERSION_COL).alias("day"), "user_id", rating.alias("rating"), F.explode(F.array(*keys)).alias("key")
    )
    return rows.select("key.*", "day", "user_id", "rating").where("id IS NOT NULL OR entity = 'all'").groupBy("entity", "id", "day").agg(
        F.count("*").alias("reviews"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
        F.hll_sketch_agg("user_id", 12).alias("readers"),
    )


def _measures() -> list:
    return [
        F.sum("reviews").alias("review_count"),
        (F.sum("rating_sum") / F.sum("rated")).alias("average_review_rating"),
        F.hll_sketch_estimate(F.hll_union_agg("readers")).alias("approx_readers"),
    ]


def period_results(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Review count, mean rating and estimated readers of every key over the
    days from ``first`` to ``last``, both included."""
    return daily.where(F.col("day").between(first, last)).groupBy("entity", "id").agg(*_measures())


def trailing_top(daily: DataFrame, lengths: tuple[int, ...] = LENGTHS, k: int = 10) -> DataFrame:
    """The ``k`` authors and books with most reviews in the last so many days,
    as of every day with a review.

    A key's trailing count only changes on a day with reviews and when that day
    leaves the period, so it is kept as stretches of days with one count.  Within
    a block of days, a key whose greatest count is below the least counts of ``k``
    others can't be on any list and is left out before days are ranked.
    """
    day = F.unix_date("day")
    steps = [F.struct(F.lit(n).alias("days"), (day + after).alias("start"), (F.col("reviews") * sign).alias("step"))
             for n in lengths for after, sign in ((0, 1), (n, -1))]
    changes = daily.where("entity != 'all'").select("entity", "id", F.explode(F.array(*steps)).alias("s")).select("entity", "id", "s.*")
    # these rows are many but pack well, so partitions merged by their packed size would be too large to sort
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changes = changes.repartition(tasks, "entity", "id", "days")
    changes = changes.groupBy("entity", "id", "days", "start").agg(F.sum("step").alias("step"))
    line = Window.partitionBy("entity", "id", "days").orderBy("start")
    flat = changes.withColumns({"count": F.sum("step").over(line), "stop": F.lead("start").over(line)}).where("count > 0")
    parts = flat.withColumn("block", F.explode(F.expr(f"sequence(start div {BLOCK}, (stop - 1) div {BLOCK})")))
    parts = parts.select(
        "entity", "id", "days", "block", "count",
        F.greatest("start", F.col("block") * BLOCK).alias("start"), F.least("stop", (F.col("block") + 1) * BLOCK).alias("stop"),
    )
    whole = F.sum(F.col("stop") - F.col("start")) == BLOCK
    bounds = parts.groupBy("entity", "days", "block", "id").agg(
        F.max("count").alias("most"), F.when(whole, F.min("count")).otherwise(0).alias("least")
    )
    ranked = Window.partitionBy("entity", "days", "block").orderBy(F.desc("least"))
    bar = bounds.withColumn("_n", F.row_number().over(ranked)).where(F.col("_n") <= k)
    bar = bar.groupBy("entity", "days", "block").agg(F.when(F.count("*") == k, F.min("least")).otherwise(0).alias("bar"))
    able = bounds.join(bar, ["entity", "days", "block"]).where("most >= bar").select("entity", "days", "block", "id")
    each = parts.join(able, ["entity", "days", "block", "id"], "left_semi")
    each = each.withColumn("last_day", F.explode(F.expr("transform(sequence(start, stop - 1), d -> date_from_unix_date(int(d)))")))
    days = daily.where("entity = 'all'").select(F.col("day").alias("last_day"))
    best = Window.partitionBy("entity", "last_day", "days").orderBy(F.desc("count"), "id")
    top = each.join(F.broadcast(days), "last_day", "left_semi").withColumn("position", F.row_number().over(best))
    return top.where(F.col("position") <= k).select("entity", "last_day", "days", "position", "id")


def trailing_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most reviewed authors and books of the last week, four weeks,
    quarter and year as of every day, with mean ratings and readers, from a
    written table of daily results."""
    work = run_dir(spark, "trailing_leaderboards")
    daily = stored(daily_results(upserted(spark, tables_dir, REVIEWS)), f"{work}/daily")
    top = stored(trailing_top(daily), f"{work}/top")
    own = daily.where("entity != 'all'").join(top, ["entity", "id"])
    own = own.where(F.expr("day <= last_day AND day > last_day - days"))
    return own.groupBy("entity", "last_day", "days", "position", "id").agg(*_measures())


def rating_shifts(reviews: DataFrame, least: int = 5) -> DataFrame:
    """Per book, the day that best divides its ratings into two groups of at
    least ``least`` with different means: the first whose score, the variance
    between the groups, is the greatest or as good as that."""
    rated = reviews.where(F.col("book_id").isNotNull() & F.col(VERSION_COL).isNotNull() & F.col("review_rating").between(0, 5))
    daily = rated.groupBy("book_id", F.to_date(VERSION_COL).alias("day")).agg(F.count("*").alias("n"), F.sum("review_rating").alias("s"))
    book = Window.partitionBy("book_id")
    before = book.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = daily.withColumns({"n1": F.sum("n").over(before), "s1": F.sum("s").over(before), "n": F.sum("n").over(book), "s": F.sum("s").over(book)})
    halves = sums.select("book_id", "day", "n1", (F.col("n") - F.col("n1")).alias("n2"), (F.col("s1") / F.col("n1")).alias("m1"),
                         ((F.col("s") - F.col("s1")) / (F.col("n") - F.col("n1"))).alias("m2"))
    scored = halves.where((F.col("n1") >= least) & (F.col("n2") >= least))
    scored = scored.withColumn("score", F.expr("n1 * n2 / (n1 + n2) * (m2 - m1) * (m2 - m1)"))
    near = scored.withColumn("best", F.max("score").over(book)).where("score >= best - 0.000001")
    return near.groupBy("book_id").agg(F.min(F.struct("day", "n1", "n2", "m1", "m2")).alias("d")).select(
        "book_id", F.col("d.day").alias("shift_day"), F.col("d.n1").alias("ratings_before"), F.col("d.n2").alias("ratings_after"),
        F.col("d.m1").alias("average_before"), F.col("d.m2").alias("average_after"),
    )


def book_rating_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each book the day from which its ratings changed most."""
    return rating_shifts(upserted(spark, tables_dir, REVIEWS))


BOOK_RATING_SHIFTS_SQL = f"""
WITH r AS (SELECT book_id, CAST(record_create_timestamp AS DATE) AS day, review_rating AS v FROM ({_sql.upsert(REVIEWS)}) u
           WHERE book_id IS NOT NULL AND record_create_timestamp IS NOT NULL AND review_rating BETWEEN 0 AND 5),
d AS (SELECT DISTINCT book_id, day FROM r),
h AS (SELECT d.book_id, d.day, count(*) FILTER (WHERE r.day < d.day) AS n1, count(*) FILTER (WHERE r.day >= d.day) AS n2,
             avg(v) FILTER (WHERE r.day < d.day) AS m1, avg(v) FILTER (WHERE r.day >= d.day) AS m2
      FROM d JOIN r USING (book_id) GROUP BY ALL),
s AS (SELECT *, n1 * n2 / (n1 + n2) * (m2 - m1) ** 2 AS score FROM h WHERE n1 >= 5 AND n2 >= 5)
SELECT book_id, day AS shift_day, n1 AS ratings_before, n2 AS ratings_after, m1 AS average_before, m2 AS average_after
FROM (SELECT *, max(score) OVER (PARTITION BY book_id) AS best FROM s)
WHERE score >= best - 0.000001 QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY day) = 1
"""

# all columns but the estimated readers, whose exact number it gives instead
TRAILING_LEADERBOARDS_SQL = f"""
WITH r AS (SELECT CAST(record_create_timestamp AS DATE) AS day, user_id, author_id, book_id,
                  CASE WHEN NOT isnan(review_rating) THEN review_rating END AS v
           FROM ({_sql.upsert(REVIEWS)}) u WHERE record_create_timestamp IS NOT NULL),
k AS (SELECT 'author' AS entity, author_id AS id, day, user_id, v FROM r WHERE author_id IS NOT NULL
      UNION ALL SELECT 'book', book_id, day, user_id, v FROM r WHERE book_id IS NOT NULL),
p AS (SELECT day AS last_day, CAST(unnest([{", ".join(map(str, LENGTHS))}]) AS INTEGER) AS days FROM (SELECT DISTINCT day FROM r)),
c AS (SELECT entity, last_day, days, id, count(*) AS review_count, avg(v) AS average_review_rating, count(DISTINCT user_id) AS readers
      FROM p JOIN k ON k.day <= last_day AND k.day > last_day - days GROUP BY ALL)
SELECT entity, last_day, days, CAST(row_number() OVER w AS INTEGER) AS position, id, review_count, average_review_rating, readers
FROM c WINDOW w AS (PARTITION BY entity, last_day, days ORDER BY review_count DESC, id) QUALIFY position <= 10
"""
