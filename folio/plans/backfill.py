"""The six marts for every calendar month at once, added to the mart tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import top_k_per_group
from folio.operators.quality import union_all
from folio.plans.marts import AUTHOR_ATTRS, BOOK_ATTRS, DEFAULT_K, MART_SCHEMAS
from folio.plans.warehouse import upserted
from folio.schemas import AUTHORS, BOOKS, REVIEWS, VERSION_COL
from folio.sources.warehouse import Warehouse
from folio.sources.workdir import run_dir, stored


def monthly_marts(reviews: DataFrame, authors: DataFrame, books: DataFrame, k: int = DEFAULT_K) -> dict[str, DataFrame]:
    """The six marts with a ``month`` column, each month ranked on its own.
    All months are ranked in one pass: keys are counted per month, and only
    the ``k`` best of each month are joined to their attributes."""
    rating = F.when(~F.isnan("review_rating"), F.col("review_rating"))
    dated = reviews.where(F.col(VERSION_COL).isNotNull()).withColumn("month", F.date_format(VERSION_COL, "yyyy-MM"))

    def board(table: DataFrame, key: str, metric: str, measure: Column, attributes: list[str]) -> DataFrame:
        scores = dated.groupBy("month", key).agg(measure.alias(metric))
        best = top_k_per_group(scores, "month", key, metric, k)
        return best.join(table.select(key, *attributes), key).select("month", key, metric, *attributes)

    def best(by_rating: DataFrame, by_count: DataFrame, key: str) -> DataFrame:
        return by_rating.join(by_count.select("month", key, "review_count"), ["month", key])

    count, mean = F.count("review_id"), F.avg(rating)
    ac = board(authors, "author_id", "review_count", count, AUTHOR_ATTRS)
    ar = board(authors, "author_id", "average_review_rating", mean, AUTHOR_ATTRS)
    bc = board(books, "book_id", "review_count", count, BOOK_ATTRS)
    br = board(books, "book_id", "average_reviews_rating", mean, BOOK_ATTRS)
    marts = {
        "popular_authors_review_count": ac,
        "popular_authors_average_rating": ar,
        "best_authors": best(ar, ac, "author_id"),
        "popular_books_review_count": bc,
        "popular_books_average_rating": br,
        "best_books": best(br, bc, "book_id"),
    }
    return {name: df.select("month", *MART_SCHEMAS[name].names) for name, df in marts.items()}


def append_months(months: dict[str, DataFrame], tables: Warehouse, work: str) -> DataFrame:
    """Add the monthly marts to the mart tables, made where they are missing,
    and return one row per row added.  Months built before are replaced, and
    the files of all other months stay as they are."""
    tables.create_missing(MART_SCHEMAS)
    added = {name: stored(df, f"{work}/{name}") for name, df in months.items()}
    built = union_all([df.select("month") for df in added.values()]).distinct()
    tables.replace_months(added, [r.month for r in built.collect()])

    def summary(name: str, df: DataFrame) -> DataFrame:
        def metric(*names: str) -> Column:
            found = [n for n in names if n in df.columns]
            return F.col(found[0]) if found else F.lit(None)

        return df.select(
            "month",
            F.lit(name).alias("mart_name"),
            F.col(MART_SCHEMAS[name].names[0]).alias("id"),
            metric("review_count").cast("bigint").alias("review_count"),
            metric("average_review_rating", "average_reviews_rating").cast("double").alias("average_review_rating"),
            VERSION_COL,
        )

    return union_all([summary(name, df) for name, df in added.items()])


def marts_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the six marts for every calendar month and add each month's rows
    to the mart tables, keeping those of other months."""
    work = run_dir(spark, "marts_backfill")
    narrow = upserted(spark, tables_dir, REVIEWS).select("review_id", "author_id", "book_id", "review_rating", VERSION_COL)
    months = monthly_marts(
        stored(narrow, f"{work}/reviews"), upserted(spark, tables_dir, AUTHORS), upserted(spark, tables_dir, BOOKS)
    )
    return append_months(months, Warehouse(spark, f"{work}/marts"), f"{work}/added")
