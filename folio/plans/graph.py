"""Reader-book graph jobs: communities of books joined by shared readers,
and book pairs read by many of the same readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.graph import bipartite_components, co_occurring_pairs
from folio.plans import sqltext as _sql
from folio.plans.warehouse import upserted
from folio.schemas import REVIEWS
from folio.sources.workdir import run_dir


def reader_links(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()).select("user_id", "book_id")


def book_components(reviews: DataFrame, work: str) -> DataFrame:
    """Per book: the smallest book id of its component and the number of
    books in the component.  ``work`` is a new folder for the tables between."""
    comp = bipartite_components(reader_links(reviews), "user_id", "book_id", work)
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_books"))
    return comp.join(sizes, on="component_id", how="inner").select("book_id", "component_id", "component_books")


def reader_book_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books grouped into communities connected through shared readers."""
    return book_components(upserted(spark, tables_dir, REVIEWS), run_dir(spark, "reader_book_components"))


def co_reviewed_book_pairs(
    spark: SparkSession, tables_dir: str, max_books: int = 500, min_common: int = 5
) -> DataFrame:
    """Pairs of books reviewed by at least five common readers, counting
    readers with at most 500 distinct books."""
    pairs = co_occurring_pairs(upserted(spark, tables_dir, REVIEWS), "user_id", "book_id", max_books, min_common)
    return pairs.select(
        F.col("item_a").alias("book_a"), F.col("item_b").alias("book_b"), F.col("common").alias("common_users")
    )


CO_REVIEWED_BOOK_PAIRS_SQL = f"""
WITH ub AS (SELECT DISTINCT user_id, book_id FROM ({_sql.upsert(REVIEWS)}) r
            WHERE user_id IS NOT NULL AND book_id IS NOT NULL),
el AS (SELECT user_id FROM ub GROUP BY user_id HAVING count(*) <= 500),
e AS (SELECT ub.* FROM ub JOIN el USING (user_id))
SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS common_users
FROM e a JOIN e b ON a.user_id = b.user_id AND a.book_id < b.book_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""
