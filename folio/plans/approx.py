"""Approximate and sampled views of the reviews warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters, stratified_sample
from folio.plans.warehouse import upserted
from folio.schemas import REVIEWS


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upserted(spark, tables_dir, REVIEWS)


def approx_distinct_reviewers_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct readers per book, with a bounded HLL sketch per book."""
    return approx_distinct(_reviews(spark, tables_dir), "book_id", "user_id", lg_k=12, alias="approx_users")


def approx_rating_quantiles_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating per author, from a KLL sketch per author."""
    q = approx_quantiles(
        _reviews(spark, tables_dir), "author_id", "review_rating", {"median_rating": 0.5, "p90_rating": 0.9}
    )
    return q.select("author_id", F.col("_n").cast("bigint").alias("rated_count"), "median_rating", "p90_rating")


def approx_heavy_hitter_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books drawing at least one percent of all reviews, found in one pass with small memory."""
    return heavy_hitters(_reviews(spark, tables_dir), "book_id", share=0.01, error=0.0005)


SAMPLE_COLUMNS = ["review_id", "author_id", "book_id", "review_rating", "record_create_timestamp"]


def sample_reviews_by_author(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """One-percent sample of reviews within every author stratum (NULL is a
    stratum), reproducible for a given seed."""
    r = _reviews(spark, tables_dir).select(*SAMPLE_COLUMNS)
    return stratified_sample(r, "author_id", fraction, seed)
