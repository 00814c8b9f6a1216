"""Layout jobs over the reviews warehouse: the CSV hand-off export, month
partitioning, and files that one book or day skips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.plans.clean import clean_reviews
from folio.plans.warehouse import upserted
from folio.schemas import REVIEWS, REVIEWS_SCHEMA, VERSION_COL
from folio.sources.clustered import file_ranges, write_clustered
from folio.sources.csv import export_csv, read_processed
from folio.sources.storage import read_by_month, write_by_month
from folio.sources.workdir import run_dir


def export_processed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reviews exported as a 10-part processed CSV folder (under a
    fresh folder of the shared directory) and read back with the
    warehouse reviews schema."""
    path = run_dir(spark, "export_processed_csv") + "/processed/reviews"
    export_csv(clean_reviews(spark, tables_dir), path)
    return read_processed(spark, path, REVIEWS_SCHEMA)


def partition_reviews_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews warehouse written partitioned by month of record time; rows
    per month folder, counted from the written table."""
    path = run_dir(spark, "partition_reviews_by_month") + "/reviews"
    write_by_month(upserted(spark, tables_dir, REVIEWS), path)
    return (
        read_by_month(spark, path, REVIEWS_SCHEMA)
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def cluster_reviews(spark: SparkSession, tables_dir: str, files: int = 64) -> DataFrame:
    """Reviews warehouse written in files that each cover few books and days,
    with the range of both in every file."""
    run = run_dir(spark, "cluster_reviews")
    reviews = upserted(spark, tables_dir, REVIEWS)
    write_clustered(reviews, f"{run}/reviews", "book_id", VERSION_COL, f"{run}/work", files)
    ranges = {"book_id": ("min_book_id", "max_book_id"), VERSION_COL: ("first_time", "last_time")}
    return file_ranges(spark, f"{run}/reviews", ranges)


# -- reference SQL (DuckDB) stating what each layout job returns ---------------


def _export_sql() -> str:
    from folio.plans import sqltext as _sql

    cols = [f"NULLIF({f.name}, '') AS {f.name}" if f.dataType.typeName() == "string" else f.name for f in REVIEWS.schema.fields]
    return f"SELECT {', '.join(cols)} FROM ({_sql.clean(REVIEWS)}) c"


def _by_month_sql() -> str:
    from folio.plans import sqltext as _sql

    return (
        f"SELECT strftime(record_create_timestamp, '%Y-%m') AS year_month, count(*) AS row_count "
        f"FROM ({_sql.upsert(REVIEWS)}) r GROUP BY 1"
    )


EXPORT_PROCESSED_CSV_SQL = _export_sql()
PARTITION_REVIEWS_BY_MONTH_SQL = _by_month_sql()
