"""End-to-end runs: marts from the warehouse, and landing feeds to
warehouse to marts, gated by quality checks before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from folio.operators.quality import QualityCheckFailed, require, row_counts
from folio.operators.topk import in_period
from folio.plans import marts as M
from folio.plans.warehouse import open_warehouse, refresh_warehouse, warehouse_state
from folio.schemas import ENTITIES
from folio.sources.tables import read_table
from folio.sources.warehouse import Warehouse
from folio.sources.workdir import run_dir

PERIOD_COLUMNS = ["review_id", "author_id", "book_id", "review_rating", "record_create_timestamp"]


def _write_counted(store: Warehouse, frames: dict[str, DataFrame]) -> dict[str, int]:
    """Publish the frames and count the rows written (from Parquet footers)."""
    published = store.write(frames)
    return {name: store.spark.read.parquet(path).count() for name, path in published.items()}


def refresh_marts(
    warehouse: dict[str, DataFrame],
    marts_store: Warehouse,
    start=M.DEFAULT_START,
    end=M.DEFAULT_END,
    k: int = M.DEFAULT_K,
) -> dict[str, int]:
    """Build and write the six marts for one period.

    1. Gate: every warehouse table must hold a row (nothing is written otherwise).
    2. The period's reviews, projected to the five columns the marts use,
       are checkpointed once to the shared folder, so the four leaderboards
       read a small table instead of recomputing the warehouse.
    3. The four leaderboards are written (each replaces its earlier
       version), then the two overlap marts are derived from the written
       leaderboards of this run.
    4. Gate: each leaderboard must hold a row.

    Returns rows written per mart.
    """
    require(row_counts(warehouse), "quality_warehouse")
    period = in_period(warehouse["reviews"], "record_create_timestamp", start, end).select(*PERIOD_COLUMNS)
    period = period.checkpoint(eager=True)
    authors, books = warehouse["authors"], warehouse["books"]
    boards = {
        "popular_authors_review_count": M.authors_by_count(period, authors, start, end, k),
        "popular_authors_average_rating": M.authors_by_rating(period, authors, start, end, k),
        "popular_books_review_count": M.books_by_count(period, books, start, end, k),
        "popular_books_average_rating": M.books_by_rating(period, books, start, end, k),
    }
    counts = _write_counted(marts_store, boards)
    read = marts_store.read
    overlaps = {
        "best_authors": M.best_of(read("popular_authors_average_rating"), read("popular_authors_review_count"), "authors"),
        "best_books": M.best_of(read("popular_books_average_rating"), read("popular_books_review_count"), "books"),
    }
    counts.update(_write_counted(marts_store, overlaps))
    report = [(name, counts[name], counts[name] > 0) for name in M.LEADERBOARDS]
    failed = [name for name, _, ok in report if not ok]
    if failed:
        raise QualityCheckFailed("quality_marts", failed)
    return {name: counts[name] for name in M.MART_NAMES}


MART_COUNTS_SCHEMA = T.StructType([T.StructField("mart_name", T.StringType()), T.StructField("row_count", T.LongType())])
TABLE_COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def marts_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the six marts of the default period from this run's warehouse
    tables, gated before and after, writing them under a fresh folder of
    the shared directory; report rows per mart."""
    store = Warehouse(spark, run_dir(spark, "marts_refresh") + "/marts")
    counts = refresh_marts(warehouse_state(spark, tables_dir), store)
    return spark.createDataFrame(list(counts.items()), MART_COUNTS_SCHEMA)


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing feeds to upserted warehouse to checked marts, in that order:
    the four warehouse tables are written first, then the marts are built
    from the written tables.  Reports rows written per table."""
    root = run_dir(spark, "refresh_all")
    wh = open_warehouse(spark, tables_dir, root + "/warehouse")
    feeds = {name: read_table(spark, tables_dir, e.feed_table) for name, e in ENTITIES.items()}
    report = refresh_warehouse(spark, feeds, wh)
    written = {name: wh.read(name) for name in ENTITIES}
    mart_counts = refresh_marts(written, Warehouse(spark, root + "/marts"))
    rows = [(name, rows_written) for name, _, _, rows_written, _ in report] + list(mart_counts.items())
    return spark.createDataFrame(rows, TABLE_COUNTS_SCHEMA)
