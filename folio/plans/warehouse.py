"""Warehouse jobs: upsert each run's cleaned batch into the current-state
tables, and refresh all four tables from the landing feeds in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.operators.upsert import newer_only, upsert
from folio.plans import sqltext as _sql
from folio.plans.clean import clean_feed
from folio.schemas import AUTHORS, BOOKS, ENTITIES, REVIEWS, USERS, VERSION_COL, Entity
from folio.sources.tables import allowed, read_feed, read_store, read_table
from folio.sources.warehouse import Warehouse
from folio.sources.workdir import run_dir, stored


def cleaned(spark: SparkSession, tables_dir: str, entity: Entity) -> DataFrame:
    """This run's cleaned batch of ``entity``."""
    return clean_feed(read_feed(spark, tables_dir, entity), entity)


def upserted(spark: SparkSession, tables_dir: str, entity: Entity) -> DataFrame:
    """The entity's warehouse table after upserting this run's batch into
    the stored table."""
    feed = read_feed(spark, tables_dir, entity)
    ids = feed.where(F.col(VERSION_COL).isNotNull())  # the ids that survive cleaning
    return upsert(read_store(spark, tables_dir, entity), clean_feed(feed, entity), entity.key, entity.columns, ids)


def known_ids(spark: SparkSession, tables_dir: str, entity: Entity) -> DataFrame:
    """The ids in the entity's warehouse table after this run's upsert: those
    stored and those incoming, found without cleaning the batch."""
    feed = read_feed(spark, tables_dir, entity).where(F.col(VERSION_COL).isNotNull())
    ids = read_store(spark, tables_dir, entity).select(entity.key).union(feed.select(entity.key))
    return ids.where(F.col(entity.key).isNotNull()).distinct()


def as_table(spark: SparkSession, name: str, df: DataFrame, required: str | None = None) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` in a fresh warehouse
    folder and read it back.  A NULL in column ``required`` fails the write."""
    warehouse = Warehouse(spark, run_dir(spark, name))
    warehouse.write({name: df}, {name: required} if required else None)
    return warehouse.read(name)


def _upsert_table(spark: SparkSession, entity: Entity, stored_rows: DataFrame, batch: DataFrame, run: str) -> DataFrame:
    tables = Warehouse(spark, f"{run}/warehouse", {entity.name: stored_rows})
    tables.upsert({entity.name: batch}, {entity.name: entity.key})
    return tables.read(entity.name)


def _upsert_feed(spark: SparkSession, tables_dir: str, entity: Entity) -> DataFrame:
    run = run_dir(spark, entity.name)
    batch = stored(cleaned(spark, tables_dir, entity).select(entity.columns), f"{run}/batch")
    return _upsert_table(spark, entity, read_store(spark, tables_dir, entity), batch, run)


def warehouse_state(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All four warehouse tables after this run's upserts, by entity name."""
    return {name: upserted(spark, tables_dir, e) for name, e in ENTITIES.items()}


# -- named queries -----------------------------------------------------------


def upsert_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors warehouse after replacing every stored row of an incoming author id."""
    return _upsert_feed(spark, tables_dir, AUTHORS)


def upsert_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews warehouse after replacing every stored row of an incoming review id."""
    return _upsert_feed(spark, tables_dir, REVIEWS)


def upsert_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books warehouse after replacing every stored row of an incoming book id."""
    return _upsert_feed(spark, tables_dir, BOOKS)


def upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users warehouse after replacing every stored row of an incoming user id."""
    return _upsert_feed(spark, tables_dir, USERS)


def upsert_reviews_newer_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews upsert in which an older incoming version never replaces a newer stored one."""
    run, rows = run_dir(spark, REVIEWS.name), read_store(spark, tables_dir, REVIEWS)
    batch = stored(cleaned(spark, tables_dir, REVIEWS).select(REVIEWS.columns), f"{run}/batch")
    accepted = stored(newer_only(rows, batch, REVIEWS.key, VERSION_COL).select(REVIEWS.columns), f"{run}/accepted")
    return _upsert_table(spark, REVIEWS, rows, accepted, run)


# -- the refresh job -----------------------------------------------------------

REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("batch_rows", T.LongType()),
        T.StructField("kept_rows", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("null_key_rows", T.LongType()),
    ]
)


def refresh_warehouse(
    spark: SparkSession, feeds: dict[str, DataFrame], warehouse: Warehouse
) -> list[tuple[str, int, int, int, int]]:
    """Clean each entity's allow-listed feed rows and upsert them into the
    warehouse; a table that already exists has only the buckets replaced that
    hold incoming ids.

    ``feeds`` maps entity names to their raw feeds (all landing files); an
    entity whose feed has no allow-listed row keeps its table contents.
    Each cleaned batch is first written as a staging table (computed once,
    then read by the upsert); every write refuses NULL keys inside the
    write job itself.  Row counts come from the written Parquet footers.
    Rerunning on the same landing area gives the same tables, because the
    upsert is idempotent, and so mends a run that failed halfway.
    """
    staging = Warehouse(spark, warehouse.root + "/_staging_batches")
    batches = {
        name: clean_feed(feeds[name].where(allowed(e)), e).select(*e.columns)
        for name, e in ENTITIES.items()
        if name in feeds
    }
    staged = staging.write(batches, required={name: ENTITIES[name].key for name in batches})
    keys = {name: ENTITIES[name].key for name in staged}
    written = {name: spark.read.schema(ENTITIES[name].schema).parquet(path) for name, path in staged.items()}
    published = warehouse.upsert(written, keys)
    report = []
    for name in staged:
        b = written[name].count()
        n = spark.read.parquet(published[name]).count()
        report.append((name, b, n - b, n, 0))
    return report


def open_warehouse(spark: SparkSession, tables_dir: str, root: str) -> Warehouse:
    """A warehouse at ``root`` seeded with the stored tables of ``tables_dir``."""
    seeds = {name: read_store(spark, tables_dir, e) for name, e in ENTITIES.items()}
    return Warehouse(spark, root, seeds=seeds)


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh all four warehouse tables from the landing feeds in one run,
    writing them under a fresh folder of the shared directory, and report
    per-table counts (batch rows, kept rows, rows written, NULL keys)."""
    wh = open_warehouse(spark, tables_dir, run_dir(spark, "warehouse_refresh") + "/warehouse")
    feeds = {name: read_table(spark, tables_dir, e.feed_table) for name, e in ENTITIES.items()}
    report = refresh_warehouse(spark, feeds, wh)
    return spark.createDataFrame(report, REFRESH_SCHEMA)


# -- reference SQL (DuckDB) stating what each upsert query returns ------------

UPSERT_AUTHORS_SQL = _sql.upsert(AUTHORS)
UPSERT_REVIEWS_SQL = _sql.upsert(REVIEWS)
UPSERT_BOOKS_SQL = _sql.upsert(BOOKS)
UPSERT_USERS_SQL = _sql.upsert(USERS)

UPSERT_REVIEWS_NEWER_ONLY_SQL = f"""
WITH b AS ({_sql.clean(REVIEWS)}),
st AS (SELECT review_id, max(record_create_timestamp) AS t FROM review_store GROUP BY review_id),
bi AS (SELECT review_id, max(record_create_timestamp) AS s FROM b GROUP BY review_id),
stored_wins AS (SELECT bi.review_id FROM bi JOIN st ON bi.review_id = st.review_id WHERE bi.s < st.t),
acc AS (SELECT * FROM b WHERE review_id NOT IN (SELECT review_id FROM stored_wins))
SELECT {", ".join(REVIEWS.columns)} FROM review_store s
WHERE NOT EXISTS (SELECT 1 FROM acc WHERE acc.review_id = s.review_id)
UNION ALL SELECT {", ".join(REVIEWS.columns)} FROM acc
"""
