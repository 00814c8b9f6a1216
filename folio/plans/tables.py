"""Jobs on whole tables: create them with declared types, join the warehouse
into one wide table, and list what an upsert changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.operators.quality import comparable_values, union_all
from folio.plans import sqltext as _sql
from folio.plans.marts import MART_SCHEMAS
from folio.plans.warehouse import as_table, cleaned, open_warehouse, upserted
from folio.schemas import AUTHORS, BOOKS, ENTITIES, REVIEWS, USERS, VERSION_COL
from folio.sources.tables import read_store
from folio.sources.warehouse import Warehouse
from folio.sources.workdir import run_dir, stored

COLUMN_LIST = "layer string, table_name string, position int, column_name string, column_type string, required boolean, row_count bigint"


def describe(layers: dict[str, tuple[Warehouse, list[str]]]) -> list[tuple]:
    """One row per column of every named table: where it stands, its type,
    whether it is the table's id, and the table's number of rows."""
    rows = []
    for layer, (tables, names) in layers.items():
        for name in names:
            table = tables.read(name)
            n = table.count()
            for i, f in enumerate(table.schema.fields):
                rows.append((layer, name, i + 1, f.name, f.dataType.simpleString(), i == 0, n))
    return rows


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create every staging, warehouse and mart table that doesn't exist yet,
    with declared types, and leave existing tables and their rows alone."""
    root = run_dir(spark, "create_tables")
    entities = {name: e.schema for name, e in ENTITIES.items()}
    layers = {
        "staging": (Warehouse(spark, f"{root}/staging"), entities),
        "warehouse": (open_warehouse(spark, tables_dir, f"{root}/warehouse"), entities),
        "analytics": (Warehouse(spark, f"{root}/analytics"), MART_SCHEMAS),
    }
    for tables, schemas in layers.values():
        tables.create_missing(schemas)
    return spark.createDataFrame(describe({n: (t, list(s)) for n, (t, s) in layers.items()}), COLUMN_LIST)


# -- one wide table ------------------------------------------------------------


def current_attributes(table: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the attributes of its latest row (a NULL
    time is earliest; among equals, the least attributes, NULL last)."""
    order = [F.col(VERSION_COL).desc_nulls_last(), *[F.col(a).asc_nulls_last() for a in attributes]]
    ranked = table.where(F.col(key).isNotNull()).select(
        key, *attributes, F.row_number().over(Window.partitionBy(key).orderBy(*order)).alias("_n")
    )
    return ranked.where(F.col("_n") == 1).drop("_n")


def widened(reviews: DataFrame, users: DataFrame, books: DataFrame, authors: DataFrame) -> DataFrame:
    """Every review row with its reader's, book's and author's attributes,
    NULL where they are unknown.  Attributes are first brought together for every
    combination of ids, so that the reviews' texts are shuffled once only."""
    keys = ["user_id", "book_id", "author_id"]
    known = (
        reviews.select(*keys).distinct()
        .join(current_attributes(users, "user_id", ["user_display_name", "location"]), "user_id", "left")
        .join(current_attributes(books, "book_id", ["title", "publisher", "publication_year"]), "book_id", "left")
        .join(current_attributes(authors, "author_id", ["name"]).withColumnRenamed("name", "author_name"), "author_id", "left")
        .withColumnsRenamed({k: f"_{k}" for k in keys})
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return reviews.join(known, same, "left").select(
        *REVIEWS.columns, "user_display_name", "location", "title", "publisher", "publication_year", "author_name"
    )


def reviews_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per review with its reader, book and author attributes,
    written as a table, so that dashboards need no joins."""
    reviews, users, books, authors = (upserted(spark, tables_dir, e) for e in (REVIEWS, USERS, BOOKS, AUTHORS))
    return as_table(spark, "reviews_wide", widened(reviews, users, books, authors))


# -- changes ---------------------------------------------------------------------


def changes(before: DataFrame, batch: DataFrame, key: str, work: str) -> DataFrame:
    """What upserting ``batch`` into ``before`` changes, one row per id whose
    rows differ: ``change`` (inserted or updated), the numbers of old and new
    rows, and for updates the columns whose values differ, in table order.

    Rows are compared whole and with their repeats.  They are reduced to
    distinct rows with counts first, written under ``work``; columns are then
    compared value by value, so that no id's rows have to meet in one task.
    """
    fields = batch.schema.fields

    def counted(rows: DataFrame, old: int) -> DataFrame:
        return rows.select(F.col(key).alias("id"), comparable_values(rows).alias("values"), F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    replaced = before.join(batch.select(key), key, "left_semi")
    both = counted(replaced, 1).unionByName(counted(batch, 0))
    rows = stored(both.groupBy("id", "values").agg(F.sum("old").alias("old"), F.sum("new").alias("new")), work)
    per_id = (
        rows.groupBy("id")
        .agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"), F.bool_or(F.col("old") != F.col("new")).alias("_differs"))
        .where("_differs")
    )
    columns = (
        rows.select("id", "old", "new", F.posexplode("values").alias("_column", "_value"))
        .groupBy("id", "_column", "_value")
        .agg((F.sum("old") > 0).alias("_old"), (F.sum("new") > 0).alias("_new"))
        .where(F.col("_old") != F.col("_new"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("_column")).alias("_columns"))
    )
    names = F.array(*[F.lit(f.name) for f in fields])
    changed = F.coalesce(F.transform("_columns", lambda i: F.get(names, i)), F.array().cast("array<string>"))
    return per_id.join(columns, "id", "left").select(
        "id",
        F.when(F.col("old_rows") == 0, "inserted").otherwise("updated").alias("change"),
        "old_rows",
        "new_rows",
        F.when(F.col("old_rows") > 0, changed).alias("changed_columns"),
    )


def warehouse_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What this run's upsert changes in the four warehouse tables, id by id,
    so that downstream copies can follow without a full reload."""
    work = run_dir(spark, "warehouse_changes")
    parts = []
    for name, e in ENTITIES.items():
        batch = stored(cleaned(spark, tables_dir, e).select(*e.columns), f"{work}/{name}/batch")
        found = changes(read_store(spark, tables_dir, e).select(*e.columns), batch, e.key, f"{work}/{name}/rows")
        parts.append(found.select(F.lit(name).alias("table_name"), "*"))
    return union_all(parts)


# -- reference SQL (DuckDB) stating what the query returns ---------------------


def _current_sql(entity, attributes: list[str]) -> str:
    order = ", ".join(f"{a} ASC NULLS LAST" for a in attributes)
    return f"""(SELECT {entity.key}, {", ".join(attributes)} FROM ({_sql.upsert(entity)}) t
      QUALIFY row_number() OVER (PARTITION BY {entity.key} ORDER BY record_create_timestamp DESC NULLS LAST, {order}) = 1)"""


REVIEWS_WIDE_SQL = f"""
SELECT r.*, u.user_display_name, u.location, b.title, b.publisher, b.publication_year, a.name AS author_name
FROM ({_sql.upsert(REVIEWS)}) r
LEFT JOIN {_current_sql(USERS, ["user_display_name", "location"])} u ON r.user_id = u.user_id
LEFT JOIN {_current_sql(BOOKS, ["title", "publisher", "publication_year"])} b ON r.book_id = b.book_id
LEFT JOIN {_current_sql(AUTHORS, ["name"])} a ON r.author_id = a.author_id
"""
