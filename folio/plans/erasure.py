"""Forgetting readers who ask for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.quality import union_all
from folio.sources.warehouse import Warehouse
from folio.sources.workdir import stored

REVIEW_TABLES = ("review_feed", "review_store")
READER_TABLES = ("user_feed", "user_store")


def erase_readers(tables: Warehouse, readers: DataFrame, work: str) -> DataFrame:
    """Write feeds and stored tables anew without anything of ``readers`` (column
    ``user_id``), and return how many rows each of them lost in each table.

    A review is a reader's if any of its versions, in the feed or stored, names
    them; all its versions go, also those with no or another reader.  One that
    names two of them counts for both.  A row without review id goes if it names
    one.  A second run removes nothing.  Versions of the tables from earlier runs
    still hold the rows and have to be deleted as well.
    """
    readers = stored(readers.select("user_id").where("user_id IS NOT NULL").distinct(), f"{work}/readers")
    found = {t: tables.read(t) for t in (*REVIEW_TABLES, *READER_TABLES)}
    named = union_all([found[t].select("review_id", "user_id") for t in REVIEW_TABLES]).where("review_id IS NOT NULL")
    named = stored(named.join(readers, "user_id", "left_semi").distinct(), f"{work}/reviews")

    removed, kept = [], {}
    for name, rows in found.items():
        theirs = rows.select("user_id")
        left = rows
        if name in REVIEW_TABLES:
            removed.append(rows.select("review_id").join(named, "review_id").select(F.lit(name).alias("table_name"), "user_id"))
            theirs = rows.where("review_id IS NULL").select("user_id")
            left = rows.join(named.select("review_id").distinct(), "review_id", "left_anti")
        removed.append(theirs.join(readers, "user_id", "left_semi").select(F.lit(name).alias("table_name"), "user_id"))
        kept[name] = left.join(readers, "user_id", "left_anti").select(*rows.columns)
    receipts = union_all(removed).groupBy("table_name", "user_id").agg(F.count("*").alias("removed_rows"))
    receipts = stored(receipts, f"{work}/receipts")
    tables.write(kept)
    return receipts
