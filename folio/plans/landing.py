"""Landing CSV files to warehouse tables in one run, with malformed records kept
in a table of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.plans.warehouse import refresh_warehouse
from folio.schemas import ENTITIES, VERSION_COL, Entity
from folio.sources.landing import CORRUPT, read_records
from folio.sources.warehouse import Warehouse
from folio.sources.workdir import stored


def malformed(records: DataFrame, entity: Entity) -> DataFrame:
    """The malformed ones of an entity's landing ``records``: ``table_name``,
    ``landing_file``, ``reason`` ('field_count' if the record has more or fewer
    fields than the feed has columns, else 'bad_value') and ``record_text``, the
    record as it stands in its file."""
    # without its quoted parts, a record has one comma between two fields
    quoted = r'"[^"]*"' if entity.escape == '"' else r'"(?:[^"\\]|\\.)*"'
    commas = F.regexp_count(F.regexp_replace(CORRUPT, f"(?s){quoted}", ""), F.lit(","))
    n_columns = len(records.columns) - 2  # without the file's name and the record's text
    return records.where(F.col(CORRUPT).isNotNull()).select(
        F.lit(entity.feed_table).alias("table_name"),
        "landing_file",
        F.when(commas + 1 != n_columns, "field_count").otherwise("bad_value").alias("reason"),
        F.col(CORRUPT).alias("record_text"),
    )


def read_feeds(spark: SparkSession, landing: dict[str, str], work: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Good rows per entity and all malformed records of the landing folders
    ``landing`` (by entity name).  Files are read once, into tables under
    ``work``; the malformed records are written to ``<work>/quarantine``.  An
    entity without any allow-listed file has no rows here."""
    feeds, quarantine = {}, None
    for name, root in landing.items():
        records = read_records(spark, root, ENTITIES[name])
        if records is None:
            continue
        records = stored(records, f"{work}/records/{name}")
        feeds[name] = records.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
        bad = malformed(records, ENTITIES[name])
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
    if quarantine is None:
        kinds = "table_name string, landing_file string, reason string, record_text string"
        quarantine = spark.createDataFrame([], kinds)
    return feeds, stored(quarantine, f"{work}/quarantine")


def landing_to_warehouse(spark: SparkSession, landing: dict[str, str], warehouse: Warehouse, work: str) -> DataFrame:
    """Upsert the landing files into the warehouse and return every row's table,
    id and time.

    Malformed records are set aside (see :func:`read_feeds`), so that an older
    good version of an id can be its latest.  An entity without allow-listed
    files keeps its table.  The same files give the same tables again.
    """
    feeds, _ = read_feeds(spark, landing, work)
    refresh_warehouse(spark, feeds, warehouse)
    tables = [
        warehouse.read(name).select(F.lit(name).alias("table_name"), F.col(e.key).alias("id"), VERSION_COL)
        for name, e in ENTITIES.items()
    ]
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    return rows
