"""Cleaning jobs: latest version of each record from a landing feed.

Each feed may carry a record many times: edits with a later
``record_create_timestamp``, rows sent twice, and rows tied on time with
other values.  Cleaning reads only the entity's allow-listed landing file,
drops rows whose id or time is NULL, keeps every row at the id's latest
time (ties and exact repeats included), applies the entity's column
cleaners and cuts the time to whole milliseconds (the precision of the CSV
hand-off format).  Dates are parsed after deduplication, so a bad date in
a superseded row is harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import squeeze_spaces, truncate_to_millis
from folio.functions.dates import parse_feed_dates
from folio.operators import latest_per_key
from folio.plans import sqltext as _sql
from folio.schemas import AUTHORS, BOOKS, REVIEWS, USERS, VERSION_COL, Entity
from folio.sources.tables import read_feed


def latest_feed_rows(feed: DataFrame, entity: Entity, ties: str = "all") -> DataFrame:
    """Raw feed rows kept by cleaning, before any column is cleaned
    (``landing_file`` included)."""
    return latest_per_key(feed, entity.key, VERSION_COL, ties=ties)


def clean_columns(rows: DataFrame, entity: Entity, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the entity's column cleaners and return its warehouse columns
    (followed by the ``keep`` columns, passed through unchanged)."""
    rows = parse_feed_dates(rows, entity.feed_dates)
    out: list[Column] = []
    for f in entity.schema.fields:
        c = F.col(f.name)
        if f.name in entity.squeeze:
            c = squeeze_spaces(c)
        if f.name in entity.nan_to_null:
            c = F.when(~F.isnan(c), c)
        if f.name == VERSION_COL:
            c = truncate_to_millis(c)
        out.append(c.cast(f.dataType).alias(f.name))
    return rows.select(*out, *keep)


def clean_feed(feed: DataFrame, entity: Entity, ties: str = "all") -> DataFrame:
    """Latest version of every record of a feed, cleaned.  ``feed`` must
    already be limited to the allow-listed landing file."""
    return clean_columns(latest_feed_rows(feed, entity, ties), entity)


def observe_unparsed_dates(rows: DataFrame, entity: Entity, name: str = "unparsed_feed_dates") -> DataFrame:
    """Attach a named metric counting feed-date texts (not NULL) that give
    no date.  Spark reports it with the query's observed metrics (to query
    execution listeners and in the plan's metrics) when the job runs, so
    the count costs no extra pass."""
    staged = parse_feed_dates(rows, entity.feed_dates, suffix="_parsed")
    metrics = [
        F.count_if(F.col(c).isNotNull() & F.col(c + "_parsed").isNull()).alias(f"{c}_unparsed")
        for c in entity.feed_dates
    ]
    return staged.observe(name, *metrics).drop(*[c + "_parsed" for c in entity.feed_dates])


# -- named queries -----------------------------------------------------------


def clean_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each author; names trimmed with white-space runs made one space."""
    return clean_feed(read_feed(spark, tables_dir, AUTHORS), AUTHORS)


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each review with both feed dates parsed and NaN ratings made NULL.

    The number of date texts that did not parse is reported through the
    ``unparsed_feed_dates`` observation of the plan.
    """
    rows = observe_unparsed_dates(latest_feed_rows(read_feed(spark, tables_dir, REVIEWS), REVIEWS), REVIEWS)
    return clean_columns(rows, REVIEWS)


def clean_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each book."""
    return clean_feed(read_feed(spark, tables_dir, BOOKS), BOOKS)


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each user profile."""
    return clean_feed(read_feed(spark, tables_dir, USERS), USERS)


def latest_reviews_one_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As clean_reviews, but exactly one whole row per review id: tied rows
    are ordered by their remaining columns and the first is kept."""
    return clean_feed(read_feed(spark, tables_dir, REVIEWS), REVIEWS, ties="one")


# -- reference SQL (DuckDB) stating what each cleaning query returns ----------

CLEAN_AUTHORS_SQL = _sql.clean(AUTHORS)
CLEAN_REVIEWS_SQL = _sql.clean(REVIEWS)
CLEAN_BOOKS_SQL = _sql.clean(BOOKS)
CLEAN_USERS_SQL = _sql.clean(USERS)
