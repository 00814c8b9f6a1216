"""Reading the input tables and describing landing files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.schemas import LANDING_COL, Entity


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def file_name(path: Column | str = LANDING_COL) -> Column:
    """The part of a landing path after the last '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]*)$", 1)


def drop_name(path: Column | str = LANDING_COL) -> Column:
    """The drop folder of a landing path: the segment between 'landing/' and
    the last '/'.  Drops sort by this text in arrival order."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"landing/(.*)/[^/]*$", 1)


def allowed(entity: Entity, path: Column | str = LANDING_COL) -> Column:
    """True for rows of the entity's allow-listed landing file (exact,
    case-sensitive file name)."""
    path = F.col(path) if isinstance(path, str) else path
    return path.endswith("/" + entity.file_name)


def read_feed(spark: SparkSession, tables_dir: str, entity: Entity, allowed_only: bool = True) -> DataFrame:
    """The entity's raw landing feed, by default only the rows of its
    allow-listed file."""
    df = read_table(spark, tables_dir, entity.feed_table)
    return df.where(allowed(entity)) if allowed_only else df


def read_store(spark: SparkSession, tables_dir: str, entity: Entity) -> DataFrame:
    """The entity's current warehouse table as it stands before a run."""
    return read_table(spark, tables_dir, entity.store_table).select(*entity.columns)
