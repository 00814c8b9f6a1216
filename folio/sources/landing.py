"""Reading landing drops.

Feeds land as CSV files in dated drop folders,
``<landing>/<drop>/<file name>``.  Only the entity's allow-listed file
name (exact, case-sensitive) is read; files of any other name in a drop are
left alone.  Files are read with the declared raw schema; the header must
match it, so a file with other columns fails the read instead of loading
shifted values.  Records that do not fit keep NULL in the fields that do
not parse and are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.schemas import LANDING_COL, Entity
from folio.sources.csv import LANDING_TIMESTAMP_FORMAT, read_options

CORRUPT = "_corrupt_record"


def landing_path(path: Column | str = "_metadata.file_path") -> Column:
    """``landing/<drop>/<file>`` from a full file path (the last two segments)."""
    path = F.col(path) if isinstance(path, str) else path
    return F.concat(F.lit("landing/"), F.substring_index(path, "/", -2))


def landing_glob(landing_root: str, entity: Entity) -> str:
    return f"{landing_root.rstrip('/')}/*/{entity.file_name}"


def _malformed(fields: list[T.StructField]) -> list[Column]:
    """The count of malformed records, with a digest of all fields: Spark only
    checks the fields that a query uses."""
    every = F.max(F.hash(*[f.name for f in fields]))
    return [F.count_if(F.col(CORRUPT).isNotNull()).alias("malformed_records"), every.alias("digest")]


def read_landing(spark: SparkSession, landing_root: str, entity: Entity, metric: str = "landing_malformed") -> DataFrame:
    """The entity's allow-listed landing files as raw feed rows, with
    ``landing_file`` taken from each file's path.

    The number of records that did not fit the schema is reported as the
    named observed metric ``metric`` (``malformed_records``) of whatever job
    reads the frame.
    """
    fields = [f for f in entity.raw.fields if f.name != LANDING_COL]
    schema = T.StructType(fields + [T.StructField(CORRUPT, T.StringType(), True)])
    df = (
        spark.read.schema(schema)
        .options(
            **read_options(entity.escape, LANDING_TIMESTAMP_FORMAT, entity.multiline),
            enforceSchema="false",
            columnNameOfCorruptRecord=CORRUPT,
        )
        .csv(landing_glob(landing_root, entity))
    )
    df = df.select(*[f.name for f in fields], CORRUPT, landing_path().alias(LANDING_COL))
    df = df.observe(metric, *_malformed(fields))
    return df.drop(CORRUPT)


def read_records(spark: SparkSession, landing_root: str, entity: Entity) -> DataFrame | None:
    """All records of the entity's allow-listed landing files, with
    ``landing_file`` and, where a record doesn't fit the declared schema, its
    whole text in :data:`CORRUPT`.  None if there is no such file."""
    glob = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_glob(landing_root, entity))
    if not glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(glob):
        return None
    fields = [f for f in entity.raw.fields if f.name != LANDING_COL]
    options = read_options(entity.escape, LANDING_TIMESTAMP_FORMAT, entity.multiline)
    rows = spark.read.schema(T.StructType([*fields, T.StructField(CORRUPT, T.StringType())])).options(
        **options, enforceSchema="false", columnNameOfCorruptRecord=CORRUPT
    ).csv(landing_glob(landing_root, entity))
    return rows.select(*[f.name for f in fields], CORRUPT, landing_path().alias(LANDING_COL))


def malformed_records(spark: SparkSession, landing_root: str, entity: Entity) -> int:
    """Count the landing records that do not fit the declared schema (a
    separate pass, for audits)."""
    fields = [f for f in entity.raw.fields if f.name != LANDING_COL]
    schema = T.StructType(fields + [T.StructField(CORRUPT, T.StringType(), True)])
    df = (
        spark.read.schema(schema)
        .options(
            **read_options(entity.escape, LANDING_TIMESTAMP_FORMAT, entity.multiline),
            enforceSchema="false",
            columnNameOfCorruptRecord=CORRUPT,
        )
        .csv(landing_glob(landing_root, entity))
    )
    return df.agg(*_malformed(fields)).first()[0]


def read_landing_text(spark: SparkSession, landing_root: str, entity: Entity) -> DataFrame:
    """The entity's allow-listed landing files with the columns that their
    headers name, all as text.  Files whose headers differ fail the read."""
    options = read_options(entity.escape, LANDING_TIMESTAMP_FORMAT, entity.multiline)
    return spark.read.options(**options, enforceSchema="false").csv(landing_glob(landing_root, entity))
