"""The landing drop stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.schemas import LANDING_COL, Entity
from folio.sources.csv import LANDING_TIMESTAMP_FORMAT, read_options
from folio.sources.landing import landing_glob, landing_path


def drop_stream(spark: SparkSession, landing_root: str, entity: Entity, drops_per_batch: int = 1) -> DataFrame:
    """Stream of the entity's raw feed rows, read from the allow-listed file
    of each drop folder under ``landing_root``.

    The file source takes new files in order of arrival (modification
    time) and, with ``drops_per_batch`` = 1, puts exactly one drop in each
    micro-batch.  Files of any age count: a late drop may keep its original
    time.  The header must match the declared raw schema, whichever columns are used.
    """
    fields = [f for f in entity.raw.fields if f.name != LANDING_COL]
    schema = T.StructType(fields)
    return (
        spark.readStream.schema(schema)
        .options(**read_options(entity.escape, LANDING_TIMESTAMP_FORMAT, entity.multiline), enforceSchema="false")
        .option("columnPruning", "false")  # with it, only the headers of used columns are checked
        .option("maxFilesPerTrigger", drops_per_batch)
        .option("maxFileAge", "36500d")  # by default files a week older than the newest are skipped
        .csv(landing_glob(landing_root, entity))
        .select(*[f.name for f in fields], landing_path(F.col("_metadata.file_path")).alias(LANDING_COL))
    )
