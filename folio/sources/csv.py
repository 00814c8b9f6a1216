"""CSV dialects, the processed CSV hand-off, and the staging load.

Spark's CSV writer trims white space and quotes empty strings by default;
both are switched off so that padding survives a round trip and an empty
string reads back as NULL, the same as a missing value.  Zone-less
timestamps need their own format option (``timestampNTZFormat``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV hand-off timestamp text: millisecond precision
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# landing feeds carry full microseconds
LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# On read, an unquoted empty field is a missing value and a quoted empty
# field ("") an empty string.  Spark maps a field equal to ``nullValue`` to
# NULL after parsing, so a sentinel that never occurs in data keeps the
# two apart.
READ_NULL_SENTINEL = "\u0000"


def write_options(
    escape: str = '"', timestamp_format: str = EXPORT_TIMESTAMP_FORMAT, keep_empty: bool = False
) -> dict[str, str]:
    """Writer options.  By default an empty string is written like a
    missing value and reads back as NULL; with ``keep_empty`` it is written
    as a quoted empty field and reads back as an empty string."""
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": escape,
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": timestamp_format,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "emptyValue": '""' if keep_empty else "",
        "nullValue": "",
        "compression": "none",
    }


def read_options(escape: str = '"', timestamp_format: str = EXPORT_TIMESTAMP_FORMAT, multiline: bool = True) -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": escape,
        "multiLine": str(multiline).lower(),
        "nullValue": READ_NULL_SENTINEL,
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": timestamp_format,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }


def export_csv(df: DataFrame, path: str, partitions: int = 10, escape: str = '"') -> None:
    """Write the processed CSV hand-off: ``partitions`` uncompressed part
    files with a header, comma separated, quotes doubled, timestamps as
    ``yyyy-MM-dd HH:mm:ss.SSS``; the target folder is replaced.  Rows are
    spread round-robin so the part files are of even size."""
    df.repartition(partitions).write.mode("overwrite").options(**write_options(escape)).csv(path)


def read_processed(spark: SparkSession, path: str, schema: T.StructType, escape: str = '"') -> DataFrame:
    """Read a processed CSV folder (only ``*.csv`` files) with a declared schema."""
    return (
        spark.read.schema(schema)
        .options(**read_options(escape), pathGlobFilter="*.csv", enforceSchema="false")
        .csv(path)
    )


def load_staging(spark: SparkSession, processed_dir: str, schema: T.StructType, staging_dir: str) -> DataFrame:
    """Replace a staging table with every ``*.csv`` part file of a processed
    folder, read with header and the warehouse schema.  Other files in the
    folder (markers, notes) are ignored and no row of an earlier load
    survives, so loading twice gives the same table."""
    read_processed(spark, processed_dir, schema).write.mode("overwrite").parquet(staging_dir)
    return spark.read.schema(schema).parquet(staging_dir)
