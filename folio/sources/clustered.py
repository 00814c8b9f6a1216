"""Tables laid out so that a filter on either of two columns skips most files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.sources.workdir import stored

_PLACES = 1 << 33  # monotonically_increasing_id counts this many rows per partition


def ranked(df: DataFrame, by: list[str], work: str) -> DataFrame:
    """``df`` with the place ``rank`` (from 0) of each row in the order of ``by``,
    which has to be unique.  Rows are sorted in ranges and numbered within them;
    only the ranges' sizes meet in one task."""
    numbered = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    numbered = stored(numbered, work).withColumn("_range", F.floor(F.col("_at") / _PLACES))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("_range").agg(F.count("*").alias("_n"))  # a row per range
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rank = F.col("_start") + F.col("_at") % _PLACES
    return numbered.join(F.broadcast(starts), "_range").select(*df.columns, rank.alias("rank"))


def _reached(starts: str, key: Column) -> Column:
    """How many of the array ``starts`` are at or before ``key``."""
    return F.size(F.filter(starts, lambda s: s <= key))


def write_clustered(df: DataFrame, path: str, first: str, second: str, work: str, files: int = 64) -> None:
    """Write ``df`` to ``path`` in ``files`` files of equal row counts.

    Rows are cut into slices by ``first``, and every slice into files by
    ``second``, so a value of either column lies in about the square root of all
    files.  Cuts are made at exact ranks of the two columns and the row's number,
    hence a value that fills many files is spread evenly over them.  NULLs come
    first.  With fewer rows than files, each row has its own file.
    """
    rows = stored(df.withColumn("_row", F.monotonically_increasing_id()), f"{work}/rows")
    n = rows.count()
    if n == 0:
        df.limit(0).write.parquet(path)
        return
    slices = max(1, round(math.sqrt(files)))
    most = math.ceil(files / slices)

    def file_of(rank: Column) -> Column:
        return F.call_function("div", rank * files, F.lit(n))

    def slice_of(rank: Column) -> Column:
        return F.call_function("div", file_of(rank), F.lit(most))

    def starting(part: Column) -> Column:
        return (F.col("rank") == 0) | (part(F.col("rank")) != part(F.col("rank") - 1))

    a, b = F.struct(F.col(first).alias("value"), "_row"), F.struct(F.col(second).alias("value"), "_row")
    by_first = ranked(rows.select(first, "_row"), [first, "_row"], f"{work}/first")
    slice_starts = stored(by_first.where(starting(slice_of)).agg(F.collect_list(a).alias("starts")), f"{work}/slices")
    sliced = rows.withColumn("_starts", slice_starts.scalar()).withColumn("_slice", _reached("_starts", a) - 1)

    by_second = ranked(sliced.select("_slice", second, "_row"), ["_slice", second, "_row"], f"{work}/second")
    per_slice = by_second.where(starting(file_of)).groupBy("_slice").agg(F.collect_list(b).alias("starts"))
    file_starts = stored(
        per_slice.agg(F.map_from_entries(F.collect_list(F.struct("_slice", "starts"))).alias("starts")), f"{work}/files"
    )
    file = F.col("_slice") * most + _reached("_starts", b) - 1
    placed = sliced.withColumn("_starts", file_starts.scalar()[F.col("_slice")]).withColumn("_file", file.cast("int"))
    placed = placed.select(*df.columns, "_file").repartitionById(slices * most, "_file")
    placed.sortWithinPartitions(first, second).select(*df.columns).write.parquet(path)


def file_ranges(spark: SparkSession, path: str, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """The files of a table with their ``row_count`` and, for each of
    ``columns``, its least and greatest value under the two names given."""
    ends = [f(c).alias(name) for c, names in columns.items() for f, name in zip((F.min, F.max), names)]
    rows = spark.read.parquet(path).select(F.col("_metadata.file_name").alias("file_name"), *columns)
    return rows.groupBy("file_name").agg(F.count("*").alias("row_count"), *ends)
