"""Stateful jobs over the landing drop stream.

Every job is a ``foreachBatch`` sink over :func:`drop_stream` that writes what
a drop adds under the micro-batch's id, so that a replayed batch changes
nothing.  ``run`` drives the query until every drop present has been processed
(``availableNow``) or, with a processing interval, keeps polling for new drops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.plans.clean import clean_columns
from folio.schemas import VERSION_COL, Entity
from folio.sources.tables import allowed, drop_name
from folio.streaming.drops import drop_stream
from folio.streaming.state import EpochTable, EpochView, MergedTable

ORDER = "_order"


def run(stream: DataFrame, handler, checkpoint: str, interval: str | None = None) -> None:
    """Run ``handler(batch_df, batch_id)`` over the stream.  Without an
    interval the query processes every drop available now and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    query = writer.start()
    if interval is None:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def _keep_drops(
    spark: SparkSession, landing_root: str, entity: Entity, order, table: MergedTable, checkpoint: str, interval: str | None
) -> MergedTable:
    """Clean the rows of each drop once and add the columns of ``table`` to it."""
    rows = drop_stream(spark, landing_root, entity)
    rows = rows.where(allowed(entity) & F.col(entity.key).isNotNull() & F.col(VERSION_COL).isNotNull())
    cleaned = clean_columns(rows.withColumn(ORDER, order), entity, keep=(ORDER,)).select(table.columns)
    run(cleaned, lambda batch, epoch: table.write(epoch, batch), checkpoint, interval)
    return table


def stream_upsert(
    spark: SparkSession,
    landing_root: str,
    entity: Entity,
    initial: DataFrame,
    state_root: str,
    checkpoint: str,
    interval: str | None = None,
) -> MergedTable:
    """Upsert each drop into the entity's table: an id has the latest rows of
    the last drop, by name, that holds it, and its stored rows if none does.  A
    drop with an older version still replaces the rows of its ids (type-1
    upsert); the order in which files arrive makes no difference."""
    # drop names and times sort as text; the least character between them keeps a name before longer ones
    order = F.concat_ws("\0", drop_name(), F.col(VERSION_COL).cast("string"))
    stored = initial.select(*entity.columns, F.lit("").alias(ORDER))
    table = MergedTable(spark, state_root, entity.key, ORDER, stored)
    return _keep_drops(spark, landing_root, entity, order, table, checkpoint, interval)


def stream_latest(
    spark: SparkSession,
    landing_root: str,
    entity: Entity,
    state_root: str,
    checkpoint: str,
    interval: str | None = None,
    columns: tuple[str, ...] | None = None,
) -> MergedTable:
    """Keep the latest version of every record across the drop stream as a
    continuously updated table.  Versions are compared at full precision; the
    visible time is cut to milliseconds as in batch cleaning.  With ``columns``
    the table has only these besides the key, so that nothing else is cleaned
    and stored."""
    kept = [f for f in entity.schema.fields if columns is None or f.name in (entity.key, *columns)]
    schema = T.StructType([*kept, T.StructField(ORDER, T.TimestampNTZType())])
    table = MergedTable(spark, state_root, entity.key, ORDER, spark.createDataFrame([], schema))
    return _keep_drops(spark, landing_root, entity, F.col(VERSION_COL), table, checkpoint, interval)


def key_counts(latest: MergedTable, group: str) -> DataFrame:
    """Rows per ``group`` over the current version of every record."""
    return latest.current().groupBy(group).agg(F.count("*").alias("review_count"))


# -- event-time counts with a watermark ---------------------------------------------

DAILY_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType(), True), T.StructField("review_rows", T.LongType(), True)]
)
#: What is kept per day of event time; the event-time clock is read from the same rows.
_DAY_STATE = "day date, review_rows bigint, late_rows bigint, max_event_time timestamp_ntz, last_drop string"
_CLOCK = "max(max_event_time) AS max_event_time", "coalesce(sum(late_rows), 0) AS late_rows", "max(last_drop) AS last_drop"


def stream_daily_counts(
    spark: SparkSession,
    landing_root: str,
    entity: Entity,
    state_root: str,
    checkpoint: str,
    delay: dt.timedelta = dt.timedelta(days=3),
    interval: str | None = None,
) -> tuple[EpochView, EpochView]:
    """Rows per calendar day of event time (``record_create_timestamp``),
    dropping rows that arrive past the watermark.

    The watermark of a drop is the greatest event time among all rows of
    earlier drops (counted or dropped) minus ``delay``; there is none for
    the first drop.  A row at or before it is late: it is not counted and
    adds to the ``late_rows`` side metric kept with the event-time clock.
    Rows with no event time are ignored.

    Which rows are late depends on the order of the drops, so a drop whose name
    sorts before one already counted stops the stream with an error; it has to
    be sent again under a later name.
    """
    days = EpochTable(spark, state_root + "/daily", spark.createDataFrame([], _DAY_STATE))
    ts = F.col(VERSION_COL)
    rows = drop_stream(spark, landing_root, entity).where(allowed(entity) & ts.isNotNull())
    timed = rows.select(F.to_date(ts).alias("day"), ts.alias("max_event_time"), drop_name().alias("last_drop"))
    early = "raise_error('drop ' || last_drop || ' came after ' || clock.last_drop)"
    in_order = F.expr(f"coalesce(last_drop > clock.last_drop, true) OR cast({early} AS boolean)")
    late = F.expr("coalesce(max_event_time <= clock.watermark, false)").cast("bigint").alias("late_rows")
    step = ["day", (1 - late).alias("review_rows"), late, "max_event_time", "last_drop"]
    totals = [F.expr(f"{f}({c}) AS {c}") for c, f in (("review_rows", "sum"), ("late_rows", "sum"), ("max_event_time", "max"), ("last_drop", "max"))]
    clock = F.struct(F.max("last_drop").alias("last_drop"), (F.max("max_event_time") - F.lit(delay)).alias("watermark"))

    def handle(batch: DataFrame, epoch: int) -> None:
        before = days.before(epoch)
        # the clock is one row, compared with every row as a scalar subquery;
        # with no earlier event time the comparison is NULL and nothing is late
        tagged = batch.withColumn("clock", before.coalesce(1).select(clock).scalar()).where(in_order).select(*step)
        # a drop is one file, which one task reads, and there is one earlier row per
        # day: a shuffle would only add tasks and files without rows
        days.write(epoch, before.unionByName(tagged).coalesce(1).groupBy("day").agg(*totals))

    run(timed, handle, checkpoint, interval)
    counts = EpochView(days, lambda state: state.where("review_rows > 0").select(*DAILY_SCHEMA.names))
    return counts, EpochView(days, lambda state: state.selectExpr(*_CLOCK))
