"""Column types of landing files, found from their text.

Feeds are read with declared types, so a column that changes its form shows up
as missing values.  This check reads the files with no declared types and
reports what their text would fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.schemas import Entity
from folio.sources.landing import read_landing_text

# what the text of a type looks like, narrowest type first
FORMS = {
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^(?i:nan|[+-]?inf(inity)?)\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]+)?)?\z",
    "boolean": r"^(?i:true|false)\z",
}


def inferred_type(column: str) -> Column:
    """Aggregate: the first type that fits every value of a text column.  Missing
    and empty values don't count; with no other value it is ``string``."""
    text = F.nullif(F.col(column), F.lit(""))
    found = []
    for name, form in FORMS.items():
        fits = text.rlike(form)
        if name in ("bigint", "timestamp_ntz"):  # digits may still be out of range
            fits = F.when(fits, text.try_cast(name).isNotNull()).otherwise(fits)
        found.append(F.when(F.bool_and(fits), name))
    return F.coalesce(*found, F.lit("string"))


def inferred_types(texts: DataFrame) -> DataFrame:
    """``column_name`` and ``inferred_type`` of every column, from one pass."""
    types = texts.agg(*[inferred_type(c).alias(c) for c in texts.columns])
    return types.unpivot([], texts.columns, "column_name", "inferred_type")


def landing_types(spark: SparkSession, landing_root: str, entity: Entity) -> DataFrame:
    """Each column of the entity's landing files with the type its text fits and
    the type that the warehouse declares (NULL for a column it lacks)."""
    declared = F.create_map(*[F.lit(x) for f in entity.schema for x in (f.name, f.dataType.simpleString())])
    types = inferred_types(read_landing_text(spark, landing_root, entity))
    return types.select(
        F.lit(entity.feed_table).alias("table_name"),
        "column_name",
        "inferred_type",
        declared[F.col("column_name")].alias("declared_type"),
    ).withColumn("matches", F.col("inferred_type").eqNullSafe(F.col("declared_type")))
