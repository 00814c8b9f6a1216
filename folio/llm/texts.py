"""Applying a Python function to whole texts, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_ROWS = 256


def map_texts(
    df: DataFrame,
    text_col: str,
    keep: list[str],
    outputs: str,
    start: Callable[[], Callable[[list[bytes]], list]],
) -> DataFrame:
    """``keep`` columns of ``df`` plus the ``outputs`` (a DDL string) that a
    function computes from every whole text.

    ``start()`` runs once per task and returns the function; that takes a
    list of texts as UTF-8 bytes (NULL arrives as empty) and returns one list
    or Arrow array per output column.  A kept column named like an output is
    replaced by it.  Batches are cut into slices, so that memory follows the
    slice and not the partition.
    """
    out = StructType.fromDDL(outputs)
    keep = [c for c in keep if c not in out.names]
    rows = df.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))
    schema = StructType([*rows.schema.fields[:-1], *out.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn, types = start(), to_arrow_schema(schema)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = part.column(len(keep)).cast(pa.large_binary()).to_pylist()
                made = [
                    x if isinstance(x, pa.Array) else pa.array(x, types.field(len(keep) + i).type)
                    for i, x in enumerate(fn(texts))
                ]
                old = [part.column(i).cast(types.field(i).type) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*old, *made], schema=types)

    return rows.mapInArrow(run, schema)
