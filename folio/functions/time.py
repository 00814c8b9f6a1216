"""Time helpers for zone-less (``timestamp_ntz``) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_millis(c: Column | str) -> Column:
    """Cut a ``timestamp_ntz`` to whole milliseconds (toward the past).

    Computed with wall-clock interval arithmetic so that no session time
    zone is involved: the sub-millisecond part of the seconds field is
    subtracted.
    """
    c = F.col(c) if isinstance(c, str) else c
    secs = F.extract(F.lit("SECOND"), c)  # decimal(8,6), fraction included
    millis = secs * 1000
    excess = (millis - F.floor(millis)) / 1000
    return (c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), excess)).cast("timestamp_ntz")
