"""Column expressions on arrays of spans with a start, an end and a kind."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def of(spans: Column | str, *kinds: str) -> Column:
    """The ``spans`` of some kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def written(spans: Column | str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
