"""What each of two parties adds to the values they have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.sources.workdir import stored


def fitted_offsets(
    values: DataFrame, rater: str, item: str, value: str, work: str, ridge: float = 5.0, within: float = 1e-4
) -> DataFrame:
    """Each ``item`` with its number of values ``n``, their ``mean``, and ``level``,
    the mean it would have if all raters were equally generous.

    A value is taken as the mean of all, plus an offset of its rater, plus one of
    its item.  Offsets make the squared errors plus ``ridge`` times the squared
    offsets least; ``level`` is the common mean plus the item's offset.  Rows need
    a value, a rater and an item.  A table without rows gives none.

    The raters' offsets follow from the items', which leaves a linear system with
    one unknown per item.  Conjugate gradients solve it: a step sends a number per
    item to its raters and a number per rater back, as joins and sums.  No
    eigenvalue of the system is under ``ridge``, so the residual bounds the error,
    and steps end when no offset can be off by more than ``within``.
    """
    cells = values.groupBy(rater, item).agg(F.count("*").alias("n"), F.sum(value).alias("total"))
    cells = stored(cells, f"{work}/cells")
    count, total = cells.agg(F.sum("n"), F.sum("total")).first()
    if not count:
        return cells.select(item, "n", *[F.col("total").alias(c) for c in ("mean", "level")])
    mean = total / count

    def through_raters(cells: DataFrame, amount) -> DataFrame:
        """``back``: what items get when raters pass on a damped mean of ``amount``."""
        passed = cells.groupBy(rater).agg((F.sum(amount) / (F.sum("n") + ridge)).alias("passed"))
        return cells.select(rater, item, "n").join(passed, rater).groupBy(item).agg(F.sum(F.col("n") * F.col("passed")).alias("back"))

    surplus = F.col("total") - mean * F.col("n")
    own = cells.groupBy(item).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    weight = F.col("n") + ridge
    state = own.join(through_raters(cells, surplus), item).withColumn("residual", surplus - F.col("back")).drop("back")
    state = state.withColumns({"offset": F.lit(0.0), "step": F.col("residual") / weight})
    state, turn = stored(state, f"{work}/state_0"), 0
    while True:
        moved = through_raters(cells.join(state.select(item, "step"), item), F.col("n") * F.col("step"))
        change = (weight * F.col("step") - F.col("back")).alias("change")
        state = stored(state.join(moved, item).select(*state.columns, change), f"{work}/change_{turn}")
        r, q = F.col("residual"), F.col("change")
        left, rr, rq, qq, along = state.agg(
            F.sum(r * r), F.sum(r * r / weight), F.sum(r * q / weight), F.sum(q * q / weight), F.sum(F.col("step") * q)
        ).first()
        if left <= (ridge * within) ** 2:
            return state.select(item, "n", (F.col("total") / F.col("n")).alias("mean"), (F.col("offset") + mean).alias("level"))
        far = rr / along
        turned = max(rr - 2 * far * rq + far * far * qq, 0.0) / rr
        residual, turn = r - far * q, turn + 1
        state = state.select(
            item, "n", "total", residual.alias("residual"), (F.col("offset") + far * F.col("step")).alias("offset"),
            (residual / weight + turned * F.col("step")).alias("step"),
        )
