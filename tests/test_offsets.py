"""Item levels against a direct least-squares solution."""

import random

import numpy as np
import pytest

from folio.operators.offsets import fitted_offsets
from folio.plans.reviewing import adjusted_book_ratings
from folio.plans.warehouse import upserted
from folio.schemas import REVIEWS
from folio.sources.workdir import run_dir


def solved(rows, ridge=5.0):
    """Levels by dense normal equations over raters and items together."""
    raters, items = ({x: i for i, x in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    mean, n = sum(r[2] for r in rows) / len(rows), len(raters) + len(items)
    a, y = np.eye(n) * ridge, np.zeros(n)
    for u, b, v in rows:
        ends = [raters[u], len(raters) + items[b]]
        a[np.ix_(ends, ends)] += 1
        y[ends] += v - mean
    offsets = np.linalg.solve(a, y)
    return {b: mean + offsets[len(raters) + i] for b, i in items.items()}


def test_levels_equal_the_direct_solution(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(40), int(rng.paretovariate(0.6)) % 60, float(rng.randint(0, 5))) for _ in range(900)]
    rows += [(0, b, 5.0) for b in range(60)] * 3 + [(99, 99, 0.0)]  # a generous reader of everything, and a pair on its own
    df = spark.createDataFrame(rows, "user long, book long, rating double")
    found = {r.book: r for r in fitted_offsets(df, "user", "book", "rating", run_dir(spark, "offsets")).collect()}
    want = solved(rows)
    assert found.keys() == want.keys() and all(abs(found[b].level - want[b]) < 1e-4 for b in want)
    assert found[99].n == 1 and found[99].mean == 0


@pytest.mark.parametrize("n", [0, 12])
def test_equal_ratings_and_no_ratings(spark, n):
    df = spark.createDataFrame([(i % 3, i % 4, 3.0) for i in range(n)], "user long, book long, rating double")
    found = fitted_offsets(df, "user", "book", "rating", run_dir(spark, "offsets")).collect()
    assert [(r.mean, r.level) for r in found] == [(3.0, 3.0)] * min(n, 4)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_adjusted_book_ratings(spark, request, tables):
    d = request.getfixturevalue(tables)
    rows = map(tuple, upserted(spark, d, REVIEWS).select("user_id", "book_id", "review_rating").collect())
    want = solved([r for r in rows if None not in r and 0 <= r[2] <= 5])
    found = {r.book_id: r.adjusted_rating for r in adjusted_book_ratings(spark, d).collect()}
    assert found.keys() == want.keys() and all(abs(found[b] - want[b]) < 1e-3 for b in want)
