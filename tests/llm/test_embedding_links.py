"""Links between embeddings against all cosines.  All vectors are made up for
the tests."""

import numpy as np

from folio.llm.embedding_links import near_duplicate_vectors, near_pairs, unit_rows
from folio.sources.workdir import run_dir

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def expected(rows, least):
    """Links and least connected id per row, by comparing each with all others."""
    def unit(v):
        v = None if v is None or None in v else np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v) if v is not None and len(v) and np.isfinite(v).all() and v.any() else None

    units = [unit(r[1]) for r in rows]
    linked = [[j for j, b in enumerate(units) if j != i and a is not None and b is not None and len(a) == len(b) and a @ b >= least] for i, a in enumerate(units)]
    found = []
    for i, r in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - seen
            seen |= new
            todo += new
        found.append((r[0], len(linked[i]), min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)))
    return sorted(found, key=str)


def made_up(rng, size):
    centres = rng.normal(size=(6, size))
    near = np.repeat(centres, 25, 0) + 0.3 * rng.normal(size=(150, size))
    return np.r_[near, rng.normal(size=(60, size))].astype(np.float32).tolist()


def test_links_equal_all_cosines(spark):
    rng = np.random.default_rng(5)
    vectors = [*made_up(rng, 40), *made_up(rng, 3)]
    odd = [None, [], [0.0] * 40, [float("nan")] + [1.0] * 39, [None] * 40, [float("inf")] * 40, [1e-30] * 40, [1.0] * 40, [2.0] * 40]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd, *[vectors[3]] * 30])]
    rows += [(None, vectors[3], None), (None, None, None), (7, vectors[60], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    for tile in (64, 8192):
        found = near_duplicate_vectors(df, run_dir(spark, "vectors"), tile=tile).collect()
        assert sorted(map(tuple, found), key=str) == expected(rows, 0.9)


def test_no_rows_and_no_plain_vectors(spark):
    df = spark.createDataFrame([(1, None, None), (2, [0.0], None)], SCHEMA)
    assert near_duplicate_vectors(df.limit(0), run_dir(spark, "vectors")).count() == 0
    assert sorted(near_duplicate_vectors(df, run_dir(spark, "vectors")).collect()) == [(1, 0, 1), (2, 0, 2)]


def test_early_stops_lose_no_pair():
    rng = np.random.default_rng(6)
    x = unit_rows(np.array(made_up(rng, 50)))
    for least in (0.3, 0.9):
        found = {(i, j) for a, b, _ in near_pairs(x, x, least) for i, j in zip(a.tolist(), b.tolist())}
        assert found == set(zip(*map(np.ndarray.tolist, (x @ x.T >= least).nonzero())))
