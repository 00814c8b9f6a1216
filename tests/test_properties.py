"""Laws of dedup and upsert on generated rows (few examples: each one runs
Spark jobs)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from folio.operators import latest_per_key, upsert

BASE = dt.datetime(2020, 1, 1)
row = st.tuples(
    st.one_of(st.none(), st.integers(0, 6)),
    st.one_of(st.none(), st.integers(0, 4).map(lambda s: BASE + dt.timedelta(seconds=s))),
    st.one_of(st.none(), st.sampled_from(["a", "b", ""])),
)
SCHEMA = "id bigint, ts timestamp_ntz, v string"
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SLOW
@given(target=st.lists(row, max_size=12), batch=st.lists(row, max_size=12))
def test_upsert_laws(spark, target, batch):
    t = spark.createDataFrame([r for r in target if r[0] is not None], SCHEMA)
    b = spark.createDataFrame([r for r in batch if r[0] is not None], SCHEMA)
    once = upsert(t, b, "id")
    twice = upsert(once, b, "id")
    assert rows_of(once) == rows_of(twice)
    ids = {r[0] for r in once.collect()}
    assert ids == {r[0] for r in t.collect()} | {r[0] for r in b.collect()}
    kept = [r for r in t.collect() if r[0] not in {x[0] for x in b.collect()}]
    assert once.count() == len(kept) + b.count()


@SLOW
@given(rows=st.lists(row, max_size=20))
def test_dedup_laws(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = latest_per_key(df, "id", "ts")
    assert rows_of(latest_per_key(once, "id", "ts")) == rows_of(once)
    assert {r.id for r in once.collect()} == {r[0] for r in rows if r[0] is not None and r[1] is not None}
    assert rows_of(latest_per_key(df.repartition(3), "id", "ts")) == rows_of(once)
