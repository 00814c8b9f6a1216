"""Physical-plan shape of key jobs: filters reach the scan, top-k needs no
global sort, per-group top-k limits before the shuffle, and cleaning
stays in the JVM."""

import pytest

from folio.plans import analytics, clean, marts
from folio.plans.warehouse import as_table, upserted
from folio.schemas import AUTHORS, REVIEWS


def plan(df) -> str:
    """The formatted physical plan after a run (adaptive execution settles
    the final plan then), as ``df.explain("formatted")`` prints it."""
    import contextlib
    import io

    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_leaderboard_pushes_period_and_uses_top_k(spark, sf001):
    df = marts.authors_by_count(upserted(spark, sf001, REVIEWS), upserted(spark, sf001, AUTHORS))
    p = plan(df)
    assert "TakeOrderedAndProject" in p
    assert "GreaterThan(record_create_timestamp" in p and "LessThan(record_create_timestamp" in p
    assert "TakeOrderedAndProject" in p.split("BroadcastExchange")[1]


def test_monthly_top_limits_before_shuffle(spark, sf001):
    p = plan(analytics.monthly_top_authors(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p and "Final" in p


def test_cleaning_has_no_python_evaluation(spark, sf001):
    for df in (clean.clean_reviews(spark, sf001), clean.clean_authors(spark, sf001)):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p
        assert "StringEndsWith(landing_file" in p


def test_tables_are_written_and_refuse_null_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (None, "b")], "id long, t string")
    table = as_table(spark, "plain", rows)
    assert table.inputFiles() and table.count() == 2
    with pytest.raises(Exception, match="NULL id refused"):
        as_table(spark, "keyed", rows, "id")
