"""Repeated deliveries and erased readers, on hand-built rows."""

from collections import Counter

from folio.plans.erasure import erase_readers
from folio.plans.feeds import resent_files
from folio.sources.warehouse import Warehouse


def test_files_with_the_same_rows(spark):
    nan = float("nan")
    files = {
        "landing/a/x.csv": [(1, "p", nan), (2, None, None), (2, None, None)],
        "landing/a-again/x.csv": [(2, None, None), (1, "p", nan), (2, None, None)],
        "landing/a/y.csv": [(1, "p", nan), (2, None, None)],  # one repeat less
        "landing/b/y.csv": [(2, None, None), (1, "p", nan), (2, None, None)],
        "landing/c/x.csv": [(None, "2", 1.0)],
        "landing/c/z.csv": [(None, "2 ", 1.0)],
        "landing/d/null.csv": [(1, None, 1.0)],
        "landing/d/one.csv": [(None, None, 1.0)],
    }
    rows = [(*r, f) for f, held in files.items() for r in held]
    feed = spark.createDataFrame(rows, "id long, text string, rating double, landing_file string")
    found = sorted(map(tuple, resent_files(feed.repartition(5), "feed").collect()))
    assert found == [("feed", f"landing/{f}", "landing/a/x.csv", 3) for f in ("a-again/x.csv", "b/y.csv")]
    assert resent_files(feed.limit(0), "feed").collect() == []


def test_erased_readers_leave_nothing(spark, tmp_path):
    # made-up readers 1 and 2 ask to be forgotten
    reviews = "text string, review_id long, user_id long"
    tables = {
        "review_feed": ([("a", 10, 1), ("b", 10, None), ("c", 11, 3), ("d", None, 2), ("e", None, None), ("f", 12, 2), ("c", 11, 3)], reviews),
        "review_store": ([("g", 10, 3), ("h", 12, 1), ("h", 12, 1), ("i", 13, None)], reviews),
        "user_feed": ([("j", 1), ("j", 1), ("k", 3), ("l", None)], "name string, user_id long"),
        "user_store": ([("m", 3)], "name string, user_id long"),
    }
    store = Warehouse(spark, str(tmp_path / "tables"), {t: spark.createDataFrame(*v) for t, v in tables.items()})
    readers = spark.createDataFrame([(1,), (2,), (2,), (None,), (77,)], "user_id long")
    receipts = Counter({(r[0], r[1]): r[2] for r in erase_readers(store, readers, str(tmp_path / "first")).collect()})
    assert receipts == {
        ("review_feed", 1): 3, ("review_feed", 2): 2, ("review_store", 1): 3, ("review_store", 2): 2, ("user_feed", 1): 2}
    left = {t: "".join(sorted(r[0] for r in store.read(t).collect())) for t in tables}
    assert left == {"review_feed": "cce", "review_store": "i", "user_feed": "kl", "user_store": "m"}
    assert store.read("review_feed").columns == ["text", "review_id", "user_id"]
    assert erase_readers(store, readers, str(tmp_path / "second")).collect() == []
