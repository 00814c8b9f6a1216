"""Tables that are replaced in parts: which files change, and what they hold."""

import os

import pytest

from folio.sources.warehouse import Warehouse

SCHEMA = "id long, name string"


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_upsert_only_replaces_the_buckets_of_its_keys(spark, tmp_path):
    seed = [(i, "old") for i in range(200)] + [(7, "old")]
    tables = Warehouse(spark, str(tmp_path), {"users": spark.createDataFrame(seed, SCHEMA)})
    first = spark.createDataFrame([(1, "new"), (1, "again"), (500, "new")], SCHEMA)
    tables.upsert({"users": first}, {"users": "id"}, buckets=8)
    want = [r for r in seed if r[0] != 1] + [(1, "new"), (1, "again"), (500, "new")]
    assert rows(tables.read("users")) == sorted(want, key=str)

    before = files(tmp_path)
    for _ in range(2):
        tables.upsert({"users": spark.createDataFrame([(7, None)], SCHEMA)}, {"users": "id"}, buckets=99)
        assert rows(tables.read("users")) == sorted([r for r in want if r[0] != 7] + [(7, None)], key=str)
    after = files(tmp_path)
    touched = {os.path.dirname(f) for f in before.items() ^ after.items() for f in f[:1]}
    assert len(touched) == 1 and len({os.path.dirname(f) for f in after}) == 8
    assert tables.versions("users") == [1] and tables.read("users").columns == ["id", "name"]


def test_upsert_refuses_null_keys(spark, tmp_path):
    tables = Warehouse(spark, str(tmp_path), {"users": spark.createDataFrame([(1, "old")], SCHEMA)})
    bad = spark.createDataFrame([(None, "x"), (1, "new")], SCHEMA)
    for _ in range(2):
        with pytest.raises(Exception, match="NULL id refused"):
            tables.upsert({"users": bad}, {"users": "id"})
        assert rows(tables.read("users")) == [(1, "old")]
        tables.upsert({"users": spark.createDataFrame([(1, "old")], SCHEMA)}, {"users": "id"})


def test_months_are_replaced_alone(spark, tmp_path):
    def month(*found):
        return {"mart": spark.createDataFrame(found, "id long, month string")}

    tables = Warehouse(spark, str(tmp_path), {"mart": spark.createDataFrame([(0,)], "id long")})
    tables.replace_months(month((1, "2020-01"), (1, "2020-01"), (2, "2020-02")), ["2020-01", "2020-02"])
    before = files(tmp_path)
    tables.replace_months(month((3, "2020-02")), ["2020-02"])
    tables.replace_months(month((4, "2020-03")), ["2020-03"])
    assert rows(tables.read("mart")) == [(0,), (1,), (1,), (3,), (4,)]
    assert {f for f, _ in before.items() - files(tmp_path).items()} == {f for f in before if "2020-02" in f}
    tables.replace_months(month((5, "2020-01")), ["2020-01", "2020-02"])
    assert rows(tables.read("mart")) == [(0,), (4,), (5,)]


def test_tables_without_rows_keep_their_columns(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    tables = Warehouse(spark, str(tmp_path), {"users": none})
    tables.upsert({"users": none}, {"users": "id"})
    assert tables.read("users").schema == none.schema
    tables.upsert({"users": spark.createDataFrame([(1, "new")], SCHEMA)}, {"users": "id"})
    tables.upsert({"users": none}, {"users": "id"})
    assert rows(tables.read("users")) == [(1, "new")]
