"""Warehouse versions, NULL-key refusal, CSV dialects and layout jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.plans.landing_types import inferred_types
from folio.schemas import AUTHORS
from folio.sources.csv import export_csv, load_staging, read_processed
from folio.sources.landing import malformed_records, read_landing, read_landing_text
from folio.sources.storage import compact_table, read_by_month, write_by_month
from folio.sources.warehouse import Warehouse

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("t", T.StringType())])


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="folio-test-")


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_null_key_refused_and_store_unchanged(spark, folder):
    wh = Warehouse(spark, folder)
    wh.write({"users": spark.createDataFrame([(1, "a")], SCHEMA)}, required={"users": "id"})
    bad = spark.createDataFrame([(2, "b"), (None, "c")], SCHEMA)
    with pytest.raises(Exception):
        wh.write({"users": bad}, required={"users": "id"})
    assert [tuple(r) for r in wh.read("users").collect()] == [(1, "a")]
    assert wh.versions("users") == [1]


def test_versions_advance(spark, folder):
    wh = Warehouse(spark, folder, seeds={"t": spark.createDataFrame([(0, "seed")], SCHEMA)})
    assert wh.read("t").count() == 1
    wh.write({"t": spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)})
    wh.write({"t": wh.read("t").where("id = 1")})
    assert wh.versions("t") == [1, 2]
    assert [tuple(r) for r in wh.read("t").collect()] == [(1, "a")]


def test_csv_dialects(spark, folder):
    doubled = os.path.join(folder, "doubled.csv")
    write_text(doubled, 'id,t\n1,"a,""b"""\n2,"line\nbreak"\n')
    rows = spark.read.schema(SCHEMA).options(header=True, escape='"', multiLine=True).csv(doubled).collect()
    assert [tuple(r) for r in rows] == [(1, 'a,"b"'), (2, "line\nbreak")]
    slash = os.path.join(folder, "slash.csv")
    write_text(slash, 'id,t\n1,"a,\\"b\\""\n')
    rows = spark.read.schema(SCHEMA).options(header=True, escape="\\").csv(slash).collect()
    assert [tuple(r) for r in rows] == [(1, 'a,"b"')]
    broken = os.path.join(folder, "broken.csv")
    write_text(broken, "id,t\nzz,b\n3\n4,a,b\n")
    rows = spark.read.schema(SCHEMA).options(header=True, mode="PERMISSIVE").csv(broken).collect()
    assert [tuple(r) for r in rows] == [(None, "b"), (3, None), (4, "a")]


def test_export_round_trip(spark, folder):
    import datetime as dt

    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("t", T.StringType()), T.StructField("ts", T.TimestampNTZType())]
    )
    rows = [
        (1, "", dt.datetime(2020, 2, 1, 1, 2, 3, 123999)),
        (2, '  pad, "q"\nnext ', None),
        (3, None, dt.datetime(2020, 2, 1)),
    ]
    filler = [(100 + i, f"row {i}", None) for i in range(60)]
    path = os.path.join(folder, "processed")
    export_csv(spark.createDataFrame(rows + filler, schema), path, partitions=3)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 3
    for p in parts:
        with open(os.path.join(path, p), encoding="utf-8") as fh:
            assert fh.readline() == "id,t,ts\n"
    write_text(os.path.join(path, "notes.txt"), "not data\n")
    back = sorted(tuple(r) for r in read_processed(spark, path, schema).where("id < 100").collect())
    assert back == [
        (1, None, dt.datetime(2020, 2, 1, 1, 2, 3, 123000)),
        (2, '  pad, "q"\nnext ', None),
        (3, None, dt.datetime(2020, 2, 1)),
    ]
    staged = os.path.join(folder, "staging")
    load_staging(spark, path, schema, staged)
    assert load_staging(spark, path, schema, staged).count() == 63


def test_month_partitions_prune(spark, folder):
    import datetime as dt

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("record_create_timestamp", T.TimestampNTZType())])
    rows = [(1, dt.datetime(2020, 1, 5)), (2, dt.datetime(2020, 2, 5)), (3, dt.datetime(2020, 2, 6)), (4, None)]
    path = os.path.join(folder, "by_month")
    write_by_month(spark.createDataFrame(rows, schema), path)
    assert sorted(d for d in os.listdir(path) if d.startswith("year_month=")) == [
        "year_month=2020-01",
        "year_month=2020-02",
        "year_month=__HIVE_DEFAULT_PARTITION__",
    ]
    back = read_by_month(spark, path, schema)
    feb = back.where("year_month = '2020-02'")
    assert sorted(r.id for r in feb.collect()) == [2, 3]
    plan = feb._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert back.where("year_month IS NULL").count() == 1


def test_compaction_keeps_rows(spark, folder):
    wh = Warehouse(spark, folder)
    df = spark.range(1000).selectExpr("id", "cast(id % 7 as string) as t")
    wh.write({"t": df.repartition(50)})
    compact_table(wh, "t")
    assert wh.versions("t") == [1, 2]
    cur = wh.current_path("t").removeprefix("file:")
    assert len([f for f in os.listdir(cur) if f.endswith(".parquet")]) == 1
    assert sorted(map(tuple, wh.read("t").collect())) == sorted(map(tuple, df.collect()))


def test_compaction_evens_out_file_sizes(spark, folder):
    wh = Warehouse(spark, folder)
    # one large file and many small ones
    df = spark.range(200_000).selectExpr("id", "sha2(cast(id as string), 256) as t")
    wh.write({"t": df.repartitionByRange(2, F.col("id") > 150_000).union(df.limit(500).repartition(20))})
    compact_table(wh, "t", target_bytes=2 << 20)
    cur = wh.current_path("t").removeprefix("file:")
    sizes = sorted(os.path.getsize(os.path.join(cur, f)) for f in os.listdir(cur) if f.endswith(".parquet"))
    assert len(sizes) > 3 and sizes[1] >= 1 << 20


def test_landing_reader_counts_rows_and_malformed_records(spark, tmp_path):
    (tmp_path / "d1").mkdir()
    names = [f.name for f in AUTHORS.raw.fields if f.name != "landing_file"]
    good = "1,Ann,author,u,4.5,3,2,2020-01-01 00:00:00.000000"
    (tmp_path / "d1" / AUTHORS.file_name).write_text("\n".join([",".join(names), good, good.replace("4.5", "many")]) + "\n")
    assert read_landing(spark, str(tmp_path), AUTHORS).count() == 2
    assert malformed_records(spark, str(tmp_path), AUTHORS) == 1
    (tmp_path / "d1" / AUTHORS.file_name).write_text("\n".join([",".join(["x", *names[1:]]), good]) + "\n")
    with pytest.raises(Exception, match="header"):
        read_landing(spark, str(tmp_path), AUTHORS).collect()


def test_types_are_found_from_landing_text(spark, tmp_path):
    values = {
        "n": (["7", "", "-12"], "bigint"),
        "big": (["7", "9223372036854775808", "1"], "double"),
        "x": (["7", "NaN", "-1.5E3"], "double"),
        "t": (["2020-01-31 10:00:00.000001", "", "2020-02-29 00:00:00"], "timestamp_ntz"),
        "no_day": (["2020-01-31 10:00:00", "2020-02-30 10:00:00", ""], "string"),
        "zoned": (["2020-01-31 10:00:00+01:00", "", ""], "string"),
        "flag": (["true", "FALSE", ""], "boolean"),
        "mixed": (["true", "1", ""], "string"),
        "none": (["", "", ""], "string"),
        "line": (['"7\n"', "8", "9"], "string"),
    }
    rows = list(zip(*[v for v, _ in values.values()]))
    for day, part in enumerate((rows[:1], rows[1:])):
        (tmp_path / f"d{day}").mkdir()
        lines = [",".join(values), *map(",".join, part)]
        (tmp_path / f"d{day}" / AUTHORS.file_name).write_text("\n".join(lines) + "\n")
    (tmp_path / "d0" / "notes.csv").write_text("n\nnot a number\n")
    found = inferred_types(read_landing_text(spark, str(tmp_path), AUTHORS)).collect()
    assert {r.column_name: r.inferred_type for r in found} == {c: t for c, (_, t) in values.items()}
