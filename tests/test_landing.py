"""Landing files with malformed records, made up for the test, taken to the
warehouse."""

import time

from pyspark.sql import functions as F

from folio.plans.landing import landing_to_warehouse, read_feeds
from folio.schemas import AUTHORS, ENTITIES, LANDING_COL, USERS
from folio.sources.landing import landing_path
from folio.sources.warehouse import Warehouse


def write(root, drop, entity, *records):
    header = ",".join(f.name for f in entity.raw.fields if f.name != LANDING_COL)
    (root / drop).mkdir(parents=True, exist_ok=True)
    (root / drop / entity.file_name).write_text("\n".join([header, *records]) + "\n", newline="")


def test_malformed_records_are_kept_and_the_others_upserted(spark, tmp_path):
    land = tmp_path / "landing"
    write(land, "2020-01-01", AUTHORS,
          '1,"Ann \\"A,\\" Lee",writer,,4.5,1,1,2020-01-01 00:00:00.000000',
          '2,"Bo, \\"B\\"",writer,,4.5,1,1,n/a',
          '3,"Cy",writer,,4.5,1,1')
    write(land, "2020-01-02", AUTHORS, '1,"Ann, later",writer,,x,1,1,2020-01-02 00:00:00.000000', '4,,,,,,,2020-01-02 00:00:00.000000')
    write(land, "2020-01-02", USERS, '5,"a ""b"",\nc",,,,,,,true,2020-01-02 00:00:00.000000,9')
    landing = {name: str(land) for name in ENTITIES}
    feeds, quarantine = read_feeds(spark, landing, str(tmp_path / "work"))
    assert set(feeds) == {"authors", "users"}
    assert sorted((r.landing_file, r.reason, r.record_text) for r in quarantine.collect()) == [
        ("landing/2020-01-01/author.csv", "bad_value", '2,"Bo, \\"B\\"",writer,,4.5,1,1,n/a'),
        ("landing/2020-01-01/author.csv", "field_count", '3,"Cy",writer,,4.5,1,1'),
        ("landing/2020-01-02/author.csv", "bad_value", '1,"Ann, later",writer,,x,1,1,2020-01-02 00:00:00.000000'),
        ("landing/2020-01-02/user.csv", "field_count", '5,"a ""b"",\nc",,,,,,,true,2020-01-02 00:00:00.000000,9'),
    ]

    seeds = {name: spark.createDataFrame([], e.schema) for name, e in ENTITIES.items()}
    tables = Warehouse(spark, str(tmp_path / "warehouse"), seeds)
    for run in "first", "second":
        rows = landing_to_warehouse(spark, landing, tables, str(tmp_path / run)).collect()
        assert sorted((r.table_name, r.id, r.record_create_timestamp.day) for r in rows) == [("authors", 1, 1), ("authors", 4, 2)]
    assert sorted(r.name or "" for r in tables.read("authors").collect()) == ["", 'Ann "A," Lee']


def test_long_folder_names_do_not_slow_landing_paths(spark):
    folder = "file:/" + "shared-folder-of-landing-files" * 100
    paths = spark.range(0, 20000, 1, 1).select(F.format_string(f"{folder}/d%d/user.csv", "id").alias("path"))
    began = time.monotonic()
    found = paths.select(landing_path("path").alias("p")).agg(F.count_distinct("p"), F.min("p")).first()
    assert tuple(found) == (20000, "landing/d0/user.csv")
    assert time.monotonic() - began < 20
