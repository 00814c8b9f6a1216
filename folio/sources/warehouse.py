"""A folder of versioned Parquet tables.

Plain Parquet has no MERGE or in-place DELETE, and a table cannot be
overwritten while the same job reads it.  Each write therefore goes to a
hidden staging folder; once every table of a run has been staged the
folders are renamed into place as the next version (``v000001``,
``v000002``, ...).  Readers always take the greatest version, so they
never see a partial table, and a failed run leaves the earlier versions
current.  Tables are renamed one after another, so a run that is stopped
between two of them has to be repeated.  This assumes a single writer per
warehouse.

Tables that grow by upserts or by months are partitioned, and later runs
replace the touched partitions of the current version only.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.operators.upsert import upsert

_VERSION = re.compile(r"^v(\d{6,})$")
_BUCKET, _MONTH = re.compile(r"^_bucket_of_(\d+)$"), "_month"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- layout ---------------------------------------------------------
    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[int]:
        p = self._Path(self.table_dir(table))
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if m and self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_path(self, table: str) -> str | None:
        vs = self.versions(table)
        return f"{self.table_dir(table)}/v{vs[-1]:06d}" if vs else None

    # -- reading --------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """The current version of ``table``; before its first write, the
        seed table given at construction."""
        path = self.current_path(table)
        if path is None:
            if table not in self.seeds:
                raise KeyError(f"warehouse table {table!r} has no version and no seed")
            return self.seeds[table]
        stored = self.spark.read.parquet(path)
        return stored.drop(_MONTH, *filter(_BUCKET.match, stored.columns))

    # -- writing --------------------------------------------------------
    def create_missing(self, schemas: dict[str, T.StructType]) -> list[str]:
        """Create an empty table for every name that has neither a version
        nor a seed, and return those names."""
        missing = [t for t in schemas if t not in self.seeds and self.current_path(t) is None]
        self.write({t: self.spark.createDataFrame([], schemas[t]) for t in missing})
        return missing

    def replace_months(self, tables: dict[str, DataFrame], months: list[str]) -> dict[str, str]:
        """Put rows into each table by their column ``month`` (``yyyy-MM``), in
        place of what earlier runs put there for these ``months``.  Only the
        folders of these months are written; rows without a month stay."""
        first, done = {}, {}
        for table, df in tables.items():
            path, new = self.current_path(table), df.withColumnRenamed("month", _MONTH)
            stored = self.seeds[table] if path is None else self.spark.read.parquet(path)
            if _MONTH in stored.columns:
                built = stored.where(F.col(_MONTH).isin(months))
                if built.select(_MONTH).distinct().join(new, _MONTH, "left_anti").isEmpty():
                    writer = new.write.partitionBy(_MONTH).mode("overwrite")
                    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
                    done[table] = path
                    continue
                # a month without rows now can't be overwritten, so the table is written anew without it
                stored = stored.where(F.col(_MONTH).isNull() | ~F.col(_MONTH).isin(months))
            else:
                stored = stored.withColumn(_MONTH, F.lit(None).cast("string"))
            first[table] = self.stage(table, stored.unionByName(new), partitions=[_MONTH])
        return done | self.publish(first)

    def upsert(self, batches: dict[str, DataFrame], keys: dict[str, str], buckets: int = 16) -> dict[str, str]:
        """Upsert a batch into each table by its key and return the tables'
        folders.  A NULL key fails the write.

        Rows are stored by a hash of their key, in as many buckets as the table
        was first written with.  A later batch reads and replaces the buckets of
        its own keys; the files of all others stay as they are.  A bucket is
        replaced whole, but one after another: after a failure the same batch
        must be applied again, which gives the same table.  Batches are read
        several times, so they should be stored.
        """
        first, done = {}, {}
        for table, batch in batches.items():
            key, path = keys[table], self.current_path(table)
            stored = self.seeds[table] if path is None else self.spark.read.parquet(path)
            found = next(filter(_BUCKET.match, stored.columns), None)
            n = int(_BUCKET.match(found)[1]) if found else buckets
            column, bucket = f"_bucket_of_{n}", F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
            if found:
                touched = [r[0] for r in batch.select(bucket).distinct().collect()]  # at most n
                stored = stored.where(F.col(column).isin(touched)).drop(column)
            merged = upsert(stored, batch, key).withColumn(column, bucket).hint("rebalance", column)
            if found:
                writer = self._refusing(table, merged, key).write.partitionBy(column).mode("overwrite")
                writer.option("partitionOverwriteMode", "dynamic").parquet(path)
                done[table] = path
            else:
                first[table] = self.stage(table, merged, key, [column])
        return done | self.publish(first)

    @staticmethod
    def _refusing(table: str, df: DataFrame, required: str | None) -> DataFrame:
        if required is None:
            return df
        refuse = F.raise_error(F.lit(f"NULL {required} refused for {table}")).cast("boolean")
        return df.where(F.col(required).isNotNull() | refuse)

    def stage(self, table: str, df: DataFrame, required: str | None = None, partitions: list[str] | None = None) -> str:
        """Write ``df`` to a hidden staging folder and return it.

        When ``required`` names a column, every row is checked inside the
        write itself: a NULL there fails the write, so no such row can be
        published.
        """
        path = f"{self.table_dir(table)}/_staging/{uuid.uuid4().hex}"
        partitions = partitions or []
        self._refusing(table, df, required).write.partitionBy(*partitions).mode("errorifexists").parquet(path)
        if partitions and len(self._fs.listStatus(self._Path(path))) == 1:  # without rows there is no file to keep the schema
            self.spark.createDataFrame([], df.drop(*partitions).schema).write.mode("append").parquet(path)
        return path

    def publish(self, staged: dict[str, str]) -> dict[str, str]:
        """Rename staged folders into place as each table's next version."""
        out = {}
        for table, path in staged.items():
            vs = self.versions(table)
            nxt = (vs[-1] + 1) if vs else 1
            dest = f"{self.table_dir(table)}/v{nxt:06d}"
            if not self._fs.rename(self._Path(path), self._Path(dest)):
                raise RuntimeError(f"could not publish {path} as {dest}")
            out[table] = dest
        return out

    def write(self, tables: dict[str, DataFrame], required: dict[str, str] | None = None) -> dict[str, str]:
        """Stage every table, then publish them together.  A failure while
        staging leaves all tables at their earlier versions."""
        required = required or {}
        staged = {t: self.stage(t, df, required.get(t)) for t, df in tables.items()}
        return self.publish(staged)
