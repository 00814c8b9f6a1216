"""State tables versioned by micro-batch.

Micro-batch ``n`` reads version ``n - 1`` (or the initial table) and
writes version ``n`` to a folder named after the batch id.  Structured
Streaming replays a batch with the same id and the same input after a
failure, so the replay overwrites the same folder: every drop is applied
exactly once.  Readers take the greatest complete version.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from folio.operators import latest_per_key

_EPOCH = re.compile(r"^e(\d{9})$")


class EpochTable:
    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(conf)

    def path(self, epoch: int) -> str:
        return f"{self.root}/e{epoch:09d}"

    def complete(self) -> list[int]:
        p = self._Path(self.root)
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            m = _EPOCH.match(st.getPath().getName())
            if m and self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def _done(self, epoch: int) -> bool:
        return self._fs.exists(self._Path(self.path(epoch), "_SUCCESS"))

    def before(self, epoch: int) -> DataFrame:
        """The table as it stood before batch ``epoch``: normally the version
        of batch ``epoch - 1``; otherwise the greatest earlier one."""
        if epoch > 0 and self._done(epoch - 1):
            return self.spark.read.schema(self.initial.schema).parquet(self.path(epoch - 1))
        earlier = [e for e in self.complete() if e < epoch]
        if not earlier:
            return self.initial
        return self.spark.read.schema(self.initial.schema).parquet(self.path(earlier[-1]))

    def write(self, epoch: int, df: DataFrame) -> None:
        """Write version ``epoch``, replacing a partial or replayed one."""
        df.write.mode("overwrite").parquet(self.path(epoch))

    def current(self) -> DataFrame:
        done = self.complete()
        if not done:
            return self.initial
        return self.spark.read.schema(self.initial.schema).parquet(self.path(done[-1]))


class EpochView:
    """What ``view`` reads from the versions of an :class:`EpochTable`."""

    def __init__(self, table: EpochTable, view: Callable[[DataFrame], DataFrame]):
        self.table, self.view = table, view

    def complete(self) -> list[int]:
        return self.table.complete()

    def current(self) -> DataFrame:
        return self.view(self.table.current())


class MergedTable:
    """A current-state table kept as a log of drops.

    Each micro-batch only writes its own rows.  Reading keeps, for every
    ``key``, the rows with the greatest ``order``, so the result doesn't depend
    on the sequence in which drops were processed.  After ``merge_every`` batches,
    and whenever their number has doubled since, the state is written out, and
    later reads start from there; all these writes together take no longer than
    the last one a few times over.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str, order: str, initial: DataFrame, merge_every: int = 64
    ):
        self.key, self.order, self.merge_every, self.columns = key, order, merge_every, initial.columns
        self.log = EpochTable(spark, root + "/drops", initial)
        self.merged = EpochTable(spark, root + "/merged", initial)

    def write(self, epoch: int, rows: DataFrame) -> None:
        self.log.write(epoch, rows)
        times, rest = divmod(epoch + 1, self.merge_every)
        if rest == 0 and times.bit_count() == 1:
            self.merged.write(epoch, self._state([e for e in self.merged.complete() if e < epoch]))

    def _state(self, merged: list[int]) -> DataFrame:
        since = merged[-1] if merged else -1
        later = [self.log.path(e) for e in self.complete() if e > since]
        start = self.merged.before(since + 1)
        if not later:
            return start
        rows = self.log.spark.read.schema(start.schema).parquet(*later)
        return latest_per_key(start.unionByName(rows), self.key, self.order)

    def complete(self) -> list[int]:
        """The micro-batches applied so far."""
        return self.log.complete()

    def current(self) -> DataFrame:
        """The table after all batches so far."""
        return self._state(self.merged.complete()).drop(self.order)
