"""What a stream's micro-batches write: tables that become visible batch by batch.

A micro-batch may write several tables: output rows, the state its successor
starts from, quarantined records. They go to a folder of their own, and one small
commit record then names it. Readers open only folders with a commit record, so
a batch is there as a whole or not at all. A batch that is run again after a
failure finds its commit record and is skipped, or writes a new folder.

A keyed table holds the changed keys of each batch; its current rows are, per
key, the newest. Compaction merges them into a base, after which readers open
the base and newer batches only. It can run beside the stream: until its own
commit record exists, nothing changes for anyone.

Nothing is ever deleted or replaced. A store belongs to one stream checkpoint,
since it knows batches by their number.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidelog.sinks.records import COMPRESSION

BATCH = "_batch"
DELETED = "_deleted"
_COMMITS = "batch_id long, base_of string, folder string"


class BatchStore:
    """The tables below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> list[Row]:
        try:
            found = self.spark.read.schema(_COMMITS).parquet(f"{self.path}/commits").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        # Should two runs of a batch both have committed, they wrote the same rows; the first name counts.
        first = {(r.batch_id, r.base_of): r for r in sorted(found, key=lambda r: r.folder, reverse=True)}
        return sorted(first.values(), key=lambda r: r.batch_id)

    def _commit(self, batch_id: int, base_of: str | None, folder: str) -> None:
        record = self.spark.createDataFrame([(batch_id, base_of, folder)], _COMMITS)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def holds(self, batch_id: int) -> bool:
        """Whether this batch is complete."""
        return any(r.base_of is None and r.batch_id == batch_id for r in self._commits())

    def new_folder(self, name: str) -> str:
        """A fresh folder for one run of a batch."""
        return f"{self.path}/data/{name}-{uuid.uuid4().hex[:12]}"

    def write(self, batch_id: int, tables: dict[str, DataFrame], folder: str | None = None) -> None:
        """Write a batch's tables and make them visible together."""
        folder = folder or self.new_folder(str(batch_id))
        for name, rows in tables.items():
            self.write_table(batch_id, name, rows, folder)
        self._commit(batch_id, None, folder)

    def write_table(self, batch_id: int, name: str, rows: DataFrame, folder: str) -> None:
        """Write one table of a batch ahead of the others; :meth:`write` with the same folder makes it visible."""
        rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.option("compression", COMPRESSION).parquet(f"{folder}/{name}")

    def folders(self, table: str, commits: list[Row] | None = None) -> list[str]:
        """Where the table's rows are: its newest base, if any, and the batches after it."""
        commits = self._commits() if commits is None else commits
        base = max((r for r in commits if r.base_of == table), key=lambda r: r.batch_id, default=None)
        newer = [r for r in commits if r.base_of is None and (base is None or r.batch_id > base.batch_id)]
        return [f"{r.folder}/{table}" for r in ([base] if base else []) + newer]

    def last_batch(self) -> int | None:
        """The number of the newest complete batch; None before the first."""
        return max((r.batch_id for r in self._commits() if r.base_of is None), default=None)

    def versions(self, table: str) -> DataFrame | None:
        """All rows that batches appended to a table, with their batch's number; None before the first batch."""
        folders = self.folders(table)
        return self.spark.read.parquet(*folders) if folders else None

    def read(self, table: str) -> DataFrame | None:
        """All rows that batches appended to a table; None before the first batch."""
        rows = self.versions(table)
        return None if rows is None else rows.drop(BATCH)

    def last(self, table: str) -> DataFrame | None:
        """The rows that the newest batch wrote to a table; None before the first batch."""
        folders = self.folders(table)
        return self.spark.read.parquet(folders[-1]).drop(BATCH) if folders else None

    def _newest(self, folders: list[str], keys: list[str], order: str) -> DataFrame:
        rows = self.spark.read.parquet(*folders)
        newest = F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), F.struct(order, BATCH)).alias("_newest")
        return rows.groupBy(*keys).agg(newest).select(*keys, "_newest.*")

    def current(self, table: str, keys: list[str], order: str = BATCH) -> DataFrame | None:
        """A keyed table's current rows: per key the last in ``order``, without deleted keys; None before the first batch."""
        folders = self.folders(table)
        if not folders:
            return None
        rows = self._newest(folders, keys, order)
        return (rows.where(~F.col(DELETED)) if DELETED in rows.columns else rows).drop(BATCH, DELETED)

    def compact(self, table: str, keys: list[str], order: str = BATCH) -> bool:
        """Merge a keyed table into a new base. False if there is nothing newer than the last one.

        With an ``order`` other than that of the batches, deleted keys stay in
        the base, as an older record for them may still come.
        """
        commits = self._commits()
        folders = self.folders(table, commits)
        if len(folders) < 2:
            return False
        rows, folder = self._newest(folders, keys, order), self.new_folder(f"base-{table}")
        if order == BATCH and DELETED in rows.columns:
            rows = rows.where(~F.col(DELETED))
        rows.write.option("compression", COMPRESSION).parquet(f"{folder}/{table}")
        self._commit(max(r.batch_id for r in commits if r.base_of is None), table, folder)
        return True
