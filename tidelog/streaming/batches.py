"""Run a stream as a chain of batch plans.

Each micro-batch goes through an ordinary batch plan that starts from what its
predecessors saved and returns the tables to save in turn. So a stream uses the
same scans as the batch jobs, and a key with a third of all rows is spread over
tasks in the same way.

Records read before are left out exactly and without any horizon. Which offsets
have been read is kept as one bit each, in blocks; a block that is full costs one
short row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.sinks.batch_store import BatchStore

# Micro-batches between two compactions of the saved state.
COMPACT_EVERY = 20

SIDE = "side"
_BLOCK = [SIDE, "partition", "block"]
_READ = "read_offsets"
_BLOCK_SIZE = 32768
_ERROR_LENGTH = 1000


@dataclass
class MicroBatch:
    """One micro-batch: its ``records``, with copies, and what earlier batches saved."""

    records: DataFrame
    number: int
    store: BatchStore
    folder: str

    def saved(self, table: str, *keys: str) -> DataFrame | None:
        """The current rows of a keyed table; None in the first batch."""
        return self.store.current(table, list(keys))

    def staged(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows beside the batch's tables and read them back, so that several plans can start from them."""
        path = f"{self.folder}/staged-{name}"
        rows.write.parquet(path)
        return self.store.spark.read.schema(rows.schema).parquet(path)

    def written(self, table: str, rows: DataFrame) -> DataFrame:
        """Write one of the batch's tables now and read it back. The step then leaves it out of the tables it returns."""
        self.store.write_table(self.number, table, rows, self.folder)
        return self.store.spark.read.schema(rows.schema).parquet(f"{self.folder}/{table}")

    def unread(self, rows: DataFrame) -> DataFrame:
        """The rows whose record no earlier batch has read. Copies within this batch stay."""
        read = self.saved(_READ, *_BLOCK)
        if read is None:
            return rows
        side = F.col(SIDE) if SIDE in rows.columns else F.lit(0)
        known = read.select(F.col(SIDE).alias("_side"), F.col("partition").alias("_partition"), "block", "bits")
        spot = F.expr("bitmap_bit_position(offset)")
        byte = F.conv(F.hex(F.substring("bits", (spot / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        was_read = F.col("_side").isNotNull() & (F.col("bits").isNull() | (F.getbit(byte, (spot % 8).cast("int")) == 1))
        here = (F.col("_side") == side) & (F.col("_partition") == F.col("partition")) & (F.col("block") == _block())
        return rows.join(known, here, "left").where(~was_read).select(*rows.columns)

    def read_offsets(self) -> DataFrame:
        """The blocks of offsets that this batch read from, with everything read so far."""
        side = F.col(SIDE) if SIDE in self.records.columns else F.lit(0)
        now = self.records.groupBy(side.alias(SIDE), "partition", _block().alias("block")).agg(
            F.expr("bitmap_construct_agg(bitmap_bit_position(offset))").alias("bits"))
        read = self.saved(_READ, *_BLOCK)
        if read is not None:
            now = self.staged("offsets", now)
            before = read.join(now.select(*_BLOCK), _BLOCK, "left_semi")
            full = F.unhex(F.lit("FF" * (_BLOCK_SIZE // 8)))
            now = now.unionByName(before.withColumn("bits", F.coalesce("bits", full))).groupBy(*_BLOCK).agg(
                F.expr("bitmap_or_agg(bits)").alias("bits"))
        return now.withColumn("bits", F.when(F.expr("bitmap_count(bits)") < _BLOCK_SIZE, F.col("bits")))


def _block() -> Column:
    return F.expr("bitmap_bucket_number(offset)")


Step = Callable[[MicroBatch], dict[str, DataFrame]]


def start(records: DataFrame, step: Step, out_dir: str, checkpoint: str, name: str, keyed: dict[str, list[str]] | None = None,
          available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Start a query that takes ``records`` through ``step``, batch by batch, into the store at ``out_dir``.

    ``keyed`` names the tables that hold state, with their keys; they are compacted from time to time.
    With ``available_now`` the query ends when everything that has landed is done.
    """
    tables = {_READ: _BLOCK, **(keyed or {})}

    def write(batch: DataFrame, number: int) -> None:
        store = BatchStore(batch.sparkSession, out_dir)
        if store.holds(number):
            return
        work = MicroBatch(batch, number, store, store.new_folder(str(number)))
        try:
            store.write(number, {**step(work), _READ: work.read_offsets()}, work.folder)
        except Exception as error:
            # Spark searches the whole text of an error for signs of a stop, and long traces overflow its stack.
            raise RuntimeError(f"batch {number} of {name}: {str(error)[:_ERROR_LENGTH]}") from None
        if number % COMPACT_EVERY == COMPACT_EVERY - 1:
            for table, keys in tables.items():
                store.compact(table, keys)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def follow(spark: SparkSession, out_dir: str, table: str, schema) -> DataFrame:
    """A table of another job's store as a stream.

    It may hold rows of a batch that failed and ran again; they are copies of the later ones.
    """
    return spark.readStream.schema(schema).parquet(f"{out_dir.rstrip('/')}/data/*/{table}")
