"""Running balances that stay right when records come late.

:func:`tidelog.streaming.jobs.start_balances` shows a late change's state at its
arrival. The job here gives every change the state at its place in the log, so a
late change restates all later ones of its account. Nothing published is
rewritten: a restated row is a new version that carries the row it withdraws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.running import Running, hot_keys, running_aggregates, running_totals
from tidelog.plans.common import floor_to_epoch_millis
from tidelog.sinks.batch_store import BATCH, BatchStore
from tidelog.sources.topics import LOG_ORDER, RECORD_ID
from tidelog.streaming.batches import MicroBatch, start
from tidelog.streaming.jobs import BALANCE_TOTALS, balance_states, decoded_changes, topic_stream

STATE = ["balance", "latest_change_time", "count"]


def _place() -> Column:
    return F.struct(*LOG_ORDER)


def _state(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in STATE])


def start_corrected_balances(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                             max_files: int | None = None, **options) -> StreamingQuery:
    """Follow every account's balance, restating what late changes alter.

    ``updates`` has the state after each accepted change, with the state that
    this version withdraws (``old_*``, null in a change's first version).
    ``accounts`` holds the totals per account and how far they reach in the log,
    ``quarantine`` the records that cannot be applied. Only accounts with late
    changes have earlier rows read again, and those rows are spread over tasks
    like any others.
    """
    aggs = [*BALANCE_TOTALS, Running("reached", "max", "place")]

    def step(batch: MicroBatch) -> dict[str, DataFrame]:
        found, quarantine = decoded_changes(batch)
        changes = found.withColumn("place", _place())
        accounts = batch.saved("accounts", "name")
        new = changes.select(*LOG_ORDER, "name", "balance", floor_to_epoch_millis(F.col("published_at")).alias("time"))
        rows, bases = new.withColumn("published", F.lit(None).cast(
            "struct<balance:bigint,latest_change_time:timestamp,count:bigint>")), None
        if accounts is not None:
            first = changes.groupBy("name").agg(F.min("place").alias("first"))
            late = batch.staged("late", accounts.join(first, "name").where("reached > first").select("name", "first"))
            bases = balance_states(accounts).join(late, "name", "left_anti").select("name", _state().alias("published"))
            if not late.isEmpty():
                # The semi join goes below the choice of the newest versions, so other accounts' rows end at the scan.
                earlier = batch.saved("updates", "name", *RECORD_ID).join(late, "name", "left_semi").join(late, "name")
                earlier = earlier.select(*LOG_ORDER, "name", _state().alias("published"), (_place() < F.col("first")).alias("stays"))
                bases = bases.unionByName(earlier.where("stays").groupBy("name").agg(F.max_by("published", _place()).alias("published")))
                rows = batch.staged("restated", rows.unionByName(earlier.where("not stays").drop("stays"), allowMissingColumns=True))
            bases = bases.select("name", F.col("published").alias("base"), F.lit(None).cast("long").alias("more"),
                                 F.lit(None).cast("timestamp").alias("newest"), F.lit(0).cast("long").alias("added"))
        # A state is the last one published up to here, and the new changes up to here.
        scanned = running_aggregates(rows, ["name"], LOG_ORDER, [
            Running("base", "last", "published"), Running("more", "sum", "balance"), Running("newest", "max", "time"),
            Running("added", "count", "balance")], earlier=bases, hot=hot_keys(rows, ["name"]))
        updates = scanned.select(
            *LOG_ORDER, "name", *[F.col(f"published.{c}").alias(f"old_{c}") for c in STATE],
            (F.coalesce("base.balance", F.lit(0)) + F.coalesce("more", F.lit(0))).cast("long").alias("balance"),
            F.greatest("base.latest_change_time", "newest").alias("latest_change_time"),
            (F.coalesce("base.count", F.lit(0)) + F.col("added")).alias("count"))
        return {"updates": updates, "accounts": running_totals(changes, ["name"], LOG_ORDER, aggs, accounts), "quarantine": quarantine}

    return start(topic_stream(spark, source, max_files), step, out_dir, checkpoint, "corrected_balances", {"accounts": ["name"]}, **options)


def corrections(spark: SparkSession, out_dir: str, after: int) -> DataFrame:
    """What batches after number ``after`` changed in the published rows, all corrections of a row taken together.

    ``partition, offset, name``, the state as published up to then (``old_*``,
    null for a new row) and the state now.
    """
    versions = BatchStore(spark, out_dir).versions("updates").where(F.col(BATCH) > after)
    net = versions.groupBy(*RECORD_ID, "name").agg(F.min_by(_state("old_"), BATCH).alias("old"), F.max_by(_state(), BATCH).alias("now"))
    return net.select(*RECORD_ID, "name", *[F.col(f"old.{c}").alias(f"old_{c}") for c in STATE], "now.*")
