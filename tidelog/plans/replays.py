"""Repair quarantined balance changes that lack a time, and apply them once.

A change without ``publishedAt`` is sound otherwise, so the time at which the
broker took it can stand in. A ledger remembers which records have been
replayed: however often the replay runs, and whatever else enters the quarantine
meanwhile, each counts once. All other errors stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.balance import ACCEPTED, ERROR_REASONS, NO_TIME, with_decoded_balance_change
from tidelog.plans import balances
from tidelog.plans.common import BALANCE_TOPIC, read
from tidelog.session import new_work_dir
from tidelog.sinks.batch_store import BatchStore
from tidelog.sinks.records import write_quarantine, write_records
from tidelog.sources.topics import LOG_ORDER, RECORD_ID, drop_copies


def replay(quarantine: DataFrame, ledger: BatchStore) -> bool:
    """Repair what can be repaired and enter it in the ledger; False if there was nothing new.

    ``quarantine`` has ``partition, offset, ts, value, reason``. The ledger's table
    ``replayed`` gets the repaired changes.
    """
    timeless = drop_copies(with_decoded_balance_change(quarantine.where(F.col("reason") == NO_TIME)).select(
        *LOG_ORDER, "name", "balance", F.timestamp_millis(F.unix_millis("ts")).alias("published_at")))
    done = ledger.read("replayed")
    new = timeless if done is None else timeless.join(done, RECORD_ID, "left_anti")
    if new.isEmpty():
        return False
    ledger.write(len(ledger.folders("replayed")), {"replayed": new})
    return True


def unrepaired(quarantine: DataFrame, ledger: BatchStore) -> DataFrame:
    """What is left in the quarantine, with its reason."""
    done = ledger.read("replayed")
    return quarantine if done is None else quarantine.join(done, RECORD_ID, "left_anti")


def replayed_states(changes: DataFrame, ledger: BatchStore) -> DataFrame:
    """Accounts with replayed changes: ``name, replayed``, and the state over these and all accepted ``changes``."""
    replayed = ledger.read("replayed")
    if replayed is None:
        return balances.state_of_changes(changes.limit(0)).select("name", F.lit(0).cast("long").alias("replayed"), "balance",
                                                                   "latest_change_time", "count")
    numbers = replayed.groupBy("name").agg(F.count("*").alias("replayed"))
    states = balances.state_of_changes(changes.select(*replayed.columns).unionByName(replayed))
    return numbers.join(states, "name").select("name", "replayed", "balance", "latest_change_time", "count")


def balance_rejects_replayed(spark: SparkSession, folder: str, ledger_dir: str | None = None) -> DataFrame:
    """Quarantine the balance topic's errors, replay those that only lack a time, and return the accounts they change."""
    decoded = write_records(spark, drop_copies(balances.decode_records(read(spark, folder, BALANCE_TOPIC))), "balance-decoded")
    errors = decoded.where(F.col("status").isin(*ERROR_REASONS)).select(*LOG_ORDER, "value", F.col("status").alias("reason"))
    ledger = BatchStore(spark, ledger_dir or new_work_dir(spark, "replay-ledger"))
    replay(write_quarantine(spark, errors, "balance-input"), ledger)
    changes = decoded.where(F.col("status") == ACCEPTED).select(*LOG_ORDER, "name", "balance", "published_at")
    return replayed_states(changes, ledger)
