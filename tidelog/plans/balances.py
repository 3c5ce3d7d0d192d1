"""The balance job: decode balance changes, fold them per account, profile the input.

Every accepted change (payload and name present, positive amount) is folded
into its account's state: the sum of amounts, the latest ``publishedAt``
floored at the epoch, and the number of changes. Withdrawals and zeros
change nothing; late events count but never move the time back; the same
payload under two offsets counts twice. Errors (malformed payloads,
out-of-range amounts, accepted changes without a time) are routed to a
quarantine with a reason instead of stopping the job.

Plans are written for inputs far larger than memory:

* payloads are decoded before any shuffle, so only narrow typed rows move;
* final states use partial aggregation, so a hot account costs one row per
  task before the shuffle;
* per-change histories use the time-bucketed running scan
  (:mod:`tidelog.operators.running`) and drop re-read copies inside that
  same shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.balance import ACCEPTED, DROPPED, ERROR_REASONS, NULL_VALUE, with_decoded_balance_change
from tidelog.functions.encode import balance_state_json
from tidelog.operators.running import Running, running_aggregates
from tidelog.plans.common import BALANCE_TOPIC, epoch, floor_to_epoch_millis, moment, read, utc_day
from tidelog.sinks.records import write_quarantine, write_records
from tidelog.sources.topics import LOG_ORDER, RECORD_ID, drop_copies

TOP_N = 100
HOT_N = 10


def decode_records(balance_input: DataFrame) -> DataFrame:
    """Every row with its decoding: ``partition, offset, ts, value, status, name, balance, published_at``.

    Rows that are decoded already pass through.
    """
    if "status" in balance_input.columns:
        return balance_input
    return with_decoded_balance_change(balance_input.select("partition", "offset", "ts", "value"))


def accepted_changes(balance_input: DataFrame) -> DataFrame:
    """Accepted changes (copies not yet dropped): ``partition, offset, ts, name, balance, published_at``."""
    return (decode_records(balance_input).where(F.col("status") == ACCEPTED)
            .select("partition", "offset", "ts", "name", "balance", "published_at"))


def decoded_changes(balance_input: DataFrame) -> DataFrame:
    """One row per record that decodes without error, copies dropped."""
    rows = (decode_records(balance_input).where(F.col("status").isin(ACCEPTED, DROPPED))
            .select("partition", "offset", "ts", "name", "balance", "published_at",
                    (F.col("status") == ACCEPTED).alias("accepted")))
    return drop_copies(rows)


def rejects(balance_input: DataFrame) -> DataFrame:
    """One row per error record: ``partition, offset, value, reason``."""
    rows = (decode_records(balance_input).where(F.col("status").isin(*ERROR_REASONS))
            .select("partition", "offset", "value", F.col("status").alias("reason")))
    return drop_copies(rows)


def state(balance_input: DataFrame) -> DataFrame:
    """Each account's current state: ``name, balance, latest_change_time, count``."""
    return state_of_changes(drop_copies(accepted_changes(balance_input)))


def state_of_changes(changes: DataFrame) -> DataFrame:
    """Fold accepted changes (one row per record) into each account's current state."""
    return (changes.groupBy("name")
            .agg(F.sum("balance").cast("long").alias("balance"),
                 F.max("published_at").alias("_latest"),
                 F.count(F.lit(1)).alias("count"))
            .select("name", "balance", floor_to_epoch_millis(F.col("_latest")).alias("latest_change_time"), "count"))


def state_at(balance_input: DataFrame, at) -> DataFrame:
    """Each account's state as it stood at ``at`` (records with ``ts <= at``)."""
    return state(balance_input.where(F.col("ts") <= moment(at)))


def _running(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    return running_aggregates(
        changes, keys=["name"], order=LOG_ORDER,
        aggs=[Running("_balance", "sum", "balance"),
              Running("_latest", "max", "published_at"),
              Running("_count", "count", "balance")],
        dedupe_on=RECORD_ID if dedupe else None)


def _latest_before(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Adds ``_latest_before``: the account's largest time over its earlier changes."""
    return running_aggregates(
        changes, keys=["name"], order=LOG_ORDER,
        aggs=[Running("_latest_before", "max", "published_at", inclusive=False)],
        dedupe_on=RECORD_ID if dedupe else None)


def updates(balance_input: DataFrame) -> DataFrame:
    """The account's running state after every accepted change, in log order per account."""
    return updates_of_changes(accepted_changes(balance_input))


def updates_of_changes(changes: DataFrame) -> DataFrame:
    """Running states after each accepted change (copies, if any, are dropped in the scan)."""
    return _running(changes).select(
        "partition", "offset", "name",
        F.col("_balance").cast("long").alias("balance"),
        floor_to_epoch_millis(F.col("_latest")).alias("latest_change_time"),
        F.col("_count").cast("long").alias("count"))


def late_changes(balance_input: DataFrame) -> DataFrame:
    """Accepted changes whose time is before the account's latest change time just before them."""
    changes = accepted_changes(balance_input).select("partition", "offset", "ts", "name", "published_at")
    scanned = _latest_before(changes)
    before = floor_to_epoch_millis(F.coalesce(F.col("_latest_before"), epoch()))
    published = F.timestamp_millis(F.unix_millis(F.col("published_at")))
    return (scanned.select("partition", "offset", "name", published.alias("published_at"),
                           before.alias("latest_change_time"))
            .where(F.col("published_at") < F.col("latest_change_time"))
            .withColumn("lag_ms", F.unix_millis("latest_change_time") - F.unix_millis("published_at")))


def input_quality(balance_input: DataFrame) -> DataFrame:
    """One-row profile: rows, records, null values, errors, dropped, accepted and late changes."""
    # Copies are equal in every column: grouping on all of them counts copies
    # in a hash aggregate (no sort-based first() over text).
    records = (decode_records(balance_input)
               .groupBy(*RECORD_ID, "ts", "status", "name", "balance", "published_at")
               .agg(F.count(F.lit(1)).alias("copies")))
    accepted = _latest_before(records.where(F.col("status") == ACCEPTED)
                              .select("partition", "offset", "ts", "name", "published_at", "copies", "status"),
                              dedupe=False)
    late = F.unix_millis("published_at") < F.unix_millis(
        floor_to_epoch_millis(F.coalesce(F.col("_latest_before"), epoch())))
    flagged = accepted.select("copies", "status", late.alias("late")).unionByName(
        records.where(F.col("status") != ACCEPTED).select("copies", "status", F.lit(False).alias("late")))
    return flagged.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == NULL_VALUE).alias("null_values"),
        F.count_if(F.col("status").isin(*ERROR_REASONS)).alias("errors"),
        F.count_if(F.col("status") == DROPPED).alias("dropped"),
        F.count_if(F.col("status") == ACCEPTED).alias("accepted"),
        F.count_if(F.col("late")).alias("late"),
    )


def repeated_payloads(balance_input: DataFrame) -> DataFrame:
    """Payload texts held by two or more records: ``value, records, first_ts, last_ts``."""
    return (drop_copies(balance_input.select("partition", "offset", "ts", "value").where(F.col("value").isNotNull()))
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("records") >= 2))


def hot_accounts(balance_input: DataFrame, n: int = HOT_N) -> DataFrame:
    """Per UTC day the ``n`` accounts with most accepted changes: ``day, rank, name, changes, share`` of the day's.

    Shows how skewed the account key is, to choose the bucket width of running
    scans. Each task ranks its own accounts first, so a day's final ranking
    gets only ``n`` rows from each.
    """
    per_account = (drop_copies(accepted_changes(balance_input).select("partition", "offset", "ts", "name"))
                   .groupBy(utc_day().alias("day"), "name").agg(F.count(F.lit(1)).alias("changes")))
    totals = per_account.groupBy("day").agg(F.sum("changes").alias("total"))
    most_first = Window.partitionBy("day").orderBy(F.col("changes").desc(), F.col("name").asc())
    top = per_account.withColumn("rank", F.row_number().over(most_first)).where(F.col("rank") <= n)
    return top.join(totals, "day").select("day", "rank", "name", "changes", (F.col("changes") / F.col("total")).alias("share"))


def daily_totals(balance_input: DataFrame) -> DataFrame:
    """Per UTC day of broker time: accepted changes, their total amount and the accounts that changed.

    The day comes from epoch seconds, so it does not depend on the session
    time zone. Distinct accounts are counted in two steps (per day and
    account, then per day), so one busy day is reduced before its final row.
    """
    day = utc_day().alias("day")
    changes = drop_copies(accepted_changes(balance_input).select("partition", "offset", "ts", "name", "balance"))
    per_account = (changes.groupBy(day, "name")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("balance").cast("long").alias("amount")))
    return per_account.groupBy("day").agg(
        F.sum("n").cast("long").alias("changes"), F.sum("amount").cast("long").alias("amount"),
        F.count(F.lit(1)).alias("accounts"))


def top_balances(balance_input: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` accounts with the largest balance (ties by name): ``rank, name, balance, count``."""
    top = state(balance_input).orderBy(F.col("balance").desc(), F.col("name").asc()).limit(n)
    w = Window.orderBy(F.col("balance").desc(), F.col("name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "balance", "count")


def state_records(balance_updates: DataFrame) -> DataFrame:
    """Output-topic records: key = name, value = the state as compact JSON, times in epoch ms."""
    return balance_updates.select(
        "partition", "offset", F.col("name").alias("key"),
        balance_state_json(F.col("name"), F.col("balance"), F.col("latest_change_time"), F.col("count")).alias("value"))


# (spark, folder) entry points ------------------------------------------------------------

def checked_input(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the balance topic once, put its error records into a quarantine, and return the decoded rows.

    The decoded rows are written first, so the quarantine and the job that
    follows read them and no payload is decoded twice.
    """
    decoded = decode_records(read(spark, folder, BALANCE_TOPIC))
    is_error = F.col("status").isin(*ERROR_REASONS)
    staged = write_records(spark, decoded.withColumn("value", F.when(is_error, F.col("value"))), "balance-decoded")
    write_quarantine(spark, rejects(staged), "balance-input")
    return staged


def balance_changes_decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_changes(read(spark, folder, BALANCE_TOPIC))


def balance_input_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write error records with their reason to a quarantine folder and return them."""
    return write_quarantine(spark, rejects(read(spark, folder, BALANCE_TOPIC)), "balance-input", out_dir)


def balance_input_quality(spark: SparkSession, folder: str) -> DataFrame:
    return input_quality(read(spark, folder, BALANCE_TOPIC))


def balance_state(spark: SparkSession, folder: str) -> DataFrame:
    return state(checked_input(spark, folder))


def balance_state_at_time(spark: SparkSession, folder: str, at="2026-02-15 00:00:00") -> DataFrame:
    return state_at(read(spark, folder, BALANCE_TOPIC), at)


def balance_updates(spark: SparkSession, folder: str) -> DataFrame:
    return updates(checked_input(spark, folder))


def balance_output_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the balance output topic (zstd Parquet key/value records, one per update) and return it."""
    return write_records(spark, state_records(updates(checked_input(spark, folder))), "balance-output", out_dir)


def balance_late_changes(spark: SparkSession, folder: str) -> DataFrame:
    return late_changes(read(spark, folder, BALANCE_TOPIC))


def repeated_balance_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_payloads(read(spark, folder, BALANCE_TOPIC))


def balance_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return daily_totals(read(spark, folder, BALANCE_TOPIC))


def balance_hot_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return hot_accounts(read(spark, folder, BALANCE_TOPIC))


def top_balance_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return top_balances(read(spark, folder, BALANCE_TOPIC))
