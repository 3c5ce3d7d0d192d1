"""The preference table and the balance-colour join.

The user-preference changelog (key = user, value = colour, null deletes) is
read as a table, and each balance update is joined to the account's colour
*as of* that update: the last changelog record for the name at or before
the update's time, in log order. Later preference changes never revise
earlier output. A second form joins to the final table, as a job that loads
the table once would.

Scale notes:

* the snapshot is a ``max_by`` partial aggregate per key;
* the as-of join and the running balance are computed in one skew-safe
  scan over the union of both topics (:mod:`tidelog.operators.asof`), so
  the hot demo account is spread over time buckets;
* joins to the snapshot are ordinary equi-joins; Spark picks broadcast only
  when the snapshot's measured size allows (adaptive execution), and splits
  a hot account's partition when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.encode import colour_balance_json
from tidelog.operators.asof import asof_left_join
from tidelog.operators.running import DEFAULT_BUCKET_SECONDS, Running, running_aggregates
from tidelog.operators.tables import changelog_to_table, latest_per_key
from tidelog.plans import balances, colours
from tidelog.plans.common import BALANCE_TOPIC, PREFERENCE_TOPIC, combine_one_row_results, moment, read, utc_day
from tidelog.sinks.records import write_records
from tidelog.sources.topics import LOG_ORDER, RECORD_ID, drop_copies


def snapshot(preference_changelog: DataFrame) -> DataFrame:
    """The preference table: per user the last record in offset order decides; null deletes."""
    table = changelog_to_table(preference_changelog.select("key", "value", "offset"), "key", "value", ["offset"])
    return table.select(F.col("key").alias("user"), F.col("value").alias("colour"))


def snapshot_at(preference_changelog: DataFrame, at) -> DataFrame:
    """The preference table as it stood at ``at`` (records with ``ts <= at``)."""
    return snapshot(preference_changelog.where(F.col("ts") <= moment(at)))


def _with_colour_as_of(balance_input: DataFrame, table_log: DataFrame) -> DataFrame:
    """Accepted balance changes with the colour as of each and the running balance."""
    changes = balances.accepted_changes(balance_input).select("partition", "offset", "ts", "name", "balance")
    return asof_left_join(
        changes, table_log, key="name", value="colour", out="colour", order=LOG_ORDER,
        stream_running=[Running("running_balance", "sum", "balance")], dedupe_on=RECORD_ID)


def _balance_colour_with_time(balance_input: DataFrame, preference_changelog: DataFrame) -> DataFrame:
    table_log = (preference_changelog.where(F.col("key").isNotNull())
                 .select(F.col("key").alias("name"), "ts", "partition", "offset", F.col("value").alias("colour")))
    joined = _with_colour_as_of(balance_input, table_log)
    return joined.select("partition", "offset", "ts", "name", "colour",
                         F.col("running_balance").cast("long").alias("balance"))


def balance_colour(balance_input: DataFrame, preference_changelog: DataFrame) -> DataFrame:
    """Each accepted balance change with the colour at that moment and the running balance."""
    return _balance_colour_with_time(balance_input, preference_changelog).drop("ts")


def latest_colour_balance(balance_input: DataFrame, preference_changelog: DataFrame) -> DataFrame:
    """What the compacted balance-colour topic keeps: per account its last record.

    Columns ``name, colour, balance, partition, offset``: the account's
    last accepted change in log order, with the colour as of that change.
    """
    joined = _balance_colour_with_time(balance_input, preference_changelog)
    last = latest_per_key(joined, "name", ["colour", "balance", "partition", "offset"], LOG_ORDER)
    return last.select("name", "colour", "balance", "partition", "offset")


def changelog_quality(preference_changelog: DataFrame) -> DataFrame:
    """One-row profile of the preference changelog topic.

    ``rows`` (all rows), ``records`` (distinct record ids); over records:
    ``null_keys``, ``tombstones`` (keyed deletes), ``updates`` (keyed sets),
    ``keys`` (distinct keys) and ``present_keys`` (keys in the final table).
    """
    # Every figure comes from the one grouped-records frame, so the topic is
    # read once.
    records = (preference_changelog.groupBy(*RECORD_ID, "key", "value")
               .agg(F.count(F.lit(1)).alias("copies")))
    per_record = records.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("key").isNotNull() & F.col("value").isNull()).alias("tombstones"),
        F.count_if(F.col("key").isNotNull() & F.col("value").isNotNull()).alias("updates"))
    # Conditions are counted, not filtered: a filter would be pushed into the
    # scan and keep this branch from sharing the records' shuffle.
    last = (records.groupBy("key").agg(F.max_by("value", "offset").alias("_last"))
            .agg(F.count_if(F.col("key").isNotNull()).alias("keys"),
                 F.count_if(F.col("key").isNotNull() & F.col("_last").isNotNull()).alias("present_keys")))
    return combine_one_row_results([per_record, last])


def _changelog_steps(preference_changelog: DataFrame) -> DataFrame:
    """Keyed changelog records as ``user, ts, partition, offset, entry``; an entry holds the colour, null for a delete.

    The entry itself is never null, so "the last entry" can be a delete.
    """
    return preference_changelog.where(F.col("key").isNotNull()).select(
        F.col("key").alias("user"), "ts", "partition", "offset", F.struct(F.col("value").alias("colour")).alias("entry"))


def colour_periods(preference_changelog: DataFrame) -> DataFrame:
    """The changelog as a history table: ``user, colour, valid_from, valid_to`` (null while it lasts).

    One row per unbroken span with the same colour. Of records with equal
    ``ts`` only the last takes effect. Both scans spread a user with many
    records over time buckets; the second one runs backwards over the changes
    to find where each span ends.
    """
    moments = (_changelog_steps(preference_changelog).groupBy("user", "ts")
               .agg(F.max_by("entry", F.struct("partition", "offset")).alias("entry")))
    changes = (running_aggregates(moments, ["user"], ["ts"], [Running("before", "last", "entry", inclusive=False)])
               .where(~F.col("entry.colour").eqNullSafe(F.col("before.colour")))
               .select("user", "ts", F.col("entry.colour").alias("colour"), (-F.unix_micros("ts")).alias("backwards")))
    ends = running_aggregates(changes, ["user"], ["backwards"], [Running("valid_to", "last", "ts", inclusive=False)],
                              bucket=F.floor(F.col("backwards") / (DEFAULT_BUCKET_SECONDS * 1_000_000)))
    return ends.where(F.col("colour").isNotNull()).select("user", "colour", F.col("ts").alias("valid_from"), "valid_to")


def changelog_deletes(preference_changelog: DataFrame) -> DataFrame:
    """Per user with deletes: ``deletes, empty_deletes, set_again``.

    An empty delete finds the user without a preference; ``set_again`` counts
    colours set for a user who had one before but has none now.
    """
    steps = _changelog_steps(preference_changelog).withColumn("colour", F.col("entry.colour"))
    scanned = running_aggregates(
        steps, ["user"], LOG_ORDER, [Running("before", "last", "entry", inclusive=False),
                                     Running("sets_before", "count", "colour", inclusive=False)], dedupe_on=RECORD_ID)
    is_delete, without = F.col("colour").isNull(), F.col("before.colour").isNull()
    return scanned.groupBy("user").agg(
        F.count_if(is_delete).alias("deletes"),
        F.count_if(is_delete & without).alias("empty_deletes"),
        F.count_if(~is_delete & without & (F.col("sets_before") > 0)).alias("set_again")).where("deletes > 0")


def balance_final_colour(balance_input: DataFrame, preference_changelog: DataFrame) -> DataFrame:
    """Each balance update with the account's colour in the final preference table."""
    updates = balances.updates(balance_input).select("partition", "offset", "name", "balance")
    table = snapshot(preference_changelog)
    return (updates.join(table, updates["name"] == table["user"], "left")
            .select("partition", "offset", "name", "colour", "balance"))


def asof_vs_final(balance_input: DataFrame, preference_changelog: DataFrame) -> DataFrame:
    """Balance updates whose colour at the time differs from the final colour (nulls equal)."""
    asof = balance_colour(balance_input, preference_changelog).withColumnRenamed("colour", "asof_colour")
    table = snapshot(preference_changelog).withColumnRenamed("colour", "final_colour")
    joined = asof.join(table, asof["name"] == table["user"], "left")
    return (joined.where(~F.col("asof_colour").eqNullSafe(F.col("final_colour")))
            .select("partition", "offset", "name", "asof_colour", "final_colour"))


def balance_totals_by_colour(balance_input: DataFrame, preference_changelog: DataFrame) -> DataFrame:
    """Names and total current balance per current colour (null for names without one)."""
    state = balances.state(balance_input)
    table = snapshot(preference_changelog)
    joined = state.join(table, state["name"] == table["user"], "left")
    return joined.groupBy("colour").agg(F.count(F.lit(1)).alias("names"),
                                        F.sum("balance").cast("long").alias("total_balance"))


def balance_by_colour_and_day(balance_input: DataFrame, preference_changelog: DataFrame) -> DataFrame:
    """Accounts and total balance under each colour at the end of every UTC day: ``day, colour, names, total_balance``.

    Days without any record in either topic have no rows. An account costs a
    row only for days on which it changes: it then leaves its old colour with
    its old balance and joins the new one. These moves add up per colour and
    day, and only their sums are carried on over quiet days.
    """
    changes = drop_copies(balances.accepted_changes(balance_input).select(*LOG_ORDER, "name", "balance"))
    amounts = changes.groupBy("name", utc_day().alias("day")).agg(F.sum("balance").alias("amount"))
    entries = _changelog_steps(preference_changelog).groupBy(F.col("user").alias("name"), utc_day().alias("day")) \
        .agg(F.max_by("entry", F.struct(*LOG_ORDER)).alias("entry"))
    steps = amounts.unionByName(entries, allowMissingColumns=True).groupBy("name", "day") \
        .agg(F.max("amount").alias("amount"), F.max("entry").alias("entry"))
    scanned = running_aggregates(steps, ["name"], ["day"], [
        Running("old_total", "sum", "amount", inclusive=False), Running("old_entry", "last", "entry", inclusive=False),
        Running("total", "sum", "amount"), Running("new_entry", "last", "entry")], bucket=F.unix_date("day").cast("long"))

    def move(entry: str, total: str, sign: int) -> Column:
        # An account is there from its first accepted change on.
        return F.when(F.col(total).isNotNull(), F.struct(F.col(f"{entry}.colour").alias("colour"), F.lit(sign).alias("names"),
                                                         (F.col(total) * sign).alias("balance")))
    moves = scanned.select("day", F.explode(F.array_compact(F.array(
        move("old_entry", "old_total", -1), move("new_entry", "total", 1)))).alias("m")).select("day", "m.*")
    per_day = moves.groupBy("colour", "day").agg(F.sum("names").alias("names"), F.sum("balance").alias("balance"))

    days = balance_input.select(utc_day().alias("day")).union(preference_changelog.select(utc_day())).distinct()
    last = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    by_day = Window.partitionBy("colour").orderBy("day")
    sums = per_day.select("colour", "day", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("until"),
                          F.sum("names").over(by_day).alias("names"), F.sum("balance").over(by_day).cast("long").alias("total_balance"))
    return (sums.where("names > 0").withColumn("day", F.explode(F.sequence("day", "until"))).join(days, "day", "left_semi")
            .select("day", "colour", "names", "total_balance"))


def balance_derived_colour(balance_input: DataFrame, changelog: DataFrame) -> DataFrame:
    """Balance changes joined, as of each, to a changelog as the colour job publishes it."""
    published = changelog.select(F.col("user").alias("name"), "ts", "partition", "offset", "colour")
    joined = _with_colour_as_of(balance_input, published)
    return joined.select("partition", "offset", "name", "colour",
                         F.col("running_balance").cast("long").alias("balance"))


def colour_balance_record_rows(joined: DataFrame) -> DataFrame:
    """Output-topic records: key = name, value = ``{"colour":C,"balance":B}``."""
    return joined.select("partition", "offset", F.col("name").alias("key"),
                         colour_balance_json(F.col("colour"), F.col("balance")).alias("value"))


# (spark, folder) entry points ------------------------------------------------------------

def preference_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot(read(spark, folder, PREFERENCE_TOPIC))


def preference_snapshot_at_time(spark: SparkSession, folder: str, at="2026-02-15 00:00:00") -> DataFrame:
    return snapshot_at(read(spark, folder, PREFERENCE_TOPIC), at)


def preference_periods(spark: SparkSession, folder: str) -> DataFrame:
    return colour_periods(read(spark, folder, PREFERENCE_TOPIC))


def preference_changelog_deletes(spark: SparkSession, folder: str) -> DataFrame:
    return changelog_deletes(read(spark, folder, PREFERENCE_TOPIC))


def balance_with_colour(spark: SparkSession, folder: str) -> DataFrame:
    return balance_colour(balances.checked_input(spark, folder), read(spark, folder, PREFERENCE_TOPIC))


def balance_with_final_colour(spark: SparkSession, folder: str) -> DataFrame:
    return balance_final_colour(read(spark, folder, BALANCE_TOPIC), read(spark, folder, PREFERENCE_TOPIC))


def colour_asof_vs_final(spark: SparkSession, folder: str) -> DataFrame:
    return asof_vs_final(read(spark, folder, BALANCE_TOPIC), read(spark, folder, PREFERENCE_TOPIC))


def colour_balance_totals(spark: SparkSession, folder: str) -> DataFrame:
    return balance_totals_by_colour(read(spark, folder, BALANCE_TOPIC), read(spark, folder, PREFERENCE_TOPIC))


def colour_balance_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return balance_by_colour_and_day(read(spark, folder, BALANCE_TOPIC), read(spark, folder, PREFERENCE_TOPIC))


def balance_with_derived_colour(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the colour job's changelog, then join the balance changes to it."""
    return balance_derived_colour(read(spark, folder, BALANCE_TOPIC), colours.publish_changelog(spark, folder))


def colour_balance_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_colour_balance(read(spark, folder, BALANCE_TOPIC), read(spark, folder, PREFERENCE_TOPIC))


def preference_changelog_quality(spark: SparkSession, folder: str) -> DataFrame:
    return changelog_quality(read(spark, folder, PREFERENCE_TOPIC))


def colour_balance_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the balance-colour output topic (zstd Parquet key/value records) and return it."""
    joined = balance_colour(balances.checked_input(spark, folder), read(spark, folder, PREFERENCE_TOPIC))
    return write_records(spark, colour_balance_record_rows(joined), "balance-colour-changes", out_dir)
