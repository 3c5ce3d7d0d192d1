"""The favourite-colour job: users per current colour, with retraction.

Valid ``user,colour`` lines are upserted into a table of each user's current
colour (the user-preference table); the table is then counted by colour, so
a user who changes colour leaves the old colour's count and joins the new
one. A colour whose users all left stays with count 0. The preference table
is also published as a changelog for other jobs (the balance-colour join).

Scale notes:

* the current colour per user is a ``max_by`` partial aggregate, immune to
  re-read copies and hot users;
* final counts need one pass and no join: the last line per (user, colour)
  is found with a partial aggregate, the current one per user with a window
  over that user's few colours, then users are summed per colour;
* per-line histories (transitions, count updates, changelog sequence
  numbers) use the time-bucketed running scan, since there are only a
  handful of colours and some users are very active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.colour import parse_colour_line
from tidelog.functions.encode import decimal_text
from tidelog.operators.regroup import group_counts, regroup_deltas, transitions, with_previous_value
from tidelog.operators.running import Running, running_aggregates
from tidelog.operators.tables import changelog_to_table, latest_per_key
from tidelog.plans.common import COLOUR_TOPIC, combine_one_row_results, moment, read
from tidelog.sinks.records import write_quarantine, write_records
from tidelog.sources.topics import LOG_ORDER, RECORD_ID, drop_copies


def parsed_lines(colour_input: DataFrame) -> DataFrame:
    """Every row with its parse: ``partition, offset, ts, value, fields, user, colour, valid``."""
    p = parse_colour_line(F.col("value")).alias("p")
    return colour_input.select("partition", "offset", "ts", "value", p).select(
        "partition", "offset", "ts", "value", "p.fields", "p.user", "p.colour", "p.valid")


def valid_lines(colour_input: DataFrame) -> DataFrame:
    """Valid lines, copies not yet dropped: ``partition, offset, ts, user, colour``."""
    return parsed_lines(colour_input).where("valid").select("partition", "offset", "ts", "user", "colour")


def lines(colour_input: DataFrame) -> DataFrame:
    """One row per valid record: ``partition, offset, ts, user, colour``."""
    return drop_copies(valid_lines(colour_input))


def rejected(colour_input: DataFrame) -> DataFrame:
    """One row per invalid record: ``partition, offset, value, fields, reason``."""
    rows = (parsed_lines(colour_input).where(~F.col("valid"))
            .select("partition", "offset", "value", "fields",
                    F.when(F.col("value").isNull(), F.lit("null")).otherwise(F.lit("fields")).alias("reason")))
    return drop_copies(rows)


def input_quality(colour_input: DataFrame) -> DataFrame:
    """One-row profile: rows, records, null values, valid and invalid lines, users, colours."""
    # Every figure comes from the one grouped-records frame (user and colour
    # are functions of the value, so copies agree on them), so the topic is
    # read once.
    records = (parsed_lines(colour_input)
               .groupBy(*RECORD_ID, "value", "valid", "user", "colour")
               .agg(F.count(F.lit(1)).alias("copies")))
    per_record = records.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"))
    # Distinct values are counted over valid lines without a filter (invalid
    # lines give null, which count ignores), so no predicate is pushed into
    # the scan and the records' shuffle is shared.
    users = (records.select(F.when(F.col("valid"), F.col("user")).alias("u")).distinct()
             .agg(F.count("u").alias("users")))
    colours = (records.select(F.when(F.col("valid"), F.col("colour")).alias("c")).distinct()
               .agg(F.count("c").alias("colours")))
    return combine_one_row_results([per_record, users, colours])


def current_colours(colour_input: DataFrame) -> DataFrame:
    """Each user's current colour and the time of that line: ``user, colour, ts``."""
    return latest_per_key(valid_lines(colour_input), "user", ["colour", "ts"], LOG_ORDER)


def counts(colour_input: DataFrame) -> DataFrame:
    """Users per current colour, 0 for colours everyone left: ``colour, count``.

    One pass over the lines: per (user, colour) the position of the user's
    last line with that colour (a partial aggregate, so copies and very
    active users cost one row per task); per user, the colour with the latest
    position is current (a window over the few colours a user chose); per
    colour, the current users are summed, and colours nobody holds keep 0.
    """
    order = F.struct(*[F.col(c) for c in LOG_ORDER])
    chosen = valid_lines(colour_input).groupBy("user", "colour").agg(F.max(order).alias("_last"))
    per_user = Window.partitionBy("user")
    current = chosen.withColumn("_current", (F.col("_last") == F.max("_last").over(per_user)).cast("int"))
    return current.groupBy("colour").agg(F.sum("_current").cast("long").alias("count"))


def counts_at(colour_input: DataFrame, at) -> DataFrame:
    """Users per colour as it stood at ``at`` (lines with ``ts <= at``)."""
    return counts(colour_input.where(F.col("ts") <= moment(at)))


def with_previous(colour_input: DataFrame) -> DataFrame:
    """Valid records with the user's previous colour: adds ``old_colour`` (null for a first line)."""
    return with_previous_value(valid_lines(colour_input), "user", "colour", LOG_ORDER,
                               previous="old_colour", dedupe_on=RECORD_ID)


def colour_transitions_of(colour_input: DataFrame) -> DataFrame:
    """Every change of a user's colour: ``partition, offset, user, old_colour, new_colour``."""
    return (transitions(with_previous(colour_input), "colour", "old_colour")
            .select("partition", "offset", "user", "old_colour", F.col("colour").alias("new_colour")))


def count_updates(colour_input: DataFrame) -> DataFrame:
    """Each colour's count after every valid line: ``partition, offset, ts, colour, count``.

    A first choice gives one row for the new colour, a restatement one row
    with the unchanged count, a change two rows (old colour after the loss,
    new colour after the gain).
    """
    deltas = regroup_deltas(with_previous(colour_input), "colour", "old_colour", group="group")
    scanned = running_aggregates(
        deltas.select("partition", "offset", "ts", "group", "delta"), keys=["group"], order=LOG_ORDER,
        aggs=[Running("count", "sum", "delta")])
    return scanned.select("partition", "offset", "ts", F.col("group").alias("colour"), F.col("count").cast("long"))


def counts_from_deltas(colour_input: DataFrame) -> DataFrame:
    """Users per colour as the sum of leave-and-join deltas (equals :func:`counts`)."""
    deltas = regroup_deltas(with_previous(colour_input), "colour", "old_colour", group="colour")
    return group_counts(deltas, group="colour")


def flows(colour_input: DataFrame) -> DataFrame:
    """Moves per (old colour, new colour) and the distinct users making them."""
    per_user = (colour_transitions_of(colour_input)
                .groupBy("old_colour", "new_colour", "user").agg(F.count(F.lit(1)).alias("m")))
    return (per_user.groupBy("old_colour", "new_colour")
            .agg(F.sum("m").cast("long").alias("moves"), F.count(F.lit(1)).alias("users")))


def changes_per_user(colour_input: DataFrame) -> DataFrame:
    """Per user: valid lines, changes, distinct colours and current colour."""
    hist = with_previous(colour_input)
    changed = F.col("old_colour").isNotNull() & (F.col("old_colour") != F.col("colour"))
    # One aggregate: Spark plans the distinct count as a pre-aggregation on
    # (user, colour), so a very active user is reduced before its final row.
    return hist.groupBy("user").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(changed).alias("changes"),
        F.count_distinct("colour").alias("colours"),
        F.max_by("colour", F.struct(*[F.col(c) for c in LOG_ORDER])).alias("current_colour"))


def preference_changelog(colour_input: DataFrame) -> DataFrame:
    """The user-preference changelog: one record per valid line with its per-user sequence number and record id."""
    scanned = running_aggregates(valid_lines(colour_input), keys=["user"], order=LOG_ORDER,
                                 aggs=[Running("seq", "count", "colour")], dedupe_on=RECORD_ID)
    return scanned.select("user", F.col("seq").cast("long"), "colour", "ts", *RECORD_ID)


def count_records(colour_counts: DataFrame) -> DataFrame:
    """Output-topic records: key = colour, value = its user count as decimal text."""
    return colour_counts.select(F.col("colour").alias("key"), decimal_text(F.col("count")).alias("value"))


# (spark, folder) entry points ------------------------------------------------------------

def colour_lines_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return lines(read(spark, folder, COLOUR_TOPIC))


def colour_lines_rejected(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write invalid lines with their reason to a quarantine folder and return them."""
    return write_quarantine(spark, rejected(read(spark, folder, COLOUR_TOPIC)), "colour-input", out_dir)


def colour_input_quality(spark: SparkSession, folder: str) -> DataFrame:
    return input_quality(read(spark, folder, COLOUR_TOPIC))


def latest_colour_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return current_colours(read(spark, folder, COLOUR_TOPIC))


def favourite_colour(spark: SparkSession, folder: str) -> DataFrame:
    """The whole colour job: publish the changelog, write each colour with its count, and return the counts."""
    publish_changelog(spark, folder)
    return favourite_colour_records(spark, folder).select(
        F.col("key").alias("colour"), F.col("value").cast("long").alias("count"))


def colour_counts_at_time(spark: SparkSession, folder: str, at="2026-02-15 00:00:00") -> DataFrame:
    return counts_at(read(spark, folder, COLOUR_TOPIC), at)


def colour_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return colour_transitions_of(read(spark, folder, COLOUR_TOPIC))


def colour_count_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Write every update (colour, count as text) in log order per colour, and return the updates."""
    updates = count_updates(read(spark, folder, COLOUR_TOPIC))
    records = updates.select(F.col("colour").alias("key"), decimal_text(F.col("count")).alias("value"), *LOG_ORDER)
    return write_records(spark, records, "colour-count-updates", order=["key", *LOG_ORDER]).select(
        "partition", "offset", F.col("key").alias("colour"), F.col("value").cast("long").alias("count"))


def colour_flows(spark: SparkSession, folder: str) -> DataFrame:
    return flows(read(spark, folder, COLOUR_TOPIC))


def colour_changes_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return changes_per_user(read(spark, folder, COLOUR_TOPIC))


def publish_changelog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the changelog with each user's records in sequence order, and return it as written."""
    return write_records(spark, preference_changelog(read(spark, folder, COLOUR_TOPIC)),
                         "user-preference-changelog", out_dir, order=["user", "seq"])


def user_preference_changelog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return publish_changelog(spark, folder, out_dir).select("user", "seq", "colour", "ts")


def changelog_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the changelog to a folder, read it back and apply it as a table: ``user, colour``."""
    written = user_preference_changelog(spark, folder, out_dir)
    return changelog_to_table(written, "user", "colour", ["seq"]).select("user", "colour")


def favourite_colour_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the colour-count output topic (zstd Parquet key/value records) and return it."""
    return write_records(spark, count_records(counts(read(spark, folder, COLOUR_TOPIC))),
                         "favourite-colour-output", out_dir)
