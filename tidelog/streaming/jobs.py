"""The stream jobs as checkpointed Structured Streaming queries.

Each ``start_*`` function takes its topics as streams of records (or the folders
where topic-export files land) and keeps its results in a
:class:`~tidelog.sinks.batch_store.BatchStore`: the output topic, the state per
key, and the quarantine. A stopped query goes on from its last complete
micro-batch without loss or double counting. See :mod:`tidelog.streaming.batches`.

Output topics have the columns of every topic, ``partition, offset, ts, key,
value``, with the ids and times of the records they come from, so one job's
output is another's input. Each micro-batch adds a heartbeat, a record without
key and value, whose time tells how far the job has come. Input topics may carry
heartbeats too, so that a job that joins two topics need not wait for a quiet one.

A record may arrive in a later micro-batch than records that follow it in the
log. Sums and counts take it in when it comes, so their totals stay right. Where
the order decides the result (a user's colour), it fails the query, unless late
records are allowed; it then counts as the newest.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.balance import ACCEPTED, ERROR_REASONS
from tidelog.functions.colour import parse_colour_line
from tidelog.functions.encode import balance_state_json, colour_balance_json, decimal_text
from tidelog.functions.text import words
from tidelog.operators.fold import fold_onwards, last_states
from tidelog.operators.regroup import regroup_deltas
from tidelog.operators.running import Running, hot_keys, running_aggregates, running_totals
from tidelog.plans.balances import decode_records
from tidelog.plans.common import epoch, floor_to_epoch_millis, utc_day
from tidelog.sinks.batch_store import DELETED, BatchStore
from tidelog.sources.topics import LOG_ORDER, RECORD_ID, TOPIC_SCHEMA, drop_copies, read_topic_stream
from tidelog.streaming.batches import SIDE, MicroBatch, follow, start

# What jobs that depend on log order (colours) do with a record that comes in a
# later micro-batch than records after it: "fail" (the default), or "apply" it
# as the newest, as a consumer that follows arrival order does.
LATE_RECORDS_CONF = "spark.tidelog.lateRecords"


def topic_stream(spark: SparkSession, source: str | DataFrame, max_files: int | None = None) -> DataFrame:
    """A topic as a stream: a folder where its files land, or a stream of records such as ``read_kafka_topic`` gives.

    ``max_files`` limits the files of a micro-batch. Jobs that depend on log
    order then need files that follow one another in it.
    """
    return read_topic_stream(spark, source, max_files) if isinstance(source, str) else source


def _heartbeat(batch: MicroBatch) -> DataFrame:
    """One record without key and value at the time of the newest record read; it has partition -1."""
    return batch.records.agg(F.max("ts").alias("ts")).where("ts is not null").select(
        F.lit(-1).alias("partition"), F.lit(batch.number).cast("long").alias("offset"), "ts",
        F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"))


def _late_records_fail(spark: SparkSession) -> bool:
    choice = spark.conf.get(LATE_RECORDS_CONF, "fail")
    if choice not in ("fail", "apply"):
        raise ValueError(f"{LATE_RECORDS_CONF} is 'fail' or 'apply', not {choice!r}")
    return choice == "fail"


def _in_log_order(spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with ``_reached``, the key's newest place in the log before them; fails on a row before that place."""
    if not _late_records_fail(spark):
        return rows
    message = F.concat(F.lit("record "), "offset", F.lit(" of partition "), "partition", F.lit(
        " came after records that follow it in the log; land whole slices in log order, or allow late records"))
    return rows.where(F.when(F.col("_reached") > F.struct(*order), F.raise_error(message)).otherwise(F.lit(True)))


def _record_order(order: list[str]) -> tuple[Column, Running]:
    return F.struct(*order).alias("_place"), Running("_reached", "max", "_place", inclusive=False)


# word count -------------------------------------------------------------------------------

def _tokens(lines: DataFrame) -> DataFrame:
    return lines.select("partition", "offset", "ts", F.posexplode(words(F.col("value"))).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def start_line_tokens(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str, max_files: int | None = None,
                      **options) -> StreamingQuery:
    """``tokens``: one row per word of each text line, ``partition, offset, pos, word``."""
    def step(batch: MicroBatch) -> dict[str, DataFrame]:
        lines = drop_copies(batch.unread(batch.records.select(*LOG_ORDER, "value")))
        return {"tokens": _tokens(lines).drop("ts")}
    return start(topic_stream(spark, source, max_files), step, out_dir, checkpoint, "line_tokens", **options)


_WORD_COUNT = [Running("count", "count", "pos")]


def start_word_count(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str, max_files: int | None = None,
                     **options) -> StreamingQuery:
    """``counts``: a table of each ``word`` and its ``count``."""
    def step(batch: MicroBatch) -> dict[str, DataFrame]:
        tokens = _tokens(drop_copies(batch.unread(batch.records.select(*LOG_ORDER, "value"))))
        return {"counts": running_totals(tokens, ["word"], LOG_ORDER, _WORD_COUNT, batch.saved("counts", "word"))}
    return start(topic_stream(spark, source, max_files), step, out_dir, checkpoint, "word_count", {"counts": ["word"]}, **options)


def start_word_count_updates(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                             max_files: int | None = None, **options) -> StreamingQuery:
    """``updates``, the word-count output topic: each word's count after every occurrence; and the table ``counts``."""
    def step(batch: MicroBatch) -> dict[str, DataFrame]:
        # Copies of a line give equal words, which meet in one task of the staged rows' shuffle.
        tokens = batch.staged("tokens", _tokens(batch.unread(batch.records.select(*LOG_ORDER, "value"))).distinct())
        order, counts = [*LOG_ORDER, "pos"], batch.saved("counts", "word")
        updates = running_aggregates(tokens, ["word"], order, _WORD_COUNT, earlier=counts, hot=hot_keys(tokens, ["word"]))
        return {"updates": updates.select(*LOG_ORDER, "pos", F.col("word").alias("key"), decimal_text(F.col("count")).alias("value")),
                "counts": running_totals(tokens, ["word"], order, _WORD_COUNT, counts)}
    return start(topic_stream(spark, source, max_files), step, out_dir, checkpoint, "word_count_updates", {"counts": ["word"]}, **options)


# balance ----------------------------------------------------------------------------------

BALANCE_TOTALS = [Running("balance_sum", "sum", "balance"), Running("latest", "max", "published_at"), Running("count", "count", "balance")]


def balance_totals(changes: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Saved state of the accounts in ``changes`` (each accepted change once), from which the balance job can go on."""
    return running_totals(changes, ["name"], LOG_ORDER, BALANCE_TOTALS, earlier)


def balance_states(totals: DataFrame) -> DataFrame:
    """``name, balance, latest_change_time, count`` from running or saved totals."""
    return totals.select(*[c for c in totals.columns if c in (*LOG_ORDER, "day", "old_balance")], "name", F.col("balance_sum").cast("long").alias("balance"),
                         floor_to_epoch_millis(F.coalesce("latest", epoch())).alias("latest_change_time"), "count")


def decoded_changes(batch: MicroBatch, copies: bool = False) -> tuple[DataFrame, DataFrame]:
    """A micro-batch's accepted balance changes, and its records that cannot be applied with their reason; each once.

    With ``copies`` the changes may still hold copies, for scans that drop them in a shuffle of their own.
    """
    is_error = F.col("status").isin(*ERROR_REASONS)
    decoded = batch.unread(decode_records(batch.records)).withColumn("value", F.when(is_error, F.col("value")))
    found = decoded.where(is_error | (F.col("status") == ACCEPTED))
    rows = batch.staged("decoded", found if copies else found.distinct())
    quarantine = rows.where(is_error).select(*LOG_ORDER, "value", F.col("status").alias("reason"))
    return (rows.where(F.col("status") == ACCEPTED).select(*LOG_ORDER, "name", "balance", "published_at"),
            quarantine.distinct() if copies else quarantine)


def _day_totals(changes: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """What each UTC day added to each account, for the days in ``changes``."""
    dated = changes.withColumn("day", utc_day())
    if earlier is not None:
        earlier = earlier.join(dated.select("day").distinct(), "day", "left_semi")
    return running_totals(dated, ["day", "name"], LOG_ORDER, BALANCE_TOTALS, earlier)


def state_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """What changed from day to day in the saved states of a balance stream that runs with ``by_day``.

    One row per UTC day and account that changed on it: ``day, name, old_balance``
    (null for a new account) and the state at the day's end, ``balance,
    latest_change_time, count``. Changes that came late stand on their own day.
    """
    days = BatchStore(spark, out_dir).current("days", ["day", "name"]).select(
        "day", "name", *[F.col(a.name).alias(f"day_{a.name}") for a in BALANCE_TOTALS])
    onwards = [Running(a.name, "sum" if a.kind == "count" else a.kind, f"day_{a.name}") for a in BALANCE_TOTALS]
    # An account has one row a day at most, so none is hot.
    ends = running_aggregates(days, ["name"], ["day"], [*onwards, Running("old_balance", "sum", "day_balance_sum", inclusive=False)],
                              hot=[])
    return balance_states(ends).select("day", "name", "old_balance", "balance", "latest_change_time", "count")


def start_balances(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str, max_files: int | None = None,
                   by_day: bool = False, **options) -> StreamingQuery:
    """Follow every account's balance.

    ``updates`` is the balance output topic: the account's state after each
    accepted change as JSON, and as columns. ``states`` holds the totals per
    account, ``quarantine`` the records that cannot be applied with their reason.
    With ``by_day`` the totals are also saved for each day; see :func:`state_changes`.
    """
    def step(batch: MicroBatch) -> dict[str, DataFrame]:
        changes, quarantine = decoded_changes(batch, copies=True)
        states = balance_states(running_aggregates(changes, ["name"], LOG_ORDER, BALANCE_TOTALS, dedupe_on=RECORD_ID,
                                                   earlier=batch.saved("states", "name"), hot=hot_keys(changes, ["name"])))
        value = balance_state_json(F.col("name"), F.col("balance"), F.col("latest_change_time"), F.col("count"))
        updates = states.select(*LOG_ORDER, F.col("name").alias("key"), value.alias("value"), "balance", "latest_change_time", "count")
        updates = batch.written("updates", updates.unionByName(_heartbeat(batch), allowMissingColumns=True))
        # Accepted changes are positive, so an account's last state has the largest value of each column.
        last = updates.where("key is not null").groupBy(F.col("key").alias("name")).agg(
            F.max("balance").alias("balance_sum"), F.max("latest_change_time").alias("latest"), F.max("count").alias("count"))
        days = {"days": _day_totals(drop_copies(changes), batch.saved("days", "day", "name"))} if by_day else {}
        return {"states": last, "quarantine": quarantine, **days}
    keyed = {"states": ["name"], **({"days": ["day", "name"]} if by_day else {})}
    return start(topic_stream(spark, source, max_files), step, out_dir, checkpoint, "balances", keyed, **options)


def hand_over(spark: SparkSession, changes: DataFrame, out_dir: str) -> None:
    """Save the states after ``changes`` (each accepted change once) as the start of a balance stream that is to run into ``out_dir``.

    Feed the stream only records after these. Calling it again changes nothing.
    """
    store = BatchStore(spark, out_dir)
    if not store.holds(-1):
        empty = {"updates": "partition int, offset long, ts timestamp, key string, value string, balance long, latest_change_time timestamp, count long",
                 "quarantine": "partition int, offset long, ts timestamp, value string, reason string",
                 "read_offsets": "side int, partition int, block long, bits binary"}
        store.write(-1, {"states": balance_totals(changes), "days": _day_totals(changes), **{name: spark.createDataFrame([], schema) for name, schema in empty.items()}})


def start_fold(spark: SparkSession, source: str | DataFrame, prepare: Callable[[DataFrame], DataFrame], key: str, state: T.StructType,
               initial: tuple, step: Callable[[Any, Any, Any], tuple], out_dir: str, checkpoint: str, max_files: int | None = None,
               **options) -> StreamingQuery:
    """Run a caller's own fold per key in log order; see :func:`tidelog.operators.fold.fold_onwards`.

    ``prepare`` turns topic records into the rows to fold and keeps their place
    in the log. ``updates`` has these rows with the state after each, ``states``
    the last state per key.
    """
    def fold(batch: MicroBatch) -> dict[str, DataFrame]:
        rows = batch.unread(prepare(batch.records)).distinct()
        folded = batch.staged("folded", fold_onwards(rows, key, LOG_ORDER, state, initial, step, batch.saved("states", key)))
        return {"updates": folded, "states": last_states(folded, key, LOG_ORDER, state)}
    return start(topic_stream(spark, source, max_files), fold, out_dir, checkpoint, "fold", {"states": [key]}, **options)


# colours ----------------------------------------------------------------------------------

_COUNT = [Running("count", "sum", "delta")]


def start_colours(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str, max_files: int | None = None,
                  **options) -> StreamingQuery:
    """Follow every user's favourite colour and count users per colour.

    ``changelog`` is the user-preference topic: key = user, value = colour, with
    the colour before and the user's number of lines so far. ``updates`` is the
    favourite-colour output topic: a colour's count after each line that names
    or leaves it. ``counts`` holds the count per colour, 0 where all have left.
    """
    def step(batch: MicroBatch) -> dict[str, DataFrame]:
        place, reached = _record_order(LOG_ORDER)
        aggs = [Running("old_colour", "last", "colour", inclusive=False), Running("seq", "count", "colour"), reached]
        parsed = batch.records.select(*LOG_ORDER, parse_colour_line(F.col("value")).alias("p")).where("p.valid")
        lines = batch.staged("lines", batch.unread(parsed.select(*LOG_ORDER, "p.user", "p.colour")))
        users = batch.saved("users", "user")
        history = batch.staged("history", _in_log_order(
            spark, running_aggregates(lines.select("*", place), ["user"], LOG_ORDER, aggs, dedupe_on=RECORD_ID, earlier=users,
                                      hot=hot_keys(lines, ["user"])), LOG_ORDER).drop("_place", "_reached"))
        deltas = regroup_deltas(history, "colour", "old_colour").select(*LOG_ORDER, F.col("group").alias("name"), "delta")
        counts = batch.saved("counts", "name")
        counted = running_aggregates(deltas, ["name"], LOG_ORDER, _COUNT, earlier=counts)
        changelog = history.select(*LOG_ORDER, F.col("user").alias("key"), F.col("colour").alias("value"), "old_colour", "seq")
        return {"changelog": changelog.unionByName(_heartbeat(batch), allowMissingColumns=True),
                "updates": counted.select(*LOG_ORDER, F.col("name").alias("key"), decimal_text(F.col("count")).alias("value")),
                "users": running_totals(history.select(*LOG_ORDER, "user", "colour", place), ["user"], LOG_ORDER, aggs, users),
                "counts": running_totals(deltas, ["name"], LOG_ORDER, _COUNT, counts)}
    return start(topic_stream(spark, source, max_files), step, out_dir, checkpoint, "colours", {"users": ["user"], "counts": ["name"]},
                 **options)


def start_preference_table(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                           max_files: int | None = None, **options) -> StreamingQuery:
    """``preferences``: a table of ``user, colour`` from a preference changelog; see :func:`preferences`.

    The last record of a key by offset decides, so copies and late records change nothing.
    """
    def step(batch: MicroBatch) -> dict[str, DataFrame]:
        last = F.max_by(F.struct("value", "offset"), "offset").alias("last")
        return {"preferences": batch.records.where("key is not null").groupBy(F.col("key").alias("user")).agg(last).select(
            "user", F.col("last.value").alias("colour"), "last.offset", F.col("last.value").isNull().alias(DELETED))}
    return start(topic_stream(spark, source, max_files), step, out_dir, checkpoint, "preference_table", **options)


def preferences(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table that :func:`start_preference_table` maintains."""
    return BatchStore(spark, out_dir).current("preferences", ["user"], "offset").select("user", "colour")


def compact_preferences(spark: SparkSession, out_dir: str) -> bool:
    """Merge the batches of the preference table; may run beside its stream. False if there is nothing to merge."""
    return BatchStore(spark, out_dir).compact("preferences", ["user"], "offset")


# balances with colours --------------------------------------------------------------------

_TABLE, _STREAM = 0, 1


def start_balance_colours(spark: SparkSession, balances: str | DataFrame, colours: str | DataFrame, out_dir: str, checkpoint: str,
                          max_files: int | None = None, **options) -> StreamingQuery:
    """Join the balance output topic to the preference changelog: each balance with the account's colour at its time.

    ``updates`` is the balance-colour output topic, with name, colour and balance
    as columns. Records wait until both topics have passed their time, whichever
    job is ahead; ``waiting`` holds them between micro-batches. A topic has
    passed a time when a record or heartbeat of that time has come.
    """
    def side(source: str | DataFrame, number: int) -> DataFrame:
        return topic_stream(spark, source, max_files).select(F.lit(number).alias(SIDE), *TOPIC_SCHEMA.names)

    order = ["ts", SIDE, *RECORD_ID]

    def both_passed(passed: DataFrame) -> int | None:
        """The time that both topics have passed; None until both have been heard of."""
        return passed.agg(F.when(F.count("*") == 2, F.min(F.unix_micros("ts")))).first()[0]

    def check_order(batch: MicroBatch, records: DataFrame, until: int, accounts: DataFrame) -> None:
        """Fail on new records that belong before one already joined; those can only be from times passed before."""
        place, _ = _record_order(order)
        late = records.where(F.col("ts") <= F.timestamp_micros(F.lit(until))).select("key", *order, place)
        first = late.agg(F.min("ts").alias("ts")).first().ts
        if first is not None:
            joined = batch.store.read("updates").where(F.col("ts") >= F.lit(first)).withColumn(SIDE, F.lit(_STREAM)).select("key", place.alias("_reached"))
            reached = joined.unionByName(accounts.select("key", "_reached")).join(late, "key", "left_semi").groupBy("key").agg(
                F.max("_reached").alias("_reached"))
            _in_log_order(batch.store.spark, late.join(reached, "key"), order).count()

    def step(batch: MicroBatch) -> dict[str, DataFrame]:
        place, reached = _record_order(order)
        entry = Running("entry", "last", "setting")
        passed = batch.records.groupBy(SIDE).agg(F.max("ts").alias("ts"))
        before, waiting = batch.saved("passed", SIDE), batch.store.last("waiting")
        if before is not None:
            passed = passed.unionByName(before).groupBy(SIDE).agg(F.max("ts").alias("ts"))
        passed = batch.staged("passed", passed)
        ready = F.coalesce(F.col("ts") <= F.timestamp_micros(F.lit(both_passed(passed)).cast("long")), F.lit(False))
        accounts = batch.saved("accounts", "key")
        new = batch.unread(batch.records).where("key is not null")
        if before is not None and _late_records_fail(spark) and (until := both_passed(before)) is not None:
            check_order(batch, new, until, accounts)
        arrived, rows = [r if waiting is None else r.unionByName(waiting) for r in (batch.records, new)]
        setting = F.when(F.col(SIDE) == _TABLE, F.struct(F.col("value").alias("colour"))).alias("setting")
        balance = F.when(F.col(SIDE) == _STREAM, F.from_json("value", "balance long")["balance"]).alias("balance")
        # Only typed columns are shuffled and sorted, not the payloads.
        now = rows.where(ready).select(*order, "key", setting, balance)
        joined = running_aggregates(now, ["key"], order, [entry], dedupe_on=[SIDE, *RECORD_ID], earlier=accounts,
                                    hot=hot_keys(arrived.where(ready), ["key"])).where(F.col(SIDE) == _STREAM)
        typed = joined.select(*LOG_ORDER, "key", F.col("entry.colour").alias("colour"), "balance")
        # Copies change neither the last entry nor the place it reaches.
        entries = now.where(F.col(SIDE) == _TABLE).select("*", place)
        return {"updates": typed.withColumn("value", colour_balance_json(F.col("colour"), F.col("balance"))),
                "accounts": running_totals(entries, ["key"], order, [entry, reached], accounts), "passed": passed,
                "waiting": rows.where(~ready).distinct()}

    both = side(colours, _TABLE).unionByName(side(balances, _STREAM))
    return start(both, step, out_dir, checkpoint, "balance_colours", {"accounts": ["key"], "passed": [SIDE]}, **options)


def output_topic(spark: SparkSession, out_dir: str, table: str = "updates") -> DataFrame:
    """An output topic's records so far, without heartbeats."""
    return BatchStore(spark, out_dir).read(table).where("key is not null")


def output_stream(spark: SparkSession, out_dir: str, table: str = "updates") -> DataFrame:
    """Another job's output topic as the input of a stream job, heartbeats included."""
    return follow(spark, out_dir, table, TOPIC_SCHEMA)


def publish_to_kafka(spark: SparkSession, out_dir: str, table: str, checkpoint: str, options: dict[str, str],
                     available_now: bool = True) -> StreamingQuery:
    """Send another job's output topic to a Kafka topic, each key's records in log order.

    ``options`` name the broker and the ``topic`` and pass security settings
    (``kafka.*``). After a failure records may be sent again. Needs Spark's Kafka
    connector on the classpath.
    """
    def send(batch: DataFrame, number: int) -> None:
        records = batch.where("key is not null").repartition("key").sortWithinPartitions("key", *LOG_ORDER)
        records.select("key", "value").write.format("kafka").options(**options).save()

    writer = output_stream(spark, out_dir, table).writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
