"""Streams give the batch jobs' rows, however their input lands and wherever they stop."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tidelog.plans import balances, joins, words
from tidelog.session import new_work_dir
from tidelog.sinks.batch_store import BatchStore
from tidelog.sources.topics import TOPIC_SCHEMA, read_topic, topic_path
from tidelog.streaming import batches, corrections, jobs
from tidelog.testing import diff_rows, spark_rows

BALANCE = ["partition", "offset", "name", "balance", "latest_change_time", "count"]


def land_later_half_first(spark, folder, topic, landing):
    source = read_topic(spark, topic_path(folder, topic))
    middle = source.agg(F.percentile_approx(F.unix_micros("ts"), 0.5).alias("m")).first().m
    for half in (F.unix_micros("ts") > middle, F.unix_micros("ts") <= middle):
        source.where(half).repartition(2).write.mode("append").parquet(landing)


@pytest.fixture
def run(spark, data_dir):
    """Land the later half of a topic first, run a job over it, and return its store."""
    def late(start, topic, **options):
        root = new_work_dir(spark, "late")
        land_later_half_first(spark, os.path.join(data_dir, "sf0.001"), topic, f"{root}/landing")
        start(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint", **options).awaitTermination()
        return BatchStore(spark, f"{root}/out")
    return late


def same(found, plan, spark, data_dir):
    expected = plan(spark, os.path.join(data_dir, "sf0.001"))
    return diff_rows(spark_rows(found.select(*expected.columns)), spark_rows(expected)) == []


def test_late_records_count(spark, data_dir, run):
    assert same(run(jobs.start_line_tokens, "text_input", max_files=1).read("tokens"), words.line_tokens, spark, data_dir)
    assert same(run(jobs.start_word_count, "text_input", max_files=2).current("counts", ["word"]), words.word_count, spark, data_dir)
    store = run(jobs.start_balances, "balance_input", max_files=1)
    assert same(jobs.balance_states(store.current("states", ["name"])), balances.balance_state, spark, data_dir)
    assert same(store.read("quarantine"), balances.balance_input_rejects, spark, data_dir)
    assert same(run(jobs.start_preference_table, "preference_changelog", max_files=1).current("preferences", ["user"], "offset"),
                joins.preference_snapshot, spark, data_dir)


def test_one_micro_batch_is_put_in_log_order(spark, data_dir, run):
    updates = jobs.output_topic(spark, run(jobs.start_balances, "balance_input").path)
    assert same(updates.withColumnRenamed("key", "name"), balances.balance_updates, spark, data_dir)


def test_colours_fail_on_lines_that_come_late(run):
    with pytest.raises(StreamingQueryException, match="follow it in the log"):
        run(jobs.start_colours, "colour_input", max_files=1)


def change(offset, second, name="ann", amount=1):
    return (offset % 3, offset, dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second), None,
            f'{{"name":"{name}","balance":{amount},"publishedAt":1000}}')


def test_a_batch_that_runs_again_changes_nothing(spark):
    """The same records as the same batch, as a batch of its own, and within one batch."""
    root = new_work_dir(spark, "again")
    rows = [change(i, i) for i in range(10)]
    spark.createDataFrame(rows + rows[:3], TOPIC_SCHEMA).write.parquet(f"{root}/landing")
    for checkpoint in ("first", "second"):  # a new checkpoint starts again from batch 0
        jobs.start_balances(spark, f"{root}/landing", f"{root}/out", f"{root}/{checkpoint}").awaitTermination()
    spark.createDataFrame(rows[5:] + [change(10, 10)], TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/landing")
    jobs.start_balances(spark, f"{root}/landing", f"{root}/out", f"{root}/first").awaitTermination()
    found = jobs.output_topic(spark, f"{root}/out").select("offset", "balance").collect()
    assert sorted(map(tuple, found)) == [(i, i + 1) for i in range(11)]


def test_read_offsets_are_exact(spark):
    """Offsets around the ends of blocks, blocks that fill up, and a partition of its own for each side."""
    root = new_work_dir(spark, "offsets")
    store = BatchStore(spark, root)
    read = set()
    spans = [range(0, 40_000), range(50_000, 50_010), range(39_990, 50_005), range(65_530, 65_540), [0, 70_000]]
    for number, span in enumerate(spans):
        records = spark.createDataFrame([(0, o) for o in span], "partition int, offset long")
        batch = batches.MicroBatch(records, number, store, store.new_folder("x"))
        asked = spark.createDataFrame([(p, o) for o in [0, 1, 32768, 32769, 39_999, 40_000, 49_999, 50_009, 50_010, 65_536, 65_537] for p in (0, 1)],
                                      "partition int, offset long")
        assert {tuple(r) for r in batch.unread(asked).collect()} == {tuple(r) for r in asked.collect()} - read
        store.write(number, {"read_offsets": batch.read_offsets()})
        read |= {(0, o) for o in span}
    blocks = store.current("read_offsets", ["side", "partition", "block"])
    assert blocks.where("block = 1 and bits is null").count() == 1


def test_a_hot_account_is_spread_over_tasks(spark):
    # Few rows would otherwise be put into one task after the shuffle.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = spark.range(3000).select(F.lit("ann").alias("name"), F.timestamp_seconds(F.col("id") * 60).alias("ts"), F.lit(0).alias("partition"),
                                    F.col("id").alias("offset"), F.lit(1).alias("balance"), F.timestamp_seconds(F.lit(1)).alias("published_at"))
    scanned = jobs.running_aggregates(rows, ["name"], ["ts", "partition", "offset"], jobs.BALANCE_TOTALS, earlier=jobs.balance_totals(rows))
    parts = scanned.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.min("balance_sum").alias("least")).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(parts) > 4 and max(r.n for r in parts) < 1500 and min(r.least for r in parts) == 3001


def test_late_changes_restate_later_ones(spark, data_dir, run):
    """The amounts 10, 20 and 40: what comes late is put in its place, over several batches."""
    root = new_work_dir(spark, "corrections")

    def land(*rows):
        spark.createDataFrame(list(rows), TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        corrections.start_corrected_balances(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint").awaitTermination()
        return BatchStore(spark, f"{root}/out").last_batch()

    def found(after):
        rows = corrections.corrections(spark, f"{root}/out", after).collect()
        return sorted((r.name, r.offset, r.old_balance, r.old_count, r.balance, r["count"]) for r in rows)

    first = land(change(2, 2, amount=20), change(5, 5, "bob", 1))
    assert found(-1) == [("ann", 2, None, None, 20, 1), ("bob", 5, None, None, 1, 1)]
    second = land(change(1, 1, amount=10), change(2, 2, amount=20), change(6, 6, "bob", 2))
    assert found(first) == [("ann", 1, None, None, 10, 1), ("ann", 2, 20, 1, 30, 2), ("bob", 6, None, None, 3, 2)]
    land(change(0, 0, amount=40), change(3, 3, amount=1))
    assert found(second) == [("ann", 0, None, None, 40, 1), ("ann", 1, 10, 1, 50, 2), ("ann", 2, 30, 2, 70, 3), ("ann", 3, None, None, 71, 4)]
    assert found(first)[2] == ("ann", 2, 20, 1, 70, 3)
    store = run(corrections.start_corrected_balances, "balance_input", max_files=1)
    assert same(store.current("updates", ["name", "partition", "offset"]), balances.balance_updates, spark, data_dir)


def test_saved_days_take_in_late_changes(spark):
    root, day = new_work_dir(spark, "days"), 86400
    for rows in ([change(2, day, amount=20), change(3, 3 * day)], [change(1, 1, amount=10), change(4, 3 * day + 5, amount=5), change(5, day, "bob")]):
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        jobs.start_balances(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint", by_day=True).awaitTermination()
    found = sorted((r.name, r.day.day, r.old_balance, r.balance, r["count"]) for r in jobs.state_changes(spark, f"{root}/out").collect())
    assert found == [("ann", 1, None, 10, 1), ("ann", 2, 10, 30, 2), ("ann", 4, 30, 36, 4), ("bob", 2, None, 1, 1)]


def test_balances_wait_for_colours(spark):
    """A balance takes the colour of its time, though the colour topic lags behind."""
    root = new_work_dir(spark, "waiting")
    at = lambda second: dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)

    def land(topic, *rows):
        spark.createDataFrame(list(rows), TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/{topic}")

    def joined():
        jobs.start_balance_colours(spark, f"{root}/balances", f"{root}/colours", f"{root}/out", f"{root}/checkpoint").awaitTermination()
        return sorted((r.offset, r.colour, r.balance) for r in jobs.output_topic(spark, f"{root}/out").collect())

    land("colours", (0, 0, at(1), "ann", "red"))
    land("balances", *[(0, i, at(i), "ann", f'{{"balance":{i}}}') for i in (0, 1, 2, 5, 9)])
    assert joined() == [(0, None, 0), (1, "red", 1)]
    land("colours", (0, 1, at(4), "ann", "blue"), (0, 2, at(6), "bob", "green"))
    assert joined() == [(0, None, 0), (1, "red", 1), (2, "red", 2), (5, "blue", 5)]
    land("colours", (0, 3, at(8), "ann", None), (-1, 0, at(20), None, None))
    assert joined()[-1] == (9, None, 9)


def test_the_join_fails_only_on_records_before_their_keys_last(spark):
    root = new_work_dir(spark, "late-join")
    at = lambda second: dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)

    def join(balances=(), colours=()):
        for topic, rows in (("balances", balances), ("colours", colours)):
            spark.createDataFrame([(0, *r) for r in rows], TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/{topic}")
        jobs.start_balance_colours(spark, f"{root}/balances", f"{root}/colours", f"{root}/out", f"{root}/checkpoint").awaitTermination()
        return sorted((r.key, r.offset, r.colour, r.balance) for r in jobs.output_topic(spark, f"{root}/out").collect())

    balance = lambda offset, second, name: (offset, at(second), name, f'{{"balance":{offset}}}')
    assert join([balance(1, 2, "ann"), balance(2, 9, "bob")] * 2, [(1, at(1), "ann", "red"), (2, at(9), "cat", "blue")]) == [
        ("ann", 1, "red", 1), ("bob", 2, None, 2)]
    # Late for the topic, but the newest of its account; and a copy.
    assert join([balance(3, 5, "ann"), balance(2, 9, "bob")])[1] == ("ann", 3, "red", 3)
    with pytest.raises(StreamingQueryException, match="record 4 of partition 0 came after"):
        join([balance(4, 8, "bob")])


def test_the_join_shuffles_no_payloads(spark, monkeypatch):
    root, scanned = new_work_dir(spark, "narrow-join"), []
    scan = jobs.running_aggregates
    monkeypatch.setattr(jobs, "running_aggregates", lambda rows, *args, **how: scanned.append(rows.columns) or scan(rows, *args, **how))
    for topic in ("balances", "colours"):
        spark.createDataFrame([change(1, 1)], TOPIC_SCHEMA).write.parquet(f"{root}/{topic}")
    jobs.start_balance_colours(spark, f"{root}/balances", f"{root}/colours", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    assert scanned and not any("value" in columns for columns in scanned)


def test_compaction_keeps_the_table(spark):
    root = new_work_dir(spark, "compaction")
    store = BatchStore(spark, root)
    rows = lambda *r: spark.createDataFrame(r, "k string, v int, _deleted boolean")
    steps = [rows(("a", 1, False), ("b", 1, False)), rows(("a", None, True)), rows(("c", 3, False)), rows(("b", 2, False), ("a", 5, False))]
    expected = [{"a": 1, "b": 1}, {"b": 1}, {"b": 1, "c": 3}, {"a": 5, "b": 2, "c": 3}]
    for number, (step, table) in enumerate(zip(steps, expected)):
        store.write(number, {"t": step})
        step.write.parquet(f"{store.new_folder('base-t')}/t")  # a compaction that was stopped before its commit
        for _ in range(2):
            assert {r.k: r.v for r in store.current("t", ["k"]).collect()} == table
            merged = store.compact("t", ["k"])
        assert not merged and len(store.folders("t")) == 1


def test_replays_apply_once(spark, data_dir):
    from tidelog.plans import replays

    ledger = BatchStore(spark, new_work_dir(spark, "ledger"))
    bad = [(0, i, dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc), v, r) for i, (v, r) in enumerate(
        [('{"name":"ann","balance":"7"}', "no_time"), ("{bad", "malformed"), ('{"name":"bob","balance":2.9,"publishedAt":null}', "no_time")])]
    quarantine = spark.createDataFrame(bad, "partition int, offset long, ts timestamp, value string, reason string")
    changes = spark.createDataFrame([(1, 0, bad[0][2], "ann", 10, bad[0][2])], "partition int, offset long, ts timestamp, name string, balance int, published_at timestamp")
    assert replays.replayed_states(changes, ledger).collect() == []
    assert replays.replay(quarantine.where("offset = 0"), ledger)
    assert replays.replay(quarantine.union(quarantine), ledger)
    assert not replays.replay(quarantine, ledger)
    found = replays.replayed_states(changes, ledger).collect()
    assert sorted((r.name, r.replayed, r.balance, r["count"]) for r in found) == [("ann", 1, 17, 2), ("bob", 1, 2, 1)]
    assert [r.reason for r in replays.unrepaired(quarantine, ledger).collect()] == ["malformed"]


def test_a_fold_whose_result_depends_on_order(spark):
    from pyspark.sql import types as T

    root = new_work_dir(spark, "fold")
    state = T.StructType([T.StructField("text", T.StringType())])
    add = lambda key, row, now: ((now.text + str(row.offset))[-4:],)
    prepare = lambda records: records.select("partition", "offset", "ts", F.get_json_object("value", "$.name").alias("name"))
    rows = [change(i, i, "ab"[i % 2]) for i in range(8)]
    for part in (rows[:3], rows[2:5], rows[5:]):
        spark.createDataFrame(part, TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        jobs.start_fold(spark, f"{root}/landing", prepare, "name", state, ("",), add, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    found = {r.offset: r.text for r in BatchStore(spark, f"{root}/out").read("updates").collect()}
    assert found == {0: "0", 2: "02", 4: "024", 6: "0246", 1: "1", 3: "13", 5: "135", 7: "1357"}
