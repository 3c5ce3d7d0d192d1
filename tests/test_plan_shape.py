"""Physical plans: filters reach the scan, columns are pruned, no Python in built-in jobs."""

import os

from tidelog.plans import balances, colours, joins, words
from tidelog.plans.common import TEXT_TOPIC, read


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(balances.balance_state_at_time(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(ts), LessThanOrEqual(ts," in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(words.counts(read(spark, os.path.join(data_dir, "sf0.001"), TEXT_TOPIC)))
    assert "ReadSchema: struct<partition:int,offset:bigint,value:string>" in plan
    assert "key:string" not in plan


def test_built_in_jobs_evaluate_no_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in (balances.balance_updates(spark, folder), joins.balance_with_colour(spark, folder),
               colours.colour_count_updates(spark, folder), words.word_count_updates(spark, folder)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_running_scans_partition_by_key_and_bucket(spark, data_dir):
    plan = _plan(balances.balance_updates(spark, os.path.join(data_dir, "sf0.001")))
    assert "hashpartitioning(name#" in plan and "_bucket" in plan
    assert "SinglePartition" not in plan


def test_running_scans_read_their_keyed_shuffle_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in (balances.balance_updates(spark, folder), balances.balance_late_changes(spark, folder),
               joins.balance_with_colour(spark, folder), colours.colour_transitions(spark, folder),
               words.count_updates(read(spark, folder, TEXT_TOPIC))):
        df.collect()
        final = _plan(df).split("+- == Initial Plan ==")[0]
        assert "ReusedExchange" in final and "_bucket" in final.split("ReusedExchange")[1].split("\n")[0]


def test_word_counts_leave_the_lines_where_they_are(spark, data_dir):
    topic = read(spark, os.path.join(data_dir, "sf0.001"), TEXT_TOPIC)
    for df in (words.counts(topic), words.input_quality(topic)):
        tree = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in tree and "SortMergeJoin" not in tree
        assert "hashpartitioning(partition" not in tree
