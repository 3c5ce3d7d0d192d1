"""Scans and folds that split only the keys with many rows."""

import datetime as dt

import pytest

from tidelog.operators.fold import ordered_fold
from tidelog.operators.running import Running, hot_keys, running_aggregates, running_totals

ORDER = ["ts", "offset"]
AGGS = [Running("total", "sum", "amount"), Running("n", "count", "amount"), Running("most", "max", "amount"), Running("least", "min", "amount"),
        Running("last", "last", "amount"), Running("before", "last", "amount", inclusive=False), Running("n_before", "count", "amount", inclusive=False)]


@pytest.fixture(scope="module")
def changes(spark):
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [("hot" if i % 3 else None if i % 21 == 0 else f"user{i % 12}", start + dt.timedelta(seconds=i // 2 * 40), i, None if i % 5 == 0 else i * 7 % 31)
            for i in range(400)]
    return spark.createDataFrame(rows, "name string, ts timestamp, offset long, amount int")


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("least", [50, 1000])
def test_hot_keys_change_no_running_value(changes, least):
    first, then = changes.where("offset < 150"), changes.where("offset >= 150")
    hot = hot_keys(then, ["name"], least)
    assert [r.name for r in hot] == (["hot"] if least == 50 else [])
    for rows, earlier in ((changes, None), (then, running_totals(first, ["name"], ORDER, AGGS))):
        spread = running_aggregates(rows, ["name"], ORDER, AGGS, earlier=earlier)
        found = running_aggregates(rows, ["name"], ORDER, AGGS, earlier=earlier, hot=hot)
        assert found.dtypes == spread.dtypes
        assert sorted(map(repr, found.collect())) == sorted(map(repr, spread.collect()))


def test_keys_with_few_rows_are_shuffled_once(changes):
    assert _exchanges(running_aggregates(changes, ["name"], ORDER, AGGS, hot=[])) == 1


@pytest.mark.parametrize("least", [50, 1000])
def test_copies_are_dropped_in_the_keys_own_shuffle(changes, least):
    first, then = changes.where("offset < 150"), changes.where("offset >= 150")
    earlier, hot = running_totals(first, ["name"], ORDER, AGGS), hot_keys(then, ["name"], least)
    once = running_aggregates(then, ["name"], ORDER, AGGS, earlier=earlier, hot=hot)
    found = running_aggregates(then.unionByName(then), ["name"], ORDER, AGGS, dedupe_on=["offset"], earlier=earlier, hot=hot)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, once.collect()))
    assert _exchanges(running_aggregates(then, ["name"], ORDER, AGGS, dedupe_on=["offset"], hot=[])) == 1


def test_fold_splits_hot_keys_only(changes):
    rows = changes.where("amount is not null")
    fold = lambda **how: ordered_fold(rows, "name", ORDER, lambda: 0, lambda state, row: state + int(row.amount),
                                      lambda row, state: {"offset": int(row.offset), "total": state}, "offset long, total long", **how)
    expected = sorted(fold().collect())
    for hot in ([], hot_keys(rows, ["name"], 50)):
        assert sorted(fold(combine=lambda a, b: a + b, hot=hot, bucket_seconds=600).collect()) == expected
    assert _exchanges(fold(combine=lambda a, b: a + b, hot=[])) == 1
