"""Laws the results must satisfy, and accuracy bounds of the approximate queries."""

import os

import pytest

from tidelog.plans import balances, colours, joins, words


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approximate_word_queries_meet_their_bounds(spark, folder):
    exact = {r.word: r["count"] for r in words.word_count(spark, folder).collect()}
    n = sum(exact.values())
    estimate = words.approx_distinct_words(spark, folder).first().distinct_words
    assert abs(estimate - len(exact)) <= 0.03 * len(exact)
    frequent = {r.word: r.est_count for r in words.approx_frequent_words(spark, folder).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(frequent)
    for w, est in frequent.items():
        assert exact[w] >= 0.0005 * n
        assert abs(est - exact[w]) <= 0.0005 * n


def test_colour_laws(spark, folder):
    counts = {r.colour: r["count"] for r in colours.favourite_colour(spark, folder).collect()}
    users = colours.latest_colour_per_user(spark, folder).count()
    assert sum(counts.values()) == users
    net = {}
    for r in colours.colour_flows(spark, folder).collect():
        net[r.new_colour] = net.get(r.new_colour, 0) + r.moves
        if r.old_colour is not None:
            net[r.old_colour] = net.get(r.old_colour, 0) - r.moves
    assert {c: v for c, v in net.items()} == counts
    q = colours.colour_input_quality(spark, folder).first()
    assert q.valid + q.invalid == q.records and q["rows"] >= q.records


def test_balance_laws(spark, folder):
    q = balances.balance_input_quality(spark, folder).first()
    assert q.null_values + q.errors + q.dropped + q.accepted == q.records
    assert q.late == balances.balance_late_changes(spark, folder).count()
    state_rows = balances.balance_state(spark, folder).count()
    totals = joins.colour_balance_totals(spark, folder).collect()
    assert sum(r.names for r in totals) == state_rows
    assert balances.balance_updates(spark, folder).count() == q.accepted


def test_word_laws(spark, folder):
    q = words.text_input_quality(spark, folder).first()
    counts = words.word_count(spark, folder)
    assert q.words == counts.agg({"count": "sum"}).first()[0]
    assert q.distinct_words == counts.count()
    top = words.top_100_words(spark, folder).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_custom_fold_equals_built_in_running_scan(spark, folder):
    from tidelog.plans import folds
    from tidelog.testing import diff_rows, spark_rows
    folded = spark_rows(folds.balance_fold_with_custom_state(spark, folder))
    assert diff_rows(folded, spark_rows(balances.balance_updates(spark, folder))) == []
