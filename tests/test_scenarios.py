"""The stream jobs' documented scenarios, replayed on small topics built here.

Names, amounts and colours below are made up for the tests.
"""

from pyspark.sql import functions as F

from conftest import at
from tidelog.plans import balances, colours, joins, words

T = 1700000000000


def _change(name, balance, published):
    body = f'"name":"{name}","balance":{balance}'
    if published is not None:
        body += f',"publishedAt":{published}'
    return "{" + body + "}"


def test_balance_golden_updates(topic):
    rows = [(0, 1, at(1), None, _change("a", 10, T)), (0, 2, at(2), None, _change("a", 20, 0)),
            (0, 3, at(3), None, _change("a", 40, T + 30000)), (0, 4, at(4), None, _change("a", -5, 0))]
    got = balances.updates(topic(rows)).select(
        "offset", "balance", F.unix_millis("latest_change_time").alias("t"), "count").orderBy("offset").collect()
    assert [tuple(r) for r in got] == [(1, 10, T, 1), (2, 30, T, 2), (3, 70, T + 30000, 3)]


def test_balance_edge_cases(topic):
    big = _change("big", 2147483647, 1)
    rows = [(0, 1, at(1), None, big), (0, 2, at(2), None, big), (0, 2, at(2), None, big),
            (1, 1, at(3), None, _change("early", 5, -1000)), (1, 2, at(4), None, None),
            (1, 3, at(5), None, _change("zero", 0, 1)), (1, 4, at(6), None, "{bad")]
    state = {r.name: (r.balance, r["count"], r.latest_change_time.timestamp())
             for r in balances.state(topic(rows)).collect()}
    assert state == {"big": (4294967294, 2, 0.001), "early": (5, 1, 0.0)}
    rejects = [(r.offset, r.reason) for r in balances.rejects(topic(rows)).collect()]
    assert rejects == [(4, "malformed")]


def test_join_sees_colour_at_each_update(topic):
    prefs = topic([(0, 1, at(2), "a", "black"), (0, 2, at(6), "a", None)])
    changes = topic([(1, 1, at(1), None, _change("a", 1, 1)), (1, 2, at(3), None, _change("a", 2, 1)),
                     (1, 3, at(4), None, _change("b", 250, 1)), (1, 4, at(5), None, _change("a", 3, 1)),
                     (1, 5, at(7), None, _change("a", 4, 1))])
    got = [(r.offset, r.name, r.colour, r.balance)
           for r in joins.balance_colour(changes, prefs).orderBy("offset").collect()]
    assert got == [(1, "a", None, 1), (2, "a", "black", 3), (3, "b", None, 250), (4, "a", "black", 6),
                   (5, "a", None, 10)]
    records = {r.key: r.value for r in joins.colour_balance_record_rows(joins.balance_colour(changes, prefs))
               .where("offset in (2, 3)").collect()}
    assert records == {"a": '{"colour":"black","balance":3}', "b": '{"colour":null,"balance":250}'}


def test_favourite_colour_retraction(topic):
    lines = topic([(0, 1, at(1), None, "a,blue"), (0, 2, at(2), None, "b,blue"), (0, 3, at(3), None, "a,red"),
                   (0, 4, at(4), None, "b,red"), (0, 5, at(5), None, "b,red"), (0, 6, at(6), None, "c,")])
    assert {r.colour: r["count"] for r in colours.counts(lines).collect()} == {"blue": 0, "red": 2}
    updates = sorted((r.offset, r.colour, r["count"]) for r in colours.count_updates(lines).collect())
    assert updates == [(1, "blue", 1), (2, "blue", 2), (3, "blue", 1), (3, "red", 1), (4, "blue", 0),
                       (4, "red", 2), (5, "red", 2)]
    moves = {(r.old_colour, r.new_colour): (r.moves, r.users) for r in colours.flows(lines).collect()}
    assert moves == {(None, "blue"): (2, 2), ("blue", "red"): (2, 2)}


def test_word_counts_count_copies_once(topic):
    lines = topic([(0, 1, at(1), None, "The cat, the hat."), (0, 1, at(1), None, "The cat, the hat."),
                   (0, 2, at(2), None, "the END"), (0, 3, at(3), None, None), (0, 4, at(4), None, "")])
    assert {r.word: r["count"] for r in words.counts(lines).collect()} == {
        "the": 3, "cat": 1, "hat": 1, "end": 1, "": 1}
    updates = [(r.offset, r.pos, r["count"]) for r in words.count_updates(lines).where("word = 'the'")
               .orderBy("offset", "pos").collect()]
    assert updates == [(1, 0, 1), (1, 2, 2), (2, 0, 3)]


def test_moment_accepts_zoned_and_plain_text(spark):
    from tidelog.plans.common import moment
    r = spark.range(1).select(
        F.unix_millis(moment("2026-02-15 00:00:00")).alias("plain"),
        F.unix_millis(moment("2026-02-15T00:00:00Z")).alias("z"),
        F.unix_millis(moment("2026-02-14 19:00:00-05:00")).alias("offset"),
        F.unix_millis(moment("2026-02-15")).alias("date")).first()
    assert r.plain == r.z == r.offset == r.date == 1771113600000


def test_colour_counts_from_deltas_equal_table_counts(spark, data_dir):
    import os
    folder = os.path.join(data_dir, "odd")
    lines = colours.read(spark, folder, "colour_input")
    a = {r.colour: r["count"] for r in colours.counts(lines).collect()}
    b = {r.colour: r["count"] for r in colours.counts_from_deltas(lines).collect()}
    assert a == b
