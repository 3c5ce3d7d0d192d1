"""Column functions: word splitting, colour lines, payload decoding, record encoding."""

import pytest
from pyspark.sql import functions as F

from tidelog.functions.balance import with_decoded_balance_change
from tidelog.functions.colour import parse_colour_line
from tidelog.functions.encode import balance_state_json, colour_balance_json, decimal_text

WORD_CASES = [
    ("hello, world!", ["hello", "world"]),
    (" hi", ["", "hi"]),
    ("", [""]),
    ("!!!", []),
    ("don't", ["don", "t"]),
    ("café olé", ["caf", "ol"]),
    ("a_b 42", ["a_b", "42"]),
    ("Mixed CASE\tand nbsp.", ["mixed", "case", "and", "nbsp"]),
    ("line ending\r\n", ["line", "ending"]),
    ("  ", []),
    ("x", ["x"]),
    ("İstanbul", ["i", "stanbul"]),
    ("path/to/file.txt", ["path", "to", "file", "txt"]),
    (None, None),
]


COLOUR_CASES = [
    ("st, blue", ("st", " blue"), 2),
    ("a,b,", ("a", "b"), 2),
    (",b", ("", "b"), 2),
    ("a, ", ("a", " "), 2),
    ("u,red,,,", ("u", "red"), 2),
    ("u,Red\n", ("u", "Red\n"), 2),
    ("a,", None, 1),
    ("a,,b", None, 3),
    (",", None, 0),
    ("a", None, 1),
    ("", None, 1),
    ("u,red,blue", None, 3),
    (None, None, None),
]


def test_colour_lines_parse(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in COLOUR_CASES], "value string")
    rows = df.select(parse_colour_line(F.col("value")).alias("p")).select("p.*").collect()
    for (value, pair, fields), r in zip(COLOUR_CASES, rows):
        assert r.fields == fields, value
        assert r.valid == (pair is not None), value
        if pair:
            assert (r.user, r.colour) == pair


# Payloads made up for the test, one per decoding rule.
PAYLOADS = [
    ('{"name":"a","balance":10,"publishedAt":1700000000000}', "accepted", "a", 10, 1700000000000),
    ('{"publishedAt":1700000000000, "balance":"250", "name":"b", "extra":{"x":[1,2]}}', "accepted", "b", 250, 1700000000000),
    ('{"name":"c","balance":250.7,"publishedAt":"2026-02-03T04:05:06.789Z"}', "accepted", "c", 250, 1770091506789),
    ('{"name":"d","balance":-5,"publishedAt":1}', "dropped", "d", -5, 1),
    ('{"name":"e","balance":0,"publishedAt":1}', "dropped", "e", 0, 1),
    ('{"name":"f","publishedAt":1}', "dropped", "f", 0, 1),
    ('{"balance":10,"publishedAt":1}', "dropped", None, 10, 1),
    ('{"name":null,"balance":10,"publishedAt":1}', "dropped", None, 10, 1),
    ('{"name":"g","balance":10}', "no_time", None, None, None),
    ('{"name":"h","balance":3000000000,"publishedAt":1}', "balance_range", None, None, None),
    ('{"name":"h","balance":2147483647,"publishedAt":-1000}', "accepted", "h", 2147483647, -1000),
    ('{bad', "malformed", None, None, None),
    ('{"name":"i","bal', "malformed", None, None, None),
    ('[]', "malformed", None, None, None),
    ('{"name":"i","balance":1,"publishedAt":1},"end"', "malformed", None, None, None),
    ('{"name":"i","balance":1,"publishedAt":1},{}', "malformed", None, None, None),
    ('{"name":"i","balance":1,"publishedAt":1}],[{}', "malformed", None, None, None),
    (' {"name":"i","balance":1,"publishedAt":1}\n', "accepted", "i", 1, 1),
    ('{"name":"i","balance":1e30,"publishedAt":1}', "balance_range", None, None, None),
    ('{"name":"i","balance":true,"publishedAt":1}', "malformed", None, None, None),
    ('{"name":1,"balance":10,"publishedAt":1}', "malformed", None, None, None),
    ('{"name":"j","balance":"ten","publishedAt":1}', "malformed", None, None, None),
    ('{"name":"k","balance":10,"publishedAt":"yesterday"}', "malformed", None, None, None),
    ('null', "null", None, None, None),
    (None, "null", None, None, None),
    ('{"name":"n\\u00ebs","balance":1,"publishedAt":5}', "accepted", "nës", 1, 5),
]


def test_balance_payload_decoding(spark):
    df = spark.createDataFrame([(v,) for v, *_ in PAYLOADS], "value string")
    rows = with_decoded_balance_change(df).select(
        "value", "status", "name", "balance", F.unix_millis("published_at").alias("ms")).collect()
    for (value, status, name, balance, ms), r in zip(PAYLOADS, rows):
        assert r.status == status, value
        if status in ("accepted", "dropped"):
            assert (r.name, r.balance, r.ms) == (name, balance, ms), value


def test_record_encoders(spark):
    df = spark.createDataFrame(
        [("a\"b\\c", 4294967294, 1700000000000, 2, None)],
        "name string, balance long, ms long, count long, colour string")
    r = df.select(
        balance_state_json(F.col("name"), F.col("balance"), F.timestamp_millis("ms"), F.col("count")).alias("s"),
        colour_balance_json(F.col("colour"), F.col("balance")).alias("c"),
        decimal_text(F.col("count")).alias("d")).first()
    assert r.s == '{"name":"a\\"b\\\\c","balance":4294967294,"latestChangeTime":1700000000000,"count":2}'
    assert r.c == '{"colour":null,"balance":4294967294}'
    assert r.d == "2"


def _split_model(value):
    """Record-at-a-time model of the word rule: lowercase, split on non-word runs, drop trailing empties."""
    import re
    if value is None:
        return None
    if value == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", value.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("payload, status", [
    ('\n\t{"name": "a", "balance": 5, "publishedAt": 1}', "accepted"),
    ('{"name": "a", "balance": 5, "publishedAt": 1} x', "malformed"),
    ('{"name": "a", "balance": 5, "publishedAt": 1}, {}', "malformed"),
    ('{"name": "a", "balance": "250", "publishedAt": 1}', "accepted"),
    ('{"name": "a", "balance": "250.7", "publishedAt": 1}', "malformed"),
    ('{"name": "a", "balance": "1e3", "publishedAt": 1}', "malformed"),
    ('{"name": "a", "balance": " 12 ", "publishedAt": 1}', "malformed"),
    ('{"name": "a", "balance": "NaN", "publishedAt": 1}', "malformed"),
    ("null", "null"), ("[]", "malformed"), ("", "malformed"), ("null null", "malformed"),
])
def test_payload_edges(spark, payload, status):
    # Payloads made up for the test.
    rows = spark.createDataFrame([(payload,)], "value string")
    assert with_decoded_balance_change(rows).first().status == status
