"""Every exact plan equals its reference SQL (run by DuckDB) on the sample and odd tables."""

import os

import duckdb
import pytest

from tidelog.plans import balances, balances_sql, colours, colours_sql, joins, joins_sql, words, words_sql
from tidelog.testing import diff_rows, spark_rows

TOPICS = ["text_input", "colour_input", "preference_changelog", "balance_input"]

CASES = [
    (balances.balance_changes_decoded, balances_sql.BALANCE_CHANGES_DECODED),
    (balances.balance_input_rejects, balances_sql.BALANCE_INPUT_REJECTS),
    (balances.balance_input_quality, balances_sql.BALANCE_INPUT_QUALITY),
    (balances.balance_state, balances_sql.BALANCE_STATE),
    (balances.balance_state_at_time, balances_sql.BALANCE_STATE_AT_TIME),
    (balances.balance_updates, balances_sql.BALANCE_UPDATES),
    (balances.balance_output_records, balances_sql.BALANCE_OUTPUT_RECORDS),
    (balances.balance_late_changes, balances_sql.BALANCE_LATE_CHANGES),
    (balances.repeated_balance_payloads, balances_sql.REPEATED_BALANCE_PAYLOADS),
    (balances.top_balance_accounts, balances_sql.TOP_BALANCES),
    (balances.balance_daily_totals, balances_sql.BALANCE_DAILY_TOTALS),
    (balances.balance_hot_accounts, balances_sql.BALANCE_HOT_ACCOUNTS),
    (joins.preference_periods, joins_sql.PREFERENCE_PERIODS),
    (joins.preference_changelog_deletes, joins_sql.PREFERENCE_CHANGELOG_DELETES),
    (joins.preference_snapshot, joins_sql.PREFERENCE_SNAPSHOT),
    (joins.preference_snapshot_at_time, joins_sql.PREFERENCE_SNAPSHOT_AT_TIME),
    (joins.balance_with_colour, joins_sql.BALANCE_WITH_COLOUR),
    (joins.colour_balance_records, joins_sql.COLOUR_BALANCE_RECORDS),
    (joins.balance_with_final_colour, joins_sql.BALANCE_WITH_FINAL_COLOUR),
    (joins.colour_asof_vs_final, joins_sql.COLOUR_ASOF_VS_FINAL),
    (joins.colour_balance_totals, joins_sql.COLOUR_BALANCE_TOTALS),
    (joins.balance_with_derived_colour, joins_sql.BALANCE_WITH_DERIVED_COLOUR),
    (joins.colour_balance_by_day, joins_sql.COLOUR_BALANCE_BY_DAY),
    (joins.colour_balance_latest, joins_sql.COLOUR_BALANCE_LATEST),
    (joins.preference_changelog_quality, joins_sql.PREFERENCE_CHANGELOG_QUALITY),
    (colours.colour_lines_parsed, colours_sql.COLOUR_LINES_PARSED),
    (colours.colour_lines_rejected, colours_sql.COLOUR_LINES_REJECTED),
    (colours.colour_input_quality, colours_sql.COLOUR_INPUT_QUALITY),
    (colours.latest_colour_per_user, colours_sql.LATEST_COLOUR_PER_USER),
    (colours.favourite_colour, colours_sql.FAVOURITE_COLOUR),
    (colours.colour_counts_at_time, colours_sql.COLOUR_COUNTS_AT_TIME),
    (colours.colour_transitions, colours_sql.COLOUR_TRANSITIONS),
    (colours.colour_count_updates, colours_sql.COLOUR_COUNT_UPDATES),
    (colours.colour_flows, colours_sql.COLOUR_FLOWS),
    (colours.colour_changes_per_user, colours_sql.COLOUR_CHANGES_PER_USER),
    (colours.user_preference_changelog, colours_sql.USER_PREFERENCE_CHANGELOG),
    (colours.changelog_roundtrip, colours_sql.CHANGELOG_ROUNDTRIP),
    (colours.favourite_colour_records, colours_sql.FAVOURITE_COLOUR_RECORDS),
    (words.line_tokens, words_sql.LINE_TOKENS),
    (words.word_count, words_sql.WORD_COUNT),
    (words.word_count_updates, words_sql.WORD_COUNT_UPDATES),
    (words.top_100_words, words_sql.TOP_WORDS),
    (words.trending_words, words_sql.TRENDING_WORDS),
    (words.text_input_quality, words_sql.TEXT_INPUT_QUALITY),
    (words.word_count_records, words_sql.WORD_COUNT_RECORDS),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TOPICS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_equals_reference_sql(spark, folder, plan, sql):
    actual = spark_rows(plan(spark, folder))
    expected = _duck(folder).sql(sql).fetchall()
    assert diff_rows(actual, expected) == []
