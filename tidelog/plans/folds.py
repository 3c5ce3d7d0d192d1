"""A caller-supplied fold over the balance stream.

The balance job's fold, written as plain Python step and combine functions
and applied with :func:`tidelog.operators.fold.ordered_fold` in segmented
mode, so the hot demo account is folded over many tasks: per account, in log order,
from the state ``(balance 0, latest time at the epoch, count 0)``, each
accepted change adds its amount, moves the latest time forward only, and
counts one. Every intermediate state is emitted. Its output equals the
built-in running scan (:func:`tidelog.plans.balances.updates`), which is how
a custom fold is checked against a brute-force or built-in equivalent.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.fold import ordered_fold
from tidelog.operators.running import hot_keys
from tidelog.plans import balances
from tidelog.plans.common import BALANCE_TOPIC, read
from tidelog.sinks.records import write_records
from tidelog.sources.topics import LOG_ORDER, drop_copies

FOLD_OUTPUT = ("partition int, offset long, name string, balance long, "
               "latest_change_time timestamp, count long")


class BalanceState(NamedTuple):
    balance: int
    latest_ms: int
    count: int


def initial_balance_state() -> BalanceState:
    return BalanceState(0, 0, 0)


def apply_balance_change(state: BalanceState, row) -> BalanceState:
    """Add the change, keep the later of the two times, count the change."""
    return BalanceState(state.balance + int(row.balance), max(state.latest_ms, int(row.published_ms)), state.count + 1)


def combine_balance_states(a: BalanceState, b: BalanceState) -> BalanceState:
    """Merge two consecutive segments' states: amounts and counts add, the time is the later one."""
    return BalanceState(a.balance + b.balance, max(a.latest_ms, b.latest_ms), a.count + b.count)


def emit_balance_state(row, state: BalanceState) -> dict:
    return {
        "partition": int(row.partition), "offset": int(row.offset), "name": row.name,
        "balance": state.balance,
        "latest_change_time": dt.datetime.fromtimestamp(state.latest_ms / 1000, tz=dt.timezone.utc),
        "count": state.count,
    }


def balance_fold(balance_input: DataFrame) -> DataFrame:
    """Every accepted change with the account's state after it, by a Python fold.

    The changes are written first, so that accounts with many of them are found
    without decoding twice.
    """
    changes = drop_copies(balances.accepted_changes(balance_input)).select(
        "partition", "offset", "ts", "name", "balance", F.unix_millis("published_at").alias("published_ms"))
    changes = write_records(changes.sparkSession, changes, "fold-changes")
    return ordered_fold(changes, key="name", order=LOG_ORDER, initial=initial_balance_state,
                        step=apply_balance_change, emit=emit_balance_state, output_schema=FOLD_OUTPUT,
                        combine=combine_balance_states, hot=hot_keys(changes, ["name"]))


def balance_fold_with_custom_state(spark: SparkSession, folder: str) -> DataFrame:
    return balance_fold(read(spark, folder, BALANCE_TOPIC))
