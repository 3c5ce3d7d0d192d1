"""Turn repair against every edit sequence, on made-up chats."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from tidelog.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, place int"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """(cost, audit, repaired roles and texts) by trying every audit with at most one insert between two rows."""
    best = None
    for edits in itertools.product("DKR", repeat=len(rows)):
        for inserts in itertools.product(("", "I", "II"), repeat=len(rows) + 1):
            audit = inserts[0] + "".join(e + i for e, i in zip(edits, inserts[1:]))
            cost, out, at = 0, [], 0
            for e in audit:
                due = "assistant" if out and out[-1][0][:1] == "u" else "user"
                if e == "I":
                    cost, out = cost + 2, [*out, (due, "")]
                    continue
                role, text = rows[at]
                must_go = not text.strip() or (role, text) in rows[:at]
                cost += 3 if e == "D" else 99 if must_go else (text.strip()[-1] not in ".!?") + 2 * (e == "R")
                out += [] if e == "D" else [(role if e == "K" else due, text)]
                at += 1
            if SOUND.fullmatch("".join(r[:1] or "-" for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, out
    return best


def chats():
    rng = np.random.default_rng(3)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Hi.", "So", " ", "Yes!", "No?\n"]
    return {c: [(roles[rng.choice(5, p=[.15, .4, .35, .05, .05])], texts[rng.integers(5)]) for _ in range(rng.integers(1, 5))]
            for c in range(60)}


def test_audits_are_the_cheapest_and_least(spark):
    given = chats()
    rows = [(c, turn, *row, 0) for c, chat in given.items() for turn, row in enumerate(chat)]
    found = cr.repair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(given)
    for r in found:
        cost, audit, out = cheapest(given[r.conv_id])
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, digest)


def test_odd_rows(spark):
    rows = [(None, None, None, None, 1), (1, 5, "user", "Ask.", 1), (1, 5, "user", "Ask.", 1), (1, None, "system", "Be kind.", 1),
            (1, 9, "assistant", "x" * 3_000_000 + ".", 1)]
    ids = spark.createDataFrame([(None,), (1,), (2,)], "conv_id long")
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in cr.repair(df, ids).collect()}
    assert found[None].audit == "D" and found[None].blank == 1
    assert (found[1].audit, found[1].gaps, found[1].duplicate, found[1].illegal) == ("KKDK", 3, 1, 1)
    assert found[2].audit == "" and found[2].cost == 0 and found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    texts = cr.apply_audits(df, cr.audits(df)).where("conv_id = 1").orderBy("place").collect()
    assert [(r.place, r.role, len(r.text)) for r in texts] == [(1, "system", 8), (2, "user", 4), (3, "assistant", 3_000_001)]
    assert cr.repair(df.limit(0)).collect() == []


@pytest.mark.parametrize("size", [1, 2, 1000, 30_000])
def test_long_conversations(size):
    """User rows only: an answer goes between two rows, or every second one is reroled, which costs the same."""
    ones = np.ones(size, int)
    starts, cost, *edits = cr.optimal_edits(ones, ones == 0, ones == 0, np.array([0]), np.array([size]))
    audit, = cr.least_audits(starts, *edits)
    assert cost[0] == 2 * ((size + 1) // 2)
    assert audit.count("K") + audit.count("R") + audit.count("D") == size
