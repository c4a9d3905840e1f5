from __future__ import annotations

import random
from itertools import product

import pytest

from grantscope.llm.conversations import Parser, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def best_by_trying_all(turns, most_inserts=2):
    """Cheapest (cost, audit) over every combination of edits, for turns given as (role initial, fault)."""
    legal = lambda roles: len(roles) % 2 == (roles[:1] == "s") and roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"
    found = []
    inserts = ["".join(x) for n in range(most_inserts + 1) for x in product("ua", repeat=n)]
    options = []
    for initial, fault in turns:
        extra = 5 if fault == "truncated" else 0
        stay = [] if fault in ("blank", "duplicate") else [("K", initial, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        options.append([("D", "", 2), *stay])
    for edits in product(*options):
        for between in product(inserts, repeat=len(turns) + 1):
            if sum(map(len, between)) > most_inserts:
                continue
            roles, audit = between[0], "I" * len(between[0])
            for (letter, role, _), after in zip(edits, between[1:]):
                roles, audit = roles + role + after, audit + letter + "I" * len(after)
            if legal(roles):
                found.append((sum(x[2] for x in edits) + 5 * sum(map(len, between)), audit))
    return min(found)


def test_parser_finds_the_cheapest_repair():
    rng = random.Random(5)
    for _ in range(80):
        turns = [(rng.choice("suaux"), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(4))]
        parser = Parser()
        for turn in turns:
            parser.read(*turn)
        assert tuple(parser.result()) == best_by_trying_all(turns), turns


def test_long_conversation_keeps_its_whole_audit():
    parser = Parser()
    for n in range(2001):
        parser.read("ua"[n % 2], None)
    assert parser.result() == (2, "K" * 2000 + "D")


# Made-up chat turns: each conversation shows one kind of damage.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "Hello?"), (2, 2, "user", "Hello?"), (2, 3, "assistant", "Yes."), (2, 3, "assistant", "Yes."),
    (3, None, None, None), (3, 5, "user", "  \n"),
    (4, 0, "user", "Where?"), (4, 1, "user", "Here."), (4, 2, "user", "Why?"), (4, 3, "assistant", "I can't say wh"),
    (5, 0, "assistant", "Anyone?"), (5, 0, "User", "No."),
    (None, 0, "user", "Lost?"), (None, 1, "assistant", "Found."),
]


@pytest.fixture
def repaired(spark):
    return repair_conversations(spark.createDataFrame(TURNS, SCHEMA))


def test_report(repaired):
    found = {r["conv_id"]: tuple(r)[1:] for r in repaired.report.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 2, 0, 2, 4, "KDKD"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 1, 2, 5, "DKRD"),
        5: (0, 0, 0, 0, 1, 1, "RK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }


def test_repaired_turns(repaired):
    found = {}
    for r in repaired.turns.orderBy("conv_id", "position").collect():
        found.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert found == {
        1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello!")],
        2: [("user", "Hello?"), ("assistant", "Yes.")],
        4: [("user", "Here."), ("assistant", "Why?")],
        5: [("user", "No."), ("assistant", "Anyone?")],
        None: [("user", "Lost?"), ("assistant", "Found.")],
    }


def test_no_rows_and_other_columns(spark):
    empty = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.report.count() == empty.turns.count() == 0
    more = spark.createDataFrame([(1, 0, "user", "Hm.", 7, "x")], SCHEMA + ", at long, fault string")
    assert repair_conversations(more).report.first()["audit"] == "D"
