import random
import re
from itertools import product

import pytest

from vizframe.llm.structure_repair import repair, repaired_conversations


def plain_repair(code: str) -> tuple[int, str]:
    """By trying every edit of every turn, with up to three insertions before each and at the end."""
    turns = [code[i:i + 2] for i in range(0, len(code), 2)]
    choices = []
    for role, fault in turns:
        extra = 3 * (fault == "t")
        kept = [] if fault in "bd" else [(extra, "K", role), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        choices.append([(4, "D", ""), *kept])
    inserted = [(3 * len(s), "I" * len(s), s) for s in ("", "u", "a", "ua", "au", "uau", "aua")]
    steps = [x for choice in choices for x in (inserted, choice)] + [inserted]
    found = []
    for path in product(*steps):
        if re.fullmatch("(s?(ua)+)?", "".join(p[2] for p in path)):
            found.append((sum(p[0] for p in path), "".join(p[1] for p in path)))
    return min(found)


def test_repair_equals_trying_everything():
    turns = ["".join(t) for t in product("suax", "bdt-")]
    choose = random.Random(4)
    codes = ["", *turns, *(a + b for a in turns for b in turns)] + ["".join(choose.choices(turns, k=3)) for _ in range(150)]
    for code in codes:
        assert repair(code) == plain_repair(code), code


def test_long_conversation_is_repaired_fast():
    choose = random.Random(5)
    code = "".join(choose.choices(["u-", "a-", "ut", "at", "ub", "ad"], k=40_000))
    cost, audit = repair(code)
    assert len(audit) - audit.count("I") == 40_000
    assert cost >= 4 * audit.count("D") + 3 * (audit.count("R") + audit.count("I"))


@pytest.fixture(scope="module")
def repaired(spark):
    # Made-up and deliberately damaged turns; the column at clashes with a name that the operator uses itself.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "So it is"),
        (3, None, None, None), (3, None, "user", " \n"),
        (4, 7, "user", "One."), (4, 8, "user", "Two."), (4, 9, "assistant", "Three. \n"),
        (5, 1, "assistant", "No question."),
        (None, 1, "user", "Nobody's."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, at string")
    audits, said = repaired_conversations(turns)
    return ({r.conv_id: tuple(r)[1:] for r in audits.collect()},
            {c: [(r.role, r.text) for r in sorted(said.where(said.conv_id == c).collect(), key=lambda r: r["at"])]
             for c in range(1, 6)})


def test_audits(repaired):
    assert repaired[0] == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 1, 1, 1, 7, "KKDK"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 1, 3, "KIKK"),
        5: (0, 0, 0, 0, 0, 3, "IK"),
    }


def test_repaired_turns(repaired):
    said = repaired[1]
    assert said[1] == [("user", "Hi."), ("assistant", "Hello!")]
    assert said[2] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "So it is")]
    assert said[3] == []
    assert said[5] == [("user", ""), ("assistant", "No question.")]
    assert [r for r, _ in said[4]] == ["user", "assistant"] * (len(said[4]) // 2)


def test_no_conversations(spark):
    audits, said = repaired_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert audits.count() == said.count() == 0
