"""Repair of conversations against an exhaustive search; all turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from climalake.llm.conversation_repair import grammar, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, part string, sequence int"
LEGAL = re.compile(r"(s?(ua)+)?\Z")


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        trimmed = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not trimmed else "duplicate" if (role, text) in seen else "" if trimmed[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest_repair(rows):
    """Cost, edits and turns of the best repair: all edit strings are tried in order of cost, then letters."""
    found, queue = faults(rows), [(0, "", 0, ())]
    while queue:
        cost, audit, at, turns = heapq.heappop(queue)
        initials = "".join(role[:1] or " " for role, _ in turns)
        if at == len(rows) and LEGAL.match(initials):
            return cost, audit, turns
        if not any(LEGAL.match(initials + end) for end in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*turns, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, turns))
            if found[at] in ("", "truncated"):
                extra = 3 * (found[at] == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*turns, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, (*turns, (new, text))))


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    cost, audit, turns = cheapest_repair(rows)
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] or " " for _, r, _ in rows]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults(rows).count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(5)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Hi.", "Yes!", "cut of", "", None, "\t\n", "a.\x0b ", "é?", "…"]
    out = {
        i: [(rng.choice([None, *range(9)]), rng.choices(roles, (6, 6, 2, 1, 1, 1))[0], rng.choice(texts) if rng.random() < 0.6 else f"Turn {n}.") for n in range(rng.randint(1, 7))]
        for i in range(150)
    }
    out[150] = [(0, "system", "Only this.")]
    out[151] = [(n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(8)]
    return out


def frame(spark, talks):
    return spark.createDataFrame([(i, *row, "own", 1) for i, rows in talks.items() for row in rows], SCHEMA)


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_repairs_equal_an_exhaustive_search(spark, talks, part_turns):
    got = {r[0]: tuple(r[1:]) for r in repair_report(frame(spark, talks), part_turns).collect()}
    assert got == {i: expected(rows) for i, rows in talks.items()}


def test_repaired_turns_and_empty_table(spark):
    rows = {7: [(0, "assistant", "Hello."), (1, "user", "Hello?"), (2, "user", "Hello?")]}
    row, = repair_conversations(frame(spark, rows)).collect()
    assert (row.measures.cost, row.measures.audit) == (10, "IKKDI")
    assert [tuple(t) for t in row.repaired] == [("user", ""), ("assistant", "Hello."), ("user", "Hello?"), ("assistant", "")]
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_grammar_replaces_frequent_pairs(spark):
    rules = dict(grammar(spark.createDataFrame([("ijij",)] * 3 + [("ab",)], "sequence string")))
    assert "ij" in rules and rules["ij"] * 2 in rules and "ab" not in rules
