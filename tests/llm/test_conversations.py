"""Repair of conversations against a search through all edits.  All turns are made up for the test."""

import heapq
import random
import re
from collections import defaultdict

from carrierlake.llm import conversations

SOUND, BEGUN = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def search(turns):
    """The cheapest edits, first of the alphabet among equals, as (cost, audit, repaired turns); turns: (role, text, fault)."""
    todo = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, initials, out = heapq.heappop(todo)
        if at == len(turns) and SOUND.fullmatch(initials):
            return cost, audit, [*out]
        ways = [(3, "I", 0, new, "") for new in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            ways.append((4, "D", 1, None, None))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                ways += [(extra, "K", 1, role, text), *((3 + extra, "R", 1, new, text) for new in ("user", "assistant"))]
        for more, edit, step, role, text in ways:
            now = initials + (role or " ")[:1] if edit != "D" else initials
            if BEGUN.fullmatch(now) and cost + more <= 4 * len(turns):
                heapq.heappush(todo, (cost + more, audit + edit, at + step, now, out if edit == "D" else (*out, (role, text))))


def judge(rows):
    """Report and repaired turns of one conversation's (turn, role, text)."""
    rows, seen, turns = sorted(rows, key=lambda r: [(x is not None, x) for x in r]), set(), []
    for _, role, text in rows:
        end = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        turns.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"))
        seen.add((role, text))
    known = [t for t, _, _ in rows if t is not None]
    faults = [t[2] for t in turns]
    cost, audit, out = search(turns)
    pairs = [(a[1] or " ")[:1] + (b[1] or " ")[:1] for a, b in zip(rows, rows[1:])]
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit), out


def test_repairs_equal_a_search_through_all_edits(spark):
    rng, rows = random.Random(12), []
    for conv in [None, *range(150)]:
        roles = ["system"] * (rng.random() < 0.4) + ["user", "assistant"] * rng.randint(0, 3)
        for turn, role in enumerate(roles):
            if rng.random() < 0.85:
                text = rng.choice([f"Yes {turn}.", f"Yes {turn}.", f"No {turn}! \n", f"Well {turn}", "Yes.", " \t", "", None, "é?"])
                rows.append((conv, turn if rng.random() < 0.95 or turn else None, rng.choice([role, role, role, "user", "tool", None]), text, 1))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    held, found = defaultdict(list), defaultdict(list)
    for conv, *turn, _ in rows:
        held[conv].append(turn)
    report, turns = conversations.repair_conversations(table.repartition(4))
    for r in turns.orderBy("place").collect():
        found[r["conv_id"]].append((r["role"], r["text"]))
    reports = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert set(reports) == set(held)
    for conv, own in held.items():
        assert (reports[conv], found[conv]) == judge(own)


def test_long_conversations_and_repeated_rows(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(10_000)] + [(2, 5, "user", "Same."), (2, 5, "user", "Same.")]
    report, turns = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    one, two = sorted(tuple(r) for r in report.collect())
    assert one == (1, 0, 0, 0, 0, 0, 0, "K" * 10_000)
    assert two == (2, 0, 0, 1, 0, 1, 7, "KDI")
    assert turns.where("conv_id = 1").count() == 10_000


def test_an_empty_table(spark):
    report, turns = conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == turns.count() == 0
