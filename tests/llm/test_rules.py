"""The rule ledger against a plain count over small texts, all made up for the test."""

import random
import re
from collections import Counter

import pytest

from carrierlake.llm import rules
from tests.llm.rows import DOCUMENTS, documents, odd_texts, text


def measured(t):
    t = t or ""
    w = re.findall("[^\x20\x09-\x0D]+", t)
    lines = [x for x in t.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    inside = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    return {"n_words": len(w), "word_chars": sum(map(len, w)), "n_symbols": len(re.findall(r"[#*$%&|<>]", t)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
            "n_letter_words": sum(any(c.isalpha() for c in x) for x in w),
            "n_capital_words": sum(len(x) > 1 and x == x.upper() != x.lower() for x in w)}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    long = text(rng, 12)
    return odd_texts(rng) + [
        "a a a a", "one two three one two", "one two three. one two three", "x\n \nx\n\n x\nx", "\r\nx\r\n", f"{long} {long}",
        " ".join(w + "###" for w in long.split()), long.upper(), " | 12".join(long.split()), "\n".join([text(rng, 2)] * 20)]


def test_ledger_equals_a_plain_count(spark, texts):
    rows = {r["doc_id"]: r for r in rules.rule_ledger(documents(spark, texts).repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        assert {k: rows[i][k] for k in rules.MEASURES} == measured(t)
    failed = [r["failed"] for r in rows.values()]
    for bit, condition in enumerate(rules.RULES.values()):
        assert sum(f >> bit & 1 for f in failed) == spark.createDataFrame(list(rows.values())).where(condition).count() > 0


def test_policies_and_ablations_read_the_bits(spark, texts):
    ledger = rules.rule_ledger(documents(spark, texts)).cache()
    failed = [r["failed"] for r in ledger.collect()]
    for policy in (rules.BASE, rules.FULL, rules.Policy("one", ("many_symbols",))):
        mask = policy.mask()
        assert ledger.where(rules.passes(policy)).count() == sum(not f & mask for f in failed)
        found = {r["rule"]: (r["n_failed"], r["n_regained"]) for r in rules.ablations(ledger, policy).collect()}
        bits = {name: 1 << list(rules.RULES).index(name) for name in policy.rules}
        assert found == {name: (sum(bool(f & b) for f in failed), sum(f & mask == b for f in failed)) for name, b in bits.items()}


def test_odd_tables(spark):
    assert rules.rule_ledger(spark.createDataFrame([], DOCUMENTS)).count() == 0
    twice = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (None, None, 5)], "doc_id long, text string, failed int")
    assert sorted((r["doc_id"] or 0, r["n_words"]) for r in rules.rule_ledger(twice).collect()) == [(0, 0), (1, 1), (1, 1)]
