"""Secret scans against Python's regular expressions; all credentials are made up for the tests."""

from __future__ import annotations

import re

import pytest

from rawlayer.llm.secret_scan import GENERAL_RULES, RULES, Rule, scan_secrets, trigram_query

KEY = "AKIA" + "Q7" * 8
TEXTS = [
    None, "", "nothing here", f"é😀 {KEY} x", 'password = "hunter2hunter2" TOKEN: abcdefghijkl', "token=secret=abcdefghijkl",
    "api_key='0123456789abcdef0123'", "apikey: short", "AKIAQ7Q7 AKIA", "deadbeefdeadbeef" * 3, KEY + KEY, f"{KEY}\n{KEY}",
    "Secret  =  aaaa.bbbb/cccc_dddd passwd:x token = yyyyyyyyyyyyy", "-----BEGIN OPENSSH PRIVATE KEY-----",
    "ghp_" + "a1B2" * 9, "see https://user:pa55@host/x", "toKen='0123456789abcdef' " * 300, "word " * 20000 + KEY,
]


def by_regex(text: str | None, rules) -> list[tuple]:
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), order, m.end(), rule.kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


@pytest.mark.parametrize("rules", [RULES, GENERAL_RULES[2:], GENERAL_RULES[:1]], ids=["all", "hex", "assign"])
def test_spans_equal_those_of_plain_regexes(spark, rules):
    rows = [(k, t, "clash", 1) for k, t in enumerate(TEXTS)] + [(3, TEXTS[3], "again", 2), (None, TEXTS[3], "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kinds string, tag int").repartition(3)
    got = sorted((r.doc_id is None, r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in scan_secrets(docs, rules).collect())
    assert got == sorted((k is None, k or 0, by_regex(t, rules)) for k, t, *_ in rows)


def test_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_queries_ask_only_for_what_every_match_holds():
    assert trigram_query("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert trigram_query("ab?cd") == {frozenset({"abc", "bcd"}), frozenset({"acd"})}
    assert trigram_query("(abc|xabcd)+") == {frozenset({"abc"})}
    assert trigram_query("abc[0-9]*def") == {frozenset({"abc", "def"})}
    for pattern in ("[0-9a-f]{16,}", "(abc)*", "abc|x", "a.b.c"):
        assert trigram_query(pattern) == {frozenset()}, pattern


@pytest.mark.parametrize("rule", RULES, ids=lambda r: r.kind)
def test_matches_hold_their_trigrams(rule: Rule):
    for text in TEXTS:
        for m in re.finditer(rule.pattern, text or ""):
            assert any(all(t in m[0].lower() for t in clause) for clause in trigram_query(rule.pattern))
