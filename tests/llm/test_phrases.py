"""Phrase mining against counting every phrase in plain Python; all texts are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from rawlayer.llm.collocations import mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_counting(rows: list[tuple], least: int, longest: int = 4, percent: int = 80, most: int = 2000) -> set[tuple]:
    counts: dict[str, Counter] = {}
    size = Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            held = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(held)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(held[i:i + n]) for i in range(len(held) - n + 1))
    found = set()
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in chosen.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        ranked = []
        for p, a in chosen.items():
            if 100 * inside[p] >= percent * a:
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most]):
            found.add((lang, rank + 1, phrase.decode(), -a, left, right, size[lang], -score))
    return found


def test_counts_every_phrase(spark):
    said = ["The New York Times, the new york", "new York\ttimes are new; York times", "été à la été à\nla", "a a a a a a",
            "", None, "...", "one", "of the new of the of  the", "x y z w v " * 4000]
    rows = [(("en", "fr", None, "und")[k % 4], said[k % len(said)]) for k in range(120)]
    docs = spark.createDataFrame([(lang, text, "clash", 1) for lang, text in rows],
                                 "lang string, text string, phrase string, a int").repartition(3)
    for least, most in ((1, 2000), (5, 7)):
        got = {tuple(r) for r in mine_phrases(docs, least=least, most=most).collect()}
        assert got == by_counting(rows, least, most=most)


def test_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    got = {tuple(r) for r in mine_phrases(docs).collect()}
    assert got == by_counting([(r.lang, r.text) for r in docs.select("lang", "text").collect()], 30)


@pytest.mark.parametrize("rows", [[], [("en", None), (None, "")]], ids=["empty", "no words"])
def test_without_words(spark, rows):
    assert mine_phrases(spark.createDataFrame(rows, "lang string, text string")).count() == 0
