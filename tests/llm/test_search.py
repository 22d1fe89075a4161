"""Ranked search against plain scores of every document; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rawlayer.llm.lexical_search import search, write_signatures

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def best(docs: list[tuple], text: str, most: int) -> list[tuple]:
    held = [(key, Counter(terms(t))) for key, t in docs if terms(t)]
    size, holding = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    found = []
    for key, c in held:
        length = 75 + 25 * c.total() * len(held) // size
        score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1)))
                    * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * length)) for t in terms(text) if t in c)
        if score > 0:
            found.append((-score, key is None, key))
    return [(rank + 1, key, -score) for rank, (score, _, key) in enumerate(sorted(found, key=lambda x: x[:2] + (x[2] or 0,))[:most])]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("aBcdé7", k=draw.randint(1, 4))) for _ in range(300)]
    text = lambda: draw.choice(" -,\n").join(draw.choices(vocabulary, [1 / (k + 1) for k in range(300)], k=draw.randint(1, 90)))
    docs = [(k, text()) for k in range(400)]
    docs += [(500 + k, docs[3][1]) for k in range(30)] + [(3, docs[3][1])] * 2  # copies, and one row three times
    return docs + [(None, docs[3][1]), (None, "zebra"), (600, None), (601, ""), (602, " .,"), (603, "long Tail " * 30000)]


def test_equals_scoring_every_document(spark, rows, scratch):
    docs = spark.createDataFrame([(k, t, "clash", 1.0) for k, t in rows], "doc_id long, text string, item string, score double")
    asked = {1: rows[3][1], 2: "TAIL of a zebra", 3: None, 4: "unheard", 5: "a a a a c", 6: "", 7: rows[40][1] + " " + rows[41][1]}
    items = spark.createDataFrame([(k, t, 9) for k, t in asked.items()] + [(1, asked[1], 9)], "item_id int, text string, rank int")
    write_signatures(docs.repartition(4), f"{scratch}/signatures")
    got: dict[int, list] = {}
    for r in search(docs, f"{scratch}/signatures", items, most=20).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    want = {k: best(rows, t, 20) for k, t in asked.items() if t}
    assert {k: sorted(v, key=lambda x: x[0]) for k, v in got.items()} == {k: v for k, v in want.items() if v}


def test_empty_tables(spark, rows, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    write_signatures(none, f"{scratch}/none")
    assert search(none, f"{scratch}/none", items).count() == 0
    docs = spark.createDataFrame(rows[:5], "doc_id long, text string")
    write_signatures(docs, f"{scratch}/some")
    assert search(docs, f"{scratch}/some", items.where("false")).count() == 0
