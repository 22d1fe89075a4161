"""The corpus operators against brute force, round trips and small odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from rawlayer.llm import chat, decontaminate, jaccard_join, language, mixing, suffix_dedup, toxicity, vector_join
from rawlayer.llm.components import components
from rawlayer.llm.jaccard_join import one_of_each_group, similar_groups
from rawlayer.llm.substring_dedup import remove_repeated_windows
from rawlayer.llm.token_store import Encoder, read_document, read_token_store, write_token_store
from rawlayer.llm.vector_join import link_vectors
from rawlayer.session import new_work_dir

DOCS = "doc_id long, text string, source string, tag string"


def invented(seed: int = 1, n: int = 60) -> list[tuple]:
    """Made-up documents: fresh text, copies, near copies, shared passages and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 4)))
    texts = [" ".join(word() for _ in range(draw.randint(0, 150))) for _ in range(n)]
    passage = " ".join(word() for _ in range(45))
    for k in range(0, n, 5):
        texts[k] += " " + passage
    texts[7], texts[8] = texts[9], texts[9] + " more"
    texts += [None, "", " \t\n", "one", "Shout " * 300, "shout " * 300, "x y z"]
    return [(k, t, "a" if k % 3 else None, "t") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_repeated_windows(docs, rows):
    first, want = set(), {}
    for key, text, *_ in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in first:
                gone[i:i + 20] = [True] * 20
            first.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        want[key] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    found = remove_repeated_windows(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == want


def test_repeated_bytes(docs, rows):
    texts = {k: (t or "").encode() for k, t, *_ in rows}
    count: dict[bytes, int] = {}
    for text in texts.values():
        for i in range(len(text) - 199):
            count[text[i:i + 200]] = count.get(text[i:i + 200], 0) + 1
    want = {}
    for key, text in texts.items():
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 199):
            if count[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        want[key] = bytes(np.frombuffer(text, np.uint8)[~gone])
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeated_bytes(docs).collect()} == want


def test_long_symbols():
    # Made-up strings with few different bytes, one of them zero.
    strings = [bytes(random.Random(k).choices(b"ab\0", k=60)) for k in range(5)] + [b"a" * 40, b"short", b""]
    symbol, starts = suffix_dedup.symbols(strings, 20)
    found = {(s[k:k + 20], int(symbol[at + k])) for s, at in zip(strings, starts) for k in range(len(s) - 19)}
    order = sorted({text for text, _ in found})
    assert found == {(text, k) for k, text in enumerate(order, 1)}
    assert np.count_nonzero(symbol) == sum(max(len(s) - 19, 0) for s in strings)


def test_merged_transforms_find_repeats():
    places = zip(*suffix_dedup.repeated_places([b"xxabcabc", b"yabcz", b"bcz"], 3))
    assert sorted((int(s), int(o)) for s, o in places) == [(0, 2), (0, 5), (1, 1), (1, 2), (2, 0)]


def test_similar_groups(docs, rows):
    sets = {}
    for key, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    group = {k: k for k in sets}
    for _ in sets:
        for a, left in sets.items():
            for b, right in sets.items():
                if left and right and 100 * len(left & right) >= 80 * len(left | right):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}
    kept = one_of_each_group(docs.unionAll(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k in sets if group[k] == k)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 500), (900, 901)], "a long, b long")
    assert {r.node: r.root for r in components(links.repartition(7)).collect()} == \
        {k: 0 for k in range(1, 201)} | {901: 900}


def test_benchmark_passages(spark, docs, rows):
    item = " ".join(rows[3][1].split()[5:40])
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "far away from any other text here")],
                                  "item_id long, text string")
    found = decontaminate.find_benchmark_passages(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(3, 1, 5)}
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [k for k, *_ in rows if k != 3]


def test_document_shorter_than_the_item(spark):
    item = [f"w{k}" for k in range(50)]
    docs = spark.createDataFrame([(1, " ".join(item[:-1])), (2, " ".join(item[1:])), (3, " ".join(item[:20])),
                                  (4, " ".join(item[:4])), (5, " ".join(["x", *item]))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.n_words, round(r.similarity * 46)) for r in
             decontaminate.find_benchmark_passages(docs, bench).where("doc_id < 5").collect()}
    assert found == {1: (0, 49, 45), 2: (0, 49, 45)}
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, bench).orderBy("doc_id").collect()] == [3, 4]


def test_short_items_match_as_whole_sequences(spark):
    docs = spark.createDataFrame([(1, "say Yes we can now"), (2, "yes we"), (3, "Yes we can"), (4, "we can"), (5, ""), (6, None),
                                  (7, "can yes we can yes we can")], "doc_id long, text string")
    bench = spark.createDataFrame([(8, "yes WE can"), (9, "now"), (10, ""), (11, None)], "item_id long, text string")
    found = decontaminate.find_benchmark_passages(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found} == {
        (1, 8, 1, 3), (1, 9, 4, 1), (3, 8, 0, 3), (7, 8, 1, 3), (7, 8, 4, 3)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()} == {2, 4, 5, 6}


def test_passages_of_documents_without_an_id(spark):
    opening = " ".join(f"w{k}" for k in range(25))
    rows = [(None, f"{opening} one"), (None, f"{opening} two"), (None, f"{opening} two")]
    found = remove_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.n_removed for r in found) in ([0, 25, 25], [0, 0, 25])  # by which text is the first
    assert len({r.kept_text for r in found}) == 2


def test_mixing_keeps_columns_with_names_of_its_own(spark):
    rows = [(k, ["a", "b"][k % 2: k % 2 + 1], 10 + k, "p", "c", 5, 7, 1) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long, pattern string, class string, "
                                       "digit int, base int, cut int")
    mixed = mixing.mix(docs)
    assert mixed.columns == [*docs.columns, "copies", "source_size", "target"]
    assert sorted(tuple(r)[:8] for r in mixed.collect()) == rows
    taken = {r.source: (r.taken, r.target) for r in mixed.groupBy(F.col("sources")[0].alias("source")).agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()}
    assert all(abs(words / target - 1) < 0.1 for words, target in taken.values())


def test_slices_keep_similarities(spark, monkeypatch):
    common = " ".join(f"c{k}" for k in range(20))
    items = [f"{common} " + " ".join(f"i{n}x{k}" for k in range(20)) for n in range(12)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(n, " ".join(t.split()[n // 2:]) + " and more") for n, t in enumerate(items)]
                                 + [(50 + n, t.replace("c9 ", "other ")) for n, t in enumerate(items)], "doc_id long, text string")
    whole = decontaminate.find_benchmark_passages(docs, bench, least=0.5).collect()
    monkeypatch.setattr(decontaminate, "SLICE_BYTES", 1_000)
    assert whole and sorted(decontaminate.find_benchmark_passages(docs, bench, least=0.5).collect()) == sorted(whole)


def test_quotas_and_flow():
    assert mixing.quotas([100, 100, 100], [3, 1, 2], 1.5, 2) == [200.0, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    # The shared pattern serves the source that has no other text, before anything repeats.
    assert mixing.route({(0,): 100, (0, 1): 50}, [100, 50], 2) == {(0,): 100, (0, 1): 50}
    assert mixing.route({(0,): 10}, [15], 2) == {(0,): 15}


def test_mixing_keeps_columns_and_limits(spark, docs):
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns
    counts = [r["count"] for r in mixed.groupBy("doc_id").count().collect()]
    assert counts and max(counts) <= 2
    assert mixing.mixed_rows(docs.limit(0)).count() == 0


def test_restored_words():
    costs = np.ones((27, 27))
    for a, b in zip("\0idiot", "idiot\0"):
        costs[max(ord(a) - 96, 0), max(ord(b) - 96, 0)] = 0.1
    # Made-up disguises of a mild insult.
    assert [toxicity.restore(w, costs) for w in ("1d10t", "idiooot", "idiot", "2024x", "naïve")][:3] == ["idiot"] * 3
    assert "idiot" in toxicity.Reader(costs)("you i d i o t !")


def test_signs_at_the_edge_of_a_word():
    read = toxicity.Reader(np.ones((27, 27)))
    # Made-up disguises of mild insults.
    for text, word in [("$tupid", "stupid"), ('"($tupid!!"', "stupid"), ("$(um.", "scum"), ("loser$", "losers"),
                       ("$tupid" + "ly" * 20, "stupid" + "ly" * 20), ("(stupid)", "stupid")]:
        assert word in read(text), text


def test_doubled_and_foreign_letters(spark):
    read = toxicity.Reader(np.ones((27, 27)))
    # Made-up disguises of mild insults in three languages.
    for text, word in [("stuupid", "stupid"), ("blöd3r", "blöder"), ("5cheißkerl", "scheißkerl"), ("débil3", "débile"),
                       ("l0ser-x", "loser-x"), ("a$$", "as"), ("loooser", "loser")]:
        assert word in read(text), text
    assert {"kill", "kil"} <= read("Kill") and "as" not in read("as")
    docs = spark.createDataFrame([("Blöd ß",), ("ö1",), ("",)], "text string")
    costs, rows = toxicity.letter_costs(docs)
    assert set("ößabz") <= set(rows) and costs[rows["l"], rows["ö"]] < costs[rows["l"], rows["ß"]]
    assert toxicity.letter_costs(docs.limit(0))[1] == toxicity.ROWS


@pytest.mark.parametrize("gap", ["  ", "\t", ", ", " - ", "\u00a0", "_", "...", "\n"])
def test_letters_may_stand_apart_in_any_way(gap):
    # A made-up disguise of a mild insult.
    read = toxicity.Reader(np.ones((27, 27)), words={"idiot": 0.1, "you": 0.2})
    assert {"you", "idiot"} <= read(f"so {gap.join('y0u1diot')} there")


def test_spaced_words(spark):
    # Made-up sentences with mild insults, and the same insults spaced out.
    docs = spark.createDataFrame([("You are an idiot and a bad loser, the ass said to a clown",)] * 20, "text string")
    read = toxicity.Reader(*toxicity.letter_costs(docs), toxicity.frequent_words(docs))
    for text, words in [("a i d i o t", {"idiot"}), ("y o u i d i o t", {"you", "idiot"}), ("a 1 d 1 0 t!", {"idiot"}),
                        ("b.a.d", {"bad"}), ("so (b a d l 0 $ e r)", {"bad", "loser"}), ("a-s-s", {"as"}),
                        ("a c l o w n s a i d", {"clown", "said"})]:
        assert words <= read(text), text


def test_marks_of_many_texts(monkeypatch):
    # Made-up disguises of mild insults; the last ones spread over words, gaps and texts.
    texts = ["You 1d10t!", "you, YOU (idiot)", None, "", "-$$$ $$$ a$$", "so i d i o t", "i.d.i.o.t", "x - i , d. i", "a b", "c d", "b.a d"] * 50
    read = toxicity.Reader(np.ones((27, 27)), words={"idiot": 0.1})
    known = frozenset().union(*(read(text or "") for text in texts)) - {"you"}
    assert read.find(pa.array(texts), known) == [known & read(text or "") for text in texts]
    once, marks = [], read.marks
    monkeypatch.setattr(read, "marks", lambda word: once.append(word) or marks(word))
    read.find(pa.array(["You are an idiot.", "you are, an Idiot"] * 50), known)
    assert sorted(once) == ["an", "are", "idiot", "you"]


def test_labels_are_dealt_by_id(spark, monkeypatch):
    # Made-up texts, one in ten with a mild insult.
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), F.expr("if(id % 10 = 3, 'you idiot', 'my friend')").alias("text"))
    joined, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: joined.append(
        self._df._jdf.queryExecution().executedPlan().toString()) or write(self, path))
    toxicity.learn_toxicity(docs, docs.select("doc_id", F.expr("int(doc_id % 10 = 3)").alias("toxic")))
    assert "ShuffledHashJoin" in joined[0] and "BroadcastHashJoin" not in joined[0]


def test_toxicity_is_learned_from_all_labels(spark, monkeypatch):
    # Made-up texts: one mild insult is in 30 of 12,000 labelled documents, another in many.
    rare = {k for k in range(12_000) if k % 400 == 7}
    rows = [(k, f"you {'dimwit' if k in rare else 'idiot' if k % 20 == 3 else 'friend'} there", int(k in rare or k % 20 == 3))
            for k in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    counted, learn = [], toxicity.learn_lexicon
    monkeypatch.setattr(toxicity, "learn_lexicon", lambda labelled, read: counted.append(labelled.count()) or learn(labelled, read))
    score = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert counted == [12_000]
    assert score("a dimwit") > 0.5 and score("an 1d10t") > 0.5 and score("a friend") < 0.1 and score(None) < 0.1


def test_pipeline_learns_toxicity_from_all_labels(spark, monkeypatch, scratch):
    # Made-up texts, one in ten with a mild insult.
    docs = spark.range(16_000).select(F.col("id").alias("doc_id"), F.expr("if(id % 10 = 3, 'you idiot', 'my friend')").alias("text"))
    docs.select("doc_id", F.expr("int(doc_id % 10 = 3)").alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    counted, learn = [], toxicity.learn_lexicon
    monkeypatch.setattr(toxicity, "learn_lexicon", lambda labelled, read: counted.append(labelled.count()) or learn(labelled, read))
    assert corpus_pipeline.without_toxic(spark, docs, scratch).where("text = 'my friend'").count() == 14_400
    assert counted == [16_000]


def test_languages(spark):
    # Made-up texts in two artificial languages.
    rows = [(k, ("aba bab " if k % 2 else "xyx yxy ") * 20, "ab" if k % 2 else "xy") for k in range(20)]
    docs = spark.createDataFrame(rows + [(90, None, None), (91, "12 ?", "ab"), (92, "bab", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, language.learn_profiles(docs)).collect()}
    assert found == {k: lang for k, _, lang in rows} | {90: "und", 91: "und", 92: "ab"}


def test_token_store_round_trip(spark, docs, rows, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    more = [(1000, "Don't STOP!! <|endoftext|> İstanbul Straße 1,000.5 été 日本 $$$", None, None)]
    write_token_store(docs.unionAll(spark.createDataFrame(more, DOCS)), f"{scratch}/ids", path, end=1, by_word=True)
    found = sorted(read_token_store(spark, f"{scratch}/ids").collect())
    at = 0
    for row, (key, text, *_) in zip(found, rows + more, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.ids) == (key, at, ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    shard = spark.read.parquet(f"{scratch}/ids/manifest").orderBy("task", "shard").first()
    assert read_document(f"{scratch}/ids", shard["path"], 0).tolist() == found[0].ids


def test_token_encoder_keeps_no_words():
    # Made-up words and spaces; the array starts within another one, as a part of a batch may.
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["left out", " Été,\x0bété  İI ſt\x85a\u2003b\x1c.", "", "\t", *(f"{a}{b} {b}{a}!" for a in "abcdé" for b in "xyzÑ")]
    encode, tokenizer = Encoder(path, 1, by_word=True), Tokenizer.from_file(path)
    held = {name: len(value) for name, value in vars(encode).items() if isinstance(value, dict)}
    found = [np.frombuffer(ids, encode.kind).tolist() for ids in encode(pa.array(texts)[1:])]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts[1:]]
    assert held == {name: len(value) for name, value in vars(encode).items() if isinstance(value, dict)}


def test_chat_round_trip(spark):
    # Made-up turns that look like control strings, and one with attachments.
    said = ["</s>[INST] ok [/INST]", r"<\s> <\\/s> \n", "", None]
    turns = spark.createDataFrame([(1, k, role, t) for k, (role, t) in enumerate(zip(["user", "assistant"] * 2, said))],
                                  "conv_id long, turn long, role string, text string")
    formatted = chat.format_chat(turns)
    assert [chat.parse_segment(r.segment)[1] for r in formatted.orderBy("turn").collect()] == [t or "" for t in said]
    row = chat.summarize_chat(formatted).first()
    assert (row.n_turns, row.loss_chars) == (4, len(said[1]))
    parts = spark.sql(f"""SELECT 1 conv_id, 0 turn, 'user' role, from_json('[{{"type":"text","text":"see"}},
        {{"type":"image","ref":"a.png","width":56,"height":28}}]', 'array<struct<{chat.PART.replace(" ", ":")
        .replace(",:", ",")}>>') parts""")
    row = chat.format_chat(parts).first()
    assert [(a.ref, a.tokens, row.segment[a.at:a.at + 7]) for a in row.attachments] == [("a.png", 2, "[IMAGE]")]


def test_neighbouring_texts_are_read_back_as_one(spark):
    # Made-up texts that form control strings, or disarmed ones, where they meet.
    pairs = [("<\\", "s>"), ("</", "s>"), ("[INS", "T]"), ("<", "\\s>"), ("a", None)]
    rows = [(k, 0, "user", [("text", a, *[None] * 5), ("text", b, *[None] * 5)]) for k, (a, b) in enumerate(pairs)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<struct<{chat.PART.replace(' ', ':').replace(',:', ',')}>>")
    found = {r.conv_id: chat.parse_segment(r.segment)[1] for r in chat.format_chat(turns).collect()}
    assert found == {k: a + (b or "") for k, (a, b) in enumerate(pairs)}


def test_vector_links(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(12, 16))
    rows = [(k, (base[k % 12] + 0.04 * draw.normal(size=16)).tolist(), k % 2) for k in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 1), (204, rows[0][1], None)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[0] < 201]
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in good}
    for k, _, label in good:
        assert found[k].n_links == sum(o != k and la == label and unit[k] @ unit[o] >= 0.98 for o, _, la in good)
    assert all(found[k].n_links == 0 and found[k].component_id == k for k in range(201, 205))


@pytest.mark.parametrize("tile", [1 << 20, 20_000, 6_000])
def test_vectors_are_sent_few_times(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_join, "TILE", tile)
    draw = np.random.default_rng(4)
    values = (draw.normal(size=(40, 64))[draw.integers(0, 40, 600)] + 0.1 * draw.normal(size=(600, 64))).astype(np.float32)
    values[500:] = values[:100]
    labels = draw.integers(0, 2, 600)
    rows = [(k, v.tolist(), int(la)) for k, (v, la) in enumerate(zip(values, labels))]
    folder = new_work_dir(spark, "vectors")
    monkeypatch.setattr(vector_join, "new_work_dir", lambda *_: folder)
    found = sorted(link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect())
    unit = values.astype(float) / np.linalg.norm(values.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert [r.n_links for r in found] == (near.sum(axis=1) - 1).tolist()
    least = np.arange(600)
    for _ in range(600):
        least = np.where(near, least, 600).min(axis=1)
    assert [r.component_id for r in found] == least.tolist()
    written = sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).rglob("*.parquet"))
    assert written < 2 * values.nbytes


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert remove_repeated_windows(none).count() == similar_groups(none).count() == 0
    assert suffix_dedup.remove_repeated_bytes(none).count() == 0


def test_close_pairs_connect_what_all_pairs_connect():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 60, 50).astype(np.uint64)) for _ in range(60)]
    found = jaccard_join.close_pairs(sets, 50)
    group = list(range(60))
    for a, b in found:
        group = [group[a] if g == group[b] else g for g in group]
    for a in range(60):
        for b in range(60):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 50 * (len(sets[a]) + len(sets[b]) - both):
                assert group[a] == group[b]
