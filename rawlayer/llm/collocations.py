"""Fixed phrases of each language, counted in stripes.

A stripe belongs to a prefix of words and counts each word that follows it.
Tasks build stripes for their documents, and stripes of one prefix are merged by
adding up their counters.  A merged stripe tells how often each extension of its
prefix occurs, and with that which extension stands for the prefix almost always.
Prefixes grow by a word at a time.  A phrase is only counted if the phrases one
word shorter at either end are frequent; a bitmap of fixed size tells, and may
let through others, which then turn out to be rare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawlayer.llm.hashing import LOWER_ASCII, Block, blocks, deal, mix, ranges, words
from rawlayer.llm.keys import shuffle_partitions
from rawlayer.session import new_work_dir

ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN_WORDS = ENDS_PIECE.copy()
BETWEEN_WORDS[[0x09, 0x20]] = True

FILTER_BITS = 1 << 26    # of the bitmap of frequent phrases: 8 MB
TASK_ENTRIES = 1 << 20   # counters that a task adds up before it sends them
SLICES = 16              # of a stripe, by the next word, so that no frequent prefix is merged in one place

STRIPES = "bucket int, prefixes binary, widths binary, next binary, counts binary"
ALL_WORDS = ""           # stands for the number of all words of a language


class Tokens:
    """The words of a block, with a key for each that differs between languages."""

    def __init__(self, block: Block):
        self.data = LOWER_ASCII[block.data]
        self.found = words(block, BETWEEN_WORDS)
        self.doc = np.repeat(np.arange(len(block)), np.diff(self.found.offsets))
        self.keys = mix(self.found.hashes(self.data) ^ block.columns["seed"].astype(np.int64).view(np.uint64)[self.doc])
        piece = np.cumsum(ENDS_PIECE[block.data])[self.found.starts] if len(self.doc) else self.doc
        self.joined = (piece[1:] == piece[:-1]) & (self.doc[1:] == self.doc[:-1])  # with the next word


def _longer(keys: np.ndarray, next_word: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word."""
    return mix(keys * np.uint64(0x9E3779B97F4A7C15) + next_word)


def _merge(prefix: np.ndarray, word: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stripes added up: each prefix and next word once, in order."""
    order = np.lexsort((word, prefix))
    prefix, word, count = prefix[order], word[order], count[order]
    head = np.ones(len(order), dtype=bool)
    head[1:] = (prefix[1:] != prefix[:-1]) | (word[1:] != word[:-1])
    heads = np.flatnonzero(head)
    return prefix[heads], word[heads], np.add.reduceat(count, heads) if len(heads) else count


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counter of the empty prefix, with the words themselves."""
    for block in blocks(batches):
        tokens = Tokens(block)
        keys, first, count = np.unique(tokens.keys, return_index=True, return_counts=True)
        starts = tokens.found.starts[first]
        sizes = tokens.found.ends[first] - starts
        text = pa.StringArray.from_buffers(
            len(first), pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
            pa.py_buffer(tokens.data[ranges(starts, sizes)]))
        lang = pa.array(block.columns["lang"], pa.string())
        yield pa.RecordBatch.from_arrays([lang.take(pa.array(tokens.doc[first])), text, pa.array(keys.view(np.int64)),
                                          pa.array(count)], ["lang", "phrase", "key", "a"])
        yield pa.RecordBatch.from_arrays([lang, pa.array([ALL_WORDS] * len(block)), pa.array([0] * len(block), pa.int64()),
                                          pa.array(np.diff(tokens.found.offsets))], ["lang", "phrase", "key", "a"])


def _build(size: int, frequent: bytes, buckets: int) -> Callable:
    """Stripes of prefixes of ``size`` words, dealt to buckets."""
    bits = np.frombuffer(frequent, dtype=np.uint8)

    def seen(keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64(8 * len(bits) - 1)
        return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def send(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        prefix, word, count = _merge(*(np.concatenate(x) for x in zip(*held)))
        part = mix(prefix + (word % np.uint64(SLICES))) % np.uint64(buckets)
        for bucket, (p, w, n) in deal(part.astype(np.int64), buckets, [prefix, word, count]):
            heads = np.flatnonzero(np.concatenate([[True], p[1:] != p[:-1]]))
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([bucket], pa.int32()), "prefixes": [p[heads].tobytes()],
                "widths": [np.diff(heads, append=len(p)).astype(np.int32).tobytes()],
                "next": [w.tobytes()], "counts": [n.astype(np.int32).tobytes()]})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for block in blocks(batches):
            tokens = Tokens(block)
            keys, whole = tokens.keys, tokens.joined
            for n in range(1, size):  # keys of phrases of `size` words, and where one more word follows
                keys = _longer(keys[:-1], tokens.keys[n:])
                whole = whole[:-1] & tokens.joined[n:]
            often = seen(keys)
            at = np.flatnonzero(whole & often[:-1] & often[1:])
            held.append(_merge(keys[at], tokens.keys[at + size], np.ones(len(at), dtype=np.int64)))
            if sum(len(h[0]) for h in held) >= TASK_ENTRIES:
                yield from send(held)
                held = []
        if held:
            yield from send(held)
    return task


def _merge_bucket(least: int) -> Callable:
    def merge(stripes: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(stripes.column(name).to_pylist()), dtype=kind)
        prefix = np.repeat(read("prefixes", np.uint64), read("widths", np.int32))
        prefix, word, count = _merge(prefix, read("next", np.uint64), read("counts", np.int32).astype(np.int64))
        keep = count >= least
        prefix, word, count = prefix[keep], word[keep], count[keep]
        return pa.table({"prefix": prefix.view(np.int64), "next": word.view(np.int64),
                         "key": _longer(prefix, word).view(np.int64), "a": count})
    return merge


def _frequent(phrases: DataFrame) -> bytes:
    """A bitmap of fixed size in which the keys of all phrases are marked."""
    at = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    found = phrases.select(F.bitmap_bucket_number(at).alias("bucket"), F.bitmap_bit_position(at).alias("bit"))
    bits = bytearray(FILTER_BITS // 8)
    for bucket, part in found.groupBy("bucket").agg(F.bitmap_construct_agg("bit")).toLocalIterator():
        bits[(bucket - 1) * len(part):bucket * len(part)] = part
    return bytes(bits)


def _kept(df: DataFrame, label: str) -> DataFrame:
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _split(phrase: str) -> Column:
    return F.split(phrase, " ")


def _part(phrase: str, first, size) -> Column:
    return F.array_join(F.slice(_split(phrase), first, size), " ")


def mine_phrases(docs: DataFrame, least: int = 30, longest: int = 4, percent: int = 80, most: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``most`` firmest phrases of each language.

    Texts are lower-cased (A-Z), cut into pieces at line breaks and ``.,;:!?``,
    and into words at spaces and tabs.  Phrases have 2 to ``longest`` words and
    occur ``a >= least`` times.  Cut in two, a phrase scores two million times
    ``a`` over the number of times its parts occur, ``l`` and ``r``; its weakest cut
    counts, of equal ones the first.  Phrases that are part of a longer one in
    ``percent`` of their places are left out.  Returns ``lang``, ``rank`` (by score, then
    ``a``, then the phrase's bytes), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``.

    A missing language is ``und``; a null or empty text has no words.  Repeated
    rows count each time.  Other columns are ignored.
    """
    lang = F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), F.col(f"`{text_col}`").cast("string").alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, phrase string, key long, a long")
    counted = counted.groupBy("lang", "phrase", "key").agg(F.sum("a").alias("a"))
    single = _kept(counted.where((F.col("a") >= least) | (F.col("phrase") == ALL_WORDS)), "words")
    totals = single.where(F.col("phrase") == ALL_WORDS).select("lang", F.col("a").alias("n"))
    levels = [single.where(F.col("phrase") != ALL_WORDS)]
    following = levels[0].select(F.col("key").alias("next"), F.col("phrase").alias("word"))
    buckets = 4 * shuffle_partitions(docs)
    for size in range(1, longest):
        stripes = texts.select("seed", "text").mapInArrow(_build(size, _frequent(levels[-1]), buckets), STRIPES)
        merged = stripes.groupBy("bucket").applyInArrow(_merge_bucket(least), "prefix long, next long, key long, a long")
        shorter = levels[-1].select("lang", F.col("phrase").alias("start"), F.col("key").alias("prefix"))
        named = merged.join(shorter, "prefix").join(following, "next")
        levels.append(_kept(named.select("lang", F.concat_ws(" ", "start", "word").alias("phrase"), "key", "a"), "phrases"))

    counts = reduce(DataFrame.unionByName, levels).select("lang", "phrase", "a")
    phrases = reduce(DataFrame.unionByName, levels[1:]).select("lang", "phrase", "a", F.size(_split("phrase")).alias("words"))
    inner = F.array(_part("phrase", 1, F.col("words") - 1), _part("phrase", 2, F.col("words") - 1))
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    firm = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")
    cuts = firm.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _part("phrase", 1, F.col("k")), "right": _part("phrase", F.col("k") + 1, F.col("words"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("cast(a AS decimal(20, 0)) * 2000000 div (l + r)")  # the product can exceed 64 bits
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                              "cut.l", "cut.r", "n", "cut.score")
