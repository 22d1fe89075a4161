"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, with word
edges) of a language, most frequent first.  A text belongs to the language
whose profile its own list resembles most: the out-of-place distance adds up
how far each n-gram is from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawlayer.llm.keys import keyed, real_id

RANKS = 400


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str) -> np.ndarray:
    """The n-grams of a text as numbers, 21 bits a letter; 0 is the edge of a word."""
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    code = np.where(_letters()[code], code, np.uint64(0))
    solid = code > 0
    two = (code[:-1] << np.uint64(21) | code[1:])[solid[:-1] | solid[1:]]
    three = (code[:-2] << np.uint64(42) | code[1:-1] << np.uint64(21) | code[2:])[solid[1:-1]]
    return np.concatenate([code[solid], two | np.uint64(1) << np.uint64(63), three])


def ranked(text: str) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first."""
    found, count = np.unique(ngrams(text), return_counts=True)
    return found[np.lexsort((found, -count))[:RANKS]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist())
        texts = batch.column("text").to_pylist()
        for lang in np.unique(langs):
            own = np.flatnonzero(langs == lang)
            for first in range(0, len(own), 256):
                found, count = np.unique(np.concatenate([ngrams(texts[k]) for k in own[first:first + 256]]),
                                         return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(count)],
                    ["lang", "ngram", "n"])


class Profiles:
    """For each language, its n-grams in order and the rank of each."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.order = [np.argsort(profiles[k]) for k in self.languages]
        self.sorted = [profiles[k][o] for k, o in zip(self.languages, self.order)]

    def __call__(self, text: str) -> tuple[str, float]:
        """The nearest language, and by which share it is nearer than the next one."""
        own = ranked(text)
        if not len(own) or not self.languages:
            return "und", 0.0
        rank = np.arange(len(own))
        distances = []
        for order, known in zip(self.order, self.sorted):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            distances.append(int(np.where(known[at] == own, np.abs(order[at] - rank), RANKS).sum()))
        best = int(np.argmin(distances))
        rest = min((d for k, d in enumerate(distances) if k != best), default=RANKS * len(own))
        return self.languages[best], (rest - distances[best]) / rest if rest else 0.0


def learn_profiles(docs: DataFrame, learn_from: Column | None = None, text_col: str = "text",
                   lang_col: str = "lang") -> Profiles:
    """Count the n-grams of all documents with a known language, or of those that meet a condition."""
    if learn_from is not None:
        docs = docs.where(learn_from)
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    rows = (known.where("lang is not null and text is not null").mapInArrow(_count, "lang string, ngram long, n long")
            .groupBy("lang", "ngram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(by_count))
            .where(F.col("rank") <= RANKS).orderBy("lang", "rank").select("lang", "ngram").toPandas())
    return Profiles({lang: own["ngram"].to_numpy().view(np.uint64) for lang, own in rows.groupby("lang")})


def identify_language(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null or have no letter are ``und`` with a score of 0, as
    are all texts if no language was learned.  Equally near languages: the
    first by name.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])
    found = keyed(docs, id_col, text_col).mapInArrow(task, "id long, lang_pred string, score double")
    return found.select(real_id(F.col("id")).alias(id_col), "lang_pred", "score")
