"""Toxicity scores of disguised text: restore it first, then score it.

A disguised word is a clean one sent over a noisy channel that swaps letters
for look-alikes (``1d10t``), repeats them (``stuuupid``) or spaces them out
(``i d i o t``).  Each look-alike opens a few letters in a lattice, any other
character stands for itself, and the Viterbi path under a letter bigram model is
the restored word.  The model is counted over all letters of all documents.
Repeated letters become one, in plain words too, so ``kill`` and ``k1lll`` meet;
the word as it was written counts as well.

In a spaced-out stretch each gap may also be a word break.  There the lattice
holds whole words, which cost what their spelling costs or, if labelled documents
have them, what their frequency says: ``y o u i d i o t`` is ``you idiot``.

The scorer weighs a lexicon learned from labelled documents: words and word
stems that toxic documents hold more often than chance explains.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Set
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawlayer.llm.hashing import blocks
from rawlayer.llm.keys import keyed, real_id, rows_where
from rawlayer.session import new_work_dir

LEXICON = 5_000
#: A task that counts marks passes its counts on when it holds so many.
HELD_MARKS = 1 << 19
CACHED_WORDS = 1 << 17
#: Bytes of text whose words are held at once.
READ_AT_ONCE = 1 << 24
#: Clean documents for each toxic one among which marks are counted first.
CLEAN_FIRST = 2

#: What else may stand for a letter.
LOOKALIKES = {"a": "4@", "b": "8", "c": "(", "e": "3", "g": "9", "i": "1!|", "l": "1|", "o": "0", "s": "5$", "t": "7+", "z": "2"}
LETTERS = "abcdefghijklmnopqrstuvwxyz"
SWAPPED = {sign: [c for c in LETTERS if sign in LOOKALIKES.get(c, "")] for sign in "".join(LOOKALIKES.values())}
SIGNS = re.compile(f"[{re.escape(''.join(SWAPPED))}]+")
REPEATED = re.compile(r"([^\W\d_])\1+")
REPEAT_COST = 0.5
#: Rows of the bigram model: 0 is the edge of a word or any other sign, then a to z.  More letters follow as the corpus has them.
ROWS = {c: k for k, c in enumerate(LETTERS, 1)}
#: So many letters have rows of their own, the most frequent ones; rarer ones share row 0.
MOST_ROWS = 2_000
ONE = f"(?:[^\\W_]|[{re.escape(''.join(SWAPPED))}])"
#: White space and punctuation between spaced-out letters: anything that can't be a letter itself.
GAP = f"(?:[^\\w{re.escape(''.join(SWAPPED))}]|_)+"
SPACED = re.compile(rf"(?<!\w){ONE}(?:{GAP}{ONE}){{2,}}(?!\w)")
#: A letter of its own in a word, and a word without any letter.
LONE = re.compile(rf"(?:^|{GAP}|\W){ONE}(?:\W|_|$)")
NO_LETTER = re.compile(f"(?:{GAP})?")
#: Words whose frequency is known, and the most letters of a spaced-out word.
WORDS, LONGEST = 50_000, 25
EDGES = ".,;:!?\"'()[]{}<>|#$%&*/\\-_=~`"
#: Punctuation that may also be the first or last letter of a word.
EDGE_SIGNS = "".join(c for c in EDGES if c in SWAPPED)
PLAIN_EDGES = "".join(c for c in EDGES if c not in SWAPPED)


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter[int] = Counter()
    for block in blocks(batches):
        text = block.data.tobytes().decode("utf-8", "replace").lower()
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        number = np.zeros(int(codes.max(initial=0)) + 1, dtype=np.int64)
        letters = np.array([0, *(c for c in np.flatnonzero(np.bincount(codes)).tolist() if chr(c).isalpha())])
        number[letters] = np.arange(len(letters))
        found = number[codes]
        pairs = found[:-1] * len(letters) + found[1:]
        seen, n = np.unique(pairs, return_counts=True)
        total.update(dict(zip((letters[seen // len(letters)] << 32 | letters[seen % len(letters)]).tolist(), n.tolist())))
    yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], ["pair", "n"])


def letter_costs(docs: DataFrame) -> tuple[np.ndarray, dict[str, int]]:
    """-log P(next letter | letter) over all texts, and the row of each letter."""
    found = docs.mapInArrow(_count_bigrams, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, n = found.column("pair").to_numpy(), found.column("n").to_numpy()
    first, second = pairs >> 32, pairs & 0xFFFFFFFF
    letters, place = np.unique(np.concatenate([first, second]), return_inverse=True)
    order = np.lexsort([letters, -np.bincount(place, np.tile(n, 2), minlength=len(letters))])
    more = [chr(c) for c in letters[order].tolist() if c and chr(c) not in ROWS]
    rows = ROWS | {c: k for k, c in enumerate(more[:MOST_ROWS - len(ROWS)], len(ROWS) + 1)}
    number = np.zeros(0x110000, dtype=np.int64)
    number[[ord(c) for c in rows]] = list(rows.values())
    counts = np.full((len(rows) + 1,) * 2, 0.5)
    np.add.at(counts, (number[first], number[second]), n)
    return -np.log(counts / counts.sum(axis=1, keepdims=True)), rows


def restore(word: str, costs: np.ndarray, rows: dict[str, int] = ROWS) -> str:
    """The likeliest clean word behind a lower-case one, each repeated letter once.

    Characters that are no look-alikes have one reading, so every path of the
    lattice meets in them, and each run of look-alikes is decided between its
    two neighbours.
    """
    if word.isalpha():
        return REPEATED.sub(r"\1", word)

    def step(last: int, k: int) -> float:
        return min(costs[last, k], REPEAT_COST) if last == k != 0 else costs[last, k]

    def read(run: re.Match) -> str:
        before, after = (rows.get(c, 0) for c in (word[:run.start()][-1:], word[run.end():][:1]))
        paths: dict[int, tuple] = {before: (0.0, None)}
        for sign in run[0]:
            new = {}
            for letter in SWAPPED[sign]:
                k = rows[letter]
                last = min(paths, key=lambda p: paths[p][0] + step(p, k))
                new[k] = (paths[last][0] + step(last, k), (paths[last][1], letter))
            paths = new
        path = paths[min(paths, key=lambda p: paths[p][0] + step(p, after))][1]
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    return REPEATED.sub(r"\1", SIGNS.sub(read, word))


def _kept(signs: str) -> list[int]:
    """How many signs next to a word may be letters of it: none, or all up to a change of sign.

    What lies beyond eight changes is decoration.
    """
    return [0, *(run.end() for run in re.finditer(r"(.)\1*", signs))][:9]


def readings(word: str) -> set[str]:
    """The word without punctuation around it, and with each part of it that may be letters."""
    bare = word.strip(EDGES)
    if len(bare) == len(word.strip(PLAIN_EDGES)):
        return {bare}
    first = word.index(bare)
    last = first + len(bare)
    before, after = word[:first], word[last:]
    before = before[len(before.rstrip(EDGE_SIGNS)):]
    after = after[:len(after) - len(after.lstrip(EDGE_SIGNS))]
    return {word[first - i:last + k] for i in _kept(before[::-1]) for k in _kept(after)}


class Reader:
    """Splits a text into words, as written and restored, and their stems."""

    def __init__(self, costs: np.ndarray, rows: dict[str, int] = ROWS, words: dict[str, float] | None = None):
        self.costs, self.rows = costs, rows
        self.word_costs = words or {}
        self.known: dict[str, tuple[str, ...]] = {}

    def price(self, word: str) -> float:
        """What a word costs in a spaced-out stretch.  Signs alone are no word, but one sign may be a letter."""
        if len(word) > 1 and not any(map(str.isalpha, word)):
            return math.inf
        word = restore(word, self.costs, self.rows)
        path = [0, *(self.rows.get(c, 0) for c in word), 0]
        return min(self.word_costs.get(word, math.inf), sum(self.costs[a, b] for a, b in pairwise(path)))

    def split(self, run: str) -> list[str]:
        """The likeliest words of a spaced-out stretch, given without its gaps."""
        price = cache(self.price)
        best = [(0.0, 0)]
        for end in range(1, len(run) + 1):
            best.append(min((best[at][0] + price(run[at:end]), at) for at in range(max(0, end - LONGEST), end)))
        found, end = [], len(run)
        while end:
            at = best[end][1]
            found.append(run[at:end])
            end = at
        return found[::-1]

    def marks(self, word: str) -> tuple[str, ...]:
        """The word as written and restored, and the first four and five letters of both as stems."""
        word = word.lower()
        forms = [form for form in readings(word) if len(form) > 2]
        found = {restore(form, self.costs, self.rows) for form in forms}
        found.update({word.strip(EDGES)}.intersection(forms))
        return tuple({m for w in found for m in (w, w[:4] + "*", w[:5] + "*")})

    def spaced_out(self, text: str) -> set[str]:
        """The words of all spaced-out stretches."""
        return {word for run in SPACED.findall(text) if any(map(str.isalpha, run))
                for word in self.split("".join(re.findall(ONE, run)).lower())}

    def __call__(self, text: str) -> set[str]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        found = self.spaced_out(text).union(text.split())
        for word in found.difference(self.known):
            self.known[word] = self.marks(word)
        return set().union(*map(self.known.__getitem__, found))

    def find(self, texts: pa.Array, known: Set[str]) -> list[set[str]]:
        """Which of the known marks each text has.  Each distinct word of the texts is read once."""
        if texts.nbytes > READ_AT_ONCE and len(texts) > 1:
            half = len(texts) // 2
            return self.find(texts[:half], known) + self.find(texts[half:], known)
        texts = texts.fill_null("")
        lists = pc.utf8_split_whitespace(texts)
        written = lists.flatten().dictionary_encode()
        # Case and punctuation after a word, unless it may be a letter, make no other word.
        words = pc.ascii_lower(pc.utf8_rtrim(written.dictionary, PLAIN_EDGES)).dictionary_encode()
        number = words.indices.to_numpy()[written.indices.to_numpy()]
        of_text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
        words = words.dictionary.to_pylist()
        marks = {k: has for k, word in enumerate(words) if (has := known & set(self.marks(word)))}
        telling = np.zeros(len(words), bool)
        telling[list(marks)] = True
        found: list[set[str]] = [set() for _ in range(len(texts))]
        at = np.flatnonzero(telling[number])
        for text, word in zip(of_text[at].tolist(), number[at].tolist()):
            found[text] |= marks[word]
        for text in _with_lone_letters(words, number, of_text):
            for word in self.spaced_out(texts[text].as_py()):
                found[text] |= known & set(self.marks(word))
        return found


def _with_lone_letters(words: list[str], number: np.ndarray, of_text: np.ndarray) -> list[int]:
    """Texts that may have a spaced-out stretch: two words in a row, or a longer one, have a letter of its own.

    ``number`` has the place in ``words`` of each word of the texts.
    """
    lone = np.array([len(w) if len(w) == 1 or not w.isalpha() and LONE.search(w) else 0 for w in words], np.int32)
    silent = np.array([not w.isalpha() and NO_LETTER.fullmatch(w) is not None for w in words], bool)
    heard = np.flatnonzero(~silent[number])
    size, of_text = lone[number[heard]], of_text[heard]
    in_a_row = (size[1:] > 0) & (size[:-1] > 0) & (of_text[1:] == of_text[:-1])
    return np.union1d(of_text[size > 4], of_text[1:][in_a_row]).tolist()


def frequent_words(docs: DataFrame) -> dict[str, float]:
    """-log of the share of the most frequent words, each repeated letter once."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
    rows = (words.select(F.btrim("word", F.lit(EDGES)).alias("word")).where("word != ''").groupBy("word").count().where("count > 1")
            .orderBy(F.desc("count"), "word").limit(WORDS).collect())
    total: Counter[str] = Counter()
    for row in rows:
        total[REPEATED.sub(r"\1", row["word"])] += row["count"]
    return {word: math.log(total.total() / n) for word, n in total.items()}


def _count_marks(read: Reader):
    def counts(count: tuple[Counter, Counter]) -> pa.RecordBatch:
        marks = list(count[0].keys() | count[1].keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(marks, pa.string()), *(pa.array([c[m] for m in marks], pa.int64()) for c in count)],
            ["mark", "clean", "toxic"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                count[toxic].update(read(text))
                if len(count[0]) + len(count[1]) > HELD_MARKS:
                    yield counts(count)
                    count = (Counter(), Counter())
        yield counts(count)
    return task


def learn_lexicon(labelled: DataFrame, read: Reader) -> tuple[dict[str, float], float]:
    """Marks of toxic documents with their weights, and the constant of the score.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1).  Only marks that chance
    can't explain are weighed, by a logistic regression on which of them a
    document has; without any toxic document there are none.
    """
    total = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not total.get(1):
        return {}, -10.0
    base = total[1] / sum(total.values())
    right = (F.col("toxic") + 0.5) / (F.col("toxic") + F.col("clean") + 1)
    gain = F.col("toxic") * F.log(right / base)

    def telling(counts: DataFrame) -> DataFrame:
        return (counts.groupBy("mark").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                .select("mark", right.alias("right"), gain.alias("gain")).where("right >= 0.7 and gain >= 12"))

    # More clean documents only make a mark tell less, so what doesn't tell beside a few of them is out.
    few = (F.col("toxic") == 1) | (F.pmod(F.xxhash64("text"), F.lit(max(total.get(0, 0), 1))) < CLEAN_FIRST * total[1])
    first = labelled.where(few).select("text", "toxic").mapInArrow(_count_marks(read), "mark string, clean long, toxic long")
    likely = frozenset(r["mark"] for r in telling(first).select("mark").collect())
    folder = new_work_dir(labelled.sparkSession, "marks")
    (labelled.select("toxic", "text").mapInArrow(_find_marks(read, likely), "toxic double, marks array<string>")
     .groupBy("toxic", "marks").agg(F.count("*").cast("double").alias("n")).write.parquet(folder))
    found = labelled.sparkSession.read.parquet(folder)
    counts = found.select(F.explode("marks").alias("mark"), ((1 - F.col("toxic")) * F.col("n")).cast("long").alias("clean"),
                          (F.col("toxic") * F.col("n")).cast("long").alias("toxic"))
    marks = [r["mark"] for r in telling(counts).orderBy(F.desc("gain"), "mark").limit(LEXICON).collect()]
    if not marks:
        return {}, math.log((total[1] + 0.5) / (total.get(0, 0) + 0.5))
    # Documents with the same marks count as one, with their number.
    alike = found.groupBy("toxic", F.array_intersect("marks", F.lit(marks)).alias("marks")).agg(F.sum("n").alias("n"))
    has = CountVectorizerModel.from_vocabulary(marks, "marks", "has").transform(alike.persist())
    # The penalty on large weights makes the common marks carry the decision, not the chance ones.
    model = LogisticRegression(featuresCol="has", labelCol="toxic", weightCol="n", regParam=1e-4, standardization=False).fit(has)
    alike.unpersist()
    return dict(zip(marks, model.coefficients.toArray().tolist())), model.intercept


def _find_marks(read: Reader, known: frozenset[str]):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(marks) for marks in read.find(batch.column("text"), known)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.float64()), pa.array(found, pa.list_(pa.string()))],
                                             ["toxic", "marks"])
    return task


class Scorer:
    """What was learned: how to read words, the lexicon's weights and the constant."""

    def __init__(self, read: Reader, lexicon: dict[str, float], constant: float):
        self.lexicon, self.constant = lexicon, constant
        self.read = read

    def __call__(self, text: str | None) -> float:
        return self.scores(pa.array([text], pa.string()))[0]

    def scores(self, texts: pa.Array) -> list[float]:
        return [1 / (1 + math.exp(-self.constant - math.fsum(map(self.lexicon.__getitem__, found))))
                for found in self.read.find(texts, self.lexicon.keys())]


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> Scorer:
    """Count the letters of all texts and learn a lexicon from all labelled ones.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1; other rows are ignored).
    ``learn_from``, a condition on the column ``id``, limits which labelled
    documents are learned from.
    """
    docs = keyed(docs, id_col, text_col)
    costs, rows = letter_costs(docs)
    marked = (labels.select(F.col(id_col).cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic"))
              .where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic")))
    if learn_from is not None:
        marked = marked.where(learn_from)
    folder = new_work_dir(docs.sparkSession, "toxicity")
    # Labels grow with the documents, so they are dealt by id at every size and never sent whole to each task.
    docs.join(marked.hint("shuffle_hash"), "id").write.parquet(f"{folder}/labelled")
    labelled = docs.sparkSession.read.parquet(f"{folder}/labelled")
    read = Reader(costs, rows, frequent_words(labelled))
    return Scorer(read, *learn_lexicon(labelled, read))


def score_toxicity(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text between 0 (clean) and 1 (toxic).

    Returns one row per input row: the id, ``tag`` (hash of the text) and
    ``score``.  Null and empty texts get the score of a text without any mark;
    if no label was 1, all texts do.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(scorer.scores(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("tag"), scores],
                                             ["id", "tag", "score"])
    scored = keyed(docs, id_col, text_col).mapInArrow(task, "id long, tag int, score double")
    return scored.select(real_id(F.col("id")).alias(id_col), "tag", "score")


def drop_toxic(docs: DataFrame, scorer: Scorer, most: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below ``most``, with all their columns."""
    return rows_where(docs, text_col, lambda texts: [score < most for score in scorer.scores(texts)])
