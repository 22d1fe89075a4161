"""Ranked search for many items at once, over bit-sliced Bloom signatures.

Documents of similar size share a block of signatures.  A block is stored by
bits, not by documents: row ``r`` is a bitmap of the documents whose signature
has bit ``r``.  The rows of a term's bits, intersected, are a bitmap of the
documents that may hold it; none that does is left out.  Signatures also hold
each term once more for every step of its frequency, so the weighted sum of
these bitmaps is an upper bound of every document's score.

The best bounds are scored exactly first.  Their scores are a threshold: only
documents whose bound reaches it are read and scored, and no other document can
be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawlayer.llm.hashing import LOWER_ASCII, Block, blocks, mix, ranges, words
from rawlayer.llm.keys import keyed, real_id
from rawlayer.session import new_work_dir

BETWEEN_TERMS = np.zeros(256, dtype=bool)
BETWEEN_TERMS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

STEPS = (1, 2, 3, 5, 9, 17)  # a term is entered once for each of these frequencies that it reaches
BITS, HASHES = 12, 6         # of a signature for each entry, and of each entry: 0.4% are found by mistake
BLOCK_DOCS, BLOCK_ENTRIES = 1024, 1 << 18
SLICE_BYTES = 4 << 20        # of item texts that are searched for together
GROUP = 256                  # items whose bounds are summed at once

SIGNATURES = "ids binary, tags binary, sizes binary, width long, bits binary, docs long, terms long"
PAIRS = "item int, id long, tag int, bound double"


def term_counts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The terms of each document once: document number, hash, frequency; and all terms of each document."""
    found = words(block, BETWEEN_TERMS)
    sizes = np.diff(found.offsets)
    doc, hashes = np.repeat(np.arange(len(block)), sizes), found.hashes(LOWER_ASCII[block.data])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    head = np.ones(len(doc), dtype=bool)
    head[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    heads = np.flatnonzero(head)
    return doc[heads], hashes[heads], np.diff(heads, append=len(doc)), sizes


def _step_keys(hashes: np.ndarray, step: int) -> np.ndarray:
    return mix(hashes + np.uint64((step * 0x9E3779B97F4A7C15) & (1 << 64) - 1))


def _rows(keys: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The signature bits of each key."""
    low, high = keys & np.uint64(0xFFFFFFFF), keys >> np.uint64(32)
    for k in range(HASHES):
        spread = (low + np.uint64(k) * (high | np.uint64(1))) & np.uint64(0xFFFFFFFF)
        yield ((spread * np.uint64(width)) >> np.uint64(32)).astype(np.int64)


def _signature_block(parts: list[tuple]) -> pa.RecordBatch:
    ids, tags, sizes, entries, keys = (np.concatenate(x) for x in zip(*parts))
    n, width = len(ids), BITS * int(entries.max())
    doc = np.repeat(np.arange(n), entries)
    grid = np.zeros((width, n), dtype=bool)
    for row in _rows(keys, width):
        grid[row, doc] = True
    return pa.RecordBatch.from_pydict({
        "ids": [ids.astype(np.int64).tobytes()], "tags": [tags.astype(np.int32).tobytes()],
        "sizes": [sizes.astype(np.int64).tobytes()], "width": [width],
        "bits": [np.packbits(grid, axis=1).tobytes()], "docs": [n], "terms": [int(sizes.sum())]})


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents wait on a shelf for others of their size until a block is full."""
    shelves: dict[int, list[tuple]] = {}
    for block in blocks(batches):
        doc, hashes, often, sizes = term_counts(block)
        entered = [often >= step for step in STEPS]
        docs = np.concatenate([doc[e] for e in entered])
        keys = np.concatenate([_step_keys(hashes[e], k) for k, e in enumerate(entered)])[np.argsort(docs, kind="stable")]
        entries = np.bincount(docs, minlength=len(block))
        first = np.cumsum(entries) - entries
        shelf = np.where(entries > 0, np.log(np.maximum(entries, 1)) / math.log(1.25), -1).astype(int)
        for k in np.unique(shelf[sizes > 0]):
            here = np.flatnonzero((shelf == k) & (sizes > 0))
            parts = shelves.setdefault(int(k), [])
            parts.append((block.columns["id"][here], block.columns["tag"][here], sizes[here], entries[here],
                          keys[ranges(first[here], entries[here])]))
            if sum(len(p[0]) for p in parts) >= BLOCK_DOCS or sum(len(p[4]) for p in parts) >= BLOCK_ENTRIES:
                yield _signature_block(shelves.pop(int(k)))
    for parts in shelves.values():
        yield _signature_block(parts)


def write_signatures(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the signatures of all documents to a new folder, for any number of searches."""
    keyed(docs, id_col, text_col).mapInArrow(_sign, SIGNATURES).write.parquet(folder)


@dataclass
class Items:
    """Items to search for: their terms, numbered, and the hash and weight of each term."""

    terms: list[np.ndarray]  # of each item, with repeats
    hashes: np.ndarray       # sorted
    weights: np.ndarray
    docs: int                # in the corpus
    size: int                # terms in the corpus

    def lengths(self, sizes: np.ndarray) -> np.ndarray:
        """How long documents are, 100 being the mean; short ones count for at least 75."""
        return 75 + 25 * sizes * self.docs // max(self.size, 1)

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are terms of items, and their numbers."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        held = np.flatnonzero(self.hashes[at] == hashes)
        return held, at[held]


def _frequencies(hashes: np.ndarray) -> Callable:
    """How many documents hold each of the terms, by task."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(hashes), dtype=np.int64)
        for block in blocks(batches):
            found = term_counts(block)[1]
            at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            held += np.bincount(at[hashes[at] == found], minlength=len(hashes))
        use = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(use.astype(np.int32)), pa.array(held[use])], ["term", "docs"])
    return task


def _read_items(texts: list[str], docs: DataFrame, n_docs: int, n_terms: int) -> Items:
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    hashes = [words(b, BETWEEN_TERMS).hashes(LOWER_ASCII[b.data]) for b in blocks(iter([batch]), size=1)]
    known, number = np.unique(np.concatenate(hashes), return_inverse=True)
    held = np.zeros(len(known), dtype=np.int64)
    if len(known):
        counted = docs.mapInArrow(_frequencies(known), "term int, docs long").groupBy("term").agg(F.sum("docs"))
        for term, count in counted.collect():  # no more rows than the items have terms
            held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) if n else 0 for n in held.tolist()],
                       dtype=np.int64)
    terms = np.split(number, np.cumsum([len(h) for h in hashes])[:-1])
    return Items(terms, known, weights, n_docs, n_terms)


def _bounds(row: dict, items: Items, group: list[int]) -> np.ndarray:
    """Upper bounds of the score of every item of a group in every document of a block."""
    n, width = row["docs"], row["width"]
    bits = np.frombuffer(row["bits"], dtype=np.uint8).reshape(width, -1)
    length = items.lengths(np.frombuffer(row["sizes"], dtype=np.int64)).astype(np.float64)
    terms = np.unique(np.concatenate([items.terms[i] for i in group]))
    terms = terms[items.weights[terms] > 0]
    place = np.full(len(items.hashes), -1)
    gains, held, before = np.zeros((len(terms), n), dtype=np.float32), np.arange(len(terms)), 0.0
    slices = None
    for step, most in enumerate([x - 1 for x in STEPS[1:]] + [math.inf]):
        maybe = None if slices is None else slices
        for rows in _rows(_step_keys(items.hashes[terms[held]], step), width):
            maybe = bits[rows] if maybe is None else maybe & bits[rows]
        some = maybe.any(axis=1)
        held, slices = held[some], maybe[some]
        if not len(held):
            break
        gain = 1e6 if most == math.inf else 1e9 * most / (1000 * most + 12 * length)
        gains[held] += np.unpackbits(slices, axis=1, count=n) * (gain - before).astype(np.float32)
        before = gain
    place[terms] = np.arange(len(terms))
    weights = np.zeros((len(group), len(terms)), dtype=np.float32)
    for k, i in enumerate(group):
        own = items.terms[i][place[items.terms[i]] >= 0]
        np.add.at(weights[k], place[own], items.weights[own])
    return (weights @ gains) * 1.0001  # more than single precision can lose


def _each_block(items: Items) -> Callable:
    groups = [range(k, min(k + GROUP, len(items.terms))) for k in range(0, len(items.terms), GROUP)]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids, tags = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["tags"], np.int32)
                for group in groups:
                    yield group.start, ids, tags, _bounds(row, items, list(group))
    return each


def _pairs(item, id, tag, bound) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(item, np.int32)), pa.array(np.asarray(id, np.int64)),
                                       pa.array(np.asarray(tag, np.int32)), pa.array(np.asarray(bound, np.float64))],
                                      ["item", "id", "tag", "bound"])


def _best_bounds(items: Items, most: int) -> Callable:
    """The documents with the highest bounds of each item, by task."""
    each = _each_block(items)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple] = {}
        for start, ids, tags, bounds in each(batches):
            top = np.argpartition(-bounds, min(most, len(ids)) - 1, axis=1)[:, :most]
            for k, here in enumerate(top):
                new = ids[here], tags[here], bounds[k][here]
                old = best.get(start + k)
                if old is not None:
                    new = tuple(np.concatenate(x) for x in zip(old, new))
                    keep = np.argsort(-new[2], kind="stable")[:most]
                    new = tuple(x[keep] for x in new)
                best[start + k] = new
        for item, (ids, tags, bounds) in best.items():
            use = bounds > 0
            yield _pairs(np.full(use.sum(), item), ids[use], tags[use], bounds[use])
    return task


def _reaching(items: Items, least: np.ndarray) -> Callable:
    """All documents whose bound reaches an item's threshold."""
    each = _each_block(items)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, ids, tags, bounds in each(batches):
            item, doc = np.nonzero((bounds > 0) & (bounds >= least[start:start + len(bounds), None]))
            yield _pairs(item + start, ids[doc], tags[doc], bounds[item, doc])
    return task


def _score(items: Items) -> Callable:
    """Exact scores of the items listed with each document."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            doc, hashes, often, sizes = term_counts(block)
            held, term = items.number(hashes)
            doc, often = doc[held], often[held]
            gain = items.weights[term] * (1_000_000_000 * often // (1000 * often + 12 * items.lengths(sizes)[doc]))
            found, scores = [], np.zeros(len(items.hashes), dtype=np.int64)
            bounds = np.searchsorted(doc, np.arange(len(block) + 1))
            for k, wanted in enumerate(block.columns["items"]):
                own = slice(bounds[k], bounds[k + 1])
                scores[term[own]] = gain[own]
                found += [(i, k, int(scores[items.terms[i]].sum())) for i in wanted]
                scores[term[own]] = 0
            item, k, score = np.array(found, dtype=np.int64).reshape(-1, 3).T
            use = score > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(item[use].astype(np.int32)), pa.array(block.columns["id"][k[use]].astype(np.int64)),
                 pa.array(score[use])], ["item", "id", "score"])
    return task


def _top(scored: DataFrame, by: list, most: int) -> DataFrame:
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*by))).where(F.col("rank") <= most)


def _exact(docs: DataFrame, pairs: DataFrame, items: Items) -> DataFrame:
    """(item, id, score) of the documents in ``pairs``, whose texts are read again."""
    folder = new_work_dir(docs.sparkSession, "search_candidates")
    # Written, so that its true size decides how it is joined.
    pairs.groupBy("id", "tag").agg(F.collect_set("item").alias("items")).write.parquet(folder)
    listed = docs.sparkSession.read.parquet(folder)
    return docs.join(listed, ["id", "tag"]).mapInArrow(_score(items), "item int, id long, score long")


def _slices(items: DataFrame) -> Iterator[list[tuple]]:
    held, size = [], 0
    for item_id, text in items.toLocalIterator():
        held.append((item_id, text))
        size += 4 * len(text)
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def search(docs: DataFrame, signatures: str, items: DataFrame, most: int = 20, item_id: str = "item_id",
           item_text: str = "text", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``most`` best documents for the text of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``signatures`` is a folder written from the same documents by
    :func:`write_signatures`.  Terms are runs of letters, digits and all signs
    beyond ASCII, in lower case.  A document's score for an item sums, over the
    item's terms, how rare the term is times how often the document has it, with
    less gain from each repeat and in longer documents.  Documents that share no
    term with an item aren't listed.  Of equal scores the smaller id comes first.

    Null and empty texts match nothing, on either side.  Repeated documents count
    and rank as documents each; one without an id comes last.  Rows of ``items``
    that repeat id and text are one item; different texts under one id are ranked
    apart.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = keyed(docs, id_col, text_col)
    index = spark.read.parquet(signatures)
    n_docs, n_terms = index.agg(F.sum("docs"), F.sum("terms")).first()
    kind = items.schema[item_id].dataType.simpleString()
    found = spark.createDataFrame([], f"`{item_id}` {kind}, rank int, `{id_col}` long, score long")
    for held in _slices(items.select(item_id, item_text).where(F.col(item_text).isNotNull()).distinct()):
        asked = _read_items([text for _, text in held], docs, n_docs or 0, n_terms or 0)
        if not asked.weights.any():
            continue
        first = _top(index.mapInArrow(_best_bounds(asked, 2 * most), PAIRS), [F.desc("bound")], 2 * most)
        least = np.zeros(len(held))
        lowest = _top(_exact(docs, first, asked), [F.desc("score")], most).where(F.col("rank") == most)
        for item, score in lowest.select("item", "score").collect():  # one row an item
            least[item] = score
        scored = _exact(docs, index.mapInArrow(_reaching(asked, least), PAIRS), asked)
        names = F.broadcast(spark.createDataFrame([(k, i) for k, (i, _) in enumerate(held)], f"item int, `{item_id}` {kind}"))
        found = found.unionByName(_top(scored, [F.desc("score"), F.col("id")], most).join(names, "item").select(
            item_id, F.col("rank").cast("int"), real_id(F.col("id")).alias(id_col), "score"))
    return found
