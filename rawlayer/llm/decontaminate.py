"""Finding passages of evaluation benchmarks in documents.

Each document is cut into windows of an item's size.  A window's SimHash
summarises its weighted shingles in 128 bits; 32 tables, one for each block of
four bits, find every item of that size whose fingerprint differs in at most
31 bits, for then at least one block is equal.  The exact weighted Jaccard
similarity of the shingles decides.

Windows are formed only where a shingle of some item lies, at the places it
would have in that item; any other window has a similarity of zero.  A document
shorter than an item is one window for it.  The items
reach the tasks in slices of bounded size.  Weights are counted over the whole
benchmark, and every slice has those of all shingles that items share, so the
slices don't change any similarity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlayer.llm.hashing import LOWER_ASCII, Block, blocks, mix, prefix_sums, span_hashes, window_starts, words
from rawlayer.llm.keys import keyed, real_id, rows_where

#: Bytes of benchmark text that are broadcast at once.
SLICE_BYTES = 8 << 20
BLOCKS = 32
FILTER_BITS = 24


def _grams(block: Block, size: int):
    """Word offsets of each document, the shingle hash from each word, and sums for hashes of other sizes."""
    lowered = Block(block.columns, LOWER_ASCII[block.data], block.offsets)
    found = words(lowered)
    sums = prefix_sums(found.hashes(lowered.data))
    at = window_starts(found.offsets, size)
    grams = np.zeros(len(found.starts), dtype=np.uint64)
    grams[at] = span_hashes(sums, at, at + size)
    return found.offsets, at, grams, sums


def fingerprint(grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The 128-bit SimHash of weighted shingles, as 16 bytes."""
    both = np.stack([grams, mix(grams + np.uint64(1))], axis=1).view(np.uint8)
    return np.packbits(weights @ (np.unpackbits(both, axis=1).astype(np.int8) * 2 - 1.0) > 0)


class Items:
    """Benchmark items with their shingles, weights and fingerprint tables.

    A shingle weighs less the more items share it: ``shared`` has the sorted
    shingles of several items, ``count`` the number of those items.
    """

    def __init__(self, ids: list[int], texts: list[str], size: int, shared: np.ndarray, count: np.ndarray):
        encoded = [t.encode() for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in encoded])]).astype(np.int64)
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        self.size = size
        offsets, at, grams, sums = _grams(Block({}, data, offsets), size)
        item = np.repeat(np.arange(len(ids)), np.maximum(np.diff(offsets) - size + 1, 0))
        self.ids = ids
        self.length = np.diff(offsets)
        self.sets = [np.unique(grams[at[item == k]]) for k in range(len(ids))] if len(ids) < 64 else \
            [np.unique(g) for g in np.split(grams[at], np.searchsorted(item, np.arange(1, len(ids))))]
        self.shared, self.weight = shared, 1 / np.sqrt(count)
        self.short = {}  # items with fewer words than a shingle, by size: their hashes, sorted, and numbers
        for length in range(1, size):
            items = np.flatnonzero(self.length == length)
            whole = span_hashes(sums, offsets[items], offsets[items] + length)
            if len(items):
                self.short[length] = np.sort(whole), items[np.argsort(whole, kind="stable")]
        order = np.argsort(grams[at], kind="stable")
        self.grams, self.item = grams[at][order], item[order]
        self.place = (at - offsets[item])[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.grams >> np.uint64(64 - FILTER_BITS)] = True
        self.prints = [fingerprint(s, self.weights(s)) if len(s) else None for s in self.sets]
        self.tables: dict[tuple, list[int]] = defaultdict(list)
        for k, bits in enumerate(self.prints):
            if bits is not None:
                for key in self.keys(int(self.length[k]), bits):
                    self.tables[key].append(k)

    def weights(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.shared):
            return np.ones(len(grams))
        at = np.minimum(np.searchsorted(self.shared, grams), len(self.shared) - 1)
        return np.where(self.shared[at] == grams, self.weight[at], 1.0)

    @staticmethod
    def keys(length: int, bits: np.ndarray) -> list[tuple]:
        halves = np.stack([bits >> 4, bits & 15], axis=1).ravel()
        return [(length, block, int(value)) for block, value in enumerate(halves)]

    def close(self, length: int, grams: np.ndarray, least: float) -> Iterator[tuple[int, float]]:
        """Items of this length within the radius and as similar as asked."""
        grams = np.unique(grams)
        weights = self.weights(grams)
        bits = fingerprint(grams, weights)
        for k in {k for key in self.keys(length, bits) for k in self.tables.get(key, ())}:
            if np.bitwise_count(bits ^ self.prints[k]).sum() < BLOCKS:
                both = weights[np.isin(grams, self.sets[k], assume_unique=True)].sum()
                similarity = both / (weights.sum() + self.weights(self.sets[k]).sum() - both)
                if similarity >= least - 1e-9:
                    yield k, float(similarity)


def _places(bench: Items, block: Block, least: float) -> list[tuple]:
    """(document, item, first word, words, similarity) of every match in a block."""
    offsets, at, grams, sums = _grams(block, bench.size)
    hit = at[bench.filter[grams[at] >> np.uint64(64 - FILTER_BITS)]]
    low = np.searchsorted(bench.grams, grams[hit], side="left")
    count = np.searchsorted(bench.grams, grams[hit], side="right") - low
    doc = np.searchsorted(offsets, hit, side="right") - 1
    windows = set()
    for h, first, n, d in zip(hit.tolist(), low.tolist(), count.tolist(), doc.tolist()):
        for k in range(first, first + n):
            length = int(bench.length[bench.item[k]])
            start = max(min(h - int(bench.place[k]), int(offsets[d + 1]) - length), int(offsets[d]))
            windows.add((d, start, min(length, int(offsets[d + 1]) - start), length))
    found = [(d, bench.ids[k], start - int(offsets[d]), held, similarity)
             for d, start, held, length in sorted(windows)
             for k, similarity in bench.close(length, grams[start:start + held - bench.size + 1], least)]
    for length, (hashes, items) in bench.short.items():
        at = window_starts(offsets, length)
        codes = span_hashes(sums, at, at + length)
        first, last = (np.searchsorted(hashes, codes, side=side) for side in ("left", "right"))
        for h in np.flatnonzero(last > first).tolist():
            d = int(np.searchsorted(offsets, at[h], side="right")) - 1
            found += [(d, bench.ids[k], int(at[h] - offsets[d]), length, 1.0) for k in items[first[h]:last[h]].tolist()]
    return found


def _shared_shingles(held: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several items have, sorted, and how many items have each."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            offsets, at, grams, _ = _grams(block, size)
            item = np.searchsorted(offsets, at, side="right") - 1
            order = np.lexsort([grams[at], item])
            item, found = item[order], grams[at][order]
            new = np.ones(len(found), dtype=bool)
            new[1:] = (item[1:] != item[:-1]) | (found[1:] != found[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(found[new].view(np.int64))], ["gram"])
    rows = held.select("text").mapInArrow(task, "gram long").groupBy("gram").count().where("count > 1").toArrow()
    grams, count = rows.column("gram").to_numpy().view(np.uint64), rows.column("count").to_numpy()
    order = np.argsort(grams)
    return grams[order], count[order]


def _slices(benchmark: DataFrame, size: int) -> Iterator[Broadcast]:
    """The items, broadcast in slices of about ``SLICE_BYTES`` of text."""
    spark = benchmark.sparkSession
    held = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    shared = _shared_shingles(held, size)
    slices = (held.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES + 1
    for k in range(slices):
        rows = held.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).orderBy("item_id", "text").toArrow()
        yield spark.sparkContext.broadcast(
            Items(rows.column("item_id").to_pylist(), rows.column("text").to_pylist(), size, *shared))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, size: int = 5,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places where a document holds a benchmark item: a window of the item's word count, or
    the whole document if it is shorter, with a weighted shingle similarity of ``least`` or more.

    ``benchmark`` has ``item_id`` and ``text``.  Returns the id, ``item_id``,
    ``first_word``, ``n_words`` and ``similarity``, one row per place and
    item; clean documents have no row.  An item with fewer words than ``size`` has
    one shingle, all its words, and matches wherever they follow each other.
    Null and empty texts match nothing, on either side.  Case (A-Z) is ignored.
    Repeated rows give the same places once.
    """
    docs = keyed(docs, id_col, text_col)

    def scan(items: Broadcast):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                rows = _places(items.value, block, least)
                doc, item, first, length, similarity = zip(*rows) if rows else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.columns["id"][np.array(doc, dtype=np.int64)]), pa.array(item, pa.int64()),
                     pa.array(first, pa.int32()), pa.array(length, pa.int32()), pa.array(similarity, pa.float64())],
                    ["id", "item_id", "first_word", "n_words", "similarity"])
        return task

    schema = "id long, item_id long, first_word int, n_words int, similarity double"
    found = reduce(DataFrame.unionAll, [docs.mapInArrow(scan(items), schema) for items in _slices(benchmark, size)])
    return found.distinct().select(real_id(F.col("id")).alias(id_col), "item_id", "first_word", "n_words", "similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, size: int = 5,
                      text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text holds no benchmark item."""
    for items in _slices(benchmark, size):
        def clean(texts: pa.Array, items=items) -> np.ndarray:
            batch = pa.RecordBatch.from_arrays([texts], ["text"])
            keep, done = np.ones(len(texts), dtype=bool), 0
            for block in blocks(iter([batch])):
                keep[[done + row[0] for row in _places(items.value, block, least)]] = False
                done += len(block)
            return keep
        docs = rows_where(docs, text_col, clean)
    return docs
