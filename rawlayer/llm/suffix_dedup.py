"""Removal of every byte string that occurs more than once in a corpus.

Repeated strings are read off a merged Burrows-Wheeler transform (BWT).  Each
shard of text gets its own transform; the shards' transforms are then merged
by refining their interleave, one character of context a round, until suffixes
are in the order of their first ``width`` bytes.  Suffixes that are still
undivided then have a common prefix of that length: a repeated string.  Only
the small transforms are sorted; the merge moves one symbol a row and round.

Most text repeats nowhere, and most of what repeats does so as a whole.  Both
are settled before any transform is built.  Windows of ``width`` bytes travel
as runs that share one guide, the place of the least hash of 100 bytes within
the window.  Equal windows have equal guides, so they meet in one partition; a
guide seen once means unique text, and runs of equal content repeat entirely.
What is left are runs that agree at the guide and differ further out.  All their
windows hold the guide, so a short code stands for it in the merge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlayer.llm.hashing import BYTE_CODES, blocks, deal, mix, prefix_sums, sliding_min, span_hashes, window_starts
from rawlayer.llm.keys import keyed, real_id, shuffle_partitions
from rawlayer.llm.substring_dedup import merged
from rawlayer.session import new_work_dir

GUIDE = 100
#: Text is transformed in shards of about this size, and so many of it are merged at once.
SHARD_BYTES, MERGE_BYTES = 1 << 18, 1 << 21
#: Bytes of a symbol, at most.
LONGEST_SYMBOL = 56
RUN = np.dtype([("guide", "<u8"), ("content", "<u8"), ("id", "<i8"), ("tag", "<i4"), ("start", "<i4"),
                ("windows", "<i2"), ("lead", "<i2"), ("repeated", "<i4")])
FOUND = "id long, tag int, start int, windows short, lead short, repeated boolean, part int, guide long"


def _runs(width: int, parts: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guide = min(GUIDE, width)
        low = np.uint64((1 << 24) - 1)
        for block in blocks(batches):
            at = window_starts(block.offsets, width)
            if not len(at):
                continue
            sums = prefix_sums(BYTE_CODES[block.data])
            every = np.arange(len(block.data) - guide + 1)
            hashes = span_hashes(sums, every, every + guide)
            least = sliding_min(hashes & ~low | every.astype(np.uint64) & low, width - guide + 1)[at] & low
            place = at + ((least.astype(np.int64) - at) & int(low))
            doc = np.repeat(np.arange(len(block)), np.maximum(np.diff(block.offsets) - width + 1, 0))
            first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
            run = np.zeros(len(first), dtype=RUN)
            run["guide"] = hashes[place[first]]
            run["windows"] = np.diff(first, append=len(at))
            run["content"] = span_hashes(sums, at[first], at[first] + run["windows"] + width - 1)
            run["id"], run["tag"] = block.columns["id"][doc[first]], block.columns["tag"][doc[first]]
            run["start"] = at[first] - block.offsets[doc[first]]
            run["lead"] = place[first] - at[first]
            run = settle(run)
            for part, (own,) in deal((mix(run["guide"]) % np.uint64(parts)).astype(np.int64), parts, [run]):
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "runs": [own.tobytes()]})
    return task


def settle(run: np.ndarray) -> np.ndarray:
    """Mark runs whose whole content is in several places: 1 on the one that stands for them, 2 on the others.

    The same place given twice, by a repeated row, counts once.
    """
    order = np.lexsort((run["start"], run["tag"], run["id"], run["repeated"] > 1, run["content"], run["guide"]))
    run = run[order]
    same = np.ones(len(run), dtype=bool)
    for name in ("guide", "content", "id", "tag", "start"):
        same[1:] &= run[name][1:] == run[name][:-1]
    same[:1] = False
    run = run[~same]
    opens = np.ones(len(run), dtype=bool)
    opens[1:] = (run["guide"][1:] != run["guide"][:-1]) | (run["content"][1:] != run["content"][:-1])
    heads = np.flatnonzero(opens)
    several = np.repeat(np.diff(heads, append=len(run)) > 1, np.diff(heads, append=len(run)))
    run["repeated"] = np.where(several, np.where(opens, 1, 2), run["repeated"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that repeat entirely, and those that must be compared: with a ``guide``."""
    held, part = [], 0
    for batch in batches:
        held += [r.as_py() for r in batch.column("runs")]
        part = batch.column("part")[0].as_py()
    run = settle(np.frombuffer(b"".join(held), dtype=RUN).copy())
    lead = run["repeated"] < 2
    guide, count = np.unique(run["guide"][lead], return_counts=True)
    open_ = lead & (count[np.searchsorted(guide, run["guide"])] > 1) if len(guide) else lead
    use = open_ | (run["repeated"] > 0)
    run, open_ = run[use], open_[use]
    yield pa.RecordBatch.from_arrays(
        [*(pa.array(run[c]) for c in ("id", "tag", "start", "windows", "lead")), pa.array(run["repeated"] > 0),
         pa.array(np.full(len(run), part, np.int32)), pa.array(run["guide"].view(np.int64), mask=~open_)],
        ["id", "tag", "start", "windows", "lead", "repeated", "part", "guide"])


def symbols(strings: list[bytes], step: int) -> tuple[np.ndarray, np.ndarray]:
    """Each string as overlapping symbols of ``step`` bytes, end to end, and where each string starts.

    A string has a row for each offset and one for its end.  Equal bytes have
    equal symbols; 0 stands where fewer than ``step`` bytes are left.
    """
    size = np.array([len(s) + 1 for s in strings])
    text = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8)
    span = min(step, 8)
    packed = np.zeros(len(text), dtype=np.uint64)
    for k in range(min(span, len(text))):
        packed[:len(text) - k] |= text[k:].astype(np.uint64) << np.uint64(8 * (span - 1 - k))
    while span < step:
        # Two overlapping or adjoining symbols make a longer one.
        rank = np.unique(packed, return_inverse=True)[1]
        more = min(span, step - span)
        packed = rank * (int(rank.max()) + 1)
        packed[:-more] += rank[more:]
        span += more
    whole = np.repeat(np.cumsum(size), size) - np.arange(len(text)) > step
    symbol = np.zeros(len(text), dtype=np.int64)
    symbol[whole] = np.unique(packed[whole], return_inverse=True)[1] + 1
    return symbol, np.cumsum(size) - size


def transform(symbol: np.ndarray, starts: np.ndarray, step: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The BWT of some strings of symbols: the symbol ``step`` before each row (0: before
    its string's start), and the place of each row.  Rows are in the order of their first
    ``width`` bytes; those too short for a symbol come first, in the order of the text."""
    short = symbol == 0
    rank = symbol + np.count_nonzero(short)
    rank[short] = np.arange(np.count_nonzero(short))
    span = step
    while True:
        following = np.zeros_like(rank)
        following[:-span] = rank[span:]
        key = rank * (int(rank.max()) + 1) + following
        order = np.argsort(key)
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        span *= 2
        if span >= width or rank[order[-1]] == len(rank) - 1:
            break
    before = np.zeros(len(symbol), dtype=np.int32)
    before[step:] = symbol[:-step]
    before[(starts[:, None] + np.arange(step)).ravel().clip(max=len(symbol) - 1)] = 0
    return before[order], order


def by_symbol(values: np.ndarray) -> np.ndarray:
    """The stable order of 32-bit symbols, by half a symbol at a time."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    high = (values >> 16).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def merge(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs of disjoint sets of strings by refining their interleave, a symbol a round.

    Returns the interleave (the transform that each merged row comes from,
    whose own rows keep their order) and the block of each row: rows of one
    block have their first ``rounds`` symbols in common.
    """
    merged_symbols = np.concatenate(transforms)
    number = np.arange(len(transforms), dtype=np.min_scalar_type(len(transforms)))
    # As many rows are too short for a symbol as have none before them.
    fixed = np.repeat(number, [np.count_nonzero(t == 0) for t in transforms])
    source = np.repeat(number, [len(t) for t in transforms])
    own = merged_symbols.copy()
    block = np.zeros(len(own), dtype=np.int32)
    for _ in range(rounds):
        merged_symbols[np.argsort(source, kind="stable")] = own
        order = by_symbol(merged_symbols)[len(fixed):]
        letter, last = merged_symbols[order], block[order]
        opens = np.ones(len(order), dtype=bool)
        opens[1:] = (letter[1:] != letter[:-1]) | (last[1:] != last[:-1])
        source = np.concatenate([fixed, source[order]])
        block = np.concatenate([np.arange(len(fixed)), len(fixed) - 1 + np.cumsum(opens)]).astype(np.int32)
        if block[-1] == len(block) - 1:
            break
    return source, block


def repeated_places(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """String numbers and offsets at which a ``width``-byte string starts that also starts elsewhere in them."""
    # Long symbols take few rounds to merge.
    step = next(k for k in range(LONGEST_SYMBOL, 0, -1) if width % k == 0)
    symbol, starts = symbols(strings, step)
    # A shard has whole strings, and about SHARD_BYTES of them.
    first = np.flatnonzero(np.diff(starts // SHARD_BYTES, prepend=-1))
    built, places = [], []
    for a, b in zip(first, [*first[1:], len(starts)]):
        low, high = starts[a], starts[b] if b < len(starts) else len(symbol)
        before, order = transform(symbol[low:high], starts[a:b] - low, step, width)
        built.append(before)
        places.append(order + low)
    source, block = merge(built, width // step)
    again = np.bincount(block)[block[np.argsort(source, kind="stable")]] > 1
    place = np.sort(np.concatenate(places)[again])
    string = np.searchsorted(starts, place, side="right") - 1
    return string, place - starts[string]


def code_size(width: int) -> int:
    """Bytes that stand for a guide: its hash, and as many more as make windows whole symbols of 8 bytes."""
    return 8 + (min(GUIDE, width) - width) % 8


def _segments(width: int):
    """The text of each run, with the code of its guide in place of the guide."""
    guide, size = min(GUIDE, width), code_size(width)

    def coded(data: bytes, run: dict) -> bytes:
        at = run["start"] + run["lead"]
        return (data[run["start"]:at] + (run["guide"] % (1 << 64)).to_bytes(size, "little")
                + data[at + guide:run["start"] + run["windows"] + width - 1])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, tag, text, runs in zip(*(batch.column(c).to_pylist() for c in ("id", "tag", "text", "runs"))):
                data = text.encode()
                rows += [{**r, "id": key, "tag": tag, "data": coded(data, r)} for r in runs]
            for first in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_pylist(rows[first:first + 10_000], pa.schema([
                    ("part", pa.int32()), ("guide", pa.int64()), ("id", pa.int64()), ("tag", pa.int32()),
                    ("start", pa.int32()), ("data", pa.binary())]))
    return task


def _merge_segments(width: int):
    """Merge the transforms of whole groups of one guide, a few megabytes at a time."""
    coded = width - min(GUIDE, width) + code_size(width)

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        if rows:
            string, offset = repeated_places([r[4] for r in rows], coded)
        else:
            string = offset = np.zeros(0, dtype=np.int64)
        order = np.lexsort((offset, string))
        string, offset = string[order], offset[order]
        heads = np.flatnonzero((np.diff(string, prepend=-1) != 0) | (np.diff(offset, prepend=-9) != 1))
        size = np.diff(heads, append=len(string))
        ids, tags, starts = (np.array([r[k] for r in rows], dtype=np.int64) for k in (1, 2, 3))
        s = string[heads]
        first = starts[s] + offset[heads]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[s]), pa.array(tags[s].astype(np.int32)), pa.array(first.astype(np.int32)),
             pa.array((first + size + width - 1).astype(np.int32))], ["id", "tag", "first", "last"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("guide", "id", "tag", "start", "data"))):
                if size > MERGE_BYTES and row[0] != rows[-1][0]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        yield spans(rows)
    return task


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data = text.encode()
            cuts = merged([(s["first"], s["last"]) for s in spans or ()], len(data))
            kept, at = [], 0
            for first, last in cuts:
                kept.append(data[at:first])
                at = last
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(kept), len(cuts), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string()),
             pa.array(columns[4], pa.binary())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_bytes(docs: DataFrame, width: int = 200, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove each byte (UTF-8) covered by a ``width``-byte string that also starts anywhere else.

    All places lose the string, the first one too; strings overlap freely,
    never cross documents and are judged on the input.  Returns one row per
    input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs
    removed), ``kept_sha256`` and the bytes ``kept``, which may end within a
    character.

    Null texts are empty.  Rows equal in id and text are one document given
    twice, and get the same answer.  Rows without an id are told apart by
    their text.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "suffixes")
    docs = keyed(docs, id_col, text_col)
    parts = shuffle_partitions(docs)
    (docs.mapInArrow(_runs(width, parts), "part int, runs binary").repartitionById(parts, F.col("part"))
     .mapInArrow(_compare, FOUND).write.parquet(f"{folder}/runs"))
    runs = spark.read.parquet(f"{folder}/runs")

    whole = runs.where("repeated").select("id", "tag", F.col("start").alias("first"),
                                          (F.col("start") + F.col("windows") + width - 1).alias("last"))
    wanted = (runs.where("guide is not null").groupBy("id", "tag")
              .agg(F.collect_list(F.struct("part", "guide", "start", "windows", "lead")).alias("runs")))
    partly = docs.join(wanted, ["id", "tag"]).mapInArrow(
        _segments(width), "part int, guide long, id long, tag int, start int, data binary")
    partly = (partly.repartition(parts, "guide").sortWithinPartitions("guide")
              .mapInArrow(_merge_segments(width), "id long, tag int, first int, last int"))
    spans = whole.unionAll(partly).groupBy("id", "tag").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    cut = docs.join(spans, ["id", "tag"], "left").select("id", "text", "spans").mapInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return cut.select(real_id(F.col("id")).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
