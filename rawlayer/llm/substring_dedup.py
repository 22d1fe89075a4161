"""Removal of word sequences that an earlier document, or an earlier place, already has.

Every window of ``width`` consecutive words gets a Rabin-Karp hash, and Spark
counts each hash over the whole corpus.  Only its earliest place keeps the
words; the other windows merge into maximal removal intervals.

Windows travel in runs.  A run holds neighbouring windows whose least
five-word hash is the same, so equal windows always meet in one partition
while a document id is sent once for a run, not once for a window.  Runs that
repeat within a task are counted there and sent without their hashes: text
with thousands of copies reaches a partition about once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlayer.llm.hashing import (Block, blocks, deal, mix, prefix_sums, ranges, sliding_min,
                                  span_hashes, window_starts, words)
from rawlayer.llm.keys import keyed, real_id, shuffle_partitions

PART = "part int, id binary, tag binary, start binary, windows binary, hashes binary"
SPANS = "id long, tag int, first int, last int"
RESULT = "id long, tag int, n_words long, n_removed long, kept_text string, kept_sha256 string"


def _runs(block: Block, width: int, guide: int) -> tuple[np.ndarray, ...]:
    """Runs of a block: document, first window, number of windows, partition value; and all window hashes."""
    found = words(block)
    codes = found.hashes(block.data)
    sums = prefix_sums(codes)
    at = window_starts(found.offsets, width)
    if not len(at):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    hashes = span_hashes(sums, at, at + width)
    everywhere = np.arange(len(codes) - guide + 1)
    least = sliding_min(span_hashes(sums, everywhere, everywhere + guide), width - guide + 1)[at]
    doc = np.repeat(np.arange(len(block)), np.maximum(np.diff(found.offsets) - width + 1, 0))
    opens = np.ones(len(at), dtype=bool)
    opens[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(opens)
    count = np.diff(first, append=len(at))
    return doc[first], at[first] - found.offsets[doc[first]], first, count, least[first], hashes


def _send(width: int, guide: int, parts: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            doc, start, first, count, least, hashes = _runs(block, width, guide)
            if not len(doc):
                continue
            ids, tags = block.columns["id"][doc], block.columns["tag"][doc]
            whole = span_hashes(prefix_sums(hashes), first, first + count)
            # The earliest of equal runs stands for them; the others are known to repeat it.
            order = np.lexsort((start, tags, ids, whole))
            head = np.ones(len(order), dtype=bool)
            head[1:] = whole[order][1:] != whole[order][:-1]
            lead = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
            known = np.zeros(len(order), dtype=bool)
            known[order] = ~head & ((ids[lead] != ids[order]) | (tags[lead] != tags[order]) | (start[lead] != start[order]))
            same = np.zeros(len(order), dtype=bool)
            same[order] = ~head
            same &= ~known  # a repeated row: it neither removes words nor loses any by itself
            to = (mix(least) % np.uint64(parts)).astype(np.int64)
            use = np.flatnonzero(~same)
            for part, (i,) in deal(to[use], parts, [use]):
                sent = i[~known[i]]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()),
                    "id": [ids[i].tobytes()], "tag": [tags[i].astype(np.int32).tobytes()],
                    "start": [start[i].astype(np.int32).tobytes()],
                    "windows": [np.where(known[i], -count[i], count[i]).astype(np.int32).tobytes()],
                    "hashes": [hashes[ranges(first[sent], count[sent])].tobytes()],
                })
    return task


def _join(batch: list[pa.RecordBatch], name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for b in batch for v in b.column(name)), dtype=kind)


def _repeats(width: int):
    """Intervals of the windows that also start earlier."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = list(batches)
        ids, tags = _join(batch, "id", np.int64), _join(batch, "tag", np.int32)
        start, windows = _join(batch, "start", np.int32), _join(batch, "windows", np.int32)
        hashes = _join(batch, "hashes", np.uint64)
        batch.clear()
        known = np.flatnonzero(windows < 0)
        yield _spans(ids[known], tags[known], start[known], start[known] - windows[known] + width - 1)
        sent = np.flatnonzero(windows > 0)
        if not len(sent):
            return
        count = windows[sent].astype(np.int64)
        begin = np.cumsum(count) - count
        by_place = np.lexsort((start[sent], tags[sent], ids[sent]))
        hashes = hashes[ranges(begin[by_place], count[by_place])]  # now in the order of places
        sent, count = sent[by_place], count[by_place]
        run = np.repeat(np.arange(len(sent), dtype=np.int32), count)
        order = np.argsort(hashes)
        ordered = hashes[order]
        opens = np.ones(len(order), dtype=bool)
        opens[1:] = ordered[1:] != ordered[:-1]
        heads = np.flatnonzero(opens)
        earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(heads, append=len(order)))
        later = order != earliest
        late, lead = order[later], earliest[later]
        begin = np.cumsum(count) - count
        place = start[sent][run[late]] + (late - begin[run[late]])
        lead_place = start[sent][run[lead]] + (lead - begin[run[lead]])
        late = np.sort(late[(ids[sent][run[late]] != ids[sent][run[lead]]) | (tags[sent][run[late]] != tags[sent][run[lead]])
                            | (place != lead_place)])
        if not len(late):
            return
        opens = np.ones(len(late), dtype=bool)
        opens[1:] = (np.diff(late) != 1) | (run[late[1:]] != run[late[:-1]])
        heads = np.flatnonzero(opens)
        size = np.diff(heads, append=len(late))
        r = run[late[heads]]
        first = start[sent[r]] + (late[heads] - begin[r])
        yield _spans(ids[sent[r]], tags[sent[r]], first, first + size + width - 1)
    return task


def _spans(ids, tags, first, last) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(tags, pa.int32()),
         pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["id", "tag", "first", "last"])


def repeated_spans(docs: DataFrame, width: int = 20) -> DataFrame:
    """Per document key, the word intervals [first, last) to remove; they may overlap.

    ``docs`` has the columns of :func:`rawlayer.llm.keys.keyed`.
    """
    parts = shuffle_partitions(docs)
    sent = docs.mapInArrow(_send(width, min(5, width), parts), PART)
    return sent.repartitionById(parts, F.col("part")).mapInArrow(_repeats(width), SPANS)


def merged(spans: list, size: int) -> list[tuple[int, int]]:
    """Overlapping or touching intervals joined, within [0, size)."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        last = min(last, size)
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        elif first < last:
            out.append((first, last))
    return out


def _cut(with_text: bool):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {k: [] for k in ("n_words", "n_removed", "kept_text", "kept_sha256")}
            spans = batch.column("spans")
            for text, cuts in zip(batch.column("text"), spans):
                kept = text.as_py().encode().split()
                n = len(kept)
                if cuts.is_valid:
                    inner = cuts.values.flatten()
                    for first, last in reversed(merged(zip(inner[0].tolist(), inner[1].tolist()), n)):
                        del kept[first:last]
                joined = b" ".join(kept)
                rows["n_words"].append(n)
                rows["n_removed"].append(n - len(kept))
                rows["kept_text"].append(joined.decode() if with_text else None)
                rows["kept_sha256"].append(hashlib.sha256(joined).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("tag"), pa.array(rows["n_words"], pa.int64()),
                 pa.array(rows["n_removed"], pa.int64()), pa.array(rows["kept_text"], pa.string()),
                 pa.array(rows["kept_sha256"], pa.string())],
                ["id", "tag", "n_words", "n_removed", "kept_text", "kept_sha256"])
    return task


def remove_repeated_windows(docs: DataFrame, width: int = 20, id_col: str = "doc_id",
                            text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also starts earlier.

    Earlier means a smaller id, or the same document further up; windows are
    judged on the input, not on what is left.  Returns one row per input row:
    the id, ``n_words``, ``n_removed``, ``kept_text`` (words joined by one
    space; null unless ``with_text``) and its ``kept_sha256``.

    A null text has no words.  Rows without an id count as later than all
    others, in the order of a hash of their texts.  Rows equal in id and text are one document given twice: they get
    the same answer and don't remove each other's words.  Texts shorter than
    ``width`` words stay whole.  Other columns are ignored.
    """
    docs = keyed(docs, id_col, text_col)
    spans = (repeated_spans(docs, width).groupBy("id", "tag")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    cut = docs.join(spans, ["id", "tag"], "left").mapInArrow(_cut(with_text), RESULT)
    return cut.select(real_id(F.col("id")).alias(id_col), "n_words", "n_removed", "kept_text", "kept_sha256")
