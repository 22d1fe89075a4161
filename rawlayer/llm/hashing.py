"""Polynomial (Rabin-Karp) hashes over whole blocks of documents.

Everything here runs inside Spark tasks on the buffers of an Arrow batch: one
pass of array arithmetic hashes every word, or every window of words or bytes,
of a few megabytes of text.  Sums are taken modulo 2**64, where the odd base
has an inverse, so a window's hash is a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x2545F4914F6CDD1D
UNBASE = pow(BASE, -1, 1 << 64)

_tables: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 0x20


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= 2 * BLOCK_BYTES:
            _tables[base] = table
    return table[:n]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running sums of ``codes[i] * BASE ** i``, starting with 0."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(BASE, len(codes)), dtype=np.uint64, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span [start, end), independent of where it lies."""
    values = (sums[ends] - sums[starts]) * powers(UNBASE, len(sums))[starts]
    return mix(values + (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class Block:
    """Some documents: their other columns, and all their bytes end to end."""

    columns: dict[str, np.ndarray]
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of about ``size`` bytes of text, whole
    documents each.  A null text counts as empty."""
    for batch in batches:
        column = batch.column(text)
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        others = {name: batch.column(name).to_numpy(zero_copy_only=False)
                  for name in batch.schema.names if name != text}
        first = 0
        while first < len(column):
            last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
            last = min(max(last, first + 1), len(column))
            yield Block({k: v[first:last] for k, v in others.items()},
                        data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            first = last


@dataclass
class Words:
    """Where the words of a block lie, and which words are whose."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # of each document's first word, and the total

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return span_hashes(prefix_sums(BYTE_CODES[data]), self.starts, self.ends)


def words(block: Block, between: np.ndarray = IS_SPACE) -> Words:
    """Words are runs of bytes other than those marked in ``between``: by default
    space, tab and the line breaks 0x0A-0x0D."""
    solid = ~between[block.data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    inner = block.offsets[(block.offsets > 0) & (block.offsets < len(block.data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.offsets))


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Every position from which ``width`` items of one document follow."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return ranges(offsets[:-1], counts)


def ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, end to end."""
    before = np.cumsum(counts) - counts
    return np.repeat(firsts - before, counts) + np.arange(int(counts.sum()))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:len(values) - span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def deal(to: np.ndarray, n: int, arrays: list[np.ndarray]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Split parallel arrays by the partition number of each item."""
    order = np.argsort(to.astype(np.uint16) if n < 1 << 16 else to, kind="stable")
    bounds = np.searchsorted(to[order], np.arange(n + 1))
    arrays = [a[order] for a in arrays]
    for k in np.flatnonzero(np.diff(bounds)):
        yield int(k), [a[bounds[k]:bounds[k + 1]] for a in arrays]
