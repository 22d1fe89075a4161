"""Mixing overlapping sources to target weights, as a minimum-cost flow.

Documents are aggregated by membership pattern: the set of sources they belong
to.  Words flow from patterns to the quotas of their sources.  A pattern's
first pass over its documents is cheap and each further one dearer, so nothing
repeats while fresh text is left.  The flow says how many words each pattern
gives; whole documents are then picked by a seeded hash, in proportion from
each size class, the largest first, so that smaller ones make up for rounding.

Only sums by pattern, size class and hash digit reach the driver.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGITS = 256
#: A run of characters other than space, tab and the line breaks 0x0A-0x0D.
WORD = r"[^\x20\x09-\x0D]+"


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns but ``text_col``, and ``size``: its number of words (null: 0)."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    size = F.regexp_count(F.col(f"`{text_col}`").cast("string"), F.lit(WORD))
    return docs.select(*others, F.coalesce(size, F.lit(0)).cast("long").alias("size"))


def quotas(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Targets by weight that add up to ``share`` of all sizes, none above ``most``
    times its source's size; what is cut off is shared out again."""
    target = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] > most * sizes[k]}
        for k in full or open_:
            target[k] = most * sizes[k] if full else unit * weights[k]
        left -= sum(target[k] for k in full)
        open_ = open_ - full if full else set()
    return target


def route(capacity: dict[tuple, int], quota: list[int], passes: int) -> dict[tuple, int]:
    """Words that each pattern (a tuple of source numbers) gives, at the least cost.

    Successive shortest paths; pass p over a pattern costs 2 p - 1 a word.
    """
    patterns = sorted(capacity)
    start, end = len(patterns) + len(quota), len(patterns) + len(quota) + 1
    edges: list[list[int]] = []  # to, free, cost; the reverse edge is next to it
    around = defaultdict(list)

    def add(a: int, b: int, free: int, cost: int) -> None:
        around[a].append(len(edges))
        edges.append([b, free, cost])
        around[b].append(len(edges))
        edges.append([a, 0, -cost])

    for k, pattern in enumerate(patterns):
        for p in range(1, passes + 1):
            add(start, k, capacity[pattern], 2 * p - 1)
        for source in pattern:
            add(k, len(patterns) + source, sum(quota), 0)
    for source, words_ in enumerate(quota):
        add(len(patterns) + source, end, words_, 0)

    potential: dict[int, int] = defaultdict(int)
    while True:
        cost, via = {start: 0}, {}
        queue = [(0, start)]
        while queue:
            so_far, node = heapq.heappop(queue)
            if so_far > cost[node]:
                continue
            for e in around[node]:
                to, free, price = edges[e]
                new = so_far + price + potential[node] - potential[to]
                if free > 0 and new < cost.get(to, 1 << 62):
                    cost[to], via[to] = new, e
                    heapq.heappush(queue, (new, to))
        if end not in via:
            break
        farthest = max(cost.values())
        for node in range(end + 1):
            potential[node] += cost.get(node, farthest)
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow
    given = {pattern: 0 for pattern in patterns}
    for e in around[start]:
        given[patterns[edges[e][0]]] += edges[e ^ 1][1]
    return given


ADDED = ("copies", "source_size", "target")


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
        seed: int = 0) -> DataFrame:
    """Choose how often each document enters the mix.

    ``docs`` has ``sources`` (the array of sources it belongs to), ``size``
    and any key columns.  Sources weigh ``weights`` in turn, in code point
    order, null last.  The mix has ``share`` times all words; no source's
    target exceeds ``most`` times its size and no document enters more than
    ``most`` times.

    Adds ``copies``, ``source_size`` and ``target`` (of the first source), in place of
    input columns of these names.
    Equal input and seed give equal results.  Rows equal in all key columns
    are taken or left together.  Documents without words or without any
    source get no copies.
    """
    spark = docs.sparkSession
    keys = [c for c in docs.columns if c not in ("sources", "size")]
    name = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("~"))  # null sorts after all names
    named = docs.select(
        F.struct(*[c for c in docs.columns if c not in ADDED]).alias("row"), "size",
        F.array_sort(F.array_distinct(F.transform("sources", name))).alias("pattern"),
        F.ceil(F.log2(F.greatest("size", F.lit(1)))).cast("int").alias("class"),
        F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{k}`") for k in keys]), F.lit(DIGITS)).cast("int").alias("digit"))
    sums = named.groupBy("pattern", "class", "digit").agg(F.sum("size").alias("size")).collect()

    by_pattern: dict[tuple, int] = defaultdict(int)
    by_digit = defaultdict(lambda: np.zeros(DIGITS, dtype=np.int64))
    for row in sums:
        if row["pattern"]:
            by_pattern[tuple(row["pattern"])] += row["size"]
            by_digit[tuple(row["pattern"]), row["class"]][row["digit"]] += row["size"]
    sources = sorted({s for p in by_pattern for s in p})
    number = {s: k for k, s in enumerate(sources)}
    size = [sum(n for p, n in by_pattern.items() if s in p) for s in sources]
    own = sum(by_pattern.values())
    target = quotas(size, [weights[k % len(weights)] for k in range(len(sources))],
                    share * own / max(sum(size), 1), most)
    given = route({tuple(number[s] for s in p): n for p, n in by_pattern.items()}, [round(t) for t in target], most)

    picks = []
    for pattern, total in by_pattern.items():
        want = given[tuple(number[s] for s in pattern)]
        base = min(want // total, most) if total else 0
        part, owed = (want - base * total) / max(total, 1), 0.0
        first = number[pattern[0]]
        for kind in sorted((c for p, c in by_digit if p == pattern), reverse=True):
            through = np.concatenate([[0], np.cumsum(by_digit[pattern, kind])])
            owed += part * through[-1]
            cut = int(np.argmin(np.abs(through - owed))) if base < most else 0
            owed -= through[cut]
            picks.append((list(pattern), kind, int(base), cut, size[first], float(target[first])))
    chosen = spark.createDataFrame(
        picks, "pattern array<string>, class int, base int, cut int, source_size long, target double")
    copies = F.when(F.col("size") > 0, F.col("base") + (F.col("digit") < F.col("cut")).cast("int"))
    return (named.join(F.broadcast(chosen), ["pattern", "class"], "left")
            .select("row.*", F.coalesce(copies, F.lit(0)).alias("copies"), "source_size", "target"))


def mixed_rows(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
               seed: int = 0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of the mix, with all their columns, each as often as :func:`mix` takes it."""
    packed = word_counts(docs.select(F.struct("*").alias("row"), F.array(F.col(source_col).cast("string")).alias("sources"),
                                     F.col(text_col).cast("string").alias("text")))
    taken = mix(packed, weights, share, most, seed).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
