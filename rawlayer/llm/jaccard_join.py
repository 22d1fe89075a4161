"""Exact similarity join of documents under the Jaccard distance of their word shingles.

The distance 1 - J is a metric, and the join works as a recursive partition of
that metric space around pivot documents:

1. Documents with equal sets are one point.
2. Two sets within the distance share one of their first few shingles, in any
   fixed order.  Rare shingles come first.  The points that share such a
   shingle, and whose sizes the distance allows, name one of them their pivot.
   A point belongs to the region of each pivot that it can reach: its own, and
   as a replicated boundary point the neighbouring ones.  No pair within the
   distance is split.
3. A region first compares images of its sets, bitmaps that bound the distance
   from below.  Points that may be close form a family; all others are done.
4. Each set then travels once, to its family, where pivots are refined
   exactly.  A pivot's distances to the other points show, by the triangle
   inequality, which of them can still be close to each other; points already
   connected aren't compared again.

A region or family of more than ``REGION`` points is cut into blocks, and each
pair of blocks is a task's work of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlayer.llm.components import components
from rawlayer.llm.hashing import (LOWER_ASCII, Block, blocks, deal, mix, prefix_sums, ranges,
                                  span_hashes, window_starts, words)
from rawlayer.llm.keys import keyed, order_id, real_id, shuffle_partitions
from rawlayer.session import new_work_dir

REGION = 2048
#: The order of shingles heeds the counts of so many frequent ones at most. The order never changes a result.
FREQUENT = 1 << 18
POINT = "id long, tag int, n long, point long, image binary"


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each document, by document: (document, hash, offsets)."""
    lowered = Block(block.columns, LOWER_ASCII[block.data], block.offsets)
    found = words(lowered)
    sums = prefix_sums(found.hashes(lowered.data))
    count = np.diff(found.offsets)
    at = window_starts(found.offsets, size)
    short = np.flatnonzero((count > 0) & (count < size))
    doc = np.concatenate([np.repeat(np.arange(len(block)), np.maximum(count - size + 1, 0)), short])
    values = np.concatenate([span_hashes(sums, at, at + size),
                             span_hashes(sums, found.offsets[short], found.offsets[short + 1])])
    doc, values = in_order(doc, values)
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (values[1:] != values[:-1])
    doc, values = doc[new], values[new]
    return doc, values, np.searchsorted(doc, np.arange(len(block) + 1))


def in_order(doc: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays sorted by document, then by value."""
    order = np.argsort(values)
    small = doc[order].astype(np.uint16) if doc.max(initial=0) < 1 << 16 else doc[order]
    order = order[np.argsort(small, kind="stable")]
    return doc[order], values[order]


def _points(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, the same for equal sets."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(mix(values), dtype=np.uint64, out=sums[1:])
    n = np.diff(offsets).astype(np.uint64)
    return mix((sums[offsets[1:]] - sums[offsets[:-1]]) ^ (n * np.uint64(0x9E3779B97F4A7C15))).view(np.int64)


def level(n: int) -> int:
    """The binary logarithm of the bits in the image of a set of n shingles."""
    return min(max(int(2 * n - 1).bit_length(), 8), 20)


def image(values: np.ndarray) -> bytes:
    """The size of a set, and a bitmap of the low bits of its hashes."""
    bits = np.zeros(1 << level(len(values)), dtype=bool)
    bits[values & np.uint64(len(bits) - 1)] = True
    return len(values).to_bytes(8, "little") + np.packbits(bits, bitorder="little").tobytes()


def may_be_close(images: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect at least the sets that pairs with J >= percent / 100 connect.

    Every bit that only one image has is a shingle that only one set has.
    """
    n = np.array([int.from_bytes(i[:8], "little") for i in images])
    group = np.arange(len(n))
    levels = np.array([level(int(k)) for k in n])
    links = []
    for lowest in np.unique(levels):
        here = np.flatnonzero((levels == lowest) | (levels == lowest + 1))
        bits = np.zeros((len(here), (1 << lowest) // 64), dtype=np.uint64)
        for row, k in enumerate(here):
            bits[row] = np.bitwise_or.reduce(np.frombuffer(images[k], np.uint64, offset=8).reshape(-1, bits.shape[1]), axis=0)
        for row, k in enumerate(here):
            if levels[k] != lowest:
                continue
            rest = (group[here] != group[k]) & (100 * np.minimum(n[here], n[k]) >= percent * np.maximum(n[here], n[k]))
            rest = np.flatnonzero(rest)
            if not len(rest):
                continue
            # A few images at a time: those of very long texts are large.
            parts = np.array_split(rest, 1 + len(rest) * bits.shape[1] // (1 << 18))
            only = np.concatenate([np.bitwise_count(bits[row] & ~bits[p]).sum(axis=1, dtype=np.int64) for p in parts])
            theirs = np.concatenate([np.bitwise_count(bits[p] & ~bits[row]).sum(axis=1, dtype=np.int64) for p in parts])
            other = n[here[rest]]
            both = np.minimum(n[k] - only, other - theirs)
            for m in here[rest[100 * both >= percent * (n[k] + other - both)]]:
                if group[m] != group[k]:
                    links.append((int(k), int(m)))
                    group[group == group[m]] = group[k]
    return links


def _name(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            _, values, offsets = shingles(block, size)
            images = [image(values[offsets[k]:offsets[k + 1]]) for k in range(len(block))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.columns["id"]), pa.array(block.columns["tag"]),
                 pa.array(np.diff(offsets)), pa.array(_points(values, offsets)), pa.array(images, pa.binary())],
                ["id", "tag", "n", "point", "image"])
    return task


def _count_repeats(size: int):
    """Shingles that several different sets of one block of documents hold."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            doc, values, offsets = shingles(block, size)
            _, once = np.unique(_points(values, offsets), return_index=True)
            use = np.zeros(len(block), dtype=bool)
            use[once] = True
            found, count = np.unique(values[use[doc]], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[count > 1].view(np.int64)), pa.array(count[count > 1])], ["shingle", "n"])
    return task


def frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the binary order of magnitude of their counts."""
    top = (docs.mapInArrow(_count_repeats(size), "shingle long, n long").groupBy("shingle")
           .agg(F.sum("n").alias("n")).where("n >= 8")
           .select("shingle", F.least(F.floor(F.log2("n")), F.lit(15)).cast("long").alias("level"), "n")
           .orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle", "level").toArrow())
    shingle = top.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], top.column("level").to_numpy()[order].astype(np.uint64)


def _rank(values: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The place of each shingle in the common order: rare ones first."""
    known, level = frequent
    place = mix(values) >> np.uint64(4)
    if len(known):
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        place |= np.where(known[at] == values, level[at], np.uint64(0)) << np.uint64(60)
    return place


def _post(size: int, percent: int, parts: int, frequent):
    """Send the first shingles of each set: as many as can differ within the distance, and one."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for block in blocks(batches):
            doc, values, offsets = shingles(block, size)
            n, point = np.diff(offsets), _points(values, offsets)
            _, once = np.unique(point, return_index=True)
            use = np.zeros(len(block), dtype=bool)
            use[once] = True
            doc, place = in_order(doc, _rank(values, known))
            most = n - (percent * n + 99) // 100 + 1
            first = use[doc] & (np.arange(len(doc)) - offsets[doc] < most[doc])
            doc, place, at = doc[first], place[first], (np.arange(len(doc)) - offsets[doc])[first]
            # Of two close sets, the smaller has a common shingle this early; a negative size marks later ones.
            early = at < (n - (200 * percent * n + 99 + percent) // (100 * (100 + percent)) + 1)[doc]
            sizes = np.where(early, n[doc], -n[doc]).astype(np.int32)
            for part, (d, p, m) in deal((mix(place) % np.uint64(parts)).astype(np.int64), parts,
                                        [doc, place, sizes]):
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "place": [p.tobytes()],
                    "point": [point[d].tobytes()], "n": [m.tobytes()]})
    return task


def _pivots(percent: int):
    """Of the points that share a shingle and may be close by size, the least is the pivot of all."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        get = lambda name, kind: np.frombuffer(b"".join(v.as_py() for b in held for v in b.column(name)), kind)
        place, point, n = get("place", np.uint64), get("point", np.int64), get("n", np.int32).astype(np.int64)
        held.clear()
        order = np.argsort(place)
        ordered = place[order]
        shared = np.zeros(len(order), dtype=bool)
        equal = ordered[1:] == ordered[:-1]
        shared[1:] |= equal
        shared[:-1] |= equal
        order = order[shared]
        order = order[np.lexsort((n[order] < 0, np.abs(n[order]), place[order]))]
        place, point, early, n = place[order], point[order], n[order] > 0, np.abs(n[order])
        new = np.ones(len(order), dtype=bool)
        new[1:] = (place[1:] != place[:-1]) | (percent * n[1:] > 100 * n[:-1])
        heads = np.flatnonzero(new)
        if not len(heads):
            return
        # The points before a run's first early one have no smaller partner here.
        run = np.cumsum(new)
        led = np.cumsum(early)
        use = led > np.repeat((led - early)[heads], np.diff(heads, append=len(order)))
        point, run = point[use], run[use]
        heads = np.flatnonzero(np.diff(run, prepend=0))
        if not len(heads):
            return
        size = np.diff(heads, append=len(point))
        pivot = np.repeat(np.minimum.reduceat(point, heads), size)
        several = np.repeat(np.maximum.reduceat(point, heads), size) != pivot
        pairs = np.unique(np.stack([pivot[several], point[several]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["pivot", "point"])
    return task


def _sets(size: int):
    """The set of each document in place of its text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            _, values, offsets = shingles(block, size)
            sets = [values[offsets[k]:offsets[k + 1]].tobytes() for k in range(len(block))]
            columns = [pa.array(block.columns[c]) for c in ("region", "i", "j", "point")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sets, pa.binary())], ["region", "i", "j", "point", "held"])
    return task


def close_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs with J >= percent / 100 do.

    Each pivot in turn is compared with the sets that it isn't yet connected
    to and that no earlier pivot has shown to be too far away.
    """
    n = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(0, 1)] if 100 * both >= percent * (n.sum() - both) else []
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.cumsum(n) - n
    group = np.arange(len(sets))
    radius = 1 - percent / 100 + 1e-9
    seen: list[np.ndarray] = []
    links = []
    for pivot in range(len(sets)):
        open_ = (group != group[pivot]) & (100 * np.minimum(n, n[pivot]) >= percent * np.maximum(n, n[pivot]))
        open_[:pivot] = False
        for distance in seen:
            open_ &= np.abs(distance - distance[pivot]) <= radius
        others = np.flatnonzero(open_)
        if not len(others):
            continue
        mark = np.zeros(column.max() + 1, dtype=bool)
        mark[column[offsets[pivot]:offsets[pivot] + n[pivot]]] = True
        every = others if len(seen) >= 8 else np.arange(len(sets))
        size = n[every]
        hit = np.add.reduceat(mark[column[ranges(offsets[every], size)]], np.cumsum(size) - size, dtype=np.int64)
        union = size + n[pivot] - hit
        close = every[(100 * hit >= percent * union)]
        if len(seen) < 8:
            seen.append(1 - hit / union)
        for other in close:
            if group[other] != group[pivot]:
                links.append((pivot, int(other)))
                group[group == group[other]] = group[pivot]
    return links


def _by_region(solve):
    """Links of each region, whose rows follow each other."""
    def links(points: list[int], held: list[bytes]) -> pa.RecordBatch:
        found = solve(held) if len(points) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([points[a] for a, _ in found], pa.int64()),
                                           pa.array([points[b] for _, b in found], pa.int64())], ["a", "b"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, points, held = None, [], []
        for batch in batches:
            for key, point, value in zip(*(batch.column(c).to_pylist() for c in ("part", "point", "held"))):
                if key == region and point == points[-1]:
                    continue  # a repeated row
                if key != region:
                    if len(points) > 1:
                        yield links(points, held)
                    region, points, held = key, [], []
                points.append(point)
                held.append(value)
        yield links(points, held)
    return task


def _cuts(member: DataFrame) -> DataFrame:
    """For (region, point): the parts of the region that the point takes part in, so
    that any two points of a region meet and none has over two blocks of points."""
    large = (member.groupBy("region").count().where(F.col("count") > REGION)
             .select("region", F.ceil(F.col("count") / REGION).cast("int").alias("cuts")))
    own = F.pmod(F.xxhash64("point"), F.col("cuts")).cast("int")
    return (member.join(large, "region", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
            .withColumn("own", own)
            .select("region", "point", "own", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("k"))
            .select("region", "point", F.least("own", "k").alias("i"), F.greatest("own", "k").alias("j")))


def _solved(df: DataFrame, parts: int, task) -> DataFrame:
    """Links found by ``task`` over (region, i, j, point, held)."""
    return (df.select(F.struct("region", "i", "j").alias("part"), "point", "held")
            .repartition(parts, "part").sortWithinPartitions("part", "point").mapInArrow(_by_region(task), "a long, b long"))


def similar_groups(docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents connected by links with a Jaccard similarity of ``percent`` / 100 or more.

    Words are lower-cased (A-Z); a document's set holds its distinct
    ``size``-word shingles, or its whole word sequence if it is shorter.
    Returns one row per input row: the id, ``n_shingles``, ``component_id``,
    the least id connected to it, its own included, and ``tag`` and ``first``:
    the hash of the text, and whether the row leads its group.

    A null or wordless text has an empty set and links with nothing.  A
    missing id stays missing; a group of such rows alone has no
    ``component_id``.  Repeated rows are documents of equal sets.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "jaccard")
    docs = keyed(docs, id_col, text_col)
    parts = shuffle_partitions(docs)
    docs.mapInArrow(_name(size), POINT).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")

    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, size))
    sent = docs.mapInArrow(_post(size, percent, parts, frequent),
                           "part int, place binary, point binary, n binary")
    (sent.repartitionById(parts, F.col("part")).mapInArrow(_pivots(percent), "region long, point long")
     .distinct().write.parquet(f"{folder}/regions"))
    regions = _cuts(spark.read.parquet(f"{folder}/regions"))

    seen = points.where("n > 0").groupBy("point").agg(F.first("image").alias("held"))
    near = regions.join(seen, "point")
    family = components(_solved(near, parts, lambda held: may_be_close(held, percent)))
    family = family.unionAll(family.select(F.col("root").alias("node"), "root")).distinct().select(
        F.col("root").alias("region"), F.col("node").alias("point"))
    holder = points.groupBy("point").agg(F.min(F.struct("id", "tag")).alias("holder"))
    wanted = _cuts(family).join(holder, "point").select("holder.id", "holder.tag", "region", "i", "j", "point")
    sets = docs.join(wanted, ["id", "tag"]).select("text", "region", "i", "j", "point").mapInArrow(
        _sets(size), "region long, i int, j int, point long, held binary")
    links = _solved(sets, parts, lambda held: close_pairs([np.frombuffer(h, np.uint64) for h in held], percent))

    joined = components(links)
    named = (points.join(joined, points["point"] == joined["node"], "left")
             .select("id", "tag", "n", F.when(F.col("n") > 0, F.coalesce("root", "point")).alias("class")))
    least = named.where("class is not null").groupBy("class").agg(F.min(F.struct("id", "tag")).alias("least"))
    own = F.struct("id", "tag")
    return (named.join(least, "class", "left").withColumn("least", F.coalesce("least", own))
            .select(real_id(F.col("id")).alias(id_col), F.col("n").alias("n_shingles"),
                    real_id(F.col("least.id")).alias("component_id"), "tag", (F.col("least") == own).alias("first")))


def one_of_each_group(docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that lead their group of similar documents.

    Of repeated rows one stays.  Texts without words are similar to nothing.
    """
    first = (similar_groups(docs, percent, size, id_col, text_col).where("first")
             .select(order_id(F.col(id_col)).alias("id"), "tag").distinct())
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    packed = docs.select(order_id(F.col(f"`{id_col}`")).alias("id"), F.hash(text).alias("tag"), F.struct("*").alias("row"))
    return packed.join(first, ["id", "tag"]).dropDuplicates(["id", "tag"]).select("row.*")
