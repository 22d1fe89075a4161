"""Links between near-equal vectors, by an exact subspace join.

Two unit vectors with a cosine of c lie sqrt(2 - 2c) apart, in any rotation,
and nowhere farther apart in a subspace of it.  So vectors are joined by their
distance in a quarter of the dimensions, where few but near ones meet, and the
exact cosine decides about the pairs that do.

Each vector is sent once to the task of its label.  The vectors of a large label
are dealt over tiles; a tile is held in memory while others stream past it.

Equal vectors are joined once, with their number.  Tasks return link counts and
spanning forests, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from rawlayer.llm.components import components, roots
from rawlayer.llm.hashing import BASE, mix, powers
from rawlayer.llm.keys import shuffle_partitions
from rawlayer.session import new_work_dir

#: One dimension in so many is in the subspace.
BLOCKS = 4
#: Bytes of vectors that a task holds at most.
TILE = 128 << 20
#: Vectors compared at once.
STEP = 2048


def _name(kind: str):
    """A number for each usable vector, equal for equal ones, and its values in their own precision; null for the others."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, held = [], []
            for vector in batch.column("embedding"):
                values = np.array([np.nan if v is None else v for v in (vector.as_py() or ())], dtype=np.float64) + 0.0
                usable = len(values) > 0 and np.isfinite(values).all() and np.any(values)
                bits = values.view(np.uint64)
                points.append(int(mix(np.atleast_1d((mix(bits) * powers(BASE, len(bits))).sum(dtype=np.uint64)))
                                  .view(np.int64)[0]) if usable else None)
                held.append(values.astype(kind).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(points, pa.int64()),
                                              pa.array(held, pa.binary())], ["vec_id", "label", "point", "vector"])
    return task


def _unit(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


@cache
def _subspace(dimensions: int) -> np.ndarray:
    """The first axes of one fixed rotation, which evens out the dimensions."""
    turn, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions,) * 2))
    return turn[:, :-(-dimensions // BLOCKS)]


class _Vectors:
    """Some vectors of one length, their place in the subspace and the links found so far."""

    def __init__(self, rows: pa.RecordBatch, kind: str):
        self.ids, self.weight = rows.column("point").to_numpy(), rows.column("weight").to_numpy()
        self.values = np.frombuffer(b"".join(rows.column("vector").to_pylist()), dtype=kind).reshape(len(rows), -1)
        self.links = np.zeros(len(rows), dtype=np.int64)
        place = _unit(self.values) @ _subspace(self.values.shape[1])
        half, one = (place ** 2).sum(axis=1, keepdims=True) / 2, np.ones((len(rows), 1))
        # The product of a row of the first and one of the second is minus half their squared distance.
        self.here = np.hstack([place, half, one]).astype(np.float32)
        self.there = np.hstack([place, -one, -half]).astype(np.float32)

    def meet(self, other: _Vectors, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Count the links to ``other`` on both sides; returns a forest of them (node, root)."""
        for i in range(0, len(self.ids), STEP):
            for k in range(i if other is self else 0, len(other.ids), STEP):
                near = self.here[i:i + STEP] @ other.there[k:k + STEP].T >= cosine - 1 - 1e-5
                a, b = np.flatnonzero(near.any(axis=1)) + i, np.flatnonzero(near.any(axis=0)) + k
                if not len(a):
                    continue
                linked = _unit(self.values[a]) @ _unit(other.values[b]).T >= cosine
                if other is self:
                    linked &= a[:, None] < b
                x, y = np.nonzero(linked)
                if len(x):
                    self.links[a] += np.bincount(x, other.weight[b[y]], minlength=len(a)).astype(np.int64)
                    other.links[b] += np.bincount(y, self.weight[a[x]], minlength=len(b)).astype(np.int64)
                    nodes = np.concatenate([self.ids[a], other.ids[b]])
                    yield nodes, nodes[roots(len(nodes), x, y + len(a))]

    def counts(self) -> pa.RecordBatch:
        found = self.links > 0
        return _found(self.ids[found], self.links[found], self.ids[found])


def _found(point: np.ndarray, n: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(point), pa.array(n), pa.array(other)], ["point", "n", "other"])


def _meet(cosine: float, kind: str):
    """Of vectors sorted by tile and length, those at home first: link counts (``n``), and forests (``other``)."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("label", "tile", "size", "home")))
            start = 0
            for (*tile, home), run in groupby(keys):
                end = start + len(list(run))
                if tile != now:
                    yield from (vectors.counts() for vectors in held)
                    now, held = tile, []
                new = _Vectors(batch.slice(start, end - start), kind)
                start = end
                for vectors in held + [new] * home:
                    for nodes, root in new.meet(vectors, cosine):
                        yield _found(nodes, np.zeros_like(nodes), root)
                if home:
                    held.append(new)
                else:
                    yield new.counts()
        yield from (vectors.counts() for vectors in held)
    return task


def link_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is ``cosine`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row
    per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the least id reachable) and ``kept`` (whether that is
    its own).  Vectors that are null, empty, zero or not finite throughout,
    and rows without a label, link with nothing, as do vectors of different
    lengths.  Repeated rows are vectors of their own.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vectors")
    parts = shuffle_partitions(vectors)
    kind = "<f4" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "<f8"
    (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
     .mapInArrow(_name(kind), "vec_id long, label string, point long, vector binary")
     .withColumn("point", F.when(F.col("label").isNotNull() & F.col("point").isNotNull(), F.xxhash64("label", "point")))
     .write.parquet(f"{folder}/named"))
    named = spark.read.parquet(f"{folder}/named")
    points = (named.where("point is not null").groupBy("label", "point")
              .agg(F.count("*").alias("weight"), F.first("vector").alias("vector")))

    # Of a large label's tiles, laid in a circle, each meets itself and the half that follows it.
    size = F.octet_length("vector")
    large = (named.where("point is not null").groupBy("label").agg(F.ceil(F.sum(size) / TILE).cast("int").alias("tiles"))
             .where("tiles > 1"))
    own, step, tiles = F.col("own"), F.col("step"), F.col("tiles")
    met = (points.join(F.broadcast(large), "label", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
           .withColumn("own", F.pmod("point", "tiles").cast("int"))
           .withColumn("step", F.explode(F.sequence(F.lit(0), F.floor(tiles / 2).cast("int"))))
           .where((step == 0) | (2 * step < tiles) | (own >= step))
           .select("label", F.pmod(own - step, tiles).alias("tile"), size.alias("size"), (step == 0).alias("home"),
                   "point", "weight", "vector"))
    (met.repartition(parts, "label", "tile").sortWithinPartitions("label", "tile", "size", F.desc("home"))
     .mapInArrow(_meet(cosine, kind), "point long, n long, other long").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")

    counts = links.where("n > 0").groupBy("point").agg(F.sum("n").alias("n"))
    joined = components(links.where("n = 0").select(F.col("point").alias("a"), F.col("other").alias("b")))
    joined = joined.select(F.col("node").alias("point"), "root")
    group = (points.select("point", "weight").join(counts, "point", "left").join(joined, "point", "left")
             .select("point", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("root", "point").alias("root")))
    found = named.select("vec_id", "point").join(group, "point", "left")
    least = found.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return found.join(least, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
