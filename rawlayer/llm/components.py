"""Connected components of a link table, by alternating star contractions.

Each task first joins the links it holds (union-find) and keeps one link per
node.  Star contractions then hook every node to the least node it knows of,
until nothing changes.  All steps are joins and aggregations with a map-side
part; nothing is gathered on the driver but two sums per round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlayer.session import new_work_dir

EDGE = "a long, b long"


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least reachable node of each of n nodes under links a-b."""
    parent = np.arange(n)
    while True:
        low = np.minimum(parent[a], parent[b])
        high = np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, high[apart], low[apart])
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent = up


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: np.ndarray | None = None
    for batch in batches:
        new = np.stack([batch.column("a").to_numpy(), batch.column("b").to_numpy()])
        held = new if held is None else np.concatenate([held, new], axis=1)
        nodes, at = np.unique(held, return_inverse=True)
        at = at.reshape(held.shape)
        root = roots(len(nodes), at[0], at[1])
        hooked = root != np.arange(len(nodes))
        held = np.stack([nodes[hooked], nodes[root[hooked]]])
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], ["a", "b"])


def _saved(df: DataFrame, folder: str, k: int | str) -> DataFrame:
    df.write.parquet(f"{folder}/{k}")
    return df.sparkSession.read.parquet(f"{folder}/{k}")


def components(links: DataFrame) -> DataFrame:
    """For links (a, b), each node that has one and the least node it is connected to: (node, root).

    Links may repeat or join a node to itself; a node without links to others
    has no row.
    """
    folder = new_work_dir(links.sparkSession, "components")
    # Written first: links often come from a Python task, and two of them in one stage would need two workers a core.
    links = _saved(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b"), folder, "links")
    edges = _saved(links.mapInArrow(_contract, EDGE), folder, 0)
    k, before = 0, None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Every larger neighbour of a node hooks to the least node around it.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        # Of a node's smaller neighbours, all hook to the least.
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                 .unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        k += 1
        edges = _saved(small, folder, k)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
