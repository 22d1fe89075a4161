"""Exact row numbers and medians without a single-task stage.

``row_number()`` over a window with no partition key (or over a hot key)
sends every row to one task.  Here rows are sorted over the whole cluster, by
ranges of their keys.  Each range's rows are counted, and a running sum over that
small table gives its offset: a row's number is the offset plus its place in the
range, however skewed the keys are.  Medians work alike on counts of equal values.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawlayer.session import new_work_dir


def _in_ranges(df: DataFrame, keys: list[str], ranges: int | None) -> DataFrame:
    """``df`` sorted by ``keys``, with ``_pos``, which rises by one from row to row
    of a range, and ``_range``, the number of the range."""
    spread = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    placed = spread.sortWithinPartitions(*keys).withColumn("_pos", F.monotonically_increasing_id())
    folder = new_work_dir(df.sparkSession, "ranges")
    placed.withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _with_offsets(placed: DataFrame, offsets: DataFrame, groups: list[str]) -> DataFrame:
    """Join the offsets of each group and range to its rows; null groups count as equal."""
    names = {c: f"_group{k}" for k, c in enumerate([*groups, "_range"])}
    offsets = offsets.withColumnsRenamed(names)
    same = reduce(lambda a, b: a & b, [F.col(f"`{c}`").eqNullSafe(F.col(n)) for c, n in names.items()])
    if not groups:
        offsets = F.broadcast(offsets)  # one row per range
    return placed.join(offsets, same).drop(*names.values())


def _range_table(keys: DataFrame, ranges: int) -> DataFrame:
    """The ranges of a sorted ``_key`` in one row, ``_pages``: pages of ``first`` keys, each with
    its ranges (``first``, ``number``, ``offset``), so that a range is found in two short looks."""
    held = (keys.repartitionByRange(ranges, "_key").withColumn("_range", F.spark_partition_id())
            .groupBy("_range").agg(F.min("_key").alias("first"), F.count(F.lit(1)).alias("_rows")))
    order = Window.orderBy("first")  # one row a range
    listed = held.select(F.struct("first", (F.row_number().over(order) - 1).alias("number"),
                                  (F.sum("_rows").over(order) - F.col("_rows")).alias("offset")).alias("range"))
    page = math.isqrt(ranges) + 1
    every = listed.agg(F.sort_array(F.collect_list("range")).alias("all")).select("all", F.filter(
        "all", lambda r: r["number"] % page == 0).alias("heads"))
    return every.select(F.transform("heads", lambda head: F.struct(
        head["first"].alias("first"), F.slice("all", head["number"] + 1, page).alias("ranges"))).alias("_pages"))


def rank_rows(df: DataFrame, order_by: list[str], partition_by: list[str] | tuple = (),
              name: str = "rn", total_name: str | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``partition_by``
    group when ordered ascending by ``order_by`` (a long, gap-free).

    ``order_by`` must order rows totally within a group for a repeatable
    numbering.  ``total_name`` optionally adds the group's row count.
    ``ranges`` is the number of sorted ranges, by default that of shuffle
    partitions.

    ``df`` is read twice and must give the same rows each time: once for its keys,
    from which the ranges follow, and once whole, when each row goes to its range.
    """
    groups = list(partition_by)
    keys = groups + [k for k in order_by if k not in groups]
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(*keys)
    last = lambda found: F.element_at(F.filter(found, lambda r: r["first"] <= key), -1)
    table = F.broadcast(_range_table(df.select(key.alias("_key")), ranges))
    placed = df.join(table).withColumn("_range", last(last(F.col("_pages"))["ranges"])).drop("_pages")
    placed = placed.repartitionById(ranges, F.col("_range.number")).sortWithinPartitions(*keys)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # within the partition
    numbered = placed.withColumn(name, F.col("_range.offset") + place + 1).drop("_range")
    if not groups:
        return numbered.withColumn(total_name, F.lit(df.count())) if total_name else numbered
    # Rows of a group follow each other, from the number of its first row.
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_total"))
    before = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(g).alias(f"_group{k}") for k, g in enumerate(groups)], "_total",
                          F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_group{k}")) for k, g in enumerate(groups)])
    out = numbered.join(starts, same).withColumn(name, F.col(name) - F.col("_before"))
    if total_name:
        out = out.withColumn(total_name, F.col("_total"))
    return out.drop("_total", "_before", *[f"_group{k}" for k in range(len(groups))])


def exact_median(df: DataFrame, value: str, group_by: list[str], name: str = "median_value",
                 count_name: str | None = None, ranges: int | None = None) -> DataFrame:
    """Exact median of non-null ``value`` per group: the middle value, or the
    mean of the two middle values for an even count.

    Equal values of a group are counted before anything is sorted, so neither
    a hot group nor a hot value gathers in one task.  Only ranges that hold a
    middle value are looked at row by row.
    """
    tally = df.where(F.col(value).isNotNull()).groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("_rows"))
    placed = _in_ranges(tally, [*group_by, value], ranges)
    group = Window.partitionBy(*group_by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    offsets = (placed.groupBy(*group_by, "_range").agg(F.sum("_rows").alias("_held"))
               .withColumn("_offset", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
               .withColumn("_total", F.sum("_held").over(group))
               .where((F.col("_offset") < high) & (F.col("_offset") + F.col("_held") >= low)).drop("_held"))
    last = F.col("_offset") + F.sum("_rows").over(Window.partitionBy(*group_by, "_range").orderBy(value))
    middle = (_with_offsets(placed, offsets, group_by).withColumn("_last", last)
              .where((F.col("_last") >= low) & (F.col("_last") - F.col("_rows") < high)))
    aggs = [F.avg(value).alias(name)]
    if count_name:
        aggs.append(F.first("_total").alias(count_name))
    return middle.groupBy(*group_by).agg(*aggs)
