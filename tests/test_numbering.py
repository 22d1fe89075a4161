"""Properties of the distributed numbering and median, and plan shape checks."""

from __future__ import annotations

import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rawlayer.operators import numbering, split


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50)), min_size=0, max_size=120))
def test_rank_rows_matches_sorted_positions(spark, rows):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, v int, i int")
    out = numbering.rank_rows(df, ["v", "i"], ["g"], name="rn", total_name="n", ranges=3).collect()
    for g in {"a", "b", "c"}:
        want = sorted((v, i) for gg, v, i in data if gg == g)
        got = sorted((r.rn, (r.v, r.i), r.n) for r in out if r.g == g)
        assert [x[1] for x in got] == want
        assert [x[0] for x in got] == list(range(1, len(want) + 1))
        assert all(x[2] == len(want) for x in got)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=150))
def test_exact_median_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.m for r in numbering.exact_median(df, "v", ["g"], name="m").collect()}
    ranked = {r.g: r.m for r in numbering.exact_median(df, "v", ["g"], name="m", ranges=5).collect()}
    for g in {g for g, _ in rows}:
        assert abs(ranked[g] - got[g]) <= 1e-9 * max(1.0, abs(got[g]))
        want = statistics.median([v for gg, v in rows if gg == g])
        assert abs(got[g] - want) <= 1e-9 * max(1.0, abs(want))


def test_exact_median_with_one_hot_group(spark):
    df = spark.range(20001).select((F.when(F.col("id") < 15000, 0).otherwise(F.col("id") % 7)).alias("g"),
                                   (F.col("id") * 37 % 20011).cast("double").alias("v"))
    got = {r.g: r.m for r in numbering.exact_median(df, "v", ["g"], name="m").collect()}
    groups = {}
    for i in range(20001):
        groups.setdefault(0 if i < 15000 else i % 7, []).append(i * 37 % 20011)
    assert got == {g: statistics.median(v) for g, v in groups.items()}


def test_exact_median_with_one_hot_value_and_a_null_group(spark):
    rows = [(None if i % 5 else 1, 3.0 if i % 4 else float(i)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.m, r.n) for r in numbering.exact_median(df, "v", ["g"], name="m", count_name="n").collect()}
    held = {g: [v for h, v in rows if h == g] for g in (None, 1)}
    assert got == {g: (statistics.median(v), len(v)) for g, v in held.items()}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_outside_broadcast(plan: str) -> bool:
    """True when a single-partition exchange feeds data rows: not the small
    broadcast table of bucket offsets, and not the one-row-per-task partial
    results of a global aggregate."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" not in line:
            continue
        child = lines[i + 1] if i + 1 < len(lines) else ""
        if "Aggregate(keys=[]" in child and "partial_" in child:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [l for l in lines[:i] if "BroadcastExchange" in l and len(l) - len(l.lstrip(" :+-")) < depth]
        if not above:
            return True
    return False


def test_round_robin_plan_keeps_data_rows_distributed(spark):
    df = spark.range(5000).withColumn("k", F.col("id") * 3)
    plan = _plan(split.split_round_robin(df, 4, order_by=["k"]))
    assert not _single_partition_outside_broadcast(plan)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rank_rows_with_many_ranges_and_null_keys(spark):
    rows = [(None if i % 97 == 0 else (i * 7919) % 5003, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "k int, i int")
    out = numbering.rank_rows(df, ["k", "i"], name="rn", ranges=400).collect()
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    got = sorted(out, key=lambda r: r.rn)
    assert [r.rn for r in got] == list(range(1, 5001))
    assert [(r.k, r.i) for r in got] == want
