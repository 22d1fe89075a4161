"""Estimates against known answers of made-up series, and their errors on hidden values of the zip series."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from rawlayer.functions.columns import norm_county_name
from rawlayer.operators import estimates, regions
from rawlayer.plans import estimates as plans


def month_end(k: int) -> dt.date:
    return dt.date(2000 + (k + 1) // 12, (k + 1) % 12 + 1, 1) - dt.timedelta(days=1)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_fuzzy_match_equals_comparing_all_names(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcé", k=draw.randint(1, 12)))
    counties = [(k, draw.choice(["TX", "OK"]), word().title() + draw.choice([" County", " Parish"])) for k in range(120)]
    counties += [counties[0], (500, "TX", "Port Ames County"), (501, "TX", "Port Amos County")]
    names = [("TX", n) for n in ("PORT  AMES", "Port Amis", "Prot Ames", "Port", "", " ", None, "Elsewhere County")]
    for _, state, name in counties[:100]:
        at = draw.randrange(len(name))
        names += [(state, name[:at] + draw.choice(["", "x", "a"]) + name[at + draw.randint(0, 1):])] * draw.randint(1, 2)
    df = spark.createDataFrame(names, "state_code string, county_name string")
    county_xw = spark.createDataFrame(counties, "county_region_id long, state_code string, county_name string")
    plain = lambda rows: {r.county_name: r.plain for r in rows.select("county_name", norm_county_name("county_name").alias("plain")).collect()}
    asked, held = plain(df), plain(county_xw)
    want = {}
    for state, name in set(names) - {("TX", None)}:
        near = []
        for key, at, county in set(counties):
            a, b = asked[name], held[county]
            if at == state and edits(a, b) <= min(2, min(len(a), len(b)) // 5):
                near.append((edits(a, b), key, county))
        best = min(near, default=(None, None, None))
        want[state, name] = (names.count((state, name)), best[1], best[2], best[0],
                             sum(n[0] == best[0] for n in near) or None)
    got = {(r.state_code, r.county_name): tuple(r)[2:] for r in regions.fuzzy_county_match(df, county_xw).collect()}
    assert got == want
    assert got["TX", "Port Amis"][1:] == (500, "Port Ames County", 1, 2)


def test_season_is_found_and_removed(spark):
    season = [1 + 0.3 * math.sin(2 * math.pi * k / 12) for k in range(12)]
    rows = [(z, month_end(k), round(size * (1 + k / 200) * season[k % 12])) for z, size in (("a", 4000), ("b", 90000))
            for k in range(100) if k % 17]
    rows += [("c", month_end(5), 7), ("c", month_end(6), None), ("d", month_end(1), 0)]
    df = spark.createDataFrame(rows, "zip_code string, period date, inventory_raw long")
    got = estimates.seasonal_adjust(df).collect()
    assert len(got) == len(rows) - 1
    for r in got:
        k = (r.period.year - 2000) * 12 + r.period.month - 1
        if r.zip_code in "ab":
            flat = {"a": 4000, "b": 90000}[r.zip_code] * (1 + k / 200)
            assert abs(r.adjusted / flat - 1) < 0.05
        else:
            assert abs(r.adjusted - r.inventory_raw) < 1e-9


def test_forecasts_continue_a_trend(spark):
    rows = [("a", month_end(k), 1000 * 1.01 ** k) for k in range(80) if k not in (30, 31, 67)] + [("b", month_end(9), 5.0), ("c", month_end(1), None)]
    got = estimates.forecast(spark.createDataFrame(rows, "zip_code string, period date, value_idx_all double")).collect()
    by_zip = {z: sorted((r for r in got if r.zip_code == z), key=lambda r: r.period) for z in "abc"}
    assert [r.period for r in by_zip["a"]] == [month_end(80 + k) for k in range(12)] and not by_zip["c"]
    for k, r in enumerate(by_zip["a"]):
        assert abs(r.forecast / (1000 * 1.01 ** (80 + k)) - 1) < 0.03 and r.low <= r.forecast <= r.high
    assert by_zip["a"][0].past_error < 0.03
    assert {(round(r.forecast, 9), r.past_error) for r in by_zip["b"]} == {(5.0, None)}


def test_forecasts_of_the_last_year_are_close(spark, small_dir):
    error = plans.forecast_zip_values(spark, small_dir).agg(F.avg("past_error")).first()[0]
    assert error < 0.04


def test_filled_gaps_are_close_to_hidden_values(spark, small_dir):
    filled = plans.impute_missing_zip_values(spark, small_dir).persist()
    checked = filled.where("actual is not null")
    assert checked.agg(F.avg(F.abs(F.col("filled") / F.col("actual") - 1))).first()[0] < 0.05
    current = plans._zips(spark, small_dir).unpivot(["zip_code", "period"], plans.PRICE_METRICS, "metric", "known")
    gaps = filled.where("actual is null").join(current, ["zip_code", "period", "metric"])
    assert gaps.count() == filled.count() - checked.count() > 0 and gaps.where("known is not null").count() == 0


def test_clusters_follow_shapes_not_levels(spark):
    moves = {"up": 1.06, "down": 0.95, "flat": 1.0}
    rows = [(f"{name}{k}", month_end(m), 10.0 ** k * step ** (m / 12)) for name, step in moves.items() for k in range(1, 5)
            for m in range(0 if k < 4 else 120, 240, 3)]
    got = estimates.cluster_shapes(spark.createDataFrame(rows, "zip_code string, period date, value_idx_all double"),
                                   until=2019, clusters=3).collect()
    assert len(got) == 12
    found = {name: {r.cluster for r in got if r.zip_code.startswith(name) and r.zip_code[-1] != "4"} for name in moves}
    assert all(len(c) == 1 for c in found.values()) and len(set().union(*found.values())) == 3


def test_predicted_rents_are_close_to_those_of_hidden_zips(spark, small_dir):
    rents = plans.predict_missing_rent(spark, small_dir).persist()
    checked = rents.where("actual is not null")
    assert checked.count() > 0
    assert checked.agg(F.avg(F.abs(F.col("predicted") / F.col("actual") - 1))).first()[0] < 0.1
    assert rents.where("predicted is null").count() == 0
