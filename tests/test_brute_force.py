"""Jobs without expected-result SQL, checked against plain Python on the same rows (sf0.01)."""

from __future__ import annotations

import csv
import math
from collections import defaultdict

from rawlayer.plans import analytics, ingest
from rawlayer.sources.landed import NEIGHBORHOOD_COLUMNS, NEIGHBORHOOD_TYPES
from rawlayer.sources.tables import read_table


def _typed(name, text):
    if text == "":
        return None
    kind = NEIGHBORHOOD_TYPES.get(name, "double")
    if kind == "bigint":
        return int(text)
    if kind == "double":
        return float(text)
    if kind == "date":
        return text
    return text


def test_neighborhood_series_current_matches_python_csv(spark, small_dir):
    lines = read_table(spark, small_dir, "neighborhood_csv_lines").collect()
    best = {}
    for r in lines:
        if r.line_no <= 1:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        values = next(csv.reader([text]))
        row = {c: _typed(c, v) for c, v in zip(NEIGHBORHOOD_COLUMNS, values)}
        key = (row["region_id"], row["period"])
        rank = (r.landed_at, r.line_no)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row)
    got = analytics.neighborhood_series_current(spark, small_dir).collect()
    assert len(got) == len(best)
    for g in got:
        want = best[(g.region_id, str(g.period))][1]
        for c in NEIGHBORHOOD_COLUMNS:
            v = getattr(g, c)
            v = str(v) if c == "period" else v
            assert v == want[c], (c, v, want[c])


def test_sample_is_about_one_percent_of_source_rows(spark, small_dir):
    src = {r.line_no: r for r in read_table(spark, small_dir, "zip_monthly").collect()}
    got = analytics.sample_zip_rows(spark, small_dir).collect()
    n = len(src)
    assert abs(len(got) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert len({g.line_no for g in got}) == len(got)
    for g in got:
        s = src[g.line_no]
        assert (g.period, g.zip_code, g.state_code, g.value_idx_all) == \
            (s.period, s.zip_code, s.state_code, s.value_idx_all)
    again = analytics.sample_zip_rows(spark, small_dir).collect()
    assert sorted(g.line_no for g in again) == sorted(g.line_no for g in got)


def _current_zip(spark, data_dir):
    best = {}
    for r in read_table(spark, data_dir, "zip_monthly").collect():
        z = r.zip_code.zfill(5) if len(r.zip_code) < 5 else r.zip_code
        key = (z, r.period)
        if key not in best or r.line_no > best[key][0]:
            best[key] = (r.line_no, r.state_code.strip().upper(), r.value_idx_all)
    return best


def test_approx_quantiles_within_rank_tolerance(spark, small_dir):
    import datetime as dt
    per_state = defaultdict(list)
    for (z, period), (_, state, value) in _current_zip(spark, small_dir).items():
        if period == dt.date(2024, 12, 31) and value is not None:
            per_state[state].append(value)
    got = {r.state_code: r for r in analytics.approx_value_quantiles_by_state(spark, small_dir).collect()}
    assert set(got) == set(per_state)
    for state, values in per_state.items():
        values.sort()
        n = len(values)
        assert got[state].n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.1, got[state].p10), (0.5, got[state].p50), (0.9, got[state].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_preview_rows_equal_source_and_chunk(spark, small_dir):
    src = sorted(read_table(spark, small_dir, "zip_monthly").collect(), key=lambda r: r.line_no)
    chunk = {r.line_no: i % 4 + 1 for i, r in enumerate(src)}
    by_line = {r.line_no: r for r in src}
    got = ingest.preview_zip_rows(spark, small_dir).collect()
    assert len(got) == 20 and len({g.line_no for g in got}) == 20
    for g in got:
        s = by_line[g.line_no]
        assert (g.period, g.zip_code, g.state_code, g.value_idx_all) == \
            (s.period, s.zip_code, s.state_code, s.value_idx_all)
        assert g.part_id == chunk[g.line_no]
