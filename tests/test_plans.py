"""Plan shape of the jobs: no Python evaluation, and data rows never funnel into one task."""

from __future__ import annotations

import os

import pytest

from rawlayer.plans import analytics, ingest, quality
from tests.test_numbering import _single_partition_outside_broadcast

JOBS = [(analytics, n) for n in (
    "dedupe_zip_series", "zip_yoy_change", "state_mom_change", "rolling_12m_mean_zip", "zip_anomaly_months",
    "forward_fill_zip_values", "latest_value_per_zip", "top_zip_growth_by_state", "state_rollup_from_zips",
    "tier_spread_by_state_year", "zip_to_county_rollup", "metro_monthly_from_counties", "zip_series_long",
    "metric_coverage_monthly", "county_series_current", "neighborhood_series_current", "zip_city_membership",
    "approx_distinct_zips_by_state", "approx_value_quantiles_by_state", "city_county_match")] + \
    [(quality, n) for n in ("duplicate_row_report", "check_neighborhood_headers", "county_json_unknown_keys",
                            "ignored_rewrites_report", "validate_metric_catalog", "dictionary_coverage")] + \
    [(ingest, n) for n in ("split_zip_by_key", "chunk_zip_file", "load_zip_chunks", "parse_state_xml_lines")]


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_python_and_no_funnel(spark, tiny, module, name):
    df = getattr(module, name)(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan
    assert not _single_partition_outside_broadcast(plan)


def _scan_columns(df) -> list[set[str]]:
    """Columns each Parquet scan of the plan reads."""
    import re
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+)#", m)) for m in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


@pytest.mark.parametrize("name,allowed", [
    ("zip_rows_by_state", {"zip_code", "state_code"}),
    ("zip_yoy_change", {"line_no", "period", "zip_code", "state_code", "value_idx_all"}),
    ("gross_rent_yield", {"line_no", "period", "zip_code", "state_code", "value_idx_all", "rent_median_all"}),
    ("check_neighborhood_headers", {"folder", "file_name", "line_no", "line"}),
])
def test_scans_read_only_needed_columns(spark, tiny, name, allowed):
    module = quality if hasattr(quality, name) else analytics
    scans = _scan_columns(getattr(module, name)(spark, tiny))
    assert scans and all(cols <= allowed for cols in scans), scans


def test_period_filter_reaches_the_scan(spark, tiny):
    plan = analytics.top_zip_growth_by_state(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(period" in plan or "PushedFilters: [IsNotNull(period), In(period" in plan
