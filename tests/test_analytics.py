"""Series jobs against expected-result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from rawlayer.plans import analytics as A
from tests.oracle import assert_same

CASES = [
    "dedupe_zip_series", "zip_yoy_change", "state_mom_change", "state_index_rebased",
    "rolling_12m_mean_zip", "zip_anomaly_months", "zip_series_gaps", "forward_fill_zip_values",
    "latest_value_per_zip", "gross_rent_yield", "months_of_supply", "top_zip_growth_by_state",
    "state_rollup_from_zips", "tier_spread_by_state_year", "state_series_consistency",
    "zip_series_long", "metric_coverage_monthly", "zip_metric_stats", "zip_null_profile",
    "zip_rows_by_state", "approx_distinct_zips_by_state", "city_county_match",
    "zip_city_membership", "region_link_components", "zip_to_county_rollup",
    "county_series_current", "metro_monthly_from_counties", "county_current_vs_state",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, small_dir, name):
    df = getattr(A, name)(spark, small_dir)
    assert_same(df, getattr(A, name.upper() + "_SQL"), small_dir)


@pytest.mark.parametrize("name", ["state_rollup_from_zips", "zip_to_county_rollup", "county_series_current",
                                  "county_current_vs_state"])
def test_odd_tables(spark, data_root, name):
    odd = data_root + "/odd"
    assert_same(getattr(A, name)(spark, odd), getattr(A, name.upper() + "_SQL"), odd)
