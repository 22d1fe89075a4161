"""Estimation jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rawlayer.operators import estimates, regions
from rawlayer.operators.current import current_zip_rows
from rawlayer.sources.tables import read_table

# Metrics whose series move alike and can fill each other's gaps.
PRICE_METRICS = ["value_idx_all", "value_idx_sfr", "value_idx_condo", "value_idx_top_tier", "value_idx_mid_tier",
                 "value_idx_bottom_tier", "value_per_sqft", "list_price_median_all", "rent_median_all", "rent_idx_all",
                 "sale_price_median"]


def _zips(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_zip_rows(read_table(spark, data_dir, "zip_monthly"))


def county_name_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county meant by every county name that the city crosswalk and the city series use."""
    names = [read_table(spark, data_dir, t).select("state_code", "county_name") for t in ("city_crosswalk", "city_monthly")]
    return regions.fuzzy_county_match(names[0].unionAll(names[1]), read_table(spark, data_dir, "county_crosswalk"))


def seasonal_adjust_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes for sale per zip and month without the yearly pattern."""
    return estimates.seasonal_adjust(_zips(spark, data_dir), "inventory_raw")


def forecast_zip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home values of every zip for the next twelve months."""
    return estimates.forecast(_zips(spark, data_dir), "value_idx_all", 12)


def impute_missing_zip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the price series of every zip, filled, with hidden known values as a check."""
    return estimates.fill_gaps(_zips(spark, data_dir), PRICE_METRICS)


def cluster_zip_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zips grouped by how their home values moved since 2000."""
    return estimates.cluster_shapes(_zips(spark, data_dir))


def predict_missing_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rents for zips and months without one, with hidden zips as a check."""
    return estimates.predict_rent(_zips(spark, data_dir))
