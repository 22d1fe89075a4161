"""Market jobs over a data folder: tables that span sources, levels and time.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds the delivered tables
as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rawlayer.operators import current, market, series
from rawlayer.plans.analytics import COUNTY_NAME_NORM, CURRENT_COUNTY_CTE, CURRENT_ZIP_CTE, publish
from rawlayer.sources.tables import read_table


def county_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each county's monthly figures, with the time span in
    which it was the latest known, and return the table."""
    rows = market.revision_history(current.county_observations(read_table(spark, data_dir, "county_json_lines")))
    return publish(spark, rows, "county_revisions", "Versions of each county's monthly figures and when they were valid")


def zip_peak_to_trough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zip's deepest fall in home value, with its peak, trough and recovery."""
    return series.peak_to_trough(current.current_zip_rows(read_table(spark, data_dir, "zip_monthly")))


def series_of_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly series of all region levels, from the delivered tables."""
    return market.all_levels(
        current.current_zip_rows(read_table(spark, data_dir, "zip_monthly")),
        current.current_neighborhood_rows(read_table(spark, data_dir, "neighborhood_csv_lines")),
        read_table(spark, data_dir, "city_monthly"),
        current.current_county_rows(read_table(spark, data_dir, "county_json_lines")),
        read_table(spark, data_dir, "state_monthly"))


def market_series_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one series table of all region levels, a partition for each, and return it."""
    return publish(spark, series_of_all_levels(spark, data_dir), "market_series", "Monthly series of all region levels",
                   partition_by=["level"])


def region_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of all regions with the regions they lie in and return it."""
    rows = market.hierarchy(
        current.current_zip_rows(read_table(spark, data_dir, "zip_monthly")),
        current.current_neighborhood_rows(read_table(spark, data_dir, "neighborhood_csv_lines")),
        read_table(spark, data_dir, "state_monthly"), read_table(spark, data_dir, "city_crosswalk"),
        read_table(spark, data_dir, "county_crosswalk"))
    return publish(spark, rows, "regions", "Every region with its city, county, metro area and state")


def market_series_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table that traces each region and month to its delivered line, and return it."""
    rows = market.lineage(*[read_table(spark, data_dir, name) for name in (
        "zip_monthly", "neighborhood_csv_lines", "city_monthly", "county_json_lines", "state_monthly")])
    return publish(spark, rows, "market_series_lineage", "Source line and candidates of every region and month")


def region_growth_vs_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly home value growth of every region beside that of its city, county and state."""
    return market.growth_beside_parents(market_series_all_levels(spark, data_dir), region_hierarchy(spark, data_dir),
                                        read_table(spark, data_dir, "city_crosswalk"))


def chained_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home value indexes of the nation, states, metro areas and counties, chained from their zips."""
    return market.chained_index(current.current_zip_rows(read_table(spark, data_dir, "zip_monthly")),
                                region_hierarchy(spark, data_dir))


# Expected-result SQL (DuckDB dialect, tables as views under their own names).

_FIGURES = """value_idx_all, value_idx_sfr, value_idx_condo, value_per_sqft, list_price_median_all, rent_median_all,
       inventory_sa, days_on_market_median, pct_listings_price_cut, sale_count, sale_price_median"""

COUNTY_REVISION_HISTORY_SQL = CURRENT_COUNTY_CTE + f"""
, d AS (SELECT *, row({_FIGURES}) AS figures FROM p WHERE period IS NOT NULL AND region_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY region_id, period, landed_at
                                   ORDER BY line_no DESC, file_name DESC) = 1),
n AS (SELECT a.*, NOT EXISTS (SELECT 1 FROM d b WHERE b.region_id = a.region_id AND b.period = a.period
                              AND b.landed_at < a.landed_at) AS is_first,
             lag(figures) OVER (PARTITION BY region_id, period ORDER BY landed_at) AS earlier
      FROM d a)
SELECT region_id, period,
       CAST(row_number() OVER (PARTITION BY region_id, period ORDER BY landed_at) AS INTEGER) AS version,
       landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY region_id, period ORDER BY landed_at) AS valid_to,
       file_name, {_FIGURES}
FROM n WHERE is_first OR figures IS DISTINCT FROM earlier
"""

ZIP_PEAK_TO_TROUGH_SQL = CURRENT_ZIP_CTE + """
, v AS (SELECT zip_code, period, value_idx_all AS value FROM cur WHERE value_idx_all > 0),
f AS (SELECT *, max(value) OVER (PARTITION BY zip_code ORDER BY period) AS peak FROM v),
t AS (SELECT *, 1 - value / peak AS fall FROM f
      QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY 1 - value / peak DESC, period) = 1)
SELECT zip_code, fall,
       (SELECT max(period) FROM v WHERE v.zip_code = t.zip_code AND v.period < t.period AND v.value = t.peak) AS peak_period,
       peak AS peak_value, period AS trough_period, value AS trough_value,
       (SELECT min(period) FROM v WHERE v.zip_code = t.zip_code AND v.period > t.period AND v.value >= t.peak)
         AS recovered_period
FROM t WHERE fall > 0
"""

CHAINED_VALUE_INDEX_SQL = CURRENT_ZIP_CTE + f"""
, c AS (SELECT {COUNTY_NAME_NORM.format(c='county_name')} AS n, state_code, min(county_region_id) AS county_region_id
        FROM county_crosswalk GROUP BY 1, 2),
e AS (SELECT CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END AS zip_code, min(city_region_id) AS city_region_id
      FROM (SELECT city_region_id, unnest(zip_codes) AS z FROM city_crosswalk) WHERE z IS NOT NULL GROUP BY 1),
h AS (SELECT l.zip_code, l.state_code, c.county_region_id,
             (SELECT any_value(metro_region_id) FROM county_crosswalk m WHERE m.county_region_id = c.county_region_id)
               AS metro_region_id
      FROM (SELECT zip_code, arg_max(state_code, period) AS state_code FROM cur GROUP BY 1) l
      LEFT JOIN e USING (zip_code) LEFT JOIN city_crosswalk x ON x.city_region_id = e.city_region_id
      LEFT JOIN c ON c.n = {COUNTY_NAME_NORM.format(c='x.county_name')} AND c.state_code = x.state_code),
r AS (SELECT zip_code, 'national' AS level, 'national' AS region_key FROM h
      UNION ALL SELECT zip_code, 'state', state_code FROM h UNION ALL SELECT zip_code, 'metro', CAST(metro_region_id AS VARCHAR) FROM h
      UNION ALL SELECT zip_code, 'county', CAST(county_region_id AS VARCHAR) FROM h),
v AS (SELECT zip_code, period,
             ln(value_idx_all / lag(value_idx_all) OVER (PARTITION BY zip_code ORDER BY period)) AS change
      FROM cur WHERE value_idx_all > 0 AND isfinite(value_idx_all)),
m AS (SELECT level, region_key, period, count(*) AS zips, avg(change) AS change
      FROM v JOIN r USING (zip_code) WHERE region_key IS NOT NULL GROUP BY ALL)
SELECT level, region_key, period, zips,
       100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY level, region_key ORDER BY period)) AS value_index
FROM m
"""
