"""Series jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the delivered tables as Parquet (``zip_monthly``,
``state_monthly``, ``city_crosswalk``, ...).  Each job states what it
computes; the operators it calls are in :mod:`rawlayer.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rawlayer.functions.columns import date_lit, norm_state, pad_zip
from rawlayer.operators import current, regions, series, tables
from rawlayer.session import new_namespace
from rawlayer.sources.tables import read_table

LATEST_PERIOD = "2024-12-31"
HEADLINE_METRICS = ["value_idx_all", "rent_median_all", "list_price_median_all", "sale_price_median"]


def _zip(spark, data_dir):
    return read_table(spark, data_dir, "zip_monthly")


def _cur(spark, data_dir):
    return current.current_zip_rows(_zip(spark, data_dir))


def _state(spark, data_dir):
    return current.current_state_rows(read_table(spark, data_dir, "state_monthly"))


def zip_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each zip's home value index."""
    return series.zip_yoy_change(_cur(spark, data_dir))


def state_mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each state's home value index."""
    return series.state_mom_change(_state(spark, data_dir))


def state_index_rebased(spark: SparkSession, data_dir: str) -> DataFrame:
    """State index rebased to 100 at January 2000."""
    return series.state_index_rebased(_state(spark, data_dir))


def rolling_12m_mean_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month mean of each zip's index."""
    return series.rolling_mean(_cur(spark, data_dir), 12)


def zip_anomaly_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose change is far above the zip's typical monthly change."""
    return series.zip_anomaly_months(_cur(spark, data_dir))


def zip_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing month ends inside each zip's value series."""
    return series.zip_series_gaps(_cur(spark, data_dir))


def forward_fill_zip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly value series per zip with the last value carried forward."""
    return series.forward_fill(_cur(spark, data_dir), LATEST_PERIOD)


def latest_value_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported value and month of the headline metrics per zip."""
    return series.latest_values(_cur(spark, data_dir), HEADLINE_METRICS)


def gross_rent_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross rental yield per zip and month."""
    return series.gross_rent_yield(_cur(spark, data_dir))


def months_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of supply per zip and month."""
    return series.months_of_supply(_cur(spark, data_dir))


def top_zip_growth_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five zips per state by five-year value growth."""
    return series.top_growth_by_state(_cur(spark, data_dir))


def state_rollup_from_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median zip value per state."""
    return series.state_median_from_zips(_cur(spark, data_dir))


def tier_spread_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median top-to-bottom tier value ratio per state and year."""
    return series.tier_spread(_cur(spark, data_dir))


def state_series_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """State index against the median of its zips per month."""
    zips = series.state_median_from_zips(_cur(spark, data_dir))
    return series.state_consistency(_state(spark, data_dir), zips)


def zip_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current zip series as one row per zip, month and reported metric."""
    z = _zip(spark, data_dir)
    return series.unpivot_metrics(current.current_zip_rows(z), current.metric_columns(z))


def metric_coverage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zips reporting each metric per month and their share of the month's zips."""
    z = _zip(spark, data_dir)
    return series.metric_coverage(current.current_zip_rows(z), current.metric_columns(z))


def zip_metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, range, mean and spread of every zip metric over current rows."""
    z = _zip(spark, data_dir)
    return series.metric_stats(current.current_zip_rows(z), current.metric_columns(z))


def zip_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the delivered zip series."""
    return series.null_profile(_zip(spark, data_dir))


def zip_rows_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered zip rows per state, distinct zips and share of all rows."""
    z = _zip(spark, data_dir).select(norm_state("state_code").alias("state_code"),
                                     pad_zip("zip_code").alias("zip_code"))
    per_state = z.groupBy("state_code").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_distinct("zip_code").alias("zips"))
    # The share divides by all rows: a sum over the per-state table (one row per state).
    total = F.sum("rows").over(Window.partitionBy())
    return per_state.select("state_code", "rows", "zips", (F.col("rows") / total).alias("share"))


def approx_distinct_zips_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct zips per state and month (HyperLogLog++, 1% error)."""
    z = _zip(spark, data_dir).select("period", norm_state("state_code").alias("state_code"),
                                     pad_zip("zip_code").alias("zip_code"))
    return z.groupBy("state_code", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("zip_code", 0.01).cast("bigint").alias("zips_est"))


def approx_value_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of zip values per state for the latest month."""
    cur = _cur(spark, data_dir).where(
        (F.col("period") == date_lit(LATEST_PERIOD)) & F.col("value_idx_all").isNotNull())
    q = F.percentile_approx("value_idx_all", [0.1, 0.5, 0.9], 10000)
    out = cur.groupBy("state_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("state_code", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def sample_zip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One percent Bernoulli sample of the delivered zip series (fixed seed)."""
    z = _zip(spark, data_dir).select("line_no", "period", "zip_code", "state_code", "value_idx_all")
    return z.sample(withReplacement=False, fraction=0.01, seed=20240131)


def publish(spark: SparkSession, rows: DataFrame, name: str, comment: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``rows`` as a table of a fresh namespace and return it."""
    table = f"{new_namespace(spark, 'silver')}.{name}"
    tables.replace(rows, table, comment=comment, partition_by=partition_by)
    return spark.table(table).select(*rows.columns)


def dedupe_zip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current zip series (one row per zip and month, later lines
    winning) as a table and return it."""
    return publish(spark, _cur(spark, data_dir), "zip_series_current",
                   "Current zip series: latest delivered line per zip code and month")


def city_county_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """County of every city in the city crosswalk."""
    return regions.city_county_match(read_table(spark, data_dir, "city_crosswalk"),
                                     read_table(spark, data_dir, "county_crosswalk"))


def zip_city_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities listing each zip and whether the series has the zip."""
    return regions.zip_city_membership(_zip(spark, data_dir), read_table(spark, data_dir, "city_crosswalk"))


def region_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of cities linked by shared zip codes."""
    return regions.link_components(read_table(spark, data_dir, "city_crosswalk"))


def zip_to_county_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median zip value per county through the city crosswalk."""
    return regions.zip_to_county_rollup(_cur(spark, data_dir),
                                        read_table(spark, data_dir, "city_crosswalk"),
                                        read_table(spark, data_dir, "county_crosswalk"))


def county_series_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current county series from landed JSON lines as a table and return it."""
    rows = current.current_county_rows(read_table(spark, data_dir, "county_json_lines"))
    return publish(spark, rows, "county_series_current",
                   "Current county series: latest landed line per county and month")


def neighborhood_series_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current neighborhood series from landed CSV lines."""
    return current.current_neighborhood_rows(read_table(spark, data_dir, "neighborhood_csv_lines"))


def metro_monthly_from_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties, sales and median value per metro and month."""
    return regions.metro_rollup(current.current_county_rows(read_table(spark, data_dir, "county_json_lines")),
                                read_table(spark, data_dir, "county_crosswalk"))


def county_current_vs_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's current home value index as a share of its state's, per month."""
    return regions.county_vs_state(current.current_county_rows(read_table(spark, data_dir, "county_json_lines")),
                                   _state(spark, data_dir))


def neighborhood_rollup_to_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median of current neighborhood values per city."""
    return regions.neighborhood_rollup(neighborhood_series_current(spark, data_dir),
                                       read_table(spark, data_dir, "city_crosswalk"))


# Expected-result SQL (DuckDB dialect, tables as views under their own names) stating
# what the jobs above return; the test suite compares each job with it.

CURRENT_ZIP_CTE = """
WITH z AS (
  SELECT * REPLACE (
    CASE WHEN length(zip_code) < 5 THEN lpad(zip_code, 5, '0') ELSE zip_code END AS zip_code,
    upper(trim(state_code)) AS state_code)
  FROM zip_monthly),
cur AS (
  SELECT * FROM z
  QUALIFY row_number() OVER (PARTITION BY zip_code, period ORDER BY line_no DESC) = 1)
"""

CURRENT_STATE_CTE = """
WITH s AS (SELECT DISTINCT ON (state_code, period) * FROM state_monthly)
"""

DEDUPE_ZIP_SERIES_SQL = CURRENT_ZIP_CTE + "SELECT * FROM cur"

ZIP_YOY_CHANGE_SQL = CURRENT_ZIP_CTE + """
SELECT a.zip_code, a.period, a.value_idx_all AS value, b.value_idx_all AS prev_value,
       a.value_idx_all / b.value_idx_all - 1 AS yoy
FROM cur a JOIN cur b
  ON a.zip_code = b.zip_code AND b.period = last_day(CAST(a.period - INTERVAL 12 MONTH AS DATE))
WHERE a.value_idx_all IS NOT NULL AND b.value_idx_all IS NOT NULL
"""

STATE_MOM_CHANGE_SQL = CURRENT_STATE_CTE + """
SELECT a.state_code, a.period, a.value_idx_all AS value, b.value_idx_all AS prev_value,
       a.value_idx_all / b.value_idx_all - 1 AS mom
FROM s a JOIN s b
  ON a.state_code = b.state_code AND b.period = last_day(CAST(a.period - INTERVAL 1 MONTH AS DATE))
WHERE a.value_idx_all IS NOT NULL AND b.value_idx_all IS NOT NULL
"""

STATE_INDEX_REBASED_SQL = CURRENT_STATE_CTE + """
, b AS (SELECT state_code, value_idx_all AS base FROM s
        WHERE period = DATE '2000-01-31' AND value_idx_all IS NOT NULL)
SELECT s.state_code, s.period, 100 * s.value_idx_all / b.base AS index_2000
FROM s JOIN b USING (state_code) WHERE s.value_idx_all IS NOT NULL
"""

ROLLING_12M_MEAN_ZIP_SQL = CURRENT_ZIP_CTE + """
SELECT a.zip_code, a.period, count(b.value_idx_all) AS n_months, avg(b.value_idx_all) AS mean_12m
FROM cur a JOIN cur b
  ON a.zip_code = b.zip_code AND b.period <= a.period
 AND b.period > last_day(CAST(a.period - INTERVAL 12 MONTH AS DATE))
WHERE a.value_idx_all IS NOT NULL
GROUP BY a.zip_code, a.period
"""

ZIP_ANOMALY_MONTHS_SQL = CURRENT_ZIP_CTE + """
, ch AS (
  SELECT a.zip_code, a.period, a.value_idx_all / b.value_idx_all - 1 AS change
  FROM cur a JOIN cur b
    ON a.zip_code = b.zip_code AND b.period = last_day(CAST(a.period - INTERVAL 1 MONTH AS DATE))
  WHERE a.value_idx_all IS NOT NULL AND b.value_idx_all IS NOT NULL),
t AS (SELECT zip_code, median(abs(change)) AS typical FROM ch GROUP BY zip_code)
SELECT ch.zip_code, ch.period, ch.change, t.typical
FROM ch JOIN t USING (zip_code)
WHERE t.typical > 0 AND abs(ch.change) > 5 * t.typical
"""

ZIP_SERIES_GAPS_SQL = CURRENT_ZIP_CTE + """
SELECT zip_code, min(period) AS first_period, max(period) AS last_period,
       CAST((year(max(period)) * 12 + month(max(period))) - (year(min(period)) * 12 + month(min(period))) + 1
            AS BIGINT) AS months,
       CAST((year(max(period)) * 12 + month(max(period))) - (year(min(period)) * 12 + month(min(period))) + 1
            - count(*) AS BIGINT) AS missing
FROM cur WHERE value_idx_all IS NOT NULL GROUP BY zip_code
"""

FORWARD_FILL_ZIP_VALUES_SQL = CURRENT_ZIP_CTE + """
, v AS (SELECT zip_code, period, value_idx_all FROM cur WHERE value_idx_all IS NOT NULL),
f AS (SELECT zip_code, min(period) AS first_period,
             (2024 * 12 + 12) - (year(min(period)) * 12 + month(min(period))) AS steps
      FROM v GROUP BY zip_code),
g AS (SELECT zip_code, last_day(CAST(first_period + to_months(CAST(i AS INTEGER)) AS DATE)) AS period
      FROM (SELECT zip_code, first_period, unnest(generate_series(0, steps)) AS i FROM f))
SELECT g.zip_code, g.period, v.value_idx_all, v.period <> g.period AS filled
FROM g ASOF JOIN v ON g.zip_code = v.zip_code AND g.period >= v.period
"""

LATEST_VALUE_PER_ZIP_SQL = CURRENT_ZIP_CTE + """
, l AS (
  UNPIVOT (SELECT zip_code, period, value_idx_all, rent_median_all, list_price_median_all, sale_price_median
           FROM cur)
  ON value_idx_all, rent_median_all, list_price_median_all, sale_price_median
  INTO NAME metric VALUE value)
SELECT zip_code, metric, max(period) AS period, arg_max(value, period) AS value
FROM l GROUP BY zip_code, metric
"""

GROSS_RENT_YIELD_SQL = CURRENT_ZIP_CTE + """
SELECT zip_code, state_code, period, 12 * rent_median_all / value_idx_all AS gross_yield
FROM cur WHERE rent_median_all IS NOT NULL AND value_idx_all IS NOT NULL AND value_idx_all > 0
"""

MONTHS_OF_SUPPLY_SQL = CURRENT_ZIP_CTE + """
SELECT zip_code, state_code, period, CAST(inventory_sa AS DOUBLE) / sale_count AS months_supply
FROM cur WHERE inventory_sa IS NOT NULL AND sale_count IS NOT NULL AND sale_count > 0
"""

TOP_ZIP_GROWTH_BY_STATE_SQL = CURRENT_ZIP_CTE + """
, g AS (
  SELECT e.state_code, e.zip_code, e.value_idx_all / s.value_idx_all - 1 AS growth
  FROM cur e JOIN cur s ON e.zip_code = s.zip_code
  WHERE e.period = DATE '2024-12-31' AND s.period = DATE '2019-12-31'
    AND e.value_idx_all IS NOT NULL AND s.value_idx_all IS NOT NULL)
SELECT state_code, CAST(rnk AS INTEGER) AS rank, zip_code, growth
FROM (SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY growth DESC, zip_code) AS rnk FROM g)
WHERE rnk <= 5
"""

STATE_ROLLUP_FROM_ZIPS_SQL = CURRENT_ZIP_CTE + """
SELECT state_code, period, count(*) AS zips, median(value_idx_all) AS median_value
FROM cur WHERE value_idx_all IS NOT NULL GROUP BY state_code, period
"""

TIER_SPREAD_BY_STATE_YEAR_SQL = CURRENT_ZIP_CTE + """
SELECT state_code, CAST(year(period) AS INTEGER) AS year, count(*) AS rows,
       median(value_idx_top_tier / value_idx_bottom_tier) AS median_spread
FROM cur
WHERE value_idx_top_tier IS NOT NULL AND value_idx_bottom_tier IS NOT NULL AND value_idx_bottom_tier > 0
GROUP BY state_code, year(period)
"""

STATE_SERIES_CONSISTENCY_SQL = CURRENT_ZIP_CTE + """
, s AS (SELECT DISTINCT ON (state_code, period) * FROM state_monthly),
m AS (SELECT state_code, period, median(value_idx_all) AS zip_median
      FROM cur WHERE value_idx_all IS NOT NULL GROUP BY state_code, period)
SELECT s.state_code, s.period, s.value_idx_all AS state_value, m.zip_median,
       m.zip_median / s.value_idx_all AS ratio
FROM s JOIN m USING (state_code, period) WHERE s.value_idx_all IS NOT NULL
"""

ZIP_SERIES_LONG_SQL = CURRENT_ZIP_CTE + """
, t AS (SELECT zip_code, state_code, period,
               CAST(COLUMNS(* EXCLUDE (line_no, zip_code, state_code, period)) AS DOUBLE) FROM cur)
UNPIVOT t ON COLUMNS(* EXCLUDE (zip_code, state_code, period)) INTO NAME metric VALUE value
"""

METRIC_COVERAGE_MONTHLY_SQL = CURRENT_ZIP_CTE + """
, t AS (SELECT zip_code, period,
               CAST(COLUMNS(* EXCLUDE (line_no, zip_code, state_code, period)) AS DOUBLE) FROM cur),
l AS (UNPIVOT t ON COLUMNS(* EXCLUDE (zip_code, period)) INTO NAME metric VALUE value),
r AS (SELECT period, count(*) AS n FROM cur GROUP BY period)
SELECT metric, period, count(*) AS zips, count(*) / any_value(n) AS share
FROM l JOIN r USING (period) GROUP BY metric, period
"""

ZIP_METRIC_STATS_SQL = CURRENT_ZIP_CTE + """
, t AS (SELECT zip_code, period,
               CAST(COLUMNS(* EXCLUDE (line_no, zip_code, state_code, period)) AS DOUBLE) FROM cur),
l AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (zip_code, period)))))
SELECT metric, count(value) AS values, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM l GROUP BY metric
"""

ZIP_NULL_PROFILE_SQL = """
WITH t AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM zip_monthly),
l AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(*) AS rows, count(*) - count(v) AS nulls,
       (count(*) - count(v)) / count(*) AS null_share
FROM l GROUP BY column_name
"""

ZIP_ROWS_BY_STATE_SQL = """
WITH z AS (SELECT upper(trim(state_code)) AS state_code,
                  CASE WHEN length(zip_code) < 5 THEN lpad(zip_code, 5, '0') ELSE zip_code END AS zip_code
           FROM zip_monthly)
SELECT state_code, count(*) AS rows, count(DISTINCT zip_code) AS zips,
       count(*) / (SELECT count(*) FROM z) AS share
FROM z GROUP BY state_code
"""

APPROX_DISTINCT_ZIPS_BY_STATE_SQL = """
WITH z AS (SELECT period, upper(trim(state_code)) AS state_code,
                  CASE WHEN length(zip_code) < 5 THEN lpad(zip_code, 5, '0') ELSE zip_code END AS zip_code
           FROM zip_monthly)
SELECT state_code, period, count(*) AS rows, count(DISTINCT zip_code) AS zips_est
FROM z GROUP BY state_code, period
"""

COUNTY_NAME_NORM = ("trim(regexp_replace(lower(trim(regexp_replace({c}, '\\s+', ' ', 'g'))), "
                    "'(^|\\s)(county|parish)$', ''))")

CITY_COUNTY_MATCH_SQL = f"""
WITH c AS (SELECT {COUNTY_NAME_NORM.format(c='county_name')} AS n, state_code,
                  min(county_region_id) AS county_region_id
           FROM county_crosswalk GROUP BY 1, 2)
SELECT x.city_region_id, c.county_region_id
FROM city_crosswalk x LEFT JOIN c
  ON c.n = {COUNTY_NAME_NORM.format(c='x.county_name')} AND c.state_code = x.state_code
"""

ZIP_CITY_MEMBERSHIP_SQL = """
WITH e AS (SELECT DISTINCT city_region_id,
                  CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END AS zip_code
           FROM (SELECT city_region_id, unnest(zip_codes) AS z FROM city_crosswalk) WHERE z IS NOT NULL),
l AS (SELECT zip_code, count(*) AS cities, min(city_region_id) AS min_city_region_id FROM e GROUP BY 1),
s AS (SELECT DISTINCT CASE WHEN length(zip_code) < 5 THEN lpad(zip_code, 5, '0') ELSE zip_code END AS zip_code
      FROM zip_monthly)
SELECT coalesce(l.zip_code, s.zip_code) AS zip_code, coalesce(l.cities, 0) AS cities,
       l.min_city_region_id, s.zip_code IS NOT NULL AS in_series
FROM l FULL OUTER JOIN s ON l.zip_code = s.zip_code
"""

REGION_LINK_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT city_region_id,
         CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END AS zip_code
  FROM (SELECT city_region_id, unnest(zip_codes) AS z FROM city_crosswalk) WHERE z IS NOT NULL),
cc AS (SELECT DISTINCT a.city_region_id AS a, b.city_region_id AS b FROM e a JOIN e b USING (zip_code)),
reach(a, b) AS (
  SELECT city_region_id, city_region_id FROM city_crosswalk
  UNION SELECT reach.a, cc.b FROM reach JOIN cc ON reach.b = cc.a),
comp AS (SELECT a AS city_region_id, min(b) AS component_id FROM reach GROUP BY a),
zc AS (SELECT comp.component_id, count(DISTINCT e.zip_code) AS zips
       FROM comp JOIN e USING (city_region_id) GROUP BY 1),
cn AS (SELECT component_id, count(*) AS cities FROM comp GROUP BY 1)
SELECT comp.city_region_id, comp.component_id, cn.cities, coalesce(zc.zips, 0) AS zips
FROM comp JOIN cn USING (component_id) LEFT JOIN zc USING (component_id)
"""

ZIP_TO_COUNTY_ROLLUP_SQL = CURRENT_ZIP_CTE + f"""
, c AS (SELECT {COUNTY_NAME_NORM.format(c='county_name')} AS n, state_code,
               min(county_region_id) AS county_region_id
        FROM county_crosswalk GROUP BY 1, 2),
m AS (SELECT x.city_region_id, c.county_region_id
      FROM city_crosswalk x JOIN c
        ON c.n = {COUNTY_NAME_NORM.format(c='x.county_name')} AND c.state_code = x.state_code),
e AS (SELECT DISTINCT city_region_id,
             CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END AS zip_code
      FROM (SELECT city_region_id, unnest(zip_codes) AS z FROM city_crosswalk) WHERE z IS NOT NULL),
zc AS (SELECT DISTINCT e.zip_code, m.county_region_id FROM e JOIN m USING (city_region_id))
SELECT zc.county_region_id, cur.period, count(*) AS zips, median(cur.value_idx_all) AS median_value
FROM cur JOIN zc USING (zip_code) WHERE cur.value_idx_all IS NOT NULL
GROUP BY zc.county_region_id, cur.period
"""

CURRENT_COUNTY_CTE = """
WITH f AS (SELECT file_name, min(landed_at) AS first_landed FROM county_json_lines GROUP BY file_name),
l AS (SELECT c.*, CASE WHEN json_valid(c.line) THEN c.line END AS j
      FROM county_json_lines c JOIN f ON c.file_name = f.file_name AND c.landed_at = f.first_landed
      WHERE length(trim(c.line)) > 0 AND coalesce(CASE WHEN json_valid(c.line) THEN json_type(c.line) = 'OBJECT' END, false)),
p AS (SELECT file_name, landed_at, line_no,
             TRY_CAST(j->>'$.period' AS DATE) AS period,
             TRY_CAST(TRY_CAST(j->>'$.region_id' AS DOUBLE) AS BIGINT) AS region_id,
             j->>'$.region_name' AS region_name, j->>'$.state_code' AS state_code,
             TRY_CAST(j->>'$.value_idx_all' AS DOUBLE) AS value_idx_all,
             TRY_CAST(j->>'$.value_idx_sfr' AS DOUBLE) AS value_idx_sfr,
             TRY_CAST(j->>'$.value_idx_condo' AS DOUBLE) AS value_idx_condo,
             TRY_CAST(j->>'$.value_per_sqft' AS DOUBLE) AS value_per_sqft,
             TRY_CAST(j->>'$.list_price_median_all' AS DOUBLE) AS list_price_median_all,
             TRY_CAST(j->>'$.rent_median_all' AS DOUBLE) AS rent_median_all,
             TRY_CAST(TRY_CAST(j->>'$.inventory_sa' AS DOUBLE) AS BIGINT) AS inventory_sa,
             TRY_CAST(j->>'$.days_on_market_median' AS DOUBLE) AS days_on_market_median,
             TRY_CAST(j->>'$.pct_listings_price_cut' AS DOUBLE) AS pct_listings_price_cut,
             TRY_CAST(TRY_CAST(j->>'$.sale_count' AS DOUBLE) AS BIGINT) AS sale_count,
             TRY_CAST(j->>'$.sale_price_median' AS DOUBLE) AS sale_price_median
      FROM l),
cc AS (SELECT * FROM p WHERE period IS NOT NULL AND region_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY region_id, period ORDER BY landed_at DESC, line_no DESC, file_name DESC) = 1)
"""

COUNTY_SERIES_CURRENT_SQL = CURRENT_COUNTY_CTE + """
SELECT period, region_id, trim(regexp_replace(region_name, '\\s+', ' ', 'g')) AS region_name, state_code,
       value_idx_all, value_idx_sfr, value_idx_condo, value_per_sqft, list_price_median_all,
       rent_median_all, inventory_sa, days_on_market_median, pct_listings_price_cut, sale_count,
       sale_price_median, file_name
FROM cc
"""

METRO_MONTHLY_FROM_COUNTIES_SQL = CURRENT_COUNTY_CTE + """
, x AS (SELECT DISTINCT county_region_id, metro_region_id FROM county_crosswalk
        WHERE metro_region_id IS NOT NULL)
SELECT x.metro_region_id, cc.period, count(*) AS counties, sum(cc.sale_count) AS sales,
       median(cc.value_idx_all) AS median_value
FROM cc JOIN x ON cc.region_id = x.county_region_id
GROUP BY x.metro_region_id, cc.period
"""

COUNTY_CURRENT_VS_STATE_SQL = CURRENT_COUNTY_CTE + """
, s AS (SELECT DISTINCT ON (state_code, period) state_code, period, value_idx_all FROM state_monthly)
SELECT cc.region_id, cc.period, s.state_code, cc.value_idx_all AS county_value, s.value_idx_all AS state_value,
       cc.value_idx_all / nullif(s.value_idx_all, 0) AS ratio
FROM cc JOIN s ON upper(trim(cc.state_code)) = s.state_code AND cc.period = s.period
WHERE cc.value_idx_all IS NOT NULL AND s.value_idx_all IS NOT NULL
"""
