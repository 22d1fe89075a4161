"""Data-quality jobs over the delivered and landed tables: each takes ``(spark, data_dir)``.

They check headers, catalogs and dictionaries against what was delivered,
count repeats, set aside broken lines and describe late or re-sent files.
All of them are partial aggregates or joins of small summaries; none gathers
a table's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rawlayer.functions.columns import is_blank, strip_cr
from rawlayer.operators import current, tables
from rawlayer.session import new_namespace
from rawlayer.sources import landed
from rawlayer.sources.tables import read_table

METRIC_LIST_DOC = "all_available_metrics.json"
FIELDS_PER_LEVEL_DOC = "fields_per_level.json"


def _names_frame(spark: SparkSession, names: list[str], source: str) -> DataFrame:
    """A small frame of column names taken from a table's schema."""
    return spark.createDataFrame([(n, source) for n in names], "name string, source string")


def _doc(spark: SparkSession, data_dir: str, doc_name: str) -> DataFrame:
    docs = read_table(spark, data_dir, "metadata_docs")
    return docs.where(F.col("doc_name") == doc_name).select("doc_text")


def _county_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = landed.first_landings(read_table(spark, data_dir, "county_json_lines"))
    return landed.parse_county_lines(lines).where(F.col("obj").isNotNull())


def delivered_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, source) of every metric each source delivers."""
    zips = read_table(spark, data_dir, "zip_monthly")
    city = read_table(spark, data_dir, "city_monthly")
    state = read_table(spark, data_dir, "state_monthly")
    frames = [
        _names_frame(spark, current.metric_columns(zips, "state_code"), "zip"),
        _names_frame(spark, current.metric_columns(city, "state_code"), "city"),
        _names_frame(spark, current.metric_columns(state, "state_name"), "state"),
    ]
    headers = (read_table(spark, data_dir, "neighborhood_csv_lines").where(F.col("line_no") == 1)
               .select(strip_cr("line").alias("h")).distinct())
    fields = headers.select(F.posexplode(F.split("h", ",")).alias("pos", "name"),
                            F.array_position(F.split("h", ","), "state_code").alias("sc"))
    frames.append(fields.where((F.col("sc") > 0) & (F.col("pos") + 1 > F.col("sc")))
                  .select("name", F.lit("neighborhood").alias("source")))
    keys = _county_objects(spark, data_dir).select(F.explode(F.map_keys("obj")).alias("name"))
    frames.append(keys.where(~F.col("name").isin(*landed.COUNTY_ID_FIELDS))
                  .select("name", F.lit("county").alias("source")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def validate_metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published metric list against the metrics each source delivers."""
    listed = _doc(spark, data_dir, METRIC_LIST_DOC).select(
        F.explode(F.from_json("doc_text", "array<string>")).alias("name"))
    listed = listed.groupBy("name").agg(F.count(F.lit(1)).alias("listed_times"))
    delivered = delivered_metrics(spark, data_dir).groupBy("name").agg(
        F.count_distinct("source").alias("sources"))
    j = listed.join(delivered, "name", "full_outer")
    return j.select("name", F.coalesce("listed_times", F.lit(0)).cast("bigint").alias("listed_times"),
                    F.coalesce("sources", F.lit(0)).cast("bigint").alias("sources"))


def validate_fields_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields each level is declared to carry against the fields its source delivers."""
    declared = _doc(spark, data_dir, FIELDS_PER_LEVEL_DOC).select(
        F.explode(F.from_json("doc_text", "map<string,array<string>>")).alias("level", "fields"))
    declared = declared.select("level", F.explode("fields").alias("field")).distinct() \
        .withColumn("declared", F.lit(True))
    delivered = delivered_metrics(spark, data_dir).select(
        F.col("source").alias("level"), F.col("name").alias("field")).withColumn("delivered", F.lit(True))
    j = declared.join(delivered, ["level", "field"], "full_outer")
    return j.select("level", "field", F.coalesce("declared", F.lit(False)).alias("declared"),
                    F.coalesce("delivered", F.lit(False)).alias("delivered"))


def _repeat_counts(name: str, rows: DataFrame) -> DataFrame:
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated"))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeats of every delivered source."""
    t = lambda n: read_table(spark, data_dir, n)
    county = landed.first_landings(t("county_json_lines"))
    sources = {
        "zip_monthly": t("zip_monthly").drop("line_no"),
        "city_monthly": t("city_monthly"),
        "state_monthly": t("state_monthly"),
        "county_crosswalk": t("county_crosswalk"),
        "field_dictionary": t("field_dictionary"),
        "county_json_lines": county.where(~is_blank(F.col("line"))).select("line"),
        "neighborhood_csv_lines": landed.neighborhood_data_lines(t("neighborhood_csv_lines")).select("line"),
    }
    frames = [_repeat_counts(n, df) for n, df in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip series columns the data dictionary defines, and entries matching no column."""
    zips = read_table(spark, data_dir, "zip_monthly")
    cols = _names_frame(spark, zips.columns, "table").select("name", F.lit(True).alias("in_table"))
    d = read_table(spark, data_dir, "field_dictionary").select(
        F.regexp_replace("field_name", r"^\s+|\s+$", "").alias("name"),
        (F.col("definition").isNotNull() & ~is_blank(F.col("definition"))).alias("_def"))
    entries = d.groupBy("name").agg(F.count(F.lit(1)).alias("entries"), F.bool_or("_def").alias("defined"))
    j = cols.join(entries, "name", "full_outer")
    return j.select("name", F.coalesce("in_table", F.lit(False)).alias("in_table"),
                    F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
                    F.coalesce("defined", F.lit(False)).alias("defined"))


def check_neighborhood_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check, data line count and CRLF line ends of every landed neighborhood file."""
    lines = read_table(spark, data_dir, "neighborhood_csv_lines")
    header_ok = (F.col("line_no") == 1) & (strip_cr("line") == F.lit(landed.NEIGHBORHOOD_HEADER))
    return lines.groupBy("folder", "file_name").agg(
        F.bool_or(header_ok).alias("header_ok"),
        F.sum((F.col("line_no") > 1).cast("bigint")).alias("data_lines"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"))


def broken_county_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank county lines of first landings that are not one JSON object."""
    lines = landed.first_landings(read_table(spark, data_dir, "county_json_lines"))
    return landed.parse_county_lines(lines).where(F.col("obj").isNull()).select("file_name", "line_no", "line")


def quarantine_county_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write broken county lines to a quarantine table and return it."""
    ns = new_namespace(spark, "quarantine")
    table = f"{ns}.county_json_quarantine"
    tables.replace(broken_county_lines(spark, data_dir), table,
                   comment="County JSON lines that are not valid JSON objects")
    return spark.table(table)


def county_json_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undocumented keys in county JSON lines: how often, in how many files, over which months."""
    objs = _county_objects(spark, data_dir)
    keys = objs.select("file_name", F.explode(F.map_keys("obj")).alias("key"),
                       F.col("obj")["period"].try_cast("date").alias("period"))
    keys = keys.where(~F.col("key").isin(*landed.COUNTY_FIELDS))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("lines"),
                                   F.count_distinct("file_name").alias("files"),
                                   F.min("period").alias("first_period"),
                                   F.max("period").alias("last_period"))


def ignored_rewrites_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths landed again after their first landing, whose later lines a stream ignores."""
    lines = read_table(spark, data_dir, "county_json_lines")
    per_landing = lines.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("_lines"))
    per_file = per_landing.groupBy("file_name").agg(
        F.min("landed_at").alias("first_landed"), F.count(F.lit(1)).alias("landings"),
        F.sum("_lines").alias("_all"), F.min_by("_lines", "landed_at").alias("_first"))
    return per_file.where(F.col("landings") > 1).select(
        "file_name", "first_landed", "landings", (F.col("_all") - F.col("_first")).alias("ignored_lines"))


def late_county_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """County files that land after files covering later months.

    The per-file summary (one row per file) is ordered by landing time in a
    single window; its size is the number of files, not of lines.
    """
    objs = _county_objects(spark, data_dir).select(
        "file_name", "landed_at", F.col("obj")["period"].try_cast("date").alias("period"))
    per_file = objs.where(F.col("period").isNotNull()).groupBy("file_name", "landed_at").agg(
        F.max("period").alias("max_period"))
    order = F.unix_micros(F.col("landed_at").cast("timestamp"))
    w = Window.orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    out = per_file.withColumn("prior_max_period", F.max("max_period").over(w))
    return out.select("file_name", "landed_at", "max_period", "prior_max_period",
                      F.coalesce(F.col("max_period") < F.col("prior_max_period"), F.lit(False)).alias("late"))


# Expected-result SQL (DuckDB dialect) for the jobs above.

FIRST_LANDINGS_CTE = """
WITH f AS (SELECT file_name, min(landed_at) AS first_landed FROM county_json_lines GROUP BY file_name),
fl AS (SELECT c.* FROM county_json_lines c JOIN f ON c.file_name = f.file_name AND c.landed_at = f.first_landed)
"""

QUARANTINE_COUNTY_JSON_LINES_SQL = FIRST_LANDINGS_CTE + """
SELECT file_name, line_no, line FROM fl
WHERE length(trim(line, ' \t\n\r')) > 0 AND NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)
"""

CHECK_NEIGHBORHOOD_HEADERS_SQL = f"""
SELECT folder, file_name,
       bool_or(line_no = 1 AND regexp_replace(line, '\\r$', '') = '{landed.NEIGHBORHOOD_HEADER}') AS header_ok,
       sum(CASE WHEN line_no > 1 THEN 1 ELSE 0 END) AS data_lines,
       bool_and(suffix(line, chr(13))) AS crlf
FROM neighborhood_csv_lines GROUP BY folder, file_name
"""

IGNORED_REWRITES_REPORT_SQL = """
WITH l AS (SELECT file_name, landed_at, count(*) AS n FROM county_json_lines GROUP BY 1, 2)
SELECT file_name, min(landed_at) AS first_landed, count(*) AS landings,
       sum(n) - arg_min(n, landed_at) AS ignored_lines
FROM l GROUP BY file_name HAVING count(*) > 1
"""

DICTIONARY_COVERAGE_SQL = """
WITH c AS (SELECT column_name AS name FROM (DESCRIBE zip_monthly)),
d AS (SELECT regexp_replace(field_name, '^\\s+|\\s+$', '', 'g') AS name,
             definition IS NOT NULL AND length(trim(definition, ' \t\n\r')) > 0 AS def
      FROM field_dictionary),
e AS (SELECT name, count(*) AS entries, bool_or(def) AS defined FROM d GROUP BY name)
SELECT coalesce(c.name, e.name) AS name, c.name IS NOT NULL AS in_table,
       coalesce(e.entries, 0) AS entries, coalesce(e.defined, false) AS defined
FROM c FULL OUTER JOIN e ON c.name = e.name
"""

COUNTY_JSON_UNKNOWN_KEYS_SQL = FIRST_LANDINGS_CTE + """
, o AS (SELECT file_name, line FROM fl
        WHERE length(trim(line, ' \t\n\r')) > 0 AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)),
k AS (SELECT file_name, unnest(json_keys(line)) AS key, TRY_CAST(line->>'$.period' AS DATE) AS period FROM o)
SELECT key, count(*) AS lines, count(DISTINCT file_name) AS files, min(period) AS first_period,
       max(period) AS last_period
FROM k
WHERE key NOT IN ('period', 'region_id', 'region_name', 'state_code', 'value_idx_all', 'value_idx_sfr',
                  'value_idx_condo', 'value_per_sqft', 'list_price_median_all', 'rent_median_all',
                  'inventory_sa', 'days_on_market_median', 'pct_listings_price_cut', 'sale_count',
                  'sale_price_median')
GROUP BY key
"""

LATE_COUNTY_FILES_SQL = FIRST_LANDINGS_CTE + """
, o AS (SELECT file_name, landed_at,
               TRY_CAST(CASE WHEN json_valid(line) THEN line->>'$.period' END AS DATE) AS period FROM fl
        WHERE length(trim(line, ' \t\n\r')) > 0 AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)),
p AS (SELECT file_name, landed_at, max(period) AS max_period FROM o WHERE period IS NOT NULL GROUP BY 1, 2)
SELECT a.file_name, a.landed_at, a.max_period,
       (SELECT max(b.max_period) FROM p b WHERE b.landed_at < a.landed_at) AS prior_max_period,
       coalesce(a.max_period < (SELECT max(b.max_period) FROM p b WHERE b.landed_at < a.landed_at), false) AS late
FROM p a
"""

DUPLICATE_ROW_REPORT_SQL = FIRST_LANDINGS_CTE + """
, s AS (
  SELECT 'zip_monthly' AS table_name, count(*) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM zip_monthly)) AS distinct_rows
  FROM zip_monthly
  UNION ALL SELECT 'city_monthly', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM city_monthly))
  FROM city_monthly
  UNION ALL SELECT 'state_monthly', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM state_monthly))
  FROM state_monthly
  UNION ALL SELECT 'county_crosswalk', count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM county_crosswalk)) FROM county_crosswalk
  UNION ALL SELECT 'field_dictionary', count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM field_dictionary)) FROM field_dictionary
  UNION ALL SELECT 'county_json_lines', count(*), count(DISTINCT line)
  FROM fl WHERE length(trim(line, ' \t\n\r')) > 0
  UNION ALL SELECT 'neighborhood_csv_lines', count(*), count(DISTINCT regexp_replace(line, '\\r$', ''))
  FROM neighborhood_csv_lines WHERE line_no > 1)
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM s
"""

DELIVERED_METRICS_CTE = FIRST_LANDINGS_CTE + """
, cols AS (SELECT table_name, column_name, ordinal_position FROM information_schema.columns),
after_col AS (
  SELECT c.table_name, c.column_name FROM cols c
  JOIN cols a ON a.table_name = c.table_name
   AND ((c.table_name IN ('zip_monthly', 'city_monthly') AND a.column_name = 'state_code')
     OR (c.table_name = 'state_monthly' AND a.column_name = 'state_name'))
  WHERE c.ordinal_position > a.ordinal_position),
hdr AS (SELECT DISTINCT string_split(regexp_replace(line, '\\r$', ''), ',') AS fields
        FROM neighborhood_csv_lines WHERE line_no = 1),
o AS (SELECT line FROM fl
      WHERE length(trim(line, ' \t\n\r')) > 0
        AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)),
d AS (
  SELECT DISTINCT name, source FROM (
    SELECT column_name AS name, CASE table_name WHEN 'zip_monthly' THEN 'zip' WHEN 'city_monthly' THEN 'city'
                                ELSE 'state' END AS source FROM after_col
    UNION ALL SELECT unnest(fields[list_position(fields, 'state_code') + 1:]), 'neighborhood' FROM hdr
    UNION ALL SELECT k, 'county' FROM (SELECT unnest(json_keys(line)) AS k FROM o)
      WHERE k NOT IN ('period', 'region_id', 'region_name', 'state_code')))
"""

VALIDATE_METRIC_CATALOG_SQL = DELIVERED_METRICS_CTE + """
, listed AS (SELECT unnest(from_json(doc_text, '["VARCHAR"]')) AS name
             FROM metadata_docs WHERE doc_name = 'all_available_metrics.json'),
lc AS (SELECT name, count(*) AS listed_times FROM listed GROUP BY name),
dc AS (SELECT name, count(DISTINCT source) AS sources FROM d GROUP BY name)
SELECT coalesce(lc.name, dc.name) AS name, coalesce(lc.listed_times, 0) AS listed_times,
       coalesce(dc.sources, 0) AS sources
FROM lc FULL OUTER JOIN dc ON lc.name = dc.name
"""

VALIDATE_FIELDS_PER_LEVEL_SQL = DELIVERED_METRICS_CTE + """
, k AS (SELECT doc_text, unnest(json_keys(doc_text)) AS level
        FROM metadata_docs WHERE doc_name = 'fields_per_level.json'),
decl AS (SELECT DISTINCT level, field FROM (
           SELECT level, unnest(from_json(json_extract(doc_text, '$."' || level || '"'), '["VARCHAR"]')) AS field
           FROM k))
SELECT coalesce(decl.level, d.source) AS level, coalesce(decl.field, d.name) AS field,
       decl.level IS NOT NULL AS declared, d.source IS NOT NULL AS delivered
FROM decl FULL OUTER JOIN d ON decl.level = d.source AND decl.field = d.name
"""
