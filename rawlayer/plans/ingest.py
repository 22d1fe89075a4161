"""Batch ingestion jobs over a data folder: each takes ``(spark, data_dir)``.

Outputs (exported files, raw tables) go to fresh folders and a fresh
namespace under the session's shared checkpoint folder, so reruns and
concurrent runs never collide.  The functions return lazy DataFrames over
what was written, which stay readable after the call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlayer.functions.columns import pad_zip
from rawlayer.operators import convert, load, report, split
from rawlayer.session import new_namespace, new_work_dir
from rawlayer.sources.files import read_csv, read_text_lines
from rawlayer.sources.tables import read_table

ZIP_CHUNKS = 4
ZIP_TABLE = "zip_ts_bronze"
STATE_XML_TABLE = "state_ts_xml_bronze"


def export_zip_chunks(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the zip series as four round-robin chunks in file order (ascending
    ``line_no``), one headed CSV file per chunk under ``path/part_id=<k>``."""
    zips = read_table(spark, data_dir, "zip_monthly")
    split.export_chunks(zips, path, ZIP_CHUNKS, order_by=["line_no"], files_per_chunk=1)
    return read_csv(spark, path, schema=zips.schema)


def chunk_zip_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the zip series to CSV files and return each row's chunk, read back from the files."""
    path = new_work_dir(spark, "zip_chunks")
    back = export_zip_chunks(spark, data_dir, path)
    return back.select("line_no", F.col("part_id").cast("int").alias("chunk_id"))


def split_zip_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-robin chunks of the zip series ordered by period, padded zip code and line number."""
    zips = read_table(spark, data_dir, "zip_monthly").select(
        "line_no", "period", pad_zip("zip_code").alias("_zip_key"))
    out = split.split_round_robin(zips, ZIP_CHUNKS, order_by=["period", "_zip_key", "line_no"])
    return out.select("line_no", "chunk_id")


def _load_zip_chunks(spark: SparkSession, data_dir: str):
    path = new_work_dir(spark, "zip_chunks")
    zips = read_table(spark, data_dir, "zip_monthly")
    export_zip_chunks(spark, data_dir, path)
    ns = new_namespace(spark, "bronze")
    table = f"{ns}.{ZIP_TABLE}"
    parts = split.chunk_paths(spark, path, ZIP_CHUNKS)
    load.load_parts(spark, parts, table, mode="replace", schema=zips.schema,
                    comment="Raw zip-level monthly series, loaded from four chunk files")
    return table, parts, zips.schema


def load_zip_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four chunk files into the zip raw table and report rows per chunk."""
    table, _, _ = _load_zip_chunks(spark, data_dir)
    return report.part_report(spark.table(table))


def reload_zip_chunk(spark: SparkSession, data_dir: str, part_id: int = 2) -> DataFrame:
    """Reload one chunk file twice, replacing only its rows; report which parts changed load time."""
    table, parts, schema = _load_zip_chunks(spark, data_dir)
    before = {r.part_id: r.load_dt for r in spark.table(table).groupBy("part_id").agg(
        F.max("load_dt").alias("load_dt")).collect()}
    for _ in range(2):
        load.load_parts(spark, {part_id: parts[part_id]}, table, mode="replace", schema=schema)
    after = spark.table(table)
    first = spark.createDataFrame([(k, v) for k, v in before.items()], "part_id int, _first_load timestamp")
    rep = report.part_report(after).drop("zips")
    loads = after.groupBy("part_id").agg(F.max("load_dt").alias("_load"))
    out = rep.join(loads, "part_id").join(F.broadcast(first), "part_id", "left")
    return out.select("part_id", "rows", "key_sum",
                      (F.col("_load") != F.col("_first_load")).alias("reloaded"))


def preview_zip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rows of the zip raw table, in no particular order."""
    table, _, _ = _load_zip_chunks(spark, data_dir)
    return report.preview(spark.table(table).select(
        "line_no", "period", "zip_code", "state_code", "value_idx_all", "part_id"), 20)


def convert_city_to_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """City series to JSON Lines, read back and reconciled with the source."""
    city = read_table(spark, data_dir, "city_monthly")
    path = new_work_dir(spark, "city_jsonl")
    convert.table_to_jsonl(city, path)
    return convert.reconcile(city, convert.parsed_objects(spark, path), count_nulls=True)


def _state_xml(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    state = read_table(spark, data_dir, "state_monthly")
    path = new_work_dir(spark, "state_xml")
    convert.table_to_xml(state, path)
    return path, state


def convert_state_to_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """State series as XML lines written to text files; the lines read back."""
    path, state = _state_xml(spark, data_dir)
    lines = convert.read_lines(spark, path)
    rec = convert.reconcile(state, lines).first()
    if not rec.matches:
        raise RuntimeError(f"XML line count {rec.output_rows} differs from {rec.source_rows} source rows")
    return lines


def ingest_state_xml_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each state XML line unparsed in the state raw table; copies per line."""
    path, _ = _state_xml(spark, data_dir)
    ns = new_namespace(spark, "bronze")
    table = f"{ns}.{STATE_XML_TABLE}"
    load.ingest_lines(spark, path, table, column="xml", mode="replace",
                      comment="Raw state-level series as unparsed XML lines")
    return spark.table(table).groupBy("xml").agg(F.count(F.lit(1)).alias("copies"))


def parse_state_xml_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """State XML lines parsed back into the typed state series."""
    path, state = _state_xml(spark, data_dir)
    return convert.parse_xml_lines(read_text_lines(spark, path).withColumnRenamed("value", "xml"),
                                   state.schema)


# Expected-result SQL (DuckDB dialect) for the chunk assignments and per-part reports.

ZIP_KEY = "CASE WHEN length(zip_code) < 5 THEN lpad(zip_code, 5, '0') ELSE zip_code END"

SPLIT_ZIP_BY_KEY_SQL = f"""
SELECT line_no,
       CAST((row_number() OVER (ORDER BY period, {ZIP_KEY}, line_no) - 1) % 4 + 1 AS INTEGER) AS chunk_id
FROM zip_monthly
"""

CHUNK_ZIP_FILE_SQL = """
SELECT line_no, CAST((row_number() OVER (ORDER BY line_no) - 1) % 4 + 1 AS INTEGER) AS chunk_id
FROM zip_monthly
"""

LOAD_ZIP_CHUNKS_SQL = """
WITH c AS (SELECT line_no, zip_code,
                  CAST((row_number() OVER (ORDER BY line_no) - 1) % 4 + 1 AS INTEGER) AS part_id
           FROM zip_monthly)
SELECT part_id, count(*) AS rows, CAST(sum(line_no) AS DECIMAL(38,0)) AS key_sum,
       count(DISTINCT zip_code) AS zips
FROM c GROUP BY part_id
"""

RELOAD_ZIP_CHUNK_SQL = """
WITH c AS (SELECT line_no, CAST((row_number() OVER (ORDER BY line_no) - 1) % 4 + 1 AS INTEGER) AS part_id
           FROM zip_monthly)
SELECT part_id, count(*) AS rows, CAST(sum(line_no) AS DECIMAL(38,0)) AS key_sum, part_id = 2 AS reloaded
FROM c GROUP BY part_id
"""

# Columns of the state series in table order, with how each is rendered as XML text.
STATE_XML_COLUMNS = [
    ("period", "date"), ("state_code", "text"), ("state_name", "text"), ("value_idx_all", "number"),
    ("value_idx_sfr", "number"), ("value_idx_condo", "number"), ("value_idx_top_tier", "number"),
    ("value_idx_bottom_tier", "number"), ("value_per_sqft", "number"), ("list_price_median_all", "number"),
    ("rent_median_all", "number"), ("inventory_sa", "number"), ("days_on_market_median", "number"),
    ("sale_count", "number"), ("sale_price_median", "number"), ("pct_homes_value_up", "number"),
]


def _xml_cell_sql(name: str, kind: str) -> str:
    if kind == "text":
        value = (f"replace(replace(replace(replace(replace({name}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
                 f"chr(10), '&#10;'), chr(13), '&#13;')")
    elif kind == "date":
        value = f"strftime({name}, '%Y-%m-%d')"
    else:
        value = f"CAST({name} AS VARCHAR)"
    return f"'<{name}>' || coalesce({value}, '') || '</{name}>'"


STATE_XML_CTE = ("WITH x AS (SELECT '<row>' || "
                 + " || ".join(_xml_cell_sql(n, k) for n, k in STATE_XML_COLUMNS)
                 + " || '</row>' AS xml FROM state_monthly)\n")

CONVERT_STATE_TO_XML_SQL = STATE_XML_CTE + "SELECT xml FROM x"

INGEST_STATE_XML_LINES_SQL = STATE_XML_CTE + "SELECT xml, count(*) AS copies FROM x GROUP BY xml"

PARSE_STATE_XML_LINES_SQL = "SELECT * FROM state_monthly"

CONVERT_CITY_TO_JSONL_SQL = """
WITH t AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM city_monthly),
cells AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*))))
SELECT (SELECT count(*) FROM city_monthly) AS source_rows, (SELECT count(*) FROM city_monthly) AS output_rows,
       true AS matches, (SELECT count(*) FROM cells WHERE v IS NULL) AS omitted_fields
"""
