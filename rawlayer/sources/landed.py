"""Landed-line tables: files kept as one row per line with where and when they landed.

A landed-lines table has ``file_name`` (path relative to the landing root),
``landed_at``, ``line_no`` (1-based) and ``line``; CSV landings also carry
``folder``.  The helpers here pick the landing a file stream would consume
and parse county JSON lines and neighborhood CSV lines with the same parsers
the streams use, so batch rebuilds and streams agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawlayer.functions.columns import is_blank, strip_cr, with_once

# Largest per-path table that is broadcast (one row per landed file).
BROADCAST_PATHS = 1_000_000

# Identity fields of a county JSON line, in documented order.
COUNTY_ID_FIELDS = ["period", "region_id", "region_name", "state_code"]
# The eleven documented county metrics and their types.
COUNTY_METRICS = [
    ("value_idx_all", "double"), ("value_idx_sfr", "double"), ("value_idx_condo", "double"),
    ("value_per_sqft", "double"), ("list_price_median_all", "double"),
    ("rent_median_all", "double"), ("inventory_sa", "bigint"),
    ("days_on_market_median", "double"), ("pct_listings_price_cut", "double"),
    ("sale_count", "bigint"), ("sale_price_median", "double"),
]
COUNTY_FIELDS = COUNTY_ID_FIELDS + [m for m, _ in COUNTY_METRICS]

# Header of a neighborhood CSV file, and the type of each column.
NEIGHBORHOOD_HEADER = (
    "period,region_id,region_name,city,county,state_code,value_idx_all,value_idx_sfr,"
    "value_idx_condo,value_per_sqft,rent_median_all,rent_per_sqft_all,list_price_median_all,"
    "inventory_sa,days_on_market_median,sale_count")
NEIGHBORHOOD_TYPES = {
    "period": "date", "region_id": "bigint", "region_name": "string", "city": "string",
    "county": "string", "state_code": "string", "inventory_sa": "bigint", "sale_count": "bigint",
}
NEIGHBORHOOD_COLUMNS = NEIGHBORHOOD_HEADER.split(",")
NEIGHBORHOOD_SCHEMA = ", ".join(
    f"{c} {NEIGHBORHOOD_TYPES.get(c, 'double')}" for c in NEIGHBORHOOD_COLUMNS)

# CSV options for RFC 4180 text: doubled quotes inside quoted fields, values kept exactly.
# A value that does not fit its column fails the read, as it does in the file streams.
CSV_READ_OPTIONS = {
    "header": "false", "quote": '"', "escape": '"', "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def first_landings(lines: DataFrame, path_cols=("file_name",)) -> DataFrame:
    """Lines of the first landing of every path: a path consumed once is not
    read again when it lands a second time.

    The earliest ``landed_at`` per path is found with a small aggregate (one
    row per path) and broadcast back when its measured size allows, so the
    lines are never shuffled by path and a very large file is no hot key.
    """
    path_cols = list(path_cols)
    first = lines.groupBy(*path_cols).agg(F.min("landed_at").alias("_first_landed"))
    if first.count() <= BROADCAST_PATHS:
        first = F.broadcast(first)
    return (lines.join(first, on=path_cols, how="inner")
            .where(F.col("landed_at") == F.col("_first_landed"))
            .drop("_first_landed"))


def json_object(line: Column) -> Column:
    """Parse a line as one JSON object into ``map<string,string>``; null when the
    line is not exactly one.  Values keep their JSON text (numbers as written).

    The parser ignores what follows a complete value.  So the line is read as the
    first of two elements of an array, and the second, which no line can foresee,
    must be found right behind it."""
    end = F.xxhash64(line).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), line, F.lit(',{"end":"'), end, F.lit('"}]')), "array<map<string,string>>",
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = F.filter(F.array(parsed), lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))["end"] == end))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def typed_text(text: Column, dtype: str) -> Column:
    """Text to ``dtype`` (null when it does not convert); integers may be written as decimals."""
    if dtype == "bigint":
        return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))
    return text.try_cast(dtype)


def county_payload(obj: Column) -> list[Column]:
    """Typed documented fields of a parsed county object; quoted numbers count as numbers."""
    cols = [typed_text(obj["period"], "date").alias("period"),
            typed_text(obj["region_id"], "bigint").alias("region_id"),
            obj["region_name"].alias("region_name"),
            obj["state_code"].alias("state_code")]
    cols += [typed_text(obj[m], t).alias(m) for m, t in COUNTY_METRICS]
    return cols


def parse_county_lines(lines: DataFrame, keep=("file_name", "landed_at", "line_no")) -> DataFrame:
    """Non-blank county lines with ``obj``: the parsed map, null when the line
    is not exactly one JSON object.  Each line is parsed once."""
    rows = lines.where(~is_blank(F.col("line"))).select(*keep, "line")
    return with_once(rows, obj=json_object(F.col("line")))


def neighborhood_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after the header) with the trailing carriage return removed."""
    return lines.where(F.col("line_no") > 1).withColumn("line", strip_cr(F.col("line")))


def parse_neighborhood_line(line: Column) -> Column:
    """Parse one CSV data line into the typed neighborhood struct."""
    return F.from_csv(line, NEIGHBORHOOD_SCHEMA, CSV_READ_OPTIONS)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (e.g. latest landing, then
    greatest line number).  Catalyst plans a partial per-key limit before the
    shuffle, so repeated copies are dropped map-side."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
