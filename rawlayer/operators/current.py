"""Current series: one row per region and month, later deliveries winning.

The raw tables keep every delivered line, repeats and restatements included.
These builders reduce them to the current value of each (region, month), the
input of every downstream check and rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlayer.functions.columns import collapse_spaces, is_blank, norm_state, pad_zip, spread_for_parsing, with_once
from rawlayer.sources import landed


def metric_columns(df: DataFrame, after: str = "state_code") -> list[str]:
    """Columns after ``after`` in table order: the metrics of a series file."""
    names = df.columns
    return names[names.index(after) + 1:]


def normalize_zip_keys(zip_rows: DataFrame) -> DataFrame:
    """Pad damaged zip codes to five characters and clean state codes."""
    return zip_rows.withColumns({"zip_code": pad_zip("zip_code"),
                                 "state_code": norm_state("state_code")})


def current_zip_rows(zip_rows: DataFrame) -> DataFrame:
    """One row per (zip_code, period): the line with the greatest ``line_no``.

    Exact repeats collapse and late restatements replace the earlier line.  The
    per-key top-1 is planned as a partial limit before the shuffle, so a key
    repeated many times is reduced map-side.  After this step a zip holds at
    most one row per month, which bounds every per-zip window downstream.
    """
    norm = normalize_zip_keys(zip_rows)
    return landed.latest_per_key(norm, ["zip_code", "period"], [F.col("line_no").desc()])


def county_observations(county_lines: DataFrame) -> DataFrame:
    """Every figure delivered for a county and month: the lines of first landings
    that parse as JSON objects with a period and region id, typed, with
    ``file_name``, ``landed_at`` and ``line_no``."""
    parsed = landed.parse_county_lines(landed.first_landings(county_lines))
    typed = parsed.where(F.col("obj").isNotNull()).select(
        "file_name", "landed_at", "line_no", *landed.county_payload(F.col("obj")))
    return typed.where(F.col("period").isNotNull() & F.col("region_id").isNotNull())


def current_county_rows(county_lines: DataFrame) -> DataFrame:
    """Current county series from landed JSON lines: per (region_id, period) the
    observation of the latest landed file, then the greatest line number, then
    the greatest file name."""
    picked = landed.latest_per_key(
        county_observations(county_lines), ["region_id", "period"],
        [F.col("landed_at").desc(), F.col("line_no").desc(), F.col("file_name").desc()])
    return picked.select(
        "period", "region_id", collapse_spaces("region_name").alias("region_name"), "state_code",
        *[m for m, _ in landed.COUNTY_METRICS], "file_name")


def neighborhood_observations(neighborhood_lines: DataFrame, keep=("landed_at", "line_no")) -> DataFrame:
    """Every figure delivered for a neighborhood and month: typed data lines with a
    region id and period, and the ``keep`` columns of their lines.  Blank lines
    don't count; a value that does not fit its column is an error."""
    lines = landed.neighborhood_data_lines(neighborhood_lines).where(~is_blank("line"))
    data = spread_for_parsing(lines.select(*keep, "line"))
    parsed = with_once(data, r=landed.parse_neighborhood_line(F.col("line"))).select(*keep, "r.*")
    return parsed.where(F.col("region_id").isNotNull() & F.col("period").isNotNull())


def current_neighborhood_rows(neighborhood_lines: DataFrame) -> DataFrame:
    """Typed current neighborhood series from landed CSV lines: per
    (region_id, period) the line of the latest landed file, then the greatest
    line number; repeated lines and re-sent files collapse."""
    picked = landed.latest_per_key(neighborhood_observations(neighborhood_lines), ["region_id", "period"],
                                   [F.col("landed_at").desc(), F.col("line_no").desc()])
    return picked.select(*landed.NEIGHBORHOOD_COLUMNS)


def current_state_rows(state_rows: DataFrame) -> DataFrame:
    """State series with repeated (state_code, period) rows counted once; such
    rows are exact copies, so any one is kept (reduced map-side)."""
    return state_rows.dropDuplicates(["state_code", "period"])
