"""Market tables over all region levels, built from the differently delivered sources.

Each level arrives in its own form: zips, cities and states as typed files,
counties as landed JSON lines, neighborhoods as landed CSV lines.  The tables
here give them one schema and one key, (``level``, ``region_key``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawlayer.functions.columns import month_index, norm_state
from rawlayer.operators import tables
from rawlayer.operators.current import (county_observations, current_county_rows, current_neighborhood_rows, metric_columns,
                                        neighborhood_observations, normalize_zip_keys)
from rawlayer.operators.regions import city_county_match, neighborhood_cities, zip_city_membership
from rawlayer.session import checkpoint_root
from rawlayer.sources.landed import COUNTY_METRICS

KEYS = ["level", "region_key", "period"]


def revision_history(observations: DataFrame) -> DataFrame:
    """Versions of each county's monthly figures with their time spans.

    ``observations`` are those of :func:`rawlayer.operators.current.county_observations`.
    Per county and month, every landing time is one delivery: its line with the
    greatest number, then the greatest file name.  A delivery whose figures equal
    those before it starts no version; two missing figures are equal.  A version
    is valid from its landing until the next one's; the last has no end.

    All steps use one order within a county and month, so rows are shuffled once.
    """
    metrics = [m for m, _ in COUNTY_METRICS]
    keys = ["region_id", "period"]
    lines = Window.partitionBy(*keys).orderBy("landed_at", "line_no", "file_name")
    deliveries = observations.withColumn("_next", F.lead("landed_at").over(lines)).where(
        F.col("_next").isNull() | (F.col("_next") != F.col("landed_at")))
    order = Window.partitionBy(*keys).orderBy("landed_at")
    figures = F.struct(*metrics)
    before = F.lag(figures).over(order)
    changed = deliveries.withColumn("_changed", before.isNull() | ~before.eqNullSafe(figures)).where("_changed")
    return changed.select(*keys, F.row_number().over(order).alias("version"), F.col("landed_at").alias("valid_from"),
                          F.lead("landed_at").over(order).alias("valid_to"), "file_name", *metrics)


def as_known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The figures that were the latest known at ``moment``: one row at most per county and month."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def series_level(name: str, rows: DataFrame, key: str, region_name: str | None, metrics: list[str]) -> DataFrame:
    """The rows of one level under the common key, with those of ``metrics`` that it has."""
    label = F.col(region_name) if region_name else F.lit(None).cast("string")
    return rows.select(F.lit(name).alias("level"), F.col(key).cast("string").alias("region_key"),
                       label.alias("region_name"), "state_code", "period", *[m for m in metrics if m in rows.columns])


def all_levels(zips: DataFrame, neighborhoods: DataFrame, cities: DataFrame, counties: DataFrame,
               states: DataFrame) -> DataFrame:
    """One series table of all levels: ``level``, ``region_key``, ``region_name``,
    ``state_code``, ``period`` and every metric of the zip series, null where a
    level has none of that name.  The inputs are current series; repeated rows of
    cities and states count once."""
    metrics = metric_columns(zips)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        series_level("zip", zips, "zip_code", None, metrics),
        series_level("neighborhood", neighborhoods, "region_id", "region_name", metrics),
        series_level("city", cities.dropDuplicates(["city_key", "period"]), "city_key", "city_name", metrics),
        series_level("county", counties, "region_id", "region_name", metrics),
        series_level("state", states.dropDuplicates(["state_code", "period"]), "state_code", "state_name", metrics)])


def merge_into_series(fresh: DataFrame, table: str, changes: str) -> None:
    """Bring a series table, partitioned by ``period``, up to date with newer rows.

    Rows that are new or differ in any column are written to the table ``changes``
    first: their key, ``change`` (``insert`` or ``update``), ``old_value`` and
    ``new_value`` of the home value index, and the whole row in ``now``.  Then only the
    months they touch are rewritten.  After a crash the same call may be repeated.
    """
    spark = fresh.sparkSession
    others = [c for c in spark.table(table).columns if c not in KEYS]
    rows = lambda df, name: df.select(*KEYS, F.struct(*others).alias(name))
    found = rows(fresh, "now").join(rows(spark.table(table), "_was"), KEYS, "left").where(~F.col("now").eqNullSafe(F.col("_was")))
    tables.replace(found.select(*KEYS, F.when(F.col("_was").isNull(), "insert").otherwise("update").alias("change"),
                                F.col("_was.value_idx_all").alias("old_value"), F.col("now.value_idx_all").alias("new_value"),
                                "now"), changes, comment="Region-months that the last refresh added or changed")
    changed = spark.table(changes)
    months = [r.period for r in changed.select("period").distinct().collect()]
    if months:
        checkpoint_root(spark)
        kept = spark.table(table).where(F.col("period").isin(months)).join(changed, KEYS, "left_anti")
        tables.replace_partitions(kept.unionByName(changed.select(*KEYS, "now.*")).checkpoint(), table)


def refresh_series(county_lines: DataFrame, neighborhood_lines: DataFrame, table: str, changes: str, consumed: str) -> None:
    """Merge newly landed county and neighborhood files into the series of all levels.

    The lines must have landed after those already in ``table``.  ``consumed`` is a
    table of the county ``file_name``s read so far: one that lands again is ignored.
    """
    spark = county_lines.sparkSession
    new = county_lines.join(spark.table(consumed), "file_name", "left_anti")
    metrics = [c for c in spark.table(table).columns if c not in (*KEYS, "region_name", "state_code")]
    fresh = series_level("county", current_county_rows(new), "region_id", "region_name", metrics).unionByName(
        series_level("neighborhood", current_neighborhood_rows(neighborhood_lines), "region_id", "region_name", metrics),
        allowMissingColumns=True)
    types = {f.name: f.dataType for f in spark.table(table).schema}
    merge_into_series(fresh.withColumns({m: F.lit(None).cast(types[m]) for m in metrics if m not in fresh.columns}), table, changes)
    tables.append(new.select("file_name").distinct(), consumed)


def lineage(zip_rows: DataFrame, neighborhood_lines: DataFrame, city_rows: DataFrame, county_lines: DataFrame,
            state_rows: DataFrame) -> DataFrame:
    """Where every row of :func:`all_levels` comes from, given the sources as delivered.

    Per level, region and month: the chosen line's ``source_path``, ``landed_at`` and
    ``line_no`` (null where the source has none), ``candidates``, the number of rows it was
    chosen from, and ``disputed``: whether any of their metrics differ.  Candidates
    are counted and compared in one partial aggregation a level.
    """
    def level(name: str, rows: DataFrame, key: str, metrics: list[str], path: Column | None = None, line: bool = False) -> DataFrame:
        place = F.struct((F.col("landed_at") if path is not None else F.lit(None).cast("timestamp_ntz")).alias("landed_at"),
                         (F.col("line_no") if line else F.lit(None)).cast("bigint").alias("line_no"),
                         (path if path is not None else F.lit(None).cast("string")).alias("source_path"))
        figures = F.struct(*metrics)
        return rows.groupBy(F.col(key).cast("string").alias("region_key"), "period").agg(
            F.max(place).alias("_at"), F.count(F.lit(1)).alias("candidates"),
            (~F.min(figures).eqNullSafe(F.max(figures))).alias("disputed")).select(
            F.lit(name).alias("level"), "region_key", "period", "_at.source_path", "_at.landed_at", "_at.line_no",
            "candidates", "disputed")

    near = neighborhood_observations(neighborhood_lines, ("folder", "file_name", "landed_at", "line_no"))
    counties = [m for m, _ in COUNTY_METRICS]
    return reduce(DataFrame.unionByName, [
        level("zip", normalize_zip_keys(zip_rows), "zip_code", metric_columns(zip_rows), line=True),
        level("neighborhood", near, "region_id", metric_columns(near), F.concat_ws("/", "folder", "file_name"), line=True),
        level("city", city_rows, "city_key", metric_columns(city_rows)),
        level("county", county_observations(county_lines), "region_id", counties, F.col("file_name"), line=True),
        level("state", state_rows, "state_code", metric_columns(state_rows, after="state_name"))])


def _growth(series: DataFrame) -> DataFrame:
    """Yearly growth of positive, finite values."""
    year_before = Window.partitionBy("level", "region_key").orderBy("_mi").rangeBetween(-12, -12)
    v = series.where((F.col("value_idx_all") > 0) & (F.col("value_idx_all") < float("inf"))).select(
        *KEYS, "state_code", F.col("value_idx_all").alias("_value"), month_index("period").alias("_mi"))
    return v.withColumn("growth", F.col("_value") / F.first("_value").over(year_before) - 1).where(
        F.col("growth").isNotNull()).select(*KEYS, "state_code", "growth")


def growth_beside_parents(series: DataFrame, regions: DataFrame, city_xw: DataFrame) -> DataFrame:
    """Yearly home value growth of every region beside that of its city, county and state.

    ``series`` is :func:`all_levels` and ``regions`` is :func:`hierarchy`.  Only higher levels are
    parents; a parent without growth in that month is null.
    """
    growth = _growth(series)
    cities = city_xw.select("city_region_id", F.col("city_key").alias("_city")).dropDuplicates(["city_region_id"])
    lies_in = regions.where(F.col("level").isin("zip", "neighborhood", "city")).join(cities, "city_region_id", "left").select(
        "level", "region_key", F.when(F.col("level") != "city", F.col("_city")).alias("_city"),
        F.col("county_region_id").cast("string").alias("_county"))
    rows = growth.join(lies_in, ["level", "region_key"], "left").withColumn(
        "_state", F.when(F.col("level") != "state", norm_state()))
    for level in ("city", "county", "state"):
        parents = growth.where(F.col("level") == level).select(
            F.col("region_key").alias(f"_{level}"), "period", F.col("growth").alias(f"{level}_growth"))
        rows = rows.join(parents, [f"_{level}", "period"], "left")
    return rows.select(*KEYS, "growth", "city_growth", "county_growth", "state_growth")


def chained_index(zips: DataFrame, regions: DataFrame) -> DataFrame:
    """Home value indexes of the nation, states, metro areas and counties from their zips.

    A region's index starts at 100 and moves each month by the geometric mean of
    its zips' changes since their last value.  So zips that enter or leave don't
    move it.  Returns ``level``, ``region_key``, ``period``, ``zips`` (with a value) and
    ``value_index``.
    """
    v = zips.where((F.col("value_idx_all") > 0) & (F.col("value_idx_all") < float("inf"))).select(
        "zip_code", "period", F.log("value_idx_all").alias("_log"))
    v = v.withColumn("_change", F.col("_log") - F.lag("_log").over(Window.partitionBy("zip_code").orderBy("period")))
    places = regions.where(F.col("level") == "zip").select(F.col("region_key").alias("zip_code"), F.explode(F.create_map(
        F.lit("national"), F.lit("national"), F.lit("state"), F.col("state_code"),
        F.lit("metro"), F.col("metro_region_id").cast("string"),
        F.lit("county"), F.col("county_region_id").cast("string"))).alias("level", "region_key"))
    monthly = v.join(places.where(F.col("region_key").isNotNull()), "zip_code").groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("zips"), F.avg("_change").alias("_change"))
    moved = F.sum(F.coalesce("_change", F.lit(0.0))).over(Window.partitionBy("level", "region_key").orderBy("period"))
    return monthly.select(*KEYS, "zips", (100 * F.exp(moved)).alias("value_index"))


def hierarchy(zips: DataFrame, neighborhoods: DataFrame, states: DataFrame, city_xw: DataFrame,
              county_xw: DataFrame) -> DataFrame:
    """Every region once, with the city, county, metro area and state it lies in.

    Columns: ``level``, ``region_key``, ``region_name``, ``city_region_id``,
    ``county_region_id``, ``metro_region_id``, ``state_code``.  Zips and
    neighborhoods lie in their city's county, and all regions in their county's
    metro area.  A parent that can't be found is null; no region is left out.
    Regions of a series take their name and state from their latest month.
    """
    def latest(rows: DataFrame, key: str, *attributes: str) -> DataFrame:
        return rows.groupBy(key).agg(F.max_by(F.struct(*attributes), "period").alias("_at")).select(key, "_at.*")

    def level(name: str, rows: DataFrame, key: str, region_name: str | None, **parents: Column) -> DataFrame:
        text = F.lit(None).cast("string")
        return rows.select(
            F.lit(name).alias("level"), F.col(key).cast("string").alias("region_key"),
            (F.col(region_name) if region_name else text).alias("region_name"),
            *[parents.get(p, F.lit(None)).cast("bigint").alias(p)
              for p in ("city_region_id", "county_region_id", "metro_region_id")],
            parents.get("state_code", F.col("state_code") if "state_code" in rows.columns else text).alias("state_code"))

    own = {c: F.col(c) for c in ("city_region_id", "county_region_id", "metro_region_id")}
    counties = county_xw.dropDuplicates(["county_region_id"])
    metros = county_xw.where(F.col("metro_region_id").isNotNull()).groupBy("metro_region_id").agg(
        F.min("metro_name").alias("metro_name"))
    cities = city_xw.groupBy("city_key").agg(
        F.min_by(F.struct("city_name", "state_code", "city_region_id"), "city_region_id").alias("_at")).select("city_key", "_at.*")
    members = zip_city_membership(zips, city_xw).select("zip_code", F.col("min_city_region_id").alias("city_region_id"))
    in_cities = [
        level("zip", latest(zips, "zip_code", "state_code").join(members, "zip_code", "left"), "zip_code", None,
              city_region_id=own["city_region_id"]),
        level("neighborhood", neighborhood_cities(
            latest(neighborhoods, "region_id", "region_name", "state_code", "city", "county"), city_xw, "left"),
            "region_id", "region_name", city_region_id=own["city_region_id"]),
        level("city", cities, "city_key", "city_name", city_region_id=own["city_region_id"])]
    parents = (city_county_match(city_xw, county_xw).dropDuplicates(["city_region_id"])
               .join(counties.select("county_region_id", "metro_region_id"), "county_region_id", "left"))
    placed = reduce(DataFrame.unionByName, in_cities).drop("county_region_id", "metro_region_id").join(
        parents, "city_region_id", "left")
    return reduce(DataFrame.unionByName, [
        level("state", latest(states, "state_code", "state_name"), "state_code", "state_name"),
        level("metro", metros, "metro_region_id", "metro_name", metro_region_id=own["metro_region_id"]),
        level("county", counties, "county_region_id", "county_name", county_region_id=own["county_region_id"],
              metro_region_id=own["metro_region_id"]),
        placed])
