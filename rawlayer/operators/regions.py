"""Region links: crosswalk matching, zip membership, clusters and rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawlayer.functions.columns import collapse_spaces, norm_county_name, norm_state, pad_zip
from rawlayer.operators.numbering import exact_median
from rawlayer.session import checkpoint_root

# Largest mapping table that is broadcast; beyond it the join shuffles.
BROADCAST_ROWS = 2_000_000


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is measured to be within ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


def city_county_match(city_xw: DataFrame, county_xw: DataFrame) -> DataFrame:
    """County of every city despite differently written county names: equal
    normalized name and state; the smallest county id when several match."""
    counties = county_xw.select(norm_county_name("county_name").alias("_name"), "state_code",
                                "county_region_id").groupBy("_name", "state_code").agg(
        F.min("county_region_id").alias("county_region_id"))
    cities = city_xw.select("city_region_id", norm_county_name("county_name").alias("_name"), "state_code")
    return cities.join(counties, ["_name", "state_code"], "left").select(
        "city_region_id", "county_region_id")


def _shortened(name: Column, most: int) -> Column:
    """All strings left after removing up to ``most`` characters."""
    def once(text: Column) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
        return F.when(F.length(text) > 0, F.concat(F.array(text), cut)).otherwise(F.array(text))

    found = F.array(name)
    for _ in range(most):
        found = F.array_distinct(F.flatten(F.transform(found, once)))
    return found


def fuzzy_county_match(names: DataFrame, county_xw: DataFrame, most_edits: int = 2, letters_per_edit: int = 5) -> DataFrame:
    """The county that each written county name most likely means.

    ``names`` has ``state_code`` and ``county_name``, repeats welcome.  Names are compared
    within a state, in the form of :func:`norm_county_name`, by the number of
    letters to insert, delete or replace: at most ``most_edits``, and one for every
    ``letters_per_edit`` letters of the shorter name.  Two names that close have a
    string in common once that many letters are removed from each, so they meet in
    a join on such strings, and no other pairs are compared.

    Returns each name as written with ``rows`` (how often it occurs),
    ``county_region_id`` (of the closest county, then the smallest id; null if none
    is close), that county's ``matched_name``, ``edits`` and ``counties``, the number
    of counties equally close: above 1 the match is a guess.
    """
    written = names.where(F.col("county_name").isNotNull()).groupBy("state_code", "county_name").agg(
        F.count(F.lit(1)).alias("rows")).withColumn("_name", norm_county_name("county_name"))
    forms = written.select("state_code", "_name").distinct()
    counties = county_xw.dropDuplicates(["county_region_id"]).select(
        "state_code", norm_county_name("county_name").alias("_county"), F.col("county_name").alias("matched_name"), "county_region_id")
    pairs = forms.withColumn("_key", F.explode(_shortened(F.col("_name"), most_edits))).join(
        counties.withColumn("_key", F.explode(_shortened(F.col("_county"), most_edits))), ["state_code", "_key"])
    allowed = F.least(F.lit(most_edits), F.floor(F.least(F.length("_name"), F.length("_county")) / letters_per_edit))
    close = pairs.drop("_key").distinct().withColumn("edits", F.levenshtein("_name", "_county")).where(F.col("edits") <= allowed)
    best = close.groupBy("state_code", "_name", "edits").agg(
        F.min(F.struct("county_region_id", "matched_name")).alias("_at"), F.count(F.lit(1)).alias("counties")).groupBy(
        "state_code", "_name").agg(F.min(F.struct("edits", "_at", "counties")).alias("_best"))
    return written.join(best, ["state_code", "_name"], "left").select(
        "state_code", "county_name", "rows", "_best._at.county_region_id", "_best._at.matched_name", "_best.edits",
        "_best.counties")


def city_zip_edges(city_xw: DataFrame) -> DataFrame:
    """(city_region_id, zip_code) for every zip a city lists, codes padded."""
    return city_xw.select("city_region_id", F.explode("zip_codes").alias("zip_code")) \
        .where(F.col("zip_code").isNotNull()) \
        .select("city_region_id", pad_zip("zip_code").alias("zip_code")).distinct()


def zip_city_membership(zip_rows: DataFrame, city_xw: DataFrame) -> DataFrame:
    """Cities listing each zip, and whether the zip appears in the series."""
    listed = city_zip_edges(city_xw).groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("cities"), F.min("city_region_id").alias("min_city_region_id"))
    in_series = zip_rows.select(pad_zip("zip_code").alias("zip_code")).distinct() \
        .withColumn("in_series", F.lit(True))
    j = listed.join(in_series, "zip_code", "full_outer")
    return j.select("zip_code", F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"),
                    "min_city_region_id", F.coalesce("in_series", F.lit(False)).alias("in_series"))


def link_components(city_xw: DataFrame) -> DataFrame:
    """Connected clusters of cities that share zip codes, by min-label spreading.

    Every city starts with its own id as label; each round a zip takes the
    smallest label of its cities and a city the smallest label of its zips,
    then jumps to its label's label (pointer jumping, so long chains settle in
    about log of their length rounds).  Rounds repeat until no label changes.
    Labels are checkpointed each round to cut the lineage.
    """
    checkpoint_root(city_xw.sparkSession)
    edges = city_zip_edges(city_xw).checkpoint()
    labels = city_xw.select(F.col("city_region_id"), F.col("city_region_id").alias("label")).distinct()
    labels = labels.checkpoint()
    while True:
        zip_label = edges.join(labels, "city_region_id").groupBy("zip_code").agg(F.min("label").alias("zl"))
        via_zip = edges.join(zip_label, "zip_code").groupBy("city_region_id").agg(F.min("zl").alias("nl"))
        spread = labels.join(via_zip, "city_region_id", "left").select(
            "city_region_id", F.col("label").alias("_old"),
            F.least("label", F.coalesce("nl", "label")).alias("label"))
        hops = spread.select(F.col("city_region_id").alias("label"), F.col("label").alias("_hop"))
        new = spread.join(hops, "label", "left").select(
            "city_region_id", F.least("label", F.coalesce("_hop", "label")).alias("label"), "_old")
        new = new.withColumn("_changed", F.col("label") < F.col("_old")).drop("_old").checkpoint()
        changed = new.where("_changed").limit(1).count()
        labels = new.drop("_changed")
        if changed == 0:
            break
    zip_comp = edges.join(labels, "city_region_id").select("zip_code", "label").distinct()
    zips = zip_comp.groupBy("label").agg(F.count(F.lit(1)).alias("zips"))
    cities = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cities"))
    out = labels.join(cities, "label").join(zips, "label", "left")
    return out.select("city_region_id", F.col("label").alias("component_id"),
                      F.col("cities").cast("bigint"),
                      F.coalesce("zips", F.lit(0)).cast("bigint").alias("zips"))


def zip_county_members(city_xw: DataFrame, county_xw: DataFrame) -> DataFrame:
    """Distinct (zip_code, county_region_id) through the cities listing the zip."""
    match = city_county_match(city_xw, county_xw).where(F.col("county_region_id").isNotNull())
    return city_zip_edges(city_xw).join(match, "city_region_id").select(
        "zip_code", "county_region_id").distinct()


def zip_to_county_rollup(cur: DataFrame, city_xw: DataFrame, county_xw: DataFrame) -> DataFrame:
    """Monthly median of member zip values per county."""
    members = maybe_broadcast(zip_county_members(city_xw, county_xw))
    v = cur.where(F.col("value_idx_all").isNotNull()).select("zip_code", "period", "value_idx_all")
    j = v.join(members, "zip_code").select("county_region_id", "period", "zip_code", "value_idx_all")
    med = exact_median(j, "value_idx_all", ["county_region_id", "period"], count_name="zips")
    return med.select("county_region_id", "period", F.col("zips").cast("bigint"), "median_value")


def metro_rollup(county_cur: DataFrame, county_xw: DataFrame) -> DataFrame:
    """Counties, sales and median county value per metro and month."""
    xw = county_xw.dropDuplicates(["county_region_id"]).where(F.col("metro_region_id").isNotNull()) \
        .select(F.col("county_region_id").alias("region_id"), "metro_region_id")
    j = county_cur.join(maybe_broadcast(xw), "region_id").select(
        "metro_region_id", "period", "region_id", "sale_count", "value_idx_all")
    counts = j.groupBy("metro_region_id", "period").agg(
        F.count(F.lit(1)).alias("counties"), F.sum("sale_count").alias("sales"))
    med = exact_median(j, "value_idx_all", ["metro_region_id", "period"])
    out = counts.join(med, ["metro_region_id", "period"], "left")
    return out.select("metro_region_id", "period", F.col("counties").cast("bigint"),
                      F.col("sales").cast("bigint"), "median_value")


def county_vs_state(county_cur: DataFrame, state_cur: DataFrame) -> DataFrame:
    """Each county's home value index next to its state's, for months in which both have one."""
    states = state_cur.where(F.col("value_idx_all").isNotNull()).select(
        "state_code", "period", F.col("value_idx_all").alias("state_value"))
    counties = county_cur.where(F.col("value_idx_all").isNotNull()).select(
        "region_id", "period", norm_state().alias("state_code"), F.col("value_idx_all").alias("county_value"))
    return counties.join(states, ["state_code", "period"]).select(
        "region_id", "period", "state_code", "county_value", "state_value",
        F.try_divide("county_value", "state_value").alias("ratio"))


def _city_names(city: str, county: str) -> list[Column]:
    return [F.lower(collapse_spaces(F.col(city))).alias("_city"), norm_county_name(county).alias("_county")]


def neighborhood_cities(neighborhoods: DataFrame, city_xw: DataFrame, how: str = "inner") -> DataFrame:
    """``neighborhoods`` with the ``city_region_id`` of their city: that of their
    state, city name and county name, whatever their case and spacing; of several
    such cities, the one with the smallest id."""
    keys = ["state_code", "_city", "_county"]
    cities = city_xw.where(F.col("city_region_id").isNotNull()).select(
        "state_code", *_city_names("city_name", "county_name"), "city_region_id").groupBy(*keys).agg(
        F.min("city_region_id").alias("city_region_id"))
    named = neighborhoods.select("*", *_city_names("city", "county"))
    return named.join(cities, keys, how).drop("_city", "_county")


def neighborhood_rollup(neighborhood_cur: DataFrame, city_xw: DataFrame) -> DataFrame:
    """Monthly median of neighborhood values per city (see :func:`neighborhood_cities`)."""
    values = neighborhood_cur.where(F.col("value_idx_all").isNotNull()).select(
        "state_code", "city", "county", "period", "value_idx_all")
    med = exact_median(neighborhood_cities(values, city_xw), "value_idx_all", ["city_region_id", "period"],
                       count_name="neighborhoods")
    return med.select("city_region_id", "period", F.col("neighborhoods").cast("bigint"), "median_value")
