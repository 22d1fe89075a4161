"""Market tables against expected-result SQL, their source series and small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rawlayer.operators import current, market, series, tables
from rawlayer.plans import analytics, market as plans
from rawlayer.session import new_namespace
from rawlayer.sources.tables import read_table
from tests.oracle import assert_same, normalized

METRICS = ("value_idx_all double, value_idx_sfr double, value_idx_condo double, value_per_sqft double, "
           "list_price_median_all double, rent_median_all double, inventory_sa bigint, days_on_market_median double, "
           "pct_listings_price_cut double, sale_count bigint, sale_price_median double")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["county_revision_history", "zip_peak_to_trough", "chained_value_index"])
def test_matches_expected_sql(spark, data_root, name, folder):
    assert_same(getattr(plans, name)(spark, f"{data_root}/{folder}"), getattr(plans, name.upper() + "_SQL"),
                f"{data_root}/{folder}")


def test_versions_start_only_where_figures_change(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [  # file, landing day, line, value and sales of one county and month
        ("a", 1, 1, 5.0, None), ("a", 1, 2, 6.0, None), ("a", 1, 2, 6.0, None),
        ("b", 2, 9, 6.0, None), ("c", 3, 1, 6.0, 4), ("d", 4, 1, None, 4), ("e", 5, 1, None, 4), ("f", 5, 1, 6.0, 4)]
    seen = spark.createDataFrame(
        [(7, "2020-01-31", f, day(d), n, v, *[None] * 8, s, None) for f, d, n, v, s in rows],
        f"region_id long, period string, file_name string, landed_at timestamp_ntz, line_no int, {METRICS}")
    history = market.revision_history(seen)
    got = sorted((r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.file_name, r.value_idx_all, r.sale_count)
                 for r in history.collect())
    assert got == [(1, 1, 3, "a", 6.0, None), (2, 3, 4, "c", 6.0, 4), (3, 4, 5, "d", None, 4), (4, 5, None, "f", 6.0, 4)]
    known = lambda d: [r.version for r in market.as_known_at(history, F.lit(day(d))).collect()]
    assert [known(d) for d in (1, 2, 3, 9)] == [[1], [1], [2], [4]]


def test_open_versions_are_the_current_series(spark, small_dir):
    history = plans.county_revision_history(spark, small_dir)
    columns = [c for c in history.columns if c not in ("version", "valid_from", "valid_to", "file_name")]
    now = analytics.county_series_current(spark, small_dir).select(*columns).collect()
    assert normalized(history.where("valid_to is null").select(*columns).collect()) == normalized(now)


def test_falls_of_made_up_zips(spark):
    month = lambda k: dt.date(2020, k, 28)
    values = {"a": [5, 8, 8, 4, 7, 4, 8, 9, 5], "b": [1, 2, 3], "c": [3, None, 0, 2, -1, 1], "d": [10, 5, 10, 5]}
    cur = spark.createDataFrame([(z, month(k + 1), None if v is None else float(v)) for z, vs in values.items()
                                 for k, v in enumerate(vs)], "zip_code string, period date, value_idx_all double")
    got = {r.zip_code: tuple(r)[1:] for r in series.peak_to_trough(cur).collect()}
    assert got == {"a": (0.5, month(3), 8.0, month(4), 4.0, month(7)), "c": (1 - 1 / 3, month(1), 3.0, month(6), 1.0, None),
                   "d": (0.5, month(1), 10.0, month(2), 5.0, month(3))}


def test_each_level_holds_exactly_its_source_series(spark, small_dir):
    table = plans.market_series_all_levels(spark, small_dir).persist()
    zips = read_table(spark, small_dir, "zip_monthly")
    metrics = zips.columns[zips.columns.index("state_code") + 1:]
    assert table.columns == ["level", "region_key", "region_name", "state_code", "period", *metrics]
    assert dict(table.dtypes)["inventory_sa"] == "bigint"
    sources = {"zip": (analytics.dedupe_zip_series(spark, small_dir), "zip_code", None),
               "neighborhood": (analytics.neighborhood_series_current(spark, small_dir), "region_id", "region_name"),
               "city": (read_table(spark, small_dir, "city_monthly").distinct(), "city_key", "city_name"),
               "county": (analytics.county_series_current(spark, small_dir), "region_id", "region_name"),
               "state": (read_table(spark, small_dir, "state_monthly").distinct(), "state_code", "state_name")}
    for level, (rows, key, name) in sources.items():
        held = [m for m in metrics if m in rows.columns]
        want = rows.select(F.col(key).cast("string").alias("key"), (F.col(name) if name else F.lit(None)).alias("name"),
                           "state_code", "period", *held)
        got = table.where(F.col("level") == level)
        assert normalized(got.select("region_key", "region_name", "state_code", "period", *held).collect()) == \
            normalized(want.collect()), level
        others = [m for m in metrics if m not in held]
        assert not others or got.where(F.coalesce(*others).isNotNull()).count() == 0
    table.unpersist()


def test_regions_lie_in_their_parents(spark):
    zips = spark.createDataFrame([("501", "tx", "2020-01-31"), ("00501", "TX", "2020-02-29"), ("00777", "OK", "2020-01-31")],
                                 "zip_code string, state_code string, period string").withColumn(
        "zip_code", F.lpad("zip_code", 5, "0"))
    near = spark.createDataFrame(
        [(70, "Old", "TX", "Ames", "Lorn", "2020-01-31"), (70, "New", "TX", " AMES", "lorn county", "2020-02-29"),
         (71, "Far", "TX", "Nowhere", None, "2020-01-31")],
        "region_id long, region_name string, state_code string, city string, county string, period string")
    states = spark.createDataFrame([("TX", "Texas", "2020-01-31")] * 2, "state_code string, state_name string, period string")
    cities = spark.createDataFrame(
        [(5, "ames", "Ames", "Lorn", "TX", ["501", "00502"]), (6, "ames", "Ames 2", "LORN  County", "TX", ["00501"]),
         (8, "bay", "Bay", "Missing", "TX", None)],
        "city_region_id long, city_key string, city_name string, county_name string, state_code string, zip_codes array<string>")
    counties = spark.createDataFrame(
        [(20, "Lorn County", "TX", 30, "Metro B"), (20, "Lorn County", "TX", 30, "Metro B"), (21, "Dale Parish", "OK", 30, "Metro A"),
         (22, "Lone County", "TX", None, None)],
        "county_region_id long, county_name string, state_code string, metro_region_id long, metro_name string")
    got = {tuple(r) for r in market.hierarchy(zips, near, states, cities, counties).collect()}
    assert got == {
        ("state", "TX", "Texas", None, None, None, "TX"), ("metro", "30", "Metro A", None, None, 30, None),
        ("county", "20", "Lorn County", None, 20, 30, "TX"), ("county", "21", "Dale Parish", None, 21, 30, "OK"),
        ("county", "22", "Lone County", None, 22, None, "TX"),
        ("city", "ames", "Ames", 5, 20, 30, "TX"), ("city", "bay", "Bay", 8, None, None, "TX"),
        ("neighborhood", "70", "New", 5, 20, 30, "TX"), ("neighborhood", "71", "Far", None, None, None, "TX"),
        ("zip", "00501", None, 5, 20, 30, "TX"), ("zip", "00777", None, None, None, None, "OK")}


def test_every_region_of_the_series_is_in_the_hierarchy(spark, small_dir):
    regions = plans.region_hierarchy(spark, small_dir)
    keys = regions.select("level", "region_key").collect()
    assert {k.level for k in keys} == {"zip", "neighborhood", "city", "county", "metro", "state"} and len(keys) == len(set(keys))
    series_keys = plans.market_series_all_levels(spark, small_dir).where("level in ('zip', 'neighborhood', 'state')")
    assert series_keys.select("level", "region_key").distinct().join(regions, ["level", "region_key"], "left_anti").count() == 0


def test_growth_stands_beside_that_of_parents(spark):
    ends = ["2020-01-31", "2021-01-31", "2022-01-31"]
    values = {  # level, key, state code and the value of each year
        ("zip", "00501", " tx "): (100, 110, 121), ("zip", "00777", "OK"): (5, 0, 6), ("neighborhood", "70", "TX"): (1, 2, None),
        ("city", "ames", "TX"): (10, 12, 12), ("county", "20", "TX"): (10, 13, float("inf")), ("state", "TX", "TX"): (10, 14, 28)}
    rows = [(*key, dt.date.fromisoformat(e), None if v is None else float(v)) for key, vs in values.items() for e, v in zip(ends, vs)]
    seen = spark.createDataFrame(rows, "level string, region_key string, state_code string, period date, value_idx_all double")
    regions = spark.createDataFrame(
        [("zip", "00501", 5, 20), ("zip", "00777", None, None), ("neighborhood", "70", 5, 20), ("city", "ames", 5, 20),
         ("county", "20", None, 20), ("state", "TX", None, None)],
        "level string, region_key string, city_region_id long, county_region_id long")
    cities = spark.createDataFrame([(5, "ames")], "city_region_id long, city_key string")
    got = {(r.level, r.region_key, r.period.year): tuple(g and round(g, 9) for g in tuple(r)[3:])
           for r in market.growth_beside_parents(seen, regions, cities).collect()}
    assert got == {
        ("zip", "00501", 2021): (0.1, 0.2, 0.3, 0.4), ("zip", "00501", 2022): (0.1, 0.0, None, 1.0),
        ("neighborhood", "70", 2021): (1.0, 0.2, 0.3, 0.4), ("city", "ames", 2021): (0.2, None, 0.3, 0.4),
        ("city", "ames", 2022): (0.0, None, None, 1.0), ("county", "20", 2021): (0.3, None, None, 0.4),
        ("state", "TX", 2021): (0.4, None, None, None), ("state", "TX", 2022): (1.0, None, None, None)}


def test_lineage_accounts_for_every_row(spark, small_dir):
    lines = plans.market_series_lineage(spark, small_dir).persist()
    keys = normalized(lines.select("level", "region_key", "period").collect())
    assert keys == normalized(plans.series_of_all_levels(spark, small_dir).select("level", "region_key", "period").collect())
    held = {r.level: r.n for r in lines.groupBy("level").agg(F.sum("candidates").alias("n")).collect()}
    for level, table in (("zip", "zip_monthly"), ("city", "city_monthly"), ("state", "state_monthly")):
        assert held[level] == read_table(spark, small_dir, table).count()
    assert lines.where("disputed and (candidates = 1 or level in ('city', 'state'))").count() == 0
    assert lines.where("disputed").count() > 0
    counties = lines.where("level = 'county'").select("region_key", "period", "source_path")
    now = analytics.county_series_current(spark, small_dir).select(F.col("region_id").cast("string"), "period", "file_name")
    assert normalized(counties.collect()) == normalized(now.collect())


def test_refreshed_series_equals_one_built_from_all_files(spark, small_dir):
    counties, near = (read_table(spark, small_dir, t) for t in ("county_json_lines", "neighborhood_csv_lines"))
    early = F.col("landed_at") < F.lit("2024-07-01").cast("timestamp_ntz")
    rest = {t: read_table(spark, small_dir, t) for t in ("zip_monthly", "city_monthly", "state_monthly")}
    build = lambda c, n: market.all_levels(current.current_zip_rows(rest["zip_monthly"]), current.current_neighborhood_rows(n),
                                           rest["city_monthly"], current.current_county_rows(c), rest["state_monthly"])
    namespace = new_namespace(spark, "refresh")
    table, changes, consumed = (f"{namespace}.{t}" for t in ("series", "changes", "files"))
    tables.replace(build(counties.where(early), near.where(early)), table, partition_by=["period"])
    tables.replace(counties.where(early).select("file_name").distinct(), consumed)
    before = {tuple(r)[:3]: tuple(r)[3:] for r in spark.table(table).select(*market.KEYS, "value_idx_all").collect()}
    market.refresh_series(counties.where(~early), near.where(~early), table, changes, consumed)
    whole = build(counties, near)
    assert normalized(spark.table(table).select(*whole.columns).collect()) == normalized(whole.collect())
    changed = spark.table(changes).collect()
    assert {r.change for r in changed} == {"insert", "update"}
    for r in changed:
        old = before.get((r.level, r.region_key, r.period))
        assert (r.change == "insert") == (old is None) and r.old_value == (old[0] if old else None)
    market.refresh_series(counties.where(~early), near.where(~early), table, changes, consumed)
    assert spark.table(changes).count() == 0
    assert spark.table(table).count() == whole.count()
