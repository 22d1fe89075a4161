"""Connected clusters of cities sharing zips against a union-find on the same edges.

The crosswalk rows are made up for the tests.
"""

from __future__ import annotations

import random

from rawlayer.operators.regions import link_components, neighborhood_rollup


def _union_find(cities, lists):
    parent = {c: c for c in cities}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for c, zips in lists.items():
        for z in zips or []:
            z = z.zfill(5)
            if z in owner:
                a, b = find(owner[z]), find(c)
                parent[max(a, b)] = min(a, b)
            else:
                owner[z] = c
    return {c: find(c) for c in cities}


def _check(spark, lists):
    rows = [(c, f"k{c}", f"city {c}", "X County", "XA", z) for c, z in lists.items()]
    df = spark.createDataFrame(rows, "city_region_id bigint, city_key string, city_name string, "
                                     "county_name string, state_code string, zip_codes array<string>")
    got = {r.city_region_id: r for r in link_components(df).collect()}
    want = _union_find(list(lists), lists)
    for c, comp in want.items():
        members = [x for x in want if want[x] == comp]
        zips = {z.zfill(5) for m in members for z in (lists[m] or [])}
        assert got[c].component_id == min(members)
        assert got[c].cities == len(members) and got[c].zips == len(zips)


def test_long_chain_and_isolated_cities(spark):
    lists = {100 + i: [f"{i:05d}", f"{i + 1:05d}"] for i in range(40)}
    lists[500] = None
    lists[501] = []
    lists[502] = ["99", "00099"]
    _check(spark, lists)


def test_random_graphs(spark):
    rng = random.Random(7)
    lists = {c: [str(rng.randrange(60)) for _ in range(rng.randrange(0, 3))] for c in range(1, 80)}
    _check(spark, lists)


def test_neighborhoods_join_their_city_by_names_of_any_case_and_spacing(spark):
    cities = spark.createDataFrame(
        [(7, "Port  Ames", "Lorn County", "TX"), (5, "port ames", "LORN", "TX"), (9, "Port Ames", "Lorn", "OK"),
         (3, None, "Lorn", "TX")], "city_region_id long, city_name string, county_name string, state_code string")
    values = spark.createDataFrame(
        [("TX", " PORT Ames ", "lorn  county", "2020-01-31", 10.0), ("TX", "Port Ames", "Lorn", "2020-01-31", 20.0),
         ("TX", "Port Ames", "Lorn", "2020-01-31", None), ("OK", "Port Ames", "Lorn Parish", "2020-01-31", 4.0),
         ("TX", "P\u00f3rt Ames", "Lorn", "2020-01-31", 99.0), ("TX", None, "Lorn", "2020-01-31", 99.0)],
        "state_code string, city string, county string, period string, value_idx_all double")
    got = {tuple(r) for r in neighborhood_rollup(values, cities).collect()}
    assert got == {(5, "2020-01-31", 2, 15.0), (9, "2020-01-31", 1, 4.0)}
