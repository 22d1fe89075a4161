"""Table lifecycle and audit stamps on CSV files written by the test.

The county rows below are made up for the test.
"""

from __future__ import annotations

import os
import uuid

from rawlayer.operators import tables
from rawlayer.plans import lifecycle
from rawlayer.session import new_namespace


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _ns(spark, scratch):
    name = f"l_{uuid.uuid4().hex[:8]}"
    tables.ensure_namespace(spark, name, f"{scratch}/warehouse/{name}")
    return name


def test_lifecycle_steps(spark, scratch):
    path = _write(f"{scratch}/xw.csv", 'county_region_id,county_name\n1,"Alpha, County"\n2,Beta Parish\n3,"Gamma ""G"""\n')
    ns = _ns(spark, scratch)
    steps = [tuple(r) for r in lifecycle.table_lifecycle(spark, path, ns).collect()]
    assert steps == [(1, "create_empty", 0), (2, "append", 3), (3, "append", 6), (4, "truncate", 0),
                     (5, "replace", 3), (6, "comment", 3), (7, "drop", None)]
    assert "county_crosswalk_bronze" not in [r.tableName for r in tables.list_tables(spark, ns).collect()]


def test_stamps_per_file(spark, scratch):
    _write(f"{scratch}/by_state/XA.csv", "city,v\nA,1\nB,2\n")
    _write(f"{scratch}/by_state/XB.csv", "city,v\nC,3\n")
    table = f"{_ns(spark, scratch)}.stamped"
    run_id = lifecycle.stamp_files(spark, f"{scratch}/by_state", table)
    rows = {r.source: tuple(r)[1:] for r in lifecycle.stamp_summary(spark.table(table)).collect()}
    assert rows == {"XA.csv": (2, 1, 1, 0), "XB.csv": (1, 1, 1, 0)}
    assert {r.ingest_run_id for r in spark.table(table).collect()} == {run_id}


def test_a_replacement_that_stops_halfway_keeps_the_old_rows(spark):
    name = f"replaced_{uuid.uuid4().hex[:8]}"
    tables.replace(spark.range(3), name)
    tables.replace(spark.range(4), name)
    assert not tables.exists(spark, f"{name}__replaced")
    spark.sql(f"ALTER TABLE {name} RENAME TO {name}__replaced")  # as after a crash between the renames
    assert not tables.create_if_absent(spark.range(0), name)
    assert spark.table(name).count() == 4
    tables.replace(spark.range(2), name)
    assert spark.table(name).count() == 2
    tables.drop(spark, name)


def test_replaced_partitions_are_read_from_the_new_table(spark, scratch):
    table = f"{new_namespace(spark, 'parts')}.t"
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k int, part string")
    for pairs in ([(1, "a b"), (2, "c/d")], [(3, "c/d"), (4, None), (5, "e")]):
        tables.replace(rows(*pairs), table, partition_by=["part"])
        assert sorted((r.k, r.part) for r in spark.table(table).collect()) == pairs
    assert [r.k for r in spark.table(table).where("part = 'c/d'").collect()] == [3]
