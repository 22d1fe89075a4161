"""File listing and inventory on files written by the test."""

from __future__ import annotations

import glob
import os

from rawlayer.sources.files import csv_lines, file_inventory, path_exists, stable_part_names, write_csv


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_inventory_counts_lines_and_bytes(spark, scratch):
    root = f"{scratch}/root"
    _write(f"{root}/landing/a/p0/one.json", '{"x": 1}\n\n{"x": "é"}\n'.encode())
    _write(f"{root}/landing/b/XA/two.csv", b"h1,h2\r\n1,2\r\n")
    rows = {r.path: r for r in file_inventory(spark, root, {"json": "landing/a", "csv": "landing/b"}).collect()}
    assert set(rows) == {"landing/a/p0/one.json", "landing/b/XA/two.csv"}
    assert (rows["landing/a/p0/one.json"].kind, rows["landing/a/p0/one.json"].lines) == ("json", 3)
    assert rows["landing/a/p0/one.json"].bytes == len('{"x": 1}\n\n{"x": "é"}\n'.encode())
    assert (rows["landing/b/XA/two.csv"].lines, rows["landing/b/XA/two.csv"].bytes) == (2, len(b"h1,h2\r\n1,2\r\n"))


def test_stable_part_names_and_path_exists(spark, scratch):
    out = f"{scratch}/out"
    spark.range(4).repartition(2).write.parquet(out)
    assert stable_part_names(spark, out) == 2
    names = sorted(n for n in os.listdir(out) if n.startswith("part-"))
    assert names == ["part-00000.snappy.parquet", "part-00001.snappy.parquet"]
    assert spark.read.parquet(out).count() == 4
    assert path_exists(spark, out) and not path_exists(spark, f"{scratch}/missing")


def test_csv_lines_are_those_of_csv_files(spark, scratch):
    rows = spark.createDataFrame([(1, "a,b", None), (2, ' "q" ', 1.5), (3, "", 1e-7), (4, None, 1e21), (5, "x\ny\\", -0.0)],
                                 'k int, `na"me, x` string, v double').selectExpr(
        "*", "date_add('2020-01-01', k) as day", "timestamp_micros(k * 1234567) as time").coalesce(1)
    write_csv(rows, f"{scratch}/csv")
    header, line = csv_lines(rows)
    lines = rows.select(header.alias("header"), line.alias("line")).collect()
    file, = glob.glob(f"{scratch}/csv/part-*")
    with open(file, encoding="utf-8", newline="") as f:
        assert f.read() == "".join(f"{text}\n" for text in [lines[0].header, *[r.line for r in lines]])
