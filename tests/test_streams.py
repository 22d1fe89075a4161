"""File streams on small files written by the tests.

All file contents here are made up for the tests, including the broken lines.
"""

from __future__ import annotations

import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from rawlayer.operators import tables
from rawlayer.operators.current import current_neighborhood_rows
from rawlayer.sources.landed import parse_county_lines
from rawlayer.streaming import county
from rawlayer.streaming.common import drain, text_stream, upsert_latest

GOOD = '{"period": "2020-01-31", "region_id": 1, "region_name": " A  County ", "state_code": "XA", "value_idx_all": 10}'
QUOTED = '{"period": "2020-01-31", "region_id": "2", "region_name": "B", "state_code": "XB", "sale_count": "7"}'
EXTRA = ('{"period": "2020-02-29", "region_id": 1, "region_name": "A", "state_code": "XA", '
         '"value_idx_luxury": 5.5, "note": "x \\"y\\"", "gone": null, "more": {"a": [1, 2]}}')
BROKEN = '{"period": "2020-02-29", "region_id": 1, "region_na'
NOT_ONE_OBJECT = [GOOD + "]}", GOOD + "] [" + QUOTED, GOOD + QUOTED, GOOD.replace("10", "NaN"), "[" + GOOD + "]"]


def _write(path, lines, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def _ns(spark, scratch):
    name = f"s_{uuid.uuid4().hex[:8]}"
    tables.ensure_namespace(spark, name, f"{scratch}/warehouse/{name}")
    return name


def test_json_stream_resumes_and_ignores_rewrites(spark, scratch):
    src, ckpt, table = f"{scratch}/land", f"{scratch}/ckpt", f"{_ns(spark, scratch)}.county"
    _write(f"{src}/p0/a.json", [GOOD, QUOTED])
    r1 = county.ingest_json_stream(spark, src, table, ckpt, comment="c")
    assert spark.table(table).count() == 2
    county.ingest_json_stream(spark, src, table, ckpt)
    assert spark.table(table).count() == 2
    _write(f"{src}/p0/a.json", [GOOD, QUOTED, GOOD, GOOD])
    _write(f"{src}/p0/b.json", [EXTRA, "", BROKEN, "   ", GOOD])
    r3 = county.ingest_json_stream(spark, src, table, ckpt)
    rows = spark.table(table).collect()
    assert len(rows) == 5
    assert {r.ingest_run_id for r in rows} == {r1, r3}
    quoted = [r for r in rows if r.region_id == 2][0]
    assert quoted.sale_count == 7
    extra = [r for r in rows if r.extra_fields][0]
    assert extra.extra_fields == {"value_idx_luxury": "5.5", "note": '"x \\"y\\""', "gone": "null",
                                  "more": '{"a":[1,2]}'}
    broken = [r for r in rows if r.corrupt_line]
    assert len(broken) == 1 and broken[0].corrupt_line == BROKEN and broken[0].period is None
    assert tables.comment_of(spark, table) == "c"


def test_quarantine_stream_numbers_lines(spark, scratch):
    src, ckpt, ns = f"{scratch}/land", f"{scratch}/ckpt", _ns(spark, scratch)
    _write(f"{src}/p0/a.json", [GOOD, "", BROKEN, QUOTED])
    county.ingest_with_quarantine(spark, src, scratch, f"{ns}.good", f"{ns}.bad", ckpt)
    assert spark.table(f"{ns}.good").count() == 2
    bad = spark.table(f"{ns}.bad").collect()
    assert [(r.file_name, r.line_no, r.line) for r in bad] == [("land/p0/a.json", 3, BROKEN)]


def test_streams_and_batches_reject_the_same_lines(spark, scratch):
    lines = [GOOD, *NOT_ONE_OBJECT, QUOTED]
    _write(f"{scratch}/land/a.json", lines)
    ns = _ns(spark, scratch)
    county.ingest_json_stream(spark, f"{scratch}/land", f"{ns}.all", f"{scratch}/ckpt1")
    rows = spark.table(f"{ns}.all").collect()
    assert sorted(r.corrupt_line for r in rows if r.corrupt_line) == sorted(NOT_ONE_OBJECT)
    assert sorted(r.region_id for r in rows if r.region_id) == [1, 2]
    county.ingest_with_quarantine(spark, f"{scratch}/land", scratch, f"{ns}.good", f"{ns}.bad", f"{scratch}/ckpt2")
    assert {(r.line_no, r.line) for r in spark.table(f"{ns}.bad").collect()} == set(enumerate(NOT_ONE_OBJECT, 2))
    landed_lines = spark.createDataFrame([("a.json", k + 1, line) for k, line in enumerate(lines)],
                                         "file_name string, line_no int, line string")
    parsed = parse_county_lines(landed_lines, keep=("file_name", "line_no")).where("obj is null")
    assert {(r.line_no, r.line) for r in parsed.collect()} == set(enumerate(NOT_ONE_OBJECT, 2))


def test_merge_current_latest_file_wins(spark, scratch):
    src, ckpt, table = f"{scratch}/land", f"{scratch}/ckpt", f"{_ns(spark, scratch)}.cur"
    now = time.time()
    _write(f"{src}/p0/a.json", [GOOD, QUOTED], mtime=now - 100)
    county.merge_current_stream(spark, src, scratch, table, ckpt)
    restated = GOOD.replace('"value_idx_all": 10', '"value_idx_all": 11')
    _write(f"{src}/p0/b.json", [restated, restated.replace("11", "12")], mtime=now)
    county.merge_current_stream(spark, src, scratch, table, ckpt)
    rows = {r.region_id: r for r in spark.table(table).collect()}
    assert rows[1].value_idx_all == 12 and rows[1].file_name == "land/p0/b.json"
    assert rows[1].region_name == "A County"
    assert rows[2].sale_count == 7


HEADER = "period,region_id,region_name,city,county,state_code,value_idx_all,value_idx_sfr,value_idx_condo," \
         "value_per_sqft,rent_median_all,rent_per_sqft_all,list_price_median_all,inventory_sa," \
         "days_on_market_median,sale_count"


def _nline(period, rid, name, sales):
    return f'{period},{rid},"{name}",C,D County,XA,1.0,,,,,,,3,,{sales}\r'


def test_batches_reject_the_values_that_streams_reject(spark):
    good = "2020-01-31,7,A,B,C,XA,1.5,,,,,,,3,,4"
    lines = lambda *texts: spark.createDataFrame([("2024-01-01", k + 2, t) for k, t in enumerate(texts)],
                                                 "landed_at string, line_no int, line string")
    assert current_neighborhood_rows(lines(good, "", good + "\r")).count() == 1
    for bad in (good.replace("1.5", "many"), good.replace("01-31", "13-31"), good + ",9"):
        with pytest.raises(Exception, match="MALFORMED"):
            current_neighborhood_rows(lines(good, bad)).collect()


def test_merged_months_are_written_by_few_tasks(spark, scratch):
    table = f"{_ns(spark, scratch)}.merged"
    rows = spark.range(300).selectExpr("id", "id % 3 as month", "1 as version")
    upsert_latest(rows, table, ["id"], [F.col("version").desc()], partition_by="month")
    upsert_latest(rows.where("month = 1").withColumn("version", F.lit(2)), table, ["id"], [F.col("version").desc()],
                  partition_by="month")
    assert sorted((r.month, r.version, r["count"]) for r in spark.table(table).groupBy("month", "version").count().collect()) == [
        (0, 1, 100), (1, 2, 100), (2, 1, 100)]
    assert len(spark.table(table).inputFiles()) == 3


def test_json_stream_infers_and_keeps_schema(spark, scratch):
    src, ckpt, table = f"{scratch}/land", f"{scratch}/ckpt", f"{_ns(spark, scratch)}.inferred"
    _write(f"{src}/a.json", ['{"b": 1, "a": "x"}', '{"a": "y"}'])
    county.ingest_json_stream(spark, src, table, ckpt, fields="infer")
    _write(f"{src}/c.json", ['{"a": "z", "new": true}'])
    county.ingest_json_stream(spark, src, table, ckpt, fields="infer")
    rows = spark.table(table).collect()
    assert spark.table(table).columns[:2] == ["a", "b"]
    assert sorted((r.a, r.b) for r in rows) == [("x", "1"), ("y", None), ("z", None)]
    assert [r.extra_fields for r in rows if r.a == "z"] == [{"new": "true"}]


def test_month_totals_are_kept_in_few_tasks(spark, scratch):
    source, table = f"{scratch}/landing", f"{_ns(spark, scratch)}.months"
    for k, lines in enumerate([[GOOD, QUOTED], [EXTRA, BROKEN], [GOOD]]):
        _write(f"{source}/{k}.json", lines, mtime=1_600_000_000 + k)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    county.event_time_months(spark, source, table, f"{scratch}/ckpt", files_per_batch=1)
    _write(f"{source}/3.json", [EXTRA], mtime=1_600_000_003)
    county.event_time_months(spark, source, table, f"{scratch}/ckpt", files_per_batch=1)
    found = {str(r.month): (r.lines, r.sales, r.mean_value) for r in spark.table(table).collect()}
    assert found == {"2020-01-31": (3, 7, 10.0), "2020-02-29": (2, None, None)}
    assert len([d for d in os.listdir(f"{scratch}/ckpt/state/0") if d.isdigit()]) == county.MONTH_TASKS
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_file_age_does_not_matter(spark, scratch):
    """A late file with an old file time loads; a consumed path rewritten a month later does not."""
    source, day = f"{scratch}/in", 86400
    os.makedirs(source)

    def land(name: str, text: str, when: int) -> None:
        with open(f"{source}/{name}", "w") as f:
            f.write(text)
        os.utime(f"{source}/{name}", (when, when))

    def run() -> list[str]:
        drain(text_stream(spark, source).writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/ckpt")
        return sorted(r[0] for r in spark.read.parquet(f"{scratch}/out").collect())

    land("a", "first\n", 100 * day)
    assert run() == ["first"]
    land("a", "again\n", 140 * day)
    land("b", "late\n", 50 * day)
    assert run() == ["first", "late"]
