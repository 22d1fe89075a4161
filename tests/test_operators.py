"""Hand-written cases for the chunking, conversion, audit and load operators.

The small series below is invented for these tests.
"""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rawlayer.functions.audit import with_audit
from rawlayer.operators import convert, load, report, split, tables
from rawlayer.session import new_namespace
from rawlayer.sources import files, landed
from rawlayer.sources.files import read_csv, read_text_lines, with_line_numbers

SERIES_CSV = (
    "day,area,price,note\n"
    "2020-01-31,00501,100.5,plain\n"
    "2020-01-31,10001,,a&b\n"
    "2020-02-29,00501,12345678.0,<new>\n"
    '2020-02-29,10001,99.0,"x, y"\n'
    "2020-03-31,00501,101.0,\n"
)
SERIES_SCHEMA = "day date, area string, price double, note string"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _ns(spark, scratch, name):
    """A fresh namespace whose tables live under the test's scratch folder."""
    unique = f"{name}_{uuid.uuid4().hex[:8]}"
    tables.ensure_namespace(spark, unique, f"{scratch}/warehouse/{unique}")
    return unique


@pytest.fixture()
def series(spark, scratch):
    path = _write(f"{scratch}/in/series.csv", SERIES_CSV)
    df = read_csv(spark, path, schema=SERIES_SCHEMA)
    return df.withColumn("pos", F.monotonically_increasing_id())


def test_round_robin_in_file_order(series):
    out = split.split_round_robin(series, 4, order_by=["pos"]).orderBy("pos")
    assert [r.chunk_id for r in out.collect()] == [1, 2, 3, 4, 1]


def test_round_robin_balanced_and_complete(spark):
    n = 1003
    df = spark.range(n).withColumn("key", (F.col("id") * 7919) % n)
    out = split.split_round_robin(df, 4, order_by=["key"]).collect()
    sizes = sorted(sum(1 for r in out if r.chunk_id == c) for c in range(1, 5))
    assert sum(sizes) == n and sizes[-1] - sizes[0] <= 1
    assert all(r.chunk_id == (r.key % 4) + 1 for r in out)


def test_two_rows_make_two_chunks_and_load(spark, scratch, series):
    two = series.where(F.col("pos") < 2).drop("pos")
    path = f"{scratch}/chunks"
    split.export_chunks(two.withColumn("pos", F.monotonically_increasing_id()).drop("pos"), path, 4,
                        order_by=["day", "area"], files_per_chunk=1)
    present = sorted(d for d in os.listdir(path) if d.startswith("part_id="))
    assert present == ["part_id=1", "part_id=2"]
    ns = _ns(spark, scratch, "t_two")
    parts = {k: f"{path}/part_id={k}" for k in (1, 2)}
    load.load_parts(spark, parts, f"{ns}.chunks", schema=SERIES_SCHEMA)
    assert spark.table(f"{ns}.chunks").count() == 2


def test_inference_drops_leading_zeros_unless_schema_given(spark, scratch):
    path = _write(f"{scratch}/s.csv", SERIES_CSV)
    inferred = read_csv(spark, path, infer=True)
    assert dict(inferred.dtypes)["area"] == "int"
    typed = read_csv(spark, path, schema=SERIES_SCHEMA)
    assert typed.first().area == "00501"


def test_json_lines_omit_nulls(spark, scratch, series):
    path = f"{scratch}/json"
    convert.table_to_jsonl(series.where(F.col("area") == "10001").drop("pos").limit(1), path)
    line = read_text_lines(spark, path).first().value
    assert json.loads(line) == {"day": "2020-01-31", "area": "10001", "note": "a&b"}


def test_xml_unescaped_matches_plain_concatenation(series):
    row = convert.to_xml_lines(series.drop("pos").where(F.col("note") == "a&b"), escape=False).first().xml
    assert row == "<row><day>2020-01-31</day><area>10001</area><price></price><note>a&b</note></row>"


def test_xml_escapes_markup_and_writes_plain_decimals(series):
    rows = {r.xml for r in convert.to_xml_lines(series.drop("pos")).collect()}
    assert any("<note>a&amp;b</note>" in r for r in rows)
    assert any("<note>&lt;new&gt;</note>" in r for r in rows)
    assert any("<price>12345678.0</price>" in r for r in rows)
    assert any("<price>100.5</price>" in r for r in rows)


def test_xml_round_trip_and_newline_stays_one_line(spark, scratch):
    df = spark.createDataFrame([("a\nb", 1.0), ("x<y&z", None)], "note string, price double")
    path = f"{scratch}/xml"
    convert.table_to_xml(df, path)
    lines = convert.read_lines(spark, path)
    assert convert.reconcile(df, lines).first().matches
    back = convert.parse_xml_lines(lines, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_audit_name_clash_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "load_dt int")
    with pytest.raises(ValueError):
        with_audit(df, "copy_into_csv", source="x")


def test_replace_is_idempotent_and_append_adds(spark, scratch):
    path = _write(f"{scratch}/series.csv", SERIES_CSV)
    ns = _ns(spark, scratch, "t_modes")
    for _ in range(2):
        load.load_file(spark, path, f"{ns}.rep", mode="replace", schema=SERIES_SCHEMA)
    assert spark.table(f"{ns}.rep").count() == 5
    for _ in range(2):
        load.load_file(spark, path, f"{ns}.app", mode="append", schema=SERIES_SCHEMA)
    assert spark.table(f"{ns}.app").count() == 10


def test_reload_one_part_keeps_the_others(spark, scratch):
    base = f"{scratch}/sp ace"
    parts = {k: _write(f"{base}/part{k}.csv", f"k,v\n{k},{k * 10}\n{k},{k * 11}\n") for k in (1, 2, 3)}
    ns = _ns(spark, scratch, "t_parts")
    load.load_parts(spark, parts, f"{ns}.p", schema="k int, v int", comment="it's \"quoted\"")
    before = {r.part_id: r.load_dt for r in spark.table(f"{ns}.p").select("part_id", "load_dt").collect()}
    load.load_parts(spark, {2: parts[2]}, f"{ns}.p", schema="k int, v int")
    after = spark.table(f"{ns}.p").collect()
    assert len(after) == 6
    assert {r.part_id for r in after if r.load_dt != before[r.part_id]} == {2}
    assert all(r.k == r.part_id for r in after)
    assert tables.comment_of(spark, f"{ns}.p") == "it's \"quoted\""


def test_reordered_header_fails_and_leaves_table(spark, scratch):
    good = _write(f"{scratch}/good.csv", "k,v\n1,2\n")
    bad = _write(f"{scratch}/bad.csv", "v,k\n3,4\n")
    ns = _ns(spark, scratch, "t_hdr")
    load.load_parts(spark, [good], f"{ns}.p", schema="k int, v int")
    with pytest.raises(Exception):
        load.load_parts(spark, {1: bad}, f"{ns}.p", schema="k int, v int")
    assert [tuple(r) for r in spark.table(f"{ns}.p").select("k", "v").collect()] == [(1, 2)]


def test_mistyped_value_fails_replace_and_keeps_old_table(spark, scratch):
    good = _write(f"{scratch}/ok.csv", "k,v\n1,2\n")
    bad = _write(f"{scratch}/typo.csv", "k,v\n1,two\n")
    ns = _ns(spark, scratch, "t_typo")
    load.load_file(spark, good, f"{ns}.t", schema="k int, v int")
    with pytest.raises(Exception):
        load.load_file(spark, bad, f"{ns}.t", schema="k int, v int")
    assert spark.table(f"{ns}.t").count() == 1


def test_json_array_document(spark, scratch):
    path = _write(f"{scratch}/m/metrics.json", '[\n  "a",\n  "b",\n  "a"\n]\n')
    ns = _ns(spark, scratch, "t_doc")
    load.load_json_array(spark, path, f"{ns}.m")
    assert sorted(r.metric for r in spark.table(f"{ns}.m").collect()) == ["a", "a", "b"]


def test_json_map_document_drops_empty_and_null(spark, scratch):
    path = _write(f"{scratch}/f/fields.json", '{\r\n "A": ["x", "y"],\r\n "B": [],\r\n "C": null\r\n}')
    ns = _ns(spark, scratch, "t_map")
    load.load_json_map(spark, path, f"{ns}.f")
    assert sorted((r.level, r.field) for r in spark.table(f"{ns}.f").collect()) == [("A", "x"), ("A", "y")]


@pytest.mark.parametrize("doc", ['{"A": ["x"], "B": "y"}', "[oops"])
def test_wrong_shape_is_an_error_and_old_table_stays(spark, scratch, doc):
    good = _write(f"{scratch}/g/fields.json", '{"A": ["x"]}')
    bad = _write(f"{scratch}/b/fields.json", doc)
    ns = _ns(spark, scratch, "t_shape")
    load.load_json_map(spark, good, f"{ns}.f")
    with pytest.raises(ValueError):
        load.load_json_map(spark, bad, f"{ns}.f")
    assert spark.table(f"{ns}.f").count() == 1
    load.load_json_map(spark, bad, f"{ns}.f", strict=False)
    assert spark.table(f"{ns}.f").count() == 0


def test_line_numbers_are_exact_across_splits(spark, scratch):
    for k in range(3):
        _write(f"{scratch}/lines/d {k}/f.txt", "".join(f"{k} {i} {'x' * 30}\n" for i in range(80)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        rows = with_line_numbers(read_text_lines(spark, f"{scratch}/lines")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 240
    assert all(int(r.value.split()[1]) == r.line_no - 1 for r in rows)


def test_table_lifecycle_commands(spark, scratch):
    ns = _ns(spark, scratch, "t_life")
    df = spark.createDataFrame([(1,)], "a int")
    assert tables.create_if_absent(df, f"{ns}.x")
    assert not tables.create_if_absent(df, f"{ns}.x")
    tables.append(df, f"{ns}.x")
    tables.truncate(spark, f"{ns}.x")
    assert spark.table(f"{ns}.x").count() == 0
    tables.drop(spark, f"{ns}.x")
    with pytest.raises(AnalysisException):
        spark.table(f"{ns}.x").count()


def test_csv_conversions_reconcile(spark, scratch):
    path = _write(f"{scratch}/conv/series.csv", SERIES_CSV)
    rec = convert.csv_to_jsonl(spark, path, f"{scratch}/conv_json", schema=SERIES_SCHEMA).first()
    assert (rec.source_rows, rec.output_rows, rec.matches) == (5, 5, True)
    back = spark.read.schema(SERIES_SCHEMA).json(f"{scratch}/conv_json").collect()
    assert sorted(r.area for r in back) == ["00501", "00501", "00501", "10001", "10001"]
    rec = convert.csv_to_xml(spark, path, f"{scratch}/conv_xml", schema=SERIES_SCHEMA).first()
    assert rec.matches and rec.output_rows == 5


def test_row_counts_per_part(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (3,)], "part_id int")
    assert [tuple(r) for r in report.row_counts(df, "part_id").collect()] == [(1, 1), (2, 2), (3, 1)]
    assert report.row_counts(df).first().rows == 4


def test_xml_rejects_control_characters(spark, scratch):
    # The bell character below is made up for the test.
    df = spark.createDataFrame([("ok",), ("bell\x07",)], "note string")
    with pytest.raises(ValueError, match="1 rows"):
        convert.table_to_xml(df, f"{scratch}/bad_xml")


def test_conversions_write_the_requested_number_of_files(spark, scratch, series):
    df = series.drop("pos")
    convert.table_to_jsonl(df, f"{scratch}/one_json", files=1)
    convert.table_to_xml(df, f"{scratch}/two_xml", files=2)
    one = [f for f in os.listdir(f"{scratch}/one_json") if f.startswith("part-")]
    two = [f for f in os.listdir(f"{scratch}/two_xml") if f.startswith("part-")]
    assert len(one) == 1 and len(two) <= 2
    assert convert.read_lines(spark, f"{scratch}/two_xml").count() == 5


def test_parts_take_the_first_parts_schema(spark, scratch):
    first = _write(f"{scratch}/inf/p1.csv", "k,v\n1,2.5\n")
    second = _write(f"{scratch}/inf/p2.csv", "k,v\nx,3.5\n")
    ns = _ns(spark, scratch, "t_infer")
    load.load_parts(spark, [first], f"{ns}.p")
    assert dict(spark.table(f"{ns}.p").dtypes)["k"] == "int"
    with pytest.raises(Exception):
        load.load_parts(spark, {1: first, 2: second}, f"{ns}.p")
    assert spark.table(f"{ns}.p").count() == 1


def test_file_scans_are_split_in_line_order(spark, scratch):
    sizes = {"a": 700, "b": 1, "c": 0, "d": 950}
    lines = [f"{name}{k}" for name, size in sizes.items() for k in range(size)]
    for name, size in sizes.items():
        _write(f"{scratch}/in/{name}.csv", "text\n" + "".join(f"{name}{k}\n" for k in range(size)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900b")  # several splits a file
    try:
        scan = read_csv(spark, f"{scratch}/in", schema="text string")
        assert {r.text: r.chunk_id for r in split.split_round_robin(scan, 4).collect()} == \
            {line: k % 4 + 1 for k, line in enumerate(lines)}
        split.export_chunks(scan, f"{scratch}/out", 4, files_per_chunk=1)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for part in range(1, 5):
        folder = f"{scratch}/out/part_id={part}"
        [name] = [n for n in os.listdir(folder) if n.startswith("part-")]
        with open(f"{folder}/{name}") as f:
            assert f.read().split() == ["text", *lines[part - 1::4]]


def test_text_lines_get_one_run_id_per_run(spark, scratch):
    path = _write(f"{scratch}/lines/x.txt", "<row><a>1</a></row>\n<row><a>2</a></row>\n")
    ns = _ns(spark, scratch, "t_lines")
    r1 = load.ingest_lines(spark, path, f"{ns}.x", comment="lines")
    r2 = load.ingest_lines(spark, path, f"{ns}.x")
    rows = spark.table(f"{ns}.x").collect()
    assert r1 != r2 and len(rows) == 2 and {r.ingest_run_id for r in rows} == {r2}
    load.ingest_lines(spark, path, f"{ns}.x", mode="append")
    rows = spark.table(f"{ns}.x").collect()
    assert len(rows) == 4 and len({r.ingest_run_id for r in rows}) == 2
    assert all(r.ingest_mode == "pyspark_xml" and r.source_file.endswith("x.txt") for r in rows)


# Made-up lines, most of them deliberately broken, and whether each is one JSON object.
JSON_LINES = {
    '{"a": 1}': True, ' {"a": "x"} ': True, "{}": True, '{"a": {"b": [1, {"c": null}]}, "d": "}]"}': True, '{"a": "NaN"}': True,
    '{"a": 1} {"b": 2}': False, '{"a": 1}}': False, "{'a': 1}": False, '{"a": 1}, {"b": 2}': False, '{"a": 1': False,
    "[1]": False, "1": False, "null": False, "x": False, '{"a": 1}] [{"b": 2}': False, '{"a": 1}]}': False,
    '{"a": NaN}': False, '{"a": -Infinity}': False, '{"a": 1},': False, '{"a": 1}]': False, '{"a": 01}': False,
    '{"a": 1}, {"end": "1"}] {}': False, '[{"a": 1}': False, ', {"a": 1}': False, '{"a" 1}': False, '{"a": 1,}': False,
}


def test_only_one_whole_json_object_is_an_object(spark):
    df = spark.createDataFrame([(line,) for line in JSON_LINES], "line string")
    found = {r.line: r.ok for r in df.select("line", landed.json_object(F.col("line")).isNotNull().alias("ok")).collect()}
    assert found == JSON_LINES


def test_converted_lines_that_are_no_object_do_not_reconcile(spark, scratch):
    _write(f"{scratch}/out/x.json", "\n".join(JSON_LINES) + "\n")
    assert convert.parsed_objects(spark, f"{scratch}/out").count() == sum(JSON_LINES.values())


def test_emptied_part_loses_its_rows(spark, scratch):
    for k, rows in ((1, "a\n1\n"), (2, "a\n2\n3\n")):
        os.makedirs(f"{scratch}/{k}")
        with open(f"{scratch}/{k}/x.csv", "w") as f:
            f.write(rows)
    table = f"{new_namespace(spark, 'emptied')}.t"
    load.load_parts(spark, {1: f"{scratch}/1", 2: f"{scratch}/2"}, table, schema="a int")
    with open(f"{scratch}/2/y.csv", "w") as f:
        f.write("a\n")
    os.makedirs(f"{scratch}/none")
    with open(f"{scratch}/none/x.csv", "w") as f:
        f.write("a\n")
    load.load_parts(spark, {2: f"{scratch}/none"}, table, schema="a int")
    assert [(r.part_id, r.a) for r in spark.table(table).collect()] == [(1, 1)]


def test_empty_text_and_null_stay_apart_in_csv(spark, scratch):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "x")], "k int, v string")
    files.write_csv(df, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", schema="k int, v string")
    assert sorted(tuple(r) for r in back.collect()) == [(1, ""), (2, None), (3, "x")]


def test_overlapping_partition_overwrites_keep_the_setting(spark):
    key = "spark.sql.sources.partitionOverwriteMode"
    with tables._dynamic_partition_overwrite(spark):
        with tables._dynamic_partition_overwrite(spark):
            pass
        assert spark.conf.get(key) == "dynamic"
    assert spark.conf.get(key).lower() == "static"
