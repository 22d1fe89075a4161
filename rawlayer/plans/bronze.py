"""The whole raw-layer job: preparation, then every raw load, and its rerun check.

Phase 1 turns delivered tables into landing files (zip chunks, city JSON
Lines, state XML lines).  Phase 2 loads every raw table: the zip chunks,
the county JSON stream, the state XML lines, the neighborhood CSV stream,
the supporting CSV files and the two JSON documents.  Steps of a phase run
concurrently as separate Spark jobs; phase 2 starts only after phase 1 has
finished.  Batch loads replace their targets and streams resume from their
checkpoints, so running the job again with no new files changes no table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from rawlayer.operators import convert, load, split, tables
from rawlayer.sources.landed import NEIGHBORHOOD_SCHEMA
from rawlayer.sources.tables import read_table
from rawlayer.streaming.county import ingest_json_stream
from rawlayer.streaming.neighborhood import ingest_csv_stream

ZIP_TABLE = "zip_ts_bronze"
COUNTY_TABLE = "county_ts_json_bronze"
STATE_TABLE = "state_ts_xml_bronze"
NEIGHBORHOOD_TABLE = "neighborhood_ts_dlt_bronze"
METRICS_TABLE = "all_available_metrics_bronze"
FIELDS_TABLE = "fields_per_level_bronze"


@dataclass
class Landing:
    """Where the delivered files are."""
    county_json: str
    neighborhood_csv: str
    supporting: dict[str, str] = field(default_factory=dict)  # raw table name -> headed CSV file
    multiline: tuple[str, ...] = ()  # those of them whose values hold line breaks
    metric_list: str = ""
    fields_per_level: str = ""


@dataclass
class Workspace:
    """Where the job writes: export folders and stream checkpoints (kept across runs)."""
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def run_together(spark: SparkSession, steps) -> None:
    """Run the steps concurrently, each in its own scheduler pool, so that with
    fair scheduling one large step cannot hold every executor slot."""
    def run(i, step):
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"step{i}")
        try:
            step()
        finally:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", None)

    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for f in [pool.submit(run, i, s) for i, s in enumerate(steps)]:
            f.result()


def _convert(spark: SparkSession, source: DataFrame, path: str, write, read) -> None:
    """Write ``source`` in another format and check that all its rows can be read back."""
    write(source, path)
    counts = convert.reconcile(source, read(spark, path)).first()
    if not counts["matches"]:
        raise ValueError(f"{counts['source_rows']} rows converted, but {counts['output_rows']} read back from {path}")


def run_bronze(spark: SparkSession, data_dir: str, landing: Landing, work: Workspace, namespace: str,
               mode: str = "replace") -> DataFrame:
    """Run both phases once and return ``table_name, rows`` for every raw table."""
    zips = read_table(spark, data_dir, "zip_monthly")
    tables.ensure_namespace(spark, namespace)
    t = lambda name: f"{namespace}.{name}"

    run_together(spark, [
        lambda: split.export_chunks(zips, work.path("zip_chunks"), 4, order_by=["line_no"], files_per_chunk=1),
        lambda: _convert(spark, read_table(spark, data_dir, "city_monthly"), work.path("city_json"),
                         convert.table_to_jsonl, convert.parsed_objects),
        lambda: _convert(spark, read_table(spark, data_dir, "state_monthly"), work.path("state_xml"),
                         convert.table_to_xml, convert.read_lines),
    ])

    steps = [
        lambda: load.load_parts(spark, split.chunk_paths(spark, work.path("zip_chunks"), 4), t(ZIP_TABLE), mode=mode,
                                schema=zips.schema, comment="Raw zip-level series from four chunk files"),
        lambda: ingest_json_stream(spark, landing.county_json, t(COUNTY_TABLE), work.path("ckpt/county"),
                                   comment="Raw county series from JSON Lines files"),
        lambda: load.ingest_lines(spark, work.path("state_xml"), t(STATE_TABLE), mode=mode,
                                  comment="Raw state series as unparsed XML lines"),
        lambda: ingest_csv_stream(spark, landing.neighborhood_csv, t(NEIGHBORHOOD_TABLE),
                                  work.path("ckpt/neighborhood"), NEIGHBORHOOD_SCHEMA,
                                  comment="Raw neighborhood series from CSV files"),
        lambda: load.load_json_array(spark, landing.metric_list, t(METRICS_TABLE),
                                     comment="Published list of available metrics"),
        lambda: load.load_json_map(spark, landing.fields_per_level, t(FIELDS_TABLE),
                                   comment="Fields published per geographic level"),
    ]
    for table, path in landing.supporting.items():
        steps.append(lambda table=table, path=path: load.load_file(
            spark, path, t(table), mode=mode, infer=False, multiline=table in landing.multiline,
            comment=f"Raw load of {path.rstrip('/').rsplit('/', 1)[-1]}"))
    run_together(spark, steps)
    return table_counts(spark, namespace)


def table_counts(spark: SparkSession, namespace: str) -> DataFrame:
    """``table_name, rows`` of every table in ``namespace`` (partial counts, one row each)."""
    names = [r.tableName for r in tables.list_tables(spark, namespace).collect()
             if "__staging_" not in r.tableName]
    frames = [spark.table(f"{namespace}.{n}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n in sorted(names)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


AUDIT = {"load_dt", "ingest_run_id"}


def fingerprint(spark: SparkSession, table: str) -> DataFrame:
    """Row count and an order-independent content hash of ``table``, leaving out
    load times and run ids (which a rerun legitimately changes)."""
    df = spark.table(table)
    cols = []
    for f in df.schema.fields:
        if f.name in AUDIT:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, MapType):
            c = F.to_json(F.array_sort(F.map_entries(c)))
        cols.append(c)
    h = F.xxhash64(*cols).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).alias("hash"))


def rerun_report(spark: SparkSession, data_dir: str, landing: Landing, work: Workspace,
                 namespace: str) -> DataFrame:
    """Run the job, then run every step again with the same files; per table the
    rows after each run and whether the contents are equal."""
    run_bronze(spark, data_dir, landing, work, namespace)
    names = sorted(r.table_name for r in table_counts(spark, namespace).collect())
    first = {n: fingerprint(spark, f"{namespace}.{n}").first() for n in names}
    run_bronze(spark, data_dir, landing, work, namespace)
    second = {n: fingerprint(spark, f"{namespace}.{n}").first() for n in names}
    rows = [(n, first[n].rows, second[n].rows, first[n] == second[n]) for n in names]
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint, equal boolean")


SOURCE_COLUMNS = ("source_path", "source_file")


def load_log(spark: SparkSession, namespace: str) -> DataFrame:
    """Per raw table and source file: rows, distinct load times and distinct run
    ids (0 where a table has no run id).  Each table is one partial aggregate
    grouped by its origin column; the per-file rows are unioned."""
    frames = []
    for name in sorted(r.tableName for r in tables.list_tables(spark, namespace).collect()
                       if "__staging_" not in r.tableName):
        df = spark.table(f"{namespace}.{name}")
        source = next((c for c in SOURCE_COLUMNS if c in df.columns), None)
        if source is None or "load_dt" not in df.columns:
            continue
        runs = F.count_distinct("ingest_run_id") if "ingest_run_id" in df.columns else F.lit(0)
        frames.append(df.groupBy(F.col(source).alias("source")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("load_dt").alias("load_times"),
            runs.cast("bigint").alias("run_ids")).select(F.lit(name).alias("table_name"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("source", F.regexp_replace(F.expr("url_decode(source)"), r"^.*/", ""))
