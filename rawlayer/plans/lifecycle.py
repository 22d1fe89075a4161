"""Table lifecycle and audit-stamp jobs over landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlayer.functions.audit import new_run_id, with_audit
from rawlayer.operators import tables
from rawlayer.sources.files import read_csv


def table_lifecycle(spark: SparkSession, csv_path: str, namespace: str, table: str = "county_crosswalk_bronze",
                    comment: str = 'County crosswalk, loaded "as is" from its CSV file') -> DataFrame:
    """Create, fill, append, truncate, replace, comment and drop a raw table made
    from one headed CSV file; one row per step with the rows after it."""
    tables.ensure_namespace(spark, namespace)
    name = f"{namespace}.{table}"
    rows = with_audit(read_csv(spark, csv_path, infer=False), "copy_into_csv_as_is")
    steps = []

    def record(step: str, value):
        steps.append((len(steps) + 1, step, value))

    tables.create_if_absent(rows, name)
    record("create_empty", tables.row_count(spark, name))
    tables.append(rows, name)
    record("append", tables.row_count(spark, name))
    tables.append(rows, name)
    record("append", tables.row_count(spark, name))
    tables.truncate(spark, name)
    record("truncate", tables.row_count(spark, name))
    tables.replace(rows, name)
    record("replace", tables.row_count(spark, name))
    tables.set_comment(spark, name, comment)
    if tables.comment_of(spark, name) != comment:
        raise RuntimeError("table comment did not read back as written")
    record("comment", tables.row_count(spark, name))
    tables.drop(spark, name)
    listed = [r.tableName for r in tables.list_tables(spark, namespace).collect()]
    record("drop", None if table not in listed else tables.row_count(spark, name))
    return spark.createDataFrame(steps, "step_no int, step string, rows bigint")


def stamp_files(spark: SparkSession, folder: str, table: str, ingest_mode: str = "copy_into_csv_as_is",
                run_id: str | None = None) -> str:
    """Load every headed CSV file under ``folder`` into ``table`` with
    ``load_dt, source_path, ingest_mode, ingest_run_id``; returns the run id."""
    run_id = run_id or new_run_id()
    rows = with_audit(read_csv(spark, folder, infer=False), ingest_mode, "source_path",
                      run_id=run_id)
    tables.replace(rows, table)
    return run_id


def stamp_summary(loaded: DataFrame) -> DataFrame:
    """Per source file: rows, distinct load times, distinct run ids and rows with a missing stamp."""
    missing = (F.col("load_dt").isNull() | F.col("source_path").isNull() | F.col("ingest_mode").isNull()
               | F.col("ingest_run_id").isNull())
    return loaded.groupBy(F.element_at(F.split(F.expr("url_decode(source_path)"), "/"), -1).alias("source")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("load_dt").alias("load_times"),
        F.count_distinct("ingest_run_id").alias("run_ids"),
        F.sum(missing.cast("bigint")).alias("null_stamps"))
