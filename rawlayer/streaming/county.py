"""County JSON Lines file streams.

Files landed under a folder are consumed once each, in micro-batches, as
text lines; each non-blank line is parsed as one JSON object.  Documented
fields become typed columns (quoted numbers count as numbers), other keys
are kept in ``extra_fields`` and a line that is not a JSON object keeps its
text in ``corrupt_line``, so nothing is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawlayer.functions.audit import new_run_id
from rawlayer.functions.columns import collapse_spaces, is_blank, with_once
from rawlayer.operators import tables
from rawlayer.sources import landed
from rawlayer.sources.files import relative_path, with_line_numbers
from rawlayer.streaming.common import drain, saved_schema, shuffle_tasks, text_stream, upsert_latest, write_batch_partition

BRONZE_COLUMNS = landed.COUNTY_FIELDS + ["extra_fields", "corrupt_line"]

# Types of the documented county fields.
COUNTY_TYPES = [("period", "date"), ("region_id", "bigint"), ("region_name", "string"),
                ("state_code", "string")] + landed.COUNTY_METRICS


def bronze_schema(fields: list[tuple[str, str]] = COUNTY_TYPES) -> T.StructType:
    """Payload schema of a JSON raw table: the typed fields, then
    ``extra_fields`` and ``corrupt_line``."""
    base = T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in fields))
    return T.StructType(base.fields + [T.StructField("extra_fields", T.MapType(T.StringType(), T.StringType())),
                                      T.StructField("corrupt_line", T.StringType())])


def infer_fields(spark: SparkSession, source: str) -> list[tuple[str, str]]:
    """Top-level keys of the JSON objects in the files under ``source``, all as
    text, in name order (one pass over the files present)."""
    lines = spark.read.option("recursiveFileLookup", "true").text(source)
    keys = lines.select(F.explode(F.map_keys(landed.json_object(F.col("value")))).alias("k")).distinct()
    found = [(r.k, "string") for r in keys.orderBy("k").collect()]
    if not found:
        raise ValueError(f"no JSON object under {source} to infer fields from")
    return found


def typed_fields(obj: Column, fields: list[tuple[str, str]]) -> list[Column]:
    """Columns of the given fields from a parsed object; numbers may be quoted."""
    return [landed.typed_text(obj[n], t).alias(n) if t not in ("string",) else obj[n].alias(n) for n, t in fields]


def parse_lines(lines: DataFrame, line: str = "line",
                fields: list[tuple[str, str]] = COUNTY_TYPES) -> DataFrame:
    """Non-blank lines to the payload columns (see module doc)."""
    rows = with_once(lines.where(~is_blank(F.col(line))), _obj=landed.json_object(F.col(line)))
    known = F.array(*[F.lit(n) for n, _ in fields])
    return rows.select(*[c for c in rows.columns if c != "_obj"],
                       *typed_fields(F.col("_obj"), fields),
                       extra_json_fields(F.col(line), F.col("_obj"), known).alias("extra_fields"),
                       F.when(F.col("_obj").isNull(), F.col(line)).alias("corrupt_line"))


# Variant types whose JSON text is the parser's own rendering of the value.
_SCALAR_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "BOOLEAN"]


def extra_json_fields(line: Column, obj: Column, known: Column) -> Column:
    """Keys of ``obj`` outside ``known``, each mapped to its value as JSON text
    (strings quoted, ``null`` for a JSON null, objects and arrays as compact
    JSON); null when there are none.  Only lines with such keys are parsed a
    second time (as variants) to tell strings, nulls and numbers apart."""
    has_extra = F.exists(F.map_keys(obj), lambda k: ~F.array_contains(known, k))
    values = F.map_filter(F.from_json(line, "map<string,variant>"), lambda k, v: ~F.array_contains(known, k))

    def as_json(k, v):
        kind = F.schema_of_variant(v)
        scalar = kind.isin(*_SCALAR_TYPES) | kind.startswith("DECIMAL")
        return F.when(F.is_variant_null(v), F.lit("null")).when(scalar, obj[k]).otherwise(F.to_json(v))

    return F.when(has_extra, F.transform_values(values, as_json))


def ingest_json_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       run_id: str | None = None, comment: str | None = None,
                       ingest_mode: str = "autoloader_json", files_per_batch: int | None = None,
                       fields: list[tuple[str, str]] | str | None = COUNTY_TYPES) -> str:
    """Append rows of JSON Lines files not consumed before to ``table``, then stop.

    ``fields`` are the typed payload columns (the documented county fields by
    default); ``"infer"`` takes every key found in the files of the first run
    as text.  Either way the stream schema is kept beside the checkpoint and
    reused by later runs.  Audit columns: ``source_file`` (the landed path),
    ``ingest_mode``, ``ingest_run_id`` (one per run, returned) and ``load_dt``
    (per batch).
    """
    run_id = run_id or new_run_id()
    given = None if fields == "infer" else bronze_schema(fields)
    schema = saved_schema(spark, f"{checkpoint.rstrip('/')}_schema", given,
                          infer=lambda: bronze_schema(infer_fields(spark, source)))
    payload = [(f.name, f.dataType.simpleString()) for f in schema.fields[:-2]]
    lines = text_stream(spark, source, files_per_batch).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"))
    rows = parse_lines(lines, fields=payload).select(
        *[n for n, _ in payload], "extra_fields", "corrupt_line", "source_file", F.lit(ingest_mode).alias("ingest_mode"),
        F.lit(run_id).alias("ingest_run_id"), F.current_timestamp().alias("load_dt"))
    drain(rows.writeStream.format("parquet").outputMode("append"), checkpoint, table)
    if comment is not None:
        tables.set_comment(spark, table, comment)
    return run_id


def _numbered_lines(batch: DataFrame, root: str) -> DataFrame:
    """A micro-batch of text lines with file name (relative to ``root``),
    landing time (file modification time) and exact line number."""
    numbered = with_line_numbers(batch)
    return numbered.select(relative_path("_path", root).alias("file_name"),
                           F.col("_landed").cast("timestamp_ntz").alias("landed_at"), "line_no",
                           F.col("value").alias("line"))


def _metadata_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    return text_stream(spark, source, files_per_batch).select(
        "value", "_metadata", F.col("_metadata.file_modification_time").alias("_landed"))


def ingest_with_quarantine(spark: SparkSession, source: str, root: str, table: str, quarantine: str,
                           checkpoint: str, run_id: str | None = None, ingest_mode: str = "autoloader_json",
                           files_per_batch: int | None = None) -> str:
    """Like :func:`ingest_json_stream`, but lines that are not JSON objects go to
    ``quarantine`` (``file_name, line_no, line``) instead of the raw table.

    Both tables are written per micro-batch as the partition of that batch, so
    a replayed batch rewrites both and they advance together.
    """
    run_id = run_id or new_run_id()

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(_numbered_lines(batch, root)).persist()
        good = parsed.where(F.col("corrupt_line").isNull()).select(
            *BRONZE_COLUMNS, F.col("file_name").alias("source_file"), F.lit(ingest_mode).alias("ingest_mode"),
            F.lit(run_id).alias("ingest_run_id"), F.current_timestamp().alias("load_dt"))
        bad = parsed.where(F.col("corrupt_line").isNotNull()).select("file_name", "line_no", "line")
        write_batch_partition(good, table, batch_id, "Raw county series from JSON Lines files")
        write_batch_partition(bad, quarantine, batch_id, "County JSON lines that are not JSON objects")
        parsed.unpersist()

    stream = _metadata_stream(spark, source, files_per_batch)
    drain(stream.writeStream.foreachBatch(handle), checkpoint)
    return run_id


CURRENT_COLUMNS = landed.COUNTY_FIELDS + ["file_name"]


def merge_current_stream(spark: SparkSession, source: str, root: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Keep ``table`` as the current county series: every batch of new lines is
    merged in by (region_id, period), the line of the latest landed file, then
    the greatest line number, winning.  The table is partitioned by period and
    a batch rewrites only the months it touches; merging is max-wins, so the
    result does not depend on batch sizes and a replayed batch changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _numbered_lines(batch, root)
        rows = parse_lines(lines).where(F.col("corrupt_line").isNull())
        rows = rows.where(F.col("period").isNotNull() & F.col("region_id").isNotNull())
        rows = rows.select(*landed.COUNTY_FIELDS, "file_name", F.col("landed_at").alias("_landed_at"),
                           F.col("line_no").alias("_line_no"))
        rows = rows.withColumn("region_name", collapse_spaces("region_name"))
        upsert_latest(rows, table, ["region_id", "period"],
                      [F.col("_landed_at").desc(), F.col("_line_no").desc()], partition_by="period",
                      comment="Current county series merged from the county JSON stream")

    drain(_metadata_stream(spark, source, files_per_batch).writeStream.foreachBatch(handle), checkpoint)


#: Tasks that keep the months' totals: one row a month needs few.
MONTH_TASKS = 4


def event_time_months(spark: SparkSession, source: str, table: str, checkpoint: str,
                      delay: str = "92 days", files_per_batch: int | None = 12) -> None:
    """Monthly event-time aggregates of the county stream with a watermark.

    The event time is the month a line reports.  Lines for a month the
    watermark has passed (``delay`` behind the latest month seen) are
    dropped as too late; open months keep updating.  ``table`` holds per
    month: ``lines``, ``sales`` and ``mean_value`` of the lines accepted.

    Each batch only writes the months it changed, as its own partition of
    ``<table>_updates``; they are merged into ``table`` once, after the last.
    """
    lines = text_stream(spark, source, files_per_batch).select(F.col("value").alias("line"))
    rows = parse_lines(lines).where(F.col("corrupt_line").isNull() & F.col("period").isNotNull())
    rows = rows.select(F.col("period").cast("timestamp").alias("event_time"), "sale_count", "value_idx_all")
    agg = (rows.withWatermark("event_time", delay).groupBy("event_time")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("sale_count").alias("sales"),
                F.avg("value_idx_all").alias("mean_value")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.select(F.to_date("event_time").alias("month"), "lines", "sales", "mean_value"),
                              f"{table}_updates", batch_id, "Months changed by each batch of the county stream")

    with shuffle_tasks(spark, MONTH_TASKS):
        drain(agg.writeStream.outputMode("update").foreachBatch(handle), checkpoint)
    if tables.exists(spark, f"{table}_updates"):
        updates = spark.table(f"{table}_updates").withColumnRenamed("_batch_id", "_batch")
        tables.replace(landed.latest_per_key(updates, ["month"], [F.col("_batch").desc()]), table,
                       comment="County lines per reported month, late lines dropped by watermark")
