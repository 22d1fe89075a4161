"""Batch loaders into raw tables with audit columns.

Every loader reads its files once, stamps the audit columns and writes the
target once (no staging copy of each row).  ``mode="replace"`` is safe to
rerun; ``mode="append"`` adds the rows again, as a plain insert would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rawlayer.functions.audit import new_run_id, with_audit
from rawlayer.operators import tables
from rawlayer.sources.files import infer_csv_schema, read_csv, read_text_lines, read_whole_files


def _observed(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Count rows as they are written (no second pass over the input)."""
    obs = Observation()
    return rows.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _parts_map(parts) -> dict[int, str]:
    if isinstance(parts, dict):
        return {int(k): v for k, v in parts.items()}
    return {i + 1: p for i, p in enumerate(parts)}


def load_parts(spark: SparkSession, parts, table: str, mode: str = "replace",
               schema: StructType | str | None = None, comment: str | None = None,
               ingest_mode: str = "copy_into_csv") -> int:
    """Load numbered CSV parts into ``table`` partitioned by ``part_id``.

    ``parts`` is a list of paths (part ids 1, 2, ...) or a ``{part_id: path}``
    mapping; a path may be a file or a folder.  The schema is ``schema`` or
    the one inferred from the first part; every part must carry the same
    header, and a value that does not fit its type fails the load before the
    table changes.  The target is created with audit columns if absent.
    ``replace`` overwrites only the given parts; ``append`` adds them again.
    Returns the number of rows written, counted during the write.
    """
    mapping = _parts_map(parts)
    first = mapping[min(mapping)]
    if schema is None:
        schema = infer_csv_schema(spark, first)
    frames = []
    for part_id, path in sorted(mapping.items()):
        raw = read_csv(spark, path, schema=schema, strict=True)
        frames.append(with_audit(raw, ingest_mode, "source_path", part_id=part_id))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    created = tables.create_if_absent(rows, table, partition_by=["part_id"])
    rows, obs = _observed(rows)
    if mode == "replace":
        tables.replace_partitions(rows, table)
        emptied = [k for k, path in mapping.items() if read_csv(spark, path, schema=schema).isEmpty()]
        tables.drop_partitions(spark, table, "part_id", emptied)
    elif mode == "append":
        rows.select(*spark.table(table).columns).write.insertInto(table)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    if comment is not None and (created or comment != tables.comment_of(spark, table)):
        tables.set_comment(spark, table, comment)
    return obs.get["rows"]


def load_file(spark: SparkSession, path: str, table: str, mode: str = "replace",
              schema: StructType | str | None = None, infer: bool = True, multiline: bool = False,
              comment: str | None = None, ingest_mode: str = "copy_into_csv_as_is") -> int:
    """Load one headed CSV file (or folder) as-is into ``table`` with
    ``load_dt, source_path, ingest_mode``; returns the rows written."""
    raw = read_csv(spark, path, schema=schema, infer=infer, multiline=multiline)
    rows = with_audit(raw, ingest_mode, "source_path")
    tables.create_if_absent(rows, table)
    rows, obs = _observed(rows)
    if mode == "replace":
        tables.replace(rows, table, comment=comment)
    elif mode == "append":
        tables.append(rows, table)
        if comment is not None:
            tables.set_comment(spark, table, comment)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return obs.get["rows"]


def load_manifest(spark: SparkSession, manifest: dict[str, str], namespace: str, mode: str = "replace",
                  schemas: dict[str, StructType | str] | None = None, infer: bool = True,
                  comments: dict[str, str] | None = None, multiline: tuple[str, ...] = (),
                  ingest_mode: str = "copy_into_csv_as_is") -> DataFrame:
    """Load each ``{path: table}`` entry into ``namespace.table`` (namespace
    created if absent) and report ``table_name, table_rows, comment``.

    ``multiline`` names the tables whose values hold line breaks; a single
    task reads each of their files, while others are read in parallel."""
    tables.ensure_namespace(spark, namespace)
    schemas = schemas or {}
    comments = comments or {}
    for path, table in manifest.items():
        comment = comments.get(table, f"Raw load of {path.rstrip('/').rsplit('/', 1)[-1]}")
        load_file(spark, path, f"{namespace}.{table}", mode, schema=schemas.get(table), infer=infer,
                  multiline=table in multiline, comment=comment, ingest_mode=ingest_mode)
    reports = [spark.table(f"{namespace}.{t}").agg(F.count(F.lit(1)).alias("table_rows"))
               .select(F.lit(t).alias("table_name"), "table_rows",
                       F.lit(tables.comment_of(spark, f"{namespace}.{t}")).alias("comment"))
               for t in manifest.values()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def ingest_lines(spark: SparkSession, path: str, table: str, column: str = "xml", mode: str = "replace",
                 ingest_mode: str = "pyspark_xml", run_id: str | None = None,
                 comment: str | None = None) -> str:
    """Store every text line under ``path`` unparsed in ``column`` with
    ``load_dt, source_file, ingest_mode, ingest_run_id``.  Returns the run id."""
    run_id = run_id or new_run_id()
    lines = read_text_lines(spark, path).withColumnRenamed("value", column)
    rows = with_audit(lines, ingest_mode, "source_file", run_id=run_id)
    if mode == "replace":
        tables.replace(rows, table, comment=comment)
    elif mode == "append":
        tables.create_if_absent(rows, table)
        tables.append(rows, table)
        if comment is not None:
            tables.set_comment(spark, table, comment)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return run_id


def _documents(spark: SparkSession, path: str) -> DataFrame:
    return read_whole_files(spark, path).select(
        F.col("value").alias("_doc"), F.col("_metadata.file_path").alias("source_path"))


def _check(docs: DataFrame, ok, what: str, strict: bool) -> DataFrame:
    if not strict:
        return docs
    bad = docs.where(~F.coalesce(ok, F.lit(False))).select("source_path").limit(5).collect()
    if bad:
        raise ValueError(f"{what}: {[r.source_path for r in bad]}")
    return docs


_ARRAY_OF_STRINGS = ["ARRAY<STRING>", "ARRAY<VOID>"]


def load_json_array(spark: SparkSession, path: str, table: str, column: str = "metric",
                    strict: bool = True, comment: str | None = None,
                    ingest_mode: str = "json_text_parse") -> None:
    """Flatten JSON documents that are arrays of strings into one row per
    element (duplicates kept) and replace ``table`` with them.

    Each document is read whole (one per file) and its shape is checked before
    the table is touched; with ``strict=False`` a document of another shape
    gives no rows instead of an error.
    """
    docs = _documents(spark, path)
    shape = F.schema_of_variant(F.try_parse_json("_doc"))
    docs = _check(docs, shape.isin(*_ARRAY_OF_STRINGS), "not a JSON array of strings", strict)
    elems = docs.select(F.explode(F.from_json("_doc", "array<string>")).alias(column), "source_path")
    rows = elems.select(column, F.current_timestamp().alias("load_dt"), "source_path",
                        F.lit(ingest_mode).alias("ingest_mode"))
    tables.replace(rows, table, comment=comment)


def load_json_map(spark: SparkSession, path: str, table: str, key: str = "level", value: str = "field",
                  strict: bool = True, comment: str | None = None,
                  ingest_mode: str = "json_text_parse") -> None:
    """Flatten JSON documents that map names to arrays of strings into one row
    per key and element; keys whose value is null or empty give no row.  The
    shape is checked before ``table`` is replaced."""
    docs = _documents(spark, path)
    raw = F.from_json("_doc", "map<string,string>")
    value_ok = F.forall(F.map_values(raw), lambda v: v.isNull() | F.schema_of_variant(
        F.try_parse_json(v)).isin(*_ARRAY_OF_STRINGS))
    is_object = F.schema_of_variant(F.try_parse_json("_doc")).startswith("OBJECT<")
    docs = _check(docs, is_object & value_ok, "not a JSON object of string arrays", strict)
    parsed = docs.select(F.explode(F.from_json("_doc", "map<string,array<string>>")).alias(key, "_items"),
                         "source_path")
    rows = parsed.select(key, F.explode("_items").alias(value), "source_path")
    rows = rows.select(key, value, F.current_timestamp().alias("load_dt"), "source_path",
                       F.lit(ingest_mode).alias("ingest_mode"))
    tables.replace(rows, table, comment=comment)
