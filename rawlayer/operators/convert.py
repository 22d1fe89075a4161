"""Format conversions: tables to JSON Lines and to XML lines, and back.

XML lines are built with native string expressions (no UDF): ``<row>``, one
``<name>value</name>`` per column in table order, ``</row>``.  Values are
rendered as text (dates ``yyyy-MM-dd``, integers plain, doubles as their
shortest exact decimal); markup characters are escaped, and an empty element
stands for null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawlayer.functions.columns import shortest_double_text
from rawlayer.sources.files import read_csv, read_text_lines, stable_part_names, write_jsonl
from rawlayer.sources.landed import json_object

_XML_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_.\-]*$")


def xml_escape(c: Column, line_breaks: bool = True) -> Column:
    """Escape ``&`` first, then ``<`` and ``>`` (and line breaks, so a row stays one line)."""
    out = F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                    F.lit(">"), F.lit("&gt;"))
    if line_breaks:
        out = F.replace(F.replace(out, F.lit("\n"), F.lit("&#10;")), F.lit("\r"), F.lit("&#13;"))
    return out


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text of a value for XML: exact for every supported type."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return shortest_double_text(c.cast("double"))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return c.cast("string")


def to_xml_lines(df: DataFrame, row_tag: str = "row", escape: bool = True, column: str = "xml") -> DataFrame:
    """One XML line per row in ``column``; null is an empty element.

    ``escape=False`` writes text values unchanged (the result may then not be
    well-formed XML).
    """
    parts = [F.lit(f"<{row_tag}>")]
    for field in df.schema.fields:
        if not _XML_NAME.match(field.name):
            raise ValueError(f"column name {field.name!r} is not a valid XML element name")
        text = value_text(F.col(field.name), field.dataType)
        if escape and isinstance(field.dataType, T.StringType):
            text = xml_escape(text)
        parts += [F.lit(f"<{field.name}>"), F.coalesce(text, F.lit("")), F.lit(f"</{field.name}>")]
    parts.append(F.lit(f"</{row_tag}>"))
    return df.select(F.concat(*parts).alias(column))


def _shaped(df: DataFrame, files: int | None) -> DataFrame:
    """``files`` output files (a shuffle, so the work before it stays parallel);
    by default as many files as the data has partitions."""
    return df if files is None else df.repartition(files)


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite", files: int | None = None) -> None:
    """Write a one-column string frame as text files, replacing earlier output."""
    _shaped(lines, files).write.mode(mode).text(path)
    stable_part_names(lines.sparkSession, path)


def parse_xml_lines(lines: DataFrame, schema: T.StructType, column: str = "xml",
                    row_tag: str = "row") -> DataFrame:
    """Typed rows back from XML lines: each child element fills the column of
    its name, entities are decoded and an empty element is null."""
    opts = {"rowTag": row_tag, "ignoreSurroundingSpaces": "false", "dateFormat": "yyyy-MM-dd",
            "mode": "FAILFAST"}
    parsed = lines.select(F.from_xml(F.col(column), schema, opts).alias("_r")).select("_r.*")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return parsed.select(*cols)


# Characters XML 1.0 cannot represent, even as character references.
XML_FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def table_to_xml(df: DataFrame, path: str, row_tag: str = "row", escape: bool = True,
                 files: int | None = None) -> None:
    """Render ``df`` as XML lines and write them as text files under ``path``.

    With ``escape``, rows whose text holds a control character XML cannot
    represent are counted while the lines are written, and the conversion
    then fails with that count instead of leaving malformed lines unnoticed.
    """
    lines = to_xml_lines(df, row_tag, escape)
    if not escape:
        write_lines(lines, path, files=files)
        return
    obs = Observation()
    bad = F.sum(F.col("xml").rlike(XML_FORBIDDEN).cast("bigint")).alias("bad")
    write_lines(lines.observe(obs, bad), path, files=files)
    found = obs.get["bad"] or 0
    if found:
        raise ValueError(f"{found} rows hold control characters XML cannot represent; lines under {path}")


def table_to_jsonl(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as JSON Lines under ``path`` (null fields omitted)."""
    write_jsonl(_shaped(df, files), path)
    stable_part_names(df.sparkSession, path)


def null_cells(df: DataFrame) -> DataFrame:
    """One row: the number of null cells of ``df``."""
    total = sum((F.col(c).isNull().cast("bigint") for c in df.columns), F.lit(0).cast("bigint"))
    return df.agg(F.coalesce(F.sum(total), F.lit(0)).alias("null_cells"))


def reconcile(source: DataFrame, output: DataFrame, count_nulls: bool = False) -> DataFrame:
    """One row: ``source_rows``, ``output_rows`` and ``matches`` (equal counts),
    and with ``count_nulls`` the source's null cells as ``omitted_fields``.

    Both sides are tagged and counted in one aggregation (partial counts per
    task); no columns are read beyond those the null count needs."""
    nulls = sum((F.col(c).isNull().cast("bigint") for c in source.columns), F.lit(0).cast("bigint"))
    tagged = source.select(F.lit(0).alias("_side"), (nulls if count_nulls else F.lit(0)).alias("_nulls")) \
        .unionByName(output.select(F.lit(1).alias("_side"), F.lit(0).cast("bigint").alias("_nulls")))
    out = tagged.agg(F.count(F.when(F.col("_side") == 0, 1)).alias("source_rows"),
                     F.count(F.when(F.col("_side") == 1, 1)).alias("output_rows"),
                     F.coalesce(F.sum("_nulls"), F.lit(0)).cast("bigint").alias("omitted_fields"))
    out = out.withColumn("matches", F.col("source_rows") == F.col("output_rows"))
    cols = ["source_rows", "output_rows", "matches"] + (["omitted_fields"] if count_nulls else [])
    return out.select(*cols)


def read_lines(spark: SparkSession, path: str, column: str = "xml") -> DataFrame:
    return read_text_lines(spark, path).withColumnRenamed("value", column)


def parsed_objects(spark: SparkSession, path: str) -> DataFrame:
    """The JSON Lines under ``path`` that parse as one object each."""
    lines = read_lines(spark, path)
    return lines.where(json_object(F.col(lines.columns[0])).isNotNull())


def csv_to_jsonl(spark: SparkSession, src: str, dst: str, schema: T.StructType | str | None = None,
                 infer: bool = True, multiline: bool = False) -> DataFrame:
    """Convert headed CSV files to JSON Lines (one object per row) under
    ``dst`` and reconcile the row counts.  ``multiline`` is for values with
    line breaks; each file is then read by a single task.  Give ``schema`` to keep text such
    as leading zeros exactly; otherwise types are inferred once."""
    source = read_csv(spark, src, schema=schema, infer=infer, multiline=multiline)
    table_to_jsonl(source, dst)
    return reconcile(source, parsed_objects(spark, dst))


def csv_to_xml(spark: SparkSession, src: str, dst: str, schema: T.StructType | str | None = None,
               infer: bool = True, row_tag: str = "row", escape: bool = True,
               multiline: bool = False) -> DataFrame:
    """Convert headed CSV files to XML lines under ``dst`` and reconcile the
    number of lines with the source rows."""
    source = read_csv(spark, src, schema=schema, infer=infer, multiline=multiline)
    table_to_xml(source, dst, row_tag, escape)
    return reconcile(source, read_lines(spark, dst))
