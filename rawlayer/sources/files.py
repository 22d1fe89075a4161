"""File formats: faithful CSV, JSON Lines and text round trips, and file listings.

Spark's default CSV and JSON options lose information (timestamps cut to
milliseconds, embedded newlines split, leading zeros dropped by inference).
The options here keep every value: RFC 4180 quoting, microsecond timestamps,
empty field = null, and a declared schema when types must not drift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rawlayer.session import checkpoint_root

TS_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TS_LTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_WRITE = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": TS_NTZ, "timestampFormat": TS_LTZ,
}

# An empty field is null and a quoted empty one is empty text: the null marker
# is a character that no file holds, or both would read as null.
CSV_READ = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "\u0001",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": TS_NTZ, "timestampFormat": TS_LTZ,
}

JSON_WRITE = {"dateFormat": "yyyy-MM-dd", "timestampNTZFormat": TS_NTZ, "timestampFormat": TS_LTZ}


def csv_read_options(schema: StructType | str | None = None, infer: bool = True,
                     multiline: bool = False, strict: bool = True) -> dict:
    """Reader options: with a schema, headers are checked against it and a
    mistyped value fails the read (``strict``); without one, types are inferred
    or every column is text."""
    opts = dict(CSV_READ)
    opts["multiLine"] = str(multiline).lower()
    if schema is not None:
        opts["enforceSchema"] = "false"
        opts["mode"] = "FAILFAST" if strict else "PERMISSIVE"
    else:
        opts["inferSchema"] = str(infer).lower()
    return opts


def read_csv(spark: SparkSession, paths, schema: StructType | str | None = None, infer: bool = True,
             multiline: bool = False, strict: bool = True) -> DataFrame:
    """Headed CSV files (one path, a folder, or a list of them)."""
    reader = spark.read.options(**csv_read_options(schema, infer, multiline, strict))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def infer_csv_schema(spark: SparkSession, path: str, multiline: bool = False) -> StructType:
    """Schema CSV inference gives for one file or folder."""
    return read_csv(spark, path, infer=True, multiline=multiline).schema


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    writer = df.write.mode(mode).options(**CSV_WRITE).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per row; null fields are omitted."""
    df.write.mode(mode).options(**JSON_WRITE).json(path)


def read_text_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every line of the files under ``path`` as ``value`` (blank lines kept)."""
    return spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file with its whole text in ``value``; a document must fit one task."""
    return spark.read.text(path, wholetext=True)


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """``path, length, modificationTime`` of every file under ``path``.  Only
    metadata is read: the file contents are pruned from the scan."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime"))


def file_inventory(spark: SparkSession, root: str, areas: dict[str, str]) -> DataFrame:
    """Files under each landing area with their line and byte counts.

    ``areas`` maps an area name to its folder relative to ``root``.  Returns
    ``path`` (relative to ``root``), ``kind``, ``lines`` and ``bytes``.
    """
    root = root.rstrip("/")
    frames = []
    for kind, folder in areas.items():
        base = f"{root}/{folder.strip('/')}"
        listing = file_listing(spark, base).select(F.col("path").alias("_uri"), F.col("length").alias("bytes"))
        lines = (read_text_lines(spark, base).select(F.col("_metadata.file_path").alias("_uri"))
                 .groupBy("_uri").agg(F.count(F.lit(1)).alias("lines")))
        j = listing.join(lines, "_uri", "left").withColumn("kind", F.lit(kind))
        frames.append(j)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    rel = F.regexp_replace(F.expr("url_decode(_uri)"), r"^.*?" + _escape_regex(root) + "/", "")
    return out.select(rel.alias("path"), "kind", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                      F.col("bytes").cast("bigint"))


def _escape_regex(text: str) -> str:
    import re
    return re.escape(text.replace("file://", "").replace("file:", ""))


def with_line_numbers(df: DataFrame, path_col: str = "_path", line_col: str = "line_no",
                      broadcast_limit: int = 200_000, through: bool = False) -> DataFrame:
    """Add each row's exact 1-based line number in its file to a text file scan.
    With ``through``, numbers (then longs) run on through all files, by path.

    A scan reads every split of a file in order, so a row's position is the
    number of rows in earlier splits of the same file plus its position in its
    split.  Splits are counted in a small table (one row per split), whose
    running sums give the offsets; no file's rows are gathered in one task.
    ``df`` must be a direct file scan (``_metadata`` reachable, no shuffle yet).
    """
    x = df.withColumns({path_col: F.col("_metadata.file_path"),
                        "_block": F.col("_metadata.file_block_start"),
                        "_pos": F.monotonically_increasing_id()})
    splits = x.groupBy(path_col, "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    from pyspark.sql import Window
    files = Window.partitionBy(*[] if through else [path_col]).orderBy(path_col, "_block")
    earlier = files.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    checkpoint_root(df.sparkSession)
    splits = splits.checkpoint()  # or counting them and joining them would each read the files
    if splits.count() <= broadcast_limit:
        splits = F.broadcast(splits)
    j = x.join(splits, [path_col, "_block"])
    return j.withColumn(line_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long" if through else "int")) \
        .drop("_block", "_pos", "_first", "_offset")


def relative_path(uri_col, root: str):
    """Path of a file relative to ``root``, from a file URI as file metadata gives it."""
    decoded = F.expr(f"url_decode({uri_col})") if isinstance(uri_col, str) else uri_col
    return F.regexp_replace(decoded, r"^.*?" + _escape_regex(root.rstrip("/")) + "/", "")


def csv_lines(df: DataFrame) -> tuple[Column, Column]:
    """The header and the line of each row, as :func:`write_csv` writes them."""
    options = {k: v for k, v in CSV_WRITE.items() if k != "header"}
    return (F.to_csv(F.struct(*[F.lit(c).alias(c) for c in df.columns]), options),
            F.to_csv(F.struct(*df.columns), options))


def stable_part_names(spark: SparkSession, path: str, ending: str = "") -> int:
    """Rename the part files this job just wrote under ``path`` from
    ``part-<task>-<job uuid>...`` to ``part-<task>...``, so that rewriting the
    same data gives the same file paths (audit columns then stay equal on
    reruns).  An ``ending`` such as ``.csv`` takes the place of ``.txt``.
    Only file metadata is touched; returns the files renamed."""
    import re
    jvm = spark._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    root = Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    pattern = re.compile(r"^(part-\d+)-[0-9a-f-]{36}(?:-c\d+)?(\..*)?$")
    renamed = 0
    for status in fs.globStatus(Path(f"{path.rstrip('/')}/{{,*/}}part-*")):
        src = status.getPath()
        m = pattern.match(src.getName())
        if m:
            name = m.group(1) + (m.group(2) or "")
            fs.rename(src, Path(src.getParent(), name.removesuffix(".txt") + ending if ending else name))
            renamed += 1
    return renamed


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
