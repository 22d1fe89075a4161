"""Round-robin chunks of a table and their export as headed CSV files.

Rows are numbered 1, 2, 3, ... in a given order and row ``r`` goes to chunk
``(r - 1) mod n + 1``: chunks are disjoint, cover the input and differ in size
by at most one, lower chunks taking the extras.  The numbering is exact and
distributed (see :mod:`rawlayer.operators.numbering`); the export is one
partitioned write, not one pass per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlayer.operators.numbering import rank_rows
from rawlayer.sources.files import csv_lines, path_exists, stable_part_names, with_line_numbers, write_csv


def split_round_robin(df: DataFrame, n: int = 4, order_by: list[str] | None = None,
                      name: str = "chunk_id", keep_number: bool = False) -> DataFrame:
    """Add ``name`` (1..n), assigning rows in ``order_by`` order round robin.
    ``order_by`` must order the rows totally for a repeatable split.  Without it,
    ``df`` must be a direct scan of text or CSV files, and rows keep their order:
    files by path, and lines as they stand.  That order needs no shuffle."""
    if order_by:
        numbered = rank_rows(df, order_by, name="_row_number")
    else:
        numbered = with_line_numbers(df, line_col="_row_number", through=True).drop("_path")
    out = numbered.withColumn(name, (F.pmod(F.col("_row_number") - 1, F.lit(n)) + 1).cast("int"))
    return out if keep_number else out.drop("_row_number")


def export_chunks(df: DataFrame, path: str, n: int = 4, order_by: list[str] | None = None,
                  files_per_chunk: int | None = None, sort_within: bool = True) -> DataFrame:
    """Replace ``path`` with the chunks of ``df`` as headed CSV files under
    ``path/part_id=<k>/``.  Files hold exactly the source columns.

    ``files_per_chunk=1`` gives one file per chunk (each chunk then passes
    through one writer task, which gets finished lines: all tasks share the
    work of making them); by default chunks are written by as many tasks
    as the data needs.  Returns the chunk assignment (source columns plus
    ``part_id``) that was written.
    """
    chunks = split_round_robin(df, n, order_by, name="part_id", keep_number=True)
    if files_per_chunk is None:
        out = chunks.sortWithinPartitions("part_id", "_row_number") if sort_within else chunks
        write_csv(out.drop("_row_number"), path, mode="overwrite", partition_by=["part_id"])
        stable_part_names(df.sparkSession, path)
        return chunks.drop("_row_number")
    number = F.col("_row_number")
    header, line = csv_lines(df)
    first = number <= n * files_per_chunk  # of its file
    lines = chunks.select("part_id", "_row_number", F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("line"))
    shard = F.pmod(F.floor((number - 1) / n), F.lit(files_per_chunk))
    task = ((F.col("part_id") - 1) * files_per_chunk + shard).cast("int")  # each file has a task of its own
    out = lines.repartitionById(n * files_per_chunk, task).sortWithinPartitions("part_id", "_row_number")
    (out.drop("_row_number").write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("part_id").text(path))
    stable_part_names(df.sparkSession, path, ending=".csv")
    return chunks.drop("_row_number")


def chunk_paths(spark: SparkSession, path: str, n: int = 4) -> dict[int, str]:
    """Folders of the chunks that :func:`export_chunks` wrote, by number; fewer than n for under n rows."""
    folders = {k: f"{path.rstrip('/')}/part_id={k}" for k in range(1, n + 1)}
    return {k: folder for k, folder in folders.items() if path_exists(spark, folder)}
