"""Shared pieces of the file streams: runs that drain the backlog, saved
schemas, idempotent per-batch writes and upserts.

Every stream here is checkpointed: a rerun resumes where the last one
stopped, and a file path already consumed is not read again.  Streams that
write through ``foreachBatch`` make each batch's write idempotent (keyed by
the batch id or by max-wins merges), so a batch replayed after a failure
does not add rows twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rawlayer.operators import tables
from rawlayer.session import checkpoint_root, held_setting
from rawlayer.sources.files import path_exists

#: Spark skips files older than this next to the newest one, and forgets consumed paths
#: as old. Late files must load and consumed paths must stay known, whatever their file time.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}


def drain(writer: DataStreamWriter, checkpoint: str, table: str | None = None) -> None:
    """Start ``writer`` with ``availableNow``: process every file present, then stop; block until done.

    Every batch lists its files anew; a few tasks list many files each, where Spark starts one for each file."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    spark = SparkSession.builder.getOrCreate()
    tasks = str(2 * spark.sparkContext.defaultParallelism)
    with held_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks):
        query = w.toTable(table) if table else w.start()
        query.awaitTermination()


@contextmanager
def shuffle_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Let streams that start here shuffle, and keep their state, in so many tasks."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(tasks))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def text_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of new files under ``source`` (sub-folders included), with file metadata."""
    reader = spark.readStream.option("recursiveFileLookup", "true").options(**NO_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.text(source)


def saved_schema(spark: SparkSession, location: str, schema: StructType | None = None,
                 infer=None) -> StructType:
    """The stream schema kept at ``location``.

    On the first run it is ``schema`` or, when none is given, ``infer()``
    (inferred once from the files present) and it is saved; later runs read
    it back, so the schema does not drift as new files arrive.  A given
    ``schema`` that differs from the saved one is an error.
    """
    text = spark.read.text(location).first() if path_exists(spark, location) else None
    if text is None:
        if schema is None:
            if infer is None:
                raise ValueError(f"no saved stream schema at {location} and none given")
            schema = infer()
        spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode("overwrite").text(location)
        return schema
    kept = StructType.fromJson(json.loads(text[0]))
    if schema is not None and kept != schema:
        raise ValueError(f"stream schema changed: saved {kept.simpleString()}, now {schema.simpleString()}")
    return kept


def write_batch_partition(df: DataFrame, table: str, batch_id: int, comment: str | None = None) -> None:
    """Write one micro-batch as the table partition ``_batch_id = batch_id``,
    replacing that partition if the batch is replayed."""
    rows = df.withColumn("_batch_id", F.lit(batch_id).cast("long"))
    if tables.create_if_absent(rows, table, partition_by=["_batch_id"]) and comment:
        tables.set_comment(df.sparkSession, table, comment)
    tables.replace_partitions(rows, table)


def upsert_latest(updates: DataFrame, table: str, keys: list[str], order: list, partition_by: str | None = None,
                  comment: str | None = None) -> None:
    """Merge ``updates`` into ``table``: per key, the row that sorts first under
    ``order`` wins, whether it was already there or just arrived.

    With ``partition_by`` the table is partitioned by that column and only the
    partitions the updates touch are read and rewritten, each by as few tasks as
    its size needs.  The merged rows are checkpointed before they overwrite what
    they were read from.
    """
    from rawlayer.sources.landed import latest_per_key

    spark = updates.sparkSession
    if tables.create_if_absent(updates, table, partition_by=[partition_by] if partition_by else None) and comment:
        tables.set_comment(spark, table, comment)
    old = spark.table(table)
    if partition_by:
        touched = [r[0] for r in updates.select(partition_by).distinct().collect()]
        old = old.where(F.col(partition_by).isin(touched))
    checkpoint_root(spark)
    merged = latest_per_key(old.unionByName(updates.select(*old.columns)), keys, order).checkpoint()
    if partition_by:
        tables.replace_partitions(merged.hint("rebalance", partition_by), table)
    else:
        tables.replace(merged, table, comment=tables.comment_of(spark, table))
