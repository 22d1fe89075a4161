"""Landing volume: files and lines landed per day and area, kept as a running stream total.

The inputs are landed-line tables (one row per line with its path and
landing time) read as streams, so the totals grow as landings are recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rawlayer.streaming.common import NO_AGE_LIMIT, drain, upsert_latest


def landing_volume_stream(spark: SparkSession, sources: dict[str, tuple[str, StructType, list[str]]],
                          table: str, checkpoint: str) -> None:
    """Maintain ``table``: lines per landing (``area, path, landed_at``).

    ``sources`` maps an area name to ``(folder of a landed-lines table, its
    schema, the columns that form the landed path)``.  Lines per landing are
    a streaming aggregate whose changed totals are merged in every batch.
    """
    frames = []
    for area, (folder, schema, path_cols) in sources.items():
        s = spark.readStream.schema(schema).options(**NO_AGE_LIMIT).parquet(folder)
        frames.append(s.select(F.lit(area).alias("area"), F.concat_ws("/", *path_cols).alias("path"),
                               "landed_at"))
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    agg = lines.groupBy("area", "path", "landed_at").agg(F.count(F.lit(1)).alias("lines"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        upsert_latest(updates, table, ["area", "path", "landed_at"], [F.col("_batch").desc()],
                      comment="Lines per landed file")

    drain(agg.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


def volume_by_day(landings: DataFrame) -> DataFrame:
    """Files (landings) and lines per area and calendar day of landing."""
    return landings.groupBy("area", F.to_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").cast("bigint").alias("lines"))
