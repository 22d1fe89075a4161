"""Keys that tell documents apart even where ids repeat or are missing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ID = (1 << 63) - 1


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id`` (a missing one sorts last), ``tag`` (of the text) and ``text``
    (null becomes empty).  Rows equal in id and text share a key."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return docs.select(order_id(F.col(f"`{id_col}`")).alias("id"),
                       F.hash(text).alias("tag"), text.alias("text"))


def order_id(column: Column) -> Column:
    return F.coalesce(column.cast("long"), F.lit(NO_ID))


def real_id(column: Column) -> Column:
    return F.when(column != NO_ID, column)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rows_where(docs: DataFrame, text_col: str, test: Callable[[pa.Array], list[bool]]) -> DataFrame:
    """The rows, with all their columns, whose texts pass a test on Arrow batches."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(test(batch.column("row").field(text_col)), pa.bool_()))
    packed = docs.select(F.struct("*").alias("row"))
    return packed.mapInArrow(task, packed.schema).select("row.*")
