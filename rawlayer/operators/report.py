"""Load reports: rows per part, previews and top-k listings of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def part_report(table: DataFrame, by: str = "part_id", key: str = "line_no",
                distinct: str = "zip_code") -> DataFrame:
    """Rows, key sum and distinct values per part (partial aggregates, one
    row per part), ordered by part."""
    return (table.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                                  F.sum(F.col(key).cast("decimal(38,0)")).alias("key_sum"),
                                  F.count_distinct(distinct).alias("zips"))
            .select(F.col(by).cast("int").alias(by), "rows",
                    F.col("key_sum").cast("decimal(38,0)").alias("key_sum"), "zips")
            .orderBy(by))


def row_counts(table: DataFrame, by: str | None = None) -> DataFrame:
    """Total rows, or rows per ``by`` ordered by it."""
    if by is None:
        return table.agg(F.count(F.lit(1)).alias("rows"))
    return table.groupBy(by).agg(F.count(F.lit(1)).alias("rows")).orderBy(by)


def preview(table: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows (a limit without ordering reads only what it needs)."""
    return table.limit(n)


def top_rows(table: DataFrame, order_by: list[str], n: int = 50, position: str = "position") -> DataFrame:
    """First ``n`` rows in ``order_by`` order with their 1-based position
    (planned as a top-k: each task keeps at most ``n`` rows)."""
    top = table.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).cast("int").alias(position), *table.columns)
