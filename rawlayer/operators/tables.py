"""Table operations on Parquet tables in the session catalog.

Create-if-absent, append, replace, partition replace, truncate, comment, drop
and listing.  Replacing keeps the old table intact when the new data fails to
parse: the new contents are written to a staging table first and swapped in
only after that write has committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlayer.session import held_setting


def quote(name: str) -> str:
    """Quote a possibly qualified name part by part."""
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def sql_string(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    clause = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{clause}")


def exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _set_aside(table: str) -> str:
    """Where :func:`replace` keeps the old table until the new one has its name."""
    return f"{table}__replaced"


def _restore(spark: SparkSession, table: str) -> None:
    """Bring back a table whose replacement stopped between its two renames."""
    if not exists(spark, table) and exists(spark, _set_aside(table)):
        spark.sql(f"ALTER TABLE {quote(_set_aside(table))} RENAME TO {quote(table)}")


def create_if_absent(df: DataFrame, table: str, partition_by: list[str] | None = None) -> bool:
    """Create an empty Parquet table with ``df``'s schema unless it exists.
    Returns True when the table was created."""
    spark = df.sparkSession
    _restore(spark, table)
    if exists(spark, table):
        return False
    writer = df.where(F.lit(False)).write.format("parquet").mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return True


def append(df: DataFrame, table: str) -> None:
    """Append rows, matching columns by name."""
    df.write.format("parquet").mode("append").saveAsTable(table)


def _in_table_order(df: DataFrame, table: str) -> DataFrame:
    cols = df.sparkSession.table(table).columns
    return df.select(*cols)


def _dynamic_partition_overwrite(spark: SparkSession):
    return held_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def replace_partitions(df: DataFrame, table: str) -> None:
    """Overwrite only the partitions present in ``df``; the others are kept.
    The new files are staged and moved in at commit, so a failed write leaves
    the table as it was."""
    spark = df.sparkSession
    with _dynamic_partition_overwrite(spark):
        _in_table_order(df, table).write.insertInto(table, overwrite=True)


def drop_partitions(spark: SparkSession, table: str, column: str, values: list[int]) -> None:
    """Remove whole partitions; absent ones are ignored."""
    for value in values:
        spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION (`{column}` = {int(value)})")


def replace(df: DataFrame, table: str, comment: str | None = None,
            partition_by: list[str] | None = None) -> None:
    """Replace a table's contents (creating it if absent).

    The rows are first written to a staging table; only when that succeeds is
    the old table set aside, the staging table renamed and the old one dropped.
    A parse failure leaves the old table untouched.  After a crash between the
    renames, the next :func:`replace` or :func:`create_if_absent` starts from
    the old table.
    """
    spark = df.sparkSession
    _restore(spark, table)
    staging = f"{table}__staging_{uuid.uuid4().hex[:8]}"
    writer = df.write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(staging)
    old = _set_aside(table)
    drop(spark, old)
    if exists(spark, table):
        spark.sql(f"ALTER TABLE {quote(table)} RENAME TO {quote(old)}")
    spark.sql(f"ALTER TABLE {quote(staging)} RENAME TO {quote(table)}")
    if partition_by:  # the catalog still has them where they were written
        spark.sql(f"REPAIR TABLE {quote(table)} SYNC PARTITIONS")
    drop(spark, old)
    if comment is not None:
        set_comment(spark, table, comment)


def truncate(spark: SparkSession, table: str) -> None:
    spark.sql(f"TRUNCATE TABLE {quote(table)}")


def drop(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")


def set_comment(spark: SparkSession, table: str, comment: str) -> None:
    spark.sql(f"COMMENT ON TABLE {quote(table)} IS {sql_string(comment)}")


def comment_of(spark: SparkSession, table: str) -> str | None:
    return spark.catalog.getTable(table).description


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """``namespace, tableName, isTemporary`` of the namespace's tables."""
    return spark.sql(f"SHOW TABLES IN {quote(namespace)}")


def row_count(spark: SparkSession, table: str) -> int:
    return spark.table(table).count()
