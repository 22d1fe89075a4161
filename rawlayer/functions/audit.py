"""Audit columns stamped on every loaded row: when, from where, how and in which run."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_NAMES = ("load_dt", "source_path", "source_file", "ingest_mode", "ingest_run_id", "part_id")


def new_run_id() -> str:
    """One random id per run, shared by every row the run writes."""
    return str(uuid.uuid4())


def file_path() -> Column:
    """Path of the file each row was read from (file-source metadata)."""
    return F.col("_metadata.file_path")


def with_audit(df: DataFrame, ingest_mode: str, source_col: str = "source_path",
               source: str | Column | None = None, run_id: str | None = None,
               part_id: int | Column | None = None) -> DataFrame:
    """Append ``load_dt``, the origin column, ``ingest_mode`` and optionally
    ``ingest_run_id`` and ``part_id`` after the payload columns.

    The origin defaults to the file each row came from, so ``df`` must be a
    file scan (or keep ``_metadata`` reachable).  ``load_dt`` is one value per
    query (per micro-batch in a stream).  A payload column that already has an
    audit name is an error rather than being silently replaced.
    """
    names = ["load_dt", source_col, "ingest_mode"]
    if run_id is not None:
        names.append("ingest_run_id")
    if part_id is not None:
        names.append("part_id")
    clash = sorted(set(names) & set(df.columns))
    if clash:
        raise ValueError(f"payload already has audit column(s) {clash}")
    origin = file_path() if source is None else (F.lit(source) if isinstance(source, str) else source)
    cols = {"load_dt": F.current_timestamp(), source_col: origin, "ingest_mode": F.lit(ingest_mode)}
    if run_id is not None:
        cols["ingest_run_id"] = F.lit(run_id)
    if part_id is not None:
        cols["part_id"] = (F.lit(part_id) if isinstance(part_id, int) else part_id).cast("int")
    return df.withColumns(cols)
