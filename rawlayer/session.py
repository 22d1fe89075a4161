"""Session helpers: a tuned local session and shared work folders.

Work folders (exported files, stream checkpoints, table locations) are placed
under the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by all executors, so nothing is written to a machine-local path.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Concurrent steps of a job share executors instead of queueing behind each other.
    "spark.scheduler.mode": "FAIR",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Listing many landed files: a few listing tasks each stat many paths,
    # rather than one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


def build_session(master: str = "local[8]", app: str = "rawlayer",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the package assumes."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_settings = threading.Lock()
_held: dict[str, list[str | None]] = {}


@contextmanager
def held_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give ``key`` a value for a while.  It holds for the whole session, so it
    stays until the last of several overlapping users is done."""
    with _settings:
        old = _held.setdefault(key, [])
        old.append(old[0] if old else spark.conf.get(key, None))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings:
            before = old.pop()
            if not old:
                spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, made current on the context.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or one
    already set on the context).  Only when none is set, a folder under the
    session's warehouse directory is used, which is shared wherever the
    warehouse is.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            named = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(named)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{checkpoint_root(spark)}/rawlayer/{safe}-{uuid.uuid4().hex[:12]}"


def new_namespace(spark: SparkSession, label: str) -> str:
    """Create a uniquely named namespace whose tables live under a fresh work folder."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label).lower()
    name = f"{safe}_{uuid.uuid4().hex[:10]}"
    location = new_work_dir(spark, f"ns_{safe}")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
