"""rawlayer: land raw files as auditable raw ("bronze") tables with Spark.

The package splits large tables into balanced chunks, converts tables to JSON
Lines and XML lines, loads CSV, text and JSON documents in batches, picks up
newly landed files through checkpointed Structured Streaming, stamps every row
with where and when it came from, and reports counts so that each load can be
reconciled and safely rerun.  On top of the raw layer it builds the current
(deduplicated) series and the checks and rollups a data team runs on them.

Everything is expressed with the DataFrame / SQL / Structured Streaming API so
that Catalyst plans the work and it scales out with the cluster.
"""

__all__ = ["session"]
