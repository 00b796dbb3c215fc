"""Landed documents decoded as they arrive, into a log from which tables are rebuilt.

The stream keeps no state: it decodes each delivery once and appends it.  The
file sink records which files were read and written, so a restart loses and
repeats nothing.  What :mod:`reelgraph.plans.replays` makes of the log depends
on delivery numbers alone, so neither the order of arrival nor the cut into
batches matters, and copies of a delivery have no effect.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelgraph.sources.documents import DocumentLog, decoded
from reelgraph.streaming.landing import read_landing_stream


def start_document_log(spark: SparkSession, source: str, location: str, checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start appending what lands in ``source`` to the log at ``location``."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (decoded(read_landing_stream(spark, source, max_files_per_trigger)).writeStream.format("parquet").outputMode("append")
            .option("path", location).option("checkpointLocation", checkpoint).trigger(**trigger).start())


def follow_landing(spark: SparkSession, source: str, location: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DocumentLog:
    """Append everything landed so far and return the log."""
    start_document_log(spark, source, location, checkpoint, max_files_per_trigger).awaitTermination()
    return DocumentLog(spark.read.parquet(location))
