"""Landed deliveries as a stream.

The landing folder is read with the file stream source; the checkpoint
records which files were processed, so a restart resumes where it stopped.
A delivery repeated under the same ``seq`` (even in a later batch) is dropped
by the streaming de-duplication state, which is also checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgraph.sources import landing as L


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``readStream`` over a landing folder (or file glob) with the landing schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        # A single-file table: watch its folder for that file name only.
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


def routed_stream(stream: DataFrame) -> DataFrame:
    """One routed row per delivery seen so far; copies sharing ``seq`` appear once."""
    deduped = stream.dropDuplicates(["seq"])
    tagged = deduped.select("seq", "kind", "resource", "id", "lang", "page", "fetched_at", "body", L.classify().alias("_c"))
    return tagged.select("seq", "kind", "resource", "id", "lang", "page", "fetched_at", "body", "_c.outcome", "_c.status_code")


def start_routing(spark: SparkSession, source: str, output: str, quarantine: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start the routing stream: every delivery to ``output``, rejected ones with bodies to ``quarantine``.

    Both sinks are file sinks with their own checkpoints, so each is exactly once.
    """
    routed = routed_stream(read_landing_stream(spark, source, max_files_per_trigger))
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    routes = (routed.drop("body", "fetched_at").writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", f"{checkpoint}/routes")
              .trigger(**trigger).start())
    rejected = (routed.where(F.col("outcome") != L.ACCEPTED).writeStream.format("parquet").outputMode("append")
                .option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine")
                .trigger(**trigger).start())
    return [routes, rejected]


def run_routing(spark: SparkSession, source: str, output: str, quarantine: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed so far, then return the routed deliveries written."""
    for q in start_routing(spark, source, output, quarantine, checkpoint, max_files_per_trigger):
        q.awaitTermination()
    return spark.read.parquet(output)
