"""Session settings for running the catalogue jobs at scale.

The jobs are declarative, so most of the tuning is Spark's own: adaptive
execution re-plans joins from measured sizes (a side is broadcast only when it
measures under the threshold), coalesces small shuffle partitions and splits
skewed ones, which covers hot keys such as a title fetched millions of times
or the human class in the graph.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Target bytes per task for scans and shuffles.
PARTITION_BYTES = 128 * 1024 * 1024
BROADCAST_CONF = "spark.sql.autoBroadcastJoinThreshold"
# Size of the largest table that a job of many joins broadcasts by itself.
SMALL_BYTES = 1 << 20


def recommended_conf(total_cores: int, shuffle_bytes: int | None = None) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` task slots.

    ``shuffle_bytes``, the expected size of the largest shuffle, sizes the
    initial shuffle partitions at about 128 MB each (AQE coalesces the rest);
    without it, three partitions per core.
    """
    partitions = max(total_cores * 3, (shuffle_bytes or 0) // PARTITION_BYTES)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.json.enablePartialResults": "true",
        # The streams' de-duplication state keeps every delivery number seen;
        # RocksDB holds it on local disk instead of the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def configure(builder: SparkSession.Builder, total_cores: int, shuffle_bytes: int | None = None) -> SparkSession.Builder:
    for key, value in recommended_conf(total_cores, shuffle_bytes).items():
        builder = builder.config(key, value)
    return builder


def byte_count(setting: str) -> int:
    """Bytes that a Spark size setting such as ``10m`` or ``10485760b`` stands for."""
    text = setting.strip().lower().removesuffix("b")
    units = "kmgtp"
    return int(text[:-1]) << 10 * (units.index(text[-1]) + 1) if text[-1] in units else int(text)


def small_broadcasts(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Run ``job`` so that Spark broadcasts only tables of up to ``SMALL_BYTES`` by itself; others are joined by shuffles.

    Each broadcast table passes through the driver.  Spark's own limit is meant
    for single queries: a job of a hundred joins would send the driver a
    hundred times as much.  A lower limit of the session stays, and tables
    marked with ``F.broadcast`` are broadcast as before.
    """

    @wraps(job)
    def run(spark: SparkSession, root: str) -> DataFrame:
        before = spark.conf.get(BROADCAST_CONF)
        spark.conf.set(BROADCAST_CONF, str(min(byte_count(before), SMALL_BYTES)))
        try:
            return job(spark, root)
        finally:
            spark.conf.set(BROADCAST_CONF, before)

    return run
