"""Ranks and positions that stay distributed.

``row_number()`` over a window with no partition moves every row into one
task, and a window partitioned by a hot key does the same for that key.  The
helpers here sort with range partitioning instead, pin the sorted partitions
with a reliable checkpoint, and derive positions from per-partition counts, so
no task ever holds more than one sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    import tempfile

    path = tempfile.mkdtemp(prefix="reelgraph-checkpoints-")
    sc.setCheckpointDir(path)
    return path


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with their 1-based rank.

    The limit runs as a per-partition top-k merged once (TakeOrderedAndProject);
    the rank window then only sees the ``k`` survivors.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_all(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Every row with its 1-based rank in ``order``, without a single-task window."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: a broadcast whose size is bounded by the partition count.
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_start"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_start") + 1).cast("int")
    )
    return ranked.drop("_pid", "_mid", "_n", "_start", "_offset")


def position_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """1-based position of each row inside its group, in ``order``.

    Equivalent to ``row_number().over(partitionBy(group).orderBy(order))`` but a
    hot group is split over several range partitions instead of one task.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    sorted_df = (
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pieces = sorted_df.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_start"))
    # A group spans at most as many pieces as there are partitions.
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = sorted_df.join(pieces, ["_pid", *group])
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_start") + 1).cast("int")
    ).drop("_pid", "_mid", "_n", "_start", "_offset")
