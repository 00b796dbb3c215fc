"""Shards of nearly equal size, cut at splitters drawn from a weighted sample of keys."""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.llm.common import staged


def choose_splitters(sized: DataFrame, ranges: int, sample: int, total: int) -> list[int]:
    """Upper bounds of key ranges that hold about equal sizes.

    About ``sample`` keys are drawn, each with a chance in proportion to its
    size; the draw hashes the row, so that reruns agree.  A key that fills more
    than a range by itself gets a range of its own.
    """
    chance = F.col("size") * sample / max(total, 1)
    uniform = F.pmod(F.xxhash64("key", "doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = sized.withColumn("draws", F.floor(chance) + (uniform < chance - F.floor(chance)).cast("int")).where("draws > 0")
    keys = drawn.groupBy("key").agg(F.sum("draws").alias("draws")).orderBy("key").collect()
    bounds, passed, all_draws = [], 0, sum(r.draws for r in keys)
    for row in keys:
        before, passed = passed * ranges // all_draws, passed + row.draws
        crossed = passed * ranges // all_draws - before
        if crossed > 1:
            bounds.append(row.key - 1)
        if crossed:
            bounds.append(row.key)
    return sorted(set(bounds))


def shard(documents: DataFrame, shards: int = 8, ranges_per_shard: int = 256, rows_per_range: int = 1_000_000,
          sample_per_range: int = 20) -> DataFrame:
    """Put every document into a shard so that the shards' bytes are nearly equal.

    Documents are ordered by a hash of their text, so equal texts lie together
    unless there are so many that they would overfill a range; such a range is
    divided by document id.  Returns ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus one), ``text_crc32``, ``shard`` and ``slot``, the place in the
    shard, from 0 without gaps.

    The driver holds a bounded sample of keys (``sample_per_range`` for each
    range) and one row per range, never the documents.  Null texts have no
    bytes.  Repeated rows keep a slot each.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = staged(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("key"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    ranges = max(shards * ranges_per_shard, rows // rows_per_range)
    bounds = choose_splitters(sized, ranges, ranges * sample_per_range, total)
    average = total / ranges

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect.bisect_left(bounds, k)).astype("int32")

    ranged = staged(sized.withColumn("range", range_of("key")), "ranges")
    # A range far over the average is one hot text or an unlucky draw: divide it.
    parts = ranged.groupBy("range").agg(F.greatest(F.lit(1), F.ceil(F.sum("size") / (2 * average or 1))).cast("int").alias("parts"))
    cells = ranged.join(parts, "range").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    # One row per cell, about as many as ranges, whatever the number of documents.
    line = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    weights = cells.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    placed = weights.withColumn("before", F.coalesce(F.sum("bytes").over(line), F.lit(0))).withColumn(
        "shard", F.least(F.floor((F.col("before") + F.col("bytes") / 2) * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
    inside = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("first_slot", F.coalesce(F.sum("rows").over(inside), F.lit(0))).select("range", "part", "shard", "first_slot")
    order = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    return cells.join(placed, ["range", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.row_number().over(order) - 1).cast("long").alias("slot"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
