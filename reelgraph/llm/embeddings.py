"""Near-duplicate vectors by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) maps a vector near one of the 2d signed axes; close vectors mostly
share it.  A bucket joins the axes of several rotations, and each vector also
enters the buckets it nearly fell into.  Pairs that meet are then compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.common import staged
from reelgraph.llm.components import connected_components


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row, whose length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), n)
        step *= 2
    return x / math.sqrt(n)


def bucket_keys(x: np.ndarray, tables: int, axes: int, probes: int, seed: int) -> np.ndarray:
    """Keys of unit vectors: for each table the bucket of ``axes`` rotations, and ``probes`` near misses."""
    width = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng, keys = np.random.default_rng(seed), []
    rows = np.arange(len(x))
    for table in range(tables):
        first, second, gap = [], [], []
        for _ in range(axes):
            turned = x
            for _ in range(3):
                turned = hadamard(turned * rng.choice((-1.0, 1.0), width))
            size = np.abs(turned)
            best = size.argmax(1)
            top = size[rows, best]
            size[rows, best] = -1
            next_ = size.argmax(1)
            first.append(2 * best + (turned[rows, best] < 0))
            second.append(2 * next_ + (turned[rows, next_] < 0))
            gap.append(top - size[rows, next_])
        first, second, order = np.array(first), np.array(second), np.argsort(gap, axis=0)
        for probe in range(min(probes, axes) + 1):
            axis = first.copy()
            if probe:
                axis[order[probe - 1], rows] = second[order[probe - 1], rows]
            key = np.full(len(x), table, np.int64)
            for a in axis:
                key = key * (2 * width) + a
            keys.append(key)
    return np.array(keys)


@lru_cache(maxsize=64)
def tables_needed(length: int, axes: int, probes: int, threshold: float, missed: float, seed: int) -> int:
    """Tables after which at most a share ``missed`` of the pairs at the threshold has never met.

    The chance to meet in one table falls fast with longer keys and wider
    vectors, so it is measured on random pairs of just that cosine.
    """
    pairs, trials, rng = 256, 12, np.random.default_rng(seed + 1)
    one, other = rng.normal(size=(2, pairs, length))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    near = threshold * one + math.sqrt(1 - threshold ** 2) * other
    a, b = (bucket_keys(x, trials, axes, probes, seed).reshape(trials, -1, pairs) for x in (one, near))
    meet = (a[:, :, None] == b[:, None]).any((1, 2)).mean()
    return max(1, math.ceil(math.log(missed) / math.log(1 - min(max(meet, 1e-3), 0.999))))


def near_vectors(vectors: DataFrame, threshold: float = 0.9, missed: float = 1e-5, probes: int = 5, seed: int = 7) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors are linked if their cosine, in double precision, is ``threshold`` or
    more; every pair that hashing brings together is checked.  About a share of
    ``missed`` of the pairs just at the threshold never meets, and hardly any
    closer one, whatever the number and width of the vectors.  Equal vectors count as one until the links are counted, so
    a common vector costs no more than a rare one.

    Vectors that are null, empty or zero, or hold null or non-finite numbers,
    have no links.  Vectors of different lengths aren't compared.
    """
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    unusable = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("embedding").isNotNull() & ~unusable & F.exists("embedding", lambda v: v != 0)
    every = every.withColumn("copy", F.when(usable, F.sha2(F.concat_ws(",", F.col("embedding").cast("array<string>")), 256)))
    classes = staged(every.where("copy is not null").groupBy("copy").agg(F.min_by("embedding", "vec_id").alias("embedding"), F.min("vec_id").alias("class_id"),
                                                F.count(F.lit(1)).alias("copies")), "vector-classes")
    number = max(classes.count(), 2)

    def unit(column: pd.Series) -> np.ndarray:
        x = np.array(column.tolist(), float)
        x /= np.abs(x).max(1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def hash_all(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["embedding"].map(len)):
                # Longer keys for more vectors, so that buckets stay small at every size.
                axes = max(1, math.ceil(math.log(number) / math.log(max(128, 2 * length))))
                tables = tables_needed(length, axes, probes, threshold, missed, seed)
                keys = bucket_keys(unit(group["embedding"]), tables, axes, probes, seed)
                yield pd.DataFrame({"class_id": np.tile(group["class_id"], len(keys)), "length": np.int32(length), "bucket": keys.ravel()})

    keyed = staged(classes.select("class_id", "embedding").mapInPandas(hash_all, "class_id long, length int, bucket long").distinct(), "vector-buckets")
    other = keyed.select(F.col("class_id").alias("b"), "length", "bucket")
    pairs = keyed.withColumnRenamed("class_id", "a").join(other, ["length", "bucket"]).where("a < b").select("a", "b").distinct()

    # Scaled by the largest entry first: squares of very large or small numbers would overflow.
    scaled = F.transform("embedding", lambda v: v / F.array_max(F.transform("embedding", F.abs)))
    directed = classes.select("class_id", scaled.alias("v")).withColumn(
        "v", F.transform("v", lambda x: x / F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, y: s + y * y))))
    directed = staged(directed, "unit-vectors")
    dot = F.aggregate(F.zip_with("va", "vb", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    links = staged(pairs.join(directed.select(F.col("class_id").alias("a"), F.col("v").alias("va")), "a")
                   .join(directed.select(F.col("class_id").alias("b"), F.col("v").alias("vb")), "b")
                   .where(dot >= threshold).select("a", "b"), "vector-links")
    copies = classes.select("class_id", "copies")
    both = links.union(links.select("b", "a"))
    linked = both.join(copies.withColumnRenamed("class_id", "b"), "b").groupBy(F.col("a").alias("class_id")).agg(F.sum("copies").alias("near"))
    groups = connected_components(links).withColumnRenamed("node", "class_id")
    placed = staged(classes.select("copy", "class_id", "copies").join(linked, "class_id", "left").join(groups, "class_id", "left").select(
        "copy", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id")), "vector-groups")
    return every.join(placed, "copy", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links and its group of near copies."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
