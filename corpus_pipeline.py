"""From raw documents to training sequences.

Each stage works on all that the one before it kept, and is written out before
the next begins, so that a lost executor costs one stage at most.

Ids should be unique.  Rows that share an id are one document, which stays or
goes as a whole.  Rows without an id can't be told apart, so after grading they
all stay, once each.  Null texts are empty, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.common import staged
from reelgraph.llm.exact_dedup import deduplicate, new_index
from reelgraph.llm.mixing import mix
from reelgraph.llm.packing import pack
from reelgraph.llm.quality import grade, graded_labels, train
from reelgraph.llm.simhash import near_duplicates


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose id ``dropped`` has; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are probably well written and clean, by a model of the rated ones."""
    model = train(docs, graded_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    return grade(docs, model, least=2).where("accepted").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return without(docs, deduplicate(docs, new_index(spark)).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group whose fingerprints nearly agree."""
    return without(docs, near_duplicates(docs, shingle=3, max_bits=3).where("doc_id != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as the mix takes it, which may be none; rows without an id once."""
    copies = mix(docs).where("copies > 0 or doc_id is null").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    copies = copies.select(F.col("doc_id").alias("_id"), F.when(F.col("doc_id").isNull(), 1).otherwise(F.col("_copies")).alias("_copies"))
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of 1024-token sequences, related documents together."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", accept_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
