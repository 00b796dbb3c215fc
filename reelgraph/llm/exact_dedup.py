"""Exact de-duplication against a lasting index of text digests."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.common import ascii_lower, staged
from reelgraph.sources.sinks import output_root


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text with A-Z lower-cased; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


@dataclass(frozen=True)
class DigestIndex:
    """One row per known text, bucketed and sorted by digest, so that look-ups don't shuffle the index."""

    spark: SparkSession
    location: str
    buckets: int = 64

    @property
    def table(self) -> str:
        return "digest_index_" + hashlib.sha256(self.location.encode()).hexdigest()[:16]

    def read(self) -> DataFrame:
        place = self.location.replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{place}'")
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        rows.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Say of each document whether it stays, and add the texts that are new to ``index``.

    Texts that the index knows stay with the document that brought them; of the
    equal texts new in this batch, the one with the largest ``doc_id`` stays.
    Returns ``doc_id``, ``keep_id``, ``group_size`` (equal texts in this batch),
    ``kept`` and ``text_sha256``.

    Null texts equal empty ones.  Rows that share id and text are one document
    and get the same answer; a null id stays only if its whole group has none.
    An empty batch leaves the index as it is.  Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"))
    groups = staged(rows.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "digests")
    index.append(groups.join(index.read().hint("merge"), "digest", "left_anti"))
    # Written out, so that the join below has a shuffle on either side and can split a hot text.
    owners = staged(groups.drop("keep_id").join(index.read().hint("merge"), "digest"), "digest-owners")
    return rows.join(owners, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def new_index(spark: SparkSession, buckets: int = 64) -> DigestIndex:
    """An empty index in a new folder under the session's output folder."""
    return DigestIndex(spark, f"{output_root(spark)}/digest-index-{uuid.uuid4().hex}", buckets)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return deduplicate(spark.read.parquet(f"{folder}/documents.parquet"), new_index(spark))
