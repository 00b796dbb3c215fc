"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Cut a 64-bit fingerprint into a ring of eight bytes.  If two fingerprints
differ in three bits at most, then some byte starts a chain along the ring
whose first n bytes differ in at most 3n/8 bits, for every n.  So the first two
bytes of the chain are equal, and so are two of the next three.  Those four
bytes are the key by which candidates meet: 24 keys a fingerprint, each of 32
bits, lose no link and bring few false candidates together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.common import pair_blocks, staged, whole_groups
from reelgraph.llm.components import connected_components

BYTES = 8
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = list(zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans[at:at + HASHES_AT_ONCE]], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every document."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        compute, "doc_id long, fingerprint long")


def _chain_masks() -> list[tuple[int, int]]:
    """For each key: the bits that must be equal, and those of the five-byte chain, which may differ in one."""
    byte = [0xFF << (8 * i) for i in range(BYTES)]
    out = []
    for start in range(BYTES):
        chain = [byte[(start + i) % BYTES] for i in range(5)]
        out += [(sum(chain) - chain[loose], sum(chain)) for loose in (2, 3, 4)]
    return out


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the components of rows i and j; a label is the smallest row of its component."""
    while len(i):
        a, b = label[i], label[j]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, label[label]):
            label = label[label]
        open_ = label[i] != label[j]
        i, j = i[open_], j[open_]
    return label


def link_fingerprints(distinct: DataFrame, max_bits: int = 3, limit: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    Of a group of fingerprints that all lie close, it returns a tree, not all
    pairs.  ``max_bits`` may be 3 at most, for which the keys are made.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    masks = _chain_masks()
    chains = np.array([m[1] for m in masks], np.uint64)
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))))
        for i, (m, _) in enumerate(masks)])).alias("chain", "key"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            block, prints = (table.column(c).to_numpy() for c in ("block", "fingerprint"))
            own, chain = prints.view(np.uint64), chains[table.column("chain").to_numpy()]
            label, i, step = np.arange(len(own)), np.arange(len(own)), 0
            while len(i):
                step += 1
                i = i[i + step < len(own)]
                i = i[block[i] == block[i + step]]
                near = i[label[i] != label[i + step]]
                apart = own[near] ^ own[near + step]
                ok = np.bitwise_count(apart & chain[near]) <= 1
                near, apart = near[ok], apart[ok]
                near = near[np.bitwise_count(apart) <= max_bits]
                label = _join_labels(label, near, near + step)
            tied = np.flatnonzero(label != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[label[tied]]), pa.array(prints[tied])], ["a", "b"])

    return (pair_blocks(keyed, "key", "fingerprint", limit).select("block", "chain", "fingerprint")
            .repartition("block").sortWithinPartitions("block", "fingerprint")
            .mapInArrow(compare, "a long, b long").where("a != b").distinct())


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; ``component_id`` is the smallest ``doc_id`` that links reach.

    Documents without words, null texts included, have fingerprint zero and
    are linked like any other.  Repeated rows come back as often as they came.
    Null ids are linked too, but never name a component unless it has no other.
    """
    prints = staged(fingerprints(documents, shingle), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct, max_bits))
    placed = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    owners = staged(placed.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-owners")
    return prints.join(owners, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
