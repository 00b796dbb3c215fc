"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.sources.sinks import write_and_read

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then survive lost executors without repeating the work behind it.
    """
    return write_and_read(df, f"corpus-{name}")


def ascii_lower(text: Column) -> Column:
    """Text with only A-Z lower-cased.  ``lower`` has a fast path for texts that are all ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The batches of a partition sorted by ``key`` (an integer), re-cut so that no group spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        values = batch.column(key).to_numpy()
        starts = np.flatnonzero(values[1:] != values[:-1]) + 1
        first = held[0].column(key)[0].as_py()
        if len(starts) or first != values[0]:
            cut = int(starts[-1]) if len(starts) else 0
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def pair_blocks(rows: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Deal ``rows`` into blocks in which to compare them, in a new column ``block``.

    Any two rows of one key meet in a block, and a block holds about two times
    ``limit`` rows at most: the rows of a larger key are dealt into parts, and
    each pair of parts is a block of its own.
    """
    parts = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
             .select(key, F.ceil(F.col("_n") / limit).cast("int").alias("_parts")))
    part = F.pmod(F.xxhash64(member), F.col("_parts")).cast("int")
    dealt = rows.join(parts, key, "left").withColumn("_part", F.coalesce(part, F.lit(0))).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_parts") - 1, F.lit(0)))))
    return dealt.withColumn(
        "block", F.xxhash64(key, F.least("_part", "_other"), F.greatest("_part", "_other"))
    ).drop("_parts", "_part", "_other")
