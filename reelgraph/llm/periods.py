"""Stretches of a text that repeat the same words over and over."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def periodic_runs(words: np.ndarray, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal run in ``words`` (integers), by start, then period.

    A run repeats its smallest period ``times`` times at least (three or more)
    and has ``least`` words or more.  All factors of length 1, 2, 4, ... get names, each made of
    the names of its two halves, so that equal factors have equal names.  Where
    two neighbouring occurrences of a factor fit into a window of twice its
    length, their distance is a period of what they cover.  Inside a run every
    factor comes again at that distance, so the occurrences form arithmetic
    progressions, and those of neighbouring starts cover the whole run: the
    first start whose factor doesn't come again at that distance ends it.
    Longer factors would find a short period again; each is taken from the
    shortest factors that are at least as long as the period.
    """
    if times < 3:
        raise ValueError("shorter runs may have no two occurrences of the factors looked at")
    n, size = len(words), 1
    starts, names = np.arange(n), np.asarray(words, np.int64)
    found = []
    while times * (size // 2 + 1) <= n and len(starts):
        order = np.argsort(names, kind="stable")
        starts, names = starts[order], names[order]
        again = names[1:] == names[:-1]
        gaps = starts[1:] - starts[:-1]
        near = again & (gaps <= size) & (gaps > size // 2)
        if near.any():
            at, period = starts[:-1][near], gaps[near]
            order = np.lexsort((at, period))
            at, period = at[order], period[order]
            cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(period) != 0)) + 1
            first, last = np.r_[0, cut], np.r_[cut, len(at)] - 1
            length = at[last] - at[first] + size + period[first]
            long = length >= np.maximum(least, times * period[first])
            found += zip(at[first][long].tolist(), length[long].tolist(), period[first][long].tolist())
        # A factor that occurs once is in no run, and neither is a longer one that begins or ends with it.
        repeated = np.r_[False, again] | np.r_[again, False]
        name = np.full(n + size, -1)
        name[starts[repeated]] = np.cumsum(np.r_[True, ~again])[repeated] if n else []
        starts = np.flatnonzero((name[:n] >= 0) & (name[size:] >= 0))
        names = name[starts] * (n + 1) + name[starts + size]
        size *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: Iterable[tuple[int, int, int]]) -> bytes:
    """The words left when each run keeps only its first period, joined by a space."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0))


def find_runs(documents: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` (the text without the repeats) of every document.

    Words are what lies between ASCII white space.  Each run has the number of
    its first word (from 0), its length and its period in words.  Runs of
    different periods may overlap.

    Null texts are empty and have no runs.  Repeated rows come back as often as
    they came, and ids may be null.  A document is one row of one task,
    whatever its length; time grows with its length times the logarithm of
    its longest repeated passage.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_runs, collapsed = [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                runs = periodic_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)), least, times)
                all_runs.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                collapsed.append(without_repeats(words, runs).decode(errors="replace"))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(all_runs, kind), pa.array(collapsed, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        find, RUNS)


def run_report(found: DataFrame) -> DataFrame:
    """One line per document of :func:`find_runs`: how many runs, the longest one, and digests of all runs and of the text left."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *[r[k].cast("string") for k in ("start", "length", "period")])), "\n")
    every = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.withColumn("_top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_top.start").alias("start"), (-F.col("_top.length")).alias("length"),
        F.col("_top.period").alias("period"), F.floor(-1000 * F.col("_top.length") / F.col("_top.period")).cast("long").alias("exponent_milli"),
        F.sha2(every.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
