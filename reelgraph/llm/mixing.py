"""Mixing sources to target sizes by entropy balancing.

Each document gets a rate, the number of times the mix should read it.  Of all
rates that meet the token targets, the chosen ones are closest to one, measured
by relative entropy over tokens.  Its dual is convex and smooth, with one
multiplier per constraint; a document's rate is the exponential of the sum of
the multipliers that apply to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.llm.common import staged

WORD = r"[^\x20\x09-\x0D]+"
PARTS = 64


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def capped_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], cap: float) -> dict[str | None, float]:
    """Share the sum of ``sizes`` by weight; what exceeds ``cap`` times a source's size goes to the others by weight."""
    targets = {s: cap * n for s, n in sizes.items()}
    left, open_ = float(sum(sizes.values())), {s for s, n in sizes.items() if n > 0}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > targets[s]}
        if not full:
            targets |= {s: unit * weights[s] for s in open_}
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def balance(cells: DataFrame, constraints: list[str], targets: list[dict], turns: int = 60, tolerance: float = 1e-10) -> list[dict]:
    """Multipliers by constraint column and value, by Newton's method on the dual.

    ``cells`` has the tokens of each combination of the constraint columns: all
    its documents share a rate, so the sums suffice.  Each turn computes the
    gradient and the Hessian on the executors; the driver solves for the step,
    halved while it doesn't help.  The values of one constraint column never
    overlap, so its Hessian is diagonal, and the driver holds a few numbers per
    value.  Several columns take a matrix of all values by all values.
    """
    names = [(i, v) for i, t in enumerate(targets) for v in t if t[v] > 0]
    goal, place = np.array([targets[i][v] for i, v in names]), {n: k for k, n in enumerate(names)}
    scale = max(goal.sum(), 1.0)

    def sums(batches: Iterable[pd.DataFrame], at: np.ndarray) -> Iterator[pd.DataFrame]:
        for cell in batches:
            member = [np.array([place.get((i, None if pd.isna(v) else v), -1) for v in cell[c]], int) for i, c in enumerate(constraints)]
            live = np.all([m >= 0 for m in member], axis=0)
            tokens = cell["tokens"].to_numpy(float)[live] * np.exp(sum(at[m[live]] for m in member))
            yield pd.concat([pd.DataFrame({"a": a[live], "b": b[live], "tokens": tokens}) for a in member for b in member])

    def derivatives(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Gradient, Newton's step and value of the dual."""
        found = cells.mapInPandas(lambda x: sums(x, at), "a int, b int, tokens double").groupBy("a", "b").agg(
            F.sum("tokens").alias("tokens")).toPandas()
        own = found[found["a"] == found["b"]]
        reached = np.zeros(len(goal))
        reached[own["a"]] = own["tokens"]
        gradient = reached - goal
        if len(constraints) == 1:
            step = gradient / reached
        else:
            hessian = np.zeros((len(goal), len(goal)))
            hessian[found["a"], found["b"]] = found["tokens"]
            step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        first = sum(reached[k] for k, (i, _) in enumerate(names) if i == 0)
        return gradient, step, first - goal @ at

    at = np.zeros(len(goal))
    if len(at):
        gradient, step, value = derivatives(at)
        for _ in range(turns):
            if np.abs(gradient).max() <= tolerance * scale:
                break
            size = 1.0
            while True:
                new = derivatives(at - size * step)
                if new[2] <= value + 1e-9 * scale or size < 1e-6:
                    break
                size /= 2
            at, (gradient, step, value) = at - size * step, new
    out = [dict.fromkeys(t, -math.inf) for t in targets]
    for (i, v), x in zip(names, at):
        out[i][v] = float(x)
    return out


def mix(documents: DataFrame, weigh=None, cap: float = 3.0) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` of every document.

    ``weigh`` maps the sorted sources (null last) to their weights; by default
    1, 2, 3, repeating.  The sources share the size of the corpus by weight, but
    none gets over ``cap`` times its own size.  A rate is rounded to copies so
    that a source's words come as near to its target as whole documents allow:
    the larger documents are settled first, and smaller ones even out the rest.
    Hashes of the ids choose among documents of one size, so reruns agree.

    Null texts are empty; documents without words are taken like others of
    their source, and add nothing.  The driver holds one row per source.
    """
    sized = staged(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size")).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")), "word-counts")
    cells = staged(sized.groupBy("source").agg(F.sum("size").alias("tokens")), "source-sizes")
    sizes = {r.source: r.tokens for r in cells.collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weigh(sources) if weigh else {s: 1 + i % 3 for i, s in enumerate(sources)}
    targets = capped_targets(sizes, weights, cap)
    multipliers = balance(cells, ["source"], [targets])[0]
    rates = {s: min(cap, math.exp(x)) for s, x in multipliers.items()}

    def settle(pdf: pd.DataFrame) -> pd.DataFrame:
        """Copies beyond the whole part of the rate, for each size of one source, from the largest."""
        pdf = pdf.sort_values("size", ascending=False)
        source = pdf["source"].iloc[0]
        rate = rates[None if pd.isna(source) else source]
        rest, owed, extra = rate - math.floor(rate + 1e-9), 0.0, []
        for size, n in zip(pdf["size"].tolist(), pdf["n"].tolist()):
            owed += rest * size * n
            k = min(n, max(0, round(owed / size))) if size else round(max(rest, 0) * n)
            owed -= k * size
            extra.append(k)
        return pdf.assign(extra=extra, whole=math.floor(rate + 1e-9))

    # One row per source and size: bounded by the length of the longest text, not by the corpus.
    parts = staged(sized.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("n")), "size-parts")
    settled = parts.groupBy("source", "size").agg(F.sum("n").alias("n")).groupBy("source").applyInPandas(
        settle, "source string, size long, n long, extra long, whole int").select(
            F.col("source").alias("_of"), F.col("size").alias("_length"), "extra", "whole")
    # The extra copies of a size go to its parts in turn, each up to its number of documents.
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("n")
    extra = parts.withColumn("before", before).join(
        settled, F.col("source").eqNullSafe(F.col("_of")) & (F.col("size") == F.col("_length"))).withColumn(
            "extra", F.greatest(F.lit(0), F.least("n", F.col("extra") - F.col("before"))))
    facts = sized.sparkSession.createDataFrame(
        [(s, int(sizes[s]), float(targets[s])) for s in sources], "name string, source_size long, target double")
    extra = staged(extra.join(facts, extra.source.eqNullSafe(facts.name)).select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("part").alias("_part"), "extra", "whole", "source_size", "target"), "copies")
    turn = Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit("turn")), "doc_id")
    ranked = sized.withColumn("turn", F.row_number().over(turn))
    same = ranked["source"].eqNullSafe(extra["_source"]) & (ranked["size"] == extra["_size"]) & (ranked["part"] == extra["_part"])
    copies = (F.col("whole") + (F.col("turn") <= F.col("extra")).cast("int")).alias("copies")
    return ranked.join(extra, same).select("doc_id", "size", "source_size", "target", copies).withColumn(
        "taken", F.col("copies") * F.col("size"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix by source weights takes from each document."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
