"""Long jobs that a stop doesn't set back: the claims backlog and the full refresh of a catalogue.

Both write what they have done into a folder of their own.  Started again with
that folder, they go on from there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions.ids import is_valid_qid
from reelgraph.operators import entities, graph, maintenance, selection
from reelgraph.plans import ingest, replays
from reelgraph.plans.enrichment import OWNERS, due_for_claims
from reelgraph.settings import RunSettings
from reelgraph.sources import landing as L
from reelgraph.sources import sinks
from reelgraph.sources.documents import DocumentLog
from reelgraph.sources.triples import index_by_subject

CLAIM_BATCHES = {"movie": selection.MOVIES_BATCH, "series": selection.SERIES_BATCH, "person": selection.PEOPLE_BATCH}
EDGE = graph.EDGE
STAMPS = "entity string, id bigint, id_wikidata string, run int, claims bigint"
ADDED = ", ".join(f"{c} string" for c in EDGE) + ", run int"
# Runs that are written together at most, and ranks of a queue that are looked at together.
RUNS_AT_ONCE = 1024
WINDOW = 1_000_000


def run_ends(queue: DataFrame, size: int, window: int = WINDOW) -> np.ndarray:
    """The ``rank`` at which each run ends that takes the next ``size`` rows of ``queue``.

    A row whose entity an earlier run has refreshed (``turn`` is the rank of the
    entity's first row) takes no place in a run.  Only ranks of such further
    rows are looked at one by one, those of ``window`` ranks at a time.
    """
    total = queue.agg(F.max("rank")).first()[0] or 0
    ends, done, end = [], 0, size
    for start in range(0, total, window):
        further = queue.where(F.col("rank").between(start + 1, start + window) & (F.col("rank") > F.col("turn"))).select("rank", "turn").toArrow()
        for rank, turn in zip(*(c.to_pylist() for c in further.sort_by("rank").columns)):
            while rank > end:
                ends.append(end)
                done, end = end, end + size
            if turn <= done:
                end += 1
    return np.array([*ends, *range(end, total + size, size)], np.int64)


def drain_claims(tables: dict[str, DataFrame], settings: RunSettings, folder: str,
                 batches: dict[str, int] = CLAIM_BATCHES) -> tuple[dict[str, DataFrame], DataFrame]:
    """Refresh the claims of everything due, batch by batch, until nothing is.

    Returns the changed tables and one row per refreshed entity: ``entity``,
    ``id``, ``id_wikidata``, the ``run`` that stamped it (from 1 for each kind)
    and its number of ``claims``.

    The queue, its claims and the run of each entity are found once, in a graph
    indexed by subject.  Runs then append only the edges that are new and their
    own stamps to ``folder``, edges first; what is stamped there is no longer
    due.  Both name their run, so the state after each can be read.  The first
    run is written by itself, and then twice as many together each time, up to
    ``RUNS_AT_ONCE``: a long backlog takes few jobs, and a stop loses little.
    """
    spark = tables["claim_edges"].sparkSession
    triples = index_by_subject(tables["triples"], folder)
    for kind, size in batches.items():
        owner, key = OWNERS[kind]
        stamps = sinks.read_parts(spark, "claim_stamps", folder, STAMPS).where(F.col("entity") == kind)
        before = stamps.agg(F.max("run")).first()[0] or 0
        left = tables[owner].join(stamps.select(F.col("id").alias(key)), key, "left_anti")
        queue = due_for_claims(kind, {**tables, owner: left}, settings, everything=True).select("rank", F.col(key).alias("id"), "id_wikidata")
        # An entity with several ratings is refreshed when the first one's turn comes.
        turns = queue.groupBy("id", "id_wikidata").agg(F.min("rank").alias("turn"))
        queue = sinks.write_and_read(queue.join(turns, ["id", "id_wikidata"]), f"{kind}_queue", folder)
        ends = run_ends(queue, size)

        @F.pandas_udf("int")
        def run_of(turn: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(ends, turn) + before + 1)

        claims = sinks.write_and_read(graph.extract_claims(queue.select("id_wikidata"), triples), f"{kind}_claims", folder)
        counts = claims.groupBy("id_wikidata").agg(F.count(F.lit(1)).alias("claims"))
        due = sinks.write_and_read(queue.where("rank = turn").withColumn("run", run_of("turn")).join(counts, "id_wikidata", "left").select(
            F.lit(kind).alias("entity"), "id", "id_wikidata", "run", F.coalesce("claims", F.lit(0)).alias("claims")), f"{kind}_due", folder)
        known = tables["claim_edges"].select(*EDGE).unionByName(sinks.read_parts(spark, "added_claims", folder, ADDED).select(*EDGE))
        # Entities may share a graph id; the first run that meets it adds its edges.
        new = sinks.write_and_read(claims.join(known, EDGE, "left_anti").join(
            due.groupBy("id_wikidata").agg(F.min("run").alias("run")), "id_wikidata").select(*EDGE, "run"), f"{kind}_new_claims", folder)
        last, together = due.agg(F.max("run")).first()[0] or 0, 1
        while before < last:
            these = F.col("run").between(before + 1, before + together)
            sinks.write_table(new.where(these), "added_claims", folder)
            sinks.write_table(due.where(these), "claim_stamps", folder)
            before, together = before + together, min(2 * together, RUNS_AT_ONCE)
    stamps = sinks.read_parts(spark, "claim_stamps", folder, STAMPS)
    out = {}
    for kind in batches:
        owner, key = OWNERS[kind]
        ids = stamps.where(F.col("entity") == kind).select(F.col("id").alias(key))
        out[owner] = maintenance.mark_completed(tables[owner], ids, key, "wikidata", settings.as_of)
    new = sinks.read_parts(spark, "added_claims", folder, ADDED).select(F.lit(None).cast("bigint").alias("id_row"), *EDGE)
    out["claim_edges"] = tables["claim_edges"].select("id_row", *EDGE).unionByName(new)
    return out, stamps


class ResumableRun:
    """Stages that each work on the tables of the one before, and are skipped if an earlier launch finished them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def stage(self, name: str, tables: dict[str, DataFrame],
              job: Callable[[dict[str, DataFrame], str], dict[str, DataFrame]]) -> dict[str, DataFrame]:
        """``tables`` with those that ``job`` changes; the job also gets a folder for its own use."""
        place = f"{self.folder}/{name}"
        finished = sinks.latest_version(self.spark, "finished", place)
        if finished:
            paths = {r.name: r.path for r in self.spark.read.parquet(finished).collect()}
        else:
            paths = sinks.write_tables(job(tables, place), place)
            sinks.write_table(self.spark.createDataFrame(list(paths.items()), "name string, path string"), "finished", place)
        return tables | {table: self.spark.read.parquet(path) for table, path in paths.items()}


PROJECTIONS = {"movie": entities.normalize_movies, "series": entities.normalize_series, "person": entities.normalize_people}


def refresh_catalogue(tables: dict[str, DataFrame], settings: RunSettings, run: ResumableRun) -> dict[str, DataFrame]:
    """Apply landed documents, delete what is gone upstream and drain the claims backlog; returns all tables afterwards."""

    def documents(t: dict[str, DataFrame], _: str) -> dict[str, DataFrame]:
        log = DocumentLog.of_landing(t["landing"]).without_deletions()
        out = replays.sync_stored_children(log, t, settings.zone)
        for kind, project in PROJECTIONS.items():
            name, key = ingest.ENTITY_TABLES[kind]
            docs = log.documents(kind, "details")
            table = maintenance.upsert(t[name], project(docs), [key], audit=settings)
            out[name] = maintenance.mark_completed(table, docs.select(F.col("id").alias(key)), key, "credits", settings.as_of)
        return out

    def deletions(t: dict[str, DataFrame], _: str) -> dict[str, DataFrame]:
        gone = sinks.write_and_read(L.find_gone(t["landing"], list(ingest.ENTITY_TABLES)), "gone")
        out = ingest.without_children_of({n: t[n] for n in ingest.CHILD_OWNERS}, gone)
        for kind, (name, key) in ingest.ENTITY_TABLES.items():
            out[name] = t[name].join(gone.where(F.col("kind") == kind).select(F.col("id").alias(key)), key, "left_anti")
        return out

    tables = run.stage("documents", tables, documents)
    tables = run.stage("deletions", tables, deletions)
    return run.stage("claims", tables, lambda t, folder: drain_claims(t, settings, folder)[0])


def catalogue_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every movie, series and person with its stamps and its numbers of stored credits and claims."""
    number = F.count(F.lit(1))
    claims = tables["claim_edges"].select(*EDGE).distinct().where(is_valid_qid("id_wikidata")).groupBy("id_wikidata").agg(number.alias("claims"))
    credit = tables["stored_credits"]
    parts = []
    for kind, (name, key) in ingest.ENTITY_TABLES.items():
        mine = credit if kind == "person" else credit.where(F.col("kind") == kind)
        credits = mine.groupBy(F.col("id_person" if kind == "person" else "id_title").alias("id")).agg(number.alias("credits"))
        # Both counts have a row for nearly every entity, too many to send through the driver.
        parts.append(tables[name].withColumnRenamed(key, "id").join(credits.hint("merge"), "id", "left").join(
            claims.hint("merge"), "id_wikidata", "left").select(
            F.lit(kind).alias("entity"), "id", "id_wikidata", "tim_credits_completed", "tim_wikidata_completed",
            F.coalesce("credits", F.lit(0)).alias("credits"), F.coalesce("claims", F.lit(0)).alias("claims")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
