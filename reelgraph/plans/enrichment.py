"""Knowledge-graph enrichment jobs.

Each job takes the stored tables it reads, the graph facts and the run
settings, and returns the new versions of the tables it changes.  Callers
write those versions (see :mod:`reelgraph.sources.sinks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.dates import ts_literal
from reelgraph.functions.ids import clean_label
from reelgraph.operators import graph, maintenance, selection
from reelgraph.operators.ordering import ensure_checkpoint_dir
from reelgraph.settings import RunSettings

# Owner table, key and work queue of each kind of claim refresh.
CLAIM_TARGETS = ("movie", "series", "person", "watchlist")


def due_for_claims(kind: str, tables: dict[str, DataFrame], settings: RunSettings, everything: bool = False) -> DataFrame:
    """The work queue of one claim refresh, with ``id_wikidata`` and the owner key: one batch, or all that is due."""
    unlimited = {"k": None} if everything else {}
    if kind == "movie":
        return selection.movies_due(tables["movies"], tables["ratings"], settings.as_of, **unlimited)
    if kind == "series":
        return selection.series_due(tables["series"], tables["ratings"], settings.as_of, **unlimited)
    if kind == "person":
        return selection.people_due(tables["people"], settings.as_of, **unlimited)
    if kind == "watchlist":
        return selection.watchlist_due(tables["people"], tables["watchlist"], settings.as_of)
    raise ValueError(kind)


OWNERS = {"movie": ("movies", "id_movie"), "series": ("series", "id_serie"),
          "person": ("people", "id_person"), "watchlist": ("people", "id_person")}


def refresh_claims(tables: dict[str, DataFrame], kind: str, settings: RunSettings, everything: bool = False) -> dict[str, DataFrame]:
    """Find the claims of the due entities and stamp these, with claims or not.

    Returns the owner table, and as ``new_claims`` the edges to add to the edge
    table: those are only ever added, never pruned or de-duplicated.
    """
    due = due_for_claims(kind, tables, settings, everything)
    # Top-k work queues have a fixed row bound and are broadcast; the watchlist
    # has none, so its join is left to the measured sizes of adaptive execution.
    claims = graph.extract_claims(due.select("id_wikidata"), tables["triples"], seeds_bounded=kind != "watchlist" and not everything)
    owner_table, key = OWNERS[kind]
    stamped = maintenance.mark_completed(tables[owner_table], due.select(key), key, "wikidata", settings.as_of)
    return {"new_claims": graph.new_claims(tables["claim_edges"], claims), owner_table: stamped}


def refresh_aliases(tables: dict[str, DataFrame], kind: str, settings: RunSettings,
                    everything: bool = False) -> dict[str, DataFrame]:
    """Fill missing alias lists of the best linked graph movies or people, or of all of them."""
    unlimited = {"k": None} if everything else {}
    if kind == "movie":
        due = selection.movie_aliases_due(tables["movies"], tables["graph_movies"], tables["ratings"], **unlimited)
        name = "graph_movies"
    elif kind == "person":
        due = selection.person_aliases_due(tables["people"], tables["graph_people"], **unlimited)
        name = "graph_people"
    else:
        raise ValueError(kind)
    ids = due.select("id_wikidata").distinct()
    lists = graph.collect_aliases(ids, graph.lookup_aliases(ids, tables["triples"]))
    rows = maintenance.patches(lists.withColumn("seq", F.lit(0)), ["id_wikidata"], always=["aliases"])
    return {name: maintenance.upsert(tables[name], rows, ["id_wikidata"], insert=False)}


def resolve_frontier(tables: dict[str, DataFrame], limit: int | None = selection.FRONTIER_BATCH) -> DataFrame:
    """The unresolved claim targets, as ``id_wikidata``.

    The ids feed several branches (label, description, alias and class
    lookups), so they are pinned with a reliable checkpoint: the anti join of
    every claim edge against four name tables runs once, not once per branch.
    """
    known = selection.known_entities(tables["graph_items"], tables["graph_people"], tables["graph_movies"],
                                     tables["series"], distinct=False)
    ids = selection.unresolved_items(tables["claim_edges"], known, limit).select(
        F.col("id_item").alias("id_wikidata"))
    ensure_checkpoint_dir(ids.sparkSession)
    return ids.checkpoint(eager=True)


def item_rows(ids: DataFrame, triples: DataFrame) -> DataFrame:
    """One English and one French item row per id: label, description, aliases, class."""
    labels = graph.resolve_labels(ids, triples)
    aliases = graph.aliases_by_lang(ids, triples)
    classes = graph.greatest_class(ids, triples)
    rows = labels.join(aliases, ["id_wikidata", "lang"], "left").join(classes, "id_wikidata", "left")
    return rows.select(
        "id_wikidata", "lang", clean_label("label").alias("label"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("aliases", F.lit("")).alias("aliases"),
        F.coalesce("instance_of", F.lit("")).alias("instance_of"))


def refresh_items(tables: dict[str, DataFrame], settings: RunSettings,
                  limit: int | None = selection.FRONTIER_BATCH) -> dict[str, DataFrame]:
    """Resolve the frontier into graph item rows, upserted on (id, lang)."""
    ids = resolve_frontier(tables, limit)
    rows = item_rows(ids, tables["triples"]).withColumn("seq", F.lit(0))
    p = maintenance.patches(rows, ["id_wikidata", "lang"], always=["label", "description", "aliases", "instance_of"])
    return {"graph_items": maintenance.upsert(tables["graph_items"], p, ["id_wikidata", "lang"], audit=settings)}


def backfill_classes(tables: dict[str, DataFrame], settings: RunSettings) -> dict[str, DataFrame]:
    """Write the greatest class found to every language row of each item still awaiting one."""
    items = tables["graph_items"]
    due = selection.classes_due_ids(items)
    found = graph.greatest_class(due, tables["triples"]).withColumn("seq", F.lit(0))
    p = maintenance.patches(found, ["id_wikidata"], always=["instance_of"])
    return {"graph_items": maintenance.upsert(items, p, ["id_wikidata"], insert=False, audit=settings)}


def promote_people(tables: dict[str, DataFrame], settings: RunSettings, limit: int | None = None) -> dict[str, DataFrame]:
    """Copy English human-class items into the graph person table and delete their item rows."""
    due = selection.promotions_due(tables["graph_items"], tables["graph_people"], limit)
    moved = due.select("id_wikidata", F.col("label").alias("name"), "aliases", "instance_of",
                       ts_literal(settings.as_of).alias("tim_updated"), F.lit(0).alias("deleted"))
    people = tables["graph_people"]
    for c in ("tim_updated", "deleted"):
        if c not in people.columns:
            people = people.withColumn(c, F.lit(None).cast("timestamp_ntz" if c == "tim_updated" else "int"))
    out_people = people.unionByName(moved.select(*people.columns))
    items = tables["graph_items"].join(due.select("id_wikidata"), "id_wikidata", "left_anti")
    return {"graph_people": out_people, "graph_items": items}


def dedup_claim_edges(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"claim_edges": maintenance.dedup_edges(tables["claim_edges"])}
