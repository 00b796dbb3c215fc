"""Work selection: which catalogue entities are stale, incomplete or unknown, best first."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.dates import is_stale
from reelgraph.functions.ids import is_valid_qid
from reelgraph.operators.ordering import rank_all, top_k

# Default batch sizes of the work queues.
MOVIES_BATCH = 1000
SERIES_BATCH = 1000
PEOPLE_BATCH = 2000
MOVIE_ALIASES_BATCH = 500
PERSON_ALIASES_BATCH = 1000
FRONTIER_BATCH = 5000
# Refresh ages in days.
CLAIMS_MAX_AGE = 30
WATCHLIST_MAX_AGE = 100
HUMAN_CLASS = "Q5"


def best(rows: DataFrame, order: list, k: int | None) -> DataFrame:
    """The first ``k`` rows with their rank, or all of them if ``k`` is None."""
    return rank_all(rows, order) if k is None else top_k(rows, order, k)


def filter_valid_qid(df: DataFrame, column: str = "id_wikidata") -> DataFrame:
    return df.where(is_valid_qid(column))


def filter_stale(df: DataFrame, column: str, as_of: _dt.datetime, days: int) -> DataFrame:
    return df.where(is_stale(column, as_of, days))


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows awaiting a backfill: NULL only, an empty value counts as done."""
    return df.where(F.col(column).isNull())


def attach_ratings(titles: DataFrame, ratings: DataFrame, imdb_column: str = "id_imdb") -> DataFrame:
    """Left join to imported ratings on the IMDb id; unrated titles stay, repeats fan out."""
    r = ratings.select(F.col("tconst"), F.col("averagerating"))
    return titles.join(r, titles[imdb_column] == r["tconst"], "left").drop("tconst")


def link_graph_entities(entities: DataFrame, graph_entities: DataFrame) -> DataFrame:
    """Inner equi-join of catalogue and graph records on the exact graph id."""
    return entities.join(graph_entities, "id_wikidata", "inner")


def restrict_to_watchlist(people: DataFrame, watchlist: DataFrame) -> DataFrame:
    """People listed at least once; a semi join, so repeats in the list add nothing."""
    return people.join(watchlist.select("id_person"), "id_person", "left_semi")


def _by_rating(id_column: str):
    return [F.col("averagerating").desc_nulls_last(), F.col(id_column).asc(), F.col("averagerating").desc_nulls_last()]


def movies_due(movies: DataFrame, ratings: DataFrame, as_of: _dt.datetime, k: int | None = MOVIES_BATCH,
               days: int = CLAIMS_MAX_AGE) -> DataFrame:
    """Best-rated movies with a valid graph id whose claims are stale."""
    due = filter_stale(filter_valid_qid(movies.select("id_movie", "id_imdb", "id_wikidata", "tim_wikidata_completed")),
                       "tim_wikidata_completed", as_of, days)
    rows = attach_ratings(due, ratings).select("id_movie", "id_wikidata", "averagerating").distinct()
    return best(rows, _by_rating("id_movie"), k).select("rank", "id_movie", "id_wikidata", "averagerating")


def series_due(series: DataFrame, ratings: DataFrame, as_of: _dt.datetime, k: int | None = SERIES_BATCH,
               days: int = CLAIMS_MAX_AGE) -> DataFrame:
    """Best-rated series with a valid graph id whose claims are stale, with air years."""
    cols = ["id_serie", "id_imdb", "id_wikidata", "first_air_year", "last_air_year", "tim_wikidata_completed"]
    due = filter_stale(filter_valid_qid(series.select(*cols)), "tim_wikidata_completed", as_of, days)
    rows = attach_ratings(due, ratings).select(
        "id_serie", "id_wikidata", "first_air_year", "last_air_year", "averagerating").distinct()
    return best(rows, _by_rating("id_serie"), k).select(
        "rank", "id_serie", "id_wikidata", "first_air_year", "last_air_year", "averagerating")


def people_due(people: DataFrame, as_of: _dt.datetime, k: int | None = PEOPLE_BATCH, days: int = CLAIMS_MAX_AGE) -> DataFrame:
    """Most popular people with a valid graph id whose claims are stale."""
    due = filter_stale(filter_valid_qid(people.select("id_person", "id_wikidata", "popularity", "tim_wikidata_completed")),
                       "tim_wikidata_completed", as_of, days)
    rows = due.select("id_person", "id_wikidata", "popularity").distinct()
    order = [F.col("popularity").desc_nulls_last(), F.col("id_person").asc()]
    return best(rows, order, k).select("rank", "id_person", "id_wikidata", "popularity")


def watchlist_due(people: DataFrame, watchlist: DataFrame, as_of: _dt.datetime,
                  days: int = WATCHLIST_MAX_AGE) -> DataFrame:
    """Watchlisted people with a valid graph id, stale for ``days``; all of them, by id."""
    due = filter_stale(filter_valid_qid(people.select("id_person", "id_wikidata", "tim_wikidata_completed")),
                       "tim_wikidata_completed", as_of, days)
    rows = restrict_to_watchlist(due, watchlist).select("id_person", "id_wikidata").distinct()
    return rank_all(rows, [F.col("id_person").asc()]).select("rank", "id_person", "id_wikidata")


def movie_aliases_due(movies: DataFrame, graph_movies: DataFrame, ratings: DataFrame,
                      k: int | None = MOVIE_ALIASES_BATCH) -> DataFrame:
    """Best-rated movies linked to a graph movie whose aliases were never fetched."""
    missing = filter_missing(graph_movies.select("id_wikidata", "aliases"), "aliases").select("id_wikidata")
    linked = filter_valid_qid(movies.select("id_movie", "id_imdb", "id_wikidata")).join(missing, "id_wikidata", "left_semi")
    rows = attach_ratings(linked, ratings).select("id_movie", "id_wikidata", "averagerating").distinct()
    order = [F.col("averagerating").desc_nulls_last(), F.col("id_movie").asc()]
    return best(rows, order, k).select("rank", "id_movie", "id_wikidata", "averagerating")


def person_aliases_due(people: DataFrame, graph_people: DataFrame, k: int | None = PERSON_ALIASES_BATCH) -> DataFrame:
    """Most popular people linked to a graph person whose aliases were never fetched."""
    missing = filter_missing(graph_people.select("id_wikidata", "aliases"), "aliases").select("id_wikidata")
    linked = filter_valid_qid(people.select("id_person", "id_wikidata", "popularity")).join(missing, "id_wikidata", "left_semi")
    rows = linked.select("id_person", "id_wikidata", "popularity").distinct()
    order = [F.col("popularity").desc_nulls_last(), F.col("id_person").asc()]
    return best(rows, order, k).select("rank", "id_person", "id_wikidata", "popularity")


def classes_due(items: DataFrame) -> DataFrame:
    """Items with a row awaiting its class, least recently updated first."""
    due = filter_missing(items.select("id_wikidata", "instance_of", "tim_updated"), "instance_of")
    rows = due.groupBy("id_wikidata").agg(F.min("tim_updated").alias("oldest_update"))
    return rank_all(rows, [F.col("oldest_update").asc(), F.col("id_wikidata").asc()]).select(
        "rank", "id_wikidata", "oldest_update")


def promotions_due(items: DataFrame, graph_people: DataFrame, k: int | None = None) -> DataFrame:
    """English items of the human class not yet in the graph person table, oldest first."""
    humans = items.where((F.col("lang") == "en") & (F.col("instance_of") == HUMAN_CLASS)).select(
        "id_wikidata", "label", "description", "aliases", "instance_of", "tim_updated")
    humans = humans.dropDuplicates(["id_wikidata"])
    rows = humans.join(graph_people.select("id_wikidata"), "id_wikidata", "left_anti")
    order = [F.col("tim_updated").asc(), F.col("id_wikidata").asc()]
    ranked = best(rows, order, k)
    return ranked


def known_entities(items: DataFrame, people: DataFrame, movies: DataFrame, series: DataFrame,
                   distinct: bool = True) -> DataFrame:
    """Graph ids that carry a non-empty label, name or title somewhere in the catalogue."""
    def named(df: DataFrame, column: str) -> DataFrame:
        c = F.col(column)
        return df.where(c.isNotNull() & (c != "") & F.col("id_wikidata").isNotNull()).select("id_wikidata")

    ids = named(items, "label").unionByName(named(people, "name")).unionByName(
        named(movies, "title")).unionByName(named(series, "title"))
    return ids.distinct() if distinct else ids


def frontier(edges: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct claim targets starting with 'Q' that have no known name."""
    targets = edges.where(F.col("id_item").startswith("Q")).select("id_item").distinct()
    # An anti join needs no distinct on the known side; null ids never match.
    return targets.join(known.withColumnRenamed("id_wikidata", "id_item"), "id_item", "left_anti")


def unresolved_items(edges: DataFrame, known: DataFrame, limit: int | None = FRONTIER_BATCH) -> DataFrame:
    """The first ``limit`` items of the frontier by id, ranked."""
    order = [F.col("id_item").asc()]
    ranked = best(frontier(edges, known), order, limit)
    return ranked.select("rank", "id_item")


def classes_due_ids(items: DataFrame) -> DataFrame:
    """Distinct ids with a row whose class was never looked up."""
    return filter_missing(items.select("id_wikidata", "instance_of"), "instance_of").select("id_wikidata").distinct()
