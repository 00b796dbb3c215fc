"""The named catalogue queries.

Each function takes a SparkSession and a catalogue directory (one Parquet
dataset per table, see :mod:`reelgraph.sources.catalog`) and returns a
DataFrame.  Jobs that change tables write new table versions under
:func:`reelgraph.sources.sinks.output_root` and return what they wrote.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions.dates import checked_date
from reelgraph.functions.flags import as_flag, is_documentary, is_short_film
from reelgraph.functions.ids import clean_label, is_valid_qid
from reelgraph.functions.lists import pipe_list, translate_genres_fr
from reelgraph.functions.text import BIRTHPLACE_WIDTH, TITLE_WIDTH, clip, strip_spaces
from reelgraph.operators import children, entities, graph, maintenance, selection
from reelgraph.plans import enrichment, ingest, names, replays, runs
from reelgraph.session import small_broadcasts
from reelgraph.settings import RunSettings
from reelgraph.sources import landing as L
from reelgraph.sources import responses as R
from reelgraph.sources import sinks
from reelgraph.sources import triples as T
from reelgraph.sources.catalog import Catalogue, table_path
from reelgraph.sources.documents import DocumentLog


def _cat(spark: SparkSession, root: str) -> Catalogue:
    return Catalogue(spark, root)


def _settings(spark: SparkSession) -> RunSettings:
    return RunSettings.from_session(spark)


def _tables(cat: Catalogue, *names: str) -> dict[str, DataFrame]:
    return {n: cat.table(n) for n in names}


# ---------------------------------------------------------------- cleaning

def graph_fact_ids(spark: SparkSession, root: str) -> DataFrame:
    """Graph facts with every URI reduced to its trailing id."""
    return T.graph_fact_ids(_cat(spark, root).triples)


def clean_item_labels(spark: SparkSession, root: str) -> DataFrame:
    """Graph item labels with missing or id-like labels blanked."""
    items = _cat(spark, root).graph_items
    return items.select("id_wikidata", "lang", clean_label("label").alias("label"))


def clip_catalogue_text(spark: SparkSession, root: str) -> DataFrame:
    """Stored titles and names cut to the catalogue widths."""
    cat = _cat(spark, root)
    movies = cat.movies.select(F.lit("movie").alias("entity"), F.col("id_movie").alias("id"),
                               clip("title", TITLE_WIDTH).alias("text_1"), clip("original_title", TITLE_WIDTH).alias("text_2"))
    series = cat.series.select(F.lit("series").alias("entity"), F.col("id_serie").alias("id"),
                               clip("title", TITLE_WIDTH).alias("text_1"), clip("original_title", TITLE_WIDTH).alias("text_2"))
    people = cat.people.select(F.lit("person").alias("entity"), F.col("id_person").alias("id"),
                               clip("name", TITLE_WIDTH).alias("text_1"),
                               clip(strip_spaces("place_of_birth"), BIRTHPLACE_WIDTH).alias("text_2"))
    return movies.unionByName(series).unionByName(people)


def _movie_details(spark: SparkSession, root: str) -> DataFrame:
    return L.accepted_documents(_cat(spark, root).landing, "movie", "details")


def split_release_dates(spark: SparkSession, root: str) -> DataFrame:
    """Release dates of accepted movie details documents checked and split into parts."""
    docs = _movie_details(spark, root)
    raw = F.col("doc.release_date")
    day = checked_date(raw)
    return docs.select("seq", F.col("id").alias("id_movie"), raw.alias("raw"),
                       day.isNotNull().alias("valid"), day.alias("dat_release"),
                       F.year(day).alias("release_year"), F.month(day).alias("release_month"),
                       F.dayofmonth(day).alias("release_day")).distinct()


def localize_video_times(spark: SparkSession, root: str) -> DataFrame:
    """Video publish times of accepted videos documents converted to the catalogue zone."""
    docs = L.accepted_documents(_cat(spark, root).landing, None, "videos")
    return children.video_times(docs, _settings(spark).zone).distinct()


def encode_pipe_lists(spark: SparkSession, root: str) -> DataFrame:
    """Genre names, country codes and spoken languages of movie documents as pipe lists."""
    docs = _movie_details(spark, root)
    return docs.select(
        "seq", F.col("id").alias("id_movie"),
        pipe_list(F.transform("doc.genres", lambda g: g["name"])).alias("genres"),
        pipe_list(F.transform("doc.production_countries", lambda g: g["iso_3166_1"])).alias("countries"),
        pipe_list(F.transform("doc.spoken_languages", lambda g: g["iso_639_1"])).alias("spoken_languages")).distinct()


def derive_movie_flags(spark: SparkSession, root: str) -> DataFrame:
    """Short-film, documentary, movie, adult and video flags of movie documents."""
    docs = _movie_details(spark, root)
    doc_flag = is_documentary("doc.genres")
    return docs.select("seq", F.col("id").alias("id_movie"), is_short_film("doc.runtime").alias("is_short_film"),
                       doc_flag.alias("is_documentary"), (1 - doc_flag).alias("is_movie"),
                       as_flag("doc.adult").alias("adult"), as_flag("doc.video").alias("video")).distinct()


def translate_genres(spark: SparkSession, root: str) -> DataFrame:
    """Stored movie genre pipe lists translated from English to French, token by token."""
    return _cat(spark, root).movies.select("id_movie", translate_genres_fr("genres").alias("genres_fr"))


# ---------------------------------------------------------------- joins

def attach_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Movies with their imported rating, unrated movies kept."""
    cat = _cat(spark, root)
    return selection.attach_ratings(cat.movies.select("id_movie", "id_imdb"), cat.ratings).select(
        "id_movie", "id_imdb", "averagerating")


def link_graph_movies(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue movies paired with their graph movie record."""
    cat = _cat(spark, root)
    gm = cat.graph_movies.select("id_wikidata", F.col("title").alias("graph_title"), "aliases")
    return selection.link_graph_entities(cat.movies.select("id_movie", "id_wikidata"), gm).select(
        "id_movie", "id_wikidata", "graph_title", "aliases")


def watchlisted_people(spark: SparkSession, root: str) -> DataFrame:
    """People who are on the watchlist, each once."""
    cat = _cat(spark, root)
    return selection.restrict_to_watchlist(cat.people.select("id_person", "id_wikidata", "name"), cat.watchlist)


# ---------------------------------------------------------------- landing

def route_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery tagged accepted or rejected with a reason; rejected ones are quarantined."""
    landing = _cat(spark, root).landing
    tagged = landing.select("*", L.classify().alias("_c")).select("*", "_c.outcome", "_c.status_code").drop("_c")
    sinks.write_table(L.deliveries(tagged.where(F.col("outcome") != L.ACCEPTED)), "landing_quarantine")
    return L.route_landing(landing)


def find_gone_ids(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose latest details delivery says the resource no longer exists."""
    return L.find_gone(_cat(spark, root).landing)


def latest_accepted_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each entity and resource, the accepted delivery that arrived last."""
    return L.latest_accepted_documents(_cat(spark, root).landing)


def decode_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every landed body typed against its kind and resource schema, in one scan.

    One row per delivery with ``present_keys`` (top-level keys, so absent and
    null stay apart), ``corrupt`` (the body is not a whole JSON object) and
    ``document``, the typed struct rendered as JSON (fields outside the schema
    dropped, values cast to their declared types).
    """
    from reelgraph.sources import schemas
    pairs = [(k, "details") for k in schemas.DETAILS_BY_KIND] + [(None, r) for r in schemas.BY_RESOURCE]
    document = None
    for kind, resource in pairs:
        hit = F.col("resource") == resource
        if kind is not None:
            hit = hit & (F.col("kind") == kind)
        typed = F.to_json(F.from_json("body", schemas.schema_for(kind or "movie", resource)))
        document = F.when(hit, typed) if document is None else document.when(hit, typed)
    keys = L.body_keys()
    # Copies fold after parsing, so that whole bodies never move.
    return L.deliveries(_cat(spark, root).landing.select(
        "seq", "kind", "resource", "id", keys.alias("present_keys"), keys.isNull().alias("corrupt"),
        F.when(keys.isNotNull(), document).alias("document")))


def _collapsed(p: DataFrame, keys: list[str]) -> DataFrame:
    return maintenance.collapse_patches(p, keys).drop(maintenance.SET, maintenance.SEQ)


def normalize_movies(spark: SparkSession, root: str) -> DataFrame:
    """Accepted movie details documents folded into one movie row per id."""
    return _collapsed(entities.normalize_movies(L.accepted_documents(_cat(spark, root).landing, "movie", "details", False)), ["id_movie"])


def normalize_series(spark: SparkSession, root: str) -> DataFrame:
    """Accepted series details documents folded into one series row per id."""
    return _collapsed(entities.normalize_series(L.accepted_documents(_cat(spark, root).landing, "series", "details", False)), ["id_serie"])


def normalize_people(spark: SparkSession, root: str) -> DataFrame:
    """Accepted person details documents folded into one person row per id."""
    return _collapsed(entities.normalize_people(L.accepted_documents(_cat(spark, root).landing, "person", "details", False)), ["id_person"])


def _write_select(tables: dict[str, DataFrame], name: str, columns: list[str]) -> DataFrame:
    return sinks.write_and_read_all(tables)[name].select(*columns)


def ingest_collections(spark: SparkSession, root: str) -> DataFrame:
    """Collection table built from accepted collection details documents."""
    out = ingest.ingest_dimension(_cat(spark, root).landing, "collection", _settings(spark))
    return _write_select(out, "collections", ["id_collection", "name", "overview", "poster_path", "backdrop_path",
                                              "tim_updated", "deleted"])


def ingest_companies(spark: SparkSession, root: str) -> DataFrame:
    """Company table built from accepted company details documents, with parent company."""
    out = ingest.ingest_dimension(_cat(spark, root).landing, "company", _settings(spark))
    return _write_select(out, "companies", ["id_company", "name", "description", "logo_path", "headquarters",
                                            "homepage_url", "origin_country", "id_parent", "tim_updated", "deleted"])


def ingest_networks(spark: SparkSession, root: str) -> DataFrame:
    """Network table built from accepted network details documents."""
    out = ingest.ingest_dimension(_cat(spark, root).landing, "network", _settings(spark))
    return _write_select(out, "networks", ["id_network", "name", "logo_path", "headquarters", "homepage_url",
                                           "origin_country", "tim_updated", "deleted"])


def ingest_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keyword dimension from the keyword lists of movie and series keyword documents."""
    out = ingest.ingest_keywords(_cat(spark, root).landing, _settings(spark))
    return _write_select(out, "keywords", ["id_keyword", "name", "tim_updated", "deleted"])


def ingest_list_headers(spark: SparkSession, root: str) -> DataFrame:
    """List header table from page 1 of accepted list documents."""
    out = ingest.ingest_list_headers(_cat(spark, root).landing, _settings(spark))
    return _write_select(out, "lists", ["id_list", "name", "created_by", "description", "poster_path",
                                        "tim_updated", "deleted"])


def movie_translations(spark: SparkSession, root: str) -> DataFrame:
    """Per-language movie titles, overviews, artwork and taglines."""
    out = ingest.ingest_translations(_cat(spark, root).landing, "movie", _settings(spark))
    return _write_select(out, "movie_translations", ["id_movie", "lang", "title", "overview", "poster_path",
                                                     "backdrop_path", "tagline", "tim_updated", "deleted"])


def series_translations(spark: SparkSession, root: str) -> DataFrame:
    """Per-language series names, overviews, artwork and taglines."""
    out = ingest.ingest_translations(_cat(spark, root).landing, "series", _settings(spark))
    return _write_select(out, "series_translations", ["id_serie", "lang", "title", "overview", "poster_path",
                                                      "backdrop_path", "tagline", "tim_updated", "deleted"])


def collection_translations(spark: SparkSession, root: str) -> DataFrame:
    """Per-language collection names, overviews and artwork."""
    out = ingest.ingest_translations(_cat(spark, root).landing, "collection", _settings(spark))
    return _write_select(out, "collection_translations", ["id_collection", "lang", "name", "overview", "poster_path",
                                                          "backdrop_path", "tim_updated", "deleted"])


# ---------------------------------------------------------------- child sets

def title_links(spark: SparkSession, root: str) -> DataFrame:
    """Ordered genre, country, language, company and network links of title documents."""
    docs = L.accepted_documents(_cat(spark, root).landing, ["movie", "series"], "details")
    return children.explode_links(docs).distinct()


def title_keyword_links(spark: SparkSession, root: str) -> DataFrame:
    """Ordered keyword links of each movie or series keyword document."""
    docs = L.accepted_documents(_cat(spark, root).landing, ["movie", "series"], "keywords")
    return children.explode_keywords(docs).distinct()


def media_images(spark: SparkSession, root: str) -> DataFrame:
    """Every image of every accepted images document, for all owner kinds."""
    docs = L.accepted_documents(_cat(spark, root).landing, None, "images")
    return children.explode_images(docs).select(
        "seq", "kind", "id_owner", "type_image", "display_order", "image_path", "lang", "aspect_ratio",
        "width", "height", "vote_average", "vote_count").distinct()


def title_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos of movie and series videos documents with local publish time and quality label."""
    docs = L.accepted_documents(_cat(spark, root).landing, ["movie", "series"], "videos")
    return children.explode_videos(docs, _settings(spark).zone).distinct()


def title_credits(spark: SparkSession, root: str) -> DataFrame:
    """Cast and crew of title documents, ordered by each person's first appearance."""
    docs = L.accepted_documents(_cat(spark, root).landing, ["movie", "series"], "details")
    return children.rank_credits(docs).distinct()


def series_creator_credits(spark: SparkSession, root: str) -> DataFrame:
    """Creator credits of series documents and the shifted orders of the creators' crew rows."""
    docs = L.accepted_documents(_cat(spark, root).landing, "series", "details")
    return children.add_creator_credits(docs).distinct()


def person_filmography(spark: SparkSession, root: str) -> DataFrame:
    """Movie and series credits listed in person documents, routed by media type."""
    docs = L.accepted_documents(_cat(spark, root).landing, "person", "details")
    return children.explode_filmography(docs).distinct()


def list_members(spark: SparkSession, root: str) -> DataFrame:
    """Ordered members of each complete list; written as the list member tables."""
    cat = _cat(spark, root)
    stored = ingest.stored_list_members({n: cat.table(n) for n in ("movie_lists", "series_lists") if cat.has(n)})
    members = ingest.list_members(cat.landing, stored)
    return sinks.write_and_read(members, "list_members").select("id_list", "media", "id_title", "display_order")


def sync_title_genres(spark: SparkSession, root: str) -> DataFrame:
    """Stored genre links after applying every details document in arrival order."""
    links = ingest.sync_title_links(_cat(spark, root).landing)
    written = sinks.write_and_read_all({f"title_{rel}_links": df for rel, df in links.items()})
    written = {rel: written[f"title_{rel}_links"] for rel in links}
    return written["genre"].select("kind", "id_title", F.col("child").cast("bigint").alias("id_genre"), "display_order")


def sync_title_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Stored keyword links of movies and series: keywords accumulate."""
    return ingest.sync_title_keywords(_cat(spark, root).landing).select("kind", "id_title", "id_keyword", "display_order")


def sync_media_images(spark: SparkSession, root: str) -> DataFrame:
    """Stored images of every owner after applying all images documents in arrival order."""
    return ingest.sync_media_images(_cat(spark, root).landing)


def sync_credits(spark: SparkSession, root: str) -> DataFrame:
    """Stored movie and series credits after title documents, then person documents."""
    return ingest.sync_credits(_cat(spark, root).landing)


def sync_title_videos(spark: SparkSession, root: str) -> DataFrame:
    """Stored videos of each title and requested language."""
    return ingest.sync_title_videos(_cat(spark, root).landing, _settings(spark).zone)


@small_broadcasts
def sync_children_stored(spark: SparkSession, root: str) -> DataFrame:
    """The stored genres, credits, images, videos and list members, brought up to date with all landed documents.

    Deletions upstream are left to the purge jobs.
    """
    cat = _cat(spark, root)
    log = DocumentLog.of_landing(cat.landing)
    synced = replays.sync_stored_children(log.without_deletions(), _tables(cat, *ingest.CHILD_OWNERS), _settings(spark).zone)
    return replays.stored_as_children(sinks.write_and_read_all(synced))


# ---------------------------------------------------------------- graph

def scan_label_facts(spark: SparkSession, root: str) -> DataFrame:
    """Label, description and alias facts in English and French."""
    return T.scan_label_facts(_cat(spark, root).triples)


def _valid_seeds(df: DataFrame) -> DataFrame:
    return df.where(is_valid_qid("id_wikidata")).select("id_wikidata").distinct()


def extract_movie_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims of every catalogue movie."""
    cat = _cat(spark, root)
    return graph.extract_claims(_valid_seeds(cat.movies), cat.triples)


def extract_people_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims of every catalogue person."""
    cat = _cat(spark, root)
    return graph.extract_claims(_valid_seeds(cat.people), cat.triples)


def _frontier_tables(cat: Catalogue) -> dict[str, DataFrame]:
    return _tables(cat, "claim_edges", "graph_items", "graph_people", "graph_movies", "series", "triples")


def resolve_item_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label and description of each frontier item in the best available language."""
    tables = _frontier_tables(_cat(spark, root))
    ids = enrichment.resolve_frontier(tables)
    return graph.resolve_labels(ids, tables["triples"])


def lookup_item_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of graph items awaiting a class lookup."""
    cat = _cat(spark, root)
    return graph.lookup_classes(selection.classes_due_ids(cat.graph_items), cat.triples)


def _missing_aliases(df: DataFrame) -> DataFrame:
    return df.where(F.col("aliases").isNull()).select("id_wikidata").distinct()


def lookup_movie_aliases(spark: SparkSession, root: str) -> DataFrame:
    """English and French alternative titles of graph movies whose aliases were never fetched."""
    cat = _cat(spark, root)
    return graph.lookup_aliases(_missing_aliases(cat.graph_movies), cat.triples)


def collect_movie_aliases(spark: SparkSession, root: str) -> DataFrame:
    """One pipe list of alternative titles per graph movie with missing aliases."""
    cat = _cat(spark, root)
    ids = _missing_aliases(cat.graph_movies)
    return graph.collect_aliases(ids, graph.lookup_aliases(ids, cat.triples))


def collect_person_aliases(spark: SparkSession, root: str) -> DataFrame:
    """One pipe list of other names per graph person with missing aliases."""
    cat = _cat(spark, root)
    ids = _missing_aliases(cat.graph_people)
    return graph.collect_aliases(ids, graph.lookup_aliases(ids, cat.triples))


def property_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every property of the graph with English label and description.

    Written as the property table; properties stored earlier stay unless they are found again.
    """
    cat = _cat(spark, root)
    props = sinks.write_and_read(graph.property_catalog(cat.triples), "found_properties")
    table = props.select("id_property", "label", "description")
    if cat.has("graph_properties"):
        table = maintenance.accumulate_children(cat.graph_properties, table, ["id_property"])
    sinks.write_table(table, "graph_properties")
    return props.select("rank", "id_property", "label", "description")


def _responses(spark: SparkSession, root: str) -> DataFrame:
    # Rows sharing (id_wikidata, lang) are copies of one stored answer.
    return _cat(spark, root).responses.dropDuplicates(["id_wikidata", "lang"])


def flatten_item_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stored graph answers as one row per solution."""
    return R.flatten_bindings(_responses(spark, root))


def fold_item_responses(spark: SparkSession, root: str) -> DataFrame:
    """One resolved item row per stored answer."""
    return graph.fold_items(R.flatten_bindings(_responses(spark, root)))


def dedup_claim_edges(spark: SparkSession, root: str) -> DataFrame:
    """Claim edge table with exact repeats removed, keeping the earliest stored row."""
    out = enrichment.dedup_claim_edges({"claim_edges": _cat(spark, root).claim_edges})
    return _write_select(out, "claim_edges", ["id_row", "id_wikidata", "id_property", "id_item"])


def _refresh_claims(spark: SparkSession, root: str, kind: str, names: tuple[str, ...]) -> DataFrame:
    cat = _cat(spark, root)
    tables = _tables(cat, *names)
    out = enrichment.refresh_claims(tables, kind, _settings(spark))
    # Edges before stamps: an entity that has its stamp isn't due again.
    edges, new = tables["claim_edges"].select("id_row", *graph.EDGE), out.pop("new_claims")
    merged = sinks.add_rows(edges, new, "claim_edges") if cat.continues else sinks.write_and_read(edges.unionByName(new), "claim_edges")
    sinks.write_tables(out)
    return merged


def refresh_movie_claims(spark: SparkSession, root: str) -> DataFrame:
    """Refresh, merge and stamp the claims of due movies."""
    return _refresh_claims(spark, root, "movie", ("movies", "ratings", "triples", "claim_edges"))


def refresh_series_claims(spark: SparkSession, root: str) -> DataFrame:
    """Refresh, merge and stamp the claims of due series."""
    return _refresh_claims(spark, root, "series", ("series", "ratings", "triples", "claim_edges"))


def refresh_people_claims(spark: SparkSession, root: str) -> DataFrame:
    """Refresh, merge and stamp the claims of due people."""
    return _refresh_claims(spark, root, "person", ("people", "triples", "claim_edges"))


def refresh_watchlist_claims(spark: SparkSession, root: str) -> DataFrame:
    """Refresh, merge and stamp the claims of due watchlisted people."""
    return _refresh_claims(spark, root, "watchlist", ("people", "watchlist", "triples", "claim_edges"))


def refresh_movie_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Fill the missing alias lists of the best-rated linked graph movies."""
    tables = _tables(_cat(spark, root), "movies", "graph_movies", "ratings", "triples")
    out = enrichment.refresh_aliases(tables, "movie", _settings(spark))
    return _write_select(out, "graph_movies", ["id_wikidata", "title", "aliases"])


def refresh_person_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Fill the missing alias lists of the most popular linked graph people."""
    tables = _tables(_cat(spark, root), "people", "graph_people", "triples")
    out = enrichment.refresh_aliases(tables, "person", _settings(spark))
    return _write_select(out, "graph_people", ["id_wikidata", "name", "aliases", "instance_of"])


def refresh_graph_items(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the frontier into one English and one French graph item row each."""
    out = enrichment.refresh_items(_frontier_tables(_cat(spark, root)), _settings(spark))
    return _write_select(out, "graph_items", ["id_wikidata", "lang", "label", "description", "aliases",
                                              "instance_of", "tim_updated"])


def backfill_item_classes(spark: SparkSession, root: str) -> DataFrame:
    """Fill the class of graph items still awaiting one, on all their language rows."""
    out = enrichment.backfill_classes(_tables(_cat(spark, root), "graph_items", "triples"), _settings(spark))
    return _write_select(out, "graph_items", ["id_wikidata", "lang", "instance_of", "tim_updated"])


def promote_people_items(spark: SparkSession, root: str) -> DataFrame:
    """Move English human-class items into the graph person table."""
    out = enrichment.promote_people(_tables(_cat(spark, root), "graph_items", "graph_people"), _settings(spark))
    return _write_select(out, "graph_people", ["id_wikidata", "name", "aliases", "instance_of"])


@small_broadcasts
def graph_enrichment_run(spark: SparkSession, root: str) -> DataFrame:
    """One full enrichment run, each step reading the tables the previous one wrote.

    Order: frontier items, watchlist, people, movie and series claims, then
    movie and person aliases, class backfill, promotion and edge
    de-duplication.  Returns one row per step and table with its row count.
    The graph is written once in buckets for all look-ups, and refreshes write
    only the edges that are new.
    """
    settings = _settings(spark)
    names = ("movies", "series", "people", "watchlist", "ratings", "triples", "claim_edges",
             "graph_items", "graph_movies", "graph_people")
    tables = _tables(_cat(spark, root), *names)
    index = f"{sinks.output_root(spark)}/graph-{uuid.uuid4().hex}"
    tables["triples"] = T.index_by_subject(tables["triples"], index)
    steps = [
        ("items", lambda t: enrichment.refresh_items(t, settings, limit=None)),
        ("watchlist_claims", lambda t: enrichment.refresh_claims(t, "watchlist", settings, everything=True)),
        ("people_claims", lambda t: enrichment.refresh_claims(t, "person", settings, everything=True)),
        ("movie_claims", lambda t: enrichment.refresh_claims(t, "movie", settings, everything=True)),
        ("series_claims", lambda t: enrichment.refresh_claims(t, "series", settings, everything=True)),
        ("movie_aliases", lambda t: enrichment.refresh_aliases(t, "movie", settings, everything=True)),
        ("person_aliases", lambda t: enrichment.refresh_aliases(t, "person", settings, everything=True)),
        ("classes", lambda t: enrichment.backfill_classes(t, settings)),
        ("promotion", lambda t: enrichment.promote_people(t, settings)),
        ("dedup", lambda t: enrichment.dedup_claim_edges(t)),
    ]
    reports = []
    for i, (step, job) in enumerate(steps, start=1):
        # Writing between steps cuts the lineage of the chained plans.
        changed = job(tables)
        edges = {}
        if "new_claims" in changed:
            stored = tables["claim_edges"].select("id_row", *graph.EDGE)
            edges["claim_edges"] = sinks.add_rows(stored, changed.pop("new_claims"), "claim_edges")
        written = edges | sinks.write_and_read_all(changed)
        tables.update(written)
        counts = sinks.write_tables({f"{name}_count_{i}": df.groupBy().count() for name, df in written.items()})
        reports.extend((i, step, name, counts[f"{name}_count_{i}"]) for name in written)
    sinks.remove_folder(spark, index)
    rows = [spark.read.parquet(path).select(F.lit(i).alias("step"), F.lit(step).alias("step_name"),
                                            F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
            for i, step, name, path in reports]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


RUN_CONF = "reelgraph.run.dir"


def _run_folder(spark: SparkSession, job: str) -> str:
    """Where a job keeps what it has done: under the folder that the session names, to go on from there, or else a fresh one."""
    named = spark.conf.get(RUN_CONF, None)
    return f"{named.rstrip('/')}/{job}" if named else _stream_folder(spark, job)


@small_broadcasts
def drain_claims_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the claims of movies, series and people, run after run, until nothing is due; says which run did each."""
    tables = _tables(_cat(spark, root), "movies", "series", "people", "ratings", "triples", "claim_edges")
    changed, report = runs.drain_claims(tables, _settings(spark), _run_folder(spark, "drain_claims_backlog"))
    sinks.write_tables(changed)
    return report


@small_broadcasts
def catalogue_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """One full launch: landed documents, upstream deletions, then the claims backlog; returns every entity left."""
    tables = _tables(_cat(spark, root), "landing", "movies", "series", "people", "ratings", "triples", "claim_edges", *ingest.CHILD_OWNERS)
    run = runs.ResumableRun(spark, _run_folder(spark, "catalogue_refresh_run"))
    return runs.catalogue_report(runs.refresh_catalogue(tables, _settings(spark), run))


# ---------------------------------------------------------------- stamps, purges

def mark_credits_completed(spark: SparkSession, root: str) -> DataFrame:
    """Stamp the credits stage on every stored movie with an accepted details document."""
    cat = _cat(spark, root)
    out = ingest.mark_stage({"movies": cat.movies}, cat.landing, ["movie"], "details", "credits", _settings(spark))
    return _write_select(out, "movies", ["id_movie", "tim_credits_completed", "tim_updated"])


def mark_images_completed(spark: SparkSession, root: str) -> DataFrame:
    """Stamp the images stage on movies, series and people with an accepted images document."""
    cat = _cat(spark, root)
    out = ingest.mark_stage(_tables(cat, "movies", "series", "people"), cat.landing,
                            ["movie", "series", "person"], "images", "images", _settings(spark))
    written = sinks.write_and_read_all(out)
    parts = [written[n].select(F.lit(entity).alias("entity"), F.col(key).alias("id"), "tim_images_completed", "tim_updated")
             for entity, (n, key) in (("movie", ("movies", "id_movie")), ("series", ("series", "id_serie")),
                                      ("person", ("people", "id_person")))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _purge(spark: SparkSession, root: str, kind: str, columns: list[str]) -> DataFrame:
    cat = _cat(spark, root)
    name, _ = ingest.ENTITY_TABLES[kind]
    # Dependants are purged too, wherever the catalogue stores them.
    tables = _with_stored_children(cat, kind)
    out = ingest.purge_gone(tables, cat.landing, kind)
    stored = _tables(cat, *filter(cat.has, ingest.CHILD_OWNERS))
    out |= ingest.purge_gone_children(stored, cat.landing, [kind])
    return _write_select(out, name, columns)


def purge_gone_movies(spark: SparkSession, root: str) -> DataFrame:
    """Remove movies deleted upstream, with their dependants."""
    return _purge(spark, root, "movie", ["id_movie", "title", "tim_updated"])


def purge_gone_series(spark: SparkSession, root: str) -> DataFrame:
    """Remove series deleted upstream, with their dependants."""
    return _purge(spark, root, "series", ["id_serie", "title", "tim_updated"])


def purge_gone_people(spark: SparkSession, root: str) -> DataFrame:
    """Remove people deleted upstream, with their credits and images."""
    return _purge(spark, root, "person", ["id_person", "name", "tim_updated"])


def purge_gone_dependants(spark: SparkSession, root: str) -> DataFrame:
    """Remove the stored children of everything deleted upstream; returns the rows kept and deleted per table and kind."""
    cat = _cat(spark, root)
    stored = _tables(cat, *ingest.CHILD_OWNERS)
    written = sinks.write_and_read_all(ingest.purge_gone_children(stored, cat.landing))
    parts = []
    for name, owners in ingest.CHILD_OWNERS.items():
        kind = F.col(owners[0][0]).alias("kind")
        before = stored[name].groupBy(kind).agg(F.count(F.lit(1)).alias("stored"))
        after = written[name].groupBy(kind).agg(F.count(F.lit(1)).alias("kept"))
        kept = F.coalesce("kept", F.lit(0))
        parts.append(before.join(after, "kind", "left").select(
            F.lit(name).alias("table_name"), "kind", kept.alias("kept"), (F.col("stored") - kept).alias("deleted")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- work queues

def movies_due_for_claims(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return selection.movies_due(cat.movies, cat.ratings, _settings(spark).as_of)


def series_due_for_claims(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return selection.series_due(cat.series, cat.ratings, _settings(spark).as_of)


def people_due_for_claims(spark: SparkSession, root: str) -> DataFrame:
    return selection.people_due(_cat(spark, root).people, _settings(spark).as_of)


def watchlist_due_for_claims(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return selection.watchlist_due(cat.people, cat.watchlist, _settings(spark).as_of)


def movie_aliases_due(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return selection.movie_aliases_due(cat.movies, cat.graph_movies, cat.ratings)


def person_aliases_due(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return selection.person_aliases_due(cat.people, cat.graph_people)


def item_classes_due(spark: SparkSession, root: str) -> DataFrame:
    return selection.classes_due(_cat(spark, root).graph_items)


def people_items_to_promote(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return selection.promotions_due(cat.graph_items, cat.graph_people).select(
        "rank", "id_wikidata", "label", "aliases", "tim_updated")


def known_graph_ids(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return selection.known_entities(cat.graph_items, cat.graph_people, cat.graph_movies, cat.series)


def unresolved_graph_items(spark: SparkSession, root: str) -> DataFrame:
    tables = _frontier_tables(_cat(spark, root))
    known = selection.known_entities(tables["graph_items"], tables["graph_people"], tables["graph_movies"],
                                     tables["series"], distinct=False)
    return selection.unresolved_items(tables["claim_edges"], known)


def item_bindings(spark: SparkSession, root: str) -> DataFrame:
    """Classes times aliases of every claim target without a name, per language."""
    tables = _frontier_tables(_cat(spark, root))
    known = selection.known_entities(tables["graph_items"], tables["graph_people"], tables["graph_movies"],
                                     tables["series"], distinct=False)
    ids = selection.frontier(tables["claim_edges"], known).select(F.col("id_item").alias("id_wikidata"))
    # Written out, as the ids feed three branches.
    return graph.item_bindings(sinks.write_and_read(ids, "frontier"), tables["triples"])


def documents_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Documents of a full ingest that requested entities still lack, with how often each was tried and how that last ended."""
    return ingest.documents_to_refetch(_cat(spark, root).landing)


def entity_names(spark: SparkSession, root: str) -> DataFrame:
    """Every name under which a movie, series or person can be found, and how many entities share it."""
    cat = _cat(spark, root)
    translations = {kind: ingest.ingest_translations(cat.landing, kind, _settings(spark))[name]
                    for kind, name in ingest.TRANSLATION_TABLES.items() if kind != "collection"}
    return names.entity_names(_tables(cat, "movies", "series", "people", "graph_movies", "graph_people", "graph_items"), translations)


def named_claims(spark: SparkSession, root: str) -> DataFrame:
    """Every stored claim in words, in English and French."""
    return names.named_claims(_tables(_cat(spark, root), "claim_edges", "graph_items", "graph_people", "graph_movies", "people", "movies",
                                      "series", "triples"))


def ids_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Entities that landed documents mention but whose details were never requested."""
    return ingest.ids_to_fetch(_cat(spark, root).landing)


# ---------------------------------------------------------------- full ingests

def _write_all(out: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return sinks.write_and_read_all(out)


def _with_stored_children(cat: Catalogue, kind: str) -> dict[str, DataFrame]:
    """The entity table of ``kind`` plus every child table the catalogue already stores."""
    name, _ = ingest.ENTITY_TABLES[kind]
    tables = {name: cat.table(name)}
    for dep in ingest.CASCADES[kind]:
        if cat.has(dep):
            tables[dep] = cat.table(dep)
    return tables


def ingest_movies(spark: SparkSession, root: str) -> DataFrame:
    """Apply landed movie documents; returns the written movie table."""
    cat = _cat(spark, root)
    tables = _with_stored_children(cat, "movie")
    with L.decoded_once(spark):
        out = _write_all(ingest.ingest_titles(tables, cat.landing, "movie", _settings(spark)))
    return out["movies"]


def ingest_series(spark: SparkSession, root: str) -> DataFrame:
    """Apply landed series documents; returns the written series table."""
    cat = _cat(spark, root)
    tables = _with_stored_children(cat, "series")
    with L.decoded_once(spark):
        out = _write_all(ingest.ingest_titles(tables, cat.landing, "series", _settings(spark)))
    return out["series"]


def ingest_people(spark: SparkSession, root: str) -> DataFrame:
    """Apply landed person documents; returns the written person table."""
    cat = _cat(spark, root)
    tables = _with_stored_children(cat, "person")
    with L.decoded_once(spark):
        out = _write_all(ingest.ingest_people(tables, cat.landing, _settings(spark)))
    return out["people"]


def ingest_lists(spark: SparkSession, root: str) -> DataFrame:
    """Apply landed list documents; returns the members written, with the list header name."""
    cat = _cat(spark, root)
    stored = {n: cat.table(n) for n in ("lists", "movie_lists", "series_lists") if cat.has(n)}
    with L.decoded_once(spark):
        out = _write_all(ingest.ingest_lists(cat.landing, _settings(spark), stored))
    members = out["movie_lists"].select("id_list", F.lit("movie").alias("media"), F.col("id_movie").alias("id_title"),
                                        "display_order").unionByName(
        out["series_lists"].select("id_list", F.lit("series").alias("media"), F.col("id_serie").alias("id_title"),
                                   "display_order"))
    return members.join(out["lists"].select("id_list", "name", "tim_credits_completed"), "id_list", "left")


def ingest_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Apply landed collection, company, network and keyword documents; returns every entity with its stamps and images."""
    landing = _cat(spark, root).landing
    mine = landing.where(F.col("kind").isin(list(ingest.DIMENSIONS)) | (F.col("resource") == "keywords"))
    with L.decoded_once(spark):
        out = _write_all(ingest.ingest_dimensions(mine, _settings(spark)))
    parts = []
    for kind, (name, key, _) in ingest.DIMENSIONS.items():
        images = out[f"{kind}_images"].groupBy(key).agg(F.count(F.lit(1)).alias("images"))
        parts.append(out[name].join(images, key, "left").select(
            F.lit(kind).alias("entity"), F.col(key).alias("id"), "name", "tim_credits_completed", "tim_images_completed",
            F.coalesce("images", F.lit(0)).alias("images")))
    parts.append(out["keywords"].select(
        F.lit("keyword").alias("entity"), F.col("id_keyword").alias("id"), "name", "tim_credits_completed",
        F.lit(None).cast("timestamp_ntz").alias("tim_images_completed"), F.lit(0).cast("long").alias("images")))
    return reduce(DataFrame.unionByName, parts)


def upsert_patches(spark: SparkSession, root: str) -> DataFrame:
    """Audited upsert of every movie details document, as patches, into the stored movie table.

    Per movie and column the last supplied value (by arrival) wins, even a
    NULL; columns a document does not supply keep their stored value; new
    movies get the audit defaults.
    """
    cat = _cat(spark, root)
    movies = cat.movies
    p = entities.normalize_movies(L.accepted_documents(cat.landing, "movie", "details", dedupe=False))
    return sinks.write_and_read(maintenance.upsert(movies, p, ["id_movie"], audit=_settings(spark)), "movies")


EXPORTED_TABLES = ("movies", "series", "people", "graph_items", "graph_movies", "graph_people", "claim_edges")


def export_catalogue_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalogue tables to fresh locations and count the rows read back."""
    cat = _cat(spark, root)
    written = sinks.write_and_read_all({f"export_{name}": cat.table(name) for name in EXPORTED_TABLES})
    parts = [written[f"export_{name}"].groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name in EXPORTED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- streams

def _stream_folder(spark: SparkSession, job: str) -> str:
    import uuid
    return f"{sinks.output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def stream_route_landing(spark: SparkSession, root: str) -> DataFrame:
    """Route landed deliveries as a stream; copies of a delivery appear once."""
    from reelgraph.streaming.landing import run_routing
    base = _stream_folder(spark, "stream_route_landing")
    out = run_routing(spark, table_path(root, "landing"), f"{base}/routes", f"{base}/quarantine", f"{base}/_checkpoint")
    return out.select("seq", "kind", "resource", "id", "outcome", "status_code")


@small_broadcasts
def stream_catalogue_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Apply landed details documents to movies, series and people as a stream."""
    from reelgraph.streaming.catalogue import run_catalogue_stream
    base = _stream_folder(spark, "stream_catalogue_ingest")
    tables = run_catalogue_stream(spark, table_path(root, "landing"), f"{base}/documents", f"{base}/_checkpoint",
                                  _tables(_cat(spark, root), "movies", "series", "people"), _settings(spark))
    parts = [tables[name].select(F.lit(kind).alias("entity"), F.col(key).alias("id"),
                                        F.col("name" if kind == "person" else "title").alias("title"),
                                        "tim_updated", "tim_credits_completed", "tim_images_completed")
             for kind, (name, key) in ingest.ENTITY_TABLES.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _streamed_log(spark: SparkSession, root: str, job: str) -> DocumentLog:
    from reelgraph.streaming.documents import follow_landing
    base = _stream_folder(spark, job)
    return follow_landing(spark, table_path(root, "landing"), f"{base}/documents", f"{base}/_checkpoint")


@small_broadcasts
def stream_catalogue_tables(spark: SparkSession, root: str) -> DataFrame:
    """Links, keywords, images, videos and credits of the catalogue stream, whatever order documents arrived in."""
    tables = replays.write_children(_streamed_log(spark, root, "stream_catalogue_tables").without_deletions(), _settings(spark).zone)
    return replays.as_children(tables)


def stream_list_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of lists read as a stream: a list changes only while all its pages are at hand.  List headers are written too."""
    log = _streamed_log(spark, root, "stream_list_members")
    headers = maintenance.upsert(ingest.empty_table(spark, "lists"), entities.normalize_lists(log.documents("list", "details")), ["id_list"],
                                 audit=_settings(spark))
    return sinks.write_and_read_all({"lists": headers, "list_members": replays.member_rows(log)})["list_members"]


@small_broadcasts
def stream_purge_gone(spark: SparkSession, root: str) -> DataFrame:
    """Movies, series and people of the catalogue stream after upstream deletions, with their numbers of images and credits."""
    log = _streamed_log(spark, root, "stream_purge_gone")
    tables = replays.write_children(log, _settings(spark).zone)
    entity = sinks.write_and_read(replays.existing_entities(log), "entities")
    number = F.count(F.lit(1))
    images = tables["children"].where("relation = 'image'").groupBy("kind", F.col("id_owner").alias("id")).agg(number.alias("images"))
    credit = tables["credits"]
    credits = credit.groupBy("kind", F.col("id_title").alias("id")).agg(number.alias("credits")).unionByName(
        credit.groupBy(F.lit("person").alias("kind"), F.col("id_person").alias("id")).agg(number.alias("credits")))
    return entity.join(images, ["kind", "id"], "left").join(credits, ["kind", "id"], "left").select(
        "kind", "id", "created_seq", F.coalesce("images", F.lit(0)).alias("images"), F.coalesce("credits", F.lit(0)).alias("credits"))


def due_movie_claims(spark: SparkSession, root: str) -> DataFrame:
    """What the graph says about the best-rated movies due a claims refresh (no writes)."""
    cat = _cat(spark, root)
    due = selection.movies_due(cat.movies, cat.ratings, _settings(spark).as_of, k=None)
    return graph.extract_claims(due.select("id_wikidata"), cat.triples)
