"""Jobs that apply landed REST documents to the catalogue.

Deliveries apply in arrival order (``seq``).  Several documents for one entity
in a batch are folded with :func:`~reelgraph.operators.maintenance.collapse_patches`
(per column the last supplied value wins), and child sets are reconciled with
the policy of each set: some are replaced by the latest non-empty document,
some accumulate, some are pruned against each document in turn.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators import children, entities, maintenance
from reelgraph.operators.ordering import position_within
from reelgraph.settings import RunSettings
from reelgraph.sources import landing as L

AUDIT_DDL = "tim_updated timestamp_ntz, deleted int, dat_creat date, id_creator bigint, id_owner bigint, id_user_updated bigint"

# Stored schemas of the tables the landing jobs build from nothing.
TABLE_DDL = {
    "collections": "id_collection bigint, name string, overview string, poster_path string, backdrop_path string, "
                   "tim_credits_completed timestamp_ntz, tim_images_completed timestamp_ntz",
    "companies": "id_company bigint, name string, description string, logo_path string, headquarters string, "
                 "homepage_url string, origin_country string, id_parent bigint, "
                 "tim_credits_completed timestamp_ntz, tim_images_completed timestamp_ntz",
    "networks": "id_network bigint, name string, logo_path string, headquarters string, homepage_url string, "
                "origin_country string, tim_credits_completed timestamp_ntz, tim_images_completed timestamp_ntz",
    "keywords": "id_keyword bigint, name string, tim_credits_completed timestamp_ntz",
    "lists": "id_list bigint, name string, created_by string, description string, poster_path string, "
             "tim_credits_completed timestamp_ntz",
    "movie_translations": "id_movie bigint, lang string, title string, overview string, poster_path string, "
                          "backdrop_path string, tagline string",
    "series_translations": "id_serie bigint, lang string, title string, overview string, poster_path string, "
                           "backdrop_path string, tagline string",
    "collection_translations": "id_collection bigint, lang string, name string, overview string, poster_path string, "
                               "backdrop_path string",
}

DIMENSIONS = {
    "collection": ("collections", "id_collection", entities.normalize_collections),
    "company": ("companies", "id_company", entities.normalize_companies),
    "network": ("networks", "id_network", entities.normalize_networks),
}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], f"{TABLE_DDL[name]}, {AUDIT_DDL}")


def _stored(spark: SparkSession, name: str, stored: DataFrame | None) -> DataFrame:
    return stored if stored is not None else empty_table(spark, name)


def ingest_dimension(landing: DataFrame, kind: str, settings: RunSettings, stored: DataFrame | None = None,
                     stored_images: DataFrame | None = None) -> dict[str, DataFrame]:
    """Collections, companies or networks from details documents, their images, and the stamps of both."""
    name, key, project = DIMENSIONS[kind]
    spark = landing.sparkSession
    docs = L.accepted_documents(landing, kind, "details", dedupe=False)
    table = maintenance.upsert(_stored(spark, name, stored), project(docs), [key], audit=settings)
    images = L.accepted(landing, kind, "images", dedupe=False).select(F.col("id").alias(key))
    table = maintenance.mark_stages(table, {"credits": docs.select(F.col("id").alias(key)), "images": images},
                                    key, settings.as_of)
    pictures = sync_media_images(L.of_kinds(landing, kind), _to_internal(stored_images, kind, key, "id_owner"))
    return {name: table, f"{kind}_images": _to_stored(pictures, key, "id_owner")}


def ingest_keywords(landing: DataFrame, settings: RunSettings, stored: DataFrame | None = None) -> dict[str, DataFrame]:
    """Keyword dimension from movie and series keyword documents; the last non-empty name wins."""
    spark = landing.sparkSession
    docs = L.accepted_documents(landing, ["movie", "series"], "keywords", dedupe=False)
    p = entities.normalize_keywords(entities.keyword_entries(docs))
    table = maintenance.upsert(_stored(spark, "keywords", stored), p, ["id_keyword"], audit=settings)
    return {"keywords": maintenance.mark_completed(table, p.select("id_keyword"), "id_keyword", "credits", settings.as_of)}


def ingest_list_headers(landing: DataFrame, settings: RunSettings, stored: DataFrame | None = None) -> dict[str, DataFrame]:
    spark = landing.sparkSession
    docs = L.accepted_documents(landing, "list", "details", dedupe=False)
    table = maintenance.upsert(_stored(spark, "lists", stored), entities.normalize_lists(docs), ["id_list"], audit=settings)
    return {"lists": table}


TRANSLATION_TABLES = {"movie": "movie_translations", "series": "series_translations",
                      "collection": "collection_translations"}


def ingest_translations(landing: DataFrame, kind: str, settings: RunSettings,
                        stored: DataFrame | None = None) -> dict[str, DataFrame]:
    """Per-language rows keyed by the requested language."""
    name = TRANSLATION_TABLES[kind]
    key = entities.TRANSLATION_SPEC[kind][0]
    docs = L.accepted_documents(landing, kind, "translation", dedupe=False)
    p = entities.normalize_translations(docs, kind)
    return {name: maintenance.upsert(_stored(landing.sparkSession, name, stored), p, [key, "lang"], audit=settings)}


ENTITY_TABLES = {"movie": ("movies", "id_movie"), "series": ("series", "id_serie"), "person": ("people", "id_person")}


def mark_stage(tables: dict[str, DataFrame], landing: DataFrame, kinds, resource: str, stage: str,
               settings: RunSettings) -> dict[str, DataFrame]:
    """Stamp ``stage`` on every stored entity with an accepted ``resource`` document."""
    out = {}
    for kind in kinds:
        name, key = ENTITY_TABLES[kind]
        ids = L.accepted(landing, kind, resource, dedupe=False).select(F.col("id").alias(key))
        out[name] = maintenance.mark_completed(tables[name], ids, key, stage, settings.as_of)
    return out


# Dependants of each entity kind and the column naming the owner.
CASCADES = {
    "person": {"movie_credits": "id_person", "series_credits": "id_person", "person_images": "id_person"},
    "movie": {"movie_translations": "id_movie", "movie_lang_meta": "id_movie", "movie_lemmas": "id_movie",
              "movie_lists": "id_movie", "movie_genres": "id_movie", "movie_keywords": "id_movie",
              "movie_images": "id_movie", "movie_videos": "id_movie", "movie_credits": "id_movie",
              "movie_companies": "id_movie", "movie_countries": "id_movie", "movie_spoken_languages": "id_movie"},
    "series": {"series_translations": "id_serie", "series_lists": "id_serie", "series_genres": "id_serie",
               "series_keywords": "id_serie", "series_images": "id_serie", "series_videos": "id_serie",
               "series_credits": "id_serie", "series_companies": "id_serie", "series_countries": "id_serie",
               "series_spoken_languages": "id_serie", "series_networks": "id_serie"},
}


def purge_gone(tables: dict[str, DataFrame], landing: DataFrame, kind: str) -> dict[str, DataFrame]:
    """Hard-delete entities gone upstream from their own table and every dependant present."""
    name, key = ENTITY_TABLES[kind]
    gone = L.find_gone(landing, kind).select("id")
    return maintenance.cascade_delete(tables, {name: key, **CASCADES[kind]}, gone)


# Stored child tables, and the columns that name an owner of their rows as (kind, id).
# A kind in quotes is the same for every row.
CHILD_OWNERS = {
    "stored_genres": [("kind", "id_title")],
    "stored_credits": [("kind", "id_title"), ("'person'", "id_person")],
    "stored_media": [("kind", "id_owner")],
    "stored_list_members": [("media", "id_title")],
}


def purge_gone_children(tables: dict[str, DataFrame], landing: DataFrame, kinds: Iterable[str] = tuple(ENTITY_TABLES)) -> dict[str, DataFrame]:
    """Stored children present in ``tables`` less those of entities of ``kinds`` gone upstream; an id counts only with its kind."""
    return without_children_of(tables, L.find_gone(landing, list(kinds)))


def without_children_of(tables: dict[str, DataFrame], entities: DataFrame) -> dict[str, DataFrame]:
    """Stored children present in ``tables`` less those of ``entities`` (``kind``, ``id``)."""
    gone = entities.select(F.col("kind").alias("_kind"), F.col("id").alias("_id"))
    out = {}
    for name, owners in CHILD_OWNERS.items():
        if name not in tables:
            continue
        left = tables[name]
        for kind, key in owners:
            left = left.join(gone, (F.expr(kind) == F.col("_kind")) & (F.col(key) == F.col("_id")), "left_anti")
        out[name] = left
    return out


def mentioned_entities(landing: DataFrame) -> DataFrame:
    """Which entities (``kind``, ``id``) the accepted details documents mention, and who does (``by_kind``, ``by_id``)."""
    def of_kind(items: str, kind: str) -> Column:
        return F.transform(items, lambda x: F.struct(F.lit(kind).alias("kind"), x["id"].alias("id")))

    def titles(items: str) -> Column:
        return F.transform(items, lambda x: F.struct(
            F.when(x["media_type"] == "movie", "movie").when(x["media_type"] == "tv", "series").alias("kind"), x["id"].alias("id")))

    def one(item: str, kind: str) -> Column:
        return F.array(F.struct(F.lit(kind).alias("kind"), F.col(f"{item}.id").alias("id")))

    sources = [
        (["movie", "series"], [
            of_kind("doc.credits.cast", "person"), of_kind("doc.credits.crew", "person"), of_kind("doc.created_by", "person"),
            of_kind("doc.production_companies", "company"), of_kind("doc.networks", "network"),
            one("doc.belongs_to_collection", "collection")]),
        ("company", [one("doc.parent_company", "company")]),
        ("person", [titles("doc.combined_credits.cast"), titles("doc.combined_credits.crew")]),
        ("list", [titles("doc.items")]),
    ]
    parts = []
    for kinds, found in sources:
        docs = L.accepted_documents(landing, kinds, "details")
        parts.append(docs.select(F.col("kind").alias("by_kind"), F.col("id").alias("by_id"), F.explode(
            F.flatten(F.array_compact(F.array(*found)))).alias("m")).select("m.kind", "m.id", "by_kind", "by_id"))
    return reduce(DataFrame.unionByName, parts).where("kind is not null and id > 0").distinct()


def ids_to_fetch(landing: DataFrame) -> DataFrame:
    """Mentioned entities whose details were never requested, with the number of entities that mention them."""
    counted = mentioned_entities(landing).groupBy("kind", "id").agg(F.count(F.lit(1)).alias("mentions"))
    requested = L.restrict(landing, resources="details").select("kind", "id")
    return counted.join(requested, ["kind", "id"], "left_anti")


# Documents of a full ingest, as (resource, language).
NEEDED = {
    "movie": [("details", None), ("translation", "fr"), ("keywords", None), ("images", None), ("videos", "en"), ("videos", "fr")],
    "series": [("details", None), ("translation", "fr"), ("keywords", None), ("images", None), ("videos", "en"), ("videos", "fr")],
    "collection": [("details", None), ("translation", "fr"), ("images", None)],
    **{kind: [("details", None), ("images", None)] for kind in ("person", "company", "network")},
}


def documents_to_refetch(landing: DataFrame) -> DataFrame:
    """Needed documents of every requested entity that no accepted delivery has brought.

    ``attempts`` counts the deliveries so far and ``last_outcome`` is that of the
    latest.  Entities gone upstream need nothing.  A list needs all pages that
    its latest accepted page 1 asks for.
    """
    routed = L.route_landing(landing.where("id > 0")).select(
        "kind", "id", "resource", F.when(F.col("resource").isin("translation", "videos"), F.col("lang")).alias("lang"),
        F.when(F.col("kind") == "list", F.col("page")).alias("page"), "seq", "outcome")
    document = ["kind", "id", "resource", "lang", "page"]
    tried = routed.groupBy(*document).agg(F.countDistinct("seq").alias("attempts"), F.max_by("outcome", "seq").alias("last_outcome"),
                                          F.max(F.col("outcome") == L.ACCEPTED).alias("_got"))
    known = landing.where("id > 0").select("kind", "id").distinct()
    entities_left = known.where("kind != 'list'").join(L.find_gone(landing), ["kind", "id"], "left_anti")
    wanted = F.create_map(*[x for kind, docs in NEEDED.items() for x in (F.lit(kind), F.array(*[
        F.struct(F.lit(resource).alias("resource"), F.lit(lang).cast("string").alias("lang")) for resource, lang in docs]))])
    needed = entities_left.select("kind", "id", F.inline(wanted[F.col("kind")])).withColumn("page", F.lit(None).cast("int"))
    pages = L.accepted_documents(landing, "list", "details").where("page = 1").groupBy("id").agg(F.max_by("doc.total_pages", "seq").alias("_total"))
    lists = known.where("kind = 'list'").join(pages, "id", "left").select(
        "kind", "id", F.lit("details").alias("resource"), F.lit(None).cast("string").alias("lang"),
        F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.coalesce("_total", F.lit(1))))).alias("page"))

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumns({"_lang": F.coalesce("lang", F.lit("")), "_page": F.coalesce("page", F.lit(0))})

    found = keyed(needed.unionByName(lists)).join(keyed(tried).drop("lang", "page"), ["kind", "id", "resource", "_lang", "_page"], "left")
    return found.where("_got is null or not _got").select(*document, F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_outcome")


def ingest_dimensions(landing: DataFrame, settings: RunSettings) -> dict[str, DataFrame]:
    """Collections with their translations, companies, networks and keywords, with images and stamps."""
    out = ingest_keywords(landing, settings) | ingest_translations(landing, "collection", settings)
    for kind in DIMENSIONS:
        out |= ingest_dimension(landing, kind, settings)
    return out


def _latest_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the largest seq per key (partial aggregation, skew-safe)."""
    packed = df.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in df.columns if c not in keys]), F.col("seq")).alias("_r"))
    return packed.select(*keys, "_r.*")


def sync_title_links(landing: DataFrame, stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Links per relation after applying every details document in arrival order.

    A document with entries in an array replaces that title's links of the
    relation; an absent or empty array leaves them as they are.  So a title's
    links become those of its latest document with a non-empty array, and
    titles without one keep their ``stored`` links (kind, id_title, child,
    display_order).
    """
    docs = L.accepted_documents(landing, ["movie", "series"], "details")
    links = children.explode_links(docs)
    sources = []
    for rel, (field, _) in children.LINK_RELATIONS.items():
        has = F.size(F.col(f"doc.{field}")) > 0
        if rel == "network":
            has = has & (F.col("kind") == "series")
        sources.append(docs.where(has).select("kind", F.col("id").alias("id_title"), F.lit(rel).alias("relation"), "seq"))
    latest = sources[0]
    for src in sources[1:]:
        latest = latest.unionByName(src)
    latest = latest.groupBy("kind", "id_title", "relation").agg(F.max("seq").alias("seq"))
    final = links.join(latest, ["kind", "id_title", "relation", "seq"], "left_semi").distinct()
    out = {}
    for rel in children.LINK_RELATIONS:
        fresh = final.where(F.col("relation") == rel).select("kind", "id_title", "child", "display_order")
        if stored and rel in stored:
            scope = latest.where(F.col("relation") == rel).select("kind", "id_title")
            fresh = maintenance.replace_children(stored[rel], fresh, scope, ["kind", "id_title"])
        out[rel] = fresh
    return out


def sync_title_keywords(landing: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Keyword links accumulate; each keeps its order from the latest document containing it."""
    docs = L.accepted_documents(landing, ["movie", "series"], "keywords")
    links = children.explode_keywords(docs)
    fresh = links.groupBy("kind", "id_title", "id_keyword").agg(
        F.max_by("display_order", "seq").alias("display_order"))
    if stored is None:
        return fresh
    return maintenance.accumulate_children(stored, fresh, ["kind", "id_title", "id_keyword"])


def sync_media_images(landing: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Stored images after applying every images document in arrival order.

    Each document upserts its images on (owner, type, path) and then deletes
    the owner's stored images whose path it lacks.  So an image keyed K, last
    written by document j, survives iff every later document of the owner
    lists its path.  Documents are ranked per owner, newest first, with
    range-partitioned ordinals so a hot owner is split; the run of newest
    documents listing a path ends at its first listed rank whose successor
    does not list it, found with an equi-join on (owner, path, rank).
    """
    docs = L.accepted_documents(landing, None, "images")
    owner = ["kind", "id_owner"]
    rows = children.explode_images(docs)
    # Upserts within one document: a repeated key keeps its last entry.
    rows = rows.groupBy(*owner, "type_image", "image_path", "seq").agg(
        F.max_by(F.struct("display_order", "lang"), F.col("display_order")).alias("_v")).select(
        *owner, "type_image", "image_path", "seq", "_v.display_order", "_v.lang")
    deliveries = docs.select("kind", F.col("id").alias("id_owner"), "seq").distinct()
    if stored is not None:
        # Stored images act as one document older than every delivery.
        old = stored.select(*owner, "type_image", "image_path", F.lit(-1).cast("bigint").alias("seq"),
                            "display_order", "lang")
        rows = rows.unionByName(old)
        deliveries = deliveries.unionByName(old.select(*owner, "seq").distinct())
    ranked = position_within(deliveries, owner, [F.col("seq").desc()], "_rank")
    listed = rows.select(*owner, "image_path", "seq").distinct().join(ranked, [*owner, "seq"]).select(
        *owner, "image_path", "_rank")
    successors = listed.select(*owner, "image_path", (F.col("_rank") - 1).alias("_rank"), F.lit(True).alias("_next"))
    runs = listed.join(successors, [*owner, "image_path", "_rank"], "left").groupBy(*owner, "image_path").agg(
        F.min("_rank").alias("_first"), F.min(F.when(F.col("_next").isNull(), F.col("_rank"))).alias("_end"))
    # Newest documents 1.._covered all list the path (0 when the newest does not).
    covered = runs.select(*owner, "image_path",
                          F.when(F.col("_first") == 1, F.col("_end")).otherwise(F.lit(0)).alias("_covered"))
    last = _latest_by(rows, [*owner, "type_image", "image_path"]).join(ranked, [*owner, "seq"])
    kept = last.join(covered, [*owner, "image_path"], "left").where(
        F.col("_rank") - 1 <= F.coalesce(F.col("_covered"), F.lit(0)))
    return kept.select("kind", "id_owner", "type_image", "image_path", "display_order", "lang")


def list_members(landing: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Members of lists whose pages are all available (latest accepted delivery per page).

    With ``stored`` members (id_list, media, id_title, display_order), all
    members of such a list are replaced, even by none; other lists keep theirs.
    """
    pages = L.accepted_documents(landing, "list", "details", dedupe=False)
    latest = _latest_by(pages.select("id", "page", "seq", "doc"), ["id", "page"])
    fresh = children.number_list_items(latest)
    if stored is None:
        return fresh
    return maintenance.replace_children(stored.select(*fresh.columns), fresh, children.complete_lists(latest), ["id_list"])


def stored_list_members(tables: dict[str, DataFrame]) -> DataFrame | None:
    """The stored movie and series list member tables in the media-tagged form, if any is stored."""
    parts = [tables[name].select("id_list", F.lit(media).alias("media"), F.col(key).alias("id_title"), "display_order")
             for name, media, key in (("movie_lists", "movie", "id_movie"), ("series_lists", "series", "id_serie"))
             if name in tables]
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def with_creators(title_rows: DataFrame, series_docs: DataFrame) -> DataFrame:
    """Title credits plus the Creator rows of series, with the orders that those shift."""
    found = children.add_creator_credits(series_docs).distinct()
    created = found.where(F.col("crew_job") == children.CREATOR_JOB).select(
        F.lit("series").alias("media"), F.col("id_serie").alias("id_title"), "seq", F.lit("crew").alias("credit_type"),
        "id_credit", "id_person", F.lit("").alias("cast_character"), F.lit(children.CREATOR_JOB).alias("crew_department"),
        "crew_job", "display_order")
    shifted = found.where(~F.col("crew_job").eqNullSafe(children.CREATOR_JOB)).groupBy("seq", "id_credit").agg(
        F.max("display_order").alias("_order")).withColumn("credit_type", F.lit("crew"))
    moved = title_rows.join(shifted, ["seq", "id_credit", "credit_type"], "left").withColumn(
        "display_order", F.coalesce("_order", "display_order"))
    return moved.select(*title_rows.columns).unionByName(created)


def sync_credits(landing: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Movie and series credits after title documents, then person documents.

    A title's latest details document defines its credits (an empty one
    deletes them).  A person's latest document then upserts its credits by
    credit id, leaving stored orders alone, and prunes that person's credits
    of each media type that it no longer lists.
    """
    docs = L.accepted_documents(landing, ["movie", "series"], "details")
    latest_docs = docs.join(_latest_by(docs.select("kind", "id", "seq"), ["kind", "id"]), ["kind", "id", "seq"], "left_semi")
    title_rows = children.rank_credits(latest_docs).select(
        F.when(F.col("kind") == "movie", "movie").otherwise("series").alias("media"), "id_title", "seq",
        "credit_type", "id_credit", "id_person", "cast_character", "crew_department", "crew_job", "display_order")
    title_rows = with_creators(title_rows, latest_docs.where(F.col("kind") == "series"))
    title_rows = _latest_by(title_rows, ["media", "id_credit"]).drop("seq")
    if stored is not None:
        scope = latest_docs.select(F.when(F.col("kind") == "movie", "movie").otherwise("series").alias("media"),
                                   F.col("id").alias("id_title"))
        title_rows = maintenance.replace_children(stored.select(*title_rows.columns), title_rows, scope,
                                                  ["media", "id_title"])

    people = L.accepted_documents(landing, "person", "details")
    latest_people = people.join(_latest_by(people.select("id", "seq"), ["id"]), ["id", "seq"], "left_semi")
    film = children.explode_filmography(latest_people).select(
        "media", "id_credit", "id_person", "id_title", "credit_type", "cast_character", "crew_department",
        "crew_job", "seq")
    film = _latest_by(film, ["media", "id_credit"])
    kept_titles = title_rows.join(latest_people.select(F.col("id").alias("id_person")), "id_person", "left_anti")
    updated = title_rows.join(film.select("media", "id_credit"), ["media", "id_credit"], "left_semi").select(
        "media", "id_credit", "display_order")
    from_people = film.join(updated, ["media", "id_credit"], "left").select(
        "media", "id_title", "id_credit", "id_person", "credit_type", "cast_character", "crew_department",
        "crew_job", "display_order")
    others = kept_titles.join(film.select("media", "id_credit"), ["media", "id_credit"], "left_anti").select(
        "media", "id_title", "id_credit", "id_person", "credit_type", "cast_character", "crew_department",
        "crew_job", "display_order")
    return others.unionByName(from_people)


def sync_title_videos(landing: DataFrame, zone: str, stored: DataFrame | None = None) -> DataFrame:
    """Videos per title and requested language: each document replaces that language's set."""
    docs = L.accepted_documents(landing, ["movie", "series"], "videos")
    docs = docs.where(F.col("lang").isNotNull())
    latest = docs.join(_latest_by(docs.select("kind", "id", "lang", "seq"), ["kind", "id", "lang"]),
                       ["kind", "id", "lang", "seq"], "left_semi")
    rows = children.explode_videos(latest, zone)
    # A video listed twice in one document keeps its last entry.
    keys = ["kind", "id_owner", "requested_lang", "id_credit"]
    fresh = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in keys]),
                                             F.col("display_order")).alias("_v")).select(*keys, "_v.*")
    if stored is None:
        return fresh
    scope = latest.select("kind", F.col("id").alias("id_owner"), F.col("lang").alias("requested_lang"))
    return maintenance.replace_children(stored, fresh, scope, ["kind", "id_owner", "requested_lang"])


# Stored child tables of movies and series, by relation.
LINK_TABLES = {"genre": "genres", "country": "countries", "spoken_language": "spoken_languages",
               "company": "companies", "network": "networks"}
MEDIA = {"movie": "movie", "series": "series"}


def _to_internal(df: DataFrame | None, kind: str, key: str, owner: str) -> DataFrame | None:
    """A stored per-kind child table in the kind-tagged form the sync jobs use."""
    if df is None:
        return None
    return df.withColumnRenamed(key, owner).withColumn("kind", F.lit(kind))


def _to_stored(df: DataFrame, key: str, owner: str) -> DataFrame:
    return df.where(F.col("kind").isNotNull()).drop("kind").withColumnRenamed(owner, key)


def ingest_titles(tables: dict[str, DataFrame], landing: DataFrame, kind: str,
                  settings: RunSettings) -> dict[str, DataFrame]:
    """Details, links, credits, translations, keywords, images, videos and stamps of movies or series.

    Child tables already stored in ``tables`` (``movie_genres``, ``movie_keywords``,
    ``movie_images``, ``movie_videos``, ``movie_credits``, ...) are reconciled
    under their policies; missing ones start empty.
    """
    name, key = ENTITY_TABLES[kind]
    media = MEDIA[kind]
    mine = L.of_kinds(landing, kind)
    docs = L.accepted_documents(mine, kind, "details", dedupe=False)
    project = entities.normalize_movies if kind == "movie" else entities.normalize_series
    p = project(docs)
    stored = tables[name]
    table = maintenance.upsert(stored, p, [key], audit=settings)
    stamps = {stage: L.accepted(mine, kind, resource, dedupe=False).select(F.col("id").alias(key))
              for resource, stage in (("details", "credits"), ("keywords", "keywords"), ("images", "images"),
                                      ("videos", "videos"))}
    out = {name: maintenance.mark_stages(table, stamps, key, settings.as_of)}

    rels = [r for r in children.LINK_RELATIONS if r != "network" or kind == "series"]
    stored_links = {r: _to_internal(tables.get(f"{media}_{LINK_TABLES[r]}"), kind, key, "id_title") for r in rels}
    links = sync_title_links(mine, {r: df for r, df in stored_links.items() if df is not None})
    for rel in rels:
        out[f"{media}_{LINK_TABLES[rel]}"] = _to_stored(links[rel], key, "id_title")
    kw = sync_title_keywords(mine, _to_internal(tables.get(f"{media}_keywords"), kind, key, "id_title"))
    out[f"{media}_keywords"] = _to_stored(kw, key, "id_title")
    out.update(ingest_translations(mine, kind, settings, tables.get(f"{media}_translations")))
    images = sync_media_images(mine, _to_internal(tables.get(f"{media}_images"), kind, key, "id_owner"))
    out[f"{media}_images"] = _to_stored(images, key, "id_owner")
    videos = sync_title_videos(mine, settings.zone, _to_internal(tables.get(f"{media}_videos"), kind, key, "id_owner"))
    out[f"{media}_videos"] = _to_stored(videos, key, "id_owner")
    credits_stored = tables.get(f"{media}_credits")
    if credits_stored is not None:
        credits_stored = credits_stored.withColumnRenamed(key, "id_title").withColumn("media", F.lit(media))
    credits = sync_credits(mine, credits_stored)
    out[f"{media}_credits"] = credits.where(F.col("media") == media).drop("media").withColumnRenamed("id_title", key)
    return out


def ingest_people(tables: dict[str, DataFrame], landing: DataFrame, settings: RunSettings) -> dict[str, DataFrame]:
    """Person details, filmography credits, images and stamps."""
    mine = L.of_kinds(landing, "person")
    docs = L.accepted_documents(mine, "person", "details", dedupe=False)
    p = entities.normalize_people(docs)
    stored = tables["people"]
    table = maintenance.upsert(stored, p, ["id_person"], audit=settings)
    images = L.accepted(mine, "person", "images", dedupe=False).select(F.col("id").alias("id_person"))
    table = maintenance.mark_stages(table, {"credits": docs.select(F.col("id").alias("id_person")), "images": images},
                                    "id_person", settings.as_of)
    images = sync_media_images(mine, _to_internal(tables.get("person_images"), "person", "id_person", "id_owner"))
    parts = []
    for media, key in (("movie", "id_movie"), ("series", "id_serie")):
        if f"{media}_credits" in tables:
            parts.append(tables[f"{media}_credits"].withColumnRenamed(key, "id_title").withColumn("media", F.lit(media)))
    stored_credits = parts[0].unionByName(parts[1], allowMissingColumns=True) if len(parts) == 2 else (parts[0] if parts else None)
    credits = sync_credits(mine, stored_credits)
    return {
        "people": table,
        "person_images": _to_stored(images, "id_person", "id_owner"),
        "movie_credits": credits.where(F.col("media") == "movie").drop("media").withColumnRenamed("id_title", "id_movie"),
        "series_credits": credits.where(F.col("media") == "series").drop("media").withColumnRenamed("id_title", "id_serie"),
    }


def ingest_lists(landing: DataFrame, settings: RunSettings,
                 tables: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """List headers, ordered members of complete lists, and the stamp.

    ``tables`` may hold the stored ``lists``, ``movie_lists`` and
    ``series_lists``; missing ones start empty.
    """
    tables = tables or {}
    headers = ingest_list_headers(landing, settings, tables.get("lists"))["lists"]
    docs = L.accepted(landing, "list", "details", dedupe=False).select(F.col("id").alias("id_list"))
    headers = maintenance.mark_completed(headers, docs, "id_list", "credits", settings.as_of)
    members = list_members(landing, stored_list_members(tables))
    return {
        "lists": headers,
        "movie_lists": members.where(F.col("media") == "movie").select("id_list", F.col("id_title").alias("id_movie"), "display_order"),
        "series_lists": members.where(F.col("media") == "series").select("id_list", F.col("id_title").alias("id_serie"), "display_order"),
    }
