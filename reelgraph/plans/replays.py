"""The catalogue's child tables as a log of documents leaves them.

Each function takes a :class:`~reelgraph.sources.documents.DocumentLog` and
perhaps stored rows, which count as written before all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.operators import children, maintenance
from reelgraph.operators.replay import CHILD_KEY, SCOPE, last_complete_pages, surviving_children, surviving_credits
from reelgraph.sources import sinks
from reelgraph.sources.documents import DocumentLog

TITLES = ["movie", "series"]
# The seq of stored rows.
STORED = -1
# Values of child rows besides their order.
CHILD_VALUES = {"image_lang": "string", "video_type": "string", "video_key": "string", "video_name": "string"}
CREDIT_VALUES = ["credit_type", "cast_character", "crew_department", "crew_job"]
MEMBER_COLUMNS = ["id_list", "media", "id_title", "display_order"]
# Creator rows follow all other entries of their document.
AFTER_ENTRIES = 1 << 30


def child_writes(rows: DataFrame, relation: str | Column, owner: str, child: str, variant: Column | None = None, scoped: bool = False,
                 **values: str) -> DataFrame:
    """Rows of one relation in the form that :func:`surviving_children` takes."""
    variant = F.lit("") if variant is None else variant
    return rows.select(
        (F.lit(relation) if isinstance(relation, str) else relation).alias("relation"), "kind", F.col(owner).alias("id_owner"),
        variant.alias("variant"), F.col(child).cast("string").alias("child"), (variant if scoped else F.lit("")).alias("scope"), "seq",
        F.col("display_order").alias("pos"), "display_order",
        *[F.col(values[c]).alias(c) if c in values else F.lit(None).cast(t).alias(c) for c, t in CHILD_VALUES.items()]).where("child is not null")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def stored_writes(stored: dict[str, DataFrame]) -> list[DataFrame]:
    """Stored genres, images and videos as writes older than all documents."""
    parts = []
    if "stored_genres" in stored:
        parts.append(child_writes(stored["stored_genres"].withColumn("seq", F.lit(STORED).cast("long")), "genre", "id_title", "id_genre"))
    if "stored_media" in stored:
        media = stored["stored_media"].withColumn("seq", F.lit(STORED).cast("long"))
        variant = F.coalesce("variant", F.lit(""))
        for relation in ("image", "video"):
            parts.append(child_writes(media.where(F.col("media") == relation), relation, "id_owner", "id_media", variant, relation == "video",
                                      **{c: c for c in CHILD_VALUES}))
    return parts


def child_rows(log: DocumentLog, zone: str, stored: dict[str, DataFrame] | None = None, relations: tuple[str, ...] | None = None) -> DataFrame:
    """Links, keywords, images and videos: ``CHILD_KEY``, ``display_order`` and ``CHILD_VALUES``.

    * An array of links with entries replaces the title's links of that
      relation; an absent or empty one changes nothing.
    * Keywords accumulate.
    * An images document takes away the owner's images whose path it lacks.
    * A videos document takes away the owner's videos in the requested language
      whose id it lacks.
    * A deletion takes away everything its owner had.

    ``relations`` limits the links that are looked at; stored rows of other
    relations must not be given.
    """
    details, keywords = log.documents(TITLES, "details"), log.documents(TITLES, "keywords")
    images, videos = log.documents(None, "images"), log.documents(TITLES, "videos")
    links = [r for r in children.LINK_RELATIONS if relations is None or r in relations]
    shown = children.explode_videos(videos, zone)
    writes = [
        child_writes(children.explode_links(details, links), F.col("relation"), "id_title", "child"),
        child_writes(children.explode_images(images), "image", "id_owner", "image_path", F.col("type_image"), image_lang="lang"),
        child_writes(shown, "video", "id_owner", "id_credit", F.coalesce("lang", F.lit("")), scoped=True,
                     video_type="video_type", video_key="video_key", video_name="video_name"),
        *stored_writes(stored or {})]
    if relations is None or "keyword" in relations:
        writes.append(child_writes(children.explode_keywords(keywords), "keyword", "id_title", "id_keyword"))
    listings = shown.where("requested_lang is not null").select(
        F.lit("video").alias("relation"), "kind", "id_owner", F.col("requested_lang").alias("scope"), F.col("id_credit").alias("child"), "seq")

    def pruning(docs: DataFrame, relation: str, scope: Column | None = None) -> DataFrame:
        return docs.select(F.lit(relation).alias("relation"), "kind", F.col("id").alias("id_owner"),
                           (F.lit("") if scope is None else scope).alias("scope"), "seq")

    prunes = [pruning(images, "image"), pruning(videos.where("lang is not null"), "video", F.col("lang"))]
    for relation in links:
        field, _ = children.LINK_RELATIONS[relation]
        full = details.where(F.size(F.col(f"doc.{field}")) > 0)
        prunes.append(pruning(full.where("kind = 'series'") if relation == "network" else full, relation))
    # Written out, as rows are looked at from several sides.
    written = sinks.write_and_read_all({"child_writes": _union(writes), "child_listings": listings, "child_prunes": _union(prunes).distinct()})
    left = surviving_children(*written.values(), log.deletions())
    return left.select(*CHILD_KEY, "display_order", *CHILD_VALUES)


def title_credit_writes(details: DataFrame) -> DataFrame:
    """Credits that title documents write, with the creators of series and the orders that those shift."""
    entries = children.rank_credits(details)
    found = children.add_creator_credits(details.where("kind = 'series'"))
    creator = F.col("crew_job") == children.CREATOR_JOB
    moved = found.where(~creator | F.col("crew_job").isNull()).groupBy("seq", "id_credit").agg(F.max("display_order").alias("_moved")).withColumn(
        "credit_type", F.lit("crew"))
    created = found.where(creator).select(
        "seq", F.lit("series").alias("kind"), F.col("id_serie").alias("id_title"), F.lit("crew").alias("credit_type"),
        (F.col("display_order") + AFTER_ENTRIES).alias("pos"), "id_credit", "id_person", F.lit("").alias("cast_character"),
        F.lit(children.CREATOR_JOB).alias("crew_department"), "crew_job", "display_order")
    ordered = entries.join(moved, ["seq", "id_credit", "credit_type"], "left").withColumn("display_order", F.coalesce("_moved", "display_order"))
    # Crew entries come after the whole cast.
    return ordered.withColumn("pos", F.when(F.col("credit_type") == "crew", F.col("pos") + AFTER_ENTRIES // 2).otherwise(F.col("pos"))).select(
        *entries.columns).unionByName(created).withColumn("by_title", F.lit(True))


def credit_rows(log: DocumentLog, stored: DataFrame | None = None) -> DataFrame:
    """Credits of movies and series: their key (``kind``, ``id_credit``), title, person, values and order.

    A title document takes away the title's other credits, and a person document
    that person's.  A deletion takes away all credits of its title or person.
    """
    titles, people = log.documents(TITLES, "details"), log.documents("person", "details")
    columns = ["kind", "id_credit", "seq", "pos", "by_title", "id_title", "id_person", *CREDIT_VALUES, "display_order"]
    film = children.explode_filmography(people).select(
        F.col("media").alias("kind"), "id_credit", "seq", F.when(F.col("credit_type") == "crew", F.col("pos") + AFTER_ENTRIES // 2).otherwise(
            F.col("pos")).alias("pos"), F.lit(False).alias("by_title"), "id_title", "id_person", *CREDIT_VALUES,
        F.lit(None).cast("int").alias("display_order"))
    writes = [title_credit_writes(titles).select(*columns), film]
    if stored is not None:
        writes.append(stored.withColumns({"seq": F.lit(STORED).cast("long"), "pos": F.lit(0), "by_title": F.lit(True)}).select(*columns))
    cuts = titles.select("kind", "id", "seq").unionByName(people.select("kind", "id", "seq")).unionByName(
        log.deletions().where(F.col("kind").isin([*TITLES, "person"])))
    written = sinks.write_and_read_all({"credit_writes": _union(writes).where("id_credit is not null"), "credit_cuts": cuts.distinct()})
    left = surviving_credits(*written.values())
    return left.select("id_credit", "kind", "id_title", "id_person", *CREDIT_VALUES, "display_order")


def list_pages(log: DocumentLog) -> DataFrame:
    return log.documents("list", "details").select("id", "page", "seq", F.col("doc.total_pages").alias("total_pages"), "doc")


def member_rows(log: DocumentLog) -> DataFrame:
    """Members of each list as of the last moment at which all its pages were at hand."""
    return children.number_list_items(last_complete_pages(list_pages(log))).select(*MEMBER_COLUMNS)


def synced_members(log: DocumentLog, stored: DataFrame) -> DataFrame:
    """Stored list members, replaced for lists whose latest page 1 and all pages that it asks for are at hand."""
    pages = list_pages(log).where("page is not null")
    latest = pages.join(pages.groupBy("id", "page").agg(F.max("seq").alias("seq")), ["id", "page", "seq"], "left_semi").dropDuplicates(["id", "page"])
    fresh = children.number_list_items(latest).select(*MEMBER_COLUMNS)
    return maintenance.replace_children(stored.select(*MEMBER_COLUMNS), fresh, children.complete_lists(latest), ["id_list"])


def sync_stored_children(log: DocumentLog, stored: dict[str, DataFrame], zone: str) -> dict[str, DataFrame]:
    """The four stored child tables after all documents of the log, each with its own columns."""
    rows = child_rows(log, zone, {n: stored[n] for n in ("stored_genres", "stored_media")}, relations=("genre",))
    genres = rows.where("relation = 'genre'").select(
        F.col("id_owner").alias("id_title"), "kind", F.col("child").cast("long").alias("id_genre"), "display_order")
    media = rows.where("relation in ('image', 'video')").select(
        "id_owner", "kind", F.col("relation").alias("media"), "variant", F.col("child").alias("id_media"), "display_order", *CHILD_VALUES)
    return {"stored_genres": genres, "stored_media": media, "stored_credits": credit_rows(log, stored["stored_credits"]),
            "stored_list_members": synced_members(log, stored["stored_list_members"])}


def stored_as_children(stored: dict[str, DataFrame]) -> DataFrame:
    """All rows of the four stored child tables in one form: ``CHILD_KEY`` and ``display_order``."""
    def part(name: str, relation: Column, kind: Column, owner: str, variant: Column, child: str) -> DataFrame:
        return stored[name].select(relation.alias("relation"), kind.alias("kind"), F.col(owner).alias("id_owner"), variant.alias("variant"),
                                   F.col(child).cast("string").alias("child"), F.col("display_order").cast("int").alias("display_order"))

    none, kind = F.lit(""), F.col("kind")
    return _union([
        part("stored_genres", F.lit("genre"), kind, "id_title", none, "id_genre"),
        part("stored_credits", F.lit("credit"), kind, "id_title", none, "id_credit"),
        part("stored_media", F.col("media"), kind, "id_owner", F.col("variant"), "id_media"),
        part("stored_list_members", F.lit("member"), F.lit("list"), "id_list", F.col("media"), "id_title")])


def write_children(log: DocumentLog, zone: str) -> dict[str, DataFrame]:
    """Write all child tables that a log leaves: ``children``, with a folder for each relation, and ``credits``."""
    spark = log.table.sparkSession
    children_path = sinks.write_table(child_rows(log, zone), "children", folders_by="relation")
    return {"children": spark.read.parquet(children_path), "credits": sinks.write_and_read(credit_rows(log), "credits")}


def as_children(tables: dict[str, DataFrame]) -> DataFrame:
    """Both tables of :func:`write_children` in one form: ``CHILD_KEY`` and ``display_order``."""
    credits = tables["credits"].select(
        F.lit("credit").alias("relation"), "kind", F.col("id_title").alias("id_owner"), F.lit("").alias("variant"),
        F.col("id_credit").alias("child"), "display_order")
    return tables["children"].select(*CHILD_KEY, "display_order").unionByName(credits)


def existing_entities(log: DocumentLog) -> DataFrame:
    """Movies, series and people that exist after all documents, with the ``created_seq`` of the details that created them.

    The first details after the latest deletion create an entity.
    """
    details = _union([log.documents(kind, "details").select("kind", "id", "seq") for kind in (*TITLES, "person")])
    gone = log.deletions().groupBy("kind", "id").agg(F.max("seq").alias("_gone"))
    return details.join(gone, ["kind", "id"], "left").where(F.col("seq") > F.coalesce("_gone", F.lit(-2))).groupBy("kind", "id").agg(
        F.min("seq").alias("created_seq"))
