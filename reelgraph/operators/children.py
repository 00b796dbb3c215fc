"""Child sets of documents: links, keywords, images, videos, credits and list members.

Positions are computed with array functions inside each document, so the
unnesting is a narrow transformation: no shuffle and no window over a hot
parent.  A repeated child keeps its *last* position, while a credit's order
is the position of that person's *first* entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.functions.dates import local_wall_time
from reelgraph.functions.flags import as_flag


def _empty(type_ddl: str) -> Column:
    return F.array().cast(f"array<{type_ddl}>")


def last_occurrences(children: Column, extra=None) -> Column:
    """Distinct non-null children of an array, each at the 1-based position of its last occurrence."""
    n = F.size(children)

    def entry(c, i):
        fields = [c.alias("child"), (i + 1).alias("display_order"),
                  (n - F.array_position(F.reverse(children), c) + 1).alias("_last")]
        return F.struct(*fields)

    tagged = F.transform(children, entry)
    return F.filter(tagged, lambda s: s["child"].isNotNull() & (s["display_order"] == s["_last"]))


# Relation name -> (array field, element field, whether the value is an id).
LINK_RELATIONS = {
    "genre": ("genres", "id"),
    "country": ("production_countries", "iso_3166_1"),
    "spoken_language": ("spoken_languages", "iso_639_1"),
    "company": ("production_companies", "id"),
    "network": ("networks", "id"),
}


def explode_links(docs: DataFrame, relations=tuple(LINK_RELATIONS)) -> DataFrame:
    """Ordered (relation, child) links of title details documents.

    Null children are skipped but keep counting positions; networks exist for
    series only.  Output: seq, kind, id_title, relation, child, display_order.
    """
    parts = []
    for rel in relations:
        field, elem = LINK_RELATIONS[rel]
        arr = F.col(f"doc.{field}") if rel != "network" else F.when(F.col("kind") == "series", F.col(f"doc.{field}"))
        children = F.transform(arr, lambda x: x[elem].cast("string"))
        links = F.transform(last_occurrences(children),
                            lambda s: F.struct(F.lit(rel).alias("relation"), s["child"].alias("child"),
                                               s["display_order"].cast("int").alias("display_order")))
        parts.append(F.coalesce(links, _empty("struct<relation:string,child:string,display_order:int>")))
    return docs.select("seq", "kind", F.col("id").alias("id_title"), F.inline(F.concat(*parts)))


def explode_keywords(docs: DataFrame) -> DataFrame:
    """Ordered keyword links: 'keywords' for movies, 'results' for series.

    Entries with a null or non-positive id are skipped but count positions.
    """
    arr = F.when(F.col("kind") == "movie", F.col("doc.keywords")).otherwise(F.col("doc.results"))
    ids = F.transform(arr, lambda x: F.when(x["id"] > 0, x["id"]))
    return docs.select("seq", "kind", F.col("id").alias("id_title"),
                       F.inline(F.coalesce(last_occurrences(ids), _empty("struct<child:bigint,display_order:int,_last:int>")))
                       ).select("seq", "kind", "id_title", F.col("child").alias("id_keyword"),
                                F.col("display_order").cast("int").alias("display_order"))


IMAGE_TYPES = {"backdrops": "backdrop", "posters": "poster", "logos": "logo", "profiles": "profile"}


def explode_images(docs: DataFrame) -> DataFrame:
    """One row per image; positions restart per type and a pathless entry uses one up."""
    def tag(type_name: str):
        def entry(x, i):
            return F.struct(
                F.lit(type_name).alias("type_image"), (i + 1).alias("display_order"), x["file_path"].alias("image_path"),
                x["iso_639_1"].alias("lang"), x["aspect_ratio"].alias("aspect_ratio"), x["width"].alias("width"),
                x["height"].alias("height"), x["vote_average"].alias("vote_average"), x["vote_count"].alias("vote_count"))
        return entry

    parts = []
    for field, type_name in IMAGE_TYPES.items():
        tagged = F.transform(F.col(f"doc.{field}"), tag(type_name))
        parts.append(F.coalesce(tagged, F.array().cast(
            "array<struct<type_image:string,display_order:int,image_path:string,lang:string,aspect_ratio:double,"
            "width:int,height:int,vote_average:double,vote_count:int>>")))
    rows = docs.select("seq", "kind", F.col("id").alias("id_owner"), F.inline(F.concat(*parts)))
    return rows.where(F.col("image_path").isNotNull() & (F.col("image_path") != ""))


def explode_videos(docs: DataFrame, zone: str) -> DataFrame:
    """Video rows with local publish time and a quality label; an entry with no id uses up its position."""
    rows = docs.select("seq", "kind", F.col("id").alias("id_owner"), F.col("lang").alias("requested_lang"),
                       F.posexplode("doc.results").alias("pos", "v"))
    rows = rows.where(F.col("v.id").isNotNull() & (F.col("v.id") != ""))
    return rows.select(
        "seq", "kind", "id_owner", "requested_lang",
        (F.col("pos") + 1).cast("int").alias("display_order"),
        F.col("v.id").alias("id_credit"), F.col("v.iso_639_1").alias("lang"), F.col("v.iso_3166_1").alias("country_code"),
        local_wall_time(F.col("v.published_at"), zone).alias("dat_published"),
        F.col("v.type").alias("video_type"), F.col("v.key").alias("video_key"), F.col("v.name").alias("video_name"),
        F.col("v.site").alias("video_site"), F.col("v.size").alias("quality"),
        F.when(F.col("v.size").isNotNull(), F.concat(F.col("v.size").cast("string"), F.lit("p"))).alias("quality_text"),
        as_flag(F.col("v.official")).alias("official"),
    )


def video_times(docs: DataFrame, zone: str) -> DataFrame:
    """Every video entry's raw publish time and its local wall time."""
    rows = docs.select("seq", F.posexplode("doc.results").alias("pos", "v"))
    return rows.select("seq", F.col("pos").cast("int").alias("pos"), F.col("v.published_at").alias("raw"),
                       local_wall_time(F.col("v.published_at"), zone).alias("local"))


def _person_key(x: Column) -> Column:
    # Ids are numbers, so '' never collides with a real id; null ids compare equal.
    return F.coalesce(x["id"].cast("string"), F.lit(""))


def union_credits(docs: DataFrame, path: str = "doc.credits", with_media: bool = False) -> DataFrame:
    """Cast and crew as one relation with 0-based positions.

    Cast rows get '' department and job; crew rows get '' character.
    """
    def side(credit_type: str) -> Column:
        is_cast = credit_type == "cast"
        media = (lambda x: x["media_type"]) if with_media else (lambda x: F.lit(None).cast("string"))
        entries = F.transform(F.col(f"{path}.{credit_type}"), lambda x, i: F.struct(
            F.lit(credit_type).alias("credit_type"), i.cast("int").alias("pos"),
            x["credit_id"].alias("id_credit"), x["id"].alias("id_person"),
            (x["character"] if is_cast else F.lit("")).alias("cast_character"),
            (F.lit("") if is_cast else x["department"]).alias("crew_department"),
            (F.lit("") if is_cast else x["job"]).alias("crew_job"),
            media(x).alias("media_type")))
        return F.coalesce(entries, F.array().cast(
            "array<struct<credit_type:string,pos:int,id_credit:string,id_person:bigint,cast_character:string,"
            "crew_department:string,crew_job:string,media_type:string>>"))

    return docs.select("seq", "kind", F.col("id").alias("id_owner"), F.inline(F.concat(side("cast"), side("crew"))))


def rank_credits(docs: DataFrame) -> DataFrame:
    """Title credits ordered by each person's first appearance in the same array."""
    person = Window.partitionBy("seq", "kind", "id_owner", "credit_type", "id_person")
    rows = union_credits(docs).withColumn("display_order", (F.min("pos").over(person) + 1).cast("int"))
    return rows.select("seq", "kind", F.col("id_owner").alias("id_title"), "credit_type", "pos", "id_credit",
                       "id_person", "cast_character", "crew_department", "crew_job", "display_order")


def explode_filmography(person_docs: DataFrame) -> DataFrame:
    """A person's credits routed by media type: movie -> movie, tv -> series, others dropped."""
    rows = union_credits(person_docs, "doc.combined_credits", with_media=True)
    media = F.when(F.col("media_type") == "movie", "movie").when(F.col("media_type") == "tv", "series")
    rows = rows.withColumn("media", media).where(F.col("media").isNotNull())
    return rows.select("seq", F.col("id_owner").alias("id_person"), "credit_type", "pos", "media",
                       F.col("id_person").alias("id_title"), "id_credit", "cast_character", "crew_department", "crew_job")


CREATOR_JOB = "Creator"


def add_creator_credits(series_docs: DataFrame) -> DataFrame:
    """Creator rows of series documents and the shifted orders of the creators' own crew rows.

    A creator with crew rows gets a Creator row at their crew order (first
    matching created_by credit id) and their ordinary crew rows move to that
    order + 1.  A creator found only in the cast gets nothing.  A creator
    found in neither is appended after the last credit processed: the last
    crew entry (as moved), else the last cast entry, else 0.
    """
    crew = F.coalesce(F.col("doc.credits.crew"), _empty("struct<id:bigint,name:string,credit_id:string,department:string,job:string>"))
    cast = F.coalesce(F.col("doc.credits.cast"), _empty("struct<id:bigint,name:string,credit_id:string,character:string>"))
    created = F.coalesce(F.col("doc.created_by"), _empty("struct<id:bigint,credit_id:string>"))
    crew_keys = F.transform(crew, _person_key)
    cast_keys = F.transform(cast, _person_key)
    created_keys = F.transform(created, _person_key)
    row_type = "struct<id_person:bigint,id_credit:string,crew_job:string,display_order:int>"

    def crew_order(key: Column) -> Column:
        return F.array_position(crew_keys, key).cast("int")

    first_created = F.filter(created, lambda c, i: F.array_position(created_keys, _person_key(c)) == i + 1)
    in_crew = F.filter(first_created, lambda c: F.array_contains(crew_keys, _person_key(c)))
    creator_rows = F.transform(in_crew, lambda c: F.struct(
        c["id"].alias("id_person"), c["credit_id"].alias("id_credit"), F.lit(CREATOR_JOB).alias("crew_job"),
        crew_order(_person_key(c)).alias("display_order")))
    moved = F.transform(F.filter(crew, lambda x: F.array_contains(created_keys, _person_key(x))),
                        lambda x: F.struct(x["id"].alias("id_person"), x["credit_id"].alias("id_credit"),
                                           x["job"].alias("crew_job"),
                                           (crew_order(_person_key(x)) + 1).alias("display_order")))
    last_crew = F.element_at(crew, -1)
    last_cast = F.element_at(cast, -1)
    base = (F.when(F.size(crew) > 0, crew_order(_person_key(last_crew))
                   + F.when(F.array_contains(created_keys, _person_key(last_crew)), 1).otherwise(0))
            .when(F.size(cast) > 0, F.array_position(cast_keys, _person_key(last_cast)).cast("int"))
            .otherwise(F.lit(0)))
    nowhere = F.filter(created, lambda c: ~F.array_contains(crew_keys, _person_key(c))
                       & ~F.array_contains(cast_keys, _person_key(c)))
    # A credit that is appended twice keeps its last order.
    credit_keys = F.reverse(F.transform(nowhere, lambda c: F.coalesce(c["credit_id"], F.lit(""))))
    appended = F.filter(F.transform(nowhere, lambda c, i: F.struct(
        c["id"].alias("id_person"), c["credit_id"].alias("id_credit"), F.lit(CREATOR_JOB).alias("crew_job"),
        (base + i + 1).cast("int").alias("display_order"))),
        lambda c, i: F.array_position(credit_keys, F.coalesce(c["id_credit"], F.lit(""))) == F.size(credit_keys) - i)
    all_rows = F.concat(F.coalesce(creator_rows, _empty(row_type)).cast(f"array<{row_type}>"),
                        F.coalesce(moved, _empty(row_type)).cast(f"array<{row_type}>"),
                        F.coalesce(appended, _empty(row_type)).cast(f"array<{row_type}>"))
    return series_docs.select("seq", F.col("id").alias("id_serie"), F.inline(all_rows)).select(
        "seq", "id_serie", "id_person", "id_credit", "crew_job", "display_order")


def _available_pages(pages: DataFrame) -> DataFrame:
    """``id_list``, ``page`` and number of items of lists whose pages 1..total_pages are all present."""
    sized = pages.select(F.col("id").alias("id_list"), "page", F.col("doc.total_pages").alias("total_pages"),
                         F.coalesce(F.size("doc.items"), F.lit(0)).alias("_n"))
    heads = sized.where(F.col("page") == 1).select("id_list", F.coalesce("total_pages", F.lit(1)).alias("_total"))
    ranged = sized.drop("total_pages").join(heads, "id_list").where(F.col("page").between(1, F.col("_total")))
    complete = ranged.groupBy("id_list", "_total").agg(F.countDistinct("page").alias("_have")).where(
        F.col("_have") == F.col("_total")).select("id_list")
    return ranged.join(complete, "id_list", "left_semi").select("id_list", "page", "_n")


def complete_lists(pages: DataFrame) -> DataFrame:
    """Ids of lists whose pages are all present."""
    return _available_pages(pages).select("id_list").distinct()


def number_list_items(pages: DataFrame) -> DataFrame:
    """Members of lists whose pages are all present, in one running order.

    ``pages`` holds one accepted document per (list, page).  ``movie`` members
    go to movies and anything else to series; a repeated title keeps its last
    position.
    """
    # The running offset is a window over page numbers; the items join it afterwards, page by page.
    before = Window.partitionBy("id_list").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offsets = _available_pages(pages).withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    items = pages.select(F.col("id").alias("id_list"), "page", F.posexplode("doc.items").alias("pos", "item")).join(
        offsets, ["id_list", "page"])
    members = items.where(F.col("item.id").isNotNull()).select(
        "id_list", F.when(F.col("item.media_type") == "movie", "movie").otherwise("series").alias("media"),
        F.col("item.id").alias("id_title"), (F.col("_offset") + F.col("pos") + 1).cast("int").alias("display_order"))
    return members.groupBy("id_list", "media", "id_title").agg(F.max("display_order").alias("display_order"))
