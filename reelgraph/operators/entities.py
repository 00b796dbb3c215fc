"""Entity projections: accepted documents to patches of catalogue rows.

Every function takes decoded accepted deliveries (see
:func:`reelgraph.sources.landing.accepted_documents`) and returns patches for
:func:`reelgraph.operators.maintenance.upsert`, keyed by the requested id.

The absent / null / empty distinction of the documents is kept: an absent key
supplies '' (or 0 for numbers), an explicit null supplies NULL, and a column
marked "when not empty" is left out of the patch when its value is ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.dates import checked_date
from reelgraph.functions.flags import as_flag, is_documentary, is_short_film
from reelgraph.functions.lists import pipe_list
from reelgraph.functions.text import (BIRTHPLACE_WIDTH, HEADQUARTERS_WIDTH, HOMEPAGE_WIDTH,
                                      PERSON_HOMEPAGE_WIDTH, TITLE_WIDTH, clip, strip_spaces)
from reelgraph.operators.maintenance import patches
from reelgraph.sources.landing import present, value_or_empty


def not_empty(c: Column) -> Column:
    """Supplied unless the value is the empty string (an explicit null is supplied)."""
    return ~c.eqNullSafe(F.lit(""))


def number_or_zero(key: str, doc: str = "doc") -> Column:
    """A number; 0 when the key is absent, NULL when it is an explicit null."""
    return F.when(present(key), F.col(f"{doc}.{key}")).otherwise(F.lit(0))


def external_id(path: str) -> Column:
    """External ids: absent and null both become ''."""
    return F.coalesce(F.col(path), F.lit(""))


def _d(key: str) -> Column:
    return F.col(f"doc.{key}")


def _title_common(doc: str = "doc") -> dict[str, Column]:
    return {
        "id_wikidata": external_id(f"{doc}.external_ids.wikidata_id"),
        "overview": value_or_empty("overview"),
        "poster_path": value_or_empty("poster_path"),
        "backdrop_path": value_or_empty("backdrop_path"),
        "homepage_url": clip(value_or_empty("homepage"), HOMEPAGE_WIDTH),
        "original_language": value_or_empty("original_language"),
        "status": value_or_empty("status"),
        "tagline": value_or_empty("tagline"),
        "adult": as_flag(_d("adult")),
        "popularity": number_or_zero("popularity"),
        "vote_average": number_or_zero("vote_average"),
        "vote_count": number_or_zero("vote_count"),
        "genres": pipe_list(F.transform(_d("genres"), lambda g: g["name"])),
        "countries": pipe_list(F.transform(_d("production_countries"), lambda g: g["iso_3166_1"])),
        "spoken_languages": pipe_list(F.transform(_d("spoken_languages"), lambda g: g["iso_639_1"])),
    }


def _dated(name: str, raw: Column, prefix: str) -> tuple[dict[str, Column], Column]:
    """A checked date and its parts; callers supply them only when the date is real."""
    day = checked_date(raw)
    cols = {name: day, f"{prefix}_year": F.year(day), f"{prefix}_month": F.month(day), f"{prefix}_day": F.dayofmonth(day)}
    return cols, day.isNotNull()


def normalize_movies(docs: DataFrame) -> DataFrame:
    """Movie patches: ids, titles, release date parts, money, votes, pipe lists, flags."""
    base = docs.select("id", "seq", "doc", "_keys")
    always = {
        "id_imdb": external_id("doc.imdb_id"),
        "title": clip(value_or_empty("title"), TITLE_WIDTH),
        "original_title": clip(value_or_empty("original_title"), TITLE_WIDTH),
        **_title_common(),
        "video": as_flag(_d("video")),
        "id_collection": F.coalesce(_d("belongs_to_collection.id"), F.lit(0).cast("bigint")),
        "budget": number_or_zero("budget").cast("bigint"),
        "revenue": number_or_zero("revenue").cast("bigint"),
        "runtime": number_or_zero("runtime").cast("int"),
        "is_short_film": is_short_film(_d("runtime")),
        "is_documentary": is_documentary(_d("genres")),
        "is_movie": 1 - is_documentary(_d("genres")),
    }
    dated, _ = _dated("dat_release", _d("release_date"), "release")
    rows = base.select(F.col("id").alias("id_movie"), "seq",
                       *[v.alias(k) for k, v in always.items()],
                       *[v.alias(k) for k, v in dated.items()])
    return patches(rows, ["id_movie"], always=list(always),
                   when_supplied={k: F.col("dat_release").isNotNull() for k in dated})


def normalize_series(docs: DataFrame) -> DataFrame:
    """Series patches: name as title, IMDb id from external ids, air dates, counts, type."""
    always = {
        "id_imdb": external_id("doc.external_ids.imdb_id"),
        "title": clip(value_or_empty("name"), TITLE_WIDTH),
        "original_title": clip(value_or_empty("original_name"), TITLE_WIDTH),
        **_title_common(),
        "number_of_episodes": number_or_zero("number_of_episodes").cast("int"),
        "number_of_seasons": number_or_zero("number_of_seasons").cast("int"),
        "serie_type": value_or_empty("type"),
    }
    first, first_ok = _dated("dat_first_air", _d("first_air_date"), "first_air")
    last, last_ok = _dated("dat_last_air", _d("last_air_date"), "last_air")
    rows = docs.select(F.col("id").alias("id_serie"), "seq", *[v.alias(k) for k, v in always.items()],
                       *[v.alias(k) for k, v in first.items()], *[v.alias(k) for k, v in last.items()])
    return patches(rows, ["id_serie"], always=list(always),
                   when_supplied={**{k: F.col("dat_first_air").isNotNull() for k in first},
                                  **{k: F.col("dat_last_air").isNotNull() for k in last}})


def normalize_people(docs: DataFrame) -> DataFrame:
    """Person patches: birth and death dates and parts, trimmed birthplace, other names.

    A bad date leaves the stored date untouched but zeroes its parts.
    """
    birth = checked_date(_d("birthday"))
    death = checked_date(_d("deathday"))
    always = {
        "id_imdb": external_id("doc.imdb_id"),
        "id_wikidata": external_id("doc.external_ids.wikidata_id"),
        "name": value_or_empty("name"),
        "biography": value_or_empty("biography"),
        "gender": number_or_zero("gender").cast("int"),
        "profile_path": value_or_empty("profile_path"),
        "homepage_url": clip(value_or_empty("homepage"), PERSON_HOMEPAGE_WIDTH),
        "place_of_birth": clip(strip_spaces(_d("place_of_birth")), BIRTHPLACE_WIDTH),
        "popularity": number_or_zero("popularity"),
        "known_for_department": value_or_empty("known_for_department"),
        "adult": as_flag(_d("adult")),
        "also_known_as": pipe_list(_d("also_known_as")),
        "birth_year": F.coalesce(F.year(birth), F.lit(0)),
        "birth_month": F.coalesce(F.month(birth), F.lit(0)),
        "birth_day": F.coalesce(F.dayofmonth(birth), F.lit(0)),
        "death_year": F.coalesce(F.year(death), F.lit(0)),
        "death_month": F.coalesce(F.month(death), F.lit(0)),
        "death_day": F.coalesce(F.dayofmonth(death), F.lit(0)),
    }
    rows = docs.select(F.col("id").alias("id_person"), "seq", *[v.alias(k) for k, v in always.items()],
                       birth.alias("birthday"), death.alias("deathday"))
    return patches(rows, ["id_person"], always=list(always),
                   when_supplied={"birthday": F.col("birthday").isNotNull(), "deathday": F.col("deathday").isNotNull()})


def normalize_collections(docs: DataFrame) -> DataFrame:
    """Collection patches: overview and artwork; the name (unclipped) only when not empty."""
    rows = docs.select(F.col("id").alias("id_collection"), "seq", value_or_empty("name").alias("name"),
                       *[value_or_empty(k).alias(k) for k in ("overview", "poster_path", "backdrop_path")])
    return patches(rows, ["id_collection"], always=["overview", "poster_path", "backdrop_path"],
                   when_supplied={"name": not_empty(F.col("name"))})


def normalize_companies(docs: DataFrame) -> DataFrame:
    """Company patches: six texts, each only when not empty; parent id, 0 if none."""
    texts = {
        "name": value_or_empty("name"),
        "description": value_or_empty("description"),
        "logo_path": value_or_empty("logo_path"),
        "headquarters": clip(value_or_empty("headquarters"), HEADQUARTERS_WIDTH),
        "homepage_url": clip(value_or_empty("homepage"), HOMEPAGE_WIDTH),
        "origin_country": value_or_empty("origin_country"),
    }
    rows = docs.select(F.col("id").alias("id_company"), "seq", *[v.alias(k) for k, v in texts.items()],
                       F.coalesce(F.col("doc.parent_company.id"), F.lit(0).cast("bigint")).alias("id_parent"))
    return patches(rows, ["id_company"], always=["id_parent"],
                   when_supplied={k: not_empty(F.col(k)) for k in texts})


def normalize_networks(docs: DataFrame) -> DataFrame:
    """Network patches: five texts, each only when not empty."""
    texts = {
        "name": value_or_empty("name"),
        "logo_path": value_or_empty("logo_path"),
        "headquarters": value_or_empty("headquarters"),
        "homepage_url": clip(value_or_empty("homepage"), HOMEPAGE_WIDTH),
        "origin_country": value_or_empty("origin_country"),
    }
    rows = docs.select(F.col("id").alias("id_network"), "seq", *[v.alias(k) for k, v in texts.items()])
    return patches(rows, ["id_network"], when_supplied={k: not_empty(F.col(k)) for k in texts})


def keyword_entries(docs: DataFrame) -> DataFrame:
    """Keyword entries of movie ('keywords') and series ('results') documents with positions."""
    arr = F.when(F.col("kind") == "movie", F.col("doc.keywords")).otherwise(F.col("doc.results"))
    return docs.select("kind", F.col("id").alias("id_title"), "seq", F.posexplode(arr).alias("pos", "entry")).select(
        "kind", "id_title", "seq", F.col("pos").cast("int").alias("pos"),
        F.col("entry.id").alias("id_keyword"), F.col("entry.name").alias("name"))


def normalize_keywords(entries: DataFrame) -> DataFrame:
    """Keyword patches from (id > 0, name) pairs; the name only when not empty."""
    rows = entries.where(F.col("id_keyword") > 0).select(
        "id_keyword", "name", F.struct("seq", "pos").alias("seq"))
    return patches(rows, ["id_keyword"], when_supplied={"name": not_empty(F.col("name"))})


def normalize_lists(pages: DataFrame) -> DataFrame:
    """List header patches from page 1; name and author only when not empty."""
    first = pages.where(F.col("page") == 1)
    rows = first.select(F.col("id").alias("id_list"), "seq",
                        *[value_or_empty(k).alias(k) for k in ("name", "created_by", "description", "poster_path")])
    return patches(rows, ["id_list"], always=["description", "poster_path"],
                   when_supplied={"name": not_empty(F.col("name")), "created_by": not_empty(F.col("created_by"))})


# Owner key and title field of each kind of translation.
TRANSLATION_SPEC = {
    "movie": ("id_movie", "title", "title", True),
    "series": ("id_serie", "name", "title", True),
    "collection": ("id_collection", "name", "name", False),
}


def normalize_translations(docs: DataFrame, kind: str) -> DataFrame:
    """Per-language patches keyed by the requested language; the title only when not empty."""
    key, source, target, has_tagline = TRANSLATION_SPEC[kind]
    always = ["overview", "poster_path", "backdrop_path"] + (["tagline"] if has_tagline else [])
    rows = docs.where(F.col("lang").isNotNull()).select(
        F.col("id").alias(key), "lang", "seq", clip(value_or_empty(source), TITLE_WIDTH).alias(target),
        *[value_or_empty(k).alias(k) for k in always])
    return patches(rows, [key, "lang"], always=always, when_supplied={target: not_empty(F.col(target))})
