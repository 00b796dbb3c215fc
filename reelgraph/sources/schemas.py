"""Schemas of landed REST documents.

Each schema lists the fields the catalogue reads.  ``from_json`` with partial
results keeps a field that does not fit its type from nulling its neighbours.
Whether a top-level key was present at all is read separately, from
``json_object_keys`` (see :mod:`reelgraph.sources.landing`).
"""

from __future__ import annotations

_CAST = "array<struct<id:bigint,name:string,credit_id:string,character:string>>"
_CREW = "array<struct<id:bigint,name:string,credit_id:string,department:string,job:string>>"
_CREDITS = f"struct<cast:{_CAST},crew:{_CREW}>"

_TITLE_COMMON = (
    "overview string, poster_path string, backdrop_path string, homepage string, "
    "original_language string, status string, tagline string, adult boolean, "
    "popularity double, vote_average double, vote_count int, "
    "genres array<struct<id:bigint,name:string>>, "
    "production_countries array<struct<iso_3166_1:string>>, "
    "spoken_languages array<struct<iso_639_1:string>>, "
    "production_companies array<struct<id:bigint>>, "
    f"credits {_CREDITS}"
)

MOVIE_DETAILS = (
    "imdb_id string, title string, original_title string, release_date string, "
    "video boolean, runtime int, budget bigint, revenue bigint, "
    "belongs_to_collection struct<id:bigint>, external_ids struct<wikidata_id:string,imdb_id:string>, "
    + _TITLE_COMMON
)

SERIES_DETAILS = (
    "name string, original_name string, first_air_date string, last_air_date string, "
    "number_of_episodes int, number_of_seasons int, type string, "
    "networks array<struct<id:bigint>>, created_by array<struct<id:bigint,credit_id:string>>, "
    "external_ids struct<wikidata_id:string,imdb_id:string>, "
    + _TITLE_COMMON
)

_PERSON_CAST = "array<struct<id:bigint,media_type:string,credit_id:string,character:string>>"
_PERSON_CREW = "array<struct<id:bigint,media_type:string,credit_id:string,department:string,job:string>>"

PERSON_DETAILS = (
    "imdb_id string, name string, biography string, birthday string, deathday string, "
    "gender int, profile_path string, homepage string, place_of_birth string, "
    "popularity double, known_for_department string, adult boolean, also_known_as array<string>, "
    "external_ids struct<wikidata_id:string>, "
    f"combined_credits struct<cast:{_PERSON_CAST},crew:{_PERSON_CREW}>"
)

TRANSLATION = "title string, name string, overview string, poster_path string, backdrop_path string, tagline string"

KEYWORDS = "keywords array<struct<id:bigint,name:string>>, results array<struct<id:bigint,name:string>>"

_IMAGE = "array<struct<file_path:string,iso_639_1:string,aspect_ratio:double,width:int,height:int,vote_average:double,vote_count:int>>"
IMAGES = f"backdrops {_IMAGE}, posters {_IMAGE}, logos {_IMAGE}, profiles {_IMAGE}"

VIDEOS = (
    "results array<struct<id:string,published_at:string,type:string,iso_639_1:string,"
    "iso_3166_1:string,key:string,name:string,site:string,size:int,official:boolean>>"
)

COLLECTION = "name string, overview string, poster_path string, backdrop_path string"

COMPANY = (
    "name string, description string, logo_path string, headquarters string, "
    "homepage string, origin_country string, parent_company struct<id:bigint>"
)

NETWORK = "name string, logo_path string, headquarters string, homepage string, origin_country string"

LIST_PAGE = (
    "name string, description string, poster_path string, created_by string, total_pages int, "
    "items array<struct<id:bigint,adult:boolean,media_type:string>>"
)

ERROR = "status_code int, status_message string, success boolean"

# Movie and series details read together (links, credits): the union of both field lists.
TITLE_DETAILS = MOVIE_DETAILS + ", " + (
    "name string, original_name string, first_air_date string, last_air_date string, "
    "number_of_episodes int, number_of_seasons int, type string, "
    "networks array<struct<id:bigint>>, created_by array<struct<id:bigint,credit_id:string>>"
)

DETAILS_BY_KIND = {
    "movie": MOVIE_DETAILS,
    "series": SERIES_DETAILS,
    "person": PERSON_DETAILS,
    "collection": COLLECTION,
    "company": COMPANY,
    "network": NETWORK,
    "list": LIST_PAGE,
}

BY_RESOURCE = {
    "translation": TRANSLATION,
    "keywords": KEYWORDS,
    "images": IMAGES,
    "videos": VIDEOS,
}


def schema_for(kinds, resource: str) -> str:
    """DDL of the documents delivered for one or several kinds and a resource."""
    if resource != "details":
        return BY_RESOURCE[resource]
    if isinstance(kinds, str):
        return DETAILS_BY_KIND[kinds]
    kinds = set(kinds)
    if kinds <= {"movie", "series"}:
        return TITLE_DETAILS if len(kinds) > 1 else DETAILS_BY_KIND[kinds.pop()]
    raise ValueError(f"no shared details schema for {sorted(kinds)}")
