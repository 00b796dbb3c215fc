"""0/1 flags derived from title documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelgraph.functions.ids import col

# A title at most this many minutes long (and longer than zero) is a short film.
SHORT_FILM_MAX_MINUTES = 58
DOCUMENTARY_GENRE = "Documentary"


def as_flag(c: Column | str) -> Column:
    """1 for true; 0 for false, null or absent."""
    return F.coalesce(col(c).cast("boolean"), F.lit(False)).cast("int")


def is_short_film(runtime: Column | str) -> Column:
    return F.coalesce(col(runtime).between(1, SHORT_FILM_MAX_MINUTES), F.lit(False)).cast("int")


def has_genre(genres: Column | str, name: str) -> Column:
    """1 when some element's ``name`` equals ``name`` exactly, else 0."""
    hit = F.exists(col(genres), lambda g: g["name"] == F.lit(name))
    return F.coalesce(hit, F.lit(False)).cast("int")


def is_documentary(genres: Column | str) -> Column:
    return has_genre(genres, DOCUMENTARY_GENRE)
