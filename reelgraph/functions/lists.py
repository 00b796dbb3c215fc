"""Pipe lists ('|a|b|'), the catalogue's rendering of arrays, and genre translation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelgraph.functions.ids import col

# English genre names and their French catalogue names.  Genres not listed
# here (Action, Crime, War & Politics, ...) are written the same in French.
GENRES_EN_TO_FR = {
    "Adventure": "Aventure",
    "Comedy": "Comédie",
    "Documentary": "Documentaire",
    "Drama": "Drame",
    "Family": "Familial",
    "Fantasy": "Fantastique",
    "History": "Histoire",
    "Horror": "Horreur",
    "Music": "Musique",
    "Mystery": "Mystère",
    "Science Fiction": "Science-Fiction",
    "TV Movie": "Téléfilm",
    "War": "Guerre",
}


def pipe_list(arr: Column | str) -> Column:
    """'|' then every element followed by '|', order and repeats kept.

    An empty array gives '|', a null array gives '' and a null element counts
    as the empty string.
    """
    arr = col(arr)
    body = F.array_join(F.transform(arr, lambda x: F.concat(F.coalesce(x, F.lit("")), F.lit("|"))), "")
    return F.when(arr.isNull(), F.lit("")).otherwise(F.concat(F.lit("|"), body))


def pipe_list_or_lone_pipe(arr: Column | str) -> Column:
    """As :func:`pipe_list`, but a null array also gives '|' (fetched, none found)."""
    return pipe_list(F.coalesce(col(arr), F.array().cast("array<string>")))


def split_pipe_list(c: Column | str) -> Column:
    """Tokens between pipes, the empty edge tokens included (inverse of rendering)."""
    return F.split(col(c), r"\|", -1)


def map_tokens(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace whole tokens of a pipe list by exact match; others pass through."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    tokens = F.transform(split_pipe_list(c), lambda t: F.coalesce(F.try_element_at(lookup, t), t))
    return F.when(col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(tokens, "|"))


def translate_genres_fr(c: Column | str) -> Column:
    return map_tokens(c, GENRES_EN_TO_FR)
