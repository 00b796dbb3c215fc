"""Graph and catalogue identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A graph entity id: upper-case Q then ASCII digits, nothing else.
QID_PATTERN = r"^Q[0-9]+\z"
# Text that is only an item, property or lexeme id (used to blank labels).
ID_LIKE_PATTERN = r"^[QPL][0-9]+\z"
# Prefix of every entity and property URI in the graph facts.
ENTITY_PREFIX = "http://kg.example/entity/"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trailing_id(c: Column | str) -> Column:
    """Text after the last '/'; a value without '/' is kept whole; null gives ''."""
    return F.coalesce(F.substring_index(col(c), "/", -1), F.lit(""))


def is_valid_qid(c: Column | str) -> Column:
    """True for ids like Q42; case-sensitive, no blanks.

    ``startswith`` is kept beside the regex because Parquet can push it down.
    """
    c = col(c)
    return c.startswith("Q") & c.rlike(QID_PATTERN)


def looks_like_id(c: Column | str) -> Column:
    return col(c).rlike(ID_LIKE_PATTERN)


def clean_label(c: Column | str) -> Column:
    """'' for a missing label or one that is only an id, else the label verbatim."""
    c = col(c)
    return F.when(c.isNull() | looks_like_id(c), F.lit("")).otherwise(c)


def entity_uri(id_col: Column | str, prefix: str = ENTITY_PREFIX) -> Column:
    return F.concat(F.lit(prefix), col(id_col))
