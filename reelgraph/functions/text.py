"""Text cleaning: clipping to catalogue widths and Unicode-aware trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelgraph.functions.ids import col

# Catalogue column widths, in Unicode code points.
TITLE_WIDTH = 250
PERSON_HOMEPAGE_WIDTH = 250
HOMEPAGE_WIDTH = 500
HEADQUARTERS_WIDTH = 200
BIRTHPLACE_WIDTH = 200


def clip(c: Column | str, width: int) -> Column:
    """First ``width`` code points; null stays null."""
    return F.substring(col(c), 1, width)


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, NBSP, ideographic)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+\z", "")
