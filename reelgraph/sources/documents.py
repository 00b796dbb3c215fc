"""A log of decoded deliveries: what the catalogue's child tables are rebuilt from.

A log holds every accepted delivery with its typed document, and every
deletion notice, in whatever order they landed.  Copies of a delivery may
stand in it more than once.  What is derived from a log depends on ``seq``
alone, so a late or repeated delivery changes nothing that it shouldn't.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.sources import landing as L
from reelgraph.sources import sinks

BASE = ["kind", "resource", "id", "lang", "page", "seq"]


def decoded(landing: DataFrame) -> DataFrame:
    """The rows of a log: each body parsed once, against the schema of its family, into that family's column."""
    # Spark moves no filter below a generator, so that bodies are classified once and not again for the filter.
    classified = landing.select(*BASE, "body", F.inline(F.array(L.classify())))
    accepted = F.col("outcome") == L.ACCEPTED
    kept = classified.where(accepted | ((F.col("outcome") == L.GONE) & (F.col("resource") == "details")))
    return kept.select(*BASE, "outcome", F.col("keys").alias("_keys"),
                       *[F.when(accepted & family, F.from_json("body", ddl)).alias(name) for name, family, ddl in L.document_families()])


class DocumentLog:
    """Reads the documents and deletion notices of a log table."""

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def of_landing(cls, landing: DataFrame) -> "DocumentLog":
        """A log of these deliveries, written once and read back."""
        return cls(sinks.write_and_read(decoded(landing), "document_log"))

    def accepted(self) -> DataFrame:
        return self.table.where(F.col("outcome") == L.ACCEPTED)

    def documents(self, kinds: Iterable[str] | str | None, resource: str) -> DataFrame:
        """Accepted documents of some kinds and one resource, as ``doc``."""
        rows = L.restrict(self.accepted(), kinds, resource)
        return rows.select(*BASE, "_keys", F.col(L.family_column(kinds, resource)).alias("doc"))

    def deletions(self) -> DataFrame:
        """Details deliveries that say their entity is gone: ``kind``, ``id``, ``seq``."""
        return self.table.where(F.col("outcome") == L.GONE).select("kind", "id", "seq").distinct()

    def without_deletions(self) -> "DocumentLog":
        """The same documents, as if nothing had ever been deleted upstream."""
        return DocumentLog(self.accepted())
