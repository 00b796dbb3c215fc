"""The whole catalogue kept up to date from a stream of landed documents.

The stream only decodes documents and appends them to a log (see
:mod:`reelgraph.streaming.documents`).  The tables follow from the log and the
tables that were stored before, by delivery number.  So they end up the same
however deliveries arrive: a document that lands late fills in what no newer
one has said and overwrites nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators import entities, maintenance
from reelgraph.plans import ingest, replays
from reelgraph.settings import RunSettings
from reelgraph.sources import landing as L
from reelgraph.sources import sinks
from reelgraph.sources.documents import DocumentLog
from reelgraph.streaming.documents import follow_landing

# Table, key and projection of each kind of entity.
ENTITIES = {
    "movie": ("movies", "id_movie", entities.normalize_movies),
    "series": ("series", "id_serie", entities.normalize_series),
    "person": ("people", "id_person", entities.normalize_people),
    **ingest.DIMENSIONS,
}
# The stamp that accepted documents of a resource set.
STAGES = {"details": "credits", "keywords": "keywords", "images": "images", "videos": "videos"}


def catalogue_tables(log: DocumentLog, stored: dict[str, DataFrame], settings: RunSettings) -> dict[str, DataFrame]:
    """Every table that documents feed, but for child rows: entities with their stamps, dimensions, translations and list headers.

    ``stored`` has the movies, series and people from before the log, and
    perhaps dimensions.
    """
    out = {}
    for kind, (name, key, project) in ENTITIES.items():
        before = stored[name] if name in stored else ingest.empty_table(log.table.sparkSession, name)
        table = maintenance.upsert(before, project(log.documents(kind, "details")), [key], audit=settings)
        stamps = {stage: log.documents(kind, resource).select(F.col("id").alias(key)) for resource, stage in STAGES.items()
                  if f"tim_{stage}_completed" in table.columns}
        out[name] = maintenance.mark_stages(table, stamps, key, settings.as_of)
    with L.already_decoded(log.accepted()) as landing:
        for kind in ingest.TRANSLATION_TABLES:
            out |= ingest.ingest_translations(landing, kind, settings)
        out |= ingest.ingest_keywords(landing, settings) | ingest.ingest_list_headers(landing, settings)
    return out


def run_catalogue_stream(spark: SparkSession, source: str, location: str, checkpoint: str, stored: dict[str, DataFrame], settings: RunSettings,
                         max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Take in everything landed so far and write new versions of all tables; returns them by name."""
    log = follow_landing(spark, source, location, checkpoint, max_files_per_trigger)
    tables = sinks.write_and_read_all(catalogue_tables(log, stored, settings) | {"list_members": replays.member_rows(log)})
    return tables | replays.write_children(log.without_deletions(), settings.zone)
