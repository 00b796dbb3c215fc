"""Graph facts: ``triples(s, p, o, lang)``.

Entities and properties are URIs ending in ``/<id>``; predicates are prefixed
names.  A graph pattern is a filter on ``p`` and a shared variable is a join.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.ids import trailing_id
from reelgraph.sources import sinks

LABEL = "rdfs:label"
DESCRIPTION = "schema:description"
ALIAS = "skos:altLabel"
INSTANCE_OF = "wdt:P31"
CLAIM = "wikibase:claim"
TYPE = "rdf:type"
PROPERTY_CLASS = "wikibase:Property"
# Languages of the catalogue's own labels.
CATALOGUE_LANGS = ("en", "fr")
# Column with the trailing id of a fact's subject.
SUBJECT = "s_id"


def with_subject_id(triples: DataFrame) -> DataFrame:
    """Facts with the id of their subject: stored if they come from an index, else computed."""
    return triples if SUBJECT in triples.columns else triples.withColumn(SUBJECT, trailing_id("s"))


def index_by_subject(triples: DataFrame, folder: str) -> DataFrame:
    """The facts, written once to ``folder`` in buckets by the id of their subject.

    Joins on that id then don't shuffle the graph, so an index pays off where a
    job looks up facts several times.  An index that ``folder`` holds already is
    used again.  All facts of one subject lie in one bucket.
    """
    spark = triples.sparkSession
    facts = with_subject_id(triples.select("s", "p", "o", "lang"))

    def table(place: str, buckets: int) -> str:
        # Only tables of the session's catalogue can have buckets.
        name, quoted = place.rsplit("/", 1)[1], place.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (s STRING, p STRING, o STRING, lang STRING, {SUBJECT} STRING) USING parquet "
                  f"CLUSTERED BY ({SUBJECT}) SORTED BY ({SUBJECT}) INTO {buckets} BUCKETS LOCATION '{quoted}'")
        return name

    finished = sinks.latest_version(spark, "subject_index", folder)
    if finished is None:
        place, buckets = f"{folder.rstrip('/')}/facts_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
        facts.repartition(buckets, SUBJECT).write.insertInto(table(place, buckets))
        finished = sinks.write_table(spark.createDataFrame([(place, buckets)], "place string, buckets int"), "subject_index", folder)
    place, buckets = spark.read.parquet(finished).first()
    name = table(place, buckets)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def scan_triples(triples: DataFrame, predicates: Iterable[str] | None = None,
                 langs: Iterable[str] | None = None) -> DataFrame:
    """Facts with the given predicates and exact language tags (pushed to the scan)."""
    if predicates is not None:
        triples = triples.where(F.col("p").isin(list(predicates)))
    if langs is not None:
        triples = triples.where(F.col("lang").isin(list(langs)))
    return triples


def scan_label_facts(triples: DataFrame, langs: Iterable[str] = CATALOGUE_LANGS) -> DataFrame:
    """Label, description and alias facts in the catalogue languages, repeats kept."""
    return scan_triples(triples, [LABEL, DESCRIPTION, ALIAS], langs).select("s", "p", "o", "lang")


def graph_fact_ids(triples: DataFrame) -> DataFrame:
    """Every fact with subject and object URIs cut to their trailing id."""
    return triples.select(
        trailing_id("s").alias("s_id"), "p", trailing_id("o").alias("o_id"), "lang"
    )
