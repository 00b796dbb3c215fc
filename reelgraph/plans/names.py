"""The names of entities, properties and values, gathered from all tables that have some."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.ids import is_valid_qid, trailing_id
from reelgraph.sources.triples import CATALOGUE_LANGS, LABEL


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def pipe_elements(column: str) -> Column:
    """The elements of a pipe list."""
    return F.coalesce(F.split(column, r"\|"), F.array().cast("array<string>"))


def entity_names(tables: dict[str, DataFrame], translations: dict[str, DataFrame]) -> DataFrame:
    """Every distinct name of each movie, series and person, and how many entities have it.

    ``translations`` has the translated titles of ``movie`` and ``series``.
    Graph names count for entities with a valid graph id.  Names are kept
    verbatim; null and empty ones are dropped.
    """
    def graph_names(names: Column, table: str, kinds: tuple[str, ...]) -> DataFrame:
        found = tables[table].select("id_wikidata", F.explode(names).alias("name"))
        return linked.where(F.col("entity").isin(*kinds)).join(found, "id_wikidata").select("entity", "id", "name")

    def own(kind: str, table: DataFrame, key: str, names: Column) -> DataFrame:
        return table.select(F.lit(kind).alias("entity"), F.col(key).alias("id"), F.explode(names).alias("name"))

    keys = {"movie": ("movies", "id_movie"), "series": ("series", "id_serie"), "person": ("people", "id_person")}
    linked = _union([tables[name].where(is_valid_qid("id_wikidata")).select(F.lit(kind).alias("entity"), F.col(key).alias("id"), "id_wikidata")
                     for kind, (name, key) in keys.items()])
    parts = [own("person", tables["people"], "id_person", F.concat(F.array("name"), pipe_elements("also_known_as"))),
             graph_names(F.concat(F.array("title"), pipe_elements("aliases")), "graph_movies", ("movie",)),
             graph_names(F.concat(F.array("name"), pipe_elements("aliases")), "graph_people", ("person",)),
             graph_names(F.concat(F.array("label"), pipe_elements("aliases")), "graph_items", tuple(keys))]
    for kind in ("movie", "series"):
        name, key = keys[kind]
        parts.append(own(kind, tables[name], key, F.array("title", "original_title")))
        parts.append(own(kind, translations[kind].join(tables[name].select(key), key, "left_semi"), key, F.array("title")))
    names = _union(parts).where("name != ''").distinct()
    return names.join(names.groupBy("name").agg(F.count(F.lit(1)).alias("entities")), "name").select("entity", "id", "name", "entities")


def best_names(sources: list[tuple[DataFrame, str, str, Column | None]], langs=CATALOGUE_LANGS) -> DataFrame:
    """``id``, ``lang`` and ``name``: the smallest text of the first source that has one.

    A source is a table, its id and text columns and perhaps its language.  One
    with a language is first looked up in the language asked for, then in the
    others, before the next source.
    """
    parts = []
    for place, (table, key, text, lang) in enumerate(sources):
        own = F.lit(None).cast("string") if lang is None else lang
        rows = table.where(F.col(text) != "").select(F.col(key).alias("id"), F.col(text).alias("name"), own.alias("_own"))
        if lang is not None:
            rows = rows.where(F.col("_own").isin(*langs))
        parts.append(rows.withColumn("lang", F.explode(F.array(*map(F.lit, langs)))).select(
            "id", "lang", F.struct(F.lit(place).alias("place"), (~F.col("_own").eqNullSafe(F.col("lang"))).alias("other"), "name").alias("_named")))
    return _union(parts).where("id != ''").groupBy("id", "lang").agg(F.min("_named").alias("_named")).select("id", "lang", "_named.name")


def named_claims(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct claim in each catalogue language, with the names of its entity, property and value, null if they have none."""
    names = best_names([
        (tables["graph_items"], "id_wikidata", "label", F.col("lang")), (tables["graph_people"], "id_wikidata", "name", None),
        (tables["graph_movies"], "id_wikidata", "title", None), (tables["people"], "id_wikidata", "name", None),
        (tables["movies"], "id_wikidata", "title", None), (tables["series"], "id_wikidata", "title", None)])
    claims = tables["claim_edges"].select("id_wikidata", "id_property", "id_item").distinct()
    labels = tables["triples"].where((F.col("p") == LABEL) & F.col("s").contains("/")).select(trailing_id("s").alias("id"), "o", "lang")
    properties = best_names([(labels.join(claims.select(F.col("id_property").alias("id")), "id", "left_semi"), "id", "o", F.col("lang"))])
    out = claims.withColumn("lang", F.explode(F.array(*map(F.lit, CATALOGUE_LANGS))))
    for table, key, name in ((names, "id_wikidata", "entity_name"), (properties, "id_property", "property_name"), (names, "id_item", "item_name")):
        out = out.join(table.select(F.col("id").alias(key), "lang", F.col("name").alias(name)), [key, "lang"], "left")
    return out.select("id_wikidata", "id_property", "id_item", "lang", "entity_name", "property_name", "item_name")
