"""Knowledge-graph enrichment over the ``triples`` table.

A graph pattern becomes a filter on the predicate, and a shared variable a
join.  Joins start from the seed ids so that the large fact table is only
probed, and label checks are semi joins so that a hot value such as the human
class never multiplies rows.  Facts indexed by subject (see
:func:`reelgraph.sources.triples.index_by_subject`) are joined without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.functions.ids import clean_label, trailing_id
from reelgraph.functions.lists import pipe_list
from reelgraph.sources import sinks
from reelgraph.sources.triples import (ALIAS, CATALOGUE_LANGS, CLAIM, DESCRIPTION, INSTANCE_OF, LABEL,
                                       PROPERTY_CLASS, SUBJECT, TYPE, with_subject_id)

# Label languages to fall back on, best first, for each catalogue language.
LABEL_CHAINS = {
    "en": ("en de es it pt ru zh ja fr nl sv pl fi cs hu da ro ko ar he el vi th uk ca eo gl la li "
           "lt ms nn oc or ps qu sa sc sr sw tg tk tl tt ug ve wuu xh yor zul").split(),
    "fr": "fr en de es it pt ru zh ja".split(),
}


def _entity_facts(triples: DataFrame, ids: DataFrame, id_column: str = "id_wikidata") -> DataFrame:
    """Facts whose subject is the entity URI of one of ``ids``."""
    return with_subject_id(triples).join(ids.select(F.col(id_column).alias(SUBJECT)).distinct(), SUBJECT)


def labelled_nodes(triples: DataFrame, lang: str = "en") -> DataFrame:
    """Nodes with at least one label in ``lang``; an empty label counts."""
    return triples.where((F.col("p") == LABEL) & (F.col("lang") == lang)).select(F.col("s").alias("_node"))


def extract_claims(seeds: DataFrame, triples: DataFrame, seeds_bounded: bool = False) -> DataFrame:
    """Distinct (entity, property, value) claims reached through statement nodes.

    entity --p--> statement --any predicate--> value, where a property node P
    has (P, wikibase:claim, p), and both P and the value carry an English
    label.  Literal values have no label and drop out; qualifier values and
    deprecated statements count.  ``seeds_bounded`` marks a top-k seed list
    small enough to broadcast.
    """
    facts = with_subject_id(triples)
    seed_ids = seeds.select(F.col("id_wikidata").alias(SUBJECT)).distinct()
    if seeds_bounded:
        seed_ids = F.broadcast(seed_ids)
    # Written out, so that Spark knows the size of the property definitions and broadcasts them only if it is small.
    claim_preds = sinks.write_and_read(
        triples.where(F.col("p") == CLAIM).select(F.col("s").alias("_prop"), F.col("o").alias("p")).distinct(), "claim_predicates")
    hop1 = facts.select(SUBJECT, "p", "o").join(claim_preds, "p").join(seed_ids, SUBJECT).select(
        F.col(SUBJECT).alias("id_wikidata"), "_prop", F.col("o").alias("_st"), trailing_id("o").alias("_st_id"))
    # The whole URI is compared as a range: as a second join key it would make Spark shuffle facts that are in buckets by subject id.
    same_node = (F.col(SUBJECT) == F.col("_st_id")) & F.col("s").between(F.col("_st"), F.col("_st"))
    hop2 = facts.select(SUBJECT, "s", F.col("o").alias("_value")).join(hop1, same_node)
    edges = hop2.select("id_wikidata", "_prop", "_value").distinct()
    labelled = labelled_nodes(triples)
    edges = edges.join(labelled.withColumnRenamed("_node", "_prop"), "_prop", "left_semi")
    edges = edges.join(labelled.withColumnRenamed("_node", "_value"), "_value", "left_semi")
    return edges.select(
        "id_wikidata", trailing_id("_prop").alias("id_property"), trailing_id("_value").alias("id_item")
    ).distinct()


EDGE = ["id_wikidata", "id_property", "id_item"]


def new_claims(edges: DataFrame, claims: DataFrame) -> DataFrame:
    """Each claim not already stored, as an edge with a null ``id_row``."""
    return claims.select(*EDGE).join(edges.select(*EDGE), EDGE, "left_anti").select(F.lit(None).cast("bigint").alias("id_row"), *EDGE)


def merge_claims(edges: DataFrame, claims: DataFrame) -> DataFrame:
    """Stored edges unchanged plus each claim not already stored."""
    return edges.select("id_row", *EDGE).unionByName(new_claims(edges, claims))


def chain_table(spark, chains: dict[str, list[str]] = LABEL_CHAINS) -> DataFrame:
    rows = [(target, lang, rank) for target, langs in chains.items() for rank, lang in enumerate(langs)]
    return spark.createDataFrame(rows, "chain string, lang string, lang_rank int")


def resolve_labels(ids: DataFrame, triples: DataFrame, chains: dict[str, list[str]] = LABEL_CHAINS) -> DataFrame:
    """Label and description of each id in the best-ranked language of each chain.

    Each field falls back separately; among texts of equal rank the smallest
    wins.  Every id gets one row per chain, with nulls when nothing is found.
    """
    facts = _entity_facts(triples.where(F.col("p").isin(LABEL, DESCRIPTION)), ids)
    # The chain table has a fixed 59 rows.
    ranked = facts.join(F.broadcast(chain_table(triples.sparkSession, chains)), "lang")

    def best(pred: str) -> Column:
        hit = F.col("p") == pred
        return F.min_by(F.when(hit, F.col("o")), F.when(hit, F.struct("lang_rank", "o")))

    found = ranked.groupBy(SUBJECT, "chain").agg(best(LABEL).alias("label"), best(DESCRIPTION).alias("description"))
    every = ids.select(F.col("id_wikidata")).distinct().withColumn(
        "lang", F.explode(F.array(*[F.lit(c) for c in chains])))
    return every.join(found.withColumnRenamed(SUBJECT, "id_wikidata").withColumnRenamed("chain", "lang"),
                      ["id_wikidata", "lang"], "left").select("id_wikidata", "lang", "label", "description")


def lookup_classes(ids: DataFrame, triples: DataFrame) -> DataFrame:
    """Distinct (id, class) from ``wdt:P31`` facts; ids with no class give no row."""
    facts = _entity_facts(triples.where(F.col("p") == INSTANCE_OF), ids)
    return facts.select(F.col(SUBJECT).alias("id_wikidata"), trailing_id("o").alias("instance_of")).distinct()


def greatest_class(ids: DataFrame, triples: DataFrame) -> DataFrame:
    """The greatest class id in string order per id (ids without a class give no row)."""
    return lookup_classes(ids, triples).groupBy("id_wikidata").agg(F.max("instance_of").alias("instance_of"))


def lookup_aliases(ids: DataFrame, triples: DataFrame, langs=CATALOGUE_LANGS) -> DataFrame:
    """Distinct (id, lang, alias) alternative labels in exactly the given language tags."""
    facts = _entity_facts(triples.where((F.col("p") == ALIAS) & F.col("lang").isin(list(langs))), ids)
    return facts.select(F.col(SUBJECT).alias("id_wikidata"), "lang", F.col("o").alias("alias")).distinct()


def item_bindings(ids: DataFrame, triples: DataFrame, langs=CATALOGUE_LANGS) -> DataFrame:
    """Every combination of an id's classes and aliases per language, texts as stored.

    An id without a class, or without an alias in a language, has a null there.
    """
    every = ids.select("id_wikidata").distinct().withColumn("lang", F.explode(F.array(*[F.lit(x) for x in langs])))
    classes = _entity_facts(triples.where(F.col("p") == INSTANCE_OF), ids).select(
        F.col(SUBJECT).alias("id_wikidata"), F.col("o").alias("instance_of")).distinct()
    aliases = lookup_aliases(ids, triples, langs).withColumnRenamed("alias", "item_alias")
    return every.join(classes, "id_wikidata", "left").join(aliases, ["id_wikidata", "lang"], "left").select(
        "id_wikidata", "lang", "instance_of", "item_alias")


def collect_aliases(ids: DataFrame, aliases: DataFrame) -> DataFrame:
    """One pipe list per id; a lone pipe when it has none.

    Aliases are ordered by (lang, text), empty ones dropped, and each text kept
    at its first occurrence (case-sensitive).
    """
    usable = aliases.where(F.col("alias") != "").select("id_wikidata", "lang", "alias").distinct()
    lists = usable.groupBy("id_wikidata").agg(
        F.array_distinct(F.transform(F.array_sort(F.collect_list(F.struct("lang", "alias"))),
                                     lambda x: x["alias"])).alias("_aliases"))
    every = ids.select("id_wikidata").distinct()
    return every.join(lists, "id_wikidata", "left").select(
        "id_wikidata", pipe_list(F.coalesce(F.col("_aliases"), F.array().cast("array<string>"))).alias("aliases"))


def aliases_by_lang(ids: DataFrame, triples: DataFrame, langs=CATALOGUE_LANGS) -> DataFrame:
    """Per (id, lang): distinct non-empty aliases sorted by text as a pipe list."""
    found = lookup_aliases(ids, triples, langs).where(F.col("alias") != "")
    return found.groupBy("id_wikidata", "lang").agg(
        pipe_list(F.array_sort(F.collect_set("alias"))).alias("aliases"))


def property_catalog(triples: DataFrame) -> DataFrame:
    """Every property node with its English label and description, ordered by URI."""
    props = triples.where((F.col("p") == TYPE) & (F.col("o") == PROPERTY_CLASS)).select("s").distinct()
    facts = triples.where(F.col("p").isin(LABEL, DESCRIPTION) & (F.col("lang") == "en")).join(
        props, "s", "left_semi")
    texts = facts.groupBy("s").agg(
        F.min(F.when(F.col("p") == LABEL, F.col("o"))).alias("label"),
        F.min(F.when(F.col("p") == DESCRIPTION, F.col("o"))).alias("description"))
    rows = props.join(texts, "s", "left")
    # Property definitions do not grow with the data, so one ordered task is bounded.
    ranked = rows.withColumn("rank", F.row_number().over(Window.orderBy("s")).cast("int"))
    return ranked.select("rank", trailing_id("s").alias("id_property"), clean_label("label").alias("label"),
                         F.coalesce("description", F.lit("")).alias("description"))


def fold_items(bindings: DataFrame) -> DataFrame:
    """One row per (id, lang): first usable label and description, all aliases, last class."""
    def nonempty(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    usable_label = nonempty("item_label") & ~F.col("item_label").rlike(r"^[QPL][0-9]+\z")
    folded = bindings.groupBy("id_wikidata", "lang").agg(
        F.min_by(F.col("item_label"), F.when(usable_label, F.col("pos"))).alias("label"),
        F.min_by(F.col("item_description"), F.when(nonempty("item_description"), F.col("pos"))).alias("description"),
        F.array_sort(F.collect_list(F.when(nonempty("item_alias"), F.struct("pos", "item_alias")))).alias("_aliases"),
        F.max_by(F.col("instance_of"), F.when(nonempty("instance_of"), F.col("pos"))).alias("_class"),
    )
    aliases = F.array_distinct(F.transform("_aliases", lambda x: x["item_alias"]))
    return folded.select(
        "id_wikidata", "lang",
        F.coalesce("label", F.lit("")).alias("label"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.when(F.size(aliases) > 0, pipe_list(aliases)).otherwise(F.lit("")).alias("aliases"),
        F.when(F.col("_class").isNotNull(), trailing_id("_class")).otherwise(F.lit("")).alias("instance_of"),
    )
