"""Stored graph query answers (SPARQL JSON results) per item and language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINDINGS_SCHEMA = (
    "struct<results:struct<bindings:array<map<string,struct<type:string,value:string,`xml:lang`:string>>>>>"
)
# Variables of an item answer and the column each one becomes.
ITEM_VARIABLES = {
    "item": "item",
    "itemLabel": "item_label",
    "itemDescription": "item_description",
    "itemAlias": "item_alias",
    "instanceOf": "instance_of",
}


def flatten_bindings(responses: DataFrame, variables: dict[str, str] = ITEM_VARIABLES) -> DataFrame:
    """One row per solution with its 0-based position; unbound variables give null.

    An empty result, a null body or a body that does not parse gives no row.
    """
    # Only whole JSON objects are parsed, so a cut-off answer yields nothing, not a prefix.
    whole = F.json_object_keys("body").isNotNull()
    parsed = responses.select(
        "id_wikidata", "lang", F.when(whole, F.from_json("body", BINDINGS_SCHEMA)["results"]["bindings"]).alias("_b")
    )
    rows = parsed.select("id_wikidata", "lang", F.posexplode("_b").alias("pos", "_sol"))
    return rows.select(
        "id_wikidata", "lang", F.col("pos").cast("int").alias("pos"),
        *[F.col("_sol")[var]["value"].alias(name) for var, name in variables.items()],
    )
