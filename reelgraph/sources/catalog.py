"""Scans of the stored catalogue tables.

A catalogue directory holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Reads always go through the Parquet scan so that the columns a job selects and
the filters it applies are pruned and pushed down by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelgraph.sources import sinks

# With this setting "true", jobs read the newest version that any job wrote of a
# table, and the catalogue directory only for tables that none has written yet.
CONTINUE_CONF = "reelgraph.continue"

# Tables a catalogue directory may hold.
CATALOGUE_TABLES = (
    "landing", "triples", "responses", "movies", "series", "people", "ratings",
    "graph_items", "claim_edges", "graph_movies", "graph_people", "watchlist",
    "stored_genres", "stored_credits", "stored_media", "stored_list_members",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read one catalogue table, whole or projected to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


class Catalogue:
    """Lazy access to the tables of one catalogue directory, or to the versions that earlier jobs made of them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @property
    def continues(self) -> bool:
        """True if jobs build on each other."""
        return self.spark.conf.get(CONTINUE_CONF, "false") == "true"

    def _written(self, name: str) -> str | None:
        """Path of the newest version written, if jobs build on each other."""
        return sinks.latest_version(self.spark, name) if self.continues else None

    def table(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        written = self._written(name)
        df = scan_table(self.spark, self.root, name) if written is None else self.spark.read.parquet(written)
        added = sinks.additions(self.spark, name) if self.continues else []
        if added:
            df = df.unionByName(self.spark.read.schema(df.schema).parquet(*added))
        return df if columns is None else df.select(*columns)

    def has(self, name: str) -> bool:
        """True when table ``name`` is stored (checked on the cluster's file system)."""
        if self._written(name):
            return True
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(table_path(self.root, name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
