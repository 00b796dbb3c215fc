"""Writing catalogue tables.

Parquet tables cannot be updated in place, so every job writes a new version of
each table it changes.  A version is written to a staging directory and renamed
into place only once complete, so readers never see a partial table.  Jobs then
read the written version back, which also cuts the lineage of long job chains.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "reelgraph.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        # A local session without one gets a fresh folder; a cluster must name it.
        from reelgraph.operators.ordering import ensure_checkpoint_dir
        path = ensure_checkpoint_dir(spark)
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write table versions: ``reelgraph.output.dir``, else under the shared folder."""
    return (spark.conf.get(OUTPUT_CONF, None) or f"{shared_dir(spark)}/reelgraph-tables").rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


VERSION, ADDITION = "v-", "a-"


def write_table(df: DataFrame, name: str, root: str | None = None, folders_by: str | None = None, mark: str = VERSION) -> str:
    """Write ``df`` as a new version of table ``name``; returns the version's path.

    ``folders_by`` names a column each of whose values gets a folder of its own.
    With the mark ``ADDITION``, the rows are added to the newest version instead.
    """
    spark = df.sparkSession
    root = (root or output_root(spark)).rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    run = uuid.uuid4().hex[:12]
    staging = f"{root}/{name}/_staging-{stamp}-{run}"
    final = f"{root}/{name}/{mark}{stamp}-{run}"
    try:
        df.write.mode("errorifexists").parquet(staging, partitionBy=folders_by)
        fs, src = _fs(spark, staging)
        _, dst = _fs(spark, final)
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not publish {staging} as {final}")
    except Exception:
        fs, src = _fs(spark, staging)
        if fs.exists(src):
            fs.delete(src, True)
        raise
    return final


def versions(spark: SparkSession, name: str, root: str | None = None, mark: str = VERSION) -> list[str]:
    """Paths of all written versions of table ``name``, or of all additions to it, the oldest first."""
    fs, place = _fs(spark, f"{(root or output_root(spark)).rstrip('/')}/{name}")
    if not fs.exists(place):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(place) if s.getPath().getName().startswith(mark))


def latest_version(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    return next(reversed(versions(spark, name, root)), None)


def additions(spark: SparkSession, name: str, root: str | None = None) -> list[str]:
    """Paths of what was added to table ``name`` since its newest version was written."""
    def written_at(path: str) -> str:
        return path.rsplit("/", 1)[1].split("-", 1)[1]

    newest = latest_version(spark, name, root)
    return [path for path in versions(spark, name, root, ADDITION) if newest is None or written_at(path) > written_at(newest)]


def add_rows(stored: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """``stored`` with ``rows``, of which only ``rows`` are written, as an addition to table ``name``."""
    return stored.unionByName(rows.sparkSession.read.parquet(write_table(rows, name, mark=ADDITION)))


def read_parts(spark: SparkSession, name: str, root: str, schema: str) -> DataFrame:
    """All versions of table ``name`` together: a table that grows by what each run writes."""
    paths = versions(spark, name, root)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_and_read(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write a new version of ``name`` and return a DataFrame reading it back."""
    return df.sparkSession.read.parquet(write_table(df, name, root))


# Independent tables of one job are written by concurrent Spark jobs, so the
# cluster's task slots stay busy while one table's last stage runs few tasks.
MAX_CONCURRENT_WRITES = 8


def write_tables(tables: dict[str, DataFrame], root: str | None = None) -> dict[str, str]:
    """Write several independent tables as concurrent jobs; returns their version paths by name."""
    if len(tables) <= 1:
        return {name: write_table(df, name, root) for name, df in tables.items()}
    with ThreadPoolExecutor(max_workers=min(len(tables), MAX_CONCURRENT_WRITES)) as pool:
        futures = {name: pool.submit(write_table, df, name, root) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def write_and_read_all(tables: dict[str, DataFrame], root: str | None = None) -> dict[str, DataFrame]:
    """Write several independent tables concurrently and return DataFrames reading them back."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    return {name: spark.read.parquet(path) for name, path in write_tables(tables, root).items()}


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (never a path from the data or settings)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
