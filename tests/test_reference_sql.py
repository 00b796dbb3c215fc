"""Each query against its DuckDB reference SQL, as multisets of rows."""

import datetime
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from reelgraph.plans import queries as Q

SQL_DIR = Path(__file__).resolve().parent.parent / "reelgraph" / "plans" / "sql"
TABLES = ["landing", "triples", "responses", "movies", "series", "people", "ratings", "graph_items",
          "claim_edges", "graph_movies", "graph_people", "watchlist", "stored_genres", "stored_credits",
          "stored_media", "stored_list_members"]
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _bag(records):
    return Counter(tuple(_norm(x) for x in r) for r in records)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def catalogue(request, data_dir):
    root = data_dir / request.param
    if not root.exists():
        root = data_dir.parent / request.param
    if not root.exists():
        pytest.skip(f"no {request.param} catalogue")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return str(root), con


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_reference_sql(spark, catalogue, sql_file):
    root, con = catalogue
    df = getattr(Q, sql_file.stem)(spark, root)
    got = df.collect()
    cur = con.execute(sql_file.read_text())
    assert df.columns == [d[0] for d in cur.description]
    want = cur.fetchall()
    assert _bag(got) == _bag(want)
