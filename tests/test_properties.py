"""Properties of the table-maintenance operators."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows
from reelgraph.operators import maintenance

COLS = ["a", "b", "c"]
patch = st.tuples(st.integers(1, 3), st.lists(st.sampled_from(COLS), unique=True, max_size=3),
                  st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=3, max_size=3))


def _apply_sequentially(stored: dict, patches):
    table = {k: dict(v) for k, v in stored.items()}
    for key, supplied, values in patches:
        row = table.setdefault(key, {c: None for c in COLS})
        for c in supplied:
            row[c] = values[COLS.index(c)]
    return sorted((k, v["a"], v["b"], v["c"]) for k, v in table.items())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(patch, max_size=6))
def test_batch_upsert_equals_one_at_a_time(spark, patches):
    stored = {1: {"a": 1, "b": 2, "c": 3}, 2: {"a": None, "b": 5, "c": None}}
    target = spark.createDataFrame([(k, v["a"], v["b"], v["c"]) for k, v in stored.items()], "k bigint, a int, b int, c int")
    p = spark.createDataFrame([(k, *vals, sup, seq) for seq, (k, sup, vals) in enumerate(patches)],
                              "k bigint, a int, b int, c int, _set array<string>, _seq bigint")
    assert rows(maintenance.upsert(target, p, ["k"])) == _apply_sequentially(stored, patches)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from reelgraph.plans import queries as Q
    root = str(data_dir / "sf0.001")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = rows(Q.sync_media_images(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == rows(Q.sync_media_images(spark, root))


def test_replaying_an_ingest_changes_nothing(spark, data_dir):
    import datetime
    from reelgraph.plans import ingest
    from reelgraph.settings import RunSettings
    from reelgraph.sources.catalog import Catalogue
    cat = Catalogue(spark, str(data_dir / "sf0.001"))
    settings = RunSettings(as_of=datetime.datetime(2024, 2, 1, 12))
    first = ingest.ingest_titles({"movies": cat.movies}, cat.landing, "movie", settings)
    first = {n: spark.createDataFrame(df.collect(), df.schema) for n, df in first.items()}
    second = ingest.ingest_titles(dict(first), cat.landing, "movie", settings)
    for name in ("movies", "movie_genres", "movie_keywords", "movie_images", "movie_videos", "movie_credits"):
        assert rows(second[name]) == rows(first[name]), name
