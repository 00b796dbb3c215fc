"""The graph in buckets by subject, and an edge table that grows by its new rows only."""

from helpers import rows

from reelgraph.operators import graph
from reelgraph.plans import queries as Q
from reelgraph.sources import sinks
from reelgraph.sources.catalog import CONTINUE_CONF, Catalogue
from reelgraph.sources.triples import index_by_subject


def test_look_ups_give_what_the_plain_graph_gives(spark, data_dir, tmp_path):
    cat = Catalogue(spark, str(data_dir / "sf0.01"))
    indexed = index_by_subject(cat.triples, str(tmp_path))
    ids = cat.movies.select("id_wikidata").unionByName(cat.graph_items.select("id_wikidata"))
    for look_up in (graph.extract_claims, graph.resolve_labels, graph.lookup_classes, graph.lookup_aliases, graph.item_bindings):
        plain = rows(look_up(ids, cat.triples))
        assert rows(look_up(ids, indexed)) == plain != []


def test_an_index_is_used_again(spark, data_dir, tmp_path):
    triples = Catalogue(spark, str(data_dir / "sf0.001")).triples
    first = index_by_subject(triples, str(tmp_path))
    files = set(first.inputFiles())
    # As in a new session, whose catalogue doesn't know the table.
    spark.sql(f"DROP TABLE {next(t.name for t in spark.catalog.listTables() if any(t.name in f for f in files))}")
    again = index_by_subject(triples.limit(0), str(tmp_path))
    assert set(again.inputFiles()) == files and again.count() == triples.count()


def test_neither_hop_of_claims_shuffles_the_graph(spark, data_dir, tmp_path):
    cat = Catalogue(spark, str(data_dir / "sf0.1"))
    indexed = index_by_subject(cat.triples, str(tmp_path))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Only the property definitions are small enough to broadcast, as on a large graph.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8000")
    try:
        plan = graph.extract_claims(cat.people.select("id_wikidata"), indexed)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

    def parent(i):
        """The first step above line ``i`` that does more than pass rows on; inputs are indented deeper than their step."""
        depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
        while True:
            i = max(k for k in range(i) if depth[k] < depth[i])
            if not any(step in plan[i] for step in ("Project", "Filter", "Sort ", "BroadcastHashJoin")):
                return plan[i]

    parents = [parent(i) for i, line in enumerate(plan) if "facts_" in line and "Bucketed: true" in line]
    assert len(parents) == 2 and all("SortMergeJoin" in step for step in parents)


def test_refreshes_write_only_new_edges(spark, data_dir, tmp_path):
    root, before = str(data_dir / "sf0.001"), spark.conf.get("reelgraph.output.dir")
    given = Catalogue(spark, root).claim_edges
    movies, people = (rows(refresh(spark, root)) for refresh in (Q.refresh_movie_claims, Q.refresh_people_claims))
    spark.conf.set("reelgraph.output.dir", str(tmp_path))
    spark.conf.set(CONTINUE_CONF, "true")
    try:
        assert rows(Q.refresh_movie_claims(spark, root)) == movies
        both = rows(Q.refresh_people_claims(spark, root))
        assert set(both) == set(movies) | set(people)
        assert sinks.versions(spark, "claim_edges") == []
        added = spark.read.parquet(*sinks.additions(spark, "claim_edges"))
        assert 0 < added.count() == len(both) - given.count()
        assert rows(Catalogue(spark, root).claim_edges) == both
        # A whole new version takes the place of the additions before it.
        whole = rows(Q.dedup_claim_edges(spark, root))
        assert sinks.additions(spark, "claim_edges") == [] and rows(Catalogue(spark, root).claim_edges) == whole
        # All due movies have their stamps, so nothing is left to add.
        assert rows(Q.refresh_movie_claims(spark, root)) == whole
    finally:
        spark.conf.set("reelgraph.output.dir", before)
        spark.conf.unset(CONTINUE_CONF)
