"""Jobs that build on each other's tables: the claims backlog, the full refresh, and single jobs in turn."""

import random

import pytest
from helpers import rows
from plain_replay import Catalogue as PlainCatalogue
from plain_replay import read, replayed
from pyspark.sql import functions as F

from reelgraph.operators import graph
from reelgraph.plans import enrichment, runs
from reelgraph.plans import queries as Q
from reelgraph.settings import RunSettings
from reelgraph.sources import sinks
from reelgraph.sources.catalog import CONTINUE_CONF, Catalogue

SETTINGS = RunSettings()
BATCHES = {"movie": 12, "series": 5, "person": 25}


def tables_of(spark, root, *names):
    return {n: Catalogue(spark, str(root)).table(n) for n in names}


@pytest.fixture(scope="module")
def backlog(spark, data_dir):
    return tables_of(spark, data_dir / "sf0.001", "movies", "series", "people", "ratings", "triples", "claim_edges")


def run_after_run(tables):
    """The backlog as single refreshes do it: pick a batch, stamp it, pick again."""
    stamped = []
    for kind, size in BATCHES.items():
        key = enrichment.OWNERS[kind][1]
        queue = [(r[key], r.id_wikidata) for r in enrichment.due_for_claims(kind, tables, SETTINGS, everything=True).orderBy("rank").collect()]
        run = 0
        while queue:
            run += 1
            batch = set(queue[:size])
            stamped += [(kind, *entity, run) for entity in batch]
            queue = [entity for entity in queue if entity not in batch]
    return stamped


def test_backlog_is_drained_as_by_single_refreshes(spark, backlog, tmp_path):
    changed, report = runs.drain_claims(backlog, SETTINGS, str(tmp_path), BATCHES)
    found = graph.extract_claims(report.select("id_wikidata"), backlog["triples"])
    count = {r[0]: r[1] for r in found.groupBy("id_wikidata").count().collect()}
    expected = sorted((*r, count.get(r[2], 0)) for r in run_after_run(backlog))
    assert sorted(map(tuple, report.collect())) == expected and max(r[3] for r in expected) > 1
    for kind, (name, key) in (("movie", ("movies", "id_movie")), ("series", ("series", "id_serie")), ("person", ("people", "id_person"))):
        assert enrichment.due_for_claims(kind, {**backlog, **changed}, SETTINGS, everything=True).count() == 0
        assert changed[name].count() == backlog[name].count()
    known = backlog["claim_edges"].select(*runs.EDGE)
    assert rows(changed["claim_edges"]) == rows(graph.merge_claims(backlog["claim_edges"], found))
    # Runs write no edges but the new ones.
    added = sinks.read_parts(spark, "added_claims", str(tmp_path), ", ".join(f"{c} string" for c in runs.EDGE))
    assert rows(added) == rows(found.join(known, runs.EDGE, "left_anti"))


def test_runs_end_where_they_would_one_after_another(spark):
    rng, size = random.Random(5), 7
    # Made-up entities with up to six ratings each, in random order.
    order = [entity for entity in range(90) for _ in range(rng.randrange(1, 7))]
    rng.shuffle(order)
    queue = [(rank, order.index(entity) + 1) for rank, entity in enumerate(order, start=1)]
    left, expected = queue, []
    while left:
        expected.append(left[:size][-1][0])
        left = [r for r in left if r[1] > expected[-1]]
    for window in (10, 1000):
        ends = runs.run_ends(spark.createDataFrame(queue, "rank int, turn int").repartition(3), size, window).tolist()
        assert ends[:len(expected) - 1] == expected[:-1] and ends[len(expected) - 1] >= expected[-1]


def test_many_runs_take_few_writes(backlog, tmp_path, monkeypatch):
    write, calls = sinks.write_table, []
    monkeypatch.setattr(sinks, "write_table", lambda df, name, *more: calls.append(name) or write(df, name, *more))
    _, report = runs.drain_claims(backlog, SETTINGS, str(tmp_path), {"movie": 1})
    assert sorted(r.run for r in report.collect()) == list(range(1, report.count() + 1))
    assert report.count() > 20 and calls.count("claim_stamps") < 8


def test_a_stopped_backlog_goes_on_where_it_was(spark, backlog, tmp_path, monkeypatch):
    write, calls = sinks.write_table, []

    def stops(df, name, *more):
        calls.append(name)
        if calls.count("claim_stamps") == 3:
            raise KeyboardInterrupt
        return write(df, name, *more)

    monkeypatch.setattr(sinks, "write_table", stops)
    with pytest.raises(KeyboardInterrupt):
        runs.drain_claims(backlog, SETTINGS, str(tmp_path), BATCHES)
    monkeypatch.setattr(sinks, "write_table", write)
    left = sinks.read_parts(spark, "claim_stamps", str(tmp_path), runs.STAMPS).count()
    changed, report = runs.drain_claims(backlog, SETTINGS, str(tmp_path), BATCHES)
    assert 0 < left < report.count()
    assert sorted(tuple(r)[:4] for r in report.collect()) == sorted(run_after_run(backlog))
    edges = changed["claim_edges"].where("id_row is null")
    assert edges.count() == edges.distinct().count() > 0


def test_full_refresh(spark, data_dir):
    root = data_dir / "sf0.001"
    tables = tables_of(spark, root, "landing", "movies", "series", "people", "stored_credits")
    plain = PlainCatalogue(deletions=False)
    plain.credits = {(r.kind, r.id_credit): (r.id_title, r.id_person, r.display_order) for r in tables["stored_credits"].collect()}
    deliveries = {r.seq: r for r in tables["landing"].where("resource = 'details' and id > 0").collect()}
    replayed(tables["landing"].collect(), plain)
    expected = {(kind, r[0]): r[1] for kind, name in (("movie", "movies"), ("series", "series"), ("person", "people"))
                for r in tables[name].select(tables[name].columns[0], "id_wikidata").collect()}
    touched, gone = set(), set()
    for _, r in sorted(deliveries.items()):
        doc, status = read(r.body)
        gone.discard((r.kind, r.id))
        if r.kind not in ("movie", "series", "person") or doc is None:
            continue
        if status == 34:
            gone.add((r.kind, r.id))
        elif not status or status <= 1:
            touched.add((r.kind, r.id))
            expected[r.kind, r.id] = (doc.get("external_ids") or {}).get("wikidata_id") or ""
    credits = {}
    for (kind, _), (title, person, _) in plain.credits.items():
        if (kind, title) not in gone and ("person", person) not in gone:
            for owner in ((kind, title), ("person", person)):
                credits[owner] = credits.get(owner, 0) + 1
    found = {(r.entity, r.id): r for r in Q.catalogue_refresh_run(spark, str(root)).collect()}
    assert {k: r.id_wikidata for k, r in found.items()} == {k: v for k, v in expected.items() if k not in gone}
    assert {k for k, r in found.items() if r.tim_credits_completed == SETTINGS.as_of} == touched - gone
    assert {k: r.credits for k, r in found.items() if r.credits} == {k: n for k, n in credits.items() if k in found}


def test_finished_stages_are_skipped(spark, tmp_path):
    run, calls = runs.ResumableRun(spark, str(tmp_path)), []

    def job(tables, folder):
        calls.append(folder)
        return {"numbers": tables["numbers"].withColumn("id", F.col("id") + 1)}

    tables = {"numbers": spark.range(3), "other": spark.range(1)}
    first = run.stage("more", tables, job)
    again = run.stage("more", tables, job)
    assert len(calls) == 1 and set(again) == {"numbers", "other"}
    assert rows(first["numbers"]) == rows(again["numbers"]) == [(1,), (2,), (3,)]


def test_jobs_in_turn_lose_nothing_that_others_stored(spark, data_dir, tmp_path):
    root, before = str(data_dir / "sf0.001"), spark.conf.get("reelgraph.output.dir")
    spark.conf.set("reelgraph.output.dir", str(tmp_path))
    spark.conf.set(CONTINUE_CONF, "true")
    try:
        Q.ingest_movies(spark, root)
        stored = Catalogue(spark, root)
        columns, credits = set(stored.movies.columns), stored.movie_credits.where("display_order is not null").count()
        Q.ingest_people(spark, root)
        Q.refresh_movie_claims(spark, root)
        assert set(stored.movies.columns) == columns > {"budget"}
        kept = stored.movie_credits.where("display_order is not null").count()
        assert credits > 0 and kept > 0.5 * credits
        assert stored.movies.where(F.col("tim_wikidata_completed") == SETTINGS.as_of).count() > 0
    finally:
        spark.conf.set("reelgraph.output.dir", before)
        spark.conf.unset(CONTINUE_CONF)
