"""Child tables rebuilt from a log, against the same documents applied one at a time.

All documents made here are made up for the tests.
"""

import random
import shutil

import pytest
from helpers import LANDING_DDL, T0, landing, rows
from plain_replay import Catalogue, replayed
from pyspark.sql import functions as F

from reelgraph.operators import replay
from reelgraph.plans import queries as Q
from reelgraph.plans import replays
from reelgraph.sources.documents import DocumentLog

ZONE = "Europe/Paris"


def table(spark, data_dir, name, table):
    root = data_dir / name
    return spark.read.parquet(str((root if root.exists() else data_dir.parent / name) / f"{table}.parquet"))


def children_of(log):
    return replays.child_rows(log, ZONE).select(*replay.CHILD_KEY, "display_order").unionByName(
        replays.credit_rows(log).select(F.lit("credit").alias("relation"), "kind", F.col("id_title").alias("id_owner"), F.lit("").alias("variant"),
                                        F.col("id_credit").alias("child"), "display_order"))


def same(found, expected):
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(expected, key=repr)


def made_up_deliveries(seed, n=260):
    """Few owners, children and credits, so that documents often take each other's away."""
    rng = random.Random(seed)

    def some(make, most=4):
        return [make() for _ in range(rng.randrange(most))]

    def credit(**more):
        return {"credit_id": rng.choice(["c1", "c2", "c3", "c4", "c5", None]), "id": rng.randrange(1, 4)} | more

    def body(kind, resource):
        if resource == "details" and rng.random() < 0.12:
            return {"status_code": rng.choice([34, 34, 7]), "success": False}
        if resource == "images":
            return {f: some(lambda: {"file_path": rng.choice(["/a", "/b", "/c", ""]), "iso_639_1": "en"}, 3) for f in ("posters", "backdrops")}
        if resource == "videos":
            return {"results": some(lambda: {"id": rng.choice(["v1", "v2", "v3"]), "iso_639_1": rng.choice(["en", "fr", None])})}
        if resource == "keywords":
            return {"keywords" if kind == "movie" else "results": some(lambda: {"id": rng.choice([1, 2, 3, None, 0])})}
        if kind == "person":
            work = {"media_type": rng.choice(["movie", "tv", "game"])}
            return {"combined_credits": {"cast": some(lambda: credit(**work)), "crew": some(lambda: credit(**work))}}
        if kind == "list":
            return {"total_pages": rng.choice([1, 2, 2, 3, None]), "items": some(lambda: {"id": rng.randrange(1, 5), "media_type": rng.choice(["movie", "tv"])})}
        return {"genres": some(lambda: {"id": rng.choice([1, 2, 3, None])}), "networks": some(lambda: {"id": rng.randrange(2)}),
                "created_by": some(credit, 3), "credits": {"cast": some(credit), "crew": some(credit)}}

    out = []
    for _ in range(n):
        kind = rng.choice(["movie", "series", "person", "list"])
        resource = "details" if kind == "list" else rng.choice(["details", "details", "images", *(["videos", "keywords"] if kind != "person" else [])])
        lang = rng.choice(["en", "fr", None]) if resource == "videos" else None
        out.append((kind, resource, rng.randrange(1, 3), body(kind, resource), lang, rng.choice([1, 2, 3, None]) if kind == "list" else None))
    return out


@pytest.mark.parametrize("seed, piece_bits", [(1, 20), (2, 2), (3, 0), (4, 3)])
def test_any_order_of_arrival_ends_as_documents_applied_in_turn(spark, monkeypatch, seed, piece_bits):
    monkeypatch.setattr(replay, "PIECE_BITS", piece_bits)
    deliveries = landing(spark, made_up_deliveries(seed))
    expected = replayed(deliveries.collect())
    log = DocumentLog.of_landing(deliveries.unionByName(deliveries.where("seq % 5 = 0")).orderBy(F.rand(seed)))
    same(children_of(log), expected.children())
    same(replays.existing_entities(log), [(*k, seq) for k, seq in expected.created.items()])
    same(replays.member_rows(log), [(i, *k, order) for i, members in expected.members.items() for k, order in members.items()])


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_streams_match_documents_applied_in_turn(spark, data_dir, name):
    root = data_dir / name
    root = str(root if root.exists() else data_dir.parent / name)
    expected = replayed(table(spark, data_dir, name, "landing").collect())
    same(Q.stream_catalogue_tables(spark, root), replayed(table(spark, data_dir, name, "landing").collect(), Catalogue(deletions=False)).children())
    same(Q.stream_list_members(spark, root), [(i, *k, order) for i, members in expected.members.items() for k, order in members.items()])
    images, credits = {}, {}
    for relation, kind, owner, _, _ in expected.rows:
        if relation == "image":
            images[kind, owner] = images.get((kind, owner), 0) + 1
    for (kind, _), (title, person, _) in expected.credits.items():
        for owner in ((kind, title), ("person", person)):
            credits[owner] = credits.get(owner, 0) + 1
    same(Q.stream_purge_gone(spark, root), [(*k, seq, images.get(k, 0), credits.get(k, 0)) for k, seq in expected.created.items()])


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_stored_children_match_documents_applied_in_turn(spark, data_dir, name):
    root = data_dir / name
    root = str(root if root.exists() else data_dir.parent / name)
    stored = {t: table(spark, data_dir, name, t).collect() for t in ("stored_genres", "stored_credits", "stored_media", "stored_list_members")}
    start = Catalogue(deletions=False)
    start.rows = {("genre", r.kind, r.id_title, "", str(r.id_genre)): r.display_order for r in stored["stored_genres"]}
    start.rows |= {(r.media, r.kind, r.id_owner, r.variant, r.id_media): r.display_order for r in stored["stored_media"]}
    start.credits = {(r.kind, r.id_credit): (r.id_title, r.id_person, r.display_order) for r in stored["stored_credits"]}
    end = replayed(table(spark, data_dir, name, "landing").collect(), start)
    members = {r.id_list: {} for r in stored["stored_list_members"]}
    for r in stored["stored_list_members"]:
        members[r.id_list][r.media, r.id_title] = r.display_order
    members |= {i: end.members[i] for i in end.complete}
    expected = [c for c in end.children() if c[0] in ("genre", "credit", "image", "video")]
    expected += [("member", "list", i, media, str(title), order) for i, m in members.items() for (media, title), order in m.items()]
    same(Q.sync_children_stored(spark, root), expected)


def test_the_log_resumes_and_late_files_change_nothing_newer(spark, tmp_path):
    from reelgraph.streaming.documents import follow_landing

    deliveries = landing(spark, made_up_deliveries(9)).cache()
    source = tmp_path / "landing"
    source.mkdir()

    def land(i, part):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        shutil.copy(next((tmp_path / f"part{i}").glob("*.parquet")), source / f"{i}.parquet")

    places = str(source), str(tmp_path / "log"), str(tmp_path / "checkpoint")
    land(0, deliveries.where("seq % 3 = 2"))
    first = follow_landing(spark, *places).table.count()
    land(1, deliveries.where("seq % 3 = 0"))
    # The oldest documents and some copies come last.
    land(2, deliveries.where("seq % 3 = 1 or seq % 7 = 0"))
    log = follow_landing(spark, *places, max_files_per_trigger=1)
    assert 0 < first < log.table.count()
    same(children_of(log), replayed(deliveries.collect()).children())


def test_bodies_with_anything_after_the_object_are_no_documents(spark):
    bodies = ['{"a":1}', ' {"a":1} \n', '{"a":1} junk}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1', "[1]", "", None]
    deliveries = spark.createDataFrame([("movie", "images", 1, None, None, i, T0, b) for i, b in enumerate(bodies)], LANDING_DDL)
    assert rows(DocumentLog.of_landing(deliveries).table, "seq") == [(0,), (1,)]
