"""Hand-derived small cases for the column functions and operators.

All documents, names and ids below are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from helpers import E, landing, rows, triples
from reelgraph.functions.dates import checked_date, is_stale, local_wall_time
from reelgraph.functions.flags import is_short_film
from reelgraph.functions.ids import clean_label, is_valid_qid, trailing_id
from reelgraph.functions.lists import pipe_list, translate_genres_fr
from reelgraph.functions.text import strip_spaces
from reelgraph.operators import children, entities, graph, maintenance, selection
from reelgraph.plans import enrichment, ingest
from reelgraph.plans import queries as Q
from reelgraph.settings import RunSettings
from reelgraph.sources import landing as L

AS_OF = datetime.datetime(2024, 2, 1, 12)
SETTINGS = RunSettings(as_of=AS_OF)


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_valid_graph_ids(spark):
    df = one_col(spark, ["Q42", "q42", "Q", "Q4x", "P31", "", None, "Q42\n", " Q42"])
    assert [r.v for r in df.where(is_valid_qid("v")).collect()] == ["Q42"]


def test_stale_cutoff_is_midnight_thirty_days_back(spark):
    df = spark.createDataFrame([(None,), (datetime.datetime(2024, 1, 1, 23, 59, 59),), (datetime.datetime(2024, 1, 2),)],
                               "t timestamp_ntz")
    kept = df.where(is_stale("t", AS_OF, 30)).collect()
    assert [r.t for r in kept] == [None, datetime.datetime(2024, 1, 1, 23, 59, 59)]


def test_trailing_id_and_label_cleaning(spark):
    df = one_col(spark, [E + "Q1", "plain", None, "a/b/", "Q9", "P31x", "L7"])
    got = [(r.t, r.c) for r in df.select(trailing_id("v").alias("t"), clean_label("v").alias("c")).collect()]
    assert got == [("Q1", E + "Q1"), ("plain", "plain"), ("", ""), ("", "a/b/"), ("Q9", ""), ("P31x", "P31x"), ("L7", "")]


def test_checked_dates(spark):
    df = one_col(spark, ["2023-02-28", "2023-2-3", "2023-02-30", "", "2023", None])
    assert [r.d for r in df.select(checked_date("v").alias("d")).collect()] == [datetime.date(2023, 2, 28)] + [None] * 5


def test_local_wall_time_honours_offsets(spark):
    df = one_col(spark, ["2024-07-01T10:00:00.000Z", "2024-01-01T10:00:00+02:00", "2024-01-01T10:00:00Z",
                         "2024-01-01 10:00:00", "bad", "", None, "2024-02-30T10:00:00Z"])
    got = [r.t for r in df.select(local_wall_time("v", "Europe/Paris").alias("t")).collect()]
    assert got == [datetime.datetime(2024, 7, 1, 12), datetime.datetime(2024, 1, 1, 9), datetime.datetime(2024, 1, 1, 11),
                   datetime.datetime(2024, 1, 1, 11), None, None, None, None]


def test_local_wall_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ["2024-07-01T10:00:00Z", "2024-07-01 10:00:00"])
        got = [r.t for r in df.select(local_wall_time("v", "Europe/Paris").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime.datetime(2024, 7, 1, 12)] * 2


def test_short_film_bounds(spark):
    df = spark.createDataFrame([(0,), (1,), (58,), (59,), (None,)], "v int")
    assert [r.f for r in df.select(is_short_film("v").alias("f")).collect()] == [0, 1, 1, 0, 0]


def test_genre_translation_is_whole_token(spark):
    df = one_col(spark, ["|War|War & Politics|", "|Drama|Drama|", "", "|", None, "Comedy"])
    got = [r.g for r in df.select(translate_genres_fr("v").alias("g")).collect()]
    assert got == ["|Guerre|War & Politics|", "|Drame|Drame|", "", "|", None, "Comédie"]


def test_pipe_lists(spark):
    df = spark.createDataFrame([(["a", "a"],), ([],), (None,), (["x", None],)], "v array<string>")
    assert [r.p for r in df.select(pipe_list("v").alias("p")).collect()] == ["|a|a|", "|", "", "|x||"]


def test_strip_unicode_spaces(spark):
    df = one_col(spark, ["\t Paris, FR　 ", "  ", "a b"])
    assert [r.s for r in df.select(strip_spaces("v").alias("s")).collect()] == ["Paris, FR", "", "a b"]


def test_routing_and_gone(spark):
    lan = landing(spark, [
        ("movie", "details", 1, {"id": 1}),
        ("movie", "details", 2, {"status_code": 1}),
        ("movie", "details", 3, {"status_code": 7}),
        ("movie", "details", 4, {"status_code": 34}),
        ("movie", "details", 0, {"id": 0}),
        ("movie", "details", 5, '{"id": 5, "title": "cut'),
        ("movie", "details", 6, None),
        ("movie", "details", 7, {"status_code": 34}),
        ("movie", "details", 7, {"id": 7}),
    ])
    got = {r.id: r.outcome for r in L.route_landing(lan).collect() if r.id != 7}
    assert got == {1: "accepted", 2: "accepted", 3: "error", 4: "gone", 0: "bad_id", 5: "malformed", 6: "malformed"}
    assert rows(L.find_gone(lan)) == [("movie", 4)]


def test_absent_versus_null(spark):
    lan = landing(spark, [("collection", "details", 1, {"overview": None, "name": ""}),
                          ("collection", "details", 2, {"name": "Kept", "poster_path": "/p"})])
    docs = L.accepted_documents(lan, "collection", "details")
    got = maintenance.collapse_patches(entities.normalize_collections(docs), ["id_collection"]).collect()
    by_id = {r.id_collection: r for r in got}
    assert by_id[1].overview is None and by_id[1].poster_path == "" and by_id[1].name is None
    assert "name" not in by_id[1]["_set"]
    assert by_id[2].name == "Kept" and by_id[2].overview == ""


def test_top_k_breaks_rating_ties_by_id(spark):
    movies = spark.createDataFrame(
        [(i, f"tt{i}", f"Q{i}", None) for i in (1, 2, 3)], "id_movie bigint, id_imdb string, id_wikidata string, tim_wikidata_completed timestamp_ntz")
    ratings = spark.createDataFrame([("tt2", 8.0), ("tt3", 8.0), ("tt1", None)], "tconst string, averagerating double")
    got = selection.movies_due(movies, ratings, AS_OF, k=2).collect()
    assert [(r["rank"], r.id_movie) for r in got] == [(1, 2), (2, 3)]


def test_frontier(spark):
    edges = spark.createDataFrame([(1, "Q9", "P1", i) for i in ("Q1", "Q2", "Q3", "P4", "", "q5")],
                                  "id_row bigint, id_wikidata string, id_property string, id_item string")
    items = spark.createDataFrame([("Q1", "fr", "Un"), ("Q2", "en", ""), ("Q2", "fr", None)], "id_wikidata string, lang string, label string")
    people = spark.createDataFrame([("Q3", "Someone"), (None, "Nobody")], "id_wikidata string, name string")
    empty = spark.createDataFrame([], "id_wikidata string, title string")
    known = selection.known_entities(items, people, empty, empty, distinct=False)
    assert rows(selection.unresolved_items(edges, known)) == [(1, "Q2")]


def test_claims_follow_statements_and_labels(spark):
    facts = triples(spark, [
        (E + "Q1", "p:P1", E + "statement/Q1-a"),
        (E + "statement/Q1-a", "ps:P1", E + "Q2"),
        (E + "statement/Q1-a", "pq:P2", E + "Q3"),
        (E + "statement/Q1-a", "pq:P3", "2001-01-01"),
        (E + "P1", "wikibase:claim", "p:P1"),
        (E + "P1", "rdfs:label", "director", "en"),
        (E + "Q2", "rdfs:label", "", "en"),
        (E + "Q3", "rdfs:label", "three", "en"),
        (E + "Q3", "rdfs:label", "trois", "fr"),
    ])
    seeds = spark.createDataFrame([("Q1",)], "id_wikidata string")
    assert rows(graph.extract_claims(seeds, facts)) == [("Q1", "P1", "Q2"), ("Q1", "P1", "Q3")]


def test_label_chains_fall_back_per_field(spark):
    facts = triples(spark, [(E + "Q1", "rdfs:label", "Eins", "de"), (E + "Q1", "rdfs:label", "Un", "fr"),
                            (E + "Q1", "schema:description", "b", "xh"), (E + "Q1", "schema:description", "a", "xh")])
    ids = spark.createDataFrame([("Q1",), ("Q2",)], "id_wikidata string")
    assert rows(graph.resolve_labels(ids, facts)) == [
        ("Q1", "en", "Eins", "a"), ("Q1", "fr", "Un", None), ("Q2", "en", None, None), ("Q2", "fr", None, None)]


def test_alias_lists(spark):
    ids = spark.createDataFrame([("Q1",), ("Q2",)], "id_wikidata string")
    aliases = spark.createDataFrame([("Q1", "en", "b"), ("Q1", "fr", "a"), ("Q1", "fr", "b"), ("Q1", "fr", ""), ("Q1", "fr", "B")],
                                    "id_wikidata string, lang string, alias string")
    assert rows(graph.collect_aliases(ids, aliases)) == [("Q1", "|b|B|a|"), ("Q2", "|")]


def test_fold_items(spark):
    bindings = spark.createDataFrame([
        ("Q1", "en", 0, "Q9", "", "x", E + "Q1"),
        ("Q1", "en", 1, "Q9", "desc", "x", E + "Q2"),
        ("Q1", "en", 2, None, None, None, ""),
    ], "id_wikidata string, lang string, pos int, item_label string, item_description string, item_alias string, instance_of string")
    assert rows(graph.fold_items(bindings)) == [("Q1", "en", "", "desc", "|x|", "Q2")]


def test_upsert_last_supplied_value_wins(spark):
    target = spark.createDataFrame([(1, 1, 2, 3)], "k bigint, a int, b int, c int")
    p = spark.createDataFrame([(1, 5, None, ["a"], 1), (1, None, None, ["b"], 2)], "k bigint, a int, b int, _set array<string>, _seq bigint")
    assert rows(maintenance.upsert(target, p, ["k"])) == [(1, 5, None, 3)]


def test_dedup_keeps_smallest_row(spark):
    edges = spark.createDataFrame([(4, "Q1", "P1", "Q2"), (2, "Q1", "P1", "Q2"), (9, "Q1", "P1", "Q2"), (1, "", "", ""),
                                   (3, None, "P1", None), (5, None, "P1", None)],
                                  "id_row bigint, id_wikidata string, id_property string, id_item string")
    assert rows(maintenance.dedup_edges(edges)) == [(1, "", "", ""), (2, "Q1", "P1", "Q2"), (3, None, "P1", None)]


def test_links_keep_last_position(spark):
    lan = landing(spark, [("movie", "details", 1, {"genres": [{"id": 7}, {"id": 9}, {"id": 7}, {"id": None}]})])
    docs = L.accepted_documents(lan, ["movie", "series"], "details")
    got = rows(children.explode_links(docs).where("relation = 'genre'"), "child", "display_order")
    assert got == [("7", 3), ("9", 2)]


def test_images_use_up_positions(spark):
    lan = landing(spark, [("movie", "images", 1, {"posters": [{"file_path": "/a"}, {"file_path": None}, {"iso_639_1": "en"}, {"file_path": "/b"}]})])
    docs = L.accepted_documents(lan, None, "images")
    assert rows(children.explode_images(docs), "image_path", "display_order") == [("/a", 1), ("/b", 4)]


def test_credit_orders_use_first_appearance(spark):
    crew = [{"id": i, "credit_id": f"c{n}", "job": "j"} for n, i in enumerate([1, 2, 1, 3])]
    lan = landing(spark, [("movie", "details", 1, {"credits": {"cast": [], "crew": crew}})])
    docs = L.accepted_documents(lan, ["movie", "series"], "details")
    assert [r.display_order for r in children.rank_credits(docs).orderBy("pos").collect()] == [1, 2, 1, 4]


def test_creator_credits(spark):
    crew = [{"id": p, "credit_id": f"k{n}", "job": "Writer"} for n, p in enumerate([10, 11, 12, 10])]
    doc = {"credits": {"cast": [{"id": 20, "credit_id": "x0"}], "crew": crew},
           "created_by": [{"id": 10, "credit_id": "cA"}, {"id": 20, "credit_id": "cX"}, {"id": 30, "credit_id": "cZ"}]}
    lan = landing(spark, [("series", "details", 5, doc)])
    got = rows(children.add_creator_credits(L.accepted_documents(lan, "series", "details")),
               "id_person", "id_credit", "crew_job", "display_order")
    assert got == [(10, "cA", "Creator", 1), (10, "k0", "Writer", 2), (10, "k3", "Writer", 2), (30, "cZ", "Creator", 3)]


def test_list_members_need_every_page(spark):
    page1 = {"total_pages": 2, "items": [{"id": 5, "media_type": "movie"}, {"id": 6, "media_type": "tv"}]}
    page2 = {"total_pages": 2, "items": [{"id": 5, "media_type": "movie"}]}
    ok = landing(spark, [("list", "details", 1, page1, None, 1), ("list", "details", 1, page2, None, 2)])
    assert rows(ingest.list_members(ok)) == [(1, "movie", 5, 3), (1, "series", 6, 2)]
    broken = landing(spark, [("list", "details", 1, {**page1, "total_pages": 3}, None, 1), ("list", "details", 1, page2, None, 2),
                             ("list", "details", 1, {"status_code": 7}, None, 3)])
    assert ingest.list_members(broken).count() == 0


def test_image_moving_type_keeps_both_rows(spark):
    lan = landing(spark, [("movie", "images", 1, {"posters": [{"file_path": "/a"}, {"file_path": "/b"}]}),
                          ("movie", "images", 1, {"backdrops": [{"file_path": "/a"}]}),
                          ("movie", "images", 2, {"posters": [{"file_path": "/c"}]}),
                          ("movie", "images", 2, {})])
    assert rows(ingest.sync_media_images(lan), "id_owner", "type_image", "image_path") == [
        (1, "backdrop", "/a"), (1, "poster", "/a")]


def test_empty_genres_keep_stored_links(spark):
    lan = landing(spark, [("movie", "details", 1, {"genres": [{"id": 7}]}), ("movie", "details", 1, {"genres": []}),
                          ("movie", "details", 2, {"genres": [{"id": 1}]}), ("movie", "details", 2, {"genres": [{"id": 3}]})])
    got = rows(ingest.sync_title_links(lan)["genre"], "id_title", "child")
    assert got == [(1, "7"), (2, "3")]


def test_promotion_moves_all_item_rows(spark):
    items = spark.createDataFrame([("Q1", "en", "Ann", None, "|", "Q5", datetime.datetime(2024, 1, 1)),
                                   ("Q1", "fr", "Anne", None, "|", "Q5", datetime.datetime(2024, 1, 1)),
                                   ("Q2", "en", "Bob", None, None, "Q5", datetime.datetime(2024, 1, 1))],
                                  "id_wikidata string, lang string, label string, description string, aliases string, instance_of string, tim_updated timestamp_ntz")
    people = spark.createDataFrame([("Q2", "Bob", None, "Q5")], "id_wikidata string, name string, aliases string, instance_of string")
    out = enrichment.promote_people({"graph_items": items, "graph_people": people}, SETTINGS)
    assert rows(out["graph_people"], "id_wikidata", "name") == [("Q1", "Ann"), ("Q2", "Bob")]
    assert rows(out["graph_items"], "id_wikidata", "lang") == [("Q2", "en")]


def test_mark_completed_never_inserts(spark):
    movies = spark.createDataFrame([(1, None, None)], "id_movie bigint, tim_images_completed timestamp_ntz, tim_updated timestamp_ntz")
    ids = spark.createDataFrame([(1,), (2,)], "id_movie bigint")
    got = rows(maintenance.mark_completed(movies, ids, "id_movie", "images", AS_OF))
    assert got == [(1, AS_OF, None)]


def test_child_policies_against_stored_rows(spark):
    lan = landing(spark, [("movie", "images", 1, {"posters": [{"file_path": "/a"}]}),
                          ("movie", "details", 1, {"genres": [], "credits": {"cast": [], "crew": []}}),
                          ("movie", "keywords", 1, {"keywords": [{"id": 8, "name": "k"}]})])
    stored_images = spark.createDataFrame([("movie", 1, "poster", "/x", 1, None), ("movie", 2, "poster", "/y", 1, None)],
                                          "kind string, id_owner bigint, type_image string, image_path string, display_order int, lang string")
    assert rows(ingest.sync_media_images(lan, stored_images), "id_owner", "image_path") == [(1, "/a"), (2, "/y")]
    stored_genres = spark.createDataFrame([("movie", 1, "7", 1)], "kind string, id_title bigint, child string, display_order int")
    assert rows(ingest.sync_title_links(lan, {"genre": stored_genres})["genre"], "id_title", "child") == [(1, "7")]
    stored_kw = spark.createDataFrame([("movie", 1, 5, 1)], "kind string, id_title bigint, id_keyword bigint, display_order int")
    assert rows(ingest.sync_title_keywords(lan, stored_kw), "id_keyword") == [(5,), (8,)]
    stored_credits = spark.createDataFrame([("movie", 1, "c1", 3, "cast", "x", "", "", 1), ("movie", 2, "c2", 3, "cast", "y", "", "", 1)],
                                           "media string, id_title bigint, id_credit string, id_person bigint, credit_type string, "
                                           "cast_character string, crew_department string, crew_job string, display_order int")
    assert rows(ingest.sync_credits(lan, stored_credits), "id_credit") == [("c2",)]


def test_gone_only_when_the_latest_details_delivery_says_so(spark):
    lan = landing(spark, [
        # Movie 7: a document whose text mentions the key, then gone, then back.
        ("movie", "details", 7, {"title": "A", "overview": 'mentions "status_code": 34 in text'}),
        ("movie", "details", 7, {"status_code": 34, "status_message": "gone", "success": False}),
        ("movie", "details", 7, {"title": "A again"}),
        # Movie 8: back, then gone last.
        ("movie", "details", 8, {"title": "B"}),
        ("movie", "details", 8, {"success": False, "status_code": 34}),
        # Movie 9: only a text mention and other errors, never gone.
        ("movie", "details", 9, {"overview": '"status_code": 34'}),
        ("movie", "details", 9, {"status_code": 7}),
        # Gone for images does not count; a cut-off body is not gone.
        ("movie", "images", 10, {"status_code": 34}),
        ("person", "details", 11, '{"status_code": 34, "status_mess'),
        ("person", "details", 12, {"status_code": 34}),
    ])
    assert rows(L.find_gone(lan)) == [("movie", 8), ("person", 12)]
    assert rows(L.find_gone(lan, "person")) == [("person", 12)]


def test_ingests_keep_every_column_and_creators(spark, data_dir):
    from reelgraph.plans import ingest
    from reelgraph.settings import RunSettings
    from reelgraph.sources.catalog import Catalogue

    cat, now = Catalogue(spark, f"{data_dir}/sf0.001"), RunSettings()
    crew = [{"id": 1, "credit_id": "w", "department": "Writing", "job": "Writer"}]
    lan = landing(spark, [
        ("movie", "details", 900001, {"id": 900001, "title": "T", "budget": 12}),
        ("person", "details", 900002, {"id": 900002, "name": "N", "biography": "B"}),
        ("series", "details", 900003, {"id": 900003, "name": "S", "genres": [{"id": 1, "name": "Drama"}],
                                       "created_by": [{"id": 1, "credit_id": "c"}], "credits": {"cast": [], "crew": crew}}),
    ])
    movies = ingest.ingest_titles({"movies": cat.movies}, lan, "movie", now)["movies"]
    assert movies.where("id_movie = 900001").first().budget == 12
    assert ingest.ingest_people({"people": cat.people}, lan, now)["people"].where("id_person = 900002").first().biography == "B"
    series = ingest.ingest_titles({"series": cat.series}, lan, "series", now)
    assert "Drama" in series["series"].where("id_serie = 900003").first().genres
    assert rows(series["series_credits"], "id_credit", "crew_job", "display_order") == [("c", "Creator", 1), ("w", "Writer", 2)]


def test_many_credits_are_ordered_in_one_pass(spark):
    cast = [{"id": i % 4000, "credit_id": str(i), "character": "c"} for i in range(5000)]
    docs = L.accepted_documents(landing(spark, [("movie", "details", 1, {"id": 1, "credits": {"cast": cast, "crew": []}})]), "movie", "details")
    assert all(r.display_order == r.id_person + 1 for r in children.rank_credits(docs).collect())


def test_a_complete_list_without_movies_loses_its_stored_ones(spark):
    from reelgraph.plans import ingest

    lan = landing(spark, [("list", "details", 5, {"id": 5, "total_pages": 1, "items": [{"id": 8, "media_type": "tv"}]}, None, 1),
                          ("list", "details", 6, {"id": 6, "total_pages": 2, "items": []}, None, 1)])
    stored = spark.createDataFrame([(5, "movie", 1, 1), (6, "movie", 2, 1)], "id_list long, media string, id_title long, display_order int")
    assert rows(ingest.list_members(lan, stored), "id_list", "media", "id_title") == [(5, "series", 8), (6, "movie", 2)]


def test_one_rule_decides_what_is_accepted(spark):
    bodies = ['{"a": 1}', '{"status_code": null}', '{"status_code": "x"}', '{"status_code": 7}', '{"a": 1} rest', '{"a": ', None, "[]"]
    tagged = landing(spark, [("movie", "details", 1, b) for b in bodies]).select(L.outcome().alias("o"), L.is_accepted().alias("a"))
    got = tagged.collect()
    assert [r.a for r in got] == [r.o == "accepted" for r in got] == [True, True, True, False, False, False, False, False]


def test_dimension_ingest_stamps_and_counts_images(spark, tmp_path):
    picture = {"file_path": "/a.png", "aspect_ratio": 1.0, "width": 5, "height": 5, "vote_average": 0.0, "vote_count": 0}
    landing(spark, [
        ("company", "details", 1, {"name": "Old"}),
        ("company", "details", 1, {"name": "New"}),
        ("company", "images", 1, {"logos": [picture, {**picture, "file_path": "/b.png"}]}),
        ("company", "images", 9, {"logos": [picture]}),
        ("collection", "details", 1, {"name": "Set"}),
        ("network", "details", 2, {"name": "Net"}),
        ("network", "images", 2, {"logos": []}),
        ("movie", "keywords", 5, {"keywords": [{"id": 1, "name": "space"}]}),
        ("movie", "details", 5, {"title": "Not a dimension"}),
    ]).write.parquet(str(tmp_path / "landing.parquet"))
    found = Q.ingest_dimensions(spark, str(tmp_path)).withColumns({
        "credits": F.col("tim_credits_completed").isNotNull(), "pictured": F.col("tim_images_completed").isNotNull()})
    assert rows(found, "entity", "id", "name", "credits", "pictured", "images") == [
        ("collection", 1, "Set", True, False, 0), ("company", 1, "New", True, True, 2),
        ("keyword", 1, "space", True, False, 0), ("network", 2, "Net", True, True, 0)]


@pytest.mark.parametrize("kind, purge, table, key", [
    ("movie", Q.purge_gone_movies, "movies", "id_movie"), ("series", Q.purge_gone_series, "series", "id_serie"),
    ("person", Q.purge_gone_people, "people", "id_person")])
def test_purges_delete_the_stored_children_of_their_kind(spark, tmp_path, kind, purge, table, key):
    gone = {"status_code": 34, "success": False}
    tables = {
        "landing": landing(spark, [(k, "details", 1, gone) for k in ("movie", "series", "person")]),
        table: spark.createDataFrame([(1, "a", "a", None), (2, "b", "b", None)], f"{key} long, title string, name string, tim_updated timestamp_ntz"),
        "stored_genres": spark.createDataFrame([(k, i) for k in ("movie", "series") for i in (1, 2)], "kind string, id_title long"),
        "stored_credits": spark.createDataFrame(
            [(k, i, p) for k in ("movie", "series") for i, p in ((1, 2), (2, 1), (2, 2), (2, None))], "kind string, id_title long, id_person long"),
        "stored_media": spark.createDataFrame([(k, i) for k in ("movie", "series", "person") for i in (1, 2)], "kind string, id_owner long"),
        "stored_list_members": spark.createDataFrame([(k, i) for k in ("movie", "series") for i in (1, 2)], "media string, id_title long"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/in/{name}.parquet")
    before = spark.conf.get("reelgraph.output.dir")
    spark.conf.set("reelgraph.output.dir", f"{tmp_path}/out")
    try:
        assert rows(purge(spark, f"{tmp_path}/in"), key) == [(2,)]
    finally:
        spark.conf.set("reelgraph.output.dir", before)
    left = {n: rows(spark.read.parquet(f"{tmp_path}/out/{n}/v-*")) for n in tables if n.startswith("stored_")}
    for name in ("stored_genres", "stored_media", "stored_list_members"):
        assert left[name] == [r for r in rows(tables[name]) if r != (kind, 1)]
    assert left["stored_credits"] == [r for r in rows(tables["stored_credits"]) if r[:2] != (kind, 1) and (kind != "person" or r[2] != 1)]
