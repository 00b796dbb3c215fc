"""Typed documents and entity rows, worked out by hand.

All documents here are made up for the tests.
"""

import datetime
import json

from helpers import landing

from reelgraph.operators import entities, maintenance
from reelgraph.plans import queries as Q
from reelgraph.sources import landing as L


def test_decoded_deliveries(spark, tmp_path):
    deliveries = landing(spark, [
        ("movie", "details", 5, {"title": "One", "runtime": "90", "unknown": 1, "tagline": None}),
        ("movie", "images", 5, {"posters": [{"file_path": "/a", "width": 3}]}),
        ("person", "details", 6, '{"name": "Cut o'),
    ])
    deliveries.unionByName(deliveries.where("seq = 1")).write.parquet(str(tmp_path / "landing.parquet"))
    found = {r.seq: r for r in Q.decode_landing(spark, str(tmp_path)).collect()}
    assert len(found) == Q.decode_landing(spark, str(tmp_path)).count() == 3
    assert sorted(found[1].present_keys) == ["runtime", "tagline", "title", "unknown"] and not found[1].corrupt
    assert json.loads(found[1].document)["title"] == "One" and "unknown" not in json.loads(found[1].document)
    assert json.loads(found[2].document) == {"posters": [{"file_path": "/a", "width": 3}]}
    assert (found[3].corrupt, found[3].present_keys, found[3].document) == (True, None, None)


def row(spark, kind, project, key, *documents):
    docs = L.accepted_documents(landing(spark, [(kind, "details", 5, d) for d in documents]), kind, "details")
    return maintenance.collapse_patches(project(docs), [key]).first()


def values(found, names):
    return {n: found[n] for n in names}


def test_movie_values(spark):
    expected = {"id_movie": 5, "id_imdb": "tt1", "id_wikidata": "Q7", "title": "B" * 250, "original_title": "", "overview": None,
                "dat_release": datetime.date(2020, 2, 29), "release_year": 2020, "release_month": 2, "release_day": 29, "budget": 12,
                "revenue": 0, "runtime": 30, "genres": "|Drama|Documentary|", "countries": "|FR|", "spoken_languages": "", "adult": 1, "video": 0,
                "is_documentary": 1, "is_movie": 0, "id_collection": 9, "vote_average": 7.5, "vote_count": 0}
    # The later document has no real date, so the earlier one's stays.
    found = row(spark, "movie", entities.normalize_movies, "id_movie", {"title": "A", "release_date": "2020-02-29"}, {
        "title": "B" * 300, "imdb_id": "tt1", "external_ids": {"wikidata_id": "Q7"}, "overview": None, "release_date": "2021-02-30", "budget": 12,
        "runtime": 30, "genres": [{"id": 1, "name": "Drama"}, {"id": 99, "name": "Documentary"}], "production_countries": [{"iso_3166_1": "FR"}],
        "adult": True, "belongs_to_collection": {"id": 9}, "vote_average": 7.5})
    assert values(found, expected) == expected


def test_series_values(spark):
    expected = {"id_serie": 5, "id_imdb": "tt2", "id_wikidata": "", "title": "S", "original_title": "O", "dat_first_air": datetime.date(1999, 1, 2),
                "first_air_year": 1999, "first_air_month": 1, "first_air_day": 2, "dat_last_air": None, "last_air_year": None,
                "number_of_episodes": 8, "number_of_seasons": 0, "serie_type": "Scripted", "popularity": 1.5}
    found = row(spark, "series", entities.normalize_series, "id_serie", {
        "name": "S", "original_name": "O", "external_ids": {"imdb_id": "tt2", "wikidata_id": None}, "first_air_date": "1999-01-02", "last_air_date": "",
        "number_of_episodes": 8, "type": "Scripted", "popularity": 1.5})
    assert values(found, expected) == expected


def test_person_values(spark):
    expected = {"id_person": 5, "id_imdb": "", "id_wikidata": "Q8", "name": "P", "gender": 2, "birthday": datetime.date(1950, 12, 31),
                "birth_year": 1950, "birth_month": 12, "birth_day": 31, "deathday": None, "death_year": 0, "place_of_birth": "Lyon",
                "also_known_as": "|X|Y|", "known_for_department": "Acting", "popularity": 0.0}
    found = row(spark, "person", entities.normalize_people, "id_person", {
        "name": "P", "external_ids": {"wikidata_id": "Q8"}, "gender": 2, "birthday": "1950-12-31", "deathday": "1999", "place_of_birth": "  Lyon ",
        "also_known_as": ["X", "Y"], "known_for_department": "Acting"})
    assert values(found, expected) == expected


def test_bodies_are_classified_once_for_the_document_log(spark, data_dir):
    from reelgraph.sources.documents import decoded

    log = decoded(spark.read.parquet(str(data_dir / "sf0.001" / "landing.parquet")))
    assert log._jdf.queryExecution().optimizedPlan().toString().count("jsonObjectKeys") == 1
