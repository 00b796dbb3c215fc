"""The routing stream resumes after a stop and ends equal to the batch job."""

import shutil

from pyspark.sql import functions as F

from helpers import rows
from reelgraph.sources import landing as L
from reelgraph.streaming.landing import run_routing


def test_routing_stream_resumes_without_loss_or_repeats(spark, data_dir, tmp_path):
    source = tmp_path / "landing"
    staged = tmp_path / "staged"
    full = spark.read.parquet(str(data_dir / "sf0.001" / "landing.parquet"))
    # Repeat some deliveries in a later part, as late copies arrive in practice.
    parts = [full.where(F.col("seq") % 3 == i) for i in range(3)] + [full.where(F.col("seq") % 10 == 0)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(staged / f"part{i}"))
    source.mkdir()

    def land(i):
        f = next((staged / f"part{i}").glob("*.parquet"))
        shutil.copy(f, source / f"part{i}.parquet")

    out, quarantine, checkpoint = str(tmp_path / "out"), str(tmp_path / "q"), str(tmp_path / "ck")
    land(0)
    first = run_routing(spark, str(source), out, quarantine, checkpoint).count()
    for i in (1, 2, 3):
        land(i)
    final = run_routing(spark, str(source), out, quarantine, checkpoint, max_files_per_trigger=1)
    assert 0 < first < final.count()
    batch = L.route_landing(full)
    cols = ["seq", "outcome", "status_code"]
    assert rows(final.select(*cols)) == rows(batch.select(*cols))
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() == batch.where("outcome != 'accepted'").count()


def test_catalogue_stream_matches_the_batch_ingest_in_any_order_of_arrival(spark, data_dir, tmp_path):
    import datetime

    from reelgraph.plans import ingest
    from reelgraph.settings import RunSettings
    from reelgraph.sources.catalog import Catalogue
    from reelgraph.streaming.catalogue import run_catalogue_stream

    cat = Catalogue(spark, str(data_dir / "sf0.001"))
    full = cat.landing
    middle = full.agg(F.percentile_approx("seq", 0.5)).first()[0]
    # The newer half lands first; the rest follows, with copies of deliveries seen before.
    parts = [full.where(F.col("seq") > middle), full.where((F.col("seq") <= middle) & (F.col("seq") % 2 == 0)),
             full.where((F.col("seq") <= middle) & (F.col("seq") % 2 == 1)).unionByName(full.where(F.col("seq") % 9 == 0))]
    staged, source = tmp_path / "staged", tmp_path / "landing"
    source.mkdir()

    def land(i):
        parts[i].coalesce(1).write.parquet(str(staged / f"part{i}"))
        shutil.copy(next((staged / f"part{i}").glob("*.parquet")), source / f"part{i}.parquet")

    settings = RunSettings(as_of=datetime.datetime(2024, 2, 1, 12))
    stored = {n: cat.table(n) for n in ("movies", "series", "people")}
    places = str(source), str(tmp_path / "log"), str(tmp_path / "checkpoint")
    land(0)
    run_catalogue_stream(spark, *places, stored, settings)
    land(1)
    land(2)
    tables = run_catalogue_stream(spark, *places, stored, settings, max_files_per_trigger=1)

    at_once = ingest.ingest_dimensions(full, settings) | ingest.ingest_list_headers(full, settings)
    for kind in ("movie", "series"):
        at_once |= ingest.ingest_titles(dict(stored), full, kind, settings)
    at_once |= ingest.ingest_people(dict(stored), full, settings)
    for name in ("movies", "series", "people", "companies", "networks", "collections", "keywords", "lists", "movie_translations",
                 "series_translations", "collection_translations"):
        assert rows(tables[name].select(*at_once[name].columns)) == rows(at_once[name]), name
    genres = tables["children"].where("relation = 'genre' and kind = 'movie'").select("id_owner", "child", "display_order")
    assert rows(genres) == rows(at_once["movie_genres"].select("id_movie", "child", "display_order"))
