"""Child sets reconciled against stored tables.

Applying the older half of the deliveries, storing the result and then
applying the newer half against it must give the same child tables as
applying every delivery at once.  This checks each reconciliation policy
(replace, accumulate, prune by path, replace per language) against stored
rows rather than from an empty start.
"""

import pytest
from pyspark.sql import functions as F

from helpers import rows
from reelgraph.plans import ingest


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def halves(request, spark, data_dir):
    landing = spark.read.parquet(str(data_dir / request.param / "landing.parquet"))
    middle = landing.agg(F.percentile_approx("seq", 0.5)).first()[0]
    return landing, landing.where(F.col("seq") <= middle), landing.where(F.col("seq") > middle)


def _frozen(spark, df):
    """A stored copy, so the second half reads rows rather than the first half's plan."""
    return spark.createDataFrame(df.collect(), df.schema)


def test_links_from_stored_equal_links_at_once(spark, halves):
    everything, older, newer = halves
    at_once = ingest.sync_title_links(everything)
    stored = {rel: _frozen(spark, df) for rel, df in ingest.sync_title_links(older).items()}
    later = ingest.sync_title_links(newer, stored)
    for rel in at_once:
        assert rows(later[rel]) == rows(at_once[rel]), rel


def test_keywords_from_stored_equal_keywords_at_once(spark, halves):
    everything, older, newer = halves
    stored = _frozen(spark, ingest.sync_title_keywords(older))
    assert rows(ingest.sync_title_keywords(newer, stored)) == rows(ingest.sync_title_keywords(everything))


def test_images_from_stored_equal_images_at_once(spark, halves):
    everything, older, newer = halves
    stored = _frozen(spark, ingest.sync_media_images(older))
    assert rows(ingest.sync_media_images(newer, stored)) == rows(ingest.sync_media_images(everything))


def test_videos_from_stored_equal_videos_at_once(spark, halves):
    everything, older, newer = halves
    zone = "Europe/Paris"
    stored = _frozen(spark, ingest.sync_title_videos(older, zone))
    assert rows(ingest.sync_title_videos(newer, zone, stored)) == rows(ingest.sync_title_videos(everything, zone))


def test_credits_of_titles_from_stored_equal_credits_at_once(spark, halves):
    # Person documents prune by their own scope after the titles of the same
    # batch, so only title documents are compared across batch boundaries.
    everything, older, newer = halves
    titles = F.col("kind").isin("movie", "series")
    stored = _frozen(spark, ingest.sync_credits(older.where(titles)))
    assert rows(ingest.sync_credits(newer.where(titles), stored)) == rows(ingest.sync_credits(everything.where(titles)))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_decoding_once_changes_no_table(spark, data_dir, folder):
    import datetime

    from reelgraph.settings import RunSettings
    from reelgraph.sources import landing as L
    from reelgraph.sources.catalog import Catalogue

    cat = Catalogue(spark, str(data_dir / folder))
    settings = RunSettings(as_of=datetime.datetime(2024, 2, 1, 12))

    def run():
        out = {}
        for kind in ("movie", "series"):
            out.update(ingest.ingest_titles({ingest.ENTITY_TABLES[kind][0]: cat.table(ingest.ENTITY_TABLES[kind][0])},
                                            cat.landing, kind, settings))
        out.update({f"person_{n}": df for n, df in ingest.ingest_people({"people": cat.people}, cat.landing, settings).items()})
        out.update(ingest.ingest_lists(cat.landing, settings))
        out.update(ingest.ingest_dimension(cat.landing, "company", settings))
        return {n: rows(df) for n, df in out.items()}

    direct = run()
    with L.decoded_once(spark):
        staged = run()
    assert staged.keys() == direct.keys()
    for name in direct:
        assert staged[name] == direct[name], name


def test_list_members_from_stored_replace_only_listed_lists(spark, halves):
    everything, older, newer = halves
    stored = _frozen(spark, ingest.list_members(older))
    fresh = ingest.list_members(newer)
    merged = ingest.list_members(newer, stored)
    replaced = {r.id_list for r in fresh.select("id_list").distinct().collect()}
    kept = [t for t in rows(stored) if t[0] not in replaced]
    assert rows(merged) == sorted(kept + rows(fresh), key=lambda t: tuple((x is not None, x) for x in t))
