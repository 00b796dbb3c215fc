"""Plan checks: built-in expressions only, no Cartesian products, pushed-down scans."""

import pytest

from reelgraph.plans import queries as Q

CHECKED = ["movies_due_for_claims", "extract_movie_claims", "title_links", "media_images", "route_landing",
           "resolve_item_labels", "collect_movie_aliases", "known_graph_ids", "title_credits", "sync_title_keywords"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_udfs_or_cartesian_products(spark, data_dir, name):
    plan = _plan(getattr(Q, name)(spark, str(data_dir / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan uses {bad}"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(Q.movies_due_for_claims(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(id_wikidata), StringStartsWith(id_wikidata,Q)" in plan
    assert "ReadSchema: struct<id_movie:bigint,id_imdb:string,id_wikidata:string,tim_wikidata_completed:timestamp_ntz>" in plan


def test_landing_kind_filter_is_pushed(spark, data_dir):
    plan = _plan(Q.media_images(spark, str(data_dir / "sf0.001")))
    assert "EqualTo(resource,images)" in plan
