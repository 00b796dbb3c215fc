"""How much the jobs of many joins let Spark broadcast."""

import pytest
from pyspark.sql import functions as F

from reelgraph import session
from reelgraph.plans import queries as Q
from reelgraph.sources import sinks


@pytest.mark.parametrize("setting, expected", [("10485760b", 10 << 20), ("256k", 256 << 10), ("1G", 1 << 30), ("20mb", 20 << 20), ("-1", -1)])
def test_size_settings(setting, expected):
    assert session.byte_count(setting) == expected


def test_a_job_of_many_joins_broadcasts_small_tables_only(spark):
    before = spark.conf.get(session.BROADCAST_CONF)

    def joins(rows):
        def job(spark, root):
            joined = spark.range(500_000).join(spark.range(rows).withColumn("n", F.lit(1)), "id")
            joined.collect()
            return spark.createDataFrame([(joined._jdf.queryExecution().executedPlan().toString(),)], "plan string")

        return job

    # Two columns of 300,000 rows take about 4 MB: under Spark's limit, over that of a long job.
    assert "BroadcastHashJoin" in joins(300_000)(spark, "").first()[0]
    assert "BroadcastHashJoin" not in session.small_broadcasts(joins(300_000))(spark, "").first()[0]
    assert "BroadcastHashJoin" in session.small_broadcasts(joins(1000))(spark, "").first()[0]
    assert spark.conf.get(session.BROADCAST_CONF) == before


def test_the_full_refresh_writes_nothing_with_large_broadcasts(spark, data_dir, monkeypatch):
    write, limits = sinks.write_table, set()

    def noted(df, *more, **named):
        limits.add(session.byte_count(df.sparkSession.conf.get(session.BROADCAST_CONF)))
        return write(df, *more, **named)

    monkeypatch.setattr(sinks, "write_table", noted)
    report = Q.catalogue_refresh_run(spark, str(data_dir / "sf0.001"))
    assert limits == {session.SMALL_BYTES}
    assert "BroadcastHashJoin" not in report._jdf.queryExecution().executedPlan().toString()
