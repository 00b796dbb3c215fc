"""Run settings shared by the catalogue jobs."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

# The catalogue snapshot the bundled tables describe was taken at this time;
# jobs use it as "now" unless the session names another one.
SNAPSHOT_AS_OF = _dt.datetime(2024, 2, 1, 12, 0, 0)
# Wall-clock zone of every stored timestamp.
CATALOGUE_ZONE = "Europe/Paris"
# User id written into the audit columns of rows the jobs insert or update.
DEFAULT_USER = 1


@dataclass(frozen=True)
class RunSettings:
    """The clock and zone one job run works with."""

    as_of: _dt.datetime = SNAPSHOT_AS_OF
    zone: str = CATALOGUE_ZONE
    user: int = DEFAULT_USER

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RunSettings":
        """Settings from ``reelgraph.asOf`` / ``reelgraph.zone`` in the session conf."""
        as_of = spark.conf.get("reelgraph.asOf", None)
        zone = spark.conf.get("reelgraph.zone", None)
        return cls(
            as_of=_dt.datetime.fromisoformat(as_of) if as_of else SNAPSHOT_AS_OF,
            zone=zone or CATALOGUE_ZONE,
        )
