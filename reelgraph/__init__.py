"""reelgraph: a PySpark engine that maintains a film and television catalogue.

The catalogue is fed by two sources: landed REST documents (titles, people,
companies, networks, collections, keywords, lists) and a table of knowledge
graph facts.  Every job is a function from DataFrames to DataFrames, built from
Spark's built-in expressions so that Catalyst can prune, push down and
partition the work.

Sub-packages:

* ``functions``  - column expressions (ids, text, dates, pipe lists, flags).
* ``sources``    - table scans, landed document routing and decoding, sinks.
* ``operators``  - work queues, graph joins, entity projections, child sets,
  table maintenance (upserts, de-duplication, cascades).
* ``plans``      - end-to-end jobs and the named catalogue queries.
* ``streaming``  - incremental versions of the landing jobs.
"""

__version__ = "0.1.0"
