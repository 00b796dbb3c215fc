"""Builders of small input tables for the tests."""

import datetime
import json

LANDING_DDL = ("kind string, resource string, id bigint, lang string, page int, seq bigint, "
               "fetched_at timestamp_ntz, body string")
T0 = datetime.datetime(2023, 6, 1)


def landing(spark, deliveries):
    """Deliveries as (kind, resource, id, body[, lang[, page]]); seq follows list order."""
    out = []
    for seq, d in enumerate(deliveries, start=1):
        kind, resource, id_, body = d[:4]
        lang = d[4] if len(d) > 4 else None
        page = d[5] if len(d) > 5 else None
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        out.append((kind, resource, id_, lang, page, seq, T0 + datetime.timedelta(minutes=seq), text))
    return spark.createDataFrame(out, LANDING_DDL)


def triples(spark, facts):
    return spark.createDataFrame([tuple(f) + (None,) * (4 - len(f)) for f in facts], "s string, p string, o string, lang string")


E = "http://kg.example/entity/"


def rows(df, *cols):
    """Rows of a DataFrame as sorted tuples (nulls first)."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is not None, x) for x in t))
