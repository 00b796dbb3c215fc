"""Landed REST deliveries: routing, acceptance, latest documents and decoding.

One row of ``landing`` is one delivered response; rows sharing ``seq`` are
copies of one delivery.  A delivery is *accepted* when its requested id is
positive, its body is a complete JSON object and its top-level
``status_code`` is absent or at most 1.  Everything else is routed aside with a
reason instead of being applied.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.sources import schemas

ACCEPTED = "accepted"
BAD_ID = "bad_id"
MALFORMED = "malformed"
GONE = "gone"
ERROR = "error"
# Status code of an error document saying the resource no longer exists.
GONE_STATUS = 34
# Largest status code that still counts as success.
MAX_OK_STATUS = 1

LANDING_KEYS = ["kind", "resource", "id", "lang", "page", "seq"]


def body_keys(body: Column | str = "body") -> Column:
    """Top-level keys of a JSON object body; null when the body is not one whole object.

    ``json_object_keys`` stops after the first object.  As the only element of
    an array, a body with anything else behind that object can't be read.
    """
    text = F.col(body) if isinstance(body, str) else body
    ended = F.endswith(F.rtrim(text, F.lit(" \t\r\n")), F.lit("}"))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(ended & alone, F.json_object_keys(text))


def classify(id_col: Column | str = "id", body: Column | str = "body") -> Column:
    """``struct(outcome, status_code, keys)`` of a delivery, parsing the body's keys once.

    outcome, first match wins: bad_id, malformed (not a whole JSON object),
    gone (status 34), error (status above 1), else accepted.  status_code is
    the integer top-level status, null when absent or unreadable; it is read
    only for bodies that have the key, which are small error documents.  keys
    are those of :func:`body_keys`.
    """
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    raw = F.get_json_object(body, "$.status_code").try_cast("int")

    def decide(keys: Column) -> Column:
        status = F.when(F.array_contains(keys, "status_code"), raw)
        result = (F.when(id_col <= 0, F.lit(BAD_ID))
                  .when(keys.isNull(), F.lit(MALFORMED))
                  .when(status == GONE_STATUS, F.lit(GONE))
                  .when(status > MAX_OK_STATUS, F.lit(ERROR))
                  .otherwise(F.lit(ACCEPTED)))
        return F.struct(result.alias("outcome"), status.alias("status_code"), keys.alias("keys"))

    return F.element_at(F.transform(F.array(body_keys(body)), decide), 1)


def status_code(body: Column | str = "body") -> Column:
    """The integer top-level ``status_code``, null when absent or unreadable."""
    return classify(F.lit(1), body)["status_code"]


def outcome(id_col: Column | str = "id", body: Column | str = "body") -> Column:
    """First matching reason: bad_id, malformed, gone, error, else accepted."""
    return classify(id_col, body)["outcome"]


def is_accepted(id_col: Column | str = "id", body: Column | str = "body") -> Column:
    """True for an accepted delivery, by the same rule that routes it."""
    return outcome(id_col, body) == ACCEPTED


def restrict(landing: DataFrame, kinds: Iterable[str] | str | None = None,
             resources: Iterable[str] | str | None = None) -> DataFrame:
    """Filter on kind and resource; both are pushed to the Parquet scan."""
    if isinstance(kinds, str):
        kinds = [kinds]
    if isinstance(resources, str):
        resources = [resources]
    if kinds is not None:
        landing = landing.where(F.col("kind").isin(list(kinds)))
    if resources is not None:
        landing = landing.where(F.col("resource").isin(list(resources)))
    return landing


def deliveries(landing: DataFrame) -> DataFrame:
    """One row per delivery: copies sharing ``seq`` collapse to one."""
    return landing.dropDuplicates(["seq"])


def route_landing(landing: DataFrame) -> DataFrame:
    """Every delivery, once, tagged with ``outcome`` and ``status_code``.

    Bodies are reduced to their outcome first; copies then fold in a
    ``distinct`` over small rows.
    """
    tagged = landing.select("seq", "kind", "resource", "id", "lang", "page", classify().alias("_c"))
    return tagged.select("seq", "kind", "resource", "id", "lang", "page", "_c.outcome", "_c.status_code").distinct()


def _accepted(landing: DataFrame, kinds=None, resources=None, dedupe: bool = False) -> DataFrame:
    df = restrict(landing, kinds, resources)
    if dedupe:
        df = deliveries(df)
    return df.where(is_accepted()).withColumn("_keys", body_keys())


def accepted(landing: DataFrame, kinds=None, resources=None, dedupe: bool = False) -> DataFrame:
    """Accepted deliveries of the given kinds and resources.

    Adds ``_keys``, the body's top-level keys, so that an absent key can be
    told apart from an explicit null (pruned when unused).  Copies of one
    delivery are kept unless ``dedupe``: callers fold them after reducing
    bodies to small rows (a ``distinct`` on per-delivery output, or a fold by
    key), so the bodies themselves never go through a shuffle.  Inside
    :func:`decoded_once`, deliveries already decoded for the same kinds and
    resource are read back instead of being parsed again (without ``body``).
    """
    if isinstance(resources, str):
        staged = _staged(landing, kinds, resources, dedupe)
        if staged is not None:
            return staged.drop("doc")
    return _accepted(landing, kinds, resources, dedupe)


def decode(df: DataFrame, schema: str, column: str = "doc") -> DataFrame:
    """Parse ``body`` against a document schema into a struct column."""
    return df.withColumn(column, F.from_json("body", schema))


def accepted_documents(landing: DataFrame, kind, resource: str, dedupe: bool = False) -> DataFrame:
    """Accepted deliveries of one kind (or several sharing a schema) and resource, decoded.

    Inside :func:`decoded_once` the documents are staged once per distinct
    deliveries, resource and family of kinds sharing a schema, and every
    later call reads the staged table filtered to its kinds.
    """
    staged = _staged(landing, kind, resource, dedupe)
    if staged is not None:
        return staged
    return decode(_accepted(landing, kind, resource, dedupe), schemas.schema_for(kind, resource))


# Open decode scopes, innermost last: each holds its staging folder and the
# staged decodings as (landing, DataFrame reading the staged table).
_SCOPES: list[dict] = []

TITLE_KINDS = ("movie", "series")


def family_column(kinds, resource: str) -> str:
    """Staged column holding the documents of ``kinds`` and ``resource``.

    Resources other than details share one schema across kinds; movie and
    series details share the title schema; other details have their own.
    """
    if resource != "details":
        return f"_doc_{resource}"
    wanted = {kinds} if isinstance(kinds, str) else set(kinds)
    if wanted <= set(TITLE_KINDS):
        return "_doc_details_title"
    if len(wanted) != 1:
        raise ValueError(f"no shared details schema for {sorted(wanted)}")
    return f"_doc_details_{wanted.pop()}"


def document_families() -> list[tuple[str, Column, str]]:
    """Column name, condition and schema of each family of documents that share a schema."""
    details = F.col("resource") == "details"
    out = [("_doc_details_title", details & F.col("kind").isin(list(TITLE_KINDS)), schemas.TITLE_DETAILS)]
    out += [(f"_doc_details_{k}", details & (F.col("kind") == k), ddl)
            for k, ddl in schemas.DETAILS_BY_KIND.items() if k not in TITLE_KINDS]
    out += [(f"_doc_{r}", F.col("resource") == r, ddl) for r, ddl in schemas.BY_RESOURCE.items()]
    return out


def of_kinds(landing: DataFrame, kinds: Iterable[str] | str) -> DataFrame:
    """Deliveries of some kinds.

    Inside a decode scope whose deliveries are already staged, documents of
    this view are read from that staging, so filtering by kind never causes a
    second scan of the bodies.
    """
    view = restrict(landing, kinds)
    if _SCOPES:
        _SCOPES[-1]["views"].append((view, landing, kinds))
    return view


def _stage(scope: dict, landing: DataFrame) -> DataFrame:
    """Decode all accepted deliveries of ``landing`` in one scan and write them to the scope's folder."""
    from reelgraph.sources import sinks
    base = [c for c in landing.columns if c != "body"]
    docs = _accepted(landing).select(
        *base, "_keys", *[F.when(hit, F.from_json("body", ddl)).alias(name) for name, hit, ddl in document_families()])
    staged = sinks.write_and_read(docs, "decoded_landing", scope["root"])
    scope["staged"].append((landing, staged))
    return staged


def _lookup(scope: dict, landing: DataFrame) -> DataFrame | None:
    return next((df for seen, df in scope["staged"] if landing.sameSemantics(seen)), None)


def _staged(landing: DataFrame, kinds, resource: str, dedupe: bool) -> DataFrame | None:
    """Accepted documents of ``kinds`` and ``resource`` read from the scope's staged decoding.

    The first request for some deliveries decodes all of them in one scan:
    each accepted delivery's body is parsed once, against its family's schema,
    into that family's column.  A kind view (:func:`of_kinds`) of deliveries
    already staged reads their staging.  Copies of a delivery are folded
    afterwards on the small typed rows when ``dedupe`` asks for it.
    """
    if not _SCOPES or landing.isStreaming:
        return None
    scope = _SCOPES[-1]
    staged = _lookup(scope, landing)
    if staged is None:
        for view, source, view_kinds in scope["views"]:
            parent = _lookup(scope, source) if landing.sameSemantics(view) else None
            if parent is not None:
                staged = restrict(parent, view_kinds)
                break
    if staged is None:
        staged = _stage(scope, landing)
    out = restrict(staged, kinds, resource)
    if dedupe:
        out = deliveries(out)
    base = [c for c in landing.columns if c != "body"]
    return out.select(*base, "_keys", F.col(family_column(kinds, resource)).alias("doc"))


@contextmanager
def decoded_once(spark: SparkSession, landing: DataFrame | None = None):
    """Decode each landed document set at most once within the block.

    JSON parsing is the main cost of the landing jobs, and one ingest derives
    many tables from the same documents (entity rows, stamps, links, credits).
    Inside the block, the first request for the accepted documents of some
    deliveries, kinds and resource is decoded and written once (typed fields
    only, no bodies) to a staging folder under the output root; later requests
    read that table.  Given ``landing``, its deliveries are staged on entry,
    and every kind view of them (:func:`of_kinds`) reads that one staging.
    Tables derived from the staged documents must be written before the block
    ends: the staging folder is removed on exit.
    """
    from reelgraph.sources import sinks
    root = f"{sinks.output_root(spark)}/_decoded-{uuid.uuid4().hex[:12]}"
    scope = {"root": root, "staged": [], "views": []}
    _SCOPES.append(scope)
    try:
        if landing is not None:
            _stage(scope, landing)
        yield
    finally:
        _SCOPES.pop()
        sinks.remove_folder(spark, root)


@contextmanager
def already_decoded(documents: DataFrame):
    """Give the jobs that take landed deliveries accepted ``documents`` decoded earlier, one column for each family."""
    landing = documents.select(*LANDING_KEYS)
    _SCOPES.append({"root": None, "staged": [(landing, documents)], "views": []})
    try:
        yield landing
    finally:
        _SCOPES.pop()


def present(key: str, keys: Column | str = "_keys") -> Column:
    """True when the document has the top-level key, even with a null value."""
    return F.array_contains(F.col(keys) if isinstance(keys, str) else keys, key)


def value_or_empty(key: str, doc: str = "doc") -> Column:
    """The key's value; '' when the key is absent; null when it is an explicit null."""
    return F.when(present(key), F.col(f"{doc}.{key}")).otherwise(F.lit(""))


def latest_accepted_documents(landing: DataFrame) -> DataFrame:
    """Per (kind, resource, id, lang, page) the accepted delivery that arrived last.

    Arrival order is ``seq``; ``fetched_at`` is ignored so late rows never win.
    ``max_by`` aggregates partially before the shuffle, so a hot id costs one
    row per map task, not one row per delivery.
    """
    grouped = (
        landing.where(is_accepted())
        .groupBy("kind", "resource", "id", "lang", "page")
        .agg(F.max_by(F.struct("seq", "fetched_at", "body"), F.col("seq")).alias("_last"))
    )
    return grouped.select("kind", "resource", "id", "lang", "page", "_last.seq", "_last.fetched_at", "_last.body")


def find_gone(landing: DataFrame, kinds=None) -> DataFrame:
    """Ids whose latest details delivery (by ``seq``) says the resource is gone.

    Each delivery is reduced to a small flag before the shuffle, so no body
    moves.  Only bodies containing the text ``"status_code"`` can carry the
    key, so only those are parsed; ordinary documents are byte-scanned.
    """
    df = restrict(landing, kinds, "details").where(F.col("id") > 0)
    gone = F.when(F.instr(F.col("body"), '"status_code"') > 0, outcome(F.col("id"), F.col("body")) == GONE)
    flags = df.select("kind", "id", "seq", F.coalesce(gone, F.lit(False)).alias("_gone"))
    last = flags.groupBy("kind", "id").agg(F.max_by(F.col("_gone"), F.col("seq")).alias("_gone"))
    return last.where(F.col("_gone")).select("kind", "id")
