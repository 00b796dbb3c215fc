"""Table maintenance: partial upserts, stamps, de-duplication and cascading deletes.

Stored tables are immutable Parquet, so every operation maps (stored table,
changes) to a new table that the caller writes as a new version.

A *patch* is a row of key columns and value columns plus ``_set``, the names of
the columns it supplies, and ``_seq``, its write order.  A column left out of
a patch keeps its stored value, while a supplied NULL overwrites it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.dates import ts_literal
from reelgraph.settings import RunSettings

SET = "_set"
SEQ = "_seq"
AUDIT_COLUMNS = ("tim_updated", "deleted", "dat_creat", "id_creator", "id_owner", "id_user_updated")
STAGES = ("credits", "keywords", "wikidata", "wikipedia", "images", "videos")


def patches(df: DataFrame, keys: Sequence[str], always: Sequence[str] = (),
            when_supplied: dict[str, Column] | None = None, seq: Column | str = "seq") -> DataFrame:
    """Build patches from a projection.

    ``always`` columns are supplied by every row; each column of
    ``when_supplied`` is supplied only where its condition holds.
    """
    when_supplied = when_supplied or {}
    names = [F.when(F.lit(True), F.lit(c)) for c in always] + [F.when(cond, F.lit(c)) for c, cond in when_supplied.items()]
    supplied = F.filter(F.array(*names), lambda x: x.isNotNull()) if names else F.array().cast("array<string>")
    seq_col = F.col(seq) if isinstance(seq, str) else seq
    return df.select(*keys, *always, *when_supplied.keys(), supplied.alias(SET), seq_col.alias(SEQ))


def value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys and c not in (SET, SEQ)]


def collapse_patches(patch_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Net effect of successive patches per key: per column, the last supplied value wins.

    Aggregates partially before the shuffle, so a hot key costs one row per map
    task.  The result is one patch per key whose ``_set`` is the union.
    """
    cols = value_columns(patch_rows, keys)
    aggs = [F.max_by(F.col(c), F.when(F.array_contains(F.col(SET), c), F.col(SEQ))).alias(c) for c in cols]
    aggs += [F.array_distinct(F.flatten(F.collect_set(F.col(SET)))).alias(SET), F.max(SEQ).alias(SEQ)]
    return patch_rows.groupBy(*keys).agg(*aggs)


def _supplied(c: str) -> Column:
    return F.coalesce(F.array_contains(F.col(SET), c), F.lit(False))


def upsert(target: DataFrame, patch_rows: DataFrame, keys: Sequence[str], insert: bool = True,
           audit: RunSettings | None = None, collapsed: bool = False) -> DataFrame:
    """Apply patches: unmatched keys are inserted, matches get only their supplied columns.

    Every stored row matching a key is updated.  With ``audit`` every written
    row gets ``tim_updated``, and inserted rows get the audit defaults, unless
    the patch supplies them.  The stored table is joined to the (usually much
    smaller) patch set, which Spark may broadcast; inserts are found with an
    anti join against the stored keys only.
    """
    keys = list(keys)
    net = patch_rows if collapsed else collapse_patches(patch_rows, keys)
    cols = value_columns(net, keys)
    out_columns = list(target.columns) + [c for c in cols if c not in target.columns]
    if audit is not None:
        out_columns += [c for c in AUDIT_COLUMNS if c not in out_columns]
    types = {f.name: f.dataType for f in target.schema.fields}
    types.update({f.name: f.dataType for f in net.schema.fields if f.name not in types})
    new = net.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols], F.col(SET), F.lit(True).alias("_hit"))
    joined = target.join(new, keys, "left")

    def updated(c: str) -> Column:
        old = F.col(c) if c in target.columns else F.lit(None)
        if c in cols:
            value = F.when(_supplied(c), F.col(f"_new_{c}")).otherwise(old)
        else:
            value = old
        if audit is not None and c == "tim_updated":
            value = F.when(F.col("_hit") & ~_supplied(c), ts_literal(audit.as_of)).otherwise(value)
        return value.cast(types[c]).alias(c) if c in types else value.alias(c)

    result = joined.select(*[updated(c) for c in out_columns])
    if not insert:
        return result

    fresh = net.join(target.select(*keys).distinct(), keys, "left_anti")
    defaults: dict[str, Column] = {}
    if audit is not None:
        defaults = {
            "tim_updated": ts_literal(audit.as_of),
            "deleted": F.lit(0),
            "dat_creat": F.lit(audit.as_of.date().isoformat()).cast("date"),
            "id_creator": F.lit(audit.user),
            "id_owner": F.lit(audit.user),
            "id_user_updated": F.lit(audit.user),
        }

    def inserted(c: str) -> Column:
        if c in keys:
            value = F.col(c)
        elif c in cols:
            value = F.when(_supplied(c), F.col(c)).otherwise(defaults.get(c, F.lit(None)))
        else:
            value = defaults.get(c, F.lit(None))
        return value.cast(types[c]).alias(c) if c in types else value.alias(c)

    return result.unionByName(fresh.select(*[inserted(c) for c in out_columns]))


def mark_completed(entities: DataFrame, ids: DataFrame, key: str, stage: str, as_of: _dt.datetime,
                   id_column: str | None = None) -> DataFrame:
    """Set ``tim_<stage>_completed`` on the listed entities; never inserts.

    Only the credits stage also sets ``tim_updated``.
    """
    return mark_stages(entities, {stage: ids.select(F.col(id_column or key).alias(key))}, key, as_of)


def mark_stages(entities: DataFrame, ids_by_stage: dict[str, DataFrame], key: str,
                as_of: _dt.datetime) -> DataFrame:
    """Stamp several stages in one join: each stage's listed entities get ``tim_<stage>_completed``.

    The id lists are unioned and reduced to one row per id with a flag per
    stage (a partial aggregation, so an id listed millions of times costs one
    row per map task), then joined to the entity table once.  Never inserts;
    the credits stage also sets ``tim_updated``.
    """
    for stage in ids_by_stage:
        if stage not in STAGES:
            raise ValueError(f"unknown stage {stage!r}")
    parts = [ids.select(F.col(key), F.lit(stage).alias("_stage")) for stage, ids in ids_by_stage.items()]
    listed = parts[0]
    for part in parts[1:]:
        listed = listed.unionByName(part)
    hits = listed.groupBy(key).agg(*[F.max(F.when(F.col("_stage") == stage, F.lit(True))).alias(f"_hit_{stage}")
                                    for stage in ids_by_stage])
    joined = entities.join(hits, key, "left")
    stamp = ts_literal(as_of)
    hit_of = {f"tim_{stage}_completed": F.col(f"_hit_{stage}") for stage in ids_by_stage}
    if "credits" in ids_by_stage:
        hit_of["tim_updated"] = F.col("_hit_credits")
    return joined.select(*[
        F.when(hit_of[c], stamp).otherwise(F.col(c)).alias(c) if c in hit_of else F.col(c)
        for c in entities.columns
    ])


def dedup_edges(edges: DataFrame) -> DataFrame:
    """One row per (entity, property, item), keeping the smallest ``id_row``.

    Nulls compare equal as group keys; a null ``id_row`` loses to any stored one.
    A grouped ``min`` aggregates partially, so a hot triple is no hot task.
    """
    keys = ["id_wikidata", "id_property", "id_item"]
    return edges.groupBy(*keys).agg(F.min("id_row").alias("id_row")).select("id_row", *keys)


def obsolete_children(stored: DataFrame, fresh: DataFrame, scope: DataFrame, parent_keys: Sequence[str],
                      child_keys: Sequence[str]) -> DataFrame:
    """Stored children of the refreshed parents that the fresh set no longer has."""
    in_scope = stored.join(scope.select(*parent_keys).distinct(), list(parent_keys), "left_semi")
    keys = list(parent_keys) + list(child_keys)
    return in_scope.join(fresh.select(*keys), keys, "left_anti")


def drop_obsolete(stored: DataFrame, fresh: DataFrame, scope: DataFrame, parent_keys: Sequence[str],
                  child_keys: Sequence[str]) -> DataFrame:
    """Stored children minus those obsolete for the refreshed parents."""
    keys = list(parent_keys) + list(child_keys)
    gone = obsolete_children(stored, fresh, scope, parent_keys, child_keys).select(*keys)
    return stored.join(gone, keys, "left_anti") if keys else stored


def replace_children(stored: DataFrame, fresh: DataFrame, scope: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
    """Children of the parents in ``scope`` become exactly ``fresh``; other parents keep theirs.

    This is the pruning policy: a refreshed parent's stored children missing
    from the fresh set are dropped (all of them when the fresh set is empty).
    """
    parents = scope.select(*parent_keys).distinct()
    return stored.join(parents, list(parent_keys), "left_anti").unionByName(fresh, allowMissingColumns=True)


def accumulate_children(stored: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fresh children are upserted on ``keys`` and nothing is pruned."""
    return stored.join(fresh.select(*keys), list(keys), "left_anti").unionByName(fresh, allowMissingColumns=True)


def sync_children(stored: DataFrame, fresh: DataFrame, scope: DataFrame, parent_keys: Sequence[str],
                  child_keys: Sequence[str], policy: str) -> DataFrame:
    """Reconcile a stored child set with the fresh children of the refreshed parents.

    ``policy`` is ``replace`` (prune against the fresh set, an empty set deletes
    all), ``replace_nonempty`` (prune only parents whose fresh set has rows; an
    empty set keeps the stored rows) or ``accumulate`` (upsert, never prune).
    """
    keys = list(parent_keys) + list(child_keys)
    if policy == "accumulate":
        return accumulate_children(stored, fresh, keys)
    if policy == "replace_nonempty":
        scope = scope.join(fresh.select(*parent_keys).distinct(), list(parent_keys), "left_semi")
    elif policy != "replace":
        raise ValueError(f"unknown policy {policy!r}")
    return replace_children(stored, fresh, scope, parent_keys)


def cascade_delete(tables: dict[str, DataFrame], dependants: dict[str, str], ids: DataFrame,
                   id_column: str = "id") -> dict[str, DataFrame]:
    """Remove the given ids from each table, matching on that table's owner column."""
    out = dict(tables)
    for name, column in dependants.items():
        if name in tables:
            gone = ids.select(F.col(id_column).alias(column)).distinct()
            out[name] = tables[name].join(gone, column, "left_anti")
    return out
