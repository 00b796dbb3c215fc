"""What is left of child rows after documents have written and pruned them, one after another.

A document writes its children and then deletes those of its owner that it
doesn't list.  Nothing is replayed one by one: a row is what its last write
made it, and it is there unless a later document pruned it.  Both follow from
``seq`` by grouping and joining, in whatever order the documents are at hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.sources import sinks

# Deliveries are compared within pieces of 2 ** PIECE_BITS delivery numbers, so
# that an owner with any number of them is never sorted by one task.
PIECE_BITS = 20

CHILD_KEY = ["relation", "kind", "id_owner", "variant", "child"]
SCOPE = ["relation", "kind", "id_owner", "scope"]


def next_after(rows: DataFrame, marks: DataFrame, group: Sequence[str], name: str) -> DataFrame:
    """Each distinct ``group`` and ``seq`` of ``rows`` with the smallest ``seq`` beyond it that ``marks`` has for the group."""
    keys = list(group)
    both = rows.select(*keys, "seq", F.lit(True).alias("_row"), F.lit(False).alias("_mark")).unionByName(
        marks.select(*keys, "seq", F.lit(False).alias("_row"), F.lit(True).alias("_mark")))
    both = both.groupBy(*keys, "seq").agg(F.max("_row").alias("_row"), F.max("_mark").alias("_mark")).withColumn(
        "_piece", F.shiftright("seq", PIECE_BITS))
    marked = F.when(F.col("_mark"), F.col("seq"))
    later = Window.partitionBy(*keys, "_piece").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    beyond = Window.partitionBy(*keys).orderBy(F.col("_piece").desc()).rowsBetween(Window.unboundedPreceding, -1)
    pieces = both.groupBy(*keys, "_piece").agg(F.min(marked).alias("_first")).withColumn("_beyond", F.min("_first").over(beyond))
    return both.withColumn("_next", F.min(marked).over(later)).where("_row").join(
        pieces.where("_beyond is not null").drop("_first"), [*keys, "_piece"], "left").select(
        *keys, "seq", F.coalesce("_next", "_beyond").alias(name))


def surviving_children(writes: DataFrame, listings: DataFrame, prunes: DataFrame, deletions: DataFrame) -> DataFrame:
    """The child rows left after all documents, with the values of their last write.

    * ``writes``: the columns of ``CHILD_KEY``, ``scope`` (which documents of
      the owner prune the row), ``seq``, ``pos`` (the order within a document)
      and any values.
    * ``listings``: ``SCOPE``, ``child`` and ``seq`` of children that a document
      spares, besides those it writes.
    * ``prunes``: ``SCOPE`` and ``seq`` of the documents that prune.
    * ``deletions``: ``kind``, ``id`` and ``seq``; all older children of the owner go.

    A child is pruned where a document of its scope follows one that lists it
    and doesn't list it itself, so each listing is only compared with the next
    document.
    """
    listed = writes.select(*SCOPE, "child", "seq").unionByName(listings.select(*SCOPE, "child", "seq")).distinct()
    followed = listed.join(next_after(listed, prunes, SCOPE, "next_seq").where("next_seq is not null"), [*SCOPE, "seq"])
    spared = listed.withColumnRenamed("seq", "next_seq")
    pruned = followed.join(spared, [*SCOPE, "child", "next_seq"], "left_anti").groupBy(*SCOPE, "child").agg(F.max("seq").alias("_pruned"))
    values = [c for c in writes.columns if c not in CHILD_KEY]
    last = writes.groupBy(*CHILD_KEY).agg(F.max_by(F.struct(*values), F.struct("seq", "pos")).alias("_last")).select(*CHILD_KEY, "_last.*")
    gone = deletions.groupBy("kind", F.col("id").alias("id_owner")).agg(F.max("seq").alias("_gone"))
    return last.join(pruned, [*SCOPE, "child"], "left").join(gone, ["kind", "id_owner"], "left").where(
        (F.col("seq") > F.coalesce("_pruned", F.lit(-2))) & (F.col("seq") > F.coalesce("_gone", F.lit(-2)))).select(*writes.columns)


def surviving_credits(writes: DataFrame, cuts: DataFrame) -> DataFrame:
    """The credits left after title and person documents, each with the order that titles gave it.

    ``writes`` has ``kind``, ``id_credit``, ``seq``, ``pos``, ``by_title``,
    ``id_title``, ``id_person``, ``display_order`` and any values; ``cuts`` has
    the ``kind``, ``id`` and ``seq`` of all details of titles and people,
    deletions included.  Each takes away the credits of its title or person that
    it doesn't write itself.

    Person documents know no order.  A credit that one of them writes keeps the
    order it had, unless it was gone in between.
    """
    key = ["kind", "id_credit"]
    values = [c for c in writes.columns if c not in (*key, "seq")]
    last = writes.groupBy(*key).agg(F.max_by(F.struct("seq", *values), F.struct("seq", "pos")).alias("_w")).select(*key, "_w.*")
    latest = cuts.groupBy("kind", "id").agg(F.max("seq").alias("_cut"))
    of_titles = latest.select("kind", F.col("id").alias("id_title"), F.col("_cut").alias("_title_cut"))
    of_people = latest.where("kind = 'person'").select(F.col("id").alias("id_person"), F.col("_cut").alias("_person_cut"))
    left = last.join(of_titles, ["kind", "id_title"], "left").join(of_people, "id_person", "left").where(
        (F.col("seq") >= F.coalesce("_title_cut", F.lit(-2))) & (F.col("seq") >= F.coalesce("_person_cut", F.lit(-2)))).select(*writes.columns)
    left = sinks.write_and_read(left, "credits_left")

    # Only credits that a person document wrote last need their earlier writes.
    history = sinks.write_and_read(writes.join(left.where("not by_title").select(*key), key, "left_semi").groupBy(*key, "seq").agg(
        F.max_by(F.struct(*values), F.col("pos")).alias("_w")).select(*key, "seq", "_w.*"), "credit_history")
    owners = history.select("kind", F.col("id_title").alias("id"), "seq").unionByName(
        history.select(F.lit("person").alias("kind"), F.col("id_person").alias("id"), "seq"))
    next_cut = next_after(owners, cuts, ["kind", "id"], "next_cut").where("next_cut is not null")
    title_cut = next_cut.select("kind", F.col("id").alias("id_title"), "seq", F.col("next_cut").alias("_title_cut"))
    person_cut = next_cut.where("kind = 'person'").select(F.col("id").alias("id_person"), "seq", F.col("next_cut").alias("_person_cut"))
    steps = history.join(next_after(history, history, key, "next_seq"), [*key, "seq"]).join(
        title_cut, ["kind", "id_title", "seq"], "left").join(person_cut, ["id_person", "seq"], "left")
    lost = F.least("_title_cut", "_person_cut") < F.col("next_seq")
    orders = steps.groupBy(*key).agg(
        F.max(F.when(lost, F.col("seq"))).alias("_lost"),
        F.max_by(F.struct("seq", "display_order"), F.when(F.col("by_title"), F.col("seq"))).alias("_ordered"))
    kept = orders.where("_ordered is not null and (_lost is null or _ordered.seq > _lost)").select(*key, F.col("_ordered.display_order").alias("_order"))
    return left.join(kept, key, "left").withColumn(
        "display_order", F.when(F.col("by_title"), F.col("display_order")).otherwise(F.col("_order"))).select(*writes.columns)


def last_complete_pages(pages: DataFrame) -> DataFrame:
    """Of each list, the pages it had when all its pages were last at hand.

    ``pages`` has ``id``, ``page``, ``seq``, ``total_pages`` and any values, one
    row per delivery.  Page 1 says how many pages the list has.  A page counts
    from its first delivery on, and its latest one so far has the members.
    A list that was never complete has no pages.
    """
    numbered = pages.where("page is not null")
    # Distinct pages of one list: small numbers, however often the pages landed.
    first = numbered.groupBy("id", "page").agg(F.min("seq").alias("_first")).where("page > 0")
    so_far = Window.partitionBy("id").orderBy("page")
    reached = first.withColumn("_from", F.max("_first").over(so_far)).withColumn("_nth", F.row_number().over(so_far)).where("_nth = page")
    heads = numbered.where("page = 1").select("id", "seq", F.coalesce("total_pages", F.lit(1)).alias("_total")).distinct()
    spans = heads.join(next_after(heads, heads, ["id"], "_until"), ["id", "seq"])
    complete = spans.join(reached.select("id", F.col("page").alias("_total"), "_from"), ["id", "_total"]).where(
        F.col("_until").isNull() | (F.col("_from") < F.col("_until")))
    chosen = complete.groupBy("id").agg(F.max_by(F.struct("_total", "_until"), F.col("seq")).alias("_s")).select("id", "_s.*")
    usable = numbered.join(chosen, "id").where(
        F.col("page").between(1, F.col("_total")) & (F.col("_until").isNull() | (F.col("seq") < F.col("_until"))))
    latest = usable.groupBy("id", "page").agg(F.max("seq").alias("seq"))
    return numbered.join(latest, ["id", "page", "seq"], "left_semi").dropDuplicates(["id", "page"])
