import hashlib

import pytest
from corpus import ODD, prose
from pyspark.sql import functions as F

from reelgraph.llm.merkle import build, prove, verify

DDL = "doc_id long, source string, lang string, n_chars long, text string, node string, place long"


def corpus(spark, rows):
    """Documents with extra columns whose names the manifest uses itself."""
    return spark.createDataFrame([(i, s, "en", None, t, "x", 1) for i, s, t in rows], DDL)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    id_, source, text = row
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (id_, source, "en", None, text)))


def root_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout, stride", [(16, 2), (2, 3), (3, 1)])
def test_roots_and_proofs(spark, fanout, stride):
    """One source with many rows, one with a power of the fan-out, single rows, and a null and an empty source."""
    rows = [(i, "big" if i % 3 else ("", None, "é", "Z")[i % 4], t) for i, t in enumerate(ODD + [prose(3, i) for i in range(120)])]
    rows += [(1000 + i, "full", "t") for i in range(fanout ** 2)]
    manifest = build(corpus(spark, rows), fanout=fanout, stride=stride)
    sources = sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: root_of([leaf(r) for r in rows if r[1] == s], fanout) for s in sources}
    root = root_of(list(subroots.values()), fanout)
    found = {r.doc_id: r for r in prove(manifest).collect()}
    assert len(found) == len(rows)
    for row in rows:
        proof = found[row[0]]
        assert (proof.leaf, proof.subroot, proof.root) == (leaf(row), subroots[row[1]], root)
        node = proof.leaf
        for step in proof.steps:
            node = digest(step.before + node + step.after)
        assert node == root


def test_changed_missing_and_foreign_documents(spark):
    rows = [(i, "ab"[i % 2], f"Text {i}") for i in range(50)]
    manifest = build(corpus(spark, rows))
    received = corpus(spark, rows[:40] + [(99, "a", "new")]).withColumn("text", F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text")))
    found = {r.doc_id: r for r in verify(manifest, received).collect()}
    assert sorted(found) == list(range(50))
    assert [i for i in found if not found[i].verified] == [i for i in found if i == 7 or i >= 40]
    assert found[7].folded_root not in (None, found[7].root) and found[45].folded_root is None


def test_repeated_rows_and_ids(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (None, None, None)]
    found = verify(build(corpus(spark, rows)), corpus(spark, rows)).collect()
    assert len(found) == 5 and all(r.verified for r in found)


def test_a_lone_document_is_the_root_and_an_empty_table_has_none(spark):
    only = prove(build(corpus(spark, [(5, "a", "x")]))).first()
    assert only.leaf == only.subroot == only.root and only.steps == []
    empty = corpus(spark, [(5, "a", "x")]).limit(0)
    assert verify(build(empty), empty).count() == 0
