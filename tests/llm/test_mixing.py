import math
import random

import pytest
from corpus import ODD, documents, prose

from reelgraph.llm.mixing import balance, capped_targets, mix


def test_excess_is_shared_out_until_no_source_is_above_its_cap():
    got = capped_targets({"a": 10, "b": 1000, "c": 20, "d": 0}, {"a": 3, "b": 1, "c": 2, "d": 1}, 3)
    assert got == pytest.approx({"a": 30, "b": 940, "c": 60, "d": 0})


def test_taken_words_meet_the_targets(spark):
    rng = random.Random(1)
    texts = ODD + [prose(int(rng.paretovariate(1.1) * 20) % 4000 + 1, i) for i in range(1500)]
    sources = [None if i % 11 == 0 else f"s{rng.choice([0, 0, 0, 1, 2, 3])}" for i in range(len(texts))]
    rows = mix(documents(spark, texts, sources)).collect()
    assert len(rows) == len(texts)
    taken, sizes, targets = {}, {}, {}
    for r in rows:
        s = sources[r.doc_id]
        assert r["size"] == len((texts[r.doc_id] or "").encode().split()) and 0 <= r.taken <= 3 * r["size"]
        taken[s], sizes[s], targets[s] = taken.get(s, 0) + r.taken, sizes.get(s, 0) + r["size"], r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert targets == pytest.approx(capped_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(order)}, 3))
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] for s in sizes)
    assert sorted(rows) == sorted(mix(documents(spark, texts, sources)).collect())


def test_many_sources_are_balanced_without_a_matrix_of_them(spark):
    n = 100_000
    cells = spark.range(n).selectExpr("concat('s', id) source", "1 + id % 50 tokens")
    goals = {f"s{i}": (1 + i % 50) * (0.5 + i % 5 / 2) for i in range(n)}
    found = balance(cells, ["source"], [goals])[0]
    assert all(abs((1 + i % 50) * math.exp(found[f"s{i}"]) / goals[f"s{i}"] - 1) < 1e-3 for i in range(n))


def test_overlapping_constraints_are_met_together(spark):
    cells = spark.createDataFrame([("a", "x", 100), ("a", "y", 300), ("b", "x", 500), ("b", "y", 50)], "source string, lang string, tokens long")
    by_source, by_lang = balance(cells, ["source", "lang"], [{"a": 600, "b": 350}, {"x": 400, "y": 550}])
    taken = {(r.source, r.lang): r.tokens * math.exp(by_source[r.source] + by_lang[r.lang]) for r in cells.collect()}
    assert taken["a", "x"] + taken["a", "y"] == pytest.approx(600)
    assert taken["a", "x"] + taken["b", "x"] == pytest.approx(400)


def test_empty_table_and_texts_without_words(spark):
    assert mix(documents(spark, [])).count() == 0
    assert {r.taken for r in mix(documents(spark, [None, "", " "])).collect()} == {0}
