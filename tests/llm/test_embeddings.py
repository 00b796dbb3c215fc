import numpy as np
import pytest

from reelgraph.llm.embeddings import bucket_keys, near_vectors, tables_needed


@pytest.mark.parametrize("length", [64, 384])
@pytest.mark.parametrize("axes", [1, 2, 3, 4, 5])
def test_pairs_at_the_threshold_meet_for_all_key_lengths(length, axes):
    rng = np.random.default_rng(11)
    one, other = rng.normal(size=(2, 400, length))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    near = 0.9 * one + np.sqrt(0.19) * other / np.linalg.norm(other, axis=1, keepdims=True)
    tables = tables_needed(length, axes, 5, 0.9, 1e-3, 7)
    a, b = (bucket_keys(x, tables, axes, 5, 7).reshape(tables, -1, 400) for x in (one, near))
    assert (a[:, :, None] == b[:, None]).any((0, 1, 2)).mean() >= 0.99


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(80):
        centre = rng.normal(size=32)
        rows += [(centre + rng.normal(size=32) * s).tolist() for s in (0, 0.1, 0.2, 0.3)]
    rows += [rows[0]] * 30 + [[x * 1e-30 for x in rows[4]], [x * 1e30 for x in rows[4]], None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32,
                              [float("inf")] + [1.0] * 31, [1.0, 2.0], [1.0, 2.1]]
    good = [i for i, r in enumerate(rows) if r and len(r) == 32 and None not in r and np.isfinite(r).all() and any(r)]
    unit = np.array([np.array(rows[i]) / np.abs(rows[i]).max() for i in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = {i: 0 for i in range(len(rows))} | {i: int(n) - 1 for i, n in zip(good, near.sum(1))} | {len(rows) - 1: 1, len(rows) - 2: 1}
    label = np.arange(len(good))
    for _ in good:
        label = np.array([label[n].min() for n in near])
    component = {i: i for i in range(len(rows))} | {i: good[k] for i, k in zip(good, label)} | {len(rows) - 1: len(rows) - 2}
    table = spark.createDataFrame([(i, r, "x", 0) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, copy string, bucket int")
    got = near_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (links[i], component[i], component[i] == i) for i in links}
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
