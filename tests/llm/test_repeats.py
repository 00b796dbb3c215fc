import random
from collections import Counter

import numpy as np
import pytest
from corpus import ODD, documents, prose

from reelgraph.llm import repeats
from reelgraph.llm.repeats import common_prefix_breaks, remove_repeats


def plain(texts, length=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = {}
    for id_, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        out[id_] = (len(d), int(gone.sum()), int(np.sum(np.diff(np.concatenate(([0], gone.astype(int)))) == 1)),
                    bytes(np.frombuffer(d, np.uint8)[~gone]))
    return out


def test_breaks_match_compared_suffixes():
    rng = random.Random(2)
    for n, letters in ((1, 1), (40, 1), (300, 2), (2000, 3)):
        text = np.array([rng.randrange(1, letters + 1) for _ in range(n)] + [0])
        order, broken = common_prefix_breaks(text, 12)
        want = [text[i:i + 12].tolist() for i in order]
        assert [a != b for a, b in zip(want, want[1:])] == broken[1:-1].tolist()


@pytest.mark.parametrize("crowd", [4000, 3])
def test_matches_counting_every_passage(spark, crowd, monkeypatch):
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (crowd,))
    shared, other = prose(50, 1), prose(40, 2)
    texts = ODD[:-1] + [prose(20, i) + " " + shared + " " + prose(30, i + 50) for i in range(12)] + [
        other + shared, shared + other, other + "é" + other, "Z" + other, prose(150, 9), prose(150, 9), prose(150, 9) + "!",
        "ab" * 300, "b" * 199, "c" * 200, "c" * 200]
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in remove_repeats(documents(spark, texts)).collect()}
    assert got == plain(texts)


def test_a_long_text_is_cut_into_parts_without_loss(spark, monkeypatch):
    text = prose(3000, 4)
    texts = [text + prose(100, 5), "x" + text[5000:9000], prose(3000, 6)]
    monkeypatch.setattr(repeats, "AT_ONCE", 3000)
    starts = [repeats.stretches_of(np.frombuffer(t.encode(), np.uint8), np.array([len(t)]), 200) for t in texts]
    assert [int(s[1].sum()) for s in starts] == [len(t) - 199 for t in texts]
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in remove_repeats(documents(spark, texts)).collect()}
    assert got == plain(texts)


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_only_stretches_with_enough_in_common_are_compared(spark):
    """One common passage whose seed lies anywhere in it keeps both stretches; a shorter one keeps neither."""
    rng, seed = random.Random(3), "0123456789abcdef"
    filler = ["".join(rng.choices("ghijklmnop", k=400)) for _ in range(3)]
    for before in (0, 1, 45, 46, 91, 92, 150, 183, 184):
        shared = filler[0][:before] + seed + filler[0][before:184]
        for text, expected in ((shared, 2), (shared[before:before + 16], 0)):
            rows = []
            for i in (1, 2):
                data = filler[i][:50] + text + filler[i][50:250]
                rows.append((i, 0, data.index(seed), bytearray(data.encode())))
            texts = spark.createDataFrame(rows, "doc_id long, start long, seed_at int, data binary")
            assert repeats.with_common_parts(texts, 200).count() == expected
