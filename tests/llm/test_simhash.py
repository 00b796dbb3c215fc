import random
import re

import xxhash
from corpus import ODD, documents, prose
from pyspark.sql import functions as F

from reelgraph.llm.components import connected_components
from reelgraph.llm.simhash import link_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, near):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_matches_all_pairs(spark):
    long = prose(400, 3)
    texts = ODD + [long, long + " tail1", "start2 " + long, long.upper()] + [prose(n, n) for n in range(3, 60)]
    prints = [plain_fingerprint(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = components(range(len(texts)), near)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in enumerate(prints)}


def test_no_link_between_fingerprints_is_lost_when_groups_are_divided(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(8):
            prints.add(base)
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    unsigned = {s: s & (1 << 64) - 1 for s in signed}
    near = [(a, b) for a in signed for b in signed if a < b and (unsigned[a] ^ unsigned[b]).bit_count() <= 3]
    table = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    for limit in (2, 20_000):
        links = link_fingerprints(table, limit=limit).collect()
        assert all((unsigned[r.a] ^ unsigned[r.b]).bit_count() <= 64 for r in links)
        assert components(signed, [(r.a, r.b) for r in links]) == components(signed, near)


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)]
    got = connected_components(spark.createDataFrame(path + star + [(3, 3)], "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    again = documents(spark, ["a b c d", "e f g h"]).union(documents(spark, ["a b c d"]))
    assert near_duplicates(again).groupBy("component_id").count().orderBy("component_id").collect() == [(0, 2), (1, 1)]
    assert near_duplicates(again.withColumn("doc_id", F.lit(None).cast("long"))).count() == 3
