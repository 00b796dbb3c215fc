import zlib

from corpus import ODD, documents, prose

from reelgraph.llm.sharding import shard


def test_shards_are_even_whole_and_numbered_without_gaps(spark):
    texts = ODD[:-1] + [prose(20 + i % 60, i) for i in range(3000)] + ["the same text, again and again"] * 4000
    got = shard(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    bytes_, slots = [0] * 8, [[] for _ in range(8)]
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        bytes_[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(bytes_) < 1.03 * min(bytes_)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert sorted(got) == sorted(shard(documents(spark, texts)).collect())


def test_small_groups_of_equal_texts_stay_together(spark):
    texts = [prose(60, i % 2000) for i in range(6000)]
    places = {}
    for r in shard(documents(spark, texts)).collect():
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sum(len(p) > 1 for p in places.values()) <= 20


def test_empty_single_and_repeated_rows(spark):
    assert shard(documents(spark, [])).count() == 0
    assert [r.slot for r in shard(documents(spark, [None])).collect()] == [0]
    assert len(set(shard(documents(spark, ["a"]).union(documents(spark, ["a"]))).select("shard", "slot").collect())) == 2
