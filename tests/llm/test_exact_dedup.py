import hashlib
from collections import defaultdict

from corpus import ODD, documents, prose

from reelgraph.llm.exact_dedup import deduplicate, new_index


def normal(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode()


def test_equal_texts_keep_the_largest_id(spark):
    texts = ODD + ["Copy"] * 50 + ["copy"] * 50 + [prose(200, 2)] * 3
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[normal(t)].append(i)
    got = {r.doc_id: r for r in deduplicate(documents(spark, texts), new_index(spark, 4)).collect()}
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text).hexdigest()


def test_known_texts_stay_with_their_first_document(spark):
    index = new_index(spark, 4)
    assert deduplicate(documents(spark, []), index).count() == 0
    deduplicate(documents(spark, ["old", "older"]), index).collect()
    later = documents(spark, ["x", "x", "new", "OLD", "new"])
    got = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(later, index).collect()}
    assert got == {0: (1, False), 1: (1, True), 2: (4, False), 3: (0, False), 4: (4, True)}
    assert index.read().count() == 4


def test_repeated_rows_and_null_ids_get_an_answer(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = sorted(((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in deduplicate(rows, new_index(spark, 4)).collect()), key=str)
    assert got == [("1", 1, 3, True), ("1", 1, 3, True), ("None", 1, 3, False), ("None", None, 1, True)]
