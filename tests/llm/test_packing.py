import os
import random

import numpy as np
from corpus import ODD, documents, prose
from tokenizers import Tokenizer

from reelgraph.llm.packing import pack, token_encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ODD + ["it's  two   blanks \n\n and\ttabs ", "<|endoftext|> inside <|endoftext|>", "don't 123abc ½ 中文 עברית", "trailing   ", "  wide"] + [
    prose(n, n) for n in range(1, 400, 3)]


def test_ids_are_those_of_the_tokenizer():
    encode, own = token_encoder(PATH), Tokenizer.from_file(PATH)
    for text in TEXTS:
        assert encode(text or "").tolist() == own.encode(text or "", add_special_tokens=False).ids


def test_every_id_lies_in_one_piece_and_sequences_are_full(spark):
    pieces = pack(documents(spark, TEXTS).union(documents(spark, TEXTS[:0])).coalesce(2), PATH, shard=40).collect()
    own = Tokenizer.from_file(PATH)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        by_doc.setdefault(p.doc_id, []).append((p.start, ids))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
    for i, text in enumerate(TEXTS):
        want = own.encode(text or "", add_special_tokens=False).ids + [0]
        at, joined = 0, []
        for start, ids in sorted(by_doc[i]):
            assert start == at
            joined, at = joined + ids, at + len(ids)
        assert joined == want
    lengths = []
    for parts in by_sequence.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        lengths.append(at)
    assert max(lengths) <= 1024 and sum(n < 1024 for n in lengths) <= 8


def test_related_texts_share_sequences(spark):
    topics = [[f"{w}{k}" for k in range(60)] for w in ("alpha", "river", "tiger", "piano")]
    texts = [" ".join(topics[i % 4][(i * 7 + j * 3) % 60] for j in range(40)) for i in range(160)]
    together = {}
    for p in pack(documents(spark, texts).coalesce(1), PATH).collect():
        together.setdefault(p.sequence_id, []).append(p.doc_id % 4)
    assert np.mean([max(map(x.count, range(4))) / len(x) for x in together.values()]) > 0.8


def test_related_texts_of_distant_shards_share_sequences(spark):
    rng = random.Random(3)
    topics = [["".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)) for _ in range(60)] for _ in range(24)]
    texts = [" ".join(rng.sample(topics[i % 24], 40)) for i in range(1200)]
    together = {}
    for p in pack(documents(spark, texts).coalesce(1), PATH, shard=64).collect():
        together.setdefault(p.sequence_id, []).append(p.doc_id % 24)
    assert np.mean([max(map(x.count, range(24))) / len(x) for x in together.values()]) > 0.7


def test_empty_table_and_repeated_rows(spark):
    assert pack(documents(spark, []), PATH).count() == 0
    assert pack(documents(spark, ["a b"]).union(documents(spark, ["a b"])), PATH).count() == 2
