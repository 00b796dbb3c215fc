import os
import random

import numpy as np
import pytest
import tiktoken
from corpus import ODD, documents
from pyspark.sql import functions as F

from reelgraph.llm import byte_pairs
from reelgraph.llm.byte_pairs import decode, encode, read_ranks
from reelgraph.llm.packing import SPLIT

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def odd_text(seed):
    """Characters at which the split pattern or the white space rules turn, in random order."""
    rng = random.Random(seed)
    letters = ["a", "B", "'s", "'", "1", "!", " ", "  ", "\n", "\t", "é", "中", "🙂", "x<|endoftext|>", *map(chr, (0x1C, 0x85, 0xA0, 0x2003, 0x2028, 0x200B, 0x3000, 0x301))]
    return "".join(rng.choice(letters) for _ in range(rng.randrange(60)))


TEXTS = ODD + [odd_text(seed) for seed in range(300)]


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark):
    expected = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    found = {r.doc_id: r for r in decode(encode(documents(spark, TEXTS), RANKS), RANKS).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == expected.encode_ordinary(text or ""), repr(text)
        assert bytes(found[i].bytes) == (text or "").encode()


def test_small_blocks_give_the_same_ids(spark, monkeypatch):
    whole = sorted(map(tuple, encode(documents(spark, TEXTS), RANKS).collect()))
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 40)
    assert sorted(map(tuple, encode(documents(spark, TEXTS).repartition(3), RANKS).collect())) == whole


def test_a_task_puts_back_the_ids_of_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 1000)
    documents = spark.range(1000, numPartitions=4).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 9).alias("text"))
    tasks = byte_pairs.encode(documents, RANKS).select(F.spark_partition_id().alias("task")).distinct().count()
    # About 110 blocks, in buckets of about three.
    assert tasks > 20


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
    found = encode(rows, RANKS).collect()
    assert sorted((r.doc_id is None, len(r.ids)) for r in found) == [(False, 0), (False, 8), (False, 8), (True, 8)]
    assert encode(rows.limit(0), RANKS).count() == 0


def test_bytes_that_are_no_text_are_replaced(spark):
    rows = spark.sql("select 1L as doc_id, cast(unhex('61FF62') as string) as text")
    assert bytes(decode(encode(rows, RANKS), RANKS).first().bytes).decode() == "a\N{REPLACEMENT CHARACTER}b"


@pytest.mark.parametrize("packed", [None, b""])
def test_no_ids_decode_to_nothing(spark, packed):
    assert bytes(decode(spark.createDataFrame([(packed,)], "ids binary"), RANKS).first().bytes) == b""
