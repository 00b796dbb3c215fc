import os

import pytest
import sentencepiece
from corpus import ODD, documents, prose
from tokenizers import Tokenizer

from reelgraph.llm.tokens import count_tokens, new_cache, word_counter

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ODD + ["it's  two   blanks \x1c\x85 and\ttabs", "x<|endoftext|>y <|startoftext|>", "é ́e Å", "I'LL don't 123 ½ 中文", "a​b"]


def expected(name, texts):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return [len(model.encode(t or "")) for t in texts]
    return [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_library(spark, name):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, TEXTS), os.path.join(FOLDER, name), new_cache(spark)).collect()}
    assert got == {i: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(TEXTS, expected(name, TEXTS)))}


def test_only_new_texts_are_encoded(spark):
    path, cache = os.path.join(FOLDER, "word_bpe_49k.json"), new_cache(spark)
    assert word_counter(path).by_word and not word_counter(os.path.join(FOLDER, "byte_bpe_50k.json")).by_word
    assert count_tokens(documents(spark, []), path, cache).count() == 0
    count_tokens(documents(spark, ["a", "b", "a", None]), path, cache).collect()
    assert cache.read().count() == 3
    again = documents(spark, ["b", prose(9, 1), "b"])
    assert count_tokens(again.union(again), path, cache).count() == 6
    assert cache.read().count() == 4


def test_null_ids_and_bytes_that_are_no_text(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, "c"), (1, "a b")], "doc_id long, text string").union(
        spark.sql("select 2L, cast(unhex('61FF62') as string)"))
    got = count_tokens(rows, os.path.join(FOLDER, "word_bpe_49k.json"), new_cache(spark)).collect()
    assert sorted((r.doc_id or 0, r.n_bytes) for r in got) == [(0, 1), (0, 3), (0, 3), (1, 3), (2, 3)]
