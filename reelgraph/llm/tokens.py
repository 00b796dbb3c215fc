"""Token counts that are computed once per text and tokenizer, and kept."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.common import staged
from reelgraph.sources.sinks import output_root

KNOWN_WORDS = 400_000


class WordCounter:
    """Counts tokens of texts, encoding each distinct word once.

    For tokenizers that drop white space and never join words across it, the
    count of a text is the sum over its words.  ``by_word`` tells whether the
    loaded file is of that kind; other texts are encoded whole.
    """

    def __init__(self, path: str):
        self.known: dict[str, int] = {}
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.by_word = False
            self.encode = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
            return
        import json

        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.encode = lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.by_word = drops_white_space(json.loads(tokenizer.to_str()))

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self.encode(texts)
        counts = []
        for text in texts:
            # Only the two commonest separators: any other white space stays inside a piece and is the tokenizer's to drop.
            words = text.replace("\n", " ").split(" ")
            new = [w for w in set(words) if w not in self.known]
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known.clear()
                new = list(set(words))
            if new:
                self.known.update(zip(new, self.encode(new)))
            counts.append(sum(map(self.known.__getitem__, words)))
        return counts


def drops_white_space(settings: dict) -> bool:
    """Whether a tokenizer first cuts its input at white space and keeps none of it."""
    steps = (settings.get("pre_tokenizer") or {}).get("pretokenizers") or [settings.get("pre_tokenizer") or {}]
    first = steps[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    words_only = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") and "[^\\s" in pattern \
        and " " not in pattern and "\\s" not in pattern.replace("[^\\s", "")
    added = settings.get("added_tokens") or []
    return bool(words_only) and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)


@lru_cache(maxsize=4)
def word_counter(path: str) -> WordCounter:
    return WordCounter(path)


@dataclass(frozen=True)
class CountCache:
    """Stored counts by the digests of a text and of the tokenizer file that counted it."""

    spark: SparkSession
    location: str
    schema = "digest string, tokenizer string, n_tokens long"

    def read(self) -> DataFrame:
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.location)
        files = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(place):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.location)


def count_tokens(documents: DataFrame, tokenizer: str, cache: CountCache) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document.

    Texts are looked up in ``cache`` by digest; only the distinct ones that it
    lacks are encoded, and their counts are appended.  ``tokenizer`` is the path
    of a .json or .model file, which every executor must have.  No begin, end or
    padding tokens are counted; special strings in a text count as the library
    takes them by default.

    Null texts are empty and have no tokens.  Repeated rows come back as often
    as they came, and ids may be null.  Bytes that are no UTF-8 count as the
    replacement character.
    """
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.sha2(text.cast("binary"), 256).alias("digest"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(tokenizer)
        for batch in batches:
            counts = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array([version] * len(counts)), pa.array(counts, pa.int64())],
                                             ["digest", "tokenizer", "n_tokens"])

    known = cache.read().where(F.col("tokenizer") == version)
    # One document speaks for each new text, so that only ids and digests meet before texts are read.
    speakers = staged(rows.groupBy("digest").agg(F.min("doc_id").alias("speaker")).join(known, "digest", "left_anti"), "new-texts")
    chosen = speakers.select("speaker", F.col("digest").alias("_digest"))
    new = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("speaker")) & (F.col("digest") == F.col("_digest")))
    new.select("digest", F.make_valid_utf8("text").alias("text")).mapInArrow(encode, CountCache.schema).groupBy("digest", "tokenizer").agg(
        F.first("n_tokens").alias("n_tokens")).write.mode("append").parquet(cache.location)
    counts = cache.read().where(F.col("tokenizer") == version).select("digest", "n_tokens")
    return rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens")


def new_cache(spark: SparkSession) -> CountCache:
    """An empty cache in a new folder under the session's output folder."""
    return CountCache(spark, f"{output_root(spark)}/token-counts-{uuid.uuid4().hex}")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and whether they exceed 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, new_cache(spark)).withColumn(
        "over_limit", F.col("n_tokens") > 2048)
