"""Byte-level tokens of a corpus, found once per distinct word of all its texts."""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgraph.llm.packing import IDS, SPLIT
from reelgraph.sources.sinks import output_root

# The characters that \s stands for in SPLIT.
BLANK = "".join(map(chr, [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
WORD = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
# Bytes of text whose words share one list, and words of such lists that one task encodes at a time.
BLOCK_BYTES = 7 << 20
SHARE_WORDS = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by their bytes, from a file with one base64 token and its id a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=2)
def encoding(path: str):
    import tiktoken

    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, most of them small, compressed byte by byte."""
    return zstandard.compress(numbers.astype(IDS).view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.tobytes(), IDS)


def joined(parts: list[bytes]) -> tuple[bytes, bytes]:
    return packed(np.fromiter(map(len, parts), IDS, len(parts))), zstandard.compress(b"".join(parts))


def parted(lengths: bytes, data: bytes) -> list[bytes]:
    ends = np.cumsum(unpacked(lengths), dtype=np.int64).tolist()
    whole = zstandard.decompress(data)
    return [whole[start:end] for start, end in zip([0, *ends], ends)]


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split(" ") for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, types[kind]) for column, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields])


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, as each may be large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


BLOCK = "block long, doc_ids array<long>, sizes binary, places binary, word_sizes binary, words binary"
SHARE = "block long, share long, numbers binary, sizes binary, data binary"


def blocks(documents: DataFrame) -> DataFrame:
    """Documents in blocks of about ``BLOCK_BYTES`` of text, or one longer text.

    A block has the list of its distinct words, and for each document the
    places in that list of its words, one after another.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = count(TaskContext.get().partitionId() << 32)
        ids, places, numbers, held = [], [], {}, 0

        def finished() -> pa.RecordBatch:
            sizes = np.fromiter(map(len, places), IDS, len(places))
            return batch_of([(next(names), ids, packed(sizes), packed(np.concatenate(places)), *joined([w.encode() for w in numbers]))], BLOCK)

        for batch in batches:
            for id_, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                raw = text.as_py() or b""
                if held and held + len(raw) > BLOCK_BYTES:
                    yield finished()
                    ids, places, numbers, held = [], [], {}, 0
                words = WORD.findall(raw.decode(errors="replace"))
                places.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), IDS, len(words)))
                ids.append(id_)
                held += len(raw) + 1
        if ids:
            yield finished()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        cut, BLOCK)


def stored_blocks(documents: DataFrame, buckets: int) -> DataFrame:
    """Blocks written in buckets, so that they needn't move when the ids of their words come back."""
    spark, name = documents.sparkSession, f"word_blocks_{uuid.uuid4().hex}"
    blocks(documents).write.bucketBy(buckets, "block").option("path", f"{output_root(spark)}/{name}").saveAsTable(name)
    return spark.table(name)


def word_ids(stored: DataFrame, shares: int, ranks: str) -> DataFrame:
    """The ids of all words of each block, in parts.

    Words are dealt into shares by a digest, all copies of a word into one, and
    a share's task encodes each distinct word once.  A word is in a block's
    list once, however common it is, so shares are of nearly equal size.
    ``numbers`` has the places of a part's words in that list, each as its
    distance from the one before.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            words = parted(row["word_sizes"], row["words"])
            share = np.fromiter((crc32(w) % shares for w in words), np.int64, len(words))
            order = np.argsort(share, kind="stable")
            for numbers in np.split(order, np.flatnonzero(np.diff(share[order])) + 1):
                if len(numbers):
                    yield batch_of([(row["block"], int(share[numbers[0]]), packed(np.diff(numbers, prepend=0)), *joined([words[i] for i in numbers]))], SHARE)

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known, current = encoding(ranks), {}, None
        for row in rows_of(batches):
            if row["share"] != current:
                known, current = {}, row["share"]
            words = parted(row["sizes"], row["data"])
            for word in set(words).difference(known):
                known[word] = np.array(encoder.encode_ordinary(word.decode()), IDS).tobytes()
            found = [known[word] for word in words]
            sizes = np.fromiter(map(len, found), IDS, len(found)) // 4
            yield batch_of([(row["block"], row["share"], row["numbers"], packed(sizes), packed(np.frombuffer(b"".join(found), IDS)))], SHARE)

    dealt = stored.select("block", "word_sizes", "words").mapInArrow(deal, SHARE)
    return dealt.repartition("share").sortWithinPartitions("share").mapInArrow(encode_words, SHARE)


def encode(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit token ids, one after another) of every document.

    ``ranks`` is the path of a rank file, which every executor must have.  Texts
    are cut where white space begins after other text.  No match of the split
    pattern spans such a place, so a word has the same tokens wherever it
    stands, and each distinct word of the corpus is encoded once.  Words travel
    once per block of texts; their places stay in the block until the ids are back.

    Null texts are empty and have no ids.  Repeated rows come back as often as
    they came, and ids may be null.  Bytes that are no UTF-8 count as the
    replacement character.  Special strings in texts are ordinary text.
    """

    def put_back(texts: pa.Table, words: pa.Table) -> pa.Table:
        block = texts.to_pylist()[0]
        by_number: list[bytes] = [b""] * sum(len(unpacked(n)) for n in words.column("numbers").to_pylist())
        for row in words.to_pylist():
            ends = (4 * np.cumsum(unpacked(row["sizes"]), dtype=np.int64)).tolist()
            ids = unpacked(row["data"]).tobytes()
            for number, start, end in zip(np.cumsum(unpacked(row["numbers"]), dtype=np.int64).tolist(), [0, *ends], ends):
                by_number[number] = ids[start:end]
        places, ends = unpacked(block["places"]), np.cumsum(unpacked(block["sizes"]), dtype=np.int64).tolist()
        ids = [b"".join(map(by_number.__getitem__, places[start:end].tolist())) for start, end in zip([0, *ends], ends)]
        return pa.table([pa.array(block["doc_ids"], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    size = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    # One task puts back the ids of a whole bucket, so a bucket has about three blocks, however large the corpus.
    stored = stored_blocks(documents, 8 + size // (3 * BLOCK_BYTES))
    # A word has about five bytes, and one in ten words is new to its block.
    found = word_ids(stored, 1 + size // (50 * SHARE_WORDS), ranks).withColumnRenamed("block", "home")
    texts = stored.select("block", "doc_ids", "sizes", "places")
    return texts.groupBy("block").cogroup(found.groupBy("home")).applyInArrow(put_back, "doc_id long, ids binary")


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """``tokens`` with ``bytes``, the text that their packed ``ids`` stand for.

    The table of token bytes has a row per id of the vocabulary, whatever the
    corpus, so each task joins it from memory.  Null ids give no bytes; an id
    that the vocabulary lacks is an error.
    """

    def join_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(ranks)
        for batch in (whole.slice(start, 500) for whole in batches for start in range(0, whole.num_rows, 500)):
            texts = [b"".join(map(table.__getitem__, np.frombuffer(ids.as_py() or b"", IDS).tolist())) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "bytes"])

    return tokens.mapInArrow(join_bytes, T.StructType([*tokens.schema.fields, T.StructField("bytes", T.BinaryType())]))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
    return decode(tokens, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
