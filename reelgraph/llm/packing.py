"""Packing documents into training sequences next to lexically related ones."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.common import staged

IDS = np.dtype("<u4")
PIECE = "doc_id long, start long, ids binary, doc_tokens long"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def token_encoder(path: str):
    """A function from a text to its token ids, as the tokenizer file at ``path`` gives them.

    Byte-level vocabularies are run by the rank-based encoder, which gives the
    same ids several times faster; any other file by its own library.
    """
    with open(path, "rb") as file:
        settings = json.load(file)
    steps = settings.get("pre_tokenizer") or {}
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    special = {t["content"]: t["id"] for t in settings.get("added_tokens") or []}
    if plain.items() <= steps.items() and not settings.get("normalizer") and settings["model"]["type"] == "BPE":
        import tiktoken

        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in settings["model"]["vocab"].items() if token not in special}
        encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype(IDS)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, IDS)


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others, in order, for the letters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def tokenised(documents: DataFrame, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """Pieces of at most ``window`` ids; ``near`` and ``far`` each sort the shorter ones with much vocabulary in common together, by different parts of it."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(tokenizer)
        odd = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1, 0xB5297A4D], np.uint32)

        def smallest(ids: np.ndarray) -> list[int]:
            """The least hash of the ids for each number of ``odd``."""
            # Every last piece has the end id, so it says nothing about vocabulary.
            mixed = np.multiply.outer(odd, ids[ids != end_id])
            mixed ^= mixed >> np.uint32(15)
            return (mixed.min(axis=1, initial=0xFFFFFFFF) >> np.uint32(12)).tolist()

        for batch in batches:
            out = []
            for id_, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encoder(text or ""), np.array([end_id], IDS))
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    low = smallest(piece) if len(piece) < window else [0] * len(odd)
                    out.append((id_, start, piece.tobytes(), len(ids), *(a << 40 | b << 20 | c for a, b, c in (low[:3], low[3:]))))
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == 2 else pa.int64()) for k, c in enumerate(columns)],
                                             ["doc_id", "start", "ids", "doc_tokens", "near", "far"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, PIECE + ", near long, far long")


def document_frequencies(pieces: DataFrame, vocabulary: int = 1 << 17) -> tuple[np.ndarray, int, float]:
    """How many pieces each id occurs in, the number of pieces, and their mean length: one number per id of the vocabulary."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows, length = np.zeros(vocabulary, np.int64), 0, 0
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                ids = np.frombuffer(ids, IDS)
                seen[np.unique(ids)] += 1
                rows, length = rows + 1, length + len(ids)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, (-1, -2))), pa.array(np.append(seen[used], (rows, length)))], ["id", "n"])

    counts = {r.id: r.n for r in pieces.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()}
    rows, length = counts.pop(-1, 0), counts.pop(-2, 0)
    seen = np.zeros(vocabulary)
    seen[list(counts)] = list(counts.values())
    return seen, rows, length / max(rows, 1)


class Bm25Shard:
    """An inverted index over some pieces, with the corpus's own frequencies."""

    def __init__(self, pieces: list[np.ndarray], weight: np.ndarray, mean_length: float, k1: float = 1.2, b: float = 0.75):
        terms, counts = zip(*(np.unique(p, return_counts=True) for p in pieces))
        self.terms, self.unused = terms, np.ones(len(pieces), bool)
        length = np.repeat([len(p) for p in pieces], [len(t) for t in terms])
        term, tf = np.concatenate(terms), np.concatenate(counts)
        order = np.argsort(term, kind="stable")
        self.piece = np.repeat(np.arange(len(pieces)), [len(t) for t in terms])[order]
        self.score = (weight[term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean_length)))[order]
        self.known, self.first = np.unique(term[order], return_index=True)
        self.last = np.append(self.first[1:], len(order))

    def neighbours(self, piece: int, least: float = 0) -> np.ndarray:
        """The unused pieces that score at least ``least`` times what ``piece`` itself does, the most related first."""
        at = np.searchsorted(self.known, self.terms[piece])
        spans = [slice(a, b) for a, b in zip(self.first[at].tolist(), self.last[at].tolist())]
        score = np.bincount(np.concatenate([self.piece[s] for s in spans]), np.concatenate([self.score[s] for s in spans]), len(self.unused))
        left = np.flatnonzero(self.unused & (score >= least * score[piece]))
        return left[np.argsort(-score[left], kind="stable")]


def pack(documents: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, shard: int = 1024,
         related: float = 0.25) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``window`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``ids`` (little-endian, four bytes each), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Each document ends with ``end_id``.

    Documents of a window or more fill sequences of their own; what is left of
    them, and the shorter ones, are dealt into shards of related texts.  There a
    seed opens a sequence if neighbours with at least ``related`` of its own BM25
    score can fill it, the last one cut to fit.  Seeds with too few of them are
    dealt anew, by another part of their vocabulary, and search among the unused
    pieces from all other shards.  There the best neighbours fill the sequence,
    however little they have in common, and the rest of the last one opens the
    next.  Only the last sequence of a task can stay short.

    Null texts are empty documents of one id.  Repeated rows are packed as often
    as they occur.
    """
    pieces = staged(tokenised(documents, tokenizer, window, end_id), "pieces")
    short = pieces.where(F.octet_length("ids") < 4 * window)
    seen, rows, mean_length = document_frequencies(short)
    weight = np.log1p((rows - seen + 0.5) / (seen + 0.5)).astype(np.float32)

    def fill_related(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 1 << 56 | TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []

        def packed() -> pa.RecordBatch:
            nonlocal number
            index, out = Bm25Shard([p[2] for p in waiting], weight, mean_length), []
            for seed in range(len(waiting)):
                if not index.unused[seed]:
                    continue
                index.unused[seed] = False
                queue = [seed, *index.neighbours(seed, related).tolist()]
                ends = np.cumsum([len(waiting[i][2]) for i in queue])
                last = int(np.searchsorted(ends, window))
                if last == len(queue):
                    out.append((*waiting[seed], None, None))
                    continue
                for i, end in zip(queue[:last + 1], ends.tolist()):
                    id_, start, ids, total, far = waiting[i]
                    index.unused[i] = False
                    fits = len(ids) - max(0, end - window)
                    out.append((id_, start, ids[:fits], total, far, number, end - len(ids)))
                    if fits < len(ids):
                        waiting[i] = (id_, start + fits, ids[fits:], total, far)
                        index.unused[i] = True
                number += 1
            waiting.clear()
            columns = list(zip(*out))
            columns[2] = [ids.tobytes() for ids in columns[2]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == 2 else pa.int64()) for k, c in enumerate(columns)],
                                              ["doc_id", "start", "ids", "doc_tokens", "far", "sequence_id", "offset"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens", "far"))):
                waiting.append((row[0], row[1], np.frombuffer(row[2], IDS), *row[3:]))
                if len(waiting) >= shard:
                    yield packed()
        if waiting:
            yield packed()

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal number, waiting
            index = Bm25Shard([p[2] for p in waiting], weight, mean_length)
            out, pending, seed = [], waiting, 0
            opened, room, queue = [], window, []
            while seed is not None:
                index.unused[seed] = False
                queue = [seed, *index.neighbours(seed)]
                seed = None
                for i in queue:
                    id_, start, ids, total = pending[i]
                    index.unused[i] = False
                    opened.append((id_, start, ids[:room], total, number, window - room))
                    if len(ids) < room:
                        room -= len(ids)
                        continue
                    out += opened
                    if len(ids) > room:
                        pending[i] = (id_, start + room, ids[room:], total)
                        seed = i
                    else:
                        rest = np.flatnonzero(index.unused)
                        seed = int(rest[0]) if len(rest) else None
                    opened, room, number = [], window, number + 1
                    break
            waiting = []
            if opened and last:
                out += opened
                number += 1
            elif opened:
                waiting = [o[:4] for o in opened]
            columns = list(zip(*out)) or [()] * 6
            columns[2] = [ids.tobytes() for ids in columns[2]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == 2 else pa.int64()) for k, c in enumerate(columns)],
                                              ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens"))):
                waiting.append((row[0], row[1], np.frombuffer(row[2], IDS), row[3]))
                if len(waiting) >= shard:
                    yield packed(last=False)
        if waiting:
            yield packed(last=True)

    out = PIECE + ", sequence_id long, offset long"
    near = short.repartitionByRange("near", "doc_id", "start").sortWithinPartitions("near", "doc_id", "start")
    searched = staged(near.select("doc_id", "start", "ids", "doc_tokens", "far").mapInArrow(
        fill_related, PIECE + ", far long, sequence_id long, offset long"), "related-pieces")
    far = searched.where("sequence_id is null").repartitionByRange("far", "doc_id", "start").sortWithinPartitions("far", "doc_id", "start")
    full = pieces.where(F.octet_length("ids") == 4 * window).select(
        "doc_id", "start", "ids", "doc_tokens", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return full.union(searched.where("sequence_id is not null").drop("far")).union(
        far.select("doc_id", "start", "ids", "doc_tokens").mapInArrow(fill, out))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 1024-token sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return piece_digests(pack(spark.read.parquet(f"{folder}/documents.parquet"), path))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the length and checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
