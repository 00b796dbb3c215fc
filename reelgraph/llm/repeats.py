"""Removing passages that occur more than once anywhere in a corpus.

A passage is a string of ``length`` bytes.  Every passage is dealt to the task
of its seed, the gram in it whose hash is smallest, so equal passages meet.
Neighbouring passages mostly share a seed and travel as one stretch of text, of
which first only digests move.  A stretch whose seed occurs once holds nothing
repeated, and one that has an equal elsewhere is repeated throughout.  Only
different stretches with a common seed, and enough in common around it, need
their texts compared: a Burrows-Wheeler transform of these gives the common
prefixes of neighbouring suffixes by increasing value, up to the length that
counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.common import staged, whole_groups

GRAM = 16
# Bytes handled together: small enough for the arrays over them to stay in a processor's cache.
AT_ONCE = 1 << 18


def common_prefix_breaks(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in order, and where neighbours share fewer than ``length`` symbols.

    ``text`` holds symbols under 512 and ends with a 0.  A break at i parts the suffixes i - 1 and
    i.  Breaks with a common prefix of 0 lie where the first symbol changes.
    From those of one value follow those of the next: put the same symbol before
    two suffixes, and if a break lay between them, one lies between the results.
    """
    n = len(text)
    padded = np.concatenate((text.astype(np.int64), np.zeros(7, np.int64)))
    key, known = sum(padded[i:i + n] << (9 * (6 - i)) for i in range(7)), 7
    order = np.argsort(key)
    ranked = key[order]
    new_group = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    while known < length and not new_group.all():
        group = np.cumsum(new_group)
        rank = np.zeros(n + known, np.int64)
        rank[order] = group
        # Only suffixes that still tie with a neighbour need sorting, each within its group.
        tied = np.flatnonzero(~new_group | ~np.append(new_group[1:], True))
        among = order[tied]
        key = group[tied] * (n + 1) + rank[among + known]
        sorted_ = np.argsort(key, kind="stable")
        order[tied], key = among[sorted_], key[sorted_]
        new_group[tied[1:]] |= key[1:] != key[:-1]
        known *= 2
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    first = text[order]
    next_ = place[(order + 1) % n]
    broken = np.concatenate(([True], first[1:] != first[:-1], [True]))
    before = place[order - 1]
    new, apart = np.flatnonzero(broken[:n]), next_ - np.roll(next_, 1)
    # Mostly the two suffixes behind a pair are neighbours too, and the one break between them leads to it.
    # Only pairs with others in between have to be searched.  Those in reverse agree beyond ``length``.
    close, wide = apart == 1, np.flatnonzero(~broken[:n] & (apart > 1))
    low, high = next_[wide - 1], next_[wide]
    for _ in range(1, length):
        if not len(new):
            break
        passed = np.searchsorted(new, high, side="right") > np.searchsorted(new, low, side="right")
        behind = before[new]
        reached = np.concatenate((behind[close[behind]], wide[passed]))
        new = np.sort(reached[~broken[reached]])
        broken[new] = True
        left = ~broken[wide]
        wide, low, high = wide[left], low[left], high[left]
    return order, broken


def repeated_starts(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch the offsets at which a string of ``length`` bytes starts that also starts elsewhere in them."""
    parts = [np.frombuffer(s, np.uint8).astype(np.int64) + 1 for s in stretches]
    text = np.concatenate([x for p in parts for x in (p, np.zeros(1, np.int64))])
    order, broken = common_prefix_breaks(text, length)
    repeated = np.zeros(len(text), bool)
    repeated[order] = ~(broken[:-1] & broken[1:])
    ends = np.cumsum([len(p) + 1 for p in parts])
    return [np.flatnonzero(repeated[e - len(p) - 1:max(e - length, e - len(p) - 1)]) for e, p in zip(ends.tolist(), parts)]


def stretches_of(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of passages, seed and its offset for each stretch of joined texts, which end at ``ends``."""
    none = np.zeros(0, np.int64)
    if len(text) < length:
        return none, none, none, none
    words = np.ndarray(len(text) - 7, "<u8", text.tobytes(), strides=(1,))
    seed = words[:len(text) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    seed ^= seed >> np.uint64(29)
    seed *= np.uint64(0xBF58476D1CE4E5B9)
    seed ^= seed >> np.uint64(32)
    # The place in the low half: of equal grams the first one counts.
    low = seed & ~np.uint64(0xFFFFFFFF) | np.arange(len(seed), dtype=np.uint64)
    grams, width = length - GRAM + 1, 1
    while 2 * width <= grams:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if grams > width:
        low = np.minimum(low[:width - grams], low[grams - width:])
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    end = np.repeat(ends, np.diff(ends, prepend=0))[:len(place)]
    inside = np.arange(len(place)) + length <= end
    starts = np.flatnonzero(inside & np.concatenate(([True], (place[1:] != place[:-1]) | ~inside[:-1])))
    stops = np.flatnonzero(inside & np.concatenate(((place[1:] != place[:-1]) | ~inside[1:], [True])))
    return starts, stops - starts + 1, seed[place[starts]].view(np.int64), place[starts] - starts


def find_stretches(documents: DataFrame, length: int) -> DataFrame:
    """All stretches: ``doc_id``, ``start``, ``passages``, ``seed``, ``seed_at`` and ``digest``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            joined = b"".join(h[2] for h in held)
            ends = np.cumsum([len(h[2]) for h in held])
            starts, passages, seeds, seed_at = stretches_of(np.frombuffer(joined, np.uint8), ends, length)
            owner = np.searchsorted(ends, starts, side="right")
            ids, shift = np.array([h[0] for h in held], np.int64), np.array([h[1] for h in held]) - np.concatenate(([0], ends[:-1]))
            stops = starts + passages + length - 1
            digests = np.array([xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(starts.tolist(), stops.tolist())], np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[owner], (starts + shift[owner]).astype(np.int64), passages.astype(np.int32), seeds, seed_at.astype(np.int32), digests)],
                ["doc_id", "start", "passages", "seed", "seed_at", "digest"])

        held, size = [], 0
        for batch in batches:
            for id_, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                # A very long text goes in overlapping parts, which have all its passages once.
                for at in range(0, len(data) - length + 1, AT_ONCE):
                    held.append((id_, at, data[at:at + AT_ONCE + length - 1]))
                    size += len(held[-1][2])
                    if size >= AT_ONCE:
                        yield flush(held)
                        held, size = [], 0
        if held:
            yield flush(held)

    return documents.select(F.col("doc_id").alias("row"), "text").mapInArrow(
        cut, "doc_id long, start long, passages int, seed long, seed_at int, digest long")


def with_common_parts(texts: DataFrame, length: int, bands: int = 4) -> DataFrame:
    """The stretches that may have a passage in common with another one.

    The seed lies between 0 and ``length - GRAM`` bytes into a passage.  All passages with a seed in one
    band of these offsets share the bytes from its lower edge before the seed to what its upper edge leaves
    behind it, so stretches that agree in no such part have no common passage.
    """
    edges = [(length - GRAM) * i // bands for i in range(bands + 1)]
    parts = [F.when((F.col("seed_at") >= a) & (F.col("seed_at") + length - b <= F.octet_length("data")),
                    F.xxhash64(F.lit(a), F.substring("data", F.col("seed_at") + 1 - a, F.lit(length - b + a))))
             for a, b in zip(edges, edges[1:])]
    found = texts.select("doc_id", "start", F.explode(F.array_compact(F.array(*parts))).alias("part"))
    # Written out, so that the join can split a very common part.
    common = staged(found.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("part"), "common-parts")
    return texts.join(found.join(common, "part").select("doc_id", "start").distinct(), ["doc_id", "start"], "left_semi")


def compare_stretches(texts: DataFrame, length: int) -> DataFrame:
    """Repeated spans of stretches that share a seed and differ: ``doc_id``, ``start``, ``stop``."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "seed"):
            seeds = table.column("seed").to_numpy()
            groups = [0, *(np.flatnonzero(seeds[1:] != seeds[:-1]) + 1).tolist(), len(seeds)]
            ids, starts, data = (table.column(c).to_pylist() for c in ("doc_id", "start", "data"))
            begin, size = 0, 0
            for a, b in zip(groups, groups[1:]):
                size += sum(map(len, data[a:b]))
                if size >= AT_ONCE or b == len(seeds):
                    out = []
                    for i, found in enumerate(repeated_starts(data[begin:b], length), begin):
                        if len(found):
                            cut = np.flatnonzero(np.diff(found) > 1)
                            out += [(ids[i], starts[i] + x, starts[i] + y + length) for x, y in zip(
                                found[np.append(0, cut + 1)].tolist(), found[np.append(cut, len(found) - 1)].tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*out)) or [()] * 3)], ["doc_id", "start", "stop"])
                    begin, size = b, 0

    return texts.select("seed", "doc_id", "start", "data").repartition("seed").sortWithinPartitions("seed").mapInArrow(
        compare, "doc_id long, start long, stop long")


def compare_passages(texts: DataFrame, length: int) -> DataFrame:
    """As ``compare_stretches``, for seeds with too many texts for one task: counts each passage by digest."""

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, start, data in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "data"))):
                n = len(data) - length + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([id_] * n, pa.int64()), pa.array(range(start, start + n), pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(data[i:i + length]) for i in range(n)], pa.binary())], ["doc_id", "start", "passage"])

    single = staged(texts.select("doc_id", "start", "data").mapInArrow(passages, "doc_id long, start long, passage binary"), "passages")
    repeated = staged(single.groupBy("passage").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("passage"), "repeated-passages")
    return single.join(repeated, "passage").select("doc_id", "start", (F.col("start") + length).alias("stop"))


def repeated_spans(documents: DataFrame, length: int, crowd: int = 4000) -> DataFrame:
    """Spans (``doc_id``, ``start``, ``stop``) covered by passages that also start elsewhere; they may overlap.

    Seeds with over ``crowd`` different stretches are compared passage by passage.
    """
    stretches = staged(find_stretches(documents, length), "stretches")
    # Written out, as Spark splits a very common seed only in a join that reads both sides straight from a shuffle.
    seeds = staged(stretches.groupBy("seed").agg(
        F.count(F.lit(1)).alias("n"), (F.min("digest") != F.max("digest")).alias("differ")).where("n > 1"), "shared-seeds")
    shared = staged(stretches.join(seeds.select("seed", "differ"), "seed"), "shared-stretches")
    stop = F.col("start") + F.col("passages") + length - 1
    alike = shared.where("not differ").select("doc_id", "start", stop.alias("stop"))
    kinds = staged(shared.where("differ").groupBy("seed", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "passages", "seed_at")).alias("one")), "stretch-kinds")
    copied = shared.where("differ").join(kinds.where("n > 1").select("seed", "digest"), ["seed", "digest"]).select("doc_id", "start", stop.alias("stop"))
    crowded = kinds.groupBy("seed").agg((F.count(F.lit(1)) > crowd).alias("crowded"))
    # One text for each kind of stretch, cut from a document that has it.
    wanted = kinds.join(crowded, "seed").groupBy(F.col("one.doc_id").alias("_id")).agg(
        F.collect_list(F.struct("seed", "crowded", "one.start", "one.passages", "one.seed_at")).alias("wanted"))
    texts = staged(documents.join(wanted, F.col("doc_id") == F.col("_id")).select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w")).select(
        "doc_id", "w.seed", "w.crowded", "w.start", "w.seed_at",
        F.substring("text", F.col("w.start").cast("int") + 1, F.col("w.passages") + length - 1).alias("data")), "stretch-texts")
    texts = staged(with_common_parts(texts, length), "compared-texts")
    return alike.union(copied).union(compare_stretches(texts.where("not crowded"), length)).union(
        compare_passages(texts.where("crowded"), length))


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns ``doc_id``, ``kept`` (the remaining bytes, which may cut a letter),
    ``n_bytes``, ``n_removed`` and ``spans`` (start and stop of each run removed).
    Overlapping repeats count, also within a document, and all are judged on the
    input.  Ids must be unique and not null.  Null texts are empty; texts shorter
    than ``length`` stay whole.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = repeated_spans(rows, length).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "stop")).alias("found"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for id_, data, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "found"))):
                runs: list[list[int]] = []
                for a, b in sorted((s["start"], s["stop"]) for s in found or ()):
                    if runs and a <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], b)
                    else:
                        runs.append([a, b])
                edges = [0, *(x for r in runs for x in r), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((id_, kept, len(data), len(data) - len(kept), [{"start": a, "stop": b} for a, b in runs]))
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 5, (pa.int64(), pa.binary(), pa.int64(), pa.int64(), span))],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "spans"])

    return rows.join(found, F.col("doc_id") == F.col("_id"), "left").select("doc_id", F.col("text").cast("binary").alias("text"), "found").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<start:long,stop:long>>")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without its repeated passages of 200 bytes."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
