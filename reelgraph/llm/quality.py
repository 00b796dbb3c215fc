"""Quality of documents by ordinal regression on graded ratings.

A cumulative-link model: each grade boundary has a threshold, the thresholds are
ordered, and all share one score, the sum of weights of hashed text features.
The chance that a document reaches grade k is the logistic function of its score
less the k-th threshold.
"""

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1 << 18
KNOWN_WORDS = 300_000


def _slot(feature: str) -> int:
    return xxhash.xxh64_intdigest(feature.encode("utf-8", "replace")) % DIMENSIONS


class TextFeatures:
    """Slots and values of a text: which words and word beginnings occur, and the share of words of each shape.

    A shape tells capitals and the marks that end a word; a word that repeats
    the one before it has a shape of its own.
    """

    def __init__(self):
        self.known: dict[str, tuple[int, int, int]] = {}
        self.repeat = _slot("shape repeat")

    def _look_up(self, word: str) -> tuple[int, int, int]:
        core = word.strip(string.punctuation)
        marks = word[len(word.rstrip(string.punctuation)):][:3] if core else word[:3]
        shape = "capitals" if len(core) > 1 and core.isupper() else "digits" if core.isdigit() else "plain"
        return _slot("word " + core.lower()), _slot("start " + core[:4].lower()), _slot(f"shape {shape} {marks}")

    def __call__(self, text: str | None) -> tuple[list[int], list[float]]:
        words = (text or "").split()
        if not words:
            return [], []
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        counts = Counter(words)
        for word in counts:
            if word not in self.known:
                self.known[word] = self._look_up(word)
        present, shapes = set(), Counter()
        for word, n in counts.items():
            slot, start, shape = self.known[word]
            present.add(slot)
            present.add(start)
            shapes[shape] += n
        shapes[self.repeat] = sum(map(str.__eq__, words, words[1:]))
        return [*present, *shapes], [1.0] * len(present) + [n * 10 / len(words) for n in shapes.values()]


@dataclass(frozen=True)
class GradeModel:
    """``thresholds`` separates the grades 0, 1, ... len(thresholds)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, slots: list[int], values: list[float]) -> np.ndarray:
        """Chance to reach each grade above 0."""
        return _logistic(float(self.weights[slots] @ np.array(values)) - self.thresholds if slots else -self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_features(grade: np.ndarray, row: np.ndarray, slot: np.ndarray, value: np.ndarray, least: float) -> np.ndarray:
    """Which slots part the documents that just reach a grade from the better ones, by ``least`` standard errors or more."""
    telling = np.zeros(DIMENSIONS, bool)
    for k in range(1, int(grade.max()) + 1):
        among, better = grade >= k - 1, grade >= k
        n, share = among.sum(), better.sum() / max(among.sum(), 1)
        inside = among[row]
        r, s, v = row[inside], slot[inside], value[inside]
        tie = np.bincount(s, v * (better[r] - share), DIMENSIONS)
        spread = np.bincount(s, v * v, DIMENSIONS) - np.bincount(s, v, DIMENSIONS) ** 2 / max(n, 1)
        telling |= tie**2 > least**2 * share * (1 - share) * np.maximum(spread, 1e-9)
    return telling


def fit(grade: np.ndarray, row: np.ndarray, slot: np.ndarray, value: np.ndarray, turns: int = 500, rate: float = 0.05, penalty: float = 1e-4,
        least_errors: float = 4.0) -> GradeModel:
    """Fit the grades of the rated documents by gradient steps on the likelihood.

    Their features come as flat arrays: the ``row`` of the document in ``grade``, ``slot`` and ``value``.

    Only features with a clear tie to the grades get a weight: the many rare
    words would fit the sample's chance, not the grades.
    """
    telling = telling_features(grade, row, slot, value, least_errors)[slot]
    row, value, slot = row[telling], value[telling], slot[telling]
    used, slot = np.unique(slot, return_inverse=True)
    top = int(grade.max())
    share = np.array([np.mean(grade >= k) for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    start = np.log((1 - share) / share)
    # The first threshold, then the logarithms of the gaps, which keep them in order.
    at = np.concatenate((np.zeros(len(used)), start[:1], np.log(np.diff(start).clip(1e-2))))
    first, second = np.zeros_like(at), np.zeros_like(at)
    for turn in range(1, turns + 1):
        weights, gaps = at[:len(used)], np.exp(at[len(used) + 1:])
        thresholds = np.concatenate(([-np.inf], at[len(used)] + np.concatenate(([0], np.cumsum(gaps))), [np.inf]))
        score = np.bincount(row, weights[slot] * value, len(grade))
        upper, lower = _logistic(thresholds[grade + 1] - score), _logistic(thresholds[grade] - score)
        likely = np.maximum(upper - lower, 1e-9)
        by_threshold = np.bincount(grade + 1, -upper * (1 - upper) / likely, top + 2) + np.bincount(grade, lower * (1 - lower) / likely, top + 2)
        tail = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        slope = np.concatenate((np.bincount(slot, (1 - upper - lower)[row] * value, len(used)), tail[:1], tail[1:] * gaps)) / len(grade)
        slope[:len(used)] += penalty * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        at = at - rate * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    weights = np.zeros(DIMENSIONS)
    weights[used] = at[:len(used)]
    return GradeModel(weights, at[len(used)] + np.concatenate(([0], np.cumsum(np.exp(at[len(used) + 1:])))))


def train(documents: DataFrame, ratings: DataFrame, sample: int = 12_000) -> GradeModel | None:
    """A model of ``ratings`` (doc_id, grade from 0), or None if they hold fewer than two grades.

    At most ``sample`` ratings are used, chosen by a hash of the id, so that
    reruns agree; the driver receives the hashed features of those documents.
    """
    chosen = ratings.where("doc_id is not null and grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures()
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("grade"), pa.array([f[0] for f in found], pa.list_(pa.int32())),
                 pa.array([f[1] for f in found], pa.list_(pa.float32()))], ["doc_id", "grade", "slots", "weights"])

    rated = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(
        chosen.select("doc_id", F.col("grade").cast("int").alias("grade")), "doc_id")
    table = rated.select(F.col("doc_id").cast("long").alias("doc_id"), "grade", "text").mapInArrow(
        extract, "doc_id long, grade int, slots array<int>, weights array<float>").toArrow().sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    grades = table.column("grade").to_numpy()
    if len(np.unique(grades)) < 2:
        return None
    # Flat arrays of four bytes an entry: as Python lists the features would take many times the memory.
    slots, weights = (table.column(c).combine_chunks() for c in ("slots", "weights"))
    row = np.repeat(np.arange(len(grades), dtype=np.int32), slots.value_lengths().to_numpy())
    return fit(grades, row, slots.flatten().to_numpy(), weights.flatten().to_numpy())


def grade(documents: DataFrame, model: GradeModel | None, least: int, chance: float = 0.5) -> DataFrame:
    """``documents`` with ``expected_grade``, ``tail_probability`` and ``accepted``.

    ``tail_probability`` is the chance that a document deserves grade ``least``
    or better; it is accepted if that is ``chance`` or more.  Without a model
    both figures are null and every document is accepted.  Null texts count as
    empty: they have no features and get the score 0.  Columns of ``documents``
    with one of these names are replaced.
    """
    kept = [c for c in documents.columns if c.lower() not in ("expected_grade", "tail_probability", "accepted")]
    documents = documents.select(*kept)
    if model is None:
        return documents.withColumns({"expected_grade": F.lit(None).cast("double"), "tail_probability": F.lit(None).cast("double"), "accepted": F.lit(True)})
    weights, thresholds = model.weights.astype(np.float32), model.thresholds

    @F.pandas_udf("expected double, tail double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features, own = TextFeatures(), GradeModel(weights, thresholds)
        for texts in batches:
            reached = [own.chances(*features(t)) for t in texts]
            yield pd.DataFrame({"expected": [float(r.sum()) for r in reached], "tail": [float(r[least - 1]) if least else 1.0 for r in reached]})

    return documents.withColumn("_grade", judge(F.col("text").cast("string"))).withColumns({
        "expected_grade": F.col("_grade.expected"), "tail_probability": F.col("_grade.tail"),
        "accepted": F.col("_grade.tail") >= chance}).drop("_grade")


def graded_labels(labels: DataFrame) -> DataFrame:
    """Grades from two yes-or-no ratings: 0 poor, 1 well written but toxic, 2 well written and clean."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2).alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its expected grade and whether it is fit for training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(documents, graded_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    return grade(documents, model, least=2).select("doc_id", "expected_grade", "tail_probability", F.col("accepted").alias("kept"))
