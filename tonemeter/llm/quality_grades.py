"""Quality grades by ordinal regression on hashed text features.

One weight vector gives each text a level; ordered thresholds cut the levels into grades. So a rating
of "good" also says "better than middling", and all grades share what is learnt about words. The
result is the chance of reaching each grade and the expected grade, by which texts can be selected.

Features are hashed into one vector: the distinct words, the shapes of words (case, digits and symbols
at both ends), and how often a word or an eight-word passage repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemeter.llm.labels import held_out, training_sample
from tonemeter.llm.shared import read_table
from tonemeter.llm.words import blocks, mix, window_hashes, word_hashes, word_spans

BUCKETS = 1 << 18
#: At most so many labelled texts of each grade are used for training.
TRAINING_TEXTS = 3000
WINDOW = 8

#: Byte classes: lower case (and other scripts), upper case, digits; symbols stand for themselves.
_CLASSES = np.arange(256, dtype=np.uint64)
_CLASSES[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CLASSES[ord("0") : ord("9") + 1] = ord("0")


def features(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and value of all features of a block of texts, in order of the texts."""
    words, bounds = word_hashes(data, rows)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(words):
        return text, text, np.zeros(0)
    starts, ends, _ = word_spans(data, rows)
    corners = (starts, np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1)
    shapes = np.zeros(len(words), np.uint64)
    for corner in corners:
        shapes = shapes * np.uint64(256) + _CLASSES[data[corner]]
    echoes = np.zeros(len(words), bool)
    echoes[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    windows = window_hashes(words, WINDOW)
    passages = mix(windows ^ text[: len(windows)].astype(np.uint64))
    _, again, times = np.unique(passages, return_inverse=True, return_counts=True)
    repeats = np.zeros(len(words), bool)
    repeats[: len(windows)] = times[again] > 1

    size = np.uint64(BUCKETS)
    distinct = np.unique(text.astype(np.uint64) * size + words % size)
    owner = (distinct // size).astype(np.int64)
    kinds = np.bincount(owner, minlength=len(counts))
    found = [(owner, (distinct % size).astype(np.int64), 1 / np.sqrt(kinds[owner]))]
    share = 4 / counts[text]
    shaped, inverse = np.unique(text.astype(np.uint64) * size + mix(shapes) % size, return_inverse=True)
    found.append(((shaped // size).astype(np.int64), (shaped % size).astype(np.int64), np.bincount(inverse, share)))
    for bucket, marks in ((1, echoes), (2, repeats)):
        found.append((np.arange(len(counts)), np.full(len(counts), bucket), np.bincount(text[marks], share[marks], len(counts))))
    text, bucket, value = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.argsort(text, kind="stable")
    return text[order], bucket[order], value[order]


class OrdinalModel:
    """``weights`` of the buckets, and ascending ``thresholds`` between neighbouring grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray) -> None:
        self.weights, self.thresholds = weights, thresholds

    def reached(self, levels: np.ndarray) -> np.ndarray:
        """Chance of reaching each grade above the lowest, one column for each."""
        return 1 / (1 + np.exp(-np.clip(levels[:, None] - self.thresholds, -30, 30)))

    def levels(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        text, bucket, value = features(data, rows)
        return np.bincount(text, self.weights[bucket] * value, len(rows) - 1)


def train(texts: list[str], grades: np.ndarray, count: int, passes: int = 15, seed: int = 3) -> OrdinalModel:
    """Fit grades 0 .. count - 1 by gradient descent on the cumulative-link likelihood."""
    draw = np.random.default_rng(seed)
    weights, past = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    # The first threshold and the logarithms of the steps to the next ones, which keeps them in order.
    cuts, cuts_past = np.zeros(count - 1), np.full(count - 1, 1e-8)
    parts = [(*features(data, rows), len(rows) - 1) for _, data, rows in blocks(pa.array(texts, pa.large_string()))]
    text, first = [], 0
    for part in parts:
        text.append(part[0] + first)
        first += part[3]
    text = np.concatenate([*text, np.zeros(0, np.int64)])
    bucket, value = (np.concatenate([*(part[k] for part in parts), np.zeros(0)]) for k in (1, 2))
    bucket = bucket.astype(np.int64)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    for _ in range(passes if texts else 0):
        for some in np.array_split(draw.permutation(len(texts)), max(1, len(texts) // 64)):
            sizes = bounds[some + 1] - bounds[some]
            owner = np.repeat(np.arange(len(some)), sizes)
            place = np.arange(len(owner)) + np.repeat(bounds[some] - np.cumsum(sizes) + sizes, sizes)
            levels = np.bincount(owner, weights[bucket[place]] * value[place], len(some))
            thresholds = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
            reached = OrdinalModel(weights, thresholds).reached(levels)
            tails = np.concatenate([np.ones((len(some), 1)), reached, np.zeros((len(some), 1))], axis=1)
            slopes = tails * (1 - tails)
            row, grade = np.arange(len(some)), grades[some]
            chance = np.maximum(tails[row, grade] - tails[row, grade + 1], 1e-9)
            pull = (slopes[row, grade] - slopes[row, grade + 1]) / chance / len(some)
            by_cut = np.zeros((len(some), count + 1))
            by_cut[row, grade] -= slopes[row, grade] / chance
            by_cut[row, grade + 1] += slopes[row, grade + 1] / chance
            cut_slope = by_cut[:, 1:count].mean(axis=0)
            cut_slope = np.cumsum(cut_slope[::-1])[::-1] * np.concatenate([[1.0], np.exp(cuts[1:])])
            cuts_past += cut_slope**2
            cuts += 0.1 * cut_slope / np.sqrt(cuts_past)
            changed, inverse = np.unique(bucket[place], return_inverse=True)
            slope = np.bincount(inverse, pull[owner] * value[place], len(changed)) - 1e-5 * weights[changed]
            past[changed] += slope**2
            weights[changed] += 0.1 * slope / np.sqrt(past[changed])
    return OrdinalModel(weights, np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])])))


def _grader(model: OrdinalModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in blocks(batch.column("text")):
                reached = model.reached(model.levels(data, rows))
                ids = batch.column("doc_id").slice(first, len(reached))
                tails = pa.array(list(reached), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(reached.sum(axis=1)), tails], ["doc_id", "expected_grade", "reached"])

    return read


def grade_documents(documents: DataFrame, ratings: DataFrame, count: int, most: int = TRAINING_TEXTS) -> DataFrame:
    """``doc_id, expected_grade, reached`` for every row; ``reached`` has the chance of grade 1 or more, 2 or more, and so on.

    ``ratings`` has ``doc_id`` and ``grade`` from 0 to ``count - 1``. A null or empty text has no
    features and gets the level 0. Without ratings every grade is reached by the same thresholds.
    """
    rows = training_sample(documents, ratings, "grade", most)
    model = train([row["text"] for row in rows], np.array([row["label"] for row in rows], np.int64), count)
    return documents.select("doc_id", "text").mapInArrow(_grader(model), "doc_id long, expected_grade double, reached array<double>")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document: 0 is junk, 1 readable but toxic, 2 good. ``kept`` tells that it is likelier readable than junk."""
    labels = read_table(spark, folder, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    graded = grade_documents(read_table(spark, folder, "documents"), labels.select("doc_id", grade.alias("grade")), 3)
    readable, good = F.col("reached")[0], F.col("reached")[1]
    return graded.select(
        "doc_id", held_out().alias("held_out"), "expected_grade", readable.alias("readable"), good.alias("good"), (readable >= 0.5).alias("kept")
    )
