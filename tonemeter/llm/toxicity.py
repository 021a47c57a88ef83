"""Toxicity scores from subword-bag embeddings and a linear softmax, trained together in numpy.

A word is the bag of its character n-grams (2 to 5 bytes, with marks at both ends), so a misspelt or
inflected insult that was never seen still shares most of its vectors with known ones. A few words in
a row form a passage, whose embedding is the mean of its words'. Labels belong to whole texts, but one
insult in a long text is enough; a text is therefore as toxic as its worst passage. Training first
takes every passage at its text's label, then only the worst passage of a toxic text as an example.

Words of more than ``MOST_LETTERS`` bytes, as in scripts without spaces, are read as overlapping pieces of
that length, each like a word of its own, so an insult anywhere in them counts. Repeated rows get equal scores.

Only labelled texts that are not held out are used for training, and at most ``TRAINING_TEXTS`` of them
for each label. Everything else works on all texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemeter.llm.labels import held_out, training_sample
from tonemeter.llm.shared import read_table
from tonemeter.llm.terms import term_hashes
from tonemeter.llm.words import blocks, mix, word_hashes, word_spans

BUCKETS = 1 << 18
DIMENSIONS = 12
SIZES = (2, 3, 4, 5)
PASSAGE = 6
TRAINING_TEXTS = 3000
MOST_LETTERS = 24


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of words of at most ``MOST_LETTERS`` bytes, and the word that each belongs to."""
    lengths = ends - starts
    width = MOST_LETTERS + 2
    letters = np.zeros((len(starts), width), np.uint64)
    places = np.arange(1, width - 1)
    source = np.minimum(starts[:, None] + places - 1, len(data) - 1)
    letters[:, 1:-1] = np.where(places <= lengths[:, None], data[source].astype(np.uint64) + 1, 0)
    letters[:, 0] = 300
    letters[np.arange(len(starts)), lengths + 1] = 301
    grams, owners, total = [], [], np.zeros_like(letters)
    for size in range(1, max(SIZES) + 1):
        total = total[:, : width - size + 1] * np.uint64(1000003) + letters[:, size - 1 :]
        if size in SIZES:
            word, place = np.nonzero(np.arange(width - size + 1) + size <= lengths[:, None] + 2)
            grams.append(mix(total[word, place] + np.uint64(size)) % np.uint64(BUCKETS))
            owners.append(word)
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(grams).astype(np.int32)[order], owners[order].astype(np.int32)


def split_long_words(data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same words, with overlapping pieces in place of those that are too long."""
    step = MOST_LETTERS // 2
    count = np.maximum(-(-(ends - starts) // step) - 1, 1)
    if (ends - starts <= MOST_LETTERS).all():
        return hashes, starts, ends, bounds
    firsts = np.cumsum(count) - count
    owner = np.repeat(np.arange(len(starts)), count)
    pieces = starts[owner] + step * (np.arange(len(owner)) - firsts[owner])
    stops = np.where(count[owner] > 1, np.minimum(pieces + MOST_LETTERS, ends[owner]), ends[owner])
    hashes, long = hashes[owner], np.flatnonzero(count[owner] > 1)
    hashes[long] = term_hashes(data, pieces[long], stops[long] - pieces[long])
    return hashes, pieces, stops, np.append(firsts, len(owner))[bounds]


class Words:
    """The words of a block of texts: ``ids`` in order, ``bounds`` of the texts, and the n-grams of each distinct word."""

    def __init__(self, data: np.ndarray, rows: np.ndarray) -> None:
        hashes, self.bounds = word_hashes(data, rows)
        starts, ends, _ = word_spans(data, rows)
        hashes, starts, ends, self.bounds = split_long_words(data, hashes, starts, ends, self.bounds)
        _, first, self.ids = np.unique(hashes, return_index=True, return_inverse=True)
        self.count = len(first)
        if self.count:
            self.grams, self.owners = subwords(data, starts[first], ends[first])
            self.sizes = np.bincount(self.owners, minlength=self.count)
        else:
            self.grams = self.owners = self.sizes = np.zeros(0, np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Mean n-gram weight of each word in order."""
        each = np.bincount(self.owners, weights=weights[self.grams], minlength=self.count) / np.maximum(self.sizes, 1)
        return each[self.ids]


def worst_passages(scores: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest passage mean of each text and the first word of that passage; texts without words get 0 and -1."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    worst, places = np.zeros(len(bounds) - 1), np.full(len(bounds) - 1, -1)
    for row, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if last > first:
            size = min(PASSAGE, last - first)
            means = (total[first + size : last + 1] - total[first : last + 1 - size]) / size
            places[row] = first + int(np.argmax(means))
            worst[row] = means[places[row] - first]
    return worst, places


class Model:
    """``weights``: what each n-gram adds to the log-odds; ``scale`` and ``shift`` turn a text's worst passage into a probability."""

    def __init__(self, weights: np.ndarray, scale: float, shift: float) -> None:
        self.weights, self.scale, self.shift = weights, scale, shift

    def probabilities(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * worst + self.shift, -30, 30)))


def train(texts: list[str], labels: np.ndarray, passes: int = 6, seed: int = 5) -> Model:
    """Fit embeddings and softmax to labelled texts. Without examples of both labels every text gets their share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(BUCKETS), 0.0, float(np.log(share / (1 - share))))
    draw = np.random.default_rng(seed)
    parts = [Words(data, rows) for _, data, rows in blocks(pc.utf8_lower(pa.array(texts, pa.large_string())))]
    model = _Descent(draw)
    firsts = np.cumsum([0] + [len(p.bounds) - 1 for p in parts])
    for turn in range(passes):
        weights = model.weights()
        for part_number in draw.permutation(len(parts)).tolist():
            part = parts[part_number]
            target = labels[firsts[part_number] : firsts[part_number + 1]]
            _, worst = worst_passages(part.scores(weights), part.bounds)
            lengths = np.diff(part.bounds)
            rows = np.flatnonzero(lengths)
            random = np.repeat(rows, 12)
            starts = part.bounds[random] + (draw.random(len(random)) * np.maximum(lengths[random] - PASSAGE + 1, 1)).astype(np.int64)
            if turn >= 2:
                clean = target[random] == 0
                random, starts = random[clean], starts[clean]
                again = np.repeat(rows, 3)
                random, starts = np.concatenate([random, again]), np.concatenate([starts, worst[again]])
            order = draw.permutation(len(random))
            for some in np.array_split(order, max(1, len(order) // 128)):
                model.step(part, random[some], starts[some], target[random[some]], 0.05)
    weights = model.weights()
    worst = np.concatenate([worst_passages(p.scores(weights), p.bounds)[0] for p in parts])
    return Model(weights, *_calibrated(worst, labels))


class _Descent:
    """Embeddings, softmax and bias, moved together by gradients scaled by their past size (Adagrad)."""

    def __init__(self, draw: np.random.Generator) -> None:
        self.embeddings = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.softmax = draw.normal(0, 0.3, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)
        self.past = [np.full(BUCKETS, 1e-8, np.float32), np.full((DIMENSIONS, 2), 1e-8, np.float32), np.full(2, 1e-8, np.float32)]

    def weights(self) -> np.ndarray:
        """What each n-gram adds to the log-odds."""
        return (self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float64)

    def step(self, part: Words, rows: np.ndarray, starts: np.ndarray, target: np.ndarray, rate: float) -> None:
        """Learn from a batch of passages: ``PASSAGE`` words from ``starts`` on, in the texts ``rows``."""
        places = starts[:, None] + np.arange(PASSAGE)
        inside = places < part.bounds[rows + 1][:, None]
        used, local = np.unique(part.ids[np.minimum(places, len(part.ids) - 1)][inside], return_inverse=True)
        share = np.zeros((len(rows), len(used)), np.float32)
        np.add.at(share, (np.nonzero(inside)[0], local), 1)
        share /= share.sum(axis=1, keepdims=True)
        sizes = part.sizes[used]
        starts = np.cumsum(sizes) - sizes
        grams = part.grams[np.arange(sizes.sum()) + np.repeat(part.firsts[used] - starts, sizes)]
        passages = share @ (np.add.reduceat(self.embeddings[grams], starts) / sizes[:, None].astype(np.float32))
        logits = passages @ self.softmax + self.bias
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(rows)), target] -= 1
        error /= len(rows)
        back = np.repeat((share.T @ (error @ self.softmax.T)) / sizes[:, None].astype(np.float32), sizes, axis=0)
        order = np.argsort(grams, kind="stable")
        changed, first = np.unique(grams[order], return_index=True)
        slopes = np.add.reduceat(back[order], first)
        self.past[0][changed] += (slopes**2).mean(axis=1)
        self.embeddings[changed] -= rate * slopes / np.sqrt(self.past[0][changed])[:, None]
        for value, slope, past in ((self.softmax, passages.T @ error, self.past[1]), (self.bias, error.sum(axis=0), self.past[2])):
            past += slope**2
            value -= rate * slope / np.sqrt(past)


def _calibrated(worst: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic curve from worst passages to labels, by Newton's method with a slight pull to 0."""
    spread = worst.std() or 1.0
    x = np.stack([(worst - worst.mean()) / spread, np.ones(len(worst))], axis=1)
    fit = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * fit
        fit += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(fit[0] / spread), float(fit[1] - fit[0] * worst.mean() / spread)


def _scorer(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in blocks(pc.utf8_lower(batch.column("text"))):
                words = Words(data, rows)
                worst, _ = worst_passages(words.scores(model.weights), words.bounds)
                ids = batch.column("doc_id").slice(first, len(worst))
                yield pa.RecordBatch.from_arrays([ids, pa.array(model.probabilities(worst))], ["doc_id", "score"])

    return score


def score_toxicity(documents: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> DataFrame:
    """``doc_id, score`` for every row of ``documents``, from a model trained on ``labels`` (``doc_id, toxic``).

    A null or empty text has no passage and gets the score of a text with nothing for or against it.
    """
    rows = training_sample(documents, labels, "toxic", most)
    model = train([row["text"] for row in rows], np.array([row["label"] for row in rows], np.int64))
    return documents.select("doc_id", "text").mapInArrow(_scorer(model), "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the mark of those on which the model can be judged."""
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
