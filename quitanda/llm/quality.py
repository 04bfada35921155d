"""Score text quality with random-indexing word vectors and a small neural network.

Every word owns a sparse random index vector. A word's vector is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike get
alike vectors. A document is the mean and spread of its word vectors; a two-layer
network, trained on labelled documents, turns that into a calibrated probability.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quitanda.llm.common import fold, labelled_sample, read_table, slices, small_batches, text_bytes

DIMS = 32
BUCKETS = 1 << 13  # words share this many vectors by hash, so the table has a fixed size
NEIGHBOURS = 2
SAMPLE = 20_000  # labelled documents to fit on, at most
HIDDEN = 32
EPOCHS = 40
ACCEPT = 0.7
LETTERS = (string.ascii_letters + string.digits).encode()


def tokens(text: bytes) -> np.ndarray:
    """Buckets of the words of a text as written, then of the marks and accents left without its letters."""
    marks = text.translate(None, LETTERS).split()
    found = [crc32(w) for w in text.split()] + [crc32(w, 1) for w in marks]
    return np.array(found, dtype=np.int64) % BUCKETS


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the two non-zero entries of each bucket's index vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMS, (BUCKETS, 2)), rng.choice([-1.0, 1.0], (BUCKETS, 2))


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = index_vectors()
    sums = np.zeros(BUCKETS * DIMS)
    seen = np.zeros(BUCKETS)
    for batch in small_batches(batches):
        texts = text_bytes(batch)
        for i, j in slices([len(t) for t in texts], 1 << 19):
            gap = np.full(NEIGHBOURS, -1)
            words = np.concatenate([x for t in texts[i:j] for x in (tokens(t), gap)])
            seen += np.bincount(words[words >= 0], minlength=BUCKETS)
            for step in range(1, NEIGHBOURS + 1):
                for word, near in ((words[step:], words[:-step]), (words[:-step], words[step:])):
                    both = (word >= 0) & (near >= 0)
                    word, near = word[both], near[both]
                    for k in range(2):
                        sums += np.bincount(word * DIMS + places[near, k], signs[near, k], BUCKETS * DIMS)
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), *(pa.array(c) for c in sums.reshape(BUCKETS, DIMS)[used].T)],
        ["bucket", *(f"d{i}" for i in range(DIMS))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector of length 1 per bucket, from the neighbours of its words in all of ``docs``."""
    columns = [f"d{i}" for i in range(DIMS)]
    partial = docs.select("text").mapInArrow(_context_sums, f"bucket long, {', '.join(f'{c} double' for c in columns)}")
    vectors = np.zeros((BUCKETS, DIMS), np.float32)
    for row in partial.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in columns)).toLocalIterator():
        vectors[row[0]] = row[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def features(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, and its length on a log scale."""
    out = np.zeros((len(texts), 2 * DIMS + 1), np.float32)
    for i, j in slices([len(t) for t in texts], 1 << 18):
        ids = [tokens(t) for t in texts[i:j]]
        sizes = np.array([len(x) for x in ids])
        full = i + np.flatnonzero(sizes)
        if len(full):
            sizes = sizes[sizes > 0][:, None]
            drawn = vectors[np.concatenate(ids)]
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            mean = np.add.reduceat(drawn, starts, dtype=np.float64) / sizes
            square = np.add.reduceat(drawn * drawn, starts, dtype=np.float64) / sizes
            out[full] = np.hstack([mean, np.sqrt(np.maximum(square - mean ** 2, 0)), np.log(sizes)])
    return out


@dataclass
class Network:
    """A two-layer network whose probabilities are softened by a fitted temperature."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, held: np.ndarray) -> Network:
    """Fit on the rows outside ``held`` with Adam, then the temperature on ``held``.

    With a single label, or none, every text scores the share of label 1 (0.5 for none).
    """
    rng = np.random.default_rng(5)
    width = x.shape[1] if len(x) else 2 * DIMS + 1
    weights = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if len(np.unique(y)) < 2:
        weights[3][0] = 0.0 if not len(y) else 30.0 * (2 * y[0] - 1)
        return Network(np.zeros(width), np.ones(width), weights)
    net = Network(x.mean(0), x.std(0) + 1e-3, weights)
    fit = np.flatnonzero(~held) if 0 < held.sum() < len(y) else np.arange(len(y))
    scaled = (x - net.centre) / net.scale
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for _ in range(EPOCHS):
        rng.shuffle(fit)
        for rows in np.array_split(fit, max(1, len(fit) // 128)):
            step += 1
            hidden = np.tanh(scaled[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3][0], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden ** 2)
            slopes = [scaled[rows].T @ back, back.sum(0), hidden.T @ error, np.array([error.sum()])]
            for w, slope, m in zip(weights, slopes, moments, strict=True):
                slope = slope + 1e-4 * w
                m[0] = 0.9 * m[0] + 0.1 * slope
                m[1] = 0.999 * m[1] + 0.001 * slope ** 2
                w -= 0.003 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    check = np.flatnonzero(held) if held.any() else fit
    logits, truth = net.logits(x[check]), y[check]
    heats = np.geomspace(0.25, 8, 60)
    net.temperature = float(min(heats, key=lambda h: np.logaddexp(0, (1 - 2 * truth) * logits / h).mean()))
    return net


def quality_model(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE
                  ) -> tuple[np.ndarray, Network]:
    """Word vectors of the whole corpus, and a network fitted on at most ``sample`` labelled documents."""
    vectors = word_vectors(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("part"), pa.array(list(features(text_bytes(batch), vectors)))],
                ["label", "part", "x"])
    rows = (labelled_sample(docs, labels, "quality", usable, sample)
            .mapInArrow(run, "label int, part long, x array<float>").orderBy("part", "label", "x").toArrow())
    x = np.array(rows["x"].to_pylist(), np.float64).reshape(len(rows), 2 * DIMS + 1)
    return vectors, train_network(x, rows["label"].to_numpy().astype(float), rows["part"].to_numpy() == 0)


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with a column ``quality_score`` (0 to 1) that replaces any of that name.

    ``docs`` needs doc_id and text; ``labels`` doc_id and quality (0 or 1; other values
    are skipped). Only label rows that meet ``usable`` are learned from. Null and empty
    texts are scored like texts of no words. All rows and other columns pass through.
    """
    vectors, net = quality_model(docs, labels, usable, sample)
    rest = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = net.predict(features(text_bytes(batch), vectors))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "quality_score"])
    return rest.mapInArrow(run, T.StructType([*rest.schema, T.StructField("quality_score", T.DoubleType())]))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; one fold of four is held out from learning."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = score_quality(docs, read_table(spark, source_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"))
