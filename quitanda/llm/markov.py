"""Score texts with a hidden Markov language model trained on the whole corpus.

A hidden state emits a word class, and the class emits the word by its corpus
count. Frequent words are classes of their own; all others share a class with words
that begin alike. The class table therefore has a fixed size, while word counts
cover every word. Baum-Welch trains the states: tasks return expected counts, and
Spark adds them up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.chains import Lanes
from quitanda.llm.common import ascii_words, fold, read_table, slices, stored, text_bytes

STATES = 8
OWN_CLASS = 4096  # most frequent words with a class of their own
SHARED = 1024  # classes of all other words
KNOWN_HERE = 65_536  # most frequent words whose counts every task holds; the rest are joined
ROUNDS = 9
END = b" "  # no word contains a blank


def shape(word: bytes) -> int:
    """The shared class of a word: its first three bytes, hashed."""
    return OWN_CLASS + crc32(word[:3]) % SHARED


@dataclass
class Vocabulary:
    """Counts of frequent words, and the smoothed size of each class."""

    tokens: int
    types: int
    known: dict[bytes, int] = field(default_factory=dict)
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0))
    classes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    class_size: np.ndarray = field(default_factory=lambda: np.ones(OWN_CLASS + SHARED))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word among the frequent ones (-1: none), and its class."""
        ids = np.fromiter(map(self.known.get, words, [-1] * len(words)), np.int64, len(words))
        classes = self.classes[ids] if len(self.classes) else np.zeros(len(ids), np.int64)
        rare = np.flatnonzero(ids < 0)
        classes[rare] = [shape(words[i]) for i in rare.tolist()]
        return ids, classes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                          ["word", "count"])
    counts: Counter = Counter()
    for batch in batches:
        for text in text_bytes(batch):
            counts.update(ascii_words(text))
            counts[END] += 1
            if len(counts) > 500_000:
                yield rows(counts)
                counts = Counter()
    if counts:
        yield rows(counts)


def count_words(docs: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Counts of all words of ``docs`` (word, count), stored, and their summary for the tasks."""
    words = stored(docs.select("text").mapInArrow(_count_words, "word binary, count long")
                   .groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    top = words.orderBy(F.desc("count"), "word").limit(KNOWN_HERE).collect()
    total = words.agg(F.sum("count"), F.count("*")).first()
    vocabulary = Vocabulary(total[0] or 0, total[1], {bytes(r["word"]): i for i, r in enumerate(top)},
                            np.array([r["count"] for r in top], np.float64),
                            np.array([i if i < OWN_CLASS else shape(bytes(r["word"])) for i, r in enumerate(top)], np.int64))
    size = vocabulary.class_size
    size[:min(len(top), OWN_CLASS)] += vocabulary.counts[:OWN_CLASS] + 1
    own = {bytes(r["word"]) for r in top[:OWN_CLASS]}

    def by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(OWN_CLASS + SHARED)
        for batch in batches:
            for word, count in zip(batch.column("word").to_pylist(), batch.column("count").to_pylist(), strict=True):
                if word not in own:
                    sums[shape(word)] += count + 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sums)), pa.array(sums[sums > 0])], ["class", "size"])
    for row in words.mapInArrow(by_shape, "class long, size double").groupBy("class").agg(F.sum("size")).collect():
        size[row[0]] += row[1]
    return words, vocabulary


@dataclass
class Model:
    """Start, transition and class-emission probabilities (classes by states)."""

    first: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def first_model() -> Model:
    """Sticky states with randomly tilted emissions, so that training can tell them apart."""
    emit = np.random.default_rng(7).gamma(1.0, 1.0, (OWN_CLASS + SHARED, STATES)) + 0.2
    step = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(step, 0.9)
    return Model(np.full(STATES, 1 / STATES), step, emit / emit.sum(0))


def _encoded(batch: pa.RecordBatch, vocabulary: Vocabulary) -> Iterator[tuple[int, list, np.ndarray, np.ndarray, Lanes]]:
    texts = text_bytes(batch)
    for i, j in slices([len(t) for t in texts], 1 << 22):
        words = [[*ascii_words(t), END] for t in texts[i:j]]
        lanes = Lanes(np.array([len(w) for w in words]))
        flat = [w for doc in words for w in doc]
        ids, classes = vocabulary.encode(flat)
        yield i, flat, ids, classes, lanes


def _classes(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The word classes of each text, two bytes a word, so that no round has to split texts again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [vocabulary.encode([*ascii_words(t), END])[1].astype("<u2").tobytes() for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["classes"])
    return run


def by_length(texts: list[bytes], most: int) -> Iterator[list[bytes]]:
    """Slices of texts of like length: a slice takes as many steps as its longest text has words."""
    texts = sorted(texts, key=len)
    for i, j in slices([len(t) for t in texts], most):
        yield texts[i:j]


def retrained(encoded: DataFrame, model: Model) -> Model:
    """One Baum-Welch round over ``encoded`` (classes): expected counts of each task, added up by Spark, become the new model."""
    # Only the ratio between states matters here, so each class is scaled to keep single precision exact enough.
    scores = np.ascontiguousarray((model.emit / model.emit.max(1, keepdims=True)).T, np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, step, emit = np.zeros_like(model.first), np.zeros_like(model.step), np.zeros_like(model.emit.T)
        for batch in batches:
            for texts in by_length(batch.column("classes").to_pylist(), 1 << 21):
                classes = np.frombuffer(b"".join(texts), "<u2")
                lanes = Lanes(np.array([len(t) // 2 for t in texts]))
                ordered = np.empty(len(classes), np.int64)
                ordered[lanes.place] = classes
                states, moves = lanes.expected(scores[:, ordered], model.first, model.step)
                first += states[:, :lanes.width[0]].sum(1)
                step += moves
                for k in range(STATES):
                    emit[k] += np.bincount(ordered, states[k], emit.shape[1])
        every = np.concatenate([first, step.ravel(), emit.T.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(every)), pa.array(every[every > 0])], ["at", "value"])

    sums = np.zeros(model.first.size + model.step.size + model.emit.size)
    for row in encoded.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        sums[row[0]] = row[1]
    first, step, emit = np.split(sums, np.cumsum([STATES, STATES * STATES]))
    step, emit = step.reshape(STATES, STATES) + 0.1, emit.reshape(-1, STATES)
    # Each state also gets about 100 observations spread over the classes like the whole corpus.
    emit = emit + (emit.sum(1, keepdims=True) + 1) / (emit.sum() + len(emit)) * 100
    return Model((first + 0.1) / (first + 0.1).sum(), step / step.sum(1, keepdims=True), emit / emit.sum(0))


def train(docs: DataFrame, vocabulary: Vocabulary) -> Model:
    """Baum-Welch with every round over all documents."""
    model = first_model()
    encoded = stored(docs.select("text").mapInArrow(_classes(vocabulary), "classes binary"), "training-classes")
    for _ in range(ROUNDS):
        model = retrained(encoded, model)
    return model


SCORES = ("row long, doc_id long, n_tokens long, known_here long, log_counts double, log_classes double, "
          "log_states double, rare array<long>")


def score_texts(docs: DataFrame, usable: Column) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text) under a model of the ``usable`` rows.

    Returns doc_id, n_tokens (words and one end), n_known (of them seen in training),
    train_tokens, base_score (add-one word counts) and score (the hidden Markov model).
    Words are split at ASCII white space, with A-Z in lower case. A word unseen in
    training is one unknown word of its class. Null and empty texts are an end alone.
    Repeated rows and null ids are scored like any other. Without usable rows every
    word is unknown.
    """
    words, vocabulary = count_words(docs.where(usable))
    model = train(docs.where(usable), vocabulary)
    log_counts, log_size = np.log10(vocabulary.counts + 1), np.log10(vocabulary.class_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for i, flat, ids, classes, lanes in _encoded(batch, vocabulary):
                n = len(lanes.sizes)
                ordered = np.empty_like(classes)
                ordered[lanes.place] = classes
                _, scale = lanes.forward(model.emit[ordered], model.first, model.step)
                here = ids >= 0
                sums = [np.bincount(lanes.owner[here], weights, n) for weights in (None, log_counts[ids[here]])]
                rare = np.flatnonzero(~here)
                hashes = np.array([digest(flat[k], 42) for k in rare.tolist()], np.uint64).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.bincount(lanes.owner[rare], minlength=n))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), batch.column("doc_id").slice(i, n), pa.array(lanes.sizes),
                     pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(float)),
                     pa.array(np.bincount(lanes.owner, log_size[classes], n)),
                     pa.array(lanes.log_likelihood(scale) / np.log(10)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes))],
                    [c.split()[0] for c in SCORES.split(", ")])
                row += n

    scored = stored(docs.select("doc_id", "text").mapInArrow(run, SCORES), "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("hash"))
            .join(words.select(F.xxhash64("word").alias("hash"), "count"), "hash")
            .groupBy("row").agg(F.count("*").alias("known_far"), F.sum(F.log10(F.col("count") + 1)).alias("log_far")))
    known = F.col("log_counts") + F.coalesce("log_far", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known_here") + F.coalesce("known_far", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (known - F.col("n_tokens") * F.lit(float(np.log10(vocabulary.tokens + vocabulary.types + 1)))).alias("base_score"),
        (known + F.col("log_states") - F.col("log_classes")).alias("score"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model score of every document; one fold of seven is held out from training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 7) == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
