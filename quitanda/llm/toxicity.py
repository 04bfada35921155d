"""Tag toxic spans with a linear-chain conditional random field and score documents by them.

Words, and word beginnings for inflected and new forms, that stand mostly in toxic
documents are evidence. Evidence in toxic documents makes labelled tokens, from which
the field learns how evidence at, before and after a token, and the tag of its
neighbour, make it toxic. Tag probabilities of whole texts then give offending
spans and, calibrated on document labels, a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.chains import Lanes
from quitanda.llm.common import fold, labelled_sample, read_table, slices, stored, text_bytes

SAMPLE = 20_000  # labelled documents to learn from, at most
TAGGED = 3_000  # of them, documents whose tokens train the field, at most
EVIDENCE = 5_000  # words and beginnings kept as evidence, at most
LEVELS = 5  # strengths of evidence; 0 is none
PREFIXES = (4, 5, 6)  # bytes
STRETCH = 256  # training texts are cut into stretches of so many tokens
FLAGGED = 0.5
WORDS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def plain_words(text: bytes) -> bytes:
    """A-Z in lower case and ASCII marks as blanks; every byte keeps its place."""
    return text.lower().translate(WORDS)


def keys(word: bytes) -> list[bytes]:
    """What can be evidence in a word: the word itself, and its beginnings, marked by a blank."""
    return [word, *(word[:n] + b" " for n in PREFIXES if len(word) > n)]


class Levels(dict):
    """Evidence level of each word, remembered for words seen lately."""

    def __init__(self, evidence: dict[bytes, int]):
        super().__init__()
        self.evidence = evidence

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        level = self[word] = max(self.evidence.get(k, 0) for k in keys(word))
        return level

    def of(self, text: bytes) -> np.ndarray:
        words = plain_words(text).split()
        return np.fromiter(map(self.__getitem__, words), np.int8, len(words))


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(text_bytes(batch), batch.column("label").to_pylist(), strict=True):
            counts[label].update({k for w in set(plain_words(text).split()) for k in keys(w)})
            counts[label][b""] += 1
    for label, found in enumerate(counts):
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()), pa.array([label] * len(found), pa.int64()),
             pa.array(found.values(), pa.int64())], ["key", "label", "docs"])


def find_evidence(sample: DataFrame) -> dict[bytes, int]:
    """Level (1 and up) of the words and beginnings that mark toxic documents best."""
    counts = (sample.mapInArrow(_count_keys, "key binary, label long, docs long").groupBy("key")
              .agg(F.sum(F.col("docs") * F.col("label")).alias("toxic"),
                   F.sum(F.col("docs") * (1 - F.col("label"))).alias("clean")))
    counts = stored(counts.where("toxic >= 3 OR key = X''"), "toxic-evidence")
    totals = counts.where("key = X''").first()
    if not totals or not totals["toxic"] or not totals["clean"]:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (totals["clean"] / totals["toxic"]))
    doubt = 2 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = (counts.where("key <> X''").withColumn("sure_odds", odds - doubt).where("sure_odds > 1.5")
            .orderBy(F.desc("sure_odds"), "key").limit(EVIDENCE))
    return {bytes(r["key"]): min(LEVELS - 1, int(r["sure_odds"] - 0.5)) for r in best.collect()}


@dataclass
class Tagger:
    """Weights of the field (features by tags), its transitions, and the document calibration."""

    evidence: dict[bytes, int]
    weights: np.ndarray
    moves: np.ndarray
    document: np.ndarray

    def tag(self, levels: np.ndarray, lanes: Lanes) -> np.ndarray:
        """Probability of the toxic tag for every token."""
        scores = np.empty((len(levels), 2))
        scores[lanes.place] = np.exp(self.weights[_features(levels, lanes)].sum(1))
        tags, _, _ = lanes.marginals(scores, np.ones(2), np.exp(self.moves))
        return tags[lanes.place, 1]


def _features(levels: np.ndarray, lanes: Lanes) -> np.ndarray:
    """Places of the active weights: evidence at, before and after each token of its text."""
    new = np.flatnonzero(np.diff(lanes.owner))
    before, after = np.concatenate([[0], levels[:-1]]), np.concatenate([levels[1:], [0]])
    before[new + 1] = after[new] = 0
    return np.stack([levels, before + LEVELS, after + 2 * LEVELS], 1).astype(np.int64)


def train_tagger(evidence: dict[bytes, int], texts: list[np.ndarray], toxic: np.ndarray) -> Tagger:
    """Fit the field by gradient ascent on the likelihood of the labelled tokens."""
    tagger = Tagger(evidence, np.zeros((3 * LEVELS, 2)), np.zeros((2, 2)), np.zeros(3))
    texts, toxic = [t for t in texts if len(t)], toxic[[len(t) > 0 for t in texts]] if len(texts) else toxic
    if not evidence or not texts:
        return tagger
    parts = [(t[i:i + STRETCH], y) for t, y in zip(texts, toxic, strict=True) for i in range(0, len(t), STRETCH)]
    lanes = Lanes(np.array([len(p) for p, _ in parts]))
    levels = np.concatenate([p for p, _ in parts])
    tags = ((levels > 0) & np.repeat([y > 0 for _, y in parts], lanes.sizes)).astype(np.int64)
    active = _features(levels, lanes)
    inside = lanes.owner[1:] == lanes.owner[:-1]

    def totals(share: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(active.ravel(), np.repeat(share[:, k], 3), 3 * LEVELS) for k in range(2)], 1)
    seen = totals(np.eye(2)[tags])
    seen_moves = np.bincount(2 * tags[:-1][inside] + tags[1:][inside], minlength=4).reshape(2, 2)
    slopes = np.zeros((2, 3 * LEVELS + 2, 2))
    for step in range(1, 61):
        scores = np.empty((len(levels), 2))
        scores[lanes.place] = np.exp(tagger.weights[active].sum(1))
        share, moves, _ = lanes.marginals(scores, np.ones(2), np.exp(tagger.moves))
        slope = np.concatenate([seen - totals(share[lanes.place]), seen_moves - moves]) / len(parts)
        slope -= 1e-3 * np.concatenate([tagger.weights, tagger.moves])
        slopes[0] = 0.8 * slopes[0] + 0.2 * slope
        slopes[1] = 0.95 * slopes[1] + 0.05 * slope ** 2
        move = 0.3 * slopes[0] / (1 - 0.8 ** step) / (np.sqrt(slopes[1] / (1 - 0.95 ** step)) + 1e-6)
        tagger.weights += move[:-2]
        tagger.moves += move[-2:]
    return tagger


def _tagged(batch: pa.RecordBatch, tagger: Tagger, levels: Levels
            ) -> Iterator[tuple[list[bytes], list[np.ndarray], np.ndarray]]:
    """Texts of a batch in runs, with the toxic probability of their words and a summary of each text."""
    texts = text_bytes(batch)
    for i, j in slices([len(t) for t in texts], 1 << 22):
        found = [levels.of(t) for t in texts[i:j]]
        sizes = np.array([len(f) for f in found])
        chances = np.zeros(sizes.sum())
        if len(chances):
            chances = tagger.tag(np.concatenate(found), Lanes(sizes[sizes > 0]))
        parts = np.split(chances, np.cumsum(sizes)[:-1])
        yield texts[i:j], parts, np.array([[1, p.max(initial=0), np.log1p(p.sum())] for p in parts])


def fit_document_score(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps; a single label, or none, gives its constant share."""
    if len(np.unique(y)) < 2:
        return np.array([0.0 if not len(y) else 30.0 * (2 * y[0] - 1), 0, 0])
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
    return w


def toxicity_tagger(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> Tagger:
    """Learn evidence, field and calibration from at most ``sample`` labelled documents."""
    texts = stored(labelled_sample(docs, labels, "toxic", usable, sample), "toxic-sample")
    evidence = find_evidence(texts)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels(evidence)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([levels.of(t).tobytes() for t in text_bytes(batch)], pa.binary())],
                ["label", "levels"])
    rows = (texts.where("part = 0").orderBy(F.xxhash64("text")).limit(TAGGED)
            .mapInArrow(coded, "label int, levels binary").collect())
    tagger = train_tagger(evidence, [np.frombuffer(r["levels"], np.int8) for r in rows],
                          np.array([r["label"] for r in rows]))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels(evidence)
        for batch in batches:
            x = np.concatenate([s for *_, s in _tagged(batch, tagger, levels)]) if batch.num_rows else np.zeros((0, 3))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(x[:, 1]), pa.array(x[:, 2])],
                                             ["label", "most", "total"])
    fitted = texts.where("part > 0").mapInArrow(summed, "label int, most double, total double").toPandas()
    x = np.column_stack([np.ones(len(fitted)), fitted["most"], fitted["total"]])
    tagger.document = fit_document_score(x, fitted["label"].to_numpy(float))
    return tagger


def _offsets(text: bytes, chances: np.ndarray) -> list[dict]:
    """Spans of neighbouring flagged words in code points."""
    if not (chances >= FLAGGED).any():
        return []
    places = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", plain_words(text))]
    flagged = np.concatenate([[False], chances >= FLAGGED, [False]])
    starts, ends = np.flatnonzero(flagged[1:] & ~flagged[:-1]), np.flatnonzero(~flagged[1:] & flagged[:-1])
    spans, at, chars = [], 0, 0
    for i, j in zip(starts.tolist(), ends.tolist(), strict=True):
        start = chars + len(text[at:places[i][0]].decode())
        chars = start + len(text[places[i][0]:places[j - 1][1]].decode())
        at = places[j - 1][1]
        spans.append({"start": start, "end": chars})
    return spans


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> DataFrame:
    """Toxicity of every text of ``docs`` (doc_id, text): doc_id, score (0 to 1), spans (start, end in code points).

    Only rows of ``labels`` (doc_id, toxic 0 or 1) that meet ``usable`` are learned from.
    One row per input row, repeated rows and null ids too. Null and empty texts have no
    spans and the score of a text without evidence. Extra columns are ignored.
    """
    tagger = toxicity_tagger(docs, labels, usable, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels(tagger.evidence)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            at = 0
            for texts, chances, x in _tagged(batch, tagger, levels):
                scores = 1 / (1 + np.exp(-np.clip(x @ tagger.document, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(scores),
                     pa.array([_offsets(t, c) for t, c in zip(texts, chances, strict=True)], kind)],
                    ["doc_id", "score", "spans"])
                at += len(texts)
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double, spans array<struct<start: int, end: int>>")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and spans of every document; one fold of five is held out from learning."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score_toxicity(docs, read_table(spark, source_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
