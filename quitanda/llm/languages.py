"""Tell the language of texts by their letter groups.

A text becomes TF-IDF weights of its groups of one to three letters. A multinomial
logistic regression on them is trained online with follow-the-regularised-leader steps;
its elastic-net penalty leaves most weights at zero. A temperature, fitted on documents
that the training left out, turns the outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quitanda.llm.common import fold, read_table, slices

BUCKETS = 1 << 15  # letter groups share this many weights by hash
LETTERS = 3  # longest group
SAMPLE = 6000  # documents to fit on, at most about so many, spread evenly over the languages
EPOCHS = 3
ALPHA, BETA = 5.0, 1.0  # step size
L1, L2 = 0.5, 0.02  # elastic-net penalties
UNKNOWN = "und"


def _letter_table() -> np.ndarray:
    """ASCII characters by code: letters in lower case, all else a blank."""
    codes = np.arange(128)
    return np.where([chr(c).isalpha() for c in codes], codes | 32, 32).astype(np.uint32)


ASCII = _letter_table()


def letter_groups(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter groups of a text, ascending, and how often each occurs.

    Groups may hold one blank, which stands for all that separates words.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 128, ASCII[np.minimum(codes, 127)], codes)
    codes = codes[(codes != 32) | np.concatenate([[True], codes[:-1] != 32])]
    counts = np.zeros(BUCKETS, np.int64)
    groups = np.zeros(len(codes), np.uint32)
    for n in range(LETTERS):
        groups = (groups[:len(codes) - n] + codes[n:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        groups ^= groups >> np.uint32(15)
        counts += np.bincount(groups % BUCKETS, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used]


def document_counts(docs: DataFrame) -> tuple[int, np.ndarray]:
    """How many of ``docs`` there are, and in how many of them each bucket occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen[letter_groups(text or "")[0]] += 1
                seen[BUCKETS] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "n"])
    total = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toLocalIterator():
        total[bucket] = n
    return int(total[BUCKETS]), total[:BUCKETS]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their weights, scaled to length 1."""
    buckets, counts = letter_groups(text)
    weights = (1 + np.log(counts)) * idf[buckets]
    return buckets, weights / max(1e-9, float(np.sqrt(weights @ weights)))


@dataclass
class LanguageModel:
    """Sparse weights for each language, and the temperature of their softmax."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, by number, and its probability."""
        logits = np.zeros((len(texts), len(self.languages)))
        for i, text in enumerate(texts):
            buckets, x = tf_idf(text, self.idf)
            logits[i] = x @ self.weights[buckets]
        p = softmax(logits / self.temperature)
        best = p.argmax(axis=1)
        return best, p[np.arange(len(texts)), best]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray, languages: int) -> np.ndarray:
    """Weights (bucket x language) after ``EPOCHS`` online passes over rows of (buckets, weights).

    Each step solves for the weights that would have been best so far under the
    penalties; a weight whose evidence stays below ``L1`` is exactly zero.
    """
    evidence, squares = np.zeros((BUCKETS, languages)), np.zeros((BUCKETS, languages))
    rng = np.random.default_rng(3)

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            buckets, x = rows[i]
            z, n = evidence[buckets], squares[buckets]
            w = solved(z, n)
            error = softmax(x @ w)
            error[truth[i]] -= 1
            slope = np.outer(x, error)
            more = n + slope ** 2
            evidence[buckets] = z + slope - (np.sqrt(more) - np.sqrt(n)) / ALPHA * w
            squares[buckets] = more
    return solved(evidence, squares)


def language_model(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on ``docs`` (doc_id, text, lang); None if none of them has a language and a text.

    Document counts cover all of ``docs``. The regression learns from about ``sample``
    documents, picked by a hash of their ids, as many of each language as there are.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = dict(sorted(tuple(r) for r in docs.groupBy("lang").count().toLocalIterator()))
    if not sizes:
        return None
    total, found_in = document_counts(docs)
    idf = np.log((1 + total) / (1 + found_in)) + 0.1
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int((1 << 20) * min(1, sample / len(sizes) / n)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [tf_idf(t, idf) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("part"), pa.array([b.astype(np.uint16).tobytes() for b, _ in rows], pa.binary()),
                 pa.array([x.astype(np.float32).tobytes() for _, x in rows], pa.binary())], ["lang", "part", "buckets", "x"])
    drawn = (docs.where(draw < share[F.col("lang")]).select("text", "lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)).alias("part"))
             .mapInArrow(run, "lang string, part long, buckets binary, x binary").orderBy("lang", "part", "buckets", "x").toArrow())
    languages = list(sizes)
    rows = [(np.frombuffer(b, np.uint16).astype(np.int64), np.frombuffer(x, np.float32).astype(float))
            for b, x in zip(drawn["buckets"].to_pylist(), drawn["x"].to_pylist(), strict=True)]
    truth = np.array([languages.index(x) for x in drawn["lang"].to_pylist()], np.int64)
    held = drawn["part"].to_numpy() == 0
    if held.all():
        held[:] = False
    model = LanguageModel(languages, idf, follow_the_leader([r for r, h in zip(rows, held, strict=True) if not h], truth[~held], len(languages)))
    if held.any():
        logits = np.array([x @ model.weights[b] for (b, x), h in zip(rows, held, strict=True) if h])
        heats = np.geomspace(0.05, 8, 80)
        own = np.arange(len(logits))
        model.temperature = float(min(heats, key=lambda t: -np.log(softmax(logits / t)[own, truth[held]] + 1e-12).mean()))
    return model


def identify_languages(docs: DataFrame, usable: Column, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``lang_score`` that replace any of those names.

    ``docs`` needs doc_id, text and lang; only rows that meet ``usable`` are learned from,
    and lang is not read otherwise. A null text, and one without any letter, is ``und`` with score 0, and so is every
    text if there is nothing to learn from. All rows and other columns pass through.
    """
    model = language_model(docs.where(usable), sample)
    rest = docs.drop("lang_pred", "lang_score").withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column("_letters").to_pylist()
            texts = batch.column("text").to_pylist()
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            asked = [i for i, x in enumerate(lettered) if x and model]
            for i, j in slices([len(texts[k]) for k in asked], 1 << 20):
                best, scores[asked[i:j]] = model.predict([texts[k] for k in asked[i:j]])
                for k, b in zip(asked[i:j], best.tolist(), strict=True):
                    names[k] = model.languages[b]
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "_letters"}
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*columns, "lang_pred", "lang_score"])
    schema = T.StructType([*rest.drop("_letters").schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])
    return rest.mapInArrow(run, schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; one fold of four is held out from learning."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    return identify_languages(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
