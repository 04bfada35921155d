"""Find long passages that documents share, with a sparse suffix array.

Only suffixes that start at minimisers are kept: where the hash of a few words is the
smallest nearby. Equal passages have equal minimisers, so they keep the same suffixes.
Sorting puts suffixes with a common beginning next to each other, and neighbours from
different texts are matches. Each match is extended to the left and right, as far as the
50 words around it are found in another text too. All holders of a match are extended,
not just neighbours, so no shared window of 50 words is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.common import ascii_words, read_table, small_side, stored, text_bytes

MIN_WORDS = 50
GRAM = 5  # words hashed to pick minimisers
WINDOW = 16  # neighbouring grams of which the smallest is picked
ANCHOR = MIN_WORDS - WINDOW + 1  # a passage's first suffix still has so many words of it ahead
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
SUFFIX = "anchor long, text_key long, place long"
ORDER = ["anchor", "text_key", "place"]
MATCH = "anchor long, text_key long, place long, shared boolean"


class Powers:
    """Powers of the hash base and of its inverse, modulo 2^64, as far as needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            factors = [np.full(2 * n, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64))]
            for f in factors:
                f[0] = 1
            self.up, self.down = (np.cumprod(f, dtype=np.uint64) for f in factors)


def word_runs(words: list[bytes], powers: Powers) -> tuple[Callable[..., np.ndarray], np.ndarray]:
    """A function that hashes runs of ``words`` by place and size, and the minimiser of each ``WINDOW`` grams."""
    n = len(words)
    powers.reach(n)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers.up[:n], dtype=np.uint64)])

    def run_hash(at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        mixed = (sums[at + size] - sums[at]) * powers.down[at]
        return (mixed ^ mixed >> np.uint64(32)) * np.uint64(BASE)
    nearby = np.lib.stride_tricks.sliding_window_view(run_hash(np.arange(n - GRAM + 1), GRAM), WINDOW)
    return run_hash, np.arange(len(nearby)) + nearby.argmin(1)


def suffix_places(words: list[bytes], powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Kept suffixes of a text: their places and the hashes of their first ``ANCHOR`` words."""
    if len(words) < MIN_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    run_hash, minimisers = word_runs(words, powers)
    places = np.unique(minimisers)
    places = places[places + ANCHOR <= len(words)]
    return places, run_hash(places, ANCHOR)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for batch in batches:
        found = [suffix_places(ascii_words(t), powers) for t in text_bytes(batch)]
        places, anchors = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0, np.uint64))
        keys = np.repeat(batch.column("text_key").to_numpy(), [len(p) for p, *_ in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.view(np.int64)), pa.array(keys, pa.int64()), pa.array(places, pa.int64())], ORDER)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend matches: hashes of the ``MIN_WORDS`` words from each place on whose first minimiser is a match."""
    powers = Powers()
    for batch in batches:
        for text, key, places in zip(text_bytes(batch), batch.column("text_key").to_pylist(),
                                     batch.column("places").to_pylist(), strict=True):
            words = ascii_words(text)
            run_hash, minimisers = word_runs(words, powers)
            starts = np.flatnonzero(np.isin(minimisers[:len(words) - MIN_WORDS + 1], places))
            yield pa.RecordBatch.from_arrays(
                [pa.array(run_hash(starts, MIN_WORDS).view(np.int64)), pa.array(np.full(len(starts), key, np.int64)),
                 pa.array(starts)], ["window", "text_key", "start"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors that neighbours from different texts have in common, from rows in suffix order.

    The first and the last row are returned too, with shared false: their other
    neighbours are in the partitions before and after.
    """
    def rows(columns: list[np.ndarray], shared: bool) -> pa.RecordBatch:
        arrays = [pa.array(c) for c in columns]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(np.full(len(arrays[0]), shared))], [*ORDER, "shared"])

    last = [np.empty(0, np.int64)] * 3
    for batch in batches:
        if not batch.num_rows:
            continue
        new = [c.to_numpy().astype(np.int64) for c in batch.columns]
        if not len(last[0]):
            yield rows([x[:1] for x in new], False)
        both = [np.concatenate([old, x]) for old, x in zip(last, new, strict=True)]
        anchor, text, _ = both
        near = np.flatnonzero((anchor[1:] == anchor[:-1]) & (text[1:] != text[:-1]))
        near = near[np.unique(anchor[near], return_index=True)[1]]
        yield rows([x[near] for x in both], True)
        last = [x[-1:] for x in both]
    if len(last[0]):
        yield rows(last, False)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite overlapping passages of each text."""
    for batch in batches:
        out = []
        for key, spans in zip(batch.column("text_key").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            united: list[list[int]] = []
            for s in sorted(spans, key=lambda s: (s["start"], -s["end"], s["other_key"])):
                if united and s["start"] <= united[-1][1]:
                    united[-1][1] = max(united[-1][1], s["end"])
                else:
                    united.append([s["start"], s["end"], s["other_key"]])
            out += [(key, *u) for u in united]
        columns = list(zip(*out, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["text_key", "start", "end", "other_key"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that documents of ``docs`` (doc_id, text) share.

    Returns one row per document and passage: doc_id, start and end (in words, end
    exclusive) and other_doc_id, a document that also holds it, or the first part of it
    where passages overlap. Words are split at ASCII white space, with A-Z in lower case.
    Exact copies share their whole text. Repeats within one document do not count. Null,
    empty and short texts have no passages. Rows with a null doc_id are compared and
    returned like any other; repeated rows are copies of each other. Extra columns are
    ignored.
    """
    pieces = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    suffixes = stored(keyed.select("text_key", "text").mapInArrow(_suffixes, SUFFIX), "suffixes")
    # Ranges of the whole order also split a passage that very many documents share.
    near = stored(suffixes.repartitionByRange(pieces, *ORDER).sortWithinPartitions(*ORDER).mapInArrow(_neighbours, MATCH),
                  "suffix-neighbours")
    edges = near.where("NOT shared").select(ORDER).repartition(1).sortWithinPartitions(*ORDER)
    anchors = stored(near.union(edges.mapInArrow(_neighbours, MATCH)).where("shared").select("anchor").distinct(), "shared-anchors")
    matched = stored(suffixes.join(small_side(anchors), "anchor").groupBy("text_key")
                     .agg(F.collect_set("place").alias("places")), "matched-texts")
    windows = stored(keyed.select("text_key", "text").join(matched, "text_key").dropDuplicates(["text_key"])
                     .select("text_key", "text", "places").mapInArrow(_windows, "window long, text_key long, start long"), "windows")
    holders = stored(windows.groupBy("window").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
                     .where("low < high"), "shared-windows")
    shared = windows.join(small_side(holders), "window").select(
        "text_key", F.when(F.col("text_key") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other_key"),
        "start", (F.col("start") + MIN_WORDS).alias("end"))
    words = F.size(F.expr(r"array_remove(split(text, '[ \\t\\n\\x0B\\f\\r]+'), '')"))
    copies = stored(keyed.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"),
                                                  F.max("doc_id").alias("last_id"), F.max(words).alias("words")), "text-copies")
    whole = copies.where((F.col("copies") > 1) & (F.col("words") >= MIN_WORDS)).select(
        "text_key", F.col("text_key").alias("other_key"), F.lit(0).cast("long").alias("start"), F.col("words").cast("long").alias("end"))
    found = (shared.union(whole).groupBy("text_key")
             .agg(F.collect_set(F.struct("start", "end", "other_key")).alias("spans"))
             .mapInArrow(_merged, "text_key long, start long, end long, other_key long"))
    named = stored(found.join(copies.select(F.col("text_key").alias("other_key"), "first_id", "last_id"), "other_key"), "passages")
    other = F.when(F.col("doc_id").eqNullSafe(F.col("first_id")), F.col("last_id")).otherwise(F.col("first_id"))
    return keyed.select("doc_id", "text_key").join(small_side(named), "text_key").select(
        "doc_id", "start", "end", other.alias("other_doc_id"))


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long passages that documents of the corpus share."""
    return repeated_passages(read_table(spark, source_dir, "documents"))
