"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Candidates are stored along a Hilbert curve through the space of their vectors, so a
block of neighbouring rows fills a small box. Each block keeps the smallest and largest
value of every dimension. Interval arithmetic on that box bounds the scores an anchor can
reach in it, and an anchor reads only blocks whose bounds meet its window of scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quitanda.llm.common import stored

SCALE = 256  # steps of a component per unit
LARGEST = 8192.0  # up to this component, scores of 2,048 dimensions are exact
CURVE_BITS = 4  # of each dimension on the curve
BLOCK_BYTES = 1 << 20
TOGETHER = 256  # anchors that meet a block at once
ANY_SCORE = 1 << 53
ASKED = "anchor_id long, label long, vector binary, low long, high long"


def curve_keys(places: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places on the Hilbert curve, as rows of bytes that sort along it.

    ``places`` holds one point a row, with whole coordinates below 2 ** ``bits``.
    """
    x = places.T.astype(np.uint8).copy()
    for level in range(bits - 1, 0, -1):  # turn each smaller cube the way the curve runs through it
        below = np.uint8((1 << level) - 1)
        for i in range(len(x)):
            upper = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[i] ^= swap
            x[0] ^= np.where(upper, below, swap)
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.uint8)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0).astype(np.uint8)
    x ^= turn
    steps = np.stack([x >> level & 1 for level in range(bits - 1, -1, -1)])
    return np.packbits(steps.reshape(-1, x.shape[1]), axis=0).T


def _matrix(vectors: list[bytes], dims: int) -> np.ndarray:
    """Vectors of 32-bit numbers as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v) // 4] = np.frombuffer(v, np.int32)
    return out


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each anchor with any point of each box."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with each component as floor(scale x component), one row per vec_id."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))  # NaN is above any number
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


class ZoneMap:
    """Candidate blocks along the curve, with the box of each region (the blocks of one task)."""

    def __init__(self, rows: DataFrame):
        size = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
        self.dims, most = max(1, size[0] or 0), max(1, size[1] or 0)
        self.blocks = stored(self._along_curve(rows, most).mapInArrow(self._packed, (
            "region long, ids binary, labels binary, vectors binary, low binary, high binary")), "candidate-blocks")
        boxes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for region, low, high in self.blocks.select("region", "low", "high").mapInArrow(
                self._boxes, "region long, low binary, high binary").toLocalIterator():
            low, high = (np.frombuffer(x, np.int32) for x in (low, high))
            before = boxes.get(region, (low, high))
            boxes[region] = np.minimum(before[0], low), np.maximum(before[1], high)
        self.regions = np.array(list(boxes), np.int64)
        self.low, self.high = (np.array([b[i] for b in boxes.values()], float).reshape(-1, self.dims) for i in (0, 1))

    def __getstate__(self) -> dict:
        """Tasks get all but the table of blocks, which they read through Spark."""
        return {name: value for name, value in vars(self).items() if name != "blocks"}

    def _along_curve(self, rows: DataFrame, most: int) -> DataFrame:
        dims = self.dims

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = [np.array(v, np.int32).tobytes() for v in batch.column("vector").to_pylist()]
                places = (_matrix(vectors, dims) + most) * (1 << CURVE_BITS) // (2 * most + 1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.array(vectors, pa.binary()), pa.array([k.tobytes() for k in curve_keys(places)], pa.binary())],
                    ["vec_id", "label", "vector", "place"])
        keyed = rows.mapInArrow(run, "vec_id long, label long, vector binary, place binary")
        # The id splits the many copies that one vector may have.
        return keyed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").drop("place")

    def _packed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, most, held = TaskContext.get().partitionId(), max(64, BLOCK_BYTES // (4 * self.dims)), []

        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).sort_by("vec_id")
            vectors = _matrix(rows["vector"].to_pylist(), self.dims).astype(np.int32)
            parts = [rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors, vectors.min(0), vectors.max(0)]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([region]), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                                              ["region", "ids", "labels", "vectors", "low", "high"])
        for batch in batches:
            while batch.num_rows:
                room = most - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == most:
                    yield block()
        if held:
            yield block()

    def _boxes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for region, *box in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                low, high = (np.frombuffer(x, np.int32) for x in box)
                before = found.get(region, [low, high])
                found[region] = [np.minimum(before[0], low), np.maximum(before[1], high)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int64()), *(pa.array([b[i].tobytes() for b in found.values()], pa.binary()) for i in (0, 1))],
            ["region", "low", "high"])

    def _reads(self, first: bool):
        """Send each anchor to the region with the greatest bound, or to all others that its window needs."""
        dims, regions, lows, highs = self.dims, self.regions, self.low, self.high

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(i, TOGETHER) for b in batches for i in range(0, b.num_rows, TOGETHER)):
                ids, labels, low, high = (batch.column(c).to_numpy() for c in ("anchor_id", "label", "low", "high"))
                anchors = _matrix(batch.column("vector").to_pylist(), dims)
                least, most = score_bounds(anchors, lows, highs)
                needed = (most >= low[:, None]) & (least <= high[:, None])
                needed &= (np.arange(len(regions)) == most.argmax(axis=1)[:, None]) == first
                for r in np.flatnonzero(needed.any(axis=0)).tolist():
                    own = needed[:, r]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([regions[r]]), *(pa.array([x[own].tobytes()], pa.binary()) for x in (ids, labels, low, high, anchors.astype(np.int32)))],
                        ["region", *(f"anchor_{c}" for c in ("ids", "labels", "low", "high", "vectors"))])
        return run

    def _best(self, k: int, same_label: bool):
        """The k best rows of a block in the window of each anchor."""
        dims = self.dims

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    def read(name: str, kind: type, batch: pa.RecordBatch = batch, row: int = row) -> np.ndarray:
                        return np.frombuffer(batch.column(name)[row].as_py(), kind)
                    asked = [read(f"anchor_{c}", np.int64) for c in ("ids", "labels", "low", "high")]
                    anchors = read("anchor_vectors", np.int32).reshape(-1, dims).astype(float)
                    least, most = score_bounds(anchors, read("low", np.int32)[None].astype(float), read("high", np.int32)[None].astype(float))
                    own = (most[:, 0] >= asked[2]) & (least[:, 0] <= asked[3])
                    if not own.any():
                        continue
                    (anchor_ids, anchor_labels, low, high), anchors = [x[own] for x in asked], anchors[own]
                    ids, labels = read("ids", np.int64), read("labels", np.int64)
                    scores = anchors @ read("vectors", np.int32).reshape(-1, dims).astype(float).T
                    fits = (scores >= low[:, None]) & (scores <= high[:, None]) & (ids != anchor_ids[:, None])
                    fits &= (labels == anchor_labels[:, None]) == same_label
                    scores[~fits] = -np.inf
                    last = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1][:, None]
                    above, level = scores > last, scores == last
                    taken = fits & (above | level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1)[:, None]))
                    at, found = np.nonzero(taken)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (anchor_ids[at], high[at], ids[found], scores[at, found].astype(np.int64))],
                        ["anchor_id", "high", "vec_id", "score"])
        return run

    def nearest(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows for each (anchor_id, high) of ``asked``: vec_id, score, rank.

        The region that promises most is read first. Its k-th score then narrows the
        window, and with it the regions left to read.
        """
        def search(rows: DataFrame, first: bool) -> DataFrame:
            needs = rows.select("anchor_id", "label", "vector", "low", "high").mapInArrow(self._reads(first), (
                "region long, anchor_ids binary, anchor_labels binary, anchor_low binary, anchor_high binary, anchor_vectors binary"))
            return needs.join(self.blocks, "region").mapInArrow(self._best(k, same_label), "anchor_id long, high long, vec_id long, score long")

        order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id")
        begun = stored(search(asked, True).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "first-regions")
        reached = begun.where(F.col("rank") == k).select("anchor_id", "high", F.col("score").alias("reached"))
        rest = asked.join(reached, ["anchor_id", "high"], "left").withColumn("low", F.greatest("low", "reached"))
        found = begun.drop("rank").unionByName(search(rest, False))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, share: int = 80,
                   scale: int = SCALE) -> DataFrame:
    """The best-scoring rows of another label, below each of an anchor's best positives.

    ``vectors`` needs vec_id, label and embedding; ``anchors`` selects rows by vec_id. A
    score is the inner product of vectors rounded down to steps of 1/``scale``; ties go to
    the smaller vec_id. An anchor's positives are its ``positives`` best rows of the same
    label. For each of them, returns up to ``negatives`` rows that score at most as high,
    and at least ``share`` percent of it: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Rows take no part if vec_id, label, the vector or a component is null, or a component
    is not finite or reaches ``LARGEST``. Missing last components count as 0. A repeated
    vec_id counts once, with its smallest label and vector. A positive below zero has no
    negatives. Extra columns are ignored; an empty table gives no rows.
    """
    rows = stored(whole_vectors(vectors, scale), "whole-vectors")
    zones = ZoneMap(rows)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([np.array(v, np.int32).tobytes() for v in batch.column("vector").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], packed], ["anchor_id", "label", "vector"])
    asked = rows.where(anchors).mapInArrow(raw, "anchor_id long, label long, vector binary")
    everything = asked.withColumn("low", F.lit(-ANY_SCORE)).withColumn("high", F.lit(ANY_SCORE))
    near = stored(zones.nearest(everything, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    least = F.expr(f"({share} * high + pmod(-{share} * high, 100)) div 100")
    windows = (near.select("anchor_id", F.col("positive_score").alias("high")).distinct().withColumn("low", least)
               .where("low <= high").join(asked, "anchor_id"))
    below = zones.nearest(windows, negatives, False).select(
        "anchor_id", F.col("high").alias("positive_score"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(below, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
