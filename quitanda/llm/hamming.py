"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, each with its own table. Two codes within r flips per
segment of each other in no segment are more than segments x (r + 1) - 1 bits apart.
So a search looks up all segment values within radius 0, 1, 2 and so on, verifies what
it finds, and ends as soon as the k-th distance is within what is provably covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.llm.common import read_table, stored

SEGMENTS, SEGMENT_BITS = 4, 16
NEIGHBOURS = 10
QUERY_BLOCK, INDEX_BLOCK = 256, 65_536
QUERY_EVERY = 20


def binary_codes(vectors: DataFrame) -> DataFrame:
    """64-bit codes of ``vectors`` (vec_id, embedding): a bit tells the side of a fixed random plane.

    Null vectors, and vectors with null or non-finite entries, have a null code.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes: list[int | None] = []
            for vector in batch.column("embedding").to_pylist():
                x = np.array([np.nan if v is None else v for v in vector or [np.nan]], np.float64)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(len(x)).normal(size=(len(x), 64))
                code = np.packbits(x @ planes[len(x)] > 0).view(">i8")[0] if np.isfinite(x).all() else None
                codes.append(None if code is None else int(code))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(codes, pa.int64())], ["vec_id", "code"])
    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, code long")


@cache
def _flips(radius: int) -> np.ndarray:
    return np.array([sum(1 << i for i in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


def _segment(codes: np.ndarray, s: int) -> np.ndarray:
    return (codes.view(np.uint64) >> np.uint64(s * SEGMENT_BITS)).astype(np.int64) & ((1 << SEGMENT_BITS) - 1)


class SegmentIndex:
    """Tables from segment values to the rows of a block of codes."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        values = [_segment(codes, s) for s in range(SEGMENTS)]
        self.rows = [np.argsort(v, kind="stable") for v in values]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(v, minlength=1 << SEGMENT_BITS))]) for v in values]

    def _found(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) pairs that have a segment exactly ``radius`` flips apart."""
        pairs = []
        for s in range(SEGMENTS):
            values = (_segment(queries, s)[:, None] ^ _flips(radius)).ravel()
            first = self.starts[s][values]
            sizes = self.starts[s][values + 1] - first
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            owner = np.repeat(np.arange(len(values)) // len(_flips(radius)), sizes)
            pairs.append(owner * len(self.codes) + self.rows[s][np.repeat(first, sizes) + within])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.codes))

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k nearest rows of each query by (distance, id): query number, row, distance."""
        open_, done = np.arange(len(queries)), []
        best = [np.zeros(0, np.int64)] * 3
        for radius in range(SEGMENT_BITS + 1):
            if not len(open_):
                break
            at, row = self._found(queries[open_], radius)
            query = open_[at]
            distance = np.bitwise_count((queries[query] ^ self.codes[row]).view(np.uint64)).astype(np.int64)
            query, row, distance = (np.concatenate(x) for x in zip(best, (query, row, distance), strict=True))
            order = np.lexsort((row, self.ids[row], distance, query))
            query, row, distance = query[order], row[order], distance[order]
            new = np.concatenate([[True], (query[1:] != query[:-1]) | (row[1:] != row[:-1])])[:len(query)]
            query, row, distance = query[new], row[new], distance[new]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            query, row, distance, rank = (x[rank < k] for x in (query, row, distance, rank))
            covered = SEGMENTS * (radius + 1) - 1
            full = query[(rank == min(k, len(self.codes)) - 1) & (distance <= covered)]
            ended = np.isin(query, full)
            done.append((query[ended], row[ended], distance[ended]))
            best = [query[~ended], row[~ended], distance[~ended]]
            open_ = np.setdiff1d(open_, full)
        return tuple(np.concatenate(x) for x in zip(*done, best, strict=True))


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Pack (vec_id, code) rows into blocks of at most ``size``, as two binary columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            return pa.RecordBatch.from_arrays(
                [pa.array([table.column(c).to_numpy().astype(np.int64).tobytes()], pa.binary()) for c in range(2)],
                [f"{name}_ids", f"{name}_codes"])
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for i in range(0, batch.num_rows, size):
                part = batch.slice(i, size)
                if sum(b.num_rows for b in held) + part.num_rows > size:
                    yield packed(held)
                    held = []
                held.append(part)
        if held:
            yield packed(held)
    return rows.mapInArrow(run, f"{name}_ids binary, {name}_codes binary")


def nearest_codes(codes: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other rows of each query row of ``codes`` (vec_id, code: long).

    ``queries`` selects the query rows, which meet all rows in blocks. Returns query_id,
    rank (from 1), vec_id and distance in bits; ties go to the smaller vec_id. Rows with a
    null id or code are left out. A repeated vec_id counts once, with its smallest code.
    Fewer than ``k`` other rows give a shorter list.
    """
    codes = stored(codes.where("vec_id IS NOT NULL AND code IS NOT NULL").groupBy("vec_id")
                   .agg(F.min("code").alias("code")), "codes")
    # Of equal codes only the k + 1 smallest ids can be among the answers.
    by_code = Window.partitionBy("code").orderBy("vec_id")
    index = codes.withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k + 1).select("vec_id", "code")
    asked = codes.where(queries)
    query_blocks = _blocks(asked.select("code").distinct().select(F.lit(0).cast("long").alias("vec_id"), "code"),
                           QUERY_BLOCK, "query")
    index_blocks = _blocks(index.coalesce(max(1, index.sparkSession.sparkContext.defaultParallelism)), INDEX_BLOCK, "row")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked_codes, ids, row_codes in zip(*(batch.column(c).to_pylist() for c in (
                    "query_codes", "row_ids", "row_codes")), strict=True):
                wanted, ids, row_codes = (np.frombuffer(x, np.int64) for x in (asked_codes, ids, row_codes))
                query, row, distance = SegmentIndex(ids, row_codes).nearest(wanted, k + 1)
                yield pa.RecordBatch.from_arrays([pa.array(wanted[query]), pa.array(ids[row]), pa.array(distance)],
                                                 ["code", "vec_id", "distance"])

    pieces = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = query_blocks.crossJoin(index_blocks).repartition(pieces)
    found = pairs.mapInArrow(search, "code long, vec_id long, distance long")
    nearest = Window.partitionBy("code").orderBy("distance", "vec_id")
    found = found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    ranked = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (asked.withColumnRenamed("vec_id", "query_id").join(found, "code").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten nearest neighbours by binary code of every twentieth embedding, among all embeddings."""
    codes = binary_codes(read_table(spark, source_dir, "embeddings"))
    return nearest_codes(codes, F.col("vec_id") % QUERY_EVERY == 0)
