"""Near-duplicate documents by SimHash fingerprints that lie a few bits apart.

Two fingerprints at most 2h bits apart meet in the middle: flipping up to h
bits of each reaches a common value. So each fingerprint sends out all
variants within h flips, and equal variants bring near fingerprints together.
An odd distance 2h + 1 is first made even: the 64 bits are cut into blocks,
one block is masked in turn, and for some block the rest differs in 2h bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.common import ascii_words, read_table, small_side, spanning_forest, stored, text_bytes
from quitanda.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCK = 16  # bits masked at a time


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set where over half its shingle hashes set it.

    Repeated shingles count each time. A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint zero.
    """
    words = ascii_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in
                       zip(starts[: len(words) - n + 1].tolist(), ends[n - 1:].tolist(), strict=True)], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "print"])
    return run


def _masks() -> list[int]:
    return [((1 << BLOCK) - 1) << low for low in range(0, 64, BLOCK)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _variants(prints: DataFrame) -> DataFrame:
    """All values within one flip of each fingerprint, with one block of bits masked in turn."""
    steps = [f"struct({b}Y, {_signed(~mask & (1 << 64) - 1)}L, {_signed(flip)}L)"
             for b, mask in enumerate(_masks())
             for flip in [0, *(1 << i for i in range(64) if not mask >> i & 1)]]
    steps = [s.replace("-9223372036854775808L", "shiftleft(1L, 63)") for s in steps]
    return (prints.select("print", F.expr(f"inline(array({', '.join(steps)}))").alias("block", "kept", "flip"))
            .select("block", F.expr("(print & kept) ^ flip").alias("variant"), "print"))


def _near_pairs(block: np.ndarray, variant: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal (block, variant), enough to connect all that lie 3 bits apart or less.

    The work follows the number of rows, not its square: fingerprints with equal
    masked bits are chained, and those whose masked bits differ are found by
    looking up flipped values.
    """
    run = np.concatenate([[0], np.cumsum((block[1:] != block[:-1]) | (variant[1:] != variant[:-1]))])
    several = np.bincount(run)[run] > 1
    run, block, variant, prints = run[several], block[several], variant[several], prints[several]
    if not len(run):
        return prints, prints
    low = np.uint64(BLOCK) * block.astype(np.uint64)
    part = (prints >> low) & np.uint64((1 << BLOCK) - 1)
    code = (run.astype(np.int64) << BLOCK) | part.astype(np.int64)
    order = np.argsort(code, kind="stable")
    code, owner = code[order], prints[order]
    same = code[1:] == code[:-1]
    found = [(owner[1:][same], owner[:-1][same])]
    exact = (((prints ^ variant) & ~(np.uint64((1 << BLOCK) - 1) << low)) == 0)[order]
    for width, keep in ((1, np.ones(len(code), bool)), (3, exact)):
        codes, at = np.unique(code[keep], return_index=True)
        shared = np.bincount(codes >> BLOCK)[codes >> BLOCK] > 1
        codes, owners = codes[shared], owner[keep][at][shared]
        for bits in combinations(range(BLOCK), width) if len(codes) else ():
            other = codes ^ sum(1 << i for i in bits)
            at = np.minimum(np.searchsorted(codes, other), len(codes) - 1)
            hit = (codes[at] == other) & (other > codes)
            found.append((owners[hit], owners[at[hit]]))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    near = (np.bitwise_count(a ^ b) <= MAX_BITS) & (a != b)
    return a[near], b[near]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link near fingerprints in rows sorted by (block, variant); a run may span batches.

    An unfinished run is carried on. It holds distinct fingerprints within one flip
    of the same 48 bits, so at most 49 x 65,536 of them, whatever the corpus.
    """
    held = [np.empty(0, np.int8), np.empty(0, np.uint64), np.empty(0, np.uint64)]

    def linked(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        a, b = _near_pairs(*rows)
        if len(a):
            a, b = spanning_forest(a.view(np.int64), b.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        rows = [np.concatenate([old, x.view(old.dtype)]) for old, x in zip(held, new, strict=True)]
        if not len(rows[0]):
            continue
        last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
        held = [x[last] for x in rows]
        if not last.all():
            yield from linked([x[~last] for x in rows])
    if len(held[0]):
        yield from linked(held)


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most three bits.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, fingerprint (16 hex digits), component_id (the smallest
    doc_id reachable, itself included). Null and empty texts share fingerprint zero
    and so are linked. A row without doc_id is grouped by its text and never names a
    group; a group without any id has a null component_id. Repeated rows are each
    returned. An empty table gives no rows.
    """
    prints = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle_words),
                                                             "doc_id long, print long"), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    spark = docs.sparkSession
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Fingerprints are few bytes but have many variants, so they are dealt out before these are made.
    links = (_variants(distinct.select("print").repartition(pieces, "print")).repartition(pieces, "block", "variant")
             .sortWithinPartitions("block", "variant").mapInArrow(_links, "a long, b long"))
    roots = connected_components(links)
    named = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(groups, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return simhash_groups(read_table(spark, source_dir, "documents"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id left of each near-duplicate group.

    Rows that share a doc_id count as one document. Rows without doc_id cannot be
    told apart and stay.
    """
    kept = stored(simhash_groups(docs, shingle_words).where("doc_id = component_id").select("doc_id").distinct(),
                  "representatives")
    return docs.where("doc_id IS NOT NULL").join(small_side(kept), "doc_id", "left_semi").select(docs.columns).union(
        docs.where("doc_id IS NULL"))
