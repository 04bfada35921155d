"""Small helpers that several corpus operators share."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.session import new_run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back.

    Several branches can then read the result without computing it again, and
    it survives lost executors.
    """
    path = f"{new_run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``rows`` rows; otherwise Spark joins it by shuffling.

    ``df`` is counted, so pass a stored table of narrow rows.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds`` (null id: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, picked by a hash of their ids: text, label (0 or 1), part.

    ``usable`` is a condition on ``labels``. ``part`` (0 to 4) splits the sample for calibration.
    """
    order = F.xxhash64("doc_id")
    picked = (labels.where(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"), F.pmod(order, F.lit(5)).alias("part"))
              .orderBy(order, "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label", "part")


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches to about ``most`` bytes of text, so that few texts are Python objects at a time."""
    for batch in batches:
        for i, j in slices(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist(), most):
            yield batch.slice(i, j - i)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null reads as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def ascii_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: A-Z in lower case, split at ASCII white space only."""
    return text.lower().split()


def slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Cut a list of items into runs whose sizes add up to about ``most`` at most."""
    start = total = 0
    for i, n in enumerate(sizes):
        if total and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield start, len(sizes)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def worker_memory() -> dict:
    """A dict that lives as long as the Python worker process, for what its later tasks can use again."""
    return vars(sys.modules.setdefault("quitanda_worker_memory", ModuleType("quitanda_worker_memory")))


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links a-b by one link from each linked node to the smallest of its group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all():
            break
    child = root != np.arange(len(nodes))
    return nodes[child], nodes[root[child]]
