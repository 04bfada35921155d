"""A stored table cut by key into parts, so that a merge rewrites only what it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.operators.materialize import stored

PART = "faixa"
WIDTH = 1_000_000  # consecutive keys of one part


def write_parts(df: DataFrame, path: str, key: str, width: int = WIDTH) -> None:
    """Write ``df`` to ``path``, each run of ``width`` consecutive keys in a folder of its own.

    Only the folders of keys in ``df`` are replaced. Keys are whole numbers that rise
    with time, so most later changes fall into the last few parts.
    """
    cut = df.withColumn(PART, F.floor(F.col(key) / F.lit(width)))
    (cut.repartitionByRange(PART, key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(path))


def merge_into_parts(changes: DataFrame, path: str, key: str, width: int = WIDTH) -> None:
    """Replace rows of the table at ``path`` by those of ``changes`` with the same key, and add the others.

    ``changes`` holds each key once and is read twice, so pass a stored table. The new
    parts are complete before any old one is replaced; a merge that was cut short can be repeated.
    """
    spark = changes.sparkSession
    touched = [r[0] for r in changes.select(F.floor(F.col(key) / F.lit(width))).distinct().collect()]
    if not touched:
        return
    held = spark.read.schema(changes.schema).parquet(path)
    if PART in held.columns:  # absent as long as the table is empty
        kept = held.filter(F.col(PART).isin(touched)).join(changes.select(key), key, "left_anti").select(changes.columns)
        changes = stored(kept.unionByName(changes), "merged-parts")
    write_parts(changes, path, key, width)
