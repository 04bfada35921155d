"""Find benchmark items inside documents by MinHash containment search.

An item is short and a document may be long, so comparing their MinHash signatures
would drown the item. Instead the item's own minima are looked up among all
shingles of the document. Items are partitioned by size: an item of n shingles, of
which a share may be missing, keeps one minimum more than may be missing. At least
one of them then stands in every document that contains the item, so no leak is
lost. Candidates are verified by exact containment of all the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.common import read_table, small_side, stored

SHINGLE_WORDS = 5
CONTAINED = 0.8
WORDS = r"array_remove(split(lower(text), '[^\\p{L}\\p{M}\\p{N}]+'), '')"
# Hashes of all runs of five words; fewer words make one shingle, none make none.
SHINGLES = (f"array_distinct(transform(sequence(1, greatest(size(words) - {SHINGLE_WORDS - 1}, least(size(words), 1)), 1), "
            f"i -> xxhash64(slice(words, i, {SHINGLE_WORDS}))))")


def _sets(texts: DataFrame, *columns: str) -> DataFrame:
    """Adds ``shingles``, the set of shingle hashes, to ``columns``; texts without words are left out."""
    return (texts.selectExpr(*columns, f"{WORDS} AS words").where("size(words) > 0")
            .selectExpr(*columns, f"{SHINGLES} AS shingles"))


def leaked_texts(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Items contained in distinct texts of ``docs``: text_key (xxhash64 of the text), item_id, shared, item_shingles."""
    sized = stored(_sets(items.where("text IS NOT NULL"), "item_id")
                   .withColumn("least", F.ceil(F.size("shingles") * F.lit(contained))), "benchmark-shingles")
    minima = small_side(sized.selectExpr(
        "item_id", "explode(slice(sort_array(shingles), 1, size(shingles) - least + 1)) AS shingle"))
    keyed = docs.select("text", F.xxhash64("text").alias("text_key")).where("text IS NOT NULL")
    runs = ", ".join(f"slice(words, {i + 1}, size(words))" for i in range(SHINGLE_WORDS))
    parts = [f"run['{i}']" for i in range(SHINGLE_WORDS)]
    shingles = (keyed.selectExpr("text_key", f"{WORDS} AS words").where("size(words) > 0")
                .selectExpr("text_key", f"posexplode(arrays_zip({runs})) AS (place, run)")
                .where(f"place = 0 OR {parts[-1]} IS NOT NULL")
                .selectExpr("text_key", f"xxhash64({', '.join(parts)}) AS shingle"))
    found = stored(shingles.join(minima, "shingle").select("text_key", "item_id").distinct(), "leak-candidates")
    texts = _sets(keyed.join(small_side(found.select("text_key").distinct()), "text_key", "left_semi")
                  .dropDuplicates(["text_key"]), "text_key")
    shared = F.size(F.array_intersect("shingles", "wanted"))
    return (texts.join(found, "text_key")
            .join(small_side(sized.select("item_id", "least", F.col("shingles").alias("wanted"))), "item_id")
            .select("text_key", "item_id", shared.cast("long").alias("shared"),
                    F.size("wanted").cast("long").alias("item_shingles"), "least")
            .where("shared >= least").drop("least"))


def find_leaks(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Benchmark items that stand in documents: doc_id, item_id, shared, item_shingles, containment.

    ``docs`` needs doc_id and text, ``items`` item_id and text. A pair is returned if at
    least ``contained`` of the item's distinct five-word shingles stand in the document.
    Words are runs of letters and digits in lower case. A text of one to four words is a
    single shingle, so such an item is found only in documents that consist of it. Null
    and empty texts match nothing. Every document row that leaks is returned, repeated
    ones too, with null ids kept; extra columns are ignored.
    """
    leaks = stored(leaked_texts(docs, items, contained), "leaks")
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(small_side(leaks), "text_key")
            .select("doc_id", "item_id", "shared", "item_shingles",
                    (F.col("shared") / F.col("item_shingles")).alias("containment")))


def drop_leaks(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; null texts stay."""
    leaks = stored(leaked_texts(docs, items, contained).select("text_key").distinct(), "leaks")
    return docs.join(small_side(leaks), F.xxhash64(docs["text"]) == leaks["text_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents of the corpus."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
