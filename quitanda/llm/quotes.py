"""Rebuild conversations from messages that quote each other.

Messages carry no thread id; what they quote shows what they answer. Quoted lines are
normalised and hashed. A message quoted whole is found by one hash of all its lines;
otherwise the message with the most of the quoted lines becomes the parent. Chains of
parents give conversations in reply order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quitanda.llm.common import small_side, stored
from quitanda.operators.materialize import materialize

MARKS = re.compile(r"(?:[ \t]*>)+")
LEADING = re.compile(r"\W*(.*?)\W*$", re.DOTALL)
LINE = "message_id long, level int, hash long, whole boolean, own string"
COMMON = 100  # a line that more messages have as their own is common, like a greeting


def parse_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and all its lines as (quote level, normalised line); own lines have level 0.

    Lines are normalised to lower case with single blanks and without outer marks. A line
    that ends in a colon right before a deeper quote only introduces it and is left out.
    """
    lines = []
    for line in text.splitlines():
        mark = MARKS.match(line)
        lines.append((mark[0].count(">") if mark else 0, line[mark.end():] if mark else line))
    own, parts = [], []
    for i, (level, line) in enumerate(lines):
        if line.rstrip().endswith(":") and i + 1 < len(lines) and lines[i + 1][0] > level:
            continue
        if level == 0:
            own.append(line)
        plain = LEADING.match(" ".join(line.lower().split()))[1]
        if plain:
            parts.append((level, plain))
    return "\n".join(own).strip(), parts


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for message_id, text in zip(batch.column("message_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            own, parts = parse_quotes(text or "")
            rows.append((message_id, None, None, None, own))
            rows += {(message_id, level, _hash(line), False, None) for level, line in parts}
            blocks: dict[int, list[str]] = {}
            for level, line in parts:
                blocks.setdefault(level, [""]).append(line)
            rows += [(message_id, level, _hash("\n".join(block)), True, None) for level, block in blocks.items()]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = (pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["message_id", "level", "hash", "whole", "own"])


def _originals(lines: DataFrame, pieces: int) -> DataFrame:
    """The latest earlier message with each quoted ``hash`` as its own: message_id, level, original.

    A common text may stand in a third of all messages, so its rows are cut into
    ranges of message ids; the last original before a range is carried into it.
    """
    lines = stored(lines.repartitionByRange(pieces, "message_id").withColumn("range", F.spark_partition_id()), "message-ranges")
    own = F.when(F.col("level") == 0, F.col("message_id"))
    order = Window.partitionBy("hash", "range").orderBy("message_id")
    near = F.last(own, ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, -1))
    carried = lines.groupBy("hash", "range").agg(F.max(own).alias("last_own")).withColumn(
        "carried", F.last("last_own", ignorenulls=True).over(
            Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)))
    return (lines.withColumn("near", near).where("level > 0")
            .join(carried.select("hash", "range", "carried"), ["hash", "range"])
            .select("message_id", "level", F.coalesce("near", "carried").alias("original"))
            .where("original IS NOT NULL"))


def _sharing_common_lines(quoted: DataFrame, own: DataFrame, common: DataFrame, pieces: int) -> DataFrame:
    """The latest earlier messages with the most common lines of each quoted block: message_id, level, original.

    Messages with the same set of common lines differ in age alone. So blocks are held
    against the distinct sets, and only then is the latest message of the best ones looked up.
    """
    common = small_side(common)
    sets = stored(own.join(common, "hash").groupBy("original").agg(F.array_sort(F.collect_set("hash")).alias("lines"))
                  .withColumn("kind", F.xxhash64("lines")), "common-line-sets")
    kinds = sets.groupBy("kind").agg(F.min("original").alias("first"), F.first("lines").alias("lines")).select(
        "kind", "first", F.explode("lines").alias("hash"))
    alike = (quoted.join(common, "hash").join(kinds, "hash").where("first < message_id")
             .groupBy("message_id", "level", "kind").agg(F.count("*").alias("lines")))
    most = F.max("lines").over(Window.partitionBy("message_id", "level"))
    best = alike.withColumn("most", most).where("lines = most").select("message_id", "level", F.col("kind").alias("hash"))
    return _originals(best.union(sets.select("original", F.lit(0), "kind")), pieces)


def _parents(lines: DataFrame, pieces: int) -> DataFrame:
    """The message that each message answers: message_id, parent_id."""
    latest = _originals(lines.where("whole").select("message_id", "level", "hash"), pieces)
    whole = stored(latest.groupBy("message_id").agg(F.min(F.struct("level", "original")).alias("best")).select(
        "message_id", "best.*"), "quoted-whole")
    single = lines.where("NOT whole").select("message_id", "level", "hash")
    # A block that is nobody's whole text is held against every message with one of its rarer lines, and every set of common lines.
    quoted = stored(single.where("level > 0").join(whole.select("message_id", F.col("level").alias("settled")), "message_id", "left")
                    .where("settled IS NULL OR level < settled").drop("settled"), "partly-quoted")
    own = single.where("level = 0").select(F.col("message_id").alias("original"), "hash")
    common = stored(own.groupBy("hash").agg(F.count("*").alias("messages")).where(F.col("messages") > COMMON).select("hash"),
                    "common-lines")
    rare = own.join(small_side(common), "hash", "left_anti")
    found = (quoted.join(rare, "hash").where("original < message_id").select("message_id", "level", "original")
             .union(_sharing_common_lines(quoted, own, common, pieces)).distinct())
    shared = (found.join(quoted, ["message_id", "level"]).join(own, ["original", "hash"])
              .groupBy("message_id", "level", "original").agg(F.count("*").alias("lines")))
    return (shared.union(whole.select("message_id", "level", "original", F.lit(0).cast("long").alias("lines")))
            .groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "lines", "original"))["original"].alias("parent_id")))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (message_id in order of sending, text).

    Returns per message: message_id, parent_id (the message it answers, null for none),
    conversation_id (the first message of its chain), depth (replies before it; with the
    id it gives the reply order) and text without quotes. The outermost quote level that
    matches anything decides. The parent is the latest message whose own lines are just the
    quoted ones, or else the one that shares the most of them; ties go to the latest message.
    Null texts are empty and unlinked. Rows without message_id are left out; of a repeated
    message_id one row is kept. Extra columns are ignored.
    """
    spark = messages.sparkSession
    unique = messages.where("message_id IS NOT NULL").groupBy("message_id").agg(F.min("text").alias("text"))
    parsed = stored(unique.mapInArrow(_parse, LINE), "parsed-messages")
    parents = _parents(parsed.where("hash IS NOT NULL").drop("own"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = parsed.where("hash IS NULL").select("message_id", F.col("own").alias("text"))
    linked = stored(texts.join(parents, "message_id", "left"), "linked-messages")
    # Each round doubles how far a message sees along its chain; those that see its start leave the search.
    going = materialize(linked.where("parent_id IS NOT NULL").select("message_id", F.col("parent_id").alias("first"), F.lit(1).alias("depth")))
    settled = going.limit(0)
    while not going.isEmpty():
        ahead = settled.union(going).select(F.col("message_id").alias("first"), F.col("first").alias("next"), F.col("depth").alias("more"))
        seen = materialize(going.join(ahead, "first", "left"))
        settled = settled.union(seen.where("next IS NULL").select("message_id", "first", "depth"))
        going = seen.where("next IS NOT NULL").select("message_id", F.col("next").alias("first"), (F.col("depth") + F.col("more")).alias("depth"))
    starts = linked.where("parent_id IS NULL").select("message_id", F.col("message_id").alias("first"), F.lit(0).alias("depth"))
    chains = starts.union(settled)
    return linked.join(chains, "message_id").select(
        "message_id", "parent_id", F.col("first").alias("conversation_id"), "depth", "text")
