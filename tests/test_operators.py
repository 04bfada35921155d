"""Properties of the core operators: rank, exact rounding, version collapse."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from quitanda.functions.money import percent, round_ratio
from quitanda.operators import materialize
from quitanda.operators.ranking import rank_desc
from quitanda.operators.versions import latest_version


def test_rank_desc_equals_window_rank_with_nulls_and_ties(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1, 2]), rnd.choice([None, 0, 1, 1, 2, 5, 5, 9]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, h int, v int").withColumn("rid", F.monotonically_increasing_id())
    ours = rank_desc(df, ["g", "h"], "v", "r").select("rid", "r")
    w = Window.partitionBy("g", "h").orderBy(F.col("v").desc_nulls_first())
    theirs = df.select("rid", F.rank().over(w).alias("r"))
    assert sorted(ours.collect()) == sorted(theirs.collect())
    overall = rank_desc(df, [], "v", "r").select("rid", "r")
    base = df.select("rid", F.rank().over(Window.orderBy(F.col("v").desc_nulls_first())).alias("r"))
    assert sorted(overall.collect()) == sorted(base.collect())


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rnd = random.Random(11)
    pairs = [(Decimal(rnd.randint(-10**9, 10**9)) / 100, Decimal(rnd.randint(-5000, 5000)) / 100)
             for _ in range(300)]
    pairs += [(Decimal("2.01"), Decimal("2.00")), (Decimal("-0.05"), Decimal("10")),
              (Decimal("1"), Decimal("0")), (None, Decimal("3"))]
    df = spark.createDataFrame(pairs, "n decimal(20,2), d decimal(20,2)")
    got = df.select("n", "d", round_ratio(F.col("n"), F.col("d")).alias("r"),
                    percent(F.col("n"), F.col("d")).alias("p")).collect()

    def exact(n, d, factor):
        if n is None or d is None or d == 0:
            return None
        q = (abs(n) * factor / abs(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return q if (n < 0) == (d < 0) or q == 0 else -q

    for row in got:
        assert row.r == exact(row.n, row.d, 1), row
        assert row.p == exact(row.n, row.d, 100), row


def test_latest_version_keeps_greatest_version_per_key(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")]
    df = spark.createDataFrame(rows, "id long, atualizado_em long, v string")
    assert sorted(latest_version(df, "id").collect()) == [(1, 3, "c"), (2, 5, "x")]


def test_english_day_labels(spark):
    import datetime as dt
    from quitanda.functions.calendar import day_label
    df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")
    assert df.select(day_label("d", "en_US")).first()[0] == "Monday, 01 January 2024"


def test_bucketed_rank_equals_window_rank(spark):
    rnd = random.Random(23)
    rows = [(rnd.choice(["a", None]), rnd.choice([None] + list(range(40))) if rnd.random() > 0.05 else None)
            for _ in range(800)]
    df = spark.createDataFrame(rows, "g string, v int").withColumn("rid", F.monotonically_increasing_id())
    for group in (["g"], []):
        ours = rank_desc(df, group, "v", "r", spread=True).select("rid", "r")
        w = Window.partitionBy(*group).orderBy(F.col("v").desc_nulls_first())
        theirs = df.select("rid", F.rank().over(w).alias("r"))
        assert sorted(ours.collect()) == sorted(theirs.collect()), group


def test_stored_steps_merge_fewer_shuffled_bytes_into_a_task(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name, None)
    seen = []

    class Watched:  # notes the setting at the time of the write
        sparkSession = spark

        def checkpoint(self, eager):
            seen.append(int(spark.conf.get(name).rstrip("b")))

    try:
        for held in (None, "64m", "1048576"):
            spark.conf.set(name, held) if held else spark.conf.unset(name)
            materialize.materialize(Watched())
            assert spark.conf.get(name, None) == held
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)
    assert seen == [materialize.TASK_BYTES, materialize.TASK_BYTES, 1 << 20]
    assert materialize.TASK_BYTES < 64 << 20


def test_tasks_of_stored_steps_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(materialize, "TASK_BYTES", 1 << 20)
    keys = spark.range(2_000_000).select(F.xxhash64("id").alias("k")).distinct()  # over 16 MB when shuffled
    assert materialize.materialize(keys).rdd.getNumPartitions() > 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
