"""Operators for hot keys and whole-table totals against brute force. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from quitanda.operators.components import connected_components
from quitanda.operators.pairs import count_pairs
from quitanda.operators.totals import totals_before

FIRST = dt.date(2021, 1, 1)


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


@pytest.mark.parametrize("partitions", ["3", "20000"])
def test_totals_before_match_brute_force(spark, partitions):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "b", None]), rng.choice([None, *range(60)]), rng.randrange(9)) for _ in range(500)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = totals_before(spark.createDataFrame(rows, "g string, v int, w int"), ["g"], "v", {"w": F.sum("w"), "n": F.count("*")}).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    place = {v: (v is None, v or 0) for _, v, _ in rows}
    for r in got:
        same = [w for g, v, w in rows if (g, v) == (r.g, r.v)]
        above = [w for g, v, w in rows if g == r.g and place[v] > place[r.v]]
        assert (r.w, r.n, r.w_before, r.n_before) == (sum(same), len(same), sum(above), len(above))
    assert len(got) == len({(g, v) for g, v, _ in rows})


def test_pairs_of_a_very_large_group(spark):
    rng = random.Random(2)
    baskets = [set(rng.sample(range(400), rng.choice([1, 2, 5]))) | {7} for _ in range(200)] + [set(range(300)), set()]
    rows = [(i, p) for i, basket in enumerate(baskets) for p in basket]
    got = {(r.a, r.b): r.n for r in count_pairs(spark.createDataFrame(rows, "g long, p long"), "g", "p").collect()}
    assert got == Counter(pair for basket in baskets for pair in combinations(sorted(basket), 2))


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(900, 901)], "a long, b long"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 300)}, 901: 900}
