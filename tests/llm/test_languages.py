"""Language identification by held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quitanda.llm import languages

SCHEMA = "doc_id long, text string, lang string, lang_score string, source string"
SYLLABLES = {"en": ["th", "ing", "ou", "wh", "ed "], "de": ["sch", "ein", "ung", "ä", "ch "], "pt": ["ção", "lh", "nh", "os ", "a "]}


def text(rng: random.Random, lang: str, n: int) -> str:
    return "".join(rng.choice([*SYLLABLES[lang], "e", "t", "n", "r "]) for _ in range(n))


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, rng.randint(20, 300)), lang, "x", "y") for i in range(600)
            for lang in [rng.choice(["en", "en", "en", "de", "pt"])]]
    odd = [(1000, None, "en", "x", "y"), (1001, "", None, "x", "y"), (1002, " 12,5 % \n", "de", "x", "y"),
           (None, text(rng, "de", 90), None, "x", "y"), (1004, text(rng, "pt", 200_000), None, "x", "y")]
    docs = spark.createDataFrame([*rows, *odd, odd[-1]], SCHEMA)
    out = languages.identify_languages(docs, F.col("doc_id") % 4 != 2)
    assert out.columns == ["doc_id", "text", "lang", "source", "lang_pred", "lang_score"]
    got = [r.asDict() for r in out.collect()]
    assert len(got) == len(rows) + 6 and all(0 <= r["lang_score"] <= 1 for r in got)
    held = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 1000 and r["doc_id"] % 4 == 2]
    assert np.mean([r["lang_pred"] == r["lang"] for r in held]) > 0.98
    assert np.mean([r["lang_score"] for r in held]) > 0.9
    named = {r["doc_id"]: (r["lang_pred"], r["lang_score"]) for r in got}
    assert named[1000] == named[1001] == named[1002] == ("und", 0)
    assert named[None][0] == "de" and named[1004][0] == "pt"


def test_language_of_a_row_is_not_an_input(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, lang, 80), lang, "x", "y") for i in range(120) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows, SCHEMA)
    usable = F.col("doc_id") < 100
    changed = docs.withColumn("lang", F.when(usable, F.col("lang")).otherwise("zz"))
    a, b = (sorted(languages.identify_languages(d, usable).select("doc_id", "lang_pred", "lang_score").collect()) for d in (docs, changed))
    assert a == b


def test_penalty_leaves_weights_at_zero():
    rng = random.Random(4)
    rows = [languages.tf_idf(text(rng, lang, 100), np.ones(languages.BUCKETS)) for lang in ["en", "de"] * 50]
    weights = languages.follow_the_leader(rows, np.array([0, 1] * 50), 2)
    seen = np.unique(np.concatenate([b for b, _ in rows]))
    assert 0 < (weights[seen] != 0).mean() < 0.9
    assert all((x @ weights[b]).argmax() == i % 2 for i, (b, x) in enumerate(rows))


def test_nothing_to_learn_from(spark):
    assert languages.identify_languages(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    lone = spark.createDataFrame([(1, "some words", None, "x", "y")], SCHEMA)
    assert [tuple(r)[-2:] for r in languages.identify_languages(lone, F.lit(True)).collect()] == [("und", 0)]
    one = spark.createDataFrame([(1, "some words", "en", "x", "y")], SCHEMA)
    assert [tuple(r)[-2:] for r in languages.identify_languages(one, F.lit(True)).collect()] == [("en", 1)]
