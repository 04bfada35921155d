"""Collocations against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quitanda.llm import collocations as mine
from quitanda.operators.materialize import INITIAL

SCHEMA = "doc_id long, text string, lang string, score string, rank int"


def slow(rows: list[tuple], least: int, longest: int, listed: int) -> list[tuple]:
    pieces, found = defaultdict(list), []
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces[lang or "und"] += [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", lower)]
    for lang, own in pieces.items():
        n = sum(map(len, own))
        f = Counter(tuple(p[i:i + k]) for p in own for k in range(1, longest + 1) for i in range(len(p) - k + 1))
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:i + k] for p in often for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if often[p] >= f[p[i:i + k]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, cut = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:listed])]
    return sorted(found)


def corpus() -> list[tuple]:
    rng = random.Random(4)
    words = [*(f"w{i}" for i in range(30)), "É", "Zug", "z\x1cy", "\U0001f600", "'s"]
    fixed = ["New York City", "one two three four five six", "ha ha ha ha"]
    texts = [None, "", " \t\n", "...", "x"]
    for _ in range(150):
        parts = [rng.choice([*fixed, *rng.choices(words, weights=range(len(words), 0, -1), k=8)]) for _ in range(rng.randint(1, 60))]
        texts.append("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n", "\x0b"]) for p in parts))
    texts += [texts[-1]] * 9 + ["very long text " * 20_000]
    return [(i, t, rng.choice(["en", "en", "de", None, "und"]), "x", 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("ranked", "tile"), [(1 << 18, 1024), (12, 1024), (1 << 18, 4)])
def test_phrases_match_brute_force(spark, monkeypatch, ranked, tile):
    monkeypatch.setattr(mine, "TILE", tile)
    rows = corpus()
    got = mine.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), 12, 5, 40, ranked)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == slow(rows, 12, 5, 40)


def test_full_and_sparse_tiles_count_alike():
    rng = random.Random(5)
    pairs = [(rng.randrange(900), rng.randrange(1000)) for _ in range(300_000)]
    pairs += [(rng.choice([5, 5000, -7]), rng.choice([6, 70_000, -9])) for _ in range(2000)]
    a, b = (mine.np.array(x) for x in zip(*pairs, strict=True))
    found = list(zip(*(x.tolist() for x in mine.count_pairs(a, b)), strict=True))
    assert {(x, y): n for x, y, n in found} == Counter(pairs) and len(found) == len(set(pairs))


def test_empty_table(spark):
    assert mine.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tasks_read_and_hand_on_little_at_once(spark, monkeypatch):
    seen, stored = [], mine.stored

    def watched(df, name):
        seen.append({c: spark.conf.get(c) for c in mine.READ} | {"parts": spark.conf.get(INITIAL)})
        return stored(df, name)
    monkeypatch.setattr(mine, "stored", watched)
    before = {c: spark.conf.get(c) for c in mine.READ}
    mine.collocations(spark.createDataFrame([(1, "one two", "en", "x", 1)], SCHEMA), 1, 2)
    assert {c: spark.conf.get(c) for c in mine.READ} == before
    assert len(seen) > 3 and all(int(s[c]) <= 32 << 20 for s in seen for c in mine.READ)
    assert all(int(s["parts"]) >= 1000 for s in seen)
