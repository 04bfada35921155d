"""SimHash groups against brute force over all pairs of fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from quitanda.llm import simhash
from quitanda.operators.components import connected_components

SCHEMA = "doc_id long, text string, print string, component_id int"


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(prints: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def near_texts(rng: random.Random) -> list[str]:
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(3, 200))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_groups_match_brute_force(spark):
    texts = [None, "", " \n", "one", "One", "two words", "É b C", *near_texts(random.Random(3))]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == slow_components(prints)


@pytest.mark.parametrize("spread", [(0, 64), (16, 32), (0, 6)])
def test_every_pair_three_bits_apart_is_linked(spark, spread):
    rng = random.Random(spread[1])
    bits = range(*spread)
    seeds = [rng.getrandbits(64) for _ in range(25)]
    prints = {x for s in seeds for _ in range(8) for x in [s ^ sum(1 << b for b in rng.sample(bits, rng.randint(0, 3)))]}
    signed = {simhash._signed(p): p for p in prints}
    rows = (simhash._variants(spark.createDataFrame([(p,) for p in signed], "print long"))
            .repartition(4, "block", "variant").sortWithinPartitions("block", "variant"))
    roots = {r.node: r.root for r in connected_components(rows.mapInArrow(simhash._links, "a long, b long")).collect()}
    slow = slow_components({p: signed[p] for p in signed})
    assert {p: roots.get(p, p) for p in signed} == slow


def test_odd_rows(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d", "x", 1), (3, "a b c d", "x", 1), (3, "a b c d", "x", 1), (None, "lone words here", "x", 1)]
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(-1, -1), (-1, 3), (3, 3), (3, 3)]
