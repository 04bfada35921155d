"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, messages, codes and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quitanda.llm import decontamination, hamming, markov, packing, quality, quotes, secrets, suffixes, toxicity
from quitanda.llm.chains import Lanes
from quitanda.llm.common import tokenizer_path

WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "lt")]
ODD = [None, "", " \n\t", "x", "É ö ß \U0001f600 x\x1cy", "long " * 6000]


def docs(spark, texts):
    """Rows with an extra column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_empty_tables(spark):
    none = docs(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    always = F.lit(True)
    for out in (suffixes.repeated_passages(none), decontamination.find_leaks(none, items), secrets.find_secrets(none),
                packing.pack_documents(none, tokenizer_path("word_bpe_49k.json")), markov.score_texts(none, always),
                quality.score_quality(none, labels, always), toxicity.score_toxicity(none, labels, always),
                quotes.link_quotes(spark.createDataFrame([], "message_id long, text string")),
                hamming.nearest_codes(spark.createDataFrame([], "vec_id long, code long"), always)):
        assert out.collect() == []


def test_packing_round_trip(spark):
    rng = random.Random(1)
    path = tokenizer_path("word_bpe_49k.json")
    texts = [*ODD, *(prose(rng, rng.randint(1, 900)) for _ in range(80)), "a\0b \0 don't ΟΔΟΣ. é"]
    pieces = packing.pack_documents(docs(spark, texts), path).collect()
    whole, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        assert p.length == len(ids) and p.start == len(whole.setdefault(p.doc_id, []))
        whole[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    tokenizer = Tokenizer.from_file(path)
    assert whole == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_windows_are_near_equal():
    rng = random.Random(2)
    sizes = [rng.randint(1, 1024) for _ in range(600)]
    totals = np.bincount(packing.fitting_windows(sizes), weights=sizes)
    assert totals.max() <= 4096 and totals.max() - totals.min() < 150


def test_many_tiny_texts_are_balanced_in_little_memory():
    sizes = [2] * 500_000
    tracemalloc.start()
    places = packing.places_of_pieces(sizes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    totals = np.bincount(places, weights=sizes)
    assert len(places) == len(sizes) and totals.max() <= 4096 and totals.sum() == 1_000_000 and totals.min() > 3000
    assert peak < 100e6


def test_remembered_chunks_are_bounded_and_ids_stay_right():
    rng = random.Random(12)
    encoder = packing.ChunkEncoder(tokenizer_path("word_bpe_49k.json"), 300)
    letters = [chr(i) for i in range(33, 0x180)]
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) + rng.choice(["", ".", "'s"]) for _ in range(90)) for _ in range(60)]
    for i in range(0, len(texts), 5):
        ids = encoder.tokenizer.encode_batch(texts[i:i + 5], add_special_tokens=False)
        assert encoder.encode(texts[i:i + 5]) == [np.array(e.ids, "<u4").tobytes() for e in ids]
        assert len(encoder.known) < 1500


def test_words_in_any_case_are_encoded_once():
    encoder = packing.ChunkEncoder(tokenizer_path("word_bpe_49k.json"))
    rng = random.Random(13)
    # Made up for the test: Latin-1 noise, marks behind other marks, special tokens in two cases, a letter that only composes in lower case.
    noise = [" ".join("".join(chr(rng.randrange(256)) for _ in range(rng.randint(1, 5))) for _ in range(400)) for _ in range(20)]
    texts = ["$$ ?!", "$$. ?!, . Été.", "<|ENDOFTEXT|> a", "<|endoftext|> a", "J\u030c H\u0331 Word. \u201cWord\u201d", *noise]
    for text in texts:
        assert encoder.encode([text]) == [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    before = len(encoder.known)
    encoder.encode(["Quitanda QUITANDA quitanda", "QuitandA"])
    assert len(encoder.known) == before + 1


def test_known_secrets_and_random_strings(spark):
    rng = random.Random(3)
    keys = [base64.b64encode(rng.randbytes(36)).decode() for _ in range(30)]
    plain = [prose(rng, 60) + " " + "".join(rng.choices(WORDS, k=7)) for _ in range(300)]
    known = 'é token = "abcdefghijkl" AKIAABCDEFGHIJKLMN 0123456789abcdef password: short'
    texts = [*(f"key {k} end" for k in keys), known, *plain, *ODD]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.found]
             for r in secrets.find_secrets(docs(spark, texts)).collect()}
    assert found[30] == [("assign", 'token = "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef")]
    assert sum(found[i] == [("random", k)] for i, k in enumerate(keys)) >= 27
    assert sum(bool(found[i]) for i in range(31, len(texts))) <= 3
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs(spark, texts)).collect()}
    assert clean[30] == 'é [secret]" [secret] [secret] password: short' and clean[len(plain) + 31] is None


def test_leaks_match_brute_force(spark):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (3, 7, 12, 30, 55)] + [None, ""]
    texts = [*ODD, items[0]]
    for _ in range(60):
        words = rng.choice(items[1:5]).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(f"{prose(rng, rng.randint(0, 200))} {' '.join(words).upper()}, {prose(rng, 20)}")

    def shingles(text):
        w = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}
    sets = [shingles(i) for i in items]
    truth = {(d, i) for d, t in enumerate(texts) for i, s in enumerate(sets)
             if s and len(s & shingles(t)) >= math.ceil(0.8 * len(s))}
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs(spark, texts), table).collect()} == truth
    left = {r.doc_id for r in decontamination.drop_leaks(docs(spark, texts), table).collect()}
    assert left == set(range(len(texts))) - {d for d, _ in truth}


def test_shared_passages_match_brute_force(spark):
    rng = random.Random(5)
    common = [prose(rng, n) for n in (40, 50, 51, 90, 300)]
    texts = [*ODD, *(f"{prose(rng, rng.randint(0, 80))} {rng.choice(common)} {prose(rng, rng.randint(0, 80))}" for _ in range(50))]
    texts += [texts[10], texts[10], prose(rng, 400)]
    words = [(t or "").encode().lower().split() for t in texts]
    holders: dict = {}
    for d, w in enumerate(words):
        for i in range(len(w) - 49):
            holders.setdefault(tuple(w[i:i + 50]), set()).add(d)
    truth = {d: {j for i in range(len(w) - 49) if len(holders[tuple(w[i:i + 50])]) > 1 for j in range(i, i + 50)}
             for d, w in enumerate(words)}
    got: dict = {d: set() for d in range(len(texts))}
    for r in suffixes.repeated_passages(docs(spark, texts)).collect():
        got[r.doc_id] |= set(range(r.start, r.end))
        assert r.other_doc_id != r.doc_id
    assert got == truth


def test_nearest_codes_match_brute_force(spark):
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = [rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 12))) for _ in range(400)]
    codes += [codes[0]] * 40
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    rows = [*enumerate(signed), (0, signed[0]), (None, 5), (900, None)]
    table = spark.createDataFrame(rows, "vec_id long, code long")
    got: dict = {}
    for r in hamming.nearest_codes(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.vec_id))
    assert got == {q: sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != q)[:10]
                   for q in range(0, len(codes), 20)}


def test_forward_matches_enumeration():
    rng = np.random.default_rng(7)
    first, step = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2)
    sizes = np.array([3, 1, 4])
    scores = rng.random((8, 2))
    lanes = Lanes(sizes)
    ordered = np.empty_like(scores)
    ordered[lanes.place] = scores
    chances, moves, scale = lanes.marginals(ordered, first, step)
    start, total_moves = 0, 0
    for k, n in enumerate(sizes):
        paths = np.array(np.meshgrid(*[[0, 1]] * n)).reshape(n, -1).T
        weight = np.array([first[p[0]] * np.prod([step[a, b] for a, b in zip(p, p[1:])])
                           * np.prod([scores[start + t, s] for t, s in enumerate(p)]) for p in paths])
        assert lanes.log_likelihood(scale)[k] == pytest.approx(math.log(weight.sum()))
        for t in range(n):
            assert chances[lanes.place][start + t, 1] == pytest.approx((weight * paths[:, t]).sum() / weight.sum())
        total_moves += sum((weight * (paths[:, t] == 0) * (paths[:, t + 1] == 1)).sum() for t in range(n - 1)) / weight.sum()
        start += n
    assert moves[0, 1] == pytest.approx(total_moves)
    by_state, same_moves = lanes.expected(np.ascontiguousarray(ordered.T), first, step)
    assert np.allclose(by_state.T, chances) and np.allclose(same_moves, moves)


def test_states_differ_when_few_texts_are_distinct(spark):
    rng = random.Random(10)
    texts = [" ".join(rng.choices(half, k=300)) for half in (WORDS[:60], WORDS[60:])] * 40
    table = docs(spark, texts)
    _, vocabulary = markov.count_words(table)
    emit = markov.train(table, vocabulary).emit
    seen = emit[:len(vocabulary.known)]
    assert (seen.max(1) > 2 * seen.min(1)).mean() > 0.9


def test_language_model_counts_and_beats_word_counts(spark):
    rng = random.Random(8)
    halves = WORDS[:60], WORDS[60:]
    texts = [*ODD, *(" ".join(rng.choices(halves[i % 2], k=80)) for i in range(200)), "Never seen"]
    usable = F.col("doc_id") % 5 > 0
    train = Counter(w for i, t in enumerate(texts) if i % 5 for w in [*(t or "").encode().lower().split(), b" "])
    total, kinds = sum(train.values()), len(train)
    gain = 0
    for r in markov.score_texts(docs(spark, texts), usable).collect():
        words = [*(texts[r.doc_id] or "").encode().lower().split(), b" "]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in train for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((train[w] + 1) / (total + kinds + 1)) for w in words))
        assert r.score < 0
        if r.doc_id % 5 == 0 and r.doc_id > 5:
            gain += r.score - r.base_score
    assert gain > 0


def test_classifiers_on_unseen_documents(spark):
    rng = random.Random(9)
    insults = ["grubber", "snivel", "oafish"]
    texts, rows = list(ODD), []
    for i in range(len(ODD), 500):
        words = rng.choices(WORDS, k=60)
        good, toxic = rng.random() < 0.7, rng.random() < 0.4
        if toxic:
            words[rng.randrange(60)] = rng.choice(insults) + rng.choice(["", "s", "ly"])
        texts.append(" ".join(w if good else w.upper() + "!!" for w in words))
        rows.append((i, int(good), int(toxic)))
    labels = spark.createDataFrame([*rows, (None, 1, 1), (10**6, None, None)], "doc_id long, quality int, toxic int")
    table, usable = docs(spark, texts), F.col("doc_id") % 4 > 0
    good = {r.doc_id: r.quality_score for r in quality.score_quality(table, labels, usable).collect()}
    tagged = {r.doc_id: r for r in toxicity.score_toxicity(table, labels, usable).collect()}
    held = [r for r in rows if r[0] % 4 == 0]
    assert len(good) == len(tagged) == len(texts) and all(0 <= s <= 1 for s in good.values())
    assert np.mean([(good[i] >= 0.7) == q for i, q, _ in held]) > 0.95
    assert np.mean([(tagged[i].score >= 0.5) == t for i, _, t in held]) > 0.95
    spans = [texts[i][s.start:s.end].lower() for i, _, t in held if t for s in tagged[i].spans]
    assert spans and np.mean([s.startswith(tuple(insults)) for s in spans]) > 0.9


def test_quotes_rebuild_conversations(spark):
    rows = [(1, "How do I boil an egg?\nIt keeps cracking."), (2, "Thanks"), (3, None),
            (4, "Ann wrote:\n> how do I  boil an egg?\n> It keeps cracking.\n\nUse a pin."),
            (5, "> Thanks\nWelcome"), (6, "> > It keeps cracking.\n> Use a pin.\nA pin?"), (6, "~ a repeated id"), (None, "> Thanks"),
            (7, "Thanks"), (8, ">Thanks!\nSure"), (9, "> nobody wrote this\nHm")]
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth, r.text)
           for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (None, 1, 0, rows[0][1]), 2: (None, 2, 0, "Thanks"), 3: (None, 3, 0, ""), 4: (1, 1, 1, "Use a pin."),
                   5: (2, 2, 1, "Welcome"), 6: (4, 1, 2, "A pin?"), 7: (None, 7, 0, "Thanks"), 8: (7, 7, 1, "Sure"),
                   9: (None, 9, 0, "Hm")}


def test_common_lines_do_not_choose_the_parent(spark):
    rows = [(1, "Hello,\nwhere is the key?\nBye"), (2, "Hello,\nlunch at noon?"), (3, "> Hello,\n> where is the key?\n> Bye\nUnder the mat."),
            (4, "Hello,\nis it raining?"), (5, "> Hello,\n> where is the key?\nI have it."),
            (6, "> Bob wrote:\n> > Hello,\n> > is it raining?\n> Under the mat.\nThanks")]
    rows += [(i, f"Hello,\nnumber {i}") for i in range(7, 130)] + [(130, "> Hello,\n> where is the key?\nFound it?")]
    got = {r.message_id: r.parent_id for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {k: v for k, v in got.items() if v} == {3: 1, 5: 1, 6: 3, 130: 1}


@pytest.mark.parametrize("partitions", ["4", "2000"])
def test_parents_match_brute_force(spark, partitions, monkeypatch):
    """Partly quoted blocks of common lines only, and of both kinds."""
    monkeypatch.setattr(quotes, "COMMON", 5)
    rng = random.Random(14)
    common, sent, rows, truth = [f"common line {c}" for c in "abcdefg"], [], [], {}
    for i in range(150):
        own = rng.sample(common, rng.randint(1, 4)) + [f"message {i} {n}" for n in range(2)]
        block = []
        if i % 3 == 2:
            source = rng.choice(sent)
            block = rng.sample(source[:-2], rng.randint(1, len(source) - 2)) + source[-1:] * rng.randint(0, 1) + ["cut off"]
            truth[i] = max(range(i), key=lambda j: (len(set(block) & set(sent[j])), j))
        rows.append((i, "\n".join([*(f"> {line}" for line in block), *own])))
        sent.append(own)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        lines = spark.createDataFrame(rows, "message_id long, text string").mapInArrow(quotes._parse, quotes.LINE)
        parents = quotes._parents(lines.where("hash IS NOT NULL").drop("own"), int(partitions) // 20 + 1)
        assert {r.message_id: r.parent_id for r in parents.collect()} == truth
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_long_chain_of_replies(spark):
    rows = [(0, "turn 0")] + [(i, f"> turn {i - 1}\nturn {i}") for i in range(1, 40)]
    got = quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.depth) for r in got} == {(i, 0, i) for i in range(40)}


def test_random_value_after_its_name(spark):
    rng = random.Random(11)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(30)]  # made up for the test
    texts = [f"export AWS_SECRET_ACCESS_KEY={k}" for k in keys]
    clean = [r.text for r in secrets.redact_secrets(docs(spark, texts)).collect()]
    assert clean.count("export AWS_SECRET_ACCESS_KEY=[secret]") >= 27


def test_copies_do_not_move_the_limits(spark):
    rng = random.Random(12)
    keys = [base64.b64encode(rng.randbytes(18)).decode() for _ in range(10)]  # made up for the test
    once = secrets.discovery_limits(docs(spark, [*keys, "internationalization"]))
    assert once and secrets.discovery_limits(docs(spark, [*keys, *["internationalization"] * 9000])) == once


def test_passage_among_many_with_the_same_beginning(spark):
    rng = random.Random(13)
    start = prose(rng, 45)
    passages = [f"{start} {prose(rng, 10)}" for _ in range(20)]
    texts = [f"{prose(rng, 20)} {p} {i} {prose(rng, 20)}" for p in passages for i in range(2)]
    texts += [f"{prose(rng, 20)} {start} {i} {prose(rng, 30)}" for i in range(300)]
    got = {(r.doc_id, r.other_doc_id) for r in suffixes.repeated_passages(docs(spark, texts)).collect()}
    assert got == {(i, i ^ 1) for i in range(40)}


def test_every_occurrence_in_one_document(spark):
    rng = random.Random(14)
    passage = prose(rng, 60)
    texts = [" ".join(f"{prose(rng, 30)} {passage}" for _ in range(20)), f"{prose(rng, 10)} {passage} {prose(rng, 10)}"]
    got = {(r.doc_id, r.start, r.end) for r in suffixes.repeated_passages(docs(spark, texts)).collect()}
    assert got == {(1, 10, 70), *((0, 90 * i + 30, 90 * i + 90) for i in range(20))}


def test_long_texts_share_slices():
    texts = [b"a" * 100, *[b"b" * 10] * 10] * 3
    slices = [*markov.by_length(texts, 200)]
    assert sorted(t for part in slices for t in part) == sorted(texts)
    assert sum(max(map(len, part)) for part in slices) == 210  # 300 in the order given
