"""Mine the phrases whose words stand together far more often than chance.

Frequent words get ids by frequency rank, so the pairs of common words fill a small
corner of the id x id table. That table is counted in tiles: a full tile directly, by
address, with one dense array; all sparse tiles as sorted coordinates. Frequent pairs are
ranked in turn, and two pairs that overlap by a word are a pair of ids again: one counting
step therefore finds phrases of three words from those of two, and so on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.llm.common import read_table, slices, stored, text_bytes
from quitanda.operators.materialize import at_most, settings, small_tasks

LEAST = 100  # occurrences of a phrase
LONGEST = 5  # words
LISTED = 2000  # phrases reported for each language
RANKED = 1 << 18  # words, and phrases of each length, that every task knows by rank
TILE = 1024  # ids on each side of a tile
HELD = 1 << 21  # pairs that a task gathers before it counts them
READ = {"spark.sql.files.maxPartitionBytes": 32 << 20,  # bytes of files that a task reads
        "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}  # bytes that a task hands to Python at once
NONE = -1  # id of what is too rare, and of the gap between pieces
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"." * 10)


def _hidden(keys: np.ndarray) -> np.ndarray:
    """Mix 64-bit keys into negative ids other than NONE, for what has no rank."""
    x = keys.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.minimum((x ^ (x >> np.uint64(31)) | np.uint64(1 << 63)).view(np.int64), NONE - 1)


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each pair of ids: exact for ranks, hashed if either has no rank."""
    return np.where((a >= 0) & (b >= 0), a << 31 | b, _hidden(_hidden(a) + b))


@dataclass
class Vocabulary:
    """Ranks of the most frequent words of each language; ``whole`` if no frequent word is left out."""

    ranks: dict[str, dict[bytes, int]] = field(default_factory=dict)
    whole: bool = True

    def ids(self, lang: str, words: list[bytes]) -> np.ndarray:
        """Words that are surely rare get NONE; any others without a rank get an id by hash."""
        known = self.ranks.get(lang, {})
        if self.whole:
            return np.fromiter((known.get(w, NONE) for w in words), np.int64, len(words))
        seed = xxhash.xxh64_intdigest(lang.encode())
        known = known | {b".": NONE}
        for w in set(words) - known.keys():
            known[w] = min((xxhash.xxh64_intdigest(w, seed) | 1 << 63) - (1 << 64), NONE - 1)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


@dataclass
class PairRanks:
    """Ranks of the most frequent pairs of ids; ``whole`` if no frequent pair is left out."""

    keys: np.ndarray
    ranks: np.ndarray
    whole: bool

    def ids(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.full(len(a), NONE, np.int64)
        both = np.flatnonzero((a != NONE) & (b != NONE))
        keys = pair_keys(a[both], b[both])
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        hit = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        out[both] = np.where(hit, self.ranks[at] if len(self.keys) else NONE, NONE if self.whole else _hidden(keys))
        return out


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids and how often each occurs.

    A tile of the rank x rank table that holds at least an eighth as many pairs as
    cells is counted by address; the other pairs are sorted.
    """
    ranked = (a >= 0) & (b >= 0)
    x, y = a[ranked], b[ranked]
    side = RANKED // TILE
    tile = x // TILE * side + y // TILE
    full = np.flatnonzero(np.bincount(tile, minlength=1) >= TILE * TILE // 8)
    sparse = ~np.isin(tile, full)
    found = []
    for t in full.tolist():
        here = tile == t
        cells = np.bincount(x[here] % TILE * TILE + y[here] % TILE, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        found.append((t // side * TILE + used // TILE, t % side * TILE + used % TILE, cells[used]))
    keys, times = np.unique(x[sparse] << 31 | y[sparse], return_counts=True)
    found.append((keys >> 31, keys & (1 << 31) - 1, times))
    x, y = a[~ranked], b[~ranked]
    order = np.lexsort((y, x))
    x, y = x[order], y[order]
    first = np.flatnonzero(np.concatenate([[True], (x[1:] != x[:-1]) | (y[1:] != y[:-1])])[:len(x)])
    found.append((x[first], y[first], np.diff(np.append(first, len(x)))))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Runs of texts of one language as words, with b"." after each piece; no word contains a full stop."""
    for batch in batches:
        texts, langs = text_bytes(batch), batch.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            own = [t for t, own in zip(texts, langs, strict=True) if own == lang]
            for i, j in slices([len(t) for t in own], 1 << 21):
                yield lang, b".".join([*own[i:j], b""]).lower().translate(PIECE_ENDS).replace(b".", b" . ").split()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, and with a null word those of all words of a language."""
    counts: dict[str, Counter] = {}

    def flushed() -> Iterator[pa.RecordBatch]:
        for lang, seen in counts.items():
            seen.pop(b".", None)
            total = sum(seen.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(seen) + 1)), pa.array([None, *seen], pa.binary()),
                 pa.array([total, *seen.values()], pa.int64())], ["lang", "word", "n"])
        counts.clear()

    for lang, words in _words(batches):
        counts.setdefault(lang, Counter()).update(words)
        if sum(map(len, counts.values())) > 1 << 20:
            yield from flushed()
    yield from flushed()


def _pair_counts(sequences: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: list[np.ndarray] = []
        right: list[np.ndarray] = []

        def flushed() -> pa.RecordBatch:
            columns = count_pairs(np.concatenate(left), np.concatenate(right))
            left.clear()
            right.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n"])

        for ids in sequences(batches):
            both = (ids[:-1] != NONE) & (ids[1:] != NONE)
            left.append(ids[:-1][both])
            right.append(ids[1:][both])
            if sum(map(len, left)) >= HELD:
                yield flushed()
        if left:
            yield flushed()
    return run


def _ranked_pairs(frequent: DataFrame, ranked: int) -> PairRanks:
    """Rank the ``ranked`` most frequent rows of (a, b, n)."""
    top = frequent.orderBy(F.desc("n"), "a", "b").limit(ranked + 1).select("a", "b").toArrow()
    a, b = (top.column(c).to_numpy()[:ranked] for c in ("a", "b"))
    keys = pair_keys(a, b)
    order = np.argsort(keys)
    return PairRanks(keys[order], order, len(top) <= ranked)


def _with_ids(frequent: DataFrame, table: PairRanks) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = table.ids(batch.column("a").to_numpy(), batch.column("b").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids)], ["a", "b", "n", "id"])
    return frequent.mapInArrow(run, "a long, b long, n long, id long")


def _vocabulary(words: DataFrame, ranked: int) -> tuple[Vocabulary, DataFrame]:
    """Rank the ``ranked`` most frequent rows of (lang, word, n); also ``words`` as (id, lang, phrase, n)."""
    top = words.orderBy(F.desc("n"), "lang", "word").limit(ranked + 1).select("lang", "word").toArrow().to_pylist()
    found = Vocabulary(whole=len(top) <= ranked)
    for rank, row in enumerate(top[:ranked]):
        found.ranks.setdefault(row["lang"], {})[row["word"]] = rank

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, own = batch.column("lang").to_pylist(), batch.column("word").to_pylist()
            ids = np.zeros(len(own), np.int64)
            for lang in set(langs):
                here = [i for i, x in enumerate(langs) if x == lang]
                ids[here] = found.ids(lang, [own[i] for i in here])
            yield pa.RecordBatch.from_arrays([pa.array(ids), *batch.columns], ["id", "lang", "word", "n"])
    named = words.mapInArrow(run, "id long, lang string, word binary, n long")
    return found, named.select("id", "lang", F.col("word").cast("string").alias("phrase"), "n")


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, ranked: int = RANKED
                     ) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences, and word totals.

    Returns (lang, phrase, n), single words included, and (lang, total). Every task holds
    the ranks of at most ``ranked`` words, and as many phrases of each length; further ones
    are counted under 63-bit hashes, at the cost of more rows to shuffle.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = docs.mapInArrow(_word_counts, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = stored(counts.where(F.col("word").isNull() | (F.col("n") >= least)), "word-counts")
    totals = counts.where("word IS NULL").select("lang", F.col("n").alias("total"))
    vocabulary, names = _vocabulary(counts.where("word IS NOT NULL"), ranked)

    def word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for lang, words in _words(batches):
            yield vocabulary.ids(lang, words)

    source, sequences = docs, word_ids
    found = [names]
    for length in range(2, longest + 1):
        pairs = source.mapInArrow(_pair_counts(sequences), "a long, b long, n long")
        frequent = stored(pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least), f"phrases-{length}")
        table = _ranked_pairs(frequent, ranked)
        first, last = (found[-1].select(F.col("id").alias(c), F.col("phrase").alias(f"{c}_phrase"), *more)
                       for c, more in (("a", ["lang"]), ("b", [])))
        phrase = F.concat_ws(" ", "a_phrase", F.substring_index("b_phrase", " ", -1))
        found.append(stored(_with_ids(frequent, table).join(first, "a").join(last, "b")
                            .select("id", "lang", phrase.alias("phrase"), "n"), f"named-phrases-{length}"))
        sequences = _next_sequences(sequences, table)
        if length == 2:  # few places are left, so later lengths read these instead of the texts
            source, sequences = stored(docs.mapInArrow(_kept(sequences), "ids binary"), "pair-ids"), _read_ids
    out = found[0].select("lang", "phrase", "n")
    for more in found[1:]:
        out = out.unionByName(more.select("lang", "phrase", "n"))
    return out, totals


def _next_sequences(sequences: Callable, table: PairRanks) -> Callable:
    """Sequences of the ids of neighbouring pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for ids in sequences(batches):
            yield table.ids(ids[:-1], ids[1:])
    return run


def _kept(sequences: Callable) -> Callable:
    """Sequences as rows, with one NONE for each run of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids in sequences(batches):
            ids = ids[(ids != NONE) | np.concatenate([[False], ids[:-1] != NONE])[:len(ids)]]
            yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary())], ["ids"])
    return run


def _read_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for ids in batch.column("ids").to_pylist():
            yield np.frombuffer(ids, np.int64)


@contextmanager
def _small_reads(spark: SparkSession) -> Iterator[None]:
    """Within the block, tasks read, count and merge little at a time, however large the corpus.

    A task holds the distinct pairs of all it reads, which in a large corpus are millions.
    """
    with small_tasks(spark), settings(spark, {name: at_most(spark, name, most) for name, most in READ.items()}):
        yield


def _part(first: int, size: int) -> F.Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, listed: int = LISTED,
                 ranked: int = RANKED) -> DataFrame:
    """The ``listed`` strongest phrases of two to ``longest`` words in each language of ``docs`` (text, lang).

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at
    blanks and tabs; A-Z count as lower case. With a, l and r the occurrences of a phrase and
    of its two parts, and n all words of the language, the score is floor(1000 a n / (l r)),
    at the cut where it is lowest. A phrase that occurs only inside a longer frequent one is
    left out. Returns lang, rank, phrase, a, l, r, n, score.

    A null language is ``und``; null and empty texts hold no words; repeated rows count each
    time; other columns are ignored; an empty table gives no rows.
    """
    with _small_reads(docs.sparkSession):
        found, totals = frequent_phrases(docs, least, longest, ranked)
        phrases = stored(found, "phrases")
    long = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")
    cuts = F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("cut"), _part(1, k).alias("first"), _part(k + 1, F.col("size") - k).alias("rest")))).alias("c")
    exact = "CAST(1000 * CAST(a AS DECIMAL(18,0)) * CAST(total AS DECIMAL(16,0)) AS DECIMAL(38,0))"
    parts = F.expr(f"{exact} div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    scored = (long.select("lang", "phrase", F.col("n").alias("a"), cuts).select("lang", "phrase", "a", "c.*")
              .join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(totals, "lang").withColumn("score", parts.cast("long"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", F.col("total").alias("n"))).alias("best"))
              .select("lang", "phrase", "best.*"))
    inner = F.explode(F.expr("""flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1),
                                 i -> array_join(slice(words, i, k), ' '))))""")).alias("phrase")
    absorbed = (long.where("size > 2").select("lang", inner, "n").groupBy("lang", "phrase")
                .agg(F.max("n").alias("longer")))
    kept = (scored.join(absorbed, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
            .withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64))))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for group in (["lang", "share"], ["lang"]):  # the first cut leaves few rows for one task a language
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= listed)
    return kept.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the corpus."""
    return collocations(read_table(spark, source_dir, "documents"))
