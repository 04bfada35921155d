"""Find credentials in texts: known forms, and strings that are as random as keys.

Long unbroken strings go through a battery of randomness tests for the encoding
that their characters suggest. Many ordinary long words are tested too, so
strings count as found only below a false-discovery limit set per length class.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.common import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KEYWORDS = (b"passw", b"secret", b"token", b"api")
STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")  # a name before "=" is no part of its value
LONG = 16
# Encodings from the narrowest alphabet to the widest.
ENCODINGS = (("decimal", "0123456789"), ("hex", "0123456789abcdef"), ("hex", "0123456789ABCDEF"),
             ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
             ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
             ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"))
SYMBOLS = [{c: i for i, c in enumerate(alphabet)} for _, alphabet in ENCODINGS]
REJECTED = 3.3  # standard deviations at which a test rules out randomness
TEXT_MATCH = 0.07  # chance that two letters of ordinary text are equal
TEXT_SHARE = {"decimal": 0.05, "hex": 0.35, "base32": 0.1}  # of text characters in the narrow alphabets
FALSE_SHARE = 0.01
STEPS = 4  # histogram bins for each power of ten of a p-value
MOST = 60  # p-values under 10^-60 share the last bin
SPANS = "doc_id long, found array<struct<kind: string, start: int, end: int>>"


def randomness(string: str) -> float | None:
    """-log10 of the chance that ordinary text looks as random as ``string``; None if a test rules randomness out.

    Three tests take the string for uniform draws from its inferred alphabet:
    chi-squared of the symbol counts, runs above and below the middle symbol,
    and correlation of neighbours. The chance for ordinary text follows from
    its repeated letters: the longer the string, the fewer repeats text could
    have with luck, so short strings never gain much.
    """
    body = string.rstrip("=")
    n = len(body)
    chars = set(body)
    which = next((i for i, s in enumerate(SYMBOLS) if chars <= s.keys()), None)
    if n < 8 or which is None:
        return None
    if ENCODINGS[which][0] == "base32" and body.isalpha():  # a shouted word
        which += 1
    name, size = ENCODINGS[which][0], len(SYMBOLS[which])
    repeats = sum(c * (c - 1) for c in Counter(body).values())
    uniform = size / n * (repeats + n) - n
    if (uniform - (size - 1)) / math.sqrt(2 * (size - 1) * (1 - 1 / n)) > REJECTED:
        return None
    codes = np.fromiter(map(SYMBOLS[which].__getitem__, body), np.float64, n)
    high = codes >= size / 2
    ups = int(high.sum())
    if 0 < ups < n:
        runs = 1 + int((high[1:] != high[:-1]).sum())
        mean = 2 * ups * (n - ups) / n + 1
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    else:
        runs, mean, spread = 1, n / 2 + 1, math.sqrt(n) / 2
    centred = codes - codes.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9)) * math.sqrt(n)
    if abs(runs - mean) > REJECTED * spread or abs(serial) > REJECTED:
        return None
    expected = TEXT_MATCH * n * (n - 1) / 2
    term = total = -expected
    for k in range(1, repeats // 2 + 1):
        term += math.log(expected / k)
        total = max(total, term) + math.log1p(math.exp(-abs(total - term)))
    return -(min(total, 0.0) + n * math.log(TEXT_SHARE.get(name, 1.0))) / math.log(10)


def length_class(n: int) -> int:
    return n.bit_length()


def _bin(score: float) -> int:
    return int(min(score, MOST) * STEPS)


def _long_strings(text: str) -> Iterator[tuple[int, str]]:
    at = 0
    for word in text.split():
        if len(word) >= LONG:
            at = text.find(word, at)
            yield at, word
            at += len(word)


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assignments, access keys and long hex strings, sorted."""
    found = []
    lower = text.encode().lower()
    if any(k in lower for k in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    for at, word in _long_strings(text):
        found += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(word) if len(m[0]) >= 18]
        found += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(word) if len(m[0]) >= 16]
    return sorted(found)


def tested_strings(text: str) -> Iterator[tuple[int, int, float]]:
    """(start, end, score) of all long strings; those that fail the battery score 0."""
    for at, word in _long_strings(text):
        for m in STRING.finditer(word):
            yield at + m.start(), at + m.end(), randomness(m[0]) or 0.0


def _tests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, length class and histogram bin of each batch's distinct long strings."""
    for batch in batches:
        rows = {(xxhash.xxh64_intdigest(text[start:end].encode()) - (1 << 63), length_class(end - start), _bin(score))
                for text in batch.column("text").to_pylist() if text for start, end, score in tested_strings(text)}
        columns = list(zip(*rows, strict=True)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["string", "length", "bin"])


def discovery_limits(docs: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """Benjamini-Hochberg over all tested strings of ``docs``: the least accepted histogram bin per length class.

    Each distinct string is one test, however often it is copied.
    The histogram has at most 32 x 241 cells, however large the corpus.
    """
    table = docs.select("text").mapInArrow(_tests, "string long, length long, bin long").distinct()
    counts: dict[int, dict[int, int]] = {}
    for row in table.groupBy("length", "bin").agg(F.count("*").alias("strings")).collect():
        counts.setdefault(row["length"], {})[row["bin"]] = row["strings"]
    limits = {}
    for length, bins in counts.items():
        tested, above = sum(bins.values()), 0
        for b in sorted(bins, reverse=True):
            above += bins[b]
            if b and 10 ** (-b / STEPS) * tested <= false_share * above:
                limits[length] = b
    return limits


def secret_spans(text: str, limits: dict[int, int]) -> list[tuple[str, int, int]]:
    """All spans of a text by start: the known forms, and random strings that touch none of them."""
    spans = known_forms(text)
    for start, end, score in tested_strings(text):
        if _bin(score) >= limits.get(length_class(end - start), math.inf) and all(
                end <= a or b <= start for a, _, b in spans):
            spans.append((start, len(KINDS), end))
    return [((*KINDS, "random")[kind], start, end) for start, kind, end in sorted(spans)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of likely secrets in ``docs`` (doc_id, text): doc_id, found (kind, start, end in code points).

    One row per input row, in whole texts. Null and empty texts have no spans; a null or
    repeated doc_id is passed on; extra columns are ignored; an empty table gives no rows.
    The corpus is read twice: for the false-discovery limits, then for the spans.
    """
    limits = discovery_limits(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t or "", limits)]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])
    return docs.select("doc_id", "text").mapInArrow(run, SPANS)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping spans become one mark.

    All other columns pass through unchanged, null texts too.
    """
    limits = discovery_limits(docs)

    def redacted(text: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in secret_spans(text or "", limits):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([redacted(t) for t in batch.column(at).to_pylist()], pa.string())
            yield batch.set_column(at, "text", texts)
    return docs.mapInArrow(run, docs.schema)


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans as text."""
    def joined(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    counts = [f"CAST(size(filter(found, s -> s.kind = '{k}')) AS LONG) AS n_{k}" for k in KINDS]
    return find_secrets(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id", *counts, f"sha2({joined('''filter(found, s -> s.kind <> 'random')''')}, 256) AS base_sha256",
        f"{joined('found')} AS spans")
