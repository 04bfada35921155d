"""Pack tokenised documents into fixed-length training sequences.

Karmarkar-Karp differencing spreads document pieces over windows: the two
partial partitions with the largest imbalance are merged again and again, the
fullest windows of one with the emptiest of the other, until one partition with
near-equal windows is left. If a window exceeds the capacity, the same pieces are
dealt over more windows.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quitanda.llm.common import read_table, slices, small_batches, tokenizer_path, worker_memory

CAPACITY = 4096
END_ID = 2
WINDOWS = 256  # sequences that are balanced together
TINY = 512  # neighbouring pieces are balanced as one up to this length
LEAST = 16  # a piece counts as so many ids at least when pieces are gathered
MARKS = ".,;:!?"  # marks that often end a word
# The merge rules know bytes as letters: these stand for the bytes 127 to 160 and 173, all others above 32 for themselves.
BYTES = {b: 289 + i for i, b in enumerate([*range(127, 161), 173])}
# Each Latin-1 character in such letters, in lower case with blanks for line ends, and which of them are letters.
SPELT = [chr(c).encode().decode("latin-1").translate(BYTES) for c in range(256)]
LOWER = "".join(map(chr, range(256))).lower().replace("\n", " ").encode("latin-1")
LETTERS = bytes(c for c in range(256) if chr(c).isalpha())
PIECE = 1024  # what is left of a document after its full windows is cut at this length
SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def lowered(text: str) -> bytes | None:
    """A text as lower-case Latin-1 with blanks for line ends; None if it has other characters or may name a special token."""
    try:
        return None if "<|" in text else text.encode("latin-1").translate(LOWER)
    except UnicodeEncodeError:
        return None


class ChunkEncoder:
    """Token ids of texts, encoding each distinct chunk between blanks once.

    The vocabulary's pre-tokenizer never joins across white space, so a text's ids
    are those of its chunks in order. It also parts a word from the mark behind it, so
    plain words go straight to the merge rules. Case does not matter to the vocabulary, so
    Latin-1 texts are lowered whole, before they are cut. ``remembered`` bounds the chunks held:
    when it is reached, those not seen since the last time are forgotten.
    """

    def __init__(self, path: str, remembered: int = 200_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.remembered = remembered
        self.known: dict[bytes | str, bytes] = {b"": b"", "": b""}
        self.before: dict[bytes | str, bytes] = {}
        # A lone zero byte is one token, which no chunk without that byte can contain.
        self.mark, = self._ids(["\0"])[0].tolist()
        self.ends = dict(zip((m.encode() for m in MARKS), (ids.tobytes() for ids in self._ids(list(MARKS))), strict=True))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, chunk: bytes) -> bytes | None:
        """Ids of a lower-case word with or without a mark behind it; None for any other chunk."""
        end = self.ends.get(chunk[-1:])
        word = chunk[:-1] if end else chunk
        if not word or len(word) > 64 or not word.isalpha() and word.translate(None, LETTERS):
            return None
        ids = self.known.get(word) or self.before.get(word)
        if ids is None:
            merged = self.merge(word.decode() if word.isascii() else "".join([SPELT[c] for c in word]))
            ids = self.known[word] = struct.pack(f"<{len(merged)}I", *[t.id for t in merged])
        return ids + end if end else ids

    def _learn(self, chunks: set[bytes | str]) -> None:
        odd = []
        for chunk in chunks:
            ids = self.before.get(chunk)
            if ids is None:
                plain = chunk if type(chunk) is bytes else lowered(chunk)
                ids = self._word(plain) if plain else None
                if ids is None:
                    odd.append((chunk, chunk if type(chunk) is str else chunk.decode("latin-1")))
                    continue
            self.known[chunk] = ids
        zeros = [(chunk, text) for chunk, text in odd if "\0" in text]
        self.known.update((chunk, ids.tobytes()) for (chunk, _), ids in zip(zeros, self._ids([t for _, t in zeros]), strict=True))
        odd = [(chunk, text) for chunk, text in odd if "\0" not in text]
        for i in range(0, len(odd), 256):
            group = odd[i:i + 256]
            ids, = self._ids([" \0 ".join([*(text for _, text in group), ""])])
            ends, data, start = (np.flatnonzero(ids == self.mark) * 4).tolist(), ids.tobytes(), 0
            for (chunk, _), end in zip(group, ends, strict=True):
                self.known[chunk] = data[start:end]
                start = end + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.known) > self.remembered:
            self.before, self.known = self.known, {b"": b"", "": b""}
        parts = [t.replace("\n", " ").split(" ") if (plain := lowered(t)) is None else plain.split(b" ") for t in texts]
        self._learn(set().union(*parts) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


def _encoder(path: str) -> ChunkEncoder:
    memory = worker_memory()
    if path not in memory:
        memory[path] = ChunkEncoder(path)
    return memory[path]


def balanced_windows(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each piece by multiway Karmarkar-Karp differencing."""
    heap, merged = [], []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        sums = left + right[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merged.append((a, b, order))
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(sizes) + len(merged) - 1, sums))
    places = {heap[0][1]: np.arange(windows)}
    for node in range(len(sizes) + len(merged) - 1, len(sizes) - 1, -1):
        a, b, order = merged[node - len(sizes)]
        at = np.empty(windows, np.int64)
        at[order] = places.pop(node)
        places[a], places[b] = at, at[::-1]
    return np.array([places[i][0] for i in range(len(sizes))])


def fitting_windows(sizes: list[int], capacity: int = CAPACITY) -> np.ndarray:
    """Balance pieces over the fewest windows tried in which none exceeds the capacity."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        places = balanced_windows(sizes, windows)
        most = int(np.bincount(places, weights=sizes).max())
        if most <= capacity:
            return places
        windows = max(windows + 1, windows * most // capacity)


def places_of_pieces(sizes: list[int], capacity: int = CAPACITY) -> np.ndarray:
    """The window of each piece. Neighbours that are tiny stay together, so their number does not matter."""
    blocks = list(slices(sizes, min(TINY, capacity)))
    places = fitting_windows([sum(sizes[i:j]) for i, j in blocks], capacity)
    return np.repeat(places, [j - i for i, j in blocks])


def _packed(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        end = np.array([END_ID], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        rest: list[tuple] = []

        def rows(pieces: list[tuple], sequences: list[int], offsets: list[int]) -> pa.RecordBatch:
            ids, starts, tokens, totals = zip(*pieces, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                 pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary()),
                 pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

        def balanced(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence
            places = places_of_pieces([len(p[2]) // 4 for p in pieces], capacity)
            filled: dict[int, int] = {}
            offsets = []
            for place, piece in zip(places.tolist(), pieces, strict=True):
                offsets.append(filled.get(place, 0))
                filled[place] = offsets[-1] + len(piece[2]) // 4
            sequences = (sequence + places).tolist()
            sequence += int(places.max()) + 1
            return rows(pieces, sequences, offsets)

        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            doc_ids = batch.column("doc_id").to_pylist()
            for i, j in slices([len(t) for t in texts], 1 << 21):
                full = []
                for doc_id, ids in zip(doc_ids[i:j], encoder.encode(texts[i:j]), strict=True):
                    ids += end
                    total = len(ids) // 4
                    whole = total // capacity * capacity
                    full += [(doc_id, k, ids[4 * k:4 * (k + capacity)], total) for k in range(0, whole, capacity)]
                    rest += [(doc_id, k, ids[4 * k:4 * (k + PIECE)], total) for k in range(whole, total, PIECE)]
                if full:
                    yield rows(full, list(range(sequence, sequence + len(full))), [0] * len(full))
                    sequence += len(full)
                if not rest:
                    continue
                *ready, (last, _) = slices([max(LEAST, len(p[2]) // 4) for p in rest], WINDOWS * capacity)
                for k, m in ready:
                    yield balanced(rest[k:m])
                rest = rest[last:]
        if rest:
            yield balanced(rest)
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut and pack the token ids of ``docs`` (doc_id, text) into sequences of ``capacity`` at most.

    ``tokenizer`` is a vocabulary file that every executor can read. Each document ends
    with id 2. Returns one row per piece: doc_id, start (the document's ids before it),
    length, token_ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset,
    gapless from 0 in each sequence. A document fills whole sequences first; the rest is cut
    into pieces of ``PIECE`` ids, small enough to balance.
    Null and empty texts give the end id alone. Rows with a null or repeated doc_id are
    packed like any other; extra columns are ignored; an empty table gives no rows.
    Every task packs the documents it reads, so nothing is shuffled.
    """
    return docs.select("doc_id", "text").mapInArrow(_packed(tokenizer, capacity), SCHEMA)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the whole corpus; each piece's ids are returned as their CRC-32."""
    packed = pack_documents(read_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
