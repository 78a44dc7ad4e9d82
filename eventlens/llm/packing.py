"""Pack tokenized documents into windows of fixed length with hardly any padding.

Documents are cut into whole windows and a tail. How often each shallow combination of
tail lengths fills a window is a non-negative least-squares problem on the histogram of
lengths, which has one row per length however large the corpus is. Its rounded solution
places most tails whole; the residual ones follow each other, cut at the windows' ends.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.staging import broadcast_if_small, limit_batches, staged

WINDOW = 2048
END_ID = 1
CACHED_CHUNKS = 200_000
DOCUMENTS_AT_ONCE = 500

# Splits text before it is merged into tokens, as byte-level BPE vocabularies of this
# family define it.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class _Irregular(Exception):
    """A run of white space that can't be cut before its last space."""


class TokenBytes(dict):
    """Token ids of texts as little-endian 32-bit integers.

    No token crosses the start of a space that a visible character follows, so a text is
    the sum of its space-separated chunks, and most chunks have been seen before. Texts
    with other white space are encoded whole, those that spell a special token by the
    tokenizer itself.
    """

    def __init__(self, path: str):
        super().__init__()
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [x["content"] for x in spec["added_tokens"]]
        to_byte = _byte_of_character()
        ranks = {bytes(to_byte[c] for c in token): k for token, k in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def _encoded(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace():
            raise _Irregular
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        value = self[chunk] = self._encoded(" " + chunk)
        return value

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        try:
            return self._encoded(first) + b"".join(map(self.__getitem__, rest))
        except _Irregular:
            return self._encoded(text)


@cache
def _token_bytes(path: str) -> TokenBytes:
    return TokenBytes(path)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that the tokens of a whole batch never lie in memory."""
    for batch in batches:
        for k in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            yield batch.slice(k, DOCUMENTS_AT_ONCE)


PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def _cut(tokenizer: str, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, seen, part = _token_bytes(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in _slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = tokens.encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
                count = len(ids) // 4
                for start in range(0, count, WINDOW):
                    piece = ids[4 * start:4 * (start + WINDOW)]
                    length = len(piece) // 4
                    kept = piece if keep_ids or length < WINDOW else None
                    rows.append((doc_id.as_py(), start, length, zlib.crc32(piece), count, kept,
                                 part, seen[length]))
                    seen[length] += 1
            columns = zip(*rows) if rows else [[]] * 8
            kinds = [pa.int64()] * 5 + [pa.binary()] + [pa.int64()] * 2
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids",
                                   "part", "nth"])
    return run


def combinations(counts: np.ndarray, window: int) -> np.ndarray:
    """Rows of up to four lengths (0: none) that fill a window exactly.

    ``counts[n]`` is the number of tails of length n. Repeats of one length are filled up
    by one other, and three lengths are tried for the most frequent ones.
    """
    have = counts > 0
    lengths = np.flatnonzero(have)
    found = {(int(n),) for n in lengths if n == window}
    for repeat in (1, 2, 3):
        rest = window - repeat * lengths
        for n, other in zip(lengths, rest):
            if other == 0 or 0 < other < window and have[other]:
                found.add(tuple(sorted([int(n)] * repeat + [int(other)] * int(other > 0))))
    frequent = lengths[np.argsort(-counts[lengths], kind="stable")][:96]
    for k, n in enumerate(frequent):
        for m in frequent[k:]:
            other = window - n - m
            if other > 0 and have[other]:
                found.add(tuple(sorted((int(n), int(m), int(other)))))
    table = np.zeros((len(found), 4), np.int64)
    for row, lengths_of in zip(table, sorted(found)):
        row[:len(lengths_of)] = lengths_of
    return table


def solve_repeats(table: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each combination: least squares with x >= 0, then rounded down.

    The multiplicative update keeps x non-negative and never raises the squared error. The
    rounded counts are cut where they would use a length more often than it occurs.
    """
    used = (table > 0).astype(float)
    target = counts.astype(float)
    x = np.ones(len(table))
    wanted = (target[table] * used).sum(axis=1)
    for _ in range(steps):
        made = np.bincount(table.ravel(), (used * x[:, None]).ravel(), minlength=len(counts))
        x *= wanted / np.maximum((made[table] * used).sum(axis=1), 1e-12)
    left, repeats = counts.copy(), np.zeros(len(table), np.int64)
    for share in (np.floor(x), np.ceil(x), np.full(len(x), np.inf)):
        for k in np.argsort(-x, kind="stable"):
            times = Counter(int(n) for n in table[k] if n)
            fit = int(min(share[k], min(left[n] // t for n, t in times.items())))
            repeats[k] += fit
            for n, t in times.items():
                left[n] -= fit * t
    return repeats


def place(counts: np.ndarray, window: int = WINDOW) -> dict[int, list[tuple[int, int, int]]]:
    """Where the tails of each length go: (first, sequence, offset) by rising ``first``.

    From the tail numbered ``first`` on, each next one goes into the next sequence at that
    offset. Offset -1 begins the residual tails: there ``sequence`` is a token position.
    """
    table = combinations(counts, window)
    repeats = solve_repeats(table, counts) if len(table) else np.zeros(0, np.int64)
    places: dict[int, list[tuple[int, int, int]]] = {int(n): [] for n in np.flatnonzero(counts)}
    given, sequence = Counter(), 0
    for lengths, times in zip(table, repeats):
        offset = 0
        for n in map(int, lengths[lengths > 0]):
            if times:
                places[n].append((given[n], sequence, offset))
                given[n] += int(times)
                offset += n
        sequence += int(times)
    position = sequence * window
    for n in sorted(places, reverse=True):
        if given[n] < counts[n]:
            places[n].append((given[n], position, -1))
            position += (int(counts[n]) - given[n]) * n
    return places


def _placed(places: dict[int, list[tuple[int, int, int]]]):
    firsts = {n: np.array([p[0] for p in spots]) for n, spots in places.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = []
            for doc_id, start, length, crc, total, ids, nth in zip(
                    *(batch.column(c).to_pylist() for c in
                      ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "nth"))):
                first, sequence, offset = places[length][
                    int(np.searchsorted(firsts[length], nth, side="right")) - 1]
                if offset >= 0:
                    rows.append((doc_id, start, length, crc, total, ids,
                                 sequence + nth - first, offset))
                    continue
                position = sequence + (nth - first) * length
                while length:
                    sequence, offset = divmod(position, WINDOW)
                    size = min(length, WINDOW - offset)
                    head, ids = ids[:4 * size], ids[4 * size:]
                    rows.append((doc_id, start, size, zlib.crc32(head), total, head, sequence,
                                 offset))
                    position, start, length = position + size, start + size, length - size
            kinds = [pa.int64()] * 5 + [pa.binary()] + [pa.int64()] * 2
            yield pa.record_batch([pa.array(c, k) for c, k in
                                   zip(zip(*rows) if rows else [[]] * 8, kinds)],
                                  ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids",
                                   "sequence_id", "offset"])
    return run


def packed_pieces(docs: DataFrame, tokenizer: str, keep_ids: bool = True) -> DataFrame:
    """The pieces of all documents and their places in sequences of at most 2048 tokens.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library; the path
    must hold it on every executor. A document is its token ids and one end id. Columns:
    doc_id, start (ids before the piece), length, ids_crc32, doc_tokens, sequence_id, offset
    and ids, the piece's ids as little-endian 32-bit integers, unless ``keep_ids`` is false.
    A sequence has no gap; only the last one can be shorter than 2048.

    Only doc_id and text are read. A null or empty text is its end id alone. Repeated rows
    and rows without doc_id are packed like any other.
    """
    limit_batches(docs.sparkSession)
    pieces = staged(docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer, keep_ids), PIECE + ", part long, nth long"), "token-pieces")
    per_part = staged(pieces.groupBy("part", "length").agg(F.count("*").alias("n")),
                      "piece-lengths")
    counts = np.zeros(WINDOW + 1, np.int64)
    for length, n in per_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    starts = broadcast_if_small(staged(
        per_part.select("part", "length", before.alias("before")), "piece-numbers"))
    numbered = pieces.join(starts, ["part", "length"]).withColumn("nth", F.col("nth") + F.col("before"))
    placed = numbered.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "nth"
                             ).mapInArrow(_placed(place(counts)),
                                          PIECE + ", sequence_id long, offset long")
    return placed if keep_ids else placed.drop("ids")
