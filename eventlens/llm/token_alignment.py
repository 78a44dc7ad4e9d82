"""Which tokens of two tokenizers cover the same text, and which pairs belong together.

Both tokenizations of a text are arrays of byte offsets where tokens end. Mostly one token
faces one token, so both arrays agree at a constant shift of the index: the alignment
probes that diagonal in doubling steps and jumps over the whole stretch. Where the ends
part, the few tokens up to the next common end are one group, and the shift is updated.

Both tokenizers end a token before a space that follows a visible character, so the groups
of a text are those of its chunks between such spaces. Chunks that haven't been seen before
are aligned together, in one run.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.packing import TokenBytes
from eventlens.llm.staging import limit_batches, staged

CACHED_CHUNKS = 400_000
COMMON_PAIRS = 2_000_000
WIDTH = 8  # bytes of an offset

_CHUNK_ENDS = re.compile(r"(?<=\S)(?= +\S)")


def common_run(a: bytes, b: bytes, i: int, j: int) -> int:
    """How many bytes agree in ``a`` from ``i`` and ``b`` from ``j`` on, in whole numbers."""
    most = min(len(a) - i, len(b) - j)
    known, step = 0, WIDTH
    while known < most and a[i + known:i + known + step] == b[j + known:j + known + step]:
        known += step
        step *= 2
    if known >= most:
        return most
    while step > WIDTH:  # the first difference lies within the last step
        step //= 2
        if a[i + known:i + known + step] == b[j + known:j + known + step]:
            known += step
    return min(known, most)


def aligned_stretches(ends_a: np.ndarray, ends_b: np.ndarray) -> Iterator[tuple[int, int, int, int, bool]]:
    """Stretches (i, next i, j, next j, one to one) that cover both tokenizations.

    A stretch that isn't one to one is a single group: only its last tokens end together.
    Both arrays hold rising 64-bit integers and end with the same one.
    """
    bytes_a, bytes_b = ends_a.tobytes(), ends_b.tobytes()
    a, b = ends_a.tolist(), ends_b.tolist()
    i = j = 0
    while i < len(a):
        if a[i] == b[j]:
            run = common_run(bytes_a, bytes_b, WIDTH * i, WIDTH * j) // WIDTH
            yield i, i + run, j, j + run, True
            i, j = i + run, j + run
            continue
        x, y = i, j
        while a[x] != b[y]:
            if a[x] < b[y]:
                x += 1
            else:
                y += 1
        yield i, x + 1, j, y + 1, False
        i, j = x + 1, y + 1


def group_links(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int]]:
    """The tokens of one group whose byte ranges overlap, as pairs of places in the group."""
    i = j = 0
    links = []
    while i < len(ends_a):
        links.append((i, j))
        a, b = ends_a[i], ends_b[j]
        i, j = i + (a <= b), j + (b <= a)
    return links


class TokenPairs(dict):
    """Token ids of a text, with a space before it, in a byte-level and a piece vocabulary.

    Holds the aligned tokens of each chunk seen, or None if the pieces don't spell it.
    """

    def __init__(self, byte_level: str, pieces: str):
        super().__init__()
        self.a = TokenBytes(byte_level).encoding
        with open(byte_level, encoding="utf-8") as file:
            self.size_a = max(json.load(file)["model"]["vocab"].values()) + 1
        self.bytes_a = np.zeros(self.size_a, np.int64)
        for token in self.a.token_byte_values():
            self.bytes_a[self.a.encode_single_token(token)] = len(token)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode()
                       for k, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.bytes_b = np.array([len(p) for p in self.pieces], np.int64)
        self.names = list(map(str, range(max(self.size_a, len(self.pieces)))))
        self.first = [name + "|" for name in self.names]  # a lone A token of a group
        self.last = [name + ";" for name in self.names]

    def learn(self, chunks: set[str]) -> None:
        """Encode the chunks that aren't known yet, all at once."""
        new = list(chunks.difference(self))
        if len(self) + len(new) > CACHED_CHUNKS:
            self.clear()
            new = list(chunks)
        encoded = self.b.encode([chunk[1:] for chunk in new], num_threads=1) if new else []
        known, ids_a, ids_b = [], [], []
        for chunk, ids in zip(new, encoded):
            if b"".join(map(self.pieces.__getitem__, ids)) == chunk.encode():
                known.append(chunk)
                ids_a.append(self.a.encode_ordinary(chunk))
                ids_b.append(ids)
            else:
                self[chunk] = None
        self.update(zip(known, aligned_chunks(self, ids_a, ids_b)))

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, np.ndarray, str]]:
        """Per text what :func:`aligned_chunks` says of a chunk, the linked pairs as an array.

        A text that the pieces don't spell has no tokens.
        """
        chunked = [_CHUNK_ENDS.split(" " + text) if text else [] for text in texts]
        self.learn(set(chain.from_iterable(chunked)))
        for chunks in chunked:
            found = list(map(self.__getitem__, chunks))
            if not found or None in found:
                yield 0, 0, 0, np.zeros(0, np.int64), ""
                continue
            n_a, n_b, n_groups, pairs, spelled = zip(*found)
            yield (sum(n_a), sum(n_b), sum(n_groups), np.frombuffer(b"".join(pairs), np.int64),
                   "".join(spelled)[:-1])


@cache
def _token_pairs(byte_level: str, pieces: str) -> TokenPairs:
    return TokenPairs(byte_level, pieces)


def aligned_chunks(tokens: TokenPairs, chunks_a: list[list[int]], chunks_b: list[list[int]]
                   ) -> Iterator[tuple[int, int, int, bytes, str]]:
    """Per chunk: tokens of both kinds, groups, all linked id pairs, and the groups spelled out.

    Both lists hold the token ids of the same chunks. A pair is one 64-bit number, the first id
    times the size of the second vocabulary plus the other. Each group is closed by a semicolon.
    """
    a, b = list(chain.from_iterable(chunks_a)), list(chain.from_iterable(chunks_b))
    ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
    ends_a, ends_b = tokens.bytes_a[ids_a].cumsum(), tokens.bytes_b[ids_b].cumsum()
    # Linked tokens by their places in a and b; each group's first place in a, and its spelling.
    linked_a, linked_b, groups, spelled = [], [], [], []
    name, first, last = (x.__getitem__ for x in (tokens.names, tokens.first, tokens.last))
    for i, i_end, j, j_end, single in aligned_stretches(ends_a, ends_b):
        if single:
            linked_a += range(i, i_end)
            linked_b += range(j, j_end)
            groups += range(i, i_end)
            spelled += map(add, map(first, a[i:i_end]), map(last, b[j:j_end]))
            continue
        groups.append(i)
        spelled.append(f"{','.join(map(name, a[i:i_end]))}|{','.join(map(name, b[j:j_end]))};")
        if i_end - i == 1:
            linked_a += [i] * (j_end - j)
            linked_b += range(j, j_end)
        elif j_end - j == 1:
            linked_a += range(i, i_end)
            linked_b += [j] * (i_end - i)
        else:
            for x, y in group_links(ends_a[i:i_end].tolist(), ends_b[j:j_end].tolist()):
                linked_a.append(i + x)
                linked_b.append(j + y)
    linked = np.array(linked_a, np.int64)
    pairs = (ids_a[linked] * len(tokens.pieces) + ids_b[np.array(linked_b, np.int64)]).tobytes()
    starts = np.cumsum([0, *map(len, chunks_a)])
    of_pairs = (np.searchsorted(linked, starts) * WIDTH).tolist()
    of_groups = np.searchsorted(np.array(groups, np.int64), starts).tolist()
    for own, other, pair, pair_end, group, group_end in zip(
            chunks_a, chunks_b, of_pairs, of_pairs[1:], of_groups, of_groups[1:]):
        yield (len(own), len(other), group_end - group, pairs[pair:pair_end],
               "".join(spelled[group:group_end]))


ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
           "groups_sha256 string, pairs array<long>, times array<int>")


def _aligned(byte_level: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, row = _token_pairs(byte_level, pieces), TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            aligned = tokens.align(batch.column("text").to_pylist())
            for doc_id, (n_a, n_b, n_groups, links, groups) in zip(batch.column("doc_id"), aligned):
                pairs, times = np.unique(links, return_counts=True)
                sha = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                rows.append((row, doc_id.as_py(), n_a, n_b, n_groups, len(links), sha, pairs,
                             times.astype(np.int32)))
                row += 1
            kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  [field.split()[0] for field in ALIGNED.split(", ")])
    return run


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per row of ``docs``, how its tokens in two vocabularies face each other.

    ``byte_level`` is the file of a byte-level BPE vocabulary, A, and ``pieces`` that of a
    sentencepiece model, B; every executor needs both. Returns doc_id, n_a, n_b (tokens),
    n_groups (cut where tokens of both end), n_links (A and B tokens that share bytes) and
    groups_sha256 of the groups spelled as ``a1,a2|b1;a3|b2,b3``. The count of an id pair is
    the number of rows that hold it linked: n_best links have the highest count of their A
    id, and count_sum adds up the counts of all links. Only doc_id and text are read.

    Special tokens in a text are plain text. A text that is null or empty, or that B doesn't
    spell byte for byte, has no tokens: zeros and an empty groups_sha256. Repeated rows
    each get a result and each count.

    Pairs in many rows are joined by a broadcast of at most COMMON_PAIRS rows. Any other
    pair lies in so few rows that the shuffle that joins the rest has no hot key.
    """
    limit_batches(docs.sparkSession)
    aligned = staged(docs.select("doc_id", "text").mapInArrow(_aligned(byte_level, pieces), ALIGNED),
                     "aligned-tokens")
    size_b = sentencepiece.SentencePieceProcessor(model_file=pieces).vocab_size()
    counts = staged(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair")
                    .agg(F.count("*").alias("n")), "token-pairs")
    highest = counts.groupBy(F.expr(f"pair div {size_b}").alias("a")).agg(F.max("n").alias("highest"))
    counts = staged(counts.join(highest, F.expr(f"pair div {size_b}") == F.col("a"))
                    .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "counted-pairs")
    often = (counts.agg(F.sum("n")).first()[0] or 0) / COMMON_PAIRS
    found = (aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
             .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
             .join(F.broadcast(counts.where(F.col("n") >= often)), "pair", "left"))
    totals = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
              F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    sums = found.where("n is not null").groupBy("row").agg(*totals)
    if often > 1:
        rare = (found.where("n is null").select("row", "pair", "times")
                .join(counts.where(F.col("n") < often), "pair").groupBy("row").agg(*totals))
        sums = sums.union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"),
                                                   F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
