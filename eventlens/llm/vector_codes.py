"""Short codes for vectors: each part of a vector becomes the index of a codebook entry.

The nearest of up to 64 entries is found exactly by slices and masks. Per dimension, the
entries' coordinates are sorted, and the entries up to each place are kept as a 64-bit mask.
A radius around a vector's part selects a slice of every dimension, two masks give the
entries in the slice, and their AND over the dimensions leaves the few entries to measure.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.staging import staged

PARTS, ENTRIES, ROUNDS = 16, 64, 2
STEPS = 256  # integer steps per unit of a component
LIMIT = 2**20  # components of this size or more can't be squared and summed in 64 bits


class Codebook:
    """The integer entries of one part, at most 64, with the masks to find the nearest."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        self.upto = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), bits])
        apart = ((entries[:, None] - entries) ** 2).sum(axis=2)
        np.fill_diagonal(apart, apart.max(initial=1))
        self.radius = max(1, int(np.sqrt(np.median(apart.min(axis=1)))))

    def within(self, x: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Per row, the mask of the entries that no coordinate puts outside ``radius``."""
        masks = np.full(len(x), ~np.uint64(0))
        for d in range(x.shape[1]):
            low = np.searchsorted(self.sorted[:, d], x[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], x[:, d] + radius, "right")
            masks &= self.upto[high, d] ^ self.upto[low, d]
        return masks

    def _closest(self, x: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row, the nearest entry of its mask and the squared distance; -1 without any."""
        best = np.full(len(x), -1)
        distance = np.full(len(x), np.iinfo(np.int64).max)
        rows = np.flatnonzero(masks)
        masks = masks[rows]
        while len(rows):
            lowest = masks & (~masks + np.uint64(1))
            entry = np.bitwise_count(lowest - np.uint64(1))
            d = ((x[rows] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = d < distance[rows]
            best[rows[nearer]], distance[rows[nearer]] = entry[nearer], d[nearer]
            masks ^= lowest
            rows, masks = rows[masks != 0], masks[masks != 0]
        return best, distance

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row, the index of the nearest entry, the lowest one of a tie, and its squared
        distance.

        An entry as near as the radius lies in all slices, so a find within the radius is
        the nearest. Other rows look again: as far as their find, or twice as far.
        """
        best, distance = np.empty(len(x), int), np.empty(len(x), np.int64)
        rows, radius = np.arange(len(x)), np.full(len(x), self.radius)
        while len(rows):
            entry, d = self._closest(x[rows], self.within(x[rows], radius))
            sure = (entry >= 0) & (d <= radius ** 2)
            best[rows[sure]], distance[rows[sure]] = entry[sure], d[sure]
            farther = np.where(entry >= 0, np.ceil(np.sqrt(d.astype(float))) + 1, 2 * radius)
            rows, radius = rows[~sure], farther[~sure].astype(np.int64)
        return best, distance


def _parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Integer vectors as (rows, parts, width), filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    x = np.zeros((len(column), parts * width), np.int64)
    x[np.arange(parts * width) < sizes[:, None]] = column.flatten().to_numpy()
    return x.reshape(len(column), parts, width)


def _sums(books: list[Codebook], width: int):
    """Per task, how many parts each entry is nearest to, and their componentwise sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), ENTRIES, width + 1), np.int64)
        for batch in batches:
            x = _parts(batch.column("vector"), len(books), width)
            for part, book in enumerate(books):
                entry, _ = book.nearest(x[:, part])
                np.add.at(sums[part], entry, np.c_[x[:, part], np.ones(len(x), np.int64)])
        part, entry = np.nonzero(sums[:, :, width])
        place = np.tile(np.arange(width + 1), len(part))
        yield pa.record_batch([np.repeat(part, width + 1), np.repeat(entry, width + 1), place,
                               sums[part, entry].ravel()], ["part", "entry", "place", "total"])
    return run


def _codes(books: list[Codebook], width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _parts(batch.column("vector"), len(books), width)
            found = [book.nearest(x[:, part]) for part, book in enumerate(books)]
            entries = np.array([entry for entry, _ in found], np.uint8).reshape(len(books), -1).T
            errors = sum((d for _, d in found), np.zeros(len(x), np.int64))
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"),
                                   pa.array([row.tobytes().hex() for row in entries], pa.string()),
                                   pa.array(errors)], ["vec_id", "label", "code", "error"])
    return run


def stepped_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and vector, the embedding in whole steps, of the rows that can be coded."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT)
    return vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", number)).select(
        "vec_id", F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS)).alias("vector"))


def fitted_codebooks(stepped: DataFrame, parts: int = PARTS, rounds: int = ROUNDS) -> list[Codebook]:
    """One codebook per part, after some rounds of assigning all vectors and averaging.

    The entries start as the parts of the vectors with the smallest ids. Only sums come to
    the driver, one number per component of each entry.
    """
    longest = stepped.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts)
    first = stepped.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).toArrow()
    start = _parts(first.column("vector").combine_chunks(), parts, width)
    books = [Codebook(start[:, part]) for part in range(parts)] if len(start) else []
    for _ in range(rounds if books else 0):
        totals = (stepped.select("vector").mapInArrow(
            _sums(books, width), "part long, entry long, place long, total long")
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toPandas())
        sums = np.zeros((parts, ENTRIES, width + 1), np.int64)
        sums[totals["part"], totals["entry"], totals["place"]] = totals["total"]
        for part, book in enumerate(books):
            used = np.flatnonzero(sums[part, :, width])
            entries = book.entries.copy()
            entries[used] = sums[part, used, :width] // sums[part, used, width:]
            books[part] = Codebook(entries)
    return books


def codebooks_sha256(books: list[Codebook]) -> str:
    """A digest of all entries as decimal numbers, by part, entry and place."""
    numbers = (str(x) for book in books for x in book.entries.ravel())
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def vector_codes(vectors: DataFrame, parts: int = PARTS, rounds: int = ROUNDS) -> DataFrame:
    """Per codable row of ``vectors``: vec_id, code, error, label_error and codebooks_sha256.

    ``code`` has two hex digits per part. ``error`` is the squared distance, in steps,
    between the vector and the entries of its code; ``label_error`` sums it over the rows
    with the same label, rows without one together. Only vec_id, embedding and label are read.

    Rows whose embedding is null, or holds a null, a non-finite number or one of LIMIT or
    more, are left out. Shorter vectors count as filled with zeros. Repeated rows are coded
    alike. A row without vec_id is coded, but comes last for the first entries. With fewer
    than 64 vectors there are as many entries, and an empty table gives an empty one.
    """
    stepped = staged(stepped_vectors(vectors), "stepped-vectors")
    books = fitted_codebooks(stepped, parts, rounds)
    width = books[0].entries.shape[1] if books else 1
    codes = staged(stepped.mapInArrow(
        _codes(books, width), "vec_id long, label long, code string, error long"), "vector-codes")
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return (codes.join(errors.withColumnRenamed("label", "same"),
                       F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(codebooks_sha256(books)).alias("codebooks_sha256")))
