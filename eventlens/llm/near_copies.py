"""Near copies of documents: MinHash from two permutations, then exact Jaccard.

A document is the set of its runs of some words. One permutation places each shingle in
a circle of 2**20 slots, a second one, shifted by one slot for each coordinate, gives the
whole signature. Documents that agree in a band of the signature meet, and whoever meets
is compared on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components, local_roots
from eventlens.llm.meetings import meeting_groups
from eventlens.llm.staging import broadcast_if_small, limit_batches, one_of_each, staged
from eventlens.llm.words import mixed, shingle_set

SLOT_BITS = 20
BANDS, BAND_ROWS = 24, 5  # at a similarity of 0.8, 1 link in 14,000 shares no band
ROWS_AT_ONCE = 4096


@cache
def _shifted_permutations() -> np.ndarray:
    """Row p holds the second permutation at slots p, p + 1, ... round the circle."""
    order = np.random.default_rng(20).permutation(2**SLOT_BITS).astype(np.int32)
    circle = np.concatenate([order, order[:BANDS * BAND_ROWS]])
    return np.lib.stride_tricks.sliding_window_view(circle, BANDS * BAND_ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash coordinates of a set that isn't empty."""
    table = _shifted_permutations()
    slots = (mixed(shingles, 1) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    parts = [table[slots[k:k + ROWS_AT_ONCE]].min(axis=0)
             for k in range(0, len(slots), ROWS_AT_ONCE)]
    return np.minimum.reduce(parts)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, BAND_ROWS).T:
        keys = mixed(keys) + column.astype(np.uint64)
    return mixed(keys).view(np.int64)


def _described(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, keys = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                sums.append([mixed(shingles, salt).sum(dtype=np.uint64) for salt in (2, 3)])
                keys.append(band_keys(signature(shingles)) if len(shingles) else [])
            first, second = np.array(sums, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first),
                 pa.array(second), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"])
    return run


def linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b), a < b, of sets with 100 * intersection >= percent * union."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, int)
    holders = np.diff(np.r_[starts, len(values)])
    # Shingles that many sets hold are counted by a matrix product, the others pair by pair.
    common = np.flatnonzero(holders > max(32, count // 8))
    overlap = np.zeros((count, count), np.float32)
    for k in range(0, len(common), 4096):
        chosen = common[k:k + 4096]
        holds = np.zeros((count, len(chosen)), np.float32)
        rows = np.concatenate([owner[starts[c]:starts[c] + holders[c]] for c in chosen])
        holds[rows, np.repeat(np.arange(len(chosen)), holders[chosen])] = 1
        overlap += holds @ holds.T
    holders[common] = 0
    end = np.repeat(starts + holders, np.diff(np.r_[starts, len(values)]))
    later = np.maximum(0, end - np.arange(len(values)) - 1)
    for entries in np.array_split(np.flatnonzero(later), later.sum() // 1_000_000 + 1):
        n = later[entries]
        first = np.repeat(entries, n)
        step = np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n)
        pairs = owner[first] * count + owner[first + step + 1]
        overlap += np.bincount(pairs, minlength=count * count).reshape(count, count)
    a, b = np.nonzero(np.triu(overlap, 1))
    both = overlap[a, b].astype(np.int64)
    found = 100 * both >= percent * (sizes[a] + sizes[b] - both)
    return a[found], b[found]


def _links_of_meeting(words: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["id", "text"])
        ids = rows["id"].to_numpy()
        a, b = linked([shingle_set(text, words) for text in rows["text"]], percent)
        nodes, roots = local_roots(ids[a], ids[b])
        return pd.DataFrame({"a": nodes, "b": roots})
    return run


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their shingle sets have a Jaccard similarity of
    ``percent`` / 100 or more. component_id is the smallest doc_id reachable over links;
    the document that carries it is kept. Only doc_id and text are read.

    A null or empty text, or one without words, has no shingles and is linked with
    nothing. A text with fewer words than a shingle is one shingle. Repeated rows are
    copies of each other; rows that repeat a doc_id are one document. A row without doc_id
    takes the group of its equal copies, and is kept if it has none with an id.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sets = staged(texts.mapInArrow(
        _described(words),
        "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>"), "shingle-sets")
    same = ["n_shingles", "sum_a", "sum_b"]
    firsts = staged(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                    .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")),
                    "distinct-sets")
    meetings = broadcast_if_small(staged(meeting_groups(
        firsts.select("id", F.explode("bands").alias("bucket")), "near-copies"), "copy-meetings"))
    links = (texts.join(meetings, texts["doc_id"] == meetings["id"])
             .select("meeting", "id", "text").groupBy("meeting")
             .applyInPandas(_links_of_meeting(words, percent), "a long, b long"))
    reached = connected_components(links)
    groups = staged(firsts.join(reached, firsts["id"] == reached["node"], "left")
                    .select(*same, F.coalesce("component", "id").alias("component")), "copy-groups")
    component = F.coalesce("component", "doc_id")
    return (sets.drop("bands").join(groups, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, without all but one of each group of near copies.

    The row with the smallest doc_id stays, and one of several equal rows. Texts without words
    all stay.
    """
    def groups(rows: DataFrame) -> DataFrame:
        return near_copy_groups(rows, words, percent).select(
            F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return one_of_each(docs, groups, largest=False)
