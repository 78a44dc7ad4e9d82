"""Links between vectors of one label by cosine, found by cross-polytope hashing.

A hash rotates a vector by three rounds of random signs and a Hadamard transform and takes
the axis that the result is nearest to. A few hashes name a bucket; a vector also goes to the
buckets of its second-nearest axes. Whoever shares a bucket is compared exactly. The more
vectors there are, the more hashes name a bucket, so unrelated vectors rarely share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components, local_roots
from eventlens.llm.meetings import meeting_groups
from eventlens.llm.staging import staged
from eventlens.llm.words import mixed

LEAST_HASHES = 3


def hashes_per_bucket(vectors: int, size: int) -> int:
    """So many hashes that there are at least ten times as many buckets as vectors."""
    return max(LEAST_HASHES, int(np.ceil(np.log(10 * max(1, vectors)) / np.log(2 * size))))


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two."""
    rows, size = x.shape
    half = 1
    while half < size:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(rows, size) / np.sqrt(size)


def nearest_axes(x: np.ndarray, seed: int) -> np.ndarray:
    """Per row, the nearest and second-nearest signed axis after a random rotation."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, x.shape[1]))
    for s in signs:
        x = hadamard(x * s)
    axes = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
    values = np.take_along_axis(x, axes, axis=1)
    swap = np.abs(values[:, 0]) < np.abs(values[:, 1])
    axes = 2 * axes + (values < 0)
    axes[swap] = axes[swap, ::-1]
    return axes.astype(np.uint64)


def bucket_keys(x: np.ndarray, labels: np.ndarray, hashes: int) -> np.ndarray:
    """Per row, the buckets of all tables: the nearest one and those one step away.

    Eight tables for three hashes, and four more for each further one, miss less than 1 in
    100 of the pairs with a cosine of 0.93, and fewer of closer ones.
    """
    found = []
    for table in range(4 * (hashes - 1)):
        own = mixed(labels.astype(np.int64).view(np.uint64), table + 1)
        axes = [nearest_axes(x, hashes * table + k) for k in range(hashes)]
        for away in (None, *range(hashes)):
            key = own
            for k, a in enumerate(axes):
                key = mixed(key) + a[:, int(k == away)]
            found.append(mixed(key).view(np.int64))
    return np.stack(found, axis=1)


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    x = np.zeros((len(vectors), size))
    for row, vector in zip(x, vectors):
        row[:len(vector)] = vector
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _buckets(size: int, hashes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = bucket_keys(_matrix(batch["vector"], size), batch["label"].to_numpy(), hashes)
                yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), keys.shape[1]),
                                    "bucket": keys.ravel()})
    return run


def _links(size: int, cosine: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        x, ids = _matrix(rows["vector"], size), rows["id"].to_numpy()
        labels, copies = rows["label"].to_numpy(), rows["copies"].to_numpy()
        near = (x @ x.T >= cosine) & (labels[:, None] == labels)
        np.fill_diagonal(near, False)
        # Two vectors may meet more than once; they count at their first meeting.
        here = rows["meeting"].iloc[0]
        before = rows["meetings"].explode()
        before = before[before < here]
        if len(before):
            columns, _ = pd.factorize(before)
            row_of = pd.Series(np.arange(len(rows)), rows.index)[before.index].to_numpy()
            met = np.zeros((len(rows), columns.max() + 1), np.float32)
            met[row_of, columns] = 1
            near &= met @ met.T == 0
        a, b = np.nonzero(np.triu(near))
        linked = near.any(axis=1)
        nodes, roots = local_roots(ids[a], ids[b])
        root = pd.Series(roots, nodes)
        return pd.DataFrame({"a": ids[linked], "b": root[ids[linked]].to_numpy(),
                             "n": (near @ copies)[linked]})
    return run


def vector_links(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Per row of ``vectors``: vec_id, n_links, component_id and kept.

    Rows with the same label are linked if their embeddings have at least that cosine.
    n_links counts the other rows linked directly; component_id is the smallest vec_id
    reachable over links, and its row is kept. Only vec_id, embedding and label are read.

    A row whose label is null, or whose embedding is null, empty, all zero or holds a null
    or non-finite number, is linked with nothing. Equal vectors are linked however many
    there are. Of vectors with different lengths, the shorter counts as filled with zeros.
    A row without vec_id takes the component of its equals.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = (F.col("label").isNotNull() & F.forall("embedding", number)
             & F.exists("embedding", lambda x: x != 0))
    rows = staged(vectors.select(
        "vec_id", F.col("label").cast("long").alias("label"), F.coalesce(valid, F.lit(False)).alias("valid"),
        F.xxhash64("embedding").alias("hash_a"), F.xxhash64(F.lit(1), "embedding").alias("hash_b"),
        F.col("embedding").cast("array<double>").alias("vector")), "vectors")
    same = ["label", "hash_a", "hash_b"]
    distinct = staged(rows.where("valid").groupBy(*same).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "distinct-vectors")
    longest = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    size = 1 << (longest - 1).bit_length()
    hashes = hashes_per_bucket(distinct.count(), size)
    named = distinct.where("id is not null").select("id", "label", "copies", "vector")
    meetings = staged(meeting_groups(
        named.select("id", "label", "vector").mapInPandas(_buckets(size, hashes), "id long, bucket long"),
        "vectors"), "vector-meetings")
    every = meetings.groupBy("id").agg(F.collect_list("meeting").alias("meetings"))
    met = named.join(every, "id").withColumn("meeting", F.explode("meetings"))
    links = staged(met.groupBy("meeting").applyInPandas(
        _links(size, cosine), "a long, b long, n long"), "vector-links")
    reached = connected_components(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    groups = staged(
        distinct.join(counts, distinct["id"] == counts["a"], "left")
        .join(reached, distinct["id"] == reached["node"], "left")
        .select(*same, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                F.coalesce("component", "id").alias("component"), F.lit(True).alias("valid")),
        "vector-groups")
    component = F.coalesce("component", "vec_id")
    return (rows.drop("vector").join(groups, [*same, "valid"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept")))
