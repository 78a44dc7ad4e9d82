"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.staging import staged


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the edges (a, b), and the smallest node each of them reaches."""
    nodes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = where[:len(a)], where[len(a):]
    root = np.arange(len(nodes))
    while True:
        high, low = np.maximum(root[x], root[y]), np.minimum(root[x], root[y])
        apart = high != low
        if not apart.any():
            return nodes, nodes[root]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, root[root]):
            root = root[root]


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a partition's edges by one edge from each node to its smallest node."""
    child, parent = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        nodes, roots = local_roots(np.concatenate([child, batch["child"].to_numpy()]),
                                   np.concatenate([parent, batch["parent"].to_numpy()]))
        child, parent = nodes[nodes != roots], roots[nodes != roots]
    yield pd.DataFrame({"child": child, "parent": parent})


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose columns a and b are long.

    The component is the smallest node that can be reached. Edges with a null end or
    equal ends link nothing, and an empty table gives an empty table.

    Each pass joins every node to its parent's smallest neighbour, then contracts what
    lies in one partition; paths shorten by half or more in a pass. A node with very many
    neighbours is one row of the table it is joined with, so its edges can be split.
    """
    def contracted(links: DataFrame) -> tuple[DataFrame, tuple]:
        forest = staged(links.repartition("child").mapInPandas(_forest, "child long, parent long"),
                        "components")
        mark = forest.agg(F.count("*"), F.expr("bit_xor(xxhash64(child, parent))")).first()
        return forest, tuple(mark)

    now, mark = contracted(
        edges.where("a <> b").select(F.greatest("a", "b").alias("child"),
                                     F.least("a", "b").alias("parent")))
    before = None
    while mark != before and mark[0]:
        lowest = staged(
            now.select(F.col("child").alias("node"), F.col("parent").alias("other"))
            .union(now.select("parent", "child"))
            .groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest")),
            "lowest-neighbours")
        before = mark
        now, mark = contracted(now.join(lowest, now["parent"] == lowest["node"])
                               .select("child", F.col("lowest").alias("parent")))
    return (now.select(F.col("child").alias("node"), F.col("parent").alias("component"))
            .union(now.select("parent", "parent").distinct()))
