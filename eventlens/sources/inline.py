"""Small literal inputs: rows given in code, and integer sequences."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def inline_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A dataset made from literal rows with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def sequence(spark: SparkSession, first: int, last: int, name: str = "v") -> DataFrame:
    """The integers from ``first`` to ``last``, both ends included, spread over tasks."""
    return spark.range(first, last + 1).select(F.col("id").alias(name))
