"""The countdown loop: each seed steps down by one until it is no longer positive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.iteration import iterate_until


def countdown(seeds: DataFrame) -> DataFrame:
    """seed_id, final_value and steps: v >= 1 ends at 0 after v steps, v <= 0 at v - 1."""
    out = iterate_until(seeds, "v", step=lambda v: v - F.lit(1), keep_going=lambda v: v > 0,
                        keep=["seed_id"])
    return out.select("seed_id", F.col("final_value").cast("bigint").alias("final_value"),
                      F.col("steps").cast("bigint").alias("steps"))
