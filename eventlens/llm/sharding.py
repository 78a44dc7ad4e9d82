"""Assign rows to shards through a lookup table that few keys leave when shards change.

Every shard has its own permutation of a table with a prime number of slots. The shards
take turns, each claiming its next preferred slot that is free, until the table is full.
All shards then hold an equal number of slots, give or take one, and adding or removing a
shard moves little more than its own share.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The shard, as a position in ``shards``, that holds each slot."""
    if not _is_prime(slots) or not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("needs a prime number of slots and 1 to that many distinct shards")
    offset = [xxhash.xxh3_64_intdigest(s, seed=1) % slots for s in shards]
    skip = [xxhash.xxh3_64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    held, wish, free = [-1] * slots, offset, slots
    while free:
        for shard, step in enumerate(skip):
            while held[wish[shard]] >= 0:
                wish[shard] = (wish[shard] + step) % slots
            held[wish[shard]] = shard
            free -= 1
            if not free:
                break
    return np.array(held)


def with_shards(df: DataFrame, shards: list[str], keys: list[str],
                slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns slot and shard added, or replaced if it has them.

    Rows with equal ``keys`` share a shard, so the keys should tell rows apart if the
    shards are to be even. A row whose keys are all null is placed by its other columns.
    An empty table stays empty. The table that is broadcast has ``slots`` rows, whatever
    the size of ``df``.
    """
    spark = df.sparkSession
    held = lookup_table(shards, slots)
    table = spark.createDataFrame([(slot, shards[k]) for slot, k in enumerate(held.tolist())],
                                  "slot long, shard string")
    rows = df.drop("slot", "shard")
    keyless = F.coalesce(*[F.col(k).cast("string") for k in keys]).isNull()
    spot = F.when(keyless, F.xxhash64(*rows.columns)).otherwise(F.xxhash64(*keys))
    return (rows.withColumn("slot", F.pmod(spot, F.lit(slots)))
            .join(F.broadcast(table), "slot").select(*rows.columns, "slot", "shard"))


def write_shards(df: DataFrame, path: str, shards: list[str], keys: list[str]) -> None:
    """Write ``df`` as one folder per shard below ``path``, which must not exist."""
    with_shards(df, shards, keys).write.partitionBy("shard").parquet(path)
