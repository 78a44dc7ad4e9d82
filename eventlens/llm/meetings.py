"""Bring rows that share a hash bucket together in groups of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.staging import shuffle_partitions, staged

BLOCK_ROWS = 300
GROUP_ROWS = 1000


def meeting_groups(members: DataFrame, name: str) -> DataFrame:
    """(id, meeting): any two ids that share a bucket share at least one meeting.

    ``members`` has the long columns id and bucket. Buckets with the same members count
    once. A bucket with over BLOCK_ROWS members is cut into blocks, and each two of its
    blocks meet, so no meeting grows with the bucket. Small buckets share a meeting,
    which holds about GROUP_ROWS rows. No pair of ids is ever a row.
    """
    members = staged(members.distinct(), f"{name}-members")
    sizes = (members.groupBy("bucket")
             .agg(F.count("*").alias("n"), F.min("id").alias("first"),
                  F.expr("bit_xor(xxhash64(id))").alias("who"))
             .where("n > 1")
             .groupBy("n", "first", "who").agg(F.min("bucket").alias("shared")))
    shared = staged(sizes.select("shared", "n"), f"{name}-buckets")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    met = (members.join(shared, members["bucket"] == shared["shared"])
           .select("id", "bucket", F.pmod(F.xxhash64("id"), blocks).alias("own"),
                   F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
           .select("id", F.xxhash64("bucket", F.least("own", "other"),
                                    F.greatest("own", "other")).alias("key")))
    met = staged(met, f"{name}-meetings")
    groups = max(4 * shuffle_partitions(members), met.count() // GROUP_ROWS)
    return met.select("id", F.pmod("key", F.lit(groups)).alias("meeting")).distinct()
