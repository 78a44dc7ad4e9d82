"""Mix sources to target weights by nested hash thresholds, without sorting rows.

Each row has a fixed hash. A source's budget is met by the rows below a threshold, which
histograms of sizes by source and hash range find: the first one over all rows, each next
one over the rows of the range in which the budget runs out. A larger budget always takes
the rows of a smaller one and more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.staging import staged

HASH_BITS, RANGE_BITS = 60, 12
MOST_COPIES = 3


def word_count(text: str) -> Column:
    """Number of words in a text column: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
                      F.lit(0).cast("long"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) for a table (source, source_size), one row per source.

    In code-point order, null last, sources weigh 1, 2, 3 and so on in turn, and share the
    sum of all sizes by weight. No target exceeds three times its source's size; what is
    cut off goes to the others by weight, until none is above. Sources are taken in the
    order in which they reach their limit, so the first that stays below settles the rest.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    to_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(float(MOST_COPIES))
    before = to_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = to_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    share = (F.sum("source_size").over(everything)
             - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    below = F.when(F.col("share") <= F.col("limit_per_weight"), F.struct("turn", "share"))
    return (sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
            .withColumn("limit_per_weight", limit / F.col("weight"))
            .withColumns({"share": share, "turn": F.row_number().over(to_limit)})
            .withColumn("settled", F.min(below).over(everything)["share"])
            .select("source", "source_size",
                    F.least(limit, F.coalesce("settled", F.lit(0.0)) * F.col("weight"))
                    .alias("target")))


def mix_thresholds(rows: DataFrame) -> DataFrame:
    """(of_source, source_size, target, copies, below) for rows with source, size and spot.

    The mix takes ``copies`` of each row of the source, and one more of those whose spot,
    a hash, is under ``below``. Rows of one source and spot are taken together.
    """
    copies = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0).cast("long"))
    state = staged(
        source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
        .select(F.col("source").alias("of_source"), "source_size", "target",
                copies.alias("copies"), F.lit(0).cast("long").alias("below"),
                (F.col("target") - copies * F.col("source_size")).alias("budget"),
                F.lit(None).cast("long").alias("held"), F.lit(None).cast("long").alias("n")),
        "mix-budgets")
    for shift in range(HASH_BITS - RANGE_BITS, -1, -RANGE_BITS):
        # The budget runs out in the range that begins at "below": cut that range further.
        inside = rows.join(state, rows["source"].eqNullSafe(state["of_source"])).where(
            F.shiftright("spot", shift + RANGE_BITS) == F.shiftright("below", shift + RANGE_BITS))
        up_to = F.sum("held").over(Window.partitionBy("edge_source").orderBy("range"))
        edges = (inside.groupBy(F.col("of_source").alias("edge_source"), "budget",
                                F.shiftright("spot", shift).alias("range"))
                 .agg(F.sum("size").alias("held"), F.count("*").alias("n"))
                 .withColumn("up_to", up_to).where("up_to > budget").groupBy("edge_source")
                 .agg(F.min(F.struct("range", "up_to", "held", "n")).alias("edge")))
        state = staged(
            state.join(edges, F.col("of_source").eqNullSafe(F.col("edge_source")), "left")
            .select("of_source", "source_size", "target", "copies",
                    F.coalesce(F.shiftleft("edge.range", shift), "below").alias("below"),
                    F.coalesce(F.col("budget") - F.col("edge.up_to") + F.col("edge.held"),
                               "budget").alias("budget"),
                    F.col("edge.held").alias("held"), F.col("edge.n").alias("n")), "mix-ranges")
        if not state.where("n > 1").take(1):
            break
    # What lies in the last range goes in if that brings the source nearer to its target.
    return state.select("of_source", "source_size", "target", "copies",
                        F.when(F.col("budget") * 2 >= F.col("held"),
                               F.col("below") + F.lit(1 << shift)).otherwise(F.col("below"))
                        .alias("below"))


def _measured() -> tuple[Column, ...]:
    return (F.col("source"), word_count("text").alias("size"),
            F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("spot"))


def mix_sizes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, size, source_size, target and taken, all in words.

    taken is 0 to 3 times the row's size. Only doc_id, source and text are read. A null
    text has size 0, a null source is a source of its own, and rows that repeat both
    doc_id and text are taken or left together. The same rows give the same mix again.
    """
    rows = staged(docs.select("doc_id", *_measured()), "document-sizes")
    mix = mix_thresholds(rows)
    taken = F.col("size") * (F.col("copies") + (F.col("spot") < F.col("below")).cast("long"))
    return (rows.join(mix, rows["source"].eqNullSafe(mix["of_source"]))
            .select("doc_id", "size", "source_size", "target", taken.alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs``, all columns, as many times as it is taken.

    Rows without words have no weight in the mix and are left out.
    """
    mix = mix_thresholds(staged(docs.select(*_measured()), "document-sizes"))
    times = F.col("copies") + (F.col("spot") < F.col("below")).cast("long")
    rows = docs.select(F.struct("*").alias("doc"), *_measured()).where("size > 0")
    return (rows.join(mix, rows["source"].eqNullSafe(mix["of_source"]))
            .select("doc", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("doc.*"))
