"""Lines that repeat an earlier line of the corpus exactly or with one edit.

Two lines are one edit apart if deleting at most one character of each, at the same place,
makes them equal. The variants are written as hashed keys and joined by equality. As one
edit leaves all but one segment of a line as it is, a line first writes one key for each
segment, over the text around it; only where two lines share such a key are the segment's
characters deleted one by one. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.staging import broadcast_if_small, staged

SEGMENT_ROOT = 16


def _segments(line: Column, chars: Column, extra: int) -> Column:
    """For each segment of a line: key of the text around it, first character, and size.

    ``extra`` is 1 to see the line as the longer of a pair, with one character too many,
    which then lies in the segment. Long lines have more and longer segments, so that
    neither the keys nor the deletions grow with the square of the length.
    """
    length = chars - extra
    count = F.greatest(F.lit(2), F.ceil(F.sqrt(length) / SEGMENT_ROOT).cast("int"))

    def segment(k: Column) -> Column:
        start = F.floor(length * k / count).cast("int")
        end = F.floor(length * (k + 1) / count).cast("int")
        around = F.xxhash64(length, k, F.substring(line, F.lit(1), start),
                            F.substring(line, end + extra + 1, length - end))
        return F.struct(around.alias("around"), (start + 1).alias("start"),
                        (end - start + extra).alias("size"), F.lit(extra).alias("extra"))
    return F.transform(F.sequence(F.lit(0), count - 1), segment)


def _variants(line: Column, at: Column) -> Column:
    """Keys of a segment with a character deleted, and what they may be joined with.

    role 2: a line of the same length, deleted at the same place. role 1: deleted from the
    longer line. role 0: the shorter line as it is.
    """
    text = F.substring(line, at["start"], at["size"])

    def without(k: Column) -> Column:
        rest = F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, at["size"]))
        place = F.when(at["extra"] == 0, k).otherwise(0)
        return F.struct(F.xxhash64(at["around"], place, rest).alias("variant"),
                        F.when(at["extra"] == 0, 2).otherwise(1).alias("role"))
    deleted = F.when(at["size"] > 0, F.transform(F.sequence(F.lit(1), at["size"]), without))
    whole = F.struct(F.xxhash64(at["around"], F.lit(0), text).alias("variant"), F.lit(0).alias("role"))
    return F.concat(F.coalesce(deleted, F.array().cast("array<struct<variant:bigint,role:int>>")),
                    F.when(at["extra"] == 0, F.array(whole))
                    .otherwise(F.array().cast("array<struct<variant:bigint,role:int>>")))


def _lines(docs: DataFrame) -> DataFrame:
    """The lines of all texts that hold more than white space.

    Places sort by doc_id and line_no; a hash parts the texts of a repeated doc_id.
    """
    return (docs.select("doc_id", F.xxhash64("text").alias("of_text"),
                        F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .select(F.struct("doc_id", "of_text", "line_no").alias("place"), "line",
                    F.char_length("line").alias("chars")).where(F.col("line").rlike(r"\S")))


def _all_segments(line: str) -> Column:
    return F.concat(*[_segments(F.col(line), F.col("chars"), extra) for extra in (0, 1)])


def _one_edit_later(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(line, earlier): first places of lines that are one edit away from an earlier one."""
    keys = distinct.select("line", F.explode("arounds").alias("around"))
    shared = staged(keys.groupBy("around").agg(F.count("*").alias("n")).where("n > 1")
                    .select("around"), "shared-segments")
    hits = staged(keys.join(broadcast_if_small(shared), "around")
                  .groupBy("line").agg(F.collect_set("around").alias("hits")), "suspect-lines")
    texts = staged(_lines(docs).withColumnRenamed("line", "text").join(
        broadcast_if_small(hits.select(F.col("line").alias("place"))), "place")
        .groupBy("place").agg(F.first("text").alias("text"), F.first("chars").alias("chars")), "suspect-texts")
    shares = F.filter(_all_segments("text"), lambda at: F.array_contains("hits", at["around"]))
    suspects = (texts.withColumnRenamed("place", "line").join(hits, "line")
                .select("line", "text", shares.alias("segments")))
    variants = (suspects.select("line", "text", F.explode("segments").alias("at"))
                .select("line", F.explode(_variants(F.col("text"), F.col("at"))).alias("v"))
                .select("line", "v.variant", "v.role"))
    # Distinct lines that differ in one place only: as many as there are characters at most.
    group = Window.partitionBy("variant")
    first = {role: F.min(F.when(F.col("role") == role, F.col("line"))).over(group)
             for role in (0, 1, 2)}
    met = (variants.withColumn("earlier", F.when(F.col("role") == 2, first[2])
                               .when(F.col("role") == 1, first[0]).otherwise(first[1]))
           .where("earlier < line").select("line", "earlier").distinct())
    met = staged(met, "line-pairs")
    own = texts.select(F.col("place").alias("line"), "text")
    other = texts.select(F.col("place").alias("earlier"), F.col("text").alias("earlier_text"))
    return (met.join(own, "line").join(other, "earlier")
            .where(F.levenshtein("text", "earlier_text", 1) >= 0)
            .groupBy("line").agg(F.min("earlier").alias("earlier")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per line that isn't blank: doc_id, line_no, kept, earlier_doc_id, earlier_line_no.

    Lines are what newlines separate, numbered from 0, in the order of doc_id and line_no.
    A line is kept unless an equal line comes before it, or the first occurrence of a line
    that is one inserted, deleted or replaced character away comes before its own first
    occurrence; the earlier columns then name the earliest such line, and are null for
    lines that are kept. Lines of any length are compared, so two lines of one character are
    one edit apart. Only doc_id and text are read. Null and empty texts have no such lines,
    and rows without doc_id come first. Of rows that repeat both doc_id and text, one counts
    as the first; different texts of one doc_id follow each other.
    """
    lines = staged(_lines(docs).select(
        "place", F.monotonically_increasing_id().alias("row"), F.unhex(F.md5("line")).alias("digest"),
        F.transform(_all_segments("line"), lambda at: at["around"]).alias("arounds")), "line-keys")
    distinct = staged(lines.groupBy("digest").agg(F.min(F.struct("place", "row")).alias("at"),
                                                  F.first("arounds").alias("arounds"))
                      .select("digest", F.col("at.place").alias("line"), F.col("at.row").alias("first_row"),
                              "arounds"), "distinct-lines")
    later = _one_edit_later(docs, distinct)
    firsts = staged(distinct.select("digest", "line", "first_row").join(later, "line", "left")
                    .select("digest", "first_row", F.coalesce("earlier", "line").alias("first")), "first-lines")
    kept = (F.col("place") == F.col("first")) & (F.col("row") == F.col("first_row"))
    return (lines.select("place", "row", "digest").join(firsts, "digest")
            .select("place.doc_id", "place.line_no", kept.alias("kept"),
                    F.when(~kept, F.col("first.doc_id")).alias("earlier_doc_id"),
                    F.when(~kept, F.col("first.line_no")).alias("earlier_line_no")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with the lines that aren't kept taken out of text.

    Each doc_id must occur once; rows without one stay as they are.
    """
    dropped = (repeated_lines(docs).where("not kept").groupBy("doc_id")
               .agg(F.collect_set("line_no").alias("dropped")))
    gone = dropped.select(F.col("doc_id").alias("of_doc"), "dropped")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    rest = F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains("dropped", k))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return (rows.join(gone, rows["doc_id"] == gone["of_doc"], "left")
            .select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c)
                      for c in docs.columns]))
