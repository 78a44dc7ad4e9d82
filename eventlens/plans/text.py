"""Word counts over text lines and order detail texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import NON_WORD, words
from eventlens.operators.ranking import top_n_per_group

# Word count rows are (word, count, 2); the trailing 2 is a constant tag carried along.
WORD_TAG = 2


def tokenize_lines(lines: DataFrame, text: str = "line", id_col: str = "line_id",
                   pattern: str = NON_WORD) -> DataFrame:
    """One row per token: the line id, the token's 1-based position and the token."""
    return lines.select(id_col, F.posexplode(words(F.col(text), pattern))).select(
        id_col, (F.col("pos") + 1).cast("int").alias("position"), F.col("col").alias("token"))


def word_counts(texts: DataFrame, text: str, pattern: str = NON_WORD) -> DataFrame:
    """Occurrences per distinct word (partial counts per task, then one shuffle)."""
    tokens = texts.select(F.explode(words(F.col(text), pattern)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame, text: str = "line", pattern: str = NON_WORD) -> DataFrame:
    """(word, n, tag) by descending n; the total sort is range-partitioned."""
    counted = word_counts(lines, text, pattern).withColumn("tag", F.lit(WORD_TAG).cast("int"))
    return counted.orderBy(F.col("n").desc(), F.col("word"))


def top_words_per_source(lines: DataFrame, n: int = 3, text: str = "line",
                         pattern: str = NON_WORD) -> DataFrame:
    """The n most frequent words of each source, ties by word; pos 1..n."""
    tokens = lines.select("source", F.explode(words(F.col(text), pattern)).alias("word"))
    counted = tokens.groupBy("source", "word").agg(F.count(F.lit(1)).alias("n"))
    top = top_n_per_group(counted, ["source"], [F.col("n").desc(), F.col("word")], n, "pos")
    return top.select("source", "pos", "word", "n")
