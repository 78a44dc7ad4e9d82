"""File sources: typed delimited text, folders of text files, JDBC tables in ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Timestamps in delimited files: ISO-8601 with microseconds and an offset ('Z' for UTC).
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_typed_csv(spark: SparkSession, path: str, schema: StructType | str,
                   header: bool = True, timestamp_format: str = ISO_TIMESTAMP) -> DataFrame:
    """Read delimited files with a declared schema; a malformed line fails the job.

    Empty fields are nulls. The schema is given, never inferred, so the files are read
    once and split across tasks like any other file source.
    """
    return (spark.read.schema(schema)
            .option("header", header)
            .option("mode", "FAILFAST")
            .option("timestampFormat", timestamp_format)
            .csv(path))


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file below ``path``: (source, line).

    ``source`` is the file's path relative to the folder. Only '\\n' ends a line, so
    carriage returns, tabs and other white space inside a line are kept.
    """
    root = path.rstrip("/")
    df = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
          .text(root).select(F.col("value").alias("line"),
                             F.col("_metadata.file_path").alias("_file")))
    # file_path is a URI; the folder name appears in it once, followed by '/'.
    tail = root.rsplit("/", 1)[-1]
    rel = F.regexp_extract(F.col("_file"), "/" + _escape(tail) + "/(.*)$", 1)
    # Undo the URI's percent-encoding; a literal '+' must survive the decoding.
    source = F.url_decode(F.replace(rel, F.lit("+"), F.lit("%2B")))
    return df.select(source.alias("source"), "line")


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str,
                     num_ranges: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``num_ranges`` parallel ranges of a numeric column.

    The bounds come from the data (one small min/max query), so the ranges cover every
    row; Spark's first and last ranges are open-ended, so no row is lost at the edges,
    and rows with a null in the column are read by the first range.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi "
                                  f"FROM {table}) AS b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_ranges), properties=props)
