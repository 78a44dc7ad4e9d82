"""Decoding of the JSON order messages.

Messages are decoded once (JVM-side, no Python), and only the asked top-level fields are
picked, by exact, case-sensitive name. A field's JSON type is kept, so the checks below can
tell a string id from a number id from a boolean.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DEFAULT_OFFSET, parse_local_time

# JSON scalar types (as variant type names) that count as numbers.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# Field names of the two message kinds: order, then order detail.
ORDER_FIELDS = ("id", "createTime", "orderId")
DETAIL_FIELDS = ("id", "createTime", "orderType", "orderDetail")

# Plain JSON only: none of the parser's extras.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Reasons given to records that fail validation.
REASON_NULL_VALUE = "null value"
REASON_NOT_TEXT = "not UTF-8 text"
REASON_NOT_OBJECT = "not a JSON object"
REASON_BAD_ID = "id missing or not a string or number"
REASON_BAD_TIME_TYPE = "createTime missing or not a string"
REASON_BAD_TIME = "createTime not a valid local time"


def value_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid bytes become U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def with_fields(df: DataFrame, names, value: str = "value") -> DataFrame:
    """Add ``_text``, ``_is_object``, and ``_node_<name>`` and ``_kind_<name>`` per field.

    A node is the field as a VARIANT, null if missing, and a kind its JSON type. A name that
    an object repeats counts by its last value. The value must be UTF-8 text of one JSON
    object and nothing else. The parser stops after the first value, so the text is read as
    the first element of an array, whose second and last element must be the text's hash.
    """
    text = F.col(value).cast("string")
    df = df.withColumn("_text", F.when(F.is_valid_utf8(text), text))
    end = F.xxhash64("_text")
    schema = ", ".join([*(f"`{n}` VARIANT" for n in names), "_end BIGINT"])
    df = df.withColumn("_array", F.from_json(
        F.concat(F.lit("["), "_text", F.lit(', {"_end": '), end.cast("string"), F.lit("}]")),
        f"ARRAY<STRUCT<{schema}>>", _STRICT))
    df = df.withColumn("_is_object", F.coalesce(
        (F.size("_array") == 2) & (F.col("_array")[1]["_end"] == end)
        & F.col("_array")[0].isNotNull(), F.lit(False)))
    df = df.select("*", *[F.when(F.col("_is_object"), F.col("_array")[0][n]).alias("_node_" + n)
                          for n in names]).drop("_array")
    return df.select("*", *[F.schema_of_variant("_node_" + n).alias("_kind_" + n) for n in names])


def computed_once(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` with the columns ``names`` last, safe to filter on.

    A filter on a computed column is pushed below it, with a copy of the whole computation
    for each mention of the column. No filter passes the explode of a single element.
    """
    others = [c for c in df.columns if c not in names]
    return (df.select(*others, F.explode(F.array(F.struct(*names))).alias("_computed"))
            .select(*others, "_computed.*"))


def _is_text_kind(kind: Column) -> Column:
    return (kind == "STRING") | kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def field_names() -> Column:
    """After :func:`with_fields`: all top-level names, sorted by code point; null if no object."""
    return F.when(F.col("_is_object"), F.sort_array(F.array_distinct(F.json_object_keys("_text"))))


def _decimal_text(name: str) -> Column:
    """A number with a fraction, an exponent or many digits: its digits as sent, no exponent.

    The parser turns such numbers into doubles, so the digits are looked up in the text: the
    last number under this name that has the field's value.
    """
    value = F.try_variant_get("_node_" + name, "$", "double")
    numbers = F.regexp_extract_all("_text", F.lit(rf'"{re.escape(name)}"\s*:\s*(-?\d[\d.eE+-]*)'), F.lit(1))
    sent = F.try_element_at(F.filter(numbers, lambda x: x.try_cast("double") == value), F.lit(-1))
    plain = F.regexp_replace(sent.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.coalesce(F.when(sent.rlike("[eE]"), plain), sent,
                      F.try_variant_get("_node_" + name, "$", "string"))


def picked_text(name: str) -> Column:
    """After :func:`with_fields`: a string, or a number as its decimal text, else null."""
    kind = F.col("_kind_" + name)
    return (F.when((kind == "DOUBLE") | kind.startswith("DECIMAL"), _decimal_text(name))
            .when(_is_text_kind(kind), F.try_variant_get(F.col("_node_" + name), "$", "string")))


def picked_string(name: str) -> Column:
    """After :func:`with_fields`: a string field, else null."""
    return F.when(F.col("_kind_" + name) == "STRING",
                  F.try_variant_get(F.col("_node_" + name), "$", "string"))


def drop_fields(df: DataFrame, names) -> DataFrame:
    return df.drop(*[p + n for n in names for p in ("_node_", "_kind_")])


def decode_messages(records: DataFrame, fields=DETAIL_FIELDS,
                    offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Decode the value of each record into typed columns and a validation reason.

    Adds: ``id`` (string or number as text), ``create_time`` (the createTime string as
    sent), ``event_time`` (createTime read at the fixed offset), one string column per
    other field in ``fields`` (snake case; null unless a JSON string) and ``reason``,
    null for a valid record. A valid record holds a JSON object with an id that is a
    string or number and a createTime that is a real local time. The message is
    parsed once per record, also if the caller filters.
    """
    names = list(dict.fromkeys(["id", "createTime", *fields]))
    df = with_fields(records, names)
    cols = [picked_text("id").alias("id"), picked_string("createTime").alias("create_time"),
            F.coalesce(F.col("_kind_createTime") == "STRING", F.lit(False))
            .alias("_create_is_string")]
    cols += [picked_string(n).alias(snake(n)) for n in names if n not in ("id", "createTime")]
    df = drop_fields(df.select("*", *cols), names)
    df = df.withColumn("event_time", parse_local_time(F.col("create_time"), offset))
    reason = (F.when(F.col("value").isNull(), F.lit(REASON_NULL_VALUE))
              .when(F.col("_text").isNull(), F.lit(REASON_NOT_TEXT))
              .when(~F.col("_is_object"), F.lit(REASON_NOT_OBJECT))
              .when(F.col("id").isNull(), F.lit(REASON_BAD_ID))
              .when(~F.col("_create_is_string"), F.lit(REASON_BAD_TIME_TYPE))
              .when(F.col("event_time").isNull(), F.lit(REASON_BAD_TIME)))
    df = (df.withColumn("reason", reason)
          .drop("_text", "_create_is_string", "_is_object"))
    return computed_once(df, [c for c in df.columns if c not in records.columns])


def snake(name: str) -> str:
    """createTime -> create_time, orderDetail -> order_detail."""
    out = []
    for ch in name:
        if ch.isupper():
            out.append("_" + ch.lower())
        else:
            out.append(ch)
    return "".join(out)
