"""Exact copies of documents, found by an exchange of compressed fingerprints.

The texts stay where they are while their fingerprints are compared: each part of the
corpus sends every owner of a fingerprint range its sorted fingerprints as a Golomb code,
and gets back one bit for each, set if another part or row has it too. Only texts with a
set bit are shuffled, grouped by their bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.staging import broadcast_if_small, one_of_each, shuffle_partitions, staged

FINGERPRINT_BITS = 44
ROWS_PER_PART = 500_000


def golomb_encode(values: np.ndarray, bits: int) -> bytes:
    """Sorted integers >= 0 as gaps: quotient by 2**bits in unary, remainder in binary."""
    gaps = np.diff(values, prepend=0)
    quotients = gaps >> bits
    ends = np.cumsum(quotients + 1 + bits)
    code = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    code[ends - bits - 1] = 1
    for k in range(bits):
        code[ends - bits + k] = gaps >> (bits - 1 - k) & 1
    return np.packbits(code).tobytes()


def golomb_decode(code: bytes, bits: int, count: int) -> np.ndarray:
    """The ``count`` integers of a code made by golomb_encode with the same ``bits``."""
    stream = np.unpackbits(np.frombuffer(code, np.uint8))
    ones = np.flatnonzero(stream)
    stops, at = np.zeros(count, np.int64), 0
    for k in range(count):
        stops[k] = ones[np.searchsorted(ones, at)]
        at = stops[k] + 1 + bits
    gaps = (stops - np.r_[0, stops[:-1] + 1 + bits][:count]) << bits
    for k in range(bits):
        gaps += stream[stops + 1 + k].astype(np.int64) << (bits - 1 - k)
    return np.cumsum(gaps)


def _ranges(fingerprints: np.ndarray, owners: int):
    """Cut sorted fingerprints at the owners' bounds: (owner, from, to), none empty."""
    width = -(-2**FINGERPRINT_BITS // owners)
    cuts = np.searchsorted(fingerprints, np.arange(owners + 1) * width)
    return [(k, cuts[k], cuts[k + 1]) for k in range(owners) if cuts[k] < cuts[k + 1]], width


def _send(owners: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(rows["fingerprint"].to_numpy())
        ranges, width = _ranges(values, owners)
        sent = []
        for owner, low, high in ranges:
            bits = max(0, int(np.log2(width / (high - low))))
            code = golomb_encode(values[low:high] - owner * width, bits)
            sent.append((rows["part"].iloc[0], owner, bits, high - low, code))
        return pd.DataFrame(sent, columns=["part", "owner", "bits", "n", "code"])
    return run


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """For each sender of one owner, a bit per fingerprint: another part sent it too."""
    sent = [golomb_decode(*x) for x in zip(rows["code"], rows["bits"], rows["n"])]
    _, where, times = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    shared = np.split(times[where] > 1, np.cumsum(rows["n"])[:-1])
    return pd.DataFrame({"part": rows["part"], "owner": rows["owner"],
                         "bitmap": [np.packbits(x).tobytes() for x in shared]})


def _suspects(owners: int):
    def run(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        values, times = np.unique(rows["fingerprint"].to_numpy(), return_counts=True)
        bitmaps = dict(zip(answers["owner"], answers["bitmap"]))
        shared = times > 1
        for owner, low, high in _ranges(values, owners)[0]:
            bits = np.unpackbits(np.frombuffer(bitmaps[owner], np.uint8), count=high - low)
            shared[low:high] |= bits.astype(bool)
        return pd.DataFrame({"fingerprint": values[shared]})
    return run


def shared_fingerprints(rows: DataFrame) -> DataFrame:
    """The distinct values of column ``fingerprint`` that occur in more than one row.

    ``rows`` also has a column ``spread``, which deals its rows evenly to the parts.
    """
    parts = max(shuffle_partitions(rows), rows.count() // ROWS_PER_PART)
    dealt = rows.select("fingerprint", F.pmod("spread", F.lit(parts)).alias("part"))
    codes = dealt.groupBy("part").applyInPandas(
        _send(parts), "part long, owner long, bits int, n int, code binary")
    answers = codes.groupBy("owner").applyInPandas(
        _answer, "part long, owner long, bitmap binary")
    return (dealt.groupBy("part").cogroup(answers.groupBy("part"))
            .applyInPandas(_suspects(parts), "fingerprint long").distinct())


def exact_copy_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Rows with the same text, byte for byte, form a group; the row with the largest doc_id
    stays. Only doc_id and text are read. A null text counts as empty. A row without
    doc_id counts in its group but stays only where no row of the group has an id; rows
    that repeat the doc_id that stays are all marked kept.
    """
    text = F.coalesce("text", F.lit(""))
    fingerprint = F.shiftrightunsigned(F.xxhash64(text), 64 - FINGERPRINT_BITS)
    rows = staged(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("sha"),
                              fingerprint.alias("fingerprint"),
                              F.xxhash64("doc_id", text, F.lit(1)).alias("spread")), "text-hashes")
    suspects = broadcast_if_small(staged(shared_fingerprints(rows), "shared-fingerprints"))
    groups = (docs.select("doc_id", text.alias("text"), fingerprint.alias("fingerprint"))
              .join(suspects, "fingerprint", "left_semi")
              .groupBy("text").agg(F.max("doc_id").alias("largest"), F.count("*").alias("n"))
              .where("n > 1").select(F.unhex(F.sha2("text", 256)).alias("sha"), "largest", "n"))
    keep = F.coalesce("largest", "doc_id")
    return (rows.join(staged(groups, "equal-texts"), "sha", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
                    F.coalesce(F.col("doc_id") == keep, keep.isNull()).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without all but one of each group of equal texts.

    The row with the largest doc_id stays, and one of several equal rows. Null and empty
    texts are equal.
    """
    def groups(rows: DataFrame) -> DataFrame:
        return exact_copy_groups(rows).select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return one_of_each(docs, groups, largest=True)
