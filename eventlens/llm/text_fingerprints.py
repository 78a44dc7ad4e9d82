"""Short fingerprints of whole texts that stay close when a text is edited (SimHash).

Each distinct word of a text votes on 128 signed bits with the bits of its hash, and rare
words vote with more weight. Texts that share most of their words agree in most bits.
Fingerprints within a small Hamming radius are found by equal blocks: one table per block,
with that block in front. Everything here is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.staging import broadcast_if_small, staged

BITS = 128
RADIUS = 3
BUCKETS = 65_536  # word counts are kept per bucket of hashes, so their table never grows
NO_ID = -2**63  # stands for a missing doc_id; comes last in descending order
WORDS = ["high", "low"]
_LANES = 0x0000000100000001  # two counters of 32 bits in one long


def term_hashes(text: Column) -> Column:
    """Hashes of the text's distinct words in lower case; a text without words has one too."""
    return F.array_distinct(F.transform(F.split(F.lower(text), "[ \\t-\\r]+"),
                                        lambda word: F.xxhash64(word)))


def term_weights(texts: DataFrame) -> DataFrame:
    """(bucket, weight) for all BUCKETS buckets: the rarer its words in ``texts``, the more."""
    counts = (texts.select(F.explode(term_hashes(F.col("text"))).alias("term"))
              .groupBy(F.pmod("term", F.lit(BUCKETS)).alias("bucket")).agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 1
    return staged(
        texts.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket")
        .join(counts, "bucket", "left")
        .select("bucket", F.greatest(F.lit(1), F.floor(F.log2(F.lit(total) / F.coalesce("n", F.lit(1)))))
                .cast("long").alias("weight")), "term-weights")


def _majority(sums: list[Column], total: Column) -> Column:
    """The 64 bits whose counters, two in each of the 32 ``sums``, exceed half the total."""
    def bit(votes: Column, place: int) -> Column:
        return F.when(2 * votes > total, F.shiftleft(F.lit(1).cast("long"), place)).otherwise(F.lit(0))
    bits = [bit(s.bitwiseAND(F.lit(2**32 - 1)), i) for i, s in enumerate(sums)]
    bits += [bit(F.shiftrightunsigned(s, 32), i + 32) for i, s in enumerate(sums)]
    return reduce(Column.bitwiseOR, bits)


def fingerprints(texts: DataFrame, keys: list[str], weights: DataFrame) -> DataFrame:
    """``keys`` and the fingerprint's halves, high and low, per key of ``texts``.

    Rows with equal keys must have equal texts. A counter holds texts of up to 100 million
    distinct words.
    """
    terms = (texts.select(*keys, F.explode(term_hashes(F.col("text"))).alias("high"))
             .withColumn("low", F.xxhash64("high"))
             .withColumn("bucket", F.pmod("high", F.lit(BUCKETS)))
             .join(F.broadcast(weights), "bucket"))
    votes = [F.sum(F.shiftrightunsigned(word, i).bitwiseAND(F.lit(_LANES)) * F.col("weight"))
             .alias(f"{word}{i}") for word in WORDS for i in range(32)]
    voted = terms.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)
    return voted.select(*keys, *[_majority([F.col(f"{word}{i}") for i in range(32)], F.col("total"))
                                 .alias(word) for word in WORDS])


def distance(a: str, b: str) -> Column:
    """Differing bits of two fingerprints, given as structs of high and low."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}")))
                                   for w in WORDS])


def likeness(a: str, b: str) -> Column:
    """The cosine of two texts' weighted words as their fingerprints tell it, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(3.141592653589793 / BITS)))


def _block_tables(prints: DataFrame, radius: int) -> DataFrame:
    """One row per fingerprint and table: the table's number and its leading block."""
    per_word = 1
    while 2 * per_word <= radius:
        per_word *= 2
    width = 64 // per_word
    blocks = [F.shiftrightunsigned(F.col(f"print.{word}"), width * k).bitwiseAND(F.lit(2**width - 1 if width < 64 else -1))
              for word in WORDS for k in range(per_word)]
    return (prints.withColumn("blocks", F.array(*blocks))
            .select("*", F.posexplode("blocks").alias("table", "block")))


def count_within(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(print, n): per fingerprint of ``queries``, the rows of ``prints`` within ``radius`` bits.

    Both have the column print, ``prints`` also its number of rows, ``copies``. There are
    more blocks than differing bits, so any such pair agrees in a block; it counts in the
    first table where it does.
    """
    asked = broadcast_if_small(staged(
        _block_tables(queries.select("print").distinct(), radius)
        .select(F.col("print").alias("query"), F.col("blocks").alias("asked"), "table", "block"),
        "asked-fingerprints"))
    met = _block_tables(prints, radius).join(asked, ["table", "block"])
    agree = F.zip_with("asked", "blocks", lambda a, b: a == b)
    return (met.where((distance("query", "print") <= radius)
                      & (F.array_position(agree, F.lit(True)) == F.col("table") + 1))
            .groupBy(F.col("query").alias("print")).agg(F.sum("copies").alias("n")))


def documents_in_order(docs: DataFrame) -> DataFrame:
    """Per distinct document: id, hash, n_chars, copies, and next_id and next_hash.

    The next document is the one with the next smaller doc_id, after the last one the
    first. The order is cut into ranges; a table with one row per range links them.
    """
    order = [F.desc("id"), F.asc("hash")]
    heads = (docs.groupBy("id", "hash").agg(F.max(F.char_length("text")).cast("long").alias("n_chars"),
                                            F.count("*").alias("copies")))
    heads = staged(heads.repartitionByRange(*order).withColumn("range", F.spark_partition_id()),
                   "documents-in-order")
    this = F.struct("id", "hash")
    firsts = heads.groupBy("range").agg(F.min_by(this, F.struct(F.bitwise_not("id"), "hash")).alias("first"))
    ranges = Window.orderBy("range")
    after = firsts.select("range", F.coalesce(
        F.lead("first").over(ranges),
        F.first("first").over(ranges.rowsBetween(Window.unboundedPreceding, 0))).alias("after"))
    following = F.coalesce(F.lead(this).over(Window.partitionBy("range").orderBy(*order)), "after")
    return staged(heads.join(F.broadcast(after), "range").withColumn("next", following)
                  .select("id", "hash", "n_chars", "copies", F.col("next.id").alias("next_id"),
                          F.col("next.hash").alias("next_hash")), "next-documents")


def edited_texts(docs: DataFrame, order: DataFrame) -> DataFrame:
    """id, hash, text and edited: each text with its last third replaced by the next one's start."""
    third = F.floor(F.col("n_chars") / 3).cast("int")
    wanted = order.select(F.col("next_id").alias("id"), F.col("next_hash").alias("hash"),
                          F.struct("id", "hash").alias("by"), third.alias("third"))
    starts = (docs.join(wanted, ["id", "hash"]).select("by.*", F.left("text", "third").alias("start"))
              .groupBy("id", "hash").agg(F.max("start").alias("start")))
    size = F.char_length("text")
    kept = F.left("text", (size - F.floor(size / 3)).cast("int"))
    return docs.join(starts, ["id", "hash"]).select("id", "hash", "text", F.concat(kept, "start").alias("edited"))


def document_fingerprints(docs: DataFrame, radius: int = RADIUS, every: int = 100) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, and how alike they are.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (32 hex digits),
    near_edited and near_next, the likeness to the edited text and to the next document, and
    n_within: for documents whose id is divisible by ``every``, how many other documents
    have a fingerprint within ``radius`` bits; else null. Only doc_id and text are read.

    A null text counts as empty; texts without words share one fingerprint. Equal rows
    count once in the order of documents and each get a result. Rows without doc_id come
    last in that order; a single document is its own next one.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"),
                       F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    order, weights = documents_in_order(docs), term_weights(docs)
    both = edited_texts(docs, order).select("id", "hash", F.explode(F.array(
        F.struct(F.lit("").alias("sha"), "text"),
        F.struct(F.sha2("edited", 256).alias("sha"), F.col("edited").alias("text")))).alias("form"))
    prints = staged(fingerprints(both.select("id", "hash", "form.*"), ["id", "hash", "sha"], weights),
                    "text-fingerprints")
    print_ = F.struct(*WORDS)
    own = prints.where("sha = ''").select("id", "hash", print_.alias("print"))
    edited = prints.where("sha <> ''").select("id", "hash", "sha", print_.alias("edited"))
    following = own.select(F.col("id").alias("next_id"), F.col("hash").alias("next_hash"),
                           F.col("print").alias("next"))
    rows = staged(order.join(own, ["id", "hash"]).join(edited, ["id", "hash"])
                  .join(following, ["next_id", "next_hash"]), "fingerprints-of-documents")
    asked = (F.col("id") != NO_ID) & (F.pmod("id", F.lit(every)) == 0)
    within = count_within(rows.where(asked), rows.groupBy("print").agg(F.sum("copies").alias("copies")),
                          radius).select(F.col("print").alias("found"), "n")
    text = lambda p: F.lower(F.concat(*[F.lpad(F.hex(F.col(f"{p}.{w}")), 16, "0") for w in WORDS]))
    return (rows.join(broadcast_if_small(staged(within, "fingerprints-within")),
                      asked & (F.col("print") == F.col("found")), "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_chars",
                    F.col("sha").alias("edited_sha256"), text("print").alias("fingerprint"),
                    text("edited").alias("edited_fingerprint"),
                    likeness("print", "edited").alias("near_edited"),
                    likeness("print", "next").alias("near_next"), (F.col("n") - 1).alias("n_within")))
