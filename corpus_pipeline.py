"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept and decides on that alone: toxic documents
go, then all but one of each group of exact and of near copies; what is left is mixed to
the sources' target weights, and packed into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import exact_copies, mixing, near_copies, packing, toxicity
from eventlens.llm.queries import tokenizer_path
from eventlens.llm.staging import staged
from eventlens.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic, by the labels of the data folder."""
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest doc_id."""
    return exact_copies.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest doc_id."""
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token pieces of all documents and their places in training sequences."""
    return packing.packed_pieces(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the table documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
