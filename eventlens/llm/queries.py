"""Corpus preparation over a data folder: each job takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import exact_copies, language_model, mixing, near_copies, packing, repeated_lines, sharding
from eventlens.llm import text_fingerprints, token_alignment, toxicity
from eventlens.llm import vector_codes as codes
from eventlens.llm import personal_data as pii
from eventlens.llm import vector_links as vectors
from eventlens.tables import read_table

SHARDS = [f"shard-{k:03d}" for k in range(64)]


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_path() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one of 64 shards that it belongs to."""
    return sharding.with_shards(read_table(spark, data_dir, "documents"), SHARDS, ["doc_id"])


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of each other, and which one of each group stays."""
    return exact_copies.exact_copy_groups(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies by runs of four words, and the document that stays of each."""
    return near_copies.near_copy_groups(read_table(spark, data_dir, "documents"), words=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    return mixing.mix_sizes(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_path(),
                                 keep_ids=False)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of the documents repeat an earlier one, up to one edit."""
    return repeated_lines.repeated_lines(read_table(spark, data_dir, "documents"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal embeddings of one label: their links, groups, and the one that stays."""
    return vectors.vector_links(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, by its nearest labelled examples."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "labels"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of each document under a model of four fifths of them."""
    return language_model.language_scores(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the documents hold e-mail and IP addresses, card and phone numbers."""
    return pii.personal_data(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers face each other in every document."""
    return token_alignment.aligned_tokens(read_table(spark, data_dir, "documents"), tokenizer_path(),
                                          piece_model_path())


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fingerprint of every document, and how close it stays when the text is edited."""
    return text_fingerprints.document_fingerprints(read_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 codebook indices, with the error this makes."""
    return codes.vector_codes(read_table(spark, data_dir, "embeddings"))
