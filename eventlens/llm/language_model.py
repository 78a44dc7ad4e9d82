"""A hashed maximum-entropy language model that learns from and scores whole corpora.

A word's probability is that of its class in its context times its share of the class. The
most frequent words have a class each, the others share a few by hash. A softmax gives the
classes: its features are the word before, the two words before, and the word before the
last alone, each hashed to one of a fixed number of weight rows. Every training pass sums
observed and expected class counts of all features over all partitions, the two halves of
the gradient, and moves the weights until they agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.staging import staged
from eventlens.llm.words import mixed, word_hashes

COMMON_WORDS = 200_000  # looked up in memory; the others are joined with their counts
OWN_CLASSES, SHARED_CLASSES = 24, 8
CLASSES = OWN_CLASSES + SHARED_CLASSES
FEATURES, FEATURE_ROWS = 3, 4096
PASSES = 2
SMOOTHING = 20.0
TOKENS_AT_ONCE = 32_768
START, END = np.uint64(1), np.uint64(2)


@dataclass
class Model:
    """What a task needs to score: common words by hash, class words, and the weights."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray  # hashes of the words with a class of their own, sorted
    prior: np.ndarray  # log probability of each class
    weights: np.ndarray  # (FEATURES * FEATURE_ROWS, CLASSES)

    def classes(self, words: np.ndarray) -> np.ndarray:
        shared = OWN_CLASSES + (words % np.uint64(SHARED_CLASSES)).astype(np.int64)
        if not len(self.own):
            return shared
        at = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
        return np.where(self.own[at] == words, at, shared)

    def likelihoods(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For one row of features per token, a weight for every class and the weights' sum.

        A pass moves no logarithm by more than that of the number of tokens, and a token has
        FEATURES rows that move by a part each: single precision holds the exponentials.
        """
        total = self.weights[features[0]]
        for rows in features[1:]:
            total += self.weights[rows]
        total += self.prior
        np.exp(total, out=total)
        return total, total @ np.ones(CLASSES, np.float32)


def sequences(texts: pa.Array) -> Iterator[tuple]:
    """Tokens of several texts at a time: (lengths, tokens, features of each token)."""
    parts: list[np.ndarray] = []
    lengths: list[int] = []
    for k, text in enumerate(texts):
        words = word_hashes(text.as_py())
        parts.append(np.r_[START, START, words, END])
        lengths.append(len(words) + 1)
        if sum(lengths) >= TOKENS_AT_ONCE or k + 1 == len(texts):
            line = np.concatenate(parts)
            starts = np.cumsum([0, *(n + 2 for n in lengths[:-1])])
            token = np.ones(len(line), bool)
            token[starts] = token[starts + 1] = False
            at = np.flatnonzero(token)
            before, skipped = line[at - 1], line[at - 2]
            hashed = (before, skipped, mixed(skipped) + before)
            features = np.stack([(mixed(h, 7 + f) % np.uint64(FEATURE_ROWS)).astype(np.int64)
                                 + f * FEATURE_ROWS for f, h in enumerate(hashed)])
            yield np.array(lengths), line[at], features
            parts, lengths = [], []


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [np.r_[word_hashes(text.as_py()), END] for text in batch.column("text")]
        words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *tokens]),
                                  return_counts=True)
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _class_counts(model: Model, expected: bool):
    """Sum observed or expected class counts of each feature row over a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES * FEATURE_ROWS, CLASSES))
        by_class = np.zeros((FEATURES, CLASSES, FEATURE_ROWS))
        for batch in batches:
            for _, tokens, features in sequences(batch.column("text")):
                if not expected:
                    cells = features * CLASSES + model.classes(tokens)
                    total += np.bincount(cells.ravel(), minlength=total.size).reshape(total.shape)
                    continue
                likely, sums = model.likelihoods(features)
                likely = np.divide(likely.T, sums, dtype=np.float64, order="C")
                for f, rows in enumerate(features - FEATURE_ROWS * np.arange(FEATURES)[:, None]):
                    for k, share in enumerate(likely):
                        by_class[f, k] += np.bincount(rows, share, FEATURE_ROWS)
        total += by_class.transpose(0, 2, 1).reshape(total.shape)
        blocks = total.astype(np.float32).reshape(FEATURES * 16, -1)
        yield pa.record_batch(
            [pa.array(np.arange(len(blocks))),
             pa.array(np.full(len(blocks), TaskContext.get().partitionId() % 64)),
             pa.array([b.tobytes() for b in blocks])], ["block", "share", "sums"])
    return run


def _added(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.float32).astype(float) for x in rows["sums"])
    return pd.DataFrame({"block": rows["block"].iloc[:1], "share": [0],
                         "sums": [total.astype(np.float32).tobytes()]})


def _summed(texts: DataFrame, model: Model, expected: bool) -> np.ndarray:
    """The partitions' class counts, added up in two steps: a table of fixed size."""
    schema = "block long, share long, sums binary"
    parts = texts.mapInArrow(_class_counts(model, expected), schema)
    added = (parts.groupBy("block", "share").applyInPandas(_added, schema)
             .groupBy("block").applyInPandas(_added, schema))
    total = np.zeros((FEATURES * 16, FEATURE_ROWS // 16 * CLASSES))
    for row in added.collect():
        total[row["block"]] = np.frombuffer(row["sums"], np.float32)
    return total.reshape(-1, CLASSES)


def train(texts: DataFrame, counts: DataFrame) -> Model:
    """Learn from the column text of ``texts``, whose words ``counts`` (word, n) holds."""
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    hashes = common["word"].to_numpy(np.int64).view(np.uint64)
    n = common["n"].to_numpy(float)
    own = np.sort(hashes[:OWN_CLASSES])
    order = np.argsort(hashes)
    model = Model(hashes[order], n[order], own, np.zeros(CLASSES),
                  np.zeros((FEATURES * FEATURE_ROWS, CLASSES), np.float32))
    shared = F.when(~F.col("word").isin(*own.view(np.int64).tolist()),
                    F.col("word").bitwiseAND(SHARED_CLASSES - 1))
    mass = np.full(CLASSES, 0.5)
    mass[model.classes(hashes[:OWN_CLASSES])] += n[:OWN_CLASSES]
    for k, weight in counts.groupBy(shared).agg(F.sum(F.col("n") + 0.5)).collect():
        if k is not None:
            mass[OWN_CLASSES + k] += weight
    model.prior = np.log(mass / mass.sum()).astype(np.float32)
    observed = _summed(texts, model, expected=False)
    expected = observed.sum(axis=1, keepdims=True) * np.exp(model.prior)
    for step in range(PASSES):
        if step:
            expected = _summed(texts, model, expected=True)
        doubt = SMOOTHING * np.exp(model.prior)
        move = np.log((observed + doubt) / (expected + doubt)) / FEATURES
        model.weights = (model.weights + move).astype(np.float32)
    return model


def _scored(model: Model, tokens_learnt: int, distinct: int):
    scale = np.log10(tokens_learnt + 0.5 * (distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes, known, base, gain, rare = [], [], [], [], []
            for lengths, tokens, features in sequences(batch.column("text")):
                at = np.minimum(np.searchsorted(model.words, tokens), max(0, len(model.words) - 1))
                common = model.words[at] == tokens if len(model.words) else np.zeros(len(at), bool)
                own = np.where(common, np.log10(model.counts[at] + 0.5) - scale if len(model.words)
                               else 0.0, 0.0)
                kind = model.classes(tokens)
                likely, sums = model.likelihoods(features)
                better = np.log(likely[np.arange(len(kind)), kind] / sums) - model.prior[kind]
                first = np.cumsum(lengths) - lengths
                sizes.append(lengths)
                known.append(np.add.reduceat(common.astype(np.int64), first))
                base.append(np.add.reduceat(own, first))
                gain.append(np.add.reduceat(better.astype(float), first) / np.log(10))
                rare += [w[~c].view(np.int64) for w, c in
                         zip(np.split(tokens, first[1:]), np.split(common, first[1:]))]
            count = batch.num_rows
            columns = [np.concatenate([np.zeros(0, kind), *x]) for x, kind in
                       ((sizes, np.int64), (known, np.int64), (base, float), (gain, float))]
            yield pa.record_batch(
                [pa.array(np.arange(rows, rows + count)), batch.column("doc_id"),
                 *map(pa.array, columns), pa.array(rare, pa.list_(pa.int64()))],
                ["row", "doc_id", "n_tokens", "known", "base", "gain", "rare"])
            rows += count
    return run


def held_out(doc_id: str) -> Column:
    """A fifth of the documents, chosen by a checksum, from which the model never learns."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def language_scores(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    base_score is the text's log10 probability by smoothed word frequencies alone, score the
    one of the model. The end of a text counts as a token. Only doc_id and text are read.
    Null and empty texts are their end alone. Rows without doc_id teach, and repeated rows
    teach and are scored one by one.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    taught = texts.where(~held_out("doc_id")).select("text")
    counts = staged(taught.mapInArrow(_count_words, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    learnt, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = train(taught, counts)
    scored = staged(texts.mapInArrow(
        _scored(model, learnt, distinct), "row long, doc_id long, n_tokens long, known long, "
        "base double, gain double, rare array<long>"), "text-scores")
    n = F.coalesce("n", F.lit(0))
    scale = float(np.log10(learnt + 0.5 * (distinct + 1)))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(n + 0.5) - scale).alias("rare_base"),
                                F.sum((n > 0).cast("long")).alias("rare_known")))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens",
                    (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(learnt).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (base + F.col("gain")).alias("score")))
