"""Toxicity of texts by their nearest labelled examples.

A text is a TF-IDF vector over the terms that tell the labels apart: words and the first
letters of words. Its nearest examples by cosine vote, the nearer the more, and a logistic
curve fitted on the examples themselves turns the vote into a probability. The examples lie
in an inverted index; a search adds up the entries of its terms and is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.staging import broadcast_if_small, limit_batches, shuffle_partitions, staged, text_key

EXAMPLES = 20_000  # labelled documents that the scores rest on, at most
LEAST_EVIDENCE = 15.0  # log-likelihood ratio that a term needs; by chance 1 in 9,000 has it
CALIBRATION = 3_000  # examples that the logistic curve is fitted on, at most
NEIGHBOURS = 15
COMMON_TERMS = 128  # whose weights are kept for every example, zeros included
STEM_LETTERS = 5
CACHED_WORDS = 400_000
SEARCHES_PER_TASK = 20_000


def terms_of(word: bytes) -> list[str]:
    """The terms of a white-space-separated word: its letters in lower case, and their stem."""
    letters = "".join(filter(str.isalpha, word.decode("utf-8", "replace").lower()))
    return [letters, letters[:STEM_LETTERS] + "*"] if letters else []


class TermCounter(dict):
    """Counts the chosen terms of a text; remembers the terms of words seen before."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.place = {term: k + 1 for k, term in enumerate(terms)}
        self.base = len(terms) + 1

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        code = 0
        for term in terms_of(word):
            code = code * self.base + self.place.get(term, 0)
        self[word] = code
        return code

    def count(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        words = (text or b"").split()
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        found = np.concatenate(np.divmod(codes[codes > 0], self.base))
        return np.unique(found[found > 0] - 1, return_counts=True)


class ExampleIndex:
    """Distinct example vectors with the number of examples and of toxic ones for each."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray,
                 ids: np.ndarray, idf: np.ndarray):
        self.idf = idf
        rows: dict[bytes, list] = {}
        for (terms, counts), label, doc_id in zip(vectors, toxic, ids):
            terms, weights = self.weigh(terms, counts)
            key = terms.tobytes() + weights.tobytes()
            row = rows.setdefault(key, [terms, weights, 0, 0, doc_id])
            row[2:] = row[2] + 1, row[3] + label, min(row[4], doc_id)
        # On ties the earlier example is nearer: by rarest term, then by doc_id.
        kept = sorted(rows.values(), key=lambda r: (r[0][np.argmax(r[1])] if len(r[0]) else -1, r[4]))
        empty = [r for r in kept if not len(r[0])]
        kept = kept[len(empty):]
        self.n = np.array([r[2] for r in kept], float)
        self.toxic = np.array([r[3] for r in kept], float)
        self.ids = np.array([r[4] for r in kept], np.int64)
        self.share = toxic.mean() if len(toxic) else 0.0
        self.empty_n, self.empty_toxic = (float(empty[0][2]), float(empty[0][3])) if empty else (0.0, 0.0)
        row = np.repeat(np.arange(len(kept)), [len(r[0]) for r in kept])
        term = np.concatenate([np.zeros(0, np.int64), *(r[0] for r in kept)])
        weight = np.concatenate([np.zeros(0), *(r[1] for r in kept)])
        order = np.lexsort((row, term))
        self.row, self.weight = row[order], weight[order]
        self.start = np.searchsorted(term[order], np.arange(len(idf) + 1)).tolist()
        self.common = {}
        for k in np.argsort(-np.diff(self.start), kind="stable")[:COMMON_TERMS].tolist():
            entries = slice(self.start[k], self.start[k + 1])
            self.common[k] = np.zeros(len(kept))
            self.common[k][self.row[entries]] = self.weight[entries]
        self.slope, self.offset = 1.0, 0.0
        self.seen: dict[bytes, tuple] = {}

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / (np.linalg.norm(weights) or 1.0)

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest distinct examples and their cosines; on ties the earlier ones."""
        found = np.zeros(len(self.n))
        for term, weight in zip(terms.tolist(), weights.tolist()):
            if term in self.common:
                found += np.multiply(self.common[term], weight)
            else:  # an example has a term once, so no row repeats
                entries = slice(self.start[term], self.start[term + 1])
                found[self.row[entries]] += self.weight[entries] * weight
        least = np.partition(found, -NEIGHBOURS)[-NEIGHBOURS] if len(found) > NEIGHBOURS else 0.0
        rows = np.flatnonzero(found >= least - 1e-9 if least > 1e-9 else found)
        scores = found[rows]
        best = np.lexsort((rows, -scores.round(12)))[:NEIGHBOURS]
        return rows[best], scores[best]

    def vote(self, terms: np.ndarray, counts: np.ndarray, own: int | None = None) -> tuple:
        """Log odds of the neighbours' vote, the nearest example and its cosine.

        ``own`` is the label of an example that asks about itself; it doesn't vote.
        """
        terms, weights = self.weigh(terms, counts)
        rows, cosines = self.nearest(terms, weights) if len(terms) else (np.zeros(0, int), np.zeros(0))
        n, toxic, near = self.n[rows].copy(), self.toxic[rows].copy(), cosines**4
        if not len(rows):
            n, toxic, near = np.array([self.empty_n]), np.array([self.empty_toxic]), np.ones(1)
        if own is not None and len(n):
            n[0], toxic[0] = n[0] - 1, toxic[0] - own
        # Many equal examples are one voice with a little more weight, not many voices.
        voice = near * np.log1p(np.maximum(n, 0))
        yes = voice @ (toxic / np.maximum(n, 1)) + 0.1 * self.share
        odds = np.log(yes + 1e-3) - np.log(max(voice.sum() + 0.1 - yes, 0) + 1e-3)
        return odds, int(self.ids[rows[0]]) if len(rows) else None, float(cosines[0]) if len(rows) else 0.0

    def calibrate(self, odds: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve from log odds to labels by Newton's method."""
        x = np.stack([odds, np.ones(len(odds))], axis=1)
        at = np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ at))
            slope = x.T @ (toxic - p) - 1e-2 * at
            at = at + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
        self.slope, self.offset = max(at[0], 1e-3), at[1]

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple:
        """(score, nearest example, cosine) of a text with these terms."""
        key = terms.tobytes() + counts.tobytes()
        if key not in self.seen:
            if len(self.seen) >= CACHED_WORDS:
                self.seen.clear()
            odds, example, cosine = self.vote(terms, counts)
            self.seen[key] = float(1 / (1 + np.exp(-self.slope * odds - self.offset))), example, cosine
        return self.seen[key]


def _evidence(n: Column, toxic: Column, all_n: int, all_toxic: int) -> Column:
    """Log-likelihood ratio of a term's share of toxic documents against the others'."""
    def part(count: Column, of: Column, total: int) -> Column:
        return F.when(count > 0, count * F.log(count * all_n / (of * F.lit(float(total))))).otherwise(0.0)
    clean, rest = all_n - all_toxic, F.lit(all_n) - n
    return 2 * (part(toxic, n, all_toxic) + part(n - toxic, n, clean)
                + part(all_toxic - toxic, rest, all_toxic) + part(clean - n + toxic, rest, clean))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a partition have each term, and the sum of their toxic shares."""
    n, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("toxic")):
            terms = {t for word in set(text.as_py().split()) for t in terms_of(word)}
            n.update(terms)
            if share := label.as_py():
                for term in terms:
                    toxic[term] += share
    yield pa.record_batch([pa.array(list(n), pa.string()), pa.array(list(n.values()), pa.int64()),
                           pa.array([toxic[t] for t in n], pa.float64())], ["term", "n", "toxic"])


def _vectors(terms: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(terms)
        for batch in batches:
            found = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_key"),
                 pa.array([t for t, _ in found], pa.list_(pa.int64())),
                 pa.array([c for _, c in found], pa.list_(pa.int64()))],
                ["doc_id", "text_key", "terms", "counts"])
    return run


def _frequencies(terms: int):
    """In how many of a partition's documents each chosen term occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(zero_copy_only=False)
                                 .astype(np.int64), minlength=terms)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["term", "n"])
    return run


def fold(doc_id: str) -> Column:
    """One of five parts of the corpus that a document belongs to; 0 is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5, F.lit(1))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score, predicted, nearest_doc_id and cosine.

    score, from 0 to 1, is higher the likelier a toxic label is; predicted is 1 from 0.5
    up. The nearest example and its cosine are the evidence, null and 0 for a text without
    telling terms. Only the text is scored; ``labels`` (doc_id, toxic) teach through the
    documents of the folds 1 to 4, of which at most about EXAMPLES, chosen by a hash of
    doc_id, are examples. A term tells the labels apart by the distinct texts that have it,
    so copies of an example add nothing, and every telling term counts. Term frequencies
    are those of all documents.

    Null and empty texts get the score of texts without telling terms; so does every text
    if there is no labelled one. Labels that are null or have no document are ignored, and
    repeated rows are scored alike.
    """
    return _scores(docs, labels).drop("text_key")


def _scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    limit_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                        text_key(F.col("text")).alias("text_key"))
    taught = (labels.where("toxic is not null").where(fold("doc_id") != 0)
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, EXAMPLES / max(1, taught.count()))
    chosen = staged(taught.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000),
                    "example-labels")
    examples = staged(texts.where("text is not null").join(F.broadcast(chosen), "doc_id"), "examples")
    distinct = staged(examples.groupBy("text").agg(F.avg("toxic").alias("toxic")), "distinct-examples")
    all_n, all_toxic = distinct.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    telling = (distinct.mapInArrow(_term_counts, "term string, n long, toxic double")
               .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
               .withColumn("evidence", _evidence(F.col("n"), F.col("toxic"), all_n, all_toxic))
               .where(F.col("evidence") >= LEAST_EVIDENCE))
    terms = sorted(row["term"] for row in telling.select("term").collect())
    vectors = staged(texts.mapInArrow(
        _vectors(terms), "doc_id long, text_key binary, terms array<long>, counts array<long>"), "term-vectors")
    seen = dict(vectors.select("terms").mapInArrow(_frequencies(len(terms)), "term long, n long")
                .groupBy("term").agg(F.sum("n")).collect())
    frequency = np.array([seen.get(k, 0) for k in range(len(terms))], float)
    rows = vectors.count()
    idf = np.log((1 + rows) / (1 + frequency)) + 1

    known = vectors.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    asked = list(zip((np.asarray(t, np.int64) for t in known["terms"]),
                     (np.asarray(c, np.int64) for c in known["counts"])))
    toxic = known["toxic"].to_numpy(float)
    index = ExampleIndex(asked, toxic, known["doc_id"].to_numpy(np.int64), idf)
    if len(asked):
        some = np.unique(np.linspace(0, len(asked) - 1, CALIBRATION).astype(int))
        index.calibrate(np.array([index.vote(*asked[k], own=toxic[k])[0] for k in some]), toxic[some])
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shared.value.score(np.array(t.as_py(), np.int64), np.array(c.as_py(), np.int64))
                    for t, c in zip(batch.column("terms"), batch.column("counts"))]
            score, example, cosine = zip(*rows) if rows else ([], [], [])
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(score, pa.float64()),
                 pa.array(example, pa.int64()), pa.array(cosine, pa.float64())],
                ["doc_id", "text_key", "score", "nearest_doc_id", "cosine"])

    # The vectors are small files that few tasks would read, but each row takes a search.
    spread = vectors.repartition(max(shuffle_partitions(docs), rows // SEARCHES_PER_TASK))
    return (spread.mapInArrow(scored, "doc_id long, text_key binary, score double, "
                              "nearest_doc_id long, cosine double")
            .select("doc_id", "text_key", (fold("doc_id") == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest_doc_id", "cosine"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose texts aren't predicted to be toxic.

    Rows go by their texts, so those without doc_id or with a repeated one are judged alike.
    """
    toxic = staged(_scores(docs, labels).where("predicted = 1").select("text_key").distinct(), "toxic-texts")
    return docs.join(broadcast_if_small(toxic), text_key(docs["text"]) == toxic["text_key"], "left_anti")
