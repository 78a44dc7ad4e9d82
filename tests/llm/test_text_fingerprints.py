"""Fingerprints of made-up texts: edited forms, likeness, and the search by radius."""

import hashlib
import random

from eventlens.llm import text_fingerprints

WORDS = [a + b + c for a in "bdfglmnp" for b in "aeiou" for c in ("rk", "st", "ll", "nd")]


def made_up_docs(rng, n):
    texts = [" ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(rng.choice([2, 60, 300])))
             for _ in range(n)]
    texts[7] = texts[8] = texts[3]
    texts[9:14] = ["", None, " \n", "é" * 5000, texts[3] + " end"]
    return [(3 * k + 100, text, "x", 5) for k, text in enumerate(texts)]


def test_fingerprints_of_documents_and_their_edited_forms(spark):
    docs = made_up_docs(random.Random(1), 90)
    table = spark.createDataFrame(docs, "doc_id long, text string, hash string, n int").repartition(5)
    rows = {r["doc_id"]: r for r in text_fingerprints.document_fingerprints(table, every=2).collect()}
    order = sorted(docs, reverse=True)
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows.values()}
    likeness = []
    assert len({(text or "", prints[k]) for k, text, *_ in docs}) == len({text or "" for _, text, *_ in docs})
    for k, (doc_id, text, *_) in enumerate(order):
        text, following = text or "", order[(k + 1) % len(order)][1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        row = rows.pop(doc_id)
        assert (row["n_chars"], row["edited_sha256"]) == (
            len(text), hashlib.sha256(edited.encode()).hexdigest())
        if edited == text:
            assert row["near_edited"] == 1
        if len(text) > 200 and " " in text:
            likeness.append((row["near_edited"], row["near_next"]))
        near = sum((prints[doc_id] ^ p).bit_count() <= 3 for p in prints.values()) - 1
        assert row["n_within"] == (near if doc_id % 2 == 0 else None)
    assert not rows and len(likeness) > 40
    assert sum(a for a, _ in likeness) > 0.55 * len(likeness)
    assert sum(b for _, b in likeness) < 0.2 * len(likeness)
    assert sum(a > b for a, b in likeness) >= 0.97 * len(likeness)


def test_radius_search_equals_all_pairs(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(128) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(128), n)) for p in prints for n in (0, 1, 3, 4, 7)]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    rows = [((signed(p >> 64), signed(p & 2**64 - 1)), 1) for p in prints]
    table = spark.createDataFrame(rows, "print struct<high: long, low: long>, copies long")
    table = table.groupBy("print").sum("copies").withColumnRenamed("sum(copies)", "copies")
    for radius in (1, 3, 7):
        got = {tuple(r["print"]): r["n"] for r in
               text_fingerprints.count_within(table, table, radius).collect()}
        for p in set(prints):
            assert got[signed(p >> 64), signed(p & 2**64 - 1)] == sum(
                (p ^ q).bit_count() <= radius for q in prints)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "d e f"), (None, None)],
                                  "doc_id long, text string")
    rows = text_fingerprints.document_fingerprints(table).collect()
    assert sorted((str(r["doc_id"]), r["n_chars"]) for r in rows) == [
        ("1", 5), ("1", 5), ("None", 0), ("None", 5)]
    assert text_fingerprints.document_fingerprints(table.limit(0)).count() == 0
    only = text_fingerprints.document_fingerprints(table.limit(1)).first()
    assert only["near_next"] == 1 and only["edited_sha256"] == hashlib.sha256(b"a b a").hexdigest()
