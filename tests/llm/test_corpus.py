"""Corpus preparation on small made-up rows, against plain Python versions."""

import os
import random

import numpy as np
import pytest

from eventlens.llm import exact_copies, language_model, mixing, near_copies, packing
from eventlens.llm import personal_data, repeated_lines, sharding, toxicity, vector_links
from eventlens.llm.span_tagger import SpanTagger

WORDS = [a + b for a in "bdfglmnprst" for b in ("ao", "ei", "ou", "ar", "en", "il")]
DOCS = "doc_id long, text string, source string, id string, n int, size int, shard string"


def made_up_text(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents with copies, ties, nulls, repeated rows and clashing column names."""
    rng = random.Random(4)
    texts = [made_up_text(rng, rng.choice([1, 3, 40, 90])) for _ in range(30)]
    texts += texts[:5] + [texts[2] + " more", None, "", " \n\t", "é" * 3000, made_up_text(rng, 9000)]
    rows = [(k, t, rng.choice(["a", "b", None]), "x", 1, 2, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] + [(None, texts[0], "a", None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2) for k in range(20)] + [(3, None), (999, 1)],
                                 "doc_id long, toxic int")


def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


ROW_BY_ROW = {
    "shards": lambda d, _: sharding.with_shards(d, ["a", "b", "c"], ["doc_id"], slots=101),
    "exact copies": lambda d, _: exact_copies.exact_copy_groups(d),
    "near copies": lambda d, _: near_copies.near_copy_groups(d),
    "mix": lambda d, _: mixing.mix_sizes(d),
    "language": lambda d, _: language_model.language_scores(d),
    "personal data": lambda d, _: personal_data.personal_data(d),
    "toxicity": toxicity.toxicity_scores,
}


@pytest.mark.parametrize("name", ROW_BY_ROW)
def test_every_row_has_a_result_and_an_empty_table_none(odd_docs, labels, name):
    rows = ROW_BY_ROW[name](odd_docs, labels).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(r["doc_id"]) for r in odd_docs.collect())
    assert ROW_BY_ROW[name](odd_docs.limit(0), labels).count() == 0


def test_packing_is_a_round_trip(odd_docs):
    path = tokenizer()
    pieces = packing.packed_pieces(odd_docs.dropDuplicates(["doc_id"]), path).collect()
    for row in odd_docs.dropDuplicates(["doc_id"]).collect():
        own = sorted((p for p in pieces if p["doc_id"] == row["doc_id"]), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4")
        want = packing.Tokenizer.from_file(path).encode(row["text"] or "", add_special_tokens=False).ids
        assert ids.tolist() == want + [packing.END_ID]
    assert packing.packed_pieces(odd_docs.limit(0), path).count() == 0


def test_token_chunks_equal_whole_texts():
    path = tokenizer()
    tokens, whole = packing.TokenBytes(path), packing.Tokenizer.from_file(path)
    for text in ("a  b", " a\n b ", "a \n\n b\tc", "it's 12 o'clock  ", " a  b", "x <|endoftext|> y", " "):
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == whole.encode(
            text, add_special_tokens=False).ids


def test_fingerprint_code_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 2**40, 5000))
    for bits in (20, 27, 30):
        code = exact_copies.golomb_encode(values, bits)
        assert np.array_equal(exact_copies.golomb_decode(code, bits, len(values)), values)


def test_a_shard_that_leaves_moves_little_else():
    shards = [f"s{k}" for k in range(10)]
    before, after = sharding.lookup_table(shards, 10007), sharding.lookup_table(shards[:-1], 10007)
    assert np.ptp(np.bincount(before)) <= 1
    assert np.mean(before[before < 9] != after[before < 9]) < 0.1


def test_lines_one_edit_apart(spark):
    line = "the quick brown fox jumps over"
    docs = [(1, line + "\nshort"), (2, line), (3, line[1:] + "\nan unrelated line of words"),
            (4, line.replace("q", "Q")), (5, "x" + line.replace("q", "Q")), (6, None), (7, "")]
    rows = repeated_lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line_no"]): r["earlier_doc_id"] for r in rows} == {
        (1, 0): None, (1, 1): None, (2, 0): 1, (3, 0): 1, (3, 1): None, (4, 0): 1, (5, 0): 4}


def test_short_lines_equal_brute_force(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcdé ", k=rng.choice([0, 1, 2, 3, 5, 6, 9, 19]))) for _ in range(240)]
    lines += [lines[k][:-1] + "x" for k in range(0, 240, 6)]
    docs = [(k, "\n".join(lines[7 * k:7 * k + 7])) for k in range(40)]

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[k + (len(a) == len(b)):] == b[k + 1:] and len(b) - len(a) < 2

    first, want = {}, {}
    for k, line in enumerate(lines):
        if line.strip():
            known = line in first
            near = [at for other, at in first.items() if other != line and one_edit(other, line)
                    and at < first.get(line, k)]
            first.setdefault(line, k)
            earlier = min(near, default=first[line] if known else None)
            want[divmod(k, 7)] = None if earlier is None else divmod(earlier, 7)
    data = spark.createDataFrame(docs, "doc_id long, text string")
    got = {(r["doc_id"], r["line_no"]): None if r["kept"] else (r["earlier_doc_id"], r["earlier_line_no"])
           for r in repeated_lines.repeated_lines(data).collect()}
    assert got == want


def test_toxic_words_count_beside_a_much_copied_example(spark):
    """Made-up texts: one long clean one has as many copies as there are other documents."""
    rng = random.Random(8)
    bad = [f"bad{a}" for a in "abcdefghijkl"]
    toxic = [k % 6 == 0 for k in range(600)]
    texts = [" ".join([made_up_text(rng, 12), *(rng.sample(bad, 2) if t else [])]) for t in toxic]
    copied = " ".join(a + b for a in WORDS[:30] for b in WORDS[30:60])
    docs = [*enumerate(texts), *((k, copied) for k in range(600, 1200))]
    rows = toxicity.toxicity_scores(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(k, int(k < 600 and toxic[k])) for k in range(1200)],
                              "doc_id long, toxic int")).where("held_out").collect()
    right = [r["predicted"] == (r["doc_id"] < 600 and toxic[r["doc_id"]]) for r in rows]
    assert len(rows) > 150 and sum(right) >= 0.97 * len(rows)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 32))
    x = np.repeat(centres, 10, axis=0) + rng.normal(size=(400, 32)) * 0.27
    x[5] = x[4]
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(x)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 32, 1), (903, [float("nan")] * 32, 1),
           (904, x[0].tolist(), None), (905, [None, 1.0], 1)]
    got = vector_links.vector_links(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    want, found = near.sum() - 400, sum(r["n_links"] for r in got)
    assert 0.97 * want <= found <= want and want > 100
    assert all(r["n_links"] == 0 and r["kept"] for r in got if r["vec_id"] >= 900)


@pytest.mark.parametrize("vectors", [50_000, 100_000_000])
def test_pairs_at_the_threshold_share_a_bucket_at_any_size(vectors):
    rng = np.random.default_rng(7)
    a, noise = rng.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise -= (noise * a).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    hashes, labels = vector_links.hashes_per_bucket(vectors, 64), np.zeros(2000, int)
    keys_a, keys_b = (vector_links.bucket_keys(x, labels, hashes) for x in (a, b))
    met = [bool(set(x) & set(y)) for x, y in zip(keys_a.tolist(), keys_b.tolist())]
    strangers = [bool(set(x) & set(y)) for x, y in zip(keys_a.tolist(), keys_b[1:].tolist())]
    assert np.mean(met) >= 0.97 and np.mean(strangers) < 0.01


def test_tagger_gradient_matches_differences():
    rng, tagger = np.random.default_rng(0), SpanTagger(1)
    x, tags = rng.integers(0, 90, (3, 7)), rng.integers(0, 3, (3, 7))
    _, grad = tagger.gradient(x, tags)
    for name in ("move", "out", "bias", "hid_f", "hid_b"):
        at = tuple(0 for _ in tagger.p[name].shape)
        tagger.p[name][at] += 1e-5
        high = tagger.gradient(x, tags)[0]
        tagger.p[name][at] -= 2e-5
        assert np.isclose((high - tagger.gradient(x, tags)[0]) / 2e-5, grad[name][at], atol=1e-4)
        tagger.p[name][at] += 1e-5
