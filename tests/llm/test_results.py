"""Results of the corpus operators against plain Python versions, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from eventlens.llm import exact_copies, language_model, mixing, near_copies, packing
from eventlens.llm import personal_data, repeated_lines, sharding

WORDS = [a + b for a in "bdfglmnprst" for b in ("ao", "ei", "ou", "ar", "en", "il")]
SPACE = re.compile("[\x20\x09-\x0d]+")


def made_up_text(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text):
    return [w for w in SPACE.split(lower(text)) if w]


@pytest.fixture(scope="module")
def texts():
    """Texts with exact copies, chains of near copies, odd white space, null and empty ones."""
    rng = random.Random(21)
    out = [made_up_text(rng, rng.choice([2, 3, 4, 30, 60, 300])) for _ in range(60)]
    for k in range(0, 60, 5):
        words = out[k].split()
        for _ in range(4):  # each copy changes one more word, so the ends of the chain differ
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            out.append(" ".join(words))
    return out + out[:7] + [out[3].upper(), out[8].replace(" ", "\t\n"), None, "", "  \n", "é é 𝄞"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "ab"[k % 2] if k % 7 else None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[text or ""].append(k)
    want = {(k, group[-1], len(group), k == group[-1], hashlib.sha256(text.encode()).hexdigest())
            for text, group in groups.items() for k in group}
    assert {tuple(r) for r in exact_copies.exact_copy_groups(docs).collect()} == want


@pytest.mark.parametrize("words", [4, 5])
def test_near_copies(docs, texts, words):
    sets = []
    for text in texts:
        w = words_of(text)
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    component = list(range(len(sets)))
    for _ in sets:  # as often as the longest chain could need
        before = list(component)
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    component[a] = component[b] = min(component[a], component[b])
        if component == before:
            break
    want = {(k, len(s), component[k], component[k] == k) for k, s in enumerate(sets)}
    assert {tuple(r) for r in near_copies.near_copy_groups(docs, words).collect()} == want


def test_word_frequencies_of_the_language_model(docs, texts):
    tokens = [[*words_of(text), None] for text in texts]
    taught = Counter(t for k, own in enumerate(tokens) if zlib.crc32(str(k).encode()) % 5 != 1 for t in own)
    total, distinct = sum(taught.values()), len(taught)
    for row in language_model.language_scores(docs).collect():
        own = tokens[row["doc_id"]]
        base = sum(math.log10((taught[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(own), sum(taught[t] > 0 for t in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_patterns_of_personal_data():
    """Addresses and numbers here are made up."""
    def digits(text):
        return re.sub("[^0-9]", "", text)

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and sum(
            int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d))))
            for k, d in enumerate(reversed(digits(m)))) % 10 == 0),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    rng = random.Random(5)
    parts = ["a.b@c.de", "@", "x@y", "@z.org", "..", ".", "-", " ", " ", "1.2.3.4", "256.1.1.1", "007.0.0.1",
             "4111 1111 1111 1111", "4111111111111112", "+1 (222) 333-4444", "+", "12", "é", "٣", "\n", "%"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        want = [(kind, *m.span()) for kind, (pattern, holds) in enumerate(patterns)
                for m in re.finditer(pattern, text) if holds(m[0])]
        assert personal_data.plain_spans(text) == want, text


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix_sizes(docs).collect()
    source = {k: "ab"[k % 2] if k % 7 else None for k in range(len(texts))}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(words_of(texts[r["doc_id"]])) and 0 <= r["taken"] <= 3 * r["size"]
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    weights, free, left = {"a": 1, "b": 2, None: 3}, {"a", "b", None}, sum(sizes.values())
    want = {}
    while free:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        want |= {s: 3 * sizes[s] for s in full} if full else share
        left, free = left - sum(3 * sizes[s] for s in full), free - full if full else set()
    for s in sizes:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 300
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sizes(docs.repartition(3)).collect()))


def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_sequences_are_full_and_gapless(docs):
    pieces = packing.packed_pieces(docs, tokenizer(), keep_ids=False).collect()
    held, starts = defaultdict(list), defaultdict(list)
    for p in pieces:
        held[p["sequence_id"]].append((p["offset"], p["length"]))
        starts[p["doc_id"]].append((p["start"], p["length"], p["doc_tokens"]))
    lengths = []
    for spots in held.values():
        end = 0
        for offset, length in sorted(spots):
            assert offset == end and length > 0
            end += length
        lengths.append(end)
    assert max(lengths) <= packing.WINDOW and sum(n < packing.WINDOW for n in lengths) <= 1
    for own in starts.values():
        end = 0
        for start, length, total in sorted(own):
            assert start == end
            end += length
        assert end == total
    assert len(starts) == docs.count()


def test_equal_keys_share_a_shard_and_shards_are_even(spark):
    shards = [f"s{k}" for k in range(8)]
    rows = spark.range(20_000).selectExpr("id % 10000 as doc_id", "id as n")
    placed = sharding.with_shards(rows, shards, ["doc_id"]).collect()
    held = sharding.lookup_table(shards)
    assert all(shards[held[r["slot"]]] == r["shard"] for r in placed)
    assert len({(r["doc_id"], r["shard"]) for r in placed}) == 10_000
    sizes = Counter(r["shard"] for r in placed)
    assert len(sizes) == 8 and max(sizes.values()) < 1.15 * min(sizes.values())


def test_repeated_rows_keep_one_of_their_lines(spark):
    docs = [(1, "first line here\nsecond one"), (1, "first line here\nsecond one"), (1, "another text"),
            (None, "another text"), (2, "second one")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = repeated_lines.repeated_lines(frame).collect()
    kept = sorted((str(r["doc_id"]), r["line_no"]) for r in rows if r["kept"])
    assert len(rows) == 7 and kept == [("1", 0), ("1", 1), ("None", 0)]
    assert repeated_lines.repeated_lines(frame.limit(0)).count() == 0


# -- what the pipeline's stages keep ---------------------------------------------------------

COLUMNS = "doc_id long, text string, source string, row long, doc string"


def kept_rows(stage, spark, rows, folder=""):
    frame = spark.createDataFrame([(*r, "a", k, "x") for k, r in enumerate(rows)], COLUMNS)
    left = dict(corpus_pipeline.STAGES)[stage](spark, frame, folder)
    assert left.columns == frame.columns
    assert dict(corpus_pipeline.STAGES)[stage](spark, frame.limit(0), folder).count() == 0
    return sorted(r["row"] for r in left.collect())


def test_exact_copies_go_by_row(spark):
    rows = [(1, "one text"), (2, "one text"), (2, "one text"), (None, "one text"), (1, "its own text"),
            (None, "no id"), (None, "no id"), (5, None), (4, "")]
    kept = kept_rows("exact copies", spark, rows)
    assert len(kept) == 4 and {4, 7} < set(kept)
    assert len({1, 2} & set(kept)) == len({5, 6} & set(kept)) == 1


def test_near_copies_go_by_row(spark):
    rng = random.Random(2)
    one, two, three = (made_up_text(rng, 60) for _ in range(3))
    rows = [(3, one), (1, one + " more"), (1, two), (3, three), (None, one + " else"), (None, two + " else"),
            (7, None), (7, " ")]
    assert kept_rows("near copies", spark, rows) == [1, 2, 3, 6, 7]


def test_toxic_texts_go_by_row(spark, tmp_path):
    rng = random.Random(8)
    bad = [f"bad{a}" for a in "abcdefghijkl"]
    rows = [(k, " ".join([made_up_text(rng, 12), *(rng.sample(bad, 3) if k % 6 == 0 else [])]))
            for k in range(600)]
    spark.createDataFrame([(k, int(k % 6 == 0)) for k in range(600)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    toxic = made_up_text(rng, 12) + " " + " ".join(bad[:4])
    rows += [(None, toxic), (1, toxic), (None, made_up_text(rng, 12)), (None, None)]
    kept = set(kept_rows("toxicity", spark, rows, str(tmp_path)))
    assert not {600, 601} & kept and {1, 602, 603} <= kept
    right = sum((k in kept) == (k % 6 != 0) for k in range(600))
    assert right >= 0.97 * 600
