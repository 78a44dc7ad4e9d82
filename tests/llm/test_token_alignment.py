"""Two tokenizations of made-up texts, against a walk over single bytes."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from eventlens.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


TEXTS = ["a plain text of usual words, told twice: a plain text of usual words", "Blorvane  zwiff\n\n grumlet ",
         "été 東京 🙂 \t x", " ", "  lead", "<|endoftext|> and </s> are text", "a▁b has a mark of its own", None, "",
         "xyzzyqwv" * 400, "a plain text of usual words, told twice: a plain text of usual words"]


def byte_by_byte(files, text):
    """Ids of both tokenizers and the tokens at each byte, by the tokenizers themselves."""
    from tokenizers import Tokenizer
    tokens = token_alignment.TokenPairs(*files)
    whole = Tokenizer.from_file(files[0])
    whole.encode_special_tokens = True
    a = whole.encode(" " + text, add_special_tokens=False).ids if text else []
    b = tokens.b.encode(text) if text else []
    if b"".join(tokens.pieces[k] for k in b) != (" " + text if text else "").encode():
        a = b = []
    at_a = [k for k, x in enumerate(a) for _ in range(tokens.bytes_a[x])]
    at_b = [k for k, x in enumerate(b) for _ in range(tokens.bytes_b[x])]
    return a, b, at_a, at_b


def test_alignment_equals_a_walk_over_bytes(spark, files, monkeypatch):
    counts, want = Counter(), []
    for k, text in enumerate(TEXTS):
        a, b, at_a, at_b = byte_by_byte(files, text or "")
        groups = [([], [])]
        for n, (x, y) in enumerate(zip(at_a, at_b)):
            if n and x != at_a[n - 1] and y != at_b[n - 1]:
                groups.append(([], []))
            for ids, where in ((groups[-1][0], x), (groups[-1][1], y)):
                if where not in ids:
                    ids.append(where)
        links = [(a[x], b[y]) for x, y in sorted(set(zip(at_a, at_b)))]
        counts.update(set(links))
        spelled = ";".join(",".join(str(a[x]) for x in g) + "|" + ",".join(str(b[y]) for y in h)
                           for g, h in groups) if a else ""
        want.append((k, len(a), len(b), len(groups) if a else 0, links,
                     hashlib.sha256(spelled.encode()).hexdigest() if a else ""))
    best = {x: max(n for (y, _), n in counts.items() if y == x) for x, _ in counts}
    want = [(k, n_a, n_b, n, len(links), sum(counts[p] == best[p[0]] for p in links),
             sum(counts[p] for p in links), sha) for k, n_a, n_b, n, links, sha in want]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr(
        "*", "1 as row", "2 as pairs", "3 as n")
    for common in (2_000_000, 40):  # all pairs broadcast, and most of them joined by a shuffle
        monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
        got = token_alignment.aligned_tokens(docs, *files)
        assert sorted(tuple(r) for r in got.collect()) == want
    assert token_alignment.aligned_tokens(docs.limit(0), *files).count() == 0


def test_stretches_skip_along_the_diagonal():
    a = np.r_[np.arange(1, 100), 105, np.arange(106, 200)]
    b = np.r_[np.arange(1, 100), 101, 103, 105, np.arange(106, 200)]
    assert list(token_alignment.aligned_stretches(a, b)) == [
        (0, 99, 0, 99, True), (99, 100, 99, 102, False), (100, 194, 102, 196, True)]


def test_known_chunks_are_not_aligned_again(files, monkeypatch):
    tokens = token_alignment.TokenPairs(*files)
    first = list(tokens.align(["unusual words, told twice", "told unusual"]))
    steps = []
    monkeypatch.setattr(token_alignment, "common_run", lambda *_: steps.append(1))
    again = list(tokens.align(["unusual words, told twice", "told unusual"]))
    assert not steps
    assert [(*x[:3], x[3].tolist(), x[4]) for x in first] == [(*x[:3], x[3].tolist(), x[4]) for x in again]
