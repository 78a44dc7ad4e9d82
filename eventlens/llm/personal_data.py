"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written by the book. A tagger, trained on spans that are put
into passages of the corpus in many ways of writing, adds what they miss, such as phone
numbers without a country code and cards with a typing error.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.span_tagger import WINDOW, SpanTagger, symbols, tags_of

KINDS = ("email", "ip", "card", "phone")
PASSAGES = 1_500  # passages of the corpus that training uses, at most
MARGIN = 24  # characters around digits and @ that the tagger sees

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    numbers = [int(d) for d in reversed(digits)]
    return sum(numbers[::2] + [sum(divmod(2 * n, 10)) for n in numbers[1::2]]) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) that the patterns find, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def _written(rng: np.random.Generator, kind: int) -> str:
    """Made-up personal data of a kind; from 4 up, numbers and codes that are none."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    letters = lambda n: "".join(rng.choice(list("abcdefghijklmnoprstuvwz"), n))
    pick = lambda *options: options[rng.integers(len(options))]
    if kind == 0:
        name = letters(rng.integers(2, 9)) + pick("", ".", "_", "-") + pick(digits(2), letters(5))
        return name + pick("@", "@", "@", " @ ") + letters(6) + pick("", digits(1), ".example") + pick(
            ".com", ".org", ".net", ".de")
    if kind == 1:
        return ".".join(str(n) for n in rng.integers(1, 256, 4))
    if kind == 2:
        gap = pick("", "", " ", "-")
        return gap.join([pick("4", "5", "") + digits(3), digits(4), digits(4), digits(4)])
    if kind == 3:
        return pick(f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}",
                    f"{digits(3)}-{digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}")
    code = "".join(rng.choice(list("0123456789abcdef"), rng.integers(20, 41)))
    return pick(digits(rng.integers(1, 8)), f"{digits(2)}.{digits(2)}", f"20{digits(2)}-0{digits(1)}-1{digits(1)}",
                f"{digits(1)}.{digits(1)}.{digits(1)}", f"{digits(2)}:{digits(2)}", f'"{code}"', code, "@" + letters(6))


def labelled_windows(passages: list[str], seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows with made-up data put into the passages, and their tags."""
    rng, xs, tags = np.random.default_rng(seed), [], []
    for passage in passages:
        passage = passage.ljust(2 * WINDOW)
        kind = int(rng.integers(0, 6))
        value = _written(rng, kind)
        value = value.upper() if rng.random() < 0.1 else value
        at = int(rng.integers(0, WINDOW))
        text = passage[:at] + " " + value + str(rng.choice([" ", " ", ". ", ", ", "!! "])) + passage[at:]
        spans = [(kind, at + 1, at + 1 + len(value))] if kind < 4 else []
        start = max(0, at + len(value) // 2 - int(rng.integers(WINDOW // 4, 3 * WINDOW // 4)))
        xs.append(symbols(text)[start:start + WINDOW])
        tags.append(tags_of(len(text), spans)[start:start + WINDOW])
    return np.array(xs), np.array(tags)


def train_tagger(docs: DataFrame) -> SpanTagger:
    """Train on passages of a bounded sample of the documents without digits or @."""
    start = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.char_length("text") - 2 * WINDOW)) + 1
    passage = F.substring(F.col("text"), start.cast("int"), F.lit(2 * WINDOW)).alias("passage")
    plain = docs.select("doc_id", passage).where(
        ~F.col("passage").rlike("[0-9@]"))
    rows = plain.orderBy(F.xxhash64("doc_id"), "passage").limit(PASSAGES).collect()
    passages = [row["passage"] for row in rows] or [""]
    tagger = SpanTagger(len(KINDS))
    tagger.fit(*labelled_windows((passages * PASSAGES)[:2 * PASSAGES]))
    return tagger


def _regions(text: str) -> list[tuple[int, int]]:
    """The parts of a text that lie near a digit or @, none of which touch."""
    regions: list[tuple[int, int]] = []
    for m in TELLING.finditer(text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if regions and start <= regions[-1][1]:
            start = regions.pop()[0]
        regions.append((start, end))
    return regions


def all_spans(texts: list[str], tagger: SpanTagger) -> list[tuple[list, list]]:
    """For each text, the patterns' spans and those that the tagger adds beside them."""
    plain = [plain_spans(text) for text in texts]
    regions = [(n, start, end) for n, text in enumerate(texts) for start, end in _regions(text)]
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (n, start, _), spans in zip(regions, tagger.tag([texts[n][a:b] for n, a, b in regions])):
        for kind, low, high in spans:
            low, high = low + start, high + start
            digits = sum(c.isdigit() for c in texts[n][low:high])
            likely = "@" in texts[n][low:high] if kind == 0 else digits >= (4, 4, 13, 9)[kind]
            if likely and all(high <= a or b <= low for _, a, b in plain[n]):
                added[n].append((kind, low, high))
    return list(zip(plain, added))


def _written_out(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added.

    The counts and the hash are those of the patterns' spans; spans lists these and the
    n_added ones of the tagger as kind:start:end, by kind and start, in characters with the
    end excluded. Only doc_id and text are read, and every text is read to its end. A text
    without a digit or @ holds none of the four kinds, like a null or empty one.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(train_tagger(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            found = all_spans(texts, tagger.value)
            counts = [[sum(s[0] == kind for s in plain) for plain, _ in found] for kind in range(4)]
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array([hashlib.sha256(_written_out(p).encode()).hexdigest() for p, _ in found], pa.string()),
                 pa.array([_written_out(p + a) for p, a in found], pa.string()),
                 pa.array([len(a) for _, a in found], pa.int64())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_added"])

    telling = F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text")
    return docs.select("doc_id", telling).mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
        "base_sha256 string, spans string, n_added long")


def masked(text: str, spans: str) -> str:
    """``text`` with each span of a ``spans`` column replaced by its kind in brackets."""
    parts = [s.split(":") for s in spans.split(",") if s]
    end = len(text) + 1
    for kind, start, stop in sorted(parts, key=lambda p: -int(p[1])):
        if int(stop) <= end:
            text, end = f"{text[:int(start)]}[{kind}]{text[int(stop):]}", int(start)
    return text
