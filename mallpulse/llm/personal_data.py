"""Personal data in texts: e-mail and IP addresses, payment cards and telephone numbers.

Fixed patterns find the usual forms. A character tagger, trained on what the patterns find and on
variations of it, adds forms that they miss, such as telephone numbers without a plus sign. It reads
overlapping windows; where they overlap, their scores are averaged before the whole stretch is
decoded at once, so a span at a window's edge is seen in full. Since each kind holds an ``@`` or at
least four digits, windows without either are passed over; every other place of a text is read.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.sequence_tagger import Tagger
from mallpulse.llm.storage import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")

WINDOW, STRIDE = 64, 32

#: Windows that the tagger reads at once.
TOGETHER = 256

#: Labelled windows to train on, at most.
SAMPLE = 3000

#: The tagger tells apart letters, digits, the marks below and everything else.
MARKS = "@.+-_%() /:,"
SYMBOLS = {**dict.fromkeys(string.ascii_letters, 1), **dict.fromkeys(string.digits, 2), **{mark: n for n, mark in enumerate(MARKS, 3)}}
N_SYMBOLS = len(MARKS) + 3


def digits_of(text: str) -> str:
    return NOT_DIGITS.sub("", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a span's text can be of its kind."""
    digits = digits_of(text)
    if kind == "email":
        return "@" in text and "." in text.rpartition("@")[2]
    if kind == "ip":
        return len(parts := text.split(".")) == 4 and all(p.isdecimal() and len(p.lstrip("0")) < 4 and int(p) < 256 for p in parts)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            after = domain.end()
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind, then by start."""
    found = [("email", a, b) for a, b in emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def symbols_of(text: str) -> np.ndarray:
    return np.fromiter((SYMBOLS.get(c, 0) for c in text), np.int64, len(text))


def windows_to_read(text: str) -> list[int]:
    """Starts of the windows that hold an ``@`` or four digits."""
    if "@" not in text and not re.search("[0-9]", text):
        return []
    marked = [(m.start(), 4 if m[0] == "@" else 1) for m in re.finditer("[@0-9]", text)]
    weight: dict[int, int] = {}
    for at, worth in marked:
        for window in {at // STRIDE, max(0, at // STRIDE - 1)}:
            weight[window] = weight.get(window, 0) + worth
    return [window * STRIDE for window in sorted(weight) if weight[window] >= 4]


def variation(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """A window with its telephone numbers and cards written another way."""
    for n, (kind, start, end) in sorted(enumerate(spans), key=lambda s: -s[1][1]):
        if kind in ("phone", "card"):
            new = text[start:end].lstrip("+") if kind == "phone" else text[start:end]
            new = new.replace(" ", rng.choice([" ", ".", "-", "/"])).replace("-", rng.choice(["-", ".", " "]))
            text, shift = text[:start] + new + text[end:], len(new) - (end - start)
            spans = [(k, a + shift * (a > start), b + shift * (b > start)) for k, a, b in spans]
    return text, spans


def tags_of(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside; for kind n, 2n + 1 where a span starts and 2n + 2 further on."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        first = 2 * KINDS.index(kind) + 1
        tags[max(start, 0):end] = first + 1
        if 0 <= start < length:
            tags[start] = first
    return tags


def train_tagger(examples: list[tuple[str, list[Span]]], steps: int = 300) -> Tagger | None:
    """Train on texts with labelled spans, and on variations of them; None without examples."""
    if not examples:
        return None
    rng = np.random.default_rng(0)
    examples = examples + [variation(text, spans, rng) for text, spans in examples]
    windows = np.array([np.pad(symbols_of(t[:WINDOW]), (0, max(0, WINDOW - len(t))), constant_values=SYMBOLS[" "]) for t, _ in examples])
    tagger = Tagger(N_SYMBOLS, 2 * len(KINDS) + 1)
    tagger.fit(windows, np.array([tags_of(WINDOW, spans) for _, spans in examples]), steps)
    return tagger


def stretches(places: list[int]) -> Iterator[list[int]]:
    """Runs of window starts in which each window touches the one before."""
    run: list[int] = []
    for start in places:
        if run and start > run[-1] + WINDOW:
            yield run
            run = []
        run.append(start)
    if run:
        yield run


def decoded(scores: np.ndarray, first: int, tagger: Tagger) -> list[Span]:
    """The spans of the most likely tags of a stretch that starts at ``first``."""
    found: list[Span] = []
    for kind, tagged in groupby(enumerate(tagger.best_tags(scores), first), key=lambda t: (t[1] + 1) // 2):
        if kind:
            tagged = list(tagged)
            cuts = [at for n, (at, tag) in enumerate(tagged) if n == 0 or tag % 2 == 1]
            found += [(KINDS[kind - 1], start, end) for start, end in zip(cuts, [*cuts[1:], tagged[-1][0] + 1], strict=True)]
    return found


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger sees in each text; it reads windows of several texts together."""
    found: list[list[Span]] = [[] for _ in texts]
    trust = 1.0 + np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])[:, None]
    places = [(n, run, start) for n, text in enumerate(texts) for run in stretches(windows_to_read(text)) for start in run]
    scores = weights = np.zeros((0, 1))
    for some in range(0, len(places), TOGETHER):
        part = places[some:some + TOGETHER]
        windows = np.full((len(part), WINDOW), SYMBOLS[" "])
        for row, (n, _, start) in zip(windows, part, strict=True):
            seen = symbols_of(texts[n][start:start + WINDOW])
            row[:len(seen)] = seen
        for (n, run, start), emitted in zip(part, tagger.emissions(windows), strict=True):
            if start == run[0]:
                scores, weights = (np.zeros((run[-1] - start + WINDOW, width), np.float32) for width in (emitted.shape[1], 1))
            at = start - run[0]
            scores[at:at + WINDOW] += emitted * trust
            weights[at:at + WINDOW] += trust
            if start == run[-1]:
                inside = len(texts[n]) - run[0]
                found[n] += decoded(scores[:inside] / weights[:inside], run[0], tagger)
    return found


def find_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text: the patterns' spans, and all spans with those that the tagger adds.

    A span is added if it overlaps none found before, is valid for its kind, and does not stand
    inside a longer word or number.
    """
    results = []
    for text, seen in zip(texts, tagged_spans(texts, tagger) if tagger else [[] for _ in texts], strict=True):
        base = pattern_spans(text)
        spans = list(base)
        taken = bytearray(len(text) if seen else 0)
        for _, start, end in base if seen else []:
            taken[start:end] = b"x" * (end - start)
        for kind, start, end in seen:
            while start < end and not text[start].isalnum() and text[start] not in "+(":
                start += 1
            while start < end and not text[end - 1].isalnum():
                end -= 1
            inside = text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum()
            if start < end and not inside and valid(kind, text[start:end]) and not any(taken[start:end]):
                spans.append((kind, start, end))
        results.append((base, sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return results


def labelled_windows(docs: DataFrame, most: int = SAMPLE) -> list[tuple[str, list[Span]]]:
    """A bounded, repeatable sample of windows around the patterns' finds, with their spans."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].dropna():
                for _, start, end in pattern_spans(text):
                    left = max(0, start - start % 29)  # spans stand at different places of their windows
                    rows.append((text[left:left + WINDOW],))
            yield pd.DataFrame(rows, columns=["text"], dtype=object)

    windows = docs.select("text").where(F.col("text").rlike("[@0-9]")).mapInPandas(cut, "text string")
    drawn = [r["text"] for r in windows.orderBy(F.xxhash64("text"), "text").limit(most).collect()]
    return [(text, pattern_spans(text)) for text in drawn]


def personal_data(text: str | Column, tagger: Tagger | None) -> Column:
    """``(base, spans, masked)`` of a text column: span lists as text, and the text with every span replaced.

    Spans read ``kind:start:end`` in characters, by kind, then start. Null counts as empty, but its
    masked text stays null.
    """

    @F.pandas_udf("base string, spans string, counts array<bigint>, masked string")
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        for batch in batches:
            rows = []
            for text, (base, spans) in zip(batch, find_spans(batch.fillna("").tolist(), tagger), strict=True):
                masked, end = [], 0
                for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if a >= end:
                        masked += [text[end:a], f"<{kind}>"]
                    end = max(end, b)
                rows.append((listed(base), listed(spans), [sum(s[0] == kind for s in base) for kind in KINDS], "".join([*masked, text[end:]]) if masked else text))
            yield pd.DataFrame(rows, columns=["base", "spans", "counts", "masked"])

    return searched(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets; other columns stay as they are."""
    tagger = train_tagger(labelled_windows(docs))
    return docs.withColumn("text", personal_data("text", tagger)["masked"])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts and digest of the patterns' finds, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    tagger = train_tagger(labelled_windows(docs))
    return (docs.select("doc_id", personal_data("text", tagger).alias("found"))
            .select("doc_id", *(F.col("found.counts")[n].alias(f"n_{kind}") for n, kind in enumerate(KINDS)),
                    F.sha2("found.base", 256).alias("base_sha256"), "found.spans"))
