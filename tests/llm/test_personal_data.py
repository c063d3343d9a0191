import random
import re
from time import perf_counter

import numpy as np

from mallpulse.llm.personal_data import KINDS, find_spans, labelled_windows, mask_personal_data, pattern_spans, train_tagger, valid
from mallpulse.llm.sequence_tagger import Tagger

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_patterns_equal_plain_expressions():
    rng = random.Random(4)
    for _ in range(4000):
        text = "".join(rng.choice("a.@1-2 +(4_") for _ in range(rng.randrange(40))) + rng.choice(["", "4111 1111-11111111", "+1 (234) 567-8901", "é1.2.3.4.5.6.7.8"])
        expected = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if kind == "email" or valid(kind, m[0])]
        assert pattern_spans(text) == expected, text
    assert pattern_spans("a" * 200_000 + "@" + "1" * 200_000) == []


def test_gradient():
    rng, tagger = np.random.default_rng(0), Tagger(6, 3, width=4, hidden=3)
    windows, tags = rng.integers(0, 6, (2, 5)), rng.integers(0, 3, (2, 5))
    tagger.p["step"] += rng.standard_normal((3, 3))
    _, grads = tagger.loss(windows, tags)
    for name, value in tagger.p.items():
        place = tuple(rng.integers(0, n) for n in value.shape)
        if name == "symbol":
            place = (windows[0, 0], 1)
        value[place] += 1e-5
        above = tagger.loss(windows, tags)[0]
        value[place] -= 2e-5
        below = tagger.loss(windows, tags)[0]
        value[place] += 1e-5
        assert abs((above - below) / 2e-5 - grads[name][place]) < 1e-6, name


def made_up_docs(n, seed):
    """Sentences with contact data made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abdefimnorst") for _ in range(rng.randrange(2, 9)))
    number = lambda k: "".join(str(rng.randrange(10)) for _ in range(k))
    things = [lambda: f"{word()}.{number(2)}@{word()}.example.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
              lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: "4" + number(15), lambda: f"version {number(1)}.0"]
    return [(i, " ".join([*(word() for _ in range(12)), rng.choice(things)(), *(word() for _ in range(12))]), None if i % 9 else "x") for i in range(n)]


def test_tagger_adds_unseen_forms_and_leaves_clean_text_alone(spark):
    docs = spark.createDataFrame(made_up_docs(600, 1) + [(-1, None, "x"), (-2, "", "x")], "doc_id int, text string, spans string")
    examples = labelled_windows(docs)
    assert examples == labelled_windows(docs.repartition(7)) and all(len(t) <= 64 for t, _ in examples)
    tagger = train_tagger(examples)
    held_out = [text for _, text, _ in made_up_docs(200, 2)]
    for text, (base, spans) in zip(held_out, find_spans(held_out, tagger), strict=True):
        assert base == pattern_spans(text) and set(base) <= set(spans)
    clean = ["no data here at all", "Apache License, Version 2.0.", "in 2024 there were 1,200 of 35", "", "x" * 10_000]
    assert all(not spans for _, spans in find_spans(clean, tagger))
    numbers = [f"nori tam {a} 555-{b} bemo rist" for a, b in zip(("(212)", "(646)", "(917)", "(305)"), ("1234", "9087", "4411", "7623"), strict=True)]
    added = [spans for _, spans in find_spans(numbers, tagger)]
    assert sum(bool(s) and s[0][0] == "phone" for s in added) >= 3

    # Work grows with the length of a text that is all numbers, and copies of a text read alike.
    long = "12 34 5678, " * 20_000
    started = perf_counter()
    once = find_spans([long], tagger)[0]
    took = perf_counter() - started
    assert find_spans([numbers[0], long, numbers[0]], tagger) == [([], added[0]), once, ([], added[0])]
    started = perf_counter()
    find_spans([long * 5], tagger)
    assert perf_counter() - started < 15 * took

    masked = {r["doc_id"]: r for r in mask_personal_data(docs).collect()}
    assert masked[-1]["text"] is None and masked[-2]["text"] == "" and len(masked) == 602
    assert not any(pattern_spans(r["text"] or "") for r in masked.values()) and any("<email>" in (r["text"] or "") for r in masked.values())


def test_no_documents(spark):
    assert mask_personal_data(spark.createDataFrame([], "doc_id int, text string")).count() == 0
    assert len(KINDS) == 4 and train_tagger([]) is None
