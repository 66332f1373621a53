"""Made-up documents for the operator tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ko", "Li", "mé", "nu", "x1") for b in ("ra", "ti", "so", "ñe", "du", "z9")]


def prose(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", ", ", ".\n", "\t"]) for _ in range(words))


def documents(seed: int = 1, count: int = 60) -> list[tuple]:
    """Prose of several lengths, with copies, shared passages and odd rows."""
    rng = random.Random(seed)
    passage = prose(rng, 70)
    texts: list[str | None] = []
    for i in range(count):
        text = prose(rng, rng.choice([1, 2, 12, 40, 120, 300]))
        if i % 5 == 1:
            text = text + " " + passage + " " + prose(rng, 5)
        if i % 7 == 3:
            text = texts[rng.randrange(len(texts))] or ""
        texts.append(text)
    texts += [None, "", " \n\t ", "word", None, "Word", prose(rng, 20_000), "\x1c a\x1fb \u00a0 c'd it's"]
    sources = ["web"] * 4 + ["books", "news", None]
    return [
        (i, text, rng.choice(["en", "fr", None]), rng.choice(sources), None if i % 9 == 0 else 1)
        for i, text in enumerate(texts)
    ]
