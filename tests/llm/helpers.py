"""Tables that the tests build, and plain versions of what the operators compute."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def vocabulary(n: int = 400, seed: int = 0) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(["ta", "ri", "mo", "len", "su", "vek", "do"]) for _ in range(rnd.randint(2, 4))) for _ in range(n)]


def prose(rnd: random.Random, words: int, vocab: list[str]) -> str:
    return " ".join(rnd.choice(vocab) + ("." if rnd.random() < 0.1 else "") for _ in range(words))


def odd_rows() -> list[tuple]:
    """NULLs in every column, empty and blank texts, repeated rows and ids, and one very long text."""
    rnd, vocab = random.Random(5), vocabulary()
    long = prose(rnd, 30_000, vocab)
    plain = [(i, prose(rnd, rnd.randint(5, 120), vocab), "en", f"s{i % 4}", 1) for i in range(40)]
    return [
        *plain, plain[3], plain[3], (3, "another text under a repeated id", None, None, None), (None, plain[5][1], "en", "s1", 1),
        (None, None, None, None, None), (50, None, "en", "s2", 0), (51, "", "en", "s2", 0), (52, " \n\t ", "en", None, 4),
        (53, long, "en", "s0", len(long)), (54, "Ünïcode \u2028 \U0001f600 text", "de", "s3", 16), (55, "one", "en", "s3", 3),
    ]
