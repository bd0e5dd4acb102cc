"""Invented texts for the tests of the training-data operators."""

from __future__ import annotations

import random

#: Texts that break careless code: missing, empty, blank, one word, no letters, many bytes a letter.
ODD_TEXTS = [None, "", " \t\n ", "one", "123 456 !!", "Ünïcödé 中文 🎬🎬   x", "a\x00b c", "same same same same same same same same"]


def sentence(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    """``n`` invented words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    """The text with so many words replaced."""
    words = text.split(" ")
    for at in rng.sample(range(len(words)), min(changes, len(words))):
        words[at] = f"x{rng.randrange(10**6)}"
    return " ".join(words)
