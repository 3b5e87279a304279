"""Small made-up documents with the oddities that every corpus operator must stand."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, rank string, score string, start string, row string"


def words(seed: int, n: int) -> str:
    """A text of ``n`` invented words, common ones more often than rare ones."""
    draw = random.Random(seed)
    return " ".join(draw.choice(["The", "the", "an", "Été", "x1", "日本", "e-mail", "w%d" % int(draw.expovariate(0.05))]) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and very long texts, equal rows, repeated ids and columns with clashing names."""
    texts = [None, "", "  \n\t", "...,;", "one", "One one", "a\u0000b", "long " * 60_000, "x" * 50_000, "tab\tand space", "<|endoftext|> it's"]
    texts += [words(seed, 20 + 15 * seed) for seed in range(60)]
    rows = [(i, text, ("en", "fr", None, "")[i % 4], ("b", "a", None, "é", "B")[i % 5], "r", "s", "t", "u") for i, text in enumerate(texts)]
    return [*rows, rows[20], rows[20], rows[0], (None, texts[21], None, None, None, None, None, None), (5, texts[22], "en", "a", "r", "s", "t", "u")]
