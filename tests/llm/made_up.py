"""Words and odd texts, made up for the tests."""

from __future__ import annotations

import random


def made_up_words(seed: int, n: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choice("abcdefghij") for _ in range(chance.randint(2, 8))) for _ in range(n)]


# null, empty, blank, one word, signs, several scripts, a special token and a long run of one letter
ODD_TEXTS = [None, "", " \t\n", "word", "!!??", "día 日本語 🎉 x²", "a<|endoftext|>b  c\n\n d's", "z" * 5000, "A b c\x00d"]
