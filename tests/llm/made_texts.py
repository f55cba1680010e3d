"""Small texts that the tests make up."""

from __future__ import annotations

import random


def prose(seed: int, words: int = 120, alphabet: str = "abcdefghij") -> str:
    """Random words; texts of different seeds share almost no run of words."""
    own = random.Random(seed)
    return " ".join("".join(own.choice(alphabet) for _ in range(own.randint(3, 7))) for _ in range(words))


def replaced(text: str, *places: int) -> str:
    """The text with the words at some places replaced."""
    words = text.split()
    for place in places:
        words[place] = "replaced"
    return " ".join(words)


ODD = [None, "", " \n\t ", "x", "é" * 3, "word " * 5, "z" * 300_000, "many words " * 30_000, "日本語のテキスト 😀"]
