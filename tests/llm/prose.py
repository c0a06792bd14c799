"""Synthetic text for tests."""

from __future__ import annotations

import random

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
STOP_WORDS = "the of and to in is that with".split()


def prose(seed: int, words: int = 120, syllables: list[str] = SYLLABLES) -> str:
    """Generate twelve-word sentences in which about a third of the words are English stop words."""
    rng = random.Random(seed)
    tokens = [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )
