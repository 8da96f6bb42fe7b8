"""Synthetic text generators for tests."""

import random

_COMMON_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba co di fu ge ha ji ko lu me na po qui ra so tu ve wo".split()


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)

    def generate_rare_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return [
        rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else generate_rare_word()
        for _ in range(n_words)
    ]


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate random text in ten-word sentences."""
    tokens = words(seed, n_words)
    return " ".join(
        " ".join(tokens[k : k + 10]).capitalize() + "." for k in range(0, n_words, 10)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholder tokens."""
    tokens, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)
