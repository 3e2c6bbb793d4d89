"""Invented words, texts and copies with small changes for the tests."""

from __future__ import annotations

import random

SYLLABLES = {
    "xa": ["ba", "ko", "ri", "tu", "ne", "la", "mo", "si"],
    "xb": ["sch", "und", "ter", "ich", "ein", "gra", "wel", "dor"],
    "xc": ["é", "oui", "tré", "ça", "eau", "mon", "vin", "ent"],
}


def vocabulary(language: str, random: random.Random, size: int = 400) -> list[str]:
    return ["".join(random.choices(SYLLABLES[language], k=random.randint(1, 4))) for _ in range(size)]


def text(words: list[str], length: int, random: random.Random) -> str:
    return " ".join(random.choices(words, k=length))


def changed(original: str, changes: int, random: random.Random) -> str:
    words = original.split(" ")
    for _ in range(changes):
        words[random.randrange(len(words))] = f"new{random.randrange(10**6)}"
    return " ".join(words)
