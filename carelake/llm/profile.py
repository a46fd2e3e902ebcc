"""Counts of one text that need no other text: words, symbols, repeated lines and passages."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_WHITE = [9, 10, 11, 12, 13, 32]
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Profile(NamedTuple):
    """Counts of one text; ``byte_counts`` has the number of times each byte occurs."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_distinct_words: int
    byte_counts: np.ndarray


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice, the first time included."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = h[:-2] * _MIX[0] + h[1:-1] * _MIX[1] + h[2:] * _MIX[2]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(words) - 2 + i] |= found
    return int(covered.sum())


def profile(data: bytes) -> Profile:
    """Profile of a text given as UTF-8 bytes; words are runs without ASCII white space."""
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return Profile(
        len(words),
        int(len(data) - counts[0x80:0xC0].sum() - counts[_WHITE].sum()),
        int(counts[SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        counts,
    )
