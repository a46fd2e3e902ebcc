"""A linear-chain conditional random field over many short sequences at once.

Sequences lie one after the other in flat arrays.  Each step handles the next item of
all sequences that have one, so that work grows with the number of items, and the number
of numpy calls with the longest sequence only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FORBIDDEN = -1e4


def steps(lengths: np.ndarray) -> list[np.ndarray]:
    """For each step, the places of that item in all sequences long enough, the longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    return [first[:m] + t for t, m in enumerate(longer)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Chain(NamedTuple):
    """Scores of moves between tags (row: from, column: to) and of the first tag."""

    moves: np.ndarray
    first: np.ndarray

    def best(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most likely tag of every item (Viterbi), from the items' own scores for each tag."""
        at = steps(lengths)
        tags = np.zeros(len(scores), np.int64)
        if not at:
            return tags
        back = np.zeros(scores.shape, np.int8)
        total = scores[at[0]] + self.first
        for here in at[1:]:
            routes = total[:len(here), :, None] + self.moves
            back[here] = routes.argmax(axis=1)
            # The scores of sequences that have ended stay as they are.
            total[:len(here)] = routes.max(axis=1) + scores[here]
        tag = total.argmax(axis=1)
        for here in reversed(at):
            tags[here] = tag[:len(here)]
            tag[:len(here)] = back[here, tags[here]]
        return tags

    def chances(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Chance of every tag of every item, expected number of each move, and the log of the norm."""
        at = steps(lengths)
        ahead, behind = scores.copy(), np.zeros(scores.shape)
        ahead[at[0]] += self.first
        for before, here in zip(at, at[1:]):
            ahead[here] += _log_sum(ahead[before[:len(here)], :, None] + self.moves, 1)
        for before, here in zip(at[-2::-1], at[:0:-1]):
            behind[before[:len(here)]] = _log_sum(self.moves + (scores[here] + behind[here])[:, None], 2)
        norm = np.repeat(_log_sum(ahead[np.cumsum(lengths) - 1], 1), lengths)
        moves = np.zeros(self.moves.shape)
        for before, here in zip(at, at[1:]):
            joint = ahead[before[:len(here)], :, None] + self.moves + (scores[here] + behind[here])[:, None]
            moves += np.exp(joint - norm[here, None, None]).sum(axis=0)
        return np.exp(ahead + behind - norm[:, None]), moves, float(norm[np.cumsum(lengths) - 1].sum())


def fit(
    features: np.ndarray, size: int, tags: np.ndarray, lengths: np.ndarray, allowed: Chain, rounds: int = 150,
    ridge: float = 0.02,
) -> tuple[np.ndarray, Chain]:
    """Weights (feature, tag) and chain that make the given tags likely.

    Each row of ``features`` holds the numbers, below ``size``, of an item's features.
    ``allowed`` has ``FORBIDDEN`` for moves and first tags that can't be, and zeros.
    """
    n_tags, starts = len(allowed.first), np.cumsum(lengths) - lengths
    values = [np.zeros((size, n_tags)), allowed.moves.copy(), allowed.first.copy()]
    means, squares = [np.zeros(v.shape) for v in values], [np.zeros(v.shape) for v in values]
    seen = np.eye(n_tags)[tags]
    inner = np.setdiff1d(np.arange(len(tags)), starts)
    seen_moves = np.zeros(allowed.moves.shape)
    np.add.at(seen_moves, (tags[inner - 1], tags[inner]), 1)
    flat = features.ravel()
    for t in range(1, rounds + 1):
        chance, moves, _ = Chain(*values[1:]).chances(values[0][features].sum(axis=1), lengths)
        missing = np.repeat(seen - chance, features.shape[1], axis=0)
        slopes = [
            np.stack([np.bincount(flat, missing[:, k], size) for k in range(n_tags)], axis=1),
            seen_moves - moves, (seen - chance)[starts].sum(axis=0),
        ]
        for value, slope, m, v, open_ in zip(values, slopes, means, squares, (1, allowed.moves == 0, allowed.first == 0)):
            slope = (slope - ridge * value) * open_
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            value += 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return values[0], Chain(*values[1:])
