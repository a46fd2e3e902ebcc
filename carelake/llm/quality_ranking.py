"""Document quality by pairwise ranking (Bradley-Terry).

The chance that one document is preferred over another is the logistic function
of the difference of their scores.  Scores are linear in features of the text
alone: shares of letters, digits and symbols, repetition, and length.  They are
learned from pairs of a document marked good and one marked bad, by logistic loss
on the difference of their features.  The score quantile that equals the share of
bad documents, over all labelled ones, is the threshold; it maps to a reported score of 0.3, and the
scores map to 0 to 1 in their order.

Null and empty texts are scored like any other.  Without both kinds of labels
every document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import store, utf8
from carelake.llm.profile import profile

THRESHOLD = 0.3
# Labelled documents that a model is fitted on at most.
FIT_ROWS = 20_000
PAIRS = 200_000

_GROUPS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"\n", b".", b",", b"!", b"?",
    b"|", b"#$%&*", b"<>", b"()[]{}\"'", b"/\\:;@_=+~^`-", bytes(range(0xC0, 0x100)),
]


def features(data: bytes) -> np.ndarray:
    """Features of a text, each roughly between 0 and 1, then their squares."""
    p = profile(data)
    n, words = max(1, len(data)), max(1, p.n_words)
    shares = [p.byte_counts[np.frombuffer(g, np.uint8)].sum() / n for g in _GROUPS]
    x = np.array([
        *np.sqrt(shares), p.n_distinct_words / words, p.n_repeat_words / words, min(1.0, p.word_chars / words / 20),
        np.sqrt(p.n_dup_lines / max(1, data.count(b"\n") + 1)), np.log1p(p.n_words) / 10, min(p.n_words, 50) / 50,
        min(p.n_words, 200) / 200,
    ])
    return np.concatenate([x, x * x])


class Ranking(NamedTuple):
    """A fitted ranking: weights, and the line from raw scores to the logit of reported ones."""

    weights: np.ndarray
    threshold: float
    scale: float


def fit_pairs(x: np.ndarray, good: np.ndarray, rounds: int = 60, seed: int = 7) -> Ranking:
    """Fit a ranking on feature rows and their marks, by Newton steps on the pairwise logistic loss."""
    if good.all() or not good.any():
        return Ranking(np.zeros(x.shape[1] if x.ndim > 1 else 0), np.log(THRESHOLD / (1 - THRESHOLD)), 1.0)
    rng = np.random.default_rng(seed)
    better, worse = rng.choice(np.flatnonzero(good), PAIRS), rng.choice(np.flatnonzero(~good), PAIRS)
    spread = x.std(axis=0) + 1e-3
    d = (x[better] - x[worse]) / spread
    w, ridge = np.zeros(d.shape[1]), 1e-3 * PAIRS * np.eye(d.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(np.clip(d @ w, -30, 30)))
        step = np.linalg.solve((d * (p * (1 - p))[:, None]).T @ d + ridge, d.T @ p - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    w /= spread
    raw = x @ w
    return Ranking(w, float(np.quantile(raw, 1 - good.mean())), 1.0)


def _raw_scores(text: str | Column, weights: np.ndarray) -> Column:
    """Score of a text column before it is mapped to 0 to 1."""

    @F.arrow_udf("double")
    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([float(features(t) @ weights) if len(weights) else 0.0 for t in utf8(batch)], pa.float64())

    return raw.asNondeterministic()(text)


def rank_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_rows: int = FIT_ROWS,
) -> tuple[DataFrame, Ranking]:
    """``id_col`` and ``score`` (0 to 1) of every document, and the ranking behind them.

    Of more than ``max_rows`` labels, the weights come from those with the lowest hash
    of the id; the threshold comes from all.  Each text is read once for its score.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("_label"))
    chosen = marked.orderBy(F.xxhash64("id"), "_label").limit(max_rows)

    @F.arrow_udf("array<double>")
    def rows(column: pa.Array) -> pa.Array:
        return pa.array([features(t) for t in utf8(column)], pa.list_(pa.float64()))

    table = texts.join(F.broadcast(chosen), "id").select(rows.asNondeterministic()("text"), "_label").toArrow()
    x = np.array(table[0].to_pylist(), float)
    ranking = fit_pairs(x, table[1].to_numpy() == 1)
    scored = store(texts.select("id", _raw_scores("text", ranking.weights).alias("_raw")), "quality-scores")
    if ranking.weights.any():
        ranking = ranking._replace(threshold=label_quantile(scored.join(marked, "id")))
    logit = (F.col("_raw") - F.lit(ranking.threshold)) * ranking.scale + float(np.log(THRESHOLD / (1 - THRESHOLD)))
    return scored.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-logit))).alias("score")), ranking


def label_quantile(scored: DataFrame) -> float:
    """The quantile of ``_raw`` that equals the share of rows whose ``_label`` is not 1."""
    n, good = scored.agg(F.count(F.lit(1)), F.count_if(F.col("_label") == 1)).first()
    place = (n - 1) * (1 - good / n)
    low = int(place)
    # The middle of a row's share of the ranks names that row.
    ranks = [(low + 0.5) / n, min(low + 1.5, n - 0.5) / n]
    a, b = scored.agg(F.percentile_approx("_raw", ranks, 1_000_000)).first()[0]
    return a + (b - a) * (place - low)
