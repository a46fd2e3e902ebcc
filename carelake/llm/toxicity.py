"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

With ordered grades 0 to K, the chance of a grade above k is the logistic function
of w.x - cut(k): one set of weights w serves all cuts, which rise with k.  The
features x are the terms that a document holds: lower-case words, and the first
four to six letters of words so that inflected forms count alike.  Only terms that
are clearly more frequent in documents marked toxic enter the model.  The output is
the expected grade.

Labels mark documents as toxic or not.  Grades above 0 follow from how many toxic
terms a marked document holds, so that the model can tell one slip from constant
abuse.  Null and empty texts hold no terms.  Without toxic labels no text is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import store, utf8

FIT_ROWS = 20_000
MIN_DOCS = 3
PREFIXES = (4, 5, 6)
# A toxic document with so many toxic terms has the next grade.
GRADE_STEPS = (1, 4, 8)

# Expected grades from here on count as toxic.
TOXIC_FROM = 0.3

# ASCII punctuation separates words; other bytes belong to them.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(data: bytes) -> set[bytes]:
    """The different words and word beginnings of a text; beginnings end with ``*``."""
    words = set(data.lower().translate(_WORDS).split())
    return words.union(w[:k] + b"*" for k in PREFIXES for w in words if len(w) > k)


class Severity(NamedTuple):
    """A fitted model: weights by term, and the rising cuts between grades."""

    weights: dict[bytes, float]
    cuts: np.ndarray

    def expected(self, data: bytes) -> float:
        """The expected grade of a text."""
        weights = self.weights
        words = set(data.lower().translate(_WORDS).split())
        total = sum(map(weights.__getitem__, words & weights.keys()))
        for k in PREFIXES:
            starts = {w[:k] + b"*" for w in words if len(w) > k}
            total += sum(map(weights.__getitem__, starts & weights.keys()))
        return float((1 / (1 + np.exp(np.clip(self.cuts - total, -30, 30)))).sum())


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, size: int, grades: np.ndarray, rounds: int = 400):
    """Weights and cuts by gradient steps; row i of the sparse matrix has a one in each paired column."""
    top = int(grades.max())
    w, cuts = np.zeros(size), np.linspace(1, 2, top) if top else np.zeros(0)
    above = grades[:, None] > np.arange(top)
    n = len(grades)
    m = [np.zeros(size), np.zeros(top)]
    v = [np.zeros(size), np.zeros(top)]
    for t in range(1, rounds + 1):
        x = np.bincount(rows, w[columns], n)
        upper = 1 / (1 + np.exp(np.clip(cuts - x[:, None], -30, 30)))
        # The grade's own chance is the difference of neighbouring curves.
        edge = np.hstack([np.ones((n, 1)), upper, np.zeros((n, 1))])
        slope = edge * (1 - edge)
        i = np.arange(n)
        own = np.maximum(edge[i, grades] - edge[i, grades + 1], 1e-12)
        pull = (slope[i, grades] - slope[i, grades + 1]) / own
        by_cut = np.zeros((n, top + 2))
        by_cut[i, grades] -= slope[i, grades] / own
        by_cut[i, grades + 1] += slope[i, grades + 1] / own
        steps = [np.bincount(columns, pull[rows], size) / n - 1e-5 * w, by_cut[:, 1:-1].sum(axis=0) / n]
        for k, (value, g) in enumerate(zip((w, cuts), steps)):
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
            value += 0.05 * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.99**t)) + 1e-8)
        cuts = np.sort(cuts)
    return w, cuts


def fit_severity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_rows: int = FIT_ROWS,
) -> Severity:
    """Fit on labelled documents; of more than ``max_rows`` labels, those with the lowest id hashes.

    Copies of a text count once, as toxic if one of them is marked so.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
        .orderBy(F.xxhash64("id"), "label").limit(max_rows)
    )
    marked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    @F.arrow_udf("array<binary>")
    def found(column: pa.Array) -> pa.Array:
        return pa.array([list(terms(t)) for t in utf8(column)], pa.list_(pa.binary()))

    sample = store(
        marked.groupBy("text").agg(F.max("label").cast("int").alias("label"))
        .select(F.xxhash64("text").alias("doc"), "label", found.asNondeterministic()("text").alias("terms")),
        "toxic-sample",
    )
    bad, all_docs = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    if not bad or bad == all_docs:
        return Severity({}, np.full(1, 30.0))
    counts = sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("label").alias("bad"), F.count(F.lit(1)).alias("n")
    )
    # How many standard deviations a term's toxic documents lie above their usual share.
    share = bad / all_docs
    excess = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    kept = counts.where((F.col("bad") >= MIN_DOCS) & (F.col("bad") > 0.5 * F.col("n")) & (excess > 4))
    names = [bytes(r[0]) for r in kept.orderBy(excess.desc(), "term").select("term").collect()]
    if not names:
        return Severity({}, np.full(1, 30.0))
    index = {t: i for i, t in enumerate(names)}
    known = F.broadcast(docs.sparkSession.createDataFrame([(t, i) for t, i in index.items()], "term binary, i int"))
    pairs = sample.select("doc", F.explode("terms").alias("term")).join(known, "term").select("doc", "i").toArrow()
    marks = sample.select("doc", "label").toArrow()
    order = np.argsort(ids := marks["doc"].to_numpy())
    rows = np.searchsorted(ids[order], pairs["doc"].to_numpy())
    label = marks["label"].to_numpy()[order]
    hits = np.bincount(rows, minlength=len(label))
    grades = np.where(label > 0, np.maximum(1, np.searchsorted(GRADE_STEPS, hits, "right")), 0)
    weights, cuts = fit_ordinal(rows, pairs["i"].to_numpy(), len(names), grades)
    return Severity({t: float(weights[i]) for t, i in index.items()}, cuts)


def severity(text: str | Column, model: Severity) -> Column:
    """Expected toxicity grade (``double``) of a text column; from ``TOXIC_FROM`` on it counts as toxic."""

    @F.arrow_udf("double")
    def grades(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.expected(t) for t in utf8(batch)], pa.float64())

    return grades.asNondeterministic()(text)
