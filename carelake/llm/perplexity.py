"""Quality rules: plain counts, and a perplexity band for each language.

A modified Kneser-Ney model over byte trigrams is counted by Spark over every
distinct text.  A trigram of bytes is its own 24-bit hash, so the model holds at most
2^24 entries however large the corpus is; it is kept as arrays sorted by that
hash and sent to the executors.  Documents far above the usual perplexity of
their language (noise, other scripts, tables) or far below it (repetition) are
rejected.  The band is centred at the median of the language and as wide as its
quartiles suggest, with an allowance for short texts, whose mean varies more.
Copies of a text count once in the model and in the bands, so that a text which
fills most of a language does not pass for the language itself.

Null and empty texts have no words and fail the plain rules.  Documents without
a language share a band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import store, utf8
from carelake.llm.profile import profile

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
# Half the width of a band, in standard deviations.
BAND_WIDTH = 3.0
# Up to so many languages, their bands are sent to all executors.
MAX_BROADCAST_BANDS = 10_000


def trigrams(data: bytes) -> np.ndarray:
    """The code of the trigram that ends at each byte; two line breaks stand before the text."""
    x = np.frombuffer(b"\n\n" + data, np.uint8).astype(np.int32)
    return (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]


def count_trigrams(docs: DataFrame, text_col: str) -> DataFrame:
    """(gram, n) over all texts, summed within each task before the shuffle."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return [(grams, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            codes = [trigrams(t) for t in utf8(batch.column(0))]
            parts.append(np.unique(np.concatenate(codes), return_counts=True))
            if len(parts) > 32:
                parts = merged(parts)
        if parts:
            [(grams, n)] = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.int32()), pa.array(n)], names=["gram", "n"])

    return docs.select(text_col).mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Absolute discounts for counts of one, two, and three or more."""
    n = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(float)
    if not n.all():
        return np.full(len(counts), 0.5)
    y = n[0] / (n[0] + 2 * n[1])
    d = np.clip([k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)], 0.05, [0.95, 1.9, 2.9])
    return d[np.minimum(counts, 3) - 1]


class KneserNey:
    """Interpolated modified Kneser-Ney model of the next byte after two others."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        # Lower orders count the different bytes seen before, not the occurrences.
        pairs, before = np.unique(grams & 0xFFFF, return_counts=True)
        singles, before_pair = np.unique(pairs & 0xFF, return_counts=True)
        self.low, (_, rest) = self._level(singles, before_pair, 0, np.full(len(singles), 1 / 256))
        self.floor = rest.sum() / 256 if len(rest) else 1 / 256
        self.singles, self.pairs, self.grams = singles, pairs, grams
        self.mid, self.mid_rest = self._level(pairs, before, 8, self._p1(pairs & 0xFF))
        self.high, self.high_rest = self._level(grams, counts, 8, self._p2(grams & 0xFFFF))

    @staticmethod
    def _level(keys, counts, shift, lower):
        """Probabilities of the keys, and what each context leaves to the lower order."""
        contexts, where = np.unique(keys >> shift if shift else keys * 0, return_inverse=True)
        taken = _discounts(counts)
        total = np.bincount(where, counts)
        rest = np.bincount(where, taken) / total
        return (counts - taken) / total[where] + rest[where] * lower, (contexts, rest)

    @staticmethod
    def _find(keys, values, wanted, missing):
        if not len(keys):
            return np.full(len(wanted), missing)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], missing)

    def _p1(self, singles):
        return self._find(self.singles, self.low, singles, self.floor)

    def _p2(self, pairs):
        seen = self._find(self.pairs, self.mid, pairs, np.nan)
        backed = self._find(*self.mid_rest, pairs >> 8, 1.0) * self._p1(pairs & 0xFF)
        return np.where(np.isnan(seen), backed, seen)

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each trigram's last byte."""
        seen = self._find(self.grams, self.high, grams, np.nan)
        backed = self._find(*self.high_rest, grams >> 8, 1.0) * self._p2(grams & 0xFFFF)
        return np.log(np.where(np.isnan(seen), backed, seen))

    def surprise(self, data: bytes) -> float:
        """Mean negative log probability per byte: the logarithm of the perplexity."""
        if not data:
            return 0.0
        if not hasattr(self, "_table"):
            self._table = np.full(1 << 24, np.nan, np.float32)
            self._table[self.grams] = self.log_probability(self.grams)
        codes = trigrams(data)
        found = self._table[codes]
        missing = np.isnan(found)
        if missing.any():
            found[missing] = self.log_probability(codes[missing])
        return -float(found.mean(dtype=np.float64))


def fit_model(docs: DataFrame, text_col: str = "text") -> Broadcast:
    """Count all distinct texts and send the model, of at most 2^24 entries, to the executors."""
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("_hash")).dropDuplicates(["_hash"])
    table = count_trigrams(texts, "text").toArrow()
    model = KneserNey(table["gram"].to_numpy(), table["n"].to_numpy())
    return docs.sparkSession.sparkContext.broadcast(model)


def measure(text: str | Column, model: Broadcast) -> Column:
    """Plain counts of a text and its mean surprise per byte, as a struct."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes", "surprise"]

    @F.arrow_udf(", ".join(f"{n} {'double' if n == 'surprise' else 'long'}" for n in names))
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [(*profile(t)[:5], len(t), model.value.surprise(t)) for t in utf8(batch)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            kinds = [pa.int64()] * 6 + [pa.float64()]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return counts.asNondeterministic()(text)


def surprise_bands(docs: DataFrame, model: Broadcast, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Median and spread of the surprise of each language's distinct texts."""

    @F.arrow_udf("double")
    def surprise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.value.surprise(t) for t in utf8(batch)], pa.float64())

    scored = docs.where(F.length(text_col) > 0).select(
        F.coalesce(F.col(lang_col), F.lit("")).alias("_lang"), F.xxhash64(text_col).alias("_hash"),
        surprise.asNondeterministic()(text_col).alias("s"),
    ).dropDuplicates(["_lang", "_hash"])
    quartiles = scored.groupBy("_lang").agg(F.percentile_approx("s", [0.25, 0.5, 0.75]).alias("q"))
    return quartiles.select(
        "_lang", F.col("q")[1].alias("_middle"), ((F.col("q")[2] - F.col("q")[0]) / 1.349).alias("_spread")
    )


def apply_rules(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All rows of ``docs`` with a struct ``quality``: counts, ``base_failed`` and ``kept``.

    An input column named ``quality`` is replaced.
    """
    model = fit_model(docs, text_col)
    bands = store(surprise_bands(docs, model, text_col, lang_col), "bands")
    # Usually a few rows: then the texts need no shuffle.
    if bands.count() <= MAX_BROADCAST_BANDS:
        bands = F.broadcast(bands)
    # The input's columns travel in one struct, so that their names can't clash with others.
    measured = docs.select(
        F.struct(*[c for c in docs.columns if c.lower() != "quality"]).alias("row"),
        F.coalesce(F.col(lang_col), F.lit("")).alias("_lang"), measure(text_col, model).alias("quality"),
    )
    q = F.col("quality")
    failed = (q["n_words"] < MIN_WORDS) | (q["n_repeat_words"] > MAX_REPEATED_SHARE * q["n_words"])
    # The surprise of single bytes varies, so the mean of a short text does.
    width = BAND_WIDTH * F.sqrt(F.col("_spread") ** 2 + 1 / F.greatest(q["n_bytes"], F.lit(1)))
    usual = F.coalesce(F.abs(q["surprise"] - F.col("_middle")) <= width, F.lit(True))
    return measured.join(bands, "_lang", "left").select(
        "row.*", q.withField("base_failed", failed).withField("kept", ~failed & usual).alias("quality"),
    )
