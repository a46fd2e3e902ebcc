"""Language model scores from a hashed, class-factored maximum-entropy model.

The chance of a word is that of its class, given the words before it, times that
of the word in its class. A word's class is a hash of its last two bytes, which
tell languages and word forms apart.  The softmax over classes sums weights of
hashed features: the class of the last word, that of the word before it (a skip
feature), and the pair of both.

Within a class, two more softmaxes choose the digits of the word's slot, a hash in
base 16.  Their features are hashes of whole words: the last one (n-gram feature) and
the one before it (skip feature), each with the digits chosen so far.  Without any such
weight, digits have the chances of plain word counts.  Words that share a slot weigh by
their counts in the training documents; a small constant leaves room in each slot for
unseen words.

The gradient of the classes depends on the corpus only through the counts of (two words
before, class).  Spark gathers those once over all training documents, and every
training round is a Spark job that sums gradients over them.  The gradient of the digits
needs the words themselves, so each of its few rounds is a Spark job over all training
texts.  Word counts grow with the
corpus and never leave Spark: documents keep to blocks, each block gets the counts
of its own words, and is scored with them.

Words are runs without ASCII white space, with A-Z in lower case; each text ends
with one more token.  Null and empty texts hold only that token.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.frames import store, utf8

CLASSES = 128
SKIPS = 64
PAIRS = 4096
#: Added to every count, so that unseen words have a chance.
SMOOTHING = 0.1
ROUNDS = 24
# Context counts have a row for each class, however large the corpus; so many
# tasks sum their gradient.  One more adds these up, so the driver gets 4 MB a round.
GRADIENT_TASKS = 8

DIGITS = 16
SLOTS = DIGITS * DIGITS
#: Rows of weights for the n-gram features of digits, and as many for the skip features.
WORD_ROWS = 1 << 16
WORD_ROUNDS = 2
# A task sends 16 MB of sums however many tokens it reads, so each reads many.
TOKENS_PER_TASK = 8_000_000
_PIECES = 8
_SLICE = 1 << 17
_ONES = np.ones(DIGITS, np.float32)

_END = b" "  # no word holds a space
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_classes(text: bytes) -> np.ndarray:
    """Class of every token of a lower-case text, the end included."""
    x = np.frombuffer(b" " + text + b" ", np.uint8)
    white = _WHITE[x]
    last = np.flatnonzero(~white[:-1] & white[1:])
    before = np.where(white[last - 1], 32, x[last - 1]).astype(np.uint32)
    codes = np.append(before << 8 | x[last], 0).astype(np.uint32)
    return (codes * np.uint32(2654435761) >> np.uint32(25)).astype(np.int64)


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key and class of all tokens of lower-case texts, and the tokens of each text.

    A key is 56 bits of the word's hash followed by the class.
    """
    words = [[*t.split(), _END] for t in texts]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64)
    classes = np.concatenate([word_classes(t) for t in texts]) if texts else np.zeros(0, np.int64)
    keys = (hashes >> np.uint64(8)).astype(np.int64) * CLASSES + classes
    return keys, classes, np.array([len(w) for w in words], np.int64)


def contexts(classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashed context of each token: the class before it, and the skipped class before that."""
    end = int(word_classes(b"")[0])
    starts = np.cumsum(sizes) - sizes
    one = np.concatenate([[end], classes[:-1]]) if len(classes) else classes
    two = np.concatenate([[end, end], classes[:-2]])[:len(classes)]
    one[starts], two[starts] = end, end
    two[starts[sizes > 1] + 1] = end
    return one * SKIPS + two % SKIPS


def count_words(blocks: DataFrame) -> DataFrame:
    """(block, key, n) for the words of each block; n counts those in training documents."""

    def merged(parts):
        keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return [(keys, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            block, train = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            texts = [t.lower() for t in utf8(batch.column(2))]
            for b in np.unique(block):
                own = np.flatnonzero(block == b)
                keys, _, sizes = word_keys([texts[i] for i in own])
                parts = found.setdefault(int(b), [])
                parts.append((keys, np.repeat(train[own].astype(np.int64), sizes)))
                if sum(len(k) for k, _ in parts[1:]) > 1 << 20:
                    found[int(b)] = merged(parts)
        for b, parts in found.items():
            [(keys, n)] = merged(parts)
            for i in range(0, len(keys), 1 << 17):
                k = keys[i:i + (1 << 17)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(k), b, np.int32)), pa.array(k), pa.array(n[i:i + (1 << 17)])],
                    names=["block", "key", "n"],
                )

    return blocks.select("block", "train", "text").mapInArrow(run, "block int, key long, n long")


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up packed counts by the class before; memory does not depend on the rows."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for before, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            n = np.frombuffer(packed, np.int64)
            sums[before] = sums[before] + n if before in sums else n
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([n.tobytes() for n in sums.values()])], names=["before", "n"]
        )


def count_contexts(blocks: DataFrame) -> DataFrame:
    """(before, n) over the training documents: for each class before a token, the packed
    counts of the skipped class and the token's class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * SKIPS * CLASSES, np.int64)
        for batch in batches:
            found = [word_classes(t.lower()) for t in utf8(batch.column(0))]
            classes = np.concatenate(found)
            cells = contexts(classes, np.array([len(c) for c in found])) * CLASSES + classes
            total += np.bincount(cells, minlength=len(total))
        table = total.reshape(CLASSES, -1)
        used = np.flatnonzero(table.any(axis=1))
        if len(used):
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array([table[i].tobytes() for i in used])], names=["before", "n"]
            )

    schema = "before int, n binary"
    parts = blocks.where("train").select("text").mapInArrow(run, schema)
    # Two steps, so that the last task for a class adds up few rows however many tasks counted.
    return (
        parts.repartition("before", F.spark_partition_id() % 16).mapInArrow(_sum_counts, schema)
        .repartition("before").mapInArrow(_sum_counts, schema)
    )


class Weights(NamedTuple):
    """Weights of the class softmax, one row of classes for each hashed feature."""

    bias: np.ndarray
    before: np.ndarray
    skip: np.ndarray
    pair: np.ndarray

    def log_chances(self, context: np.ndarray) -> np.ndarray:
        """Natural logarithms of the chances of all classes in each context."""
        x = self.bias + self.before[context // SKIPS] + self.skip[context % SKIPS] + self.pair[pair_feature(context)]
        x -= x.max(axis=1, keepdims=True)
        return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def pair_feature(context: np.ndarray) -> np.ndarray:
    return context * 40503 % 65521 % PAIRS


def train(counts: DataFrame, rounds: int = ROUNDS) -> Weights:
    """Fit the class softmax; every round sums the gradient over the stored context counts."""
    sizes = (1, CLASSES, SKIPS, PAIRS)
    w = Weights(*(np.zeros((k, CLASSES)) for k in sizes))
    first, second = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]

    def gradient(weights: Weights):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            g, tokens = [np.zeros((k, CLASSES)) for k in sizes], 0
            for batch in batches:
                for before, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    n = np.frombuffer(packed, np.int64).reshape(SKIPS, CLASSES)
                    context = before * SKIPS + np.arange(SKIPS)
                    total = n.sum(axis=1, keepdims=True)
                    pull = n - total * np.exp(weights.log_chances(context))
                    tokens += int(total.sum())
                    g[0] += pull.sum(axis=0)
                    g[1][before] += pull.sum(axis=0)
                    g[2] += pull
                    np.add.at(g[3], pair_feature(context), pull)
            yield one_row(np.concatenate(g), tokens)

        return run

    def one_row(g: np.ndarray, tokens: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([g.tobytes()]), pa.array([tokens])], names=["g", "tokens"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        g, tokens = np.zeros((sum(sizes), CLASSES)), 0
        for batch in batches:
            for part, n in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                g += np.frombuffer(part.as_buffer(), float).reshape(g.shape)
                tokens += n
        yield one_row(g, tokens)

    counts, schema = counts.coalesce(GRADIENT_TASKS), "g binary, tokens long"
    for t in range(1, rounds + 1):
        parts = counts.mapInArrow(gradient(Weights(*(x.astype(np.float32) for x in w))), schema)
        total = parts.repartition(1).mapInArrow(add, schema).first()
        if total is None or not total.tokens:
            break
        flat = np.frombuffer(total.g).reshape(-1, CLASSES) / total.tokens
        rate = 0.5 * (1 - (t - 1) / rounds)
        for k, g in enumerate(np.split(flat, np.cumsum(sizes)[:-1])):
            g = g - 1e-7 * w[k]
            first[k] = 0.8 * first[k] + 0.2 * g
            second[k] = 0.95 * second[k] + 0.05 * g * g
            w[k][:] += rate * first[k] / (1 - 0.8**t) / (np.sqrt(second[k] / (1 - 0.95**t)) + 1e-7)
    return w


class WordSlots:
    """Softmaxes over the two digits of a word's slot in its class.

    ``mass`` holds the smoothed word counts of all slots, by class; ``weights`` a row of
    digits for each hashed n-gram feature and each hashed skip feature.
    """

    def __init__(self, mass: np.ndarray, weights: np.ndarray | None = None):
        self.mass = mass.astype(float)
        slots = self.mass.reshape(CLASSES, DIGITS, DIGITS)
        first = slots.sum(axis=2)
        self.plain = [
            np.log(first / first.sum(axis=1, keepdims=True)).astype(np.float32),
            np.log(slots / first[:, :, None]).reshape(-1, DIGITS).astype(np.float32),
        ]
        self.weights = np.zeros((2, WORD_ROWS, DIGITS), np.float32) if weights is None else weights

    def choices(self, keys: np.ndarray, before: np.ndarray, skipped: np.ndarray) -> Iterator[tuple]:
        """For both digits of each word: the digit, its two rows of weights, and the chances of all digits."""
        slot = slot_of(keys)
        for place, (node, digit) in enumerate([(slot // SLOTS, slot // DIGITS % DIGITS), (slot // DIGITS, slot % DIGITS)]):
            rows = [_feature_rows(words, node * 4 + place * 2 + kind) for kind, words in enumerate((before, skipped))]
            x = self.plain[place][node]
            x += self.weights[0][rows[0]]
            x += self.weights[1][rows[1]]
            np.exp(x, out=x)
            x /= (x @ _ONES)[:, None]
            yield digit, rows, x

    def log_chances(self, keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural logarithm of the chance of each word's slot in its class."""
        found = [np.zeros(0)]
        for part in _slices(keys, *words_before(keys, sizes)):
            here = np.arange(len(part[0]))
            found.append(sum(np.log(np.maximum(x[here, digit], 1e-30), dtype=float) for digit, _, x in self.choices(*part)))
        return np.concatenate(found)


def slot_of(keys: np.ndarray) -> np.ndarray:
    """Number of each word's slot, counted through all classes."""
    return (keys & (CLASSES - 1)) * SLOTS + (keys >> (CLASSES.bit_length() - 1) & (SLOTS - 1))


def words_before(keys: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the word before each token and of the one before that; texts start after two ends."""
    end = word_keys([b""])[0]
    starts = np.cumsum(sizes) - sizes
    one, two = (np.concatenate([np.repeat(end, k), keys])[:len(keys)] for k in (1, 2))
    one[starts], two[starts] = end[0], end[0]
    two[starts[sizes > 1] + 1] = end[0]
    return one, two


def _feature_rows(words: np.ndarray, node: np.ndarray) -> np.ndarray:
    mixed = words * np.int64(0x1E3779B97F4A7C15) ^ node * np.int64(0x632BE59BD9B4E019)
    return (mixed * np.int64(0x2545F4914F6CDD1D) >> np.int64(24)) & (WORD_ROWS - 1)


def _slices(*columns: np.ndarray, size: int = _SLICE) -> Iterator[list[np.ndarray]]:
    for i in range(0, len(columns[0]), size):
        yield [c[i:i + size] for c in columns]


def train_words(texts: DataFrame, mass: np.ndarray, tokens: int, rounds: int = WORD_ROUNDS) -> WordSlots:
    """Fit the weights of the digits to all ``texts``, which hold ``tokens`` tokens.

    Every round sums, for each weight, how often its feature and digit were seen and how
    often the model expects them; their difference is the gradient.  The step is half the
    logarithm of their ratio, as two features share each choice.
    """
    model = WordSlots(mass)
    context = texts.sparkSession.sparkContext
    cells = WORD_ROWS * DIGITS
    texts = texts.coalesce(max(1, tokens // TOKENS_PER_TASK))

    def compare(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, 2, cells))
            # Used again for every slice, as new memory of this size costs about as much as the sums.
            places, chances = np.empty((_SLICE, DIGITS), np.int64), np.empty((_SLICE, DIGITS))
            for batch in batches:
                keys, _, sizes = word_keys([t.lower() for t in utf8(batch.column(0))])
                for part in _slices(keys, *words_before(keys, sizes)):
                    k = len(part[0])
                    for digit, rows, x in shared.value.choices(*part):
                        chances[:k] = x
                        for kind, row in enumerate(rows):
                            first = row * DIGITS
                            sums[kind, 0] += np.bincount(first + digit, minlength=cells)
                            np.add(first[:, None], np.arange(DIGITS), out=places[:k])
                            sums[kind, 1] += np.bincount(places[:k].ravel(), chances[:k].ravel(), cells)
            pieces = np.split(sums.astype(np.float32), _PIECES, axis=2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_PIECES), pa.int32()), pa.array([p.tobytes() for p in pieces])], names=["piece", "sums"]
            )

        return run

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(packed.as_buffer(), np.float32).reshape(2, 2, -1)
                total[piece] = total.get(piece, 0) + part.astype(float)
        for piece, sums in total.items():
            step = (np.log((sums[:, 0] + 2) / (sums[:, 1] + 2)) / 2).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([step.tobytes()])], names=["piece", "step"])

    for _ in range(rounds if tokens else 0):
        shared = context.broadcast(model)
        summed = texts.mapInArrow(compare(shared), "piece int, sums binary").repartition(_PIECES, "piece")
        found = sorted(summed.mapInArrow(steps, "piece int, step binary").collect())
        step = np.concatenate([np.frombuffer(r.step, np.float32).reshape(2, -1) for r in found], axis=1)
        model = WordSlots(mass, model.weights + step.reshape(model.weights.shape))
        shared.unpersist()
    return model


def score(docs: DataFrame, train_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all documents with a model learned from those where ``train_col`` is true.

    Returns the id as ``doc_id`` with ``n_tokens``, ``n_known`` (tokens that
    training documents hold), ``train_tokens``, ``base_score`` (log10 chance under
    plain smoothed word counts) and ``score`` (that of the model).
    """
    blocks = store(
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(train_col), F.lit(False)).alias("train"),
                    F.col(text_col).alias("text"), F.spark_partition_id().alias("block")),
        "blocks",
    )
    same = Window.partitionBy("key")
    words = store(
        count_words(blocks).select("block", "key", F.sum("n").over(same).alias("n"),
                                   (F.min("block").over(same) == F.col("block")).alias("first")),
        "words",
    )
    totals = np.zeros((2, CLASSES * SLOTS))
    by_slot = words.where("first AND n > 0").groupBy(F.pmod("key", F.lit(CLASSES * SLOTS)).alias("s"))
    for s, n, different in by_slot.agg(F.sum("n"), F.count(F.lit(1))).collect():
        totals[:, slot_of(np.int64(s))] = n, different
    log_chances = train(store(count_contexts(blocks), "contexts")).log_chances(np.arange(CLASSES * SKIPS))
    tokens, different = totals.sum(axis=1)
    # One more word in each slot stands for the unseen ones.
    mass = totals[0] + SMOOTHING * (totals[1] + 1)
    slots = train_words(blocks.where("train").select("text"), mass, int(tokens))
    model = docs.sparkSession.sparkContext.broadcast((log_chances.astype(np.float32), slots))
    kind = blocks.schema["doc_id"].dataType.simpleString()

    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        class_chances, slots = model.value
        order = np.argsort(known := counts["key"].to_numpy())
        known, n = known[order], counts["n"].to_numpy()[order]
        rows = []
        for batch in texts.to_batches(max_chunksize=500):
            keys, classes, sizes = word_keys([t.lower() for t in utf8(batch.column("text"))])
            c = n[np.searchsorted(known, keys)]
            base = np.log10((c + SMOOTHING) / (tokens + SMOOTHING * (different + 1)))
            inside = np.log((c + SMOOTHING) / slots.mass[slot_of(keys)]) + slots.log_chances(keys, sizes)
            full = (inside + class_chances[contexts(classes, sizes), classes]) / np.log(10)
            starts = np.cumsum(sizes) - sizes
            rows.append([sizes, *(np.add.reduceat(x, starts) for x in ((c > 0).astype(np.int64), base, full))])
        sizes, hits, base, full = (np.concatenate(x) for x in zip(*rows)) if rows else [np.zeros(0)] * 4
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": sizes.astype(np.int64), "n_known": hits.astype(np.int64),
            "train_tokens": np.full(len(sizes), tokens, np.int64), "base_score": base, "score": full,
        })

    return blocks.select("block", "doc_id", "text").groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
