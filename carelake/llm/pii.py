"""Personal data in texts: plain patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
their usual form.  A linear-chain conditional random field, trained on a small labelled
table, also knows other forms, and numbers that run into each other so that no
pattern fits.  It tags the words around each digit and ``@`` by the shape of the word
and of its neighbours.  What it finds counts if its digits are possible for the kind
and it overlaps nothing that a pattern found.

Null and empty texts hold nothing.  Texts are read whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm import crf
from carelake.llm.frames import utf8
from carelake.llm.pii_examples import luhn_valid

KINDS = ("email", "ip", "card", "phone")
# Labelled texts that the field is trained on at most.
FIT_ROWS = 10_000
# Features of fewer words count alike, as do those that the labelled texts lack.
COMMON = 3
SPAN_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"

_LOCAL = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number starts where no digit stands before it, so long ones are read once.
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: bytes) -> str:
    return bytes(c for c in text if 48 <= c < 58).decode()


def _emails(data: bytes) -> Iterator[tuple[int, int]]:
    done, at = 0, data.find(b"@")
    while at >= 0:
        start = at
        while start > done and data[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(data, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = data.find(b"@", max(done, at + 1))


def possible(kind: str, text: bytes) -> bool:
    """Whether a text can be data of a kind, whatever separates its digits."""
    if kind == "email":
        return b"@" in text.strip(b"@")
    if kind == "ip":
        parts = re.findall(rb"[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip(b"0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    digits = _digits(text)
    return 7 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn_valid(digits)


def by_pattern(data: bytes) -> list[tuple[int, int, int]]:
    """(kind number, start, end) in bytes of what the patterns find, by kind and start."""
    found = [(0, *span) for span in _emails(data)]
    found += [(1, *m.span()) for m in _IP.finditer(data) if possible("ip", m[0])]
    found += [(2, *m.span()) for m in _CARD.finditer(data) if m.end() - m.start() >= 16
              and 16 <= len(d := _digits(m[0])) <= 19 and luhn_valid(d)]
    return found + [(3, *m.span()) for m in _PHONE.finditer(data) if 8 <= len(_digits(m[0])) <= 15]


# --- words and their features ---------------------------------------------------

_WHITE, _MARKS = np.zeros(256, bool), np.zeros(256, bool)
_WHITE[list(b" \t\n\v\f\r")] = True
_MARKS[list(b"0123456789@")] = True
_SHAPES = bytes(57 if 48 <= c < 58 else 65 if 65 <= c < 91 else 97 if 97 <= c < 123 or c > 127 else c for c in range(256))
_EDGES = b".,;:!?\"'<>[]"
# Neighbours whose shape counts, as places relative to the word.
_PLACES = (-2, -1, 0, 1, 2)


class Words(NamedTuple):
    """Words near a digit or ``@``: number, start and end of each, and how many follow each other in each run."""

    number: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray


def words_near_marks(data: bytes) -> Words | None:
    """The words with a digit or ``@`` and those next to them; ``starts`` and ``ends`` are those of all words."""
    text = np.frombuffer(data, np.uint8)
    marks = np.flatnonzero(_MARKS[text])
    if not len(marks):
        return None
    edges = np.flatnonzero(np.diff(~_WHITE[text], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    marked = np.unique(np.searchsorted(starts, marks, "right") - 1)
    near = np.unique(np.concatenate([marked - 1, marked, marked + 1]))
    near = near[(near >= 0) & (near < len(starts))]
    runs = np.flatnonzero(np.diff(near, prepend=-9, append=near[-1] + 9) > 1)
    return Words(near, starts, ends, np.diff(runs))


def features(word: bytes) -> tuple[bytes, ...]:
    """What counts of a word: its shape, the shape without repeats, its digits, and itself if it has none."""
    core = word.strip(_EDGES)
    shape = core.translate(_SHAPES)
    short = re.sub(rb"(.)\1+", rb"\1", shape) if len(shape) < 100 else b"long"
    digits = shape.count(b"9")
    return (
        b"s" + (shape if digits and len(shape) < 25 else b""), b"c" + short, b"d%d" % min(digits, 20),
        b"w" + (b"" if digits or len(core) > 12 else core.lower()),
    )


def _neighbours(data: bytes, words: Words) -> tuple[list[bytes], np.ndarray]:
    """Distinct words around the given ones, and for each word and place the number of the word there."""
    places = words.number[:, None] + np.array(_PLACES)
    there = (places >= 0) & (places < len(words.starts))
    wanted, which = np.unique(np.where(there, places, -1), return_inverse=True)
    texts = [data[words.starts[i]:words.ends[i]] if i >= 0 else b"" for i in wanted.tolist()]
    return texts, which.reshape(places.shape)


class Tagger(NamedTuple):
    """A trained field: the number of each common feature at a place, weights by number and tag, the chain of tags.

    Number 0 stands for all other features.
    """

    numbers: dict[bytes, int]
    weights: np.ndarray
    chain: crf.Chain


def tag_chain() -> crf.Chain:
    """Tag 0 is no data; 1 + 2k starts data of kind k and 2 + 2k continues it."""
    tags = np.arange(1 + 2 * len(KINDS))
    inside = (tags > 0) & (tags % 2 == 0)
    follows = (tags[:, None] == tags) | (tags[:, None] == tags - 1)
    return crf.Chain(np.where(inside & ~follows, crf.FORBIDDEN, 0.0), np.where(inside, crf.FORBIDDEN, 0.0))


def fit_tagger(labelled: DataFrame, max_rows: int = FIT_ROWS) -> Tagger:
    """Train on ``text`` and ``spans`` (kind, start, end in characters); of more rows, those with the lowest hash."""
    table = labelled.select("text", "spans").where("text IS NOT NULL").orderBy(F.xxhash64("text"), "text").limit(max_rows)
    rows: list[list[bytes]] = []
    tags: list[int] = []
    lengths: list[int] = []
    for text, spans in zip(*table.toArrow().to_pydict().values()):
        data = text.encode()
        words = words_near_marks(data)
        if words is None:
            continue
        tag = np.zeros(len(words.starts), int)
        for s in spans or ():
            start, end = len(text[:s["start"]].encode()), len(text[:s["end"]].encode())
            held = np.flatnonzero((words.starts < end) & (words.ends > start))
            tag[held] = 2 + 2 * KINDS.index(s["kind"])
            tag[held[:1]] -= 1
        texts, which = _neighbours(data, words)
        known = [features(t) for t in texts]
        rows += [[b"%d" % p + f for p, w in zip(_PLACES, word) for f in known[w]] for word in which.tolist()]
        tags += tag[words.number].tolist()
        lengths += words.lengths.tolist()
    if not rows:
        return Tagger({}, np.zeros((1, 1 + 2 * len(KINDS))), tag_chain())
    seen = Counter(f for row in rows for f in row)
    numbers = {f: i for i, f in enumerate((f for f, n in seen.items() if n >= COMMON), 1)}
    found = np.array([[numbers.get(f, 0) for f in row] for row in rows])
    weights, chain = crf.fit(found, len(numbers) + 1, np.array(tags), np.array(lengths), tag_chain())
    return Tagger(numbers, weights, chain)


# --- finding ----------------------------------------------------------------------

def by_tagger(texts: list[bytes], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """(kind number, start, end) in bytes of the tagged data of each text; all texts are decoded together."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    numbers = tagger.numbers

    @lru_cache(100_000)
    def share(word: bytes) -> np.ndarray:
        """What a word adds to the scores of tags, by the place it stands at."""
        known = features(word)
        return tagger.weights[[[numbers.get(b"%d" % p + f, 0) for f in known] for p in _PLACES]].sum(axis=1)

    parts = []
    for i, data in enumerate(texts):
        words = words_near_marks(data)
        if words is not None:
            near, which = _neighbours(data, words)
            shares = np.array([share(w) for w in near])
            parts.append((i, words, sum(shares[which[:, k], k] for k in range(len(_PLACES)))))
    if not parts:
        return out
    tags = tagger.chain.best(np.concatenate([p[2] for p in parts]), np.concatenate([p[1].lengths for p in parts]))
    done = 0
    for i, words, scores in parts:
        tag = tags[done:done + len(scores)]
        done += len(scores)
        begins = np.flatnonzero(tag % 2 == 1)
        # Data ends before the next word that does not continue it.
        breaks = np.append(np.flatnonzero((tag % 2 == 1) | (tag == 0)), len(tag))
        for b, e in zip(begins, breaks[np.searchsorted(breaks, begins, "right")]):
            kind = int(tag[b]) // 2
            start, end = int(words.starts[words.number[b]]), int(words.ends[words.number[e - 1]])
            piece = re.search(rb"[+(]*[A-Za-z0-9\x80-\xff](?s:.*)[A-Za-z0-9\x80-\xff]", texts[i][start:end])
            if piece and possible(KINDS[kind], piece[0]):
                out[i].append((kind, start + piece.start(), start + piece.end()))
    return out


def _merge(patterns: list[tuple[int, int, int]], tagged: list[tuple[int, int, int]]) -> list[tuple[int, int, int, bool]]:
    """What patterns found, and tagged data that overlaps none of it, by kind and start."""
    taken = sorted((s, e) for _, s, e in patterns)
    starts = [s for s, _ in taken]
    # Spans of different kinds can overlap, so the furthest end so far counts.
    ends = np.maximum.accumulate([e for _, e in taken]) if taken else []
    free = []
    for kind, s, e in tagged:
        before = int(np.searchsorted(starts, e))
        if not before or ends[before - 1] <= s:
            free.append((kind, s, e, False))
    return sorted([(*p, True) for p in patterns] + free)


def find(text: str | Column, tagger: Tagger) -> Column:
    """Personal data of a text column: kind, start and end in characters, and whether a pattern found it."""

    @F.arrow_udf(SPAN_TYPE)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, rows = utf8(batch), []
            for data, tagged in zip(texts, by_tagger(texts, tagger)):
                found = _merge(by_pattern(data), tagged)
                if found and not data.isascii():
                    # Characters up to each byte.
                    place = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
                    found = [(k, int(place[s]), int(place[e]), p) for k, s, e, p in found]
                rows.append([{"kind": KINDS[k], "start": s, "end": e, "by_pattern": p} for k, s, e, p in found])
            yield pa.array(rows, pa.list_(pa.struct([
                ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())
            ])))

    return spans.asNondeterministic()(text)
