"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by a split pattern.  A minimal perfect hash over
the vocabulary resolves every pre-token that is itself a vocabulary entry.  The
others are merged from single bytes: neighbouring parts form a linked list, and
a heap yields the pair with the lowest rank (leftmost first) until no pair is
left.  Cost is n log n in the length of the pre-token.

Null and empty texts encode to an empty list, and null lists decode to an empty
text.  Decoding an encoded text gives back its bytes.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carelake.llm.frames import texts

#: The split pattern published with the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# White space as Unicode defines it; Python's own \s also takes four control characters.
UNICODE_SPACE = r"\p{White_Space}"
# A space inside a run of white space.  Elsewhere the split pattern always
# starts a new pre-token at a space, so the text can be cut there.
_SPACE_IN_RUN = re.compile(r"\s (?:\s|\Z)")


class Memo(dict):
    """Remembers what ``make`` returned for the keys used lately.

    Once ``size`` keys are new, the oldest generation is dropped; a key that is
    used again moves to the new one.  It holds at most twice ``size`` entries.
    """

    def __init__(self, make: Callable, size: int = 180_000):
        self.make, self.size, self.old = make, size, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class PerfectHash:
    """Minimal perfect hash: n keys fill exactly n slots.

    Keys are hashed into buckets.  Every bucket of several keys, largest first,
    gets the first displacement that sends its keys to free slots; a bucket of
    one key then names its slot directly (as a negative number).
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.moves = np.zeros(self.size, np.int64)
        slots: list[int | None] = [None] * self.size
        buckets: dict[int, list[int]] = {}
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        for i, h in enumerate(hashes):
            buckets.setdefault(h % self.size, []).append(i)
        free = self.size - 1
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                while slots[free] is not None:
                    free -= 1
                slots[free] = members[0]
                self.moves[bucket] = -free - 1
                continue
            move = 1
            while True:
                places = {self._place(hashes[i], move) for i in members}
                if len(places) == len(members) and all(slots[p] is None for p in places):
                    break
                move += 1
            for i in members:
                slots[self._place(hashes[i], move)] = i
            self.moves[bucket] = move
        self.order = slots

    def _place(self, h: int, move: int) -> int:
        return ((h >> 17) * (2 * move + 1) + (h & 0x1FFFF) * move * move) % 0x1FFFFFFFFFFFFFFF % self.size

    def slot(self, key: bytes) -> int:
        """The only slot where the key can be; the caller compares the key found there."""
        h = xxhash.xxh3_64_intdigest(key)
        move = int(self.moves[h % self.size])
        return -move - 1 if move < 0 else self._place(h, move)


class Codec:
    """Encodes and decodes single texts with one vocabulary of byte strings and ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.entries = list(ranks)
        self.hash = PerfectHash(self.entries)
        self.slots = [(self.entries[i], ranks[self.entries[i]]) for i in self.hash.order]
        self.pieces = {i: token for token, i in ranks.items()}
        self.pattern = pattern
        self._start()

    def _start(self) -> None:
        self._split = regex.compile(self.pattern.replace(r"[^\s", "[^" + UNICODE_SPACE)
                                    .replace(r"\s", UNICODE_SPACE)
                                    .replace(r"\S", r"\P{White_Space}")).findall
        self._memo = Memo(self._chunk)
        self._pre_tokens = Memo(self.token_ids)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("_split", "_memo", "_pre_tokens")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._start()

    def token_ids(self, pre_token: str) -> bytes:
        """Packed ids of one pre-token: its own when it is in the vocabulary, else of merged bytes."""
        piece = pre_token.encode()
        token, rank = self.slots[self.hash.slot(piece)]
        return array("i", [rank] if token == piece else self._merge(piece)).tobytes()

    def _merge(self, piece: bytes) -> list[int]:
        """Merge linked bytes; ``ends[i]`` is where the part that starts at i ends."""
        n, rank_of = len(piece), self.ranks.get
        ends = list(range(1, n + 1))
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank_of(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = ends[i]
            if middle is None or middle >= end or ends[middle] != end:
                continue  # one of the two parts has been merged since
            ends[i], ends[middle] = end, None
            if end < n:
                before[end] = i
                if (r := rank_of(piece[i:ends[end]])) is not None:
                    heapq.heappush(heap, (r, i, ends[end]))
            if i and (r := rank_of(piece[before[i]:end])) is not None:
                heapq.heappush(heap, (r, before[i], end))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i:ends[i]]])
            i = ends[i]
        return ids

    def _chunk(self, chunk: str) -> bytes:
        # Most chunks are a space and letters: a single pre-token.
        if chunk[:1] == " " and chunk[1:].isalpha():
            return self._pre_tokens[chunk]
        return b"".join(map(self._pre_tokens.__getitem__, self._split(chunk)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        if not text:
            return b""
        if _SPACE_IN_RUN.search(text):
            return self._chunk(text)
        first, *rest = text.split(" ")
        return b"".join(map(self._memo.__getitem__, [first, *map(" ".__add__, rest)]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load_codec(spark: SparkSession, path: str) -> Broadcast:
    """Build the codec once and send it to the executors; its size is that of the vocabulary."""
    return spark.sparkContext.broadcast(Codec(read_ranks(path)))


def encode(text: str | Column, codec: Broadcast) -> Column:
    """Token ids (``array<int>``) of a text column."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            packed = [codec.value.encode(t) for t in texts(batch)]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            yield pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32))
            )

    return ids.asNondeterministic()(text)


def decode(ids: str | Column, codec: Broadcast) -> Column:
    """UTF-8 bytes (``binary``) of a column of token ids."""

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            flat, sizes = batch.flatten().to_numpy(), pc.list_value_length(batch).fill_null(0).to_numpy()
            ends = np.cumsum(sizes)
            rows = [flat[a:b].tolist() for a, b in zip(ends - sizes, ends)]
            yield pa.array(map(codec.value.decode, rows), pa.binary())

    return data.asNondeterministic()(ids)
