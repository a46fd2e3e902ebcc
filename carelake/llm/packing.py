"""Order-preserving packing of documents into fixed-length training sequences.

The documents of a partition, in their order and each followed by an end id,
form one stream of token ids.  A dynamic program chooses where to cut it into
windows of at most ``length`` tokens: the cost is the padding of every window
plus a penalty for cuts inside a document, lower at the end of a sentence.  With
best(i) the lowest cost of the stream up to cut i at token t(i),

    best(i) = penalty(i) + length - t(i) + min over t(i) - t(j) <= length of (best(j) + t(j)),

and a queue of rising minima gives that minimum in constant time per cut.

Partitions are packed independently, each in bounded memory.  The rest of a
partition, too short for a window, is split into lengths that are powers of
two, which need no padding.  A null text is packed like an empty one: only its
end id.  Repeated rows are packed once each.  An empty table gives no pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.llm.bpe import SPLIT_PATTERN, read_ranks
from carelake.llm.frames import texts

SENTENCE_PENALTY = 2
WORD_PENALTY = 8
# Inside long sentences, a cut is considered every so many tokens.
GRID = 64
# Tokens gathered before windows are chosen.
STREAM = 1 << 20


class Tokenizer:
    """A byte-level vocabulary that turns texts into ids and knows which ids end a sentence."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        size = max(ranks.values()) + 1
        self.lengths = np.zeros(size, np.int32)
        self.ends_sentence = np.zeros(size, bool)
        for token, i in ranks.items():
            self.lengths[i] = len(token)
            self.ends_sentence[i] = token.endswith((b".", b"!", b"?", b"\n", "。".encode()))
        self._encoding = None

    def __getstate__(self):
        return self.__dict__ | {"_encoding": None}

    def ids(self, text: str) -> list[int]:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding(
                "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}
            )
        return self._encoding.encode_ordinary(text)


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a rank file once and send it to the executors; its size is that of the vocabulary."""
    return spark.sparkContext.broadcast(Tokenizer(read_ranks(path)))


def choose_cuts(ends: list[int], penalties: list[float], length: int) -> list[int]:
    """The cheapest cuts of a stream: a rising subset of ``ends`` that closes with the last one.

    ``ends`` are the allowed cuts, at most ``length`` apart; their first is 0.
    """
    best, back = [0.0] * len(ends), [0] * len(ends)
    queue = deque([(0.0, 0, 0)])  # (best + end, end, index): rising in all three
    for i in range(1, len(ends)):
        end = ends[i]
        while end - queue[0][1] > length:
            queue.popleft()
        low, _, back[i] = queue[0]
        value = low + penalties[i] + length
        best[i] = value - end
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, end, i))
    cuts, i = [], len(ends) - 1
    while i:
        cuts.append(ends[i])
        i = back[i]
    return cuts[::-1]


class _Packer:
    """Holds the open end of one partition's stream."""

    def __init__(self, tokenizer: Tokenizer, length: int, end_id: int):
        self.tokenizer, self.length, self.end_id = tokenizer, length, end_id
        self.sequence = TaskContext.get().partitionId() << 33 if TaskContext.get() else 0
        # Documents not wholly packed: id, token ids, tokens packed before.
        self.open: list[tuple] = []
        self.waiting = 0

    def add(self, doc_id, text: str) -> None:
        ids = np.array([*self.tokenizer.ids(text), self.end_id], np.uint32)
        self.open.append((doc_id, ids, 0))
        self.waiting += len(ids)

    def _cuts(self) -> list[int]:
        ends, penalties, at = [np.zeros(1, np.int64)], [np.zeros(1)], 0
        for _, ids, done in self.open:
            rest = ids[done:]
            cost = np.full(len(rest), np.inf)
            cost[GRID - 1::GRID] = WORD_PENALTY
            cost[:-1][self.tokenizer.ends_sentence[rest[:-1]]] = SENTENCE_PENALTY
            cost[-1] = 0
            allowed = np.flatnonzero(cost < np.inf)
            ends.append(allowed + at + 1)
            penalties.append(cost[allowed])
            at += len(rest)
        return choose_cuts(np.concatenate(ends).tolist(), np.concatenate(penalties).tolist(), self.length)

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of the windows that are complete; all that is left when ``last``."""
        if not self.open:
            return []
        cuts = self._cuts()
        start = cuts[-2] if len(cuts) > 1 else 0
        if not last:
            cuts = cuts[:-1]
        elif (rest := cuts.pop() - start) > 0:
            for k in range(rest.bit_length() - 1, -1, -1):
                if rest >> k & 1:
                    start += 1 << k
                    cuts.append(start)
        pieces, at, begin = [], 0, 0
        documents = iter(self.open)
        doc_id, ids, done = next(documents)
        for cut in cuts:
            while begin < cut:
                if done == len(ids):
                    doc_id, ids, done = next(documents)
                take = min(cut - begin, len(ids) - done)
                pieces.append((doc_id, done, take, ids[done:done + take].astype("<u4").tobytes(),
                               len(ids), self.sequence, begin - at))
                begin, done = begin + take, done + take
            at = cut
            self.sequence += 1
        self.open = [(doc_id, ids, done)] * (done < len(ids)) + list(documents)
        self.waiting -= begin
        return pieces


def pack(
    docs: DataFrame, tokenizer: Broadcast, id_col: str = "doc_id", text_col: str = "text",
    length: int = 2048, end_id: int = 1,
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens (at least 64), in their order.

    Returns one row per piece of a document: its id, ``start`` (tokens of the
    document before the piece), ``length``, ``token_ids`` (packed little-endian
    unsigned 32-bit integers), ``doc_tokens`` (with the end id), ``sequence_id``
    and ``offset`` in the sequence.
    """
    if length < GRID:
        raise ValueError(f"length must be at least {GRID}")
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = StructType([source.schema["doc_id"]])
    for name in ("start", "length"):
        schema = schema.add(name, "long")
    schema = schema.add("token_ids", "binary")
    for name in ("doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, kind = _Packer(tokenizer.value, length, end_id), None

        def rows(last: bool) -> pa.RecordBatch:
            columns = list(zip(*packer.pack(last), strict=True)) or [[]] * 7
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=schema.names
            )

        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
                packer.add(doc_id, text)
                if packer.waiting >= STREAM:
                    yield rows(last=False)
        if kind is not None:
            yield rows(last=True)

    return source.mapInArrow(run, schema)
