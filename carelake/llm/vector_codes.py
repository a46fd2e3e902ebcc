"""Compression of vectors to short codes, with codebooks learned by member-resident Lloyd rounds.

Vectors of whole numbers are cut into equal consecutive parts, and each part is
replaced by the number of the nearest entry of its position's codebook.  Parts live
with their entry: rows are dealt by (position, entry, salt), where salts keep an
owner's members bounded however many parts share an entry.  In a round every owner
sums its resident members for the new entry; then each part looks for its nearest new
entry, and only those that change it migrate in the next shuffle.

Codebooks start as the parts of the vectors with the smallest ids (of equal ids the
smaller vector; a missing id comes last).  Entries that no part uses stay as they are.
Distances are exact; of equally near entries the first wins.  Rows without a vector,
and those whose length is not the most common one, are left out.  Vectors that can't
be cut evenly are filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import store
from carelake.llm.vectors import matrix, of_common_length, sum_over_rows

# Members that an owner has on average at most.
MEMBERS = 1_000
_CELLS = 1 << 20
_PART = "row long, position int, entry int, salt int, moved boolean, part binary"


def cut(x: np.ndarray, parts: int) -> np.ndarray:
    """Rows cut into equal consecutive parts: an array (row, part, component)."""
    width = -(-x.shape[1] // parts)
    return np.pad(x, ((0, 0), (0, width * parts - x.shape[1]))).reshape(len(x), parts, width)


def nearest(parts: np.ndarray, position: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry nearest to each part in its position's codebook, and the squared distance."""
    entry, distance = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
    step = max(1, _CELLS // books[0].size)
    for i in range(0, len(parts), step):
        s = slice(i, i + step)
        d = ((parts[s, None] - books[position[s]]) ** 2).sum(axis=2)
        entry[s] = d.argmin(axis=1)
        distance[s] = d[np.arange(len(d)), entry[s]]
    return entry, distance


def _parts(batch: pa.RecordBatch, width: int) -> np.ndarray:
    fixed = batch["part"].cast(pa.binary(4 * width))
    data = np.frombuffer(fixed.buffers()[1], "<i4").reshape(-1, width)
    return data[fixed.offset:fixed.offset + len(fixed)].astype(np.int64)


def _binary(parts: np.ndarray) -> pa.Array:
    data = pa.py_buffer(parts.astype("<i4").tobytes())
    return pa.Array.from_buffers(pa.binary(4 * parts.shape[1]), len(parts), [None, data]).cast(pa.binary())


def _deal(vectors: DataFrame, books: np.ndarray, length: int, salts: int) -> DataFrame:
    """All parts of all vectors with their nearest entry."""
    parts = len(books)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = cut(matrix(batch["x"], length), parts)
            rows = np.repeat(batch["row"].to_numpy(), parts)
            position = np.tile(np.arange(parts, dtype=np.int32), len(pieces))
            flat = pieces.reshape(-1, pieces.shape[2])
            yield pa.RecordBatch.from_arrays([
                pa.array(rows), pa.array(position), pa.array(nearest(flat, position, books)[0]),
                pa.array((rows % salts).astype(np.int32)), pa.array(np.ones(len(rows), bool)), _binary(flat),
            ], ["row", "position", "entry", "salt", "moved", "part"])

    return vectors.select("row", "x").mapInArrow(split, _PART)


def _settle(parts: DataFrame) -> DataFrame:
    """Parts at their owners: those that changed entry are shuffled there, the others stay where they are."""
    moved = parts.where("moved").repartition("position", "entry", "salt")
    return parts.where("NOT moved").unionByName(store(moved, "moved-parts"))


def _means(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """New codebooks: each entry the floored mean of its members."""
    _, entries, width = books.shape

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((books.shape[0] * entries, width + 1), np.int64)
        owner = batch["position"].to_numpy() * entries + batch["entry"].to_numpy()
        order = np.argsort(owner, kind="stable")
        starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
        counted = np.pad(_parts(batch, width), ((0, 0), (0, 1)), constant_values=1)
        if len(starts):
            out[owner[order][starts]] = np.add.reduceat(counted[order], starts)
        return out.ravel()

    total = sum_over_rows(members, sums, books.shape[0] * entries * (width + 1), int)
    total = total.reshape(books.shape[0], entries, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)


def _reassign(members: DataFrame, books: np.ndarray) -> DataFrame:
    """Every part with its nearest entry in new codebooks, and whether that changed."""
    width = books.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry, distance = nearest(_parts(batch, width), batch["position"].to_numpy(), books)
            moved = pa.array(entry != batch["entry"].to_numpy())
            yield pa.RecordBatch.from_arrays([
                batch["row"], batch["position"], pa.array(entry), batch["salt"], moved, batch["part"],
                pa.array(distance),
            ], ["row", "position", "entry", "salt", "moved", "part", "distance"])

    return members.mapInArrow(assign, f"{_PART}, distance long")


def compress(
    rows: DataFrame, id_col: str, vector_col: str, parts: int = 16, entries: int = 64, rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, component).

    The table has the columns of ``rows`` without the vector, then ``code`` (the
    entry of each part in order) and ``error`` (squared distance between the vector
    and its code's entries); these two replace columns of the same name.
    """
    others = [c for c in rows.columns if c.lower() not in (vector_col.lower(), "code", "error")]
    named = rows.where(F.col(vector_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("columns"),
        F.col(id_col).alias("id"), F.col(vector_col).alias("x"),
    )
    # Stored, as the row numbers would differ if they were generated again.
    vectors, length, n = of_common_length(store(named, "vectors"), "x")
    if not n:
        empty = vectors.select("columns.*", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "x").limit(entries).select("x").toArrow()
    books = cut(matrix(first["x"].combine_chunks(), length), parts).transpose(1, 0, 2)

    members = store(
        _deal(vectors, books, length, -(-n // MEMBERS)).repartition("position", "entry", "salt"), "vector-parts"
    )
    for i in range(rounds):
        books = _means(members, books)
        parted = _reassign(members, books)
        if i < rounds - 1:
            members = _settle(store(parted.drop("distance"), "vector-parts"))
    if not rounds:
        parted = _reassign(members, books)
    codes = parted.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("position", "entry"))).getField("entry").alias("code"),
        F.sum("distance").alias("error"),
    )
    return vectors.select("row", "columns").join(codes, "row").select("columns.*", "code", "error"), books
