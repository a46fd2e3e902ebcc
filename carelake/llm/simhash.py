"""Near-duplicate documents by SimHash and ball hashing.

A fingerprint has 64 bits, each the majority over the hashes of the text's word
shingles.  To find all fingerprints within a distance of d bits without comparing
pairs, every distinct fingerprint is sent to all its variants within half of d:
two fingerprints meet at a common variant exactly when their distance is at most
d.  A variant has few fingerprints near it however large a group of copies is,
and copies share a single fingerprint.

Texts without words have the fingerprint zero and match each other.  Shorter
texts than a shingle are one shingle.  Null texts are empty.  Rows with a null id
take part, but can't name a component unless all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.frames import shuffled, store, utf8

# Shingle hashes whose bits are counted at once.
_BLOCK = 1 << 14
# Variants of fingerprints that one task makes.
VARIANTS_PER_TASK = 2_000_000


def text_fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one text, as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        block = hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """The SimHash (``bigint``) of a text column over shingles of so many words."""

    @F.arrow_udf("bigint")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_fingerprint(t, shingle) for t in utf8(batch)], pa.int64())

    return hashes.asNondeterministic()(text)


def _flips(radius: int) -> list[int]:
    """Bit masks, as signed integers, that lead to all variants within a radius."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_fingerprints(prints: DataFrame, column: str, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits.

    Not every pair is listed: at a variant, each fingerprint is linked to the
    smallest one there.  The components are those of all pairs.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    masks = _flips(far)
    distinct = prints.select(F.col(column).alias("a")).where("a IS NOT NULL").distinct()
    # Spread by the rows that are about to be made, as the fingerprints alone fill few tasks.
    tasks = distinct.count() * len(masks) // VARIANTS_PER_TASK + 1
    variants = (
        distinct.repartition(tasks)
        .select("a", F.posexplode(F.lit(masks)).alias("i", "mask"))
        # For an odd distance, one end of a pair is a step nearer than the other.
        .select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("variant"),
                F.when(F.col("i") < len(_flips(near)), F.col("a")).alias("hub"))
    )
    shared = variants.groupBy("variant").agg(
        F.min("hub").alias("b"), F.min("a").alias("low"), F.max("a").alias("high")
    ).where("low < high AND b IS NOT NULL").select("variant", "b")
    return (
        variants.join(shuffled(shared), "variant").where("a != b").select("a", "b").distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 2,
) -> DataFrame:
    """Per row of ``docs``: its id as ``doc_id``, ``fingerprint`` and ``component_id``.

    The component is the smallest id among the documents that can be reached by
    links between fingerprints of at most ``max_distance`` differing bits.
    """
    prints = store(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint(text_col, shingle).alias("fingerprint")),
        "fingerprints",
    )
    links = near_fingerprints(prints, "fingerprint", max_distance)
    found = connected_components(links, "a", "b")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = smallest.join(shuffled(found), smallest["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(shuffled(names), "component").select("fingerprint", "component_id")
    return prints.join(shuffled(named), "fingerprint").select("doc_id", "fingerprint", "component_id")
