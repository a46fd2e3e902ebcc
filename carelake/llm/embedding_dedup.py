"""Near-duplicate embeddings by navigable small-world graphs.

Vectors of a label are spread over shards.  Each shard links its vectors in a
hierarchical small-world graph; every vector of the label then searches every
shard.  A search walks greedily to the nearest vectors with a beam of candidates,
then follows links for as long as vectors are near enough, so a large group is found
whole.  Before a shard answers, searches are audited against a full comparison for a
sample of its vectors and for near copies of some, such as other shards may hold, and the
beam is doubled until the recall suffices.  Each audited vector counts the same however
many links it has, and those outside the largest group are judged on their own.  If no beam suffices that costs less than comparing everything,
the shard compares its vectors with all queries.  Every link is verified by its cosine
in double precision.

Equal vectors of a label are searched once and counted as often as they occur.
Vectors that are null, empty or zero, hold a null or non-finite component, or have
no label link to nothing.  Vectors of different lengths are not compared.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.frames import store

MIN_COSINE = 0.98
SHARDS = 4
SHARD_ROWS = 100_000
MIN_RECALL = 0.99
AUDITED = 128
# Queries that one task answers for a shard, on average at most; more are spread over copies of the shard.
QUERIES = 100_000
# Vectors of a shard that are compared in the time a search takes for one place of its beam.
BEAM_COST = 16
# Queries that are compared with a whole shard at once.
BLOCK = 64


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, links: int = 8, beam: int = 40, seed: int = 1):
        self.vectors, self.links, self.beam = vectors.astype(np.float32), links, beam
        n = len(vectors)
        levels = np.minimum(-np.log(np.random.default_rng(seed).uniform(1e-9, 1, n)) / np.log(links), 6).astype(int)
        # One table of neighbours for each level; -1 marks a free place.
        self.layers = [np.full((n, links * (2 if k == 0 else 1)), -1, np.int32) for k in range(levels.max() + 1)]
        self.seen, self.stamp = np.zeros(n, np.int64), 0
        self.entry, self.top = 0, int(levels[0])
        for i in range(1, n):
            self._insert(i, int(levels[i]))

    def _search(self, q: np.ndarray, starts: list[int], beam: int, layer: int) -> list[tuple[float, int]]:
        """The best ``beam`` vectors found from ``starts``, nearest first."""
        self.stamp += 1
        self.seen[starts] = self.stamp
        table, vectors = self.layers[layer], self.vectors
        found = [(float(s), i) for s, i in zip(vectors[starts] @ q, starts)]
        todo = [(-s, i) for s, i in found]
        heapq.heapify(found)
        heapq.heapify(todo)
        while todo:
            s, i = heapq.heappop(todo)
            if len(found) >= beam and -s < found[0][0]:
                break
            near = table[i]
            near = near[near >= 0]
            near = near[self.seen[near] != self.stamp]
            if not len(near):
                continue
            self.seen[near] = self.stamp
            for s, j in zip((vectors[near] @ q).tolist(), near.tolist()):
                if len(found) < beam:
                    heapq.heappush(found, (s, j))
                elif s > found[0][0]:
                    heapq.heapreplace(found, (s, j))
                else:
                    continue
                heapq.heappush(todo, (-s, j))
        return sorted(found, reverse=True)

    def _choose(self, found: list[tuple[float, int]], size: int) -> list[int]:
        """Neighbours in different directions first, so that groups stay connected; then the nearest."""
        if len(found) <= size:
            return [i for _, i in found]
        ids = [i for _, i in found]
        between = self.vectors[ids] @ self.vectors[ids].T
        kept: list[int] = []
        for k, (s, _) in enumerate(found):
            if len(kept) < size and (not kept or between[k, kept].max() < s):
                kept.append(k)
        kept += [k for k in range(len(found)) if k not in kept][:size - len(kept)]
        return [ids[k] for k in kept]

    def _insert(self, i: int, level: int) -> None:
        q, starts = self.vectors[i], [self.entry]
        for layer in range(self.top, level, -1):
            starts = [self._search(q, starts, 1, layer)[0][1]]
        for layer in range(min(level, self.top), -1, -1):
            found = self._search(q, starts, self.beam, layer)
            table = self.layers[layer]
            chosen = self._choose(found, self.links)
            table[i, :len(chosen)] = chosen
            for j in chosen:
                free = np.flatnonzero(table[j] < 0)
                if len(free):
                    table[j, free[0]] = i
                    continue
                near = [i, *table[j].tolist()]
                ranked = sorted(zip((self.vectors[near] @ self.vectors[j]).tolist(), near), reverse=True)
                table[j] = self._choose(ranked, table.shape[1])
            starts = [j for _, j in found]
        if level > self.top:
            self.entry, self.top = i, level

    def within(self, q: np.ndarray, least: float, start: int | None = None) -> np.ndarray:
        """Vectors with a similarity of at least ``least``, as far as the beam finds them."""
        q = q.astype(np.float32)
        starts = [self.entry]
        for layer in range(self.top, 0, -1):
            starts = [self._search(q, starts, 1, layer)[0][1]]
        if start is not None and start not in starts:
            starts.append(start)
        hits = [i for s, i in self._search(q, starts, self.beam, 0) if s >= least]
        found, edge = set(hits), np.array(hits, np.int64)
        while len(edge):
            near = np.unique(self.layers[0][edge])
            near = np.array([j for j in near.tolist() if j >= 0 and j not in found], np.int64)
            edge = near[self.vectors[near] @ q >= least] if len(near) else near
            found.update(edge.tolist())
        return np.fromiter(found, np.int64, len(found))


class Shard:
    """One shard's vectors, its graph, and a forest that connects linked vectors."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, min_cosine: float):
        self.ids, self.copies, self.min_cosine = ids, copies, min_cosine
        self.units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.place = {v: i for i, v in enumerate(ids.tolist())}
        self.graph = SmallWorld(self.units)
        self.parent: dict[int, int] = {}
        self.exact = False
        self._audit()

    def _near_copies(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Vectors just near enough to some of the shard's, with their true links: every shard has these."""
        rng = np.random.default_rng(1)
        units = self.units[rng.permutation(len(self.ids))[:AUDITED]]
        aside = rng.normal(size=units.shape)
        aside -= (aside * units).sum(axis=1, keepdims=True) * units
        length = np.linalg.norm(aside, axis=1, keepdims=True)
        cosine = min(1.0, self.min_cosine + (1 - self.min_cosine) / 4)
        # In one dimension nothing lies aside.
        copies = np.where(length > 1e-9, cosine * units + (1 - cosine**2) ** 0.5 * aside / np.maximum(length, 1e-9), units)
        return [(u, np.flatnonzero(true)) for u, true in zip(copies, copies @ self.units.T >= self.min_cosine)]

    def _samples(self) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """Vectors with their true links: some of all with links, some outside the largest group, and near copies."""
        order = np.random.default_rng(0).permutation(len(self.ids))
        everywhere: list[tuple[np.ndarray, np.ndarray]] = []
        outside: list[tuple[np.ndarray, np.ndarray]] = []
        hub = None
        # Most vectors may have no links, so more than one block can be needed.
        for start in range(0, min(len(order), 16 * AUDITED), AUDITED):
            block = order[start:start + AUDITED]
            true = self.units[block] @ self.units.T >= self.min_cosine
            true[np.arange(len(block)), block] = False
            if hub is None:
                largest = true.sum(axis=1).argmax()
                hub = true[largest].copy()
                hub[block[largest]] = True
            linked = true.any(axis=1)
            apart = linked & ~hub[block] & ~(true & hub).any(axis=1)
            for rows, sample in ((linked, everywhere), (apart, outside)):
                chosen = np.flatnonzero(rows)[:AUDITED - len(sample)]
                sample += [(self.units[block[k]], np.flatnonzero(true[k])) for k in chosen]
            if len(outside) == AUDITED:
                break
        return [x for x in (everywhere, outside, self._near_copies()) if x]

    def _audit(self) -> None:
        """Double the beam until searches for each sample find enough of their links, or compare everything."""
        samples = self._samples()
        while not all(self._recall(x) >= MIN_RECALL for x in samples):
            if self.graph.beam * BEAM_COST >= len(self.ids):
                self.exact = True
                break
            self.graph.beam *= 2

    def _recall(self, sample: list[tuple[np.ndarray, np.ndarray]]) -> float:
        """Mean share of its links that the search for a vector finds."""
        return float(np.mean([np.isin(true, self.search(unit, None)).mean() for unit, true in sample]))

    def search(self, unit: np.ndarray, start: int | None) -> np.ndarray:
        found = self.graph.within(unit, self.min_cosine - 1e-5, start)
        return found[self.units[found] @ unit >= self.min_cosine]

    def _root(self, i: int) -> int:
        while (up := self.parent.get(i, i)) != i:
            self.parent[i] = i = self.parent.get(up, up)
        return i

    def _found(self, queries: list[int], units: np.ndarray) -> Iterator[np.ndarray]:
        """The linked vectors of each query."""
        if not self.exact:
            yield from (self.search(u, self.place.get(q)) for q, u in zip(queries, units))
            return
        for i in range(0, len(units), BLOCK):
            yield from map(np.flatnonzero, units[i:i + BLOCK] @ self.units.T >= self.min_cosine)

    def answer(self, queries: list[int], vectors: np.ndarray) -> list[tuple[int, int, int | None]]:
        """(vector, linked vectors, another one): a count, and the links that join separate groups."""
        rows: list[tuple[int, int, int | None]] = []
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for query, found in zip(queries, self._found(queries, units)):
            rows.append((query, int(self.copies[found].sum()), None))
            for other in self.ids[found].tolist():
                a, b = self._root(query), self._root(other)
                if a != b:
                    self.parent[max(a, b)] = min(a, b)
                    rows.append((query, 0, other))
        return rows


def _searches(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted: the vectors of a shard, then its queries."""
        current, members, shard = None, [], None
        for batch in batches:
            rows = []
            table = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for (key, query), part in groupby(table, lambda row: row[:2]):
                if key != current:
                    current, members, shard = key, [], None
                ids, counts, vectors = zip(*(row[2:] for row in part))
                if not query:
                    members.append((np.array(ids), np.array(counts), np.array(vectors, float)))
                    continue
                if shard is None:
                    shard = Shard(*map(np.concatenate, zip(*members)), min_cosine)
                    members = []
                rows += shard.answer(list(ids), np.array(vectors, float))
            a, found, b = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(found, pa.int64()), pa.array(b, pa.int64())], names=["a", "found", "b"]
            )

    return run


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    min_cosine: float = MIN_COSINE, shards: int = SHARDS,
) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable) and ``kept``.

    A label has ``shards`` shards, or more so that none has over ``SHARD_ROWS``
    vectors.  Ids are integers; rows that share one count as linked.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("v"),
    )
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    distinct = store(
        rows.where(usable).groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "vectors",
    )
    group = ["label", "dims"]
    sized = distinct.withColumn("dims", F.size("v"))
    n = F.count(F.lit(1))
    sizes = sized.groupBy(*group).agg(
        F.greatest(F.lit(shards), F.ceil(n / SHARD_ROWS)).alias("parts"), F.ceil(n / QUERIES).alias("slices")
    )
    placed = sized.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("id"), "parts"))
    # Each slice of a label's queries has its own copy of every shard.
    slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    members = placed.select(*group, F.col("own").alias("shard"), slices, F.lit(False).alias("query"), "id", "copies", "v")
    used = placed.select(*group, F.col("own").alias("shard")).distinct()
    part = F.pmod(F.xxhash64("id", F.lit("slice")), "slices").alias("slice")
    queries = placed.join(used, group).select(*group, "shard", part, F.lit(True).alias("query"), "id", "copies", "v")
    key = F.concat_ws("/", F.col("label").cast("string"), "dims", "shard", "slice").alias("key")
    found = store(
        members.unionByName(queries).select(key, "query", "id", "copies", "v")
        .repartition("key").sortWithinPartitions("key", "query")
        .mapInArrow(_searches(min_cosine), "a long, found long, b long"),
        "links",
    )
    links = found.groupBy("a").agg((F.sum("found") - 1).alias("n_links"))
    groups = connected_components(found.where("b IS NOT NULL"), "a", "b")
    named = (
        distinct.join(links, distinct["id"] == links["a"]).join(groups, distinct["id"] == groups["node"], "left")
        .select("label", "v", "n_links", F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(named, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
