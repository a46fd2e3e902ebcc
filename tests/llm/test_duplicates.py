"""SimHash, embedding links and components against full comparisons of small tables."""

import random
import re

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from carelake.llm import embedding_dedup, simhash
from carelake.llm.components import _to_smallest, connected_components


def components(nodes, links):
    """Smallest node reachable from each node."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (None, 5), (200, 201), (201, 202), (202, 200)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    real = [x for x in links if None not in x]
    assert got == components({n for x in real for n in x}, real)
    assert connected_components(df.limit(0), "a", "b").count() == 0


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="aB Éé\n ", max_size=40))
def test_fingerprint_by_definition(text):
    assert simhash.text_fingerprint(text.encode(), 3) % (1 << 64) == slow_fingerprint(text)


def test_all_close_fingerprints_are_connected(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(120):
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in [*signed, None]], "f long")
    for distance in (1, 2, 3):
        links = [(r.a, r.b) for r in simhash.near_fingerprints(df, "f", distance).collect()]
        close = [(a, b) for a in set(signed) for b in set(signed) if 0 < ((a ^ b) % (1 << 64)).bit_count() <= distance]
        assert set(links) <= set(close)
        assert components(set(signed), links) == components(set(signed), close)


def test_near_duplicate_documents(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(5, base), (3, base), (9, base.upper()), (4, "else entirely here"), (8, None), (7, " \n"), (6, "one"), (6, "one"), (None, base)]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(df).collect())
    assert got == [(0, 3), (3, 3), (4, 4), (5, 3), (6, 6), (6, 6), (7, 7), (8, 7), (9, 3)]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_embedding_links_equal_full_comparison(spark):
    rng = np.random.default_rng(5)
    rows = []
    for label in (1, 2):
        for _ in range(60):
            centre = rng.normal(size=16)
            rows += [(label, (centre + rng.normal(size=16) * s).tolist()) for s in (0, 0.05, 0.08, 0.12)[:rng.integers(1, 5)]]
    centre = rng.normal(size=16)
    rows += [(1, (centre + rng.normal(size=16) * 0.03).tolist()) for _ in range(150)] + [rows[0]] * 3
    table = [(i, v, label) for i, (label, v) in enumerate(rows)]
    odd = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, [None] * 16, 1), (9004, rows[0][1], None), (9005, [], 2), (9006, [1.0, 2.0], 2)]
    df = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(df).collect()}
    units = np.array([v for _, v, _ in table])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([x[2] for x in table])
    close = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    groups = components(range(len(table)), zip(*np.nonzero(close)))
    assert [got[i].n_links for i in range(len(table))] == (close.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(table))] == [groups[i] for i in range(len(table))]
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _, _ in odd)
    assert embedding_dedup.near_duplicates(df.limit(0)).count() == 0


def test_small_groups_beside_a_large_one_keep_their_links():
    """Pairs of near copies around one large group; searches from elsewhere must find both ends."""
    rng = np.random.default_rng(8)
    centre = rng.normal(size=16)
    large = centre + rng.normal(size=(1500, 16)) * 0.03
    pairs = np.repeat(centre + rng.normal(size=(750, 16)) * 0.5, 2, axis=0) + rng.normal(size=(1500, 16)) * 0.03
    vectors = np.concatenate([large, pairs])[rng.permutation(3000)]
    shard = embedding_dedup.Shard(np.arange(3000), np.ones(3000, int), vectors, 0.98)
    true = shard.units @ shard.units.T >= 0.98
    few = np.flatnonzero((true.sum(axis=1) > 1) & (true.sum(axis=1) < 20))
    # Ids that the shard does not hold, as for vectors of other shards.
    counts = [n for _, n, other in shard.answer((few + 10_000).tolist(), vectors[few]) if other is None]
    assert sum(counts) >= 0.99 * true[few].sum()


def test_a_search_that_fails_is_replaced_by_a_full_comparison(monkeypatch):
    rng = np.random.default_rng(9)
    vectors = np.repeat(rng.normal(size=(150, 16)), 2, axis=0) + rng.normal(size=(300, 16)) * 0.01
    vectors[:200] = vectors[0] + rng.normal(size=(200, 16)) * 0.01
    within = embedding_dedup.SmallWorld.within

    def only_large_group(self, q, least, start=None):
        found = within(self, q, least, start)
        return found if len(found) > 100 else found[:0]

    monkeypatch.setattr(embedding_dedup.SmallWorld, "within", only_large_group)
    shard = embedding_dedup.Shard(np.arange(300), np.ones(300, int), vectors, 0.98)
    counts = [n for _, n, other in shard.answer(list(range(300)), vectors) if other is None]
    assert counts == (shard.units @ shard.units.T >= 0.98).sum(axis=1).tolist()


def test_rows_with_shared_or_missing_ids_are_compared(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(200)) for w in ("red", "green", "blue"))
    rows = [(5, one), (5, two), (3, one), (None, two), (None, three), (None, three), (8, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_distinct(spark, df, "").collect()]
    assert sorted(got, key=str) == sorted([(3, one), (5, two), (None, three), (8, None)], key=str)


def test_duplicates_are_joined_without_the_drivers_memory(spark):
    docs = spark.createDataFrame([(i, f"some words of text {i % 7}") for i in range(40)], "doc_id long, text string")
    found = simhash.near_duplicates(docs)
    links = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    for df in (found, _to_smallest(links.toDF("u", "v"))):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_distinct_documents_are_joined_without_the_drivers_memory(spark):
    docs = spark.createDataFrame([(i, f"some words of text {i % 7}") for i in range(40)], "doc_id long, text string")
    kept = corpus_pipeline.keep_distinct(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(7))
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
