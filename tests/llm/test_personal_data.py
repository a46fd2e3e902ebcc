"""Patterns against their definition, the tagger against enumeration and held-out examples (all data made up)."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import crf, pii, pii_examples, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and pii_examples.luhn_valid(digits), "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def plain(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


pieces = st.sampled_from([
    "a", "b.c", "@", "@x.de", "-", ".", "1", "25", "255.0.1", "300", "+1", "+", " ", " (", ")", "4111111111111111",
    "4111 1111-1111 1111", "0.0.0.0", "555-1234", "\n", "_%",
])


@settings(max_examples=1000, deadline=None)
@given(st.lists(pieces, max_size=14).map("".join))
def test_patterns_by_definition(text):
    assert [(pii.KINDS[k], s, e) for k, s, e in pii.by_pattern(text.encode())] == plain(text)


def test_patterns_take_long_runs_in_linear_time():
    for text in (b"1" * 300_000, b"a" * 300_000, b"+1" + b" " * 300_000, b"a@" * 100_000, b"1." * 100_000, b"1.1.1." * 9):
        pii.by_pattern(text)
    assert pii.possible("ip", b"1.2.3." + b"0" * 9_000 + b"4") and not pii.possible("ip", b"1.2.3." + b"9" * 9_000)


def test_chain_equals_enumeration():
    rng = np.random.default_rng(0)
    chain = crf.Chain(rng.normal(size=(3, 3)), rng.normal(size=3))
    lengths = np.array([2, 4, 1, 4])
    scores = rng.normal(size=(lengths.sum(), 3))
    tags, (chance, moves, norm) = chain.best(scores, lengths), chain.chances(scores, lengths)
    start, expected_moves, total = 0, np.zeros((3, 3)), 0.0
    for n in lengths:
        own, paths = scores[start:start + n], list(itertools.product(range(3), repeat=n))
        value = np.array([
            chain.first[p[0]] + sum(own[i, k] for i, k in enumerate(p)) + sum(chain.moves[a, b] for a, b in zip(p, p[1:]))
            for p in paths
        ])
        assert tuple(tags[start:start + n]) == paths[value.argmax()]
        weight = np.exp(value) / np.exp(value).sum()
        for p, w in zip(paths, weight):
            for a, b in zip(p, p[1:]):
                expected_moves[a, b] += w
        by_item = [[weight[[p[i] == k for p in paths]].sum() for k in range(3)] for i in range(n)]
        assert np.allclose(chance[start:start + n], by_item)
        total += np.log(np.exp(value).sum())
        start += n
    assert np.allclose(moves, expected_moves) and np.isclose(norm, total)
    assert not len(chain.best(np.zeros((0, 3)), np.zeros(0, int)))


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger(pii_examples.labelled_examples(spark))


def test_tagger_finds_other_forms_in_new_texts(tagger):
    held_out = pii_examples.examples(1000, seed=1)
    texts = [t.encode() for t, _ in held_out]
    right = found = present = 0
    for data, (_, spans), tagged in zip(texts, held_out, pii.by_tagger(texts, tagger)):
        got = {(pii.KINDS[k], len(data[:s].decode()), len(data[:e].decode())) for k, s, e in tagged}
        right, found, present = right + len(got & set(spans)), found + len(got), present + len(spans)
    assert right > 0.97 * found and right > 0.93 * present


def test_registered_query_on_odd_rows(spark, tmp_path):
    texts = [
        None, "", "no data here, version 3.2 of 2024-01-05", "ä ñ mail bob.1@mail.example.com now",
        "call +1 (877) 555-1855 4111111111111111 today", "ring (877) 555-1855 please", "7 " * 20_000,
        "ä +1 (877) 555-1855, then 10.0.0.1 and 10.0.0.1",
    ]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(4, texts[4], None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string, kind string").write.parquet(f"{tmp_path}/documents.parquet")
    table = queries.personal_data(spark, str(tmp_path))
    assert table.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    got = table.orderBy("doc_id").collect()
    assert len(got) == 9 and got[4] == got[5]
    for row in got:
        spans = plain(texts[row.doc_id] or "")
        written = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert list(row[1:5]) == [sum(s[0] == k for s in spans) for k in pii.KINDS]
        assert set(written.split(",")) <= set(row.spans.split(",")) or not spans
    by_id = {r.doc_id: r.spans for r in got}
    assert by_id[0] == by_id[1] == by_id[2] == by_id[6] == ""
    # The phone and the card run into each other, so no pattern fits either.
    assert by_id[4] == "card:23:39,phone:5:22"
    assert by_id[5] == "phone:5:19"


def test_without_labels_only_patterns_count(spark):
    nothing = pii.fit_tagger(spark.createDataFrame([], pii_examples.SCHEMA))
    df = spark.createDataFrame([("(877) 555-1855 a@b.de",)], "text string")
    assert [s.kind for s in df.select(pii.find("text", nothing)).first()[0]] == ["email"]
