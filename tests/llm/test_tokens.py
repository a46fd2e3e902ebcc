"""BPE, section counts and packing against a plain tokenizer and exact round trips."""

import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.llm import bpe, packing, token_spans

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [None, "", " ", "One two.\nThree  four!\n\n", "Ünïcode 中文 😀 it's 123", "a" * 5000, "x \n y\x1c z ", "One two.\nThree  four!\n\n"]


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.read_ranks(PATH))


@pytest.fixture(scope="module")
def plain(codec):
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_perfect_hash_fills_every_slot_once(codec):
    slots = {codec.hash.slot(k) for k in codec.entries}
    assert slots == set(range(len(codec.entries)))


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=" \n\tab'st1.!é中\x1c\x85 ", max_size=30) | st.text(max_size=20))
def test_encoding_equals_plain_tokenizer(codec, plain, text):
    ids = np.frombuffer(codec.encode(text), np.int32).tolist()
    assert ids == plain.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_columns_round_trip(spark, docs):
    codec = bpe.load_codec(spark, PATH)
    rows = docs.withColumn("got", bpe.encode("text", codec)).withColumn("back", bpe.decode("got", codec)).collect()
    assert [bytes(r.back).decode() for r in rows] == [t or "" for t in TEXTS]
    assert docs.limit(0).select(bpe.encode("text", codec)).collect() == []


@pytest.mark.parametrize("rule", token_spans.RULES)
def test_line_tokens_add_up(spark, docs, plain, rule):
    tokenizer = packing.load_tokenizer(spark, PATH)
    rows = docs.withColumn("lines", token_spans.line_spans("text")).withColumn(
        "n", token_spans.section_tokens("text", "lines", tokenizer, rule)).orderBy("doc_id").collect()
    for r, text in zip(rows, TEXTS):
        assert len(r.n) == len(r.lines)
        assert sum(r.n) == pytest.approx(len(plain.encode_ordinary(text or "")))


def test_token_over_a_border_follows_the_rule(codec):
    tokenizer = packing.Tokenizer(codec.ranks)
    assert len(tokenizer.ids(" hello")) == 1
    starts, ends = np.array([0, 2]), np.array([2, 6])
    count = {r: token_spans.count_spans(" hello", starts, ends, tokenizer, r).tolist() for r in token_spans.RULES}
    assert count["start"] == [1, 0]
    assert count["middle"] == [0, 1]
    assert count["share"] == pytest.approx([1 / 3, 2 / 3])


def best_cost(ends, penalties, length):
    best = [0.0]
    for i in range(1, len(ends)):
        best.append(min(best[j] + penalties[i] + length - ends[i] + ends[j]
                        for j in range(i) if ends[i] - ends[j] <= length))
    return best[-1]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 8), st.integers(0, 5)), min_size=1, max_size=25))
def test_cuts_are_the_cheapest(steps):
    ends, penalties = [0, *np.cumsum([s for s, _ in steps]).tolist()], [0, *(p for _, p in steps)]
    cuts = packing.choose_cuts(ends, penalties, 10)
    cost = sum(penalties[ends.index(c)] + 10 - (c - b) for b, c in zip([0, *cuts], cuts))
    assert cuts[-1] == ends[-1]
    assert cost == best_cost(ends, penalties, 10)


def test_packing_keeps_every_token_once(spark, plain):
    texts = [*TEXTS, *("Words in a row. " * n for n in (3, 40, 200))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = packing.pack(docs.coalesce(2), packing.load_tokenizer(spark, PATH), length=128).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.array([*plain.encode_ordinary(text or ""), 1], "<u4").tobytes()
        assert b"".join(bytes(r.token_ids) for r in pieces) == ids
        assert [r.start for r in pieces] == [sum(r.length for r in pieces[:k]) for k in range(len(pieces))]
    for s in {r.sequence_id for r in rows}:
        pieces = sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(r.length for r in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) <= 128
    crcs = packing.pack(docs, packing.load_tokenizer(spark, PATH)).where("doc_id = 0").select(F.crc32("token_ids"))
    assert crcs.first()[0] == zlib.crc32(b"\1\0\0\0")


def test_packing_an_empty_table(spark, docs):
    assert packing.pack(docs.limit(0), packing.load_tokenizer(spark, PATH)).count() == 0
