"""Every registered text query and the pipeline on a small folder whose tables have extra, clashing columns."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import embedding_dedup, queries

# Names that the operators use inside, with types that would break them.
CLASHES = ["_label", "label2", "_lang", "_middle", "_spread", "_row", "_hash", "_raw", "row", "key", "quality", "train",
           "block", "ids", "lines", "tokens", "severity", "score", "fingerprint", "component_id", "id", "n", "rank", "spans"]

COLUMNS = {
    "section_token_counts": ["doc_id", "section", "start", "end", "n_tokens"],
    "toxicity_grades": ["doc_id", "severity", "toxic"],
    "packed_sequences": ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
    "page_main_text": ["page_id", "url", "text", "n_chars"],
    "quality_scores": ["doc_id", "held_out", "score", "predicted"],
    "simhash_duplicates": ["doc_id", "fingerprint", "component_id"],
    "embedding_duplicates": ["vec_id", "n_links", "component_id", "kept"],
    "bpe_round_trip": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    "quality_rules": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    "language_model_scores": ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    "whitened_embeddings": ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
    "personal_data": ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
    "embedding_codes": ["vec_id", "code", "error", "label_error", "codebooks_sha256"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(5)
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [" ".join(rng.choices(["river", "stone", "tall", "walks", "blue", "evening", "of", "the"], k=80)) + "." for _ in range(60)]
    texts += [texts[0], texts[0], None, "", "one"]

    def write(name, rows, schema):
        df = spark.createDataFrame(rows, schema)
        taken = {c.lower() for c in df.columns}
        df.select("*", *(F.array(F.lit(dt.date(2024, 1, 1))).alias(c) for c in CLASHES if c not in taken)).write.parquet(f"{path}/{name}.parquet")

    write("documents", [(i, t, "en" if i % 9 else None, "web", 1) for i, t in enumerate(texts)],
          "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, int(i % 3 > 0), int(i % 7 == 0)) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    write("pages", [(i, f"u{i}", f"<nav>Menu</nav><article><p>{t}</p></article>" if t else t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    write("embeddings", [(i, [rng.gauss(0, 1) for _ in range(16)], i % 3 or None) for i in range(80)], "vec_id long, embedding array<float>, label int")
    return path, texts


@pytest.mark.parametrize("name", COLUMNS)
def test_query(spark, folder, name):
    path, texts = folder
    got = getattr(queries, name)(spark, path)
    assert got.columns == COLUMNS[name]
    rows = got.collect()
    documents = {r[0] for r in rows}
    expected = range(80) if "vec_id" in got.columns else range(len(texts))
    assert documents == set(expected)


def test_pipeline_keeps_all_columns(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path)
        assert kept.schema.names == docs.schema.names and 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, path)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    # Of three copies one stays; empty and short texts go.
    assert len(kept & {0, 60, 61}) <= 1 and not kept & {62, 63, 64}


def test_shards_without_inner_links_are_audited(monkeypatch):
    import numpy as np

    vectors = np.random.default_rng(3).normal(size=(400, 16))
    monkeypatch.setattr(embedding_dedup.SmallWorld, "within", lambda self, q, least, start=None: np.zeros(0, int))
    shard = embedding_dedup.Shard(np.arange(400), np.ones(400, int), vectors, 0.98)
    assert shard.exact


def test_queries_of_a_label_are_split(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "QUERIES", 30)
    rng = random.Random(6)
    base = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(40)]
    rows = [(i, [x + rng.gauss(0, 0.01) for x in base[i % 40]], 1) for i in range(120)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(df).collect()}
    assert got == {i: (2, i % 40) for i in range(120)}
