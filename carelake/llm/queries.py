"""The text operators applied to the tables of a data folder.

Every function takes the session and the folder that holds the tables.  The
folder with the vocabulary files comes from the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    bpe, embedding_dedup, html_text, maxent, packing, perplexity, pii, pii_examples, quality_ranking, simhash,
    token_spans, toxicity, vector_codes, whitening,
)
from carelake.llm.frames import held_out, read_table, store
from carelake.llm.vectors import whole_numbers


def ranks_path() -> str:
    """The rank file of the 50k byte-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, which add up to the document's tokens."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = packing.load_tokenizer(spark, ranks_path())
    lines = docs.select("doc_id", "text", token_spans.line_spans("text").alias("lines"))
    counted = lines.select("doc_id", "lines", token_spans.section_tokens("text", "lines", tokenizer).alias("tokens"))
    return counted.select("doc_id", F.posexplode(F.arrays_zip("lines", "tokens")).alias("section", "found")).select(
        "doc_id", "section", F.col("found.lines.start").alias("start"), F.col("found.lines.end").alias("end"),
        F.col("found.tokens").cast("long").alias("n_tokens"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens: where each piece lies, and its checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack(docs, packing.load_tokenizer(spark, ranks_path()))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents")
    codec = bpe.load_codec(spark, ranks_path())
    encoded = docs.select("doc_id", bpe.encode("text", codec).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", codec), 256).alias("decoded_sha256"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_severity(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", toxicity.severity("text", model).alias("severity")).withColumn(
        "toxic", F.col("severity") >= toxicity.TOXIC_FROM
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored, _ = quality_ranking.rank_documents(docs, labels.where(~held_out("doc_id", 5)))
    return scored.select("doc_id", held_out("doc_id", 5).alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= quality_ranking.THRESHOLD).cast("int")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain counts and the verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return perplexity.apply_rules(docs).select("doc_id", *(f"quality.{c}" for c in columns))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("train", ~held_out("doc_id", 10))
    scored = maxent.score(docs, "train")
    return scored.select("doc_id", held_out("doc_id", 10).alias("held_out"), *scored.columns[1:])


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    weights = html_text.fit_text_model(pages)
    return pages.select("page_id", "url", html_text.extract("html", weights).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in terms of the 32 principal components of them all, with unit variance."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whitening.whiten(vectors.select("vec_id", whole_numbers("embedding", 64, 1_000_000).alias("x")), "vec_id", "x")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with its own error, that of its label, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "label", whole_numbers("embedding", 256).alias("x"))
    coded, books = vector_codes.compress(vectors, "vec_id", "x")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    coded = store(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document: what the patterns find (counts and digest), and all spans."""
    docs = read_table(spark, data_dir, "documents")
    tagger = pii.fit_tagger(pii_examples.labelled_examples(spark))
    found = docs.select("doc_id", pii.find("text", tagger).alias("spans"))
    patterns = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(patterns, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(written(patterns).cast("binary"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )
