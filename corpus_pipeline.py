"""From raw documents to packed training sequences.

Four stages, each a function of (session, documents, data folder) that works on all
documents that the stage before it kept:

1. quality rules drop documents that are short, repetitive or unusual for their language;
2. toxicity drops documents with a toxic expected grade;
3. near-duplicates keep one document of every group of copies;
4. packing cuts the rest into sequences of 2048 tokens.

``run`` writes each stage's result to the session's shared folder and reads it for
the next, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import packing, perplexity, simhash, toxicity
from carelake.llm.frames import read_table, shuffled, store
from carelake.llm.queries import ranks_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select("text", "lang", F.struct("*").alias("row"))
    return perplexity.apply_rules(rows).where("quality.kept").select("row.*")


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't count as toxic; grades are learned from the folder's labels."""
    model = toxicity.fit_severity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.severity("text", model) < toxicity.TOXIC_FROM)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows are told apart by a key of their own, so those that share an id or have none are
    compared like all others.
    """
    # Stored, as the keys would differ if they were generated again.
    keyed = store(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    rank = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "key")
    found = simhash.near_duplicates(keyed.select(rank.alias("rank"), "row.text"), id_col="rank")
    first = found.where("doc_id.key = component_id.key").select("doc_id.key")
    return keyed.join(shuffled(first), "key", "left_semi").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their place in a sequence."""
    return packing.pack(docs, packing.load_tokenizer(spark, ranks_path()))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_distinct),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
