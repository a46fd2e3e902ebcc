"""One standard spelling for every written diagnosis text.

Texts are compared by keys: two texts one edit apart share a key that names the edit
and the text without it.  In each group of texts with the same key only the most
frequent one matters as a correction, so a group yields one row however many texts it
holds, and no two texts are compared directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.lines import folded_text
from carelake.sources.feeds import materialize

# Shorter texts are too easily one edit from another word.
MIN_LENGTH = 6


def edit_keys(text: str) -> tuple[Column, Column]:
    """Keys under which a text looks for a correction, and those under which it is offered as one.

    A text looks under a key that another is offered under exactly if one edit turns
    the first into the second, or if they are equal.
    """
    n = F.length(text)

    def part(start: Column | int, length: Column | int) -> Column:
        return F.substring(text, start, length)

    def without(i: Column) -> Column:
        return F.concat(part(1, i - 1), part(i + 1, n))

    def each(last: Column, key) -> Column:
        """The keys of positions 1 to ``last``, which may be none."""
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), key)).otherwise(
            F.array().cast("array<bigint>")
        )

    def exchanged(i: Column) -> Column:
        a, b = part(i, 1), part(i + 1, 1)
        # Both orders of two neighbours have the same key.
        return F.xxhash64(F.lit("exchange"), i, part(1, i - 1), F.least(a, b), F.greatest(a, b), part(i + 2, n))

    both = F.concat(each(n, lambda i: F.xxhash64(F.lit("replace"), i, without(i))), each(n - 1, exchanged))
    asks = F.concat(
        both, each(n, lambda i: F.xxhash64(F.lit("delete"), without(i))), F.array(F.xxhash64(F.lit("insert"), F.col(text)))
    )
    offers = F.concat(
        both, each(n, lambda i: F.xxhash64(F.lit("insert"), without(i))), F.array(F.xxhash64(F.lit("delete"), F.col(text)))
    )
    return F.array_distinct(asks), F.array_distinct(offers)


def corrections(texts: DataFrame, ratio: float = 10) -> DataFrame:
    """(id, to) of each misspelt text and the text it most likely stands for.

    ``texts`` has an ``id``, a ``text`` and its number of rows ``n``.  Of several
    corrections the one with the most rows wins, then the one with the smallest id.
    """
    asks, offers = edit_keys("text")
    frequent = texts.where(F.col("n") >= ratio).select(
        F.explode(offers).alias("key"), F.struct((-F.col("n")).alias("rows"), F.col("id").alias("to")).alias("offer")
    )
    best = frequent.groupBy("key").agg(F.min("offer").alias("offer"))
    asking = texts.where(F.length("text") >= MIN_LENGTH).select("id", "n", F.explode(asks).alias("key"))
    found = asking.join(best, "key").where(-F.col("offer.rows") >= F.col("n") * ratio)
    return found.groupBy("id").agg(F.min("offer").alias("offer")).select("id", "offer.to")


def diagnosis_spellings(diagnoses: DataFrame, ratio: float = 10) -> DataFrame:
    """Every written diagnosis text with its rows and its standard spelling.

    Case and outer white space never matter.  A text is a misspelling if one edit
    makes it another text with at least ``ratio`` times its rows; that text may itself be one.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or two texts could each correct the other")
    written = materialize(
        diagnoses.groupBy("diagnosis").agg(F.count(F.lit(1)).alias("rows")).withColumn("text", folded_text("diagnosis")),
        "written-diagnoses",
    )
    # Sorted before they are numbered, so that the smaller of two texts has the smaller id.
    folded = written.groupBy("text").agg(F.sum("rows").alias("n"))
    texts = materialize(
        folded.repartitionByRange("text").sortWithinPartitions("text").select(
            F.monotonically_increasing_id().alias("id"), "text", "n"
        ), "diagnosis-texts",
    )
    step = materialize(corrections(texts, ratio), "corrections")
    further = step.select(F.col("id").alias("to"), F.col("to").alias("next"))
    final = step
    # Every correction has more rows than the text before it, so chains are short.
    while not final.join(further, "to", "left_semi").isEmpty():
        final = materialize(final.join(further, "to", "left").select("id", F.coalesce("next", "to").alias("to")), "corrections")
    standard = final.join(texts.select(F.col("id").alias("to"), F.col("text").alias("standard")), "to").join(
        texts.select("id", "text"), "id"
    ).select("text", "standard")
    return written.join(standard, "text", "left").select("diagnosis", "rows", F.coalesce("standard", "text").alias("standard"))
