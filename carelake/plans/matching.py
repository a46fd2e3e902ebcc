"""People who are registered under several patient ids (probabilistic record linkage).

Two records are compared by name, address and date of birth, each on a few levels from
different to equal.  How often strangers agree on a level is counted on pairs dealt at
random; how often records of one person do, and how many such pairs there are, is
estimated from the candidate pairs by expectation maximisation.  Together they give
each pair's probability of being one person.

Candidates share two things: an address, a date of birth (day and month in either
order), a name, or one word of a name.  So no person is compared with all others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.lines import folded_text
from carelake.sources.feeds import materialize

# A value that so many people, and more than this share of them, have says nothing about a person.
COMMON_PEOPLE = 10
COMMON_SHARE = 0.001
# In a larger group of candidates each person meets only the one with the smallest id.
GROUP = 200
# People whose random pairs show how often strangers agree, and how many are dealt together.
STRANGERS = 200_000
TABLE = 50

FIELDS = ("name", "address", "birth")
# Expected share of pairs of one person on each level, worth as much as ``TRUST`` observed pairs.
SAME_PERSON = {"name": (0.05, 0.25, 0.7), "address": (0.35, 0.05, 0.6), "birth": (0.02, 0.08, 0.1, 0.8)}
TRUST = 10.0


def comparable(current_patients: DataFrame) -> DataFrame:
    """One row per patient id with its comparable fields; missing and common values are null."""
    people = current_patients.select(
        F.col("patientId").alias("id"), F.nullif(folded_text("patientName"), F.lit("")).alias("name"),
        F.nullif(folded_text("address"), F.lit("")).alias("address"),
        F.struct("birthYear", "birthMonth", "birthDay").alias("birth"),
    )
    people = materialize(people, "people")
    least = max(COMMON_PEOPLE, people.count() * COMMON_SHARE)
    for field in FIELDS:
        # At most 1 / COMMON_SHARE values can be that common.
        common = people.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias("n")).where(
            F.col("n") > least
        ).select(field, F.lit(True).alias("common"))
        known = F.when(F.col("common").isNull(), F.col(field)).alias(field)
        others = [c for c in people.columns if c != field]
        people = people.join(F.broadcast(common), field, "left").select(*others, known)
    return people


def _closeness(a: Column, b: Column) -> Column:
    """2 for equal texts, 1 for texts within two edits, else 0; null if one is missing."""
    return F.when(a == b, 2).when(F.levenshtein(a, b, 2) >= 0, 1).when(a.isNotNull() & b.isNotNull(), 0)


def _birth_agreement(a: Column, b: Column) -> Column:
    """3 for equal dates, 2 with day and month exchanged, 1 if two parts agree, else 0."""
    same = [a[part] == b[part] for part in ("birthYear", "birthMonth", "birthDay")]
    exchanged = same[0] & (a["birthMonth"] == b["birthDay"]) & (a["birthDay"] == b["birthMonth"])
    equal_parts = sum((s.cast("int") for s in same), F.lit(0))
    return F.when(a == b, 3).when(exchanged, 2).when(equal_parts == 2, 1).when(a.isNotNull() & b.isNotNull(), 0)


def compare(pairs: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of comparable people as ids and levels of agreement; -1 where a value is missing."""
    a, b = F.col("a"), F.col("b")
    levels = [_closeness(a[f], b[f]) for f in ("name", "address")] + [_birth_agreement(a["birth"], b["birth"])]
    return pairs.select(
        a["id"].alias("patientA"), b["id"].alias("patientB"),
        *(F.coalesce(level, F.lit(-1)).alias(f) for f, level in zip(FIELDS, levels)),
    )


def random_pairs(people: DataFrame, n: int) -> DataFrame:
    """Pairs of people who are dealt to the same table of about ``TABLE``; of many people, those with a low hash."""
    drawn = people.where(F.pmod(F.xxhash64("id"), F.lit(n)) < STRANGERS) if n > STRANGERS else people
    table = F.pmod(F.xxhash64("id", F.lit("table")), F.lit(max(1, min(n, STRANGERS) // TABLE)))
    seated = drawn.select(table.alias("table"), F.struct(*people.columns).alias("a"))
    return seated.join(seated.withColumnRenamed("a", "b"), "table").where("a.id < b.id")


def candidate_pairs(people: DataFrame) -> DataFrame:
    """Pairs of people who agree on two of address, date of birth and a word of the name, each pair once."""
    month, day = F.col("birth.birthMonth"), F.col("birth.birthDay")
    birth = F.struct("birth.birthYear", F.least(month, day), F.greatest(month, day))
    known_birth = F.when(F.col("birth").isNotNull(), F.xxhash64(birth))
    words = F.array_distinct(F.filter(F.split("name", r"\s+"), lambda w: F.length(w) > 1))

    def key(*parts: Column | str) -> Column:
        known = [F.col(p) if isinstance(p, str) else p for p in parts]
        present = known[0].isNotNull()
        for part in known[1:]:
            present = present & part.isNotNull()
        return F.when(present, F.xxhash64(*known))

    by_word = F.flatten(F.transform(words, lambda w: F.array(key(w, known_birth), key(w, "address"))))
    whole = F.array(key("address", known_birth), key("name", known_birth), key("name", "address"),
                    key("name", "address", known_birth))
    keys = F.array_compact(F.concat(whole, F.coalesce(by_word, F.array().cast("array<bigint>"))))
    members = materialize(people.select("id", F.explode(F.array_distinct(keys)).alias("key")), "match-keys")
    groups = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1")
    grouped = members.join(groups, "key")
    small = grouped.where(F.col("n") <= GROUP).select("key", F.col("id").alias("a"))
    pairs = small.join(small.withColumnRenamed("a", "b"), "key").where("a < b").select("a", "b").unionByName(
        grouped.where((F.col("n") > GROUP) & (F.col("id") > F.col("first"))).select(F.col("first").alias("a"), F.col("id").alias("b"))
    ).distinct()
    records = people.select("id", F.struct(*people.columns).alias("record"))
    with_a = pairs.join(records.select(F.col("id").alias("a"), F.col("record").alias("_a")), "a")
    with_b = with_a.join(records.select(F.col("id").alias("b"), F.col("record").alias("_b")), "b")
    return with_b.select(F.col("_a").alias("a"), F.col("_b").alias("b"))


def _patterns(compared: DataFrame) -> np.ndarray:
    """Rows (levels..., number of pairs), at most one for each of the 80 combinations of levels."""
    rows = compared.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n")).orderBy(*FIELDS).collect()
    return np.array([tuple(r) for r in rows], np.int64).reshape(-1, len(FIELDS) + 1)


def match_chances(candidates: np.ndarray, strangers: np.ndarray, people: int, rounds: int = 200) -> np.ndarray:
    """Chance that a pair of each candidate pattern is one person, by expectation maximisation.

    ``candidates`` and ``strangers`` count pairs by levels.  Missing values count neither way.
    """
    all_pairs = people * (people - 1) / 2
    levels, counts = candidates[:, :-1], candidates[:, -1]
    expected = [np.array(SAME_PERSON[f]) for f in FIELDS]
    chance_alike = []
    for i, start in enumerate(expected):
        seen = np.bincount(strangers[:, i] + 1, strangers[:, -1], len(start) + 1)[1:] + 0.5
        chance_alike.append(seen / seen.sum())

    def product(shares: list[np.ndarray]) -> np.ndarray:
        return np.prod([np.append(s, 1.0)[levels[:, i]] for i, s in enumerate(shares)], axis=0)

    same, matches = expected, 0.01 * people
    against = product(chance_alike)
    for _ in range(rounds):
        share = min(matches / all_pairs, 0.5)
        chance = share * product(same)
        chance = chance / (chance + (1 - share) * against)
        found = counts * chance
        matches = found.sum() + 1e-3
        same = []
        for i, start in enumerate(expected):
            seen = np.bincount(levels[:, i] + 1, found, len(start) + 1)[1:] + TRUST * start
            same.append(seen / seen.sum())
    return chance


def patient_matches(current_patients: DataFrame) -> DataFrame:
    """Pairs of patient ids that more likely than not belong to one person, with the probability."""
    people = materialize(comparable(current_patients), "comparable-people")
    n = people.count()
    compared = materialize(compare(candidate_pairs(people)), "compared-patients")
    found = _patterns(compared)
    chances = match_chances(found, _patterns(compare(random_pairs(people, n))), n) if len(found) else []
    likely = [(*map(int, levels), float(p)) for levels, p in zip(found[:, :-1], chances) if p > 0.5]
    table = current_patients.sparkSession.createDataFrame(likely, "name int, address int, birth int, probability double")
    return compared.join(F.broadcast(table), list(FIELDS)).select("patientA", "patientB", "probability")
