"""People registered twice: planted second registrations on the feed's patients, and small invented cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans import matching, quality

RECORD = "patientId int, patientName string, address string, birthYear int, birthMonth int, birthDay int"


@pytest.fixture(scope="module")
def current(spark, sf001):
    rows = quality.patient_upsert(jobs.patients(spark, sf001, keep_arrival=True))
    return rows.select("patientId", "patientName", "address", "birthYear", "birthMonth", "birthDay").orderBy("patientId").collect()


def registered_again(rows, seed):
    """Every 20th patient at random under a new id, with one change each; the pairs of ids."""
    rng = random.Random(seed)
    copies, pairs = [], set()
    for i, r in enumerate(rng.sample(rows, len(rows) // 20)):
        new = list(r)
        new[0] = 10_000_000 + i
        change, name = i % 4, r.patientName
        if change < 2 and name.strip():
            at = rng.choice([k for k, c in enumerate(name) if c.isalpha()])
            new[1] = name[:at] + ("" if change else "q") + name[at + 1:]
        elif change == 2:
            new[2] = rng.choice(rows).address
        else:
            new[4], new[5] = r.birthDay, r.birthMonth
        copies.append(tuple(new))
        pairs.add((r.patientId, new[0]))
    return copies, pairs


@pytest.mark.parametrize("seed", [1, 2])
def test_planted_registrations_are_found(spark, current, seed):
    copies, pairs = registered_again(current, seed)
    df = spark.createDataFrame([tuple(r) for r in current] + copies, RECORD)
    got = matching.patient_matches(df).collect()
    found = {(r.patientA, r.patientB) for r in got}
    assert len(found) == len(got) and all(a < b for a, b in found) and all(0.5 < r.probability <= 1 for r in got)
    assert len(found & pairs) >= 0.95 * len(pairs) and len(found & pairs) >= 0.95 * len(found)


def test_feed_without_second_registrations_has_few_matches(spark, sf001, current):
    assert jobs.patient_matches(spark, sf001).count() <= len(current) // 1000


def test_levels_of_agreement(spark):
    rows = [
        (1, " Ann LEE ", "1 Elm St", 1980, 3, 7), (2, "ann lee", "1 Elm St ", 1980, 7, 3), (3, "Anne Lee", "", 1980, 3, 8),
        (4, "", "9 Oak St", 1975, 1, 1),
    ]
    people = matching.comparable(spark.createDataFrame(rows, RECORD)).select(F.struct("*").alias("a"))
    pairs = people.join(people.withColumnRenamed("a", "b"), F.col("a.id") < F.col("b.id"))
    got = {(r.patientA, r.patientB): (r.name, r.address, r.birth) for r in matching.compare(pairs).collect()}
    assert got == {
        (1, 2): (2, 2, 2), (1, 3): (1, -1, 1), (2, 3): (1, -1, 0), (1, 4): (-1, 0, 0), (2, 4): (-1, 0, 0), (3, 4): (-1, -1, 0)
    }


def test_common_values_say_nothing_and_large_groups_stay_linked(spark, monkeypatch):
    rows = [(i, f"p{i} q{i * 7}", "shelter", 1900, 1, 1) for i in range(40)]
    people = matching.comparable(spark.createDataFrame(rows, RECORD))
    assert people.where("address IS NOT NULL OR birth IS NOT NULL").count() == 0
    assert matching.candidate_pairs(people).count() == 0
    monkeypatch.setattr(matching, "GROUP", 4)
    same = spark.createDataFrame([(i, "Ann Lee", "1 Elm St", 1980, 3, 7) for i in range(9)], RECORD)
    pairs = {(r.a.id, r.b.id) for r in matching.candidate_pairs(matching.comparable(same)).collect()}
    assert pairs == {(0, i) for i in range(1, 9)}


def test_chances_follow_the_evidence():
    strangers = np.array([[0, 0, 0, 99_000], [0, 0, 1, 900], [1, 0, 0, 10]])
    candidates = np.array([[2, 2, 3, 50], [0, 0, 3, 200], [2, 0, 3, 20], [-1, -1, -1, 5]])
    chance = matching.match_chances(candidates, strangers, 5_000)
    assert chance[0] > 0.999 and chance[2] > 0.9 and chance[1] < 0.5 and chance[3] < 0.01


def test_no_patients(spark):
    assert matching.patient_matches(spark.createDataFrame([], RECORD)).count() == 0
