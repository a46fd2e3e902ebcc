"""Hand-worked months at their limits, and the tables that jobs write."""

import pytest

from carelake import jobs
from carelake.plans import mining, profiles
from tests.conftest import feed

ROWS = "diagYear int, diagMonth int, diagnosis string"


def months(spark, counts):
    """Diagnosis rows from {(year, month): {text: rows}}."""
    return spark.createDataFrame(
        [(y, m, t) for (y, m), texts in counts.items() for t, n in texts.items() for _ in range(n)], ROWS
    )


def test_sets_on_exactly_the_least_share_are_found(spark):
    rows = [(i, 1) for i in range(100)] + [(i, 2) for i in range(7)] + [(i, 3) for i in range(6)]
    got = mining.frequent_medicine_sets(spark.createDataFrame(rows, "prescriptionId int, medicineId int"), 0.07)
    assert {(tuple(r["items"]), r.support) for r in got.collect()} == {((1,), 100), ((2,), 7), ((1, 2), 7)}


def test_usage_and_visits_by_hand(spark):
    d = spark.createDataFrame(
        [(1, 10, "2024-1-05", "flu", 5, 2024, 1, 5), (1, 10, "2024-1-06", "flu", 5, 2024, 1, 6), (2, 11, "2024-1-07", "flu", 6, 2024, 1, 7),
         (2, 10, "2024-13-01", "Flu", 0, 2024, 13, 1), (2, 10, "2024-13-01", "Flu", 0, 2024, 13, 1)],
        "patientId int, doctorId int, date string, diagnosis string, prescriptionId int, diagYear int, diagMonth int, diagDay int")
    rx = spark.createDataFrame([(5, 1), (5, 1), (5, 2), (6, 1), (9, 1)], "prescriptionId int, medicineId int")
    usage = profiles.medicine_usage_by_month(d, rx).collect()
    assert sorted((r.yearMonth, r.medicineId, r.joinedRows, r.prescriptions, r.patients) for r in usage) == [
        ("2024-1", 1, 5, 2, 2), ("2024-1", 2, 2, 1, 1)]
    visits = profiles.patient_visit_summary(d, spark.createDataFrame([(2,), (2,)], "patientId int")).collect()
    assert sorted((r.patientId, r.diagnoses, r.doctors, r.distinctDiagnoses, str(r.firstDay), str(r.lastDay), r.registered)
                  for r in visits) == [(1, 2, 1, 1, "2024-01-05", "2024-01-06", False), (2, 3, 2, 2, "2024-01-07", "2024-01-07", True)]


def test_loads_write_tables_and_a_bad_line_leaves_none(spark, tmp_path):
    good, bad = tmp_path / "good", tmp_path / "bad"
    feed(spark, ["5,1,10mg", "5,2,"]).write.parquet(f"{good}/prescription_lines.parquet")
    feed(spark, ["5,1,10mg", "x,2,"]).write.parquet(f"{bad}/prescription_lines.parquet")
    table = jobs.load_prescriptions(spark, str(good))
    assert table.inputFiles()
    assert "load" not in table.inputFiles()[0] and "/prescriptions-" in table.inputFiles()[0]
    assert spark.table("prescriptions").count() == 2
    with pytest.raises(Exception, match="cannot be typed"):
        jobs.load_prescriptions(spark, str(bad))
    feed(spark, ["patientId,patientName,address,dateOfBirth", "1,A,B,1999-01-02"]).write.parquet(f"{good}/patient_lines.parquet")
    rejects = jobs.patient_line_rejects(spark, str(good))
    assert "/quarantine/patient_lines-" in rejects.inputFiles()[0]
    assert rejects.count() == 1


def test_merging_the_same_files_into_known_tables_changes_nothing(spark, sf001, tmp_path):
    first, second = f"{tmp_path}/first", f"{tmp_path}/second"
    for job, table in ((jobs.patient_upsert, "current_patients"), (jobs.patient_history, "patient_deliveries")):
        before = job(spark, sf001, out_dir=first)
        after = job(spark, sf001, known=f"{first}/{table}", out_dir=second)
        assert before.columns == after.columns and before.count() == after.count()
        assert before.exceptAll(after).isEmpty()


def test_quarantines_stand_beside_their_tables(spark, sf001, tmp_path):
    for job, feed in ((jobs.legacy_diagnosis_import, "legacy_diagnosis_lines"), (jobs.legacy_prescription_import, "legacy_prescription_lines")):
        good = job(spark, sf001, out_dir=str(tmp_path)).count()
        faulty = spark.read.parquet(f"{tmp_path}/quarantine/{feed}").count()
        assert faulty > 0 and good + faulty == spark.read.parquet(f"{sf001}/{feed}.parquet").count()
