"""The report's questions on hand-made feeds with known answers."""

from carelake.operators import ingest
from carelake.plans import analyses, report
from tests.conftest import feed
from tests.fixtures import BASIC_DIAGNOSES, BASIC_PATIENTS, BASIC_PRESCRIPTIONS


def _load(spark, diagnoses=BASIC_DIAGNOSES):
    p = ingest.load_patients(feed(spark, BASIC_PATIENTS, "p.csv"))
    rx = ingest.load_prescriptions(feed(spark, BASIC_PRESCRIPTIONS, "rx.csv"))
    d = ingest.load_diagnoses(feed(spark, diagnoses, "d.csv"), doctor_text=True)
    return p, rx, d


def test_cohort_count_counts_duplicates(spark):
    p, _, _ = _load(spark)
    assert analyses.cohort_count(p).first().patientCount == 4
    assert analyses.cohort_count(p, 1850).first().patientCount == 0
    years = {r.birthYear: r.patientCount for r in analyses.birth_year_counts(p).collect()}
    assert years == {1999: 4, 2000: 1, 1998: 1}


def test_busiest_date_counts_rows_with_unknown_ids(spark):
    _, _, d = _load(spark)
    assert tuple(analyses.busiest_date(d).first()) == ("2024-01-20", 4)
    assert analyses.busiest_date(d, 1990).count() == 0


def test_largest_prescription_counts_join_fan_out(spark):
    _, rx, d = _load(spark)
    assert tuple(analyses.largest_prescription_date(d, rx).first()) == ("2024-01-10", 101, 4)
    per_year = {r.diagYear: tuple(r)[1:] for r in analyses.largest_prescription_per_year(d, rx).collect()}
    assert per_year == {2023: ("2023-12-05", 104, 5), 2024: ("2024-01-10", 101, 4)}


def test_count_meds_equals_the_materialised_join(spark):
    _, rx, d = _load(spark)
    fast = sorted(tuple(r) for r in analyses.count_meds(d, rx).collect())
    slow = (
        d.where("diagYear = 2024").join(rx, "prescriptionId")
        .groupBy("date", "prescriptionId").count().collect()
    )
    assert fast == sorted(tuple(r) for r in slow)


def test_answer_report_lines(spark):
    p_lines = feed(spark, BASIC_PATIENTS, "p.csv")
    rx_lines = feed(spark, BASIC_PRESCRIPTIONS, "rx.csv")
    d_lines = feed(spark, BASIC_DIAGNOSES, "d.csv")
    out = report.answer_report(
        spark, ingest.load_patients(p_lines), ingest.load_prescriptions(rx_lines, id_text=True),
        ingest.load_diagnoses(d_lines, doctor_text=True),
    )
    lines = [r.line for r in out.orderBy("position").collect()]
    assert lines == [
        ">> [q21: 4]", ">> [q22: 2024-01-20]", ">> [q23: 2024-01-10]",
        ">> [q31: 4]", ">> [q32: 2024-01-20]", ">> [q33: 2024-01-10]",
        ">> [q4: 2023-12,flu;2024-01,flu;2024-03,asthma]",
    ]
