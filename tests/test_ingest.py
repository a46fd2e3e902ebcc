"""Loading, rejecting and quarantining feed lines."""

import pytest

from carelake.operators import ingest
from carelake.plans import quality
from tests.conftest import feed, feeds
from tests.fixtures import BASIC_DIAGNOSES, BASIC_PATIENTS, BASIC_PRESCRIPTIONS


def assert_load_fails(load, lines):
    """Both validation modes reject the feed: eagerly with FeedValidationError, inline at run time."""
    with pytest.raises(ingest.FeedValidationError):
        load(lines, validate="eager")
    with pytest.raises(Exception, match="cannot be typed"):
        load(lines).write.format("noop").mode("overwrite").save()


def test_patients_keep_valid_lines_with_duplicates(spark):
    rows = ingest.load_patients(feed(spark, BASIC_PATIENTS)).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4, 5, 6, 7]
    assert [r.patientId for r in rows] == [1, 1, 2, 3, 4, 7]
    ben = rows[2]
    assert (ben.birthYear, ben.birthMonth, ben.birthDay) == (1999, 12, 31)
    empty = rows[4]
    assert (empty.patientName, empty.address, empty.dateOfBirth) == ("", "", "1999-7-4")
    assert (empty.birthMonth, empty.birthDay) == (7, 4)
    impossible = rows[5]
    assert (impossible.birthYear, impossible.birthMonth, impossible.birthDay) == (1998, 13, 45)


def test_patient_rejects_cover_the_dropped_lines(spark):
    lines = feed(spark, BASIC_PATIENTS + ["", " 5,Sp,Addr,1999-01-01"])
    rejects = {r.line_no: r.reason for r in ingest.patient_line_rejects(lines).collect()}
    assert rejects == {
        1: "patient_id", 8: "patient_id", 9: "patient_id", 10: "patient_id",
        11: "field_count", 12: "field_count", 13: "field_count",
        14: "field_count", 15: "patient_id",
    }
    kept = ingest.load_patients(lines).count()
    assert kept + len(rejects) == lines.count()


@pytest.mark.parametrize("bad", [
    "2147483648,A,B,1999-01-01",   # id beyond 32 bits
    "1,A,B,1999-01",               # too few date parts
    "1,A,B,",                      # no date at all
    "1,A,B,1999-x-01",             # non-numeric month
])
def test_patient_kept_line_that_cannot_be_typed_fails(spark, bad):
    assert_load_fails(ingest.load_patients, feed(spark, ["1,A,B,1999-01-01", bad]))


def test_patient_date_with_extra_part_is_kept(spark):
    rows = ingest.load_patients(feed(spark, ["1,A,B,1999-01-02-03", "2,A,B,01999-01-01"])).collect()
    assert sorted((r.birthYear, r.birthMonth, r.birthDay) for r in rows) == [(1999, 1, 1), (1999, 1, 2)]


def test_prescriptions_type_every_line(spark):
    rows = ingest.load_prescriptions(feed(spark, BASIC_PRESCRIPTIONS + ["-5,+1,5mg", "007,2,a,b,c"])).collect()
    assert len(rows) == 14
    by_line = {r.line_no: r for r in rows}
    assert (by_line[6].prescriptionId, by_line[6].dosage) == (102, "")
    assert by_line[7].dosage == "1mg"
    assert (by_line[13].prescriptionId, by_line[13].medicineId) == (-5, 1)
    assert (by_line[14].prescriptionId, by_line[14].dosage) == (7, "a")


@pytest.mark.parametrize("bad,reason", [
    ("prescriptionId,medicineId,dosage", "prescription_id"),
    ("", "field_count"),
    ("100,1", "field_count"),
    ("100, 1,5mg", "medicine_id"),
    ("rx-100,1,5mg", "prescription_id"),
    ("99999999999,1,5mg", "prescription_id"),
])
def test_prescription_faults_fail_the_load(spark, bad, reason):
    lines = feed(spark, ["100,1,10mg", bad])
    faults = ingest.prescription_faults(lines).collect()
    assert [(f.line_no, f.reason) for f in faults] == [(2, reason)]
    assert_load_fails(ingest.load_prescriptions, lines)


def test_diagnoses_type_every_line(spark):
    rows = ingest.load_diagnoses(feed(spark, BASIC_DIAGNOSES + ["007,+3,2024-1-05,Flu ,0,walk-in"])).collect()
    assert len(rows) == 16
    last = max(rows, key=lambda r: r.line_no)
    assert (last.patientId, last.doctorId, last.date, last.diagnosis) == (7, 3, "2024-1-05", "Flu ")
    assert (last.diagYear, last.diagMonth, last.diagDay) == (2024, 1, 5)


@pytest.mark.parametrize("bad,reason", [
    ("patientId,doctorId,date,diagnosis,prescriptionId", "patient_id"),
    ("1,1,2024-01-01,flu, severe,100", "prescription_id"),
    ("1,1,05/03/2017,flu,100", "date"),
    ("1,1,2017-03,flu,100", "date"),
    ("NULL,1,2017-03-01,flu,100", "patient_id"),
    ("1,n/a,2017-03-01,flu,100", "doctor_id"),
    ("1,1,2017-03-01,flu,100\r", "prescription_id"),
    ("1,1,2017-03-01,flu", "field_count"),
    ("1,١,2017-03-01,flu,100", "doctor_id"),  # Arabic-Indic digit one
])
def test_diagnosis_faults_name_the_first_problem(spark, bad, reason):
    lines = feed(spark, ["1,1,2024-01-01,flu,100", bad])
    faults = ingest.diagnosis_faults(lines).collect()
    assert [(f.line_no, f.reason) for f in faults] == [(2, reason)]
    assert_load_fails(ingest.load_diagnoses, lines)


def test_legacy_import_splits_rows_and_quarantine(spark):
    lines = feed(spark, [
        "patientId,doctorId,date,diagnosis,prescriptionId",
        "1,2,2017-03-05,flu,7",
        "",
        "1,2,2017-03-05,flu,7",
        "1,2,05/03/2017,flu,7",
    ], file_name="legacy/diagnoses/export_1.csv")
    rows, faults = quality.legacy_diagnosis_import(lines)
    assert sorted(r.line_no for r in rows.collect()) == [2, 4]
    assert sorted((f.line_no, f.reason) for f in faults.collect()) == [
        (1, "patient_id"), (3, "field_count"), (5, "date")
    ]


def test_legacy_prescription_dosage_keeps_carriage_return(spark):
    lines = feed(spark, ["1,2,5mg\r", "rx-1,2,5mg", "1,NULL,5mg", "1,2"])
    rows, faults = quality.legacy_prescription_import(lines)
    assert [r.dosage for r in rows.collect()] == ["5mg\r"]
    assert sorted((f.line_no, f.reason) for f in faults.collect()) == [
        (2, "prescription_id"), (3, "medicine_id"), (4, "field_count")
    ]


def test_faults_report_covers_current_and_legacy(spark):
    current = feed(spark, ["1,1,2024-01-01,flu,100"], file_name="cur.csv")
    legacy = feeds(spark, {"old.csv": (None, ["x,1,2017-01-01,flu,1", "1,1,2017-01-01,flu,1"])})
    faults = quality.diagnosis_line_faults(current, legacy).collect()
    assert [(f.file_name, f.line_no, f.reason) for f in faults] == [("old.csv", 1, "patient_id")]


def test_inline_validation_survives_filters_on_typed_columns(spark):
    from carelake.plans import analyses
    lines = feed(spark, ["1,1,2024-01-01,flu,100", "1,1,2019-01-01,flu,x"])
    with pytest.raises(Exception, match="cannot be typed"):
        analyses.busiest_date(ingest.load_diagnoses(lines), 2024).collect()
    with pytest.raises(Exception, match="cannot be typed"):
        ingest.load_diagnoses(lines).where("prescriptionId = 100").count()


def test_eager_and_inline_loads_agree(spark):
    lines = feed(spark, BASIC_DIAGNOSES)
    a = sorted(map(tuple, ingest.load_diagnoses(lines).collect()))
    b = sorted(map(tuple, ingest.load_diagnoses(lines, validate="eager").collect()))
    assert a == b
