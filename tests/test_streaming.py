"""Streaming jobs over a landing folder: restarts, late files and bad files."""

import datetime as dt
import os
import tempfile

import pytest
from carelake.sources.feeds import LINE_SCHEMA
from carelake.streaming import pipelines as p


def _land(spark, landing, files):
    """Write each {file_name: (arrived_at, lines)} group as one landing Parquet file."""
    rows = []
    for name, (arrived, lines) in files.items():
        rows += [(name, i + 1, arrived, text) for i, text in enumerate(lines)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _dirs():
    root = tempfile.mkdtemp(prefix="stream-test-")
    return root, f"{root}/landing", f"{root}/out", f"{root}/ckpt"


def _run(start, spark, landing, out, ckpt, **kw):
    q = start(spark, landing, out, ckpt, available_now=True, **kw)
    q.awaitTermination()
    return q


T1 = dt.datetime(2024, 2, 1, 9, 0)
T2 = dt.datetime(2024, 3, 1, 9, 0)
FILE_A = {"d/s1/20240131_1.csv": (T1, ["1,1,2024-01-10,flu,0", "2,2,2024-01-10,flu,0",
                                        "3,3,2024-01-11,cold,0"])}
FILE_B = {"d/s1/20240229_2.csv": (T2, ["4,3,2024-01-12,flu,0", "5,1,2024-02-02,cold,0",
                                        "6,2,2024-02-03,cold,0"])}


def test_running_counts_resume_without_double_counting(spark):
    root, landing, out, ckpt = _dirs()
    _land(spark, landing, FILE_A)
    _run(p.start_diagnoses_per_date, spark, landing, out, ckpt)
    _run(p.start_diagnoses_per_date, spark, landing, out, ckpt)  # nothing new: no change
    _land(spark, landing, FILE_B)
    _run(p.start_diagnoses_per_date, spark, landing, out, ckpt)
    got = {r.date: r.diagnosisCount for r in p.read_diagnoses_per_date(spark, out).collect()}
    assert got == {"2024-01-10": 2, "2024-01-11": 1, "2024-01-12": 1, "2024-02-02": 1, "2024-02-03": 1}


def test_busiest_date_follows_new_files(spark):
    root, landing, out, ckpt = _dirs()
    _land(spark, landing, FILE_A)
    _run(p.start_busiest_date, spark, landing, out, ckpt)
    assert tuple(p.read_busiest_date(spark, out).first()) == ("2024-01-10", 2)
    _land(spark, landing, {"d/late.csv": (T2, ["9,9,2024-01-11,x,0", "9,9,2024-01-11,x,0"])})
    _run(p.start_busiest_date, spark, landing, out, ckpt)
    assert tuple(p.read_busiest_date(spark, out).first()) == ("2024-01-11", 3)


def test_bad_file_stops_the_load_and_keeps_earlier_files(spark):
    root, landing, out, ckpt = _dirs()
    _land(spark, landing, FILE_A)
    _run(p.start_load_diagnoses, spark, landing, out, ckpt)
    _land(spark, landing, {"d/bad.csv": (T2, ["1,1,2024-01-10,flu,0", "1,1,2024-01-10,flu, bad,0"])})
    with pytest.raises(Exception, match="cannot be typed"):
        _run(p.start_load_diagnoses, spark, landing, out, ckpt)
    kept = p.read_appended(spark, out, "diagnoses")
    assert sorted(r.file_name for r in kept.collect()) == ["d/s1/20240131_1.csv"] * 3


def test_dedup_keeps_first_arrival_and_upsert_newest(spark):
    root, landing, out, ckpt = _dirs()
    # A file and its resend; the resend lands first in processing order but arrived later.
    _land(spark, landing, {"d/x_resend.csv": (T2, ["A2", "B2"])})
    _land(spark, landing, {"d/x.csv": (T1, ["A1", "B1"]), "d/y.csv": (None, ["C"])})
    _run(p.start_dedup_diagnosis_lines, spark, landing, out, ckpt)
    got = sorted(tuple(r) for r in p.read_dedup_diagnosis_lines(spark, out).collect())
    assert got == [("d/x.csv", 1, "A1"), ("d/x.csv", 2, "B1"), ("d/y.csv", 1, "C")]

    root, landing, out, ckpt = _dirs()
    _land(spark, landing, {"p/2.csv": (T2, ["1,New,Addr,1999-01-01"])})
    _land(spark, landing, {"p/1.csv": (T1, ["1,Old,Addr,1999-01-01", "2,Only,Addr,2000-01-01"]),
                           "p/0.csv": (None, ["2,Null,Addr,2000-01-01", "x,Bad,Addr,2000-01-01"])})
    _run(p.start_patient_upsert, spark, landing, out, ckpt)
    _run(p.start_patient_upsert, spark, landing, out, ckpt)
    got = {r.patientId: (r.patientName, r.file_name) for r in p.read_patient_upsert(spark, out).collect()}
    assert got == {1: ("New", "p/2.csv"), 2: ("Only", "p/1.csv")}


def test_sessions_merge_when_a_late_day_bridges_them(spark):
    root, landing, out, ckpt = _dirs()
    _land(spark, landing, {"a.csv": (T1, ["1,5,2024-01-01,a,0", "1,5,2024-03-01,a,0"])})
    _run(p.start_doctor_activity_sessions, spark, landing, out, ckpt)
    assert p.read_doctor_activity_sessions(spark, out).count() == 2
    _land(spark, landing, {"b.csv": (T2, ["1,5,2024-01-30,a,0", "1,5,2024-02-15,a,0", "1,5,2024-13-01,a,0"])})
    _run(p.start_doctor_activity_sessions, spark, landing, out, ckpt)
    rows = [tuple(r) for r in p.read_doctor_activity_sessions(spark, out).collect()]
    assert rows == [(5, dt.date(2024, 1, 1), dt.date(2024, 3, 1), 4, 4)]


def test_text_landing_files_stream_like_line_tables(spark):
    root, landing, out, ckpt = _dirs()
    os.makedirs(landing)
    # Delivered text files, made up for the test; the second ends without a final line break
    # and carries a carriage return.
    with open(f"{landing}/20240131_1.csv", "w") as fh:
        fh.write("1,1,2024-01-10,flu,0\n2,2,2024-01-10,flu,0\n3,3,2024-01-11,cold,0\n")
    with open(f"{landing}/20240229_2.csv", "w") as fh:
        fh.write("4,3,2024-01-12,flu,0,ward 3\r\n5,1,2024-02-02,cold,0,walk-in")
    q = p.start_load_diagnoses(spark, landing, out, ckpt, available_now=True, file_format="text")
    q.awaitTermination()
    loaded = p.read_appended(spark, out, "diagnoses").collect()
    rows = sorted((os.path.basename(r.file_name), r.line_no, r.date, r.prescriptionId) for r in loaded)
    assert rows == [("20240131_1.csv", 1, "2024-01-10", 0), ("20240131_1.csv", 2, "2024-01-10", 0),
                    ("20240131_1.csv", 3, "2024-01-11", 0), ("20240229_2.csv", 1, "2024-01-12", 0),
                    ("20240229_2.csv", 2, "2024-02-02", 0)]


def test_text_landing_file_with_a_bad_line_stops_the_load(spark):
    root, landing, out, ckpt = _dirs()
    os.makedirs(landing)
    # A carriage return right after the prescription id makes the id unreadable (made-up line).
    with open(f"{landing}/bad.csv", "w") as fh:
        fh.write("4,3,2024-01-12,flu,0\r\n")
    with pytest.raises(Exception, match="cannot be typed"):
        _run(p.start_load_diagnoses, spark, landing, out, ckpt, file_format="text")
    assert p.read_appended(spark, out, "diagnoses") is None


def test_epidemic_changes_follow_the_batches(spark):
    root, landing, out, ckpt = _dirs()
    _land(spark, landing, FILE_A)
    _run(p.start_epidemic_months, spark, landing, out, ckpt)
    # A late file adds a February majority and a January vote that keeps flu ahead.
    _land(spark, landing, FILE_B)
    _run(p.start_epidemic_months, spark, landing, out, ckpt)
    # Two more January doctors split their votes: flu loses its majority.
    _land(spark, landing, {"d/s1/late.csv": (T2, ["8,8,2024-01-20,cold,0", "9,9,2024-01-21,asthma,0"])})
    _run(p.start_epidemic_months, spark, landing, out, ckpt)
    # Three more cold doctors: January gains a majority again, for another diagnosis.
    _land(spark, landing, {"d/s1/later.csv": (T2, [f"{d},{d},2024-01-22,cold,0" for d in (10, 11, 12)])})
    _run(p.start_epidemic_months, spark, landing, out, ckpt)
    # One more flu doctor in February: cold keeps its majority there, so no change.
    _land(spark, landing, {"d/s1/feb.csv": (T2, ["13,13,2024-02-05,flu,0"])})
    _run(p.start_epidemic_months, spark, landing, out, ckpt)
    changes = [(r.batch_id, r.yearMonth, r.change, r.diagnosis)
               for r in p.read_epidemic_changes(spark, out).orderBy("batch_id", "yearMonth").collect()]
    assert changes == [(0, "2024-01", "appeared", "flu"), (1, "2024-02", "appeared", "cold"),
                       (2, "2024-01", "vanished", "cold"), (3, "2024-01", "appeared", "cold")]


def test_epidemic_change_of_diagnosis(spark):
    root, landing, out, ckpt = _dirs()
    _land(spark, landing, {"a.csv": (T1, ["1,1,2024-01-02,flu,0"])})
    _run(p.start_epidemic_months, spark, landing, out, ckpt)
    # Two more doctors vote cold: the January majority moves from flu to cold.
    _land(spark, landing, {"b.csv": (T2, ["1,2,2024-01-03,cold,0", "1,3,2024-01-04,cold,0"])})
    _run(p.start_epidemic_months, spark, landing, out, ckpt)
    changes = [(r.batch_id, r.change, r.diagnosis, r.votes, r.doctors)
               for r in p.read_epidemic_changes(spark, out).orderBy("batch_id").collect()]
    assert changes == [(0, "appeared", "flu", 1, 1), (1, "changed", "cold", 2, 3)]
