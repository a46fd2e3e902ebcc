"""Consolidated tables by hand (all rows are invented for the tests)."""

import datetime as dt
from collections import defaultdict

from conftest import feeds
from carelake import jobs
from carelake.plans import histories

DAY = [dt.datetime(2024, m, 1) for m in range(1, 10)]


def write(spark, folder, **tables):
    for name in ("diagnosis_lines", "legacy_diagnosis_lines", "prescription_lines", "legacy_prescription_lines", "patient_lines"):
        feeds(spark, tables.get(name, {"none.csv": (None, [])})).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_one_history_from_all_feeds(spark, tmp_path):
    folder = write(
        spark, tmp_path,
        diagnosis_lines={
            "a.csv": (None, ["1,1,2024-1-5,flu,7", "bad", "1,1,2024-1-5,flu,7"]),
            "a_resend.csv": (DAY[1], ["1,1,2024-1-5,flu,7", "2,1,2024-2-30,flu,0"]),
        },
        legacy_diagnosis_lines={"a.csv": (DAY[0], ["1,2,2017-3-1,cold,8"])},
        prescription_lines={"p.csv": (DAY[0], ["7,1,x", "7,1,x", "7"]), "p_resend.csv": (DAY[1], ["7,1,x", "7,1,x", "7"])},
        legacy_prescription_lines={"q.csv": (DAY[0], ["8,1,x", "7,2,x"])},
        patient_lines={"r.csv": (DAY[0], ["id,name,address,born", "1,A,B,1980-1-1", "2,A,B,x"]), "s.csv": (DAY[2], ["1,A,B,1981-1-1"])},
    )
    got = jobs.record_warehouse(spark, folder)
    assert sorted(map(tuple, got.collect())) == [
        ("current", "a.csv", 3, 1, 1, dt.date(2024, 1, 5), "flu", 7, 1981, 3),
        ("current", "a_resend.csv", 1, 1, 1, dt.date(2024, 1, 5), "flu", 7, 1981, 3),
        ("current", "a_resend.csv", 2, 2, 1, None, "flu", 0, None, 0),
        ("legacy", "a.csv", 1, 1, 2, dt.date(2017, 3, 1), "cold", 8, 1981, 1),
    ]
    lines = {name: histories.first_deliveries(jobs.read_feed(spark, folder, name)) for name in (
        "diagnosis_lines", "legacy_diagnosis_lines", "prescription_lines", "legacy_prescription_lines", "patient_lines")}
    faults = sorted((r.feed, r.file_name, r.line_no, r.reason) for r in histories.quarantined(lines).collect())
    assert faults == [("patient_lines", "r.csv", 1, "patient_id"), ("patient_lines", "r.csv", 3, "date"),
                      ("prescription_lines", "p.csv", 3, "field_count")]


def test_versions_of_a_patient(spark, tmp_path):
    folder = write(spark, tmp_path, patient_lines={
        "z.csv": (None, ["1,Ann,Elm,1980-1-1"]), "a.csv": (DAY[0], ["1,Ann,Elm,1980-1-1", "1,Ann,Oak,1980-1-1"]),
        "b.csv": (DAY[1], ["1,Ann,Oak,1980-1-1", "2,Bo,Fir,1990-1-1"]), "c.csv": (DAY[3], ["1,Ann,Elm,1980-1-1"]),
    })
    got = jobs.patient_history(spark, folder)
    want = [
        (1, 1, "Ann", "Elm", "1980-1-1", None, DAY[0], False, 2), (1, 2, "Ann", "Oak", "1980-1-1", DAY[0], DAY[3], False, 2),
        (1, 3, "Ann", "Elm", "1980-1-1", DAY[3], None, True, 1), (2, 1, "Bo", "Fir", "1990-1-1", DAY[1], None, True, 1),
    ]
    columns = ["patientId", "version", "patientName", "address", "dateOfBirth", "validFrom", "validTo", "isCurrent", "deliveries"]
    assert sorted(map(tuple, got.select(columns).collect()), key=lambda r: r[:2]) == want
    assert got.columns == columns
    # Merging the same files into what is known changes nothing.
    jobs.patients(spark, folder, keep_arrival=True).write.parquet(f"{folder}/known")
    again = jobs.patient_history(spark, folder, known=f"{folder}/known")
    assert sorted(map(tuple, again.collect()), key=lambda r: r[:2]) == want


def test_current_versions_are_the_current_patients(spark, sf001):
    fields = ["patientId", "patientName", "address", "dateOfBirth"]
    history = jobs.patient_history(spark, sf001)
    current = history.where("isCurrent").select(fields).collect()
    assert sorted(map(tuple, current)) == sorted(map(tuple, jobs.patient_upsert(spark, sf001).select(fields).collect()))
    assert history.agg({"deliveries": "sum"}).first()[0] == jobs.patients(spark, sf001).count()


def test_export_hides_patients(spark, sf001):
    rows = jobs.research_export(spark, sf001, k=5, secret="made up").collect()
    sharing = defaultdict(set)
    for r in rows:
        sharing[r.birthDecade, r.diagYear, r.diagnosis].add(r.patientKey)
    assert rows and min(map(len, sharing.values())) >= 5
    assert {r.patientKey for r in rows} == {r.patientKey for r in jobs.research_export(spark, sf001, secret="made up").collect()}
    assert {r.patientKey for r in rows}.isdisjoint(r.patientKey for r in jobs.research_export(spark, sf001).collect())


def test_export_by_hand(spark):
    d = spark.createDataFrame([(p, 2024, "flu") for p in (1, 2, 3, 3)] + [(1, 2024, "a"), (2, 2024, "b"), (9, 2024, "flu"), (3, 2023, "flu")],
                              "patientId int, diagYear int, diagnosis string")
    people = spark.createDataFrame([(1, 1980), (2, 1989), (3, 1985)], "patientId int, birthYear int")
    rows = histories.research_export(histories.pseudonymous(d, people, "s"), k=2).collect()
    assert sorted(r[1:] for r in map(tuple, rows)) == [(1980, 2024, "flu")] * 4 + [(1980, 2024, "other")] * 2
    assert len({r.patientKey for r in rows}) == 3


def test_record_that_applied_on_the_day(spark, tmp_path):
    late = dt.datetime(2024, 2, 1, 23, 59)
    folder = write(
        spark, tmp_path,
        patient_lines={"a.csv": (None, ["1,Ann,Elm,1980-1-1"]), "b.csv": (late, ["1,Ann,Oak,1980-1-1", "1,Ann,Ash,1980-1-1", "2,Bo,Fir,1990-1-1"])},
        diagnosis_lines={"d.csv": (None, [
            "1,1,2024-1-31,flu,0", "1,1,2024-2-1,flu,0", "1,1,2024-2-1,flu,0", "1,1,2024-2-30,flu,0", "2,1,2024-1-31,flu,0", "2,1,2025-1-1,flu,0", "9,1,2024-3-1,flu,0",
        ])},
    )
    got = jobs.diagnosis_with_record_then(spark, folder).orderBy("line_no").collect()
    assert [(r.patientId, r.version, r.address) for r in got] == [
        (1, 1, "Elm"), (1, 3, "Ash"), (1, 3, "Ash"), (1, None, None), (2, None, None), (2, 1, "Fir"), (9, None, None)
    ]
