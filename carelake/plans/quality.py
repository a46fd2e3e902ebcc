"""Data-quality reports: quarantines, dangling references, duplicates and odd values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.lines import PADDED_DATE_PATTERN, calendar_date, date_part, folded_text, strict_int
from carelake.operators import ingest
from carelake.plans.sql_parts import (
    DIAGNOSES_CTE,
    PATIENTS_CTE,
    PRESCRIPTIONS_CTE,
    strict_int_sql,
    with_ctes,
)


def diagnosis_line_faults(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Diagnosis lines (current feed and legacy export) the load would fail on, with the first problem."""
    return ingest.diagnosis_faults(current).unionByName(ingest.diagnosis_faults(legacy))


def prescription_line_faults(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Prescription lines (current feed and legacy export) the load would fail on, with the first problem."""
    return ingest.prescription_faults(current).unionByName(ingest.prescription_faults(legacy))


def legacy_diagnosis_import(legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, quarantined faulty lines) of the legacy diagnosis export."""
    return ingest.type_diagnoses(legacy, only_valid=True), ingest.diagnosis_faults(legacy)


def legacy_prescription_import(legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, quarantined faulty lines) of the legacy prescription export."""
    return ingest.type_prescriptions(legacy, only_valid=True), ingest.prescription_faults(legacy)


def _rows_with_unmatched_ids(rows: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` value occurs nowhere in ``reference``.

    The ids are compared as distinct values first (one row per id on each
    side, so a hot id is folded map-side), and only the usually small set of
    unmatched ids meets the full rows; adaptive execution broadcasts that set
    once its measured size allows, so the big side is not shuffled at all.
    """
    ids = rows.select(key).distinct()
    unmatched = ids.join(reference.select(key).distinct(), key, "left_anti")
    return rows.join(unmatched, key, "left_semi")


def unknown_patient_diagnoses(diagnoses: DataFrame, patients: DataFrame) -> DataFrame:
    """Diagnosis rows whose integer patient id matches no loaded patient row."""
    return _rows_with_unmatched_ids(diagnoses, patients, "patientId").select(
        "file_name", "line_no", "patientId"
    )


def dangling_prescription_refs(
    diagnoses: DataFrame, prescriptions: DataFrame, none_id: int = 0
) -> DataFrame:
    """Diagnosis rows citing a prescription id (other than ``none_id``) with no prescription line."""
    cited = diagnoses.where(F.col("prescriptionId") != none_id)
    return _rows_with_unmatched_ids(cited, prescriptions, "prescriptionId").select(
        "file_name", "line_no", "prescriptionId"
    )


def orphan_prescriptions(prescriptions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Prescription ids no diagnosis cites, with their number of lines."""
    cited = diagnoses.select("prescriptionId").distinct()
    sizes = prescriptions.groupBy("prescriptionId").agg(F.count(F.lit(1)).alias("lines"))
    return sizes.join(cited, "prescriptionId", "left_anti")


def duplicate_patient_ids(patients: DataFrame) -> DataFrame:
    """Patient ids on two or more loaded rows, with the number of distinct record versions."""
    out = patients.groupBy("patientId").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("patientName", "address", "dateOfBirth").alias("versions"),
    )
    return out.where(F.col("records") >= 2)


def patient_upsert(patients_with_arrival: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One current record per patient id: latest arrival (null earliest), then file name, then line.

    A single max-by aggregate, so it folds partially per task and its result
    does not depend on the order in which files are merged; merging a result
    (with ``keep_arrival``) together with more rows gives the same table as
    merging all rows at once.
    """
    fields = ["patientName", "address", "dateOfBirth", "birthYear", "birthMonth", "birthDay"]
    kept = [*fields, "file_name", "line_no", *(["arrived_at"] if keep_arrival else [])]
    order = F.struct(
        F.col("arrived_at").isNotNull().alias("a0"), F.col("arrived_at").alias("a1"),
        F.col("file_name").alias("a2"), F.col("line_no").alias("a3"),
    )
    best = F.max_by(F.struct(*fields, "file_name", "line_no", "arrived_at"), order).alias("w")
    out = patients_with_arrival.groupBy("patientId").agg(best)
    return out.select("patientId", *[F.col("w")[c].alias(c) for c in kept])


def repeated_diagnosis_lines(lines: DataFrame) -> DataFrame:
    """Raw diagnosis line texts occurring two or more times, with copies and files.

    Most lines are unique, so grouping by the text would shuffle the whole
    feed.  Instead 64-bit hashes of the lines are counted first (eight bytes
    per distinct line cross the network), and only lines whose hash occurs
    twice or more - true repeats plus rare hash collisions - are grouped by
    their exact text, which also removes the collisions.
    """
    h = F.xxhash64("line").alias("_h")
    repeated = lines.select(h).groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= 2
    )
    candidates = lines.withColumn("_h", h).join(repeated.select("_h"), "_h", "left_semi")
    out = candidates.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files")
    )
    return out.where(F.col("copies") >= 2)


def _date_problem(text: str) -> F.Column:
    t = F.col(text)
    real = calendar_date(
        strict_int(date_part(t, 1)), strict_int(date_part(t, 2)), strict_int(date_part(t, 3))
    )
    return F.when(~t.rlike(PADDED_DATE_PATTERN), F.lit("format")).when(real.isNull(), F.lit("calendar"))


def nonstandard_dates(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Patient birth dates and diagnosis dates that are not padded YYYY-MM-DD or not real days."""
    p = patients.select(
        F.lit("patients").alias("source"), "file_name", "line_no",
        F.col("dateOfBirth").alias("dateText"), _date_problem("dateOfBirth").alias("problem"),
    )
    d = diagnoses.select(
        F.lit("diagnoses").alias("source"), "file_name", "line_no",
        F.col("date").alias("dateText"), _date_problem("date").alias("problem"),
    )
    return p.unionByName(d).where(F.col("problem").isNotNull())


def diagnosis_text_variants(diagnoses: DataFrame) -> DataFrame:
    """Written diagnosis texts that share a trimmed, lower-cased form with another written text."""
    written = diagnoses.groupBy("diagnosis").agg(F.count(F.lit(1)).alias("rows"))
    written = written.withColumn("normalized", folded_text("diagnosis"))
    shared = written.groupBy("normalized").agg(F.count(F.lit(1)).alias("_forms")).where(
        F.col("_forms") >= 2
    )
    return written.join(shared, "normalized").select("diagnosis", "normalized", "rows")


# Reference SQL (DuckDB over the raw line tables).

def _faults_sql(table: str, checks: list[tuple[str, str]], min_fields: int) -> str:
    cases = "\n".join(f"    WHEN {cond} THEN '{reason}'" for reason, cond in checks)
    return f"""
  SELECT file_name, line_no, line,
    CASE WHEN len(f) < {min_fields} THEN 'field_count'
{cases}
    END AS reason
  FROM (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM {table})"""


def _int_bad(expr: str) -> str:
    return f"{strict_int_sql(expr)} IS NULL"


_DIAG_CHECKS = [
    ("patient_id", _int_bad("f[1]")),
    ("doctor_id", _int_bad("f[2]")),
    ("date", " OR ".join(_int_bad(f"split_part(f[3], '-', {i})") for i in (1, 2, 3))),
    ("prescription_id", _int_bad("f[5]")),
]
_PRESC_CHECKS = [
    ("prescription_id", _int_bad("f[1]")),
    ("medicine_id", _int_bad("f[2]")),
]

DIAGNOSIS_LINE_FAULTS_SQL = f"""
SELECT * FROM ({_faults_sql('diagnosis_lines', _DIAG_CHECKS, 5)}
  UNION ALL {_faults_sql('legacy_diagnosis_lines', _DIAG_CHECKS, 5)}) WHERE reason IS NOT NULL
"""

PRESCRIPTION_LINE_FAULTS_SQL = f"""
SELECT * FROM ({_faults_sql('prescription_lines', _PRESC_CHECKS, 3)}
  UNION ALL {_faults_sql('legacy_prescription_lines', _PRESC_CHECKS, 3)}) WHERE reason IS NOT NULL
"""

LEGACY_DIAGNOSIS_IMPORT_SQL = with_ctes(
    DIAGNOSES_CTE.replace("FROM diagnosis_lines", "FROM legacy_diagnosis_lines")
) + f"""
SELECT file_name, line_no, patientId, doctorId, date, diagnosis, prescriptionId,
       diagYear, diagMonth, diagDay
FROM diagnoses
WHERE (file_name, line_no) NOT IN (
  SELECT file_name, line_no FROM ({_faults_sql('legacy_diagnosis_lines', _DIAG_CHECKS, 5)})
  WHERE reason IS NOT NULL)
"""

LEGACY_PRESCRIPTION_IMPORT_SQL = with_ctes(
    PRESCRIPTIONS_CTE.replace("FROM prescription_lines", "FROM legacy_prescription_lines")
) + f"""
SELECT file_name, line_no, prescriptionId, medicineId, dosage
FROM prescriptions
WHERE (file_name, line_no) NOT IN (
  SELECT file_name, line_no FROM ({_faults_sql('legacy_prescription_lines', _PRESC_CHECKS, 3)})
  WHERE reason IS NOT NULL)
"""

UNKNOWN_PATIENT_DIAGNOSES_SQL = with_ctes(DIAGNOSES_CTE, PATIENTS_CTE) + """
SELECT file_name, line_no, patientId FROM diagnoses
WHERE patientId NOT IN (SELECT patientId FROM patients)
"""

DANGLING_PRESCRIPTION_REFS_SQL = with_ctes(DIAGNOSES_CTE, PRESCRIPTIONS_CTE) + """
SELECT file_name, line_no, prescriptionId FROM diagnoses
WHERE prescriptionId <> 0 AND prescriptionId NOT IN (SELECT prescriptionId FROM prescriptions)
"""

ORPHAN_PRESCRIPTIONS_SQL = with_ctes(DIAGNOSES_CTE, PRESCRIPTIONS_CTE) + """
SELECT prescriptionId, COUNT(*) AS lines FROM prescriptions
WHERE prescriptionId NOT IN (SELECT prescriptionId FROM diagnoses)
GROUP BY prescriptionId
"""

DUPLICATE_PATIENT_IDS_SQL = with_ctes(PATIENTS_CTE) + """
SELECT patientId, COUNT(*) AS records,
       COUNT(DISTINCT (patientName, address, dateOfBirth)) AS versions
FROM patients GROUP BY patientId HAVING COUNT(*) >= 2
"""

PATIENT_UPSERT_SQL = with_ctes(PATIENTS_CTE) + """
SELECT patientId, patientName, address, dateOfBirth, birthYear, birthMonth, birthDay,
       file_name, line_no
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY patientId
        ORDER BY arrived_at DESC NULLS LAST, file_name DESC, line_no DESC) AS rn FROM patients)
WHERE rn = 1
"""

REPEATED_DIAGNOSIS_LINES_SQL = """
SELECT line, COUNT(*) AS copies, COUNT(DISTINCT file_name) AS files
FROM diagnosis_lines GROUP BY line HAVING COUNT(*) >= 2
"""

_DATE_PROBLEM_SQL = """CASE
  WHEN NOT regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'format'
  WHEN TRY_CAST({t} AS DATE) IS NULL THEN 'calendar' END"""

NONSTANDARD_DATES_SQL = with_ctes(DIAGNOSES_CTE, PATIENTS_CTE) + f"""
SELECT * FROM (
  SELECT 'patients' AS source, file_name, line_no, dateOfBirth AS dateText,
         {_DATE_PROBLEM_SQL.format(t='dateOfBirth')} AS problem FROM patients
  UNION ALL
  SELECT 'diagnoses', file_name, line_no, date, {_DATE_PROBLEM_SQL.format(t='date')} FROM diagnoses)
WHERE problem IS NOT NULL
"""
