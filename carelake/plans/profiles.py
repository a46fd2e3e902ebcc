"""Workload and usage profiles of doctors, patients, prescriptions and medicines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.lines import calendar_date, year_month
from carelake.operators.grouping import count_by_key
from carelake.operators.joins import skew_aware_join
from carelake.plans.sql_parts import DIAGNOSES_CTE, PATIENTS_CTE, PRESCRIPTIONS_CTE, with_ctes


def month_top_diagnosis_by_rows(diagnoses: DataFrame) -> DataFrame:
    """Per month, the diagnosis text with the most rows (all doctors pooled) and the month's rows."""
    counts = count_by_key(
        diagnoses.select(year_month("date").alias("yearMonth"), "diagnosis"),
        ["yearMonth", "diagnosis"], "n",
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("diagnosis"))).alias("_best")
    out = counts.groupBy("yearMonth").agg(best, F.sum("n").cast("bigint").alias("monthRows"))
    return out.select(
        "yearMonth",
        F.col("_best.diagnosis").alias("diagnosis"),
        (-F.col("_best.neg")).alias("diagnosisCount"),
        "monthRows",
    )


def doctor_monthly_load(diagnoses: DataFrame) -> DataFrame:
    """Rows and distinct patients per (month as written, integer doctor)."""
    return diagnoses.groupBy(year_month("date").alias("yearMonth"), "doctorId").agg(
        F.count(F.lit(1)).alias("diagnoses"), F.count_distinct("patientId").alias("patients")
    )


def prescription_sizes(prescriptions: DataFrame) -> DataFrame:
    """Medicine lines and distinct medicines per prescription id."""
    return prescriptions.groupBy("prescriptionId").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("medicineId").alias("medicines")
    )


def medicine_usage_by_month(diagnoses: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Per (month, medicine): joined pairs, distinct prescriptions and distinct patients.

    Diagnoses are counted per (month, prescription) before they meet the
    medicines, so each joined row stands for one distinct prescription and the
    counts multiply back to the joined rows.  Patients are counted apart, from
    their distinct (month, medicine) pairs.
    """
    d = diagnoses.select(year_month("date").alias("yearMonth"), "prescriptionId", "patientId")
    p = prescriptions.groupBy("prescriptionId", "medicineId").agg(F.count(F.lit(1)).alias("pn"))
    cited = d.groupBy("yearMonth", "prescriptionId").agg(F.count(F.lit(1)).alias("dn"))
    usage = cited.join(p, "prescriptionId").groupBy("yearMonth", "medicineId").agg(
        F.sum(F.col("dn") * F.col("pn")).cast("bigint").alias("joinedRows"),
        F.count(F.lit(1)).alias("prescriptions"),
    )
    # A prescription without medicine lines, such as the id for none, drops out before the shuffle of patients.
    known = d.join(p.select("prescriptionId").distinct(), "prescriptionId", "left_semi").distinct()
    treated = known.join(p, "prescriptionId").select("yearMonth", "medicineId", "patientId").distinct()
    patients = treated.groupBy("yearMonth", "medicineId").agg(F.count(F.lit(1)).alias("patients"))
    return usage.join(patients, ["yearMonth", "medicineId"])


def diagnosis_prescription_join(
    diagnoses: DataFrame, prescriptions: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Every diagnosis row paired with every medicine line of its prescription (inner join).

    Prescription ids cited by very many diagnosis rows are salted across
    tasks (``operators.joins.skew_aware_join``); ``hot`` may pass those ids
    when they were counted elsewhere.
    """
    d = diagnoses.select(
        F.col("file_name").alias("d_file_name"), F.col("line_no").alias("d_line_no"),
        "patientId", "doctorId", "date", "diagnosis", "prescriptionId",
    )
    p = prescriptions.select(
        F.col("file_name").alias("p_file_name"), F.col("line_no").alias("p_line_no"),
        "prescriptionId", "medicineId", "dosage",
    )
    j = skew_aware_join(d, p, "prescriptionId", hot=hot)
    return j.select(
        "d_file_name", "d_line_no", "p_file_name", "p_line_no", "patientId", "doctorId",
        "date", "diagnosis", "prescriptionId", "medicineId", "dosage",
    )


def patient_visit_summary(diagnoses: DataFrame, patients: DataFrame) -> DataFrame:
    """Per patient id among diagnoses: history counts, first/last real day, registration."""
    day = calendar_date("diagYear", "diagMonth", "diagDay")
    # Repeated visits fold before the distinct counts, which copy their input once each.
    visits = diagnoses.groupBy("patientId", "doctorId", "diagnosis").agg(
        F.count(F.lit(1)).alias("n"), F.min(day).alias("firstDay"), F.max(day).alias("lastDay")
    )
    summary = visits.groupBy("patientId").agg(
        F.sum("n").alias("diagnoses"),
        F.count_distinct("doctorId").alias("doctors"),
        F.count_distinct("diagnosis").alias("distinctDiagnoses"),
        F.min("firstDay").alias("firstDay"),
        F.max("lastDay").alias("lastDay"),
    )
    registered = patients.select("patientId").distinct().withColumn("registered", F.lit(True))
    return summary.join(registered, "patientId", "left").select(
        "patientId", "diagnoses", "doctors", "distinctDiagnoses", "firstDay", "lastDay",
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )


def diagnosis_year_over_year(diagnoses: DataFrame) -> DataFrame:
    """Rows per (year, month, diagnosis) beside the same month and diagnosis a year earlier."""
    cur = count_by_key(diagnoses, ["diagYear", "diagMonth", "diagnosis"], "diagnoses")
    prev = cur.select(
        (F.col("diagYear").cast("long") + 1).alias("nextYear"), "diagMonth", "diagnosis",
        F.col("diagnoses").alias("prevYear"),
    )
    keyed = cur.withColumn("nextYear", F.col("diagYear").cast("long"))
    return keyed.join(prev, ["nextYear", "diagMonth", "diagnosis"], "left").select(
        "diagYear", "diagMonth", "diagnosis", "diagnoses",
        F.coalesce("prevYear", F.lit(0)).cast("bigint").alias("prevYear"),
    )


def diagnosis_age_profile(diagnoses: DataFrame, current_patients: DataFrame, band: int = 10) -> DataFrame:
    """Diagnosis rows and distinct patients per diagnosis text and age band at diagnosis.

    Age is the diagnosis year minus the birth year of the patient's current
    record (one row per patient id, e.g. from ``quality.patient_upsert``);
    bands are ``band`` years wide and labelled by their lower bound.
    Diagnoses of patients without a record are left out.  Diagnoses are
    counted per (patient, year, text) before the join, so a patient with a
    huge history meets the patient table as a handful of rows.
    """
    per_patient = diagnoses.groupBy("patientId", "diagYear", "diagnosis").agg(
        F.count(F.lit(1)).alias("n")
    )
    births = current_patients.select("patientId", "birthYear")
    joined = per_patient.join(births, "patientId")
    age_band = (F.floor((F.col("diagYear") - F.col("birthYear")) / band) * band).cast("int")
    return joined.groupBy("diagnosis", age_band.alias("ageBand")).agg(
        F.sum("n").cast("bigint").alias("diagnoses"),
        F.count_distinct("patientId").alias("patients"),
    )


def prescription_fanout(diagnoses: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Per prescription id on either side: citing diagnosis rows, medicine lines and their product.

    ``joinedRows`` is the number of rows the id contributes to the
    diagnosis-prescription join; the largest values show which ids a
    materialised join must salt.  Ids missing on one side get 0 there.
    """
    cited = diagnoses.groupBy("prescriptionId").agg(F.count(F.lit(1)).alias("diagnosisRows"))
    lines = prescriptions.groupBy("prescriptionId").agg(F.count(F.lit(1)).alias("medicineLines"))
    both = cited.join(lines, "prescriptionId", "full").fillna(0, ["diagnosisRows", "medicineLines"])
    return both.select(
        "prescriptionId", "diagnosisRows", "medicineLines",
        (F.col("diagnosisRows") * F.col("medicineLines")).alias("joinedRows"),
    )


# Reference SQL (DuckDB over the raw line tables).

MONTH_TOP_DIAGNOSIS_BY_ROWS_SQL = with_ctes(DIAGNOSES_CTE) + """
, c AS (SELECT yearMonth, diagnosis, COUNT(*) AS n FROM diagnoses GROUP BY 1, 2)
SELECT yearMonth, diagnosis, n AS diagnosisCount, monthRows FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY yearMonth ORDER BY n DESC, diagnosis) AS rn,
         CAST(SUM(n) OVER (PARTITION BY yearMonth) AS BIGINT) AS monthRows
  FROM c) WHERE rn = 1
"""

DOCTOR_MONTHLY_LOAD_SQL = with_ctes(DIAGNOSES_CTE) + """
SELECT yearMonth, doctorId, COUNT(*) AS diagnoses, COUNT(DISTINCT patientId) AS patients
FROM diagnoses GROUP BY 1, 2
"""

PRESCRIPTION_SIZES_SQL = with_ctes(PRESCRIPTIONS_CTE) + """
SELECT prescriptionId, COUNT(*) AS lines, COUNT(DISTINCT medicineId) AS medicines
FROM prescriptions GROUP BY 1
"""

MEDICINE_USAGE_BY_MONTH_SQL = with_ctes(DIAGNOSES_CTE, PRESCRIPTIONS_CTE) + """
SELECT d.yearMonth, p.medicineId, COUNT(*) AS joinedRows,
       COUNT(DISTINCT d.prescriptionId) AS prescriptions, COUNT(DISTINCT d.patientId) AS patients
FROM diagnoses d JOIN prescriptions p ON d.prescriptionId = p.prescriptionId
GROUP BY 1, 2
"""

DIAGNOSIS_PRESCRIPTION_JOIN_SQL = with_ctes(DIAGNOSES_CTE, PRESCRIPTIONS_CTE) + """
SELECT d.file_name AS d_file_name, d.line_no AS d_line_no, p.file_name AS p_file_name,
       p.line_no AS p_line_no, d.patientId, d.doctorId, d.date, d.diagnosis, d.prescriptionId,
       p.medicineId, p.dosage
FROM diagnoses d JOIN prescriptions p ON d.prescriptionId = p.prescriptionId
"""

PATIENT_VISIT_SUMMARY_SQL = with_ctes(DIAGNOSES_CTE, PATIENTS_CTE) + """
, days AS (
  SELECT *, CASE WHEN diagYear BETWEEN 1 AND 9999 AND diagMonth BETWEEN 1 AND 12 AND diagDay >= 1
                  AND diagDay <= day(last_day(make_date(diagYear, diagMonth, 1)))
                 THEN make_date(diagYear, diagMonth, diagDay) END AS d
  FROM diagnoses)
SELECT patientId, COUNT(*) AS diagnoses, COUNT(DISTINCT doctorId) AS doctors,
       COUNT(DISTINCT diagnosis) AS distinctDiagnoses, MIN(d) AS firstDay, MAX(d) AS lastDay,
       patientId IN (SELECT patientId FROM patients) AS registered
FROM days GROUP BY patientId
"""

DIAGNOSIS_YEAR_OVER_YEAR_SQL = with_ctes(DIAGNOSES_CTE) + """
, c AS (SELECT diagYear, diagMonth, diagnosis, COUNT(*) AS diagnoses FROM diagnoses GROUP BY 1, 2, 3)
SELECT c.diagYear, c.diagMonth, c.diagnosis, c.diagnoses, COALESCE(p.diagnoses, 0) AS prevYear
FROM c LEFT JOIN c p
  ON p.diagYear = c.diagYear - 1 AND p.diagMonth = c.diagMonth AND p.diagnosis = c.diagnosis
"""

DIAGNOSIS_AGE_PROFILE_SQL = with_ctes(DIAGNOSES_CTE, PATIENTS_CTE) + """
, current_patients AS (
  SELECT patientId, birthYear FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY patientId
              ORDER BY arrived_at DESC NULLS LAST, file_name DESC, line_no DESC) AS rn FROM patients)
  WHERE rn = 1)
SELECT d.diagnosis, CAST(floor((d.diagYear - p.birthYear) / 10) * 10 AS INTEGER) AS ageBand,
       COUNT(*) AS diagnoses, COUNT(DISTINCT d.patientId) AS patients
FROM diagnoses d JOIN current_patients p USING (patientId)
GROUP BY 1, 2
"""

PRESCRIPTION_FANOUT_SQL = with_ctes(DIAGNOSES_CTE, PRESCRIPTIONS_CTE) + """
, cited AS (SELECT prescriptionId, COUNT(*) AS diagnosisRows FROM diagnoses GROUP BY 1),
lines AS (SELECT prescriptionId, COUNT(*) AS medicineLines FROM prescriptions GROUP BY 1)
SELECT COALESCE(c.prescriptionId, l.prescriptionId) AS prescriptionId,
       COALESCE(c.diagnosisRows, 0) AS diagnosisRows, COALESCE(l.medicineLines, 0) AS medicineLines,
       COALESCE(c.diagnosisRows, 0) * COALESCE(l.medicineLines, 0) AS joinedRows
FROM cited c FULL OUTER JOIN lines l ON c.prescriptionId = l.prescriptionId
"""
