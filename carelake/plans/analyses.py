"""The four questions of the batch report and their generalisations.

* cohort size of a birth year (and every birth year at once);
* the busiest diagnosis date of a year (top-k, and one per year);
* the date and prescription with the most joined medicine lines;
* the months in which most active doctors share a leading diagnosis
  (see ``carelake.plans.voting``).

Ties are broken deterministically: the smallest date, then the smallest
prescription id.  Years are parameters with the report's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.grouping import count_by_key, group_argmax, top_k, top_one
from carelake.operators.joins import joined_pair_counts
from carelake.plans.sql_parts import DIAGNOSES_CTE, PATIENTS_CTE, with_ctes


def cohort_count(patients: DataFrame, year: int = 1999) -> DataFrame:
    """Patient rows born in ``year``, duplicates included; 0 when none."""
    return patients.where(F.col("birthYear") == year).agg(
        F.count(F.lit(1)).alias("patientCount")
    )


def birth_year_counts(patients: DataFrame) -> DataFrame:
    """Patient rows per birth year: every cohort count in one pass."""
    return count_by_key(patients, "birthYear", "patientCount")


def diagnoses_per_date(diagnoses: DataFrame, year: int = 2024) -> DataFrame:
    """Diagnosis rows per date text (as written) within ``year``."""
    return count_by_key(
        diagnoses.where(F.col("diagYear") == year), "date", "diagnosisCount"
    )


def busiest_date(diagnoses: DataFrame, year: int = 2024) -> DataFrame:
    """The date of ``year`` with the most diagnosis rows and that count."""
    return top_one(diagnoses_per_date(diagnoses, year), "diagnosisCount", ["date"])


def top_busiest_dates(diagnoses: DataFrame, k: int = 10, year: int = 2024) -> DataFrame:
    """The k busiest dates of ``year``, ranked 1..k."""
    ranked = top_k(diagnoses_per_date(diagnoses, year), k, "diagnosisCount", ["date"])
    return ranked.select("rank", "date", "diagnosisCount")


def busiest_date_per_year(diagnoses: DataFrame) -> DataFrame:
    """For every diagYear present, its busiest date and count."""
    per_date = count_by_key(diagnoses, ["diagYear", "date"], "diagnosisCount")
    return group_argmax(per_date, "diagYear", "date", "diagnosisCount")


def count_meds(diagnoses: DataFrame, prescriptions: DataFrame, year: int = 2024) -> DataFrame:
    """Joined medicine rows per (date, prescriptionId) for diagnoses of ``year``.

    Equal to counting the rows of the diagnosis-prescription join, but each
    side is counted first and the counts are multiplied, so the many-to-many
    join is never materialised and a frequently cited prescription does not
    fan out.
    """
    d = diagnoses.where(F.col("diagYear") == year)
    return joined_pair_counts(d, ["date"], prescriptions, [], "prescriptionId", "medCount").select(
        "date", "prescriptionId", "medCount"
    )


def largest_prescription_date(
    diagnoses: DataFrame, prescriptions: DataFrame, year: int = 2024
) -> DataFrame:
    """The (date, prescription) of ``year`` with the most joined medicine rows."""
    return top_one(count_meds(diagnoses, prescriptions, year), "medCount", ["date", "prescriptionId"])


def largest_prescription_per_year(diagnoses: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """For every diagYear with a joined pair, the (date, prescription) with most medicine rows."""
    pairs = joined_pair_counts(
        diagnoses, ["diagYear", "date"], prescriptions, [], "prescriptionId", "medCount"
    )
    return group_argmax(pairs, "diagYear", ["date", "prescriptionId"], "medCount")


# Reference SQL (DuckDB over the raw line tables) for the analyses above.

COHORT_COUNT_SQL = with_ctes(PATIENTS_CTE) + """
SELECT COUNT(*) AS patientCount FROM patients WHERE birthYear = 1999
"""

BIRTH_YEAR_COUNTS_SQL = with_ctes(PATIENTS_CTE) + """
SELECT birthYear, COUNT(*) AS patientCount FROM patients GROUP BY birthYear
"""

DIAGNOSES_PER_DATE_SQL = with_ctes(DIAGNOSES_CTE) + """
SELECT date, COUNT(*) AS diagnosisCount FROM diagnoses WHERE diagYear = 2024 GROUP BY date
"""

BUSIEST_DATE_SQL = with_ctes(DIAGNOSES_CTE) + """
SELECT date, COUNT(*) AS diagnosisCount FROM diagnoses WHERE diagYear = 2024
GROUP BY date ORDER BY diagnosisCount DESC, date LIMIT 1
"""

TOP_BUSIEST_DATES_SQL = with_ctes(DIAGNOSES_CTE) + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, date) AS INTEGER) AS rank,
       date, COUNT(*) AS diagnosisCount
FROM diagnoses WHERE diagYear = 2024 GROUP BY date
ORDER BY diagnosisCount DESC, date LIMIT 10
"""

BUSIEST_DATE_PER_YEAR_SQL = with_ctes(DIAGNOSES_CTE) + """
, per_date AS (SELECT diagYear, date, COUNT(*) AS diagnosisCount FROM diagnoses GROUP BY 1, 2)
SELECT diagYear, date, diagnosisCount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY diagYear ORDER BY diagnosisCount DESC, date) AS rn
  FROM per_date) WHERE rn = 1
"""
