"""The batch report: seven labelled answers from the three raw feeds.

q21-q23 answer on the typed tables through SQL over the published views
(integer comparisons).  q31-q33 answer the same questions comparing fields as
written (so a birth year '01999' is not 1999 and prescription '007' is not 7).
q4 is the epidemic-month summary line.  Each answer becomes a row
``(position, label, value, line)`` with ``line = '>> [label: value]'``; a
question without an answer (no row) is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.lines import date_part
from carelake.operators.grouping import count_by_key, global_argmax
from carelake.operators.joins import joined_pair_counts
from carelake.operators.tables import sql_over_views
from carelake.plans import voting
from carelake.plans.analyses import count_meds
from carelake.sources.feeds import publish

# The integer-path questions as SQL over the published views; ``:year`` is a
# bound parameter.
COHORT_SQL = "SELECT COUNT(*) AS patientCount FROM patients WHERE birthYear = :year"
BUSIEST_DATE_SQL = (
    "SELECT date, COUNT(*) AS diagnosisCount FROM diagnoses WHERE diagYear = :year "
    "GROUP BY date ORDER BY diagnosisCount DESC, date LIMIT 1"
)
LARGEST_PRESCRIPTION_SQL = (
    "SELECT date, medCount FROM countMeds ORDER BY medCount DESC, date, prescriptionId LIMIT 1"
)


def _answer(df: DataFrame, position: int, label: str, value: str) -> DataFrame:
    v = F.col(value).cast("string")
    return df.select(
        F.lit(position).cast("int").alias("position"),
        F.lit(label).alias("label"),
        v.alias("value"),
        F.concat(F.lit(f">> [{label}: "), v, F.lit("]")).alias("line"),
    )


def text_path_answers(
    patients: DataFrame, prescriptions: DataFrame, diagnoses: DataFrame, birth_year: str, year: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """q31, q32, q33: the same questions with fields compared as written.

    ``diagnoses`` and ``prescriptions`` carry ``prescriptionText``, the id
    field as written, so '007' and '7' stay different prescriptions.
    """
    q31 = patients.where(date_part("dateOfBirth", 1) == birth_year).agg(
        F.count(F.lit(1)).alias("patientCount")
    )
    in_year = diagnoses.where(date_part("date", 1) == year)
    # These answers pick their best row by aggregation rather than by sorting.
    q32 = global_argmax(count_by_key(in_year, "date", "diagnosisCount"), "date", "diagnosisCount")
    pairs = joined_pair_counts(
        in_year.select("date", "prescriptionText"), ["date"],
        prescriptions.select("prescriptionText"), [], "prescriptionText", "medCount",
    )
    q33 = global_argmax(pairs, ["date", "prescriptionText"], "medCount")
    return q31, q32, q33


def answer_report(
    spark: SparkSession,
    patients: DataFrame,
    prescriptions: DataFrame,
    diagnoses: DataFrame,
    birth_year: int = 1999,
    year: int = 2024,
) -> DataFrame:
    """The seven labelled answer lines.

    ``diagnoses`` must carry ``doctorText`` and ``prescriptionText`` and
    ``prescriptions`` ``prescriptionText`` (see the loaders' options).
    """
    publish(patients, "patients")
    publish(prescriptions, "prescriptions")
    publish(diagnoses, "diagnoses")
    publish(count_meds(diagnoses, prescriptions, year), "countMeds")
    q21 = sql_over_views(spark, COHORT_SQL, {"year": int(birth_year)})
    q22 = sql_over_views(spark, BUSIEST_DATE_SQL, {"year": int(year)})
    q23 = sql_over_views(spark, LARGEST_PRESCRIPTION_SQL)
    q31, q32, q33 = text_path_answers(patients, prescriptions, diagnoses, str(birth_year), str(year))
    q4 = voting.epidemic_summary_text(voting.epidemic_months(diagnoses))
    parts = [
        _answer(q21, 1, "q21", "patientCount"),
        _answer(q22, 2, "q22", "date"),
        _answer(q23, 3, "q23", "date"),
        _answer(q31, 4, "q31", "patientCount"),
        _answer(q32, 5, "q32", "date"),
        _answer(q33, 6, "q33", "date"),
        _answer(q4, 7, "q4", "summary"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB over the raw line tables) for the whole report.

def _report_sql() -> str:
    from carelake.plans.sql_parts import DIAGNOSES_CTE, PATIENTS_CTE, PRESCRIPTIONS_CTE, with_ctes
    from carelake.plans.voting import EPIDEMIC_SUMMARY_SQL_EXPR, VOTE_CTES

    return with_ctes(DIAGNOSES_CTE, PRESCRIPTIONS_CTE, PATIENTS_CTE) + VOTE_CTES + """
, answers AS (
  SELECT 1 AS position, 'q21' AS label,
         CAST((SELECT COUNT(*) FROM patients WHERE birthYear = 1999) AS VARCHAR) AS value
  UNION ALL
  SELECT 2, 'q22', (SELECT date FROM diagnoses WHERE diagYear = 2024 GROUP BY date
                    ORDER BY COUNT(*) DESC, date LIMIT 1)
  UNION ALL
  SELECT 3, 'q23', (SELECT d.date FROM diagnoses d JOIN prescriptions p USING (prescriptionId)
                    WHERE d.diagYear = 2024 GROUP BY d.date, prescriptionId
                    ORDER BY COUNT(*) DESC, d.date, prescriptionId LIMIT 1)
  UNION ALL
  SELECT 4, 'q31', CAST((SELECT COUNT(*) FROM patients
                         WHERE split_part(dateOfBirth, '-', 1) = '1999') AS VARCHAR)
  UNION ALL
  SELECT 5, 'q32', (SELECT date FROM diagnoses WHERE split_part(date, '-', 1) = '2024'
                    GROUP BY date ORDER BY COUNT(*) DESC, date LIMIT 1)
  UNION ALL
  SELECT 6, 'q33', (SELECT d.date
                    FROM (SELECT f[3] AS date, f[5] AS pid FROM diagnosis_fields) d
                    JOIN (SELECT f[1] AS pid FROM prescription_fields) p USING (pid)
                    WHERE split_part(d.date, '-', 1) = '2024' GROUP BY d.date, pid
                    ORDER BY COUNT(*) DESC, d.date, pid LIMIT 1)
  UNION ALL
  SELECT 7, 'q4', (SELECT """ + EPIDEMIC_SUMMARY_SQL_EXPR + """
                   FROM tally JOIN totals USING (yearMonth) WHERE 2 * votes > doctors)
)
SELECT CAST(position AS INTEGER) AS position, label, value,
       '>> [' || label || ': ' || value || ']' AS line
FROM answers WHERE value IS NOT NULL
"""


ANSWER_REPORT_SQL = _report_sql()
