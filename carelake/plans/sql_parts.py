"""SQL building blocks that type the raw line tables, in DuckDB dialect.

They restate the loaders' rules declaratively (split at every comma, strict
integers, date parts) so that each reference query can start from the same
views the Spark jobs read: patient_lines, prescription_lines, diagnosis_lines.
"""

# A strict integer: optional sign, ASCII digits, within 32 bits; else NULL.
def strict_int_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


DIAGNOSES_CTE = f"""
diagnosis_fields AS (
  SELECT file_name, line_no, arrived_at, line, string_split(line, ',') AS f FROM diagnosis_lines
),
diagnoses AS (
  SELECT file_name, line_no, arrived_at,
         {strict_int_sql('f[1]')} AS patientId,
         {strict_int_sql('f[2]')} AS doctorId,
         f[2] AS doctorText,
         f[3] AS date,
         f[4] AS diagnosis,
         {strict_int_sql('f[5]')} AS prescriptionId,
         {strict_int_sql("split_part(f[3], '-', 1)")} AS diagYear,
         {strict_int_sql("split_part(f[3], '-', 2)")} AS diagMonth,
         {strict_int_sql("split_part(f[3], '-', 3)")} AS diagDay,
         split_part(f[3], '-', 1) || '-' || split_part(f[3], '-', 2) AS yearMonth
  FROM diagnosis_fields
)"""

REAL_DAY_SQL = """CASE WHEN diagYear BETWEEN 1 AND 9999 AND diagMonth BETWEEN 1 AND 12 AND diagDay >= 1
        AND diagDay <= day(last_day(make_date(diagYear, diagMonth, 1)))
       THEN make_date(diagYear, diagMonth, diagDay) END"""

PRESCRIPTIONS_CTE = f"""
prescription_fields AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f FROM prescription_lines
),
prescriptions AS (
  SELECT file_name, line_no,
         {strict_int_sql('f[1]')} AS prescriptionId,
         {strict_int_sql('f[2]')} AS medicineId,
         f[3] AS dosage
  FROM prescription_fields
)"""

PATIENTS_CTE = f"""
patient_fields AS (
  SELECT file_name, line_no, arrived_at, line, string_split(line, ',') AS f FROM patient_lines
),
patients AS (
  SELECT file_name, line_no, arrived_at,
         {strict_int_sql('f[1]')} AS patientId,
         f[2] AS patientName, f[3] AS address, f[4] AS dateOfBirth,
         {strict_int_sql("split_part(f[4], '-', 1)")} AS birthYear,
         {strict_int_sql("split_part(f[4], '-', 2)")} AS birthMonth,
         {strict_int_sql("split_part(f[4], '-', 3)")} AS birthDay
  FROM patient_fields
  WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+')
)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause holding the given CTE texts, ready for a final SELECT."""
    return "WITH " + ",".join(ctes) + "\n"
