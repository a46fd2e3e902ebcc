"""Typing and validation of the raw feeds.

Each feed line is split at every comma (empty and trailing fields kept) and
typed with total expressions (see ``carelake.functions.lines``).  Whether a
line is acceptable is a column too, a *reason* that is null for a good line,
so one scan can type rows, route rejects to a quarantine and check a feed.

A load validates its feed in one of two ways.  Inline (the default), a filter
raises on the first untypeable row in the same pass that types the rows, so
the job reading the load fails and commits nothing.  Eagerly, one aggregate
over the feed counts the faulty lines before any work starts.  Typing failures
alone are never relied on to raise: Catalyst prunes unused columns, so a bad
value in a column a query never reads would otherwise pass silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.lines import (
    date_part,
    field_count,
    is_digits,
    line_field,
    present_field,
    strict_int,
)

PATIENT_COLUMNS = (
    "file_name", "line_no", "patientId", "patientName", "address", "dateOfBirth",
    "birthYear", "birthMonth", "birthDay",
)
PRESCRIPTION_COLUMNS = ("file_name", "line_no", "prescriptionId", "medicineId", "dosage")
DIAGNOSIS_COLUMNS = (
    "file_name", "line_no", "patientId", "doctorId", "date", "diagnosis", "prescriptionId",
    "diagYear", "diagMonth", "diagDay",
)
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


class FeedValidationError(ValueError):
    """A feed holds a line that its load cannot type; nothing was written."""


def _g(n: int) -> Column:
    """Field n of a line that passed validation (fast, no bounds check)."""
    return present_field(F.col("line"), n)


def _date_g(date_text: Column, k: int) -> Column:
    return present_field(date_text, k, "-")


def _int(text: Column, checked: bool) -> Column:
    """Integer value of a field; ``checked`` means the line already passed validation."""
    return text.try_cast("int") if checked else strict_int(text)


def _assert_valid(df: DataFrame, reason: Column, feed: str) -> DataFrame:
    """Fail the running job at the first row whose reason is not null.

    The check is a filter, so it is evaluated on every row the job reads and
    cannot be pruned away like an unused column; a failing write job commits
    nothing.
    """
    message = F.concat(
        F.lit(f"{feed} feed: line cannot be typed ("), reason, F.lit(") at "),
        F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"),
    )
    return df.where(F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message)))


def _f(n: int) -> Column:
    return line_field(F.col("line"), n)


def _field_count() -> Column:
    return field_count(F.col("line"))


# Fast paths: whole-line patterns that every well-formed line of a feed matches
# in one regex pass.  Integers of at most nine digits always fit in 32 bits; a
# date part cannot carry a '-' sign because '-' separates the parts.  A line
# that misses its fast path is not necessarily bad - it gets the field-by-field
# checks below, which find its first problem (or none, e.g. for a ten-digit id
# within range).
_INT9 = r"[+-]?[0-9]{1,9}"
_DATE = r"\+?[0-9]{1,9}-\+?[0-9]{1,9}-\+?[0-9]{1,9}(?:-[^,]*)?"
DIAGNOSIS_FAST_PATTERN = rf"(?s)\A{_INT9},{_INT9},{_DATE},[^,]*,{_INT9}(?:,.*)?\z"
PRESCRIPTION_FAST_PATTERN = rf"(?s)\A{_INT9},{_INT9},.*\z"
KEPT_PATIENT_FAST_PATTERN = rf"(?s)\A[0-9]{{1,9}},[^,]*,[^,]*,{_DATE}\z"


def _unless_fast(pattern: str, detailed: Column) -> Column:
    return F.when(F.col("line").rlike(pattern), F.lit(None).cast("string")).otherwise(detailed)


def _date_parts_ok(date_text: Column) -> Column:
    return (
        strict_int(date_part(date_text, 1)).isNotNull()
        & strict_int(date_part(date_text, 2)).isNotNull()
        & strict_int(date_part(date_text, 3)).isNotNull()
    )


# --- patients ---------------------------------------------------------------

def patient_drop_reason() -> Column:
    """Why the patient load silently drops a line: 'field_count', 'patient_id' or null."""
    return (
        F.when(_field_count() != 4, F.lit("field_count"))
        .when(~is_digits(_f(1)), F.lit("patient_id"))
    )


def patient_field_checks() -> Column:
    """Field-by-field check of a kept patient line: 'patient_id', 'date' or null."""
    return (
        F.when(strict_int(_f(1)).isNull(), F.lit("patient_id"))
        .when(~_date_parts_ok(_f(4)), F.lit("date"))
    )


def patient_fault_reason() -> Column:
    """Why a line the patient load keeps cannot be typed (fails the run), else null."""
    return _unless_fast(KEPT_PATIENT_FAST_PATTERN, patient_field_checks())


def _typed_patient_columns(checked: bool = False) -> list[Column]:
    # Kept patient lines always have exactly four fields.
    dob = _g(4)
    dp = _date_g if checked else date_part
    return [
        _int(_g(1), checked).alias("patientId"),
        _g(2).alias("patientName"),
        _g(3).alias("address"),
        dob.alias("dateOfBirth"),
        _int(dp(dob, 1), checked).alias("birthYear"),
        _int(dp(dob, 2), checked).alias("birthMonth"),
        _int(dp(dob, 3), checked).alias("birthDay"),
    ]


def kept_patient_lines(lines: DataFrame) -> DataFrame:
    """Patient lines with exactly four fields and an all-digit id, plus their split fields."""
    return lines.where(patient_drop_reason().isNull())


def patient_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines the patient load drops, with the reason: the quarantine of that load."""
    return (
        lines
        .select("file_name", "line_no", "line", patient_drop_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def type_patients(lines: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Typed patient rows for the kept lines, without validation (bad values become null)."""
    extra = ["arrived_at"] if keep_arrival else []
    return kept_patient_lines(lines).select(
        "file_name", "line_no", *_typed_patient_columns(), *extra
    )


def patient_faults(lines: DataFrame) -> DataFrame:
    """Kept patient lines that cannot be typed, with the first problem."""
    return (
        kept_patient_lines(lines)
        .select("file_name", "line_no", "line", patient_fault_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def load_patients(lines: DataFrame, keep_arrival: bool = False, validate: str = "inline") -> DataFrame:
    """Validated, typed patients (malformed lines silently dropped).

    ``validate='inline'`` fails the job that reads the result at the first
    kept line with a bad id or date, in the same pass that types it;
    ``'eager'`` checks the whole feed now and raises FeedValidationError.
    """
    extra = ["arrived_at"] if keep_arrival else []
    if validate == "eager":
        assert_no_faults(patient_faults(lines), "patient")
        return type_patients(lines, keep_arrival)
    kept = _assert_valid(kept_patient_lines(lines), patient_fault_reason(), "patient")
    return kept.select("file_name", "line_no", *_typed_patient_columns(checked=True), *extra)


# --- prescriptions ----------------------------------------------------------

def prescription_field_checks() -> Column:
    """Field-by-field check of a prescription line, in check order."""
    return (
        F.when(_field_count() < 3, F.lit("field_count"))
        .when(strict_int(_f(1)).isNull(), F.lit("prescription_id"))
        .when(strict_int(_f(2)).isNull(), F.lit("medicine_id"))
    )


def prescription_fault_reason() -> Column:
    """First problem of a prescription line: 'field_count', 'prescription_id', 'medicine_id'."""
    return _unless_fast(PRESCRIPTION_FAST_PATTERN, prescription_field_checks())


def _typed_prescription_columns(checked: bool = False, id_text: bool = False) -> list[Column]:
    f = _g if checked else _f
    cols = [
        _int(f(1), checked).alias("prescriptionId"),
        _int(f(2), checked).alias("medicineId"),
        f(3).alias("dosage"),
    ]
    if id_text:
        cols.append(f(1).alias("prescriptionText"))
    return cols


def prescription_faults(lines: DataFrame) -> DataFrame:
    """Prescription lines the load cannot type, with the first problem of each."""
    return (
        lines
        .select("file_name", "line_no", "line", prescription_fault_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def type_prescriptions(lines: DataFrame, only_valid: bool = False, id_text: bool = False) -> DataFrame:
    """Typed prescription rows; with only_valid, faulty lines are left out."""
    df = lines
    if only_valid:
        df = df.where(prescription_fault_reason().isNull())
    return df.select("file_name", "line_no", *_typed_prescription_columns(only_valid, id_text))


def load_prescriptions(lines: DataFrame, validate: str = "inline", id_text: bool = False) -> DataFrame:
    """Validated, typed prescriptions; any untypeable line fails the run (see load_patients).

    ``id_text`` adds the prescription id field exactly as written.
    """
    if validate == "eager":
        assert_no_faults(prescription_faults(lines), "prescription")
        valid = lines.where(prescription_fault_reason().isNull())
        return valid.select("file_name", "line_no", *_typed_prescription_columns(True, id_text))
    df = _assert_valid(lines, prescription_fault_reason(), "prescription")
    return df.select("file_name", "line_no", *_typed_prescription_columns(checked=True, id_text=id_text))


# --- diagnoses --------------------------------------------------------------

def diagnosis_field_checks() -> Column:
    """Field-by-field check of a diagnosis line, in check order."""
    return (
        F.when(_field_count() < 5, F.lit("field_count"))
        .when(strict_int(_f(1)).isNull(), F.lit("patient_id"))
        .when(strict_int(_f(2)).isNull(), F.lit("doctor_id"))
        .when(~_date_parts_ok(_f(3)), F.lit("date"))
        .when(strict_int(_f(5)).isNull(), F.lit("prescription_id"))
    )


def diagnosis_fault_reason() -> Column:
    """First problem of a diagnosis line, in check order, or null for a good line."""
    return _unless_fast(DIAGNOSIS_FAST_PATTERN, diagnosis_field_checks())


def _typed_diagnosis_columns(doctor_text: bool = False, checked: bool = False) -> list[Column]:
    # ``checked`` lines passed validation, so every field and date part is
    # present and the fast accessors are exact.
    f = _g if checked else _f
    dp = _date_g if checked else date_part
    date = f(3)
    cols = [
        _int(f(1), checked).alias("patientId"),
        _int(f(2), checked).alias("doctorId"),
        date.alias("date"),
        f(4).alias("diagnosis"),
        _int(f(5), checked).alias("prescriptionId"),
        _int(dp(date, 1), checked).alias("diagYear"),
        _int(dp(date, 2), checked).alias("diagMonth"),
        _int(dp(date, 3), checked).alias("diagDay"),
    ]
    if doctor_text:
        cols += [f(2).alias("doctorText"), f(5).alias("prescriptionText")]
    return cols


def diagnosis_faults(lines: DataFrame) -> DataFrame:
    """Diagnosis lines the load cannot type, with the first problem of each."""
    return (
        lines
        .select("file_name", "line_no", "line", diagnosis_fault_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def type_diagnoses(
    lines: DataFrame, only_valid: bool = False, doctor_text: bool = False,
    keep_arrival: bool = False,
) -> DataFrame:
    """Typed diagnosis rows without failing.

    ``doctor_text`` adds the doctor and prescription fields exactly as
    written (``doctorText``, ``prescriptionText``), for analyses that treat
    001042 and 1042 as two ids; ``only_valid`` leaves faulty
    lines out instead of typing them as nulls.
    """
    df = lines
    if only_valid:
        df = df.where(diagnosis_fault_reason().isNull())
    extra = ["arrived_at"] if keep_arrival else []
    return df.select(
        "file_name", "line_no", *_typed_diagnosis_columns(doctor_text, checked=only_valid), *extra
    )


def load_diagnoses(
    lines: DataFrame, doctor_text: bool = False, keep_arrival: bool = False,
    validate: str = "inline",
) -> DataFrame:
    """Validated, typed diagnoses; any untypeable line fails the run (see load_patients)."""
    if validate == "eager":
        assert_no_faults(diagnosis_faults(lines), "diagnosis")
        return type_diagnoses(lines, only_valid=True, doctor_text=doctor_text, keep_arrival=keep_arrival)
    extra = ["arrived_at"] if keep_arrival else []
    df = _assert_valid(lines, diagnosis_fault_reason(), "diagnosis")
    return df.select(
        "file_name", "line_no", *_typed_diagnosis_columns(doctor_text, checked=True), *extra
    )


# --- validation -------------------------------------------------------------

def fault_summary(faults: DataFrame) -> tuple[int, tuple | None]:
    """Number of faulty lines and the first one by (file_name, line_no), in one pass.

    This is a single partial-then-final aggregate: every task folds its rows
    into one count and one minimum, so nothing but two values per task moves.
    """
    row = faults.agg(
        F.count("*").alias("n"),
        F.min(F.struct("file_name", "line_no", "reason")).alias("first"),
    ).first()
    n = int(row["n"])
    first = tuple(row["first"]) if row["first"] is not None else None
    return n, first


def assert_no_faults(faults: DataFrame, feed: str) -> None:
    """Raise FeedValidationError when ``faults`` holds any row."""
    n, first = fault_summary(faults)
    if n:
        file_name, line_no, reason = first
        raise FeedValidationError(
            f"{feed} feed: {n} line(s) cannot be typed; first at {file_name}:{line_no} ({reason})"
        )


# Reference SQL (DuckDB over the raw line tables) for the three loads.

def _load_sql():
    from carelake.plans.sql_parts import DIAGNOSES_CTE, PATIENTS_CTE, PRESCRIPTIONS_CTE, with_ctes

    return (
        with_ctes(PATIENTS_CTE) + "SELECT " + ", ".join(PATIENT_COLUMNS) + " FROM patients\n",
        with_ctes(PRESCRIPTIONS_CTE) + "SELECT " + ", ".join(PRESCRIPTION_COLUMNS) + " FROM prescriptions\n",
        with_ctes(DIAGNOSES_CTE) + "SELECT " + ", ".join(DIAGNOSIS_COLUMNS) + " FROM diagnoses\n",
    )


LOAD_PATIENTS_SQL, LOAD_PRESCRIPTIONS_SQL, LOAD_DIAGNOSES_SQL = _load_sql()

PATIENT_LINE_REJECTS_SQL = """
SELECT file_name, line_no, line,
       CASE WHEN len(string_split(line, ',')) <> 4 THEN 'field_count' ELSE 'patient_id' END AS reason
FROM patient_lines
WHERE len(string_split(line, ',')) <> 4 OR NOT regexp_full_match(string_split(line, ',')[1], '[0-9]+')
"""
