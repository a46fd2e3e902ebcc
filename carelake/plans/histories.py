"""Consolidated tables: the diagnosis history of all feeds, patients' versions, and an export for research."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.lines import calendar_date
from carelake.operators import ingest
from carelake.plans.quality import patient_upsert
from carelake.plans.sql_parts import DIAGNOSES_CTE, PATIENTS_CTE, REAL_DAY_SQL, with_ctes

OTHER = "other"


# --- all feeds in one history -------------------------------------------------

def first_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of a feed without those of files that were sent again.

    A resent file has the name of the first one with ``_resend`` before ``.csv``.
    Of equal line numbers the line that arrived first stays (a missing time
    counts as latest, then the smaller file name).  Only files with a second
    delivery, found by their names, are grouped by line.
    """
    named = lines.withColumn("_delivery", F.regexp_replace("file_name", r"_resend\.csv\z", ".csv"))
    resent = named.select("_delivery", "file_name").distinct().groupBy("_delivery").agg(
        F.count(F.lit(1)).alias("_files")
    ).where("_files > 1").select("_delivery")
    order = F.struct(F.col("arrived_at").isNull().alias("late"), "arrived_at", "file_name")
    first = named.join(resent, "_delivery", "left_semi").groupBy("_delivery", "line_no").agg(
        F.min_by(F.struct(*lines.columns), order).alias("first")
    )
    once = named.join(resent, "_delivery", "left_anti").select(*lines.columns)
    return once.unionByName(first.select("first.*"))


def quarantined(feeds: dict[str, DataFrame]) -> DataFrame:
    """Lines that can't be typed, with the name of their feed and the first problem."""
    patient = F.coalesce(ingest.patient_drop_reason(), ingest.patient_fault_reason())
    reasons = {
        "diagnosis_lines": ingest.diagnosis_fault_reason(), "legacy_diagnosis_lines": ingest.diagnosis_fault_reason(),
        "prescription_lines": ingest.prescription_fault_reason(),
        "legacy_prescription_lines": ingest.prescription_fault_reason(), "patient_lines": patient,
    }
    parts = [
        feeds[name].select(F.lit(name).alias("feed"), "file_name", "line_no", "line", reason.alias("reason"))
        .where("reason IS NOT NULL") for name, reason in reasons.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).unionByName(parts[4])


def record_warehouse(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every valid diagnosis line, current and legacy, with the patient's birth year and its medicine lines.

    ``feeds`` maps the five feed names to their lines, resends removed.  Patients
    and prescriptions are reduced to one row for each id before they are joined.
    """
    def rows(feed: str, source: str) -> DataFrame:
        typed = ingest.type_diagnoses(feeds[feed], only_valid=True)
        return typed.select(
            F.lit(source).alias("source"), "file_name", "line_no", "patientId", "doctorId",
            calendar_date("diagYear", "diagMonth", "diagDay").alias("day"), "diagnosis", "prescriptionId",
        )

    patients = patient_upsert(ingest.type_patients(
        feeds["patient_lines"].where(ingest.patient_fault_reason().isNull()), keep_arrival=True
    )).select("patientId", "birthYear")
    medicines = ingest.type_prescriptions(feeds["prescription_lines"], only_valid=True).unionByName(
        ingest.type_prescriptions(feeds["legacy_prescription_lines"], only_valid=True)
    ).groupBy("prescriptionId").agg(F.count(F.lit(1)).alias("medicineLines"))
    history = rows("diagnosis_lines", "current").unionByName(rows("legacy_diagnosis_lines", "legacy"))
    return history.join(patients, "patientId", "left").join(medicines, "prescriptionId", "left").select(
        "source", "file_name", "line_no", "patientId", "doctorId", "day", "diagnosis", "prescriptionId", "birthYear",
        F.coalesce("medicineLines", F.lit(0)).alias("medicineLines"),
    )


# --- versions of patient records ----------------------------------------------

_RECORD = ["patientName", "address", "dateOfBirth"]
_ORDER = ["arrived_at", "file_name", "line_no"]


def _merge_neighbours(runs: DataFrame, *group: str | Column) -> DataFrame:
    """Join runs of equal records that follow each other within a group; ``deliveries`` add up."""
    in_order = Window.partitionBy("patientId", *group).orderBy(*_ORDER)
    record = F.struct(*_RECORD)
    changed = ~record.eqNullSafe(F.lag(record).over(in_order))
    marked = runs.withColumn("_changed", changed).withColumn("_total", F.sum("deliveries").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )).withColumn("_all", F.sum("deliveries").over(Window.partitionBy("patientId", *group)))
    starts = marked.where("_changed")
    following = F.coalesce(F.lead("_total").over(in_order), "_all")
    return starts.withColumn("deliveries", following - F.coalesce("_total", F.lit(0))).select(*runs.columns)


def patient_history(deliveries: DataFrame) -> DataFrame:
    """All versions of each patient's record, with the time from and until which each applied.

    ``deliveries`` are typed patient rows with ``arrived_at``.  Rows of one month
    are merged first, so a patient whose record is sent over and over has few left
    when the months meet.  The order of the rows doesn't matter.
    """
    runs = deliveries.select("patientId", *_RECORD, *_ORDER, F.lit(1).cast("long").alias("deliveries"))
    versions = _merge_neighbours(_merge_neighbours(runs, F.trunc("arrived_at", "month")))
    in_order = Window.partitionBy("patientId").orderBy(*_ORDER)
    return versions.select(
        "patientId", F.row_number().over(in_order).cast("long").alias("version"), *_RECORD,
        F.col("arrived_at").alias("validFrom"), F.lead("arrived_at").over(in_order).alias("validTo"),
        F.lead("line_no").over(in_order).isNull().alias("isCurrent"), "deliveries",
    )


def utc_date(time: str | Column) -> Column:
    """The calendar date of a time in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def diagnosis_with_record_then(diagnoses: DataFrame, history: DataFrame) -> DataFrame:
    """Every diagnosis with the version of the patient's record that applied on its day.

    That is the latest version that had arrived by the end of the day, in UTC.  It is
    looked up once for each patient and day, so a patient with very many diagnoses or
    versions has no more rows to go through in order than there are days.  Then the
    diagnoses meet their day's record.  Without a real date, or before the patient's
    first record, the record's columns are null.
    """
    record = F.struct("version", *_RECORD)
    # Records without an arrival time were there before all others.
    since = F.coalesce(utc_date("validFrom"), F.lit("0001-01-01").cast("date"))
    rows = diagnoses.select(
        "file_name", "line_no", "patientId", calendar_date("diagYear", "diagMonth", "diagDay").alias("day"), "diagnosis"
    )
    asked = rows.where("day IS NOT NULL").select("patientId", "day").distinct()
    events = history.select("patientId", since.alias("day"), record.alias("record")).unionByName(
        asked.withColumn("asked", F.lit(True)), allowMissingColumns=True
    ).groupBy("patientId", "day").agg(F.max("record").alias("record"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("patientId").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    then = events.withColumn("record", F.last("record", ignorenulls=True).over(so_far)).where("asked").drop("asked")
    return rows.join(then, ["patientId", "day"], "left").select(
        "file_name", "line_no", "patientId", "day", "diagnosis", "record.version", *[f"record.{c}" for c in _RECORD]
    )


DIAGNOSIS_WITH_RECORD_THEN_SQL = with_ctes(DIAGNOSES_CTE, PATIENTS_CTE) + f"""
, p AS (
  SELECT *, row_number() OVER w AS place,
         (patientName, address, dateOfBirth) IS DISTINCT FROM lag((patientName, address, dateOfBirth)) OVER w AS changed
  FROM patients WINDOW w AS (PARTITION BY patientId ORDER BY arrived_at NULLS FIRST, file_name, line_no)),
h AS (
  SELECT patientId, patientName, address, dateOfBirth, CAST(timezone('UTC', arrived_at) AS DATE) AS since,
         row_number() OVER (PARTITION BY patientId ORDER BY place) AS version
  FROM p WHERE changed),
d AS (SELECT file_name, line_no, patientId, {REAL_DAY_SQL} AS day, diagnosis FROM diagnoses),
m AS (
  SELECT d.file_name, d.line_no, max_by(h, version) AS h FROM d JOIN h ON h.patientId = d.patientId
  WHERE d.day IS NOT NULL AND (since IS NULL OR since <= d.day) GROUP BY ALL)
SELECT d.*, h.version, h.patientName, h.address, h.dateOfBirth FROM d LEFT JOIN m USING (file_name, line_no)
"""


# --- research export ------------------------------------------------------------

def pseudonymous(diagnoses: DataFrame, current_patients: DataFrame, secret: str) -> DataFrame:
    """Diagnoses of known patients with a keyed hash for the patient and the decade of birth.

    Without ``secret`` a key can't be computed from an id.  The secret is part of
    the query plan, so keep the event logs of such a run private.
    """
    inner = F.sha2(F.concat(F.lit(secret), F.lit(":"), F.col("patientId").cast("string")), 256)
    people = current_patients.select(
        "patientId", F.sha2(F.concat(F.lit(secret), F.lit(":"), inner), 256).alias("patientKey"),
        (F.col("birthYear") - F.pmod("birthYear", F.lit(10))).cast("long").alias("birthDecade"),
    )
    return diagnoses.join(people, "patientId").select("patientKey", "birthDecade", "diagYear", "diagnosis")


def research_export(rows: DataFrame, k: int = 5) -> DataFrame:
    """Rows of ``pseudonymous`` whose birth decade, year and diagnosis at least ``k`` patients share.

    Texts that fewer patients have become ``other`` first.
    """
    common = rows.select("diagnosis", "patientKey").distinct().groupBy("diagnosis").agg(
        F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") >= k).select("diagnosis", F.col("diagnosis").alias("_common"))
    coarse = rows.join(common, "diagnosis", "left").select(
        "patientKey", "birthDecade", "diagYear", F.coalesce("_common", F.lit(OTHER)).alias("diagnosis")
    )
    values = ["birthDecade", "diagYear", "diagnosis"]
    shared = coarse.distinct().groupBy(*values).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k)
    return coarse.join(shared.select(*values), values, "left_semi").select(*coarse.columns)
