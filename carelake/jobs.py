"""Runnable jobs: each reads the feeds from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus the analysis' parameters with
their defaults.  The folder holds one Parquet table per feed
(``patient_lines.parquet`` and so on).  Jobs validate the feeds they load in
the same pass that reads them: a feed with a line its load cannot type makes
the job fail ("line cannot be typed", with the file and line number), and a
failing write commits nothing.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.lines import present_field
from carelake.operators import ingest
from carelake.operators.joins import hot_keys
from carelake.plans import (
    analyses,
    estimates,
    forecast,
    histories,
    matching,
    mining,
    networks,
    outbreaks,
    pathways,
    profiles,
    quality,
    reach,
    regions,
    report,
    series,
    spellings,
    voting,
)
from carelake.sources.feeds import (
    DIAGNOSIS_FEED,
    LEGACY_DIAGNOSIS_FEED,
    LEGACY_PRESCRIPTION_FEED,
    PATIENT_FEED,
    PRESCRIPTION_FEED,
    materialize,
    publish,
    read_feed,
    write_new,
)


# --- loads ------------------------------------------------------------------

def patients(spark: SparkSession, data_dir: str, keep_arrival: bool = False) -> DataFrame:
    """Typed patient rows of the folder's patient feed (malformed lines dropped)."""
    return ingest.load_patients(read_feed(spark, data_dir, PATIENT_FEED), keep_arrival)


def prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed prescription rows of the folder's prescription feed."""
    return ingest.load_prescriptions(read_feed(spark, data_dir, PRESCRIPTION_FEED))


def diagnoses(
    spark: SparkSession, data_dir: str, doctor_text: bool = False, keep_arrival: bool = False
) -> DataFrame:
    """Typed diagnosis rows of the folder's diagnosis feed (options as in ``ingest.type_diagnoses``)."""
    return ingest.load_diagnoses(
        read_feed(spark, data_dir, DIAGNOSIS_FEED), doctor_text=doctor_text, keep_arrival=keep_arrival
    )


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed patients (malformed lines dropped); published as the view ``patients``."""
    return publish(write_new(patients(spark, data_dir), "patients"), "patients")


def load_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed prescriptions, published as the view ``prescriptions``; a bad line fails the write."""
    return publish(write_new(prescriptions(spark, data_dir), "prescriptions"), "prescriptions")


def load_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed diagnoses, published as the view ``diagnoses``; a bad line fails the write."""
    return publish(write_new(diagnoses(spark, data_dir), "diagnoses"), "diagnoses")


def patient_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the patient lines that the load drops, with the reason, to a quarantine table."""
    return write_new(ingest.patient_line_rejects(read_feed(spark, data_dir, PATIENT_FEED)), "quarantine/patient_lines")


# --- the report's questions -------------------------------------------------

def cohort_count(spark: SparkSession, data_dir: str, year: int = 1999) -> DataFrame:
    return analyses.cohort_count(patients(spark, data_dir), year)


def birth_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.birth_year_counts(patients(spark, data_dir))


def diagnoses_per_date(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return analyses.diagnoses_per_date(diagnoses(spark, data_dir), year)


def busiest_date(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return analyses.busiest_date(diagnoses(spark, data_dir), year)


def top_busiest_dates(spark: SparkSession, data_dir: str, k: int = 10, year: int = 2024) -> DataFrame:
    return analyses.top_busiest_dates(diagnoses(spark, data_dir), k, year)


def busiest_date_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.busiest_date_per_year(diagnoses(spark, data_dir))


def count_meds(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Joined medicine rows per (date, prescription) of ``year``, published as ``countMeds``."""
    df = analyses.count_meds(diagnoses(spark, data_dir), prescriptions(spark, data_dir), year)
    return publish(df, "countMeds")


def largest_prescription_date(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return analyses.largest_prescription_date(
        diagnoses(spark, data_dir), prescriptions(spark, data_dir), year
    )


def largest_prescription_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.largest_prescription_per_year(
        diagnoses(spark, data_dir), prescriptions(spark, data_dir)
    )


# --- doctor votes -----------------------------------------------------------

def _voting_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnoses(spark, data_dir, doctor_text=True)


def doctor_month_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.doctor_month_histogram(_voting_input(spark, data_dir))


def month_doctor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.month_doctor_histograms(_voting_input(spark, data_dir))


def doctor_month_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.doctor_month_mode(_voting_input(spark, data_dir))


def month_vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.month_vote_tally(_voting_input(spark, data_dir))


def active_doctors_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.active_doctors_per_month(_voting_input(spark, data_dir))


def month_leading_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.month_leading_diagnosis(_voting_input(spark, data_dir))


def month_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.month_vote_shares(_voting_input(spark, data_dir))


def epidemic_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.epidemic_months(_voting_input(spark, data_dir))


def epidemic_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.epidemic_summary_text(epidemic_months(spark, data_dir))


def epidemic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.epidemic_runs(epidemic_months(spark, data_dir))


def region_epidemic_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epidemic months of each region of the folder's site register."""
    return regions.region_epidemic_months(_voting_input(spark, data_dir), read_feed(spark, data_dir, "sites"))


def region_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly load on doctors by region and clinic type of the folder's site register."""
    return regions.region_workload(diagnoses(spark, data_dir), read_feed(spark, data_dir, "sites"))


def patient_reach(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Write a summary of the patients of each region and month, and report the past ``months`` months from them."""
    summaries = write_new(
        reach.reach_summaries(diagnoses(spark, data_dir), read_feed(spark, data_dir, "sites")), "patient_summaries"
    )
    return reach.patient_reach(summaries, months)


# --- profiles ---------------------------------------------------------------

def month_top_diagnosis_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.month_top_diagnosis_by_rows(diagnoses(spark, data_dir))


def doctor_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.doctor_monthly_load(diagnoses(spark, data_dir))


def prescription_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.prescription_sizes(prescriptions(spark, data_dir))


def medicine_usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.medicine_usage_by_month(diagnoses(spark, data_dir), prescriptions(spark, data_dir))


def diagnosis_prescription_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diagnosis-prescription join, hot prescription ids split across tasks.

    Hot ids are counted from the raw prescription-id fields alone, skipping
    the full line validation that the joined rows go through (a short, bad
    line only adds noise to the counts; the load itself still rejects it).
    """
    lines = read_feed(spark, data_dir, DIAGNOSIS_FEED)
    cited = lines.select(present_field("line", 5).try_cast("int").alias("prescriptionId"))
    listed = read_feed(spark, data_dir, PRESCRIPTION_FEED).select(
        present_field("line", 1).try_cast("int").alias("prescriptionId")
    )
    joined = profiles.diagnosis_prescription_join(
        ingest.load_diagnoses(lines), prescriptions(spark, data_dir),
        hot=hot_keys(cited, listed, "prescriptionId", 2_000_000),
    )
    return write_new(joined, "diagnosis_prescriptions")


def prescription_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.prescription_fanout(diagnoses(spark, data_dir), prescriptions(spark, data_dir))


def patient_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.patient_visit_summary(diagnoses(spark, data_dir), patients(spark, data_dir))


def diagnosis_age_profile(spark: SparkSession, data_dir: str, band: int = 10) -> DataFrame:
    """Diagnoses per text and age band, using each patient's current record."""
    current = quality.patient_upsert(patients(spark, data_dir, keep_arrival=True))
    return profiles.diagnosis_age_profile(diagnoses(spark, data_dir), current, band)


def diagnosis_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.diagnosis_year_over_year(diagnoses(spark, data_dir))


# --- data quality -----------------------------------------------------------

def diagnosis_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diagnosis lines that a load fails on, with the first problem, to a quarantine table."""
    faults = quality.diagnosis_line_faults(
        read_feed(spark, data_dir, DIAGNOSIS_FEED), read_feed(spark, data_dir, LEGACY_DIAGNOSIS_FEED)
    )
    return write_new(faults, "quarantine/diagnosis_lines")


def prescription_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prescription lines that a load fails on, with the first problem, to a quarantine table."""
    faults = quality.prescription_line_faults(
        read_feed(spark, data_dir, PRESCRIPTION_FEED),
        read_feed(spark, data_dir, LEGACY_PRESCRIPTION_FEED),
    )
    return write_new(faults, "quarantine/prescription_lines")


def legacy_diagnosis_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the legacy diagnosis export: good rows typed, faulty lines to a quarantine table.

    With ``out_dir`` they are its ``legacy_diagnoses`` and ``quarantine/legacy_diagnosis_lines``.
    """
    rows, faults = quality.legacy_diagnosis_import(read_feed(spark, data_dir, LEGACY_DIAGNOSIS_FEED))
    write_new(faults, "quarantine/legacy_diagnosis_lines", out_dir)
    return write_new(rows, "legacy_diagnoses", out_dir)


def legacy_prescription_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the legacy prescription export: good rows typed, faulty lines to a quarantine table.

    With ``out_dir`` they are its ``legacy_prescriptions`` and ``quarantine/legacy_prescription_lines``.
    """
    rows, faults = quality.legacy_prescription_import(
        read_feed(spark, data_dir, LEGACY_PRESCRIPTION_FEED)
    )
    write_new(faults, "quarantine/legacy_prescription_lines", out_dir)
    return write_new(rows, "legacy_prescriptions", out_dir)


def unknown_patient_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_patient_diagnoses(diagnoses(spark, data_dir), patients(spark, data_dir))


def dangling_prescription_refs(spark: SparkSession, data_dir: str, none_id: int = 0) -> DataFrame:
    return quality.dangling_prescription_refs(
        diagnoses(spark, data_dir), prescriptions(spark, data_dir), none_id
    )


def orphan_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_prescriptions(prescriptions(spark, data_dir), diagnoses(spark, data_dir))


def duplicate_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_patient_ids(patients(spark, data_dir))


def patient_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, known: str | None = None
) -> DataFrame:
    """Merge the patient lines into the current patients table and return it.

    ``known`` is the table that an earlier merge wrote; the new version goes to
    ``current_patients`` in ``out_dir``.  Merging the same files again changes nothing.
    """
    rows = patients(spark, data_dir, keep_arrival=True)
    if known:
        rows = rows.unionByName(spark.read.parquet(known))
    # The arrival time stays in the table, for the next merge.
    return write_new(quality.patient_upsert(rows, keep_arrival=True), "current_patients", out_dir).drop("arrived_at")


def patient_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of patient ids that probably belong to one person."""
    return matching.patient_matches(quality.patient_upsert(patients(spark, data_dir, keep_arrival=True)))


def repeated_diagnosis_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_diagnosis_lines(read_feed(spark, data_dir, DIAGNOSIS_FEED))


def nonstandard_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.nonstandard_dates(patients(spark, data_dir), diagnoses(spark, data_dir))


def diagnosis_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.diagnosis_text_variants(diagnoses(spark, data_dir))


def diagnosis_spellings(spark: SparkSession, data_dir: str, ratio: float = 10) -> DataFrame:
    """Every written diagnosis text with its standard spelling."""
    return spellings.diagnosis_spellings(diagnoses(spark, data_dir), ratio)


# --- consolidated tables ----------------------------------------------------

def record_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one diagnosis history from all five feeds, and their faulty lines to a quarantine table.

    With ``out_dir`` they are its ``diagnosis_history`` and ``quarantine/all_feeds``.
    """
    names = (DIAGNOSIS_FEED, LEGACY_DIAGNOSIS_FEED, PRESCRIPTION_FEED, LEGACY_PRESCRIPTION_FEED, PATIENT_FEED)
    feeds = {name: histories.first_deliveries(read_feed(spark, data_dir, name)) for name in names}
    write_new(histories.quarantined(feeds), "quarantine/all_feeds", out_dir)
    return write_new(histories.record_warehouse(feeds), "diagnosis_history", out_dir)


def patient_history(
    spark: SparkSession, data_dir: str, known: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Merge the patient lines into a new version of the patient history table and return it.

    ``known`` is the folder of patient deliveries that an earlier merge wrote; this
    one writes its own, for the next, to ``patient_deliveries`` in ``out_dir``, beside
    ``patient_history``.  A line that is already there is not added again.
    """
    rows = patients(spark, data_dir, keep_arrival=True)
    if known:
        rows = spark.read.parquet(known).unionByName(rows)
    deliveries = write_new(rows.dropDuplicates(["file_name", "line_no"]), "patient_deliveries", out_dir)
    return write_new(histories.patient_history(deliveries), "patient_history", out_dir)


def diagnosis_with_record_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every diagnosis with the patient record that applied on its day."""
    deliveries = patients(spark, data_dir, keep_arrival=True).dropDuplicates(["file_name", "line_no"])
    joined = histories.diagnosis_with_record_then(diagnoses(spark, data_dir), histories.patient_history(deliveries))
    return write_new(joined, "diagnoses_with_records")


def research_export(spark: SparkSession, data_dir: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Write pseudonymous diagnosis histories in which at least ``k`` patients share every combination of values.

    Give the same ``secret`` to keep patients' keys alike across exports; by
    default a new one is drawn and forgotten.
    """
    current = quality.patient_upsert(patients(spark, data_dir, keep_arrival=True))
    rows = histories.pseudonymous(diagnoses(spark, data_dir), current, secret or secrets.token_hex(32))
    return write_new(histories.research_export(materialize(rows, "pseudonymous"), k), "research_export")


# --- patients over time -----------------------------------------------------

def polypharmacy_patients(spark: SparkSession, data_dir: str, days: int = 90, min_medicines: int = 5) -> DataFrame:
    return pathways.polypharmacy_patients(
        diagnoses(spark, data_dir), prescriptions(spark, data_dir), days, min_medicines
    )


def treatment_return_rates(spark: SparkSession, data_dir: str, days: int = 30, min_treatments: int = 20) -> DataFrame:
    return pathways.treatment_return_rates(
        diagnoses(spark, data_dir), prescriptions(spark, data_dir), days, min_treatments
    )


def diagnosis_sequences(spark: SparkSession, data_dir: str, days: int = 365, min_patients: int = 20) -> DataFrame:
    first_days = materialize(pathways.onsets(diagnoses(spark, data_dir)), "onsets")
    return pathways.diagnosis_sequences(first_days, days, min_patients)


def return_time_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return pathways.return_time_curves(diagnoses(spark, data_dir))


# --- the batch report -------------------------------------------------------

def answer_report(
    spark: SparkSession, data_dir: str, birth_year: int = 1999, year: int = 2024
) -> DataFrame:
    """Load and validate the three feeds, publish the views and emit the seven answer lines.

    The prescription and diagnosis tables, each read by several questions,
    are written once (validating every line) and the questions then read only
    the columns they need from them; the much smaller patient feed is read
    directly by its two questions.
    """
    p = patients(spark, data_dir)
    rx = materialize(
        ingest.load_prescriptions(read_feed(spark, data_dir, PRESCRIPTION_FEED), id_text=True),
        "prescriptions",
    )
    d = materialize(diagnoses(spark, data_dir, doctor_text=True), "diagnoses")
    return report.answer_report(spark, p, rx, d, birth_year, year)


# --- estimates and samples --------------------------------------------------

def approx_active_doctors_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_active_doctors_per_month(diagnoses(spark, data_dir, doctor_text=True))


def approx_distinct_patients_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_patients_per_month(diagnoses(spark, data_dir))


def approx_top_diagnoses(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return estimates.approx_top_diagnoses(diagnoses(spark, data_dir), k)


def approx_prescription_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_prescription_size_quantiles(prescriptions(spark, data_dir))


def diagnosis_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    return estimates.diagnosis_sample(diagnoses(spark, data_dir), fraction, seed)


# --- time series ------------------------------------------------------------

def diagnosis_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.diagnosis_trend_slopes(diagnoses(spark, data_dir))


def diagnosis_share_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.diagnosis_share_anomalies(diagnoses(spark, data_dir))


def outbreak_clusters(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return outbreaks.outbreak_clusters(diagnoses(spark, data_dir), days)


def diagnosis_forecast(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    return forecast.diagnosis_forecast(diagnoses(spark, data_dir), year)


def doctor_activity_sessions(spark: SparkSession, data_dir: str, gap_days: int = 30) -> DataFrame:
    return series.doctor_activity_sessions(diagnoses(spark, data_dir), gap_days)


def late_diagnosis_lines(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return series.late_diagnosis_lines(diagnoses(spark, data_dir, keep_arrival=True), days)


def arrival_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.arrival_hourly_counts(read_feed(spark, data_dir, DIAGNOSIS_FEED))


# --- networks and co-occurrence ---------------------------------------------

def patient_doctor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.patient_doctor_components(diagnoses(spark, data_dir))


def shared_prescription_groups(spark: SparkSession, data_dir: str, none_id: int = 0) -> DataFrame:
    return networks.shared_prescription_groups(diagnoses(spark, data_dir), none_id)


def frequent_medicine_sets(spark: SparkSession, data_dir: str, min_support: float = 0.005) -> DataFrame:
    return mining.frequent_medicine_sets(prescriptions(spark, data_dir), min_support)


def diagnosis_medicine_rules(
    spark: SparkSession, data_dir: str, min_count: int = 20, min_lift: float = 1.5
) -> DataFrame:
    return mining.diagnosis_medicine_rules(
        diagnoses(spark, data_dir), prescriptions(spark, data_dir), min_count, min_lift
    )


def doctor_network_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    return networks.doctor_network_rank(diagnoses(spark, data_dir), damping)


# --- load once, query many times ---------------------------------------------

def write_typed_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Validate the three current feeds and write them as typed Parquet tables.

    Each feed is validated in the same pass that writes it; a feed with an
    untypeable line fails its write, and a failed write commits nothing.  The
    tables go to new folders under ``out_dir``; existing tables are never
    replaced (the write fails instead).
    Diagnoses are partitioned by ``diagYear``, so year filters prune whole
    folders; every table keeps ``file_name`` and ``line_no`` and the
    as-written id columns the doctor-vote and text-path analyses need.
    """
    patients(spark, data_dir, keep_arrival=True).write.parquet(f"{out_dir}/patients")
    ingest.load_prescriptions(
        read_feed(spark, data_dir, PRESCRIPTION_FEED), id_text=True
    ).write.parquet(f"{out_dir}/prescriptions")
    (
        diagnoses(spark, data_dir, doctor_text=True, keep_arrival=True)
        .write.partitionBy("diagYear").parquet(f"{out_dir}/diagnoses")
    )


def read_typed_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One typed table written by ``write_typed_tables`` (patients, prescriptions or diagnoses)."""
    df = spark.read.parquet(f"{out_dir}/{table}")
    if table == "diagnoses":
        # Restore the loader's column order; the partition column is read last.
        cols = [*ingest.DIAGNOSIS_COLUMNS, "doctorText", "prescriptionText", "arrived_at"]
        df = df.select(*cols)
    return df


def merge_patients(
    spark: SparkSession, data_dir: str, out_path: str, current_path: str | None = None
) -> DataFrame:
    """Merge the patient feed into the current patient table and write the new version.

    New ids are inserted and older versions replaced by the newest delivery
    (``patient_upsert``'s rule).  The new version goes to ``out_path``, never
    over the table being read; merging the same files again yields the same
    table.
    """
    rows = patients(spark, data_dir, keep_arrival=True)
    if current_path:
        rows = rows.unionByName(spark.read.parquet(current_path))
    quality.patient_upsert(rows, keep_arrival=True).write.parquet(out_path)
    return spark.read.parquet(out_path)


def write_quarantines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write every feed's rejected or untypeable lines, with reasons, to new folders under ``out_dir/quarantine``."""
    q = f"{out_dir}/quarantine"
    patient_line_rejects(spark, data_dir).write.parquet(f"{q}/patient_lines")
    diagnosis_line_faults(spark, data_dir).write.parquet(f"{q}/diagnosis_lines")
    prescription_line_faults(spark, data_dir).write.parquet(f"{q}/prescription_lines")


def import_legacy(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Append the legacy export's good lines to the typed tables and quarantine the rest.

    Rows are typed exactly like current lines and appended to the tables of
    ``write_typed_tables``; faulty lines go to ``out_dir/quarantine/legacy_*``
    with their reasons instead of failing the run.  The export is a one-off:
    importing it twice appends it twice.
    """
    d_lines = read_feed(spark, data_dir, LEGACY_DIAGNOSIS_FEED)
    rx_lines = read_feed(spark, data_dir, LEGACY_PRESCRIPTION_FEED)
    (
        ingest.type_diagnoses(d_lines, only_valid=True, doctor_text=True, keep_arrival=True)
        .write.mode("append").partitionBy("diagYear").parquet(f"{out_dir}/diagnoses")
    )
    ingest.type_prescriptions(rx_lines, only_valid=True, id_text=True).write.mode("append").parquet(
        f"{out_dir}/prescriptions"
    )
    ingest.diagnosis_faults(d_lines).write.parquet(
        f"{out_dir}/quarantine/legacy_diagnosis_lines"
    )
    ingest.prescription_faults(rx_lines).write.parquet(
        f"{out_dir}/quarantine/legacy_prescription_lines"
    )
