"""Streaming jobs over landing folders of feed files.

Landing files are Parquet in the line-table layout or, with
``file_format='text'``, the delivered text files themselves.  Every job has a
``start_*`` function that starts the query and returns it,
and a ``read_*`` function that reads the job's output folder back as the
current result.  ``available_now=True`` processes whatever has landed and
stops; otherwise the query keeps running.  Restarting with the same
``checkpoint_dir`` resumes without losing or repeating a line.

Validation: a micro-batch is checked before anything of it is written; a file
with an untypeable line fails the batch, which stops the stream with an error
while earlier batches stay committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.lines import calendar_date
from carelake.operators import ingest
from carelake.operators.grouping import top_one
from carelake.plans import quality, series, voting
from carelake.streaming.tables import BatchLog, latest_per_key, read_landing


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


SNAPSHOT_EVERY = 20


def _by_core(updates: DataFrame) -> DataFrame:
    """The updates of a stateful query in one task per core, instead of one for each partition of its state.

    Every task writes a file, and readers of the log open all files since the last snapshot.
    """
    return updates.coalesce(updates.sparkSession.sparkContext.defaultParallelism)


def _log_updates(spark: SparkSession, log: BatchLog, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY):
    """A batch handler that logs a keyed update stream and snapshots it now and then.

    Readers of the log merge the newest snapshot with the batches after it,
    so their cost follows the recent changes, not the whole history.

    Handlers read logs in the caller's session ``spark``.  A micro-batch's own session has
    adaptive execution off, so there every shuffle of a small log takes all its partitions.
    """

    def handle(updates: DataFrame, batch_id: int) -> None:
        log.write(_by_core(updates), batch_id)
        if batch_id > 0 and batch_id % snapshot_every == 0:
            log.snapshot(spark, keys, batch_id - 1)

    return handle


def _validated(batch: DataFrame, faults: Callable[[DataFrame], DataFrame], feed: str) -> DataFrame:
    """Persist a micro-batch of lines and fail before writing if any line cannot be typed."""
    lines = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest.assert_no_faults(faults(lines), feed)
    except Exception:
        lines.unpersist()
        raise
    return lines


# --- incremental loads ------------------------------------------------------

def start_load_diagnoses(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append typed diagnosis rows of every landed file to ``out_dir/diagnoses``."""
    table = BatchLog(f"{out_dir}/diagnoses")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _validated(batch, ingest.diagnosis_faults, "diagnosis")
        table.write(ingest.type_diagnoses(lines, only_valid=True), batch_id)
        lines.unpersist()

    stream = read_landing(spark, landing_dir, max_files_per_trigger, file_format)
    return _start(stream, handle, checkpoint_dir, available_now)


def start_load_prescriptions(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append typed prescription rows of every landed file to ``out_dir/prescriptions``."""
    table = BatchLog(f"{out_dir}/prescriptions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _validated(batch, ingest.prescription_faults, "prescription")
        table.write(ingest.type_prescriptions(lines, only_valid=True), batch_id)
        lines.unpersist()

    stream = read_landing(spark, landing_dir, max_files_per_trigger, file_format)
    return _start(stream, handle, checkpoint_dir, available_now)


def start_load_patients(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append kept patient rows to ``out_dir/patients`` and dropped lines to ``out_dir/patient_rejects``."""
    table = BatchLog(f"{out_dir}/patients")
    rejects = BatchLog(f"{out_dir}/patient_rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _validated(batch, ingest.patient_faults, "patient")
        table.write(ingest.type_patients(lines), batch_id)
        rejects.write(ingest.patient_line_rejects(lines), batch_id)
        lines.unpersist()

    stream = read_landing(spark, landing_dir, max_files_per_trigger, file_format)
    return _start(stream, handle, checkpoint_dir, available_now)


def read_appended(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """An appended table (diagnoses, prescriptions, patients, patient_rejects, late_lines)."""
    log = BatchLog(f"{out_dir}/{table}").read(spark)
    return None if log is None else log.drop("batch_id")


# --- running aggregates -----------------------------------------------------

def start_diagnoses_per_date(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Running diagnosis rows per date text, kept in the query's checkpointed state.

    Each micro-batch emits the dates whose count changed (update mode) into
    the log ``out_dir/date_counts``; no watermark, so late lines always count.
    """
    log = BatchLog(f"{out_dir}/date_counts")
    typed = ingest.load_diagnoses(read_landing(spark, landing_dir, max_files_per_trigger, file_format))
    counts = typed.groupBy("date").agg(F.count(F.lit(1)).alias("diagnosisCount"))
    return _start(counts, _log_updates(spark, log, ["date"]), checkpoint_dir, available_now, "update")


def read_diagnoses_per_date(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return BatchLog(f"{out_dir}/date_counts").read_latest(spark, ["date"])


def start_busiest_date(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, year: int = 2024,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Maintain the busiest date of ``year``: one snapshot row per micro-batch.

    Counts only grow, so the new leader is the best of the previous leader and
    the dates updated in this batch (with their new totals).
    """
    snapshots = BatchLog(f"{out_dir}/busiest_date")
    typed = ingest.load_diagnoses(read_landing(spark, landing_dir, max_files_per_trigger, file_format))
    counts = typed.where(F.col("diagYear") == year).groupBy("date").agg(
        F.count(F.lit(1)).alias("diagnosisCount")
    )

    def handle(updates: DataFrame, batch_id: int) -> None:
        previous = snapshots.read_last(spark, upto=batch_id - 1)
        # A date in both has its new total in ``updates``, which is never below the old one.
        candidates = updates if previous is None else updates.unionByName(previous.select("date", "diagnosisCount"))
        snapshots.write(top_one(candidates, "diagnosisCount", ["date"]), batch_id)

    return _start(counts, handle, checkpoint_dir, available_now, "update")


def read_busiest_date(spark: SparkSession, out_dir: str) -> DataFrame | None:
    last = BatchLog(f"{out_dir}/busiest_date").read_last(spark)
    return None if last is None else last.select("date", "diagnosisCount")


def start_epidemic_months(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    file_format: str = "parquet",
    snapshot_every: int = 20,
) -> StreamingQuery:
    """Maintain the epidemic months as files land, late lines included.

    State is the (month, doctor, diagnosis) histogram, counted by the query.
    Each micro-batch logs the histogram entries it changed, recomputes the
    vote for just the months it touched from the merged histogram, and logs
    those months' outcome (a month can appear, change or vanish).  Every
    ``snapshot_every`` batches the merged histogram is snapshotted, so a
    batch merges at most that many logged batches.
    """
    hist_log = BatchLog(f"{out_dir}/month_histogram")
    month_log = BatchLog(f"{out_dir}/epidemic_months")
    typed = ingest.load_diagnoses(
        read_landing(spark, landing_dir, max_files_per_trigger, file_format), doctor_text=True
    )
    hist = voting.month_doctor_rows(typed).groupBy(*voting.KEYS, "diagnosis").agg(
        F.count(F.lit(1)).alias("diagnosisCount")
    )

    def handle(updates: DataFrame, batch_id: int) -> None:
        keys = [*voting.KEYS, "diagnosis"]
        hist_log.write(_by_core(updates), batch_id)
        if batch_id > 0 and batch_id % snapshot_every == 0:
            hist_log.snapshot(spark, keys, batch_id - 1)
        merged = hist_log.read_latest(spark, keys, upto=batch_id)
        # Read back, as using the updates again would run the whole micro-batch again.
        touched = hist_log.read(spark, upto=batch_id, after=batch_id - 1).select("yearMonth").distinct()
        months = merged.join(touched, "yearMonth", "left_semi")
        modes = months.groupBy(*voting.KEYS).agg(
            F.min(F.struct((-F.col("diagnosisCount")).alias("n"), F.col("diagnosis"))).alias("m")
        ).select("yearMonth", F.col("m.diagnosis").alias("diagnosis"))
        tally = modes.groupBy("yearMonth", "diagnosis").agg(F.count(F.lit(1)).alias("votes"))
        lead = voting._month_electorate(tally)
        outcome = lead.select(
            "yearMonth", "diagnosis", "votes", "doctors",
            (2 * F.col("votes") > F.col("doctors")).alias("epidemic"),
        )
        month_log.write(outcome, batch_id)

    return _start(hist, handle, checkpoint_dir, available_now, "update")


def read_epidemic_months(spark: SparkSession, out_dir: str) -> DataFrame | None:
    current = BatchLog(f"{out_dir}/epidemic_months").read_latest(spark, ["yearMonth"])
    if current is None:
        return None
    return current.where("epidemic").select("yearMonth", "diagnosis", "votes", "doctors").orderBy(
        "yearMonth"
    )


def read_epidemic_changes(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Every change of a month's epidemic status, batch by batch, for alerting.

    ``change`` is 'appeared' (a month gains a majority diagnosis), 'changed'
    (its majority diagnosis is replaced) or 'vanished' (late lines remove the
    majority); ``diagnosis``, ``votes`` and ``doctors`` describe the month's
    leader after the batch.  Months are compared with their previous outcome
    in the log, so a month's history is as long as the number of batches that
    touched it.
    """
    from pyspark.sql import Window

    log = BatchLog(f"{out_dir}/epidemic_months").read(spark)
    if log is None:
        return None
    w = Window.partitionBy("yearMonth").orderBy("batch_id")
    prev_ep = F.coalesce(F.lag("epidemic").over(w), F.lit(False))
    prev_dx = F.lag("diagnosis").over(w)
    change = (
        F.when(F.col("epidemic") & ~prev_ep, F.lit("appeared"))
        .when(~F.col("epidemic") & prev_ep, F.lit("vanished"))
        .when(F.col("epidemic") & (F.col("diagnosis") != prev_dx), F.lit("changed"))
    )
    return log.select(
        "batch_id", "yearMonth", change.alias("change"), "diagnosis", "votes", "doctors"
    ).where(F.col("change").isNotNull())


def start_dedup_diagnosis_lines(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Keep each delivered line once, whatever file it was resent in.

    A resent file ``x_resend.csv`` counts as ``x.csv``.  Of the copies of a
    (source file, line number) the one from the earliest arrival stays (null
    arrival latest, then the smaller file name).  Every batch logs the keys it
    saw first, and those for which it brings an earlier copy.  The log holds
    all keys seen, so none of them take memory between batches, and a batch
    looks up only those of source files that were there before.
    """
    log = BatchLog(f"{out_dir}/dedup_lines")
    source = F.regexp_replace("file_name", r"_resend\.csv$", ".csv").alias("source_file")
    order = F.struct(
        F.col("arrived_at").isNull().alias("a0"), F.col("arrived_at").alias("a1"),
        F.col("file_name").alias("a2"), F.col("line").alias("line"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.groupBy(source, "line_no").agg(F.min(order).alias("copy"))
        seen = log.read(spark, upto=batch_id - 1)
        if seen is not None:
            again = batch.select(source).distinct().join(seen.select("source_file").distinct(), "source_file")
            best = seen.join(F.broadcast(again), "source_file", "left_semi").groupBy("source_file", "line_no").agg(
                F.min("copy").alias("before")
            )
            earlier = F.col("before").isNull() | (F.col("copy") < F.col("before"))
            kept = kept.join(best, ["source_file", "line_no"], "left").where(earlier).drop("before")
        log.write(kept, batch_id)

    stream = read_landing(spark, landing_dir, max_files_per_trigger, file_format)
    return _start(stream, handle, checkpoint_dir, available_now)


def read_dedup_diagnosis_lines(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The kept lines; only source files that several batches brought lines of are merged by line."""
    log = BatchLog(f"{out_dir}/dedup_lines").read(spark)
    if log is None:
        return None
    several = log.select("source_file", "batch_id").distinct().groupBy("source_file").agg(
        F.count(F.lit(1)).alias("batches")
    ).where("batches > 1").select("source_file")
    merged = latest_per_key(log.join(several, "source_file", "left_semi"), ["source_file", "line_no"])
    once = log.join(several, "source_file", "left_anti").drop("batch_id")
    return once.unionByName(merged).select("source_file", "line_no", F.col("copy.line").alias("line"))


def start_late_diagnosis_lines(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, days: int = 30,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Flag lines whose file landed more than ``days`` after the diagnosis day (stateless)."""
    log = BatchLog(f"{out_dir}/late_lines")
    typed = ingest.load_diagnoses(
        read_landing(spark, landing_dir, max_files_per_trigger, file_format), keep_arrival=True
    )
    late = series.late_diagnosis_lines(typed, days)
    return _start(late, lambda df, i: log.write(df, i), checkpoint_dir, available_now)


def start_arrival_hourly_counts(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Lines per (one-hour arrival window, file) in checkpointed state; files per window on read.

    Distinct counts are not incremental, so the state keeps one count per
    (window, file name) and the reader counts the files of each window.
    """
    log = BatchLog(f"{out_dir}/hourly")
    lines = read_landing(spark, landing_dir, max_files_per_trigger, file_format).where(
        F.col("arrived_at").isNotNull()
    )
    per_file = lines.groupBy(F.window("arrived_at", "1 hour").start.alias("window_start"), "file_name").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return _start(
        per_file, _log_updates(spark, log, ["window_start", "file_name"]), checkpoint_dir, available_now, "update"
    )


def read_arrival_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    current = BatchLog(f"{out_dir}/hourly").read_latest(spark, ["window_start", "file_name"])
    if current is None:
        return None
    return current.groupBy("window_start").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("files")
    )


def start_doctor_activity_sessions(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Rows per (doctor, real diagnosis day) in checkpointed state; sessions on read.

    A late row updates its day's count, and the reader's gap-based grouping
    merges sessions that the late day now bridges.
    """
    log = BatchLog(f"{out_dir}/doctor_days")
    typed = ingest.load_diagnoses(read_landing(spark, landing_dir, max_files_per_trigger, file_format))
    days = typed.select("doctorId", calendar_date("diagYear", "diagMonth", "diagDay").alias("day"))
    counts = days.where(F.col("day").isNotNull()).groupBy("doctorId", "day").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return _start(counts, _log_updates(spark, log, ["doctorId", "day"]), checkpoint_dir, available_now, "update")


def read_doctor_activity_sessions(spark: SparkSession, out_dir: str, gap_days: int = 30) -> DataFrame | None:
    from pyspark.sql import Window

    per_day = BatchLog(f"{out_dir}/doctor_days").read_latest(spark, ["doctorId", "day"])
    if per_day is None:
        return None
    w = Window.partitionBy("doctorId").orderBy("day")
    starts = per_day.withColumn(
        "new", F.coalesce(F.datediff("day", F.lag("day").over(w)) > gap_days, F.lit(True)).cast("int")
    ).withColumn("session", F.sum("new").over(w))
    return starts.groupBy("doctorId", "session").agg(
        F.min("day").alias("session_start"), F.max("day").alias("session_end"),
        F.count(F.lit(1)).alias("active_days"), F.sum("rows").cast("bigint").alias("diagnoses"),
    ).drop("session")


def start_patient_upsert(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Merge landed patient files into the current patient table, newest delivery winning.

    Each batch logs its own winner per patient id; the current table merges
    the log with the same winner rule, so it does not depend on batch
    boundaries and replaying a batch changes nothing.
    """
    log = BatchLog(f"{out_dir}/patient_versions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _validated(batch, ingest.patient_faults, "patient")
        winners = quality.patient_upsert(ingest.type_patients(lines, keep_arrival=True), keep_arrival=True)
        log.write(winners, batch_id)
        lines.unpersist()

    stream = read_landing(spark, landing_dir, max_files_per_trigger, file_format)
    return _start(stream, handle, checkpoint_dir, available_now)


def read_patient_upsert(spark: SparkSession, out_dir: str) -> DataFrame | None:
    log = BatchLog(f"{out_dir}/patient_versions").read(spark)
    if log is None:
        return None
    return quality.patient_upsert(log.drop("batch_id"))


__all__ = [n for n in dir() if n.startswith(("start_", "read_"))]
