"""Bounded-memory estimates and samples for quick exploration of large feeds.

Each estimate is a mergeable sketch aggregated partially per task, so its cost
is one scan and a shuffle of small sketches, never of rows:

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* frequent items use a frequent-items sketch (``approx_top_k``);
* quantiles use the Greenwald-Khanna summary behind ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.lines import year_month

# Relative standard error of the distinct-count sketches: 1%, ten times
# tighter than the 10% the estimates promise.
DISTINCT_RSD = 0.01
# Items tracked by the frequent-items sketch; its count error is a few
# hundredths of a percent of the month's rows.
TOP_ITEMS_TRACKED = 10000
# Accuracy of the quantile summary: rank error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10000


def _approx_distinct_per_month(rows: DataFrame, member: str, alias: str) -> DataFrame:
    est = F.approx_count_distinct(member, rsd=DISTINCT_RSD)
    return rows.groupBy("yearMonth").agg(
        F.least(est, F.count(F.lit(1))).cast("bigint").alias(alias)
    )


def approx_active_doctors_per_month(diagnoses: DataFrame) -> DataFrame:
    """Estimated distinct doctors (as written) per month."""
    rows = diagnoses.select(year_month("date").alias("yearMonth"), F.col("doctorText").alias("d"))
    return _approx_distinct_per_month(rows, "d", "doctorsEstimate")


def approx_distinct_patients_per_month(diagnoses: DataFrame) -> DataFrame:
    """Estimated distinct integer patient ids per month."""
    rows = diagnoses.select(year_month("date").alias("yearMonth"), "patientId")
    return _approx_distinct_per_month(rows, "patientId", "patientsEstimate")


def approx_top_diagnoses(diagnoses: DataFrame, k: int = 5) -> DataFrame:
    """Up to k most frequent diagnosis texts per month with estimated counts."""
    rows = diagnoses.select(year_month("date").alias("yearMonth"), "diagnosis")
    top = rows.groupBy("yearMonth").agg(
        F.expr(f"approx_top_k(diagnosis, {int(k)}, {TOP_ITEMS_TRACKED})").alias("top")
    )
    return top.select("yearMonth", F.explode("top").alias("t")).select(
        "yearMonth", F.col("t.item").alias("diagnosis"), F.col("t.count").cast("bigint").alias("estimate")
    )


def approx_prescription_size_quantiles(
    prescriptions: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Estimated quantiles of medicine lines per prescription."""
    sizes = prescriptions.groupBy("prescriptionId").agg(F.count(F.lit(1)).alias("lines"))
    qs = [float(q) for q in quantiles]
    est = sizes.agg(F.percentile_approx("lines", qs, QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("lines"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.lines").cast("bigint").alias("lines")
    )


def diagnosis_sample(diagnoses: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of diagnosis rows.

    Each row is kept when a 64-bit hash of (seed, file_name, line_no) falls in
    the lowest ``fraction`` of the hash range, so the sample depends only on
    the seed and the rows' identities - not on partitioning, task order or
    retries - and rows are kept independently with probability ``fraction``.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    # xxhash64 is uniform over signed 64-bit values; map it to [0, 1).
    u = (F.xxhash64(F.lit(int(seed)), "file_name", "line_no").cast("double") + 2.0 ** 63) / 2.0 ** 64
    return diagnoses.where(u < F.lit(fraction)).select(
        "file_name", "line_no", "patientId", "doctorId", "date", "diagnosis", "prescriptionId"
    )
