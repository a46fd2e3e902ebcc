"""Co-occurrence mining: frequent medicine sets and diagnosis-to-medicine rules."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.plans.sql_parts import DIAGNOSES_CTE, PRESCRIPTIONS_CTE, with_ctes


def frequent_medicine_sets(prescriptions: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every set of medicines found together on at least ``min_support`` of prescriptions.

    Baskets are the distinct medicines of each prescription id.  Mining runs
    on Spark ML's parallel FP-growth, which shards the conditional pattern
    trees by item across tasks; all sizes are reported.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = prescriptions.groupBy("prescriptionId").agg(F.collect_set("medicineId").alias("items"))
    # The smallest count that reaches the share, computed exactly; half a basket
    # less keeps the miner's own rounding from moving it.
    total = prescriptions.select("prescriptionId").distinct().count()
    needed = max(1, ceil(Fraction(str(min_support)) * total))
    share = min(1.0, (needed - 0.5) / max(1, total))
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("support"),
    )


def diagnosis_medicine_rules(
    diagnoses: DataFrame, prescriptions: DataFrame, min_count: int = 20, min_lift: float = 1.5
) -> DataFrame:
    """Rules 'diagnosis text -> medicine' with support >= min_count and lift >= min_lift.

    Counts are over diagnosis rows that have at least one prescription line.
    Diagnosis rows are first counted per (prescription, text) and medicines
    reduced to distinct (prescription, medicine), so the join multiplies small
    count tables instead of materialising every pair.
    """
    d = diagnoses.groupBy("prescriptionId", "diagnosis").agg(F.count(F.lit(1)).alias("c"))
    meds = prescriptions.select("prescriptionId", "medicineId").distinct()
    known = meds.select("prescriptionId").distinct()
    paired = d.join(known, "prescriptionId")
    n_x = paired.groupBy("diagnosis").agg(F.sum("c").alias("nx"))
    # N is one number; fetching it keeps the rule table free of any cross join.
    total = paired.agg(F.sum("c").alias("N")).first()["N"] or 0
    xm = d.join(meds, "prescriptionId")
    n_xm = xm.groupBy("diagnosis", "medicineId").agg(F.sum("c").alias("rows"))
    n_m = xm.groupBy("medicineId").agg(F.sum("c").alias("nm"))
    rules = (
        n_xm.where(F.col("rows") >= min_count)
        .join(n_x, "diagnosis")
        .join(n_m, "medicineId")
    )
    confidence = F.col("rows") / F.col("nx")
    lift = confidence / (F.col("nm") / F.lit(float(total)))
    return rules.select(
        "diagnosis", "medicineId", F.col("rows").cast("bigint").alias("rows"),
        confidence.alias("confidence"), lift.alias("lift"),
    ).where(F.col("lift") >= min_lift)


# Reference SQL (DuckDB over the raw line tables): rules counted on the
# materialised diagnosis-prescription join.
DIAGNOSIS_MEDICINE_RULES_SQL = with_ctes(DIAGNOSES_CTE, PRESCRIPTIONS_CTE) + """
, pairs AS (
  SELECT DISTINCT d.file_name, d.line_no, d.diagnosis, p.medicineId
  FROM diagnoses d JOIN prescriptions p USING (prescriptionId)),
rows_ AS (SELECT DISTINCT file_name, line_no, diagnosis FROM pairs),
big_n AS (SELECT COUNT(*) AS total FROM rows_),
nx AS (SELECT diagnosis, COUNT(*) AS nx FROM rows_ GROUP BY 1),
nm AS (SELECT medicineId, COUNT(*) AS nm FROM pairs GROUP BY 1),
nxm AS (SELECT diagnosis, medicineId, COUNT(*) AS nxm FROM pairs GROUP BY 1, 2)
SELECT diagnosis, medicineId, nxm AS rows, nxm / nx AS confidence, (nxm / nx) / (nm / total) AS lift
FROM nxm JOIN nx USING (diagnosis) JOIN nm USING (medicineId), big_n
WHERE nxm >= 20 AND (nxm / nx) / (nm / total) >= 1.5
"""
