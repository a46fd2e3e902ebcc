"""What happens to patients over time: medicines taken together, returns, and diagnoses in sequence.

A row's day is the calendar date of its date parts; rows without a real date are
left out.  Everything is counted on distinct (patient, day, ...) rows, so repeated
lines change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.lines import calendar_date
from carelake.operators.joins import hot_keys, skew_aware_join
from carelake.plans.sql_parts import DIAGNOSES_CTE, REAL_DAY_SQL, with_ctes

ROWS_PER_TASK = 2_000_000


def dated(diagnoses: DataFrame, *columns: str) -> DataFrame:
    """Distinct rows of ``columns`` with their ``day``, in days since 1970."""
    day = F.unix_date(calendar_date("diagYear", "diagMonth", "diagDay")).alias("day")
    return diagnoses.select(*columns, day).where("day IS NOT NULL").distinct()


def with_medicines(rows: DataFrame, diagnoses: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Add the medicines of each row's prescription; rows without any drop out.

    Frequent prescription ids are counted on the ids alone, then split across tasks.
    """
    hot = hot_keys(diagnoses.select("prescriptionId"), prescriptions.select("prescriptionId"), "prescriptionId", ROWS_PER_TASK)
    medicines = prescriptions.select("prescriptionId", "medicineId").distinct()
    return skew_aware_join(rows, medicines, "prescriptionId", hot=hot).drop("prescriptionId").distinct()


def polypharmacy_patients(
    diagnoses: DataFrame, prescriptions: DataFrame, days: int = 90, min_medicines: int = 5
) -> DataFrame:
    """Patients who were prescribed many different medicines within ``days`` days.

    A window starts on a day with a prescription.  A medicine of day d counts in
    the windows that start in the ``days`` days up to d, but after its previous
    day, so each window counts it once.  The count of all windows of a patient is
    then a running sum over days at which such spans begin and end.
    """
    doses = with_medicines(dated(diagnoses, "patientId", "prescriptionId"), diagnoses, prescriptions)
    before = F.lag("day").over(Window.partitionBy("patientId", "medicineId").orderBy("day"))
    first = F.greatest(F.col("before") + 1, F.col("day") - (days - 1))

    def step(at: Column, change: int, start: bool = False) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("step"), F.lit(start).alias("start"))

    steps = F.array(step(first, 1), step(F.col("day"), 0, start=True), step(F.col("day") + 1, -1))
    changes = doses.withColumn("before", before).select("patientId", F.explode(steps).alias("s")).groupBy("patientId", "s.at").agg(
        F.sum("s.step").alias("step"), F.bool_or("s.start").alias("start")
    )
    so_far = Window.partitionBy("patientId").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    windows = changes.withColumn("n", F.sum("step").over(so_far)).where(F.col("start") & (F.col("n") >= min_medicines))
    best = windows.groupBy("patientId").agg(F.min(F.struct((-F.col("n")).alias("n"), "at")).alias("best")).select(
        "patientId", (-F.col("best.n")).alias("medicines"), F.col("best.at").alias("start")
    )
    inside = doses.join(best, "patientId").where(F.col("day").between(F.col("start"), F.col("start") + (days - 1)))
    return inside.groupBy("patientId", "medicines", "start").agg(
        F.array_sort(F.collect_set("medicineId")).alias("medicineIds")
    ).select("patientId", "medicines", F.date_from_unix_date("start").alias("windowStart"), "medicineIds")


def treatment_return_rates(
    diagnoses: DataFrame, prescriptions: DataFrame, days: int = 30, min_treatments: int = 20
) -> DataFrame:
    """How often patients come back with a diagnosis within ``days`` days, by the medicine given for it.

    A visit is a patient's day with a diagnosis text.  The last ``days`` days of the
    feed can hold returns but are not judged themselves, as their returns may be yet to come.
    """
    cited = dated(diagnoses, "patientId", "diagnosis", "prescriptionId")
    last = diagnoses.agg(F.max(F.unix_date(calendar_date("diagYear", "diagMonth", "diagDay")))).first()[0]
    soon = Window.partitionBy("patientId", "diagnosis").orderBy("day").rangeBetween(1, days)
    judged = cited.withColumn("back", F.count(F.lit(1)).over(soon) > 0).where(F.col("day") <= F.lit(last).cast("int") - days)
    visits = judged.drop("prescriptionId").distinct()
    rates = visits.groupBy("diagnosis").agg((F.count_if("back") / F.count(F.lit(1))).alias("diagnosisRate"))
    treated = with_medicines(judged, diagnoses, prescriptions).groupBy("diagnosis", "medicineId").agg(
        F.count(F.lit(1)).alias("treatments"), F.count_if("back").alias("returns")
    ).where(F.col("treatments") >= min_treatments)
    return treated.join(rates, "diagnosis").select(
        "diagnosis", "medicineId", "treatments", "returns",
        (F.col("returns") / F.col("treatments")).alias("returnRate"), "diagnosisRate",
    )


def onsets(diagnoses: DataFrame) -> DataFrame:
    """The first day on which each patient has each diagnosis text."""
    return dated(diagnoses, "patientId", "diagnosis").groupBy("patientId", "diagnosis").agg(F.min("day").alias("day"))


def diagnosis_sequences(first_days: DataFrame, days: int = 365, min_patients: int = 20) -> DataFrame:
    """Ordered pairs of diagnoses whose onsets follow within ``days`` days in at least ``min_patients`` patients.

    ``first_days`` are the rows of ``onsets``; they are read several times, so write them first.
    Only texts that enough patients have can form such a pair, and an onset meets
    only those of its own and the next span of ``days`` days.
    """
    everyone = first_days.select("patientId").distinct().count()
    frequent = first_days.groupBy("diagnosis").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_patients)
    known = first_days.join(frequent.select("diagnosis"), "diagnosis", "left_semi")
    span = F.floor(F.col("day") / days)
    earlier = known.select("patientId", F.explode(F.array(span, span + 1)).alias("span"),
                           F.col("diagnosis").alias("earlier"), F.col("day").alias("from"))
    later = known.select("patientId", span.alias("span"), F.col("diagnosis").alias("later"), "day")
    follows = earlier.join(later, ["patientId", "span"]).where((F.col("day") - F.col("from")).between(1, days))
    pairs = follows.groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("patients"))
    # Both orders of a pair meet in one group, named by its smaller text.
    low, high = F.least("earlier", "later"), F.greatest("earlier", "later")
    both = pairs.groupBy(low.alias("low"), high.alias("high")).agg(
        F.sum(F.when(F.col("earlier") == low, F.col("patients")).otherwise(0)).alias("up"),
        F.sum(F.when(F.col("earlier") == high, F.col("patients")).otherwise(0)).alias("down"),
    )

    def order(*columns: str) -> Column:
        names = ("earlier", "later", "patients", "opposite")
        return F.struct(*[F.col(c).alias(n) for c, n in zip(columns, names, strict=True)])

    orders = F.array(order("low", "high", "up", "down"), order("high", "low", "down", "up"))
    found = both.select(F.explode(orders).alias("p")).select("p.*").where(F.col("patients") >= min_patients)
    n_earlier = frequent.select(F.col("diagnosis").alias("earlier"), F.col("n").alias("_earlier"))
    n_later = frequent.select(F.col("diagnosis").alias("later"), F.col("n").alias("_later"))
    lift = F.col("patients") * F.lit(float(everyone)) / (F.col("_earlier").cast("double") * F.col("_later"))
    return found.join(n_earlier, "earlier").join(n_later, "later").select(
        "earlier", "later", "patients", "opposite", lift.alias("lift")
    )


def return_time_curves(diagnoses: DataFrame) -> DataFrame:
    """Share of patients back within so many days of first having a diagnosis (Kaplan-Meier estimate).

    A patient returns on the next day with a row of any diagnosis.  Those who have
    not returned by the last day of the feed are still waiting; they count as at risk
    for the days they were followed.  Patients are counted by diagnosis and days before
    the running sums, so these go over at most as many rows as there are days.
    """
    visits = dated(diagnoses, "patientId", "diagnosis")
    last = diagnoses.agg(F.max(F.unix_date(calendar_date("diagYear", "diagMonth", "diagDay")))).first()[0]
    following = visits.select("patientId", "day").distinct().withColumn(
        "next", F.lead("day").over(Window.partitionBy("patientId").orderBy("day"))
    )
    starts = visits.groupBy("patientId", "diagnosis").agg(F.min("day").alias("day")).join(following, ["patientId", "day"])
    days = F.coalesce("next", F.lit(last).cast("int")) - F.col("day")
    counts = starts.groupBy("diagnosis", days.alias("days")).agg(
        F.count(F.lit(1)).alias("patients"), F.count("next").alias("returned")
    )
    later = Window.partitionBy("diagnosis").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("diagnosis").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = counts.withColumn("atRisk", F.sum("patients").over(later)).where("returned > 0")
    still_away = F.product(1 - F.col("returned") / F.col("atRisk")).over(so_far)
    return curve.select("diagnosis", "days", "atRisk", "returned", (1 - still_away).alias("share"))


RETURN_TIME_CURVES_SQL = with_ctes(DIAGNOSES_CTE) + f"""
, v AS (SELECT DISTINCT patientId, diagnosis, {REAL_DAY_SQL} AS day FROM diagnoses WHERE {REAL_DAY_SQL} IS NOT NULL),
s AS (SELECT patientId, diagnosis, MIN(day) AS day FROM v GROUP BY ALL),
t AS (
  SELECT s.diagnosis, s.day, (SELECT MIN(v.day) FROM v WHERE v.patientId = s.patientId AND v.day > s.day) AS back,
         (SELECT MAX(day) FROM v) AS last
  FROM s),
d AS (SELECT diagnosis, CAST(date_diff('day', day, COALESCE(back, last)) AS INTEGER) AS days, back IS NOT NULL AS back FROM t),
c AS (SELECT diagnosis, days, COUNT(*) FILTER (back) AS returned FROM d GROUP BY ALL HAVING returned > 0),
r AS (SELECT c.*, (SELECT COUNT(*) FROM d WHERE d.diagnosis = c.diagnosis AND d.days >= c.days) AS atRisk FROM c)
SELECT diagnosis, days, atRisk, returned,
       1 - product(1 - returned / atRisk) OVER (PARTITION BY diagnosis ORDER BY days) AS share
FROM r
"""
