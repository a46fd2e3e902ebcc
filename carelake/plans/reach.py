"""How many different patients were seen, from small stored summaries.

A summary is a HyperLogLog sketch of the patient ids of one region and month.  Sketches
can be merged, so any span of months and any set of regions is answered from the
summaries alone, and a patient seen several times counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.lines import month_index
from carelake.plans.regions import UNKNOWN, site_entries, site_of

# 2^12 registers: estimates are off by 1.6% on average, and a summary has 4 KiB at most.
SKETCH_SIZE = 12


def reach_summaries(diagnoses: DataFrame, sites: DataFrame) -> DataFrame:
    """One sketch of patients for every region and month with diagnoses; months outside 1 to 12 are left out.

    Patients are sketched by site first, so only sketches meet the site register.
    """
    place = ["site", "diagYear", "diagMonth"]
    by_site = diagnoses.where(F.col("diagMonth").between(1, 12)).groupBy(site_of().alias("site"), "diagYear", "diagMonth").agg(
        F.hll_sketch_agg("patientId", F.lit(SKETCH_SIZE)).alias("patients")
    )
    regions = site_entries(by_site.select(*place), sites, "region")
    return by_site.join(regions, place, "left").groupBy(
        F.coalesce("region", F.lit(UNKNOWN)).alias("region"), "diagYear", "diagMonth"
    ).agg(F.hll_union_agg("patients").alias("patients"))


def _estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("patients")).cast("bigint").alias("patientsEstimate")


def patients_seen(
    summaries: DataFrame, first: tuple[int, int], last: tuple[int, int], regions: Sequence[str] | None = None
) -> DataFrame:
    """Estimated number of patients from one (year, month) to another, in the given regions or everywhere."""
    wanted = summaries.where(month_index("diagYear", "diagMonth").between(first[0] * 12 + first[1] - 1, last[0] * 12 + last[1] - 1))
    if regions is not None:
        wanted = wanted.where(F.col("region").isin(list(regions)))
    return wanted.agg(F.coalesce(_estimate(), F.lit(0)).alias("patientsEstimate"))


def patient_reach(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Patients of the ``months`` months up to each month, for each region seen in it and for the network."""
    month = month_index("diagYear", "diagMonth")
    present = summaries.select(month.alias("month"), "region", "diagYear", "diagMonth")
    # Each summary counts in its own month and those after it.
    spans = summaries.select(F.explode(F.sequence(month, month + (months - 1))).alias("month"), "region", "patients")
    regions = spans.groupBy("month", "region").agg(_estimate()).join(present, ["month", "region"]).select(
        "diagYear", "diagMonth", F.lit("region").alias("level"), "region", "patientsEstimate"
    )
    network = spans.groupBy("month").agg(_estimate()).join(present.drop("region").distinct(), "month").select(
        "diagYear", "diagMonth", F.lit("network").alias("level"), F.lit("").alias("region"), "patientsEstimate"
    )
    return regions.unionByName(network)
