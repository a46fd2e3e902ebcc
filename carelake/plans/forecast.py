"""Expected monthly diagnosis counts, for staffing and stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Years before the forecast that count, and months on either side of a calendar
# month: outbreaks return each winter, but not in the same month.
YEARS = 3
NEAR_MONTHS = 2


def diagnosis_forecast(diagnoses: DataFrame, year: int = 2025) -> DataFrame:
    """Expected and actual rows of each diagnosis text in each month of ``year``.

    A month's forecast is the mean count of the calendar months around it over
    the last three years, or over fewer for a text that is younger.  Only rows
    before ``year`` enter it.  ``priorMean`` is the plain monthly mean of the year
    before, to measure the forecast against.  One aggregate per text gathers all counts.
    """
    y, m = F.col("diagYear"), F.col("diagMonth")

    def by_month(rows: Column) -> Column:
        return F.array(*[F.count_if(rows & (m == k)) for k in range(1, 13)])

    texts = diagnoses.groupBy("diagnosis").agg(
        F.min(y).alias("first"), by_month(y.between(year - YEARS, year - 1)).alias("recent"),
        by_month(y == year).alias("found"), F.count_if((y == year - 1) & m.between(1, 12)).alias("prior"),
    ).where(F.col("first") < year)
    near = range(-NEAR_MONTHS, NEAR_MONTHS + 1)
    months = F.least(F.lit(YEARS), F.lit(year) - F.col("first").cast("long")) * len(near)
    around = sum(F.get("recent", F.pmod(F.col("month") - 1 + k, F.lit(12))) for k in near)
    return texts.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).select(
        "diagnosis", "month", (around / months).alias("forecast"),
        F.get("found", F.col("month") - 1).alias("actual"), (F.col("prior") / 12).alias("priorMean"),
    )
