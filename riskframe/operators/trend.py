"""Burnout per employer over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def company_burnout_trend(survey: DataFrame) -> DataFrame:
    """Responses and share burned out per employer and UTC month, with the share of the month before.

    Copies of a response (equal ``response_id``) count once.  A missing burn rate counts as not
    burned out.  ``prev_burned_pct`` is null unless the employer has responses in the calendar month
    directly before.
    """
    submitted = F.to_utc_timestamp("submitted_at", F.current_timezone())
    responses = (survey.select("response_id", "company_id", "burn_rate",
                               F.trunc(submitted.cast("date"), "month").alias("month"))
                 .dropDuplicates(["response_id"]))
    months = (responses.groupBy("company_id", "month")
              .agg(F.count("*").alias("n_responses"), F.count_if(F.col("burn_rate") > 0.5).alias("n_burned"))
              .withColumn("burned_pct", 100 * F.col("n_burned") / F.col("n_responses")))
    before = Window.partitionBy("company_id").orderBy("month")  # one row per month of an employer
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return months.withColumn("prev_burned_pct", F.when(follows, F.lag("burned_pct").over(before)))
