"""Unusual reports: far outside the usual season, area or flock size of their species in a region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.functions import counts
from flocklens.operators.grids import mappable

LEAST_REPORTS = 100  # a species needs so many in a region before any of them is unusual
LEAST_SHARE = 0.01  # of its reports within SEASON_DAYS of the same calendar day
SEASON_DAYS = 7
REACH, LEAST_SPREAD = 3.0, 0.5  # how many quartile distances are far, and the least distance
RANK_ACCURACY = 1000  # quartiles are off by a thousandth of the group's rows at most

GROUP = ["species", "region"]


def _day_of_year() -> Column:
    """Days since 1 January in a year without 29 February, which counts as the 28th."""
    d = F.col("observation_date")
    leap = F.dayofyear(F.last_day(F.make_date(F.year(d), F.lit(12), F.lit(1)))) == 366
    return F.dayofyear(d) - 1 - F.when(leap & (F.dayofyear(d) >= 60), 1).otherwise(0)


def unusual_reports(sightings: DataFrame) -> DataFrame:
    """One row per report and reason: 'season', 'area' or 'count'.

    Everything is known from one sketch or counter per group and day, so a hot
    species never meets in one task.  Quartiles come from mergeable sketches; the
    season is exact.
    """
    located = mappable(F.col("longitude")) & mappable(F.col("latitude"))
    number = counts.number_value("observation_count")
    rows = sightings.where("common_name <> '' and state <> '' and observation_date is not null").select(
        "obs_id", F.col("common_name").alias("species"), F.col("state").alias("region"),
        "observation_date", _day_of_year().alias("day"), F.when(located, F.col("longitude")).alias("lng"),
        F.when(located, F.col("latitude")).alias("lat"), F.when(number > 0, F.ln(number)).alias("size"))
    quartiles = [F.percentile_approx(c, [0.25, 0.75], RANK_ACCURACY).alias(f"{c}_q")
                 for c in ("lng", "lat", "size")]
    usual = (rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), *quartiles)
             .where(F.col("n") >= LEAST_REPORTS))
    around = F.explode(F.sequence(F.lit(-SEASON_DAYS), F.lit(SEASON_DAYS)))
    near = (rows.groupBy(*GROUP, "day").agg(F.count(F.lit(1)).alias("n"))
            .select(*GROUP, "n", "day", around.alias("shift"))
            .groupBy(*GROUP, F.pmod(F.col("day") + F.col("shift"), F.lit(365)).alias("day"))
            .agg(F.sum("n").alias("near")))

    def far(c: str, below: bool = True) -> Column:
        low, high = F.col(f"{c}_q")[0], F.col(f"{c}_q")[1]
        reach = REACH * F.greatest(high - low, F.lit(LEAST_SPREAD))
        return F.coalesce((F.col(c) > high + reach) | (F.lit(below) & (F.col(c) < low - reach)), F.lit(False))

    reasons = F.array_compact(F.array(
        F.when(F.col("near") < LEAST_SHARE * F.col("n"), "season"),
        F.when(far("lng") | far("lat"), "area"), F.when(far("size", below=False), "count")))
    return (rows.join(usual, GROUP).join(near, [*GROUP, "day"])
            .select("obs_id", "species", F.col("region").alias("state"), "observation_date",
                    F.explode(reasons).alias("reason")))
