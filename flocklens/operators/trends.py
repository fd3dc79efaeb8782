"""Trends: how often each species is met on visits to a region, and how that changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISIT = ("state_code", "locality", "observation_date")
BASE_YEAR = 2000  # years are counted from here, which keeps their squares small


def species_trends(sightings: DataFrame) -> DataFrame:
    """Share of visits with each species per region, and its slope per year.

    A visit is one place on one day, however many reports it has.  Counting
    visits instead of reports keeps the growing number of observers out of the
    trend.  The slope is that of a line through the yearly shares, weighted
    by the visits of each year; years without the species count as 0.  It is
    null where a region has visits in one year only.
    """
    dated = sightings.where("observation_date is not null")
    year = (F.year("observation_date") - BASE_YEAR).cast("double")
    weights = (dated.select(*VISIT).distinct().groupBy(F.col("state_code").alias("region")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum(year).alias("x"), F.sum(year * year).alias("xx")))
    # With w visits and y as the share, w * y is the number of visits with the species.
    seen = (dated.where("common_name <> ''").select("common_name", *VISIT).distinct()
            .groupBy(F.col("common_name").alias("species"), "state_code")
            .agg(F.count(F.lit(1)).alias("visits_seen"), F.sum(year).alias("xy")))
    spread = F.col("visits") * F.col("xx") - F.col("x") * F.col("x")
    slope = (F.col("visits") * F.col("xy") - F.col("x") * F.col("visits_seen")) / spread
    return seen.join(weights, F.col("state_code").eqNullSafe(F.col("region"))).select(
        "species", "state_code", "visits", "visits_seen",
        (F.col("visits_seen") / F.col("visits")).alias("frequency"),
        F.when(spread > 0, slope).alias("trend"))


# Reference SQL (DuckDB, tables as views under their names) for the tests.
SPECIES_TRENDS_SQL = """
WITH v AS (SELECT DISTINCT state_code, locality, observation_date, year(observation_date) AS y
           FROM sightings WHERE observation_date IS NOT NULL),
     years AS (SELECT state_code, y, count(*) AS w FROM v GROUP BY ALL),
     s AS (SELECT DISTINCT common_name AS species, state_code, locality, observation_date
           FROM sightings WHERE observation_date IS NOT NULL AND common_name <> ''),
     seen AS (SELECT species, state_code, year(observation_date) AS y, count(*) AS n FROM s GROUP BY ALL),
     pairs AS (SELECT DISTINCT species, state_code FROM seen),
     f AS (SELECT p.species, p.state_code, w, y, coalesce(n, 0) AS n, coalesce(n, 0) / w AS share
           FROM pairs p JOIN years USING (state_code) LEFT JOIN seen USING (species, state_code, y)),
     m AS (SELECT *, sum(w * y) OVER g / sum(w) OVER g AS my, sum(w * share) OVER g / sum(w) OVER g AS ms
           FROM f WINDOW g AS (PARTITION BY species, state_code))
SELECT species, state_code, sum(w)::BIGINT AS visits, sum(n)::BIGINT AS visits_seen,
       sum(n) / sum(w) AS frequency,
       CASE WHEN count(*) > 1 THEN sum(w * (y - my) * (share - ms)) / sum(w * (y - my) ** 2) END AS trend
FROM m GROUP BY ALL
"""
