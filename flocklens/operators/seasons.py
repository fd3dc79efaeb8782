"""When species are seen in a region each year, and how that moves between years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def season_shift(sightings: DataFrame) -> DataFrame:
    """First, median and last report day per species, state and year.

    ``median_day`` is the first day by which half of the year's reports were
    made.  ``shift_days`` compares its day of the year with the year before
    (null without reports then).  Reports are first counted per day, so a
    season holds at most 366 rows however common the species is.
    """
    dated = sightings.filter(F.col("common_name").isNotNull() & F.col("state").isNotNull()
                             & F.col("observation_date").isNotNull())
    days = (dated.groupBy(F.col("common_name").alias("species"), "state",
                          F.col("observation_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"))
            .repartition("species", "state").withColumn("year", F.year("day")))
    season = Window.partitionBy("species", "state", "year")
    so_far = season.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = (days.withColumn("_seen", F.sum("n").over(so_far))
               .withColumn("_all", F.sum("n").over(season)))
    seasons = counted.groupBy("species", "state", "year").agg(
        F.sum("n").alias("reports"), F.min("day").alias("first_day"),
        F.min(F.when(F.col("_seen") * 2 >= F.col("_all"), F.col("day"))).alias("median_day"),
        F.max("day").alias("last_day"))
    years = Window.partitionBy("species", "state").orderBy("year")
    before = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("median_day").over(years))
    return seasons.withColumn(
        "shift_days", F.dayofyear("median_day") - F.dayofyear(before))


SEASON_SHIFT_SQL = """
WITH reports AS (
  SELECT common_name AS species, state, year(observation_date)::INTEGER AS year,
         observation_date AS day,
         row_number() OVER (PARTITION BY common_name, state, year(observation_date)
                            ORDER BY observation_date) AS n,
         count(*) OVER (PARTITION BY common_name, state, year(observation_date)) AS total
  FROM sightings
  WHERE common_name IS NOT NULL AND state IS NOT NULL AND observation_date IS NOT NULL),
seasons AS (
  SELECT species, state, year, count(*) AS reports, min(day) AS first_day,
         min(day) FILTER (2 * n >= total) AS median_day, max(day) AS last_day
  FROM reports GROUP BY species, state, year)
SELECT s.*, (dayofyear(s.median_day) - dayofyear(p.median_day))::INTEGER AS shift_days
FROM seasons s LEFT JOIN seasons p
  ON p.species = s.species AND p.state = s.state AND p.year = s.year - 1
"""
