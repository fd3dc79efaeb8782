"""Species richness: how many different species each map cell has, by month and in all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators.grids import DENSITY_CELL, finite

SKETCH_BITS = 14  # counts up to about 1,500 are all but exact, larger ones off by 0.8 % on average


def species_sketches(sightings: DataFrame, size: float = DENSITY_CELL) -> DataFrame:
    """A distinct-count sketch of the scientific names per cell and month of year.

    Sketches of any months, cells or later inputs can be merged without
    reading sightings again.  Empty names are left out.
    """
    lng, lat = F.col("longitude"), F.col("latitude")
    name = F.when(F.col("scientific_name") != "", F.col("scientific_name"))
    return (sightings.where(finite(lng) & finite(lat) & F.col("observation_date").isNotNull())
            .groupBy(F.floor(lng / F.lit(size)).alias("x"), F.floor(lat / F.lit(size)).alias("y"),
                     F.month("observation_date").alias("month"))
            .agg(F.hll_sketch_agg(name, F.lit(SKETCH_BITS)).alias("sketch")))


def species_richness(sketches: DataFrame, size: float = DENSITY_CELL) -> DataFrame:
    """Number of species per cell for each month and, as month 0, for all of them."""
    whole = (sketches.groupBy("x", "y").agg(F.hll_union_agg("sketch").alias("sketch"))
             .withColumn("month", F.lit(0)))
    return sketches.unionByName(whole).select(
        *((F.col(i) * F.lit(size) + F.lit(size / 2)).alias(c) for i, c in (("x", "lng_bin"), ("y", "lat_bin"))),
        F.col("month").cast("int"), F.hll_sketch_estimate("sketch").alias("species"))


# Exact counts in reference SQL (DuckDB, tables as views under their names) for the tests.
SPECIES_RICHNESS_SQL = """
SELECT floor(longitude / 0.1::DOUBLE) * 0.1::DOUBLE + 0.05::DOUBLE AS lng_bin,
       floor(latitude / 0.1::DOUBLE) * 0.1::DOUBLE + 0.05::DOUBLE AS lat_bin,
       (whole * month(observation_date))::INTEGER AS month,
       count(DISTINCT nullif(scientific_name, ''))::BIGINT AS species
FROM sightings, (VALUES (0), (1)) AS part(whole)
WHERE observation_date IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
  AND NOT isnan(longitude) AND NOT isnan(latitude)
GROUP BY ALL
"""
