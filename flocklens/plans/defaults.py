"""Data-derived defaults for job parameters the caller leaves open.

Each is one small aggregate fetched as a single value (a date, a name, an
id), so a job run without parameters shows the busiest slice of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def busiest_day(sightings: DataFrame):
    """The observation date with the most reports (latest on ties)."""
    row = (sightings.filter(F.col("observation_date").isNotNull())
           .groupBy("observation_date").count()
           .orderBy(F.col("count").desc(), F.col("observation_date").desc()).first())
    return None if row is None else row["observation_date"]


def top_species(sightings: DataFrame):
    """The most reported non-empty species name (alphabetical on ties)."""
    row = (sightings.filter(F.col("common_name").isNotNull() & (F.col("common_name") != ""))
           .groupBy("common_name").count()
           .orderBy(F.col("count").desc(), F.col("common_name")).first())
    return None if row is None else row["common_name"]


def busiest_state(sightings: DataFrame):
    """Two-letter code of the region with the most 'US-xx' reports."""
    row = (sightings.filter(F.col("state_code").startswith("US-"))
           .groupBy("state_code").count()
           .orderBy(F.col("count").desc(), F.col("state_code")).first())
    return None if row is None else row["state_code"][3:]


def first_report(sightings: DataFrame, species=None):
    """Smallest obs_id, optionally of one species with mappable coordinates."""
    rows = sightings
    if species is not None:
        rows = rows.filter((F.col("common_name") == F.lit(species))
                           & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
                           & ~F.isnan("longitude") & ~F.isnan("latitude")
                           & (F.col("longitude") != 0) & (F.col("latitude") != 0))
    return rows.agg(F.min("obs_id")).first()[0]
