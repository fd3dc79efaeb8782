"""The sightings table: filtered, sorted first rows and the text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions import counts
from flocklens.functions.text import with_fixed4
from flocklens.operators.rows import day_of_month_filter, species_search_filter


def browse_table(sightings: DataFrame, text: str = "", day: int = 0, sort: str = "date",
                 descending: bool = False, limit: int = 1000) -> DataFrame:
    """First ``limit`` rows of the table view with their rank and the match count.

    Day filter, then species search, then the sort key in the chosen
    direction with date, obs_id and edit time ascending as tie-breakers.
    Null dates sort below every date.  The sort and limit plan as a top-k
    (each task keeps ``limit`` rows), and the match count is a scalar
    subquery over the same filtered rows.
    """
    if sort not in ("date", "count"):
        raise ValueError("sort must be 'date' or 'count'")
    rows = species_search_filter(day_of_month_filter(sightings, day), text)
    matches = rows.agg(F.count(F.lit(1))).scalar()
    od = F.col("observation_date")
    if sort == "date":
        first = od.desc_nulls_last() if descending else od.asc_nulls_first()
    else:
        key = F.col("_sort_key")
        first = key.desc() if descending else key.asc()
    order = [first, od.asc_nulls_first(), F.col("obs_id").asc(),
             F.col("last_edited_date").asc_nulls_first()]
    top = (rows.withColumn("_sort_key", counts.sort_key("observation_count"))
           .orderBy(*order).limit(int(limit)))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"), matches.cast("long").alias("matches"), "obs_id",
        "common_name", "observation_count", "state", F.col("longitude").alias("lng"),
        F.col("latitude").alias("lat"), "observation_date")


def observation_report(sightings: DataFrame) -> DataFrame:
    """Every report as the table prints it: all text, nulls as ''."""
    def txt(c):
        return F.coalesce(c, F.lit(""))
    formatted = with_fixed4(with_fixed4(sightings, "latitude", "_lat_txt"), "longitude", "_lng_txt")
    return formatted.select(
        "obs_id",
        txt(F.date_format("observation_date", "MMM dd, yyyy")).alias("date"),
        txt(F.col("common_name")).alias("common_name"),
        txt(F.col("scientific_name")).alias("scientific_name"),
        txt(F.col("observation_count")).alias("observation_count"),
        txt(F.col("state")).alias("state"),
        txt(F.col("county")).alias("county"),
        txt(F.col("locality")).alias("locality"),
        txt(F.col("_lat_txt")).alias("latitude"),
        txt(F.col("_lng_txt")).alias("longitude"),
        txt(F.col("duration_minutes").cast("string")).alias("duration_minutes"))
