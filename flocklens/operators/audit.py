"""Find sightings that the map and charts would hide, misplace or miscount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.functions import counts
from flocklens.functions.geometry import edge_crosses, inside_from_crossings
from flocklens.operators.grids import mappable
from flocklens.operators.regions import BAND_DEGREES, region_bands

DEFECTS = ("no_position", "no_species", "no_state", "no_date", "no_count", "wrong_month",
           "misplaced")


def _absent(text: str) -> Column:
    return F.col(text).isNull() | (F.col(text) == "")


def with_defects(sightings: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``defects``, the names of all that is wrong with a row (often none).

    A row is ``misplaced`` when no region named like its state contains its
    position.  The regions' boundaries are looked up by name and latitude band,
    one entry each, so that no row is repeated by the join.
    """
    boundaries = (region_bands(regions).join(regions.select("region_id", "name"), "region_id")
                  .groupBy(F.col("name").alias("_name"), F.col("_band").alias("_name_band"))
                  .agg(F.collect_list("_edges").alias("_areas")))
    lng, lat = F.col("longitude"), F.col("latitude")
    placed = mappable(lng) & mappable(lat)
    band = F.when(placed, F.floor(lat / F.lit(BAND_DEGREES)))
    located = sightings.join(
        boundaries, (F.col("state") == F.col("_name")) & (band == F.col("_name_band")), "left")
    inside = F.exists("_areas", lambda edges: inside_from_crossings(
        F.filter(edges, lambda e: edge_crosses(e, lng, lat))))
    date, month = F.col("observation_date"), F.col("obs_month")
    raw = F.col("observation_count")
    found = {
        "no_position": ~placed,
        "no_species": _absent("common_name"),
        "no_state": _absent("state"),
        "no_date": date.isNull(),
        "no_count": ~(raw.eqNullSafe(F.lit("X")) | counts.is_number(raw)),
        "wrong_month": (F.month(date) != month) | ~month.between(1, 12),
        "misplaced": placed & ~_absent("state") & ~F.coalesce(inside, F.lit(False)),
    }
    defects = F.array_compact(F.array(*(F.when(found[d], F.lit(d)) for d in DEFECTS)))
    return located.select(*sightings.columns, defects.alias("defects"))


def defect_counts(checked: DataFrame) -> DataFrame:
    """Reports with each defect per state code, and their share of its reports."""
    tallies = F.array(*(F.struct(F.lit(d).alias("defect"), F.count_if(
        F.array_contains("defects", d)).alias("reports")) for d in DEFECTS))
    return (checked.groupBy("state_code")
            .agg(F.count(F.lit(1)).alias("_all"), tallies.alias("_tallies"))
            .select("state_code", "_all", F.inline("_tallies")).filter(F.col("reports") > 0)
            .select("state_code", "defect", "reports",
                    (F.col("reports") / F.col("_all")).alias("share")))
