"""Jobs that look for patterns in the sightings: clusters, ranges, richness, trends, oddities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.functions.geometry import load_zones
from flocklens.operators import (companions, grids, hexmap, hotspots, nearest, outliers, ranges, richness,
                                 tiles, trends)
from flocklens.operators.common import materialize
from flocklens.session import publish_dir
from flocklens.sources.sinks import write_parquet
from flocklens.sources.tables import read_sightings, read_table


def map_tiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reports and birds per web-map tile, one folder per zoom level from 18 to 0."""
    root = out_dir or publish_dir(spark, "map_tiles")
    level = tiles.finest_tiles(read_sightings(spark, tables_dir))
    for zoom in range(tiles.FINEST_ZOOM, -1, -1):
        level = tiles.coarser_tiles(spark.read.parquet(write_parquet(level, f"{root}/zoom={zoom}")))
    return spark.read.parquet(root).select(F.col("zoom").cast("int"), "x", "y", "reports", "birds")


def hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of reports on the map, for all dates (month 0) and each month."""
    density, monthly = grids.grids_from_sums(materialize(grids.cell_sums(read_sightings(spark, tables_dir))))
    cells = density.withColumn("month", F.lit(0)).unionByName(monthly)
    zones = load_zones(read_table(spark, tables_dir, "map_zones"))
    return hotspots.hot_spots(materialize(hexmap.hex_density(cells, zones, layer=("month",))))


def species_richness(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Different species per map cell and month, from published monthly summaries."""
    path = out_dir or publish_dir(spark, "species_sketches")
    sketches = richness.species_sketches(read_sightings(spark, tables_dir))
    return richness.species_richness(spark.read.parquet(write_parquet(sketches, path)))


def species_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outline of each species' reports within each region."""
    return ranges.species_ranges(read_sightings(spark, tables_dir), read_table(spark, tables_dir, "regions"))


def species_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How common each species is in each region, and whether it becomes more so."""
    return trends.species_trends(read_sightings(spark, tables_dir))


def unusual_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports worth a second look, with the reason."""
    return outliers.unusual_reports(read_sightings(spark, tables_dir))


def species_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species seen on the same visits, compared with chance."""
    return companions.species_together(read_sightings(spark, tables_dir))


def nearest_reports(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The nearest reports to every position clicked on the map."""
    return nearest.nearest_reports(read_table(spark, tables_dir, "lookup_points"),
                                   read_sightings(spark, tables_dir), k)
