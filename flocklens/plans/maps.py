"""Map jobs: projection, hexagon layers, square grids and region lookups.

Jobs over a whole grid take ``published``, a folder of published page-load
datasets, and then read the grid from there instead of building it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.functions.geometry import load_zones
from flocklens.operators import grids, hexmap, regions
from flocklens.operators.common import materialize
from flocklens.plans import defaults
from flocklens.plans.datasets import dataset
from flocklens.session import publish_dir
from flocklens.sources.sinks import write_parquet
from flocklens.sources.tables import read_sightings, read_table

LAYER_COLUMNS = ["q", "r", "cx", "cy", "count", "avg_flock", "density_score", "flock_score"]


def _zones(spark: SparkSession, tables_dir: str):
    return load_zones(read_table(spark, tables_dir, "map_zones"))


def project_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixel position of every report under the zoned projection."""
    return hexmap.project_points(read_sightings(spark, tables_dir), _zones(spark, tables_dir))


def hex_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hexagon of each projectable 0.1-degree grid cell."""
    grid = grids.density_grid(read_sightings(spark, tables_dir))
    return hexmap.hex_cells(grid, _zones(spark, tables_dir)).select(
        "lng_bin", "lat_bin", "q", "r", "cx", "cy")


def _national_hexes(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    grid = dataset(spark, tables_dir, "density_grid", published)
    return materialize(hexmap.hex_density(grid, _zones(spark, tables_dir)))


def hex_density(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """The national grid rolled into hexagons: reports and report-weighted flock."""
    return _national_hexes(spark, tables_dir, published)


def hex_scores(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Colour scores and scale bounds of the national hexagons."""
    return hexmap.hex_scores(_national_hexes(spark, tables_dir, published)).select(
        "q", "r", "count", "avg_flock", "density_score", "flock_score",
        "min_count", "max_count", "min_flock", "max_flock")


def hex_outlines(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Six vertices of every national hexagon."""
    return hexmap.hex_outlines(_national_hexes(spark, tables_dir, published))


def national_hex_map(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full sightings to the published 0.1-degree grid and the scored hexagon layer.

    The grid is written first and the hexagons are built from the written
    grid, so the layer never rescans the sightings.
    """
    root = out_dir or publish_dir(spark, "national_hex_map")
    grid = grids.density_grid(read_sightings(spark, tables_dir))
    write_parquet(grid, f"{root}/grid")
    hexes = materialize(hexmap.hex_density(spark.read.parquet(f"{root}/grid"),
                                           _zones(spark, tables_dir)))
    write_parquet(hexmap.map_layer(hexes), f"{root}/hexagons")
    return spark.read.parquet(f"{root}/hexagons").select(*LAYER_COLUMNS)


def month_grid_slice(spark: SparkSession, tables_dir: str, month: int = 5,
                     published: str | None = None) -> DataFrame:
    """The 0.1-degree grid of one month of year."""
    monthly = dataset(spark, tables_dir, "monthly_density_grid", published)
    return grids.month_grid_slice(monthly, month)


def monthly_hex_map(spark: SparkSession, tables_dir: str, month: int = 5,
                    published: str | None = None) -> DataFrame:
    """Scored hexagons of one month of year's grid slice."""
    cells = month_grid_slice(spark, tables_dir, month, published)
    hexes = materialize(hexmap.hex_density(cells, _zones(spark, tables_dir)))
    return hexmap.map_layer(hexes)


def abundance_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birds per 0.5-degree cell over all mappable reports."""
    return grids.abundance_grid(read_sightings(spark, tables_dir))


def day_hex_map(spark: SparkSession, tables_dir: str, date=None) -> DataFrame:
    """Scored hexagons of one day's bird-weighted 0.5-degree grid (default: busiest day)."""
    s = read_sightings(spark, tables_dir)
    d = date or defaults.busiest_day(s)
    cells = grids.abundance_grid(s.filter(F.col("observation_date") == F.lit(d)))
    hexes = materialize(hexmap.hex_density(cells, _zones(spark, tables_dir)))
    return hexmap.map_layer(hexes)


def species_footprint(spark: SparkSession, tables_dir: str, species=None,
                      primary_id=None) -> DataFrame:
    """One species' abundance grid with the chosen report's cell flagged.

    Default species: the most reported one.  Without ``primary_id`` no cell
    is flagged.
    """
    s = read_sightings(spark, tables_dir)
    name = species if species is not None else defaults.top_species(s)
    return grids.species_footprint(s, name, primary_id)


def region_bounds(spark: SparkSession, tables_dir: str, pad: float = 0.1) -> DataFrame:
    """Bounding and padded boxes of every region."""
    return regions.region_bounds(read_table(spark, tables_dir, "regions"), pad)


def postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal code of each region."""
    return regions.postal_codes(read_table(spark, tables_dir, "regions"),
                                read_table(spark, tables_dir, "region_codes"))


def counties_of_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties of each region by id prefix."""
    return regions.counties_of_state(read_table(spark, tables_dir, "regions"),
                                     read_table(spark, tables_dir, "counties"))


def locate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region and postal code of every lookup point."""
    return regions.locate_points(read_table(spark, tables_dir, "lookup_points"),
                                 read_table(spark, tables_dir, "regions"),
                                 read_table(spark, tables_dir, "region_codes"))


def cells_in_region(spark: SparkSession, tables_dir: str, region_id: str | None = None) -> DataFrame:
    """0.1-degree cells inside one region (default: the first region in map order)."""
    regs = read_table(spark, tables_dir, "regions")
    if region_id is None:
        region_id = regs.orderBy("ordinal").select("region_id").first()[0]
    grid = grids.density_grid(read_sightings(spark, tables_dir))
    return regions.cells_in_region(grid, regs, region_id)


def region_density(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Reports and flock size per region from the 0.1-degree grid."""
    grid = dataset(spark, tables_dir, "density_grid", published)
    return regions.region_density(grid, read_table(spark, tables_dir, "regions"))


def region_month_density(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Reports and flock size per region and month of year."""
    grid = dataset(spark, tables_dir, "monthly_density_grid", published)
    if not published:
        grid = materialize(grid)
    return regions.region_month_density(grid, read_table(spark, tables_dir, "regions"))


def map_layers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scored hexagons for all dates (month 0) and each month, for the country and each region.

    Both grids are published first; every layer is derived from them.  The
    country's layers have the region id 'all'.
    """
    root = out_dir or publish_dir(spark, "map_layers")
    sums = materialize(grids.cell_sums(read_sightings(spark, tables_dir)))
    density, monthly = grids.grids_from_sums(sums)
    density = spark.read.parquet(write_parquet(density, f"{root}/density_grid"))
    monthly = spark.read.parquet(write_parquet(monthly, f"{root}/monthly_density_grid"))
    cells = density.withColumn("month", F.lit(0)).unionByName(monthly)
    within = regions.region_candidates(cells, read_table(spark, tables_dir, "regions"),
                                       "lng_bin", "lat_bin").select(*cells.columns, "region_id")
    layer = ("month", "region_id")
    hexes = hexmap.hex_density(cells.withColumn("region_id", F.lit("all")).unionByName(within),
                               _zones(spark, tables_dir), layer=layer)
    layers = hexmap.layer_scores(hexes, layer).select(*layer, *LAYER_COLUMNS)
    return spark.read.parquet(write_parquet(layers, f"{root}/layers"))


def period_footprints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every species' abundance cells for each day and calendar month, published."""
    daily = materialize(grids.daily_footprints(read_sightings(spark, tables_dir)))
    path = out_dir or publish_dir(spark, "period_footprints")
    return spark.read.parquet(write_parquet(grids.period_footprints(daily), path))
