"""Web-map tiles: reports and birds per tile at every zoom level.

Reports are read once, for the finest level.  Each coarser level adds up the
tiles of the one below it, so it costs as much as that has tiles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.functions import counts

FINEST_ZOOM = 18
NORTHERNMOST = 85.05  # the tiles' projection ends there


def finest_tiles(sightings: DataFrame, zoom: int = FINEST_ZOOM) -> DataFrame:
    """Reports and birds per tile of one zoom level; a count of 0 stands for one bird."""
    lng, lat = F.col("longitude"), F.radians("latitude")
    birds = counts.count_int("observation_count").cast("long")
    size = F.lit(float(2 ** zoom))
    mercator = F.ln(F.tan(lat) + F.lit(1.0) / F.cos(lat))
    return (sightings.where((lng >= -180.0) & (lng < 180.0) & (F.abs("latitude") < NORTHERNMOST))
            .groupBy(F.floor(size * (lng + 180.0) / 360.0).alias("x"),
                     F.floor(size * (F.lit(1.0) - mercator / math.pi) / 2.0).alias("y"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.sum(F.when(birds == 0, 1).otherwise(birds)).alias("birds")))


def coarser_tiles(tiles: DataFrame) -> DataFrame:
    """The next lower zoom level."""
    return tiles.groupBy(*(F.shiftright(c, 1).alias(c) for c in ("x", "y"))).agg(
        *(F.sum(c).alias(c) for c in ("reports", "birds")))


# Reference SQL (DuckDB, tables as views under their names) for the tests.
MAP_TILES_SQL = f"""
WITH p AS (SELECT longitude AS lng, radians(latitude) AS f,
                  {counts.sql(counts.SQL_COUNT_INT, 'observation_count')} AS n
           FROM sightings WHERE longitude >= -180 AND longitude < 180
                            AND latitude > -85.05 AND latitude < 85.05
                            AND NOT isnan(longitude) AND NOT isnan(latitude)),
     t AS (SELECT floor(2 ** 18 * (lng + 180) / 360)::BIGINT AS x,
                  floor(2 ** 18 * (1 - ln(tan(f) + 1 / cos(f)) / pi()) / 2)::BIGINT AS y,
                  CASE n WHEN 0 THEN 1 ELSE n END AS n FROM p)
SELECT zoom::INTEGER AS zoom, x >> (18 - zoom)::BIGINT AS x, y >> (18 - zoom)::BIGINT AS y,
       count(*)::BIGINT AS reports, sum(n)::BIGINT AS birds
FROM t, range(19) AS z(zoom) GROUP BY ALL
"""
