"""The hexagon map layer: projection, hexagon assignment, roll-up and colour scores.

Input is a square grid (one row per cell, already aggregated), so the
expensive part, reading the sightings, happens once in the grid.  The
roll-up to hexagons is one keyed aggregation; the number of hexagons is
bounded by the map's pixel area, and the colour-scale bounds are a single
scalar subquery over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions import counts
from flocklens.functions.geometry import (HEX_RADIUS, Zone, hex_axial, hex_centre, project,
                                          unproject)


def project_points(sightings: DataFrame, zones: list[Zone]) -> DataFrame:
    """Pixel position of every report under the zoned projection (null outside zones)."""
    zid, x, y = project(F.col("longitude"), F.col("latitude"), zones)
    return sightings.select("obs_id", zid.alias("zone_id"), x.alias("x"), y.alias("y"))


def unproject_pixels(pixels: DataFrame, zones: list[Zone], x: str = "x",
                     y: str = "y") -> DataFrame:
    """Longitude and latitude of map pixels (the inverse projection), e.g. clicks."""
    zid, lng, lat = unproject(F.col(x), F.col(y), zones)
    return pixels.withColumn("zone_id", zid).withColumn("lng", lng).withColumn("lat", lat)


def hex_cells(grid: DataFrame, zones: list[Zone], radius: float = HEX_RADIUS,
              lng: str = "lng_bin", lat: str = "lat_bin") -> DataFrame:
    """Hexagon (q, r) and centre of each projectable grid cell; other columns kept."""
    _, x, y = project(F.col(lng), F.col(lat), zones)
    placed = grid.withColumn("_x", x).withColumn("_y", y).filter(F.col("_x").isNotNull())
    q, r = hex_axial(F.col("_x"), F.col("_y"), radius)
    placed = placed.withColumn("q", q).withColumn("r", r)
    cx, cy = hex_centre(F.col("q"), F.col("r"), radius)
    return placed.withColumn("cx", cx).withColumn("cy", cy).drop("_x", "_y")


def hex_density(grid: DataFrame, zones: list[Zone], radius: float = HEX_RADIUS,
                layer: tuple[str, ...] = ()) -> DataFrame:
    """Roll grid cells into hexagons: summed count and count-weighted mean flock.

    Cells that differ in the ``layer`` columns go to hexagons of their own.

    A cell's flock value counts as 1 when it is 0, null or NaN.  The count
    keeps the grid's type (reports as long, birds as double).
    """
    cells = hex_cells(grid, zones, radius)
    f = F.col("avg_flock")
    flock = F.when(f.isNull() | F.isnan(f) | (f == 0), F.lit(1.0)).otherwise(f)
    hexes = cells.groupBy(*layer, "q", "r").agg(
        F.sum("count").alias("count"),
        F.sum(flock * F.col("count")).alias("_wsum"))
    cx, cy = hex_centre(F.col("q"), F.col("r"), radius)
    return hexes.select(*layer, "q", "r", cx.alias("cx"), cy.alias("cy"), "count",
                        F.try_divide(F.col("_wsum"), F.col("count").cast("double"))
                        .alias("avg_flock"))


def hex_scores(hexes: DataFrame) -> DataFrame:
    """Log-scaled density and flock scores with the four scale bounds on every row.

    min_count = max(1, smallest count), max_count = largest count,
    min_flock = max(1, smallest flock), max_flock = max(min_flock + 0.01,
    largest flock); a zero log span counts as 1.
    """
    c, f = F.col("count").cast("double"), F.col("avg_flock")
    # One aggregate row, fetched once; the bounds become literals.  Hexagons
    # are bounded by the map's pixel area, and callers pass a materialised
    # frame, so this is a small scan.
    row = hexes.agg(F.min(c).alias("lo_c"), F.max(c).alias("hi_c"),
                    F.min(f).alias("lo_f"), F.max(f).alias("hi_f")).first()
    lo_c = 1.0 if row["lo_c"] is None else max(1.0, row["lo_c"])
    lo_f = 1.0 if row["lo_f"] is None else max(1.0, row["lo_f"])
    hi_c = row["hi_c"]
    hi_f = lo_f + 0.01 if row["hi_f"] is None else max(lo_f + 0.01, row["hi_f"])
    min_c, min_f, max_f = F.lit(lo_c), F.lit(lo_f), F.lit(hi_f)
    max_c = F.lit(hi_c).cast("double")
    density, flock = _log_scores(min_c, max_c, min_f, max_f)
    extra = [x for x in ("cx", "cy") if x in hexes.columns]
    return hexes.select(
        "q", "r", *extra, "count", "avg_flock",
        density.alias("density_score"), flock.alias("flock_score"),
        min_c.alias("min_count"), max_c.alias("max_count"),
        min_f.alias("min_flock"), max_f.alias("max_flock"))


def _log_scores(min_c: Column, max_c: Column, min_f: Column, max_f: Column):
    """Positions of a hexagon's count and flock size on their log scales."""
    c, f = F.col("count").cast("double"), F.col("avg_flock")

    def span(lo, hi):
        s = F.ln(hi) - F.ln(lo)
        return F.when(s == 0, F.lit(1.0)).otherwise(s)

    density = (F.ln(F.greatest(c, min_c)) - F.ln(min_c)) / span(min_c, max_c)
    flock = (F.ln(F.greatest(f, min_f)) - F.ln(min_f)) / span(min_f, max_f)
    return density, flock


def layer_scores(hexes: DataFrame, layer: tuple[str, ...]) -> DataFrame:
    """Scored hexagons of many layers, each with scale bounds of its own.

    A layer has no more hexagons than the map has room for.
    """
    one = Window.partitionBy(*layer)
    c, f = F.col("count").cast("double"), F.col("avg_flock")
    min_f = F.greatest(F.lit(1.0), F.min(f).over(one))
    bounded = hexes.select(
        "*", F.greatest(F.lit(1.0), F.min(c).over(one)).alias("_min_c"),
        F.max(c).over(one).alias("_max_c"), min_f.alias("_min_f"),
        F.greatest(min_f + F.lit(0.01), F.max(f).over(one)).alias("_max_f"))
    density, flock = _log_scores(*(F.col(b) for b in ("_min_c", "_max_c", "_min_f", "_max_f")))
    return bounded.select(*hexes.columns, density.alias("density_score"),
                          flock.alias("flock_score"))


def hex_outlines(hexes: DataFrame, radius: float = HEX_RADIUS) -> DataFrame:
    """Six vertex rows per hexagon at 30 + 60*i degrees around its centre."""
    rows = hexes.select("q", "r", "cx", "cy",
                        F.explode(F.sequence(F.lit(0), F.lit(5))).alias("i"))
    angle = F.radians(F.lit(30.0) + F.lit(60.0) * F.col("i"))
    return rows.select(
        "q", "r", F.col("i").cast("int"),
        (F.col("cx") + F.lit(float(radius)) * F.cos(angle)).alias("vx"),
        (F.col("cy") + F.lit(float(radius)) * F.sin(angle)).alias("vy"))


def map_layer(hexes: DataFrame) -> DataFrame:
    """Scored hexagons in the published layer's column order."""
    return hex_scores(hexes).select("q", "r", "cx", "cy", "count", "avg_flock",
                                    "density_score", "flock_score")


# Reference SQL (DuckDB, tables as views under their names) for the tests.
_ZONES_SQL = """
z0 AS (SELECT *, CASE zone_id WHEN 'lower48' THEN 0 WHEN 'north' THEN 1 WHEN 'islands' THEN 2
                 ELSE 3 END AS zo,
              (sin(radians(parallel_1)) + sin(radians(parallel_2))) / 2 AS n
       FROM map_zones),
z1 AS (SELECT *, cos(radians(parallel_1)) * cos(radians(parallel_1))
                 + 2 * n * sin(radians(parallel_1)) AS c FROM z0),
zones AS (SELECT *, sqrt(c - 2 * n * sin(radians(origin_lat))) / n AS rho0 FROM z1)"""


def _projected_sql(source: str, key: str, lng: str, lat: str) -> str:
    """Rows of ``source`` with the first containing zone's pixel x and y."""
    d = f"(s.{lng} - p.origin_lng)"
    wrapped = f"({d} - 360 * floor(({d} + 180) / 360))"
    rho = f"(sqrt(p.c - 2 * p.n * sin(radians(s.{lat}))) / p.n)"
    theta = f"(p.n * radians({wrapped}))"
    return f"""
SELECT {key}, p.zone_id,
       p.offset_x + p.scale * ({rho} * sin({theta})) AS x,
       p.offset_y - p.scale * (p.rho0 - {rho} * cos({theta})) AS y
FROM {source} s LEFT JOIN LATERAL (
  SELECT * FROM zones
  WHERE s.{lng} IS NOT NULL AND s.{lat} IS NOT NULL AND NOT isnan(s.{lng}) AND NOT isnan(s.{lat})
    AND s.{lng} >= west AND s.{lng} <= east AND s.{lat} >= south AND s.{lat} <= north
  ORDER BY zo, zone_id LIMIT 1) p ON true"""


PROJECT_POINTS_SQL = ("WITH " + _ZONES_SQL + "\n"
                      + _projected_sql("sightings", "s.obs_id", "longitude", "latitude"))

_GRID_CTE = """grid AS (
  SELECT floor(longitude / 0.1::DOUBLE) * 0.1::DOUBLE + 0.05::DOUBLE AS lng_bin,
         floor(latitude / 0.1::DOUBLE) * 0.1::DOUBLE + 0.05::DOUBLE AS lat_bin,
         count(*)::BIGINT AS count,
         avg({cd})::DOUBLE AS avg_flock
  FROM sightings
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
  GROUP BY floor(longitude / 0.1::DOUBLE), floor(latitude / 0.1::DOUBLE))"""


def _hex_sql(grid_cte: str) -> str:
    """CTEs ``cells`` (grid cell, q, r, cx, cy) and ``hexes`` over a ``grid`` CTE."""
    proj = _projected_sql("grid", "s.lng_bin, s.lat_bin, s.count, s.avg_flock",
                          "lng_bin", "lat_bin")
    return f"""WITH {_ZONES_SQL},
{grid_cte},
proj AS ({proj}),
f AS (SELECT *, (x * sqrt(3) / 3 - y / 3) / 7 AS fq, (2 * y / 3) / 7 AS fr FROM proj
      WHERE x IS NOT NULL),
g AS (SELECT *, -fq - fr AS fs, floor(fq + 0.5) AS q0, floor(fr + 0.5) AS r0,
             floor(-fq - fr + 0.5) AS s0 FROM f),
h AS (SELECT *, abs(q0 - fq) AS dq, abs(r0 - fr) AS dr, abs(s0 - fs) AS ds FROM g),
cells AS (
  SELECT lng_bin, lat_bin, count, avg_flock,
         CAST(CASE WHEN dq > dr AND dq > ds THEN -r0 - s0 ELSE q0 END AS BIGINT) AS q,
         CAST(CASE WHEN NOT (dq > dr AND dq > ds) AND dr > ds THEN -q0 - s0 ELSE r0 END AS BIGINT)
           AS r
  FROM h),
hexes AS (
  SELECT q, r, 7 * sqrt(3) * (q + r / 2.0) AS cx, 1.5 * 7 * r AS cy, sum(count) AS count,
         sum(CASE WHEN avg_flock IS NULL OR isnan(avg_flock) OR avg_flock = 0 THEN 1.0
                  ELSE avg_flock END * count) / sum(count) AS avg_flock
  FROM cells GROUP BY q, r),
b AS (SELECT greatest(1.0, min(count)) AS min_count, max(count)::DOUBLE AS max_count,
             greatest(1.0, min(avg_flock)) AS min_flock, max(avg_flock) AS hi_f FROM hexes),
bounds AS (SELECT *, greatest(min_flock + 0.01, hi_f) AS max_flock FROM b),
scored AS (
  SELECT h.*, (ln(greatest(h.count, min_count)) - ln(min_count))
               / CASE WHEN ln(max_count) - ln(min_count) = 0 THEN 1
                      ELSE ln(max_count) - ln(min_count) END AS density_score,
              (ln(greatest(h.avg_flock, min_flock)) - ln(min_flock))
               / CASE WHEN ln(max_flock) - ln(min_flock) = 0 THEN 1
                      ELSE ln(max_flock) - ln(min_flock) END AS flock_score,
         min_count, max_count, min_flock, max_flock
  FROM hexes h, bounds)"""


_NATIONAL = _hex_sql(_GRID_CTE.format(cd=counts.sql(counts.SQL_COUNT_DOUBLE, "observation_count")))
HEX_CELLS_SQL = _NATIONAL + """
SELECT lng_bin, lat_bin, q, r, 7 * sqrt(3) * (q + r / 2.0) AS cx, 1.5 * 7 * r AS cy FROM cells"""
HEX_DENSITY_SQL = _NATIONAL + """
SELECT q, r, cx, cy, count::BIGINT AS count, avg_flock FROM hexes"""
HEX_SCORES_SQL = _NATIONAL + """
SELECT q, r, count::BIGINT AS count, avg_flock, density_score, flock_score,
       min_count, max_count, min_flock, max_flock FROM scored"""
NATIONAL_HEX_MAP_SQL = _NATIONAL + """
SELECT q, r, cx, cy, count::BIGINT AS count, avg_flock, density_score, flock_score FROM scored"""
HEX_OUTLINES_SQL = _NATIONAL + """,
i AS (SELECT range::INTEGER AS i FROM range(6))
SELECT q, r, i, cx + 7 * cos(radians(30 + 60 * i)) AS vx, cy + 7 * sin(radians(30 + 60 * i)) AS vy
FROM hexes, i"""
