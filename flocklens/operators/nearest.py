"""The nearest reports to any position, however far away and wherever region borders run.

Reports are counted in a tree of map cells.  Every position goes down the tree
level by level and keeps only cells that can still hold one of its nearest
reports: those no farther than the distance within which enough reports are
known to lie.  So a position meets a few cells per level, never all reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flocklens.operators.common import materialize
from flocklens.operators.grids import mappable
from flocklens.operators.rows import latest_rows

EARTH_KM = 6371.0
STEP = 3  # each level halves cells three times, along both axes
SIDE = 1 << STEP
LEVELS = 7  # the finest cells are about 20 m wide
SMALL_LEVELS = 3  # a level has at most 64 ** level cells: 262,144 here, about 8 MB
MARGIN = 1e-7  # radians that rounding may be off, about 0.6 m


def angle(lng_a: Column, lat_a: Column, lng_b: Column, lat_b: Column) -> Column:
    """Great-circle distance in radians between two positions in degrees."""
    apart = F.abs(lng_a - lng_b) % 360
    across = F.sin(F.radians(F.least(apart, 360 - apart)) / 2)
    along = F.sin(F.radians(F.abs(lat_a - lat_b)) / 2)
    h = along * along + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across
    return 2 * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _index(value: Column, low: float, span: float) -> Column:
    cells = 1 << STEP * LEVELS
    return F.least(F.floor((value - low) / span * cells), F.lit(cells - 1)).cast("int")


def _latest_first() -> list[Column]:
    return [F.desc_nulls_last("observation_date"), F.asc("obs_id")]


def _reports(sightings: DataFrame, k: int) -> DataFrame:
    """Current located reports with their finest cell; of those at one place the first ``k``."""
    current = latest_rows(sightings.select(
        "obs_id", "common_name", "observation_date", F.col("longitude").alias("report_lng"),
        F.col("latitude").alias("report_lat"), F.col("last_edited_date").alias("last_edited")))
    lng, lat = F.col("report_lng"), F.col("report_lat")
    place = Window.partitionBy("report_lng", "report_lat").orderBy(*_latest_first())
    return (current.where(mappable(lng) & mappable(lat) & lng.between(-180, 180) & lat.between(-90, 90))
            .withColumn("nth", F.row_number().over(place)).where(F.col("nth") <= k)
            .select("obs_id", "common_name", "observation_date", "report_lng", "report_lat",
                    _index(lng, -180, 360).alias("x"), _index(lat, -90, 180).alias("y")))


def _cell_tree(reports: DataFrame, k: int) -> dict[int, DataFrame]:
    """For each level, the cells (x, y) of the level above it with the filled cells ``inside``.

    A filled cell is one number: its place there, and how many reports it has, up to ``k``.
    """
    place = F.col("x") % SIDE * SIDE + F.col("y") % SIDE
    code = (F.least("n", F.lit(k)) * SIDE ** 2 + place).cast("short" if k < 512 else "long")
    tree, cells = {}, reports.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
    for level in range(LEVELS, 0, -1):
        tree[level] = materialize(
            cells.select(F.shiftright("x", STEP).alias("x"), F.shiftright("y", STEP).alias("y"), "n",
                         code.alias("code"))
            .groupBy("x", "y").agg(F.sum("n").alias("n"), F.collect_list("code").alias("inside")))
        cells = tree[level].select("x", "y", "n")
    return tree


def _descend(open_cells: DataFrame, tree: dict[int, DataFrame], level: int, k: int) -> DataFrame:
    """The cells of ``level`` that may hold one of the ``k`` nearest reports of a position.

    ``enough`` is a distance within which a position is known to have ``k`` reports.
    """
    cells = tree[level].select("x", "y", "inside")
    if level <= SMALL_LEVELS:
        met = open_cells.join(F.broadcast(cells), ["x", "y"])
    else:
        # A position's cells come together while those inside are still packed: they are many times as many.
        met = open_cells.join(cells, ["x", "y"]).repartition("position")
    width, height = 360 / (1 << STEP * level), 180 / (1 << STEP * level)
    lng = (F.col("x") + 0.5) * width - 180
    lat = (F.col("y") + 0.5) * height - 90
    # Along the middle parallel, then along a meridian: no way inside the cell is longer.
    reach = F.radians(F.cos(F.radians(lat)) * (width / 2) + height / 2) + MARGIN
    position = Window.partitionBy("position")
    nearest_first = position.orderBy("far").rowsBetween(Window.unboundedPreceding, 0)
    place = F.col("code") % SIDE ** 2
    return (met.withColumn("code", F.explode("inside"))
            .select("position", "lng", "lat", "enough",
                    (F.col("x") * SIDE + F.floor(place / SIDE)).cast("int").alias("x"),
                    (F.col("y") * SIDE + place % SIDE).cast("int").alias("y"),
                    F.floor(F.col("code") / SIDE ** 2).alias("n"))
            .withColumn("middle", angle(F.col("lng"), F.col("lat"), lng, lat))
            .withColumns({"near": F.col("middle") - reach, "far": F.col("middle") + reach})
            .where("enough is null or near <= enough")
            .withColumn("within", F.sum("n").over(nearest_first))
            .withColumn("enough", F.least("enough", F.min(
                F.when(F.col("within") >= k, F.col("far"))).over(position)))
            .where("enough is null or near <= enough")
            .select("position", "lng", "lat", "enough", "x", "y"))


def nearest_reports(points: DataFrame, sightings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest reports of every point (point_id, lng, lat), ranked from 1.

    Each report counts once, in its latest version.  Equal distances go by date,
    latest first, then by ``obs_id``.  Points without a position get no rows,
    and all reports are listed where there are fewer than ``k``.
    """
    reports = materialize(_reports(sightings, k))
    tree = _cell_tree(reports, k)
    placed = points.where("lng is not null and lat is not null and not isnan(lng) and not isnan(lat)")
    positions = materialize(placed.select("lng", "lat").distinct()
                            .withColumn("position", F.monotonically_increasing_id()))
    cells = positions.select("position", "lng", "lat", F.lit(None).cast("double").alias("enough"),
                             F.lit(0).alias("x"), F.lit(0).alias("y"))
    for level in range(1, LEVELS + 1):
        cells = _descend(cells, tree, level, k)
    order = Window.partitionBy("position").orderBy("distance_km", *_latest_first())
    found = (materialize(cells).join(reports, ["x", "y"])
             .withColumn("distance_km", EARTH_KM * angle(F.col("lng"), F.col("lat"),
                                                         F.col("report_lng"), F.col("report_lat")))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return placed.select("point_id", "lng", "lat").join(found, ["lng", "lat"]).select(
        "point_id", "rank", "obs_id", "common_name", "observation_date", "distance_km")
