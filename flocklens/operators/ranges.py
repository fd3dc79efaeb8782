"""Range outlines: the convex hull of a species' reports within each region.

A hull's corners are all that later hulls need, so each task first replaces its
own reports by their hull.  What meets in one place afterwards is a few corners
per task, also for a species that holds a tenth of all reports.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators.grids import mappable
from flocklens.operators.regions import region_candidates

GROUPS = 64  # into which the tasks' hulls are merged before the last merge
CORNERS = "array<struct<lng:double,lat:double>>"
_EPSILON = 4 * np.finfo(float).eps

Point = tuple[float, float]


def _left_turn(a: Point, b: Point, c: Point) -> bool:
    """Whether c lies strictly left of the line from a to b, exactly."""
    one, two = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
    if abs(one - two) > _EPSILON * (abs(one) + abs(two)):
        return one > two
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, p) for p in (a, b, c))
    return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)


def hull(points: list[Point]) -> list[Point]:
    """Corners of the smallest convex polygon, counterclockwise from the westernmost one."""
    points = sorted(set(points))
    if len(points) < 3:
        return points
    halves = []
    for ordered in (points, points[::-1]):
        half: list[Point] = []
        for p in ordered:
            while len(half) > 1 and not _left_turn(half[-2], half[-1], p):
                half.pop()
            half.append(p)
        halves.append(half[:-1])
    return halves[0] + halves[1]


def _hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of reports and corners of their hull, per batch, species and state."""
    for batch in batches:
        groups: dict[tuple[str, str], list[Point]] = {}
        for species, state, lng, lat in zip(*(c.to_pylist() for c in batch.columns)):
            groups.setdefault((species, state), []).append((lng, lat))
        yield pa.record_batch(
            [pa.array([k[0] for k in groups], pa.string()), pa.array([k[1] for k in groups], pa.string()),
             pa.array(map(len, groups.values()), pa.int64()),
             pa.array([[{"lng": x, "lat": y} for x, y in hull(v)] for v in groups.values()],
                      pa.list_(pa.struct([("lng", pa.float64()), ("lat", pa.float64())])))],
            ["species", "state", "reports", "outline"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the corners in each row's last column by their hull, one row at a time.

    A batch may hold millions of corners; only one row's are ever Python objects.
    """
    for batch in batches:
        outlines = batch.column(batch.num_columns - 1)
        lng, lat = (c.to_numpy(zero_copy_only=False) for c in outlines.flatten().flatten())
        ends = np.cumsum(outlines.value_lengths().to_numpy(zero_copy_only=False))
        sizes, corners = [0], []
        for start, end in zip([0, *ends[:-1]], ends):
            corners.append(np.array(hull(list(zip(lng[start:end].tolist(), lat[start:end].tolist())))))
            sizes.append(sizes[-1] + len(corners[-1]))
        xy = np.concatenate(corners) if corners else np.empty((0, 2))
        merged = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(xy[:, 0]), pa.array(xy[:, 1])], ["lng", "lat"]))
        yield pa.record_batch([*batch.columns[:-1], merged], batch.schema.names)


def species_ranges(sightings: DataFrame, regions: DataFrame) -> DataFrame:
    """Number of reports and outline of each species in each region that it was reported in.

    A report counts when its position lies inside the region it names; others
    would stretch the outline.  One position gives one corner, a line its ends.
    """
    rows = sightings.where(mappable(F.col("longitude")) & mappable(F.col("latitude"))).where(
        "common_name <> '' and state <> ''").select(
        F.col("common_name").alias("species"), "state", F.col("longitude").alias("lng"),
        F.col("latitude").alias("lat"))
    hulls = (region_candidates(rows, regions).where("name = state")
             .select("species", "state", "lng", "lat")
             .mapInArrow(_hulls, f"species string, state string, reports long, outline {CORNERS}")
             .withColumn("part", F.pmod(F.xxhash64("outline"), F.lit(GROUPS))))
    for keys, part in ((["species", "state", "part"], "part long, "), (["species", "state"], "")):
        hulls = (hulls.groupBy(*keys).agg(F.sum("reports").alias("reports"),
                                          F.flatten(F.collect_list("outline")).alias("outline"))
                 .mapInArrow(_merged, f"species string, state string, {part}reports long, outline {CORNERS}"))
    return hulls
