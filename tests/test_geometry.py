"""Projection, hexagon binning, scores and point-in-region against plain Python."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flocklens.functions.geometry import SQRT3, Zone, hex_axial, load_zones, project
from flocklens.operators import hexmap
from flocklens.sources.tables import read_table

UNIT = Zone("unit", -180.0, -90.0, 180.0, 90.0, 29.5, 45.5, -96.0, 23.0, 1.0, 0.0, 0.0)


def test_albers_unit_sphere(spark):
    df = spark.createDataFrame([(-75.0, 35.0)], "lng double, lat double")
    zid, x, y = project(F.col("lng"), F.col("lat"), [UNIT])
    r = df.select(zid.alias("z"), x.alias("x"), y.alias("y")).first()
    assert r["z"] == "unit"
    assert math.isclose(r["x"], 0.2952720, abs_tol=1e-6)
    assert math.isclose(-r["y"], 0.2416774, abs_tol=1e-6)


def test_projection_nulls_and_zone_order(spark, sf001):
    zones = load_zones(read_table(spark, sf001, "map_zones"))
    assert [z.zone_id for z in zones] == ["lower48", "north", "islands"]
    df = spark.createDataFrame([(1, None, 40.0), (2, float("nan"), 40.0), (3, 10.0, 10.0),
                                (4, -100.0, 40.0), (5, -157.5, 21.0)],
                               "obs_id long, longitude double, latitude double")
    got = {r["obs_id"]: r for r in hexmap.project_points(df, zones).collect()}
    assert got[1]["x"] is None and got[2]["zone_id"] is None and got[3]["y"] is None
    assert got[4]["zone_id"] == "lower48" and got[5]["zone_id"] == "islands"


def _py_hex(x, y, radius=7.0):
    fq = (x * SQRT3 / 3 - y / 3) / radius
    fr = (2 * y / 3) / radius
    fs = -fq - fr
    q, r, s = math.floor(fq + 0.5), math.floor(fr + 0.5), math.floor(fs + 0.5)
    dq, dr, ds = abs(q - fq), abs(r - fr), abs(s - fs)
    if dq > dr and dq > ds:
        q = -r - s
    elif dr > ds:
        r = -q - s
    return q, r


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.floats(-500, 1500), st.floats(-500, 1000)), min_size=1, max_size=40))
def test_hex_axial_matches_python_and_is_nearest(spark, pts):
    df = spark.createDataFrame(pts, "x double, y double")
    q, r = hex_axial(F.col("x"), F.col("y"))
    out = df.select("x", "y", q.alias("q"), r.alias("r")).collect()
    for row in out:
        assert (row["q"], row["r"]) == _py_hex(row["x"], row["y"])
        cx = 7.0 * SQRT3 * (row["q"] + row["r"] / 2)
        cy = 1.5 * 7.0 * row["r"]
        d_own = math.hypot(row["x"] - cx, row["y"] - cy)
        for dq, dr in ((1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)):
            nx = 7.0 * SQRT3 * (row["q"] + dq + (row["r"] + dr) / 2)
            ny = 1.5 * 7.0 * (row["r"] + dr)
            assert d_own <= math.hypot(row["x"] - nx, row["y"] - ny) + 1e-9


def test_hex_weighted_mean_and_scores(spark):
    grid = spark.createDataFrame([(0.0, 0.0, 3, 2.0), (0.001, 0.0, 1, 0.0)],
                                 "lng_bin double, lat_bin double, count long, avg_flock double")
    hexes = hexmap.hex_density(grid, [UNIT], radius=1000.0)
    row = hexes.first()
    assert row["count"] == 4 and math.isclose(row["avg_flock"], 1.75)
    one = spark.createDataFrame([(0, 0, 5, 2.0)], "q long, r long, count long, avg_flock double")
    s = hexmap.hex_scores(one).first()
    assert s["density_score"] == 0.0 and s["flock_score"] == 0.0
    assert s["min_count"] == 5.0 and math.isclose(s["max_flock"], 2.01)


def test_hex_outlines_six_vertices(spark):
    hexes = spark.createDataFrame([(0, 0, 10.0, 20.0)], "q long, r long, cx double, cy double")
    out = hexmap.hex_outlines(hexes).orderBy("i").collect()
    assert [r["i"] for r in out] == list(range(6))
    assert math.isclose(out[0]["vx"], 10.0 + 7 * math.cos(math.radians(30)))
    assert math.isclose(out[1]["vy"], 20.0 + 7.0)


SQUARE_WITH_HOLE = [[[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)],
                     [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]]]


def _py_inside(poly_rings, x, y):
    def ring_in(ring):
        inside = False
        for a, b in zip(ring, ring[1:]):
            (ax, ay), (bx, by) = (a["lng"], a["lat"]), (b["lng"], b["lat"])
            if min(ay, by) <= y < max(ay, by):
                if ax + (y - ay) * ((bx - ax) / (by - ay)) > x:
                    inside = not inside
        return inside
    for polygon in poly_rings:
        if ring_in(polygon[0]) and not any(ring_in(h) for h in polygon[1:]):
            return True
    return False


def test_unproject_round_trip(spark, sf001):
    from flocklens.functions.geometry import unproject

    zones = load_zones(read_table(spark, sf001, "map_zones"))
    df = spark.createDataFrame([(-100.0, 40.0), (-120.5, 47.25), (-150.0, 61.0),
                                (-157.8, 21.3), (10.0, 10.0)], "lng double, lat double")
    zid, x, y = project(F.col("lng"), F.col("lat"), zones)
    pix = df.select("lng", "lat", zid.alias("z"), x.alias("x"), y.alias("y"))
    bz, blng, blat = unproject(F.col("x"), F.col("y"), zones)
    for r in pix.select("*", bz.alias("bz"), blng.alias("blng"), blat.alias("blat")).collect():
        if r["z"] is None:
            assert r["bz"] is None
            continue
        assert r["bz"] == r["z"]
        assert math.isclose(r["blng"], r["lng"], abs_tol=1e-9)
        assert math.isclose(r["blat"], r["lat"], abs_tol=1e-9)


def test_unproject_pixels_operator(spark, sf001):
    zones = load_zones(read_table(spark, sf001, "map_zones"))
    pts = spark.createDataFrame([(1, -100.0, 40.0)], "obs_id long, longitude double, latitude double")
    pix = hexmap.project_points(pts, zones)
    back = hexmap.unproject_pixels(pix, zones).first()
    assert back["zone_id"] == "lower48"
    assert math.isclose(back["lng"], -100.0, abs_tol=1e-9) and math.isclose(back["lat"], 40.0, abs_tol=1e-9)
