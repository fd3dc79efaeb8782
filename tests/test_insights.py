"""Tiles, hot spots, richness, ranges, trends and unusual reports against plain versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flocklens.functions import counts
from flocklens.operators import companions, hotspots, nearest, outliers, ranges, richness, tiles, trends
from flocklens.plans import insights, maps
from flocklens.sources.tables import SIGHTINGS_SCHEMA, read_sightings
from tests.conftest import data_root, duck, frames_equal

FOLDERS = ["sf0.01", "odd"]


def _folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("name", FOLDERS)
def test_tiles(spark, name):
    frames_equal(insights.map_tiles(spark, _folder(name)), duck(_folder(name)).execute(tiles.MAP_TILES_SQL).df())


@pytest.mark.parametrize("name", FOLDERS)
def test_trends(spark, name):
    frames_equal(insights.species_trends(spark, _folder(name)),
                 duck(_folder(name)).execute(trends.SPECIES_TRENDS_SQL).df(), tol=1e-7)


@pytest.mark.parametrize("name", FOLDERS)
def test_richness_is_close_to_exact_counts(spark, name):
    keys = ["lng_bin", "lat_bin", "month"]
    got = insights.species_richness(spark, _folder(name)).toPandas().set_index(keys)["species"]
    want = duck(_folder(name)).execute(richness.SPECIES_RICHNESS_SQL).df().set_index(keys)["species"]
    assert len(got) == len(want) and got.index.is_unique
    want = want.reindex(got.index)
    assert want.notna().all()
    assert ((got - want).abs() <= np.maximum(1, 0.05 * want)).all()


def test_richness_of_many_species(spark, golden):
    one = golden.where("obs_id = 1").drop("scientific_name").crossJoin(
        spark.range(3000).select(F.col("id").cast("string").alias("scientific_name")))
    found = richness.species_richness(richness.species_sketches(one)).collect()
    assert len(found) == 2 and all(abs(r["species"] - 3000) <= 150 for r in found)


def test_hot_spots(spark, sf001):
    got = {(r["month"], r["q"], r["r"]): (r["count"], r["z"]) for r in insights.hot_spots(spark, sf001).collect()}
    national = {(r["q"], r["r"]): r["count"] for r in maps.national_hex_map(spark, sf001).collect()}
    may = {(r["q"], r["r"]): r["count"] for r in maps.monthly_hex_map(spark, sf001, 5).collect()}
    for month, layer in ((0, national), (5, may)):
        values = np.array(list(layer.values()), float)
        assert {k[1:] for k in got if k[0] == month} == set(layer)
        for (q, r), count in layer.items():
            near = [layer[q + a, r + b] for a, b in hotspots.NEIGHBOURS if (q + a, r + b) in layer]
            n, w = len(layer), len(near)
            z = (sum(near) - w * values.mean()) / (values.std() * np.sqrt((n * w - w * w) / (n - 1)))
            assert got[month, q, r][0] == count and abs(got[month, q, r][1] - z) < 1e-6


def test_hot_spots_without_a_score(spark):
    hexes = spark.createDataFrame([(1, 0, 0, 5), (2, 0, 0, 3), (2, 9, 9, 3), (3, 0, 0, 1), (3, 0, 1, 2)],
                                  "month int, q long, r long, count long")
    assert [r["z"] for r in hotspots.hot_spots(hexes).collect()] == [None] * 5


def _plain_hull(points):
    """Points that lie on an edge of the hull and between no two others."""
    def side(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    corners = set()
    for a, b in combinations(points, 2):
        sides = [side(a, b, c) for c in points]
        if min(sides) >= 0 or max(sides) <= 0:
            line = sorted(c for c, s in zip(points, sides) if s == 0)
            corners |= {line[0], line[-1]}
    return corners or set(points)


def test_hull_equals_the_definition():
    random = np.random.default_rng(3)
    for _ in range(400):
        points = [tuple(map(float, p)) for p in random.integers(0, 6, (random.integers(1, 14), 2))]
        corners = ranges.hull(points)
        assert set(corners) == _plain_hull(sorted(set(points))) and corners[0] == min(points)
        area = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(corners, corners[1:] + corners[:1]))
        assert area >= 0
    assert ranges.hull([(0.1, 0.1), (0.2, 0.2), (0.3, 0.3)]) in (
        [(0.1, 0.1), (0.3, 0.3)], [(0.1, 0.1), (0.2, 0.2), (0.3, 0.3)], [(0.1, 0.1), (0.3, 0.3), (0.2, 0.2)])


def test_unusual_reports(spark, sf001):
    rows = read_sightings(spark, sf001).where(
        "common_name <> '' and state <> '' and observation_date is not null").select(
        "obs_id", "common_name", "state", "observation_date", "longitude", "latitude",
        counts.number_value("observation_count").alias("number")).toPandas()
    got = defaultdict(Counter)
    for r in insights.unusual_reports(spark, sf001).collect():
        got[r["reason"]][r["obs_id"]] += 1
    surely, perhaps = defaultdict(Counter), defaultdict(Counter)
    day = rows.observation_date.map(lambda d: (d.replace(year=2001, day=min(d.day, 28 if d.month == 2 else 31))
                                               ).timetuple().tm_yday - 1)
    for _, group in rows.assign(day=day).groupby(["common_name", "state"]):
        if len(group) < outliers.LEAST_REPORTS:
            continue
        apart = np.abs(group.day.to_numpy()[:, None] - group.day.to_numpy()[None])
        near = (np.minimum(apart, 365 - apart) <= 7).sum(axis=1)
        surely["season"].update(group.obs_id[near < 0.01 * len(group)])
        placed = group[(group.longitude.fillna(0) != 0) & (group.latitude.fillna(0) != 0)]
        positive = group[group.number > 0]
        values = {"area": [(placed, placed.longitude, True), (placed, placed.latitude, True)],
                  "count": [(positive, np.log(positive.number), False)]}
        for reason, columns in values.items():
            for where, shift in ((surely, 0.01), (perhaps, -0.01)):
                far = set()
                for part, v, below in columns:
                    a, b = (v.quantile([0.25 - shift, 0.75 + shift], interpolation="nearest"))
                    reach = 3 * max(b - a, 0.5)
                    far |= set(part.index[(v > b + reach) | (below & (v < a - reach))])
                where[reason].update(group.obs_id[group.index.isin(far)])
    assert got["season"] == surely["season"] and sum(got["season"].values()) > 0
    for reason in ("area", "count"):
        assert surely[reason] <= got[reason] <= perhaps[reason]


@pytest.mark.parametrize("name", FOLDERS)
def test_species_together(spark, name):
    frames_equal(insights.species_together(spark, _folder(name)),
                 duck(_folder(name)).execute(companions.SPECIES_TOGETHER_SQL).df())


def test_a_visit_with_many_species(spark, golden):
    visits = golden.where("obs_id in (1, 2)").drop("common_name").crossJoin(
        spark.range(300).select(F.format_string("bird %03d", "id").alias("common_name")))
    found = companions.species_together(visits.unionByName(visits)).toPandas()
    assert len(found) == 300 * 299 // 2 and (found.species_a < found.species_b).all()
    assert (found[["visits_together", "visits_a", "visits_b", "lift"]] == [2, 2, 2, 1.0]).all(axis=None)
    assert companions.species_together(visits, min_visits=3).count() == 0


def _plain_nearest(points, reports, k):
    """Rows of (point_id, rank, obs_id, km) by measuring every report."""
    lng, lat = np.radians(reports.longitude.to_numpy()), np.radians(reports.latitude.to_numpy())
    date = reports.observation_date.map(lambda d: -d.toordinal() if d == d and d else 0).to_numpy()
    ids = reports.obs_id.to_numpy()
    for point_id, x, y in points:
        a, b = np.radians(x), np.radians(y)
        cosine = (np.sin(b) * np.sin(lat) + np.cos(b) * np.cos(lat) * np.cos(lng - a))
        h = np.sin((lat - b) / 2) ** 2 + np.cos(b) * np.cos(lat) * np.sin((lng - a) / 2) ** 2
        km = np.where(cosine > 0, 2 * np.arcsin(np.sqrt(np.minimum(h, 1))), np.arccos(np.clip(cosine, -1, 1)))
        for rank, i in enumerate(np.lexsort((ids, date, np.round(km * 6371, 6)))[:k], 1):
            yield point_id, rank, int(ids[i]), km[i] * 6371


def _same_nearest(found, want):
    got = sorted((r["point_id"], r["rank"], r["obs_id"], r["distance_km"]) for r in found.collect())
    want = sorted(want)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], atol=1e-3)


@pytest.mark.parametrize("name", FOLDERS)
def test_nearest_reports(spark, name):
    con = duck(_folder(name))
    reports = con.execute("""
        SELECT obs_id, longitude, latitude, observation_date FROM sightings
        QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY last_edited_date DESC NULLS LAST) = 1""").df()
    placed = reports[reports.longitude.between(-180, 180) & reports.latitude.between(-90, 90)
                     & (reports.longitude != 0) & (reports.latitude != 0)]
    points = con.execute("SELECT point_id, lng, lat FROM lookup_points WHERE lng + lat IS NOT NULL").fetchall()
    _same_nearest(insights.nearest_reports(spark, _folder(name)), _plain_nearest(points, placed, 10))


def test_nearest_reports_at_the_edges(spark):
    """Across the 180th meridian, at the poles, many reports at one place, none at all."""
    blank = dict.fromkeys(SIGHTINGS_SCHEMA.names)
    places = [(179.9, 10.0), (-179.9, 10.0), (180.0, -5.0), (-180.0, -5.5), (20.0, 90.0), (-160.0, 89.0),
              (5.0, -90.0), (0.0, 40.0), (200.0, 10.0), (float("nan"), 1.0)] + [(60.0, 60.0)] * 40
    rows = [tuple((blank | {"obs_id": n, "longitude": x, "latitude": y}).values())
            for n, (x, y) in enumerate(places)]
    sightings = spark.createDataFrame(rows, SIGHTINGS_SCHEMA)
    clicks = [(1, -179.95, 10.0), (2, 179.95, 10.0), (3, 120.0, 89.9), (4, 60.0, 60.0), (5, 60.0, 60.0),
              (6, -60.0, -89.0), (7, 0.0, 0.0)]
    points = spark.createDataFrame(clicks + [(8, None, None), (9, float("nan"), 1.0)],
                                   "point_id long, lng double, lat double")
    reports = sightings.toPandas()
    placed = reports[reports.obs_id.isin([*range(7), *range(10, 50)])]
    for k in (1, 3, 12, 100):
        _same_nearest(nearest.nearest_reports(points, sightings, k), _plain_nearest(clicks, placed, k))
    assert nearest.nearest_reports(points, sightings.limit(0)).count() == 0


def test_merging_outlines_of_a_batch():
    # Made-up corners: a square with a point inside, then a single position twice.
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    rows = [[*square, (1.0, 1.0)], [(5.0, 5.0)] * 2]
    batch = pa.record_batch([pa.array(["a", "b"]), pa.array(
        [[{"lng": x, "lat": y} for x, y in r] for r in rows],
        pa.list_(pa.struct([("lng", pa.float64()), ("lat", pa.float64())])))], ["species", "outline"])
    for part, want in ((batch, [square, [(5.0, 5.0)]]), (batch.slice(1), [[(5.0, 5.0)]])):
        merged = next(ranges._merged(iter([part])))
        assert [[(p["lng"], p["lat"]) for p in r] for r in merged["outline"].to_pylist()] == want
