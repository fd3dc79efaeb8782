"""Map geometry as Column expressions: zoned Albers projection and hexagon binning.

Projection zones are a small configuration table (a handful of rows).  They
are read once, behind a size check, and turned into a CASE chain of literal
expressions, so projecting a billion points is a narrow, codegen'd map with
no join and no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Zone precedence when a point lies in several boxes: the contiguous map
# first, then the northern inset, then the island inset.
ZONE_ORDER = ("lower48", "north", "islands")
HEX_RADIUS = 7.0
SQRT3 = math.sqrt(3.0)


@dataclass(frozen=True)
class Zone:
    """One conic equal-area projection zone and its pixel placement."""
    zone_id: str
    west: float
    south: float
    east: float
    north: float
    parallel_1: float
    parallel_2: float
    origin_lng: float
    origin_lat: float
    scale: float
    offset_x: float
    offset_y: float

    @property
    def n(self) -> float:
        return (math.sin(math.radians(self.parallel_1)) + math.sin(math.radians(self.parallel_2))) / 2

    @property
    def c(self) -> float:
        p1 = math.radians(self.parallel_1)
        return math.cos(p1) ** 2 + 2 * self.n * math.sin(p1)

    @property
    def rho0(self) -> float:
        return math.sqrt(self.c - 2 * self.n * math.sin(math.radians(self.origin_lat))) / self.n


def load_zones(map_zones: DataFrame, order=ZONE_ORDER) -> list[Zone]:
    """Read the zone table, a map's configuration, in precedence order.

    Zones named in ``order`` come first in that order, the rest by id.
    """
    rows = map_zones.collect()
    zones = [Zone(**{k: (r[k] if k == "zone_id" else float(r[k])) for k in Zone.__annotations__})
             for r in rows]
    rank = {z: i for i, z in enumerate(order)}
    return sorted(zones, key=lambda z: (rank.get(z.zone_id, len(rank)), z.zone_id))


def _in_zone(lng: Column, lat: Column, z: Zone) -> Column:
    return ((lng >= F.lit(z.west)) & (lng <= F.lit(z.east))
            & (lat >= F.lit(z.south)) & (lat <= F.lit(z.north)))


def _albers(lng: Column, lat: Column, z: Zone) -> tuple[Column, Column]:
    d = lng - F.lit(z.origin_lng)
    wrapped = d - F.lit(360.0) * F.floor((d + F.lit(180.0)) / F.lit(360.0))
    theta = F.lit(z.n) * F.radians(wrapped)
    rho = F.sqrt(F.lit(z.c) - F.lit(2 * z.n) * F.sin(F.radians(lat))) / F.lit(z.n)
    big_x = rho * F.sin(theta)
    big_y = F.lit(z.rho0) - rho * F.cos(theta)
    return F.lit(z.offset_x) + F.lit(z.scale) * big_x, F.lit(z.offset_y) - F.lit(z.scale) * big_y


def project(lng: Column, lat: Column, zones: list[Zone]) -> tuple[Column, Column, Column]:
    """(zone_id, x, y) pixel columns; null when a coordinate is null/NaN or in no zone."""
    ok = lng.isNotNull() & lat.isNotNull() & ~F.isnan(lng) & ~F.isnan(lat)
    zid = x = y = None
    for z in zones:
        cond = ok & _in_zone(lng, lat, z)
        px, py = _albers(lng, lat, z)
        if zid is None:
            zid, x, y = F.when(cond, F.lit(z.zone_id)), F.when(cond, px), F.when(cond, py)
        else:
            zid, x, y = zid.when(cond, F.lit(z.zone_id)), x.when(cond, px), y.when(cond, py)
    if zid is None:
        null = F.lit(None)
        return null.cast("string"), null.cast("double"), null.cast("double")
    return zid, x, y


def _round_half_up(v: Column) -> Column:
    return F.floor(v + F.lit(0.5))


def hex_axial(x: Column, y: Column, radius: float = HEX_RADIUS) -> tuple[Column, Column]:
    """Axial (q, r) of the pointy-top hexagon of ``radius`` holding pixel (x, y).

    Cube rounding: round all three cube coordinates, then rebuild the one
    with the largest rounding error from the other two.
    """
    fq = (x * F.lit(SQRT3) / F.lit(3.0) - y / F.lit(3.0)) / F.lit(float(radius))
    fr = (F.lit(2.0) * y / F.lit(3.0)) / F.lit(float(radius))
    fs = -fq - fr
    q, r, s = _round_half_up(fq), _round_half_up(fr), _round_half_up(fs)
    dq, dr, ds = F.abs(q - fq), F.abs(r - fr), F.abs(s - fs)
    q_fix = (dq > dr) & (dq > ds)
    r_fix = ~q_fix & (dr > ds)
    q_out = F.when(q_fix, -r - s).otherwise(q).cast("long")
    r_out = F.when(r_fix, -q - s).otherwise(r).cast("long")
    return q_out, r_out


def hex_centre(q: Column, r: Column, radius: float = HEX_RADIUS) -> tuple[Column, Column]:
    """Pixel centre of axial hexagon (q, r)."""
    cx = F.lit(float(radius)) * F.lit(SQRT3) * (q + r / F.lit(2.0))
    cy = F.lit(1.5) * F.lit(float(radius)) * r
    return cx, cy


# ---------------------------------------------------------------------------
# Planar point-in-polygon (even-odd rule).
# ---------------------------------------------------------------------------

def _crosses(a: Column, b: Column, px: Column, py: Column) -> Column:
    """Edge (a, b) crosses the ray from (px, py) toward larger lng.

    Counted when min(a.lat, b.lat) <= py < max(a.lat, b.lat) and the edge's
    lng at py is strictly greater than px, so west and south edges are
    inside and east and north edges outside.
    """
    alat, alng, blat, blng = a["lat"], a["lng"], b["lat"], b["lng"]
    spans = (F.least(alat, blat) <= py) & (py < F.greatest(alat, blat))
    x_at = alng + (py - alat) * F.try_divide(blng - alng, blat - alat)
    return F.coalesce(spans & (x_at > px), F.lit(False))


def _albers_inverse(px: Column, py: Column, z: Zone) -> tuple[Column, Column]:
    big_x = (px - F.lit(z.offset_x)) / F.lit(z.scale)
    big_y = (F.lit(z.offset_y) - py) / F.lit(z.scale)
    sign = 1.0 if z.n >= 0 else -1.0
    dy = F.lit(z.rho0) - big_y
    rho = F.sqrt(big_x * big_x + dy * dy) * F.lit(sign)
    theta = F.atan2(big_x * F.lit(sign), dy * F.lit(sign))
    s = (F.lit(z.c) - rho * rho * F.lit(z.n * z.n)) / F.lit(2 * z.n)
    lat = F.when(F.abs(s) <= F.lit(1.0), F.degrees(F.asin(s)))
    lng = F.lit(z.origin_lng) + F.degrees(theta / F.lit(z.n))
    lng = lng - F.lit(360.0) * F.floor((lng + F.lit(180.0)) / F.lit(360.0))
    return lng, lat


def unproject(x: Column, y: Column, zones: list[Zone]) -> tuple[Column, Column, Column]:
    """(zone_id, lng, lat) of a pixel, the inverse of :func:`project`.

    A zone claims a pixel when its inverse (spherical Albers, Snyder's
    equations) lands inside its own box.  Insets are drawn over the main
    map, so later zones in precedence order win; null when no zone claims
    the pixel.
    """
    ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    zid = lng = lat = None
    for z in reversed(zones):
        zl, za = _albers_inverse(x, y, z)
        cond = ok & za.isNotNull() & _in_zone(zl, za, z)
        if zid is None:
            zid, lng, lat = F.when(cond, F.lit(z.zone_id)), F.when(cond, zl), F.when(cond, za)
        else:
            zid, lng, lat = zid.when(cond, F.lit(z.zone_id)), lng.when(cond, zl), lat.when(cond, za)
    if zid is None:
        null = F.lit(None)
        return null.cast("string"), null.cast("double"), null.cast("double")
    return zid, lng, lat


def edge_crosses(e: Column, px: Column, py: Column) -> Column:
    """An edge struct (ax, ay, bx, by) crosses the ray toward larger lng from (px, py)."""
    return _crosses(F.struct(e["ax"].alias("lng"), e["ay"].alias("lat")),
                    F.struct(e["bx"].alias("lng"), e["by"].alias("lat")), px, py)


def inside_from_crossings(crossings: Column) -> Column:
    """Even-odd containment from the (poly, ring) tags of the edges a ray crosses.

    A polygon holds the point when its outer ring (ring 0) is crossed an odd
    number of times and none of its holes is; the region holds it when any
    polygon does.  Only crossed edges are listed, so the arrays are tiny.
    """
    def odd(poly, ring):
        return F.size(F.filter(crossings, lambda d: (d["poly"] == poly) & (d["ring"] == ring))) % 2 == 1

    def polygon_holds(c):
        hole_odd = F.exists(crossings, lambda h: (h["poly"] == c["poly"]) & (h["ring"] > 0)
                            & odd(h["poly"], h["ring"]))
        return (c["ring"] == 0) & odd(c["poly"], F.lit(0)) & ~hole_odd

    return F.coalesce(F.exists(crossings, polygon_holds), F.lit(False))
