"""Geodesy as column expressions: Lambert conformal conic, great-circle distance, grid snapping.

All functions take and return ``Column`` objects, so they also work on lambda
variables inside ``transform`` over nested geometry arrays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from velozone.settings import EARTH_RADIUS_M, NY_LONG_ISLAND_FTUS, LambertConformalConic


class _LccConstants:
    """Derived constants of a 2SP Lambert conformal conic (Snyder 1987, eqs. 14-15, 15-9)."""

    def __init__(self, p: LambertConformalConic):
        f = 1.0 / p.inv_f
        self.e2 = 2 * f - f * f
        self.e = math.sqrt(self.e2)
        self.a = p.a
        phi1, phi2, phi0 = (math.radians(v) for v in (p.lat1, p.lat2, p.lat0))
        m1, m2 = self._m(phi1), self._m(phi2)
        t1, t2, t0 = self._t(phi1), self._t(phi2), self._t(phi0)
        self.n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        self.F = m1 / (self.n * t1 ** self.n)
        self.rho0 = self.a * self.F * t0 ** self.n
        self.lon0 = math.radians(p.lon0)
        self.fe = p.false_easting_m
        self.fn = p.false_northing_m
        self.unit = p.unit_m

    def _m(self, phi):
        return math.cos(phi) / math.sqrt(1 - self.e2 * math.sin(phi) ** 2)

    def _t(self, phi):
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)


def lcc_inverse(x: Column, y: Column, proj: LambertConformalConic = NY_LONG_ISLAND_FTUS,
                iterations: int = 3) -> tuple[Column, Column]:
    """Projected ``(x, y)`` in map units to ``(longitude, latitude)`` in degrees.

    Latitude starts from Snyder's series for the conformal latitude (eq. 3-5)
    and is refined by ``iterations`` steps of eq. 7-9; each step gains about
    five digits, so three reach double precision.
    """
    c = _LccConstants(proj)
    e = c.e
    xe = x * F.lit(c.unit) - F.lit(c.fe)
    yn = F.lit(c.rho0) - (y * F.lit(c.unit) - F.lit(c.fn))
    sign = 1.0 if c.n > 0 else -1.0
    rho = F.sqrt(xe * xe + yn * yn) * F.lit(sign)
    theta = F.atan2(xe * F.lit(sign), yn * F.lit(sign))
    t = F.pow(rho / F.lit(c.a * c.F), F.lit(1.0 / c.n))
    lon = F.degrees(theta / F.lit(c.n) + F.lit(c.lon0))
    chi = F.lit(math.pi / 2) - F.atan(t) * 2
    e2, e4, e6, e8 = e ** 2, e ** 4, e ** 6, e ** 8
    phi_series = (chi
                  + F.sin(chi * 2) * F.lit(e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360)
                  + F.sin(chi * 4) * F.lit(7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520)
                  + F.sin(chi * 6) * F.lit(7 * e6 / 120 + 81 * e8 / 1120)
                  + F.sin(chi * 8) * F.lit(4279 * e8 / 161280))

    def step(phi, _):
        es = F.sin(phi) * F.lit(e)
        return F.lit(math.pi / 2) - F.atan(t * F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(e / 2))) * 2

    phi = F.aggregate(F.array_repeat(F.lit(0), iterations), phi_series, step)
    return lon, F.degrees(phi)


def lcc_forward(lon: Column, lat: Column,
                proj: LambertConformalConic = NY_LONG_ISLAND_FTUS) -> tuple[Column, Column]:
    """``(longitude, latitude)`` in degrees to projected ``(x, y)`` in map units."""
    c = _LccConstants(proj)
    phi = F.radians(lat)
    es = F.sin(phi) * F.lit(c.e)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(c.e / 2))
    rho = F.lit(c.a * c.F) * F.pow(t, F.lit(c.n))
    theta = (F.radians(lon) - F.lit(c.lon0)) * F.lit(c.n)
    x = (F.lit(c.fe) + rho * F.sin(theta)) / F.lit(c.unit)
    y = (F.lit(c.fn) + F.lit(c.rho0) - rho * F.cos(theta)) / F.lit(c.unit)
    return x, y


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def snap(value: Column, decimals: int) -> Column:
    """Round half away from zero, judged on the shortest decimal spelling of the value."""
    return F.round(value, decimals)


def in_extent(lon: Column, lat: Column, extent) -> Column:
    """Inclusive bounding-box test; null coordinates are outside."""
    return (lon.between(F.lit(extent.xmin), F.lit(extent.xmax))
            & lat.between(F.lit(extent.ymin), F.lit(extent.ymax)))
