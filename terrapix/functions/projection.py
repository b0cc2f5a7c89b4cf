"""Transverse Mercator (UTM) on the WGS 84 ellipsoid as column expressions, by Krüger's series."""

from __future__ import annotations

from dataclasses import dataclass
from math import sqrt

from pyspark.sql import Column
from pyspark.sql import functions as F

SEMI_MAJOR, FLATTENING = 6378137.0, 1 / 298.257223563
"""The WGS 84 ellipsoid."""

_N = FLATTENING / (2 - FLATTENING)
_RADIUS = SEMI_MAJOR / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_E = 2 * sqrt(_N) / (1 + _N)

# Coefficients of Krüger's series to the fourth power of the third flattening: forward and inverse.
_FORWARD = [_N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180, 13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
            61 * _N**3 / 240 - 103 * _N**4 / 140, 49561 * _N**4 / 161280]
_INVERSE = [_N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360, _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
            17 * _N**3 / 480 - 37 * _N**4 / 840, 4397 * _N**4 / 161280]


@dataclass(frozen=True)
class UtmZone:
    """One zone: metres east and north of a false origin.  Longitudes and latitudes are degrees."""

    central_meridian: float
    false_easting: float = 500_000.0
    false_northing: float = 10_000_000.0
    scale: float = 0.9996

    def project(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Easting and northing."""
        sin_lat, away = F.sin(F.radians(lat)), F.radians(lon - self.central_meridian)
        t = F.sinh(F.atanh(sin_lat) - _E * F.atanh(_E * sin_lat))
        xi, eta = F.atan2(t, F.cos(away)), F.atanh(F.sin(away) / F.sqrt(1 + t * t))
        x, y = eta, xi
        for j, a in enumerate(_FORWARD, 1):
            x, y = x + a * F.cos(2 * j * xi) * F.sinh(2 * j * eta), y + a * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        return self.false_easting + self.scale * _RADIUS * x, self.false_northing + self.scale * _RADIUS * y

    def unproject(self, easting: Column, northing: Column) -> tuple[Column, Column]:
        """Longitude and latitude."""
        xi = (northing - self.false_northing) / (self.scale * _RADIUS)
        eta = (easting - self.false_easting) / (self.scale * _RADIUS)
        x, y = eta, xi
        for j, b in enumerate(_INVERSE, 1):
            x, y = x - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta), y - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        tau = F.sin(y) / F.sqrt(F.sinh(x) * F.sinh(x) + F.cos(y) * F.cos(y))
        lat = F.atan(tau)
        for _ in range(5):  # from the conformal latitude to the geographic one; each step gains over two digits
            lat = F.atan(F.sinh(F.asinh(tau) + _E * F.atanh(_E * F.sin(lat))))
        return self.central_meridian + F.degrees(F.atan2(F.sinh(x), F.cos(y))), F.degrees(lat)


UTM_36_SOUTH = UtmZone(33.0)
"""EPSG:32736, from 30 to 36 degrees east."""
