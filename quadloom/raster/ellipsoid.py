"""Reference ellipsoid formulas used by map projections. Angles are in radians."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quadloom.schema import EARTH_RADIUS


@dataclass(frozen=True)
class Ellipsoid:
    """A reference ellipsoid.

    Lengths are in units of the semi-major axis, except for the ``move`` shift, which is in metres.
    """

    semi_major: float
    inverse_flattening: float

    @cached_property
    def third_flattening(self) -> float:
        return 1 / (2 * self.inverse_flattening - 1)

    @cached_property
    def eccentricity(self) -> float:
        return 2 * self.third_flattening**0.5 / (1 + self.third_flattening)

    def parallel_radius(self, lat):
        return np.cos(lat) * self._normal(lat)

    def isometric(self, lat):
        e, sin_lat = self.eccentricity, np.sin(lat)
        return np.arctanh(sin_lat) - e * np.arctanh(e * sin_lat)

    def zone_area(self, lat):
        """Return Snyder's q, which is proportional to the area between the equator and ``lat``."""
        e, sin_lat = self.eccentricity, np.sin(lat)
        return (1 - e**2) * (
            sin_lat / (1 - (e * sin_lat) ** 2) + np.arctanh(e * sin_lat) / e
        )

    def transverse(self, delta_lon, lat):
        """Project to transverse Mercator with Krueger's series, as ``northing + 1j * easting``."""
        tan_conformal_lat = np.sinh(self.isometric(lat))
        w = np.arctan2(tan_conformal_lat, np.cos(delta_lon)) + 1j * np.arctanh(
            np.sin(delta_lon) / np.hypot(1, tan_conformal_lat)
        )
        return self._rectifying_radius() * (w + self._krueger_sum(w))

    def from_transverse(self, point):
        w = point = point / self._rectifying_radius()
        for _ in range(6):
            w = point - self._krueger_sum(w)
        e = self.eccentricity
        sinh_eta = np.sinh(w.imag)
        cos_xi = np.cos(w.real)
        spherical_isometric = isometric = np.arcsinh(
            np.sin(w.real) / np.hypot(sinh_eta, cos_xi)
        )
        for _ in range(7):
            spherical_isometric = isometric + e * np.arctanh(
                e * np.tanh(spherical_isometric)
            )
        return np.arctan2(sinh_eta, cos_xi), np.arctan(np.sinh(spherical_isometric))

    def move(self, lon, lat, shift: tuple[float, float, float], target: Ellipsoid):
        """Apply a geocentric datum shift and return the longitude and latitude on ``target``.

        A zero shift returns the coordinates unchanged.
        """
        if not any(shift):
            return lon, lat
        normal_radius = self.semi_major * self._normal(lat)
        rotated_xy = normal_radius * np.cos(lat) + complex(*shift[:2]) * np.exp(
            -1j * lon
        )
        z = normal_radius * (1 - self.eccentricity**2) * np.sin(lat) + shift[2]
        for _ in range(6):
            z_correction = (
                target.eccentricity**2
                * target.semi_major
                * target._normal(lat)
                * np.sin(lat)
            )
            lat = np.arctan2(z + z_correction, np.abs(rotated_xy))
        return lon + np.angle(rotated_xy), lat

    def _normal(self, lat):
        return 1 / np.sqrt(1 - (self.eccentricity * np.sin(lat)) ** 2)

    def _rectifying_radius(self) -> float:
        n = self.third_flattening
        return (1 + n**2 / 4 + n**4 / 64) / (1 + n)

    def _krueger_sum(self, w):
        """Sum the sin(2w) to sin(8w) terms of Krueger's series using Clenshaw's recurrence."""
        n = self.third_flattening
        coefficients = (
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
            61 * n**3 / 240 - 103 * n**4 / 140,
            49561 * n**4 / 161280,
        )
        exp_2iw = np.exp(2j * w)
        exp_neg_2iw = 1 / exp_2iw
        twice_cos, b1, b2 = exp_2iw + exp_neg_2iw, 0, 0
        for coefficient in reversed(coefficients):
            b1, b2 = coefficient + twice_cos * b1 - b2, b1
        return b1 * (exp_2iw - exp_neg_2iw) * -0.5j


WGS84 = Ellipsoid(EARTH_RADIUS, 298.257223563)
