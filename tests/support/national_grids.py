"""Scalar reference implementations of the projection families, using the textbook formulas."""

from __future__ import annotations

import cmath
from math import (
    asin,
    atan2,
    atanh,
    cos,
    exp,
    hypot,
    log,
    pi,
    radians,
    sin,
    sinh,
    sqrt,
    tanh,
)


def project(crs_def: dict, lon: float, lat: float) -> tuple[float, float]:
    """Project a WGS 84 point, in degrees, into the CRS described by a definition row."""
    n = 1 / (2 * crs_def["inverse_flattening"] - 1)
    e = 2 * sqrt(n) / (1 + n)
    lon, lat = radians(lon), radians(lat)
    if crs_def["dx"] or crs_def["dy"] or crs_def["dz"]:
        flattening = 1 / 298.257223563
        wgs84_e2 = flattening * (2 - flattening)
        normal_radius = 6378137 / sqrt(1 - wgs84_e2 * sin(lat) ** 2)
        x = normal_radius * cos(lat) * cos(lon) - crs_def["dx"]
        y = normal_radius * cos(lat) * sin(lon) - crs_def["dy"]
        z = normal_radius * (1 - wgs84_e2) * sin(lat) - crs_def["dz"]
        lon = atan2(y, x)
        for _ in range(30):
            normal_radius = crs_def["semi_major"] / sqrt(1 - (e * sin(lat)) ** 2)
            lat = atan2(z, hypot(x, y) - e * e * normal_radius * cos(lat))
    easting, northing = _project_to_unit_plane(
        crs_def, n, e, (lon - radians(crs_def["lon_0"]) + pi) % (2 * pi) - pi, lat
    )
    scale = crs_def["semi_major"] * crs_def["scale_factor"]
    return (
        crs_def["false_easting"] + scale * easting,
        crs_def["false_northing"] + scale * northing,
    )


def _project_to_unit_plane(crs_def, n, e, dlon, lat):
    family, (lat0, lat1, lat2) = crs_def["family"], (
        radians(crs_def[f"lat_{i}"]) for i in range(3)
    )

    def m(phi):
        return cos(phi) / sqrt(1 - (e * sin(phi)) ** 2)

    def isometric_lat(phi):
        return atanh(sin(phi)) - e * atanh(e * sin(phi))

    def q(phi):
        return (1 - e * e) * (
            sin(phi) / (1 - (e * sin(phi)) ** 2) + atanh(e * sin(phi)) / e
        )

    def kruger_series(lam, phi):
        w = complex(
            atan2(sinh(isometric_lat(phi)), cos(lam)),
            atanh(sin(lam) / hypot(1, sinh(isometric_lat(phi)))),
        )
        coefficients = (
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
            61 * n**3 / 240 - 103 * n**4 / 140,
            49561 * n**4 / 161280,
        )
        series = w + sum(
            alpha * cmath.sin(2 * k * w) for k, alpha in enumerate(coefficients, 1)
        )
        return series * (1 + n**2 / 4 + n**4 / 64) / (1 + n)

    def rotate_to_origin(b0, b, lam):
        v = cos(b0) * sin(b) - sin(b0) * cos(b) * cos(lam)
        return cos(b) * sin(lam), v, sin(b0) * sin(b) + cos(b0) * cos(b) * cos(lam)

    if family == "transverse_mercator":
        return (
            kruger_series(dlon, lat).imag,
            kruger_series(dlon, lat).real - kruger_series(0, lat0).real,
        )
    if family == "cylindrical_equal_area":
        return m(lat1) * dlon, q(lat) / (2 * m(lat1))
    if family == "polar_stereographic":
        c = lat1 / abs(lat1)
        r = m(lat1) * exp(c * (isometric_lat(lat1) - isometric_lat(lat))) / c
        return r * sin(c * dlon), -r * cos(c * dlon)
    if family == "lambert_conformal_conic":
        c = log(m(lat1) / m(lat2)) / (isometric_lat(lat2) - isometric_lat(lat1))
        r, r0 = (
            m(lat1) * exp(c * (isometric_lat(lat1) - isometric_lat(phi))) / c
            for phi in (lat, lat0)
        )
        return r * sin(c * dlon), r0 - r * cos(c * dlon)
    if family == "albers_equal_area":
        c = (m(lat1) ** 2 - m(lat2) ** 2) / (q(lat2) - q(lat1))
        r, r0 = (sqrt(m(lat1) ** 2 + c * (q(lat1) - q(phi))) / c for phi in (lat, lat0))
        return r * sin(c * dlon), r0 - r * cos(c * dlon)
    if family == "lambert_azimuthal_equal_area":
        b, b0 = (asin(q(phi) / q(pi / 2)) for phi in (lat, lat0))
        (u, v, w), axis_scale = rotate_to_origin(b0, b, dlon), m(lat0) / (
            sqrt(q(pi / 2) / 2) * cos(b0)
        )
        return (
            sqrt(q(pi / 2) / (1 + w)) * u * axis_scale,
            sqrt(q(pi / 2) / (1 + w)) * v / axis_scale,
        )
    c = sqrt(1 + e * e * cos(lat0) ** 4 / (1 - e * e))
    b, b0 = (
        asin(
            tanh(c * (isometric_lat(phi) - isometric_lat(lat0)) + atanh(sin(lat0) / c))
        )
        for phi in (lat, lat0)
    )
    (u, v, w), radius = rotate_to_origin(b0, b, c * dlon), sqrt(1 - e * e) / (
        1 - (e * sin(lat0)) ** 2
    )
    if family == "oblique_stereographic":
        return 2 * radius * u / (1 + w), 2 * radius * v / (1 + w)
    return radius * atan2(u, w), radius * atanh(v)
