"""Planar geometry (degrees as x and y) and spherical geometry (kilometres)."""

import math
from collections.abc import Iterable

from specimill.functions.sql import struct_of

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: str, longitude: str) -> str:
    return f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180)"


def grid_index(degrees: str, cell_degrees: float) -> str:
    """Return a coordinate's grid row or column index. Rounds down, so -0.5 is in cell -1."""
    return f"int(floor({degrees} / {cell_degrees}D))"


def crosses_east_ray(edge: str, latitude: str, longitude: str) -> str:
    """Check whether an edge ``(x1, y1, x2, y2)`` intersects a ray cast east from a point."""
    x1, y1, x2, y2 = (f"{edge}.{field}" for field in ("x1", "y1", "x2", "y2"))
    intersection_x = f"{x1} + ({latitude} - {y1}) * ({x2} - {x1}) / ({y2} - {y1})"
    return f"if(({y1} > {latitude}) != ({y2} > {latitude}), {intersection_x} > {longitude}, false)"


def distance_to_edge(edge: str, latitude: str, longitude: str) -> str:
    """Return the shortest planar distance from a point to an edge ``(x1, y1, x2, y2)``."""
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    px = f"({longitude} - {edge}.x1)"
    py = f"({latitude} - {edge}.y1)"
    projection = f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"
    clamped = f"least(greatest({projection}, 0D), 1D)"
    return vector_length([f"{px} - {clamped} * {dx}", f"{py} - {clamped} * {dy}"])


def to_cartesian(latitude: str, longitude: str) -> str:
    """Convert latitude and longitude to Earth-centred ``(x, y, z)`` coordinates in kilometres.

    Grids and boxes in this space need no special cases for the poles or the antimeridian.
    """
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    return struct_of(
        x=f"{EARTH_RADIUS_KM} * cos({lat_rad}) * cos({lon_rad})",
        y=f"{EARTH_RADIUS_KM} * cos({lat_rad}) * sin({lon_rad})",
        z=f"{EARTH_RADIUS_KM} * sin({lat_rad})",
    )


def latitude_of(point: str) -> str:
    return f"degrees(atan2({point}.z, hypot({point}.x, {point}.y)))"


def longitude_of(point: str) -> str:
    return f"degrees(atan2({point}.y, {point}.x))"


def chord_km(point_a: str, point_b: str) -> str:
    """Return the Euclidean distance between two Cartesian points."""
    return vector_length(f"{point_a}.{axis} - {point_b}.{axis}" for axis in AXES)


def arc_km(chord: str) -> str:
    """Convert a chord length to a great-circle distance. ``chord`` must not be null."""
    return f"({2 * EARTH_RADIUS_KM} * asin(least({chord} / {2 * EARTH_RADIUS_KM}, 1D)))"


def arc_to_chord_km(distance_km: float) -> float:
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def grid_cube_index(point: str, side_km: float) -> str:
    """Return the index of the 3D grid cell containing a point."""
    return struct_of(**{axis: f"floor({point}.{axis} / {side_km}D)" for axis in AXES})


def bounding_box(point: str) -> str:
    """Aggregate points into their axis-aligned bounding box ``(low, high)``."""
    return struct_of(
        low=struct_of(**{axis: f"min({point}.{axis})" for axis in AXES}),
        high=struct_of(**{axis: f"max({point}.{axis})" for axis in AXES}),
    )


def min_chord_km(box_a: str, box_b: str) -> str:
    """Return a lower bound on the distance between points in two bounding boxes."""
    return vector_length(
        f"greatest({box_a}.low.{a} - {box_b}.high.{a}, {box_b}.low.{a} - {box_a}.high.{a}, 0D)"
        for a in AXES
    )


def max_chord_km(box_a: str, box_b: str) -> str:
    """Return an upper bound on the distance between points in two bounding boxes."""
    return vector_length(
        f"greatest({box_a}.high.{a} - {box_b}.low.{a}, {box_b}.high.{a} - {box_a}.low.{a})"
        for a in AXES
    )


def vector_length(components: Iterable[str]) -> str:
    return (
        "sqrt(" + " + ".join(f"pow({component}, 2)" for component in components) + ")"
    )
