"""Planar geometry as column expressions: points, edges and the crossing test.

Coordinates are plain degrees, x = longitude and y = latitude, with no
reprojection. The point-in-polygon rule is ray casting towards +x:

* an edge (x1, y1) -> (x2, y2) is crossed by the ray from (x, y) when it
  straddles the ray's line, ``(y1 > y) != (y2 > y)``, and the point lies on the
  edge's left for an upward edge or its right for a downward one, which is
  ``(c > 0) == (y2 > y1)`` with ``c = (x2-x1)*(y-y1) - (y2-y1)*(x-x1)``;
* the point is on the edge when ``c == 0`` inside the edge's bounding box.

An odd number of crossings means inside. There is no division, so nothing can
fail under ANSI arithmetic, and a point equal to a vertex gives ``c == 0``
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_point(longitude: Column | str, latitude: Column | str) -> Column:
    """Point struct (x, y) from longitude and latitude, in that order."""
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    return F.struct(lon.cast("double").alias("x"), lat.cast("double").alias("y"))


def cross_product(x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)


def ray_crosses(x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    c = cross_product(x, y, x1, y1, x2, y2)
    return ((y1 > y) != (y2 > y)) & ((c > 0) == (y2 > y1))


def on_segment(x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    c = cross_product(x, y, x1, y1, x2, y2)
    return (
        (c == 0)
        & (x >= F.least(x1, x2)) & (x <= F.greatest(x1, x2))
        & (y >= F.least(y1, y2)) & (y <= F.greatest(y1, y2))
    )
