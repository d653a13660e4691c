"""Area boundaries and the point-in-polygon join.

Boundaries arrive as GeoJSON texts, one area per file: a bare Polygon or
MultiPolygon, a Feature, or a FeatureCollection. They are parsed with
``from_json`` into ``geometry``: a list of parts, each a list of rings, each a
list of ``[longitude, latitude]`` pairs.

The spatial join does not compare every point with every edge. Edges are
exploded into horizontal bands and points are equi-joined to the edges of
their own band; only those edges can be crossed by the point's horizontal ray
or touch the point. Per point and polygon part, an odd crossing count with no
touching edge means strictly inside (see :mod:`aqlake.functions.geometry`).
The edge table is bounded by the boundary files, so it is broadcast after a
size check; beyond the limit the band join shuffles instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqlake.functions.geometry import on_segment, ray_crosses
from aqlake.functions.naming import area_name_from_file

POLYGON_TYPE = "array<array<array<double>>>"
MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
_GEOMETRY_FIELDS = "type string, coordinates string"
GEOJSON_SCHEMA = (
    f"type string, coordinates string, geometry struct<{_GEOMETRY_FIELDS}>, "
    f"features array<struct<type string, geometry struct<{_GEOMETRY_FIELDS}>>>"
)

# Largest exploded band-edge table shipped to every task (about 60 bytes a row).
EDGE_BROADCAST_LIMIT = 500_000


def _parts(gtype: Column, coords: Column) -> Column:
    """Parts of one Polygon or MultiPolygon geometry."""
    return (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON_TYPE)))
        .when(gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON_TYPE))
    )


def parse_geojson(content: Column | str) -> Column:
    """GeoJSON text to struct(geometry_type, geometry); unreadable text gives nulls."""
    c = F.col(content) if isinstance(content, str) else content
    g = F.from_json(c, GEOJSON_SCHEMA)
    features = g["features"]
    fc_parts = F.flatten(F.transform(features, lambda f: F.coalesce(
        _parts(f["geometry"]["type"], f["geometry"]["coordinates"]), F.array())))
    fc_type = F.when(F.size(features) == 1, features[0]["geometry"]["type"]) \
        .when(F.size(features) > 1, F.lit("MultiPolygon"))
    gtype = (
        F.when(g["type"].isin("Polygon", "MultiPolygon"), g["type"])
        .when(g["type"] == "Feature", g["geometry"]["type"])
        .when(g["type"] == "FeatureCollection", fc_type)
    )
    geometry = (
        F.when(g["type"].isin("Polygon", "MultiPolygon"), _parts(g["type"], g["coordinates"]))
        .when(g["type"] == "Feature", _parts(g["geometry"]["type"], g["geometry"]["coordinates"]))
        .when(g["type"] == "FeatureCollection", fc_parts)
    )
    valid = gtype.isin("Polygon", "MultiPolygon")
    return F.struct(
        F.when(valid, gtype).alias("geometry_type"),
        F.when(valid, geometry).alias("geometry"),
    )


def boundary_geometries(files: DataFrame) -> DataFrame:
    """(file_name, content) rows to (file_name, area_name, geometry_type, geometry)."""
    parsed = files.select(
        "file_name",
        area_name_from_file("file_name").alias("area_name"),
        parse_geojson("content").alias("g"),
    )
    return parsed.select("file_name", "area_name", "g.geometry_type", "g.geometry")


def load_boundaries(files: DataFrame, constituencies: DataFrame) -> DataFrame:
    """Listed areas with their parsed boundary, matched on the exact name.

    Unmatched files and unmatched names give no row. Both inputs are small,
    fixed-size lists, so this is a plain join.
    """
    geoms = boundary_geometries(files).select("area_name", "geometry")
    return (
        constituencies.join(geoms, constituencies["constituency_name"] == geoms["area_name"], "inner")
        .select("constituency_id", "constituency_name", "geometry")
    )


def ring_is_closed(ring: Column) -> Column:
    return (F.size(ring) >= 4) & (ring[0] == ring[F.size(ring) - 1])


def boundary_checks(files: DataFrame, constituencies: DataFrame) -> DataFrame:
    """Structure report per boundary file: type, part/ring/vertex counts, closure, match."""
    geoms = boundary_geometries(files)
    rings = F.flatten(F.col("geometry"))
    report = geoms.select(
        "file_name", "area_name", "geometry_type",
        F.size("geometry").alias("parts"),
        F.size(rings).alias("rings"),
        F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r)).alias("vertices"),
        F.forall(rings, ring_is_closed).alias("closed"),
    )
    report = report.select(
        "file_name", "area_name", "geometry_type",
        *[F.when(F.col("geometry_type").isNotNull(), F.col(c).cast("int")).alias(c)
          for c in ("parts", "rings", "vertices")],
        F.when(F.col("geometry_type").isNotNull(), F.col("closed")).alias("closed"),
    )
    ids = constituencies.select(F.col("constituency_name").alias("area_name"),
                                F.col("constituency_id").alias("matched_id"))
    return report.join(ids, "area_name", "left").select(
        "file_name", "area_name", "geometry_type", "parts", "rings", "vertices", "closed", "matched_id")


def boundary_edges(areas: DataFrame, id_col: str = "constituency_id") -> DataFrame:
    """One row per ring edge: (id, part, ring, x1, y1, x2, y2).

    A ring whose last pair differs from its first is closed implicitly.
    """
    parts = areas.select(id_col, F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select(id_col, "part", F.posexplode("rings").alias("ring", "pts"))
    closed = F.when(F.col("pts")[0] == F.col("pts")[F.size("pts") - 1], F.col("pts")) \
        .otherwise(F.concat(F.col("pts"), F.array(F.col("pts")[0])))
    rings = rings.select(id_col, "part", "ring", closed.alias("pts")) \
        .where(F.size("pts") >= 2)
    edges = rings.select(
        id_col, "part", "ring",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.size("pts") - 2),
            lambda i: F.struct(
                F.col("pts")[i][0].alias("x1"), F.col("pts")[i][1].alias("y1"),
                F.col("pts")[i + 1][0].alias("x2"), F.col("pts")[i + 1][1].alias("y2"),
            ),
        )).alias("e"),
    )
    return edges.select(id_col, "part", "ring", "e.x1", "e.y1", "e.x2", "e.y2")


def locate_points(points: DataFrame, edges: DataFrame, key_cols: list[str],
                  id_col: str = "constituency_id", bands: int | None = None) -> DataFrame:
    """Crossing counts of each point against each polygon part it may touch.

    ``points`` holds ``key_cols`` plus non-null ``x``, ``y``. Returns one row per
    (point keys, id, part) whose band shares at least one edge with the point:
    ``crossings`` (edges crossed by the ray towards +x) and ``on_edge``. A point
    with no row for a part is outside it.
    """
    stats = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.least("y1", "y2")).alias("lo"),
        F.max(F.greatest("y1", "y2")).alias("hi"),
        F.sum(F.abs(F.col("y2") - F.col("y1"))).alias("rise"),
    ).first()
    n, lo, hi, rise = stats["n"], stats["lo"], stats["hi"], stats["rise"]
    if not n:
        return points.select(*key_cols, F.lit(None).cast("long").alias(id_col),
                             F.lit(None).cast("int").alias("part"),
                             F.lit(0).cast("long").alias("crossings"),
                             F.lit(False).alias("on_edge")).where(F.lit(False))
    count = bands or max(1, min(n // 8, 1 << 16))
    height = (hi - lo) / count if hi > lo else 1.0

    def band(y: Column) -> Column:
        return F.floor((y - F.lit(lo)) / F.lit(height)).cast("long")

    banded = edges.select(
        id_col, "part", "x1", "y1", "x2", "y2",
        F.explode(F.sequence(band(F.least("y1", "y2")), band(F.greatest("y1", "y2")))).alias("band"),
    )
    # An edge spans at most rise/height + 2 bands, which bounds the exploded
    # table without counting it.
    exploded_bound = rise / height + 2 * n
    edge_side = F.broadcast(banded) if exploded_bound <= EDGE_BROADCAST_LIMIT else banded
    x, y = F.col("x"), F.col("y")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    touching = (
        points.select(*key_cols, "x", "y", band(y).alias("band"))
        .join(edge_side, "band")
        .where((y >= F.least(y1, y2)) & (y <= F.greatest(y1, y2)))
        .select(*key_cols, id_col, "part",
                ray_crosses(x, y, x1, y1, x2, y2).cast("int").alias("c"),
                on_segment(x, y, x1, y1, x2, y2).alias("t"))
    )
    return touching.groupBy(*key_cols, id_col, "part").agg(
        F.sum("c").alias("crossings"), F.max("t").alias("on_edge"))


def station_points(stations: DataFrame) -> DataFrame:
    """Distinct stations with both coordinates, as x = longitude, y = latitude."""
    return (
        stations.dropDuplicates(["site_id"])
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .withColumn("x", F.col("longitude").cast("double"))
        .withColumn("y", F.col("latitude").cast("double"))
    )


STATION_KEYS = ["site_id", "station_name", "latitude", "longitude"]


def containing_areas(points: DataFrame, areas: DataFrame, key_cols: list[str]) -> DataFrame:
    """``key_cols`` and ``constituency_id`` for each area that strictly contains a point."""
    located = locate_points(points, boundary_edges(areas), key_cols)
    inside = located.where((F.col("crossings") % 2 == 1) & ~F.col("on_edge"))
    return inside.select(*key_cols, "constituency_id").distinct()


def assign_stations(stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Stations placed in the area whose boundary strictly contains them.

    Stations on an edge or vertex, in a hole, outside every area or without a
    coordinate give no row. Output: site_id, station_name, constituency_id,
    latitude, longitude.
    """
    return containing_areas(station_points(stations), areas, STATION_KEYS).select(
        "site_id", "station_name", "constituency_id", "latitude", "longitude")


def unassigned_stations(stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct listed stations with no area, with the first reason that applies."""
    distinct = stations.dropDuplicates(["site_id"])
    located = locate_points(station_points(stations), boundary_edges(areas), ["site_id"])
    per_site = located.groupBy("site_id").agg(
        F.max(((F.col("crossings") % 2 == 1) & ~F.col("on_edge")).cast("int")).alias("inside"),
        F.max(F.col("on_edge").cast("int")).alias("touches"),
    )
    joined = distinct.join(per_site, "site_id", "left")
    reason = (
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing_coordinate"))
        .when(F.col("touches") == 1, F.lit("on_boundary"))
        .otherwise(F.lit("outside"))
    )
    return joined.where(F.coalesce(F.col("inside"), F.lit(0)) == 0).select(
        "site_id", "station_name", "latitude", "longitude", reason.alias("reason"))
