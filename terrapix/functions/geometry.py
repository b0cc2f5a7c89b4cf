"""Planar polygon tests and the pixel grid, as Spark column expressions.

Areas of interest are rings of (lon, lat) vertices.  A point is inside by the
even-odd rule; the ring closes implicitly, so a repeated closing vertex and
the winding change nothing.  Several rings of one area count together, so a ring
inside another is a hole and one inside the hole an island.

Areas are turned into spans: the runs of pixels inside them, row by row.  An edge
is looked at once for every pixel row it crosses, and a pixel finds its areas
with one equi-join, however many vertices they have.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PixelGrid:
    """The delivered product's global pixel grid: pixel (y, x) has its north-west corner at
    (origin_lon + x * cell_deg, origin_lat - y * cell_deg)."""

    origin_lon: float = 31.25
    origin_lat: float = -17.5
    cell_deg: float = 1.0 / 4096

    def lon(self, x: Column) -> Column:
        return F.lit(self.origin_lon) + (x.cast("double") + F.lit(0.5)) * F.lit(self.cell_deg)

    def lat(self, y: Column) -> Column:
        return F.lit(self.origin_lat) - (y.cast("double") + F.lit(0.5)) * F.lit(self.cell_deg)

    def x_of(self, lon: Column) -> Column:
        return F.floor((lon - F.lit(self.origin_lon)) / F.lit(self.cell_deg)).cast("int")

    def y_of(self, lat: Column) -> Column:
        return F.floor((F.lit(self.origin_lat) - lat) / F.lit(self.cell_deg)).cast("int")


DEFAULT_GRID = PixelGrid()

BLOCK = 64
"""Pixels per side of the blocks used to pair points with candidate areas by equi-join."""


def ring_is_area(ring: Column) -> Column:
    """False for NULL rings and rings with fewer than three distinct vertices."""
    return F.coalesce(F.size(F.array_distinct(ring)) >= 3, F.lit(False))


def point_in_ring(lon: Column, lat: Column, ring: Column) -> Column:
    """Even-odd rule: count the ring edges a ray from the point towards +lon crosses."""
    n = F.size(ring)
    nxt = F.concat(F.slice(ring, 2, n), F.slice(ring, 1, 1))
    edges = F.arrays_zip(ring.alias("a"), nxt.alias("b"))

    def step(inside, e):
        ax, ay, bx, by = e["a"]["lon"], e["a"]["lat"], e["b"]["lon"], e["b"]["lat"]
        straddles = (ay > lat) != (by > lat)
        cross_x = ax + (bx - ax) * (lat - ay) / (by - ay)
        return F.when(straddles, F.when(lon < cross_x, ~inside).otherwise(inside)).otherwise(inside)

    return ring_is_area(ring) & F.aggregate(edges, F.lit(False), step)


def ring_bbox(ring: Column) -> list[Column]:
    """[min lon, max lon, min lat, max lat] of a ring."""
    lons = F.transform(ring, lambda p: p["lon"])
    lats = F.transform(ring, lambda p: p["lat"])
    return [F.array_min(lons), F.array_max(lons), F.array_min(lats), F.array_max(lats)]


def area_blocks(areas: DataFrame, grid: PixelGrid = DEFAULT_GRID, block: int = BLOCK) -> DataFrame:
    """One row per (area, pixel block) that the area's bounding box touches: area_id, by, bx and the box.

    Points are paired with areas by an equi-join on the block, then tested
    exactly; this replaces a cross join of points and areas.
    """
    lo_lon, hi_lon, lo_lat, hi_lat = ring_bbox(F.col("ring"))
    valid = areas.where(ring_is_area(F.col("ring"))).select(
        "area_id", lo_lon.alias("_lo_lon"), hi_lon.alias("_hi_lon"), lo_lat.alias("_lo_lat"), hi_lat.alias("_hi_lat"))
    valid = valid.select(
        "*", F.floor(grid.x_of(F.col("_lo_lon")) / block).alias("_bx0"),
        F.floor(grid.x_of(F.col("_hi_lon")) / block).alias("_bx1"),
        F.floor(grid.y_of(F.col("_hi_lat")) / block).alias("_by0"),
        F.floor(grid.y_of(F.col("_lo_lat")) / block).alias("_by1"))
    return (valid.withColumn("by", F.explode(F.sequence("_by0", "_by1")))
            .withColumn("bx", F.explode(F.sequence("_bx0", "_bx1")))
            .select("area_id", "by", "bx", "_lo_lon", "_hi_lon", "_lo_lat", "_hi_lat"))


def _with_block(points: DataFrame, block: int) -> DataFrame:
    return points.withColumn("by", F.floor(F.col("y") / block)).withColumn("bx", F.floor(F.col("x") / block))


def pixels_near_areas(points: DataFrame, areas: DataFrame, grid: PixelGrid = DEFAULT_GRID,
                      block: int = BLOCK) -> DataFrame:
    """Rows of ``points`` (with y, x) in pixel blocks that some area touches.

    Whole pixels stay or go, so this may run before any reduction by pixel.
    """
    wanted = area_blocks(areas, grid, block).select("by", "bx").distinct()
    return _with_block(points, block).join(wanted, ["by", "bx"], "left_semi").select(*points.columns)


SPAN_BITS = 10
"""Spans are cut at multiples of 1,024 columns, so that pixels meet them by equi-join."""


def area_edges(areas: DataFrame, keys: list[str]) -> DataFrame:
    """The edges of every ring of ``rings`` that is not level: ``keys`` and both ends.

    Rings that are NULL, lack a coordinate or have fewer than three distinct vertices have none.
    """
    ring = F.col("_ring")
    missing = F.exists(ring, lambda p: p.isNull() | p["lon"].isNull() | p["lat"].isNull())
    rings = areas.select(*keys, F.explode("rings").alias("_ring")).where(ring_is_area(ring) & ~missing)
    following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    edges = rings.select(*keys, F.explode(F.arrays_zip(ring.alias("a"), following.alias("b"))).alias("e"))
    return edges.select(*keys, F.col("e.a.lon").alias("a_lon"), F.col("e.a.lat").alias("a_lat"),
                        F.col("e.b.lon").alias("b_lon"), F.col("e.b.lat").alias("b_lat")).where("a_lat <> b_lat")


def row_spans(edges: DataFrame, keys: list[str], west: Column, north: Column, cell: Column,
              rows: Column | None = None) -> DataFrame:
    """``keys``, ``row``, ``first`` and ``last``: the runs of grid cells whose centres lie inside the edges.

    The centre of cell (row, column) is at west + (column + 0.5) * cell and
    north - (row + 0.5) * cell.  With ``rows`` only so many rows from 0 are filled.
    """
    top = F.floor((north - F.greatest("a_lat", "b_lat")) / cell) - 1
    bottom = F.floor((north - F.least("a_lat", "b_lat")) / cell) + 1
    if rows is not None:
        top, bottom = F.greatest(top, F.lit(0).cast("long")), F.least(bottom, rows.cast("long") - 1)
    crossed = edges.select("*", west.alias("_west"), north.alias("_north"), cell.alias("_cell"), top.alias("_top"),
                           bottom.alias("_bottom")).where("_top <= _bottom").withColumn("row", F.explode(F.sequence("_top", "_bottom")))
    lat = F.col("_north") - (F.col("row") + 0.5) * F.col("_cell")
    crossed = crossed.withColumn("_lat", lat).where((F.col("a_lat") > F.col("_lat")) != (F.col("b_lat") > F.col("_lat")))
    at = F.col("a_lon") + (F.col("b_lon") - F.col("a_lon")) * (F.col("_lat") - F.col("a_lat")) / (F.col("b_lat") - F.col("a_lat"))
    per_row = crossed.groupBy(*keys, "row", "_west", "_cell").agg(F.sort_array(F.collect_list(at)).alias("_at"))
    # a closed ring crosses each row an even number of times: cells lie inside from every odd crossing to the next
    pair = F.explode(F.sequence(F.lit(0), F.size("_at") - 1, F.lit(2))).alias("_i")
    runs = per_row.select(*keys, "row", "_west", "_cell", "_at", pair)

    def first_from(place: Column) -> Column:
        """The first column whose centre does not lie west of ``place``; rounding is put right by looking at its neighbours."""
        guess = F.ceil((place - F.col("_west")) / F.col("_cell") - 0.5)

        def reached(column: Column) -> Column:
            return F.col("_west") + (column + 0.5) * F.col("_cell") >= place
        return F.when(reached(guess - 1), guess - 1).when(reached(guess), guess).otherwise(guess + 1)

    return runs.select(*keys, "row", first_from(F.get("_at", F.col("_i"))).alias("first"),
                       (first_from(F.get("_at", F.col("_i") + 1)) - 1).alias("last")).where("first <= last")


def area_spans(areas: DataFrame, grid: PixelGrid = DEFAULT_GRID) -> DataFrame:
    """The pixels inside each area as runs: ``area_id``, ``row``, ``first``, ``last`` and the ``part`` of the row.

    ``areas`` have one ``ring`` or several ``rings``.
    """
    if "rings" not in areas.columns:
        areas = areas.select("area_id", F.array("ring").alias("rings"))
    spans = row_spans(area_edges(areas, ["area_id"]), ["area_id"], F.lit(grid.origin_lon), F.lit(grid.origin_lat), F.lit(grid.cell_deg))
    return spans.withColumn("part", F.explode(F.sequence(F.shiftright("first", SPAN_BITS), F.shiftright("last", SPAN_BITS))))


def pixels_in_areas(points: DataFrame, areas: DataFrame, grid: PixelGrid = DEFAULT_GRID) -> DataFrame:
    """Rows of ``points`` (with y, x) paired with every area that holds the pixel centre.

    Adds ``area_id``, ``lon`` and ``lat`` (the pixel centre).
    """
    spans = area_spans(areas, grid)
    inside = (F.col("y") == F.col("row")) & (F.shiftright("x", SPAN_BITS) == F.col("part")) & F.col("x").between(F.col("first"), F.col("last"))
    joined = points.join(spans, inside).drop("row", "part", "first", "last")
    return joined.withColumn("lon", grid.lon(F.col("x"))).withColumn("lat", grid.lat(F.col("y")))
