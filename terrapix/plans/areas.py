"""Jobs over areas of interest: clipping, membership and per-area statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions.geometry import (
    DEFAULT_GRID, SPAN_BITS, area_edges, area_spans, pixels_in_areas, pixels_near_areas, ring_bbox, ring_is_area, row_spans,
)
from terrapix.functions.model import load_model
from terrapix.operators.classify import classify
from terrapix.operators.composite import recurring_composite
from terrapix.plans.maps import (
    DEFAULT_RUN_DATE, LAND_COVER_MAP_SQL as _MAP_2024, YEARLY_LAND_COVER_SQL as _YEARLY, YEARLY_RUN_DATES,
    land_cover_map, yearly_land_cover,
)
from terrapix.functions.pixels import usable_flag
from terrapix.plans.scenes import usable_ndvi_observations
from terrapix.session import scratch_folder
from terrapix.sources.archive import read_near, write_archive
from terrapix.sources.tables import PROB_COLUMNS, read_table

KM_PER_DEGREE = 111.31949
"""Kilometres per degree of latitude (and of longitude at the equator)."""

TILE_BLOCK_DEG = 1.0 / 64
"""Degrees per side of the blocks used to pair tiles with areas by equi-join."""


def region_clip(spark: SparkSession, root: str) -> DataFrame:
    """(area_id, obs_id, y, x) for every delivery whose pixel centre lies in an area."""
    px = read_table(spark, root, "scene_pixels").select("obs_id", "y", "x")
    areas = read_table(spark, root, "areas").select("area_id", "ring")
    return pixels_in_areas(px, areas).select("area_id", "obs_id", "y", "x").distinct()


def _blocks(lo_lon, hi_lon, lo_lat, hi_lat):
    g = F.lit(TILE_BLOCK_DEG)
    return (F.explode(F.sequence(F.floor(lo_lon / g), F.floor(hi_lon / g))),
            F.explode(F.sequence(F.floor(lo_lat / g), F.floor(hi_lat / g))))


def area_tile_pixels(tiles: DataFrame, areas: DataFrame) -> DataFrame:
    """Every tile pixel whose centre lies in an area: area_id, tile_id, y, x, lon, lat.

    Tiles and areas are paired through coarse degree blocks (an equi-join).
    Each pair's pixels are generated from its spans, so none is tested.
    """
    t = tiles.select("tile_id", "tile_row", "tile_col", "origin_lon", "origin_lat", "cell_deg", "width", "height")
    t_lo_lon, t_hi_lon = F.col("origin_lon"), F.col("origin_lon") + F.col("width") * F.col("cell_deg")
    t_lo_lat, t_hi_lat = F.col("origin_lat") - F.col("height") * F.col("cell_deg"), F.col("origin_lat")
    bx, by = _blocks(t_lo_lon, t_hi_lon, t_lo_lat, t_hi_lat)
    tile_blocks = t.select("tile_id", bx.alias("gx")).join(t.select("tile_id", by.alias("gy")), "tile_id")
    a = areas.where(ring_is_area(F.col("ring")))
    lo_lon, hi_lon, lo_lat, hi_lat = ring_bbox(F.col("ring"))
    a = a.select("area_id", lo_lon.alias("a_lo_lon"), hi_lon.alias("a_hi_lon"),
                 lo_lat.alias("a_lo_lat"), hi_lat.alias("a_hi_lat"))
    abx, aby = _blocks(F.col("a_lo_lon"), F.col("a_hi_lon"), F.col("a_lo_lat"), F.col("a_hi_lat"))
    area_blocks = a.select("area_id", abx.alias("gx")).join(a.select("area_id", aby.alias("gy")), "area_id")
    pairs = area_blocks.join(tile_blocks, ["gx", "gy"]).select("area_id", "tile_id").distinct()
    edges = area_edges(areas.select("area_id", F.array("ring").alias("rings")), ["area_id"])
    spans = row_spans(edges.join(pairs, "area_id").join(t, "tile_id"), t.columns + ["area_id"], F.col("origin_lon"),
                      F.col("origin_lat"), F.col("cell_deg"), rows=F.col("height"))
    first, last = F.greatest("first", F.lit(0).cast("long")), F.least("last", F.col("width").cast("long") - 1)
    cells = spans.where(first <= last).withColumn("_c", F.explode(F.sequence(first, last)))
    return cells.select(
        "area_id", "tile_id", (F.col("tile_row") * F.col("height") + F.col("row")).cast("int").alias("y"),
        (F.col("tile_col") * F.col("width") + F.col("_c")).cast("int").alias("x"),
        (F.col("origin_lon") + (F.col("_c") + 0.5) * F.col("cell_deg")).alias("lon"),
        (F.col("origin_lat") - (F.col("row") + 0.5) * F.col("cell_deg")).alias("lat"))


def area_membership(spark: SparkSession, root: str) -> DataFrame:
    """The grid pixels of every tile whose centres lie inside each area polygon."""
    return area_tile_pixels(read_table(spark, root, "tiles"), read_table(spark, root, "areas"))


def _areas(spark, root):
    return read_table(spark, root, "areas").select("area_id", "ring")


def monthly_area_ndvi(spark: SparkSession, root: str) -> DataFrame:
    """Mean vegetation index per area and calendar month over usable observations inside it."""
    areas = _areas(spark, root)
    obs = usable_ndvi_observations(pixels_near_areas(read_table(spark, root, "scene_pixels"), areas))
    inside = pixels_in_areas(obs, areas)
    return inside.groupBy("area_id", F.trunc("acquired_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("observations"), F.avg("ndvi").alias("mean_ndvi"))


def approx_area_ndvi_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the vegetation index inside each area, from a mergeable sketch."""
    areas = _areas(spark, root)
    obs = usable_ndvi_observations(pixels_near_areas(read_table(spark, root, "scene_pixels"), areas))
    inside = pixels_in_areas(obs, areas)
    q = F.percentile_approx("ndvi", [0.25, 0.5, 0.75], accuracy)
    return inside.groupBy("area_id").agg(F.count(F.lit(1)).alias("observations"), q.alias("_q")).select(
        "area_id", "observations", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def pixel_area_km2(lat) -> F.Column:
    """Ground area of one pixel at latitude ``lat`` in square kilometres."""
    side = KM_PER_DEGREE * DEFAULT_GRID.cell_deg
    return F.lit(side * side) * F.cos(F.radians(lat))


def area_class_area(spark: SparkSession, root: str, run_dates=YEARLY_RUN_DATES) -> DataFrame:
    """Pixels and square kilometres of each class inside each area, for every yearly map."""
    areas = _areas(spark, root)
    maps = yearly_land_cover(spark, root, run_dates, areas=areas).select("run_date", "y", "x", "prediction")
    inside = pixels_in_areas(maps, areas)
    return inside.groupBy("area_id", "run_date", "prediction").agg(
        F.count(F.lit(1)).alias("pixels"), F.sum(pixel_area_km2(F.col("lat"))).alias("area_km2"))


def region_class_area(spark: SparkSession, root: str, regions: DataFrame, run_dates=YEARLY_RUN_DATES) -> DataFrame:
    """As area_class_area for ``regions`` of several ``rings``: parts, holes and islands within the holes."""
    spans = area_spans(regions)
    pixels = read_table(spark, root, "scene_pixels")
    near = (F.col("y") == F.col("row")) & (F.shiftright("x", SPAN_BITS) == F.col("part")) & F.col("x").between(F.col("first"), F.col("last"))
    model = load_model(spark, root)
    maps = classify(recurring_composite(pixels.join(spans, near, "left_semi"), run_dates), model, ["run_date", "y", "x"])
    return pixels_in_areas(maps.select("run_date", "y", "x", "prediction"), regions).groupBy("area_id", "run_date", "prediction").agg(
        F.count(F.lit(1)).alias("pixels"), F.sum(pixel_area_km2(F.col("lat"))).alias("area_km2"))


def area_probability_summary(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Mean class probabilities and the most frequent class of each area in one map."""
    areas = _areas(spark, root)
    m = land_cover_map(spark, root, run_date, areas=areas).where(F.col("prediction").isNotNull())
    inside = pixels_in_areas(m, areas)
    counts = [F.count_if(F.col("prediction") == k).alias(f"_n{k}") for k in range(3)]
    agg = inside.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("pixels"),
        *[F.avg(p).alias(n) for p, n in zip(PROB_COLUMNS, ["bare_mean", "veg_mean", "water_mean"])], *counts)
    n0, n1, n2 = F.col("_n0"), F.col("_n1"), F.col("_n2")
    dominant = F.when((n0 >= n1) & (n0 >= n2), 0).when(n1 >= n2, 1).otherwise(2).cast("bigint")
    return agg.select("area_id", "pixels", "bare_mean", "veg_mean", "water_mean", dominant.alias("dominant"))


def area_first_year(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """What the year before each area's registration holds for it: observations, usable ones, scenes and their dates.

    ``archive`` is the folder of an existing archive (see ``sources.archive``);
    without one it is written first.  Only files near the areas are read.
    """
    if archive is None:
        archive = scratch_folder(spark, "pixel-archive")
        write_archive(read_table(spark, root, "scene_pixels"), archive)
    day = F.to_date("created_at")
    areas = read_table(spark, root, "areas").select("area_id", "ring", F.add_months(day, -12).alias("since"), day.alias("until"))
    spans = area_spans(areas)
    boxes = spans.groupBy("area_id").agg(F.min("row").alias("y0"), F.max("row").alias("y1"), F.min("first").alias("x0"),
                                         F.max("last").alias("x1")).join(areas, "area_id")
    near = read_near(spark, archive, boxes.select("y0", "y1", "x0", "x1", F.col("since").alias("first_on"), F.date_sub("until", 1).alias("last_on")))
    seen = pixels_in_areas(near, areas).join(areas.select("area_id", "since", "until"), "area_id").where(
        (F.col("acquired_on") >= F.col("since")) & (F.col("acquired_on") < F.col("until")))
    counts = seen.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("observations"), F.count_if(usable_flag("pixel_qa")).alias("usable"),
        F.count_distinct("scene_no").alias("scenes"), F.min("acquired_on").alias("first_on"), F.max("acquired_on").alias("last_on"))
    return areas.select("area_id").join(counts, "area_id", "left").na.fill(0)


# Plain-SQL statements of the membership jobs (even-odd rule as an edge-crossing count).

REGION_CLIP_SQL = """
WITH v AS (SELECT area_id, ring, unnest(range(1, len(ring) + 1)) AS i FROM areas
           WHERE ring IS NOT NULL AND len(list_distinct(ring)) >= 3),
e AS (SELECT area_id, ring[i].lon AS a_lon, ring[i].lat AS a_lat,
             ring[(i % len(ring)) + 1].lon AS b_lon, ring[(i % len(ring)) + 1].lat AS b_lat FROM v),
p AS (SELECT DISTINCT obs_id, y, x, 31.25 + (x + 0.5) / 4096 AS lon, -17.5 - (y + 0.5) / 4096 AS lat FROM scene_pixels)
SELECT area_id, obs_id, y, x FROM p JOIN e
  ON ((a_lat > lat) <> (b_lat > lat)) AND lon < a_lon + (b_lon - a_lon) * (lat - a_lat) / (b_lat - a_lat)
GROUP BY area_id, obs_id, y, x HAVING count(*) % 2 = 1"""
"""Deliveries inside each area, stated in plain SQL."""

AREA_MEMBERSHIP_SQL = """
WITH v AS (SELECT area_id, ring, unnest(range(1, len(ring) + 1)) AS i FROM areas
           WHERE ring IS NOT NULL AND len(list_distinct(ring)) >= 3),
e AS (SELECT area_id, ring[i].lon AS a_lon, ring[i].lat AS a_lat,
             ring[(i % len(ring)) + 1].lon AS b_lon, ring[(i % len(ring)) + 1].lat AS b_lat FROM v),
px AS (SELECT tile_id, tile_row * height + r AS y, tile_col * width + c AS x,
              origin_lon + (c + 0.5) * cell_deg AS lon, origin_lat - (r + 0.5) * cell_deg AS lat
       FROM (SELECT *, unnest(range(0, height)) AS r FROM tiles) t, LATERAL (SELECT unnest(range(0, t.width)) AS c))
SELECT area_id, tile_id, y, x, lon, lat FROM px JOIN e
  ON ((a_lat > lat) <> (b_lat > lat)) AND lon < a_lon + (b_lon - a_lon) * (lat - a_lat) / (b_lat - a_lat)
GROUP BY area_id, tile_id, y, x, lon, lat HAVING count(*) % 2 = 1"""
"""Tile pixels inside each area, stated in plain SQL."""

_EDGES = """(SELECT area_id, a_lon, a_lat, b_lon, b_lat FROM (
   SELECT area_id, ring[i].lon AS a_lon, ring[i].lat AS a_lat,
          ring[(i % len(ring)) + 1].lon AS b_lon, ring[(i % len(ring)) + 1].lat AS b_lat
   FROM (SELECT area_id, ring, unnest(range(1, len(ring) + 1)) AS i FROM areas
         WHERE ring IS NOT NULL AND len(list_distinct(ring)) >= 3)))"""


def _inside_sql(points: str, cols: str) -> str:
    """Rows of ``points`` (with lon, lat) inside each area by the even-odd rule, keeping ``cols``."""
    return f"""(SELECT e.area_id, {cols} FROM {points} p JOIN {_EDGES} e
  ON ((e.a_lat > p.lat) <> (e.b_lat > p.lat))
     AND p.lon < e.a_lon + (e.b_lon - e.a_lon) * (p.lat - e.a_lat) / (e.b_lat - e.a_lat)
  GROUP BY e.area_id, {cols} HAVING count(*) % 2 = 1)"""


_MAP_POINTS = f"""(SELECT *, 31.25 + (x + 0.5) / 4096 AS lon, -17.5 - (y + 0.5) / 4096 AS lat
   FROM ({_MAP_2024}) WHERE prediction IS NOT NULL)"""

AREA_PROBABILITY_SUMMARY_SQL = f"""
WITH i AS {_inside_sql(_MAP_POINTS, "p.y, p.x, p.prediction, p.bare_prob, p.veg_prob, p.water_prob")},
a AS (SELECT area_id, count(*) AS pixels, avg(bare_prob) AS bare_mean, avg(veg_prob) AS veg_mean,
             avg(water_prob) AS water_mean, count(*) FILTER (WHERE prediction = 0) AS n0,
             count(*) FILTER (WHERE prediction = 1) AS n1, count(*) FILTER (WHERE prediction = 2) AS n2
      FROM i GROUP BY area_id)
SELECT area_id, pixels, bare_mean, veg_mean, water_mean,
       CAST(CASE WHEN n0 >= n1 AND n0 >= n2 THEN 0 WHEN n1 >= n2 THEN 1 ELSE 2 END AS BIGINT) AS dominant
FROM a"""
"""Mean probabilities and dominant class per area in the 2024 map, stated in plain SQL."""

_YEARLY_POINTS = f"""(SELECT *, 31.25 + (x + 0.5) / 4096 AS lon, -17.5 - (y + 0.5) / 4096 AS lat FROM ({_YEARLY}))"""

AREA_CLASS_AREA_SQL = f"""
SELECT area_id, run_date, prediction, count(*) AS pixels,
       sum((111.31949 / 4096) * (111.31949 / 4096) * cos(radians(lat))) AS area_km2
FROM {_inside_sql(_YEARLY_POINTS, "p.run_date, p.y, p.x, p.prediction, p.lat")}
GROUP BY area_id, run_date, prediction"""
"""Class areas per area of interest and yearly map, stated in plain SQL."""

_NDVI_POINTS = """(SELECT scene_no, y, x, acquired_on, (B5 - B4) / (B5 + B4) AS ndvi,
     31.25 + (x + 0.5) / 4096 AS lon, -17.5 - (y + 0.5) / 4096 AS lat
   FROM (SELECT *, row_number() OVER (PARTITION BY scene_no, y, x ORDER BY ingested_at DESC, obs_id DESC) AS rn
         FROM scene_pixels) WHERE rn = 1 AND pixel_qa & 41 = 0 AND B4 IS NOT NULL AND B5 IS NOT NULL AND B4 + B5 <> 0)"""

MONTHLY_AREA_NDVI_SQL = f"""
SELECT area_id, CAST(date_trunc('month', acquired_on) AS DATE) AS month, count(*) AS observations, avg(ndvi) AS mean_ndvi
FROM {_inside_sql(_NDVI_POINTS, "p.scene_no, p.y, p.x, p.acquired_on, p.ndvi")}
GROUP BY area_id, month"""
"""Monthly mean vegetation index per area, stated in plain SQL."""


def area_change_summary(spark: SparkSession, root: str, run_dates=YEARLY_RUN_DATES) -> DataFrame:
    """Per area and consecutive pair of yearly maps: pixels and square kilometres that changed class.

    One row per (area_id, from_date, to_date, from_class, to_class) with
    from_class different from to_class; pixels need a class in both maps.
    """
    from terrapix.functions.pixels import as_date

    dates = sorted(as_date(d) for d in run_dates)
    areas = _areas(spark, root)
    maps = yearly_land_cover(spark, root, dates, areas=areas).where(F.col("prediction").isNotNull()).select(
        "run_date", "y", "x", "prediction")
    roles = []
    for a, b in zip(dates, dates[1:]):
        roles.append(F.when(F.col("run_date") == F.lit(a), F.struct(F.lit(a).alias("f"), F.lit(b).alias("t"), F.lit(0).alias("role"))))
        roles.append(F.when(F.col("run_date") == F.lit(b), F.struct(F.lit(a).alias("f"), F.lit(b).alias("t"), F.lit(1).alias("role"))))
    e = maps.select("y", "x", "prediction", F.explode(F.filter(F.array(*roles), lambda s: s.isNotNull())).alias("r"))
    pairs = e.groupBy(F.col("r.f").alias("from_date"), F.col("r.t").alias("to_date"), "y", "x").agg(
        F.max(F.when(F.col("r.role") == 0, F.col("prediction"))).alias("from_class"),
        F.max(F.when(F.col("r.role") == 1, F.col("prediction"))).alias("to_class"))
    changed = pairs.where(F.col("from_class").isNotNull() & F.col("to_class").isNotNull()
                          & (F.col("from_class") != F.col("to_class")))
    inside = pixels_in_areas(changed, areas)
    return inside.groupBy("area_id", "from_date", "to_date", "from_class", "to_class").agg(
        F.count(F.lit(1)).alias("pixels"), F.sum(pixel_area_km2(F.col("lat"))).alias("area_km2"))


_CHANGED_POINTS = f"""(SELECT a.run_date AS from_date, b.run_date AS to_date, a.y, a.x, a.prediction AS from_class,
        b.prediction AS to_class, 31.25 + (a.x + 0.5) / 4096 AS lon, -17.5 - (a.y + 0.5) / 4096 AS lat
   FROM ({_YEARLY}) a JOIN ({_YEARLY}) b
     ON a.y = b.y AND a.x = b.x AND b.run_date = CAST(a.run_date + INTERVAL 1 YEAR AS DATE)
   WHERE a.prediction IS NOT NULL AND b.prediction IS NOT NULL AND a.prediction <> b.prediction)"""

AREA_CHANGE_SUMMARY_SQL = f"""
SELECT area_id, from_date, to_date, from_class, to_class, count(*) AS pixels,
       sum((111.31949 / 4096) * (111.31949 / 4096) * cos(radians(lat))) AS area_km2
FROM {_inside_sql(_CHANGED_POINTS, "p.from_date, p.to_date, p.y, p.x, p.from_class, p.to_class, p.lat")}
GROUP BY area_id, from_date, to_date, from_class, to_class"""
"""Changed pixels and area per area of interest and consecutive yearly maps, stated in plain SQL."""


AREA_FIRST_YEAR_SQL = f"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scene_no, y, x ORDER BY ingested_at DESC, obs_id DESC) AS rn
                            FROM scene_pixels) WHERE rn = 1),
p AS (SELECT scene_no, y, x, acquired_on, pixel_qa, 31.25 + (x + 0.5) / 4096 AS lon, -17.5 - (y + 0.5) / 4096 AS lat FROM cur),
a AS (SELECT area_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS until FROM areas),
i AS (SELECT * FROM {_inside_sql("p", "p.scene_no, p.y, p.x, p.acquired_on, p.pixel_qa")} JOIN a USING (area_id)
      WHERE acquired_on >= until - INTERVAL 12 MONTH AND acquired_on < until)
SELECT a.area_id, count(i.scene_no) AS observations, count(*) FILTER (WHERE i.pixel_qa & 41 = 0) AS usable,
       count(DISTINCT i.scene_no) AS scenes, min(i.acquired_on) AS first_on, max(i.acquired_on) AS last_on
FROM a LEFT JOIN i USING (area_id) GROUP BY a.area_id"""
"""Observations of each area in the year before its registration, stated in plain SQL."""
