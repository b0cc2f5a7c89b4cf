"""Grid jobs: densified composites, patches, sidecars, pixel budgets and georeferencing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions.pixels import as_date
from terrapix.operators import composite as comp
from terrapix.operators import grid as G
from terrapix.operators.deliveries import current_deliveries
from terrapix.plans.maps import DEFAULT_RUN_DATE, MEDIAN_COMPOSITE_SQL as _COMP, land_cover_map
from terrapix.sources.tables import BANDS, PROB_COLUMNS, read_table

PIXEL_LIMIT = 1_000_000_000_000
"""Largest raster, in pixels, an export may cover."""
EXPORT_PATCH = (256, 256)
"""Patch width and height of full-size exports."""
TABLE_PATCH = (16, 8)
"""Patch width and height of the delivered test exports."""


def densified_composite(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    composite = comp.median_composite(read_table(spark, root, "scene_pixels"), run_date)
    return G.densify(composite, read_table(spark, root, "tiles"))


def grid_densify(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Every pixel of every tile with the run date's composite (NULL where none)."""
    return densified_composite(spark, root, run_date)


def composite_patches(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, pw: int = TABLE_PATCH[0],
                      ph: int = TABLE_PATCH[1], edge: str = "pad", export: bool = False) -> DataFrame:
    """tile_id, patch_index and one array per band of pw x ph elements.

    Arrays hold doubles with NULL where a cell is empty, or with ``export``
    the float32 values written to export files, 0 where a cell is empty.
    """
    composite = comp.median_composite(read_table(spark, root, "scene_pixels"), run_date).select("y", "x", *BANDS)
    cells = G.patch_cells(read_table(spark, root, "tiles"), pw, ph, edge)
    joined = cells.join(composite, ["y", "x"], "left")
    if export:
        values = [(b, F.coalesce(F.col(b).cast("float"), F.lit(0.0).cast("float"))) for b in BANDS]
    else:
        values = [(b, F.col(b)) for b in BANDS]
    return G.pack(joined, values, ["tile_id", "patch_index"])


def patch_tile(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, pw: int = TABLE_PATCH[0],
               ph: int = TABLE_PATCH[1], edge: str = "pad") -> DataFrame:
    """Each tile's composite packed into fixed-size patches, one array per band."""
    return composite_patches(spark, root, run_date, pw, ph, edge)


def sidecars(tiles: DataFrame, run_date, pw: int, ph: int) -> DataFrame:
    """The export's grid description per tile: crs, affine, patch size, patches per row and total."""
    ppr = F.floor((F.col("width") + pw - 1) / pw).cast("int")
    prows = F.floor((F.col("height") + ph - 1) / ph).cast("int")
    affine = F.array(F.col("cell_deg"), F.lit(0.0), F.col("origin_lon"), F.lit(0.0), -F.col("cell_deg"), F.col("origin_lat"))
    s = tiles.select("tile_id", F.lit(as_date(run_date)).alias("run_date"), "crs", affine.alias("affine"),
                     F.lit(pw).alias("patch_width"), F.lit(ph).alias("patch_height"), ppr.alias("patches_per_row"),
                     (ppr.cast("bigint") * prows).alias("total_patches"))
    body = F.to_json(F.struct("crs", "affine", "patch_width", "patch_height", "patches_per_row", "total_patches"))
    return s.withColumn("sidecar_json", body)


def grid_sidecar(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, pw: int = EXPORT_PATCH[0],
                 ph: int = EXPORT_PATCH[1]) -> DataFrame:
    """The sidecar of every tile's export for the run date."""
    return sidecars(read_table(spark, root, "tiles"), run_date, pw, ph)


def pixel_budgets(runs: DataFrame, tiles: DataFrame, limit: int = PIXEL_LIMIT) -> DataFrame:
    """Per export run date: distinct tiles, their pixels and whether the total is within the limit.

    Tile ids missing from ``tiles`` fail the job, naming them.
    """
    pairs = runs.select("run_date", "tile_id").distinct()
    t = tiles.select("tile_id", (F.col("width").cast("bigint") * F.col("height")).alias("_px"))
    j = pairs.join(t, "tile_id", "left")
    agg = j.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("tiles"), F.sum("_px").alias("_sum"),
        F.sort_array(F.collect_set(F.when(F.col("_px").isNull(), F.col("tile_id")))).alias("_missing"))
    missing = F.raise_error(F.concat(F.lit("export run date "), F.col("run_date").cast("string"),
                                     F.lit(" names unknown tiles: "), F.array_join("_missing", ", ")))
    pixels = F.when(F.size("_missing") > 0, missing.cast("bigint")).otherwise(F.col("_sum"))
    return agg.select("run_date", "tiles", pixels.alias("pixels"), (pixels <= F.lit(limit)).alias("within_limit"))


def enforce_pixel_budget(budgets: DataFrame) -> DataFrame:
    """Fail, naming the run date, when any budget is exceeded; otherwise pass the rows through."""
    over = F.raise_error(F.concat(F.lit("raster for run date "), F.col("run_date").cast("string"),
                                  F.lit(" exceeds the pixel limit: "), F.col("pixels").cast("string")))
    return budgets.withColumn("within_limit", F.when(~F.col("within_limit"), over.cast("boolean")).otherwise(F.lit(True)))


def pixel_budget(spark: SparkSession, root: str, limit: int = PIXEL_LIMIT) -> DataFrame:
    """Per export run date: tiles and pixels of the raster; fails when one exceeds the pixel limit."""
    return enforce_pixel_budget(
        pixel_budgets(read_table(spark, root, "export_runs"), read_table(spark, root, "tiles"), limit))


def georeference(runs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Every (run, patch ordinal, pixel index) mapped to local row/column, lon, lat and global y, x."""
    t = tiles.select("tile_id", "tile_row", "tile_col", "width", "height")
    r = runs.select("run_id", "tile_id", "affine", "patch_width", "patch_height", "patches_per_row", "total_patches") \
            .join(t, "tile_id", "left")
    k = r.where("total_patches > 0").select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("total_patches") - 1)).alias("patch_ordinal"))
    k = k.repartition("run_id", "patch_ordinal")
    px = k.select("*", F.explode(F.sequence(F.lit(0), F.col("patch_width") * F.col("patch_height") - 1)).alias("pixel_index"))
    row = (F.floor(F.col("patch_ordinal") / F.col("patches_per_row")) * F.col("patch_height")
           + F.floor(F.col("pixel_index") / F.col("patch_width"))).cast("int")
    col = (F.pmod(F.col("patch_ordinal"), F.col("patches_per_row").cast("bigint")) * F.col("patch_width")
           + F.pmod(F.col("pixel_index"), F.col("patch_width"))).cast("int")
    px = px.withColumn("_r", row).withColumn("_c", col)
    lon = F.col("affine")[2] + (F.col("_c") + 0.5) * F.col("affine")[0]
    lat = F.col("affine")[5] + (F.col("_r") + 0.5) * F.col("affine")[4]
    inside = F.coalesce((F.col("_r") < F.col("height")) & (F.col("_c") < F.col("width")), F.lit(False))
    return px.select("run_id", "patch_ordinal", "pixel_index", "_r", "_c", lon.alias("lon"), lat.alias("lat"),
                     inside.alias("inside"),
                     F.when(inside, F.col("tile_row") * F.col("height") + F.col("_r")).alias("y"),
                     F.when(inside, F.col("tile_col") * F.col("width") + F.col("_c")).alias("x"))


def patch_georeference(spark: SparkSession, root: str) -> DataFrame:
    """Every patch ordinal and pixel index of each export run mapped back to space."""
    return georeference(read_table(spark, root, "export_runs"), read_table(spark, root, "tiles")).drop("_r", "_c")


def prediction_repack(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, version: int | None = None,
                      pw: int = TABLE_PATCH[0], ph: int = TABLE_PATCH[1]) -> DataFrame:
    """Per-pixel map results gathered into a class array and three float32 probability arrays per patch."""
    m = land_cover_map(spark, root, run_date, version)
    cells = G.patch_cells(read_table(spark, root, "tiles"), pw, ph, "pad").join(m, ["y", "x"], "left")
    has = F.col("prediction").isNotNull()
    nan = F.lit(float("nan")).cast("float")
    values = [("prediction", F.when(has, F.col("prediction")).otherwise(F.lit(-1).cast("bigint")))]
    values += [(p, F.when(has, F.col(p).cast("float")).otherwise(nan)) for p in PROB_COLUMNS]
    return G.pack(cells, values, ["tile_id", "patch_index"])


def grid_resample(spark: SparkSession, root: str, factor: int = 3) -> DataFrame:
    """Each scene resampled onto a grid ``factor`` times coarser by nearest neighbour to cell centres."""
    if factor < 1 or factor % 2 == 0:
        raise ValueError("factor must be a positive odd number")
    px = read_table(spark, root, "scene_pixels").select("obs_id", "scene_no", "y", "x", "ingested_at", "pixel_qa", *BANDS)
    cur = current_deliveries(px, by_pixel=False)
    ty, tx = F.floor(F.col("y") / factor).cast("int"), F.floor(F.col("x") / factor).cast("int")
    half = (factor - 1) // 2
    dy, dx = F.col("y") - (ty * factor + half), F.col("x") - (tx * factor + half)
    best = F.min(F.struct((dy * dy + dx * dx).alias("d2"), F.col("y").alias("src_y"), F.col("x").alias("src_x"),
                          *[F.col(b) for b in BANDS], F.col("pixel_qa")))
    return (cur.groupBy("scene_no", ty.alias("ty"), tx.alias("tx")).agg(best.alias("_b"))
            .select("scene_no", "ty", "tx", "_b.src_y", "_b.src_x", *[f"_b.{b}" for b in BANDS], "_b.pixel_qa"))


# Plain-SQL statements with the default parameters.

_TILE_PIXELS = """(SELECT tile_id, CAST(tile_row * height + r AS INT) AS y, CAST(tile_col * width + c AS INT) AS x
   FROM (SELECT *, unnest(range(0, height)) AS r FROM tiles) t, LATERAL (SELECT unnest(range(0, t.width)) AS c))"""

GRID_DENSIFY_SQL = f"""
WITH comp AS ({_COMP})
SELECT px.tile_id, px.y, px.x, comp.clear_count IS NOT NULL AS observed,
       comp.B2, comp.B3, comp.B4, comp.B5, comp.B6, comp.B7
FROM {_TILE_PIXELS} px LEFT JOIN comp ON comp.y = px.y AND comp.x = px.x"""
"""Every tile pixel with the 2024-01-01 composite, stated in plain SQL."""

PATCH_GEOREFERENCE_SQL = """
WITH r AS (SELECT e.run_id, e.affine, e.patch_width, e.patch_height, e.patches_per_row, e.total_patches,
                  t.tile_row, t.tile_col, t.width, t.height
           FROM export_runs e LEFT JOIN tiles t USING (tile_id)),
k AS (SELECT *, unnest(range(0, total_patches)) AS patch_ordinal FROM r),
p AS (SELECT *, unnest(range(0, patch_width * patch_height)) AS pixel_index FROM k),
q AS (SELECT *, (patch_ordinal // patches_per_row) * patch_height + pixel_index // patch_width AS rr,
                (patch_ordinal % patches_per_row) * patch_width + pixel_index % patch_width AS cc FROM p)
SELECT run_id, patch_ordinal, CAST(pixel_index AS INT) AS pixel_index,
       affine[3] + (cc + 0.5) * affine[1] AS lon, affine[6] + (rr + 0.5) * affine[5] AS lat,
       coalesce(rr < height AND cc < width, false) AS inside,
       CASE WHEN rr < height AND cc < width THEN CAST(tile_row * height + rr AS INT) END AS y,
       CASE WHEN rr < height AND cc < width THEN CAST(tile_col * width + cc AS INT) END AS x
FROM q"""
"""Every patch ordinal and pixel index of every export run mapped to space, stated in plain SQL."""

PIXEL_BUDGET_SQL = """
SELECT e.run_date, count(*) AS tiles, sum(CAST(t.width AS BIGINT) * t.height) AS pixels,
       sum(CAST(t.width AS BIGINT) * t.height) <= 1000000000000 AS within_limit
FROM (SELECT DISTINCT run_date, tile_id FROM export_runs) e JOIN tiles t USING (tile_id)
GROUP BY e.run_date"""
"""Pixels per export run date against the limit, stated in plain SQL."""

GRID_RESAMPLE_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scene_no, y, x
                              ORDER BY ingested_at DESC, obs_id DESC) AS rn FROM scene_pixels) WHERE rn = 1),
c AS (SELECT scene_no, CAST(y // 3 AS INT) AS ty, CAST(x // 3 AS INT) AS tx, y, x, B2, B3, B4, B5, B6, B7, pixel_qa,
             (y - (y // 3 * 3 + 1)) * (y - (y // 3 * 3 + 1)) + (x - (x // 3 * 3 + 1)) * (x - (x // 3 * 3 + 1)) AS d2
      FROM cur)
SELECT scene_no, ty, tx, y AS src_y, x AS src_x, B2, B3, B4, B5, B6, B7, pixel_qa
FROM (SELECT *, row_number() OVER (PARTITION BY scene_no, ty, tx ORDER BY d2, y, x) AS rn FROM c) WHERE rn = 1"""
"""Nearest-neighbour resampling by a factor of 3, stated in plain SQL."""
