"""Exports and maps of single areas of interest at a chosen ground resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions import keys
from terrapix.functions.geometry import (
    DEFAULT_GRID, area_edges, pixels_near_areas, ring_bbox, ring_is_area, row_spans,
)
from terrapix.functions.pixels import as_date
from terrapix.operators import patches as P
from terrapix.operators.composite import median_composite
from terrapix.operators.inference import DenseNetworkLoader
from terrapix.plans.bucket import ASSET_PREFIX
from terrapix.plans.grid import EXPORT_PATCH, PIXEL_LIMIT
from terrapix.plans.maps import DEFAULT_RUN_DATE
from terrapix.plans.pipeline import publish_table, refuse_leftovers, stored_prediction, write_export
from terrapix.plans.records import (
    DEFAULT_FILE_CAP, check_shard_keys, predictions_of, read_prediction_files, with_ordinals, write_prediction_files,
)
from terrapix.session import checkpoint_root, scratch_folder
from terrapix.sources.recordfiles import read_record_files
from terrapix.sources.tables import BANDS, read_table

METRES_PER_DEGREE = 111319.49
DEFAULT_SCALE = 30.0
"""Ground resolution of a region export in metres."""


def exportable_areas(areas: DataFrame) -> DataFrame:
    """Areas with a usable ring: at least three distinct vertices and no missing coordinate."""
    missing = F.exists("ring", lambda p: p.isNull() | p["lon"].isNull() | p["lat"].isNull())
    return areas.where(ring_is_area(F.col("ring")) & ~missing).select("area_id", "ring")


def region_folder(area_id: F.Column) -> F.Column:
    """The name of an area's folder below an export root."""
    return F.concat(F.lit("area-"), area_id.cast("string"))


def region_grids(areas: DataFrame, scale: float, pw: int, ph: int, limit: int = PIXEL_LIMIT) -> DataFrame:
    """Each area's export grid: affine, columns, rows, patches and its sidecar text.

    Cells are ``scale`` metres a side and start at the ring's north-west corner.
    A grid of more than ``limit`` cells fails the job, naming the area.
    """
    west, east, south, north = ring_bbox(F.col("ring"))
    cell = F.lit(scale / METRES_PER_DEGREE)
    g = areas.select("area_id", west.alias("west"), north.alias("north"),
                     F.ceil((east - west) / cell).alias("columns"), F.ceil((north - south) / cell).alias("rows"))
    too_large = F.raise_error(F.concat(F.lit("the raster of area "), F.col("area_id").cast("string"),
                                       F.lit(" exceeds the pixel limit")))
    fits = F.col("columns").cast("decimal(38,0)") * F.col("rows") <= limit
    g = g.withColumn("columns", F.when(fits, F.col("columns")).otherwise(too_large.cast("long")))
    per_row = F.ceil(F.col("columns") / pw).cast("int")
    g = g.select(
        "area_id", F.lit("EPSG:4326").alias("crs"),
        F.array(cell, F.lit(0.0), F.col("west"), F.lit(0.0), -cell, F.col("north")).alias("affine"),
        F.lit(pw).alias("patch_width"), F.lit(ph).alias("patch_height"), per_row.alias("patches_per_row"),
        (per_row * F.ceil(F.col("rows") / ph)).cast("long").alias("total_patches")).where("total_patches > 0")
    return g.withColumn("sidecar_json", F.to_json(F.struct(
        "crs", "affine", "patch_width", "patch_height", "patches_per_row", "total_patches")))


def _cell_position(patch: str, i: str) -> tuple[F.Column, F.Column]:
    """Row and column in the export grid of element ``i`` of a patch."""
    row = F.floor(F.col(patch) / F.col("patches_per_row")) * F.col("patch_height") + F.floor(F.col(i) / F.col("patch_width"))
    col = F.pmod(F.col(patch), F.col("patches_per_row").cast("long")) * F.col("patch_width") + F.pmod(F.col(i), F.col("patch_width"))
    return row.cast("int"), col.cast("int")


def _cell_centre(row: str, col: str) -> tuple[F.Column, F.Column]:
    affine = F.col("affine")
    return affine[2] + (F.col(col) + 0.5) * affine[0], affine[5] - (F.col(row) + 0.5) * affine[0]


def export_regions(spark: SparkSession, root: str, out_root: str, run_date=DEFAULT_RUN_DATE, scale: float = DEFAULT_SCALE,
                   pw: int = EXPORT_PATCH[0], ph: int = EXPORT_PATCH[1], cap: int = DEFAULT_FILE_CAP,
                   limit: int = PIXEL_LIMIT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Export the composite of every usable area below ``out_root``; returns (patches, files, sidecars).

    Only pixels around the areas are composited.  A cell takes the composite
    value of the pixel that holds its centre; cells outside the ring stay 0.
    """
    r = as_date(run_date)
    checkpoint_root(spark)
    areas = exportable_areas(read_table(spark, root, "areas"))
    grids = region_grids(areas, scale, pw, ph, limit)
    per_file = max(1, cap // (4 * len(BANDS) * pw * ph))
    refuse_leftovers(spark, out_root.rstrip("/"), r,
                     grids.select(region_folder(F.col("area_id")).alias("tile_id"), "total_patches"), per_file)
    composite = median_composite(pixels_near_areas(read_table(spark, root, "scene_pixels"), areas), r).select("y", "x", *BANDS)
    patches = grids.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total_patches") - 1)).alias("patch_index"))
    spans = row_spans(area_edges(areas.select("area_id", F.array("ring").alias("rings")), ["area_id"]).join(
        grids.select("area_id", "affine", "patches_per_row"), "area_id"), ["area_id", "affine", "patches_per_row"],
        F.col("affine")[2], F.col("affine")[5], F.col("affine")[0])
    cells = spans.withColumn("column", F.explode(F.sequence("first", "last")))
    lon, lat = _cell_centre("row", "column")
    patch = F.floor(F.col("row") / ph) * F.col("patches_per_row") + F.floor(F.col("column") / pw)
    cells = cells.select("area_id", patch.alias("patch_index"), ((F.col("row") % ph) * pw + F.col("column") % pw).cast("int").alias("i"),
                         DEFAULT_GRID.y_of(lat).alias("y"), DEFAULT_GRID.x_of(lon).alias("x"))
    filled = cells.join(composite, ["y", "x"]).select("area_id", "patch_index", "i", *BANDS)
    markers = patches.select("area_id", "patch_index", F.lit(-1).alias("i"), *[F.lit(None).cast("double").alias(b) for b in BANDS])
    packed = P.export_patches(filled.unionByName(markers), ["area_id", "patch_index"], pw * ph)
    return write_export(packed, grids, out_root, r, per_file, "area_id", region_folder(F.col("area_id")))


def export_region_composite(spark: SparkSession, root: str, out_root: str | None = None, run_date=DEFAULT_RUN_DATE,
                            scale: float = DEFAULT_SCALE, pw: int = EXPORT_PATCH[0], ph: int = EXPORT_PATCH[1],
                            cap: int = DEFAULT_FILE_CAP) -> DataFrame:
    """Export each area's trailing-year composite at a chosen ground resolution; one row per area and patch."""
    patches, _, side = export_regions(spark, root, out_root or scratch_folder(spark, "regions"), run_date, scale, pw, ph, cap)
    return patches.join(side.select("area_id", "affine", "patches_per_row", "total_patches"), "area_id").select(
        "run_date", "area_id", "patch_index", "shard_key", "affine", "patches_per_row", "total_patches", *BANDS)


def stored_network(spark: SparkSession, root: str, version: int | None = None) -> DenseNetworkLoader:
    """A stored dense network (default: the highest version), its layers in the order they apply."""
    layers = read_table(spark, root, "network_layers")
    if version is None:
        version = layers.agg(F.max("version")).first()[0]
    rows = layers.where(F.col("version") == F.lit(version)).orderBy("layer_no").collect()  # a few rows per network
    return DenseNetworkLoader([(x.activation, [list(k) for k in x.kernel], list(x.bias)) for x in rows])


def region_land_cover_workflow(spark: SparkSession, root: str, out_root: str | None = None, run_date=DEFAULT_RUN_DATE,
                               scale: float = DEFAULT_SCALE, model=None, pw: int = EXPORT_PATCH[0],
                               ph: int = EXPORT_PATCH[1]) -> DataFrame:
    """Export every area, classify it with the user's model and publish one dated image per area.

    ``model`` is any loader (see ``operators.inference``), by default the
    highest stored network.  Each stage reads what the previous one wrote; an
    area whose record count differs from its sidecar stops the job by name.
    Running a date again replaces its images.
    """
    out_root = (out_root or scratch_folder(spark, "region-maps")).rstrip("/")
    r = as_date(run_date)
    model = model or stored_network(spark, root)
    _, _, side = export_regions(spark, root, out_root, r, scale, pw, ph)
    runs = side.withColumn("run_folder", F.concat_ws("/", region_folder(F.col("area_id")), F.lit(r.isoformat())))
    records = read_record_files(spark, out_root, "*.tfrecord.gz", under=f"/{r.isoformat()}/download/").checkpoint(eager=True)
    counts = records.groupBy(keys.run_folder("file").alias("run_folder")).agg(F.count(F.lit(1)).alias("_n"))
    short = runs.join(counts, "run_folder", "left").where(F.coalesce("_n", F.lit(0)) != F.col("total_patches")).select("area_id")
    named = [str(x.area_id) for x in short.collect()]
    if named:
        raise RuntimeError("record count differs from the sidecar for areas " + ", ".join(named))
    predictions, rejected = predictions_of(records, model, pw * ph, zero_is_missing=True)
    bad = rejected.orderBy("file").first()
    if bad:
        raise RuntimeError(f"{bad.file} holds a damaged record: {bad.reason}")
    stored = predictions.checkpoint(eager=True)
    check_shard_keys(stored)
    write_prediction_files(P.encode_predictions(stored), out_root).write.mode("overwrite").parquet(
        f"{out_root}/_tables/prediction-files-{r.isoformat()}")
    written = with_ordinals(read_prediction_files(spark, out_root, f"/{r.isoformat()}/predict/")).join(
        runs.select("run_folder", "area_id", "affine", "patch_width", "patch_height", "patches_per_row"), "run_folder")
    values = F.arrays_zip(*[F.col(a).alias(a) for a in P.PREDICTION_ARRAYS])
    row, col = _cell_position("ordinal", "i")
    px = written.select("area_id", "affine", "patch_width", "patch_height", "patches_per_row", "ordinal",
                        F.posexplode(values).alias("i", "v")).withColumn("grid_row", row).withColumn("grid_col", col)
    lon, lat = _cell_centre("grid_row", "grid_col")
    px = px.withColumn("lon", lon).withColumn("lat", lat)
    spans = row_spans(area_edges(exportable_areas(read_table(spark, root, "areas")).select(
        "area_id", F.array("ring").alias("rings")), ["area_id"]).join(side.select("area_id", "affine"), "area_id"), ["area_id"],
        F.col("affine")[2], F.col("affine")[5], F.col("affine")[0]).withColumnRenamed("area_id", "_area")
    inside = px.join(spans, (F.col("area_id") == F.col("_area")) & (F.col("grid_row") == F.col("row"))
                     & F.col("grid_col").between(F.col("first"), F.col("last")), "left_semi")
    rows = inside.select(
        F.concat(F.lit(ASSET_PREFIX), region_folder(F.col("area_id")), F.lit(f"_{r.isoformat()}")).alias("asset_id"),
        F.lit(r).alias("time_start"), "area_id", "grid_row", "grid_col", "lon", "lat", *stored_prediction())
    return publish_table(rows, f"{out_root}/published", "area_id").where(F.col("time_start") == F.lit(r))
