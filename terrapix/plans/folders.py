"""Publication of run folders from the files that earlier stages left in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions import keys
from terrapix.operators import patches as P
from terrapix.plans.bucket import with_run_names
from terrapix.plans.pipeline import pixels_of_patches, publish_table, stored_prediction
from terrapix.plans.records import materialize, with_ordinals
from terrapix.session import checkpoint_root, scratch_folder
from terrapix.sources.tables import read_table

SIDECAR_FIELDS = ("affine array<double>, patch_width int, patch_height int, patches_per_row int, total_patches bigint, "
                  "_corrupt_record string")


def folder_sidecars(files: DataFrame) -> DataFrame:
    """The sidecar of each run folder: the first JSON document under download/ in byte order, parsed.

    ``side`` is NULL when the document is no JSON object with the grid's fields.
    """
    path = F.col("object_path")
    documents = files.where((F.instr(path, "/download/") > 0) & path.endswith(".json"))
    first = documents.groupBy(keys.run_folder(path).alias("run_folder")).agg(
        F.min_by("content", path.cast("binary")).alias("content"))
    side = F.from_json("content", SIDECAR_FIELDS, {"columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = first.select("run_folder", side.alias("side"))
    whole = F.col("side._corrupt_record").isNull() & (F.size("side.affine") == 6)
    for field in ("patch_width", "patch_height", "patches_per_row", "total_patches"):
        whole = whole & F.col(f"side.{field}").isNotNull()
    return parsed.select("run_folder", F.when(whole, F.col("side").dropFields("_corrupt_record")).alias("side"))


def folder_status(predictions: DataFrame, sidecars: DataFrame, tiles: DataFrame) -> DataFrame:
    """Every run folder with its names, sidecar, tile and ``reason``, which is NULL for a complete folder."""
    joined = predictions.withColumn("run_folder", keys.run_folder("file")).join(sidecars, "run_folder", "left")
    pixels = F.col("side.patch_width") * F.col("side.patch_height")
    good = F.lit(True)
    for a in P.PREDICTION_ARRAYS:
        good = good & (F.coalesce(F.size(a), F.lit(-1)) == pixels)
    counts = joined.groupBy("run_folder").agg(F.count(F.lit(1)).alias("_records"), F.count_if(good).alias("_good"))
    found = sidecars.withColumn("_sidecar", F.lit(True)).join(counts, "run_folder", "full_outer")
    named = with_run_names(found.withColumnRenamed("run_folder", "object_path")).drop("run_folder", "stage", "bucket")
    t = tiles.select("tile_id", "tile_row", "tile_col", "width", "height")
    whole = (F.col("_records") == F.col("side.total_patches")) & (F.col("_good") == F.col("_records")) & F.col("width").isNotNull()
    reason = (F.when(F.col("_sidecar").isNull(), "no sidecar").when(F.col("side").isNull(), "unreadable sidecar")
              .when(~F.coalesce(whole, F.lit(False)), "incomplete"))
    return named.withColumnRenamed("object_path", "run_folder").join(t, "tile_id", "left").withColumn("reason", reason).drop(
        "_sidecar", "_records", "_good")


def publish_folders(records: DataFrame, sidecar_files: DataFrame, tiles: DataFrame, table: str, report: str) -> DataFrame:
    """Publish every complete run folder as its own image, from its stored predictions.

    ``report`` gets one row per skipped folder with its reason.  Publishing a
    folder again replaces its image only.
    """
    checkpoint_root(records.sparkSession)
    decoded = P.decode_predictions(records, strict=False).checkpoint(eager=True)
    status = folder_status(decoded, folder_sidecars(sidecar_files), tiles).checkpoint(eager=True)
    materialize(status.where("reason IS NOT NULL").select("run_folder", "reason"), report)
    complete = status.where("reason IS NULL").select(
        "run_folder", "asset_id", F.col("run_date").alias("time_start"), "tile_id", "tile_row", "tile_col", "width", "height", "side.*")
    name = F.substring_index("file", "/", -1)
    number = keys.shard_number(F.substring_index(name, ".", 1))
    wanted = decoded.join(complete.select(F.col("run_folder").alias("_f")), keys.run_folder("file") == F.col("_f"), "left_semi")
    placed = with_ordinals(wanted, number).join(complete, "run_folder")
    px = pixels_of_patches(placed, ["asset_id", "time_start", "tile_id"], P.PREDICTION_ARRAYS)
    rows = px.select("asset_id", "time_start", "tile_id", "y", "x", "lon", "lat", *stored_prediction())
    return publish_table(rows, table, "asset_id")


def publish_run_folder(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish existing run folders from their prediction files and sidecar documents, without scoring."""
    out_root = out_root or scratch_folder(spark, "publish-folders")
    return publish_folders(read_table(spark, root, "prediction_records"), read_table(spark, root, "sidecar_files"),
                           read_table(spark, root, "tiles"), f"{out_root}/published", f"{out_root}/_reports/skipped")
