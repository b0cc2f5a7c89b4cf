"""The three stages of the service and the workflow that chains them.

1. Export: trailing-year composite -> padded patches -> gzipped record files
   capped in size, plus a sidecar describing the patch grid.
2. Predict: record files -> decoded patches -> per-pixel classes and
   probabilities -> one prediction file per input file, in input order.
3. Publish: complete runs' predictions -> georeferenced pixel rows in a table
   partitioned by date, replacing only the tile-dates written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions import keys
from terrapix.functions.model import LinearModel, load_model
from terrapix.functions.pixels import as_date
from terrapix.operators import grid as G
from terrapix.operators import patches as P
from terrapix.operators.classify import classify
from terrapix.operators.composite import median_composite, recurring_composite
from terrapix.plans import grid as GP
from terrapix.plans.bucket import ASSET_PREFIX
from terrapix.plans.maps import DEFAULT_RUN_DATE
from terrapix.plans.records import (
    DEFAULT_FILE_CAP, check_shard_keys, decode_once, read_prediction_files, materialize, predictions_of, records_with_run_length, run_completeness, with_ordinals,
    write_prediction_files,
)
from terrapix.session import checkpoint_root, scratch_folder
from terrapix.sources.recordfiles import read_record_files, write_named_files, write_record_files
from terrapix.sources.tables import BANDS, PROB_COLUMNS, read_table

SIDECAR_NAME = "mixer.json"
PUBLISHED_COLUMNS = ["asset_id", "time_start", "tile_id", "y", "x", "lon", "lat", "prediction", *PROB_COLUMNS]


# ---- export --------------------------------------------------------------------------------

def refuse_leftovers(spark: SparkSession, out_root: str, run_date, sidecars: DataFrame, per_file: int) -> None:
    """Stop before an export that would leave record files of an earlier one beside its own."""
    try:
        found = spark.read.format("binaryFile").option("pathGlobFilter", "image_*.tfrecord.gz").option(
            "recursiveFileLookup", "true").load(out_root).select("path")
    except AnalysisException:  # a new folder
        return
    run = f"/([^/]+)/{run_date.isoformat()}/download/image_([0-9]+)"
    old = found.where(F.col("path").rlike(run)).select(
        "path", F.regexp_extract("path", run, 1).alias("tile_id"), F.regexp_extract("path", run, 2).cast("long").alias("no"))
    left = old.join(sidecars, "tile_id", "left").where(
        F.col("total_patches").isNull() | (F.col("no") * per_file >= F.col("total_patches"))).orderBy("path").first()
    if left:
        raise ValueError(f"an earlier export left files that this one would not replace, such as {left['path']}; "
                         "export to a fresh folder")


def write_export(packed: DataFrame, sidecars: DataFrame, out_root: str, run_date, per_file: int, unit: str,
                 name: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write packed patches and their sidecars below <out_root>/<name>/<run date>/download.

    There is one run per value of the column ``unit``, in the folder ``name``.
    Returns (patches, files, sidecars); sidecars follow once all record files are complete.
    """
    out_root, day = out_root.rstrip("/"), run_date.isoformat()
    folder = F.concat_ws("/", F.lit(out_root), name, F.lit(day), F.lit("download"))
    shard = F.format_string("%05d", F.floor(F.col("patch_index") / per_file).cast("bigint"))
    stored = packed.select(
        F.lit(run_date).alias("run_date"), unit, "patch_index", shard.alias("shard_key"), *BANDS, "payload",
        F.concat(folder, F.lit("/image_"), shard, F.lit(".tfrecord.gz")).alias("path")).checkpoint(eager=True)
    files = materialize(write_record_files(stored.select("path", "patch_index", "payload"), ["patch_index"], compress=True),
                        f"{out_root}/_tables/export-files-{day}")
    side = materialize(sidecars.withColumn("path", F.concat_ws("/", folder, F.lit(SIDECAR_NAME))),
                       f"{out_root}/_tables/export-sidecars-{day}")
    write_named_files(side.select("path", F.col("sidecar_json").alias("content"))).collect()
    return stored.drop("path", "payload"), files, side


def export_run(spark: SparkSession, root: str, out_root: str, run_date=DEFAULT_RUN_DATE,
               pw: int = GP.EXPORT_PATCH[0], ph: int = GP.EXPORT_PATCH[1], cap: int = DEFAULT_FILE_CAP,
               limit: int = GP.PIXEL_LIMIT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Export every tile's composite for ``run_date`` below ``out_root``.

    Returns (patches, files, sidecars).  Files are
    <out_root>/<tile>/<run date>/download/image_NNNNN.tfrecord.gz with records
    in patch order; each run's sidecar is written next to them once its files
    are complete.  A raster beyond ``limit`` pixels stops the export.
    """
    r = as_date(run_date)
    checkpoint_root(spark)
    tiles = read_table(spark, root, "tiles")
    budget = GP.enforce_pixel_budget(GP.pixel_budgets(tiles.select("tile_id", F.lit(r).alias("run_date")), tiles, limit))
    budget.collect()  # one row per run date; raises before any file is written
    per_file = max(1, cap // (4 * len(BANDS) * pw * ph))
    refuse_leftovers(spark, out_root.rstrip("/"), r, GP.sidecars(tiles, r, pw, ph), per_file)
    composite = median_composite(read_table(spark, root, "scene_pixels"), r).select("y", "x", *BANDS)
    # observed pixels are placed in their tile by a join with the small tile table; empty cells are
    # the zeros the packing step starts from, so the full padded grid is never generated
    placed = G.place_in_tiles(composite, tiles)
    patch, idx = G.patch_position(pw, ph)
    filled = placed.select("tile_id", patch.alias("patch_index"), idx.alias("i"), *BANDS)
    markers = G.patch_keys(tiles, pw, ph).select("tile_id", "patch_index", F.lit(-1).alias("i"),
                                                  *[F.lit(None).cast("float").alias(b) for b in BANDS])
    packed = P.export_patches(filled.unionByName(markers), ["tile_id", "patch_index"], pw * ph)
    return write_export(packed, GP.sidecars(tiles, r, pw, ph), out_root, r, per_file, "tile_id", F.col("tile_id"))


def export_composite_shards(spark: SparkSession, root: str, out_root: str | None = None, run_date=DEFAULT_RUN_DATE,
                            pw: int = GP.EXPORT_PATCH[0], ph: int = GP.EXPORT_PATCH[1],
                            cap: int = DEFAULT_FILE_CAP) -> DataFrame:
    """Export each tile's trailing-year composite as padded patches in capped, gzipped record files."""
    out_root = out_root or scratch_folder(spark, "export")
    patches, _, _ = export_run(spark, root, out_root, run_date, pw, ph, cap)
    return patches


def patch_shard_write(spark: SparkSession, root: str, out_root: str | None = None, run_date=DEFAULT_RUN_DATE,
                      cap: int = DEFAULT_FILE_CAP) -> DataFrame:
    """Write 16 x 8 composite patches as gzipped record files; one row per file written."""
    out_root = out_root or scratch_folder(spark, "patch-files")
    patches, files, _ = export_run(spark, root, out_root, run_date, GP.TABLE_PATCH[0], GP.TABLE_PATCH[1], cap)
    spans = patches.withColumn("path", F.concat_ws("/", F.lit(out_root.rstrip("/")), "tile_id",
                                                   F.col("run_date").cast("string"), F.lit("download"),
                                                   F.concat(F.lit("image_"), "shard_key", F.lit(".tfrecord.gz"))))
    spans = spans.groupBy("tile_id", "path").agg(F.min("patch_index").alias("first_patch"),
                                                 F.max("patch_index").alias("last_patch"))
    return spans.join(files.select("path", "records"), "path").select(
        "tile_id", "path", "first_patch", "last_patch", "records")


# ---- publish -------------------------------------------------------------------------------

def complete_runs(records: DataFrame, runs: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Runs with a sidecar whose every ordinal below total_patches has a good record.

    Adds ``complete`` and ``reason`` (no_sidecar, incomplete or NULL).
    ``decoded`` may hold the records already decoded with their run's length.
    """
    if decoded is None:
        rec = records_with_run_length(records.select("file", "end_offset", "payload"), runs)
        decoded = P.decode_patches(rec, "n")
    ordered = with_ordinals(decoded.select("file", "end_offset", "status"))
    good = ordered.where(F.col("status") == "ok").select(F.col("run_folder").alias("folder"), "ordinal")
    r = runs.select("folder", "total_patches")
    covered = good.join(r, "folder").where(F.col("ordinal") < F.col("total_patches")) \
                  .groupBy("folder").agg(F.count_distinct("ordinal").alias("_good"))
    out = runs.join(covered, "folder", "left")
    has_sidecar = F.col("sidecar_path").isNotNull()
    complete = has_sidecar & (F.coalesce("_good", F.lit(0)) == F.col("total_patches"))
    reason = F.when(~has_sidecar, "no_sidecar").when(~complete, "incomplete")
    return out.withColumns({"complete": complete, "reason": reason, "good_patches": F.coalesce("_good", F.lit(0))}).drop("_good")


def run_publication_report(spark: SparkSession, root: str) -> DataFrame:
    """What publication does with each export run: published, superseded by which run, or skipped and why."""
    runs = complete_runs(read_table(spark, root, "patch_records"), read_table(spark, root, "export_runs"))
    winner = runs.where("complete").groupBy("tile_id", "run_date").agg(
        F.max(F.struct("exported_at", "run_id"))["run_id"].alias("_winner"))
    won = F.col("run_id") == F.col("_winner")
    return runs.join(winner, ["tile_id", "run_date"], "left").select(
        "run_id", "tile_id", "run_date", "folder", "total_patches", "good_patches",
        F.when(~F.col("complete"), F.col("reason")).when(won, "published").otherwise("superseded").alias("status"),
        F.when(F.col("complete") & ~won, F.col("_winner")).alias("superseded_by"))


def asset_name(tile_id, folder) -> F.Column:
    """image_predict_<tile>_<run folder name>: unique per published image."""
    return F.concat(F.lit(ASSET_PREFIX), tile_id, F.lit("_"), F.substring_index(folder, "/", -1))


def pixels_of_patches(patches: DataFrame, keep: list[str], arrays: list[str]) -> DataFrame:
    """One row per patch pixel inside its tile: ``keep``, y, x, lon, lat and ``v``, a struct of ``arrays``' values.

    ``patches`` carry their ordinal, the sidecar's grid description, and the position and size of their tile.
    """
    px = patches.select(*keep, "affine", "patch_width", "patches_per_row", "patch_height", "tile_row", "tile_col", "width",
                        "height", "ordinal", F.posexplode(F.arrays_zip(*[F.col(a).alias(a) for a in arrays])).alias("_i", "v"))
    row = (F.floor(F.col("ordinal") / F.col("patches_per_row")) * F.col("patch_height")
           + F.floor(F.col("_i") / F.col("patch_width"))).cast("int")
    col = (F.pmod(F.col("ordinal"), F.col("patches_per_row").cast("bigint")) * F.col("patch_width")
           + F.pmod(F.col("_i"), F.col("patch_width"))).cast("int")
    px = px.withColumn("_r", row).withColumn("_c", col).where((F.col("_r") < F.col("height")) & (F.col("_c") < F.col("width")))
    return px.select(
        *keep, (F.col("tile_row") * F.col("height") + F.col("_r")).alias("y"),
        (F.col("tile_col") * F.col("width") + F.col("_c")).alias("x"),
        (F.col("affine")[2] + (F.col("_c") + 0.5) * F.col("affine")[0]).alias("lon"),
        (F.col("affine")[5] + (F.col("_r") + 0.5) * F.col("affine")[4]).alias("lat"), "v")


def stored_prediction(v: str = "v") -> list[Column]:
    """The class and probabilities of a prediction struct, with -1 and NaN as NULL."""
    probs = [F.when(~F.isnan(f"{v}.{a}"), F.col(f"{v}.{a}")).alias(a) for a in P.PREDICTION_ARRAYS[1:]]
    return [F.when(F.col(f"{v}.prediction") >= 0, F.col(f"{v}.prediction")).alias("prediction"), *probs]


def chosen_runs(runs: DataFrame) -> DataFrame:
    """The latest complete export of each tile-date (ties: the larger run_id): tile_id, run_date and folder."""
    order = ["run_id"] if "run_id" in runs.columns else []
    return runs.where("complete").groupBy("tile_id", "run_date").agg(
        F.max(F.struct("exported_at", *order, "folder")).alias("_w")).select("tile_id", "run_date", F.col("_w.folder").alias("folder"))


def publishable_pixels(predictions: DataFrame, runs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Georeferenced pixel rows of the chosen run per (tile_id, run_date).

    ``predictions`` carry file, end_offset and the four arrays; ``runs`` carry
    the sidecar fields and ``complete``.  The latest complete export of each
    tile-date wins.
    """
    r = runs.join(chosen_runs(runs), ["tile_id", "run_date", "folder"]).select(
        "folder", "tile_id", "run_date", "affine", "patch_width", "patch_height", "patches_per_row", "total_patches")
    t = tiles.select("tile_id", "tile_row", "tile_col", "width", "height")
    pred = with_ordinals(predictions).withColumnRenamed("run_folder", "folder")
    # the run table has one row per published image, a bounded size; AQE broadcasts it when small
    j = pred.join(r, "folder").where(F.col("ordinal") < F.col("total_patches")).join(t, "tile_id")
    px = pixels_of_patches(j, ["folder", "tile_id", "run_date"], P.PREDICTION_ARRAYS)
    return px.select(asset_name(F.col("tile_id"), F.col("folder")).alias("asset_id"), F.col("run_date").alias("time_start"),
                     "tile_id", "y", "x", "lon", "lat", *stored_prediction())


def publish_table(rows: DataFrame, table: str, unit: str = "tile_id") -> DataFrame:
    """Write published rows partitioned by time_start and ``unit``, replacing only partitions written.

    The rows of a partition meet before they are written, so that an image has few files, however many tasks there are.
    """
    (rows.hint("rebalance", "time_start", unit).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("time_start", unit).parquet(table))
    return rows.sparkSession.read.schema(rows.schema).parquet(table).select(*rows.columns)


def publish(spark: SparkSession, records: DataFrame, runs: DataFrame, tiles: DataFrame, model: LinearModel,
            table: str, report: str) -> DataFrame:
    """Score, check and publish every complete run; skipped runs are written to ``report`` by name."""
    of_runs = records.join(runs.select(F.col("folder").alias("_f")), keys.run_folder("file") == F.col("_f"), "left_semi")
    rec = records_with_run_length(of_runs.select("file", "end_offset", "payload"), runs)
    decoded = decode_once(rec, "n")
    status = materialize(complete_runs(rec, runs, decoded), f"{report}/runs")
    wanted = chosen_runs(status).select(F.col("folder").alias("_f"))
    preds, _ = predictions_of(None, model, "n", decoded.join(wanted, keys.run_folder("file") == F.col("_f"), "left_semi"))
    rows = publishable_pixels(preds, status, tiles)
    return publish_table(rows, table)


def republish_tile_dates(spark: SparkSession, root: str, tile_dates: DataFrame, table: str, version: int | None = None) -> None:
    """Compute the maps of ``tile_dates`` (run_date, tile_id) again and replace just those partitions of ``table``.

    Composites are taken from all deliveries at hand, and every pixel of a
    tile gets its row, as in a first publication.
    """
    dates = [d["run_date"] for d in tile_dates.select("run_date").distinct().collect()]
    if not dates:
        return
    tiles = read_table(spark, root, "tiles").join(tile_dates.select("tile_id").distinct(), "tile_id", "left_semi")
    pixels = G.place_in_tiles(read_table(spark, root, "scene_pixels").drop("tile_id"), tiles)
    classified = classify(recurring_composite(pixels, dates), load_model(spark, root, version), ["run_date", "y", "x"], float32=True)
    cell, name = F.col("cell_deg"), F.concat_ws("/", "tile_id", F.col("run_date").cast("string"))
    grid = G.tile_pixels(tiles).join(tile_dates.select("run_date", "tile_id"), "tile_id").join(
        tiles.select("tile_id", "origin_lon", "origin_lat", "cell_deg"), "tile_id")
    rows = grid.join(classified, ["run_date", "y", "x"], "left").select(
        asset_name(F.col("tile_id"), name).alias("asset_id"), F.col("run_date").alias("time_start"), "tile_id", "y", "x",
        (F.col("origin_lon") + (F.col("c") + 0.5) * cell).alias("lon"), (F.col("origin_lat") - (F.col("r") + 0.5) * cell).alias("lat"),
        "prediction", *[F.col(p).cast("float").alias(p) for p in PROB_COLUMNS])
    publish_table(rows, table)


def skipped_runs(report: str, spark: SparkSession) -> DataFrame:
    """Runs a publication skipped, with the reason."""
    return spark.read.parquet(f"{report}/runs").where(~F.col("complete")).select("folder", "reason")


def publish_predictions(spark: SparkSession, root: str, out_root: str | None = None,
                        version: int | None = None, model_loader=None) -> DataFrame:
    """Publish every complete export run's predictions as dated, georeferenced pixel rows.

    ``model_loader`` replaces the stored model version by any other model (see ``operators.inference``).
    """
    out_root = out_root or scratch_folder(spark, "publish")
    return publish(spark, read_table(spark, root, "patch_records"), read_table(spark, root, "export_runs"),
                   read_table(spark, root, "tiles"), model_loader or load_model(spark, root, version),
                   f"{out_root}/published", f"{out_root}/_reports")


def publish_raster(spark: SparkSession, root: str, out_root: str | None = None, version: int | None = None,
                   republish=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish all run dates, then republish one date: the table must hold each image once."""
    out_root = out_root or scratch_folder(spark, "raster")
    records, runs = read_table(spark, root, "patch_records"), read_table(spark, root, "export_runs")
    tiles, model = read_table(spark, root, "tiles"), load_model(spark, root, version)
    table = f"{out_root}/published"
    publish(spark, records, runs, tiles, model, table, f"{out_root}/_reports/all")
    again = runs.where(F.col("run_date") == F.lit(as_date(republish)))
    return publish(spark, records, again, tiles, model, table, f"{out_root}/_reports/again")


def export_patch_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Complete runs' input patches turned back into georeferenced pixel rows of band values."""
    records, runs = read_table(spark, root, "patch_records"), read_table(spark, root, "export_runs")
    done = run_completeness(records, runs).where("complete").select("run_id")
    r = runs.join(done, "run_id").select("run_id", "run_date", "folder", "tile_id", "affine", "patch_width",
                                         "patch_height", "patches_per_row", "total_patches")
    rec = records_with_run_length(records, runs)
    good = P.good_patches(P.decode_patches(rec, "n"))
    ordered = with_ordinals(good).withColumnRenamed("run_folder", "folder").join(r, "folder")
    t = read_table(spark, root, "tiles").select("tile_id", "tile_row", "tile_col", "width", "height")
    px = pixels_of_patches(ordered.join(t, "tile_id"), ["run_id", "run_date"], BANDS)
    zero = F.lit(True)
    for b in BANDS:
        zero = zero & (F.col(f"v.{b}") == 0)
    return px.select("run_id", "run_date", "y", "x", "lon", "lat", *[F.when(~zero, F.col(f"v.{b}")).alias(b) for b in BANDS])


# ---- workflow ------------------------------------------------------------------------------

def land_cover_workflow(spark: SparkSession, root: str, out_root: str | None = None, run_date=DEFAULT_RUN_DATE,
                        pw: int = GP.EXPORT_PATCH[0], ph: int = GP.EXPORT_PATCH[1], version: int | None = None,
                        model_loader=None) -> DataFrame:
    """Export, predict and publish one run date end to end on the same folders.

    The model is the stored version ``version`` (default the highest) unless
    ``model_loader`` supplies any other (see ``operators.inference``).

    Each stage reads what the previous one wrote; a run whose record count
    does not match its sidecar is not published, and a failing stage stops
    the later ones with an error naming the run.
    """
    out_root = (out_root or scratch_folder(spark, "workflow")).rstrip("/")
    r = as_date(run_date)
    model = model_loader or load_model(spark, root, version)
    _, _, side = export_run(spark, root, out_root, r, pw, ph)
    runs = side.select(
        F.concat_ws("/", "tile_id", F.lit(r.isoformat())).alias("folder"), "tile_id", "run_date",
        F.concat_ws("/", "tile_id", F.lit(r.isoformat()), F.lit("download"), F.lit(SIDECAR_NAME)).alias("sidecar_path"),
        "affine", "patch_width", "patch_height", "patches_per_row", "total_patches",
        F.current_timestamp().alias("exported_at"))
    records = read_record_files(spark, out_root, "*.tfrecord.gz", under=f"/{r.isoformat()}/download/")
    records = records.checkpoint(eager=True)
    counts = records.withColumn("folder", keys.run_folder("file")).groupBy("folder").agg(F.count(F.lit(1)).alias("_n"))
    short = runs.join(counts, "folder", "left").where(F.coalesce("_n", F.lit(0)) != F.col("total_patches")) \
                .select("folder").collect()
    if short:
        raise RuntimeError("record count differs from the sidecar for runs: " + ", ".join(x["folder"] for x in short))
    rec = records_with_run_length(records, runs.withColumn("run_id", F.lit(None).cast("bigint")))
    preds, _ = predictions_of(rec, model, "n", zero_is_missing=True)
    stored = preds.checkpoint(eager=True)
    check_shard_keys(stored)
    write_prediction_files(P.encode_predictions(stored), out_root).write.mode("overwrite").parquet(
        f"{out_root}/_tables/prediction-files-{r.isoformat()}")
    # publication reads what the prediction stage wrote, as a separate service would
    written = read_prediction_files(spark, out_root, f"/{r.isoformat()}/predict/").withColumn("shard_key", keys.shard_key("file"))
    status = runs.withColumn("complete", F.lit(True))
    rows = publishable_pixels(written, status, read_table(spark, root, "tiles"))
    published = publish_table(rows, f"{out_root}/published")
    return published.where(F.col("time_start") == F.lit(r)).drop("asset_id")
