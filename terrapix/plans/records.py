"""Jobs over exported patch records: keys, order, validation, decoding and prediction files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapix.functions import keys
from terrapix.functions.model import LinearModel, load_model
from terrapix.operators import patches as P
from terrapix.operators.inference import LinearModelLoader, score_patches_with_loader
from terrapix.session import checkpoint_root, scratch_folder
from terrapix.sources.recordfiles import read_record_files, write_record_files
from terrapix.sources.tables import BANDS, read_table

DEFAULT_PATCH_LENGTH = 128
"""Values per band in the 16 x 8 patches of the delivered exports."""
DEFAULT_FILE_CAP = 100_000_000
"""Uncompressed bytes per export file."""


def _records(spark, root):
    return read_table(spark, root, "patch_records")


def shard_key(spark: SparkSession, root: str) -> DataFrame:
    """The shard key of every distinct export file."""
    return _records(spark, root).select("file").distinct().select("file", keys.shard_key("file").alias("shard_key"))


def record_key(spark: SparkSession, root: str) -> DataFrame:
    """The 'shard,offset' text key of every record and its parsed form."""
    rec = _records(spark, root).select("file", "end_offset").withColumn(
        "record_key", keys.record_key(keys.shard_key("file"), "end_offset"))
    shard, offset = keys.parse_record_key("record_key")
    return rec.select("file", "end_offset", "record_key", shard.alias("parsed_shard"), offset.alias("parsed_offset"))


def with_ordinals(records: DataFrame, number: Column | None = None) -> DataFrame:
    """Add run_folder, shard_key and ordinal: the record's position within its export run.

    Records are ordered by ``number`` (by default the shard key's digits), then
    end_offset; files without a number come first.  Positions are the
    count of records in earlier shards of the run (a running sum over one row
    per shard) plus the rank within the shard, so no task ever has to hold a
    whole run, however large.
    """
    rec = records.withColumn("run_folder", keys.run_folder("file")).withColumn("shard_key", keys.shard_key("file")) \
                 .withColumn("_shard_no", F.coalesce(keys.shard_number("shard_key") if number is None else number, F.lit(-1)))
    per_shard = rec.groupBy("run_folder", "_shard_no").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("run_folder").orderBy(F.col("_shard_no").asc_nulls_first()) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    per_shard = per_shard.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy("run_folder", "_shard_no").orderBy("end_offset", "file")
    ranked = rec.withColumn("_rank", F.row_number().over(within) - 1)
    return (ranked.join(per_shard.select("run_folder", "_shard_no", "_base"), ["run_folder", "_shard_no"])
            .withColumn("ordinal", (F.col("_base") + F.col("_rank")).cast("bigint"))
            .drop("_shard_no", "_base", "_rank"))


def patch_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Each record's position within its whole export run (good and bad records alike)."""
    return with_ordinals(_records(spark, root).select("file", "end_offset")).select(
        "file", "end_offset", "run_folder", "shard_key", "ordinal")


def shard_groups(records: DataFrame) -> DataFrame:
    """(run_folder, shard_key) groups with their record count and sorted end offsets.

    Two distinct files of one run folder with the same key fail the job, naming both.
    """
    rec = records.withColumn("run_folder", keys.run_folder("file")).withColumn("shard_key", keys.shard_key("file"))
    g = rec.groupBy("run_folder", "shard_key").agg(
        F.count(F.lit(1)).alias("records"), F.sort_array(F.collect_list("end_offset")).alias("end_offsets"),
        F.sort_array(F.collect_set("file")).alias("_files"))
    clash = F.raise_error(F.concat(F.lit("files share a shard key in one run folder: "),
                                   F.array_join("_files", ", ")))
    return g.select("run_folder", "shard_key",
                    F.when(F.size("_files") > 1, clash.cast("bigint")).otherwise(F.col("records")).alias("records"),
                    "end_offsets")


def shard_regroup(spark: SparkSession, root: str) -> DataFrame:
    """Records grouped by run folder and shard key, offsets in numeric order."""
    return shard_groups(_records(spark, root).select("file", "end_offset"))


def shard_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Shard keys used by files of more than one run folder."""
    files = _records(spark, root).select("file").distinct().select(
        "file", keys.run_folder("file").alias("run_folder"), keys.shard_key("file").alias("shard_key"))
    return (files.groupBy("shard_key").agg(F.count_distinct("run_folder").alias("folders"),
                                           F.count(F.lit(1)).alias("files"))
            .where(F.col("folders") >= 2))


def shard_assignments(runs: DataFrame, cap: int = DEFAULT_FILE_CAP) -> DataFrame:
    """Every patch ordinal of every run with its file number under the byte cap."""
    record_bytes = F.lit(4 * len(BANDS)) * F.col("patch_width").cast("bigint") * F.col("patch_height")
    per_file = F.greatest(F.lit(1).cast("bigint"), F.floor(F.lit(cap) / record_bytes).cast("bigint"))
    k = runs.where("total_patches > 0").select("run_id", per_file.alias("_m"),
                    F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("total_patches") - 1)).alias("patch_ordinal"))
    shard = F.floor(F.col("patch_ordinal") / F.col("_m")).cast("bigint")
    return k.select("run_id", "patch_ordinal", shard.alias("shard_no"),
                    F.format_string("image_%05d.tfrecord.gz", shard).alias("file_name"))


def shard_assign(spark: SparkSession, root: str, cap: int = DEFAULT_FILE_CAP) -> DataFrame:
    """File number of every patch of every export run under the byte cap."""
    return shard_assignments(read_table(spark, root, "export_runs"), cap)


def patch_decode(spark: SparkSession, root: str, n: int = DEFAULT_PATCH_LENGTH,
                 quarantine_to: str | None = None) -> DataFrame:
    """The six float32 band arrays of every good record.

    The records are decoded once; the bad ones are written to ``quarantine_to``
    (default a fresh folder) as a table of file, end_offset and reason.
    """
    quarantine_to = quarantine_to or scratch_folder(spark, "record-quarantine")
    decoded = decode_once(_records(spark, root), n)
    P.quarantined_records(decoded).write.mode("overwrite").parquet(quarantine_to)
    return P.good_patches(decoded)


def patch_quarantine(spark: SparkSession, root: str, n: int = DEFAULT_PATCH_LENGTH) -> DataFrame:
    """Records that fail to decode, with the first reason that applies."""
    return P.quarantined_records(P.decode_patches(_records(spark, root), n))


def records_with_run_length(records: DataFrame, runs: DataFrame, default: int = DEFAULT_PATCH_LENGTH) -> DataFrame:
    """Attach ``n`` = patch_width x patch_height of the run whose folder holds each record."""
    r = runs.select(F.col("folder").alias("run_folder"),
                    (F.col("patch_width") * F.col("patch_height")).alias("n")).dropDuplicates(["run_folder"])
    return (records.withColumn("run_folder", keys.run_folder("file")).join(r, "run_folder", "left")
            .withColumn("n", F.coalesce("n", F.lit(default))))


def record_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validation status of every exported record, with bands found and the shortest band."""
    rec = records_with_run_length(_records(spark, root), read_table(spark, root, "export_runs"))
    return P.decode_patches(rec, "n").select("file", "end_offset", "status", "bands_found", "min_length")


def patch_explode(spark: SparkSession, root: str, n: int = DEFAULT_PATCH_LENGTH) -> DataFrame:
    """One row per pixel of every good record, in pixel order."""
    return P.explode_patches(patch_decode(spark, root, n), ["file", "end_offset"])


def export_patch_stats(spark: SparkSession, root: str, n: int = DEFAULT_PATCH_LENGTH) -> DataFrame:
    """Per good record: no-data pixels (all six bands 0) and per-band means of the others."""
    good = patch_decode(spark, root, n)
    z = F.arrays_zip(*[F.col(b).alias(b) for b in BANDS])
    def has_data(p):
        all_zero = F.lit(True)
        for b in BANDS:
            all_zero = all_zero & (p[b] == 0)
        return ~all_zero

    data = F.filter(z, has_data)
    staged = good.select("file", "end_offset", F.size(z).alias("_n"), data.alias("_d"))
    means = []
    for b in BANDS:
        total = F.aggregate("_d", F.lit(0.0).cast("double"), lambda acc, p: acc + p[b].cast("double"))
        means.append(F.when(F.size("_d") > 0, total / F.size("_d")).alias(f"{b}_mean"))
    return staged.select("file", "end_offset", (F.col("_n") - F.size("_d")).cast("int").alias("nodata_pixels"), *means)


def run_completeness(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Per export run: expected, present and good records, sidecar presence and completeness."""
    rec = records_with_run_length(records, runs)
    decoded = P.decode_patches(rec, "n").select("file", "status")
    per_folder = decoded.withColumn("folder", keys.run_folder("file")).groupBy("folder").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("status") == "ok").alias("good_records"))
    out = runs.select("run_id", "folder", F.col("total_patches").alias("expected"),
                      F.col("sidecar_path").isNotNull().alias("has_sidecar")).join(per_folder, "folder", "left")
    out = out.withColumn("records", F.coalesce("records", F.lit(0))).withColumn(
        "good_records", F.coalesce("good_records", F.lit(0)))
    complete = F.col("has_sidecar") & (F.col("good_records") == F.col("records")) & (F.col("records") == F.col("expected"))
    return out.select("run_id", "folder", "expected", "records", "good_records", "has_sidecar", complete.alias("complete"))


def export_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Each export run's records checked against its sidecar's patch count."""
    return run_completeness(_records(spark, root), read_table(spark, root, "export_runs"))


def predictions_of(records: DataFrame, model, n: int | str = DEFAULT_PATCH_LENGTH,
                   decoded: DataFrame | None = None, zero_is_missing: bool = False) -> tuple[DataFrame, DataFrame]:
    """(predictions, quarantine) for a table of patch records.

    Predictions carry file, end_offset, shard_key and the four pixel arrays.
    ``model`` is a stored linear model version or any loader object with
    ``load()`` and ``cache_key()``; either is scored per Arrow batch.  Pass ``decoded`` (from :func:`decode_once`) to reuse one
    decoding pass.
    """
    decoded = decoded if decoded is not None else P.decode_patches(records, n)
    good = P.good_patches(decoded)
    # whole-patch arrays are scored with NumPy per Arrow batch: measured about five times faster than
    # evaluating the same arithmetic element by element with Spark's array functions
    loader = LinearModelLoader(model) if isinstance(model, LinearModel) else model
    scored = score_patches_with_loader(good, loader, ["file", "end_offset"], zero_is_missing)
    scored = scored.withColumn("shard_key", keys.shard_key("file"))
    return (scored.select("file", "end_offset", "shard_key", *P.PREDICTION_ARRAYS), P.quarantined_records(decoded))


def decode_once(records: DataFrame, n: int | str = DEFAULT_PATCH_LENGTH) -> DataFrame:
    """Decode every record once and cut the lineage, for jobs that use the result several times."""
    checkpoint_root(records.sparkSession)
    return P.decode_patches(records, n).checkpoint(eager=True)


def prediction_encode(spark: SparkSession, root: str, n: int = DEFAULT_PATCH_LENGTH, version: int | None = None) -> DataFrame:
    """Prediction patches serialized as Example records."""
    preds, _ = predictions_of(_records(spark, root), load_model(spark, root, version), n)
    return P.encode_predictions(preds)


def prediction_file_rows(encoded: DataFrame, out_root: str) -> DataFrame:
    """Target file of every encoded prediction record: <out_root>/<run_folder>/predict/<shard_key>.tfrecord."""
    return (encoded.withColumn("run_folder", keys.run_folder("file")).withColumn("shard_key", keys.shard_key("file"))
            .withColumn("path", F.concat_ws("/", F.lit(out_root.rstrip("/")), "run_folder", F.lit("predict"),
                                            F.concat("shard_key", F.lit(".tfrecord")))))


def check_shard_keys(records: DataFrame) -> None:
    """Fail, naming both files, when two files of one run folder share a shard key."""
    shard_groups(records.select("file", "end_offset")).where(F.col("records") < 0).limit(1).collect()


def write_prediction_files(encoded: DataFrame, out_root: str) -> DataFrame:
    """Write one uncompressed record file per (run_folder, shard_key), records by numeric end_offset.

    Returns run_folder, shard_key, path, records and bytes per file written.
    Callers run :func:`check_shard_keys` on the records first, so that a
    folder holding two files with one shard key fails before anything is written.
    """
    rows = prediction_file_rows(encoded, out_root)
    written = write_record_files(rows.select("path", "end_offset", "payload"), ["end_offset"], compress=False)
    inside = F.substring(F.col("path"), len(out_root.rstrip("/")) + 2, 1 << 20)
    return written.select(F.substring_index(inside, "/predict/", 1).alias("run_folder"),
                          F.regexp_extract("path", r"/([^/]*)\.tfrecord$", 1).alias("shard_key"), "path", "records", "bytes")


def ordered_shard_write(spark: SparkSession, root: str, out_root: str | None = None,
                        n: int = DEFAULT_PATCH_LENGTH, version: int | None = None) -> DataFrame:
    """Write prediction records to one file per input shard and report the files written."""
    out_root = out_root or scratch_folder(spark, "prediction-files")
    check_shard_keys(_records(spark, root))
    checkpoint_root(spark)
    encoded = prediction_encode(spark, root, n, version).checkpoint(eager=True)
    report = write_prediction_files(encoded, out_root)
    return report.checkpoint(eager=True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Run ``df`` once, store its rows as Parquet at ``path`` and return them from there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def predict_export_shards(spark: SparkSession, root: str, out_root: str | None = None,
                          n: int = DEFAULT_PATCH_LENGTH, version: int | None = None, model_loader=None) -> DataFrame:
    """Score every good record, write one prediction file per input file and quarantine bad records.

    The model is the stored linear version ``version`` (default the highest)
    unless ``model_loader`` supplies any other model (see ``operators.inference``).

    The predictions are stored once as a table; files and the returned rows
    both come from that table, so scoring runs once and a lost executor only
    repeats its own tasks.
    """
    out_root = out_root or scratch_folder(spark, "predict")
    model = model_loader if model_loader is not None else load_model(spark, root, version)
    check_shard_keys(_records(spark, root))
    decoded = decode_once(_records(spark, root), n)
    preds, quarantine = predictions_of(None, model, n, decoded)
    # patch-sized rows are kept in a checkpoint (row format) for reuse; the Parquet copy is the job's output table
    stored = preds.checkpoint(eager=True)
    stored.write.mode("overwrite").parquet(f"{out_root}/_tables/predictions")
    quarantine.write.mode("overwrite").parquet(f"{out_root}/_tables/quarantine")
    write_prediction_files(P.encode_predictions(stored), out_root).write.mode("overwrite").parquet(
        f"{out_root}/_tables/files")
    return stored


# Plain-SQL statements with the default parameters.

_SHARD_KEY_EXPR = "string_split(string_split(string_split(file, '_')[-1], '.')[1], '/')[-1]"
_RUN_FOLDER_EXPR = ("CASE WHEN strpos(file, '/download/') > 0 THEN split_part(file, '/download/', 1) "
                    "WHEN strpos(file, '/predict/') > 0 THEN split_part(file, '/predict/', 1) END")
_KEYED = f"(SELECT file, end_offset, {_RUN_FOLDER_EXPR} AS run_folder, {_SHARD_KEY_EXPR} AS shard_key FROM patch_records)"

SHARD_KEY_SQL = f"SELECT DISTINCT file, {_SHARD_KEY_EXPR} AS shard_key FROM patch_records"
"""Shard key of every export file, stated in plain SQL."""

RECORD_KEY_SQL = f"""
SELECT file, end_offset, record_key, split_part(record_key, ',', 1) AS parsed_shard,
       CAST(split_part(record_key, ',', 2) AS BIGINT) AS parsed_offset
FROM (SELECT file, end_offset, {_SHARD_KEY_EXPR} || ',' || CAST(end_offset AS VARCHAR) AS record_key FROM patch_records)"""
"""Text keys of every record and their parsed form, stated in plain SQL."""

PATCH_ORDINAL_SQL = f"""
SELECT file, end_offset, run_folder, shard_key,
       row_number() OVER (PARTITION BY run_folder
                          ORDER BY TRY_CAST(NULLIF(regexp_replace(shard_key, '[^0-9]', '', 'g'), '') AS HUGEINT) NULLS FIRST,
                                   end_offset, file) - 1 AS ordinal
FROM {_KEYED}"""
"""Position of every record within its export run, stated in plain SQL."""

SHARD_REGROUP_SQL = f"""
SELECT run_folder, shard_key, count(*) AS records, list(end_offset ORDER BY end_offset) AS end_offsets
FROM {_KEYED} GROUP BY run_folder, shard_key"""
"""Records grouped by run folder and shard key, stated in plain SQL."""

SHARD_KEY_COLLISIONS_SQL = f"""
SELECT shard_key, count(DISTINCT run_folder) AS folders, count(DISTINCT file) AS files
FROM {_KEYED} GROUP BY shard_key HAVING count(DISTINCT run_folder) >= 2"""
"""Shard keys shared by several run folders, stated in plain SQL."""

SHARD_ASSIGN_SQL = """
SELECT run_id, k AS patch_ordinal,
       k // greatest(1, 100000000 // (24 * patch_width * patch_height)) AS shard_no,
       'image_' || printf('%05d', k // greatest(1, 100000000 // (24 * patch_width * patch_height))) || '.tfrecord.gz' AS file_name
FROM (SELECT *, unnest(range(0, total_patches)) AS k FROM export_runs)"""
"""File number of every patch under the default byte cap, stated in plain SQL."""


def read_prediction_files(spark: SparkSession, out_root: str, under: str = "/predict/") -> DataFrame:
    """Prediction records scanned back from <run folder>/predict/*.tfrecord below ``out_root``.

    ``file`` is relative to ``out_root``; records keep their order in the file.
    """
    scanned = read_record_files(spark, out_root.replace("file:", ""), "*.tfrecord", under=under)
    return P.decode_predictions(scanned)


def prediction_file_check(spark: SparkSession, root: str, out_root: str | None = None,
                          n: int = DEFAULT_PATCH_LENGTH) -> DataFrame:
    """Write the prediction files of every export, scan them back and compare them with the predictions.

    One row per prediction file: run_folder, shard_key, records read back,
    records that equal the stored prediction at the same position, and ok
    when every record matches and none is missing.
    """
    out_root = out_root or scratch_folder(spark, "prediction-check")
    stored = predict_export_shards(spark, root, out_root, n)
    expected = stored.withColumn("run_folder", keys.run_folder("file")).withColumn(
        "_pos", F.row_number().over(Window.partitionBy("run_folder", "shard_key").orderBy("end_offset")))
    back = read_prediction_files(spark, out_root).withColumn("run_folder", keys.run_folder("file")) \
        .withColumn("shard_key", keys.shard_key("file")) \
        .withColumn("_pos", F.row_number().over(Window.partitionBy("run_folder", "shard_key").orderBy("end_offset")))
    same = F.lit(True)
    for a in P.PREDICTION_ARRAYS:
        same = same & F.coalesce(F.col(f"e.{a}") == F.col(f"b.{a}"), F.lit(False))
    j = expected.alias("e").join(back.alias("b"), ["run_folder", "shard_key", "_pos"], "full_outer")
    per_file = j.groupBy("run_folder", "shard_key").agg(
        F.count(F.col("b.file")).alias("records"), F.count_if(same).alias("matching"),
        F.count(F.col("e.file")).alias("_expected"))
    return per_file.select("run_folder", "shard_key", "records", "matching",
                           ((F.col("matching") == F.col("records")) & (F.col("records") == F.col("_expected"))).alias("ok"))
