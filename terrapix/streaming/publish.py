"""Publish each run once its prediction files and sidecar are present, as a restartable stream.

The bucket listing arrives as a stream of objects.  Per run folder, a
stateful operator keeps the export shard keys, prediction file keys and
whether a sidecar was seen; the first time every export file has its
prediction file and a sidecar exists, the folder is emitted once.  Each
micro-batch then reads the run table afresh and publishes the tile-dates of
ready folders not published yet, choosing among all ready runs of a tile-date
the complete one exported last.  A folder counts as published only afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from terrapix.functions import keys
from terrapix.functions.model import LinearModel
from terrapix.plans.pipeline import complete_runs, publish_table, publishable_pixels
from terrapix.plans.records import decode_once, predictions_of, records_with_run_length
from terrapix.session import checkpoint_root
from terrapix.sources.tables import SCHEMAS, read_table
from terrapix.streaming.predict import ALL_FILES

READY_STATE = T.StructType([
    T.StructField("exports", T.ArrayType(T.StringType())), T.StructField("predicts", T.ArrayType(T.StringType())),
    T.StructField("sidecar", T.BooleanType()), T.StructField("done", T.BooleanType())])


def _track_ready(key, frames, state):
    import pandas as pd

    if state.exists:
        exports, predicts, sidecar, done = state.get
        exports, predicts = set(exports or []), set(predicts or [])
    else:
        exports, predicts, sidecar, done = set(), set(), False, False
    for pdf in frames:
        exports.update(pdf.loc[pdf["kind"] == "export", "key"].dropna())
        predicts.update(pdf.loc[pdf["kind"] == "predict", "key"].dropna())
        sidecar = bool(sidecar or (pdf["kind"] == "sidecar").any())
    ready = (not done) and sidecar and len(exports) > 0 and exports <= predicts
    state.update((sorted(exports), sorted(predicts), sidecar, bool(done or ready)))
    if ready:
        yield pd.DataFrame({"folder": [key[0]]})


def object_kinds(objects: DataFrame) -> DataFrame:
    """folder, kind (export, predict, sidecar) and shard key of each relevant bucket object."""
    p = F.col("object_path")
    folder = keys.run_folder(p)
    rest_d = F.substring_index(p, "/download/", -1)
    rest_p = F.substring_index(p, "/predict/", -1)
    in_d = F.instr(p, "/download/") > 0
    in_p = ~in_d & (F.instr(p, "/predict/") > 0)
    kind = (F.when(in_d & ~rest_d.contains("/") & p.endswith(".tfrecord.gz"), "export")
            .when(in_d & p.endswith(".json"), "sidecar")
            .when(in_p & ~rest_p.contains("/") & p.endswith(".tfrecord"), "predict"))
    key = F.when(kind == "export", keys.shard_key(p)).when(kind == "predict", F.substring_index(rest_p, ".", 1))
    return objects.select(folder.alias("folder"), kind.alias("kind"), key.alias("key")).where(
        F.col("folder").isNotNull() & F.col("kind").isNotNull())


def start_incremental_publish(spark: SparkSession, listing_root: str, root: str, model: LinearModel, out_root: str,
                              checkpoint: str, available_now: bool = True):
    """Start the stream over listing files below ``listing_root``; returns the StreamingQuery.

    ``root`` holds the tables of runs, records and tiles as they are when a micro-batch starts.
    """
    objects = spark.readStream.schema(SCHEMAS["storage_objects"]).option("maxFileAge", ALL_FILES).parquet(listing_root)
    ready = object_kinds(objects).groupBy("folder").applyInPandasWithState(
        _track_ready, T.StructType([T.StructField("folder", T.StringType())]), READY_STATE, "append",
        GroupStateTimeout.NoTimeout)
    out_root = out_root.rstrip("/")
    checkpoint_root(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        records, runs, tiles = (read_table(s, root, t) for t in ("patch_records", "export_runs", "tiles"))
        batch.write.mode("overwrite").parquet(f"{out_root}/_state/ready/batch={batch_id}")
        all_ready = s.read.schema("folder string").parquet(f"{out_root}/_state/ready").distinct()
        waiting = all_ready
        if batch_id > 0:
            published = s.read.schema("folder string, batch long").parquet(f"{out_root}/_state/published")
            waiting = all_ready.join(published.where(F.col("batch") < batch_id), "folder", "left_anti")
        new = runs.join(waiting, "folder").select("folder", "tile_id", "run_date").checkpoint(eager=True)
        if not new.isEmpty():
            touched = new.select("tile_id", "run_date").distinct()
            publish_ready(s, batch_id, records, runs.join(all_ready, "folder").join(touched, ["tile_id", "run_date"]), tiles)
        new.select("folder").write.mode("overwrite").parquet(f"{out_root}/_state/published/batch={batch_id}")

    def publish_ready(s: SparkSession, batch_id: int, records: DataFrame, candidates: DataFrame, tiles: DataFrame) -> None:
        rec = records.withColumn("folder", keys.run_folder("file")).join(
            candidates.select("folder"), "folder", "left_semi").drop("folder")
        decoded = decode_once(records_with_run_length(rec, candidates), "n")
        status = complete_runs(rec, candidates, decoded)
        status.write.mode("overwrite").parquet(f"{out_root}/_state/runs/batch={batch_id}")
        status = s.read.parquet(f"{out_root}/_state/runs/batch={batch_id}")
        preds, _ = predictions_of(None, model, "n", decoded)
        publish_table(publishable_pixels(preds, status, tiles), f"{out_root}/published")

    writer = ready.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def published_rows(spark: SparkSession, out_root: str) -> DataFrame:
    from terrapix.plans.pipeline import PUBLISHED_COLUMNS

    return spark.read.parquet(f"{out_root.rstrip('/')}/published").select(*PUBLISHED_COLUMNS)
