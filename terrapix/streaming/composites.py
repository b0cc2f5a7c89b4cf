"""Yearly composites kept up to date as late and corrected deliveries stream in.

Deliveries are stored by month and block of pixels, one folder per micro-batch.
A micro-batch computes only the pixels it touches, for the run dates whose year
holds one of its deliveries, from the stored months of that year and those
blocks.  Choosing the latest row of each scene pixel can be repeated on parts and
on their union, so late, corrected and repeated deliveries lead to the composites
of a full run, in any order.

Every table only grows by the folder of a micro-batch, which a repeated
micro-batch replaces.  A restart therefore loses and repeats nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions.pixels import as_date, window_start
from terrapix.operators.composite import recurring_composite
from terrapix.plans.maps import YEARLY_RUN_DATES
from terrapix.session import scratch_folder
from terrapix.sources.tables import BANDS, SCHEMAS, table_path
from terrapix.streaming.predict import ALL_FILES

BLOCK_BITS = 8
"""Blocks are 256 x 256 pixels, a few scenes' share of which is read again when one pixel changes."""

STORED = ("obs_id long, scene_no long, y int, x int, acquired_on date, ingested_at timestamp, pixel_qa int, "
          + ", ".join(f"{b} int" for b in BANDS))
PARTS = "month string, block string, batch long"
VERSIONS = ("run_date date, y int, x int, " + ", ".join(f"{b} double, before_{b} double" for b in BANDS)
            + ", clear_count long, batch long")


def _month(day) -> F.Column:
    return F.date_format(day, "yyyy-MM")


def touched_composites(deliveries: DataFrame, touched: DataFrame, run_dates: list) -> DataFrame:
    """Composites of the (run_date, y, x) in ``touched``, from all deliveries and from those that the run had."""
    near = deliveries.join(touched.select("y", "x").distinct(), ["y", "x"], "left_semi")
    now, then = recurring_composite(near, run_dates), recurring_composite(near, run_dates, as_of_run=True)
    keys = ["run_date", "y", "x"]
    then = then.select(*keys, *[F.col(b).alias(f"before_{b}") for b in BANDS])
    return now.join(touched, keys, "left_semi").join(then, keys, "left").select(
        *keys, *[c for b in BANDS for c in (b, f"before_{b}")], "clear_count")


def start_composites(spark: SparkSession, delivery_root: str, out_root: str, checkpoint: str, run_dates=YEARLY_RUN_DATES,
                     files: str = "*.parquet", available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream over the delivery files below ``delivery_root``; returns the StreamingQuery."""
    arriving = (spark.readStream.schema(SCHEMAS["scene_pixels"]).option("maxFileAge", ALL_FILES)
                .option("pathGlobFilter", files).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        arriving = arriving.option("maxFilesPerTrigger", str(max_files_per_trigger))
    out_root = out_root.rstrip("/")
    dates = sorted(as_date(d) for d in run_dates)
    columns = [c.split()[0] for c in STORED.split(", ")]

    def stored(s: SparkSession, batch_id: int, parts: DataFrame, blocks: DataFrame, first, last) -> DataFrame:
        """Deliveries of the blocks in the months from ``first`` to ``last``, read from just their folders."""
        wanted = parts.where((F.col("batch") <= batch_id) & F.col("month").between(f"{first:%Y-%m}", f"{last:%Y-%m}")).join(
            blocks, "block", "left_semi").distinct()
        paths = [f"{out_root}/deliveries/batch={p.batch}/month={p.month}/block={p.block}" for p in wanted.collect()]
        return s.read.schema(STORED).parquet(*paths)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        block = F.concat_ws("_", F.shiftright("y", BLOCK_BITS), F.shiftright("x", BLOCK_BITS))
        new = batch.select(*columns, _month("acquired_on").alias("month"), block.alias("block")).distinct()
        folder = f"{out_root}/deliveries/batch={batch_id}"
        new.repartition("month", "block").write.mode("overwrite").partitionBy("month", "block").parquet(folder)
        new = s.read.schema(f"{STORED}, month string, block string").parquet(folder)
        new.select("month", "block").distinct().coalesce(1).write.mode("overwrite").parquet(f"{out_root}/parts/batch={batch_id}")
        parts = s.read.schema(PARTS).parquet(f"{out_root}/parts")
        runs = [(r, (F.col("acquired_on") >= F.lit(window_start(r))) & (F.col("acquired_on") < F.lit(r))) for r in dates]
        hit = new.agg(*[F.coalesce(F.bool_or(inside), F.lit(False)) for _, inside in runs]).first()
        computed = [s.createDataFrame([], VERSIONS.removesuffix(", batch long"))]
        for (run_date, inside), used in zip(runs, hit):
            if used:
                touched = new.where(inside).select(F.lit(run_date).alias("run_date"), "y", "x").distinct()
                deliveries = stored(s, batch_id, parts, new.where(inside).select("block").distinct(), window_start(run_date), run_date)
                computed.append(touched_composites(deliveries, touched, [run_date]))
        reduce(DataFrame.unionByName, computed).write.mode("overwrite").parquet(f"{out_root}/composites/batch={batch_id}")

    writer = arriving.parquet(delivery_root).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def _latest_versions(spark: SparkSession, out_root: str) -> DataFrame:
    stored = spark.read.schema(VERSIONS).parquet(f"{out_root.rstrip('/')}/composites")
    values = F.struct("batch", *[c for c in stored.columns if c not in ("run_date", "y", "x", "batch")])
    return stored.groupBy("run_date", "y", "x").agg(F.max_by(values, "batch").alias("v")).select("run_date", "y", "x", "v.*")


def stored_composites(spark: SparkSession, out_root: str) -> DataFrame:
    """The composites after the last micro-batch: what a full run over all deliveries gives."""
    return _latest_versions(spark, out_root).select("run_date", "y", "x", *BANDS, "clear_count")


def changed_values(spark: SparkSession, out_root: str) -> DataFrame:
    """Every composite value that differs from what its run saw: run_date, y, x, band, before and after."""
    values = F.explode(F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"before_{b}").alias("before"), F.col(b).alias("after"))
                                 for b in BANDS])).alias("v")
    return _latest_versions(spark, out_root).select("run_date", "y", "x", values).select("run_date", "y", "x", "v.*").where(
        ~F.col("before").eqNullSafe(F.col("after")))


def composite_revisions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Bring the composites below ``out_root`` up to date with the delivered pixels; return what changed since each run."""
    out_root = out_root or scratch_folder(spark, "composites")
    folder, name = table_path(root, "scene_pixels").rsplit("/", 1)
    # written as a pattern, the path may be one file or a folder of files
    query = start_composites(spark, f"{folder}/{{{name}}}", f"{out_root}/tables", f"{out_root}/checkpoint")
    query.awaitTermination()
    return changed_values(spark, f"{out_root}/tables")


def _composite_sql(condition: str) -> str:
    bands = ", ".join(f"median(CASE WHEN pixel_qa & 41 = 0 THEN CAST({b} AS DOUBLE) END) / 1e4 AS {b}" for b in BANDS)
    return f"""(SELECT run_date, y, x, {bands} FROM (
     SELECT p.*, run_date, row_number() OVER (PARTITION BY run_date, scene_no, y, x ORDER BY ingested_at DESC, obs_id DESC) AS rn
     FROM scene_pixels p JOIN runs ON acquired_on >= run_date - INTERVAL 12 MONTH AND acquired_on < run_date {condition})
   WHERE rn = 1 GROUP BY run_date, y, x)"""


COMPOSITE_REVISIONS_SQL = f"""
WITH runs AS (SELECT unnest([DATE '2022-01-01', DATE '2023-01-01', DATE '2024-01-01', DATE '2025-01-01']) AS run_date),
a AS {_composite_sql("")},
b AS {_composite_sql("AND ingested_at < CAST(run_date AS TIMESTAMPTZ)")},
v AS (SELECT a.run_date, a.y, a.x, unnest([{", ".join(f"{{'band': '{b}', 'before': b.{b}, 'after': a.{b}}}" for b in BANDS)}]) AS v
      FROM a LEFT JOIN b ON a.run_date = b.run_date AND a.y = b.y AND a.x = b.x)
SELECT run_date, y, x, v.band AS band, v.before AS before, v.after AS after FROM v WHERE v.before IS DISTINCT FROM v.after"""
"""Composite values that differ from what their run saw, stated in plain SQL."""
