"""Jobs over the raw pixel deliveries and the scene catalog: scans, flags, cleaning and counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions.pixels import (
    as_date, clear_flag, in_trailing_year, mask_bands, scale_bands, select_bands, usable_flag, window_start,
)
from terrapix.operators.catalog import current_catalog
from terrapix.operators.deliveries import current_deliveries
from terrapix.operators.histograms import match_histograms
from terrapix.session import scratch_folder
from terrapix.sources.tables import BANDS, read_table, verified_scan
from terrapix.plans.maps import DEFAULT_RUN_DATE, YEARLY_RUN_DATES
from terrapix.plans.pipeline import republish_tile_dates

VALID_BAND_RANGE = (-2000, 16000)
"""Plausible stored band values; values outside it (other than fill) are quarantined."""

MICROS_PER_DAY = 86_400_000_000


def _midnight_utc_micros(d: dt.date) -> int:
    """Microseconds since the epoch at 00:00 UTC of ``d``, independent of the session time zone."""
    return (d - dt.date(1970, 1, 1)).days * MICROS_PER_DAY


BLOCK_BITS = 5
"""Blocks of 32 x 32 pixels: they hold enough of a tile to share values, and are many enough to spread over all tasks."""

LATE_LAG_HOURS = 720.0
"""A scene whose first pixels arrive more than thirty days after acquisition is late."""


def scene_scan(spark: SparkSession, root: str, start=None, end=None, verify: bool = True) -> DataFrame:
    """Deliveries acquired in [start, end) read with the declared schema; repeats kept."""
    df = verified_scan(spark, root, "scene_pixels") if verify else read_table(spark, root, "scene_pixels")
    if start is not None:
        df = df.where(F.col("acquired_on") >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col("acquired_on") < F.lit(as_date(end)))
    return df


def trailing_date_filter(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Deliveries acquired in the twelve months before the run date (late ones included)."""
    return (read_table(spark, root, "scene_pixels").where(in_trailing_year(run_date))
            .select("obs_id", "scene_no", "acquired_on", "ingested_at"))


def _distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per obs_id; rows with equal obs_id are identical copies, so a plain distinct suffices."""
    return df.distinct()


def qa_clear_flag(spark: SparkSession, root: str) -> DataFrame:
    """clear: no cloud or shadow bit; usable: clear and not fill.  Both false for NULL QA."""
    px = read_table(spark, root, "scene_pixels")
    return _distinct_deliveries(px.select(
        "obs_id", "pixel_qa", clear_flag("pixel_qa").alias("clear"), usable_flag("pixel_qa").alias("usable")))


def apply_mask(spark: SparkSession, root: str) -> DataFrame:
    """Blank all six bands of deliveries that are not usable; keep every row."""
    px = read_table(spark, root, "scene_pixels")
    return _distinct_deliveries(mask_bands(px, usable_flag("pixel_qa")).select("obs_id", *BANDS))


def band_select(spark: SparkSession, root: str, bands: list[str] = BANDS) -> DataFrame:
    """Keys plus the listed bands, in list order; B1 and pixel_qa dropped."""
    px = read_table(spark, root, "scene_pixels")
    return _distinct_deliveries(select_bands(px, ["obs_id", "scene_no", "acquired_on", "y", "x"], bands))


def reflectance_scale(spark: SparkSession, root: str) -> DataFrame:
    """Bands divided by ten thousand as doubles, unclamped."""
    px = read_table(spark, root, "scene_pixels").select("obs_id", *BANDS)
    return _distinct_deliveries(scale_bands(px))


def preprocess(df: DataFrame) -> DataFrame:
    """Per-delivery preparation: mask unusable pixels, keep the six bands, scale to reflectance."""
    masked = mask_bands(df, usable_flag("pixel_qa"))
    return scale_bands(select_bands(masked, ["obs_id", "scene_no", "acquired_on", "y", "x"]))


def map_scenes(pixels: DataFrame, fn=preprocess) -> DataFrame:
    """Apply a per-delivery function to every scene's pixels.

    ``fn`` maps a DataFrame of deliveries to a DataFrame with the same rows
    (a row-wise function built from Column expressions), so it stays inside
    compiled code; the default is the standard preparation.
    """
    return pixels.transform(fn)


def scene_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """The per-scene preparation applied to every delivery."""
    return _distinct_deliveries(map_scenes(read_table(spark, root, "scene_pixels")))


def pixel_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One current row per scene pixel with counts of distinct deliveries and of copies.

    A single aggregation: the current row is max_by over (ingested_at, obs_id),
    which combines map-side, so repeated keys never pile up in one task.
    """
    px = read_table(spark, root, "scene_pixels")
    order = F.struct("ingested_at", "obs_id")
    return px.groupBy("scene_no", "y", "x").agg(
        F.max(order).alias("_cur"),
        F.count_distinct("obs_id").alias("deliveries"),
        F.count(F.lit(1)).alias("copies"),
    ).select("scene_no", "y", "x", F.col("_cur.obs_id").alias("obs_id"),
             F.col("_cur.ingested_at").alias("ingested_at"), "deliveries", "copies")


def quarantine_reasons(pixels: DataFrame, tiles: DataFrame, catalog: DataFrame,
                       band_range: tuple[int, int] = VALID_BAND_RANGE) -> DataFrame:
    """(obs_id, reason) for every validation rule a delivery breaks; valid rows yield nothing."""
    lo, hi = band_range
    known_scenes = catalog.select("scene_no").distinct().withColumn("_known_scene", F.lit(True))
    t = tiles.select("tile_id", "tile_row", "tile_col", "width", "height")
    df = pixels.join(t, "tile_id", "left").join(known_scenes, "scene_no", "left")
    qa = F.col("pixel_qa")
    fill = F.coalesce(qa.bitwiseAND(1) == 1, F.lit(False))
    outside = F.col("tile_row").isNotNull() & (
        (F.floor(F.col("y") / F.col("height")) != F.col("tile_row"))
        | (F.floor(F.col("x") / F.col("width")) != F.col("tile_col")))
    band_null = F.lit(False)
    out_of_range = F.lit(False)
    for b in BANDS:
        band_null = band_null | F.col(b).isNull()
        out_of_range = out_of_range | F.coalesce((F.col(b) < lo) | (F.col(b) > hi), F.lit(False))
    reasons = F.array(
        F.when(qa.isNull(), F.lit("qa_null")),
        F.when(fill, F.lit("fill")),
        F.when(F.col("tile_row").isNull(), F.lit("unknown_tile")),
        F.when(outside, F.lit("outside_tile")),
        F.when(F.col("_known_scene").isNull(), F.lit("unknown_scene")),
        F.when(band_null, F.lit("band_null")),
        F.when(out_of_range & ~fill, F.lit("out_of_range")),
    )
    return (df.select("obs_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
            .distinct())


def pixel_quarantine(spark: SparkSession, root: str, write_to: str | None = None) -> DataFrame:
    """Deliveries that fail validation, one row per (obs_id, reason), kept as a table at ``write_to`` (default a fresh folder)."""
    reasons = quarantine_reasons(read_table(spark, root, "scene_pixels"), read_table(spark, root, "tiles"),
                                 read_table(spark, root, "scene_catalog"))
    write_to = write_to or scratch_folder(spark, "pixel-quarantine")
    reasons.write.mode("overwrite").parquet(write_to)
    return spark.read.parquet(write_to)


def merge_catalog(spark: SparkSession, deliveries: DataFrame, table: str) -> DataFrame:
    """Add catalog deliveries to the history below ``table`` and rewrite the current catalog beside it.

    A delivery seen before changes nothing, so a merge can be repeated.
    """
    deliveries.distinct().write.mode("append").parquet(f"{table}/deliveries")
    history = spark.read.schema(deliveries.schema).parquet(f"{table}/deliveries")
    current = current_catalog(history)
    current.write.mode("overwrite").parquet(f"{table}/current")
    return spark.read.schema(current.schema).parquet(f"{table}/current")


def scene_catalog_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the delivered catalog rows into the current catalog: one row per scene at its latest version."""
    return merge_catalog(spark, read_table(spark, root, "scene_catalog"), table or scratch_folder(spark, "scene-catalog"))


def scene_cloud_filter(spark: SparkSession, root: str, threshold: float = 40.0) -> DataFrame:
    """Scenes whose current cloud cover is known and below the threshold."""
    cur = current_catalog(read_table(spark, root, "scene_catalog"))
    return (cur.where(F.col("cloud_cover").isNotNull() & (F.col("cloud_cover") < threshold))
            .select("scene_no", "tile_id", "acquired_at", "cloud_cover", "quality"))


def scene_clear_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Usable fraction of each scene's current pixels beside its catalog cloud cover."""
    px = read_table(spark, root, "scene_pixels").select("obs_id", "scene_no", "y", "x", "ingested_at", "pixel_qa")
    cur = current_deliveries(px, by_pixel=False)
    per_scene = cur.groupBy("scene_no").agg(
        F.count(F.lit(1)).alias("pixels"), F.count_if(usable_flag("pixel_qa")).alias("usable"))
    cat = current_catalog(read_table(spark, root, "scene_catalog")).select(
        "scene_no", F.col("cloud_cover").alias("catalog_cloud_cover"))
    return per_scene.join(cat, "scene_no", "left").select(
        "scene_no", "pixels", "usable", (F.col("usable") / F.col("pixels")).alias("usable_fraction"),
        "catalog_cloud_cover")


def clear_observation_count(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per pixel: scenes observed, usable ones, and the first and last usable dates."""
    px = (read_table(spark, root, "scene_pixels").where(in_trailing_year(run_date))
          .select("obs_id", "scene_no", "y", "x", "acquired_on", "ingested_at", "pixel_qa"))
    cur = current_deliveries(px)
    usable = usable_flag("pixel_qa")
    return cur.groupBy("y", "x").agg(
        F.count(F.lit(1)).alias("observations"), F.count_if(usable).alias("usable"),
        F.min(F.when(usable, F.col("acquired_on"))).alias("first_usable"),
        F.max(F.when(usable, F.col("acquired_on"))).alias("last_usable"))


def tile_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered tile: scenes, deliveries, distinct pixels, date range and covered fraction."""
    px = read_table(spark, root, "scene_pixels")
    per_tile = px.groupBy("tile_id").agg(
        F.count_distinct("scene_no").alias("scenes"), F.count_distinct("obs_id").alias("deliveries"),
        F.count_distinct("y", "x").alias("pixels"),
        F.min("acquired_on").alias("first_acquired"), F.max("acquired_on").alias("last_acquired"))
    tiles = read_table(spark, root, "tiles").select("tile_id", "width", "height")
    return per_tile.join(tiles, "tile_id", "left").select(
        "tile_id", "scenes", "deliveries", "pixels", "first_acquired", "last_acquired",
        (F.col("pixels") / (F.col("width") * F.col("height"))).alias("coverage"))


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Hours from acquisition to a scene's first delivered pixel; late beyond thirty days."""
    first = read_table(spark, root, "scene_pixels").groupBy("scene_no").agg(
        F.min("ingested_at").alias("first_ingested_at"))
    cat = current_catalog(read_table(spark, root, "scene_catalog")).select("scene_no", "sensor", "acquired_at")
    lag = (F.unix_micros("first_ingested_at") - F.unix_micros("acquired_at")) / F.lit(3.6e9)
    return cat.join(first, "scene_no").select(
        "scene_no", "sensor", "acquired_at", "first_ingested_at", lag.alias("lag_hours"),
        (lag > LATE_LAG_HOURS).alias("late"))


def usable_ndvi_observations(pixels: DataFrame) -> DataFrame:
    """Current usable deliveries with a defined vegetation index (double; the scale cancels)."""
    px = pixels.select("obs_id", "scene_no", "tile_id", "y", "x", "acquired_on", "ingested_at", "pixel_qa", "B4", "B5")
    cur = current_deliveries(px, by_pixel=False)
    b4, b5 = F.col("B4").cast("double"), F.col("B5").cast("double")
    return (cur.where(usable_flag("pixel_qa") & F.col("B4").isNotNull() & F.col("B5").isNotNull() & ((b4 + b5) != 0))
            .select("scene_no", "y", "x", "tile_id", "acquired_on", ((b5 - b4) / (b5 + b4)).alias("ndvi")))


def ndvi_time_series(spark: SparkSession, root: str) -> DataFrame:
    """Vegetation index of every usable current observation, keyed by scene pixel."""
    return usable_ndvi_observations(read_table(spark, root, "scene_pixels"))


def late_deliveries(spark: SparkSession, root: str, run_dates=YEARLY_RUN_DATES) -> DataFrame:
    """Per run date and tile: deliveries that arrived after the run although acquired in its window."""
    dates = sorted(as_date(d) for d in run_dates)
    px = read_table(spark, root, "scene_pixels").select("obs_id", "scene_no", "tile_id", "acquired_on", "ingested_at")
    deliveries = px.distinct()
    scene_first = px.groupBy("scene_no").agg(F.min("ingested_at").alias("_scene_first"))
    runs = F.array(*[
        F.when((F.col("acquired_on") >= F.lit(window_start(r))) & (F.col("acquired_on") < F.lit(r))
               & (F.unix_micros("ingested_at") >= F.lit(_midnight_utc_micros(r))), F.lit(r))
        for r in dates])
    late = deliveries.withColumn("run_date", F.explode(F.filter(runs, lambda d: d.isNotNull())))
    late = late.join(scene_first, "scene_no")
    whole_scene_late = F.unix_micros("_scene_first") >= F.unix_date("run_date").cast("bigint") * F.lit(MICROS_PER_DAY)
    return late.groupBy("run_date", "tile_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct(F.when(whole_scene_late, F.col("scene_no"))).alias("late_scenes"))


def late_scene_backfill(spark: SparkSession, root: str, run_dates=YEARLY_RUN_DATES, table: str | None = None,
                        version: int | None = None) -> DataFrame:
    """Publish the maps that late deliveries changed again; returns those tile-dates with their late deliveries.

    ``table`` is the published table to bring up to date (default a new one);
    its other tile-dates stay as they are.
    """
    found = late_deliveries(spark, root, run_dates)
    path = scratch_folder(spark, "late-deliveries")
    found.write.parquet(path)
    late = spark.read.schema(found.schema).parquet(path)
    republish_tile_dates(spark, root, late, table or f"{scratch_folder(spark, 'backfill')}/published", version)
    return late


def matched_scene_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Every usable scene pixel with its bands brought to its tile's usual brightness by histogram matching.

    Deliveries are first gathered by small blocks of the grid, so that a tile's
    equal values are counted where they lie before the counts are exchanged.
    """
    pixels = read_table(spark, root, "scene_pixels").select(
        "obs_id", "scene_no", "tile_id", "y", "x", "ingested_at", "pixel_qa", *BANDS,
        F.shiftright("y", BLOCK_BITS).alias("_row"), F.shiftright("x", BLOCK_BITS).alias("_column"))
    current = current_deliveries(pixels.repartition("_row", "_column"), by_pixel=False, extra_keys=("_row", "_column"))
    usable = current.where(usable_flag("pixel_qa")).select("scene_no", "tile_id", "y", "x", *BANDS)
    return match_histograms(usable, ["tile_id"], ["scene_no"], BANDS)


# Plain-SQL statements of the jobs above with their default parameters.

_CURRENT_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scene_no, y, x
                   ORDER BY ingested_at DESC, obs_id DESC) AS rn FROM scene_pixels {where}) WHERE rn = 1)"""

_CURRENT_CATALOG_SQL = """(SELECT c.* EXCLUDE (rn), v.versions FROM
   (SELECT *, row_number() OVER (PARTITION BY scene_no
            ORDER BY processing_version DESC, processed_at DESC, product_id DESC) AS rn FROM scene_catalog) c
   JOIN (SELECT scene_no, CAST(count(DISTINCT processing_version) AS INT) AS versions
         FROM scene_catalog GROUP BY scene_no) v USING (scene_no)
   WHERE rn = 1)"""

TRAILING_DATE_FILTER_SQL = """
SELECT obs_id, scene_no, acquired_on, ingested_at FROM scene_pixels
WHERE acquired_on >= DATE '2023-01-01' AND acquired_on < DATE '2024-01-01'"""

QA_CLEAR_FLAG_SQL = """
SELECT DISTINCT obs_id, pixel_qa, coalesce(pixel_qa & 40 = 0, false) AS clear,
       coalesce(pixel_qa & 41 = 0, false) AS usable FROM scene_pixels"""

APPLY_MASK_SQL = "SELECT DISTINCT obs_id, " + ", ".join(
    f"CASE WHEN pixel_qa & 41 = 0 THEN {b} END AS {b}" for b in BANDS) + " FROM scene_pixels"

BAND_SELECT_SQL = "SELECT DISTINCT obs_id, scene_no, acquired_on, y, x, B2, B3, B4, B5, B6, B7 FROM scene_pixels"

REFLECTANCE_SCALE_SQL = "SELECT DISTINCT obs_id, " + ", ".join(f"{b} / 1e4 AS {b}" for b in BANDS) + " FROM scene_pixels"

SCENE_PREPROCESS_SQL = "SELECT DISTINCT obs_id, scene_no, acquired_on, y, x, " + ", ".join(
    f"CASE WHEN pixel_qa & 41 = 0 THEN {b} / 1e4 END AS {b}" for b in BANDS) + " FROM scene_pixels"

PIXEL_DEDUP_SQL = f"""
SELECT c.scene_no, c.y, c.x, c.obs_id, c.ingested_at, n.deliveries, n.copies
FROM {_CURRENT_SQL.format(where="")} c
JOIN (SELECT scene_no, y, x, count(DISTINCT obs_id) AS deliveries, count(*) AS copies
      FROM scene_pixels GROUP BY scene_no, y, x) n USING (scene_no, y, x)"""

PIXEL_QUARANTINE_SQL = """
WITH p AS (SELECT DISTINCT * FROM scene_pixels)
SELECT obs_id, 'qa_null' AS reason FROM p WHERE pixel_qa IS NULL
UNION SELECT obs_id, 'fill' FROM p WHERE pixel_qa & 1 = 1
UNION SELECT obs_id, 'unknown_tile' FROM p WHERE tile_id NOT IN (SELECT tile_id FROM tiles)
UNION SELECT p.obs_id, 'outside_tile' FROM p JOIN tiles t USING (tile_id)
      WHERE floor(p.y / t.height) <> t.tile_row OR floor(p.x / t.width) <> t.tile_col
UNION SELECT obs_id, 'unknown_scene' FROM p WHERE scene_no NOT IN (SELECT scene_no FROM scene_catalog)
UNION SELECT obs_id, 'band_null' FROM p
      WHERE B2 IS NULL OR B3 IS NULL OR B4 IS NULL OR B5 IS NULL OR B6 IS NULL OR B7 IS NULL
UNION SELECT obs_id, 'out_of_range' FROM p
      WHERE NOT coalesce(pixel_qa & 1 = 1, false)
        AND (B2 NOT BETWEEN -2000 AND 16000 OR B3 NOT BETWEEN -2000 AND 16000 OR B4 NOT BETWEEN -2000 AND 16000
          OR B5 NOT BETWEEN -2000 AND 16000 OR B6 NOT BETWEEN -2000 AND 16000 OR B7 NOT BETWEEN -2000 AND 16000)"""

SCENE_CATALOG_UPSERT_SQL = f"""
SELECT scene_no, product_id, tile_id, sensor, acquired_at, processed_at, processing_version, cloud_cover,
       sun_elevation, lower(trim(quality)) AS quality, versions FROM {_CURRENT_CATALOG_SQL}"""

SCENE_CLOUD_FILTER_SQL = f"""
SELECT scene_no, tile_id, acquired_at, cloud_cover, lower(trim(quality)) AS quality
FROM {_CURRENT_CATALOG_SQL} WHERE cloud_cover < 40"""

SCENE_CLEAR_FRACTION_SQL = f"""
SELECT s.scene_no, s.pixels, s.usable, s.usable / s.pixels AS usable_fraction, c.cloud_cover AS catalog_cloud_cover
FROM (SELECT scene_no, count(*) AS pixels, count(*) FILTER (WHERE pixel_qa & 41 = 0) AS usable
      FROM {_CURRENT_SQL.format(where="")} GROUP BY scene_no) s
LEFT JOIN {_CURRENT_CATALOG_SQL} c USING (scene_no)"""

CLEAR_OBSERVATION_COUNT_SQL = f"""
SELECT y, x, count(*) AS observations, count(*) FILTER (WHERE pixel_qa & 41 = 0) AS usable,
       min(acquired_on) FILTER (WHERE pixel_qa & 41 = 0) AS first_usable,
       max(acquired_on) FILTER (WHERE pixel_qa & 41 = 0) AS last_usable
FROM {_CURRENT_SQL.format(where="WHERE acquired_on >= DATE '2023-01-01' AND acquired_on < DATE '2024-01-01'")}
GROUP BY y, x"""

TILE_COVERAGE_SQL = """
SELECT p.tile_id, count(DISTINCT scene_no) AS scenes, count(DISTINCT obs_id) AS deliveries,
       count(DISTINCT (y, x)) AS pixels, min(acquired_on) AS first_acquired, max(acquired_on) AS last_acquired,
       count(DISTINCT (y, x)) / any_value(t.width * t.height) AS coverage
FROM scene_pixels p LEFT JOIN tiles t USING (tile_id) GROUP BY p.tile_id"""

INGEST_LAG_SQL = f"""
SELECT c.scene_no, c.sensor, c.acquired_at, f.first_ingested_at,
       (epoch_us(f.first_ingested_at) - epoch_us(c.acquired_at)) / 3.6e9 AS lag_hours,
       (epoch_us(f.first_ingested_at) - epoch_us(c.acquired_at)) / 3.6e9 > 720 AS late
FROM {_CURRENT_CATALOG_SQL} c
JOIN (SELECT scene_no, min(ingested_at) AS first_ingested_at FROM scene_pixels GROUP BY scene_no) f USING (scene_no)"""

NDVI_TIME_SERIES_SQL = f"""
SELECT scene_no, y, x, tile_id, acquired_on, (B5 - B4) / (B5 + B4) AS ndvi
FROM {_CURRENT_SQL.format(where="")}
WHERE pixel_qa & 41 = 0 AND B4 IS NOT NULL AND B5 IS NOT NULL AND B4 + B5 <> 0"""

LATE_SCENE_BACKFILL_SQL = """
WITH runs AS (SELECT unnest([DATE '2022-01-01', DATE '2023-01-01', DATE '2024-01-01', DATE '2025-01-01']) AS run_date),
d AS (SELECT DISTINCT obs_id, scene_no, tile_id, acquired_on, ingested_at FROM scene_pixels),
f AS (SELECT scene_no, min(ingested_at) AS first_in FROM scene_pixels GROUP BY scene_no)
SELECT r.run_date, d.tile_id, count(*) AS late_rows,
       count(DISTINCT d.scene_no) FILTER (WHERE f.first_in >= CAST(r.run_date AS TIMESTAMPTZ)) AS late_scenes
FROM runs r JOIN d ON d.acquired_on >= r.run_date - INTERVAL 12 MONTH AND d.acquired_on < r.run_date
             AND d.ingested_at >= CAST(r.run_date AS TIMESTAMPTZ)
JOIN f USING (scene_no)
GROUP BY r.run_date, d.tile_id"""


def _matched_sql(band: str) -> str:
    return f"""(SELECT min(r.v) FROM r_{band} r JOIN s_{band} s ON s.tile_id = r.tile_id
     WHERE s.tile_id = u.tile_id AND s.scene_no = u.scene_no AND s.v = u.{band} AND r.below * s.size >= s.below * r.size) AS {band}"""


MATCHED_SCENE_PIXELS_SQL = f"""
WITH u AS (SELECT * FROM {_CURRENT_SQL.format(where="")} WHERE pixel_qa & 41 = 0),
{", ".join(f"""r_{b} AS (SELECT DISTINCT tile_id, {b} AS v, CAST(count(*) OVER (PARTITION BY tile_id ORDER BY {b}) AS BIGINT) AS below,
                  count(*) OVER (PARTITION BY tile_id) AS size FROM u WHERE {b} IS NOT NULL),
s_{b} AS (SELECT DISTINCT tile_id, scene_no, {b} AS v, count(*) OVER (PARTITION BY tile_id, scene_no ORDER BY {b}) AS below,
                  count(*) OVER (PARTITION BY tile_id, scene_no) AS size FROM u WHERE {b} IS NOT NULL)""" for b in BANDS)}
SELECT scene_no, tile_id, y, x, {", ".join(_matched_sql(b) for b in BANDS)} FROM u"""
"""Histogram matching of every scene to its tile, stated in plain SQL."""
