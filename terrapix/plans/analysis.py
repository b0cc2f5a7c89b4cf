"""Analyses of land-cover maps: change, transitions, smoothing and accuracy against ground points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions.geometry import DEFAULT_GRID
from terrapix.functions.model import load_model
from terrapix.functions.pixels import as_date, ndvi_double, usable_flag
from terrapix.operators.catalog import current_catalog
from terrapix.operators.classify import classify
from terrapix.operators.composite import composites_at, recurring_composite
from terrapix.operators.deliveries import current_deliveries
from terrapix.plans.maps import (
    DEFAULT_RUN_DATE, LAND_COVER_MAP_SQL as _MAP_2024, YEARLY_LAND_COVER_SQL as _YEARLY, YEARLY_RUN_DATES,
    _classified_sql, land_cover_map, recurring_composite_sql, yearly_land_cover,
)
from terrapix.sources.tables import BANDS, CLASSES, PROB_COLUMNS, read_table

LABEL_CODES = {"bare": 0, "bare soil": 0, "vegetation": 1, "veg": 1, "water": 2}
"""Ground-truth label spellings and the class index each one means."""

def land_cover_change(spark: SparkSession, root: str, from_date="2023-01-01", to_date=DEFAULT_RUN_DATE,
                      version: int | None = None) -> DataFrame:
    """Pixels whose class differs between two maps, with each class's probability.

    Both maps come from one pass over the deliveries, and both sides stay
    partitioned by pixel, so pairing them needs no further shuffle.
    """
    r1, r2 = as_date(from_date), as_date(to_date)
    model = load_model(spark, root, version)
    maps = classify(recurring_composite(read_table(spark, root, "scene_pixels"), [r1, r2]), model,
                    ["run_date", "y", "x"])
    prob = F.element_at(F.array(*PROB_COLUMNS), (F.col("prediction") + 1).cast("int"))
    m = maps.where(F.col("prediction").isNotNull()).select("run_date", "y", "x", "prediction", prob.alias("p"))
    pair = m.groupBy("y", "x").agg(
        F.max(F.when(F.col("run_date") == F.lit(r1), F.struct("prediction", "p"))).alias("a"),
        F.max(F.when(F.col("run_date") == F.lit(r2), F.struct("prediction", "p"))).alias("b"))
    return pair.where(F.col("a").isNotNull() & F.col("b").isNotNull()
                      & (F.col("a.prediction") != F.col("b.prediction"))).select(
        "y", "x", F.col("a.prediction").alias("from_class"), F.col("b.prediction").alias("to_class"),
        F.col("a.p").alias("from_prob"), F.col("b.p").alias("to_prob"))


def class_transition_matrix(spark: SparkSession, root: str, run_dates=YEARLY_RUN_DATES) -> DataFrame:
    """Pixel counts by class in one yearly map and class in the next, for consecutive run dates."""
    dates = sorted(as_date(d) for d in run_dates)
    maps = yearly_land_cover(spark, root, dates).where(F.col("prediction").isNotNull())
    roles = []
    for a, b in zip(dates, dates[1:]):
        roles.append(F.when(F.col("run_date") == F.lit(a), F.struct(F.lit(a).alias("f"), F.lit(b).alias("t"), F.lit(0).alias("role"))))
        roles.append(F.when(F.col("run_date") == F.lit(b), F.struct(F.lit(a).alias("f"), F.lit(b).alias("t"), F.lit(1).alias("role"))))
    if not roles:
        return spark.createDataFrame([], "from_date date, to_date date, from_class bigint, to_class bigint, pixels bigint")
    e = maps.select("y", "x", "prediction", F.explode(F.filter(F.array(*roles), lambda s: s.isNotNull())).alias("r"))
    per_pixel = e.groupBy(F.col("r.f").alias("from_date"), F.col("r.t").alias("to_date"), "y", "x").agg(
        F.max(F.when(F.col("r.role") == 0, F.col("prediction"))).alias("from_class"),
        F.max(F.when(F.col("r.role") == 1, F.col("prediction"))).alias("to_class"))
    both = per_pixel.where(F.col("from_class").isNotNull() & F.col("to_class").isNotNull())
    return both.groupBy("from_date", "to_date", "from_class", "to_class").agg(F.count(F.lit(1)).alias("pixels"))


def majority_filter(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each classified pixel's most frequent class in its 3 x 3 neighbourhood (own class wins ties)."""
    m = land_cover_map(spark, root, run_date).where(F.col("prediction").isNotNull()).select("y", "x", "prediction")
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    votes = m.select(F.explode(offsets).alias("o"), "y", "x", "prediction").select(
        (F.col("y") + F.col("o.dy")).alias("y"), (F.col("x") + F.col("o.dx")).alias("x"), F.col("prediction").alias("vote"),
        F.when((F.col("o.dy") == 0) & (F.col("o.dx") == 0), F.col("prediction")).alias("own"))
    # a pixel's vote for itself carries its class, so the map is built only once
    j = votes.groupBy("y", "x").agg(
        F.max("own").alias("prediction"),
        *[F.count_if(F.col("vote") == k).alias(f"n{k}") for k in range(len(CLASSES))]).where("prediction IS NOT NULL")
    n = [F.col(f"n{k}") for k in range(len(CLASSES))]
    top = F.greatest(*n)
    own = F.element_at(F.array(*n), (F.col("prediction") + 1).cast("int"))
    lowest = F.when(n[0] == top, 0).when(n[1] == top, 1).otherwise(2).cast("bigint")
    return j.select("y", "x", "prediction", F.when(own == top, F.col("prediction")).otherwise(lowest).alias("smoothed"))


def normalized_label(label) -> F.Column:
    """The class index of a label, whatever its case, accents and surrounding spaces (NULL when unknown)."""
    clean = F.collate(F.trim(label), "UNICODE_CI_AI")
    code = None
    for text, k in LABEL_CODES.items():
        code = (F.when(clean == text, F.lit(k)) if code is None else code.when(clean == text, F.lit(k)))
    return code.cast("bigint")


def labelled_pixels(points: DataFrame) -> DataFrame:
    """Ground points with a known class, placed in their pixel: point_id, label_class, y, x."""
    g = DEFAULT_GRID
    return points.select("point_id", normalized_label(F.col("label")).alias("label_class"),
                         g.y_of(F.col("lat")).alias("y"), g.x_of(F.col("lon")).alias("x")) \
                 .where(F.col("label_class").isNotNull())


def accuracy_assessment(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Confusion matrix of a land-cover map against labelled ground points."""
    m = land_cover_map(spark, root, run_date).where(F.col("prediction").isNotNull()).select("y", "x", "prediction")
    pts = labelled_pixels(read_table(spark, root, "label_points"))
    return pts.join(m, ["y", "x"]).groupBy("label_class", F.col("prediction").alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("points"))


# Plain-SQL statements with the default parameters.

_MAPS_2023_2024 = _classified_sql(recurring_composite_sql([dt.date(2023, 1, 1), dt.date(2024, 1, 1)]), "run_date, y, x")

LAND_COVER_CHANGE_SQL = f"""
WITH m AS ({_MAPS_2023_2024}),
a AS (SELECT * FROM m WHERE run_date = DATE '2023-01-01' AND prediction IS NOT NULL),
b AS (SELECT * FROM m WHERE run_date = DATE '2024-01-01' AND prediction IS NOT NULL)
SELECT a.y, a.x, a.prediction AS from_class, b.prediction AS to_class,
       [a.bare_prob, a.veg_prob, a.water_prob][a.prediction + 1] AS from_prob,
       [b.bare_prob, b.veg_prob, b.water_prob][b.prediction + 1] AS to_prob
FROM a JOIN b ON a.y = b.y AND a.x = b.x WHERE a.prediction <> b.prediction"""
"""Pixels that changed class between the 2023 and 2024 maps, stated in plain SQL."""

CLASS_TRANSITION_MATRIX_SQL = f"""
WITH m AS ({_YEARLY}),
c AS (SELECT * FROM m WHERE prediction IS NOT NULL)
SELECT a.run_date AS from_date, b.run_date AS to_date, a.prediction AS from_class, b.prediction AS to_class,
       count(*) AS pixels
FROM c a JOIN c b ON a.y = b.y AND a.x = b.x AND b.run_date = CAST(a.run_date + INTERVAL 1 YEAR AS DATE)
GROUP BY ALL"""
"""Class transitions between consecutive yearly maps, stated in plain SQL."""

MAJORITY_FILTER_SQL = f"""
WITH m AS (SELECT * FROM ({_MAP_2024}) WHERE prediction IS NOT NULL),
n AS (SELECT a.y, a.x, a.prediction,
             count(*) FILTER (WHERE b.prediction = 0) AS n0, count(*) FILTER (WHERE b.prediction = 1) AS n1,
             count(*) FILTER (WHERE b.prediction = 2) AS n2
      FROM m a JOIN m b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1
      GROUP BY a.y, a.x, a.prediction)
SELECT y, x, prediction,
       CAST(CASE WHEN [n0, n1, n2][prediction + 1] = greatest(n0, n1, n2) THEN prediction
                 WHEN n0 = greatest(n0, n1, n2) THEN 0 WHEN n1 = greatest(n0, n1, n2) THEN 1 ELSE 2 END AS BIGINT) AS smoothed
FROM n"""
"""3 x 3 majority smoothing of the 2024 map, stated in plain SQL."""

ACCURACY_ASSESSMENT_SQL = f"""
WITH m AS (SELECT * FROM ({_MAP_2024}) WHERE prediction IS NOT NULL),
l AS (SELECT point_id, lower(trim(strip_accents(label))) AS lab,
             CAST(floor((lon - 31.25) * 4096) AS INT) AS x, CAST(floor((-17.5 - lat) * 4096) AS INT) AS y
      FROM label_points),
c AS (SELECT point_id, x, y, CASE lab WHEN 'bare' THEN 0 WHEN 'bare soil' THEN 0 WHEN 'vegetation' THEN 1
                                      WHEN 'veg' THEN 1 WHEN 'water' THEN 2 END AS label_class FROM l)
SELECT CAST(c.label_class AS BIGINT) AS label_class, m.prediction AS predicted_class, count(*) AS points
FROM c JOIN m ON m.y = c.y AND m.x = c.x WHERE c.label_class IS NOT NULL GROUP BY ALL"""
"""Confusion matrix of the 2024 map against ground points, stated in plain SQL."""


def map_overviews(spark: SparkSession, root: str, levels: int = 6) -> DataFrame:
    """Coarser levels of every yearly map: a cell of level L covers 2^L x 2^L pixels.

    The class of a cell is the most frequent one among its pixels (the lowest
    on ties).  Pixels are summed into 2 x 2 cells first; all levels add those up.
    """
    maps = yearly_land_cover(spark, root)
    classes = [F.count_if(F.col("prediction") == k).alias(f"n{k}") for k in range(len(PROB_COLUMNS))]
    known = F.col("prediction").isNotNull()
    small = maps.groupBy("run_date", F.shiftright("y", 1).alias("y"), F.shiftright("x", 1).alias("x")).agg(
        F.count(F.lit(1)).alias("pixels"), *classes, *[F.sum(F.when(known, F.col(p))).alias(p) for p in PROB_COLUMNS])
    level = F.explode(F.sequence(F.lit(1), F.lit(levels))).alias("level")
    counts = [f"n{k}" for k in range(len(PROB_COLUMNS))]
    cells = small.select("*", level).groupBy(
        "run_date", "level", F.expr("shiftright(y, level - 1)").alias("cell_y"),
        F.expr("shiftright(x, level - 1)").alias("cell_x")).agg(*[F.sum(c).alias(c) for c in ("pixels", *counts, *PROB_COLUMNS)])
    classified = sum((F.col(c) for c in counts[1:]), F.col(counts[0]))
    ranked = F.array(*counts)
    return cells.withColumn("classified", classified).select(
        "run_date", "level", "cell_y", "cell_x", "pixels", "classified",
        F.when(F.col("classified") > 0, F.array_position(ranked, F.array_max(ranked)) - 1).alias("prediction"),
        *[F.try_divide(F.col(p), F.col("classified")).alias(p) for p in PROB_COLUMNS])


def sensor_agreement(spark: SparkSession, root: str, gap: int = 3) -> DataFrame:
    """Per pair of sensors and band: how their reflectance compares where both saw a pixel within ``gap`` days.

    Observations meet through time steps of ``gap`` days, so a long series is
    never paired with itself as a whole.
    """
    sensors = current_catalog(read_table(spark, root, "scene_catalog")).select("scene_no", "sensor")
    seen = current_deliveries(read_table(spark, root, "scene_pixels"), by_pixel=False).where(usable_flag("pixel_qa")).join(
        sensors, "scene_no")
    step = F.floor(F.unix_date("acquired_on") / max(gap, 1))
    a = seen.select("y", "x", step.alias("step"), F.col("acquired_on").alias("on_a"), F.col("sensor").alias("sensor_a"),
                    *[F.col(b).cast("double").alias(f"a_{b}") for b in BANDS])
    b = seen.select("y", "x", F.explode(F.array(step - 1, step, step + 1)).alias("step"), F.col("acquired_on").alias("on_b"),
                    F.col("sensor").alias("sensor_b"), *[F.col(b).cast("double").alias(f"b_{b}") for b in BANDS])
    pairs = a.join(b, ["y", "x", "step"]).where(
        (F.col("sensor_a") < F.col("sensor_b")) & (F.abs(F.date_diff("on_a", "on_b")) <= gap))
    values = F.explode(F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"a_{b}").alias("a"), F.col(f"b_{b}").alias("b"))
                                 for b in BANDS])).alias("v")
    return pairs.select("sensor_a", "sensor_b", values).where("v.a IS NOT NULL AND v.b IS NOT NULL").groupBy(
        "sensor_a", "sensor_b", F.col("v.band").alias("band")).agg(
        F.count(F.lit(1)).alias("pairs"), (F.avg(F.col("v.b") - F.col("v.a")) / 1e4).alias("mean_difference"),
        F.regr_slope("v.b", "v.a").alias("slope"), (F.regr_intercept("v.b", "v.a") / 1e4).alias("intercept"))


SENSOR_AGREEMENT_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scene_no, y, x
                                   ORDER BY ingested_at DESC, obs_id DESC) AS rn FROM scene_pixels) WHERE rn = 1 AND pixel_qa & 41 = 0),
cat AS (SELECT scene_no, arg_max(sensor, (processing_version, processed_at)) AS sensor FROM scene_catalog GROUP BY scene_no),
seen AS (SELECT y, x, acquired_on, sensor, unnest([
           {'band': 'B2', 'v': B2}, {'band': 'B3', 'v': B3}, {'band': 'B4', 'v': B4},
           {'band': 'B5', 'v': B5}, {'band': 'B6', 'v': B6}, {'band': 'B7', 'v': B7}]) AS o FROM cur JOIN cat USING (scene_no))
SELECT a.sensor AS sensor_a, b.sensor AS sensor_b, a.o.band AS band, count(*) AS pairs,
       avg(b.o.v - a.o.v) / 1e4 AS mean_difference, regr_slope(b.o.v, a.o.v) AS slope,
       regr_intercept(b.o.v, a.o.v) / 1e4 AS intercept
FROM seen a JOIN seen b ON a.y = b.y AND a.x = b.x AND a.sensor < b.sensor AND a.o.band = b.o.band
                       AND abs(a.acquired_on - b.acquired_on) <= 3
WHERE a.o.v IS NOT NULL AND b.o.v IS NOT NULL GROUP BY ALL"""
"""Agreement of sensors within three days, stated in plain SQL."""


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled ground point with the composite of its pixel for the year before its own observation date."""
    points = read_table(spark, root, "label_points")
    labelled = labelled_pixels(points).join(points.select("point_id", "observed_on"), "point_id")
    composites = composites_at(read_table(spark, root, "scene_pixels"), labelled.withColumnRenamed("observed_on", "run_date"))
    return labelled.join(composites.withColumnRenamed("run_date", "observed_on"), ["y", "x", "observed_on"]).select(
        "point_id", "observed_on", "label_class", "y", "x", *BANDS, ndvi_double(F.col("B4"), F.col("B5")).alias("ndvi"), "clear_count")


_LABEL_CASE = "CASE lower(trim(strip_accents(label))) WHEN 'bare' THEN 0 WHEN 'bare soil' THEN 0 WHEN 'vegetation' THEN 1 WHEN 'veg' THEN 1 WHEN 'water' THEN 2 END"

POINT_IN_TIME_FEATURES_SQL = f"""
WITH l AS (SELECT point_id, observed_on, CAST({_LABEL_CASE} AS BIGINT) AS label_class, CAST(floor((-17.5 - lat) * 4096) AS INT) AS y,
                  CAST(floor((lon - 31.25) * 4096) AS INT) AS x FROM label_points),
c AS (SELECT l.*, p.* EXCLUDE (y, x), row_number() OVER (PARTITION BY point_id, scene_no ORDER BY ingested_at DESC, obs_id DESC) AS rn
      FROM l JOIN scene_pixels p ON p.y = l.y AND p.x = l.x AND acquired_on >= observed_on - INTERVAL 12 MONTH AND acquired_on < observed_on
      WHERE label_class IS NOT NULL),
m AS (SELECT point_id, observed_on, label_class, y, x,
             {", ".join(f"median(CASE WHEN pixel_qa & 41 = 0 THEN CAST({b} AS DOUBLE) END) / 1e4 AS {b}" for b in BANDS)},
             count(*) FILTER (WHERE pixel_qa & 41 = 0) AS clear_count FROM c WHERE rn = 1 GROUP BY ALL)
SELECT point_id, observed_on, label_class, y, x, B2, B3, B4, B5, B6, B7,
       CASE WHEN B5 + B4 <> 0 THEN (B5 - B4) / (B5 + B4) END AS ndvi, clear_count FROM m"""
"""Ground points with the composite before their own date, stated in plain SQL."""
