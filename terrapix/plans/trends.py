"""Maps compared over the years: corrected histories, unbiased class areas and drift of the composites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapix.functions.geometry import DEFAULT_GRID
from terrapix.functions.pixels import REFLECTANCE_SCALE, as_date
from terrapix.operators.composite import recurring_composite
from terrapix.plans.analysis import ACCURACY_ASSESSMENT_SQL, labelled_pixels
from terrapix.plans.areas import pixel_area_km2
from terrapix.plans.maps import (
    DEFAULT_RUN_DATE, LAND_COVER_MAP_SQL, RECURRING_COMPOSITE_SQL, YEARLY_RUN_DATES, land_cover_map, yearly_land_cover,
)
from terrapix.sources.tables import BANDS, CLASSES, PROB_COLUMNS, read_table


def likeliest_classes(probabilities: Column, change: float) -> Column:
    """The class sequence of greatest weight for an array of class probabilities per date.

    A sequence weighs the product of its classes' probabilities, times
    ``1 - change`` for every class that stays and ``change / 2`` for every one
    that does not.  Of equal weights, the lower class at the first difference wins.
    """
    classes = range(len(CLASSES))

    def follow(before: Column | int, after: int) -> Column:
        return F.when(F.lit(before) == after, F.lit(1.0 - change)).otherwise(F.lit(change / 2))

    def weights(following: Column, p: Column) -> Column:
        """Per class, the greatest weight of a sequence that starts with it, in proportion to the others."""
        best = [F.coalesce(F.greatest(*[follow(k, j) * F.get(following, F.lit(j)) for j in classes]), F.lit(1.0)) * F.get(p, F.lit(k))
                for k in classes]
        return F.array(*best)

    def scaled(w: Column) -> Column:  # long histories would become too small for a double
        return F.transform(w, lambda x: F.coalesce(F.try_divide(x, F.array_max(w)), F.lit(0.0)))

    onwards = F.aggregate(
        F.reverse(probabilities), F.array().cast("array<array<double>>"),
        lambda found, p: F.concat(F.array(scaled(weights(F.get(found, F.lit(0)), p))), found))

    def choose(chosen: Column, w: Column) -> Column:
        last = F.get(chosen, F.size(chosen) - 1)
        reached = F.array(*[F.when(last.isNull(), F.lit(1.0)).otherwise(follow(last, k)) * F.get(w, F.lit(k)) for k in classes])
        return F.concat(chosen, F.array(F.array_position(reached, F.array_max(reached)) - 1))

    return F.aggregate(onwards, F.array().cast("array<bigint>"), choose)


def smooth_history(maps: DataFrame, change: float = 0.01) -> DataFrame:
    """Maps (run_date, y, x, prediction, probabilities) with the class of each pixel's most plausible history.

    Rows without a class are left out, and the dates around them follow each
    other.  A pixel's history has one row per map, so it stays small.
    """
    row = F.struct("run_date", "prediction", F.array(*PROB_COLUMNS).alias("p"))
    pixels = maps.where("prediction IS NOT NULL").groupBy("y", "x").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    smoothed = pixels.withColumn("classes", likeliest_classes(F.col("rows.p"), change))
    return smoothed.select("y", "x", F.explode(F.arrays_zip("rows", "classes")).alias("r")).select(
        F.col("r.rows.run_date").alias("run_date"), "y", "x", F.col("r.rows.prediction").alias("prediction"),
        F.col("r.classes").alias("smoothed"))


def land_cover_history(spark: SparkSession, root: str, change: float = 0.01, run_dates=YEARLY_RUN_DATES) -> DataFrame:
    """The yearly maps without one-off false changes; ``change`` is the chance that a pixel changes in a year."""
    return smooth_history(yearly_land_cover(spark, root, run_dates), change)


def adjusted_class_area(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Area of each class, corrected by the map's errors at ground points, with its standard error.

    The mapped classes are the strata of the estimate.  It is NULL when nothing
    is mapped or a mapped class has no ground point; the standard error also
    when one has a single point.  There is always one row per class.
    """
    classes = range(len(CLASSES))
    labels = labelled_pixels(read_table(spark, root, "label_points")).groupBy("y", "x").agg(
        *[F.count_if(F.col("label_class") == j).alias(f"l{j}") for j in classes])
    mapped = land_cover_map(spark, root, run_date).where("prediction IS NOT NULL").select("y", "x", "prediction")
    per_class = mapped.join(labels, ["y", "x"], "left").groupBy("prediction").agg(
        F.sum(pixel_area_km2(DEFAULT_GRID.lat(F.col("y")))).alias("km2"), *[F.sum(f"l{j}").alias(f"l{j}") for j in classes])

    def of_class(i: int, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("prediction") == i, F.col(column))), F.lit(0))

    one = per_class.agg(*[of_class(i, "km2").alias(f"a{i}") for i in classes],
                        *[of_class(i, f"l{j}").alias(f"n{i}{j}") for i in classes for j in classes])
    total = sum((F.col(f"a{i}") for i in classes), F.lit(0.0))
    points = [sum((F.col(f"n{i}{j}") for j in classes), F.lit(0)) for i in classes]
    rows = []
    for j in classes:
        area, variance = F.lit(0.0), F.lit(0.0)
        for i in classes:
            share, weight = F.try_divide(F.col(f"n{i}{j}"), points[i]), F.try_divide(F.col(f"a{i}"), total)
            unmapped = F.col(f"a{i}") == 0
            area += F.when(unmapped, F.lit(0.0)).otherwise(weight * share)
            variance += F.when(unmapped, F.lit(0.0)).otherwise(
                F.try_divide(weight * weight * share * (1 - share), points[i] - 1))
        known = total > 0
        rows.append(F.struct(
            F.lit(j).cast("bigint").alias("land_class"), F.col(f"a{j}").alias("mapped_km2"),
            F.when(known, total * area).alias("adjusted_km2"), F.when(known, total * F.sqrt(variance)).alias("standard_error_km2"),
            sum((F.col(f"n{i}{j}") for i in classes), F.lit(0)).cast("bigint").alias("points")))
    return one.select(F.inline(F.array(*rows)))


def composite_drift(composites: DataFrame, reference: dt.date, others: list[dt.date]) -> DataFrame:
    """Per band and date of ``others``: how far its values lie from those of the ``reference`` date.

    ``distance`` is the greatest difference between the two cumulative
    distributions.  Pixels are first counted per value: medians of 16-bit
    integers take at most 131,071 values, so what one task orders does not
    grow with the number of pixels.
    """
    dates = [reference, *others]
    # medians are whole or half stored units, so twice their number is exact
    value = F.explode(F.array(*[F.struct(F.lit(b).alias("band"), F.round(F.col(b) * 2 * REFLECTANCE_SCALE).cast("bigint").alias("v"))
                                for b in BANDS])).alias("b")
    counts = composites.select("run_date", value).where("b.v IS NOT NULL").groupBy(
        F.col("b.band").alias("band"), F.col("b.v").alias("v")).agg(
        *[F.count_if(F.col("run_date") == F.lit(d)).alias(f"n{i}") for i, d in enumerate(dates)])
    band, so_far = Window.partitionBy("band"), Window.partitionBy("band").orderBy("v")
    shares = counts.select("*", *[F.try_divide(F.sum(f"n{i}").over(so_far), F.sum(f"n{i}").over(band)).alias(f"s{i}")
                                  for i in range(len(dates))])
    sums = shares.groupBy("band").agg(
        *[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(dates))],
        *[F.sum(F.col("v") * F.col(f"n{i}")).alias(f"t{i}") for i in range(len(dates))],
        *[F.max(F.abs(F.col(f"s{i}") - F.col("s0"))).alias(f"d{i}") for i in range(1, len(dates))])

    def mean(i: int) -> Column:
        return F.try_divide(F.col(f"t{i}"), F.col(f"n{i}"))

    rows = [F.struct(F.lit(d).alias("run_date"), "band", F.col("n0").alias("reference_pixels"), F.col(f"n{i}").alias("pixels"),
                     ((mean(i) - mean(0)) / (2 * REFLECTANCE_SCALE)).alias("mean_change"), F.col(f"d{i}").alias("distance"))
            for i, d in enumerate(others, 1)]
    return sums.select(F.inline(F.array(*rows))).where("reference_pixels > 0 AND pixels > 0")


def feature_drift(spark: SparkSession, root: str, reference="2022-01-01", run_dates=YEARLY_RUN_DATES) -> DataFrame:
    """How far each year's composite has moved from that of the ``reference`` run date, per band."""
    reference = as_date(reference)
    others = sorted({as_date(d) for d in run_dates} - {reference})
    composites = recurring_composite(read_table(spark, root, "scene_pixels"), [reference, *others])
    return composite_drift(composites, reference, others)


ADJUSTED_CLASS_AREA_SQL = f"""
WITH k AS (SELECT unnest([0, 1, 2]) AS c),
area AS (SELECT prediction AS i, sum((111.31949 / 4096) * (111.31949 / 4096) * cos(radians(-17.5 - (y + 0.5) / 4096))) AS km2
         FROM ({LAND_COVER_MAP_SQL}) WHERE prediction IS NOT NULL GROUP BY ALL),
acc AS ({ACCURACY_ASSESSMENT_SQL}),
n AS (SELECT a.c AS i, b.c AS j, coalesce(sum(points), 0) AS nij, coalesce(any_value(km2), 0) AS km2
      FROM k a CROSS JOIN k b LEFT JOIN acc ON predicted_class = a.c AND label_class = b.c LEFT JOIN area ON area.i = a.c GROUP BY ALL),
s AS (SELECT *, sum(nij) OVER (PARTITION BY i) AS ni, sum(km2) OVER (PARTITION BY j) AS total FROM n),
t AS (SELECT j, any_value(total) AS total, sum(km2 / total * nij / ni) FILTER (km2 > 0) AS share,
             sum((km2 / total) * (km2 / total) * (nij / ni) * (1 - nij / ni) / nullif(ni - 1, 0)) FILTER (km2 > 0) AS variance,
             min(ni) FILTER (km2 > 0) AS fewest, sum(nij) AS points FROM s GROUP BY j)
SELECT CAST(j AS BIGINT) AS land_class, coalesce(km2, 0) AS mapped_km2,
       CASE WHEN total > 0 AND fewest > 0 THEN total * share END AS adjusted_km2,
       CASE WHEN total > 0 AND fewest > 1 THEN total * sqrt(variance) END AS standard_error_km2, CAST(points AS BIGINT) AS points
FROM t LEFT JOIN area ON area.i = t.j"""
"""Class areas of the 2024 map corrected by its errors, stated in plain SQL."""

FEATURE_DRIFT_SQL = f"""
WITH c AS (UNPIVOT (SELECT run_date, B2, B3, B4, B5, B6, B7 FROM ({RECURRING_COMPOSITE_SQL})) ON B2, B3, B4, B5, B6, B7
           INTO NAME band VALUE v),
pair AS (SELECT d.run_date AS other, band, v, c.run_date = d.run_date AS own
         FROM c JOIN (SELECT DISTINCT run_date FROM c WHERE run_date <> DATE '2022-01-01') d
           ON c.run_date IN (d.run_date, DATE '2022-01-01')),
steps AS (SELECT *, count(*) FILTER (own) OVER w AS a, count(*) FILTER (NOT own) OVER w AS b,
                 count(*) FILTER (own) OVER p AS na, count(*) FILTER (NOT own) OVER p AS nb
          FROM pair WINDOW w AS (PARTITION BY other, band ORDER BY v), p AS (PARTITION BY other, band))
SELECT other AS run_date, band, any_value(nb) AS reference_pixels, any_value(na) AS pixels,
       avg(v) FILTER (own) - avg(v) FILTER (NOT own) AS mean_change, max(abs(a / na - b / nb)) AS distance
FROM steps WHERE na > 0 AND nb > 0 GROUP BY other, band"""
"""Drift of the yearly composites from that of 2022, stated in plain SQL."""
