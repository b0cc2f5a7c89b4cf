"""Jobs that look beyond a pixel's own composite, against plain SQL and plain Python."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrapix.functions.projection import UTM_36_SOUTH
from terrapix.operators.composite import recurring_composite, scheduled_composites
from terrapix.plans.analysis import POINT_IN_TIME_FEATURES_SQL, normalized_label, point_in_time_features
from terrapix.plans.areas import AREA_FIRST_YEAR_SQL, area_first_year
from terrapix.plans.context import context_land_cover_map, metric_land_cover_map
from terrapix.plans.maps import YEARLY_RUN_DATES, land_cover_map
from terrapix.plans.regions import stored_network
from terrapix.plans.scenes import MATCHED_SCENE_PIXELS_SQL, matched_scene_pixels
from terrapix.session import scratch_folder
from terrapix.sources.archive import files_near, write_archive
from terrapix.sources.tables import read_table

from .conftest import assert_same, data_dir, duck, rows_of


@pytest.mark.parametrize("job, sql", [(area_first_year, AREA_FIRST_YEAR_SQL), (point_in_time_features, POINT_IN_TIME_FEATURES_SQL),
                                      (matched_scene_pixels, MATCHED_SCENE_PIXELS_SQL)])
def test_jobs_equal_their_sql(spark, job, sql):
    assert_same(job(spark, data_dir("odd")), duck(data_dir("odd")), sql)


def test_archive_queries_read_only_files_near_the_areas(spark):
    root, folder = data_dir("sf0.01"), scratch_folder(spark, "test-archive")
    write_archive(read_table(spark, root, "scene_pixels"), folder, rows_per_file=500)
    assert rows_of(area_first_year(spark, root, folder)) == rows_of(area_first_year(spark, root))
    month = F.col("acquired_on").between("2023-02-01", "2023-02-28")
    y, x = read_table(spark, root, "scene_pixels").where(month).select("y", "x").first()
    place = spark.createDataFrame([(y, y + 5, x, x + 5, dt.date(2023, 2, 3), dt.date(2023, 3, 4))],
                                  "y0 int, y1 int, x0 int, x1 int, first_on date, last_on date")
    near, everything = files_near(spark, folder, place), spark.read.parquet(f"{folder}/index")
    assert {r["month"] for r in near.collect()} <= {dt.date(2023, 2, 1), dt.date(2023, 3, 1)}
    assert 0 < near.count() < everything.count() / 10


def test_composites_for_a_table_of_run_dates(spark):
    pixels = read_table(spark, data_dir("sf0.001"), "scene_pixels")
    dates = [*YEARLY_RUN_DATES, dt.date(2024, 2, 29), dt.date(2023, 7, 15)]
    schedule = spark.createDataFrame([(d,) for d in dates], "run_date date")
    assert rows_of(scheduled_composites(pixels, schedule)) == rows_of(recurring_composite(pixels, dates))


def _northing(lat):
    """Metres north of the false origin on the central meridian: the meridian's arc, summed numerically."""
    e2 = (1 / 298.257223563) * (2 - 1 / 298.257223563)
    steps = np.linspace(0, math.radians(lat), 200_001)
    arc = np.trapezoid(6378137.0 * (1 - e2) / (1 - e2 * np.sin(steps) ** 2) ** 1.5, steps)
    return 10_000_000 + 0.9996 * arc


def test_projection(spark):
    points = spark.createDataFrame([(33.0, -17.5), (31.2512, -17.6), (35.9, -79.0), (30.1, -0.01)], "lon double, lat double")
    east, north = UTM_36_SOUTH.project(F.col("lon"), F.col("lat"))
    rows = points.withColumn("e", east).withColumn("n", north)
    lon, lat = UTM_36_SOUTH.unproject(F.col("e"), F.col("n"))
    rows = rows.withColumn("lon2", lon).withColumn("lat2", lat).collect()
    assert abs(rows[0]["e"] - 500_000) < 1e-6 and abs(rows[0]["n"] - _northing(-17.5)) < 1e-3
    for r in rows:
        assert abs(r["lon"] - r["lon2"]) < 1e-9 and abs(r["lat"] - r["lat2"]) < 1e-9


@pytest.mark.parametrize("cell", [30.0, 9.0, 100.0])
def test_metric_map_takes_the_pixel_of_every_centre(spark, cell):
    root = data_dir("sf0.001")
    pixels = {(r["y"], r["x"]): r["prediction"] for r in land_cover_map(spark, root).collect()}
    found = {(r["grid_row"], r["grid_col"]): (r["y"], r["x"], r["prediction"]) for r in metric_land_cover_map(spark, root, cell=cell).collect()}
    rows, columns = [r for r, _ in found], [c for _, c in found]
    centres = spark.range(min(rows) - 2, min(rows) + 60).withColumnRenamed("id", "r").withColumn(
        "c", F.explode(F.sequence(F.lit(min(columns) - 2), F.lit(min(columns) + 60))))
    lon, lat = UTM_36_SOUTH.unproject((F.col("c") + 0.5) * cell, (F.col("r") + 0.5) * cell)
    expected = {}
    for r in centres.select("r", "c", lon.alias("lon"), lat.alias("lat")).collect():
        pixel = math.floor((-17.5 - r["lat"]) * 4096), math.floor((r["lon"] - 31.25) * 4096)
        if pixel in pixels:
            expected[r["r"], r["c"]] = (*pixel, pixels[pixel])
    inside = {k: v for k, v in found.items() if k[0] < min(rows) + 60 and k[1] <= min(columns) + 60}
    assert inside == expected


def test_labels_match_whatever_their_accents(spark):
    labels = [("wāter", 2), (" WÁTER ", 2), ("Végétation", 1), ("bare soil", 0), ("watery", None), (None, None)]
    rows = spark.createDataFrame(labels, "label string, expected long").select("expected", normalized_label(F.col("label")).alias("found"))
    assert all(r["expected"] == r["found"] for r in rows.collect())
