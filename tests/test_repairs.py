"""Small hand-worked cases of rules that larger tables rarely touch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from terrapix.operators.components import connected_components
from terrapix.operators.grid import patch_cells
from terrapix.plans import analysis, pipeline
from terrapix.plans.records import with_ordinals
from terrapix.plans.scenes import merge_catalog
from terrapix.session import scratch_folder
from terrapix.sources.tables import read_table

from .conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("edges", [[(1, 4), (4, 3), (3, 5), (5, 2)], [(1, 10), (10, 20), (20, 21), (21, 22), (22, 12), (12, 3)]])
def test_long_paths_are_one_component(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert sorted(r["node"] for r in rows) == sorted({n for e in edges for n in e})
    assert {r["root"] for r in rows} == {1}


def test_records_whose_key_has_no_digits_keep_their_row(spark):
    files = ["b/t/2024-01-01/download/image_.tfrecord.gz", "b/t/2024-01-01/download/image_00000.tfrecord.gz"]
    got = with_ordinals(spark.createDataFrame([(f, 10) for f in files], "file string, end_offset long")).collect()
    assert {r["file"]: r["ordinal"] for r in got} == {files[0]: 0, files[1]: 1}


def test_tiles_smaller_than_a_patch_have_no_whole_patches(spark):
    tiles = read_table(spark, data_dir("odd"), "tiles").limit(2)
    assert patch_cells(tiles, 256, 256, edge="drop").count() == 0


def test_export_refuses_to_leave_files_of_an_earlier_one(spark):
    root, out = data_dir("odd"), scratch_folder(spark, "test-export-again")
    pipeline.export_composite_shards(spark, root, out, pw=16, ph=8, cap=1)
    with pytest.raises(ValueError, match="earlier export left files"):
        pipeline.export_composite_shards(spark, root, out, pw=16, ph=8)


def test_publishing_without_complete_runs_gives_no_rows(spark):
    root, out = data_dir("sf0.001"), scratch_folder(spark, "test-publish-none")
    runs = read_table(spark, root, "export_runs").withColumn("sidecar_path", F.lit(None).cast("string"))
    from terrapix.functions.model import load_model

    rows = pipeline.publish(spark, read_table(spark, root, "patch_records"), runs, read_table(spark, root, "tiles"),
                            load_model(spark, root), f"{out}/published", f"{out}/report")
    assert rows.count() == 0


def test_catalog_merge_can_be_repeated(spark):
    rows, table = read_table(spark, data_dir("odd"), "scene_catalog"), scratch_folder(spark, "test-catalog")
    once = sorted(merge_catalog(spark, rows, table).collect())
    assert sorted(merge_catalog(spark, rows, table).collect()) == once


def test_publication_report_matches_published_images(spark):
    root = data_dir("odd")
    report = pipeline.run_publication_report(spark, root).collect()
    assert len(report) == read_table(spark, root, "export_runs").count()
    published = {(r["tile_id"], r["run_date"]) for r in report if r["status"] == "published"}
    images = pipeline.publish_predictions(spark, root).select("tile_id", "time_start").distinct().collect()
    assert {(r["tile_id"], r["time_start"]) for r in images} == published
    winners = {r["run_id"] for r in report if r["status"] == "published"}
    assert all((r["superseded_by"] in winners) == (r["status"] == "superseded") for r in report)


def test_overview_levels_keep_all_pixels(spark):
    rows = analysis.map_overviews(spark, data_dir("sf0.001"), levels=3).groupBy("run_date", "level").agg(
        F.sum("pixels").alias("p"), F.sum("classified").alias("c")).collect()
    assert len({(r["run_date"], r["p"], r["c"]) for r in rows}) == len(rows) / 3


def test_sensor_agreement_matches_sql(spark):
    root = data_dir("odd")
    assert_same(analysis.sensor_agreement(spark, root), duck(root), analysis.SENSOR_AGREEMENT_SQL, rel=1e-6)
