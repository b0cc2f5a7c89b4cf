import pytest
from pyspark.sql import functions as F

from terrapix.plans import maps, pipeline, scenes
from terrapix.sources.tables import read_table

from .conftest import assert_same, data_dir, duck

CASES = [
    ("trailing_date_filter", scenes.TRAILING_DATE_FILTER_SQL),
    ("qa_clear_flag", scenes.QA_CLEAR_FLAG_SQL),
    ("apply_mask", scenes.APPLY_MASK_SQL),
    ("band_select", scenes.BAND_SELECT_SQL),
    ("reflectance_scale", scenes.REFLECTANCE_SCALE_SQL),
    ("scene_preprocess", scenes.SCENE_PREPROCESS_SQL),
    ("pixel_dedup", scenes.PIXEL_DEDUP_SQL),
    ("pixel_quarantine", scenes.PIXEL_QUARANTINE_SQL),
    ("scene_catalog_upsert", scenes.SCENE_CATALOG_UPSERT_SQL),
    ("scene_cloud_filter", scenes.SCENE_CLOUD_FILTER_SQL),
    ("scene_clear_fraction", scenes.SCENE_CLEAR_FRACTION_SQL),
    ("clear_observation_count", scenes.CLEAR_OBSERVATION_COUNT_SQL),
    ("tile_coverage", scenes.TILE_COVERAGE_SQL),
    ("ingest_lag", scenes.INGEST_LAG_SQL),
    ("ndvi_time_series", scenes.NDVI_TIME_SERIES_SQL),
    ("late_scene_backfill", scenes.LATE_SCENE_BACKFILL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_scene_jobs_match_sql(spark, name, sql):
    root = data_dir("odd")
    assert_same(getattr(scenes, name)(spark, root), duck(root), sql)


def test_scene_scan_keeps_repeats(spark):
    root = data_dir("odd")
    assert scenes.scene_scan(spark, root).count() == duck(root).execute("SELECT count(*) FROM scene_pixels").fetchall()[0][0]


def test_scene_scan_names_a_mismatched_file(spark, tmp_path):
    bad = tmp_path / "scene_pixels.parquet"
    spark.range(3).selectExpr("id AS obs_id", "CAST(id AS STRING) AS y").write.parquet(str(bad))
    with pytest.raises(ValueError, match="part-"):
        scenes.scene_scan(spark, str(tmp_path))


def test_late_deliveries_reach_the_published_maps(spark, tmp_path):
    """The table starts with complete runs' images, and with an image of a date that has no late delivery."""
    root, table = data_dir("sf0.001"), f"{tmp_path}/published"
    first = pipeline.publish_predictions(spark, root)
    other = first.limit(5).withColumn("time_start", F.lit("2019-01-01").cast("date"))
    pipeline.publish_table(first.unionByName(other), table)
    late = {(r["run_date"], r["tile_id"]) for r in scenes.late_scene_backfill(spark, root, table=table).collect()}
    published = spark.read.schema(first.schema).parquet(table).select(*first.columns)
    assert late and published.where("time_start = '2019-01-01'").count() == 5
    sizes = {r["tile_id"]: r["width"] * r["height"] for r in read_table(spark, root, "tiles").collect()}
    maps_now = {(r["run_date"], r["y"], r["x"]): r for r in maps.yearly_land_cover(spark, root).collect()}
    before, after = {}, {}
    for rows, df in ((before, first), (after, published.where("time_start > '2019-01-01'"))):
        for r in df.collect():
            rows.setdefault((r["time_start"], r["tile_id"]), {})[r["y"], r["x"]] = r
    assert late <= set(after) and all(after[k] == before[k] for k in set(before) - late)
    for date, tile in late:
        assert len(after[date, tile]) == sizes[tile]
        for (y, x), r in after[date, tile].items():
            now = maps_now.get((date, y, x))
            assert r["prediction"] == (now and now["prediction"])
            assert r["bare_prob"] == (now and now["bare_prob"] and pytest.approx(now["bare_prob"], abs=1e-6))
            if (y, x) in before.get((date, tile), {}):
                old = before[date, tile][y, x]
                assert (r["lon"], r["lat"]) == pytest.approx((old["lon"], old["lat"]), abs=1e-12)
