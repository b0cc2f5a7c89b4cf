from pyspark.sql import functions as F

from terrapix.operators.composite import recurring_composite
from terrapix.plans.maps import YEARLY_RUN_DATES
from terrapix.session import scratch_folder
from terrapix.sources.tables import read_table
from terrapix.streaming.composites import (
    COMPOSITE_REVISIONS_SQL, changed_values, composite_revisions, start_composites, stored_composites,
)

from .conftest import assert_same, data_dir, duck, rows_of


def test_changes_since_each_run(spark):
    assert_same(composite_revisions(spark, data_dir("odd")), duck(data_dir("odd")), COMPOSITE_REVISIONS_SQL)


def test_deliveries_in_several_files(spark, tmp_path):
    """The table may be a folder of files as well as one file."""
    read_table(spark, data_dir("odd"), "scene_pixels").repartition(3).write.parquet(f"{tmp_path}/scene_pixels.parquet")
    assert_same(composite_revisions(spark, str(tmp_path)), duck(data_dir("odd")), COMPOSITE_REVISIONS_SQL)


def test_updates_in_any_order_equal_a_full_run(spark):
    """Deliveries arrive newest first, over restarts and with a file that comes twice."""
    pixels = read_table(spark, data_dir("sf0.001"), "scene_pixels")
    base = scratch_folder(spark, "test-composites")

    def arrive(rows, name):
        rows.coalesce(1).write.parquet(f"{base}/in/{name}")
        start_composites(spark, f"{base}/in", f"{base}/out", f"{base}/checkpoint", max_files_per_trigger=1).awaitTermination()

    late = F.year("ingested_at") >= 2024
    arrive(pixels.where(late), "a")
    arrive(pixels.where(~late), "b")
    before = spark.read.parquet(f"{base}/out/composites").count()
    # one scene pixel corrected: only this pixel is computed again, for the one run date whose year holds it
    row = pixels.where("acquired_on >= '2023-01-01' AND acquired_on < '2024-01-01' AND pixel_qa & 41 = 0").orderBy("obs_id").limit(1)
    corrected = row.withColumns({"obs_id": F.lit(10**12), "ingested_at": F.lit("2030-01-01").cast("timestamp"), "B3": F.lit(4321)})
    arrive(corrected, "c")
    assert spark.read.parquet(f"{base}/out/composites").count() == before + 1
    arrive(pixels.where(late), "again")
    everything = pixels.unionByName(corrected)
    assert rows_of(stored_composites(spark, f"{base}/out")) == rows_of(
        recurring_composite(everything, YEARLY_RUN_DATES).select(*stored_composites(spark, f"{base}/out").columns))
    assert changed_values(spark, f"{base}/out").where("run_date = '2024-01-01' AND band = 'B3'").count() > 0
