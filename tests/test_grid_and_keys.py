import pytest
from pyspark.sql import functions as F

from terrapix.functions import keys
from terrapix.operators import grid as G
from terrapix.plans import grid, records
from terrapix.sources.tables import BANDS, read_table

from .conftest import data_dir, rows_of


@pytest.mark.parametrize("edge", ["pad", "drop"])
def test_patch_tile_explodes_back_to_densified_grid(spark, edge):
    root = data_dir("odd")
    pw, ph = 8, 3
    patches = grid.patch_tile(spark, root, pw=pw, ph=ph, edge=edge)
    sizes = patches.select(*[F.size(b).alias(b) for b in BANDS]).distinct().collect()
    assert sizes == [tuple([pw * ph] * 6)]
    tiles = read_table(spark, root, "tiles")
    lay = G.patch_layout(tiles, pw, ph, edge).select("tile_id", "ppr", "tile_row", "tile_col", "width", "height")
    back = G.unpack(patches, ["tile_id", "patch_index"], BANDS).join(lay, "tile_id")
    r = F.floor(F.col("patch_index") / F.col("ppr")) * ph + F.floor(F.col("i") / pw)
    c = F.pmod(F.col("patch_index"), F.col("ppr")) * pw + F.pmod(F.col("i"), F.lit(pw))
    back = back.where((r < F.col("height")) & (c < F.col("width"))).select(
        "tile_id", (F.col("tile_row") * F.col("height") + r).cast("int").alias("y"),
        (F.col("tile_col") * F.col("width") + c).cast("int").alias("x"), *BANDS)
    dense = grid.grid_densify(spark, root).select("tile_id", "y", "x", *BANDS)
    if edge == "pad":
        assert rows_of(back) == rows_of(dense)
    else:
        assert back.exceptAll(dense).count() == 0


def test_shard_key_examples(spark):
    df = spark.createDataFrame([("a/b/image_00012.tfrecord.gz",), ("image_-00003.tfrecord.gz",), ("x/image_.tfrecord.gz",),
                                ("r_1/download/noscore.tfrecord",)], "file string")
    got = [r[0] for r in df.select(keys.shard_key("file")).collect()]
    assert got == ["00012", "-00003", "", "noscore"]


def test_record_key_laws(spark):
    rk = records.record_key(spark, data_dir("odd"))
    assert rk.where((F.col("parsed_shard") != keys.shard_key("file")) | (F.col("parsed_offset") != F.col("end_offset"))).count() == 0
    df = spark.createDataFrame([("s", 101), ("s", 11)], "k string, o bigint").select(keys.record_key("k", "o").alias("key"))
    shard, off = keys.parse_record_key("key")
    assert [r[0] for r in df.select(off.alias("o")).orderBy("o").collect()] == [11, 101]


def test_patch_ordinal_ignores_partitioning(spark):
    root = data_dir("odd")
    recs = read_table(spark, root, "patch_records").select("file", "end_offset")
    a = records.with_ordinals(recs)
    b = records.with_ordinals(recs.repartition(7, F.rand(3)))
    cols = ["file", "end_offset", "run_folder", "ordinal"]
    assert rows_of(a.select(*cols)) == rows_of(b.select(*cols))
    dup = a.groupBy("run_folder", "ordinal").count().where("count > 1").count()
    assert dup == 0


def test_shard_number_orders_by_digits(spark):
    df = spark.createDataFrame([("image_-00003.tfrecord.gz",), ("image_00002.tfrecord.gz",)], "file string")
    got = [r[0] for r in df.orderBy(keys.shard_number(keys.shard_key("file"))).collect()]
    assert got == ["image_00002.tfrecord.gz", "image_-00003.tfrecord.gz"]


def test_pixel_budget_fails_beyond_limit(spark):
    root = data_dir("sf0.001")
    ok = grid.pixel_budget(spark, root).collect()
    assert all(r["within_limit"] for r in ok)
    with pytest.raises(Exception, match="exceeds the pixel limit"):
        grid.pixel_budget(spark, root, limit=10).collect()
    runs = read_table(spark, root, "export_runs").limit(1).withColumn("tile_id", F.lit("NOPE"))
    with pytest.raises(Exception, match="NOPE"):
        grid.pixel_budgets(runs, read_table(spark, root, "tiles")).collect()


def test_shard_key_clash_names_both_files(spark):
    from terrapix.plans.records import check_shard_keys

    df = spark.createDataFrame(
        [("run/a/download/image_00001.tfrecord.gz", 10), ("run/a/download/x_00001.tfrecord.gz", 20),
         ("run/b/download/image_00001.tfrecord.gz", 10)], "file string, end_offset bigint")
    with pytest.raises(Exception, match="x_00001"):
        check_shard_keys(df)
    check_shard_keys(df.where(~F.col("file").contains("x_")))


def test_shard_assign_small_cap_gives_one_patch_per_file(spark):
    runs = read_table(spark, data_dir("odd"), "export_runs")
    rows = records.shard_assignments(runs, cap=10).collect()
    assert rows and all(r["shard_no"] == r["patch_ordinal"] for r in rows)
    assert all(r["file_name"] == f"image_{r['shard_no']:05d}.tfrecord.gz" for r in rows)
    big = records.shard_assignments(runs, cap=3 * 24 * 128).collect()
    assert all(r["shard_no"] == r["patch_ordinal"] // 3 for r in big)


def test_scene_scan_date_range(spark):
    from terrapix.plans import scenes

    root = data_dir("odd")
    a = scenes.scene_scan(spark, root, "2023-01-01", "2024-01-01").count()
    b = scenes.trailing_date_filter(spark, root, "2024-01-01").count()
    assert a == b > 0
