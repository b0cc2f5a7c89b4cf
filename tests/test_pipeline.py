import pytest
from pyspark.sql import functions as F
from terrapix.operators.components import connected_components
from terrapix.plans import maps, pipeline
from terrapix.session import scratch_folder
from terrapix.sources.tables import read_table

from .conftest import data_dir


def records_folder(file):
    return file.split("/download/")[0]


def test_workflow_agrees_with_the_map(spark):
    root = data_dir("sf0.001")
    wf = pipeline.land_cover_workflow(spark, root, out_root=scratch_folder(spark, "test-workflow"))
    m = maps.land_cover_map(spark, root).select("y", "x", F.col("prediction").alias("mp"), F.col("bare_prob").alias("mb"))
    j = wf.join(m, ["y", "x"])
    both = j.where(F.col("prediction").isNotNull() & F.col("mp").isNotNull())
    assert both.count() > 0
    assert both.where(F.col("prediction") != F.col("mp")).count() == 0
    assert both.select(F.max(F.abs(F.col("mb") - F.col("bare_prob")))).first()[0] < 1e-6
    tiles = read_table(spark, root, "tiles").select(F.sum(F.col("width") * F.col("height"))).first()[0]
    assert wf.count() == tiles


def test_publish_is_idempotent(spark):
    root = data_dir("odd")
    a = pipeline.publish_predictions(spark, root)
    b = pipeline.publish_raster(spark, root)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.groupBy("time_start", "tile_id", "y", "x").count().where("count > 1").count() == 0


def _bfs_components(nodes, edges):
    adj = {n: set() for n in nodes}
    for u, v in edges:
        adj[u].add(v)
        adj[v].add(u)
    root = {}
    for n in sorted(nodes):
        if n in root:
            continue
        stack, comp = [n], []
        root[n] = n
        while stack:
            cur = stack.pop()
            comp.append(cur)
            for m in adj[cur]:
                if m not in root:
                    root[m] = n
                    stack.append(m)
    return root


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_search(spark, seed):
    import random

    rnd = random.Random(seed)
    nodes = list(range(200))
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(50, 90)]
    df = spark.createDataFrame(edges, "u long, v long")
    rows = connected_components(df).collect()
    got = {r["node"]: r["root"] for r in rows}
    assert len(got) == len(rows)
    want = _bfs_components(nodes, edges)
    for n in nodes:
        assert got.get(n, n) == want[n]


def test_export_arrays_equal_tiled_composite(spark):
    import numpy as np

    from terrapix.plans import grid

    root = data_dir("odd")
    exported = {(r["tile_id"], r["patch_index"]): r for r in pipeline.export_composite_shards(
        spark, root, out_root=scratch_folder(spark, "test-export-arrays"), pw=16, ph=8).collect()}
    tiled = {(r["tile_id"], r["patch_index"]): r for r in grid.patch_tile(spark, root, pw=16, ph=8).collect()}
    assert set(exported) == set(tiled)
    for k, t in tiled.items():
        for b in ["B2", "B5", "B7"]:
            want = np.array([0.0 if v is None else v for v in t[b]], dtype=np.float32)
            np.testing.assert_array_equal(np.array(exported[k][b], dtype=np.float32), want)


def test_a_published_image_gets_one_file_from_many_tasks(spark):
    """The number of files follows the images, not the tasks that hold their pixels."""
    rows = spark.range(300).select(F.lit("2024-01-01").cast("date").alias("time_start"), F.concat(F.lit("T"), F.col("id") % 3).alias("tile_id"),
                                   F.col("id").alias("y")).repartition(7)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    usual = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # small tables would otherwise end in one task
    try:
        published = pipeline.publish_table(rows, f"{scratch_folder(spark, 'test-publish')}/published")
    finally:
        spark.conf.set(merging, usual)
    assert published.count() == 300
    assert len(published.inputFiles()) == 3
