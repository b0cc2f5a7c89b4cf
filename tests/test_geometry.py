import random

import pytest
from pyspark.sql import functions as F

from terrapix.functions.geometry import point_in_ring
from terrapix.plans import areas
from terrapix.plans.areas import AREA_MEMBERSHIP_SQL, REGION_CLIP_SQL

from .conftest import assert_same, data_dir, duck


def brute_inside(px, py, ring):
    pts = [(p["lon"], p["lat"]) for p in ring]
    if len(set(pts)) < 3:
        return False
    inside = False
    for i in range(len(pts)):
        (ax, ay), (bx, by) = pts[i], pts[(i + 1) % len(pts)]
        if (ay > py) != (by > py) and px < ax + (bx - ax) * (py - ay) / (by - ay):
            inside = not inside
    return inside


def test_point_in_ring_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for k in range(60):
        n = rnd.choice([2, 3, 4, 5, 7])
        ring = [{"lon": rnd.uniform(0, 10), "lat": rnd.uniform(0, 10)} for _ in range(n)]
        if k % 5 == 0:
            ring = ring + [ring[0]]  # explicitly closed ring
        for _ in range(20):
            rows.append((k, rnd.uniform(-1, 11), rnd.uniform(-1, 11), ring))
    rows.append((999, 1.0, 1.0, None))
    df = spark.createDataFrame(rows, "k int, lon double, lat double, ring array<struct<lon:double,lat:double>>")
    got = df.select("k", "lon", "lat", "ring", point_in_ring(F.col("lon"), F.col("lat"), F.col("ring")).alias("inside")).collect()
    for r in got:
        want = brute_inside(r["lon"], r["lat"], r["ring"]) if r["ring"] is not None else False
        assert r["inside"] == want


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_region_clip_matches_sql(spark, sf):
    root = data_dir(sf)
    assert_same(areas.region_clip(spark, root), duck(root), REGION_CLIP_SQL)


def test_area_membership_matches_sql(spark):
    root = data_dir("sf0.01")
    assert_same(areas.area_membership(spark, root), duck(root), AREA_MEMBERSHIP_SQL)
