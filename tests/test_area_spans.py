import random

import pytest
from pyspark.sql import functions as F

from terrapix.functions.geometry import DEFAULT_GRID, pixels_in_areas


def _inside(lon, lat, rings):
    """Plain even-odd test over all rings."""
    odd = False
    for ring in rings:
        if ring is None or len(set(ring)) < 3 or any(p is None or None in p for p in ring):
            continue
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            if (ay > lat) != (by > lat) and lon < ax + (bx - ax) * (lat - ay) / (by - ay):
                odd = not odd
    return odd


def _point(column, row):
    return DEFAULT_GRID.origin_lon + column / 4096, DEFAULT_GRID.origin_lat - row / 4096


def _regions():
    rnd = random.Random(4)
    box = [_point(*p) for p in [(2, 2), (40, 2), (40, 30), (2, 30)]]
    hole = [_point(*p) for p in [(10, 8), (30, 8), (30, 24), (10, 24), (10, 8)]]
    island = [_point(*p) for p in [(15, 12), (20.5, 12), (20.5, 18.5), (15, 18.5)]]
    ragged = [_point(rnd.uniform(-20, 60), rnd.uniform(-10, 50)) for _ in range(60)]
    on_centres = [_point(*p) for p in [(5.5, 5.5), (25.5, 5.5), (15.5, 35.5)]]
    wide = [_point(*p) for p in [(-3000, 12.2), (3000, 12.2), (3000, 14.7), (-3000, 14.7)]]
    return {1: [box, hole, island], 2: [island, box, hole[::-1]], 3: [ragged], 4: [on_centres], 5: [wide],
            6: [None, box[:2], box[:2] + [None], box[:3] + [(None, 1.0)]], 7: None, 8: [ragged, hole]}


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame(list(_regions().items()), "area_id long, rings array<array<struct<lon double, lat double>>>")


def test_spans_equal_a_test_of_every_edge(spark, regions):
    pixels = spark.range(60 * 50).select((F.col("id") % 50 - 3).cast("int").alias("y"), F.floor(F.col("id") / 50).cast("int").alias("x"))
    far = spark.createDataFrame([(13, 2990), (13, -2990), (13, 3001)], "y int, x int")
    found = sorted((r["area_id"], r["y"], r["x"]) for r in pixels.union(far).where("y >= 0").transform(lambda p: pixels_in_areas(p, regions)).collect())
    points = [(y, x) for y in range(47) for x in range(60)] + [(13, 2990), (13, -2990), (13, 3001)]
    expected = sorted((area, y, x) for area, rings in _regions().items() for y, x in points
                      if _inside(*_point(x + 0.5, y + 0.5), rings or []))
    assert found == expected
    assert {a for a, *_ in found} == {1, 2, 3, 4, 5, 8}
