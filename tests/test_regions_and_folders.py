"""Region exports and folder publication against plain Python over the same rows."""

import json
import math

import numpy as np
from terrapix.operators.composite import median_composite
from terrapix.plans import folders, regions
from terrapix.sources.tables import BANDS, read_table

from .conftest import data_dir


def inside(lon, lat, ring):
    odd = False
    for a, b in zip(ring, ring[1:] + ring[:1]):
        if (a.lat > lat) != (b.lat > lat) and lon < a.lon + (b.lon - a.lon) * (lat - a.lat) / (b.lat - a.lat):
            odd = not odd
    return odd


def region_cells(spark, root):
    """(area, row, column) -> band values or None, for every cell inside a usable ring."""
    composite = {(r.y, r.x): [r[b] for b in BANDS] for r in median_composite(read_table(spark, root, "scene_pixels"), "2024-01-01").collect()}
    cell, found = 30 / 111319.49, {}
    for a in read_table(spark, root, "areas").collect():
        ring = a.ring or []
        if len(set(ring)) < 3 or any(p is None or p.lon is None or p.lat is None for p in ring):
            continue
        west, north = min(p.lon for p in ring), max(p.lat for p in ring)
        for r in range(math.ceil((north - min(p.lat for p in ring)) / cell)):
            for c in range(math.ceil((max(p.lon for p in ring) - west) / cell)):
                lon, lat = west + (c + 0.5) * cell, north - (r + 0.5) * cell
                if inside(lon, lat, ring):
                    found[a.area_id, r, c] = composite.get(
                        (math.floor(4096 * (-17.5 - lat)), math.floor(4096 * (lon - 31.25))))
    return found


def test_region_workflow_exports_and_classifies_every_cell_inside(spark, tmp_path):
    root = data_dir("sf0.001")
    cells = region_cells(spark, root)
    exported = {}
    for p in regions.export_region_composite(spark, root, f"{tmp_path}/export", pw=16, ph=8).collect():
        for i in range(128):
            at = (p.area_id, p.patch_index // p.patches_per_row * 8 + i // 16, p.patch_index % p.patches_per_row * 16 + i % 16)
            exported[at] = [p[b][i] for b in BANDS]
    want = {k: [np.float32(b or 0) for b in v or [0] * 6] for k, v in cells.items()}
    assert want and all(exported[k] == v for k, v in want.items())
    assert all(v == [0] * 6 for k, v in exported.items() if k not in cells)

    def classify(v):
        if 0 in v or v[2] + v[3] == 0:
            return None
        ndvi = (v[3] - v[2]) / (v[3] + v[2])
        return int(np.argmax(model.predict(np.array([[*v, ndvi]], np.float64))[0]))

    model = regions.stored_network(spark, root)
    first = regions.region_land_cover_workflow(spark, root, f"{tmp_path}/maps", pw=16, ph=8)
    rows = first.collect()
    assert {(r.area_id, r.grid_row, r.grid_col): r.prediction for r in rows} == {k: classify(v) for k, v in want.items()}
    assert len(rows) == len(want)
    again = regions.region_land_cover_workflow(spark, root, f"{tmp_path}/maps", pw=16, ph=8)
    assert again.count() == len(rows)


def test_unreadable_missing_and_absent_folders(spark, tmp_path):
    tiles = read_table(spark, data_dir("sf0.001"), "tiles")
    # made-up folders: one sidecar cut off in the middle, one folder without a sidecar
    sidecars = spark.createDataFrame([("b/T/2024-01-01/download/m.json", '{"affine": [1, 0, 0, 0, -1, 0], "patch_wi')],
                                     "object_path string, content string")
    records = spark.createDataFrame([("b/T/2023-01-01/predict/00000.tfrecord", 17, b"x")],
                                    "file string, end_offset bigint, payload binary")
    assert folders.publish_folders(records, sidecars, tiles, f"{tmp_path}/t", f"{tmp_path}/r").count() == 0
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/r").collect()} == {
        ("b/T/2024-01-01", "unreadable sidecar"), ("b/T/2023-01-01", "no sidecar")}
