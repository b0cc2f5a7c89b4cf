"""What jobs write and label, against plain Python over the same rows."""

import json
import os

from terrapix.functions.keys import run_folder, shard_key
from terrapix.plans import spatial
from terrapix.plans.grid import grid_sidecar, patch_tile
from terrapix.plans.pipeline import patch_shard_write
from terrapix.plans.records import ordered_shard_write, prediction_encode
from terrapix.sources.tables import read_table

from .conftest import data_dir


def test_water_bodies_of_a_u_shaped_lake(spark, monkeypatch):
    drawing = ["w.w.ww",
               "w.w...",
               "www.w.",
               "...w.w"]
    water = {(y, x) for y, line in enumerate(drawing) for x, c in enumerate(line) if c == "w"}
    cells = [(y, x, 2 if (y, x) in water else 1) for y in range(4) for x in range(6)]
    monkeypatch.setattr(spatial, "land_cover_map", lambda *_: spark.createDataFrame(cells, "y int, x int, prediction long"))
    expected, left = {}, set(water)
    while left:
        body, edge = set(), {min(left)}
        while edge:
            body |= edge
            edge = {(y + a, x + b) for y, x in edge for a, b in ((0, 1), (1, 0), (0, -1), (-1, 0))} & (left - body)
        left -= body
        expected |= {p: (*min(body), len(body)) for p in body}
    assert {(r[0], r[1]): tuple(r)[2:] for r in spatial.water_body_components(spark, "unused").collect()} == expected
    assert expected[0, 2] == (0, 0, 7)


def test_sidecars_describe_the_padded_grid(spark):
    tiles = {t["tile_id"]: t for t in read_table(spark, data_dir("odd"), "tiles").collect()}
    rows = grid_sidecar(spark, data_dir("odd"), pw=16, ph=8).collect()
    assert {r["tile_id"] for r in rows} == set(tiles)
    for r in rows:
        t = tiles[r["tile_id"]]
        values = {"crs": t["crs"], "affine": [t["cell_deg"], 0, t["origin_lon"], 0, -t["cell_deg"], t["origin_lat"]],
                  "patch_width": 16, "patch_height": 8, "patches_per_row": -(-t["width"] // 16),
                  "total_patches": -(-t["width"] // 16) * -(-t["height"] // 8)}
        assert {k: r[k] for k in values} == values == json.loads(r["sidecar_json"])
