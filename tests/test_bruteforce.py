"""Checks of jobs that have no SQL statement, against plain Python over the collected test tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from terrapix.plans import grid, pipeline, spatial
from terrapix.plans.areas import approx_area_ndvi_quantiles
from terrapix.sources.tables import BANDS, read_table

from .conftest import data_dir


@pytest.fixture(scope="module")
def odd_records(spark):
    root = data_dir("odd")
    recs = read_table(spark, root, "patch_records").collect()
    runs = {r["folder"]: r for r in read_table(spark, root, "export_runs").collect()}
    return root, recs, runs


def test_published_pixels_match_record_values(spark, odd_records):
    root, recs, runs = odd_records
    pub = pipeline.publish_predictions(spark, root).collect()
    assert pub
    tiles = {t["tile_id"]: t for t in read_table(spark, root, "tiles").collect()}
    pixels = {(r["run_id"], r["y"], r["x"]): r for r in pipeline.export_patch_pixels(spark, root).collect()}
    run_by_asset = {f"image_predict_{r['tile_id']}_{r['folder'].rsplit('/', 1)[-1]}": r for r in runs.values()}
    model = read_table(spark, root, "land_cover_models").orderBy(F.col("version").desc()).first()
    w, b = np.array(model["weights"]), np.array(model["bias"])
    for row in pub[:400]:
        run = run_by_asset[row["asset_id"]]
        t = tiles[row["tile_id"]]
        assert t["tile_row"] * t["height"] <= row["y"] < (t["tile_row"] + 1) * t["height"]
        src = pixels[(run["run_id"], row["y"], row["x"])]
        vals = [src[k] if src[k] is not None else 0.0 for k in BANDS]
        f = np.array(vals, dtype=np.float32)
        total = f[3] + f[2]
        if total == 0:
            assert row["prediction"] is None
            continue
        nd = np.float32((f[3] - f[2]) / total)
        z = w @ np.append(f.astype(np.float64), float(nd)) + b
        p = np.exp(z) / np.exp(z).sum()
        assert row["prediction"] == int(np.argmax(p))
        assert math.isclose(row["veg_prob"], float(np.float32(p[1])), rel_tol=1e-6)


def test_prediction_repack_places_map_values(spark):
    root = data_dir("odd")
    from terrapix.plans.maps import land_cover_map

    m = {(r["y"], r["x"]): r for r in land_cover_map(spark, root).collect()}
    tiles = {t["tile_id"]: t for t in read_table(spark, root, "tiles").collect()}
    for p in grid.prediction_repack(spark, root).collect():
        t = tiles[p["tile_id"]]
        ppr = -(-t["width"] // 16)
        assert len(p["prediction"]) == 128
        for i in range(128):
            r = (p["patch_index"] // ppr) * 8 + i // 16
            c = (p["patch_index"] % ppr) * 16 + i % 16
            hit = m.get((t["tile_row"] * t["height"] + r, t["tile_col"] * t["width"] + c)) \
                if r < t["height"] and c < t["width"] else None
            if hit is None or hit["prediction"] is None:
                assert p["prediction"][i] == -1 and math.isnan(p["veg_prob"][i])
            else:
                assert p["prediction"][i] == hit["prediction"]
                assert math.isclose(p["veg_prob"][i], float(np.float32(hit["veg_prob"])), rel_tol=1e-6)


def _within(value, values, p, slack):
    v = sorted(values)
    n = len(v)
    lo = max(1, math.floor((p - slack) * n))
    hi = min(n, math.ceil((p + slack) * n) + 1)
    return v[lo - 1] <= value <= v[hi - 1]


def test_gap_filling_matches_plain_rounds(spark):
    root = data_dir("odd")
    start = {(r["tile_id"], r["y"], r["x"]): [r[b] for b in BANDS] for r in grid.grid_densify(spark, root).collect()}
    cur = {k: list(v) for k, v in start.items()}
    filled_round = {k: (0 if v[3] is not None else None) for k, v in cur.items()}
    for k_round in range(1, 11):
        nxt, changed = {}, False
        for (t, y, x), vals in cur.items():
            new = list(vals)
            for j in range(6):
                if vals[j] is None:
                    nb = [cur[(t, y + dy, x + dx)][j] for dy, dx in ((-1, 0), (1, 0), (0, -1), (0, 1))
                          if (t, y + dy, x + dx) in cur and cur[(t, y + dy, x + dx)][j] is not None]
                    if nb:
                        new[j] = sum(nb) / len(nb)
                        changed = True
                        if j == 3 and filled_round[(t, y, x)] is None:
                            filled_round[(t, y, x)] = k_round
            nxt[(t, y, x)] = new
        cur = nxt
        if not changed:
            break
    got = {(r["tile_id"], r["y"], r["x"]): r for r in spatial.gap_filled_composite(spark, root).collect()}
    assert set(got) == set(cur)
    for k, vals in cur.items():
        g = got[k]
        assert g["filled_round"] == filled_round[k]
        for j, b in enumerate(BANDS):
            assert (g[b] is None and vals[j] is None) or math.isclose(g[b], vals[j], rel_tol=1e-9)
