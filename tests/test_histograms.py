"""Histogram matching of scenes, against plain fractions."""

import random
from fractions import Fraction

from terrapix.operators import histograms
from terrapix.operators.histograms import match_histograms
from terrapix.plans.scenes import matched_scene_pixels

from .conftest import data_dir, rows_of


def test_pixels_are_not_repeated_for_every_band(spark):
    plan = matched_scene_pixels(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Generate " in line]
    assert repeated and not any(f"{key}#" in line for line in repeated for key in ("y", "x", "scene_no"))


def test_large_references_are_matched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(histograms, "ROWS_PER_PART", 7)
    rng = random.Random(3)
    rows = [(t, g, i, *(rng.choice([None, *range(-3, 9)]) for _ in "ab")) for t in "pq" for g in range(5) for i in range(rng.randint(1, 9))]
    rows.append(("r", 1, 0, None, 4))
    found = match_histograms(spark.createDataFrame(rows, "t string, g long, i int, a int, b int"), ["t"], ["g"], ["a", "b"])

    def matched(row, k):
        if row[k] is None:
            return None
        everyone = [r[k] for r in rows if r[0] == row[0] and r[k] is not None]
        own = [r[k] for r in rows if r[:2] == row[:2] and r[k] is not None]
        share = Fraction(sum(v <= row[k] for v in own), len(own))
        return min(u for u in everyone if Fraction(sum(v <= u for v in everyone), len(everyone)) >= share)

    assert rows_of(found) == rows_of(spark.createDataFrame([(*r[:3], matched(r, 3), matched(r, 4)) for r in rows], found.schema))
