"""Corrected histories against all class sequences, areas and drift against SQL and hand-worked cases."""

import datetime as dt
import itertools
import math
import random

import pytest

from terrapix.plans import trends

from .conftest import assert_same, data_dir, duck

YEARS = [dt.date(2020 + i, 1, 1) for i in range(6)]


def best_sequence(probabilities, change):
    """The heaviest of all class sequences; of equal ones the first in order."""
    def weight(classes):
        steps = [1 - change if a == b else change / 2 for a, b in zip(classes, classes[1:])]
        return math.prod(steps) * math.prod(p[c] for p, c in zip(probabilities, classes))

    return max(itertools.product(range(3), repeat=len(probabilities)), key=lambda s: (weight(s), [-c for c in s]))


@pytest.mark.parametrize("change", [0.01, 0.25, 0.5])
def test_histories_equal_the_best_of_all_sequences(spark, change):
    rng = random.Random(5)
    rows, pixels = [], {}
    for x in range(60):
        for day in rng.sample(YEARS, rng.randint(1, 6)):
            p = [rng.random() ** 3 + 1e-6 for _ in range(3)] if x else [0.25, 0.5, 0.25]
            p = [v / sum(p) for v in p]
            known = rng.random() > 0.1
            rows.append((day, 0, x, p.index(max(p)) if known else None, *(p if known else [None] * 3)))
            if known:
                pixels.setdefault(x, {})[day] = p
    maps = spark.createDataFrame(rows, "run_date date, y int, x int, prediction long, bare_prob double, veg_prob double, water_prob double")
    got = {(r["x"], r["run_date"]): r for r in trends.smooth_history(maps, change).collect()}
    assert len(got) == sum(map(len, pixels.values()))
    for x, seen in pixels.items():
        days = sorted(seen)
        want = best_sequence([seen[d] for d in days], change)
        assert [got[x, d]["smoothed"] for d in days] == list(want)
        if len(days) == 1:
            assert got[x, days[0]]["smoothed"] == got[x, days[0]]["prediction"]


def test_ties_take_the_lower_class_first(spark):
    rows = [(YEARS[0], 0, 0, 0, 0.5, 0.5, 0.0), (YEARS[1], 0, 0, 0, 0.5, 0.5, 0.0), (YEARS[0], 0, 1, 2, 0.0, 0.0, 1.0)]
    maps = spark.createDataFrame(rows, "run_date date, y int, x int, prediction long, bare_prob double, veg_prob double, water_prob double")
    for change in (0.0, 0.1):
        got = {(r["x"], r["run_date"]): r["smoothed"] for r in trends.smooth_history(maps, change).collect()}
        assert got == {(0, YEARS[0]): 0, (0, YEARS[1]): 0, (1, YEARS[0]): 2}


def test_history_without_memory_equals_the_maps(spark):
    rows = trends.land_cover_history(spark, data_dir("sf0.001"), change=2 / 3).collect()
    assert rows and all(r["smoothed"] == r["prediction"] for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_adjusted_areas_and_drift_match_sql(spark, scale):
    root = data_dir(scale)
    assert_same(trends.adjusted_class_area(spark, root), duck(root), trends.ADJUSTED_CLASS_AREA_SQL)
    assert_same(trends.feature_drift(spark, root), duck(root), trends.FEATURE_DRIFT_SQL)


def test_adjusted_areas_add_up_and_are_unknown_without_a_map(spark):
    rows = trends.adjusted_class_area(spark, data_dir("sf0.01")).collect()
    assert math.isclose(sum(r["adjusted_km2"] for r in rows), sum(r["mapped_km2"] for r in rows))
    empty = trends.adjusted_class_area(spark, data_dir("sf0.001"), "1990-01-01").orderBy("land_class").collect()
    assert [tuple(r) for r in empty] == [(k, 0.0, None, None, 0) for k in range(3)]


def test_drift_of_separate_and_equal_composites(spark):
    bands = ["B2", "B3", "B4", "B5", "B6", "B7"]
    rows = [(YEARS[i], *([v / 1e4] * 5), None) for i, values in enumerate([[1, 2, 3], [1, 2, 3], [10.5, 11], []]) for v in values]
    composites = spark.createDataFrame(rows, "run_date date, " + ", ".join(f"{b} double" for b in bands))
    got = trends.composite_drift(composites, YEARS[0], YEARS[1:4]).collect()
    assert {(r["run_date"], r["distance"]) for r in got} == {(YEARS[1], 0.0), (YEARS[2], 1.0)} and len(got) == 10
    back = {r["band"]: r for r in trends.composite_drift(composites, YEARS[2], [YEARS[0]]).collect()}
    for r in got:
        if r["run_date"] == YEARS[2]:
            assert math.isclose(r["mean_change"], 8.75e-4)
            assert (back[r["band"]]["mean_change"], back[r["band"]]["distance"]) == (-r["mean_change"], r["distance"])
