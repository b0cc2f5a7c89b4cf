"""Land-cover maps: classify every observed pixel from its trailing-year composite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from terrapix.functions.geometry import pixels_near_areas
from terrapix.functions.model import load_model
from terrapix.operators.classify import classify
from terrapix.operators.composite import median_composite, recurring_composite
from terrapix.sources.tables import read_table

DEFAULT_RUN_DATE = dt.date(2024, 1, 1)
YEARLY_RUN_DATES = [dt.date(y, 1, 1) for y in range(2022, 2026)]
"""The scheduled service runs every 1 January; these are the run dates the tables cover."""


def _deliveries(spark: SparkSession, root: str, areas: DataFrame | None) -> DataFrame:
    pixels = read_table(spark, root, "scene_pixels")
    return pixels if areas is None else pixels_near_areas(pixels, areas)


def land_cover_map(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, version: int | None = None,
                   areas: DataFrame | None = None) -> DataFrame:
    """y, x, prediction and the three class probabilities for the year before ``run_date``.

    With ``areas`` only pixels around them are composited and classified.
    """
    model = load_model(spark, root, version)
    composite = median_composite(_deliveries(spark, root, areas), run_date)
    return classify(composite, model, ["y", "x"])


def yearly_land_cover(spark: SparkSession, root: str, run_dates=YEARLY_RUN_DATES, version: int | None = None,
                      areas: DataFrame | None = None) -> DataFrame:
    """One land-cover map per run date, all from one pass over the deliveries (those around ``areas``, if given)."""
    model = load_model(spark, root, version)
    composites = recurring_composite(_deliveries(spark, root, areas), run_dates)
    return classify(composites, model, ["run_date", "y", "x"])


def _composite_sql(start: str, end: str) -> str:
    bands = ",\n         ".join(
        f"median(CASE WHEN pixel_qa & 41 = 0 THEN CAST({b} AS DOUBLE) END) / 1e4 AS {b}"
        for b in ["B2", "B3", "B4", "B5", "B6", "B7"])
    return f"""
  SELECT y, x,
         {bands},
         count(*) FILTER (WHERE pixel_qa & 41 = 0) AS clear_count
  FROM (SELECT *, row_number() OVER (PARTITION BY scene_no, y, x
                                     ORDER BY ingested_at DESC, obs_id DESC) AS rn
        FROM scene_pixels
        WHERE acquired_on >= DATE '{start}' AND acquired_on < DATE '{end}')
  WHERE rn = 1
  GROUP BY y, x"""


MEDIAN_COMPOSITE_SQL = _composite_sql("2023-01-01", "2024-01-01")
"""Trailing-year composite for 2024-01-01, stated in plain SQL."""



def _dates_sql(dates) -> str:
    return "[" + ", ".join(f"DATE '{d.isoformat()}'" for d in dates) + "]"


def recurring_composite_sql(run_dates) -> str:
    """Per run date composites in plain SQL: the window is applied before the current-delivery choice."""
    bands = ",\n         ".join(
        f"median(CASE WHEN pixel_qa & 41 = 0 THEN CAST({b} AS DOUBLE) END) / 1e4 AS {b}"
        for b in ["B2", "B3", "B4", "B5", "B6", "B7"])
    return f"""
  SELECT run_date, y, x,
         {bands},
         count(*) FILTER (WHERE pixel_qa & 41 = 0) AS clear_count
  FROM (SELECT *, row_number() OVER (PARTITION BY run_date, scene_no, y, x
                                     ORDER BY ingested_at DESC, obs_id DESC) AS rn
        FROM scene_pixels p JOIN (SELECT unnest({_dates_sql(run_dates)}) AS run_date) r
          ON p.acquired_on >= r.run_date - INTERVAL 12 MONTH AND p.acquired_on < r.run_date)
  WHERE rn = 1
  GROUP BY run_date, y, x"""


def _classified_sql(composite_sql: str, keys: str) -> str:
    return f"""
WITH comp AS ({composite_sql}
), m AS (SELECT weights AS w, bias AS b FROM land_cover_models ORDER BY version DESC LIMIT 1),
f AS (SELECT {keys}, B2, B3, B4, B5, B6, B7,
             CASE WHEN B5 + B4 <> 0 THEN (B5 - B4) / (B5 + B4) END AS NDVI FROM comp),
z AS (SELECT {keys},
        exp(m.b[1] + m.w[1][1]*B2 + m.w[1][2]*B3 + m.w[1][3]*B4 + m.w[1][4]*B5 + m.w[1][5]*B6 + m.w[1][6]*B7 + m.w[1][7]*NDVI) AS e0,
        exp(m.b[2] + m.w[2][1]*B2 + m.w[2][2]*B3 + m.w[2][3]*B4 + m.w[2][4]*B5 + m.w[2][5]*B6 + m.w[2][6]*B7 + m.w[2][7]*NDVI) AS e1,
        exp(m.b[3] + m.w[3][1]*B2 + m.w[3][2]*B3 + m.w[3][3]*B4 + m.w[3][4]*B5 + m.w[3][5]*B6 + m.w[3][6]*B7 + m.w[3][7]*NDVI) AS e2
      FROM f, m),
s AS (SELECT {keys}, e0 / (e0 + e1 + e2) AS p0, e1 / (e0 + e1 + e2) AS p1, e2 / (e0 + e1 + e2) AS p2 FROM z)
SELECT {keys},
       CAST(CASE WHEN p0 IS NULL OR p1 IS NULL OR p2 IS NULL THEN NULL
                 WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS BIGINT) AS prediction,
       p0 AS bare_prob, p1 AS veg_prob, p2 AS water_prob
FROM s"""


RECURRING_COMPOSITE_SQL = recurring_composite_sql(YEARLY_RUN_DATES)
"""Composites for every yearly run date, stated in plain SQL."""

YEARLY_LAND_COVER_SQL = _classified_sql(RECURRING_COMPOSITE_SQL, "run_date, y, x")
"""One land-cover map per yearly run date, stated in plain SQL."""


LAND_COVER_MAP_SQL = _classified_sql(MEDIAN_COMPOSITE_SQL, "y, x")
"""The land-cover map for 2024-01-01 with the highest model version, stated in plain SQL."""
