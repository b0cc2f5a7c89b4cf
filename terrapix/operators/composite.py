"""Trailing-year median composites: per pixel and band, the median of usable reflectance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapix.functions.pixels import REFLECTANCE_SCALE, as_date, in_trailing_year, usable_flag, window_start
from terrapix.operators.deliveries import current_deliveries
from terrapix.sources.tables import BANDS

_NEEDED = ["obs_id", "scene_no", "y", "x", "acquired_on", "ingested_at", "pixel_qa", *BANDS]


def composite_of(current: DataFrame, keys: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Reduce current deliveries to one row per ``keys`` with per-band medians of usable values.

    Bands are reduced independently.  The exact median is taken over the stored
    integers (mean of the two middle values on even counts) and then scaled,
    so no rounding enters before the division.  ``exact=False`` uses a
    bounded-memory quantile sketch instead, for very large windows.
    """
    usable = usable_flag("pixel_qa")
    aggs = []
    for b in BANDS:
        v = F.when(usable, F.col(b))
        med = F.median(v) if exact else F.percentile_approx(v, 0.5, accuracy).cast("double")
        aggs.append((med / F.lit(REFLECTANCE_SCALE)).alias(b))
    aggs.append(F.count_if(usable).alias("clear_count"))
    return current.groupBy(*keys).agg(*aggs)


def median_composite(pixels: DataFrame, run_date: dt.date | str, exact: bool = True) -> DataFrame:
    """Composite for the year before ``run_date``: columns y, x, B2..B7, clear_count."""
    window = pixels.where(in_trailing_year(run_date)).select(*_NEEDED)
    return composite_of(current_deliveries(window), ["y", "x"], exact=exact)


def recurring_composite(pixels: DataFrame, run_dates: list[dt.date | str], as_of_run: bool = False) -> DataFrame:
    """Composites for several run dates in one job.

    With ``as_of_run`` each one is what its run saw at 00:00 UTC of its date:
    deliveries that arrived later are left out.

    Each delivery is replicated once per window that holds its acquisition
    date (at most one per run date, a bounded fan-out), reduced to the
    current delivery per run date and scene pixel exactly as a single-date
    composite does, then reduced by (run_date, y, x).  Rows stay
    hash-partitioned by pixel throughout, so the job has one shuffle.
    """
    dates = sorted(as_date(d) for d in run_dates)
    windows = [(window_start(r), r) for r in dates]
    lo, hi = min(s for s, _ in windows), max(r for _, r in windows)
    span = pixels.where((F.col("acquired_on") >= F.lit(lo)) & (F.col("acquired_on") < F.lit(hi))).select(*_NEEDED)
    run = F.array(*[
        F.when((F.col("acquired_on") >= F.lit(s)) & (F.col("acquired_on") < F.lit(r)), F.lit(r))
        for s, r in windows
    ])
    per_run = span.withColumn("run_date", F.explode(F.filter(run, lambda d: d.isNotNull())))
    if as_of_run:
        per_run = per_run.where(F.unix_micros("ingested_at") < F.unix_date("run_date").cast("long") * F.lit(86_400_000_000))
    current = current_deliveries(per_run, extra_keys=("run_date",))
    return composite_of(current, ["run_date", "y", "x"])


def composites_at(pixels: DataFrame, requests: DataFrame) -> DataFrame:
    """The composite of every (y, x, run_date) in ``requests``, however many run dates there are.

    Deliveries meet the requests of their own pixel, so the plan holds no dates.
    """
    wanted = requests.select("y", "x", "run_date").distinct()
    seen = pixels.select(*_NEEDED).join(wanted, ["y", "x"]).where(
        (F.col("acquired_on") >= F.add_months("run_date", -12)) & (F.col("acquired_on") < F.col("run_date")))
    return composite_of(current_deliveries(seen, extra_keys=("run_date",)), ["run_date", "y", "x"])


def scheduled_composites(pixels: DataFrame, schedule: DataFrame) -> DataFrame:
    """Composites of all pixels for every ``run_date`` of a table.

    Deliveries and run dates meet through calendar months: a run date's year
    touches thirteen at most.  A delivery is sent once per run whose year holds it.
    """
    month = F.trunc("acquired_on", "month")
    since = F.add_months("run_date", -12)
    runs = schedule.select("run_date").distinct().withColumn("_month", F.explode(F.sequence(
        F.trunc(since, "month"), F.trunc("run_date", "month"), F.expr("INTERVAL 1 MONTH"))))
    seen = pixels.select(*_NEEDED, month.alias("_month")).join(runs, "_month").where(
        (F.col("acquired_on") >= since) & (F.col("acquired_on") < F.col("run_date"))).drop("_month")
    return composite_of(current_deliveries(seen, extra_keys=("run_date",)), ["run_date", "y", "x"])
