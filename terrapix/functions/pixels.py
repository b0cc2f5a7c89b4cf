"""Per-pixel column expressions: quality flags, masking, scaling and the vegetation index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapix.sources.tables import BANDS

SHADOW_BIT = 8
"""QA bit 3: cloud shadow."""
CLOUD_BIT = 32
"""QA bit 5: cloud."""
FILL_BIT = 1
"""QA bit 0: fill pixel (no data delivered)."""

REFLECTANCE_SCALE = 1e4
"""Stored band integers are reflectance times ten thousand."""


def clear_flag(qa: Column | str = "pixel_qa") -> Column:
    """True when neither the cloud nor the cloud-shadow bit is set; false for NULL QA."""
    qa = F.col(qa) if isinstance(qa, str) else qa
    return F.coalesce(qa.bitwiseAND(SHADOW_BIT | CLOUD_BIT) == 0, F.lit(False))


def usable_flag(qa: Column | str = "pixel_qa") -> Column:
    """Clear and not a fill pixel; false for NULL QA."""
    qa = F.col(qa) if isinstance(qa, str) else qa
    return F.coalesce(qa.bitwiseAND(SHADOW_BIT | CLOUD_BIT | FILL_BIT) == 0, F.lit(False))


def mask_bands(df: DataFrame, flag: Column, bands: list[str] = BANDS) -> DataFrame:
    """Blank every band of rows whose flag is not true, keeping the rows."""
    return df.withColumns({b: F.when(flag, F.col(b)) for b in bands})


def scale_bands(df: DataFrame, bands: list[str] = BANDS) -> DataFrame:
    """Divide stored integers by ten thousand, as doubles, without clamping."""
    return df.withColumns({b: F.col(b).cast("double") / F.lit(REFLECTANCE_SCALE) for b in bands})


def select_bands(df: DataFrame, keys: list[str], bands: list[str] = BANDS) -> DataFrame:
    """Keep key columns and the listed bands in list order; a missing band is an error."""
    missing = [b for b in bands if b not in df.columns]
    if missing:
        raise ValueError(f"bands not in input: {missing}")
    return df.select(*keys, *bands)


def ndvi_double(b4: Column, b5: Column) -> Column:
    """(B5 - B4) / (B5 + B4) in double; NULL when a band is NULL or the sum is 0."""
    s = b5 + b4
    return F.when(s != 0, (b5 - b4) / s)


def ndvi_float(b4: Column, b5: Column) -> Column:
    """The vegetation index computed in float32 from float32 bands."""
    b4f, b5f = b4.cast("float"), b5.cast("float")
    s = b5f + b4f
    return F.when(s != 0, ((b5f - b4f) / s).cast("float"))


def window_start(run_date: dt.date) -> dt.date:
    """The run date minus twelve calendar months (29 February steps to 28 February)."""
    year = run_date.year - 1
    day = run_date.day
    while True:
        try:
            return run_date.replace(year=year, day=day)
        except ValueError:
            day -= 1


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def in_trailing_year(run_date: dt.date | str, col: str = "acquired_on") -> Column:
    """acquired_on in [run_date - 12 months, run_date); literal bounds reach the Parquet scan."""
    r = as_date(run_date)
    return (F.col(col) >= F.lit(window_start(r))) & (F.col(col) < F.lit(r))
