"""Current deliveries: one row per scene pixel from its latest delivery.

Deliveries repeat (identical copies) and get corrected (same scene pixel,
later ``ingested_at``).  Every composite and count must see each scene pixel
once, so jobs reduce deliveries to the current row first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCENE_PIXEL = ["scene_no", "y", "x"]


def current_deliveries(pixels: DataFrame, by_pixel: bool = True, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Keep, per (scene_no, y, x), the row with the latest ingested_at (ties: larger obs_id).

    With ``by_pixel`` the rows are first hash-partitioned on (y, x).  That
    partitioning also satisfies the window on (scene_no, y, x) and any later
    aggregation by pixel, so a composite needs one shuffle in total.  Hash
    partitioning on the pixel spreads a hot tile over all partitions.
    ``extra_keys`` (such as a run date) make the reduction per key as well.
    """
    if by_pixel:
        pixels = pixels.repartition("y", "x")
    w = Window.partitionBy(*extra_keys, *SCENE_PIXEL).orderBy(F.col("ingested_at").desc(), F.col("obs_id").desc())
    return pixels.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
