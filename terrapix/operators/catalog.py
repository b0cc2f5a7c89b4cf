"""The current scene catalog: one row per scene at its latest processing version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["product_id", "tile_id", "sensor", "acquired_at", "processed_at", "processing_version",
                   "cloud_cover", "sun_elevation", "quality"]


def current_catalog(deliveries: DataFrame) -> DataFrame:
    """Highest processing_version wins (ties: latest processed_at); quality trimmed and lower-cased.

    ``versions`` counts distinct processing versions seen.  The reduction is a
    max over an ordered struct, so it is independent of delivery order and of
    how deliveries are batched, and it combines map-side.
    """
    order = F.struct("processing_version", "processed_at", "product_id", *[c for c in CATALOG_COLUMNS
                                                                          if c not in ("processing_version", "processed_at", "product_id")])
    cur = deliveries.groupBy("scene_no").agg(
        F.max(order).alias("_cur"), F.count_distinct("processing_version").cast("int").alias("versions"))
    return cur.select(
        "scene_no", *[F.col(f"_cur.{c}").alias(c) for c in CATALOG_COLUMNS if c != "quality"],
        F.lower(F.trim(F.col("_cur.quality"))).alias("quality"), "versions")
