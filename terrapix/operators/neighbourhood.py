"""Models that look at the pixels around each pixel, without seams between patches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapix.functions.shipping import ship_package
from terrapix.operators.inference import cached_model
from terrapix.sources.tables import FEATURES, PROB_COLUMNS


def with_borders(pixels: DataFrame, size: int, radius: int) -> DataFrame:
    """Every pixel once for each patch of ``size`` x ``size`` pixels that it lies in or within ``radius`` of.

    Adds ``patch_row`` and ``patch_column``.  Few pixels lie near a border, so little is sent twice.
    """
    def patches(at: str):
        return F.explode(F.sequence(F.floor((F.col(at) - radius) / size), F.floor((F.col(at) + radius) / size)))
    return pixels.withColumn("patch_row", patches("y")).withColumn("patch_column", patches("x"))


def window_means(features, known, radius: int):
    """Mean of each feature over the known pixels of the square around every pixel inside the border.

    Sums run over the offsets in one fixed order, so they do not depend on where a patch begins.
    """
    import numpy as np

    height, width = known.shape[0] - 2 * radius, known.shape[1] - 2 * radius
    values = np.where(known[..., None], features, 0.0)
    total, count = np.zeros((height, width, features.shape[2])), np.zeros((height, width), np.int64)
    for dy in range(2 * radius + 1):
        for dx in range(2 * radius + 1):
            total += values[dy:dy + height, dx:dx + width]
            count += known[dy:dy + height, dx:dx + width]
    return total / np.maximum(count, 1)[..., None]


def classify_with_context(features: DataFrame, loader, radius: int, size: int) -> DataFrame:
    """Class and probabilities of every pixel (y, x, features, complete) from the means of the square around it.

    Incomplete pixels keep their row with NULLs and count for no mean.
    """
    ship_package(features.sparkSession)
    side = size + 2 * radius

    def run(key, table):
        import numpy as np
        import pyarrow as pa

        top, left = key[0].as_py() * size - radius, key[1].as_py() * size - radius
        y, x = table["y"].to_numpy(), table["x"].to_numpy()
        complete = table["complete"].to_numpy()
        at = y - top, x - left
        grid, known = np.zeros((side, side, len(FEATURES))), np.zeros((side, side), bool)
        chosen = table.filter(table["complete"])["features"].combine_chunks()
        grid[at[0][complete], at[1][complete]] = chosen.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
        known[at[0][complete], at[1][complete]] = True
        own = (at[0] >= radius) & (at[0] < radius + size) & (at[1] >= radius) & (at[1] < radius + size)
        scored = complete[own]
        means = window_means(grid, known, radius)[at[0][own] - radius, at[1][own] - radius]
        scores = np.asarray(cached_model(loader).predict(means), np.float64) if own.any() else np.zeros((0, 3))
        columns = [scores.argmax(1).astype(np.int64), *scores.T[:3]]
        return pa.table([pa.array(y[own]), pa.array(x[own]), *[pa.array(c, mask=~scored) for c in columns]],
                        names=["y", "x", "prediction", *PROB_COLUMNS])

    placed = with_borders(features.select("y", "x", F.col("features").cast("array<double>").alias("features"), "complete"), size, radius)
    return placed.groupBy("patch_row", "patch_column").applyInArrow(
        run, "y int, x int, prediction bigint, " + ", ".join(f"{p} double" for p in PROB_COLUMNS))
