"""Feature assembly and classification of composite pixels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapix.functions.model import LinearModel, logits, softmax
from terrapix.functions.pixels import ndvi_double, ndvi_float
from terrapix.sources.tables import BANDS, PROB_COLUMNS


def feature_columns(float32: bool) -> list[Column]:
    """[B2..B7, NDVI] from composite bands, in double or float32 arithmetic."""
    if float32:
        bands = [F.col(b).cast("float") for b in BANDS]
        return bands + [ndvi_float(F.col("B4"), F.col("B5"))]
    bands = [F.col(b).cast("double") for b in BANDS]
    return bands + [ndvi_double(F.col("B4").cast("double"), F.col("B5").cast("double"))]


def with_features(composite: DataFrame, float32: bool = True) -> DataFrame:
    """Add ``features`` (seven values, fixed order) and ``complete`` (no NULL element)."""
    feats = feature_columns(float32)
    complete = F.lit(True)
    for f in feats:
        complete = complete & f.isNotNull()
    return composite.withColumn("features", F.array(*feats)).withColumn("complete", complete)


def classify(composite: DataFrame, model: LinearModel, keys: list[str], float32: bool = False) -> DataFrame:
    """Per composite row: prediction and three class probabilities (double).

    Rows with any NULL feature keep their row with NULL prediction and
    probabilities; they never reach the model.  The class is taken from the
    logits (softmax preserves their order), so a filter on ``prediction``
    that the optimizer pushes below this step stays a handful of linear
    terms instead of the whole softmax.
    """
    feats = feature_columns(float32)
    complete = F.lit(True)
    for f in feats:
        complete = complete & f.isNotNull()
    staged = composite.select(*keys, complete.alias("_ok"), *[f.alias(f"_f{i}") for i, f in enumerate(feats)])
    zs = logits(model, [F.col(f"_f{i}") for i in range(len(feats))])
    staged = staged.select(*keys, "_ok", *[z.alias(f"_z{j}") for j, z in enumerate(zs)])
    z = [F.col(f"_z{j}") for j in range(len(zs))]
    probs = softmax(z)
    idx = F.when((z[0] >= z[1]) & (z[0] >= z[2]), F.lit(0)).when(z[1] >= z[2], F.lit(1)).otherwise(F.lit(2))
    return staged.select(
        *keys, F.when(F.col("_ok"), idx.cast("bigint")).alias("prediction"),
        *[F.when(F.col("_ok"), p).alias(name) for p, name in zip(probs, PROB_COLUMNS)])
