"""Linear softmax land-cover models as Spark column expressions.

A model version is a 3 x 7 weight matrix and a bias of 3, so it is read once
on the driver (its size is checked) and turned into literal arithmetic that
whole-stage code generation compiles.  No Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.sources.tables import CLASSES, FEATURES, read_table


@dataclass(frozen=True)
class LinearModel:
    model_id: int
    version: int
    feature_names: tuple[str, ...]
    class_names: tuple[str, ...]
    weights: tuple[tuple[float, ...], ...]
    bias: tuple[float, ...]

    def check(self) -> "LinearModel":
        if list(self.class_names) != CLASSES:
            raise ValueError(f"model {self.model_id}: expected classes {CLASSES}, got {list(self.class_names)}")
        if list(self.feature_names) != FEATURES:
            raise ValueError(f"model {self.model_id}: expected features {FEATURES}, got {list(self.feature_names)}")
        if len(self.weights) != len(CLASSES) or any(len(r) != len(FEATURES) for r in self.weights):
            raise ValueError(f"model {self.model_id}: weights must be {len(CLASSES)} x {len(FEATURES)}")
        if len(self.bias) != len(CLASSES):
            raise ValueError(f"model {self.model_id}: bias must have {len(CLASSES)} values")
        return self


def _from_row(r) -> LinearModel:
    return LinearModel(
        int(r["model_id"]), int(r["version"]), tuple(r["feature_names"]), tuple(r["class_names"]),
        tuple(tuple(float(v) for v in row) for row in r["weights"]), tuple(float(v) for v in r["bias"]),
    ).check()


MAX_MODEL_VERSIONS = 10_000
"""Upper bound on model versions read to the driver; the table holds one small row per version."""


def model_versions(models: DataFrame) -> list[LinearModel]:
    """All versions of the model table, ordered by version (bounded and checked)."""
    rows = models.orderBy("version").limit(MAX_MODEL_VERSIONS + 1).collect()
    if len(rows) > MAX_MODEL_VERSIONS:
        raise ValueError("model table is larger than expected for a parameter table")
    return [_from_row(r) for r in rows]


def load_model(spark: SparkSession, root: str, version: int | None = None) -> LinearModel:
    """One model version from ``land_cover_models`` (default: the highest version)."""
    models = read_table(spark, root, "land_cover_models")
    if version is None:
        rows = models.orderBy(F.col("version").desc()).limit(1).collect()
    else:
        rows = models.where(F.col("version") == version).limit(2).collect()
        if len(rows) > 1:
            raise ValueError(f"model version {version} appears more than once")
    if not rows:
        raise ValueError(f"no model version {version!r} in land_cover_models")
    return _from_row(rows[0])


def logits(model: LinearModel, features: list[Column]) -> list[Column]:
    """z_j = sum_k w_jk * f_k + b_j, in double."""
    out = []
    for w_row, b in zip(model.weights, model.bias):
        z = F.lit(float(b))
        for w, f in zip(w_row, features):
            z = z + F.lit(float(w)) * f.cast("double")
        out.append(z)
    return out


def softmax(zs: list[Column]) -> list[Column]:
    """exp(z_j) / sum_k exp(z_k)."""
    es = [F.exp(z) for z in zs]
    total = es[0]
    for e in es[1:]:
        total = total + e
    return [e / total for e in es]


def score_columns(model: LinearModel, features: list[Column]) -> list[Column]:
    """Class scores in class order."""
    return softmax(logits(model, features))


def first_argmax(scores: list[Column]) -> Column:
    """0-based index of the largest score, the first on ties; NULL when any score is NULL or NaN."""
    s0, s1, s2 = scores
    bad = F.lit(False)
    for s in scores:
        bad = bad | s.isNull() | F.isnan(s)
    idx = F.when((s0 >= s1) & (s0 >= s2), F.lit(0)).when(s1 >= s2, F.lit(1)).otherwise(F.lit(2))
    return F.when(~bad, idx.cast("bigint"))
