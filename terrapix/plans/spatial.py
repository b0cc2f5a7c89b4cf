"""Neighbourhood jobs on the pixel grid: water bodies and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.session import checkpoint_root

from terrapix.operators.components import connected_components
from terrapix.plans.grid import densified_composite
from terrapix.plans.maps import DEFAULT_RUN_DATE, land_cover_map
from terrapix.sources.tables import BANDS

WATER = 2
_X_BITS = 32


def _pixel_id(y, x):
    return (y.cast("long") * F.lit(1 << _X_BITS)) + x.cast("long")


def water_body_components(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Water pixels grouped into edge-connected bodies, each named by its least (y, x)."""
    checkpoint_root(spark)
    m = land_cover_map(spark, root, run_date).where(F.col("prediction") == WATER).select("y", "x")
    # the water pixels are used three times below; keep them once instead of recomputing the map
    w = m.withColumn("id", _pixel_id(F.col("y"), F.col("x"))).checkpoint(eager=True)
    right = w.select(F.col("id").alias("u"), _pixel_id(F.col("y"), F.col("x") + 1).alias("v"))
    down = w.select(F.col("id").alias("u"), _pixel_id(F.col("y") + 1, F.col("x")).alias("v"))
    ids = w.select(F.col("id").alias("v"))
    edges = right.union(down).join(ids, "v", "left_semi")
    comp = connected_components(edges)
    labelled = w.join(comp.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "root", F.coalesce("root", "id"))
    sizes = labelled.groupBy("root").agg(F.count(F.lit(1)).alias("body_pixels"))
    return labelled.join(sizes, "root").select(
        "y", "x", F.floor(F.col("root") / F.lit(1 << _X_BITS)).cast("int").alias("body_y"),
        F.pmod(F.col("root"), F.lit(1 << _X_BITS)).cast("int").alias("body_x"), "body_pixels")


def _where_any(df: DataFrame, condition) -> DataFrame:
    return df.where(F.exists(F.array(*[condition(b) for b in BANDS]), lambda v: v))


def gap_filled_composite(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, rounds: int = 10) -> DataFrame:
    """Fill never-observed composite cells from their edge neighbours in the same tile, round by round.

    A cell still empty had only empty neighbours the round before, so a round
    looks at nothing but the open cells and what the previous round filled.
    """
    checkpoint_root(spark)
    cell = ["tile_id", "y", "x"]
    cells = densified_composite(spark, root, run_date).select(*cell, *BANDS).checkpoint(eager=True)
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy, dx in ((-1, 0), (1, 0), (0, -1), (0, 1))])
    gaps = _where_any(cells, lambda b: F.col(b).isNull()).select(*cell, *[F.col(b).isNull().alias(f"no_{b}") for b in BANDS])
    fresh, fills = cells, None
    for k in range(1, rounds + 1):
        around = gaps.select("tile_id", F.col("y").alias("gap_y"), F.col("x").alias("gap_x"), F.explode(offsets).alias("o")).select(
            "tile_id", "gap_y", "gap_x", (F.col("gap_y") + F.col("o.dy")).alias("y"), (F.col("gap_x") + F.col("o.dx")).alias("x"))
        means = around.join(fresh, cell).groupBy("tile_id", F.col("gap_y").alias("y"), F.col("gap_x").alias("x")).agg(
            *[F.avg(b).alias(b) for b in BANDS])
        filled = gaps.join(means, cell).select(*cell, *[F.when(F.col(f"no_{b}"), F.col(b)).alias(b) for b in BANDS])
        fresh = _where_any(filled, lambda b: F.col(b).isNotNull()).checkpoint(eager=True)
        if fresh.isEmpty():
            break
        numbered = fresh.withColumn("round", F.lit(k))
        fills = numbered if fills is None else fills.union(numbered)
        still = gaps.join(fresh, cell, "left").select(
            *cell, *[(F.col(f"no_{b}") & F.col(b).isNull()).alias(f"no_{b}") for b in BANDS])
        gaps = _where_any(still, lambda b: F.col(f"no_{b}")).checkpoint(eager=True)
    start = F.when(F.col("B5").isNotNull(), F.lit(0))
    if fills is None:
        return cells.withColumn("filled_round", start)
    found = fills.groupBy(*cell).agg(*[F.max(b).alias(f"new_{b}") for b in BANDS],
                                     F.max(F.when(F.col("B5").isNotNull(), F.col("round"))).alias("round"))
    return cells.join(found, cell, "left").select(
        *cell, *[F.coalesce(b, f"new_{b}").alias(b) for b in BANDS], F.coalesce(start, "round").alias("filled_round"))
