"""Tile grids and patches: every pixel of a tile, patch cells, densified composites and packing.

Patches are cut row-major from each tile's north-west corner.  Element i of
patch p sits at local row (p div ppr) * ph + i div pw and column
(p mod ppr) * pw + i mod pw, where ppr is the number of patches per row.
Edge patches either extend past the tile ("pad", cells outside are empty)
or are left out ("drop", the remaining patches renumbered row-major).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapix.sources.tables import BANDS

TILE_COLUMNS = ["tile_id", "tile_row", "tile_col", "width", "height"]


def _ceil_div(a: Column, b: Column | int) -> Column:
    b = F.lit(b) if isinstance(b, int) else b
    return F.floor((a + b - 1) / b).cast("int")


def tile_pixels(tiles: DataFrame) -> DataFrame:
    """Every (y, x) of every tile with its tile_id and local row r and column c.

    Rows are generated per tile row first and spread over partitions before
    columns are generated, so a large tile does not land in one task.
    """
    t = tiles.select(*TILE_COLUMNS)
    rows = t.select(*TILE_COLUMNS, F.explode(F.sequence(F.lit(0), F.col("height") - 1)).alias("r"))
    rows = rows.repartition("tile_id", "r")
    px = rows.select(*TILE_COLUMNS, "r", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("c"))
    return px.select("tile_id", "r", "c", (F.col("tile_row") * F.col("height") + F.col("r")).alias("y"),
                     (F.col("tile_col") * F.col("width") + F.col("c")).alias("x"))


def patch_layout(tiles: DataFrame, pw: int, ph: int, edge: str = "pad") -> DataFrame:
    """Per tile: patches per row and per column under the edge mode."""
    if edge not in ("pad", "drop"):
        raise ValueError("edge must be 'pad' or 'drop'")
    if edge == "pad":
        ppr, pcols = _ceil_div(F.col("width"), pw), _ceil_div(F.col("height"), ph)
    else:
        ppr, pcols = F.floor(F.col("width") / pw).cast("int"), F.floor(F.col("height") / ph).cast("int")
    return tiles.select(*TILE_COLUMNS, ppr.alias("ppr"), pcols.alias("prows")).where("ppr > 0 AND prows > 0")


def patch_cells(tiles: DataFrame, pw: int, ph: int, edge: str = "pad") -> DataFrame:
    """Every element of every patch: tile_id, patch_index, i, local r and c, y, x and inside."""
    lay = patch_layout(tiles, pw, ph, edge)
    n_patches = F.col("ppr").cast("bigint") * F.col("prows")
    p = lay.select(*TILE_COLUMNS, "ppr", F.explode(F.sequence(F.lit(0).cast("bigint"), n_patches - 1)).alias("patch_index"))
    p = p.repartition("tile_id", "patch_index")
    cells = p.select(*TILE_COLUMNS, "ppr", "patch_index", F.explode(F.sequence(F.lit(0), F.lit(pw * ph - 1))).alias("i"))
    r = (F.floor(F.col("patch_index") / F.col("ppr")) * ph + F.floor(F.col("i") / pw)).cast("int")
    c = (F.pmod(F.col("patch_index"), F.col("ppr")) * pw + F.pmod(F.col("i"), F.lit(pw))).cast("int")
    cells = cells.select("tile_id", "tile_row", "tile_col", "width", "height", "patch_index", "i",
                         r.alias("r"), c.alias("c"))
    inside = (F.col("r") < F.col("height")) & (F.col("c") < F.col("width"))
    return cells.select("tile_id", "patch_index", "i", "r", "c", inside.alias("inside"),
                        F.when(inside, F.col("tile_row") * F.col("height") + F.col("r")).alias("y"),
                        F.when(inside, F.col("tile_col") * F.col("width") + F.col("c")).alias("x"))


def densify(composite: DataFrame, tiles: DataFrame) -> DataFrame:
    """One row per tile pixel: tile_id, y, x, observed and the composite bands (NULL when none)."""
    comp = composite.select("y", "x", *BANDS, F.lit(True).alias("_obs"))
    px = tile_pixels(tiles).select("tile_id", "y", "x")
    out = px.join(comp, ["y", "x"], "left")
    return out.select("tile_id", "y", "x", F.coalesce("_obs", F.lit(False)).alias("observed"), *BANDS)


def pack(cells: DataFrame, values: list[tuple[str, Column]], keys: list[str]) -> DataFrame:
    """Gather patch cells into one array per value, in element order (every element present).

    ``values`` are (output name, per-cell expression) pairs.  Each group is one
    patch, so its size is bounded by the patch size whatever the data.
    """
    entry = F.struct(F.col("i"), *[v.alias(n) for n, v in values])
    g = cells.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_cells"))
    def field(name):
        return lambda s: s[name]

    return g.select(*keys, *[F.transform("_cells", field(n)).alias(n) for n, _ in values])


def unpack(patches: DataFrame, keys: list[str], arrays: list[str]) -> DataFrame:
    """One row per element of every patch with its index ``i``."""
    z = F.arrays_zip(*[F.col(a).alias(a) for a in arrays])
    return patches.select(*keys, F.posexplode(z).alias("i", "_e")).select(
        *keys, "i", *[F.col(f"_e.{a}").alias(a) for a in arrays])


def place_in_tiles(pixels: DataFrame, tiles: DataFrame) -> DataFrame:
    """Attach tile_id and local row r and column c to rows with global (y, x).

    A pixel lies in tile (y div height, x div width).  The position is computed
    for each distinct tile size (tile grids use very few), and one equi-join
    with the tile table keeps those that exist, so no pixel grid is generated;
    pixels outside every tile drop out.
    """
    t = tiles.select("tile_id", "tile_row", "tile_col", "width", "height")
    sizes = [F.struct(F.lit(s["width"]).alias("width"), F.lit(s["height"]).alias("height"))
             for s in tiles.select("width", "height").distinct().collect()]
    if not sizes:
        sizes = [F.struct(F.lit(1).alias("width"), F.lit(1).alias("height"))]
    sized = pixels.withColumn("_size", F.explode(F.array(*sizes))).select(
        *pixels.columns, F.col("_size.width").alias("width"), F.col("_size.height").alias("height"))
    placed = sized.withColumns({"tile_row": F.floor(F.col("y") / F.col("height")).cast("int"),
                                "tile_col": F.floor(F.col("x") / F.col("width")).cast("int")})
    return placed.join(t, ["tile_row", "tile_col", "width", "height"]).withColumns({
        "r": F.col("y") - F.col("tile_row") * F.col("height"), "c": F.col("x") - F.col("tile_col") * F.col("width")})


def patch_position(pw: int, ph: int) -> tuple[Column, Column]:
    """(patch_index, i) of a tile pixel at local (r, c) under the pad layout."""
    ppr = _ceil_div(F.col("width"), pw)
    patch = (F.floor(F.col("r") / ph) * ppr + F.floor(F.col("c") / pw)).cast("bigint")
    i = (F.pmod(F.col("r"), F.lit(ph)) * pw + F.pmod(F.col("c"), F.lit(pw))).cast("int")
    return patch, i


def patch_keys(tiles: DataFrame, pw: int, ph: int) -> DataFrame:
    """(tile_id, patch_index) of every padded patch."""
    lay = patch_layout(tiles, pw, ph, "pad")
    return lay.select("tile_id", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                      F.col("ppr").cast("bigint") * F.col("prows") - 1)).alias("patch_index"))
