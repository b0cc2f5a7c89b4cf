"""Maps whose pixels need more than their own composite: neighbourhoods, and another projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions.geometry import DEFAULT_GRID
from terrapix.functions.projection import UTM_36_SOUTH
from terrapix.operators.neighbourhood import classify_with_context
from terrapix.plans.features import feature_vector
from terrapix.plans.maps import DEFAULT_RUN_DATE, land_cover_map
from terrapix.plans.regions import stored_network
from terrapix.sources.tables import PROB_COLUMNS

METRES_PER_DEGREE_AT_MOST = 111_800.0
"""More than a degree of latitude or longitude ever measures on the map, its scale included."""


def context_land_cover_map(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, radius: int = 2, size: int = 256,
                           model=None) -> DataFrame:
    """Classify every pixel from the mean features of the square around it.

    ``model`` is any loader (see ``operators.inference``), by default the
    highest stored network.  The patch ``size`` does not change the result.
    """
    return classify_with_context(feature_vector(spark, root, run_date), model or stored_network(spark, root), radius, size)


def metric_land_cover_map(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, cell: float = 30.0, zone=UTM_36_SOUTH) -> DataFrame:
    """The land-cover map on a grid of ``cell`` metres: each cell takes the pixel that its centre falls in.

    Every pixel looks for the centres within it, so the map is neither joined nor moved.
    """
    grid, pixels = DEFAULT_GRID, land_cover_map(spark, root, run_date)
    east, north = zone.project(grid.lon(F.col("x")), grid.lat(F.col("y")))
    pixels = pixels.withColumn("_east", east).withColumn("_north", north)
    reach = grid.cell_deg * METRES_PER_DEGREE_AT_MOST * 0.71  # half a pixel's diagonal

    def centres(at: str):
        return F.explode(F.sequence(F.ceil((F.col(at) - reach) / cell - 0.5), F.floor((F.col(at) + reach) / cell - 0.5)))

    def any_centre(at: str):
        return F.ceil((F.col(at) - reach) / cell - 0.5) <= F.floor((F.col(at) + reach) / cell - 0.5)

    found = pixels.where(any_centre("_east") & any_centre("_north")).withColumn("grid_row", centres("_north")).withColumn(
        "grid_col", centres("_east"))
    found = found.withColumn("easting", (F.col("grid_col") + 0.5) * cell).withColumn("northing", (F.col("grid_row") + 0.5) * cell)
    lon, lat = zone.unproject(F.col("easting"), F.col("northing"))
    found = found.withColumn("_lon", lon).withColumn("_lat", lat).where(
        (grid.x_of(F.col("_lon")) == F.col("x")) & (grid.y_of(F.col("_lat")) == F.col("y"))
        & F.col("_lon").between(zone.central_meridian - 3, zone.central_meridian + 3) & F.col("_lat").between(-80, 0))
    return found.select("grid_row", "grid_col", "easting", "northing", "y", "x", "prediction", *PROB_COLUMNS)
