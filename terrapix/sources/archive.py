"""The pixel archive: current observations laid out by month and place.

Files hold neighbouring pixels of one month, in the order of a space-filling
curve, and an index tells which block of pixels each file covers.  A query
about some places and months reads only the files near them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.operators.deliveries import current_deliveries
from terrapix.sources.tables import SCHEMAS

BLOCK_BITS = 6
"""Pixels of a block of 64 x 64 stay together."""
CURVE_BITS = 16
ROWS_PER_FILE = 4_000_000

INDEX = "file string, month date, south int, north int, west int, east int"


def curve_position(y: str, x: str) -> F.Column:
    """The place of a pixel's block on the Z-order curve: the bits of both coordinates in turn."""
    def bit(at: str, i: int):
        return F.shiftleft(F.shiftright(at, BLOCK_BITS + i).bitwiseAND(1).cast("long"), 2 * i)
    position = F.lit(0).cast("long")
    for i in range(CURVE_BITS):
        position = position + bit(x, i) + 2 * bit(y, i)
    return position


def write_archive(pixels: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write one current row per scene pixel below ``folder``, with an index of the files."""
    spark = pixels.sparkSession
    current = current_deliveries(pixels, by_pixel=False).withColumn("month", F.trunc("acquired_on", "month"))
    files = pixels.count() // rows_per_file + 1
    (current.withColumn("_at", curve_position("y", "x")).repartitionByRange(files, "month", "_at")
     .sortWithinPartitions("month", "_at").drop("_at").write.partitionBy("month").parquet(f"{folder}/pixels"))
    stored = spark.read.schema("month date, y int, x int").parquet(f"{folder}/pixels")
    stored.groupBy(F.input_file_name().alias("file"), "month").agg(
        F.min("y").alias("south"), F.max("y").alias("north"), F.min("x").alias("west"), F.max("x").alias("east")).coalesce(
        1).write.parquet(f"{folder}/index")


def files_near(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """The index rows of files that may hold pixels of ``places``: boxes of pixels (y0, y1, x0, x1) from one month to another."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    months = F.explode(F.sequence(F.trunc("first_on", "month"), F.trunc("last_on", "month"), F.expr("INTERVAL 1 MONTH")))
    wanted = places.select(months.alias("month"), "y0", "y1", "x0", "x1")
    near = (F.col("south") <= F.col("y1")) & (F.col("north") >= F.col("y0")) & (F.col("west") <= F.col("x1")) & (F.col("east") >= F.col("x0"))
    return index.join(wanted.withColumnRenamed("month", "_month"), (F.col("month") == F.col("_month")) & near, "left_semi")


def read_near(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """The archive's rows from the files near ``places``; the driver handles only the names of those files."""
    schema = SCHEMAS["scene_pixels"]
    files = [r.file for r in files_near(spark, folder, places).select("file").collect()]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
