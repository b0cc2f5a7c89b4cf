"""Declared schemas of the input tables and readers that never infer types.

Every job reads its inputs through :func:`read_table`, which hands Spark the
declared schema so that no inference job runs and filters and column pruning
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BANDS = ["B2", "B3", "B4", "B5", "B6", "B7"]
"""The six reflectance bands the model uses, in model order."""

FEATURES = BANDS + ["NDVI"]
"""Model input order: the six bands, then the vegetation index."""

CLASSES = ["bare", "vegetation", "water"]
"""Class order of every model score vector."""

PROB_COLUMNS = ["bare_prob", "veg_prob", "water_prob"]

_I, _L, _D, _S = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "scene_pixels": _schema(
        ("obs_id", _L), ("scene_no", _L), ("tile_id", _S), ("acquired_on", _DATE),
        ("y", _I), ("x", _I), ("B1", _I), ("B2", _I), ("B3", _I), ("B4", _I),
        ("B5", _I), ("B6", _I), ("B7", _I), ("pixel_qa", _I), ("ingested_at", _TS),
    ),
    "scene_catalog": _schema(
        ("scene_no", _L), ("product_id", _S), ("tile_id", _S), ("sensor", _S),
        ("acquired_at", _TS), ("processed_at", _TS), ("processing_version", _I),
        ("cloud_cover", _D), ("sun_elevation", _D), ("quality", _S), ("remarks", _S),
    ),
    "tiles": _schema(
        ("tile_id", _S), ("tile_row", _I), ("tile_col", _I), ("crs", _S),
        ("origin_lon", _D), ("origin_lat", _D), ("cell_deg", _D), ("width", _I), ("height", _I),
    ),
    "areas": _schema(
        ("area_id", _L), ("area_name", _S),
        ("ring", T.ArrayType(T.StructType([T.StructField("lon", _D), T.StructField("lat", _D)]))),
        ("area_kind", _S), ("created_at", _TS),
    ),
    "export_runs": _schema(
        ("run_id", _L), ("run_date", _DATE), ("tile_id", _S), ("folder", _S),
        ("sidecar_path", _S), ("crs", _S), ("affine", T.ArrayType(_D)),
        ("patch_width", _I), ("patch_height", _I), ("patches_per_row", _I),
        ("total_patches", _L), ("bands", T.ArrayType(_S)), ("exported_at", _TS),
    ),
    "patch_records": _schema(("file", _S), ("end_offset", _L), ("payload", T.BinaryType())),
    "storage_objects": _schema(
        ("object_path", _S), ("size_bytes", _L), ("updated_at", _TS), ("content_type", _S),
    ),
    "land_cover_models": _schema(
        ("model_id", _L), ("model_name", _S), ("version", _I), ("created_at", _TS),
        ("feature_names", T.ArrayType(_S)), ("class_names", T.ArrayType(_S)),
        ("weights", T.ArrayType(T.ArrayType(_D))), ("bias", T.ArrayType(_D)),
    ),
    "prediction_records": _schema(("file", _S), ("end_offset", _L), ("payload", T.BinaryType())),
    "sidecar_files": _schema(("object_path", _S), ("content", _S)),
    "network_layers": _schema(
        ("layer_id", _L), ("model_name", _S), ("version", _I), ("layer_no", _I), ("activation", _S),
        ("kernel", T.ArrayType(T.ArrayType(_D))), ("bias", T.ArrayType(_D)),
    ),
    "label_points": _schema(
        ("point_id", _L), ("lon", _D), ("lat", _D), ("observed_on", _DATE),
        ("label", _S), ("source", _S), ("confidence", _D),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _arrow_types_for(dtype: T.DataType) -> tuple[str, ...]:
    """Arrow type names a Parquet column may have to be read as ``dtype`` unchanged."""
    if isinstance(dtype, T.IntegerType):
        return ("int32",)
    if isinstance(dtype, T.LongType):
        return ("int64",)
    if isinstance(dtype, T.DoubleType):
        return ("double",)
    if isinstance(dtype, T.StringType):
        return ("string", "large_string")
    if isinstance(dtype, T.DateType):
        return ("date32[day]",)
    if isinstance(dtype, T.TimestampType):
        return ("timestamp[us, tz=UTC]", "timestamp[ms, tz=UTC]", "timestamp[ns, tz=UTC]",
                "timestamp[us, tz=+00:00]", "timestamp[ns]")  # the last is Spark's own default encoding
    if isinstance(dtype, T.BinaryType):
        return ("binary", "large_binary")
    return ()


def schema_mismatches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files under ``path`` whose footer schema differs from ``schema``: (path, problem).

    Footers are read on the executors, one task per group of files, so the
    check scales with the number of files and never reads row data.
    """
    expected = {f.name: (f.dataType.simpleString(), _arrow_types_for(f.dataType)) for f in schema.fields}

    def check(batches):
        import pandas as pd
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        for pdf in batches:
            out = []
            for p in pdf["path"]:
                filesystem, local = pafs.FileSystem.from_uri(p)
                with filesystem.open_input_file(local) as fh:
                    found = pq.read_schema(fh)
                names = set(found.names)
                for name, (spark_type, arrow_types) in expected.items():
                    if f"/{name}=" in p:  # a partition column lives in the path
                        continue
                    if name not in names:
                        out.append((p, f"missing column {name}"))
                    elif arrow_types and str(found.field(name).type) not in arrow_types:
                        out.append((p, f"column {name} is {found.field(name).type}, declared {spark_type}"))
                for name in names - set(expected):
                    out.append((p, f"undeclared column {name}"))
            yield pd.DataFrame(out, columns=["path", "problem"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(path).select("path"))
    return files.mapInPandas(check, "path string, problem string")


def verified_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema after checking every file's footer against it."""
    path = table_path(root, name)
    bad = schema_mismatches(spark, path, SCHEMAS[name]).collect()
    if bad:
        detail = "; ".join(f"{r['path']}: {r['problem']}" for r in bad)
        raise ValueError(f"{name}: files do not match the declared schema: {detail}")
    return read_table(spark, root, name)
