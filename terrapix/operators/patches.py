"""Patch records: decoding, validation, scoring and encoding of serialized patches.

A patch record's payload is an Example message with one float list per band.
Decoding and encoding run in Arrow batches on the executors (one Python call
per batch, NumPy inside), so a patch never leaves its partition and no
shuffle is needed between decoding and writing.  Jobs score patches per
Arrow batch with NumPy (``operators.inference``); ``score_patches`` states
the same scoring with Spark's array functions and serves as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapix.functions.model import LinearModel, logits
from terrapix.functions.shipping import ship_package, small_batches
from terrapix.sources.tables import BANDS

STATUSES = ["unparsable", "missing_band", "bad_length", "ok"]

DECODED_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("end_offset", T.LongType()),
     T.StructField("status", T.StringType()), T.StructField("bands_found", T.IntegerType()),
     T.StructField("min_length", T.IntegerType())]
    + [T.StructField(b, T.ArrayType(T.FloatType())) for b in BANDS])

PREDICTION_ARRAYS = ["prediction", "bare_prob", "veg_prob", "water_prob"]
PREDICTION_FEATURES = ["prediction", "bareProb", "vegProb", "waterProb"]
"""Feature names of prediction records, in the order they are written."""


def _decode_batches(batches):
    import numpy as np
    import pyarrow as pa

    from terrapix.functions.records import ExampleError, decode_example

    list_type = pa.list_(pa.float32())
    for rb in small_batches(batches):
        payloads = rb.column("payload").to_pylist()
        ns = rb.column("n").to_pylist()
        status, found, min_len = [], [], []
        arrays = {b: [] for b in BANDS}
        for payload, n in zip(payloads, ns):
            try:
                ex = decode_example(payload) if payload is not None else None
                if ex is None:
                    raise ExampleError("no payload")
            except (ExampleError, UnicodeDecodeError):
                status.append("unparsable")
                found.append(None)
                min_len.append(None)
                for b in BANDS:
                    arrays[b].append(None)
                continue
            present = [b for b in BANDS if b in ex and ex[b][0] == "float"]
            lengths = [len(ex[b][1]) for b in present]
            found.append(len(present))
            min_len.append(min(lengths) if lengths else None)
            if len(present) < len(BANDS):
                st = "missing_band"
            elif any(l != n for l in lengths):
                st = "bad_length"
            else:
                st = "ok"
            status.append(st)
            for b in BANDS:
                arrays[b].append(np.asarray(ex[b][1], dtype=np.float32) if st == "ok" else None)
        cols = [rb.column("file"), rb.column("end_offset"), pa.array(status, pa.string()),
                pa.array(found, pa.int32()), pa.array(min_len, pa.int32())]
        cols += [pa.array(arrays[b], type=list_type) for b in BANDS]
        yield pa.RecordBatch.from_arrays(cols, schema=pa.schema([
            ("file", pa.string()), ("end_offset", pa.int64()), ("status", pa.string()),
            ("bands_found", pa.int32()), ("min_length", pa.int32())] + [(b, list_type) for b in BANDS]))


def decode_patches(records: DataFrame, n: int | Column | str = 128) -> DataFrame:
    """Decode every record: status, bands found, shortest band and the six band arrays (ok rows only).

    ``n`` is the expected band length: a constant or a column of ``records``.
    """
    ship_package(records.sparkSession)
    n_col = F.lit(n) if isinstance(n, int) else (F.col(n) if isinstance(n, str) else n)
    src = records.select("file", "end_offset", "payload", n_col.cast("int").alias("n"))
    return src.mapInArrow(_decode_batches, DECODED_SCHEMA)


def good_patches(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "ok").select("file", "end_offset", *BANDS)


def quarantined_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") != "ok").select("file", "end_offset", F.col("status").alias("reason"))


def score_patches(patches: DataFrame, model: LinearModel, keep: list[str]) -> DataFrame:
    """Per pixel of every patch: class (or -1 for no-data) and three float32 probabilities.

    NDVI is computed in float32 from the float32 bands; a zero B4 + B5 makes
    the pixel no-data.  Scores are the model's softmax in double.
    """
    zipped = F.arrays_zip(*[F.col(b).alias(b) for b in BANDS])

    def exps(s):
        bands = [s[b] for b in BANDS]
        total = s["B5"] + s["B4"]
        nd = F.when(total != 0, ((s["B5"] - s["B4"]) / total).cast("float"))
        # no-data pixels (B4 + B5 = 0, including padding) skip the model entirely
        es = [F.when(nd.isNotNull(), F.exp(z)) for z in logits(model, bands + [nd])]
        return F.struct(nd.isNotNull().alias("ok"), *[e.alias(f"e{i}") for i, e in enumerate(es)])

    def probs(t):
        total = t["e0"] + t["e1"] + t["e2"]
        return F.struct(t["ok"].alias("ok"), *[F.when(t["ok"], t[f"e{i}"] / total).alias(f"p{i}") for i in range(3)])

    def klass(p):
        p0, p1, p2 = p["p0"], p["p1"], p["p2"]
        good = p["ok"] & ~F.isnan(p0) & ~F.isnan(p1) & ~F.isnan(p2)
        idx = F.when((p0 >= p1) & (p0 >= p2), 0).when(p1 >= p2, 1).otherwise(2)
        return F.when(good, idx).otherwise(-1).cast("bigint")

    def prob(i):
        return lambda p: F.when(p["ok"], p[f"p{i}"].cast("float")).otherwise(F.lit(float("nan")).cast("float"))

    staged = patches.select(*keep, F.transform(F.transform(zipped, exps), probs).alias("_p"))
    return staged.select(*keep, F.transform("_p", klass).alias("prediction"),
                         *[F.transform("_p", prob(i)).alias(name) for i, name in enumerate(PREDICTION_ARRAYS[1:])])


def _encode_prediction_batches(batches):
    import numpy as np
    import pyarrow as pa

    from terrapix.functions.records import encode_example

    for rb in small_batches(batches):
        cols = {c: rb.column(c) for c in PREDICTION_ARRAYS}
        out = []
        for i in range(rb.num_rows):
            feats = [("prediction", "int64", np.asarray(cols["prediction"][i].values.to_numpy(zero_copy_only=False), dtype=np.int64))]
            for arr_name, feat_name in zip(PREDICTION_ARRAYS[1:], PREDICTION_FEATURES[1:]):
                feats.append((feat_name, "float", cols[arr_name][i].values.to_numpy(zero_copy_only=False)))
            out.append(encode_example(feats))
        yield pa.RecordBatch.from_arrays([rb.column("file"), rb.column("end_offset"), pa.array(out, pa.binary())],
                                         names=["file", "end_offset", "payload"])


def encode_predictions(predictions: DataFrame) -> DataFrame:
    """One Example per prediction patch: an int64 class list and three float probability lists."""
    ship_package(predictions.sparkSession)
    return predictions.select("file", "end_offset", *PREDICTION_ARRAYS).mapInArrow(
        _encode_prediction_batches, "file string, end_offset bigint, payload binary")


def _encode_band_batches(batches):
    import numpy as np
    import pyarrow as pa

    from terrapix.functions.records import encode_example

    for rb in small_batches(batches):
        out = []
        bands = {b: rb.column(b) for b in BANDS}
        for i in range(rb.num_rows):
            feats = []
            for b in BANDS:
                vals = bands[b][i].values.to_numpy(zero_copy_only=False)
                feats.append((b, "float", np.nan_to_num(np.asarray(vals, dtype=np.float64), nan=0.0).astype(np.float32)))
            out.append(encode_example(feats))
        keep = [rb.column(c) for c in rb.schema.names if c not in BANDS]
        yield pa.RecordBatch.from_arrays(keep + [pa.array(out, pa.binary())],
                                         names=[c for c in rb.schema.names if c not in BANDS] + ["payload"])


def encode_band_patches(patches: DataFrame, keys: list[str]) -> DataFrame:
    """One Example per patch with float lists B2..B7; missing values are written as 0."""
    ship_package(patches.sparkSession)
    src = patches.select(*keys, *BANDS)
    schema = T.StructType([f for f in src.schema.fields if f.name not in BANDS]
                          + [T.StructField("payload", T.BinaryType())])
    return src.mapInArrow(_encode_band_batches, schema)


def explode_patches(patches: DataFrame, keys: list[str]) -> DataFrame:
    """One row per pixel of every patch, with pixel_index and the band values, in pixel order."""
    z = F.arrays_zip(*[F.col(b).alias(b) for b in BANDS])
    return (patches.select(*keys, F.posexplode(z).alias("pixel_index", "_px"))
            .select(*keys, "pixel_index", *[F.col(f"_px.{b}").alias(b) for b in BANDS]))


def _scatter_export_patch(keys: list[str], size: int):
    def scatter(table):
        import numpy as np
        import pyarrow as pa

        from terrapix.functions.records import encode_example

        idx = table.column("i").to_numpy()
        real = idx >= 0  # rows with i = -1 only make sure every patch has a group
        arrays, feats = [], []
        for b in BANDS:
            dense = np.zeros(size, dtype=np.float32)
            vals = table.column(b).fill_null(0.0).to_numpy().astype(np.float32)
            dense[idx[real]] = vals[real]
            arrays.append(pa.array([dense], type=pa.list_(pa.float32())))
            feats.append((b, "float", dense))
        cols = [table.column(k).slice(0, 1).combine_chunks() for k in keys]
        payload = pa.array([encode_example(feats)], type=pa.binary())
        return pa.Table.from_arrays(cols + arrays + [payload], names=keys + BANDS + ["payload"])
    return scatter


def export_patches(cells: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Dense float32 band arrays (0 where a cell is empty) and their serialized record, per patch.

    ``cells`` holds one row per filled cell with its index ``i`` and B2..B7,
    plus a row with ``i`` = -1 for every patch so that empty patches exist.
    Each group is one patch, so it is bounded by the patch size; cells are
    scattered into place with NumPy instead of sorting structs.
    """
    ship_package(cells.sparkSession)
    src = cells.select(*keys, F.col("i").cast("int").alias("i"), *[F.col(b).cast("float").alias(b) for b in BANDS])
    key_fields = [f for f in src.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField(b, T.ArrayType(T.FloatType())) for b in BANDS]
                          + [T.StructField("payload", T.BinaryType())])
    return src.groupBy(*keys).applyInArrow(_scatter_export_patch(keys, size), schema)


PREDICTION_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("end_offset", T.LongType()),
     T.StructField("prediction", T.ArrayType(T.LongType()))]
    + [T.StructField(n, T.ArrayType(T.FloatType())) for n in PREDICTION_ARRAYS[1:]])


def _decode_prediction_batches(strict: bool):
    def arrays_of(payload, file):
        import numpy as np

        from terrapix.functions.records import ExampleError, decode_example

        try:
            ex = decode_example(payload)
            feats = [ex[f] for f in PREDICTION_FEATURES]
        except (ExampleError, KeyError, UnicodeDecodeError) as err:
            raise ValueError(f"{file}: not a prediction record ({err})") from err
        kinds = [k for k, _ in feats]
        if kinds != ["int64", "float", "float", "float"]:
            raise ValueError(f"{file}: prediction record has feature kinds {kinds}")
        return [np.asarray(v, dtype=np.int64 if i == 0 else np.float32) for i, (_, v) in enumerate(feats)]

    def decode(batches):
        import pyarrow as pa

        types = [pa.list_(pa.int64())] + [pa.list_(pa.float32())] * 3
        for rb in small_batches(batches):
            rows = []
            for payload, file in zip(rb.column("payload").to_pylist(), rb.column("file").to_pylist()):
                try:
                    rows.append(arrays_of(payload, file))
                except ValueError:
                    if strict:
                        raise
                    rows.append([None] * 4)
            yield pa.RecordBatch.from_arrays(
                [rb.column("file"), rb.column("end_offset")]
                + [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                names=["file", "end_offset", *PREDICTION_ARRAYS])
    return decode


def decode_predictions(records: DataFrame, strict: bool = True) -> DataFrame:
    """The four pixel arrays of every prediction record.

    A record of another shape fails the job, naming its file; without
    ``strict`` its arrays are NULL instead.
    """
    ship_package(records.sparkSession)
    return records.select("file", "end_offset", "payload").mapInArrow(_decode_prediction_batches(strict), PREDICTION_SCHEMA)
