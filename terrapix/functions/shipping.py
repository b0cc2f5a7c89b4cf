"""Make the package importable by Python workers, as ``--py-files`` would."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session once, so executors can import it."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out_dir = tempfile.mkdtemp(prefix="terrapix-pyfiles-")
    archive = os.path.join(out_dir, "terrapix.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("terrapix", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _shipped.add(key)


def small_batches(batches, size: int = 8 << 20):
    """Arrow batches cut into pieces of about ``size`` bytes, so that what is made from a piece stays small."""
    for rb in batches:
        rows = max(1, rb.num_rows * size // max(rb.nbytes, 1))
        for start in range(0, rb.num_rows, rows):
            yield rb.slice(start, rows)
