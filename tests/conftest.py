import math
import os
import tempfile

import duckdb
import pytest

from terrapix.session import local_session

TABLES = [
    "scene_pixels", "scene_catalog", "tiles", "areas", "export_runs", "patch_records",
    "storage_objects", "land_cover_models", "label_points",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="terrapix-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="terrapix-ckpt-"))
    yield s
    s.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(e) for e in v)
    return v


def _sort_key(row):
    exact = tuple(repr(v) for v in row if not isinstance(v, (float, tuple)))
    approx = tuple(repr(round(v, 5)) if isinstance(v, float) and not math.isnan(v) else repr(v)
                   for v in row if isinstance(v, (float, tuple)))
    return exact + approx


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def assert_same(spark_df, con, sql, rel=1e-9):
    got = rows_of(spark_df)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_sort_key)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w, rel), (g, w)
