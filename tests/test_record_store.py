import os

import pytest
from pyspark.sql import functions as F

from terrapix.session import scratch_folder
from terrapix.sources.recordstore import FORMAT, RUNS_FAILED, register_record_store, save_record_files, save_runs
from terrapix.sources.tables import read_table

from .conftest import data_dir, rows_of


def _local(root):
    return root.removeprefix("file:")


def _files(root):
    root = _local(root)
    return {os.path.relpath(os.path.join(base, f), root): open(os.path.join(base, f), "rb").read()
            for base, _, files in os.walk(root) for f in files}


@pytest.fixture(scope="module")
def records(spark):
    return read_table(spark, data_dir("sf0.001"), "patch_records")


def test_files_of_a_write_that_never_finished_stay_unseen(spark, records):
    root = scratch_folder(spark, "test-store")
    files = [r[0] for r in records.select("file").distinct().orderBy("file").collect()]
    save_record_files(records.where(F.col("file") == files[0]), root)
    unfinished = f"{_local(root)}/{files[1]}"
    os.makedirs(os.path.dirname(unfinished), exist_ok=True)
    with open(unfinished, "wb") as f:
        f.write(b"cut off")  # as if the driver had been lost between two moves; made up for the test
    assert {r["file"] for r in spark.read.format(FORMAT).load(root).select("file").collect()} == {files[0]}
    save_record_files(records, root)
    assert rows_of(spark.read.format(FORMAT).load(root)) == rows_of(records)


def test_records_of_one_file_in_several_tasks_are_refused(spark, records):
    root = scratch_folder(spark, "test-store")
    register_record_store(spark)
    one = records.withColumn("file", F.lit("a/download/x_1.tfrecord"))
    with pytest.raises(Exception, match="several tasks"):
        one.union(one).write.format(FORMAT).mode("append").save(root)
    assert _files(root) == {}


def test_runs_written_at_once_fail_one_by_one(spark, records):
    """A run whose last record is missing shows none of its files; the others are whole, and repeating adds it."""
    root = scratch_folder(spark, "test-store")
    runs = records.where(F.col("file").contains("/download/"))
    last = runs.agg(F.max(F.struct("file", "end_offset"))).first()[0]
    folder = last.file.split("/download/")[0]
    missing = (F.col("file") == last.file) & (F.col("end_offset") == last.end_offset)
    with pytest.raises(Exception, match=f"1 {RUNS_FAILED}, such as {folder}"):
        save_runs(runs.withColumn("payload", F.when(~missing, F.col("payload"))), root)
    others = runs.where(~F.col("file").startswith(f"{folder}/download/"))
    assert rows_of(spark.read.format(FORMAT).load(root)) == rows_of(others)
    assert not any(f.startswith((folder + "/", "_unfinished")) for f in _files(root))
    jobs = spark.sparkContext.statusTracker()
    before = len(jobs.getJobIdsForGroup())
    save_runs(runs, root)
    assert len(jobs.getJobIdsForGroup()) - before < 5  # however many runs there are
    assert rows_of(spark.read.format(FORMAT).load(root)) == rows_of(runs)
