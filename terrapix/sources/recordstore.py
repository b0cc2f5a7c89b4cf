"""Record files as a Spark table source and target whose writes succeed as a whole.

    register_record_store(spark)
    save_record_files(records, "s3://bucket/exports")
    spark.read.format("record-store").load("s3://bucket/exports")

Tasks write to a folder of the write's own.  Only when all have finished are the
files moved to their places and named in the store's log, in one last step.  The
reader takes the files that the log names, so a write that fails, or whose driver
is lost, shows none of its files, and can be repeated.  Files hold the same bytes
each time.

Many runs can be written in one go (:func:`save_runs`).  Then each run's files
appear together or not at all, and a run that fails leaves the others alone.
"""

from __future__ import annotations

import json
import uuid
import zlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from terrapix.functions.shipping import ship_package

FORMAT = "record-store"
SCHEMA = "file string, end_offset bigint, payload binary"
LOG, UNFINISHED = "_log", "_unfinished"
RUNS_FAILED = "runs were not written"
READ_BYTES, OPEN_BYTES = 64 << 20, 1 << 20
"""Stored bytes that one task reads, unless a single file is larger, and what opening a file counts for."""


def _locate(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        path = path.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _run_of(file: str) -> str:
    """As ``keys.run_folder``; a file outside of all runs stands for itself."""
    return next((file.split(part, 1)[0] for part in ("/download/", "/predict/") if part in file), file)


@dataclass
class FilesWritten(WriterCommitMessage):
    files: dict[str, int] = field(default_factory=dict)
    failed_runs: list[str] = field(default_factory=list)


class RecordStoreWriter(DataSourceArrowWriter):
    """Rows of one file must reach one task together and in order, as :func:`save_record_files` sends them."""

    def __init__(self, root: str, run_by_run: bool = False):
        self.root, self.folder = root.rstrip("/"), f"{root.rstrip('/')}/{UNFINISHED}/{uuid.uuid4().hex}"
        self.run_by_run = run_by_run

    def write(self, iterator) -> FilesWritten:
        import gzip
        from itertools import groupby, takewhile

        from terrapix.functions.records import frame_records

        filesystem, folder = _locate(self.folder)
        attempt = uuid.uuid4().hex  # a task may run twice at a time
        written, failed, name, raw, out = {}, set(), None, None, None

        def close():
            if out is not raw:
                out.close()
            written[f"{attempt}/{name}"] = raw.tell()
            raw.close()

        for batch in iterator:
            rows = zip(batch.column("file").to_pylist(), batch.column("payload").to_pylist())
            for file, records in groupby(rows, key=lambda row: row[0]):
                if file != name:
                    if out:
                        close()
                    name = file
                    path = f"{folder}/{attempt}/{name}"
                    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    raw = filesystem.open_output_stream(path, compression=None)
                    out = gzip.GzipFile("", "wb", 6, raw, mtime=0) if name.endswith(".gz") else raw
                payloads = [payload for _, payload in records]
                whole = list(takewhile(lambda payload: payload is not None, payloads))
                if whole:
                    out.write(frame_records(whole))
                if len(whole) < len(payloads):
                    if not self.run_by_run:
                        raise ValueError(f"{file}: a record has no payload")
                    failed.add(_run_of(file))
        if out:
            close()
        return FilesWritten(written, sorted(failed))

    def commit(self, messages) -> None:
        filesystem, root = _locate(self.root)
        _, folder = _locate(self.folder)
        failed = {run for m in messages if m for run in m.failed_runs}
        staged = sorted((f.split("/", 1)[1], f, size) for m in messages if m for f, size in m.files.items())
        staged = [f for f in staged if not failed or _run_of(f[0]) not in failed]
        files = {file: size for file, _, size in staged}
        if len(files) < len(staged):
            self.abort(messages)
            raise ValueError("records of one file reached several tasks; write them with save_record_files")
        for target in sorted({f"{root}/{file}".rsplit("/", 1)[0] for file in files}):
            filesystem.create_dir(target, recursive=True)
        for file, source, _ in staged:
            filesystem.move(f"{folder}/{source}", f"{root}/{file}")
        if files:
            entry = json.dumps(files).encode()
            name = f"{zlib.crc32(entry):08x}-{len(files)}.json"  # a repeated write replaces its own entry
            filesystem.create_dir(f"{root}/{LOG}", recursive=True)
            with filesystem.open_output_stream(f"{folder}/{name}") as out:
                out.write(entry)
            filesystem.move(f"{folder}/{name}", f"{root}/{LOG}/{name}")
        self.abort(messages)
        if failed:
            raise ValueError(f"{len(failed)} {RUNS_FAILED}, such as {min(failed)}: a record has no payload")

    def abort(self, messages) -> None:
        """Remove what is left in the folder that this write made for itself."""
        from pyarrow import fs

        filesystem, folder = _locate(self.folder)
        if filesystem.get_file_info(folder).type == fs.FileType.Directory:
            filesystem.delete_dir(folder)


class RecordStoreReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        filesystem, root = _locate(self.root)
        files = {}
        for entry in filesystem.get_file_info(fs.FileSelector(f"{root}/{LOG}", allow_not_found=True)):
            with filesystem.open_input_stream(entry.path) as log:
                named = json.loads(log.read())
                # older entries name files without their sizes
                files.update(named if isinstance(named, dict) else dict.fromkeys(named, READ_BYTES))
        tasks, room = [[]], READ_BYTES
        for file, size in sorted(files.items()):
            if tasks[-1] and size + OPEN_BYTES > room:
                tasks.append([])
                room = READ_BYTES
            tasks[-1].append(file)
            room -= size + OPEN_BYTES
        return [InputPartition(t) for t in tasks]

    def read(self, partition: InputPartition):
        from terrapix.sources.recordfiles import record_batches

        filesystem, root = _locate(self.root)
        for file in partition.value:
            with filesystem.open_input_stream(f"{root}/{file}", compression=None) as f:
                yield from record_batches(f, file)


class RecordStore(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> RecordStoreReader:
        return RecordStoreReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> RecordStoreWriter:
        if overwrite:
            raise ValueError("a record store only takes appends; a file written again is replaced")
        return RecordStoreWriter(self.options["path"], self.options.get("runbyrun") == "true")


def register_record_store(spark: SparkSession) -> None:
    """Make the format known to the session."""
    ship_package(spark)
    spark.dataSource.register(RecordStore)


def _save(records: DataFrame, root: str, run_by_run: bool) -> None:
    register_record_store(records.sparkSession)
    rows = records.select("file", F.col("end_offset").cast("long").alias("end_offset"), "payload")
    (rows.repartition("file").sortWithinPartitions("file", "end_offset").write.format(FORMAT)
     .option("runbyrun", str(run_by_run).lower()).mode("append").save(root))


def save_record_files(records: DataFrame, root: str) -> None:
    """Write each ``file`` of ``records`` with its payloads in order of ``end_offset``; all files appear together or none."""
    _save(records, root, run_by_run=False)


def save_runs(records: DataFrame, root: str) -> None:
    """As :func:`save_record_files` for many runs at once: the files of each run appear together or not at all.

    A record without a payload ends the write of its run only.  When the other
    runs are stored, the job fails with :data:`RUNS_FAILED` and can be repeated.
    """
    _save(records, root, run_by_run=True)
