"""Corpora as compressed token-id files.

Documents are tokenised once, in ascending ``doc_id`` order, and staged; the
frequencies of all ids in the corpus give one shared coding table; then every
block of documents is coded on its own with a range asymmetric numeral system.
A file holds consecutive blocks, and file names sort in document order.  Each
block records where it starts in the whole id sequence, so readers can take
files, blocks or checkpoints in parallel.
"""

from __future__ import annotations

import struct
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions.shipping import ship_package
from terrapix.llm.files import AtomicFile, read_file
from terrapix.llm.tables import read_text_table
from terrapix.llm.tokens import default_vocabulary, read_vocabulary, text_groups, worker_encoder
from terrapix.session import scratch_folder

END_OF_DOCUMENT = 2
BLOCK_IDS = 1 << 19
"""Ids after which a block ends with its current document."""

MAGIC = b"TOKENIDS"
HEADER = "<8sQQIIIQ"  # magic, start, ids, documents, checkpoints, lanes, words
STAGED = "part int, block int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary, counts array<bigint>"
"""``counts`` stands in the last row of each part: how often every id occurs in it."""


def _tokenise(vocabulary: bytes, end_id: int | None):
    def run(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, part = worker_encoder(vocabulary), TaskContext.get().partitionId()
        end = b"" if end_id is None else struct.pack("<I", end_id)
        block = offset = size = 0
        doc_ids, lengths, chunks = [], [], []
        counts = np.zeros(0, np.int64)

        def staged(last=False):
            nonlocal counts
            ids = b"".join(chunks)
            new = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(counts))
            new[:len(counts)] += counts
            counts = new
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([offset], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([ids], pa.binary()), pa.array([counts if last else None], pa.list_(pa.int64()))],
                names=["part", "block", "offset", "doc_ids", "lengths", "ids", "counts"])

        for batch in text_groups(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                ids += end
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4)
                chunks.append(ids)
                size += len(ids) // 4
                if size >= BLOCK_IDS:
                    yield staged()
                    block, offset, size = block + 1, offset + size, 0
                    doc_ids, lengths, chunks = [], [], []
        if doc_ids or block:
            yield staged(last=True)
    return run


def _add_counts(batches):
    """The counts of all parts of a task together, one row per id that occurs."""
    import numpy as np
    import pyarrow as pa

    total = np.zeros(0, np.int64)
    for batch in batches:
        for counts in batch.column(0):
            new = counts.values.to_numpy()
            longer, shorter = (new, total) if len(new) > len(total) else (total, new)
            total = longer.copy()
            total[:len(shorter)] += shorter
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["id", "n"])


def _write_blocks(folder: str, counts: bytes, starts: dict[int, int]):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        from terrapix.llm.rans import FrequencyTable, encode_block

        table = FrequencyTable.from_counts(np.frombuffer(counts, "<u8"))
        written, name, out = [], None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != name:
                    if out:
                        out.close()
                    name = row["part"]
                    out = AtomicFile(f"{folder}/{name:06d}-{row['block']:06d}.ids")
                    written.append(out)
                coded = encode_block(np.frombuffer(row["ids"], "<u4"), table)
                content = b"".join(x.tobytes() for x in (
                    np.array(row["doc_ids"], "<i8"), np.array(row["lengths"], "<i8"), coded.offsets, coded.checksums,
                    coded.states, coded.words))
                out.write(struct.pack(HEADER, MAGIC, starts[name] + row["offset"], coded.n_ids, len(row["doc_ids"]),
                                      len(coded.offsets), coded.states.shape[1], len(coded.words)))
                out.write(content)
                out.write(struct.pack("<I", zlib.crc32(content)))
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f.size for f in written], pa.int64())], names=["bytes"])
    return run


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int | None = END_OF_DOCUMENT) -> int:
    """Write the token ids of all ``docs`` (doc_id, text) below ``folder``; return the bytes written.

    NULL and empty texts have only the end id.  Rows that repeat a ``doc_id``
    follow each other.  An empty table writes only an empty frequency table.
    The driver handles one count per vocabulary entry and one per partition.
    """
    import numpy as np

    spark = docs.sparkSession
    ship_package(spark)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    staging = scratch_folder(spark, "token-staging")
    ordered.mapInArrow(_tokenise(read_vocabulary(vocabulary), end_id), STAGED).write.option(
        "compression", "zstd").parquet(staging)
    staged = spark.read.schema(STAGED).parquet(staging)
    found = staged.where("counts IS NOT NULL").select("counts").mapInArrow(_add_counts, "id bigint, n bigint").groupBy("id").agg(
        F.sum("n")).collect()
    counts = np.zeros(max((r[0] for r in found), default=-1) + 1, "<u8")
    for token, n in found:
        counts[token] = n
    starts, total = {}, 0
    for part, n in sorted(staged.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
                                        .alias("n")).groupBy("part").agg(F.sum("n")).collect()):
        starts[part], total = total, total + n
    shared = AtomicFile(f"{folder}/frequencies")
    shared.write(counts.tobytes())
    shared.close()
    return staged.drop("counts").mapInArrow(_write_blocks(folder, counts.tobytes(), starts), "bytes bigint").agg(
        F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]


def parse_blocks(content: bytes):
    """Each block of a file as (start, doc_ids, lengths, coded block); a damaged block is an error."""
    import numpy as np

    from terrapix.llm.rans import CodedBlock

    at = 0
    while at < len(content):
        magic, start, n_ids, docs, checkpoints, lanes, words = struct.unpack_from(HEADER, content, at)
        at += struct.calcsize(HEADER)
        sizes = [8 * docs, 8 * docs, 8 * checkpoints, 4 * checkpoints, 8 * checkpoints * lanes, 4 * words]
        end = at + sum(sizes)
        if magic != MAGIC or zlib.crc32(memoryview(content)[at:end]) != struct.unpack_from("<I", content, end)[0]:
            raise ValueError("damaged block of token ids")
        parts = []
        for kind, size in zip(("<i8", "<i8", "<i8", "<u4", "<u8", "<u4"), sizes):
            parts.append(np.frombuffer(content, kind, size // int(kind[2]), at))
            at += size
        doc_ids, lengths, offsets, checksums, states, coded = parts
        yield start, doc_ids, lengths, CodedBlock(n_ids, offsets, checksums, states.reshape(checkpoints, lanes), coded)
        at += 4


def _read_blocks(folder: str, checksums: bool):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        from terrapix.llm.rans import FrequencyTable, decode_block

        table = symbols = None
        for batch in batches:
            for path in batch.column(0).to_pylist():
                if table is None:
                    table = FrequencyTable.from_counts(np.frombuffer(read_file(f"{folder}/frequencies"), "<u8"))
                    symbols = table.symbols
                for start, doc_ids, lengths, block in parse_blocks(read_file(path)):
                    ids = decode_block(block, table, symbols).astype("<u4").tobytes()
                    ends = np.cumsum(lengths)
                    texts = [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                    last = pa.array(map(zlib.crc32, texts), pa.int64()) if checksums else pa.array(texts, pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids), pa.array(start + ends - lengths), pa.array(lengths), last],
                        names=["doc_id", "start", "n_tokens", "ids_crc32" if checksums else "ids"])
    return run


def read_token_files(spark: SparkSession, folder: str, checksums: bool = False) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every document written.

    With ``checksums`` the tasks that decode the ids return ``ids_crc32`` in their place.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(folder)
    return files.select("path").mapInArrow(
        _read_blocks(folder, checksums),
        "doc_id bigint, start bigint, n_tokens bigint, " + ("ids_crc32 bigint" if checksums else "ids binary"))


def token_id_report(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token-id files, read them back and describe each document's ids."""
    folder = scratch_folder(spark, "token-files")
    write_token_files(read_text_table(spark, root, "documents"), folder, vocabulary or default_vocabulary())
    return read_token_files(spark, folder, checksums=True)
