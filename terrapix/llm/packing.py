"""Order-preserving packing of documents into training sequences.

The documents of a partition form one stream of token ids.  Dynamic
programming chooses where to cut the stream into windows of at most
``capacity`` ids: cuts after a document are free, cuts after a sentence and
cuts elsewhere cost a penalty, and every missing id of a window costs one.
The best earlier cut for each position is the front of a monotone queue, so a
stream takes time in proportion to its possible cuts.
"""

from __future__ import annotations

import struct
import zlib
from collections import deque

from pyspark.sql import DataFrame, SparkSession

from terrapix.functions.shipping import ship_package
from terrapix.llm.tables import read_text_table
from terrapix.llm.tokens import default_vocabulary, read_vocabulary, worker_encoder

END_OF_DOCUMENT = 1
CAPACITY = 2048
SENTENCE_PENALTY = 2
INNER_PENALTY = 24
INNER_STEP = 64
"""Cuts inside a sentence are possible every so many ids."""

STREAM_IDS = 1 << 20
"""Ids planned at a time; the last, unfinished window passes on to the next plan."""

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def choose_cuts(positions: list[int], penalties: list[int], capacity: int = CAPACITY) -> list[int]:
    """The cheapest cuts among ``positions`` (ascending, gaps of at most ``capacity``), the last one included.

    Minimises missing ids plus penalties.  With ``best[i]`` the cost of a
    stream cut at i, a window (i, j] costs ``capacity - (j - i)``, so the best i
    for every j minimises ``best[i] + i`` among those within reach.
    """
    previous = []
    queue = deque([(0, 0, -1)])  # best[i] + i, position, index; increasing in both
    for index, (at, penalty) in enumerate(zip(positions, penalties)):
        while queue[0][1] < at - capacity:
            queue.popleft()
        value, _, source = queue[0]
        previous.append(source)
        value += capacity + penalty  # best[at] + at
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, at, index))
    cuts, index = [], len(positions) - 1
    while index >= 0:
        cuts.append(positions[index])
        index = previous[index]
    return cuts[::-1]


def power_cuts(size: int, capacity: int = CAPACITY) -> list[int]:
    """Ends of windows whose sizes are powers of two, which need no padding."""
    cuts, at = [], 0
    while at < size:
        at += min(capacity, 1 << ((size - at).bit_length() - 1))
        cuts.append(at)
    return cuts


def _pack(vocabulary: bytes, end_id: int, capacity: int):
    def run(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        encoder = worker_encoder(vocabulary)
        stops = np.array([struct.unpack("<I", encoder[s])[0] for s in (b".", b"!", b"?")], np.uint32)
        end = struct.pack("<I", end_id)
        sequence = TaskContext.get().partitionId() << 33
        pieces, size = [], 0  # (doc_id, ids, start, all ids of the document) still to be packed

        def plan(last: bool):
            nonlocal pieces, size, sequence
            stream = np.frombuffer(b"".join(p[1] for p in pieces), "<u4")
            cost = np.full(size + 1, -1, np.int64)
            cost[INNER_STEP::INNER_STEP] = INNER_PENALTY
            cost[np.flatnonzero(np.isin(stream, stops)) + 1] = SENTENCE_PENALTY
            ends = np.cumsum([len(p[1]) // 4 for p in pieces])
            cost[ends] = 0
            cost[0] = -1
            positions = np.flatnonzero(cost >= 0)
            cuts = choose_cuts(positions.tolist(), cost[positions].tolist(), capacity)
            rest = cuts[-2] if len(cuts) > 1 else 0
            cuts = cuts[:-1]
            if last:
                cuts += [rest + c for c in power_cuts(size - rest, capacity)]
            rows, left, cut, begin = [], [], 0, 0
            at = 0
            for doc_id, ids, start, total in pieces:
                done = 0
                while done < len(ids) // 4:
                    if cut == len(cuts):
                        left.append((doc_id, ids[4 * done:], start + done, total))
                        break
                    take = min(len(ids) // 4 - done, cuts[cut] - at)
                    rows.append((doc_id, start + done, take, zlib.crc32(ids[4 * done:4 * (done + take)]), total,
                                 sequence, at - begin))
                    done, at = done + take, at + take
                    if at == cuts[cut]:
                        begin, cut, sequence = at, cut + 1, sequence + 1
            pieces, size = left, sum(len(p[1]) // 4 for p in left)
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                pieces.append((doc_id, ids, 0, len(ids) // 4))
                size += len(ids) // 4
                if size >= STREAM_IDS:
                    yield plan(last=False)
        if pieces:
            yield plan(last=True)
    return run


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = END_OF_DOCUMENT,
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its training sequence.

    Documents keep the order in which ``docs`` delivers them, and a sequence
    holds neighbours of one partition.  Sequences are padded to ``capacity``
    unless their length is a power of two; the end of a partition is cut into
    such lengths.  NULL and empty texts have only the end id; rows that repeat a
    ``doc_id`` are packed one by one; an empty table gives no pieces.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_pack(read_vocabulary(vocabulary), end_id, capacity), PIECES)


def packed_sequences(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 ids."""
    return pack_documents(read_text_table(spark, root, "documents"), vocabulary or default_vocabulary())
