"""Near-duplicate groups from SimHash fingerprints, blocked by the pigeonring principle.

Two fingerprints within 3 bits have, in the ring of eight 8-bit segments, a
starting segment from which the differences of the first n segments never
exceed 3n/8.  The first two segments are then equal and the next three hold at
most one difference, so two of those three are equal as well.  Fingerprints
meet only where such four segments agree; the rest of the chain is checked
before the full distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions.shipping import ship_package
from terrapix.llm.tables import read_text_table
from terrapix.operators.components import connected_components
from terrapix.session import scratch_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 8
HASH_SEED = 42
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the 64-bit hashes of all word shingles; 0 for a text without words."""
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends, at = [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0] + [e + 1 for e in ends[:-1]]
    pairs = list(zip(starts, ends[width - 1:]))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(pairs), SHINGLES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in pairs[i:i + SHINGLES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(pairs), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])
    return run


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle_words), "doc_id bigint, fingerprint bigint")


def blocking_masks() -> list[tuple[int, int]]:
    """(first segment, mask of the four segments that must agree) for each start and each segment left free."""
    masks = []
    for start in range(SEGMENTS):
        for free in (2, 3, 4):
            chain = [(start + k) % SEGMENTS for k in range(5) if k != free]
            masks.append((start, sum(0xFF << (8 * s) for s in chain)))
    return masks


def chained(a, b, start, max_distance: int = MAX_DISTANCE):
    """Which pairs keep to the budget of every chain from ``start``, the whole ring included."""
    import numpy as np

    difference, spent = a ^ b, 0
    fits = np.ones(difference.shape, bool)
    for n in range(1, SEGMENTS + 1):
        segment = np.uint64(8 * ((start + n - 1) % SEGMENTS))
        spent = spent + np.bitwise_count((difference >> segment) & np.uint64(0xFF)).astype(np.int16)
        fits &= spent * SEGMENTS <= n * max_distance
    return fits


def _group_links(values, nodes, start):
    """Links of one group as (node, node) pairs that connect the same nodes as all its close pairs would."""
    import numpy as np

    waiting = np.arange(len(values))
    links = []
    while len(waiting):
        frontier, waiting = waiting[:1], waiting[1:]
        while len(frontier) and len(waiting):
            near = np.zeros(len(waiting), bool)
            source = np.zeros(len(waiting), np.int64)
            for i in frontier:
                hit = chained(values[waiting], values[i], start) & ~near
                source[hit] = i
                near |= hit
            links.append(np.stack([nodes[waiting[near]], nodes[source[near]]]))
            frontier, waiting = waiting[near], waiting[~near]
    return links


def _compare_groups(batches):
    """Links among rows (mask number, key, fingerprint, node) that arrive sorted by mask number and key."""
    import numpy as np
    import pyarrow as pa

    rest = None
    starts = [s for s, _ in blocking_masks()]

    def compare(rows):
        block, key, values, nodes = rows
        edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(key) != 0)) + 1
        begin = np.concatenate([[0], edges])
        size = np.diff(np.concatenate([begin, [len(block)]]))
        links = []
        for start in range(SEGMENTS):
            pair = begin[(size == 2) & (np.array(starts)[block[begin]] == start)]
            close = pair[chained(values[pair], values[pair + 1], start)]
            links.append(np.stack([nodes[close], nodes[close + 1]]))
        for b, n in zip(begin[size > 2].tolist(), size[size > 2].tolist()):
            links += _group_links(values[b:b + n], nodes[b:b + n], starts[block[b]])
        a, b = np.concatenate(links, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["u", "v"])

    for batch in batches:
        rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
        rows[2] = rows[2].view(np.uint64)
        if rest is not None:
            rows = [np.concatenate(x) for x in zip(rest, rows)]
        if not len(rows[0]):
            continue
        last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
        cut = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
        rest = [x[cut:] for x in rows]
        if cut:
            yield compare([x[:cut] for x in rows])
    if rest is not None and len(rest[0]):
        yield compare(rest)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (u, v) that connect every two rows of (fingerprint, node) whose fingerprints differ in at most 3 bits."""
    masks = F.array(*[F.struct(F.lit(i).alias("block"), F.lit(m - (1 << 64) if m >> 63 else m).alias("mask"))
                      for i, (_, m) in enumerate(blocking_masks())])
    keys = distinct.select("fingerprint", "node", F.explode(masks).alias("m")).select(
        F.col("m.block").alias("block"), F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("key"),
        "fingerprint", "node")
    return keys.repartition("block", "key").sortWithinPartitions("block", "key").mapInArrow(
        _compare_groups, "u bigint, v bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    Texts without words (NULL, empty, blank) have fingerprint 0 and are linked
    like any other.  Only distinct fingerprints are compared, so copies cost
    nothing; an empty table gives an empty result.  Repeated rows stay.
    """
    spark = docs.sparkSession
    path = scratch_folder(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    found = spark.read.schema("doc_id bigint, fingerprint bigint").parquet(path)
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(fingerprint_links(distinct))
    named = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_text_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
