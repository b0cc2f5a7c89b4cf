"""Removal of byte strings that repeat, found by sorting suffixes to a limited depth.

A string of 100 bytes repeats exactly where two suffixes agree in their first
100 bytes, so suffixes are sorted no further than that: each pass takes the next
digit of eight bytes, and a suffix that is alone in its group drops out.

1. Documents are dealt into shards of a few megabytes.  Neighbouring windows of
   100 bytes whose smallest 48-byte piece is the same one form a segment.  Equal
   windows have equal pieces, so only pieces found twice in the corpus matter.
2. Each shard sends every different segment with such a piece once, together
   with the place of its first occurrence.  Later occurrences in the shard are
   repeats already.
3. Segments meet by piece.  Equal segments repeat as a whole; the others are
   sorted by radix passes, and equal groups are exactly the repeated windows.

A piece that is very frequent is no bucket: its windows are sent one by one and
meet by their whole content, so no group of different texts grows without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions.shipping import ship_package
from terrapix.llm.tables import read_text_table

DEPTH = 100
"""Bytes that must agree."""
PIECE = 48
SPREAD = DEPTH - PIECE + 1
"""Pieces in a window."""
DIGIT = 8

SHARD_BYTES = 4 << 20
FREQUENT = 100_000
"""Occurrences from which a piece's windows are compared one by one."""

WINDOWS_AT_ONCE = 1 << 17
SORTED_AT_ONCE = 1 << 20
"""Windows compared together in one task, unless one piece alone has more."""

COUNT_BITS = 32
"""A piece's shard and its count there share one number, so both uses of the counts read the same exchange."""

SEGMENTS = "piece bigint, content binary, doc_id bigint, at bigint, size bigint"
REPEATS = "doc_id bigint, at bigint, size bigint"
"""Bytes to remove, in a shard's documents laid end to end."""


def _smallest_pieces(data):
    """Hash and place of the first of the smallest pieces within each window of ``data``."""
    import numpy as np

    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    hashes = np.empty(max(0, len(data) - DEPTH + 1), np.uint64)
    places = np.empty(len(hashes), np.int64)
    numbers = np.arange(WINDOWS_AT_ONCE + SPREAD, dtype=np.uint64)
    low = np.uint64((1 << int(WINDOWS_AT_ONCE + SPREAD).bit_length()) - 1)
    for begin in range(0, len(hashes), WINDOWS_AT_ONCE):
        end = min(begin + WINDOWS_AT_ONCE, len(hashes))
        runs, width = {1: values[data[begin:end + DEPTH - 1]]}, 1
        while 2 * width <= PIECE:
            half = runs[width]
            runs[2 * width] = half[:-width] * np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64)) + half[width:]
            width *= 2
        rest = PIECE - width  # the piece is a run of 32 bytes and one of 16
        pieces = runs[width][:-rest] * np.uint64(pow(0x9E3779B97F4A7C15, rest, 1 << 64)) + runs[rest][width:]
        pieces = (pieces ^ (pieces >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        least, width = (pieces & ~low) | numbers[:len(pieces)], 1
        while 2 * width <= SPREAD:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = (np.minimum(least[:end - begin], least[SPREAD - width:]) & low).astype(np.int64)
        hashes[begin:end], places[begin:end] = pieces[least], least + begin
    return hashes, places


def _shard(table):
    """A shard's documents end to end in order of ``doc_id``: ids, where each ends, and all bytes."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    ids = table["doc_id"].to_numpy()
    texts = pc.fill_null(table["text"].cast(pa.large_binary()), b"").combine_chunks()
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):  # rows that repeat an id need an order that does not depend on their arrival
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], texts[i].as_py())), np.int64)
    texts = texts.take(pa.array(order))
    return ids[order], np.cumsum(pc.binary_length(texts).to_numpy()), b"".join(texts.to_pylist())


def _segments(ends, data):
    """Start, number of windows and piece of every segment."""
    import numpy as np

    pieces, places = _smallest_pieces(np.frombuffer(data, np.uint8))
    if not len(pieces):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    change = np.concatenate([[True], places[1:] != places[:-1]])
    sizes = np.diff(ends, prepend=0)
    last = ends - np.minimum(sizes, DEPTH - 1)  # the first position too close to its document's end, and the next document
    change[last[last < len(change)]] = True
    change[ends[ends < len(change)]] = True
    starts = np.flatnonzero(change)
    counts = np.diff(starts, append=len(pieces))
    within = starts + DEPTH <= ends[np.searchsorted(ends, starts, side="right").clip(max=len(ends) - 1)]
    return starts[within], counts[within], pieces[starts[within]].view(np.int64)


def _count_pieces(key, documents):
    import numpy as np
    import pyarrow as pa

    _, ends, data = _shard(documents)
    pieces, n = np.unique(_segments(ends, data)[2], return_counts=True)
    return pa.table({"piece": pieces, "held": n + (key[0].as_py() << COUNT_BITS)})


def _send_segments(many: int):
    """Every different segment with a repeated piece once; later copies within the shard as bytes to remove."""
    def run(key, documents, repeated):
        import numpy as np
        import pyarrow as pa
        from xxhash import xxh64_intdigest

        ids, ends, data = _shard(documents)
        starts, counts, pieces = _segments(ends, data)
        wanted, n = repeated["piece"].to_numpy(), repeated["n"].to_numpy()
        order = np.argsort(wanted)
        wanted, n = wanted[order], n[order]
        if len(wanted) and len(pieces):
            place = np.searchsorted(wanted, pieces).clip(max=len(wanted) - 1)
            known = wanted[place] == pieces
            starts, counts, pieces, n = starts[known], counts[known], pieces[known], n[place[known]]
        else:
            starts, counts, pieces, n = (np.empty(0, np.int64) for _ in range(4))
        frequent = n >= many
        if frequent.any():
            single = np.repeat(starts[frequent], counts[frequent])
            first = np.cumsum(counts[frequent]) - counts[frequent]
            single = single + np.arange(len(single)) - np.repeat(first, counts[frequent])
            hashes = np.array([xxh64_intdigest(data[s:s + DEPTH]) for s in single.tolist()], np.uint64).view(np.int64)
            starts = np.concatenate([starts[~frequent], single])
            order = np.argsort(starts, kind="stable")
            counts = np.concatenate([counts[~frequent], np.ones(len(single), np.int64)])[order]
            pieces, starts = np.concatenate([pieces[~frequent], hashes])[order], starts[order]
        stops = starts + counts + DEPTH - 1
        contents = pa.array([data[s:e] for s, e in zip(starts.tolist(), stops.tolist())], pa.large_binary())
        codes = contents.dictionary_encode().indices.to_numpy()
        first = np.zeros(len(codes), bool)
        first[np.unique(codes, return_index=True)[1]] = True
        owner = ids[np.searchsorted(ends, starts, side="right").clip(max=max(len(ends) - 1, 0))] if len(starts) else starts
        sent = pa.table({"piece": pieces[first], "content": contents.filter(pa.array(first)).cast(pa.binary()),
                         "doc_id": owner[first], "at": starts[first], "size": (stops - starts)[first]})
        later = ~first
        joined = np.zeros(len(later), bool)  # neighbours overlap, so their bytes form one run
        joined[1:] = later[1:] & later[:-1] & (starts[1:] <= stops[:-1]) & (owner[1:] == owner[:-1])
        heads = np.flatnonzero(later & ~joined)
        if len(heads):
            reach = np.maximum.reduceat(np.where(later, stops, 0), heads)
            gone = pa.table({"piece": owner[heads], "content": pa.nulls(len(heads), pa.binary()), "doc_id": owner[heads],
                             "at": starts[heads], "size": reach - starts[heads]})
            sent = pa.concat_tables([sent, gone])
        return sent
    return run


def equal_windows(data, at, group):
    """Numbers of equal windows and their groups: radix passes over the windows that start at ``at`` in ``data``.

    ``group`` holds what is known to differ before the first pass.  Windows
    equal to no other are left out.
    """
    import numpy as np

    digits = np.ndarray((len(data) - DIGIT + 1,), "<u8", data, 0, (1,))
    left = np.arange(len(at))
    for depth in range(0, DEPTH, DIGIT):
        digit = digits[at[left] + min(depth, DEPTH - DIGIT)]  # the last digit reaches back into the one before
        order = np.lexsort((digit, group))
        left, digit, group = left[order], digit[order], group[order]
        new = np.concatenate([[True], (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])])[:len(left)]
        alone = new & np.concatenate([new[1:], [True]])[:len(left)]
        group = np.cumsum(new)[~alone]
        left = left[~alone]
        if not len(left):
            break
    return left, group


def _later_windows(pieces, contents, doc_ids, starts):
    """Bytes of windows that occur earlier, among different segments."""
    import numpy as np

    data = b"".join(contents)
    sizes = np.array([len(c) for c in contents], np.int64)
    counts = sizes - DEPTH + 1
    row = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    window, group = equal_windows(data, (np.cumsum(sizes) - sizes)[row] + step, pieces[row])
    if not len(window):
        return []
    order = np.lexsort(((starts[row] + step)[window], doc_ids[row[window]], group))
    later = np.zeros(len(row) + 1, bool)
    later[window[order]] = np.diff(group[order], prepend=-1) == 0  # all but the first of each group
    opens = later[:-1] & ~(np.concatenate([[False], later[:-2]]) & (step > 0))
    heads = np.flatnonzero(opens)
    tails = np.flatnonzero(later[:-1] & ~(later[1:] & np.concatenate([step[1:] > 0, [False]])))
    return zip(doc_ids[row[heads]].tolist(), (starts[row] + step)[heads].tolist(), (tails - heads + DEPTH).tolist())


def _compare_segments(batches):
    """Bytes to remove, from segments that arrive sorted by piece, content, document and place."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def removed(rows):
        columns = list(zip(*rows)) or ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=["doc_id", "at", "size"])

    def compare(rows):
        pieces = np.array([r[0] for r in rows], np.int64)
        _, place, n = np.unique(pieces, return_inverse=True, return_counts=True)
        chosen = [r for r, several in zip(rows, (n[place] > 1).tolist()) if several]
        if not chosen:
            return []
        piece, content, doc_id, at = zip(*chosen)
        return _later_windows(np.array(piece, np.int64), content, np.array(doc_id, np.int64), np.array(at, np.int64))

    waiting, windows, last = [], 0, (None, None)
    for batch in batches:
        if not batch.num_rows:
            continue
        content, piece = batch.column("content"), batch.column("piece").to_numpy()
        same = np.zeros(len(piece), bool)
        same[1:] = (piece[1:] == piece[:-1]) & pc.fill_null(pc.equal(content[1:], content[:-1]), False).to_numpy(zero_copy_only=False)
        same[0] = last[1] is not None and last == (piece[0], content[0].as_py())
        decided = same | pc.is_null(content).to_numpy(zero_copy_only=False)
        yield batch.filter(pa.array(decided)).select(["doc_id", "at", "size"])
        last = (piece[-1], content[-1].as_py())
        new = batch.filter(pa.array(~decided))
        for row in zip(*(new.column(c).to_pylist() for c in ("piece", "content", "doc_id", "at"))):
            if windows >= SORTED_AT_ONCE and row[0] != waiting[-1][0]:
                yield removed(compare(waiting))
                waiting, windows = [], 0
            waiting.append(row)
            windows += len(row[1]) - DEPTH + 1
    yield removed(compare(waiting))


def _cut(key, documents, repeats):
    import numpy as np
    import pyarrow as pa

    ids, ends, data = _shard(documents)
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, repeats["at"].to_numpy(), 1)
    np.add.at(change, (repeats["at"].to_numpy() + repeats["size"].to_numpy()), -1)
    gone = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    total = np.concatenate([[0], np.cumsum(gone)])
    begins = ends - np.diff(ends, prepend=0)
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    opens[begins[begins < len(data)]] = gone[begins[begins < len(data)]]
    runs = np.concatenate([[0], np.cumsum(opens)])
    cut = begins - total[begins], ends - total[ends]
    return pa.table({"doc_id": ids, "n_bytes": ends - begins, "n_removed": total[ends] - total[begins],
                     "n_spans": runs[ends] - runs[begins],
                     "kept": pa.array([kept[a:b] for a, b in zip(cut[0].tolist(), cut[1].tolist())], pa.binary())})


def remove_repeated_strings(docs: DataFrame, shard_bytes: int = SHARD_BYTES, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain of each text.

    A byte goes when a string of 100 bytes around it also starts earlier: in a
    document with a smaller ``doc_id`` or before it in the same one.  Strings are
    judged on the texts as they came and never cross documents.  NULL and empty
    texts have no bytes; texts under 100 bytes stay whole.  Rows that repeat a
    ``doc_id`` count as further documents, in order of their texts; rows without
    one are left out.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(size // shard_bytes + 1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def shard():
        return F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard")

    dealt = docs.where("doc_id IS NOT NULL").select(shard(), F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = dealt.groupBy("shard").applyInArrow(_count_pieces, "piece bigint, held bigint").repartition("piece")
    counted = pieces.groupBy("piece").agg(F.sum(F.col("held").bitwiseAND((1 << COUNT_BITS) - 1)).alias("n")).where("n > 1")
    repeated = pieces.join(counted, "piece").select(F.shiftright("held", COUNT_BITS).alias("shard"), "piece", "n")
    segments = dealt.groupBy("shard").cogroup(repeated.groupBy("shard")).applyInArrow(
        _send_segments(frequent), SEGMENTS)
    repeats = segments.repartition("piece").sortWithinPartitions("piece", "content", "doc_id", "at").mapInArrow(
        _compare_segments, REPEATS).select(shard(), "at", "size")
    return dealt.groupBy("shard").cogroup(repeats.groupBy("shard")).applyInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without strings that occur earlier, as a digest."""
    result = remove_repeated_strings(read_text_table(spark, root, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
