"""Removal of passages that repeat across documents.

Documents are dealt into shards of a few megabytes.  Every 13-word window
contains an anchor, the six-word phrase with its smallest hash, so documents
that share a window share its anchor.

1. Anchors that occur in more than one document are confirmed from counts over
   the whole corpus and sent to the shards that hold them.
2. Each shard compiles its anchors into an Aho-Corasick automaton and
   streams its documents through it; windows around an occurrence are
   candidates.
3. Candidates are compared across shards; each shard learns in which document
   a window occurs first and removes the later occurrences.

A phrase travels once per shard, however many documents of the shard hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapix.functions.shipping import ship_package
from terrapix.llm.tables import read_text_table

WINDOW_WORDS = 13
ANCHOR_WORDS = 6
WORD_LETTERS = 3
"""Letters of 6 bits that stand for a word in the automata; few different letters keep their nodes small."""

SHARD_BYTES = 4 << 20
SEEN = "shard bigint, phrase bigint, low bigint, spread bigint"
"""A phrase of a shard, the smallest ``doc_id`` that holds it there, and how far the largest lies above (mostly 0)."""


def _shard(table):
    """Documents of a shard in ``doc_id`` order: ids, texts, word hashes, and each word's document."""
    import numpy as np

    from terrapix.llm.words import hash_words

    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    texts = table["text"].to_pylist()
    texts = [(texts[i] or "").encode("utf-8", "replace") for i in order]
    words, owners = hash_words(texts)
    return table["doc_id"].to_numpy()[order], texts, words, owners


def _windows(words, owners):
    """Hash of each window and whether it lies within one document."""
    from terrapix.llm.words import phrase_hashes

    whole = owners[:len(owners) - WINDOW_WORDS + 1] == owners[WINDOW_WORDS - 1:]
    return phrase_hashes(words, WINDOW_WORDS), whole


def _seen(shard: int, phrases, doc_ids):
    """One row per distinct phrase; ``doc_ids`` ascend."""
    import numpy as np
    import pyarrow as pa

    distinct, first = np.unique(phrases, return_index=True)
    last = len(phrases) - 1 - np.unique(phrases[::-1], return_index=True)[1]
    return pa.table({"shard": pa.array(np.full(len(distinct), shard, np.int64)), "phrase": distinct.view(np.int64),
                     "low": doc_ids[first], "spread": doc_ids[last] - doc_ids[first]})


def _anchors(key, documents):
    import numpy as np

    from terrapix.llm.words import phrase_hashes

    doc_ids, _, words, owners = _shard(documents)
    if len(words) < WINDOW_WORDS:
        return _seen(key[0].as_py(), np.empty(0, np.uint64), np.empty(0, np.int64))
    short = phrase_hashes(words, ANCHOR_WORDS)
    inside = np.lib.stride_tricks.sliding_window_view(short, WINDOW_WORDS - ANCHOR_WORDS + 1)
    _, whole = _windows(words, owners)
    at = np.unique((np.arange(len(inside)) + inside.argmin(1))[whole])
    return _seen(key[0].as_py(), short[at], doc_ids[owners[at]])


def _candidates(key, documents, anchors):
    """Windows around every occurrence of the shard's anchors."""
    import ahocorasick
    import numpy as np

    from terrapix.llm.words import phrase_hashes

    doc_ids, _, words, owners = _shard(documents)
    if len(words) < WINDOW_WORDS or not anchors.num_rows:
        return _seen(key[0].as_py(), np.empty(0, np.uint64), np.empty(0, np.int64))
    short = phrase_hashes(words, ANCHOR_WORDS)
    order = np.argsort(short)
    wanted = anchors["phrase"].to_numpy().view(np.uint64)
    found = order[np.minimum(np.searchsorted(short, wanted, sorter=order), len(short) - 1)]
    bits = np.arange(WORD_LETTERS, dtype=np.uint64) * np.uint64(6)
    stream = (((words[:, None] >> bits) & np.uint64(63)).astype(np.uint8) + np.uint8(48)).tobytes().decode("ascii")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for i in (WORD_LETTERS * found).tolist():
        automaton.add_word(stream[i:i + WORD_LETTERS * ANCHOR_WORDS])
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(stream)), np.int64) + 1
    ends = ends[ends % WORD_LETTERS == 0] // WORD_LETTERS - 1  # an occurrence ends with a word
    windows, whole = _windows(words, owners)
    change = np.zeros(len(words) + WINDOW_WORDS + 1, np.int64)
    np.add.at(change, np.maximum(0, ends - WINDOW_WORDS + 1), 1)
    np.add.at(change, ends - ANCHOR_WORDS + 2, -1)
    near = np.flatnonzero((np.cumsum(change)[:len(windows)] > 0) & whole)
    return _seen(key[0].as_py(), windows[near], doc_ids[owners[near]])


def _remove_repeats(key, documents, repeats):
    """Texts without the words of windows that an earlier document holds."""
    import numpy as np
    import pyarrow as pa

    doc_ids, texts, words, owners = _shard(documents)
    removed = np.zeros(len(words) + 1, np.int64)
    if len(words) >= WINDOW_WORDS and repeats.num_rows:
        windows, whole = _windows(words, owners)
        known = repeats["phrase"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, first = known[order], repeats["low"].to_numpy()[order]
        at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
        later = np.flatnonzero(whole & (known[at] == windows) & (first[at] < doc_ids[owners[:len(windows)]]))
        np.add.at(removed, later, 1)
        np.add.at(removed, later + WINDOW_WORDS, -1)
    gone = np.cumsum(removed)[:-1] > 0
    n_words = np.bincount(owners, minlength=len(texts))
    n_removed = np.bincount(owners[gone], minlength=len(texts))
    bounds = np.concatenate([[0], np.cumsum(n_words)])
    kept = []
    for i, text in enumerate(texts):
        split = text.split()
        if n_removed[i]:
            split = [w for w, g in zip(split, gone[bounds[i]:bounds[i + 1]].tolist()) if not g]
        kept.append(b" ".join(split).decode())
    return pa.table({"doc_id": doc_ids, "n_words": n_words, "n_removed": n_removed, "kept": pa.array(kept, pa.string())})


def remove_repeated_phrases(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by spaces.

    A word goes when a window of 13 words around it also starts in a document
    with a smaller ``doc_id``.  Windows are judged on the texts as they came.
    NULL texts have no words; texts of fewer than 13 words stay whole; rows that
    repeat a ``doc_id`` never remove each other's words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(size // shard_bytes + 1, 4 * partitions)
    dealt = docs.where("doc_id IS NOT NULL").select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), "doc_id", "text")

    one_phrase = Window.partitionBy("phrase")  # a row per shard at most, however many documents hold the phrase

    def across_shards(seen: DataFrame) -> DataFrame:
        return seen.withColumns({"first": F.min("low").over(one_phrase), "last": F.max(F.col("low") + F.col("spread")).over(one_phrase)})

    anchors = across_shards(dealt.groupBy("shard").applyInArrow(_anchors, SEEN)).where("first < last").select(
        "shard", "phrase")
    candidates = dealt.groupBy("shard").cogroup(anchors.groupBy("shard")).applyInArrow(_candidates, SEEN)
    repeats = across_shards(candidates).where("first < low + spread").select("shard", "phrase", F.col("first").alias("low"))
    return dealt.groupBy("shard").cogroup(repeats.groupBy("shard")).applyInArrow(
        _remove_repeats, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages from earlier documents, as a digest."""
    result = remove_repeated_phrases(read_text_table(spark, root, "documents"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
